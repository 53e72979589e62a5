"""Typed loading, sampling, payload round trip, column kinds, imputation, ordinal codes, split statistics."""

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from paysift.plans import features
from paysift.sources import schemas
from paysift.sources.tables import SchemaMismatch, read_declared


def test_typed_load_turns_nan_into_null_and_keeps_rows(spark, root):
    data_dir = os.path.join(root, "odd")
    raw = spark.read.parquet(os.path.join(data_dir, "payments.parquet"))
    typed = features.load_payments(spark, data_dir)
    assert typed.count() == raw.count()
    assert typed.schema == schemas.PAYMENTS
    assert typed.where(F.isnan("TransactionAmt")).count() == 0
    assert typed.where(F.col("TransactionAmt").isNull()).count() == raw.where(
        F.col("TransactionAmt").isNull() | F.isnan("TransactionAmt")).count()


def test_typed_load_fails_on_missing_or_mistyped_columns(spark):
    folder = tempfile.mkdtemp(prefix="typed-")
    spark.createDataFrame([(1, "x")], "TransactionID long, isFraud string").write.parquet(f"{folder}/bad")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{folder}/bad", schemas.PAYMENTS)


def test_sample_sizes_and_reproducibility(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    payments = features.load_payments(spark, data_dir)
    a = features.sample_fixed_fraction_frame(payments, 0.10, 2026)
    b = features.sample_fixed_fraction_frame(payments, 0.10, 2026)
    c = features.sample_fixed_fraction_frame(payments, 0.10, 7)
    sizes = {r.s: r.n for r in payments.groupBy(F.floor(F.col("TransactionID") / 100000).alias("s"))
             .count().withColumnRenamed("count", "n").collect()}
    got = {r.s: r.n for r in a.groupBy(F.floor(F.col("TransactionID") / 100000).alias("s"))
           .count().withColumnRenamed("count", "n").collect()}
    for s, n in sizes.items():
        assert got.get(s, 0) == round(n * 0.10)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.exceptAll(payments).count() == 0
    assert a.exceptAll(c).count() > 0
    tiny = payments.orderBy("TransactionID").limit(3)
    one = features.sample_fixed_fraction_frame(tiny, 0.10, 2026).collect()
    assert len(one) == 1 and one[0].TransactionID == tiny.agg(F.min("TransactionID")).first()[0]


def test_payload_round_trip(spark, root):
    data_dir = os.path.join(root, "odd")
    rows = features.load_payments(spark, data_dir).limit(300).collect()
    df = spark.createDataFrame(rows, schemas.PAYMENTS)
    for row, out in zip(rows, features.export_payloads_frame(df).collect()):
        payload = json.loads(out.payload)
        expected = {k: v for k, v in row.asDict().items() if v is not None}
        assert set(payload) == set(expected)
        for k, v in expected.items():
            assert payload[k] == v or (isinstance(v, float) and math.isclose(payload[k], v))
