"""Feature drift, out-of-time evaluation, leakage, manual review cases and the CSV import, on small rows."""

import datetime
import random

import pytest
from pyspark.sql import functions as F
from paysift.plans.features import leakage_check_frame
from paysift.sources import schemas
from paysift.sources.csv_feeds import import_csv_feeds, read_csv_feed
from paysift.sources.tables import SchemaMismatch, load_payments_typed

T0 = datetime.datetime(2026, 6, 1)


def expected_drift(pairs, numeric):
    early, late = ([v for v, later in pairs if later == side and v is not None] for side in (False, True))
    if not early or not late:
        return None
    if numeric:
        return max(abs(sum(v <= x for v in early) / len(early) - sum(v <= x for v in late) / len(late)) for x in early + late)
    return sum(abs(early.count(x) / len(early) - late.count(x) / len(late)) for x in set(early + late)) / 2


def write_feed(rows, path, columns):
    rows.select(*columns).write.mode("append").csv(path, header=True, quote='"', escape='"', lineSep="\n",
                                                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def test_csv_feeds_keep_values_whatever_the_column_order(spark, tmp_path):
    # Made-up odd texts.
    texts = [" lead and trail ", 'say "hi", twice', "back\\slash\\", "two\nlines", "two\r\nlines", "手机 é", "NaN", '"', "\\\"", ",", "'", "#x", None]
    declared = schemas.PAYMENTS
    row = lambda i, text: tuple({"TransactionID": i, "TransactionDT": i, "TransactionAmt": 0.1 + i, "card1": 2**53 + i, "card4": text}.get(f.name)
                                for f in declared)
    rows = spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], declared)
    write_feed(rows.where("TransactionID % 2 = 0"), f"{tmp_path}/p", rows.columns)
    write_feed(rows.where("TransactionID % 2 = 1").withColumn("more", F.lit("x")), f"{tmp_path}/p", ["more", *rows.columns[::-1]])
    identity = spark.createDataFrame([(1, *[None] * 10)], schemas.IDENTITY)
    write_feed(identity, f"{tmp_path}/i", identity.columns)
    import_csv_feeds(spark, f"{tmp_path}/p", f"{tmp_path}/i", f"{tmp_path}/out")
    assert sorted(load_payments_typed(spark, f"{tmp_path}/out").collect(), key=lambda r: r.TransactionID) == rows.orderBy("TransactionID").collect()


def test_csv_feeds_with_missing_columns_or_mistyped_values_fail(spark, tmp_path):
    good = spark.createDataFrame([(1, *[None] * 10)], schemas.IDENTITY)
    write_feed(good, f"{tmp_path}/less", good.columns)
    write_feed(good, f"{tmp_path}/less", good.columns[:-1])
    with pytest.raises(SchemaMismatch):
        read_csv_feed(spark, f"{tmp_path}/less", schemas.IDENTITY)
    write_feed(good.withColumn("id_01", F.lit("many")), f"{tmp_path}/typed", good.columns)
    with pytest.raises(Exception, match="MALFORMED|many"):
        read_csv_feed(spark, f"{tmp_path}/typed", schemas.IDENTITY).collect()


def test_leakage_check_notices_a_label_among_the_model_inputs(spark):
    rows = spark.createDataFrame([(1, 5, 7, 0, 0.0), (2, 6, 7, 1, 1.0)],
                                 "TransactionID long, TransactionDT long, card1 long, isFraud int, card1_txn_count_past double")
    assert not leakage_check_frame(rows, rows).first()["label_is_feature"]
    found = leakage_check_frame(rows, rows.withColumn("card1_txn_count_past", F.lit(1.0)), ["card1", "isFraud"]).first()
    assert found["label_is_feature"] and found["future_leaks"] == 1 and found["rows_match"]
