"""Feature operators on small hand-built rows (including repeats, nulls and NaN)."""

import math
import os

import pytest
from pyspark.sql import functions as F

from paysift.operators import features as feat
from paysift.sources.tables import nan_to_null

SCHEMA = "TransactionID long, TransactionDT long, card1 long, TransactionAmt double"


def _behaviour(spark, rows, bucket_seconds=3600):
    df = nan_to_null(spark.createDataFrame(rows, SCHEMA))
    out = feat.add_behaviour_features(df, bucket_seconds=bucket_seconds)
    return sorted(out.collect(), key=lambda r: (r.TransactionDT, r.TransactionID))


def test_past_features_two_cards(spark):
    got = _behaviour(spark, [(1, 100, 1, 10.0), (2, 200, 1, 30.0), (3, 150, 2, 50.0)])
    assert [r.card1_txn_count_past for r in got] == [0.0, 0.0, 1.0]
    assert [r.card1_amt_mean_past for r in got] == [None, None, 10.0]


def test_null_amount_counts_as_row_but_not_in_sum(spark):
    got = _behaviour(spark, [(1, 10, 5, 10.0), (2, 20, 5, None), (3, 30, 5, 30.0), (4, 40, 5, 5.0)])
    assert [r.card1_txn_count_past for r in got] == [0.0, 1.0, 2.0, 3.0]
    means = [r.card1_amt_mean_past for r in got]
    assert means[0] is None and means[1] is None
    assert means[2] == 5.0 and math.isclose(means[3], 40.0 / 3)


def test_repeats_do_not_see_each_other_and_nan_is_null(spark):
    rows = [(1, 10, 5, 10.0), (1, 10, 5, 10.0), (2, 10, 5, float("nan")), (3, 5, None, 4.0), (4, 6, None, 6.0)]
    got = _behaviour(spark, rows)
    by_id = {}
    for r in got:
        by_id.setdefault(r.TransactionID, []).append(r)
    assert [r.card1_txn_count_past for r in by_id[1]] == [0.0, 0.0]
    assert by_id[2][0].card1_txn_count_past == 2.0 and by_id[2][0].card1_amt_mean_past is None
    # null cards form one group
    assert by_id[4][0].card1_txn_count_past == 1.0 and by_id[4][0].card1_amt_mean_past == 4.0


def test_hot_card_split_over_many_buckets_matches_brute_force(spark):
    rows = [(i, (i * 37) % 500, 9633 if i % 3 else (i % 7), float(i % 11)) for i in range(600)]
    got = _behaviour(spark, rows, bucket_seconds=7)
    for r in got:
        earlier = [x for x in rows if x[2] == r.card1 and (x[1], x[0]) < (r.TransactionDT, r.TransactionID)]
        assert r.card1_txn_count_past == len(earlier)
        if earlier:
            assert math.isclose(r.card1_amt_mean_past, sum(x[3] for x in earlier) / len(earlier))


def _graph_rows(spark):
    schema = "TransactionID long, TransactionDT long, card1 long, TransactionAmt double, DeviceInfo string, " \
             "P_emaildomain string"
    return spark.createDataFrame([(1, 100, 1, 10.0, "A", "x.com"), (2, 200, 1, 20.0, "B", "x.com"),
                                  (3, 300, 2, 30.0, "A", None)], schema)


def test_graph_degrees(spark):
    got = sorted(feat.add_graph_features(_graph_rows(spark)).collect(), key=lambda r: r.TransactionID)
    assert [r.card1_device_degree for r in got] == [2, 2, 1]
    assert [r.card1_email_degree for r in got] == [1, 1, None]


def test_graph_degrees_as_of_ignore_later_rows(spark):
    got = sorted(feat.add_graph_features_as_of(_graph_rows(spark), cutoff=150).collect(),
                 key=lambda r: r.TransactionID)
    assert [r.card1_device_degree for r in got] == [1, 1, 0]
    assert [r.card1_email_degree for r in got] == [1, 1, None]


def test_exact_strings_make_distinct_degrees(spark):
    schema = "TransactionID long, TransactionDT long, card1 long, TransactionAmt double, DeviceInfo string, " \
             "P_emaildomain string"
    df = spark.createDataFrame([(1, 1, 1, 1.0, "A", "x.com"), (2, 2, 1, 1.0, " A", "X.com")], schema)
    got = feat.add_graph_features(df).collect()
    assert {r.card1_device_degree for r in got} == {2} and {r.card1_email_degree for r in got} == {2}


def test_time_features(spark):
    df = spark.createDataFrame([(1, 0), (2, 3599), (3, 3600), (4, 86400 * 7 + 3600 * 5)],
                               "TransactionID long, TransactionDT long")
    got = {r.TransactionID: (r.hour, r.day) for r in feat.add_time_features(df).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (1, 0), 4: (5, 0)}


def test_nan_to_null_only_touches_doubles(spark):
    df = spark.createDataFrame([(float("nan"), "NaN")], "x double, s string")
    r = nan_to_null(df).select(F.col("x").isNull().alias("n"), "s").first()
    assert r.n and r.s == "NaN"
