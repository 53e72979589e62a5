"""Physical-plan checks: pushdown reaches the scan and no row-level data is gathered into one partition."""

import os

from paysift.plans import decisions, features


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_card_history_never_uses_a_single_partition(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    for df in (features.behaviour_features(spark, data_dir), features.build_feature_table(spark, data_dir),
               decisions.decide_payments(spark, data_dir)):
        plan = _plan(df)
        assert "SinglePartition" not in plan, plan


def test_scans_read_only_needed_columns(spark, root):
    data_dir = os.path.join(root, "sf0.001")
    plan = _plan(features.time_features(spark, data_dir))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    assert "TransactionID" in scan and "TransactionDT" in scan and "card1" not in scan


def test_clock_filter_reaches_the_scan(spark, root):
    from pyspark.sql import functions as F

    data_dir = os.path.join(root, "sf0.001")
    df = features.load_payments(spark, data_dir).where(F.col("TransactionDT") >= 11093760).select("TransactionID")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(TransactionDT), GreaterThanOrEqual(TransactionDT,11093760)]" in plan
