"""Latency test reports: nearest-rank percentiles per wording profile and route, plus the latency gates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.prefix import nearest_rank_from_histogram

QUANTILES = {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99}
OVERALL = "overall"
ERROR = "error"
# Gates: Approve/Block p95 under 50 ms, Flag p95 under 1000 ms.
FAST_ROUTE_P95_MS = 50.0
FLAG_P95_MS = 1000.0
# Ranks that the approximate report asks of each sketch.
APPROX_RANKS = 1000
APPROX_ACCURACY = 10000
MS_DECIMAL = "decimal(20,3)"


def _ms(c: Column) -> Column:
    return F.bround(c, 3)


def _grouped(log: DataFrame) -> DataFrame:
    return log.withColumn("grp", F.coalesce(F.col("status"), F.lit(ERROR)))


def _gates(groups: DataFrame, log: DataFrame) -> DataFrame:
    """error_count, approve_block_ok and flag_ok per profile, from the per-route p95 values."""
    p95 = groups.groupBy("response_profile").agg(
        F.max(F.when(F.col("grp") == "Approve", F.col("p95_ms"))).alias("a95"),
        F.max(F.when(F.col("grp") == "Block", F.col("p95_ms"))).alias("b95"),
        F.max(F.when(F.col("grp") == "Flag", F.col("p95_ms"))).alias("f95"))
    errors = log.groupBy("response_profile").agg(F.count(F.when(~F.col("ok"), 1)).alias("error_count"))
    both_absent = F.col("a95").isNull() & F.col("b95").isNull()
    fast = F.greatest(F.coalesce(F.col("a95"), F.lit(0.0)), F.coalesce(F.col("b95"), F.lit(0.0)))
    return p95.join(errors, "response_profile", "inner").select(
        "response_profile", "error_count",
        F.when(both_absent, F.lit(False)).otherwise(fast < FAST_ROUTE_P95_MS).alias("approve_block_ok"),
        F.coalesce(F.col("f95") < FLAG_P95_MS, F.lit(False)).alias("flag_ok"))


def latency_report(log: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles of round-trip time per profile x route (null route = 'error') and overall."""
    g = _grouped(log)
    hist = g.groupBy("response_profile", "grp", "roundtrip_ms").agg(F.count(F.lit(1)).alias("cnt"))
    overall_hist = hist.groupBy("response_profile", "roundtrip_ms").agg(F.sum("cnt").alias("cnt")) \
        .withColumn("grp", F.lit(OVERALL))
    all_hist = hist.unionByName(overall_hist)
    pct = nearest_rank_from_histogram(all_hist, ["response_profile", "grp"], "roundtrip_ms", "cnt", QUANTILES)
    # Times carry 3 decimals: sum them as decimals so the mean and its half-even rounding are exact.
    exact_ms = F.col("roundtrip_ms").cast(MS_DECIMAL)
    sums = g.groupBy("response_profile", "grp").agg(F.count(F.lit(1)).alias("c"), F.sum(exact_ms).alias("s"))
    overall = sums.groupBy("response_profile").agg(F.sum("c").alias("c"), F.sum("s").alias("s")) \
        .withColumn("grp", F.lit(OVERALL))
    avgs = sums.unionByName(overall)
    groups = pct.join(avgs, ["response_profile", "grp"], "inner")
    groups = groups.select("response_profile", "grp", F.col("c").alias("request_count"),
                           F.bround(F.col("s") / F.col("c"), 3).cast("double").alias("avg_ms"),
                           *[_ms(F.col(q)).alias(q) for q in QUANTILES])
    return groups.join(_gates(groups, log), "response_profile", "inner").select(
        "response_profile", "grp", "request_count", "avg_ms", "p50_ms", "p95_ms", "p99_ms", "error_count",
        "approve_block_ok", "flag_ok")


def approx_latency_percentiles(log: DataFrame) -> DataFrame:
    """Percentiles from mergeable quantile sketches: exact for groups under ``APPROX_RANKS`` rows, close above.

    The sketch gives the values at evenly spaced ranks; each percentile is the one at the middle of its nearest-rank
    position.
    """
    g = _grouped(log)
    ranks = F.percentile_approx("roundtrip_ms", [i / APPROX_RANKS for i in range(APPROX_RANKS + 1)], APPROX_ACCURACY)
    sketch = [F.count(F.lit(1)).alias("request_count"), F.count("roundtrip_ms").alias("n"), ranks.alias("at")]
    groups = g.groupBy("response_profile", "grp").agg(*sketch).unionByName(
        g.groupBy("response_profile").agg(*sketch).withColumn("grp", F.lit(OVERALL)))

    def nearest(q: float) -> Column:
        position = F.bround((F.col("n") - 1) * F.lit(q), 0)
        return F.get("at", F.round((position + 0.5) / F.col("n") * APPROX_RANKS).cast("int"))

    return groups.select("response_profile", "grp", "request_count",
                         *[_ms(nearest(q)).alias(name) for name, q in QUANTILES.items()])
