"""From model outputs to probabilities, percentile risk scores and routes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.routing import (DEFAULT_APPROVE_THRESHOLD, DEFAULT_BLOCK_THRESHOLD, identity_calibration,
                                       platt_calibration, route_status, score_from_cutpoints,
                                       score_without_reference, status_from_cutpoints)
from paysift.operators.prefix import monotone_bucket
from paysift.sources.schemas import ID

# Ranking buckets for probabilities in [0, 1]: logarithmic, 128 per doubling
# (each bucket spans about 0.5 % of its values, a few thousand distinct
# 9-decimal probabilities at most in a crowded band), so window partitions stay small.
PROBABILITY_BUCKET_SCALE = 1e9
PROBABILITY_BUCKETS_PER_DOUBLING = 128


def probability_bucket(p: Column | str) -> Column:
    return monotone_bucket(p, scale=PROBABILITY_BUCKET_SCALE, per_doubling=PROBABILITY_BUCKETS_PER_DOUBLING)


def ensemble_mean(outputs: DataFrame) -> DataFrame:
    """Unweighted mean of the models' raw probabilities per payment; copies of a (payment, model) count once.

    The rows are hash-partitioned by payment once; both aggregation steps
    reuse that partitioning.
    """
    prob = F.nanvl(F.col("raw_prob"), F.lit(None).cast("double"))
    per_model = outputs.repartition(ID).groupBy(ID, "model_name").agg(F.max(prob).alias("p"))
    return per_model.groupBy(ID).agg(F.avg("p").alias("p_raw"), F.count("p").cast("int").alias("n_models"))


def calibrate(ensemble: DataFrame, platt: tuple[float, float] | None = None) -> DataFrame:
    """Probability per payment: Platt sigmoid when coefficients are given, else clipping."""
    p = F.col("p_raw")
    prob = identity_calibration(p) if platt is None else platt_calibration(p, *platt)
    return ensemble.withColumn("probability", prob)


def reference_cutpoints(probabilities: DataFrame, prob_col: str = "probability") -> list[float | None]:
    """The 100 cut-points of a reference distribution: least probability reaching each score 1..100.

    Bucket totals tell in which buckets the score rises; only those (at most 101) are ranked value by value. The
    driver gets the totals of a few thousand buckets and one value per score.
    """
    hist = (probabilities.where(F.col(prob_col).isNotNull()).groupBy(prob_col).agg(F.count(F.lit(1)).alias("cnt"))
            .withColumn("bucket", probability_bucket(prob_col).cast("long")).persist())
    totals = hist.groupBy("bucket").agg(F.sum("cnt").alias("cnt")).orderBy("bucket").collect()
    n = sum(r["cnt"] for r in totals)
    rising, before = [], 0
    for r in totals:
        if not before or round((before + r["cnt"]) * 100.0 / n) > round(before * 100.0 / n):
            rising.append((r["bucket"], before))
        before += r["cnt"]
    offsets = probabilities.sparkSession.createDataFrame(rising, "bucket long, before long")
    at_or_below = F.col("before") + F.sum("cnt").over(Window.partitionBy("bucket").orderBy(prob_col))
    ranked = hist.join(F.broadcast(offsets), "bucket").select(
        prob_col, F.bround(at_or_below * F.lit(100.0) / F.lit(n), 0).cast("int").alias("score"))
    minima = {r["score"]: r["min_prob"] for r in ranked.groupBy("score").agg(F.min(prob_col).alias("min_prob")).collect()}
    hist.unpersist()
    cuts: list[float | None] = []
    best = None
    for k in range(100, 0, -1):
        v = minima.get(k)
        if v is not None and (best is None or v < best):
            best = v
        cuts.append(best)
    return list(reversed(cuts))


def apply_scores(df: DataFrame, cutpoints: Sequence[float | None] | None, approve: int, block: int,
                 prob_col: str = "probability") -> DataFrame:
    p = F.col(prob_col)
    if cutpoints is None:
        return df.withColumn("risk_score", score_without_reference(p)).withColumn("status", route_status(F.col("risk_score"), approve, block))
    return df.withColumns({"risk_score": score_from_cutpoints(p, cutpoints), "status": status_from_cutpoints(p, cutpoints, approve, block)})


def decide(outputs: DataFrame, approve: int = DEFAULT_APPROVE_THRESHOLD, block: int = DEFAULT_BLOCK_THRESHOLD,
           platt: tuple[float, float] | None = None) -> DataFrame:
    """One decision per payment: calibrated probability, percentile score among all payments, route."""
    probs = calibrate(ensemble_mean(outputs), platt).select(ID, "probability")
    cuts = reference_cutpoints(probs)
    return apply_scores(probs, cuts, approve, block).select(ID, "probability", "risk_score", "status")


def cutpoints_frame(spark, cutpoints: Sequence[float | None]) -> DataFrame:
    rows = [(k + 1, None if c is None else float(c)) for k, c in enumerate(cutpoints)]
    return spark.createDataFrame(rows, "score int, min_prob double")


def score_against_reference(new_rows: DataFrame, reference: DataFrame, approve: int = DEFAULT_APPROVE_THRESHOLD,
                            block: int = DEFAULT_BLOCK_THRESHOLD) -> DataFrame:
    """Score new probabilities by their percentile among reference probabilities (plain rounding when empty)."""
    has_reference = reference.where(F.col("probability").isNotNull()).limit(1).count() > 0
    cuts = reference_cutpoints(reference) if has_reference else None
    return apply_scores(new_rows, cuts, approve, block)


def labelled_scored_set(decisions: DataFrame, labels: DataFrame) -> DataFrame:
    """Decisions with a non-null probability and a label: the rows every quality metric uses."""
    return decisions.where(F.col("probability").isNotNull()).join(labels, ID, "inner")
