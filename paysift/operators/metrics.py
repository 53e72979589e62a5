"""Exact quality metrics of scored, labelled payments and the threshold search.

Ranking metrics (ROC area, average precision) are computed from the
distinct-probability histogram with positive/negative counts, ranked by
``prefix.running_before``; route metrics from the 101-value score histogram.
No row-level global sort and no pairwise comparison is ever materialised.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


from paysift.functions.routing import APPROVE, BLOCK, FLAG, STATUSES
from paysift.operators.prefix import running_before
from paysift.operators.scoring import probability_bucket

APPROVE_RANGE = (5, 90)            # candidate approve thresholds (inclusive)
BLOCK_MAX = 100                    # block thresholds run from approve + 1 to this
KEY_DECIMALS = 12


@dataclass(frozen=True)
class Limits:
    """Business limits and targets of the threshold search (deployed values by default)."""
    min_approve_share: float = 0.50
    min_flag_share: float = 0.10
    min_block_share: float = 0.010
    max_approve_fraud_rate: float = 0.005
    max_fpr_at_block: float = 0.005
    max_flag_share: float = 0.40
    target_approve_share: float = 0.60
    target_flag_share: float = 0.35
    target_block_share: float = 0.015
    default_approve: int = 65
    default_block: int = 98


DEPLOYED_LIMITS = Limits()


def _ratio(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0."""
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def label_histogram(scored: DataFrame, by_score: bool = False) -> DataFrame:
    """Positives and negatives per distinct probability (and risk score), with the counts below it.

    Adds ``pos_below``/``neg_below`` (strictly smaller probability), ``pos_below_at``/``neg_below_at``
    (equal probability) and the set totals ``pos_below_total``/``neg_below_total``.
    """
    keys = ["probability", "risk_score"] if by_score else ["probability"]
    hist = scored.groupBy(*keys).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"))
    return running_before(hist, [], ["probability"], probability_bucket("probability"),
                          {"pos_below": F.col("pos"), "neg_below": F.col("neg")}, totals=True, peers=True)


def _ranking_aggs() -> list[Column]:
    c = F.col
    pos_at_or_above = c("pos_below_total") - c("pos_below")
    at_or_above = pos_at_or_above + c("neg_below_total") - c("neg_below")
    return [
        F.coalesce(F.max("pos_below_total"), F.lit(0)).alias("positives"),
        F.coalesce(F.max("neg_below_total"), F.lit(0)).alias("negatives"),
        F.sum(c("pos") * (c("neg_below") + F.lit(0.5) * c("neg_below_at"))).alias("roc_num"),
        F.sum(F.when(c("pos") > 0, c("pos") * pos_at_or_above / at_or_above)).alias("ap_num"),
        F.sum(c("pos") * F.pow(c("probability") - 1.0, 2) + c("neg") * F.pow(c("probability"), 2)).alias("sq_sum"),
    ]


def _ranking_columns() -> list[Column]:
    p, n = F.col("positives"), F.col("negatives")
    return [
        F.when((p > 0) & (n > 0), F.coalesce(F.col("roc_num"), F.lit(0.0)) / (p * n)).alias("roc_auc"),
        F.when(p > 0, F.coalesce(F.col("ap_num"), F.lit(0.0)) / p).alias("pr_auc"),
        F.when(p + n > 0, F.col("sq_sum") / (p + n)).alias("brier"),
    ]


def ranking_metrics(scored: DataFrame) -> DataFrame:
    """One row: exact tie-aware ROC area, average precision, Brier score and class counts.

    Everything comes from one aggregation over the ranked probability histogram.
    """
    sums = label_histogram(scored).agg(*_ranking_aggs())
    return sums.select(*_ranking_columns(), "positives", "negatives")


def _route_aggs(approve: int, block: int, pos: Column, neg: Column) -> list[Column]:
    s = F.col("risk_score")
    blocked, approved = s > block, s < approve

    def total(cond, x):
        return F.coalesce(F.sum(F.when(cond, x)), F.lit(0)).cast("long")

    return [
        total(~blocked, neg).alias("tn"), total(blocked, neg).alias("fp"),
        total(~blocked, pos).alias("fn"), total(blocked, pos).alias("tp"),
        total(approved, pos + neg).alias("approve_count"),
        total((s >= approve) & (s <= block), pos + neg).alias("flag_count"),
        total(blocked, pos + neg).alias("block_count"),
        total(approved, pos).alias("approve_frauds"),
    ]


def _route_columns() -> list[Column]:
    c = F.col
    n = c("approve_count") + c("flag_count") + c("block_count")
    return [
        "tn", "fp", "fn", "tp",
        _ratio(c("tp"), c("tp") + c("fp")).alias("precision_at_block"),
        _ratio(c("tp"), c("tp") + c("fn")).alias("recall_at_block"),
        _ratio(c("fp"), c("fp") + c("tn")).alias("fpr_at_block"),
        _ratio(c("approve_frauds"), c("approve_count")).alias("approve_fraud_rate"),
        _ratio(c("approve_count"), n).alias("approve_share"),
        _ratio(c("flag_count"), n).alias("flag_share"),
        _ratio(c("block_count"), n).alias("block_share"),
        "approve_count", "flag_count", "block_count"]


def route_quality(scored: DataFrame, approve: int, block: int) -> DataFrame:
    """One row: Block confusion matrix, precision/recall/FPR at Block, approval fraud rate and route shares."""
    y = F.col("label") == 1
    sums = scored.agg(*_route_aggs(approve, block, F.when(y, 1).otherwise(0), F.when(~y, 1).otherwise(0)))
    return sums.select(*_route_columns())


EVALUATE_COLUMNS = ["roc_auc", "pr_auc", "brier", "precision_at_block", "recall_at_block", "fpr_at_block",
                    "approve_fraud_rate", "approve_threshold", "block_threshold", "tn", "fp", "fn", "tp",
                    "approve_count", "flag_count", "block_count"]


def ranking_and_routes(scored: DataFrame, approve: int, block: int) -> DataFrame:
    """One row: ranking metrics and route metrics of one threshold pair.

    Both share one aggregation over the (probability, risk score) histogram.
    """
    hist = label_histogram(scored, by_score=True)
    sums = hist.agg(*_ranking_aggs(), *_route_aggs(approve, block, F.col("pos"), F.col("neg")))
    return sums.select(*_ranking_columns(), *_route_columns(), F.lit(approve).cast("int").alias("approve_threshold"),
                       F.lit(block).cast("int").alias("block_threshold"))


def evaluate_routes(scored: DataFrame, approve: int, block: int) -> DataFrame:
    """The full validation metrics document for one threshold pair, as one row."""
    return ranking_and_routes(scored, approve, block).select(*EVALUATE_COLUMNS)


def threshold_table(spark: SparkSession, scored: DataFrame) -> DataFrame:
    """For t = 0..101: rows and positives with score below t, plus the set totals (102 rows)."""
    hist = scored.groupBy(F.col("risk_score").alias("t")).agg(
        F.count(F.lit(1)).alias("n_t"), F.count(F.when(F.col("label") == 1, 1)).alias("pos_t"))
    grid = spark.range(0, 102).select(F.col("id").cast("int").alias("t"))
    # 102 rows: single ordered windows over them are bounded by construction.
    before = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    joined = grid.join(F.broadcast(hist), "t", "left")
    return joined.select(
        "t", F.coalesce(F.sum("n_t").over(before), F.lit(0)).alias("n_lt"),
        F.coalesce(F.sum("pos_t").over(before), F.lit(0)).alias("pos_lt"),
        F.coalesce(F.sum("n_t").over(everything), F.lit(0)).alias("n"),
        F.coalesce(F.sum("pos_t").over(everything), F.lit(0)).alias("p"))


def threshold_grid(spark: SparkSession, scored: DataFrame, limits: Limits = DEPLOYED_LIMITS) -> DataFrame:
    """Route metrics of every candidate pair: approve in 5..90, block in approve+1..100 (4515 rows)."""
    lo, hi = APPROVE_RANGE
    table = threshold_table(spark, scored)
    pairs = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("approve")) \
        .withColumn("block", F.explode(F.sequence(F.col("approve") + 1, F.lit(BLOCK_MAX))))
    a = table.select(F.col("t").alias("approve"), F.col("n_lt").alias("a_n"), F.col("pos_lt").alias("a_pos"),
                     "n", "p")
    b = table.select((F.col("t") - 1).alias("block"), F.col("n_lt").alias("b_n_le"),
                     F.col("pos_lt").alias("b_pos_le"))
    g = pairs.join(F.broadcast(a), "approve").join(F.broadcast(b), "block")
    c = F.col
    tp = c("p") - c("b_pos_le")
    blocked = c("n") - c("b_n_le")
    fp = blocked - tp
    negatives = c("n") - c("p")
    out = g.select(
        "approve", "block",
        _ratio(c("a_n"), c("n")).alias("approve_share"),
        _ratio(c("n") - c("a_n") - blocked, c("n")).alias("flag_share"),
        _ratio(blocked, c("n")).alias("block_share"),
        _ratio(c("a_pos"), c("a_n")).alias("approve_fraud_rate"),
        _ratio(fp, negatives).alias("fpr_at_block"),
        _ratio(tp, blocked).alias("precision_at_block"),
        _ratio(tp, c("p")).alias("recall_at_block"))
    eligible = ((c("approve_share") >= limits.min_approve_share) & (c("flag_share") >= limits.min_flag_share)
                & (c("block_share") >= limits.min_block_share))
    strict = (eligible & (c("approve_fraud_rate") <= limits.max_approve_fraud_rate)
              & (c("fpr_at_block") <= limits.max_fpr_at_block) & (c("flag_share") <= limits.max_flag_share))
    return out.withColumns({"eligible": eligible, "strict": strict})


def _key(x: Column) -> Column:
    return F.bround(x, KEY_DECIMALS)


def optimize_thresholds(spark: SparkSession, grid: DataFrame, limits: Limits = DEPLOYED_LIMITS) -> DataFrame:
    """Constrained lexicographic choice of (approve, block): strict pool, else eligible, else defaults."""
    c = F.col
    lim = limits
    keys = [
        _key(F.greatest(F.lit(0.0), c("approve_fraud_rate") - lim.max_approve_fraud_rate)),
        _key(F.greatest(F.lit(0.0), c("fpr_at_block") - lim.max_fpr_at_block)),
        _key(F.greatest(F.lit(0.0), c("flag_share") - lim.max_flag_share)),
        _key(F.greatest(F.lit(0.0), F.lit(lim.target_block_share) - c("block_share"))),
        _key(F.abs(c("approve_share") - lim.target_approve_share) + F.abs(c("flag_share") - lim.target_flag_share)
             + F.abs(c("block_share") - lim.target_block_share)),
        _key(-c("precision_at_block")),
        _key(-c("recall_at_block")),
        (F.abs(c("approve") - lim.default_approve) + F.abs(c("block") - lim.default_block)).cast("double"),
    ]
    pool_rank = F.when(c("strict"), 0).when(c("eligible"), 1)
    cand = grid.withColumn("pool_rank", pool_rank).where(c("pool_rank").isNotNull()) \
        .select("approve", "block", "pool_rank", *[k.alias(f"k{i}") for i, k in enumerate(keys)])
    default = spark.createDataFrame([(lim.default_approve, lim.default_block, 2) + (0.0,) * len(keys)],
                                    cand.schema)
    best = cand.unionByName(default).orderBy("pool_rank", *[f"k{i}" for i in range(len(keys))], "approve",
                                             "block").limit(1)
    return best.select(c("approve").cast("int").alias("approve_threshold"),
                       c("block").cast("int").alias("block_threshold"),
                       F.element_at(F.array(F.lit("strict"), F.lit("relaxed"), F.lit("default")),
                                    c("pool_rank") + 1).alias("pool"))


METRIC_ROWS = (
    [("metrics", m) for m in ("roc_auc", "pr_auc", "brier", "precision_at_block", "recall_at_block",
                              "fpr_at_block", "approve_fraud_rate")]
    + [("thresholds", "approve_threshold"), ("thresholds", "block_threshold")]
    + [("confusion", m) for m in ("tn", "fp", "fn", "tp")]
    + [("routes", APPROVE), ("routes", FLAG), ("routes", BLOCK)]
)
_ROUTE_COUNT = {APPROVE: "approve_count", FLAG: "flag_count", BLOCK: "block_count"}


def metrics_long_table(evaluation: DataFrame) -> DataFrame:
    """The evaluation row as (section, metric, value) rows, values rounded half-even to 6 decimals."""
    entries = []
    for section, metric in METRIC_ROWS:
        source = _ROUTE_COUNT.get(metric, metric) if section == "routes" else metric
        entries.append(F.struct(F.lit(section).alias("section"), F.lit(metric).alias("metric"),
                                F.bround(F.col(source).cast("double"), 6).alias("value")))
    return evaluation.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def approx_roc_auc(scored: DataFrame, bins: int = 1000, accuracy: int = 10000) -> DataFrame:
    """ROC area from a histogram over quantile bins; pairs inside a bin count one half.

    Bin edges are approximate quantiles, so each bin holds about 1/bins of the
    rows and the error is at most about half a bin's share of negatives.
    """
    from pyspark.ml.feature import Bucketizer

    qs = [i / bins for i in range(1, bins)]
    edges_row = scored.agg(F.percentile_approx("probability", qs, accuracy).alias("e")).first()
    edges = sorted(set(edges_row["e"] or []))
    splits = [float("-inf")] + [float(e) for e in edges] + [float("inf")]
    binned = Bucketizer(splits=splits, inputCol="probability", outputCol="bin",
                        handleInvalid="keep").transform(scored.select("probability", "label"))
    hist = binned.groupBy("bin").agg(F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
                                     F.count(F.when(F.col("label") != 1, 1)).alias("neg"))
    # At most ``bins`` + 1 rows: one ordered window is bounded by construction.
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    num = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("num"),
                     F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    return num.select(F.when((p > 0) & (n > 0), F.col("num") / (p * n)).alias("roc_auc"),
                      p.cast("long").alias("positives"), n.cast("long").alias("negatives"))


def route_distribution(spark: SparkSession, decisions: DataFrame) -> DataFrame:
    """Payments per route, all three routes always present; share of all payments."""
    counts = decisions.groupBy("status").agg(F.count(F.lit(1)).alias("payments"))
    routes = spark.createDataFrame([(s, i) for i, s in enumerate(STATUSES)], "status string, ord int")
    j = routes.join(F.broadcast(counts), "status", "left")
    payments = F.coalesce(F.col("payments"), F.lit(0)).cast("long")
    # Three rows: a window over all of them is bounded.
    total = F.sum(payments).over(Window.partitionBy())
    return j.orderBy("ord").select("status", payments.alias("payments"), _ratio(payments, total).alias("share"))


