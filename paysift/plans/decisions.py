"""Decision jobs over model outputs: probabilities, percentile scores, routes and their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions.routing import DEFAULT_APPROVE_THRESHOLD as APPROVE_T
from paysift.functions.routing import DEFAULT_BLOCK_THRESHOLD as BLOCK_T
from paysift.functions.routing import STATUSES
from paysift.operators import metrics as met
from paysift.operators import scoring as sc
from paysift.plans.features import labelled_payments_frame
from paysift.sources.schemas import ID, TIME
from paysift.sources.tables import load_payments_typed, read_table

# Example Platt coefficients for the calibration job (any pair works).
EXAMPLE_PLATT = (5.0, -3.0)
# Clock value splitting the reference period from later payments to score.
NEW_PAYMENTS_START = 13452480


def model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_outputs")


def decisions_frame(spark: SparkSession, data_dir: str, approve: int = APPROVE_T, block: int = BLOCK_T) -> DataFrame:
    return sc.decide(model_outputs(spark, data_dir), approve, block)


def scored_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decided payments with a probability and a label."""
    labels = labelled_payments_frame(load_payments_typed(spark, data_dir))
    return sc.labelled_scored_set(decisions_frame(spark, data_dir), labels)


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean raw model probability per payment over models with a value."""
    return sc.ensemble_mean(model_outputs(spark, data_dir))


_OUTPUTS_SQL = """
o AS (SELECT DISTINCT TransactionID, model_name,
             CASE WHEN (NOT isfinite(raw_prob) AND NOT isinf(raw_prob)) THEN NULL ELSE raw_prob END AS p FROM model_outputs),
e AS (SELECT TransactionID, avg(p) AS p_raw, CAST(count(p) AS INTEGER) AS n_models
      FROM o GROUP BY TransactionID)"""

ENSEMBLE_MEAN_SQL = f"WITH {_OUTPUTS_SQL} SELECT TransactionID, p_raw, n_models FROM e"


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt-calibrated probability per payment with example coefficients."""
    return sc.calibrate(ensemble_mean(spark, data_dir), EXAMPLE_PLATT).select(ID, "probability")


CALIBRATE_PROBABILITIES_SQL = f"""
WITH {_OUTPUTS_SQL}
SELECT TransactionID,
       CASE WHEN p_raw IS NOT NULL THEN
         round_even(least(greatest(1.0::DOUBLE / (1.0 + exp(-({EXAMPLE_PLATT[0]} * p_raw + ({EXAMPLE_PLATT[1]})))), 0),
                          1), 9) END AS probability
FROM e
"""


def decide_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability, percentile risk score and route for every payment with model outputs."""
    return decisions_frame(spark, data_dir)


_DECISIONS_SQL = f"""
{_OUTPUTS_SQL},
d AS (SELECT TransactionID, CASE WHEN p_raw IS NOT NULL THEN round_even(least(greatest(p_raw, 0), 1), 9) END AS probability FROM e),
r AS (SELECT probability, count(*) AS c FROM d WHERE probability IS NOT NULL GROUP BY probability),
cum AS (SELECT probability, sum(c) OVER (ORDER BY probability) AS le FROM r),
tot AS (SELECT count(*) AS n FROM d WHERE probability IS NOT NULL),
dec AS (
  SELECT d.TransactionID, d.probability,
         CAST(CASE WHEN d.probability IS NULL THEN 100
                   ELSE least(greatest(round_even(100.0::DOUBLE * cum.le / tot.n, 0), 0), 100) END AS INTEGER)
           AS risk_score
  FROM d LEFT JOIN cum ON d.probability = cum.probability CROSS JOIN tot),
decided AS (
  SELECT *, CASE WHEN risk_score < {APPROVE_T} THEN 'Approve' WHEN risk_score > {BLOCK_T} THEN 'Block'
                 ELSE 'Flag' END AS status FROM dec)"""

DECIDE_PAYMENTS_SQL = f"WITH {_DECISIONS_SQL} SELECT TransactionID, probability, risk_score, status FROM decided"


def score_cutpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 cut-points that compact the score reference."""
    probs = sc.calibrate(ensemble_mean(spark, data_dir)).select("probability")
    return sc.cutpoints_frame(spark, sc.reference_cutpoints(probs))


SCORE_CUTPOINTS_SQL = f"""
WITH {_DECISIONS_SQL}, k AS (SELECT range AS score FROM range(1, 101))
SELECT CAST(k.score AS INTEGER) AS score,
       (SELECT min(probability) FROM decided WHERE probability IS NOT NULL AND risk_score >= k.score) AS min_prob
FROM k
"""


def score_new_probabilities(spark: SparkSession, data_dir: str, start: int = NEW_PAYMENTS_START) -> DataFrame:
    """Later payments scored against the reference period's probabilities."""
    probs = sc.calibrate(ensemble_mean(spark, data_dir)).select(ID, "probability")
    clock = load_payments_typed(spark, data_dir).groupBy(ID).agg(F.min(TIME).alias(TIME))
    rows = probs.join(clock, ID, "inner")
    reference = rows.where(F.col(TIME) < start).select("probability")
    new_rows = rows.where(F.col(TIME) >= start)
    return sc.score_against_reference(new_rows, reference).select(ID, "probability", "risk_score", "status")


SCORE_NEW_PROBABILITIES_SQL = f"""
WITH {_OUTPUTS_SQL},
d AS (SELECT TransactionID, CASE WHEN p_raw IS NOT NULL THEN round_even(least(greatest(p_raw, 0), 1), 9) END AS probability FROM e),
t AS (SELECT TransactionID, min(TransactionDT) AS dt FROM payments GROUP BY TransactionID),
x AS (SELECT d.*, t.dt FROM d JOIN t USING (TransactionID)),
ref AS (SELECT probability FROM x WHERE dt < {NEW_PAYMENTS_START} AND probability IS NOT NULL),
nref AS (SELECT count(*) AS n FROM ref),
s AS (
  SELECT x.TransactionID, x.probability,
    CAST(CASE WHEN x.probability IS NULL THEN 100
              WHEN (SELECT n FROM nref) = 0 THEN least(greatest(round_even(100 * x.probability, 0), 0), 100)
              ELSE least(greatest(round_even(100.0::DOUBLE * (SELECT count(*) FROM ref WHERE ref.probability <= x.probability)
                                             / (SELECT n FROM nref), 0), 0), 100) END AS INTEGER) AS risk_score
  FROM x WHERE x.dt >= {NEW_PAYMENTS_START})
SELECT *, CASE WHEN risk_score < {APPROVE_T} THEN 'Approve' WHEN risk_score > {BLOCK_T} THEN 'Block'
               ELSE 'Flag' END AS status FROM s
"""


def route_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments per route (all three routes) and their shares."""
    return met.route_distribution(spark, decisions_frame(spark, data_dir))


ROUTE_DISTRIBUTION_SQL = f"""
WITH {_DECISIONS_SQL},
routes AS (SELECT * FROM (VALUES ('Approve'), ('Flag'), ('Block')) v(status)),
c AS (SELECT status, count(*) AS n FROM decided GROUP BY status)
SELECT routes.status, coalesce(c.n, 0) AS payments,
       CASE WHEN (SELECT count(*) FROM decided) > 0 THEN coalesce(c.n, 0) / (SELECT count(*) FROM decided)::DOUBLE
            ELSE 0.0 END AS share
FROM routes LEFT JOIN c USING (status)
"""

_SCORED_SQL = f"""
{_DECISIONS_SQL},
lab AS (SELECT TransactionID, max(isFraud) AS label FROM payments WHERE isFraud IS NOT NULL GROUP BY TransactionID),
s AS (SELECT decided.*, lab.label FROM decided JOIN lab USING (TransactionID) WHERE probability IS NOT NULL)"""


def route_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block confusion matrix, Block precision/recall/FPR, approval fraud rate and route shares."""
    return met.route_quality(scored_set(spark, data_dir), APPROVE_T, BLOCK_T).drop(
        "approve_count", "flag_count", "block_count")


_ROUTE_QUALITY_BODY = f"""
q AS (SELECT
  count(*) FILTER (WHERE risk_score <= {BLOCK_T} AND label = 0) AS tn,
  count(*) FILTER (WHERE risk_score > {BLOCK_T} AND label = 0) AS fp,
  count(*) FILTER (WHERE risk_score <= {BLOCK_T} AND label = 1) AS fn,
  count(*) FILTER (WHERE risk_score > {BLOCK_T} AND label = 1) AS tp,
  count(*) FILTER (WHERE risk_score < {APPROVE_T}) AS na,
  count(*) FILTER (WHERE risk_score >= {APPROVE_T} AND risk_score <= {BLOCK_T}) AS nf,
  count(*) FILTER (WHERE risk_score > {BLOCK_T}) AS nb,
  count(*) FILTER (WHERE risk_score < {APPROVE_T} AND label = 1) AS af,
  count(*) AS n FROM s),
rq AS (SELECT tn, fp, fn, tp,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0.0 END AS precision_at_block,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0.0 END AS recall_at_block,
  CASE WHEN fp + tn > 0 THEN fp / (fp + tn)::DOUBLE ELSE 0.0 END AS fpr_at_block,
  CASE WHEN na > 0 THEN af / na::DOUBLE ELSE 0.0 END AS approve_fraud_rate,
  CASE WHEN n > 0 THEN na / n::DOUBLE ELSE 0.0 END AS approve_share,
  CASE WHEN n > 0 THEN nf / n::DOUBLE ELSE 0.0 END AS flag_share,
  CASE WHEN n > 0 THEN nb / n::DOUBLE ELSE 0.0 END AS block_share,
  na AS approve_count, nf AS flag_count, nb AS block_count FROM q)"""

ROUTE_QUALITY_SQL = f"""
WITH {_SCORED_SQL}, {_ROUTE_QUALITY_BODY}
SELECT tn, fp, fn, tp, precision_at_block, recall_at_block, fpr_at_block, approve_fraud_rate,
       approve_share, flag_share, block_share FROM rq
"""


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.ranking_metrics(scored_set(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact tie-aware ROC area of the decision probabilities with class counts."""
    return _ranking(spark, data_dir).select("roc_auc", "positives", "negatives")


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step-wise PR area) of the decision probabilities."""
    return _ranking(spark, data_dir).select("pr_auc")


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared difference between decision probability and label."""
    return _ranking(spark, data_dir).select("brier")


# Pairwise definition of the ROC area, independent of the histogram method.
_RANKING_BODY = """
pos AS (SELECT probability FROM s WHERE label = 1),
neg AS (SELECT probability FROM s WHERE label = 0),
hp AS (SELECT probability, count(*) AS c FROM pos GROUP BY probability),
hn AS (SELECT probability, count(*) AS c FROM neg GROUP BY probability),
pairs AS (SELECT sum(hp.c * hn.c * CASE WHEN hp.probability > hn.probability THEN 1.0
                                       WHEN hp.probability = hn.probability THEN 0.5 ELSE 0.0 END) AS w
          FROM hp, hn),
cnt AS (SELECT (SELECT count(*) FROM pos) AS positives, (SELECT count(*) FROM neg) AS negatives),
th AS (SELECT probability, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS tp_t, count(*) AS n_t
       FROM s GROUP BY probability),
cu AS (SELECT probability, tp_t, sum(tp_t) OVER (ORDER BY probability DESC) AS tp,
              sum(n_t) OVER (ORDER BY probability DESC) AS k FROM th),
ap AS (SELECT sum(tp_t * (tp / k::DOUBLE)) AS a FROM cu),
rk AS (SELECT CASE WHEN positives > 0 AND negatives > 0 THEN (SELECT w FROM pairs) / (positives * negatives) END
                AS roc_auc,
              CASE WHEN positives > 0 THEN (SELECT a FROM ap) / positives END AS pr_auc,
              (SELECT avg(power(probability - label, 2)) FROM s) AS brier,
              positives, negatives FROM cnt)"""

ROC_AUC_SQL = f"WITH {_SCORED_SQL}, {_RANKING_BODY} SELECT roc_auc, positives, negatives FROM rk"
PR_AUC_SQL = f"WITH {_SCORED_SQL}, {_RANKING_BODY} SELECT pr_auc FROM rk"
BRIER_SCORE_SQL = f"WITH {_SCORED_SQL}, {_RANKING_BODY} SELECT brier FROM rk"


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from a quantile-binned histogram, for very large scored sets."""
    return met.approx_roc_auc(scored_set(spark, data_dir))


def evaluate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full validation metrics document for the deployed threshold pair."""
    return met.evaluate_routes(scored_set(spark, data_dir), APPROVE_T, BLOCK_T)


EVALUATE_ROUTES_SQL = f"""
WITH {_SCORED_SQL}, {_RANKING_BODY}, {_ROUTE_QUALITY_BODY}
SELECT roc_auc, pr_auc, brier, precision_at_block, recall_at_block, fpr_at_block, approve_fraud_rate,
       {APPROVE_T} AS approve_threshold, {BLOCK_T} AS block_threshold, tn, fp, fn, tp,
       approve_count, flag_count, block_count
FROM rk, rq
"""


def threshold_grid_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route metrics of every candidate (approve, block) pair."""
    return met.threshold_grid(spark, scored_set(spark, data_dir))


THRESHOLD_GRID_METRICS_SQL = f"""
WITH {_SCORED_SQL},
pairs AS (SELECT a.range AS approve, b.range AS block FROM range(5, 91) a, range(6, 101) b WHERE b.range > a.range),
g AS (SELECT approve, block,
        count(s.TransactionID) AS n,
        count(*) FILTER (WHERE risk_score < approve) AS na,
        count(*) FILTER (WHERE risk_score < approve AND label = 1) AS af,
        count(*) FILTER (WHERE risk_score >= approve AND risk_score <= block) AS nf,
        count(*) FILTER (WHERE risk_score > block) AS nb,
        count(*) FILTER (WHERE risk_score > block AND label = 1) AS tp,
        count(*) FILTER (WHERE risk_score > block AND label = 0) AS fp,
        count(*) FILTER (WHERE label = 1) AS p, count(*) FILTER (WHERE label = 0) AS neg
      FROM pairs LEFT JOIN s ON TRUE GROUP BY approve, block),
m AS (SELECT CAST(approve AS INTEGER) AS approve, CAST(block AS INTEGER) AS block,
        CASE WHEN n > 0 THEN na / n::DOUBLE ELSE 0.0 END AS approve_share,
        CASE WHEN n > 0 THEN nf / n::DOUBLE ELSE 0.0 END AS flag_share,
        CASE WHEN n > 0 THEN nb / n::DOUBLE ELSE 0.0 END AS block_share,
        CASE WHEN na > 0 THEN af / na::DOUBLE ELSE 0.0 END AS approve_fraud_rate,
        CASE WHEN neg > 0 THEN fp / neg::DOUBLE ELSE 0.0 END AS fpr_at_block,
        CASE WHEN nb > 0 THEN tp / nb::DOUBLE ELSE 0.0 END AS precision_at_block,
        CASE WHEN p > 0 THEN tp / p::DOUBLE ELSE 0.0 END AS recall_at_block FROM g)
SELECT *, approve_share >= 0.50 AND flag_share >= 0.10 AND block_share >= 0.010 AS eligible,
       approve_share >= 0.50 AND flag_share >= 0.10 AND block_share >= 0.010 AND approve_fraud_rate <= 0.005
       AND fpr_at_block <= 0.005 AND flag_share <= 0.40 AS strict
FROM m
"""


def optimize_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The threshold pair chosen by the constrained lexicographic search."""
    return met.optimize_thresholds(spark, threshold_grid_metrics(spark, data_dir))


OPTIMIZE_THRESHOLDS_SQL = f"""
WITH grid AS ({THRESHOLD_GRID_METRICS_SQL.strip()}),
cand AS (
  SELECT approve, block, CASE WHEN strict THEN 0 WHEN eligible THEN 1 END AS pool_rank,
    round_even(greatest(0, approve_fraud_rate - 0.005), 12) AS k0,
    round_even(greatest(0, fpr_at_block - 0.005), 12) AS k1,
    round_even(greatest(0, flag_share - 0.40), 12) AS k2,
    round_even(greatest(0, 0.015 - block_share), 12) AS k3,
    round_even(abs(approve_share - 0.60) + abs(flag_share - 0.35) + abs(block_share - 0.015), 12) AS k4,
    round_even(-precision_at_block, 12) AS k5, round_even(-recall_at_block, 12) AS k6,
    abs(approve - 65) + abs(block - 98) AS k7
  FROM grid WHERE eligible),
allc AS (SELECT * FROM cand UNION ALL SELECT 65, 98, 2, 0, 0, 0, 0, 0, 0, 0, 0)
SELECT CAST(approve AS INTEGER) AS approve_threshold, CAST(block AS INTEGER) AS block_threshold,
       CASE pool_rank WHEN 0 THEN 'strict' WHEN 1 THEN 'relaxed' ELSE 'default' END AS pool
FROM allc ORDER BY pool_rank, k0, k1, k2, k3, k4, k5, k6, k7, approve, block LIMIT 1
"""


def metrics_long_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics document as (section, metric, value) rows."""
    return met.metrics_long_table(evaluate_routes(spark, data_dir))


def find_representative_cases_frame(spark: SparkSession, decisions: DataFrame, approve: int = APPROVE_T,
                                    block: int = BLOCK_T) -> DataFrame:
    """One case per route: lowest-score Approve, Flag nearest the threshold midpoint, highest-score Block."""
    mid = (approve + block) / 2.0
    s = F.col("risk_score")
    key = (F.when(F.col("status") == "Approve", s.cast("double"))
           .when(F.col("status") == "Flag", F.abs(s - F.lit(mid)))
           .otherwise(-s.cast("double")))
    per = decisions.groupBy("status").agg(
        F.count(F.lit(1)).alias("route_count"),
        F.min(F.struct(key.alias("k"), F.col(ID).alias("id"), s.alias("score"),
                       F.col("probability").alias("p"))).alias("best"))
    routes = spark.createDataFrame([(st, i) for i, st in enumerate(STATUSES)], "status string, ord int")
    j = routes.join(F.broadcast(per), "status", "left")
    return j.orderBy("ord").select(
        "status", F.coalesce(F.col("route_count"), F.lit(0)).cast("long").alias("route_count"),
        F.col("best.id").alias(ID), F.col("best.score").alias("risk_score"),
        F.col("best.p").alias("probability"))


def find_representative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative payment per route with route counts."""
    return find_representative_cases_frame(spark, decisions_frame(spark, data_dir))


FIND_REPRESENTATIVE_CASES_SQL = f"""
WITH {_DECISIONS_SQL},
routes AS (SELECT * FROM (VALUES ('Approve'), ('Flag'), ('Block')) v(status)),
k AS (SELECT *, CASE status WHEN 'Approve' THEN risk_score WHEN 'Flag' THEN abs(risk_score - 80.5)
                ELSE -risk_score END AS key FROM decided),
b AS (SELECT status, count(*) OVER (PARTITION BY status) AS route_count, TransactionID, risk_score, probability,
             row_number() OVER (PARTITION BY status ORDER BY key, TransactionID) AS rn FROM k)
SELECT routes.status, coalesce(b.route_count, 0) AS route_count, b.TransactionID, b.risk_score, b.probability
FROM routes LEFT JOIN b ON routes.status = b.status AND b.rn = 1
"""


def latest_decisions_frame(decisions: DataFrame, payments: DataFrame, k: int = 8) -> DataFrame:
    """The k newest decided payments (top-k per partition, then a k-row merge)."""
    clock = payments.groupBy(ID).agg(F.min(TIME).alias(TIME))
    top = decisions.join(clock, ID, "inner").orderBy(F.col(TIME).desc(), F.col(ID).desc()).limit(k)
    # At most k rows remain: numbering them in one window is bounded.
    w = Window.orderBy(F.col(TIME).desc(), F.col(ID).desc())
    return top.select(F.row_number().over(w).cast("int").alias("board_rank"), ID, TIME, "status", "risk_score",
                      "probability")


def latest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight newest decided payments for the decision board."""
    return latest_decisions_frame(decisions_frame(spark, data_dir), load_payments_typed(spark, data_dir))


LATEST_DECISIONS_SQL = f"""
WITH {_DECISIONS_SQL},
t AS (SELECT TransactionID, min(TransactionDT) AS TransactionDT FROM payments GROUP BY TransactionID)
SELECT CAST(row_number() OVER (ORDER BY t.TransactionDT DESC, decided.TransactionID DESC) AS INTEGER) AS board_rank,
       decided.TransactionID, t.TransactionDT, status, risk_score, probability
FROM decided JOIN t USING (TransactionID)
ORDER BY t.TransactionDT DESC, decided.TransactionID DESC LIMIT 8
"""


def fit_platt_frame(spark: SparkSession, rows: DataFrame, tol: float = 1e-12, max_iter: int = 500) -> DataFrame:
    """Platt coefficients: minimise 0.5 a^2 + sum of log-loss of sigmoid(a p + b); b is not penalised.

    Spark's logistic regression averages the loss, so the per-row L2 strength
    is 1 / n. With a single label value the calibration is the identity.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.classification import LogisticRegression

    stats = rows.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("k")).first()
    n, k = stats["n"], stats["k"]
    if n == 0 or k < 2:
        return spark.createDataFrame([(None, None, True, int(n))], "a double, b double, identity boolean, n_rows bigint")
    data = VectorAssembler(inputCols=["p_raw"], outputCol="features").transform(rows) \
        .select("features", F.col("label").cast("double").alias("label"))
    lr = LogisticRegression(regParam=1.0 / n, elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            tol=tol, maxIter=max_iter)
    model = lr.fit(data)
    return spark.createDataFrame([(float(model.coefficients[0]), float(model.intercept), False, int(n))],
                                 "a double, b double, identity boolean, n_rows bigint")


def platt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = labelled_payments_frame(load_payments_typed(spark, data_dir))
    return ensemble_mean(spark, data_dir).where(F.col("p_raw").isNotNull()).join(labels, ID, "inner")


def fit_platt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt coefficients fitted on labelled payments' ensemble probabilities."""
    return fit_platt_frame(spark, platt_rows(spark, data_dir))
