"""Where decisions go wrong, which calibrator suits them, and how far online features stray from those of training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.routing import APPROVE, BLOCK, STATUSES, platt_calibration
from paysift.operators import profile as prof
from paysift.plans import features
from paysift.plans.decisions import NEW_PAYMENTS_START, fit_platt_frame, scored_set
from paysift.session import work_dir
from paysift.sources.schemas import AMOUNT, CARD, ID, TIME
from paysift.sources.tables import load_identity, load_payments_typed

FEW_PAYMENTS = 10
PROFILE_COLUMNS = prof.PROFILE_FEATURES


def _smallest_text(name: str) -> Column:
    text = F.lower(F.btrim(name))
    return F.min(F.when(text != "", text))


def segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes, missed fraud and blocked honest payments, in number and money, by kind of customer."""
    payments = load_payments_typed(spark, data_dir)
    facts = payments.groupBy(ID).agg(_smallest_text("ProductCD").alias("product"), _smallest_text("card4").alias("network"),
                                     F.coalesce(F.min(AMOUNT), F.lit(0.0)).alias("amount"))
    devices = load_identity(spark, data_dir).groupBy(ID).agg(_smallest_text("DeviceType").alias("device"))
    history = features.behaviour_features(spark, data_dir).groupBy(ID).agg(F.min("card1_txn_count_past").alias("past"), F.max(CARD).alias("card"))
    history = history.select(ID, F.when(F.col("card").isNotNull(), F.when(F.col("past") < FEW_PAYMENTS, "few").otherwise("many")).alias("history"))
    rows = scored_set(spark, data_dir).select(ID, "status", "label")
    for part in (facts, devices, history):
        rows = rows.join(part, ID, "left")
    kinds = ("product", "network", "device", "history")
    segment = F.explode(F.array(*[F.struct(F.lit(k).alias("segment_type"), F.coalesce(k, F.lit("unknown")).alias("segment")) for k in kinds]))
    missed, wrong = (F.col("label") == 1) & (F.col("status") == APPROVE), (F.col("label") == 0) & (F.col("status") == BLOCK)
    total = lambda rows_of: F.coalesce(F.sum(F.when(rows_of, F.col("amount"))), F.lit(0.0))
    return rows.select(segment.alias("of"), "status", "label", "amount").groupBy("of.segment_type", "of.segment").agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("label") == 1).alias("frauds"),
        *[(F.count_if(F.col("status") == s) / F.count(F.lit(1))).alias(f"{s.lower()}_share") for s in STATUSES],
        F.count_if(missed).alias("missed_frauds"), total(missed).alias("missed_amount"),
        F.count_if(wrong).alias("blocked_good"), total(wrong).alias("blocked_good_amount"))


def serving_skew(spark: SparkSession, data_dir: str, start: int = features.SCORED_WINDOW_START) -> DataFrame:
    """How the card features that online scoring would look up differ from those that models are trained on.

    The stored profile ends at ``start``; payments from then on are compared.
    """
    rows = features.joined_rows(spark, data_dir)
    stored = prof.card_profile(rows, start)
    defaults = prof.profile_defaults_frame(rows, as_of=start).first().asDict()
    trained = features.feature_table(spark, data_dir).where(F.col(TIME) >= start)
    trained = trained.select(CARD, "DeviceInfo", "P_emaildomain", *[F.col(c).cast("double").alias(f"trained_{c}") for c in PROFILE_COLUMNS])
    both = prof.attach_card_profile(trained, stored, defaults)
    pair = F.explode(F.array(*[F.struct(F.lit(c).alias("feature_name"), F.col(f"trained_{c}").alias("trained"), F.col(c).alias("served"))
                               for c in PROFILE_COLUMNS]))
    found = both.select(pair.alias("pair")).select("pair.*").groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("trained").isNull()).alias("training_nulls"),
        F.count_if(F.col("served").isNull()).alias("serving_nulls"), F.avg("trained").alias("training_mean"),
        F.avg("served").alias("serving_mean"), F.avg(F.abs(F.col("served") - F.col("trained"))).alias("mean_gap"))
    names = spark.createDataFrame([(c,) for c in PROFILE_COLUMNS], "feature_name string")
    counts = ("row_count", "training_nulls", "serving_nulls")
    return names.join(found, "feature_name", "left").select("feature_name", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
                                                            "training_mean", "serving_mean", "mean_gap")


def isotonic_calibrator(rows: DataFrame, path: str):
    """Fit labels by a never-falling function of ``p``, save it to ``path`` and load it from there; None for one label value.

    It adds the column ``isotonic``: on a straight line between neighbouring fitted ``p``, and the nearest one's value outside them.
    """
    from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel

    if rows.select("label").distinct().count() < 2:
        return None
    fit = IsotonicRegression(featuresCol="p", predictionCol="isotonic")
    fit.fit(rows.select("p", F.col("label").cast("double").alias("label"))).write().save(path)
    return IsotonicRegressionModel.load(path)


def compare_calibrators_frame(rows: DataFrame, start: int, path: str) -> DataFrame:
    """Fit calibrators on rows before ``start`` (columns ``p``, ``label`` and ``time``) and compare them on the others."""
    spark = rows.sparkSession
    fitted, tested = rows.where(F.col("time") < start), rows.where(F.col("time") >= start)
    platt = fit_platt_frame(spark, fitted.select(F.col("p").alias("p_raw"), "label"))
    platt.write.parquet(f"{path}/platt")
    a, b, identity, n = spark.read.parquet(f"{path}/platt").select("a", "b", "identity", "n_rows").first()
    isotonic = isotonic_calibrator(fitted, f"{path}/isotonic")
    tested = isotonic.transform(tested) if isotonic else tested.withColumn("isotonic", F.col("p"))
    p = F.col("p")
    values = {"identity": p, "platt": p if identity else platt_calibration(p, a, b), "isotonic": F.col("isotonic")}
    stats = tested.agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("label").cast("double")).alias("rate"),
                       *[F.struct(F.avg((v - F.col("label")) ** 2), F.avg(v)).alias(k) for k, v in values.items()]).first()
    return spark.createDataFrame([(k, n, stats["n"], *stats[k], stats["rate"]) for k in values],
                                 "calibrator string, fit_rows bigint, test_rows bigint, brier double, mean_probability double, fraud_rate double")


def compare_calibrators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Platt and isotonic calibration fitted on earlier payments and compared on later ones; both are saved."""
    clock = load_payments_typed(spark, data_dir).groupBy(ID).agg(F.min(TIME).alias("time"))
    rows = scored_set(spark, data_dir).join(clock, ID).select(F.col("probability").alias("p"), F.col("label").alias("label"), "time")
    path = work_dir(spark, "calibrators")
    rows.write.parquet(f"{path}/rows")
    return compare_calibrators_frame(spark.read.parquet(f"{path}/rows"), NEW_PAYMENTS_START, path)
