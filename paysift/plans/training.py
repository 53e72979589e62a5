"""Training job: split, encode, fit, calibrate, score, choose thresholds, evaluate, save a model bundle.

A bundle is a folder:

``manifest.json``      feature kinds, Platt coefficients, score cut-points, thresholds, defaults, metrics
``encoder/``           ordinal codes per categorical feature (Parquet)
``model_a/``, ``model_b/``  tables of trees
``feature_importance/``, ``card_profile/``, ``profile_defaults/``, ``training_summary/``, ``metrics_long/``
``metrics.json``, ``metrics_report.md``, ``leakage_check.*``

Bundles, encoded rows and single models are kept under the session's shared checkpoint folder, one per state of the
input tables and settings, so that jobs load what was trained before.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import boosting as bst
from paysift.operators import encode as enc
from paysift.operators import metrics as met
from paysift.operators import models as mdl
from paysift.operators import profile as prof
from paysift.operators import scoring as sc
from paysift.operators.split import class_weight, row_weights, time_split, training_summary
from paysift.plans.features import feature_table, joined_rows, leakage_check_frame
from paysift.session import ensure_checkpoint_dir, work_dir
from paysift.sources import schemas, sinks
from paysift.sources.schemas import DEVICE, ID, LABEL
from paysift.sources.tables import content_key, table_path

BUNDLE_FORMAT = 3
DEGREE_FEATURES = ("card1_device_degree", "card1_email_degree")
# The split orders rows by (time, id) and numbers exact ties by a hash of the raw joined columns.
# Rows of one payment can differ in label and device; these order them repeatably.
TIE_COLUMNS = [LABEL, DEVICE]


@dataclass(frozen=True)
class Variant:
    """What a training run uses: graph degrees, class weights, and which boosters."""
    name: str
    use_graph: bool = True
    weighted: bool = True
    weighting: str = "scale_pos_weight"
    boosters: tuple[str, ...] = ("a", "b")
    trees_a: int = mdl.BOOSTER_A.trees
    trees_b: int = mdl.BOOSTER_B.trees


FULL = Variant("full_graph_plus_ensemble")
ABLATIONS = (
    Variant("baseline_no_graph_no_balance", use_graph=False, weighted=False, boosters=("a",)),
    Variant("plus_imbalance_no_graph", use_graph=False, weighted=True, boosters=("a",)),
    FULL,
)


@dataclass
class Bundle:
    path: str
    numeric: list[str]
    categorical: list[str]
    encoder: DataFrame
    models: dict[str, object]
    platt: tuple[float, float] | None
    cutpoints: list[float | None]
    thresholds: tuple[int, int]
    defaults: dict[str, float | None]
    profile: DataFrame
    importance: DataFrame
    manifest: dict = field(default_factory=dict)


def _registry_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/paysift-bundles"


def _inputs_key(spark: SparkSession, data_dir: str, settings: str = "") -> str:
    """Changes with the format, the settings and the files of the input tables."""
    content = content_key(spark, *[table_path(data_dir, t) for t in ("payments", "payment_identity")])
    return hashlib.sha1(f"{BUNDLE_FORMAT}|{data_dir.rstrip('/')}|{content}|{settings}".encode()).hexdigest()[:16]


def _made_once(spark: SparkSession, name: str, marker: str, make: Callable[[str], None]) -> str:
    """The folder ``name-*`` of the shared folder that holds ``marker``; ``make`` fills a new one if there is none.

    Unfinished folders of interrupted runs are left alone.
    """
    prefix = f"{_registry_root(spark)}/{name}"
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{prefix}-*/{marker}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    if found:
        return min(str(f.getPath().getParent().toString()) for f in found)
    path = f"{prefix}-{uuid.uuid4().hex[:8]}"
    make(path)
    return path


def shared_split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled feature rows with their split, written once per state of the inputs and shared by every variant.

    Writing the table cuts the lineage of the feature plan and guarantees all
    variants train and validate on exactly the same rows.
    """
    rows = lambda path: sinks.write_table(time_split(labelled_feature_rows(spark, data_dir), tiebreak_cols=TIE_COLUMNS), path)
    return spark.read.parquet(_made_once(spark, f"split-rows-{_inputs_key(spark, data_dir)}", "_SUCCESS", rows))


def labelled_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-table rows with a label (each row as it is)."""
    return feature_table(spark, data_dir).where(F.col(LABEL).isNotNull())


def prepare_model_input(split: DataFrame, out: str) -> dict:
    """Impute and encode rows that carry their ``split``; the encoder learns from the train rows.

    Writes ``encoder``, the encoded ``rows`` and ``info.json``, which lists the features, their kinds and the row counts.
    """
    spark = split.sparkSession
    numeric, categorical = enc.column_kinds(split.drop("split").schema)
    imputed = enc.impute(split, numeric, categorical)
    sinks.write_table(enc.fit_ordinal_encoder(imputed.where(F.col("split") == "train"), categorical), f"{out}/encoder")
    encoded = enc.apply_ordinal_encoder(imputed, spark.read.parquet(f"{out}/encoder"), categorical)
    sinks.write_table(encoded.select(ID, "split", F.col(LABEL).cast("double").alias("label"),
                                     enc.feature_array(numeric, categorical).alias("features")), f"{out}/rows")
    counts = {(r["split"], r["label"]): r["n"] for r in spark.read.parquet(f"{out}/rows").groupBy("split", "label")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = class_weight(spark.createDataFrame([(int(label), n) for (s, label), n in counts.items() if s == "train"],
                                                "label int, n bigint"), "label", "n").first()
    info = {"numeric": numeric, "categorical": categorical, **weight.asDict(),
            "split_counts": {s: sum(n for (of, _), n in counts.items() if of == s) for s in ("train", "calib", "valid")}}
    sinks.write_json_doc(spark, f"{out}/info.json", info)
    return info


def model_input(spark: SparkSession, data_dir: str, use_graph: bool = True) -> str:
    """The folder with the encoded labelled rows of ``data_dir``, made once; card degrees are null without the graph."""
    def make(path: str) -> None:
        rows = shared_split_rows(spark, data_dir)
        if not use_graph:
            rows = rows.withColumns({c: F.lit(None).cast("long") for c in DEGREE_FEATURES})
        prepare_model_input(rows, path)

    key = _inputs_key(spark, data_dir, f"{use_graph}")
    return _made_once(spark, f"model-input-{key}", "info.json", make)


def fit_booster(spark: SparkSession, source: str, out: str, name: str, params: bst.BoostingParams, weighted: bool = True,
                weighting: str = "scale_pos_weight") -> tuple[bst.TreeModel, list[float]]:
    """Fit one booster on the encoded rows in ``source`` and save it as ``out/model_<name>``.

    Returns the model and the calibration rows' log-loss after each tree. Booster ``b`` keeps the trees up to the lowest
    one; for booster ``a`` the losses are only recorded.
    """
    info = sinks.read_json_doc(spark, f"{source}/info.json")
    rows = spark.read.parquet(f"{source}/rows")
    positive, negative = row_weights(info, weighting if weighted else "none")
    train = rows.where(F.col("split") == "train").withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(positive)).otherwise(F.lit(negative)))
    grown = f"{out}/trees_{name}"
    sinks.write_table(bst.fit_trees(train, params, info["split_counts"]["train"], order=ID), grown)
    model = bst.read_trees(spark.read.parquet(grown))
    losses = bst.losses_by_trees(model, rows.where(F.col("split") == "calib"))
    if name == "b" and losses:
        model = model.first(losses.index(min(losses)) + 1)
    sinks.write_table(spark.read.parquet(grown).where(F.col("tree") < model.trees), f"{out}/model_{name}")
    return model, losses


def _ensemble(models: dict[str, object], df: DataFrame) -> DataFrame:
    """Add each model's probability and their mean, ``p_raw``."""
    out = df.withColumns({f"p_{key}": mdl.probability(model) for key, model in models.items()})
    return out.withColumn("p_raw", sum(F.col(f"p_{key}") for key in models) / F.lit(float(len(models))))


def _fit_platt(spark: SparkSession, calib: DataFrame) -> tuple[float, float] | None:
    from paysift.plans.decisions import fit_platt_frame

    row = fit_platt_frame(spark, calib.select("p_raw", "label")).first()
    return None if row["identity"] else (row["a"], row["b"])


def train_variant(spark: SparkSession, source: str, out: str, variant: Variant = FULL) -> dict:
    """Fit the variant's models on the encoded rows in ``source`` and write them to ``out``; returns the manifest."""
    info = sinks.read_json_doc(spark, f"{source}/info.json")
    data = spark.read.parquet(f"{source}/rows")
    params = {"a": replace(mdl.BOOSTER_A, trees=variant.trees_a), "b": replace(mdl.BOOSTER_B, trees=variant.trees_b)}
    # Each fit keeps few cores busy: independent ones run side by side.
    with ThreadPoolExecutor(max_workers=len(variant.boosters)) as pool:
        fits = {k: pool.submit(fit_booster, spark, source, out, k, params[k], variant.weighted or k == "b", variant.weighting)
                for k in variant.boosters}
        fits = {k: f.result() for k, f in fits.items()}
    models = {k: model for k, (model, _) in fits.items()}
    extra = {f"calib_loss_{k}": losses for k, (_, losses) in fits.items()}
    if "b" in models:
        extra["best_iteration_b"] = models["b"].trees
    sinks.write_table(spark.read.parquet(f"{source}/encoder"), f"{out}/encoder")
    scored = _ensemble(models, data.where(F.col("split") != "train"))
    sinks.write_table(scored.select(ID, "split", "label", "p_raw", *[f"p_{k}" for k in models]), f"{out}/holdout")
    holdout = spark.read.parquet(f"{out}/holdout")
    platt = _fit_platt(spark, holdout.where(F.col("split") == "calib"))
    valid = sc.calibrate(holdout.where(F.col("split") == "valid"), platt)
    cutpoints = sc.reference_cutpoints(valid)
    valid_scored = sc.apply_scores(valid, cutpoints, 0, 0).select("probability", "risk_score", "label")
    chosen = met.optimize_thresholds(spark, met.threshold_grid(spark, valid_scored)).first()
    thresholds = (int(chosen["approve_threshold"]), int(chosen["block_threshold"]))
    evaluation = met.evaluate_routes(valid_scored, *thresholds)
    metrics = evaluation.first().asDict()
    names = info["numeric"] + info["categorical"]
    importances = [mdl.importance_values(m, names) for m in models.values()]
    importance = _importance_table(spark, importances)
    sinks.write_table(importance, f"{out}/feature_importance")
    sinks.write_table(met.metrics_long_table(evaluation), f"{out}/metrics_long")
    sinks.write_table(sc.cutpoints_frame(spark, cutpoints), f"{out}/score_cutpoints")
    sinks.write_table(spark.createDataFrame([(thresholds[0], thresholds[1], chosen["pool"])],
                                            "approve_threshold int, block_threshold int, pool string"),
                      f"{out}/thresholds")
    sinks.write_table(spark.createDataFrame([(platt[0] if platt else None, platt[1] if platt else None,
                                              platt is None)], "a double, b double, identity boolean"),
                      f"{out}/calibration")
    manifest = {
        "variant": variant.name, "numeric": info["numeric"], "categorical": info["categorical"],
        "models": sorted(models), "platt": list(platt) if platt else None,
        "cutpoints": cutpoints, "thresholds": list(thresholds), "pool": chosen["pool"],
        "pos_weight": info["pos_weight"], "split_counts": info["split_counts"], "metrics": metrics, **extra,
    }
    return manifest


def _importance_table(spark: SparkSession, importances: list[dict[str, float]]) -> DataFrame:
    """Normalised model importances averaged over models, ranked (the feature list is small and fixed)."""
    rows = []
    for i, imp in enumerate(importances):
        rows += [(f"model_{i}", name, float(v)) for name, v in imp.items()]
    from paysift.operators.explain import feature_importance

    return feature_importance(spark.createDataFrame(rows, "model_name string, feature_name string, "
                                                          "importance double"))


def write_bundle_extras(spark: SparkSession, data_dir: str, out: str, manifest: dict) -> dict:
    """Card profile and defaults, training summary, leakage check and metrics documents."""
    rows = joined_rows(spark, data_dir)
    profile = prof.card_profile(rows)
    sinks.write_table(profile, f"{out}/card_profile")
    defaults = prof.profile_defaults_values(rows, spark.read.parquet(f"{out}/card_profile"))
    sinks.write_table(prof.defaults_frame(spark, defaults), f"{out}/profile_defaults")
    sinks.write_table(training_summary(spark, shared_split_rows(spark, data_dir)), f"{out}/training_summary")
    leak = leakage_check_frame(rows, feature_table(spark, data_dir), manifest["numeric"] + manifest["categorical"]).first().asDict()
    sinks.write_report(f"{out}/leakage_check", "Leakage check", list(leak.items()), json_doc=leak, spark=spark)
    sinks.write_json_doc(spark, f"{out}/metrics.json", manifest["metrics"])
    long_rows = spark.read.parquet(f"{out}/metrics_long").collect()
    sinks.write_text(spark, f"{out}/metrics_report.md", "# Validation metrics\n\n" + sinks.markdown_table(
        ["section", "metric", "value"], [(r.section, r.metric, r.value) for r in long_rows]) + "\n")
    return defaults


def train_bundle(spark: SparkSession, data_dir: str, out: str, variant: Variant = FULL) -> dict:
    manifest = train_variant(spark, model_input(spark, data_dir, variant.use_graph), out, variant)
    manifest["defaults"] = write_bundle_extras(spark, data_dir, out, manifest)
    sinks.write_json_doc(spark, f"{out}/manifest.json", manifest)
    return manifest


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    manifest = sinks.read_json_doc(spark, f"{path}/manifest.json")
    models = {k: bst.read_trees(spark.read.parquet(f"{path}/model_{k}")) for k in manifest["models"]}
    return Bundle(
        path=path, numeric=manifest["numeric"], categorical=manifest["categorical"],
        encoder=spark.read.parquet(f"{path}/encoder"), models=models,
        platt=tuple(manifest["platt"]) if manifest["platt"] else None, cutpoints=manifest["cutpoints"],
        thresholds=tuple(manifest["thresholds"]), defaults=manifest["defaults"],
        profile=spark.read.parquet(f"{path}/card_profile"),
        importance=spark.read.parquet(f"{path}/feature_importance"), manifest=manifest)


def bundle_for(spark: SparkSession, data_dir: str, variant: Variant = FULL) -> Bundle:
    """The bundle trained on the tables in ``data_dir`` as they are now: loaded when saved before, else trained."""
    key = _inputs_key(spark, data_dir, f"{variant}|{mdl.BOOSTER_A}|{mdl.BOOSTER_B}")
    path = _made_once(spark, f"{variant.name}-{key}", "manifest.json", lambda out: train_bundle(spark, data_dir, out, variant))
    return load_bundle(spark, path)


# ---------------------------------------------------------------- query functions


def train_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts, validation quality and chosen thresholds of the trained bundle."""
    m = bundle_for(spark, data_dir).manifest
    s, met_ = m["split_counts"], m["metrics"]
    return spark.createDataFrame(
        [(s["train"], s["calib"], s["valid"], met_["roc_auc"], met_["pr_auc"], met_["brier"], m["thresholds"][0],
          m["thresholds"][1])],
        "train_rows bigint, calib_rows bigint, valid_rows bigint, roc_auc double, pr_auc double, brier double, "
        "approve_threshold int, block_threshold int")


def _valid_quality(spark: SparkSession, source: str, model) -> dict:
    valid = spark.read.parquet(f"{source}/rows").where(F.col("split") == "valid")
    r = met.ranking_metrics(valid.select(mdl.probability(model).alias("probability"), "label")).first()
    return {"valid_rows": r["positives"] + r["negatives"], "roc_auc": r["roc_auc"], "pr_auc": r["pr_auc"]}


def train_boosted_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the first boosted model; its validation quality."""
    source = model_input(spark, data_dir)
    model, _ = fit_booster(spark, source, work_dir(spark, "model"), "a", mdl.BOOSTER_A)
    q = _valid_quality(spark, source, model)
    return spark.createDataFrame([("gbm_a", q["valid_rows"], q["roc_auc"], q["pr_auc"])],
                                 "model_name string, valid_rows bigint, roc_auc double, pr_auc double")


def train_boosted_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the second boosted model; its kept tree count and validation ROC area."""
    source = model_input(spark, data_dir)
    model, _ = fit_booster(spark, source, work_dir(spark, "model"), "b", mdl.BOOSTER_B)
    q = _valid_quality(spark, source, model)
    return spark.createDataFrame([("gbm_b", model.trees, q["valid_rows"], q["roc_auc"])],
                                 "model_name string, best_iteration int, valid_rows bigint, roc_auc double")


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted L2 logistic regression on the encoded rows, saved; its validation quality."""
    source = model_input(spark, data_dir)
    info = sinks.read_json_doc(spark, f"{source}/info.json")
    train = spark.read.parquet(f"{source}/rows").where(F.col("split") == "train").withColumn(
        "weight", F.when(F.col("label") == 1, F.lit(info["pos_weight"])).otherwise(F.lit(1.0)))
    model = mdl.fit_logistic(train, "weight")
    model.write().save(f"{work_dir(spark, 'model')}/model_logistic")
    q = _valid_quality(spark, source, model)
    return spark.createDataFrame([("logistic", q["valid_rows"], len(info["numeric"]) + len(info["categorical"]), q["roc_auc"])],
                                 "model_name string, valid_rows bigint, n_features int, roc_auc double")


def run_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three variants on the same split, each choosing its own thresholds on its validation rows."""
    def fitted(variant: Variant) -> dict:
        key = _inputs_key(spark, data_dir, f"{variant}|{mdl.BOOSTER_A}|{mdl.BOOSTER_B}")
        source = model_input(spark, data_dir, variant.use_graph)
        path = _made_once(spark, f"fit-{variant.name}-{key}", "fit.json", lambda out: sinks.write_json_doc(
            spark, f"{out}/fit.json", train_variant(spark, source, out, variant)))
        return sinks.read_json_doc(spark, f"{path}/fit.json")

    for use_graph in (True, False):
        model_input(spark, data_dir, use_graph)
    # Variants are independent Spark jobs over the same rows: train them side by side.
    with ThreadPoolExecutor(max_workers=len(ABLATIONS)) as pool:
        fits = list(pool.map(fitted, ABLATIONS))
    rows = [(v.name, m["split_counts"]["valid"], *[m["metrics"][c] for c in ("roc_auc", "pr_auc", "recall_at_block", "fpr_at_block")],
             *m["thresholds"]) for v, m in zip(ABLATIONS, fits)]
    df = spark.createDataFrame(rows, "variant string, valid_rows bigint, roc_auc double, pr_auc double, "
                                     "recall_at_block double, fpr_at_block double, approve_threshold int, "
                                     "block_threshold int")
    return df.select("variant", "valid_rows", *[F.bround(c, 6).alias(c) for c in
                                                ("roc_auc", "pr_auc", "recall_at_block", "fpr_at_block")],
                     "approve_threshold", "block_threshold")


def write_ablation_report(spark: SparkSession, data_dir: str, out_dir: str) -> list[dict]:
    """Ablation report as JSON and a markdown table; an empty run writes an N/A row."""
    rows = [r.asDict() for r in run_ablation(spark, data_dir).collect()]
    sinks.write_json_doc(spark, f"{out_dir}/ablation_report.json", {"variants": rows})
    headers = ["variant", "valid_rows", "roc_auc", "pr_auc", "recall_at_block", "fpr_at_block",
               "approve_threshold", "block_threshold"]
    body = [[r[h] for h in headers] for r in rows] or [["N/A"] + [""] * (len(headers) - 1)]
    sinks.write_text(spark, f"{out_dir}/ablation_report.md",
                     "# Ablation\n\n" + sinks.markdown_table(headers, body) + "\n")
    return rows


def labelled_joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled payment rows joined to identity: the rows of the feature table, without derived columns."""
    return joined_rows(spark, data_dir).where(F.col(LABEL).isNotNull())


def time_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train / calibration / validation label per labelled feature row."""
    rows = labelled_joined_rows(spark, data_dir)
    return time_split(rows, tiebreak_cols=TIE_COLUMNS).select(ID, "TransactionDT", "split")


def training_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and fraud rate per split."""
    rows = labelled_joined_rows(spark, data_dir)
    return training_summary(spark, time_split(rows, tiebreak_cols=TIE_COLUMNS))


def class_weight_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class weight from the training rows."""
    rows = labelled_joined_rows(spark, data_dir)
    return class_weight(time_split(rows, tiebreak_cols=TIE_COLUMNS).where(F.col("split") == "train"))


def feature_column_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind and vector position of every model feature."""
    return enc.feature_column_types(spark, feature_table(spark, data_dir).schema)


def impute_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checked feature columns after imputation."""
    rows = feature_table(spark, data_dir)
    numeric, categorical = enc.column_kinds(rows.schema)
    return enc.impute(rows, numeric, categorical).select(
        ID, "TransactionAmt", "D4", "card1_amt_mean_past", "card1", "card2", "ProductCD", "DeviceInfo", "M4")


def ordinal_encode_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal codes of categorical values seen in training rows (categorical features are all raw columns)."""
    _, categorical = enc.column_kinds(feature_table(spark, data_dir).schema)
    rows = labelled_joined_rows(spark, data_dir)
    train = enc.impute(time_split(rows, tiebreak_cols=TIE_COLUMNS), [], categorical).where(F.col("split") == "train")
    return enc.fit_ordinal_encoder(train, categorical)
