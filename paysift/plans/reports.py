"""Reporting jobs: latency reports, metrics documents, representative cases and display snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import latency as lat
from paysift.operators import metrics as met
from paysift.plans import decisions as dec
from paysift.plans.features import export_payloads_frame
from paysift.sources import sinks
from paysift.sources.schemas import ID
from paysift.sources.tables import load_payments_typed, path_exists, read_table
from paysift.session import work_dir


def request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip percentiles per wording profile and route, errors and latency gates."""
    return lat.latency_report(request_log(spark, data_dir))


LATENCY_REPORT_SQL = """
WITH g AS (SELECT response_profile, coalesce(status, 'error') AS grp, roundtrip_ms, ok FROM request_log),
a AS (SELECT response_profile, grp, roundtrip_ms FROM g
      UNION ALL SELECT response_profile, 'overall', roundtrip_ms FROM g),
r AS (SELECT *, row_number() OVER (PARTITION BY response_profile, grp ORDER BY roundtrip_ms) - 1 AS pos,
             count(*) OVER (PARTITION BY response_profile, grp) AS n FROM a),
s AS (SELECT response_profile, grp, count(*) AS request_count, CAST(round_even(sum(CAST(roundtrip_ms AS DECIMAL(20,3))) / count(*), 3) AS DOUBLE) AS avg_ms,
        round_even(max(CASE WHEN pos = round_even((n - 1) * 0.50, 0) THEN roundtrip_ms END), 3) AS p50_ms,
        round_even(max(CASE WHEN pos = round_even((n - 1) * 0.95, 0) THEN roundtrip_ms END), 3) AS p95_ms,
        round_even(max(CASE WHEN pos = round_even((n - 1) * 0.99, 0) THEN roundtrip_ms END), 3) AS p99_ms
      FROM r GROUP BY response_profile, grp),
gate AS (SELECT response_profile,
        max(CASE WHEN grp = 'Approve' THEN p95_ms END) AS a95, max(CASE WHEN grp = 'Block' THEN p95_ms END) AS b95,
        max(CASE WHEN grp = 'Flag' THEN p95_ms END) AS f95 FROM s GROUP BY response_profile),
e AS (SELECT response_profile, count(*) FILTER (WHERE NOT ok) AS error_count FROM g GROUP BY response_profile)
SELECT s.*, e.error_count,
  CASE WHEN a95 IS NULL AND b95 IS NULL THEN false ELSE greatest(coalesce(a95, 0), coalesce(b95, 0)) < 50 END
    AS approve_block_ok,
  coalesce(f95 < 1000, false) AS flag_ok
FROM s JOIN gate USING (response_profile) JOIN e USING (response_profile)
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based round-trip percentiles per profile and route, for very long logs."""
    return lat.approx_latency_percentiles(request_log(spark, data_dir))


def write_latency_reports(spark: SparkSession, data_dir: str, out_dir: str) -> list[dict]:
    """One markdown and JSON report per wording profile."""
    rows = [r.asDict() for r in latency_report(spark, data_dir).orderBy("response_profile", "grp").collect()]
    for profile in sorted({r["response_profile"] for r in rows}):
        mine = [r for r in rows if r["response_profile"] == profile]
        items = [(f"{r['grp']} {k}", r[k]) for r in mine for k in ("request_count", "avg_ms", "p50_ms", "p95_ms",
                                                                    "p99_ms")]
        items += [("error_count", mine[0]["error_count"]), ("approve_block_ok", mine[0]["approve_block_ok"]),
                  ("flag_ok", mine[0]["flag_ok"])]
        sinks.write_report(f"{out_dir}/latency_{profile}", f"Latency report: {profile}", items,
                           json_doc={"profile": profile, "groups": mine}, spark=spark)
    return rows


def write_metrics_documents(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Evaluate the deployed thresholds; write the metrics JSON and the markdown metrics table."""
    evaluation = dec.evaluate_routes(spark, data_dir)
    doc = evaluation.first().asDict()
    sinks.write_json_doc(spark, f"{out_dir}/metrics.json", doc)
    long_rows = met.metrics_long_table(evaluation).collect()
    text = "# Validation metrics\n\n" + sinks.markdown_table(
        ["section", "metric", "value"], [(r.section, r.metric, r.value) for r in long_rows]) + "\n"
    sinks.write_text(spark, f"{out_dir}/metrics_report.md", text)
    return doc


def write_cases_document(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Representative case per route with thresholds, counts and the payment's compact payload."""
    decisions = dec.decisions_frame(spark, data_dir)
    cases = dec.find_representative_cases_frame(spark, decisions)
    cases = cases.collect()                      # one for each route
    chosen = load_payments_typed(spark, data_dir).where(F.col(ID).isin([r[ID] for r in cases]))
    payloads = {r[ID]: r["payload"] for r in export_payloads_frame(chosen).groupBy(ID).agg(F.min("payload").alias("payload")).collect()}
    rows = [r.asDict() | {"payload": payloads.get(r[ID])} for r in cases]
    doc = {"thresholds": {"approve": dec.APPROVE_T, "block": dec.BLOCK_T},
           "route_counts": {r["status"]: r["route_count"] for r in rows},
           "cases": {r["status"]: {ID: r[ID], "risk_score": r["risk_score"], "probability": r["probability"],
                                   "payload": r["payload"]} for r in rows}}
    sinks.write_json_doc(spark, f"{out_dir}/cases.json", doc)
    return doc


def snapshot_frame(spark: SparkSession, metrics_path: str, cases_path: str) -> DataFrame:
    """Headline figures formatted for display; missing documents give an empty snapshot."""
    if not (path_exists(spark, metrics_path) and path_exists(spark, cases_path)):
        return spark.createDataFrame([], "figure string, value string")
    metrics, cases = spark.read.json(metrics_path), spark.read.json(cases_path)
    m = metrics.select(
        F.format_string("%.4f", F.col("roc_auc")).alias("roc_auc"),
        F.format_string("%.4f", F.col("pr_auc")).alias("pr_auc"),
        F.format_string("%.1f%%", F.col("precision_at_block") * 100).alias("precision_at_block"),
        F.format_string("%.1f%%", F.col("recall_at_block") * 100).alias("recall_at_block"),
        F.format_string("%.3f%%", F.col("fpr_at_block") * 100).alias("fpr_at_block"),
        F.format_string("%.3f%%", F.col("approve_fraud_rate") * 100).alias("approve_fraud_rate"))
    c = cases.select(*[F.col(f"route_counts.{s}").cast("string").alias(f"{s.lower()}_cases")
                       for s in ("Approve", "Flag", "Block")])
    def stacked(df: DataFrame) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(name).alias("figure"), F.col(name).alias("value")) for name in df.columns])
        return df.select(F.explode(cells).alias("s")).select("s.figure", "s.value")

    return stacked(m).unionByName(stacked(c))


def read_report_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics and cases documents for the given tables, then read them back for display."""
    out = work_dir(spark, "report-snapshot")
    write_metrics_documents(spark, data_dir, out)
    write_cases_document(spark, data_dir, out)
    return snapshot_frame(spark, f"{out}/metrics.json", f"{out}/cases.json")
