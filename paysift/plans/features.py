"""Preprocessing jobs: typed loading, sampling, identity join, features, card profile, data checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.operators import features as feat
from paysift.operators import profile as prof
from paysift.operators.encode import column_kinds
from paysift.operators.prefix import running_before
from paysift.sources import sinks
from paysift.sources.schemas import AMOUNT, CARD, DEVICE, EMAIL, ID, LABEL, TIME
from paysift.sources.tables import load_identity, load_payments_typed

# Start of the scored window on the payment clock (the last 30 % of the history).
SCORED_WINDOW_START = 11093760


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with their declared schema and NaN as null."""
    return load_payments_typed(spark, data_dir)


def joined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments left-joined to identity records (repeats fan out)."""
    return feat.join_identity(load_payments_typed(spark, data_dir), load_identity(spark, data_dir))


def labelled_payments_frame(payments: DataFrame) -> DataFrame:
    """One label per payment id: the largest non-null isFraud (a later chargeback wins)."""
    return payments.where(F.col(LABEL).isNotNull()).groupBy(ID).agg(F.max(LABEL).cast("int").alias("label"))


def labelled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One label per payment (largest non-null isFraud), unlabelled payments left out."""
    return labelled_payments_frame(load_payments_typed(spark, data_dir))


LABELLED_PAYMENTS_SQL = """
SELECT TransactionID, CAST(max(isFraud) AS INTEGER) AS label
FROM payments WHERE isFraud IS NOT NULL GROUP BY TransactionID
"""


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour of day and day index on the payment clock for every payment row."""
    p = load_payments_typed(spark, data_dir).select(ID, TIME)
    return feat.add_time_features(p)


TIME_FEATURES_SQL = """
SELECT TransactionID, TransactionDT,
       CAST(floor(TransactionDT / 3600) % 24 AS BIGINT) AS hour,
       CAST(floor(TransactionDT / 86400) % 7 AS BIGINT) AS day
FROM payments
"""


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past-only card history per payment row: earlier payments on the card and their mean amount."""
    p = load_payments_typed(spark, data_dir).select(ID, CARD, TIME, AMOUNT)
    return feat.add_behaviour_features(p).select(ID, CARD, TIME, "card1_txn_count_past", "card1_amt_mean_past")


# Reference result: aggregate to distinct (card, time, id) keys, then a plain running sum.
BEHAVIOUR_FEATURES_SQL = """
WITH p AS (
  SELECT TransactionID, card1, TransactionDT,
         CASE WHEN (NOT isfinite(TransactionAmt) AND NOT isinf(TransactionAmt)) THEN NULL ELSE TransactionAmt END AS amt
  FROM payments),
k AS (SELECT card1, TransactionDT, TransactionID, count(*) AS n, sum(coalesce(amt, 0)) AS s
      FROM p GROUP BY card1, TransactionDT, TransactionID),
c AS (SELECT *, coalesce(sum(n) OVER w, 0) AS n_before, coalesce(sum(s) OVER w, 0) AS s_before
      FROM k WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT p.TransactionID, p.card1, p.TransactionDT, CAST(c.n_before AS DOUBLE) AS card1_txn_count_past,
       CASE WHEN p.amt IS NOT NULL AND c.n_before > 0 THEN c.s_before / c.n_before END AS card1_amt_mean_past
FROM p JOIN c ON p.card1 IS NOT DISTINCT FROM c.card1 AND p.TransactionDT = c.TransactionDT
             AND p.TransactionID = c.TransactionID
"""

_GRAPH_COLUMNS = [ID, CARD, DEVICE, EMAIL, "card1_device_degree", "card1_email_degree"]


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-to-device and card-to-email degrees over all joined rows, attached to each joined row."""
    rows = joined_rows(spark, data_dir).select(ID, CARD, DEVICE, EMAIL)
    return feat.add_graph_features(rows).select(*_GRAPH_COLUMNS)


_JOINED_SQL = """
j AS (SELECT p.TransactionID, p.card1, p.TransactionDT, i.DeviceInfo, p.P_emaildomain
      FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID)"""

GRAPH_FEATURES_SQL = f"""
WITH {_JOINED_SQL},
dd AS (SELECT card1, count(DISTINCT DeviceInfo) AS d FROM j WHERE card1 IS NOT NULL GROUP BY card1),
ed AS (SELECT card1, count(DISTINCT P_emaildomain) AS e FROM j WHERE card1 IS NOT NULL GROUP BY card1)
SELECT j.TransactionID, j.card1, j.DeviceInfo, j.P_emaildomain,
       CASE WHEN j.card1 IS NOT NULL AND j.DeviceInfo IS NOT NULL THEN dd.d END AS card1_device_degree,
       CASE WHEN j.card1 IS NOT NULL AND j.P_emaildomain IS NOT NULL THEN ed.e END AS card1_email_degree
FROM j LEFT JOIN dd ON j.card1 = dd.card1 LEFT JOIN ed ON j.card1 = ed.card1
"""


def graph_features_as_of(spark: SparkSession, data_dir: str, cutoff: int = SCORED_WINDOW_START) -> DataFrame:
    """Leak-safe degrees counting only rows before the training cut-off."""
    rows = joined_rows(spark, data_dir).select(ID, CARD, TIME, DEVICE, EMAIL)
    return feat.add_graph_features_as_of(rows, cutoff).select(*_GRAPH_COLUMNS)


GRAPH_FEATURES_AS_OF_SQL = f"""
WITH {_JOINED_SQL},
b AS (SELECT * FROM j WHERE TransactionDT < {SCORED_WINDOW_START}),
dd AS (SELECT card1, count(DISTINCT DeviceInfo) AS d FROM b WHERE card1 IS NOT NULL GROUP BY card1),
ed AS (SELECT card1, count(DISTINCT P_emaildomain) AS e FROM b WHERE card1 IS NOT NULL GROUP BY card1)
SELECT j.TransactionID, j.card1, j.DeviceInfo, j.P_emaildomain,
       CASE WHEN j.card1 IS NOT NULL AND j.DeviceInfo IS NOT NULL THEN coalesce(dd.d, 0) END AS card1_device_degree,
       CASE WHEN j.card1 IS NOT NULL AND j.P_emaildomain IS NOT NULL THEN coalesce(ed.e, 0) END AS card1_email_degree
FROM j LEFT JOIN dd ON j.card1 = dd.card1 LEFT JOIN ed ON j.card1 = ed.card1
"""


def graph_features_so_far(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card-to-device and card-to-email degrees as they stood at each payment, for training without a look ahead."""
    return feat.add_graph_features_so_far(joined_rows(spark, data_dir)).select(
        ID, CARD, TIME, DEVICE, EMAIL, "card1_device_degree", "card1_email_degree")


GRAPH_FEATURES_SO_FAR_SQL = """
WITH j AS (SELECT p.TransactionID, p.TransactionDT, p.card1, p.P_emaildomain, i.DeviceInfo
           FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID),
k AS (SELECT card1, TransactionDT, TransactionID, list(DISTINCT DeviceInfo) AS devices, list(DISTINCT P_emaildomain) AS emails
      FROM j WHERE card1 IS NOT NULL GROUP BY ALL),
d AS (SELECT card1, DeviceInfo AS v, min((TransactionDT, TransactionID)) AS t FROM j WHERE DeviceInfo IS NOT NULL GROUP BY ALL),
e AS (SELECT card1, P_emaildomain AS v, min((TransactionDT, TransactionID)) AS t FROM j WHERE P_emaildomain IS NOT NULL GROUP BY ALL),
n AS (SELECT k.card1, k.TransactionDT, k.TransactionID,
             sum((SELECT count(*) FROM d WHERE d.card1 = k.card1 AND d.t = (k.TransactionDT, k.TransactionID))) OVER w AS nd,
             sum((SELECT count(*) FROM e WHERE e.card1 = k.card1 AND e.t = (k.TransactionDT, k.TransactionID))) OVER w AS ne
      FROM k WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID))
SELECT j.TransactionID, j.card1, j.TransactionDT, j.DeviceInfo, j.P_emaildomain,
       CASE WHEN j.DeviceInfo IS NOT NULL THEN CAST(n.nd AS BIGINT) END AS card1_device_degree,
       CASE WHEN j.P_emaildomain IS NOT NULL THEN CAST(n.ne AS BIGINT) END AS card1_email_degree
FROM j LEFT JOIN n ON j.card1 = n.card1 AND j.TransactionDT = n.TransactionDT AND j.TransactionID = n.TransactionID
"""


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full feature table: every joined input column plus the six derived features."""
    return feat.build_feature_rows(load_payments_typed(spark, data_dir), load_identity(spark, data_dir))


FEATURE_TABLE_COLUMNS = [ID, TIME, CARD, AMOUNT, LABEL, DEVICE, EMAIL, "hour", "day", "card1_txn_count_past",
                         "card1_amt_mean_past", "card1_device_degree", "card1_email_degree"]


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The checked columns of the feature table (the written table keeps every input column)."""
    return feature_table(spark, data_dir).select(*FEATURE_TABLE_COLUMNS)


BUILD_FEATURE_TABLE_SQL = """
WITH p AS (
  SELECT TransactionID, TransactionDT, card1, isFraud, P_emaildomain,
         CASE WHEN (NOT isfinite(TransactionAmt) AND NOT isinf(TransactionAmt)) THEN NULL ELSE TransactionAmt END AS TransactionAmt
  FROM payments),
j AS (SELECT p.*, i.DeviceInfo FROM p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID),
k AS (SELECT card1, TransactionDT, TransactionID, count(*) AS n, sum(coalesce(TransactionAmt, 0)) AS s
      FROM j GROUP BY card1, TransactionDT, TransactionID),
c AS (SELECT *, coalesce(sum(n) OVER w, 0) AS n_before, coalesce(sum(s) OVER w, 0) AS s_before
      FROM k WINDOW w AS (PARTITION BY card1 ORDER BY TransactionDT, TransactionID
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
dd AS (SELECT card1, count(DISTINCT DeviceInfo) AS d FROM j WHERE card1 IS NOT NULL GROUP BY card1),
ed AS (SELECT card1, count(DISTINCT P_emaildomain) AS e FROM j WHERE card1 IS NOT NULL GROUP BY card1)
SELECT j.TransactionID, j.TransactionDT, j.card1, j.TransactionAmt, j.isFraud, j.DeviceInfo, j.P_emaildomain,
       CAST(floor(j.TransactionDT / 3600) % 24 AS BIGINT) AS hour,
       CAST(floor(j.TransactionDT / 86400) % 7 AS BIGINT) AS day,
       CAST(c.n_before AS DOUBLE) AS card1_txn_count_past,
       CASE WHEN j.TransactionAmt IS NOT NULL AND c.n_before > 0 THEN c.s_before / c.n_before END
         AS card1_amt_mean_past,
       CASE WHEN j.card1 IS NOT NULL AND j.DeviceInfo IS NOT NULL THEN dd.d END AS card1_device_degree,
       CASE WHEN j.card1 IS NOT NULL AND j.P_emaildomain IS NOT NULL THEN ed.e END AS card1_email_degree
FROM j JOIN c ON j.card1 IS NOT DISTINCT FROM c.card1 AND j.TransactionDT = c.TransactionDT
              AND j.TransactionID = c.TransactionID
LEFT JOIN dd ON j.card1 = dd.card1 LEFT JOIN ed ON j.card1 = ed.card1
"""


def data_profile_frame(rows: DataFrame) -> DataFrame:
    """Rows after the identity join, fraud rate and missing shares of device and email."""
    def missing(c: str):
        if c not in rows.columns:
            return F.lit(1.0)
        return F.coalesce(F.avg(F.col(c).isNull().cast("double")), F.lit(1.0))
    return rows.agg(F.count(F.lit(1)).alias("rows_after_merge"),
                    F.avg(F.col(LABEL).cast("double")).alias("fraud_rate"),
                    missing(DEVICE).alias("device_missing"), missing(EMAIL).alias("email_missing"))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows after the identity join, fraud rate and missing shares of device and email."""
    return data_profile_frame(joined_rows(spark, data_dir))


DATA_PROFILE_SQL = """
SELECT count(*) AS rows_after_merge, avg(CAST(isFraud AS DOUBLE)) AS fraud_rate,
       avg(CASE WHEN i.DeviceInfo IS NULL THEN 1.0 ELSE 0.0 END) AS device_missing,
       avg(CASE WHEN p.P_emaildomain IS NULL THEN 1.0 ELSE 0.0 END) AS email_missing
FROM payments p LEFT JOIN payment_identity i ON p.TransactionID = i.TransactionID
"""


def earlier_row_counts(rows: DataFrame) -> DataFrame:
    """Earlier joined rows per distinct (card, time, id), counted from the distinct-key table."""
    keys = rows.groupBy(CARD, TIME, ID).agg(F.count(F.lit(1)).alias("n_rows"))
    bucket = F.floor(F.col(TIME) / F.lit(feat.HISTORY_BUCKET_SECONDS)).cast("long")
    return running_before(keys, [CARD], [TIME, ID], bucket, {"earlier_rows": F.col("n_rows")}, ties="row")


def leakage_check_frame(rows: DataFrame, features: DataFrame, model_features: Sequence[str] | None = None) -> DataFrame:
    """Row preservation, label exclusion and a recount of the past-only card history.

    ``model_features`` are the inputs a model was trained on; without them, those that training would take.
    """
    if model_features is None:
        model_features = [c for kind in column_kinds(features.schema) for c in kind]
    recount = earlier_row_counts(rows).select(CARD, TIME, ID, "earlier_rows")
    checked = features.select(CARD, TIME, ID, "card1_txn_count_past").join(
        recount, [features[CARD].eqNullSafe(recount[CARD]), features[TIME] == recount[TIME],
                  features[ID] == recount[ID]], "left")
    leaking = (F.col("card1_txn_count_past") > F.coalesce(F.col("earlier_rows"), F.lit(0))).cast("long")
    # One global aggregation over the three tagged inputs (no join of one-row results).
    tagged = rows.select(F.lit(1).alias("m"), F.lit(0).alias("f"), F.lit(0).cast("long").alias("leak")) \
        .unionByName(features.select(F.lit(0).alias("m"), F.lit(1).alias("f"), F.lit(0).cast("long").alias("leak"))) \
        .unionByName(checked.select(F.lit(0).alias("m"), F.lit(0).alias("f"), leaking.alias("leak")))
    sums = tagged.agg(F.sum("m").cast("long").alias("merged_rows"), F.sum("f").cast("long").alias("feature_rows"),
                      F.coalesce(F.sum("leak"), F.lit(0)).cast("long").alias("future_leaks"))
    return sums.select(
        "merged_rows", "feature_rows", (F.col("merged_rows") == F.col("feature_rows")).alias("rows_match"),
        F.lit(LABEL in model_features).alias("label_is_feature"), "future_leaks")


def leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row preservation, label exclusion and a recount of the past-only card history."""
    return leakage_check_frame(joined_rows(spark, data_dir), feature_table(spark, data_dir))


def publish_card_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-card profile store used by online scoring."""
    return prof.card_profile(joined_rows(spark, data_dir))


PUBLISH_CARD_PROFILE_SQL = f"""
WITH {_JOINED_SQL.replace('p.card1,', 'p.card1, CASE WHEN (NOT isfinite(p.TransactionAmt) AND NOT isinf(p.TransactionAmt)) THEN NULL ELSE p.TransactionAmt END AS amt,')}
SELECT card1, count(*) AS txn_count, avg(amt) AS amt_mean,
       CASE WHEN count(DeviceInfo) > 0 THEN count(DISTINCT DeviceInfo) END AS device_degree,
       CASE WHEN count(P_emaildomain) > 0 THEN count(DISTINCT P_emaildomain) END AS email_degree
FROM j WHERE card1 IS NOT NULL GROUP BY card1
"""


def profile_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fallbacks for cards missing from the profile store."""
    return prof.profile_defaults_frame(joined_rows(spark, data_dir))


PROFILE_DEFAULTS_SQL = f"""
WITH {_JOINED_SQL.replace('p.card1,', 'p.card1, CASE WHEN (NOT isfinite(p.TransactionAmt) AND NOT isinf(p.TransactionAmt)) THEN NULL ELSE p.TransactionAmt END AS amt,')},
g AS (SELECT avg(amt) AS m FROM j GROUP BY card1),
c AS (SELECT card1,
        CASE WHEN count(DeviceInfo) > 0 THEN count(DISTINCT DeviceInfo) END AS dd,
        CASE WHEN count(P_emaildomain) > 0 THEN count(DISTINCT P_emaildomain) END AS ed
      FROM j WHERE card1 IS NOT NULL GROUP BY card1)
SELECT 0.0::DOUBLE AS txn_count_default,
       (SELECT median(m) FROM g WHERE m IS NOT NULL)::DOUBLE AS amt_mean_default,
       (SELECT median(dd) FROM c WHERE dd IS NOT NULL)::DOUBLE AS device_degree_default,
       (SELECT median(ed) FROM c WHERE ed IS NOT NULL)::DOUBLE AS email_degree_default
"""


def approx_profile_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median fallbacks from quantile sketches, for stores with very many cards."""
    return prof.approx_profile_defaults_frame(joined_rows(spark, data_dir))


def approx_card_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog device and email degrees per card, for very large card graphs."""
    return prof.approx_card_degree(joined_rows(spark, data_dir))


def write_card_profile(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, float | None]:
    """Write the card_profile store and the one-row profile_defaults table; return the defaults."""
    rows = joined_rows(spark, data_dir)
    profile = prof.card_profile(rows)
    sinks.write_table(profile, f"{out_dir}/card_profile")
    values = prof.profile_defaults_values(rows)
    sinks.write_table(prof.defaults_frame(spark, values), f"{out_dir}/profile_defaults")
    return values


def write_feature_table(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    """Preprocess job: write the feature table (partitioned by clock day) and the data-profile report."""
    features = feature_table(spark, data_dir)
    sinks.write_table(features.withColumn("clock_day", F.floor(F.col(TIME) / 86400).cast("long")),
                      f"{out_dir}/features", partition_by=["clock_day"])
    prof_row = data_profile_frame(joined_rows(spark, data_dir)).first().asDict()
    sinks.write_report(f"{out_dir}/data_profile", "Data profile", [
        ("rows after merge", prof_row["rows_after_merge"]),
        ("fraud rate", prof_row["fraud_rate"]),
        ("device missing", prof_row["device_missing"]),
        ("email missing", prof_row["email_missing"])], json_doc=prof_row)
    return prof_row


def write_leakage_report(spark: SparkSession, data_dir: str, out_dir: str) -> dict:
    row = leakage_check(spark, data_dir).first().asDict()
    sinks.write_report(f"{out_dir}/leakage_check", "Leakage check", list(row.items()), json_doc=row)
    return row


def sample_fixed_fraction_frame(payments: DataFrame, frac: float = 0.10, seed: int = 2026,
                                stratum_size: int = 100000) -> DataFrame:
    """Exactly round-half-even(n * frac) rows per id stratum, chosen by a seeded hash order.

    Strata hold at most ``stratum_size`` ids, so each window partition is
    bounded. When nothing would be kept, the row with the smallest id is
    returned instead.
    """
    if frac <= 0:
        raise ValueError("frac must be positive")
    cols = payments.columns
    stratum = F.floor(F.col(ID) / F.lit(stratum_size))
    keyed = payments.withColumns({
        "__stratum": stratum,
        "__draw": F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]),
    })
    w = Window.partitionBy("__stratum")
    ordered = Window.partitionBy("__stratum").orderBy("__draw", *cols)
    kept = keyed.withColumns({"__n": F.count(F.lit(1)).over(w), "__rn": F.row_number().over(ordered)}) \
        .where(F.col("__rn") <= F.bround(F.col("__n") * F.lit(frac), 0)).select(*cols)
    sizes = payments.groupBy(stratum.alias("s")).agg(F.count(F.lit(1)).alias("n"))
    if not sizes.agg(F.sum(F.bround(F.col("n") * F.lit(frac), 0))).first()[0]:
        return payments.orderBy(ID).limit(1)
    return kept


def sample_fixed_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact-size sample of 10 % of payments per id stratum."""
    return sample_fixed_fraction_frame(load_payments_typed(spark, data_dir))


def semi_join_identity_frame(identity: DataFrame, payments: DataFrame) -> DataFrame:
    """Identity rows whose id is among the payments (each kept once per identity row)."""
    return identity.join(payments.select(ID), ID, "left_semi")


def semi_join_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity records that belong to a payment in the payment set."""
    return semi_join_identity_frame(load_identity(spark, data_dir), load_payments_typed(spark, data_dir))


SEMI_JOIN_IDENTITY_SQL = """
SELECT TransactionID, DeviceType, DeviceInfo,
       CASE WHEN (NOT isfinite(id_01) AND NOT isinf(id_01)) THEN NULL ELSE id_01 END AS id_01,
       CASE WHEN (NOT isfinite(id_02) AND NOT isinf(id_02)) THEN NULL ELSE id_02 END AS id_02,
       id_12, id_15, id_30, id_31, id_33, id_38
FROM payment_identity i WHERE TransactionID IN (SELECT TransactionID FROM payments)
"""


def export_payloads_frame(df: DataFrame) -> DataFrame:
    """Each row as a compact JSON object without null fields (NaN already null)."""
    return df.select(ID, F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("payload"))


def export_decision_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment as a compact JSON payload without null fields."""
    return export_payloads_frame(load_payments_typed(spark, data_dir))


def write_payloads(df: DataFrame, out_dir: str) -> None:
    """Write payloads as JSON-lines text files, one payload per line."""
    export_payloads_frame(df).select("payload").write.mode("errorifexists").text(out_dir)


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("payload"))



# Links that show shared devices, shared mail addresses and a card's recipients.
LINK_PAIRS = ((DEVICE, CARD, "device_card_degree"), (EMAIL, CARD, "email_card_degree"),
              (CARD, "R_emaildomain", "card1_recipient_degree"), (CARD, "device_serial", "card1_serial_degree"))


def link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many cards share each payment's device and email, and how many recipients its card has."""
    return feat.link_degrees(joined_rows(spark, data_dir), LINK_PAIRS).select(
        ID, CARD, DEVICE, EMAIL, "R_emaildomain", *[name for _, _, name in LINK_PAIRS])
