"""Declared schemas of the input feeds and of the parsed scoring request."""

from __future__ import annotations

from pyspark.sql import types as T

L, I, D, S, B, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PAYMENTS = _schema(
    ("TransactionID", L), ("isFraud", I), ("TransactionDT", L), ("TransactionAmt", D), ("ProductCD", S),
    ("card1", L), ("card2", D), ("card3", D), ("card4", S), ("card5", D), ("card6", S),
    ("addr1", D), ("addr2", D), ("dist1", D), ("dist2", D), ("P_emaildomain", S), ("R_emaildomain", S),
    ("C1", D), ("C2", D), ("C13", D), ("C14", D), ("D1", D), ("D4", D), ("D10", D), ("D15", D),
    ("M4", S), ("M6", S), ("V12", D), ("V13", D), ("V258", D), ("V294", D),
)

IDENTITY = _schema(
    ("TransactionID", L), ("DeviceType", S), ("DeviceInfo", S), ("id_01", D), ("id_02", D),
    ("id_12", S), ("id_15", S), ("id_30", S), ("id_31", S), ("id_33", S), ("id_38", S),
)

SCORE_REQUESTS = _schema(("request_id", L), ("received_at", TS), ("channel", S), ("body", S))

MODEL_OUTPUTS = _schema(("TransactionID", L), ("model_name", S), ("raw_prob", D))

MODEL_IMPORTANCE = _schema(("model_name", S), ("feature_name", S), ("importance", D))

FLAG_REPLIES = _schema(("reply_id", L), ("TransactionID", L), ("action", S), ("reply_at", TS),
                       ("channel", S), ("language", S))

GENERATED_MESSAGES = _schema(("TransactionID", L), ("language", S), ("generated_text", S),
                             ("generated_at", TS), ("writer", S))

REQUEST_LOG = _schema(("request_id", L), ("sent_at", TS), ("response_profile", S), ("ok", B),
                      ("status", S), ("roundtrip_ms", D), ("api_latency_ms", D))

TABLES = {
    "payments": PAYMENTS,
    "payment_identity": IDENTITY,
    "score_requests": SCORE_REQUESTS,
    "model_outputs": MODEL_OUTPUTS,
    "model_importance": MODEL_IMPORTANCE,
    "flag_replies": FLAG_REPLIES,
    "generated_messages": GENERATED_MESSAGES,
    "request_log": REQUEST_LOG,
}

# Payment fields a scoring request body may carry as typed keys.
REQUEST_FIELDS = _schema(
    ("TransactionID", L), ("TransactionDT", L), ("TransactionAmt", D), ("ProductCD", S),
    ("card1", L), ("card2", D), ("card3", D), ("card4", S), ("card5", D), ("card6", S),
    ("addr1", D), ("addr2", D), ("P_emaildomain", S), ("R_emaildomain", S),
    ("DeviceType", S), ("DeviceInfo", S),
)

# Presentation fields of a request, kept as raw text.
PRESENTATION_FIELDS = ("preferred_language", "response_profile", "low_literacy")

# Columns produced by feature building, in the order they are appended.
DERIVED_FEATURES = _schema(
    ("hour", L), ("day", L), ("card1_txn_count_past", D), ("card1_amt_mean_past", D),
    ("card1_device_degree", L), ("card1_email_degree", L),
)

LABEL = "isFraud"
ID = "TransactionID"
TIME = "TransactionDT"
CARD = "card1"
AMOUNT = "TransactionAmt"
DEVICE = "DeviceInfo"
EMAIL = "P_emaildomain"


def raw_feature_schema() -> T.StructType:
    """Payments then identity columns, without id and label: the raw model inputs."""
    fields = [f for f in PAYMENTS.fields if f.name not in (ID, LABEL)]
    fields += [f for f in IDENTITY.fields if f.name != ID]
    return T.StructType(fields)


def feature_schema() -> T.StructType:
    """Raw model inputs followed by the derived features, in model column order."""
    return T.StructType(raw_feature_schema().fields + DERIVED_FEATURES.fields)
