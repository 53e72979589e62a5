"""Recovery of flagged payments: resolution from customer replies, conversation views, reply copy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysift.functions import text as tx
from paysift.functions.routing import FLAG
from paysift.sources.schemas import ID

# Reply words (trimmed, lower-cased) that count as an answer.
CONFIRM_WORDS = ("confirm", "yes", "ya")
DENY_WORDS = ("deny", "no", "tidak")

CONFIRMED = "Confirmed by user"
BLOCKED = "Blocked after denial; escalated to manual review"
PENDING = "Pending user confirmation"
NOT_NEEDED = "Not needed"

RESOLUTION_COLUMNS = [ID, "status", "resolution_state", "resolution_action", "resolved_at", "reply_channel"]


def reply_action(action: Column) -> Column:
    a = F.lower(F.trim(action))
    return F.when(a.isin(*CONFIRM_WORDS), F.lit("confirm")).when(a.isin(*DENY_WORDS), F.lit("deny"))


def counting_replies(replies: DataFrame) -> DataFrame:
    """Replies that answer the question, with their normalised action."""
    return replies.withColumn("act", reply_action(F.col("action"))).where(F.col("act").isNotNull())


def first_replies(replies: DataFrame) -> DataFrame:
    """Earliest counting reply per payment by (reply_at, reply_id); copies of a reply do not matter."""
    first = counting_replies(replies).groupBy(ID).agg(F.min(F.struct(
        "reply_at", "reply_id", "act", "channel", "language")).alias("r"))
    return first.select(ID, F.col("r.reply_at").alias("resolved_at"), F.col("r.reply_id").alias("reply_id"),
                        F.col("r.act").alias("resolution_action"), F.col("r.channel").alias("reply_channel"),
                        F.col("r.language").alias("reply_language"))


def resolve(decisions: DataFrame, first: DataFrame) -> DataFrame:
    """Resolution state per decided payment from its deciding reply (only Flag payments need one)."""
    # Replies grow with the payments; without the hint Spark may send them whole to every task.
    j = decisions.select(ID, "status").join(first.hint("merge"), ID, "left")
    is_flag = F.col("status") == FLAG
    act = F.when(is_flag, F.col("resolution_action"))
    state = (F.when(~is_flag, F.lit(NOT_NEEDED))
             .when(act == "confirm", F.lit(CONFIRMED))
             .when(act == "deny", F.lit(BLOCKED))
             .otherwise(F.lit(PENDING)))
    return j.select(ID, "status", state.alias("resolution_state"), act.alias("resolution_action"),
                    F.when(is_flag, F.col("resolved_at")).alias("resolved_at"),
                    F.when(is_flag, F.col("reply_channel")).alias("reply_channel"),
                    F.when(is_flag, F.col("reply_language")).alias("reply_language"))


def recovery_resolution(decisions: DataFrame, replies: DataFrame) -> DataFrame:
    """Resolution of every decided payment; replies to payments that are not flagged have no effect."""
    return resolve(decisions, first_replies(replies))


def confirmation_copy(spark: SparkSession, resolution: DataFrame) -> DataFrame:
    """Button, customer echo and system reply for each payment resolved by a reply."""
    copy = spark.createDataFrame(
        [(lang, act, b, u, s) for (lang, act), (b, u, s) in tx.CONFIRMATION_COPY.items()],
        "language string, resolution_action string, button string, user_text string, system_text string")
    resolved = resolution.where(F.col("resolution_action").isNotNull()).withColumn(
        "language", tx.normalize_language(F.col("reply_language")))
    return resolved.join(F.broadcast(copy), ["language", "resolution_action"], "inner").select(
        ID, "language", "button", "user_text", "system_text")


def recent_messages(messages: DataFrame, replies: DataFrame, keep: int = 6) -> DataFrame:
    """The last ``keep`` messages of each payment's recovery conversation, oldest kept first."""
    assistant = messages.dropDuplicates().select(
        ID, F.lit("assistant").alias("speaker"), F.lit(None).cast("long").alias("reply_id"),
        F.col("generated_text").alias("text"), F.col("generated_at").alias("at"))
    user = replies.dropDuplicates(["reply_id"]).select(
        ID, F.lit("user").alias("speaker"), "reply_id", F.col("action").alias("text"), F.col("reply_at").alias("at"))
    conv = assistant.unionByName(user)
    newest_first = Window.partitionBy(ID).orderBy(F.col("at").desc(), F.col("speaker").desc(),
                                                  F.col("reply_id").desc_nulls_last(),
                                                  F.col("text").desc_nulls_last())
    kept = conv.withColumn("rn", F.row_number().over(newest_first)).where(F.col("rn") <= keep)
    n_kept = Window.partitionBy(ID)
    return kept.withColumn("seq", (F.count(F.lit(1)).over(n_kept) - F.col("rn") + 1).cast("int")) \
        .select(ID, "seq", "speaker", "text", "at")
