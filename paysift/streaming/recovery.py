"""Recovery resolution kept current while customer replies stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.routing import FLAG
from paysift.operators import recovery as rec
from paysift.plans.decisions import decisions_frame
from paysift.session import work_dir
from paysift.sources import schemas, sinks
from paysift.sources.schemas import ID
from paysift.sources.tables import path_exists
from paysift.streaming.runner import BATCH_BYTES, job_folders, read_table_stream, run_available_now

BEST_REPLY_FIELDS = ("reply_at", "reply_id", "act", "channel", "language")


def best_reply_stream(replies: DataFrame, flagged: DataFrame) -> DataFrame:
    """Earliest counting reply per flagged payment, as an updating aggregate.

    The stream-static join keeps only replies of flagged payments, so the
    aggregation state holds one entry per flagged payment. No watermark: a
    reply honoured however late it arrives. Flagged payments grow with the
    payments: the hint keeps Spark from sending them whole to every task.
    """
    relevant = rec.counting_replies(replies).join(flagged.hint("merge"), ID, "left_semi")
    return relevant.groupBy(ID).agg(F.min(F.struct(*BEST_REPLY_FIELDS)).alias("r"))


def run_resolution(spark: SparkSession, replies: DataFrame, decisions: DataFrame, output: str,
                   checkpoint: str) -> DataFrame:
    flagged = decisions.where(F.col("status") == FLAG).select(ID)
    updates = best_reply_stream(replies, flagged)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Append only: a replayed batch adds the same candidates again, which cannot change the minimum.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(output)

    run_available_now(updates.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    if path_exists(spark, output):
        emitted = spark.read.parquet(output).drop("batch_id")
    else:       # no reply has come in yet
        emitted = spark.createDataFrame([], f"{ID} bigint, r struct<reply_at:timestamp, reply_id:bigint, "
                                            "act:string, channel:string, language:string>")
    best = emitted.groupBy(ID).agg(F.min("r").alias("r")).select(
        ID, F.col("r.reply_at").alias("resolved_at"), F.col("r.reply_id").alias("reply_id"),
        F.col("r.act").alias("resolution_action"), F.col("r.channel").alias("reply_channel"),
        F.col("r.language").alias("reply_language"))
    return rec.resolve(decisions, best).select(*rec.RESOLUTION_COLUMNS)


def stream_recovery_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovery resolution kept current while replies stream in; the final state after all replies."""
    output, checkpoint = job_folders(spark, "recovery")
    stored = f"{work_dir(spark, 'recovery-decisions')}/decisions"
    sinks.write_table(decisions_frame(spark, data_dir), stored)
    decisions = spark.read.parquet(stored)
    replies = read_table_stream(spark, data_dir, "flag_replies", schemas.FLAG_REPLIES, BATCH_BYTES)
    return run_resolution(spark, replies, decisions, output, checkpoint)
