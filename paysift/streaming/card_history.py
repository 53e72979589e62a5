"""Running card history over a payment stream: prior payment count and mean amount per card.

Repeated deliveries of a payment id are dropped first (Spark's streaming
deduplication, keyed by id). The card history itself keeps only (count,
amount sum) per card: ids rise with arrival, so a card's new payments in a
micro-batch are ordered by id and continue from the stored totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.sources import schemas
from paysift.sources.schemas import AMOUNT, CARD, ID
from paysift.sources.tables import path_exists
from paysift.streaming.runner import BATCH_BYTES, job_folders, read_table_stream, run_available_now

OUTPUT_SCHEMA = T.StructType([
    T.StructField(ID, T.LongType()), T.StructField(CARD, T.LongType()),
    T.StructField("prior_count", T.LongType()), T.StructField("prior_amt_mean", T.DoubleType()),
])
TOTALS_SCHEMA = f"{CARD} bigint, count bigint, amount_sum double"


def card_history(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """Each new payment with its card's history: the stored totals and the card's smaller ids among the new ones."""
    upto = Window.partitionBy(CARD).orderBy(ID).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.coalesce(AMOUNT, F.lit(0.0))
    n = F.coalesce("count", F.lit(0)) + F.count(F.lit(1)).over(upto) - 1
    total = F.coalesce("amount_sum", F.lit(0.0)) + (F.sum(amount).over(upto) - amount)
    known = payments.where(F.col(CARD).isNotNull()).join(totals, CARD, "left").withColumns({"prior_count": n, "total": total})
    mean = F.when(F.col(AMOUNT).isNotNull() & (F.col("prior_count") > 0), F.col("total") / F.col("prior_count"))
    # Payments without a card have no history.
    none = payments.where(F.col(CARD).isNull()).select(ID, CARD, F.lit(None).cast("long"), F.lit(None).cast("double"))
    return known.select(ID, CARD, "prior_count", mean.alias("prior_amt_mean")).union(none)


def totals_after(payments: DataFrame, totals: DataFrame) -> DataFrame:
    """The totals of every card once the new payments are added."""
    new = payments.where(F.col(CARD).isNotNull()).select(CARD, F.lit(1).cast("long"), F.coalesce(AMOUNT, F.lit(0.0)))
    return totals.union(new).groupBy(CARD).agg(F.sum("count").alias("count"), F.sum("amount_sum").alias("amount_sum"))


def run_card_history(spark: SparkSession, payments: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append the history of all new payments to ``output``; the card totals after each micro-batch are kept beside the checkpoint.

    A micro-batch that is repeated after an interruption continues from the same totals and appends the same rows again,
    so both tables are read with one row for each key.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = f"{checkpoint}/card-totals/{batch_id - 1}"
        totals = (session.read.schema(TOTALS_SCHEMA).parquet(stored).dropDuplicates([CARD]) if path_exists(session, stored)
                  else session.createDataFrame([], TOTALS_SCHEMA))
        batch.persist()
        card_history(batch, totals).write.mode("append").parquet(output)
        totals_after(batch, totals).write.mode("append").parquet(f"{checkpoint}/card-totals/{batch_id}")
        batch.unpersist()

    new = payments.select(ID, CARD, AMOUNT).dropDuplicates([ID])
    run_available_now(new.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return spark.read.schema(OUTPUT_SCHEMA).parquet(output).dropDuplicates([ID])


def stream_card_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior payment count and mean amount per card, computed over the payments read as a stream."""
    output, checkpoint = job_folders(spark, "card-history")
    payments = read_table_stream(spark, data_dir, "payments", schemas.PAYMENTS, BATCH_BYTES)
    return run_card_history(spark, payments, output, checkpoint)


# Reference result: the first delivery of each id (in arrival order), history over the card's smaller ids.
STREAM_CARD_HISTORY_SQL = """
WITH a AS (SELECT *, row_number() OVER () AS arrival FROM payments),
d AS (SELECT TransactionID, card1,
             CASE WHEN NOT isfinite(TransactionAmt) AND NOT isinf(TransactionAmt) THEN NULL
                  ELSE TransactionAmt END AS amt
      FROM a QUALIFY row_number() OVER (PARTITION BY TransactionID ORDER BY arrival) = 1),
h AS (SELECT *, count(*) OVER w AS n, sum(coalesce(amt, 0)) OVER w AS s FROM d
      WINDOW w AS (PARTITION BY card1 ORDER BY TransactionID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT TransactionID, card1,
       CASE WHEN card1 IS NOT NULL THEN coalesce(n, 0) END AS prior_count,
       CASE WHEN card1 IS NOT NULL AND amt IS NOT NULL AND coalesce(n, 0) > 0 THEN s / n END AS prior_amt_mean
FROM h
"""
