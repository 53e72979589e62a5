"""Mixing sources: flatten the sources' token shares by an exponent and repeat documents to reach the new weights."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import column, stored, table, unpacked, whole_row, words_of

BLOCKS = 1024                 # blocks of documents per source and epoch
MAX_EPOCHS = 2.0              # most often that the documents of a source are repeated


def flattened(totals: DataFrame, exponent: float) -> tuple[float, float]:
    """Entropy of the weights (bits) and the most epochs of any source, at an exponent; ``totals`` has ``tokens``.

    Weights go with ``tokens ^ exponent``. The budget is the smallest that reads every source at least once.
    """
    power = F.pow(F.col("tokens"), F.lit(exponent))
    all_power, logs, low, high = totals.agg(F.sum(power), F.sum(power * F.log2(power)), F.min(power / F.col("tokens")), F.max(power / F.col("tokens"))).first()
    return math.log2(all_power) - logs / all_power, high / low


def mixing_exponent(totals: DataFrame, max_epochs: float, target_entropy: float | None = None, steps: int = 20) -> float:
    """The largest exponent from 1 (shares as they are) down to 0 (equal shares) that reaches ``target_entropy``, or
    as far down as no source is repeated more than ``max_epochs`` times. Bisected; both grow as the exponent falls.
    """
    def too_flat(exponent: float) -> bool:
        entropy, epochs = flattened(totals, exponent)
        return epochs > max_epochs or (target_entropy is not None and entropy > target_entropy)

    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix_sources(docs: DataFrame, max_epochs: float = MAX_EPOCHS, target_entropy: float | None = None, seed: int = 0,
                source_col: str = "source", tokens_col: str = "tokens", key_cols: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Repeat documents so that the tokens of each source have its target weight, in an order that mixes all sources.

    Temperature mixing: a source's weight is its share of tokens to the power of an exponent, bisected by
    :func:`mixing_exponent`. Every document appears at least once. A source's budget is filled epoch by epoch: each
    epoch is a new permutation of its documents, dealt in blocks by hash; the last one stops at the document that
    reaches the budget. No step needs more than one block of a source in one place.

    Returns the input columns, one row for each appearance, plus ``epoch`` (int, from 0) and ``place`` (double, 0 to
    1): reading by ``place`` keeps the sources' weights even throughout. They replace input columns of those names. A
    null source is a source of its own. Rows with no or unknown tokens count as one token. Rows that are equal in
    ``key_cols`` follow each other.
    """
    rows = docs.select(whole_row(docs).alias("row"), column(docs, source_col).cast("string").alias("source"),
                       F.greatest(F.coalesce(column(docs, tokens_col), F.lit(1)), F.lit(1)).cast("double").alias("tokens"),
                       F.xxhash64(*[column(docs, c) for c in key_cols]).alias("key"))
    rows = rows.withColumn("name", F.struct("source"))          # a struct joins nulls too
    totals = stored(rows.groupBy("name").agg(F.sum("tokens").alias("tokens")), "source-tokens")
    if totals.isEmpty():
        return unpacked(rows, "row", docs.columns, epoch=F.lit(0), place=F.lit(0.0))
    exponent = mixing_exponent(totals, max_epochs, target_entropy)
    repeats = F.pow(F.col("tokens"), F.lit(exponent - 1))
    least = totals.agg(F.min(repeats)).first()[0]
    budgets = totals.select("name", (repeats / least).alias("epochs"), F.col("tokens").alias("all_tokens"))

    last = F.ceil(F.col("epochs") - 1e-9).cast("int") - 1
    block = F.pmod(F.xxhash64(F.lit(seed), "key", "epoch"), F.lit(BLOCKS))
    dealt = (rows.join(stored(budgets, "source-budgets"), "name")
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), last))).withColumn("block", block))
    sizes = stored(dealt.groupBy("name", "epoch", "block").agg(F.sum("tokens").alias("size")), "mixing-blocks")
    before = sizes.withColumn("before", F.sum("size").over(Window.partitionBy("name", "epoch").orderBy("block")) - F.col("size"))
    order = Window.partitionBy("name", "epoch", "block").orderBy(F.xxhash64(F.lit(seed + 1), "key", "epoch"), "key")
    placed = dealt.join(before.drop("size"), ["name", "epoch", "block"])
    at = (F.col("epoch") + (F.col("before") + F.sum("tokens").over(order) - F.col("tokens")) / F.col("all_tokens"))
    placed = placed.withColumn("at", at).where("epoch = 0 or at < epochs")
    return unpacked(placed, "row", docs.columns, epoch=F.col("epoch"), place=F.col("at") / F.col("epochs"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every appearance of each document in the mixture, with its place. Tokens are words."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", F.size(words_of(F.col("text"))).alias("tokens"))
    return mix_sources(docs).select("doc_id", "source", "tokens", "epoch", "place")
