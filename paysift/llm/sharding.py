"""Sharding: a reproducible shuffle of all rows into shards, computed from row numbers by a keyed permutation."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import stored, table, unpacked, whole_row

BUCKETS = 4096                # row numbers are dealt per bucket; bounds the table of bucket offsets
ROUNDS = 6


def mix(x: np.ndarray, key: int) -> np.ndarray:
    """A well-spread 64-bit hash of each number."""
    x = x.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15 + 1) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def permute(rows: np.ndarray, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """Where each row number below ``n`` goes in a shuffle of all ``n``; ``inverse`` leads back.

    A Feistel network permutes the smallest square that holds ``n``; numbers that land outside ``n`` walk on until
    they land inside, which keeps the map one-to-one.
    """
    side = np.uint64(math.isqrt(max(n - 1, 0)) + 1)

    def once(x: np.ndarray) -> np.ndarray:
        a, b = x // side, x % side
        for r in range(ROUNDS):
            if inverse:
                key = seed * ROUNDS + ROUNDS - 1 - r
                a, b = (b + side - mix(a, key) % side) % side, a
            else:
                a, b = b, (a + mix(b, seed * ROUNDS + r) % side) % side
        return a * side + b

    out = once(np.asarray(rows, dtype=np.uint64))
    while (outside := out >= np.uint64(n)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def assign_shards(df: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Shuffle all rows and deal them to ``shards`` shards whose row counts differ by one at most.

    A row's number is its rank by the hash and the values of ``order_by``; its shuffled number modulo ``shards`` is
    the shard, the quotient its slot, so slots run without gaps from 0. The result depends on the rows alone, not on
    partitions or retries, as long as ``order_by`` tells rows apart; rows equal in all of it are exchangeable, and
    nulls are values like others. Adds ``shard`` (int) and ``slot`` (long), which replace input columns of those
    names.
    """
    keys = F.struct(*[df[c] for c in order_by])
    rows = df.select(whole_row(df).alias("row"), keys.alias("keys")).withColumn(
        "bucket", F.pmod(F.xxhash64("keys"), F.lit(BUCKETS)))
    sizes = stored(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")), "bucket-sizes")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    before = sizes.select("bucket", (F.sum("n").over(Window.orderBy("bucket")) - F.col("n")).alias("before"))

    @F.pandas_udf("long")
    def shuffled(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), total, seed))

    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("keys"))
    placed = rows.withColumn("rank", rank).join(F.broadcast(before), "bucket").withColumn(
        "place", shuffled(F.col("before") + F.col("rank") - 1))
    return unpacked(placed, "row", df.columns, shard=(F.col("place") % shards).cast("int"),
                    slot=F.expr(f"place div {shards}"))


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows that have ``shard`` and ``slot`` as one folder for each shard, in slot order."""
    df.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 24 shards, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 8).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(docs, ["doc_id", "text_crc32", "size"], 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
