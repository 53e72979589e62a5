"""Merkle trees over records: one tree for each group, one more over the groups, and a proof for every record.

A tree pairs consecutive nodes, level by level, until one is left; a last node without a partner is hashed alone. Nodes of a
level are window rows: the partner's digest is a fixed number of rows before or after. Ten levels are climbed within blocks
of 1,024 nodes, so that no task ever holds a whole group; the blocks' tops are the nodes of the next climb.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import column, stored, unpacked, whole_row

LEVELS = 10


def record_digest(*values: Column) -> Column:
    """SHA-256 of values as texts, each preceded by its length in bytes and a colon; a null is a single hyphen."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, the position within the tree, and ``total``, the tree's number of nodes.

    Rows are dealt by ranges of the order, so that a large tree spreads over many tasks; the table of counts has a row for
    each range and tree.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(dealt.withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.shiftright("row", 33)), "merkle-nodes")
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    return rows.join(runs, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _climbed(nodes: DataFrame, largest: int) -> DataFrame:
    """Add ``top``, the tree's digest, and ``path``, the partners on the way there, to nodes that know their place."""
    size = 2 ** LEVELS
    block = Window.partitionBy("tree", "block").orderBy("place")
    whole = block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    within = F.col("place") % size
    held = F.least(F.lit(size), F.col("total") - F.col("block") * size)
    out = nodes.withColumns({"block": F.floor(F.col("place") / size), "node": F.col("digest")})
    for level in range(min(LEVELS, max(0, (largest - 1).bit_length()))):
        width = 2 ** level
        second = F.floor(within / width) % 2 == 1
        partner_begins = (F.floor(within / width) + 1) * width
        # A first node's partner may hold fewer rows than the node; the last row of the block is always one of them.
        after = F.when(partner_begins < held, F.coalesce(F.lead("node", width).over(block), F.last("node").over(whole)))
        out = out.withColumns({"partner": F.when(second, F.lag("node", width).over(block)).otherwise(after)})
        parent = F.when(second, F.concat("partner", "node")).otherwise(F.concat("node", F.coalesce("partner", F.lit(""))))
        grows = F.col("total") > width
        out = out.withColumns({f"step{level}": F.when(grows, F.struct(F.col("partner").alias("digest"), second.alias("before"))),
                               "node": F.when(grows, F.sha2(parent, 256)).otherwise(F.col("node"))}).drop("partner")
    steps = [c for c in out.columns if c.startswith("step")]
    path = F.array_compact(F.array(*steps)) if steps else F.array().cast("array<struct<digest: string, before: boolean>>")
    out = out.withColumn("path", path).drop(*steps)
    if largest <= size:
        return out.withColumnRenamed("node", "top").drop("block")
    blocks = out.where(within == 0).select("tree", F.col("block").alias("place"), F.ceil(F.col("total") / size).alias("total"), F.col("node").alias("digest"))
    above = _climbed(stored(blocks, "merkle-blocks"), -(-largest // size))
    above = above.select("tree", F.col("place").alias("block"), "top", F.col("path").alias("rest"))
    return out.drop("node").join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("block", "rest")


def merkle_manifest(records: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Add ``subroot`` (the group's digest), ``root`` (that of all) and ``path`` (the proof) to records that carry a ``digest``.

    Within a group, leaves ascend by ``order``, then by digest; nulls come first. Groups ascend by their texts' bytes, the
    null group first. ``path`` lists the partners from the leaf to the root: a digest, null where a node had none, and
    whether it stands before the node. Every row is kept, repeated ones too; a group of one record has its leaf as subroot.
    An empty table gives no rows. Input columns named ``subroot``, ``root`` or ``path`` are replaced.
    """
    name = column(records, group).cast("string")
    leaves = records.select(whole_row(records).alias("record"), F.coalesce(F.concat(F.lit("="), name), F.lit("")).alias("tree"),
                            column(records, order).alias("key"), column(records, digest).alias("digest"))
    leaves = _placed(leaves, ["key", "digest"])
    leaves = _climbed(leaves, leaves.agg(F.max("total")).first()[0] or 0)
    groups = leaves.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("top").alias("digest"))
    groups = _placed(groups, ["key"])
    groups = _climbed(groups, groups.count()).select(F.col("key").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    return unpacked(leaves.join(groups, "tree"), "record", records.columns, subroot=F.col("top"), root=F.col("root"), path=F.concat("path", "rest"))


def folded(digest: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and its path lead to. It equals the manifest's only if the leaf is unchanged."""
    joined = lambda node, step: F.when(step["before"], F.concat(step["digest"], node)).otherwise(F.concat(node, F.coalesce(step["digest"], F.lit(""))))
    return F.aggregate(path, F.col(digest) if isinstance(digest, str) else digest, lambda node, step: F.sha2(joined(node, step), 256))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of the partners' digests in a path, one after another."""
    return F.sha2(F.array_join(F.transform(path, lambda step: step["digest"]), ""), 256)
