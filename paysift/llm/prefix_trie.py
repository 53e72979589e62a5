"""A trie of conversations: each node is a distinct beginning, with what it and all its continuations amount to.

Totals over subtrees are summed by centroid decomposition. A component of the forest of parent edges is split at its
centroid, the lowest node below which more than half of its nodes lie; that part is summed and added to the nodes between
it and the component's top, and the parts are split in turn. Spark deals out components, not single nodes: a component has
100 conversations at most. Nodes with more conversations form components of the next round, on top of the finished ones, so
that a beginning shared by all conversations is a few rows there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .common import column, small_batches, stored

COMPONENT = 100         # conversations in a component; each round's components have so many times more
CHUNK_BITS = 12         # ids that differ only in these lowest bits are joined at once
SUMMED = ["n_leaves", "saved_tokens"]


def _beginnings(turns: DataFrame) -> DataFrame:
    """One row for each turn, naming the beginning that ends there by a digest of all turns so far.

    The turns of a conversation pass one at a time; only the digest is kept.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, depth, digest = None, 0, b""
        for batch in batches:
            rows = []
            for conv, role, text in zip(*[c.to_pylist() for c in batch.columns]):
                if conv != current:
                    current, depth, digest = conv, 0, b""
                spoken = role.encode("utf-8", "surrogatepass")
                parent, depth = digest, depth + 1
                digest = hashlib.blake2b(parent + len(spoken).to_bytes(8) + spoken + text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
                rows.append((conv, depth, parent, digest, len(text)))
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), kinds)], names) if rows else pa.RecordBatch.from_arrays(
                [pa.array([], t) for t in kinds], names)

    names, kinds = ["conv_id", "depth", "parent", "node", "length"], [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64()]
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(digests, "conv_id long, depth long, parent binary, node binary, length long")


def _ids_digest(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, ascending and joined by commas, however many there are."""
    chunks = ends.groupBy("node", F.shiftright("conv_id", CHUNK_BITS).alias("chunk")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for key, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if key == node:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], ["node", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

    ordered = chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids")
    return ordered.mapInArrow(hashed, "node binary, ends_sha256 string")


def subtree_sums(parent: list[int], values: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The values summed over each node's subtree. Node 0 is the top, and parents come before their children."""
    children: list[list[int]] = [[] for _ in parent]
    size, extra, sums = [1] * len(parent), [(0, 0)] * len(parent), [(0, 0)] * len(parent)
    for node in range(len(parent) - 1, 0, -1):
        children[parent[node]].append(node)
        size[parent[node]] += size[node]
    plus = lambda a, b: (a[0] + b[0], a[1] + b[1])

    def split(top: int) -> tuple[int, int]:
        """Sum the component below ``top`` part by part; returns its total."""
        whole = (0, 0)
        while True:
            path, half = [top], size[top] / 2
            while heavy := next((c for c in children[path[-1]] if size[c] > half), None):
                path.append(heavy)
            centroid = path.pop()
            total = values[centroid]
            for child in children[centroid]:
                total = plus(total, split(child))
            sums[centroid] = plus(total, extra[centroid])
            whole = plus(whole, total)
            if not path:
                return whole
            for node in path:
                extra[node] = plus(extra[node], total)
                size[node] -= size[centroid]
            children[path[-1]].remove(centroid)

    split(0)
    return sums


def _rolled_up(nodes: DataFrame, component: str) -> DataFrame:
    """Replace the values in ``SUMMED`` by their subtree sums within each component, one component at a time."""
    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def finished() -> pa.RecordBatch:
            place = {row["node"]: i for i, row in enumerate(held)}
            sums = subtree_sums([place.get(row["parent"], 0) for row in held], [tuple(row[c] for c in SUMMED) for row in held])
            return pa.RecordBatch.from_pylist([{**row, **dict(zip(SUMMED, total))} for row, total in zip(held, sums)], schema)

        schema = None
        for batch in batches:
            schema = batch.schema
            for row in batch.to_pylist():
                if held and row[component] != held[0][component]:
                    yield finished()
                    held = []
                held.append(row)
        if held:
            yield finished()

    return nodes.repartition(component).sortWithinPartitions(component, "depth").mapInArrow(roll, nodes.schema)


def conversation_trie(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """One row for each distinct beginning of a conversation.

    ``conversations`` lists all ids in ``conv_id``, turnless ones too; ``turns`` has ``conv_id``, ``turn``, ``role`` and
    ``text``. Turns are ordered by ``turn`` (nulls first), then by role and text; a null role or text counts as empty, and
    repeated rows are turns of their own. Ids that are null, and turns of conversations that are not listed, are left out.
    Other columns are ignored. Without conversations there are no rows.

    Returns ``conv_id`` (the smallest id that begins so), ``depth`` in turns, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (characters that need no second storage or computation when shared
    beginnings are kept once) and ``ends_sha256`` (digest of the ids of conversations that end there).
    """
    spark = conversations.sparkSession
    small_batches(spark)
    ids = conversations.select(column(conversations, "conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    spoken = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = stored(_beginnings(spoken.join(ids, "conv_id", "left_semi")), "beginnings")
    shared = stored(rows.groupBy("node").agg(F.min("conv_id").alias("first_conv"), F.count(F.lit(1)).alias("n_convs")), "beginnings-counted")
    largest = shared.agg(F.max("n_convs")).first()[0] or 1
    bounds = [COMPONENT]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * COMPONENT)

    # The conversation with the smallest id stands for a node; along its turns, counts only fall.
    way = Window.partitionBy("conv_id").orderBy("depth")
    along = rows.join(shared, "node").withColumns({
        "parent_conv_id": F.lag("first_conv").over(way),
        "last": F.lead("depth").over(way).isNull(),
        **{f"top{i}": F.first(F.when(F.col("n_convs") <= bound, F.col("node")), ignorenulls=True).over(way.rowsBetween(Window.unboundedPreceding, 0))
           for i, bound in enumerate(bounds)}})
    along = stored(along, "beginnings-ranked")
    own = along.where("conv_id = first_conv")
    children = own.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = own.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("length")}).drop("first_conv", "last", "length")
    nodes = stored(nodes, "trie-nodes")

    finished, below = [], None
    for i, bound in enumerate(bounds):
        part = nodes.where((F.col("n_convs") <= bound) & (F.col("n_convs") > (bounds[i - 1] if i else 0)))
        if below is not None:
            part = part.join(below, "node", "left").withColumns({c: F.col(c) + F.coalesce(f"below_{c}", F.lit(0)) for c in SUMMED}).select(nodes.columns)
        finished.append(stored(_rolled_up(part, f"top{i}"), "trie-sums"))
        tops = [f.where(F.col("node") == F.col(f"top{k}")) for k, f in enumerate(finished)]
        below = _united(tops).groupBy(F.col("parent").alias("node")).agg(*[F.sum(c).alias(f"below_{c}") for c in SUMMED])
    sums = _united(finished)

    # The root: all conversations begin with nothing, and turnless ones end there.
    smallest, n_convs = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    n_children, n_leaves, saved = sums.where("depth = 1").agg(F.count(F.lit(1)), *[F.sum(c) for c in SUMMED]).first()
    silent = _ids_digest(ids.join(rows.where("depth = 1"), "conv_id", "left_anti").select(F.lit(b"").alias("node"), "conv_id")).first()
    nobody = hashlib.sha256().hexdigest()
    root = [(smallest, 0, None, n_convs, n_children, n_leaves or 1, saved or 0, silent["ends_sha256"] if silent else nobody)] if n_convs else []
    root = spark.createDataFrame(root, "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
    inner = sums.join(_ids_digest(along.where("last").select("node", "conv_id")), "node", "left").withColumns({
        "parent_conv_id": F.when(F.col("depth") == 1, F.lit(smallest)).otherwise(F.col("parent_conv_id")),
        "ends_sha256": F.coalesce("ends_sha256", F.lit(nobody))})
    return root.unionByName(inner.select(root.columns))


def _united(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
