"""Near-duplicates: ProbMinHash signatures of weighted shingles, banding, exact verification, and classes of linked texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .common import column, small_batches, stored, table, unpacked, whole_row
from .textarrays import scramble, shingles, slices, word_hashes

SIMILARITY = 0.8
BANDS, ROWS = 20, 4           # a pair at 0.8 shares no band with probability (1 - 0.8^4)^20 = 0.00003
BLOCK, BLOCK_BYTES = 256, 1 << 23     # about as many texts, and bytes of them, of a bucket meet as many others in one task


def weighted(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs with the number of times each occurs."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    return hashes[first], text[first], np.diff(np.append(first, len(hashes))).astype(float)


def signatures(hashes: np.ndarray, text: np.ndarray, weight: np.ndarray, texts: int, size: int = BANDS * ROWS) -> np.ndarray:
    """One ProbMinHash signature of ``size`` shingles for each text.

    Every shingle sends arrivals at the pace of its weight, each to a random slot; a slot keeps its earliest shingle.
    A shingle stops once its next arrival is later than the earliest ones in all slots of its text. Two texts agree in
    a slot with the probability of their weighted (probability) Jaccard similarity. Texts without shingles keep zeros.
    """
    earliest, owner = np.full(texts * size, np.inf), np.zeros(texts * size, dtype=np.uint64)
    time, state = np.zeros(len(hashes)), hashes
    while len(hashes):
        state = scramble(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0**53) / weight
        slot = text * size + (scramble(state) % np.uint64(size)).astype(np.int64)
        better = time < earliest[slot]
        np.minimum.at(earliest, slot[better], time[better])
        won = better & (earliest[slot] == time)
        owner[slot[won]] = hashes[won]
        latest = earliest.reshape(texts, size).max(axis=1)
        on = time < latest[text]
        hashes, text, weight, time, state = hashes[on], text[on], weight[on], time[on], state[on]
    return owner.reshape(texts, size)


def band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, text) to (id, bands): one hash for each band of the signature; texts without words are left out."""
    for batch in batches:
        for at, texts in slices(batch.column("text")):
            hashes, text, weight = weighted(*shingles(*word_hashes(texts)))
            known = np.unique(text)
            if len(known):
                owners = signatures(hashes, text, weight, len(texts))[known].reshape(len(known), BANDS, ROWS)
                keys = np.zeros((len(known), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for r in range(ROWS):
                    keys = scramble(keys + owners[:, :, r])
                bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
                yield pa.record_batch([batch.column("id").slice(at, len(texts)).take(pa.array(known)), bands], ["id", "bands"])


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact probability Jaccard similarity of the weighted shingles of each pair of texts; 0 where one has no words."""
    sides = [weighted(*shingles(*word_hashes(side))) for side in (left, right)]
    hashes, text = (np.concatenate([s[k] for s in sides]) for k in (0, 1))
    a = np.concatenate([sides[0][2], np.zeros(len(sides[1][0]))])
    b = np.concatenate([np.zeros(len(sides[0][0])), sides[1][2]])
    order = np.lexsort((hashes, text))
    hashes, text, a, b = hashes[order], text[order], a[order], b[order]
    twin = np.flatnonzero((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    a[twin] += a[twin + 1]
    b[twin] += b[twin + 1]
    keep = np.ones(len(hashes), dtype=bool)
    keep[twin + 1] = False
    text, a, b = text[keep], a[keep], b[keep]
    # A shared shingle x adds 1 / sum over y of max(a_y / a_x, b_y / b_x). With shingles in the order of a / b, the
    # larger part is b's before x and a's from x on, so two running totals give every sum.
    order = np.lexsort((a / (a + b), text))
    text, a, b = text[order], a[order], b[order]
    first = np.searchsorted(text, np.arange(len(left) + 1))
    before_a, before_b = np.append(0, np.cumsum(a)), np.append(0, np.cumsum(b))
    x = np.flatnonzero((a > 0) & (b > 0))
    from_x = before_a[first[text[x] + 1]] - before_a[x]
    up_to_x = before_b[x] - before_b[first[text[x]]]
    return np.bincount(text[x], 1 / (from_x / a[x] + up_to_x / b[x]), minlength=len(left))


def close_pairs(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, left in slices(batch.column("left")):
                right = batch.column("right").slice(at, len(left))
                found = np.flatnonzero(similarities(left, right) >= threshold - 1e-9)
                yield batch.slice(at, len(left)).select(["a", "b"]).take(pa.array(found))

    return keep


def most_similar(texts: pa.Array, left: np.ndarray, right: np.ndarray, columns: int = 1 << 13) -> np.ndarray:
    """An upper bound of the similarity of each text of ``left`` (row) and each other one of ``right`` (column), given
    by their row numbers.

    If a share p of one text's shingles occurs in the other and a share q the other way round, the similarity is at
    most 1 / (1 / p + 1 / q - 1), and just that if no shingle repeats within its text.
    """
    runs = [(at, weighted(*shingles(*word_hashes(part)))) for at, part in slices(texts)]
    hashes, text, weight = (np.concatenate(x) for x in zip(*[(h, t + at, w) for at, (h, t, w) in runs]))
    share = weight / np.bincount(text, weight, minlength=len(texts))[text]
    _, code, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.argsort(code)
    order = order[holders[code[order]] > 1]
    text, share, code = text[order], share[order], (np.cumsum(holders > 1) - 1)[code[order]]
    p, q = np.zeros((2, len(left), len(right)), dtype=np.float32)
    for at in range(0, int(code[-1]) + 1 if len(code) else 0, columns):
        run = slice(*np.searchsorted(code, [at, at + columns]))
        shares = np.zeros((len(texts), columns), dtype=np.float32)
        shares[text[run], code[run] - at] = share[run]
        there = (shares > 0).astype(np.float32)
        p += shares[left] @ there[right].T
        q += there[left] @ shares[right].T
    return p * q / np.maximum(p + q - p * q, 1e-9)


def block_links(threshold: float):
    def find(rows: pa.Table) -> pa.Table:
        texts = rows.column("text").combine_chunks()
        ids, roots, block, one, other = (rows.column(c).to_numpy() for c in ("id", "root", "block", "one", "other"))
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == other)
        a, b = np.nonzero((most_similar(texts, left, right) >= threshold - 1e-4) & (roots[left][:, None] != roots[right]))
        a, b = left[a], right[b]
        if one[0] == other[0]:
            a, b = a[a < b], b[a < b]
        # A link between texts that earlier links of this task join adds nothing to the classes.
        _, group = np.unique(roots, return_inverse=True)
        links = []
        while len(a):
            now_a, now_b, a, b = a[:100], b[:100], a[100:], b[100:]
            close = similarities(texts.take(pa.array(now_a)), texts.take(pa.array(now_b))) >= threshold - 1e-9
            for x, y in zip(now_a[close], now_b[close]):
                if group[x] != group[y]:
                    group[group == group[y]] = group[x]
                    links.append((ids[x], ids[y]))
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    return find


def remaining_links(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all similar texts that share a bucket but no root; ``members`` has (key, id, root).

    Each bucket is cut into blocks, and every two blocks meet in a task that returns links only, so that neither a
    task nor the number of rows grows with all pairs of a large bucket. A root with many texts has blocks of its own,
    which never meet each other: a few stragglers beside a large class cost work in proportion to that class.
    """
    mixed = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    rest = members.join(mixed, "key").select("key", "id", "root")
    lengths = texts.groupBy("id").agg(F.sum(F.octet_length("text")).alias("bytes"))
    rest = stored(rest.join(lengths, "id"), "uncompared")
    classes = rest.groupBy("key", "root").agg(F.count(F.lit(1)).alias("texts"), F.sum("bytes").alias("bytes"))
    owner = F.when((F.col("texts") >= BLOCK) | (F.col("bytes") >= BLOCK_BYTES), F.col("root"))
    parts = F.ceil(F.greatest(F.sum("texts") / BLOCK, F.sum("bytes") / BLOCK_BYTES)).cast("int")
    cuts = (classes.groupBy("key", owner.alias("owner")).agg(parts.alias("parts"))
            .groupBy("key").agg(F.collect_list(F.struct("owner", "parts", F.sequence(F.lit(0), F.col("parts") - 1).alias("part"))).alias("cuts")))
    blocks = F.flatten(F.transform("cuts", lambda c: F.transform(c.part, lambda part: c.withField("part", part))))
    cuts = cuts.select("key", F.transform(blocks, lambda b, number: b.withField("number", number)).alias("blocks"))
    owner = F.when(F.exists("blocks", lambda b: b.owner == F.col("root")), F.col("root"))
    own = F.filter("blocks", lambda b: b.owner.eqNullSafe(F.col("owner")) & (b.part == F.pmod(F.xxhash64("id"), b.parts)))[0].number
    met = F.filter("blocks", lambda b: F.col("owner").isNull() | ~b.owner.eqNullSafe(F.col("owner"))).number
    dealt = (rest.join(cuts, "key").withColumn("owner", owner).select("key", "id", "root", own.alias("block"), F.explode(met).alias("with"))
             .select("key", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"), "block", "id", "root"))
    return dealt.join(texts, "id").groupBy("key", "one", "other").applyInArrow(block_links(threshold), "a long, b long").distinct()


def linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b").select("a", "b", "left", "right"))
    return both.mapInArrow(close_pairs(threshold), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """(id, root) for every id in a link (a, b): the smallest id that can be reached over links.

    Alternates two steps until each id has one link, to its root: larger neighbours of an id move to its smallest
    neighbour, then smaller neighbours and the id itself do. Chains shorten fast, so the number of rounds grows slowly with their
    length. Every step's links go to the shared folder.
    """
    def down(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    def smallest(df: DataFrame) -> DataFrame:
        return stored(df.groupBy("a").agg(F.min("b").alias("m")), "smallest").withColumn("m", F.least("a", "m"))

    def open_ids(df: DataFrame) -> int:
        """Ids with several smaller neighbours, or with smaller and larger ones."""
        ends = df.select(F.col("a").alias("id"), F.lit(1).alias("up")).union(df.select("b", F.lit(0)))
        return ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 or (up = 1 and low = 0)").count()

    links = stored(down(links), "links")
    while open_ids(links):
        both = links.union(links.select("b", "a"))
        links = stored(down(both.join(smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))), "links")
        moved = links.join(smallest(links), "a")
        links = stored(down(moved.select("b", "m").union(moved.select("a", "m")).toDF("a", "b")), "links")
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(links.select("b", "b").distinct())


def similar_links(buckets: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join all similar texts that share a bucket; ``buckets`` has (key, id), ``texts`` has (id, text).

    First each bucket is compared with its leader, the text that shares the most buckets with others, which joins most
    near copies by n pairs and not n^2. Then the texts of a bucket that are still in different classes are compared.
    """
    sizes = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = stored(buckets.join(sizes, "key"), "shared-buckets")
    weights = stored(shared.groupBy("id").agg(F.sum("n").alias("weight")), "candidates")
    texts = stored(texts.join(weights.select("id"), "id", "left_semi"), "candidate-texts")
    members = shared.join(weights, "id")
    leaders = members.groupBy("key").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader"))
    compared = stored(shared.join(leaders, "key").where("id != leader").select("key", "id", "n", "leader"), "led-buckets")
    links = stored(linked(compared.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), texts, threshold), "links")
    # Two steps along the links find a common root for most texts that they join; a bucket of two has no pair left.
    up = stored(links.groupBy(F.col("b").alias("id")).agg(F.least(F.min("a"), F.col("id")).alias("root")), "first-roots")
    roots = up.join(up.toDF("root", "top"), "root", "left").select("id", F.coalesce("top", "root").alias("root"))
    apart = compared.where("n > 2").join(roots, "id", "left").select("key", "id", F.coalesce("root", "id").alias("root"))
    return links.union(stored(remaining_links(apart, texts, threshold), "remaining-links"))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``class_id``, the smallest id among all documents that a chain of near-duplicates leads to, and ``kept``,
    which is true for one row of each class.

    Two texts are near-duplicates if the probability Jaccard similarity of their five-word shingles, weighted by how
    often they occur, is at least ``threshold``. Candidates come from banded signatures and are verified exactly.
    Equal texts are one class, empty and null ones too; blank texts that differ have no shingles and stay alone. Rows
    that repeat an id are one document, similar to whatever any of its texts is similar to. Rows without an id get a
    null class and are kept. Input columns of the two names are replaced.

    Only one text of each set of copies takes part in the search. A pair at exactly 0.8 is missed with probability
    0.00003, more similar ones more rarely.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(column(docs, text_col), F.lit("")).alias("text")).where("id is not null")
    copies = rows.select("id", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"))
    firsts = stored(copies.groupBy("h1", "h2").agg(F.min("id").alias("first")), "first-copies")
    bands = rows.mapInArrow(band_keys, "id long, bands array<bigint>")
    buckets = bands.join(firsts.select(F.col("first").alias("id")).distinct(), "id", "left_semi").select("id", F.explode("bands").alias("key"))
    links = similar_links(stored(buckets.distinct(), "buckets"), rows, threshold)
    same = copies.join(firsts, ["h1", "h2"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    classes = components(links.union(same)).select(F.col("id").alias("member"), "root")
    whole = docs.select(whole_row(docs).alias("row"), docs[id_col].cast("long").alias("id"))
    joined = whole.where("id is not null").join(classes, F.col("id") == F.col("member"), "left")
    # The join has already brought the rows of an id together.
    first = F.row_number().over(Window.partitionBy("id").orderBy("id")) == 1
    joined = joined.select("row", F.coalesce("root", "id").alias("class"), ((F.coalesce("root", "id") == F.col("id")) & first).alias("first"))
    without_id = whole.where("id is null").select("row", F.col("id").alias("class"), F.lit(True).alias("first"))
    return unpacked(joined.union(without_id), "row", docs.columns, class_id=F.col("class"), kept=F.col("first"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return near_duplicate_classes(table(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id", "kept")
