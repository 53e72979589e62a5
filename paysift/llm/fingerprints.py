"""Document fingerprints: bottom-k sketches of word shingles that can be merged and compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, Window

from .common import let, table, words_of

SHINGLE = 5                   # words per shingle
SIZE = 128                    # hashes per sketch
RANGES = 20_000               # most id ranges; bounds the table of their first rows
HASHES = 2.0 ** 64


def sketch(text: Column, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct hashes of the text's word shingles, ascending.

    A text of one to four words is one shingle; a null, empty or blank text has an empty sketch.
    """
    def shingles(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))

    none = F.array().cast("array<bigint>")
    return let(words_of(text), lambda w: F.when(F.size(w) == 0, none).otherwise(
        F.slice(F.sort_array(F.array_distinct(shingles(w))), 1, size)))


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts taken together. Exact: equal to the sketch of all their shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(s: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    top = (F.element_at(s, -1).cast("double") + HASHES / 2) / HASHES
    return F.when(F.size(s) < size, F.size(s).cast("double")).otherwise((size - 1) / top)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both: 1 for two empty sketches."""
    return let(merged(a, b, size), lambda u: F.when(F.size(u) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u)))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` also has; 1 where ``a`` has none."""
    both = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), both / distinct_shingles(a, size)))


def as_text(s: Column) -> Column:
    return F.array_join(s.cast("array<string>"), " ")


def with_next(docs: DataFrame, id_col: str, value: Column, rows_per_range: int = 1000) -> DataFrame:
    """Each row's ``id`` and ``here`` value, with ``there``: the value of the next smaller id, and of the largest id
    after the last.

    Ids are cut into ranges of equal width that are ordered separately, each with a copy of the row that follows it,
    so no task sees more than a range. Rows that repeat an id follow each other by value hash. Rows without an id come
    back with a null ``there``.
    """
    rows = docs.select(docs[id_col].cast("long").alias("id"), value.alias("here"))
    low, high, n = docs.agg(F.min(id_col), F.max(id_col), F.count(id_col)).first()
    if not n:
        return rows.withColumn("there", F.lit(None).cast(rows.schema["here"].dataType))
    ranges = max(1, min(RANGES, n // rows_per_range))
    width = (int(high) - int(low)) // ranges + 1
    ranged = F.expr(f"(id - {int(low)}L) div {width}L")
    # The first row of each range also ends the range above it; the very first row ends the last range.
    firsts = (docs.select(docs[id_col].cast("long").alias("id")).where("id is not null")
              .groupBy(ranged.alias("part")).agg(F.max("id").alias("id")))
    order = Window.orderBy("part")
    above = firsts.select("id", F.coalesce(F.lead("part").over(order), F.first("part").over(order)).alias("above"))
    part = F.coalesce(ranged, -1 - F.pmod(F.xxhash64("here"), F.lit(ranges)))
    ordered = Window.partitionBy("part").orderBy("copy", F.desc("id"), F.xxhash64("here"))
    here = F.struct(part.alias("part"), F.lit(False).alias("copy"))
    places = F.when(F.col("above").isNull(), F.array(here)).otherwise(
        F.array(here, F.struct(F.col("above").alias("part"), F.lit(True).alias("copy"))))
    linked = (rows.join(F.broadcast(above), "id", "left").select(F.explode(places).alias("at"), "id", "here")
              .select("at.part", "at.copy", "id", "here"))
    return linked.withColumn("there", F.lead("here").over(ordered)).where("not copy").select("id", "here", "there")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of each text and of its edited copy, whose second half comes from the next document."""
    docs = table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next(docs, "doc_id", F.struct("text", sketch(F.col("text")).alias("sketch")))
    text, after = F.col("here.text"), F.coalesce(F.col("there.text"), F.lit(""))
    n = F.char_length(text)
    tail = F.floor(n / 2).cast("int")
    edited = pairs.select("id", "here", "there", n.cast("long").alias("n_chars"), F.concat(
        F.substring(text, F.lit(1), n - tail), F.substring(after, F.lit(1), tail)).alias("edited"))
    edited = edited.withColumn("edited_sketch", sketch(F.col("edited")))
    no_hashes = F.array().cast("array<bigint>")
    return edited.select(
        F.col("id").alias("doc_id"), "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("here.sketch")).alias("fingerprint"), as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("here.sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("here.sketch"), F.coalesce(F.col("there.sketch"), no_hashes)).alias("near_next"))
