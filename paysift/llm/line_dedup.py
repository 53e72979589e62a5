"""Line dedup: drop lines that several documents share, except in the first document that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import SPACES, lower_ascii, stored, table, unpacked, whole_row


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at both ends and the case of A-Z do not count."""
    return lower_ascii(F.btrim(line, F.lit(SPACES)))


def drop_shared_lines(docs: DataFrame, min_documents: int = 2, min_chars: int = 10, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Rewrite each text without the lines that at least ``min_documents`` documents hold.

    Lines are hashed (two 64-bit hashes) and counted by distinct document; a shared line stays only in the
    smallest id that holds it, with all its repetitions there. Keys under ``min_chars`` characters always stay.
    The kept lines are put together again by their position. Text never takes part in the counting shuffle.

    Returns the input rows and columns with the text rewritten, plus ``n_lines`` (lines before dropping) and
    ``n_dropped``; input columns of those two names are replaced. A null or empty text is one empty line and
    becomes an empty text. Rows that repeat an id count as one document. Rows without an id keep all their
    lines and do not count as documents. An empty table gives an empty table.
    """
    rows = docs.select(whole_row(docs).alias("row"), docs[id_col].alias("id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    line = (rows.where("id is not null").select("id", "version", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .select("id", "version", "pos", line_key(F.col("line")).alias("key"))
            .where(F.char_length("key") >= min_chars)
            .select("id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (line.groupBy("h1", "h2").agg(F.count_distinct("id").alias("n"), F.min("id").alias("keeper"))
              .where(F.col("n") >= min_documents).select("h1", "h2", "keeper"))
    # Written out so that both sides of the join are plain shuffles, whose hot lines Spark can split.
    dropped = (line.join(stored(shared, "shared-lines"), ["h1", "h2"]).where("id > keeper")
               .groupBy("id", "version").agg(F.collect_set("pos").alias("dropped")))
    joined = rows.join(dropped, ["id", "version"], "left")

    lines = F.split("text", "\n")
    n_lines = F.size(lines)
    kept = F.expr("""array_join(transform(array(split(text, '\n')), ls -> transform(
        array_except(sequence(0, size(ls) - 1), dropped), p -> ls[p]))[0], '\n')""")
    return unpacked(joined, "row", docs.columns, **{
        text_col: F.when(F.col("dropped").isNull(), F.col("text")).otherwise(kept),
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long")})


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and dropped lines per document, with the digest of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
