"""From raw documents to token ids: a pipeline of five corpus operators, each stage stored before the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paysift.llm.byte_bpe import encode_texts, read_ranks
from paysift.llm.common import stored, table, whole_row, words_of
from paysift.llm.line_dedup import drop_shared_lines
from paysift.llm.near_duplicates import near_duplicate_classes
from paysift.llm.quality_model import keep_quality
from paysift.llm.source_mixing import mix_sources


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising."""
    return keep_quality(docs, table(spark, data_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each shared line in one document only. ``n_chars`` follows the text."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return near_duplicate_classes(docs).where("kept").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents to flatten the sources' shares, in an order that mixes the sources evenly."""
    # Whole rows are mixed, since ids can be missing or repeat; the text in the key spreads rows without an id.
    sized = docs.select(whole_row(docs).alias("document"), "source", F.size(words_of(F.col("text"))).alias("tokens"),
                        F.xxhash64("doc_id", "text").alias("key"))
    return mix_sources(sized, key_cols=("key",)).orderBy("place").select("document.*")


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each text's token ids."""
    return encode_texts(docs, read_ranks())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_by_source),
    ("byte-level BPE", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each stage's result is written to the shared folder and read again."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
