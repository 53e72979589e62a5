"""Token-id files: each document's ids compressed on their own with one shared zstandard dictionary, and an offset index.

A folder of token files holds two Parquet tables, so that it works on any storage that Spark can write:

``dictionary``  one row: the shared dictionary and its SHA-256.
``blocks``      ``part`` and ``block`` number blocks in document order. ``frames`` is a run of zstandard frames, one for
                each document. ``documents`` is their index: id, byte offset and length of the frame, first position and
                number of ids. ``dictionary`` repeats the hash of the dictionary that the frames need.

Reading one short document takes its index entry and its block, not the files around it.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from paysift.session import work_dir

from .common import column, small_batches, table

END_ID = 2
DICTIONARY_BYTES = 64 * 1024
DICTIONARY_DOCUMENTS = 2000      # documents that the dictionary learns from, 8 KB of ids each at most
SAMPLE_BYTES = 8 * 1024
BLOCK_BYTES = 1024 * 1024
REMEMBERED_WORDS = 400_000       # twice as many distinct words at most are held by a worker; about 150 MB

WORDS_AT_ONCE = 1_000_000
# White space beyond ASCII, as its UTF-8 bytes in one number.
WIDE_SPACES = [int.from_bytes(c.encode()) for c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"]

INDEX = "array<struct<id: {id}, offset: bigint, length: bigint, start: bigint, n_tokens: bigint>>"


def byte_kinds() -> np.ndarray:
    """0 for bytes beyond ASCII; white space, letters, digits, apostrophe, other characters."""
    kinds = np.where(np.arange(256) < 128, OTHER, 0).astype(np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = SPACE
    kinds[[*range(65, 91), *range(97, 123)]] = LETTER
    kinds[48:58] = DIGIT
    kinds[39] = APOSTROPHE                                       # begins endings such as 's, which hold letters
    return kinds


def word_starts(text: np.ndarray) -> np.ndarray:
    """Places in UTF-8 bytes that byte-level BPE never joins characters across, so that each part always has the same ids.

    These are the starts of runs of white space, and changes between ASCII letters, digits and other characters. Where
    white space beyond ASCII might come before a run, the parts stay together.
    """
    kind = KINDS[text]
    at = np.flatnonzero(BREAKS[kind[:-1], kind[1:]]) + 1
    before = text[at - 1].astype(np.int32)
    wide = np.flatnonzero(before >= 0x80)
    end = at[wide]
    before = before[wide] | text[end - 2].astype(np.int32) << 8 | text[end - 3].astype(np.int32) << 16
    return np.delete(at, wide[np.isin(before & 0xFFFF, WIDE_SPACES) | np.isin(before, WIDE_SPACES)])


SPACE, LETTER, DIGIT, APOSTROPHE, OTHER = range(1, 6)
KINDS = byte_kinds()
BREAKS = np.zeros((6, 6), bool)
BREAKS[[0, LETTER, DIGIT, APOSTROPHE, OTHER], SPACE] = True
for before, after in ((LETTER, DIGIT), (LETTER, APOSTROPHE), (LETTER, OTHER), (DIGIT, LETTER), (DIGIT, APOSTROPHE), (DIGIT, OTHER), (OTHER, LETTER), (OTHER, DIGIT)):
    BREAKS[before, after] = True


class WordEncoder:
    """Encodes texts with a tokenizer that runs once for each word or other part, as long as it is remembered."""

    def __init__(self, tokenizer: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")   # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True                # their names in a text are ordinary text
        self.merges = self.tokenizer.model
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def packed_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self.recent) > REMEMBERED_WORDS:
            self.recent, self.older = {}, self.recent
        self.recent.update({w: self.older[w] for w in words if w in self.older and w not in self.recent})
        mixed = []
        for w in words:
            if w not in self.recent:
                bare = w[1:] if w[0] == 32 else w
                if bare.isalpha() or bare.isdigit():             # nothing left to split: only the merges are needed
                    spelled = bare.decode() if bare is w else "\u0120" + bare.decode()
                    self.recent[w] = array("I", [t.id for t in self.merges.tokenize(spelled)]).tobytes()
                else:
                    mixed.append(w)
        found = self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in mixed], add_special_tokens=False)
        self.recent.update((w, array("I", f.ids).tobytes()) for w, f in zip(mixed, found))
        return [self.recent[w] for w in words]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        text = np.frombuffer(data, np.uint8)[:offsets[-1]] if data else np.zeros(0, np.uint8)
        cut = np.zeros(len(text) + 1, bool)
        cut[word_starts(text)] = cut[offsets] = True
        cut[:offsets[0]] = False
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        known = self.packed_ids(words.dictionary.to_pylist())
        ids, lengths = np.frombuffer(b"".join(known), "<u4"), np.array([len(k) // 4 for k in known], np.int64)
        first, order = lengths.cumsum() - lengths, words.indices.to_numpy()
        parts = []
        for start in range(0, len(order), WORDS_AT_ONCE):
            word = order[start:start + WORDS_AT_ONCE]
            n = lengths[word]
            parts.append(ids[np.repeat(first[word] - (n.cumsum() - n), n) + np.arange(n.sum())])
        ends = np.concatenate([[0], lengths[order].cumsum()])[np.searchsorted(cuts, offsets)]
        whole = np.concatenate([np.zeros(0, "<u4"), *parts])
        return [whole[a:b] for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at ``path``; by default the byte-level one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def trained_dictionary(texts: DataFrame, tokenizer: str) -> bytes:
    """A dictionary learned from the ids of a bounded sample, chosen by hash; empty for a tiny corpus."""
    key = F.xxhash64("text")
    one_in = max(1, texts.count() // DICTIONARY_DOCUMENTS)
    sample = texts.where(F.pmod(key, F.lit(one_in)) == 0).select(F.substring("text", 1, SAMPLE_BYTES).alias("text"), key.alias("key"))
    heads = sample.orderBy("key", "text").limit(DICTIONARY_DOCUMENTS).collect()
    ids = [i.tobytes()[:SAMPLE_BYTES] for i in encoder(tokenizer).encode(pa.array([r["text"] for r in heads], pa.string()))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [i for i in ids if i]).as_bytes()
    except zstandard.ZstdError:                                  # too few or too short samples
        return b""


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending order of ``id_col`` under ``path``.

    A null or empty text has the end id only. Rows without an id come first; rows with equal ids are all kept, ordered
    by text. An empty table gives files without documents. Other columns are not stored.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(column(docs, id_col).alias("id"), F.coalesce(column(docs, text_col), F.lit("")).alias("text"))
    dictionary = trained_dictionary(texts, tokenizer)
    digest = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(digest, dictionary)], "sha256 string, dictionary binary").write.parquet(f"{path}/dictionary")
    id_type = texts.schema["id"].dataType
    schema = f"part int, block int, dictionary string, frames binary, documents {INDEX.format(id=id_type.simpleString())}"
    end = np.array([end_id], "<u4").tobytes()

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor()
        words, part = encoder(tokenizer), TaskContext.get().partitionId()
        frames, index, size, start, block = [], [], 0, 0, 0

        def finished() -> pa.RecordBatch:
            row = {"part": part, "block": block, "dictionary": digest, "frames": b"".join(frames), "documents": index}
            return pa.RecordBatch.from_pylist([row], arrow)

        arrow = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary", pa.string()), ("frames", pa.binary()), ("documents", pa.list_(pa.struct(
            [("id", id_arrow), *[(c, pa.int64()) for c in ("offset", "length", "start", "n_tokens")]])))])
        for batch in batches:
            for key, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1))):
                ids = ids.tobytes() + end
                frame = pack.compress(ids)
                index.append({"id": key, "offset": size, "length": len(frame), "start": start, "n_tokens": len(ids) // 4})
                frames.append(frame)
                size, start = size + len(frame), start + len(ids) // 4
                if size >= BLOCK_BYTES:
                    yield finished()
                    frames, index, size, block = [], [], 0, block + 1
        if index:
            yield finished()

    from pyspark.sql.pandas.types import to_arrow_type
    id_arrow = to_arrow_type(id_type)
    # The hash in the key spreads rows that share an id or have none.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("id").asc_nulls_first(), F.xxhash64("text").asc(), F.col("text").asc()]
    dealt = texts.repartitionByRange(parts, *order[:2]).sortWithinPartitions(*order)
    dealt.mapInArrow(compress, schema).write.parquet(f"{path}/blocks")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies: id, ``start`` (ids of all documents before it), ``n_tokens``, ``part``, ``block``, frame ``offset`` and ``length``."""
    blocks = spark.read.parquet(f"{path}/blocks")
    entries = blocks.select("part", "block", F.inline("documents"))
    sizes = {r["part"]: r["n"] for r in blocks.select("part", F.element_at("documents", -1).alias("last")).groupBy("part")
             .agg(F.max(F.col("last.start") + F.col("last.n_tokens")).alias("n")).collect()}    # one number for each file
    before, total = [], 0
    for part in sorted(sizes):
        before.append((part, total))
        total += sizes[part]
    offsets = F.broadcast(spark.createDataFrame(before, "part int, before bigint"))
    return entries.join(offsets, "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def read_token_files(spark: SparkSession, path: str, ids: list | None = None) -> DataFrame:
    """Every document, or those with the given ids: ``id``, ``start`` and ``ids`` (packed little-endian 32-bit integers).

    Fails if the frames were written with another dictionary than the one in the folder.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if ids is not None:
        blocks = blocks.where(F.exists("documents", lambda d: d["id"].isin(ids)))
    digest, dictionary = spark.read.parquet(f"{path}/dictionary").first()
    starts = {}
    for r in token_index(spark, path).groupBy("part").agg(F.min("start").alias("start")).collect():
        starts[r["part"]] = r["start"]
    id_type = blocks.schema["documents"].dataType.elementType["id"].dataType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
        for batch in batches:
            for part, written, frames, documents in zip(*batch.columns):
                if written.as_py() != digest:
                    raise ValueError(f"the frames need dictionary {written.as_py()}, found {digest}")
                whole, entries = memoryview(frames.as_buffer()), documents.values.flatten()
                keys, offsets, lengths, begins = entries[:4]
                packed = [reader.decompress(whole[o:o + n]) for o, n in zip(offsets.to_pylist(), lengths.to_pylist())]
                yield pa.RecordBatch.from_arrays([keys, pa.array(begins.to_numpy() + starts[part.as_py()]), pa.array(packed, pa.binary())], ["id", "start", "ids"])

    # A block is a megabyte or one long document: few of them pass to Python at once.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    found = blocks.select("part", "dictionary", "frames", "documents").mapInArrow(unpack, f"id {id_type}, start bigint, ids binary")
    return found if ids is None else found.where(F.col("id").isin(ids))


def documents_in_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and list each document's place, length and checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, read_tokenizer())
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                                                F.crc32("ids").alias("ids_crc32"))
