"""Byte-level BPE: texts to token ids and back, exactly, for rank files of public vocabularies."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from tokenizers import models

from .common import column, small_batches, table, unpacked, whole_row

# White space as Unicode defines it; the \s of Python's engines also takes the separators U+001C to U+001F.
SPACE = r"\p{White_Space}"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
                      rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_PIECES = 300_000        # distinct pieces of text that a worker remembers; about 60 MB


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where it prints, else the next from U+0100 on."""
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in prints else next(spare)) for b in range(256)]


class ByteBpe(dict):
    """Encoder and decoder for one rank file (a base64 token and its rank per line).

    As a mapping it gives the packed ids of a piece of text, tokenized when first asked for.
    """

    def __init__(self, rank_file: bytes):
        super().__init__()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.letters = byte_characters()
        merges = sorted((rank, self.halves(token, ranks)) for token, rank in ranks.items() if len(token) > 1)
        self.model = models.BPE({self.spelled(t): r for t, r in ranks.items()},
                                [(self.spelled(a), self.spelled(b)) for _, (a, b) in merges], ignore_merges=True)
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.lengths = np.array([len(t) for t in self.tokens])

    def spelled(self, token: bytes) -> str:
        return "".join([self.letters[b] for b in token])

    def __missing__(self, piece: str) -> bytes:
        ids = [token.id for token in self.model.tokenize(self.spelled(piece.encode()))]
        self[piece] = packed = np.array(ids, dtype="<u4").tobytes()
        return packed

    @staticmethod
    def halves(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes this one: what is left of its bytes before the last merge."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if len(self) > CACHED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, SPLIT.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))

    def starts(self, ids: bytes) -> np.ndarray:
        """The character in which each token begins; a token that begins inside a split character names that one."""
        raw = np.frombuffer(self.decode(ids), dtype=np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        lengths = self.lengths[np.frombuffer(ids, dtype="<u4")]
        return character[np.cumsum(lengths) - lengths].astype(np.int32)


@lru_cache(maxsize=2)
def bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def read_ranks(path: str | None = None) -> bytes:
    """The rank file at ``path``; by default the multilingual one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as f:
        return f.read()


def by_value(kind: str, rank_file: bytes, work: Callable[[ByteBpe, object], object], to: pa.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``work`` to each value over Arrow batches; null stays null."""
    @F.arrow_udf(kind)
    def apply(values: pa.Array) -> pa.Array:
        own = bpe(rank_file)
        return pa.array((None if v.as_py() is None else work(own, v.as_py()) for v in values), to)

    return apply


def encode_texts(docs: DataFrame, rank_file: bytes, text_col: str = "text") -> DataFrame:
    """Add ``ids``: each whole text as packed token ids (little-endian unsigned 32-bit integers), no special tokens.

    A null or empty text has no ids (an empty value). An input column named ``ids`` is replaced.
    """
    small_batches(docs.sparkSession)
    encode = by_value("binary", rank_file, ByteBpe.encode, pa.binary())
    rows = docs.select(whole_row(docs).alias("row"), F.coalesce(column(docs, text_col), F.lit("")).alias("text"))
    return unpacked(rows.withColumn("codes", encode("text")), "row", docs.columns, ids=F.col("codes"))


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """The bytes that packed ids stand for. A character split between tokens is whole again once both are there."""
    return by_value("binary", rank_file, ByteBpe.decode, pa.binary())(ids)


def token_starts(ids: Column, rank_file: bytes) -> Column:
    """The character offset at which each token begins."""
    return by_value("array<int>", rank_file, ByteBpe.starts, pa.list_(pa.int32()))(ids)


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count per document, with digests of its ids and of the text that they decode to."""
    ranks = read_ranks()
    coded = encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
