"""Token files against the tokenizers library itself."""

import os
import random
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysift.llm import token_files as tf

ODD = ["", None, "a", "  two  spaces \n\n  after lines \t b", "x\x1c !\x1f?", "don't  stop　　 now !", "日本語 テキスト", "1 234  \n", " " * 50 + "end",
       "<|endoftext|> is text", "café  noir é \xa0 x\xa0 y\x85  z", "“quoted”  text… \u3000 a\u2003 b", "  starts", "it's 'tis we'll've ''s x'3 a1b2 3rd (a)b.c,d! é's 5' \"'re\"", "don'\u2019t ’s", "\u2028 \n", "é ퟿ \U0001f600\U0001f600", "\n \n \n a", "word " * 30_000]


@pytest.fixture(scope="module")
def library():
    t = Tokenizer.from_str(tf.read_tokenizer())
    t.encode_special_tokens = True
    return lambda text: [*t.encode(text or "", add_special_tokens=False).ids, tf.END_ID]


def written(frame):
    path = f"{tempfile.mkdtemp(prefix='token-files-')}/ids"
    tf.write_token_files(frame, path, tf.read_tokenizer())
    return path


def test_files_hold_what_the_library_gives(spark, library, monkeypatch):
    monkeypatch.setattr(tf, "BLOCK_BYTES", 200)
    rows = [(i * 3 - 5, text, "x") for i, text in enumerate(ODD)] + [(None, "no id", "y"), (None, "no id", "y"), (4, "same id", "z")]
    path = written(spark.createDataFrame(rows, "doc_id long, text string, ids string"))
    found = tf.read_token_files(spark, path).orderBy("start").collect()
    expected = sorted(((i is not None, i or 0), library(text)) for i, text, _ in rows)
    assert sorted(((r.id is not None, r.id or 0), np.frombuffer(r.ids, "<u4").tolist()) for r in found) == expected
    assert [r.id for r in found] == sorted([r[0] for r in rows], key=lambda i: (i is not None, i or 0))
    assert [r.start for r in found] == np.cumsum([0] + [len(r.ids) // 4 for r in found])[:-1].tolist()
    one = tf.read_token_files(spark, path, ids=[4]).collect()
    assert len(one) == 2 and {r.start for r in one} == {r.start for r in found if r.id == 4}


def test_random_characters(library):
    rng = random.Random(6)
    texts = ["".join(rng.choices(" \n\t'sdltrve3.,é\xa0\u2003’日", k=60)) for _ in range(3000)]
    found = tf.encoder(tf.read_tokenizer()).encode(pa.array(texts))
    assert [[*ids.tolist(), tf.END_ID] for ids in found] == [library(t) for t in texts]


def test_real_texts_share_a_dictionary(spark, root, library):
    docs = spark.read.parquet(os.path.join(root, "sf0.001", "documents.parquet"))
    found = tf.documents_in_token_files(spark, os.path.join(root, "sf0.001")).orderBy("doc_id").collect()
    start = 0
    for doc, row in zip(docs.orderBy("doc_id").collect(), found, strict=True):
        ids = library(doc.text)
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (doc.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    path = written(docs)
    assert spark.read.parquet(f"{path}/dictionary").first().dictionary
    frames, ids = spark.read.parquet(f"{path}/blocks").agg(F.sum(F.octet_length("frames"))).first()[0], 4 * start
    assert frames < ids / 2


def test_empty_table(spark):
    path = written(spark.createDataFrame([], "doc_id long, text string"))
    assert tf.read_token_files(spark, path).collect() == []
