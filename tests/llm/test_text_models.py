"""Near-duplicates, models, mixing, sharding, tokens and URL rules on small made-up inputs."""

import base64
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from paysift.llm import byte_bpe, near_duplicates, sharding, source_mixing, url_filter

# Byte-level split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def similarity(a: str, b: str) -> float:
    """Probability Jaccard similarity by its definition."""
    def weights(text):
        w = text.lower().split()
        return Counter(tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1))))

    x, y = weights(a), weights(b)
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x[e] / x[d], y[e] / y[d]) for e in every) for d in x.keys() & y.keys())


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


def test_similarity_is_exact():
    rng = random.Random(1)
    base = " ".join(f"w{rng.randrange(30)}" for _ in range(60)) + " x y z" * 5
    left = [base, base, "a b", "", "a b c d e f"]
    right = [edited(rng, base, 2), base.upper(), "A  b", "a", "f e d c b a"]
    assert near_duplicates.similarities(pa.array(left), pa.array(right)) == pytest.approx([similarity(a, b) for a, b in zip(left, right)])


def test_signatures_estimate_the_similarity():
    rng = random.Random(2)
    a = " ".join(f"w{i}" for i in range(300))
    b = edited(rng, a, 12) + " again" * 40
    hashes = near_duplicates.weighted(*near_duplicates.shingles(*near_duplicates.word_hashes(pa.array([a, b]))))
    s = near_duplicates.signatures(*hashes, 2, 4000)
    assert (s[0] == s[1]).mean() == pytest.approx(similarity(a, b), abs=0.04)


def test_classes_join_chains_and_copies(spark):
    rng = random.Random(3)
    texts = {}
    for group in range(12):
        base = " ".join(f"g{group}w{rng.randrange(5000)}" for _ in range(200))
        for k in range(10):
            texts[len(texts)] = edited(rng, base, k % 4) if k else base
    texts |= {500: "", 501: None, 502: "one two", 503: "One  two", 504: " "}
    rows = [(i, t, 1) for i, t in texts.items()] + [(0, texts[0], 1), (None, "lost", 1)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string, root int")).collect()
    classes = {r["doc_id"]: r["class_id"] for r in found}
    root = {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and (similarity(texts[i] or "", texts[j] or "") >= 0.8 or (texts[i] or "") == (texts[j] or "")):
                old, new = sorted((root[i], root[j]), reverse=True)
                root = {k: new if v == old else v for k, v in root.items()}
    assert classes == root | {None: None}
    assert Counter(r["class_id"] for r in found if r["kept"]) == Counter(set(classes.values()))


def test_similar_texts_are_linked_whatever_leads_their_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 3)
    rng = random.Random(6)
    text = lambda: " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))
    # Bucket 1 holds ten unrelated texts that each share a bucket with many others, and two similar pairs that do not.
    texts = {i: text() for i in range(10)} | {20: text(), 30: text() + " a b c d" * 4}
    texts |= {21: edited(rng, texts[20], 1), 31: texts[30] + " a"}
    texts |= {100 + i: text() for i in range(50)}
    buckets = [(1, i) for i in texts if i < 100] + [(2 + i, k) for i in range(10) for k in [i, *range(100 + 5 * i, 105 + 5 * i)]]
    frame = spark.createDataFrame(list(texts.items()), "id long, text string")
    found = near_duplicates.similar_links(spark.createDataFrame(buckets, "key long, id long"), frame, 0.8).collect()
    assert {tuple(sorted(r)) for r in found} == {(20, 21), (30, 31)}


def test_bound_is_never_below_the_similarity():
    rng = random.Random(7)
    base = " ".join(f"w{rng.randrange(12)}" for _ in range(50)) + " x y z" * 6
    texts = pa.array([edited(rng, base, k) + " x y z" * (k % 3) for k in range(12)] + ["", "a b"])
    all_rows = np.arange(len(texts))
    bound = near_duplicates.most_similar(texts, all_rows, all_rows, columns=16)
    for i in all_rows:
        exact = near_duplicates.similarities(texts.take(pa.array([i] * len(texts))), texts)
        assert (bound[i] >= exact - 1e-5)[all_rows != i].all()


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 300) if i % 50] + [(5, 5), (900, 301)]
    found = dict(map(tuple, near_duplicates.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: (i - 1) // 50 * 50 + 1 for i in range(1, 301)} | {301: 301, 900: 301}


def test_mixing_keeps_every_document_and_the_repetition_limit(spark):
    rows = [(i, s, n) for s, docs, n in (("big", 900, 100), ("small", 90, 50), (None, 40, 70)) for i in range(docs)]
    docs = spark.createDataFrame([(k, s, n, 7) for k, (_, s, n) in enumerate(rows)], "doc_id long, source string, tokens int, epoch int")
    found = source_mixing.mix_sources(docs, max_epochs=3).collect()
    seen, tokens = Counter(r["doc_id"] for r in found), Counter()
    for r in found:
        tokens[r["source"]] += r["tokens"]
    assert set(seen) == set(range(len(rows))) and max(seen.values()) == 3
    assert tokens["big"] == 90_000 and tokens[None] == pytest.approx(3 * 2800, abs=200)
    assert 1 < tokens["small"] / 4500 < 3
    half = Counter(r["source"] for r in found if r["place"] < 0.5)
    assert half["big"] == pytest.approx(450, abs=5)
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_mixing_stage_keeps_rows_with_missing_and_repeated_ids(spark):
    rows = [(None, f"no id {i}", "big") for i in range(20)] + [(7, f"same id {i}", "big") for i in range(20)] + [(8, "alone", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = Counter(map(tuple, corpus_pipeline.mix_by_source(spark, docs, "").collect()))
    assert set(found) == set(rows) and {found[r] for r in rows[:40]} == {1} and found[rows[40]] <= 2


def test_shuffle_is_one_to_one_and_reproducible(spark):
    for n in (1, 2, 3, 50, 4097):
        moved = sharding.permute(np.arange(n), n, 3)
        assert sorted(moved) == list(range(n)) and (sharding.permute(moved, n, 3, inverse=True) == np.arange(n)).all()
    rows = spark.createDataFrame([(i, f"t{i}") for i in range(100)] + [(None, None)] * 2, "id long, text string")
    place = lambda df: sorted((r["id"] is None, r["id"], r["shard"], r["slot"]) for r in sharding.assign_shards(df, ["id", "text"], 7).collect())
    found = place(rows)
    assert found == place(rows.repartition(5))
    slots = defaultdict(list)
    for _, _, shard, slot in found:
        slots[shard].append(slot)
    assert {len(s) for s in slots.values()} == {14, 15} and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(rows.limit(0), ["id"], 7).count() == 0


def test_tokens_equal_the_public_encoder_and_decode_exactly(spark):
    ranks = byte_bpe.read_ranks()
    vocabulary = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks.splitlines())}
    public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    texts = ["", "Hello  world's 123\n\n  x", "naïve 日本語 🤖🤖 \x1c\x85　 tab\t", "a" * 5000, "".join(map(chr, range(1, 3000))), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    coded = byte_bpe.encode_texts(docs, ranks)
    for r in coded.withColumn("back", byte_bpe.decode_ids(F.col("ids"), ranks)).withColumn("at", byte_bpe.token_starts(F.col("ids"), ranks)).collect():
        text = r["text"] or ""
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == public.encode_ordinary(text) and r["back"].decode() == text
        assert r["at"] == public.decode_with_offsets(ids)[1]


def test_longest_rule_decides_and_trees_judge_the_rest(spark):
    urls = ["http://A.Net/x", "http://example.net/en/1", "http://www.example.net/en/1", "http://net?x", "https://x.example.com/de/a#b", "http://b.org/fr/", "http://notnet/",
            "no scheme", None]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)], "page_id int, url string, host string")
    examples = [(f"http://site{i}.com/page/{i}", 0) for i in range(60)] + [(f"http://win-big-{i}.com/?a={i}&b=1&c=2", 1) for i in range(60)]
    found = url_filter.filter_urls(pages, spark.createDataFrame(examples, "url string, unwanted int"), url_filter.RULES).orderBy("page_id").collect()
    assert [r["rule"] for r in found] == ["net/", "example.net/en/", "example.net/en/", None, "example.com/de/", "org/fr/", None, None, None]
    assert [r["verdict"] for r in found[:3]] == ["block", "allow", "allow"] and (found[0]["host"], found[3]["path"], found[7]["host"]) == ("a.net", "", "")
    new = spark.createDataFrame([("http://win-big-999.com/?a=9&b=1&c=2",), ("http://site999.com/page/9",)], "url string")
    trained = url_filter.filter_urls(new, spark.createDataFrame(examples, "url string, unwanted int"), {}).collect()
    assert [r["verdict"] for r in trained] == ["block", "allow"]
    alone = url_filter.filter_urls(new, spark.createDataFrame([], "url string, unwanted int"), {})
    assert {r["verdict"] for r in alone.collect()} == {"allow"}


def test_stragglers_meet_a_large_class_in_proportion_to_its_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    rng = random.Random(8)
    base = " ".join(f"w{rng.randrange(10**6)}" for _ in range(300))
    texts = {i: edited(rng, base, 1) for i in range(40)} | {50: "unlike all others here", 51: edited(rng, base, 1)}
    frame = spark.createDataFrame(list(texts.items()), "id long, text string")
    members = spark.createDataFrame([(1, i, 0 if i < 40 else i) for i in texts], "key long, id long, root long")
    monkeypatch.setattr(near_duplicates, "block_links", lambda threshold: lambda rows: pa.table(
        {"a": [rows.num_rows], "b": [1000 * rows["one"][0].as_py() + rows["other"][0].as_py()]}))
    met = near_duplicates.remaining_links(members, frame, 0.8).collect()
    monkeypatch.undo()
    assert sum(r["a"] for r in met) < 4 * len(texts)
    found = near_duplicates.remaining_links(members, frame, 0.8).collect()
    # Any link to the large class joins the similar straggler to it; each task returns one.
    assert {max(r) for r in found} == {51} and all(min(r) < 40 for r in found)
