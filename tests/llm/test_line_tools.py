"""Line dedup, quality rules and fingerprints against plain Python on small made-up texts."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paysift.llm.fingerprints import containment, distinct_shingles, merged, resemblance, sketch, with_next
from paysift.llm.line_dedup import drop_shared_lines
from paysift.llm.quality_rules import apply_quality_rules

SPACES = " \t\n\x0b\x0c\r"
LONG = "this line is long enough to count"
# Made up for the tests: nulls, blanks, repeated rows, shared lines, symbols and a long text.
TEXTS = [
    (1, f"{LONG}\nown line number one\n{LONG}"), (2, f"  {LONG.upper()}\t\nown line number two"), (3, None), (4, ""), (5, " \n\n \t"),
    (6, f"short\n{LONG}"), (7, "short\nshort\nshort"), (7, "short\nshort\nshort"), (None, f"{LONG}\nno id"), (8, "a b c d e f g h " * 4),
    (9, "é ü\x0bñ #$% & | < >"), (10, " ".join(f"w{i % 700}" for i in range(5000))), (11, f"{LONG}\n"),
]


def words(text):
    return [w for w in re.split("[\x20\x09-\x0d]+", text or "") if w]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 5) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, n_lines int").repartition(3)


def test_shared_lines_stay_in_the_first_document_only(docs):
    holders = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    for i, text in TEXTS:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    expected = []
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == i]
        expected.append((i, "\n".join(kept), "extra", len(lines), len(lines) - len(kept)))
    found = drop_shared_lines(docs)
    assert found.columns == ["doc_id", "text", "row", "n_lines", "n_dropped"]
    order = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected, key=order)


def test_rule_counts_match_plain_python(docs):
    for r in apply_quality_rules(docs).collect():
        text, w = r["text"] or "", words(r["text"])
        windows = defaultdict(list)
        for i in range(len(w) - 7):
            windows[tuple(w[i:i + 8])].append(i)
        repeated = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r["kept"] is not None


def test_rules_reject_and_nulls_do_not(docs):
    rules = lambda text: {"long": F.char_length(text) > 1000, "unknown": F.lit(None).cast("boolean")}
    assert {r["doc_id"] for r in apply_quality_rules(docs, rules).where("not kept").collect()} == {10}
    assert apply_quality_rules(docs.limit(0)).count() == 0


def test_sketches_merge_and_estimate(spark):
    numbers = [f"w{i}" for i in range(6000)]
    a, b = " ".join(numbers[:4000]), " ".join(numbers[2000:])
    s = spark.createDataFrame([(a, b, " ".join(numbers), "")], "a string, b string, both string, none string").select(
        *[sketch(F.col(c)).alias(c) for c in ("a", "b", "both", "none")])
    r = s.select(resemblance(F.col("a"), F.col("b")), containment(F.col("a"), F.col("b")), distinct_shingles(F.col("a")),
                 resemblance(F.col("none"), F.col("none")), resemblance(F.col("a"), F.col("none")), merged(F.col("a"), F.col("b")), "both").first()
    assert r[0] == pytest.approx(1 / 3, abs=0.13) and r[1] == pytest.approx(0.5, abs=0.2) and r[2] == pytest.approx(3996, rel=0.3)
    assert (r[3], r[4]) == (1.0, 0.0)
    assert len(set(r[5]) & set(r["both"])) >= 120       # all but shingles across the seam


def test_next_row_over_many_ranges(spark):
    ids = [3 * i * i for i in range(200)]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids] + [(None, "lost")], "id long, text string")
    found = {r["id"]: r["there"] for r in with_next(rows, "id", F.col("text"), rows_per_range=10).collect()}
    ordered = sorted(ids, reverse=True)
    assert found == {i: f"t{ordered[(k + 1) % len(ordered)]}" for k, i in enumerate(ordered)} | {None: None}
    assert with_next(rows.limit(0), "id", F.col("text")).count() == 0
