"""Merkle manifests against trees built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from paysift.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top digest, and for each node its partners from the bottom up."""
    level, paths = [(n, [i]) for i, n in enumerate(nodes)], [[] for _ in nodes]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 2):
            run = level[i:i + 2]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    paths[leaf] += [n for j, (n, _) in enumerate(run) if j != k]
            above.append((sha("".join(n for n, _ in run)), sum((leaves for _, leaves in run), [])))
        level = above
    return level[0][0], paths


@pytest.mark.parametrize("levels", [10, 2])
def test_manifest_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    rng = random.Random(3)
    rows = [(None if i == 5 else i, group, sha(f"{i}{group}"), i) for group, n in (("en", 77), (None, 16), ("é", 1), ("de", 6), ("", 3)) for i in rng.sample(range(999), n)]
    rows += [rows[0], (None, "en", sha("x"), 7)]
    frame = spark.createDataFrame(rows, "id long, group string, leaf string, path int")
    found = merkle.merkle_manifest(frame, "leaf", "group", "id").withColumn("folded", merkle.folded("leaf", "path")).withColumn(
        "broken", merkle.folded(F.lit(sha("other")), "path")).withColumn("proof", merkle.proof_digest("path")).collect()
    assert len(found) == len(rows) and found[0].asDict().keys() == {"id", "group", "leaf", "path", "subroot", "root", "folded", "broken", "proof"}
    groups = sorted({r[1] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    order = {g: sorted([r for r in rows if r[1] == g], key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups}
    trees = {g: tree([r[2] for r in order[g]]) for g in groups}
    root, above = tree([trees[g][0] for g in groups])
    expected = sorted((r[2], trees[g][0], root, sha("".join(trees[g][1][i] + above[k]))) for k, g in enumerate(groups) for i, r in enumerate(order[g]))
    assert sorted((r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == r.root != r.broken for r in found)


def test_single_record_and_empty_table(spark):
    frame = spark.createDataFrame([(1, "a", sha("a"))], "id long, group string, leaf string")
    row = merkle.merkle_manifest(frame, "leaf", "group", "id").withColumn("proof", merkle.proof_digest("path")).first()
    assert (row.subroot, row.root, row.path, row.proof) == (sha("a"), sha("a"), [], sha(""))
    assert merkle.merkle_manifest(frame.limit(0), "leaf", "group", "id").collect() == []


def test_record_digest_tells_values_apart(spark):
    row = spark.range(1).select(merkle.record_digest(F.lit(12), F.lit(None).cast("string"), F.lit("é")).alias("d")).first()
    assert row.d == sha("2:12-2:é")
