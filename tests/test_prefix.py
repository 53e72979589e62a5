"""Running totals and order statistics agree with brute force, including ties, nulls and hot groups."""

import random

from pyspark.sql import functions as F

from paysift.operators.prefix import exact_median, exact_medians, nearest_rank_values, running_before


def _rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        g = None if rng.random() < 0.1 else (7 if rng.random() < 0.4 else rng.randint(1, 5))  # 7 is a hot group
        t = rng.randint(0, 50)
        k = rng.randint(0, 3)
        out.append((i, g, t, k, float(rng.randint(1, 9))))
    out += [out[3], out[3], out[10]]  # exact repeats
    return out


def test_running_before_excludes_ties(spark):
    data = _rows(1)
    df = spark.createDataFrame(data, "id long, g long, t long, k long, v double")
    got = running_before(df, ["g"], ["t", "k"], F.floor(F.col("t") / 7), {"n": F.lit(1).cast("long"), "s": F.col("v")},
                         totals=True).select("id", "g", "t", "k", "n", "s", "n_total").collect()
    for r in got:
        same = [x for x in data if x[1] == r["g"]]
        before = [x for x in same if (x[2], x[3]) < (r["t"], r["k"])]
        assert r["n"] == len(before)
        assert abs(r["s"] - sum(x[4] for x in before)) < 1e-9
        assert r["n_total"] == len(same)
    assert len(got) == len(data)


def test_running_before_row_positions_are_a_permutation(spark):
    data = _rows(2)
    df = spark.createDataFrame(data, "id long, g long, t long, k long, v double")
    got = running_before(df, [], ["t", "k"], F.floor(F.col("t") / 5), {"pos": F.lit(1).cast("long")},
                         ties="row").collect()
    positions = sorted(r["pos"] for r in got)
    assert positions == list(range(len(data)))
    ordered = sorted(got, key=lambda r: r["pos"])
    keys = [(r["t"], r["k"]) for r in ordered]
    assert keys == sorted(keys)


def test_exact_median_matches_definition(spark):
    rng = random.Random(3)
    for n in (1, 2, 5, 6, 101):
        vals = [float(rng.choice([1, 2, 2, 3, 10, -4.5, 0.0])) for _ in range(n)]
        df = spark.createDataFrame([(v,) for v in vals] + [(None,)], "v double")
        s = sorted(vals)
        expected = (s[(n - 1) // 2] + s[n // 2]) / 2
        assert exact_median(df, "v") == expected
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None


def test_exact_medians_per_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), ("b", 5.0), ("b", 9.0), ("c", None)],
                               "name string, v double")
    got = {r["name"]: r["median"] for r in exact_medians(df, "name", "v").collect()}
    assert got == {"a": 2.0, "b": 5.0}


def test_nearest_rank_positions(spark):
    # position round-half-even((n-1) q): n=60, q=.99 -> 58; n=20: .95 -> 18, .99 -> 19
    rows = [("x", float(i)) for i in range(60)] + [("y", float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in nearest_rank_values(df, ["g"], "v", {"p95": 0.95, "p99": 0.99}).collect()}
    assert got["x"]["p99"] == 58.0
    assert got["y"]["p95"] == 18.0 and got["y"]["p99"] == 19.0
