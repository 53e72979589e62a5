"""Routing, percentile scores, ranking metrics, threshold search and calibration on small built inputs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from paysift.functions.routing import route_status, score_from_cutpoints
from paysift.operators import metrics as met
from paysift.operators import scoring as sc
from paysift.plans.decisions import fit_platt_frame


def test_route_bounds_are_inclusive_in_flag(spark):
    df = spark.createDataFrame([(69,), (70,), (90,), (91,)], "s int")
    got = [r[0] for r in df.select(route_status(F.col("s"), 70, 90)).collect()]
    assert got == ["Approve", "Flag", "Flag", "Block"]


def test_percentile_score_against_reference(spark):
    ref = spark.createDataFrame([(0.1,), (0.2,), (0.2,), (0.3,)], "probability double")
    cuts = sc.reference_cutpoints(ref)
    new = spark.createDataFrame([(1, 0.2), (2, 0.05), (3, 0.9), (4, None)], "id int, probability double")
    got = {r.id: r.s for r in new.select("id", score_from_cutpoints(F.col("probability"), cuts).alias("s")).collect()}
    assert got == {1: 75, 2: 0, 3: 100, 4: 100}


def test_cutpoints_equal_direct_percentiles(spark):
    rng = random.Random(5)
    ref = [round(rng.random() ** 3, 4) for _ in range(500)]
    new = [round(rng.random(), 4) for _ in range(300)] + ref[:50]
    cuts = sc.reference_cutpoints(spark.createDataFrame([(p,) for p in ref], "probability double"))
    df = spark.createDataFrame([(i, p) for i, p in enumerate(new)], "i int, probability double")
    got = {r.i: r.s for r in df.select("i", score_from_cutpoints(F.col("probability"), cuts).alias("s")).collect()}
    srt = np.sort(np.array(ref))
    for i, p in enumerate(new):
        expected = int(np.clip(np.rint(100 * np.searchsorted(srt, p, side="right") / len(ref)), 0, 100))
        assert got[i] == expected


def _brute_roc_ap(pairs):
    pos = [p for p, y in pairs if y == 1]
    neg = [p for p, y in pairs if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    roc = wins / (len(pos) * len(neg))
    ap, prev_recall = 0.0, 0.0
    for t in sorted({p for p, _ in pairs}, reverse=True):
        sel = [y for p, y in pairs if p >= t]
        recall = sum(sel) / len(pos)
        ap += (recall - prev_recall) * (sum(sel) / len(sel))
        prev_recall = recall
    return roc, ap


def test_ranking_metrics_match_pairwise_definition(spark):
    rng = random.Random(7)
    pairs = [(round(rng.random(), 2), int(rng.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "probability double, label int")
    got = met.ranking_metrics(df).first()
    roc, ap = _brute_roc_ap(pairs)
    assert math.isclose(got.roc_auc, roc, abs_tol=1e-12) and math.isclose(got.pr_auc, ap, abs_tol=1e-12)
    assert math.isclose(got.brier, sum((p - y) ** 2 for p, y in pairs) / len(pairs), abs_tol=1e-12)
    approx = met.approx_roc_auc(df).first()
    assert abs(approx.roc_auc - roc) < 0.005 and approx.positives == got.positives


def test_single_class_gives_null_roc(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "probability double, label int")
    got = met.ranking_metrics(df).first()
    assert got.roc_auc is None and got.pr_auc is None


def test_threshold_search_unit_case(spark):
    # scores 0..100 once each; fraud exactly at scores >= 98
    scored = spark.createDataFrame([(s, int(s >= 98)) for s in range(101)], "risk_score int, label int")
    limits = met.Limits(max_approve_fraud_rate=0.05, max_fpr_at_block=0.05, target_block_share=0.02)
    grid = met.threshold_grid(spark, scored, limits)
    assert grid.count() == 4515
    assert grid.where("strict").count() == 180
    best = met.optimize_thresholds(spark, grid, limits).first()
    assert (best.approve_threshold, best.block_threshold, best.pool) == (62, 97, "strict")


def test_threshold_search_falls_back_to_defaults(spark):
    scored = spark.createDataFrame([(50, 0)], "risk_score int, label int")
    best = met.optimize_thresholds(spark, met.threshold_grid(spark, scored)).first()
    assert best.pool in ("relaxed", "default")
    empty = spark.createDataFrame([], "risk_score int, label int")
    best = met.optimize_thresholds(spark, met.threshold_grid(spark, empty)).first()
    assert (best.approve_threshold, best.block_threshold, best.pool) == (65, 98, "default")


def _newton_platt(p, y):
    a, b = 0.0, 0.0
    for _ in range(100):
        z = a * p + b
        q = 1 / (1 + np.exp(-z))
        g = np.array([np.sum((q - y) * p) + a, np.sum(q - y)])
        w = q * (1 - q)
        h = np.array([[np.sum(w * p * p) + 1, np.sum(w * p)], [np.sum(w * p), np.sum(w)]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
    return a, b


def test_platt_fit_matches_newton(spark):
    rng = np.random.default_rng(11)
    p = rng.random(2000) ** 2
    y = (rng.random(2000) < p).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(p, y)], "p_raw double, label int")
    got = fit_platt_frame(spark, df).first()
    a, b = _newton_platt(p, y)
    assert not got.identity and abs(got.a - a) < 1e-4 and abs(got.b - b) < 1e-4
    one = fit_platt_frame(spark, spark.createDataFrame([(0.2, 0), (0.3, 0)], "p_raw double, label int")).first()
    assert one.identity and one.a is None


def test_decide_ranks_among_all_payments(spark):
    outputs = spark.createDataFrame(
        [(1, "m1", 0.1), (1, "m2", 0.3), (1, "m2", 0.3), (2, "m1", float("nan")), (2, "m2", 0.5),
         (3, "m1", None), (4, "m1", 0.9), (4, "m2", 0.9)], "TransactionID long, model_name string, raw_prob double")
    from paysift.sources.tables import nan_to_null
    ens = {r.TransactionID: (r.p_raw, r.n_models) for r in sc.ensemble_mean(outputs).collect()}
    assert ens == {1: (0.2, 2), 2: (0.5, 1), 3: (None, 0), 4: (0.9, 2)}
    got = {r.TransactionID: (r.risk_score, r.status) for r in sc.decide(nan_to_null(outputs)).collect()}
    assert got == {1: (33, "Approve"), 2: (67, "Flag"), 3: (100, "Block"), 4: (100, "Block")}
