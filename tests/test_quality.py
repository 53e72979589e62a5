"""Running card degrees, calibrators, segments and monthly retraining."""

import os
import random
import tempfile

import numpy as np
from pyspark.sql import functions as F

from paysift.operators.features import add_graph_features_so_far
from paysift.plans import decisions, quality

PAYMENT = "TransactionID long, TransactionDT long, card1 long, DeviceInfo string, P_emaildomain string"


def test_degrees_so_far(spark):
    rng = random.Random(4)
    rows = [(i, i * 50, 7, d, None) for i, d in enumerate(["A", "B", "A", None, "C"])]
    rows += [(rng.randrange(40), rng.randrange(12) * 40, rng.choice([1, 2, None]), rng.choice(["x", "X", "y", None]), rng.choice("pqr")) for _ in range(200)]
    found = add_graph_features_so_far(spark.createDataFrame(rows, PAYMENT)).collect()

    def degree(row, at):
        seen = {r[at] for r in rows if r[2] == row[2] and (r[1], r[0]) <= (row[1], row[0])} - {None}
        return len(seen) if row[2] is not None and row[at] is not None else None

    key = lambda r: tuple((v is not None, v or 0) if not isinstance(v, str) else (True, v) for v in r[:3]) + (str(r[3:]),)
    assert sorted(map(tuple, found), key=key) == sorted(((*r, degree(r, 3), degree(r, 4)) for r in rows), key=key)
    assert [r.card1_device_degree for r in sorted(found, key=lambda r: r.TransactionDT) if r.card1 == 7] == [1, 2, 2, None, 3]


def plain_isotonic(p, y):
    """Pool neighbours that fall, after averaging equal p."""
    blocks = [[v, v, y[p == v].mean(), (p == v).sum()] for v in np.unique(p)]
    i = 0
    while i < len(blocks) - 1:
        a, b = blocks[i], blocks[i + 1]
        if a[2] > b[2]:
            blocks[i:i + 2] = [[a[0], b[1], (a[2] * a[3] + b[2] * b[3]) / (a[3] + b[3]), a[3] + b[3]]]
            i = max(i - 1, 0)
        else:
            i += 1
    return lambda x: np.interp(x, [e for b in blocks for e in b[:2]], [b[2] for b in blocks for _ in (0, 1)])


def test_isotonic_calibration_and_comparison(spark):
    rng = np.random.default_rng(2)
    p = np.round(rng.random(300), 2)
    y = (rng.random(300) < p ** 2).astype(int)
    rows = spark.createDataFrame([(float(a), int(b), i) for i, (a, b) in enumerate(zip(p, y))], "p double, label int, time long")
    found = {r.calibrator: r for r in quality.compare_calibrators_frame(rows, 200, tempfile.mkdtemp(prefix="calibrators-") + "/c").collect()}
    value = plain_isotonic(p[:200], y[:200])(p[200:])
    assert np.isclose(found["isotonic"].brier, np.mean((value - y[200:]) ** 2)) and np.isclose(found["isotonic"].mean_probability, value.mean())
    assert np.isclose(found["identity"].brier, np.mean((p[200:] - y[200:]) ** 2))
    assert {(r.fit_rows, r.test_rows) for r in found.values()} == {(200, 100)}
    flat = {r.calibrator: r.mean_probability for r in quality.compare_calibrators_frame(
        rows.withColumn("label", F.lit(0)), 200, tempfile.mkdtemp(prefix="calibrators-") + "/c").collect()}
    assert len({round(v, 12) for v in flat.values()}) == 1


def test_isotonic_calibration_keeps_the_nearest_value_outside_the_fitted_range(spark):
    rows = spark.createDataFrame([(0.3, 0, 1), (0.4, 1, 2), (0.6, 1, 3), (0.1, 0, 10), (0.35, 1, 11), (0.9, 1, 12)], "p double, label int, time long")
    found = {r.calibrator: r for r in quality.compare_calibrators_frame(rows, 10, tempfile.mkdtemp(prefix="calibrators-") + "/c").collect()}
    assert np.isclose(found["isotonic"].mean_probability, (0 + 0.5 + 1) / 3)


def test_segments_cover_all_scored_payments(spark, root):
    data = os.path.join(root, "odd")
    rows = quality.segment_quality(spark, data).collect()
    scored = decisions.scored_set(spark, data)
    n, frauds = scored.count(), scored.where("label = 1").count()
    for kind in ("product", "network", "device", "history"):
        of = [r for r in rows if r.segment_type == kind]
        assert sum(r.payments for r in of) == n and sum(r.frauds for r in of) == frauds
    assert all(abs(r.approve_share + r.flag_share + r.block_share - 1) < 1e-9 for r in rows)


def test_serving_skew_reports_every_feature(spark, root):
    rows = {r.feature_name: r for r in quality.serving_skew(spark, os.path.join(root, "sf0.001")).collect()}
    assert len(rows) == 4 and len({r.row_count for r in rows.values()}) == 1
    assert rows["card1_txn_count_past"].mean_gap >= 0
