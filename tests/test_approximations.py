"""Approximate queries stay within their stated tolerances of the exact ones."""

import os

from paysift.plans import decisions, features, reports


def _rank_ok(value, values, exact_pos, n):
    ordered = sorted(values)
    positions = [i for i, v in enumerate(ordered) if v == value]
    return bool(positions) and min(abs(p - exact_pos) for p in positions) <= max(0.01 * n, 0.5)


def test_approx_roc_close_to_exact(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    exact = decisions.roc_auc(spark, data_dir).first()
    approx = decisions.approx_roc_auc(spark, data_dir).first()
    assert abs(exact.roc_auc - approx.roc_auc) <= 0.005
    assert (exact.positives, exact.negatives) == (approx.positives, approx.negatives)


def test_approx_degrees_and_defaults(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    exact = {r.card1: r for r in features.publish_card_profile(spark, data_dir).collect()}
    approx = {r.card1: r for r in features.approx_card_degree(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for card, r in approx.items():
        for col in ("device_degree", "email_degree"):
            e, a = getattr(exact[card], col), getattr(r, col)
            assert (e is None) == (a is None)
            if e is not None:
                assert a > 0 and abs(a - e) <= 0.15 * e
    d_exact = features.profile_defaults(spark, data_dir).first()
    d_approx = features.approx_profile_defaults(spark, data_dir).first()
    assert d_approx.txn_count_default == 0.0
    degrees = [r.device_degree for r in exact.values() if r.device_degree is not None]
    assert _rank_ok(d_approx.device_degree_default, degrees, (len(degrees) - 1) / 2, len(degrees))
    assert abs(d_exact.amt_mean_default - d_approx.amt_mean_default) < 0.05 * d_exact.amt_mean_default


def test_approx_latency_within_rank_tolerance(spark, root):
    data_dir = os.path.join(root, "sf0.01")
    log = spark.read.parquet(os.path.join(data_dir, "request_log.parquet")).collect()
    approx = reports.approx_latency_percentiles(spark, data_dir).collect()
    exact = {(r.response_profile, r.grp): r for r in reports.latency_report(spark, data_dir).collect()}
    for r in approx:
        values = [x.roundtrip_ms for x in log if x.response_profile == r.response_profile
                  and (r.grp == "overall" or (x.status or "error") == r.grp)]
        n = len(values)
        assert r.request_count == exact[(r.response_profile, r.grp)].request_count == n
        for col, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            assert _rank_ok(getattr(r, col), [round(v, 3) for v in values], round((n - 1) * q), n)


def test_approx_latency_is_exact_for_small_groups_and_close_for_large(spark):
    from paysift.operators.latency import QUANTILES, approx_latency_percentiles

    sizes = (1, 2, 60, 199, 200, 999, 5000)
    log = spark.createDataFrame([(f"p{n}", "Flag", float(i * i % 7919)) for n in sizes for i in range(n)],
                                "response_profile string, status string, roundtrip_ms double")
    for r in approx_latency_percentiles(log).collect():
        n = int(r.response_profile[1:])
        values = sorted(float(i * i % 7919) for i in range(n))
        for name, q in QUANTILES.items():
            at = round((n - 1) * q)
            assert r.request_count == n
            if n < 1000:
                assert r[name] == values[at]
            else:
                assert values[at - n // 500] <= r[name] <= values[min(at + n // 500, n - 1)]
