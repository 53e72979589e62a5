"""Streaming jobs equal their batch definitions, whatever the batching, and resume from checkpoints."""

import datetime
import os
import tempfile

from paysift.operators import recovery as rec
from paysift.sources import schemas
from paysift.streaming import card_history as ch
from paysift.streaming import recovery as srec
from paysift.streaming.runner import read_stream


def _write_parts(spark, rows, schema, folder, parts):
    """Write ``rows`` as numbered Parquet files with increasing modification times (arrival order)."""
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i, chunk in enumerate(parts):
        tmp = os.path.join(folder, f"_tmp{i}")
        spark.createDataFrame([rows[j] for j in chunk], schema).coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dst = os.path.join(folder, f"part-{i:03d}.parquet")
        os.replace(os.path.join(tmp, src), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(dst)
    return paths


def _payment_rows():
    rows = []
    for i in range(60):
        card = None if i % 13 == 0 else (9633 if i % 2 else i % 5)
        amt = None if i % 11 == 0 else float(i % 7 + 1)
        rows.append(tuple([i, 0, 1000 + i, amt, "W", card] + [None] * 25))
    rows.insert(20, rows[10])  # repeated delivery, later in arrival order
    return rows


def _expected_history(rows):
    seen, out = set(), {}
    for r in rows:
        if r[0] in seen:
            continue
        seen.add(r[0])
        card, amt = r[5], r[3]
        if card is None:
            out[r[0]] = (card, None, None)
            continue
        prior = [x for x in rows if x[5] == card and x[0] < r[0]]
        prior_ids = {x[0]: x[3] for x in prior}
        n = len(prior_ids)
        s = sum(v or 0.0 for v in prior_ids.values())
        out[r[0]] = (card, n, (s / n) if n and amt is not None else None)
    return out


def test_card_history_any_batching_and_restart(spark):
    rows = _payment_rows()
    base = tempfile.mkdtemp(prefix="history-")
    src = os.path.join(base, "in")
    _write_parts(spark, rows, schemas.PAYMENTS, src, [range(0, 25), range(25, 40)])
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    ch.run_card_history(spark, read_stream(spark, src, schemas.PAYMENTS), out, ckpt)
    first = spark.read.parquet(out).count()
    assert first > 0
    _write_parts(spark, rows, schemas.PAYMENTS, os.path.join(base, "more"), [range(40, len(rows))])
    os.replace(os.path.join(base, "more", "part-000.parquet"), os.path.join(src, "part-002.parquet"))
    os.utime(os.path.join(src, "part-002.parquet"), (1_700_000_009, 1_700_000_009))
    got = ch.run_card_history(spark, read_stream(spark, src, schemas.PAYMENTS), out, ckpt).collect()
    expected = _expected_history(rows)
    assert len(got) == len(expected)
    for r in got:
        card, n, mean = expected[r.TransactionID]
        assert (r.card1, r.prior_count) == (card, n)
        assert (r.prior_amt_mean is None and mean is None) or abs(r.prior_amt_mean - mean) < 1e-12


def test_card_history_runs_without_python_code_for_each_card(spark):
    payments = spark.createDataFrame([(1, 7, 2.0), (2, 7, None), (3, 7, 4.0), (4, None, 1.0), (5, 8, 3.0)], "TransactionID long, card1 long, TransactionAmt double")
    totals = spark.createDataFrame([(7, 2, 10.0)], ch.TOTALS_SCHEMA)
    history = ch.card_history(payments, totals)
    assert "Python" not in history._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in history.collect()} == {(1, 7, 2, 5.0), (2, 7, 3, None), (3, 7, 4, 3.0), (4, None, None, None), (5, 8, 0, None)}
    assert {tuple(r) for r in ch.totals_after(payments, totals).collect()} == {(7, 5, 16.0), (8, 1, 3.0)}


def test_recovery_sends_neither_replies_nor_flagged_payments_whole_to_every_task(spark, capsys):
    decisions = spark.createDataFrame([(1, "Flag"), (2, "Approve")], "TransactionID long, status string")
    replies = spark.createDataFrame([(10, 1, "yes", datetime.datetime(2026, 4, 1), "sms", "bm")], schemas.FLAG_REPLIES)
    srec.best_reply_stream(replies, decisions.select("TransactionID")).explain()
    rec.recovery_resolution(decisions, replies).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "BroadcastHashJoin" not in plans


def test_recovery_stream_honours_late_earlier_reply(spark):
    t = datetime.datetime(2026, 4, 1, 12, 0, 0)
    decisions = spark.createDataFrame([(1, "Flag"), (2, "Flag"), (3, "Approve"), (4, "Flag")],
                                      "TransactionID long, status string")
    replies = [
        (10, 1, "deny", t + datetime.timedelta(hours=1), "sms", "bm"),
        (11, 2, "maybe", t, "app", None),
        (12, 3, "yes", t, "app", None),
        (13, 1, " Confirm ", t, "sms", "English"),          # earlier reply arriving later
        (13, 1, " Confirm ", t, "sms", "English"),          # repeated delivery
        (14, 2, "YA", t + datetime.timedelta(minutes=5), "voice", "bm"),
    ]
    base = tempfile.mkdtemp(prefix="recovery-")
    src = os.path.join(base, "in")
    _write_parts(spark, replies, schemas.FLAG_REPLIES, src, [range(0, 3), range(3, 6)])
    got = {r.TransactionID: r for r in srec.run_resolution(
        spark, read_stream(spark, src, schemas.FLAG_REPLIES), decisions, os.path.join(base, "out"),
        os.path.join(base, "ckpt")).collect()}
    batch = {r.TransactionID: r for r in rec.recovery_resolution(
        decisions, spark.createDataFrame(replies, schemas.FLAG_REPLIES)).select(*rec.RESOLUTION_COLUMNS).collect()}
    assert got == batch
    assert got[1].resolution_state == "Confirmed by user" and got[1].resolution_action == "confirm"
    assert got[2].resolution_state == "Confirmed by user" and got[2].reply_channel == "voice"
    assert got[3].resolution_state == "Not needed"
    assert got[4].resolution_state == "Pending user confirmation" and got[4].resolved_at is None


def test_confirmation_copy_language(spark):
    res = spark.createDataFrame([(1, "confirm", "Bahasa Melayu"), (2, "deny", None), (3, None, "bm")],
                                "TransactionID long, resolution_action string, reply_language string")
    got = {r.TransactionID: r for r in rec.confirmation_copy(spark, res).collect()}
    assert sorted(got) == [1, 2]
    assert (got[1].button, got[1].language) == ("YA", "bahasa_melayu")
    assert got[2].system_text == "Blocked after denial and escalated to manual review."


def test_recent_messages_keeps_last_six(spark):
    t = datetime.datetime(2026, 4, 1)
    msgs = spark.createDataFrame([(1, "en", f"m{i}", t + datetime.timedelta(minutes=i), "w") for i in range(5)]
                                 + [(1, "en", "m0", t, "w")], schemas.GENERATED_MESSAGES)
    replies = spark.createDataFrame([(100 + i, 1, f"r{i}", t + datetime.timedelta(minutes=i), "sms", None)
                                     for i in range(3)], schemas.FLAG_REPLIES)
    got = sorted(rec.recent_messages(msgs, replies).collect(), key=lambda r: r.seq)
    assert [r.seq for r in got] == [1, 2, 3, 4, 5, 6]
    assert [r.text for r in got] == ["m1", "r1", "m2", "r2", "m3", "m4"]
    assert [r.speaker for r in got][:2] == ["assistant", "user"]
