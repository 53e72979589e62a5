"""Reasons, wording, message cleanup and screening. Message texts here are made up for the tests."""

from pyspark.sql import functions as F

from paysift.functions import text as tx
from paysift.operators import explain as ex


def _one(spark, expr_fn, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_reason_labels(spark):
    got = _one(spark, tx.reason_label, ["TransactionAmt", "card1", "C1", "card1_device_degree", " id-01 ", "hour",
                                        "dist2", "M4", "V258", "D15", "DeviceInfo", "zzz"])
    assert got == ["unusual amount pattern", "payment card pattern", "historical activity pattern",
                   "shared fraud network linkage", "identity verification context", "unusual transaction timing",
                   "location or address anomaly", "identity consistency signal", "transaction consistency signal",
                   "timing or account age pattern", "unusual device or browser context", "transaction behavior signal"]
    assert tx.reason_label_py("id-31") == "unusual device or browser context"


def test_localized_reasons(spark):
    df = spark.createDataFrame([(["unusual amount pattern", " payment card pattern ", "shared fraud network linkage"],),
                                ([" ", ""],), (["something new"],)], "r array<string>")
    ms = [r[0] for r in df.select(tx.localized_reasons(F.col("r"), tx.MALAY)).collect()]
    en = [r[0] for r in df.select(tx.localized_reasons(F.col("r"), tx.ENGLISH)).collect()]
    assert ms[0] == ("corak jumlah yang luar biasa, corak kad pembayaran yang luar biasa, "
                     "hubungan rangkaian yang mencurigakan")
    assert ms[1] == "corak transaksi" and en[1] == "transaction behavior"
    assert ms[2] == "corak transaksi" and en[2] == "something new"
    assert en[0] == "unusual amount pattern, payment card pattern, shared fraud network linkage"


def test_normalisation(spark):
    assert _one(spark, tx.normalize_language, ["bm", "Bahasa Melayu", "English", None, " MALAY "]) == \
        ["bahasa_melayu", "bahasa_melayu", "english", "english", "bahasa_melayu"]
    assert _one(spark, tx.normalize_profile, ["fast", "template", "judge_demo", None]) == \
        ["fast_route", "fast_route", "judge_demo", "judge_demo"]
    assert _one(spark, tx.parse_flag, ["True", "YES", "no", None, " on ", "1.0"]) == \
        [True, True, False, False, True, False]


def test_fallback_templates(spark):
    df = spark.createDataFrame([(39.0,), (None,), (76.165,)], "a double")
    rows = df.select(*[tx.fallback_message(lang, low, F.col("a")).alias(f"{lang}_{low}")
                       for lang in (tx.ENGLISH, tx.MALAY) for low in (False, True)]).collect()
    assert rows[0]["english_False"] == ("We noticed unusual activity on this RM39.00 transaction. Did you make this "
                                        "transaction? Reply YES to confirm or NO to block it.")
    assert rows[0]["english_True"] == "We saw an unusual payment. Did you make it? Reply YES or NO."
    assert rows[0]["bahasa_melayu_False"] == ("Kami mengesan aktiviti luar biasa pada transaksi RM39.00 ini. Adakah anda "
                                              "yang membuat transaksi ini? Balas YA untuk sahkan atau TIDAK untuk sekat.")
    assert rows[0]["bahasa_melayu_True"] == ("Kami nampak transaksi luar biasa. Adakah anda yang membuat transaksi ini? "
                                             "Balas YA atau TIDAK.")
    assert "on this transaction." in rows[1]["english_False"] and "pada transaksi ini." in rows[1]["bahasa_melayu_False"]
    assert "RM76.17" in rows[2]["english_False"]


# Made-up generated messages with typical wrappers.
WRAPPED = [
    ('Here is a friendly confirmation message:\n\n"Kami mengesan aktiviti luar biasa pada transaksi RM39.00 ini. '
     'Adakah Anda yang membuat transaksi ini? Balas YA untuk sahkan atau TIDAK untuk sekat."\n\nTranslation: We saw it.',
     "Kami mengesan aktiviti luar biasa pada transaksi RM39.00 ini. Adakah anda yang membuat transaksi ini? "
     "Balas YA untuk sahkan atau TIDAK untuk sekat."),
    ("```text\nWe noticed unusual activity on this RM39.00 transaction. Did you make it? Reply YES or NO.\n```",
     "We noticed unusual activity on this RM39.00 transaction. Did you make it? Reply YES or NO."),
    ("Message:  Anda telah  membuat transaksi. Anda perlu balas YA atau TIDAK.   Nota: ini mesej.",
     "Anda telah membuat transaksi. Anda perlu balas YA atau TIDAK."),
    (None, ""),
    ("Confirmation  message: keep me", "Confirmation message: keep me"),
]


def test_clean_generated_messages(spark):
    got = _one(spark, tx.clean_message, [w for w, _ in WRAPPED])
    assert got == [c for _, c in WRAPPED]


def test_reject_generated_messages(spark):
    cases = [
        ("Here is a message: Reply YES or NO.", "english", True),
        ("Kami nampak payment luar biasa. Balas YA atau TIDAK.", "bahasa_melayu", True),
        ("You made a payment. Reply YES or NO.", "english", True),
        ("We noticed unusual activity. Did you make it? Reply YES or NO.", "english", False),
        ("Kami nampak transaksi luar biasa. Balas YA atau TIDAK.", "bahasa_melayu", False),
        ("", "english", True),
        ("We know it was odd. Reply yes.", "english", False),
    ]
    df = spark.createDataFrame(cases, "t string, lang string, expected boolean")
    got = df.select(tx.reject_message(F.col("t"), F.col("lang")).alias("r"), "expected").collect()
    assert [r.r for r in got] == [r.expected for r in got]


def test_payment_reasons_follow_importance_and_presence(spark):
    importance = spark.createDataFrame(
        [("m", "V258", 5.0), ("m", "card1", 4.0), ("m", "C1", 3.0), ("m", "card2", 2.5), ("m", "D4", 2.0),
         ("m", "card1_device_degree", 1.0), ("m", "not_a_column", 9.0)],
        "model_name string, feature_name string, importance double")
    payments = spark.createDataFrame(
        [(1, None, 10, 1.0, 5.0, None), (2, None, None, None, None, None), (3, 7.0, 11, None, None, 2.0)],
        "TransactionID long, V258 double, card1 long, C1 double, card2 double, D4 double")
    identity = spark.createDataFrame([(1, "A"), (3, None)], "TransactionID long, DeviceInfo string")
    decisions = spark.createDataFrame([(1, "Flag"), (2, "Approve"), (3, "Block")], "TransactionID long, status string")
    got = {r.TransactionID: r for r in ex.explain_decisions(decisions, payments, identity, importance).collect()}
    assert got[1].reasons == ["payment card pattern", "historical activity pattern", "shared fraud network linkage"]
    assert got[2].reasons == ["transaction behavior signal", "transaction consistency signal",
                              "payment card pattern"]
    assert got[3].reasons == ["transaction consistency signal", "payment card pattern",
                              "timing or account age pattern"]
    assert got[3].explanation.startswith("Blocked because the payment shows multiple strong fraud indicators.")
    assert got[1].explanation == ("Flagged for review because the payment looks unusual, but not certain fraud yet. "
                                  "Main drivers: payment card pattern, historical activity pattern, shared fraud "
                                  "network linkage.")


def test_choose_flag_messages(spark):
    flagged = spark.createDataFrame([(1,), (2,), (3,)], "TransactionID long")
    amounts = spark.createDataFrame([(1, 39.0), (2, None), (3, 12.5)], "TransactionID long, TransactionAmt double")
    msgs = spark.createDataFrame(
        [(1, "bm", "Mesej: Kami nampak transaksi luar biasa. Adakah Anda buat? Balas YA atau TIDAK.",
          "2026-01-01 10:00:00", "w"),
         (1, "bm", "Here is a message: old", "2026-01-01 09:00:00", "w"),
         (3, "english", "You did this? yes", "2026-01-01 10:00:00", "w")],
        "TransactionID long, language string, generated_text string, generated_at string, writer string") \
        .withColumn("generated_at", F.col("generated_at").cast("timestamp"))
    got = {r.TransactionID: r for r in ex.choose_flag_messages(flagged, amounts, msgs).collect()}
    assert got[1].source == "generated" and got[1].language == "bahasa_melayu"
    assert got[1].message == "Kami nampak transaksi luar biasa. Adakah anda buat? Balas YA atau TIDAK."
    assert got[2].source == "template" and got[2].language == "english" and "this transaction." in got[2].message
    assert got[3].source == "template" and "RM12.50" in got[3].message


def test_flag_prompts_cover_languages_and_reading_levels(spark):
    flagged = spark.createDataFrame([(1, ["unusual amount pattern"]), (2, [])], "TransactionID long, reasons array<string>")
    amounts = spark.createDataFrame([(1, 39.0), (2, None)], "TransactionID long, TransactionAmt double")
    got = ex.build_flag_prompts(flagged, amounts).collect()
    assert len(got) == 8
    assert {(r.language, r.low_literacy) for r in got if r.TransactionID == 1} == {
        ("english", False), ("english", True), ("bahasa_melayu", False), ("bahasa_melayu", True)}
    one_en = [r for r in got if r.TransactionID == 1 and r.language == "english" and not r.low_literacy][0]
    assert "RM39.00" in one_en.prompt and "unusual amount pattern" in one_en.prompt and "YES" in one_en.prompt
    one_ms = [r for r in got if r.TransactionID == 1 and r.language == "bahasa_melayu" and not r.low_literacy][0]
    assert "corak jumlah yang luar biasa" in one_ms.prompt and "TIDAK" in one_ms.prompt
    two = [r for r in got if r.TransactionID == 2 and r.language == "english" and r.low_literacy][0]
    assert "RM" not in two.prompt and "transaction behavior" in two.prompt
    assert len({r.prompt for r in got if r.TransactionID == 2}) == 4


def test_cents_rounding_follows_the_stored_double(spark):
    import random
    from decimal import ROUND_HALF_EVEN, Decimal

    rng = random.Random(3)
    values = [76.165, 1.005, 0.125, 0.375, 2.675, 92.825, 0.0, 99.995, 1e-9]
    values += [round(rng.uniform(0, 2000), 3) for _ in range(3000)] + [rng.uniform(0, 500) for _ in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(tx.round_cents_half_even(F.col("x"))).collect()]
    for v, g in zip(values, got):
        assert g == float(Decimal(v).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)), v
