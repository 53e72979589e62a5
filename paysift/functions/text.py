"""Presentation text as column expressions: normalisation, reasons, messages, cleanup, screening."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ENGLISH, MALAY = "english", "bahasa_melayu"

# Spellings read as Malay; anything else (null too) is English.
MALAY_SPELLINGS = ("bm", "ms", "bahasa", "bahasa melayu", "bahasa_melayu", "malay", "melayu")
# Spellings of the fast template wording; anything else is the natural wording.
FAST_SPELLINGS = ("fast", "fast_route", "speed", "speed_mode", "template")
# Texts read as a true low-literacy flag.
TRUTHY_TEXTS = ("1", "true", "yes", "on")


def normalize_language(c: Column) -> Column:
    return F.when(F.lower(F.trim(c)).isin(*MALAY_SPELLINGS), F.lit(MALAY)).otherwise(F.lit(ENGLISH))


def normalize_profile(c: Column) -> Column:
    return F.when(F.lower(F.trim(c)).isin(*FAST_SPELLINGS), F.lit("fast_route")).otherwise(F.lit("judge_demo"))


def parse_flag(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c.cast("string"))).isin(*TRUTHY_TEXTS), F.lit(False))


# Reason label rules, first match wins: (exact names, name prefixes, label).
REASON_RULES = (
    (("transactionamt", "card1_amt_mean_past"), (), "unusual amount pattern"),
    (("transactiondt", "hour", "day"), (), "unusual transaction timing"),
    (("card1_device_degree", "card1_email_degree"), (), "shared fraud network linkage"),
    (("deviceinfo", "devicetype", "id_30", "id_31", "id_32", "id_33"), (), "unusual device or browser context"),
    (("p_emaildomain", "r_emaildomain"), (), "email identity mismatch"),
    ((), ("dist", "addr"), "location or address anomaly"),
    ((), ("card",), "payment card pattern"),
    ((), ("c",), "historical activity pattern"),
    ((), ("d",), "timing or account age pattern"),
    ((), ("m",), "identity consistency signal"),
    ((), ("v",), "transaction consistency signal"),
    ((), ("id_",), "identity verification context"),
)
DEFAULT_REASON = "transaction behavior signal"


def reason_label(feature_name: Column) -> Column:
    """Presentation-safe reason for a technical feature name."""
    n = F.regexp_replace(F.lower(F.trim(feature_name)), "^id-", "id_")
    expr = None
    for names, prefixes, label in REASON_RULES:
        cond = n.isin(*names) if names else None
        for p in prefixes:
            c = n.startswith(p)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_REASON))


def reason_label_py(name: str) -> str:
    """The same rule for a name known on the driver (feature lists of a model)."""
    n = name.strip().lower()
    if n.startswith("id-"):
        n = "id_" + n[3:]
    for names, prefixes, label in REASON_RULES:
        if n in names or any(n.startswith(p) for p in prefixes):
            return label
    return DEFAULT_REASON


# English reason label -> Malay wording; unknown labels read "corak transaksi".
MALAY_REASONS = {
    "unusual amount pattern": "corak jumlah yang luar biasa",
    "payment card pattern": "corak kad pembayaran yang luar biasa",
    "historical activity pattern": "corak aktiviti lepas yang luar biasa",
    "shared fraud network linkage": "hubungan rangkaian yang mencurigakan",
    "unusual transaction timing": "masa transaksi yang luar biasa",
    "unusual device or browser context": "peranti atau pelayar yang tidak biasa",
    "email identity mismatch": "padanan e-mel yang mencurigakan",
    "location or address anomaly": "lokasi atau alamat yang luar biasa",
    "timing or account age pattern": "masa atau umur akaun yang luar biasa",
    "identity consistency signal": "isyarat identiti yang tidak sepadan",
    "transaction consistency signal": "corak transaksi yang tidak konsisten",
    "identity verification context": "konteks pengesahan identiti",
}
MALAY_GENERIC_REASON = "corak transaksi"
EMPTY_REASONS = {ENGLISH: "transaction behavior", MALAY: "corak transaksi"}


def localized_reasons(reasons: Column, language: str) -> Column:
    """Reasons as one text: English joined by ', '; Malay mapped then joined; a default when none."""
    labels = F.filter(F.transform(reasons, lambda r: F.trim(r)), lambda r: r.isNotNull() & (r != ""))
    if language == MALAY:
        lookup = F.create_map(*[F.lit(x) for kv in MALAY_REASONS.items() for x in kv])
        labels = F.transform(labels, lambda r: F.coalesce(F.element_at(lookup, r), F.lit(MALAY_GENERIC_REASON)))
    return F.when(F.size(labels) == 0, F.lit(EMPTY_REASONS[language])).otherwise(F.array_join(labels, ", "))


# Explanation sentence per route; {R} is the joined reasons.
EXPLANATIONS = {
    "Approve": "Approved automatically because this payment fits a low-risk pattern. Main monitored signals: {R}.",
    "Block": "Blocked because the payment shows multiple strong fraud indicators. Main drivers: {R}.",
    "Flag": "Flagged for review because the payment looks unusual, but not certain fraud yet. Main drivers: {R}.",
}


def status_explanation(status: Column, reasons: Column) -> Column:
    joined = F.when(F.size(reasons) > 0, F.array_join(reasons, ", ")).otherwise(F.lit("transaction behavior"))
    expr = None
    for route, template in EXPLANATIONS.items():
        head, tail = template.split("{R}")
        text = F.concat(F.lit(head), joined, F.lit(tail))
        expr = F.when(status == route, text) if expr is None else expr.when(status == route, text)
    return expr


_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def round_cents_half_even(x: Column) -> Column:
    """Round a double to cents, half to even, judged on its exact binary value.

    ``bround`` judges ties on the shortest decimal text of the double (76.165
    is a tie there), while the stored double 76.165 is slightly above the tie
    and rounds up. The exact product x * 100 is recovered as p + err with
    Dekker's error-free multiplication, so the tie test is exact.
    """
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    k = F.floor(p)
    # exact sign of (x * 100) - (k + 0.5); p - (k + 0.5) is exact for nearby values
    side = (p - (k + F.lit(0.5))) + err
    cents = F.when(side < 0, k).when(side > 0, k + 1).otherwise(
        F.when(F.pmod(k, F.lit(2)) == 0, k).otherwise(k + 1))
    return cents / F.lit(100.0)


def money_text(amount: Column) -> Column:
    """Amount with exactly two decimals after half-even rounding to cents."""
    return F.format_string("%.2f", round_cents_half_even(amount))


# Deterministic recovery messages. {T} is the transaction phrase.
FALLBACK_MESSAGES = {
    (ENGLISH, False): "We noticed unusual activity on {T}. Did you make this transaction? "
                      "Reply YES to confirm or NO to block it.",
    (ENGLISH, True): "We saw an unusual payment. Did you make it? Reply YES or NO.",
    (MALAY, False): "Kami mengesan aktiviti luar biasa pada {T}. Adakah anda yang membuat transaksi ini? "
                    "Balas YA untuk sahkan atau TIDAK untuk sekat.",
    (MALAY, True): "Kami nampak transaksi luar biasa. Adakah anda yang membuat transaksi ini? Balas YA atau TIDAK.",
}


def transaction_phrase(language: str, amount: Column) -> Column:
    if language == MALAY:
        return F.when(amount.isNull(), F.lit("transaksi ini")).otherwise(
            F.concat(F.lit("transaksi RM"), money_text(amount), F.lit(" ini")))
    return F.when(amount.isNull(), F.lit("this transaction")).otherwise(
        F.concat(F.lit("this RM"), money_text(amount), F.lit(" transaction")))


def fallback_message(language: str, low_literacy: bool, amount: Column) -> Column:
    template = FALLBACK_MESSAGES[(language, low_literacy)]
    if "{T}" not in template:
        return F.lit(template)
    head, tail = template.split("{T}")
    return F.concat(F.lit(head), transaction_phrase(language, amount), F.lit(tail))


def fallback_message_for(language: Column, low_literacy: Column, amount: Column) -> Column:
    """Template chosen per row from a normalised language column and a boolean flag."""
    expr = None
    for (lang, low), _ in FALLBACK_MESSAGES.items():
        cond = (language == lang) & (low_literacy == F.lit(low))
        msg = fallback_message(lang, low, amount)
        expr = F.when(cond, msg) if expr is None else expr.when(cond, msg)
    return expr


# Wrapper lead-ins a text model puts before the message; the first match is removed.
LEAD_INS = (
    "here is a possible message:",
    "here's a possible message:",
    "here is a friendly message:",
    "here's a friendly message:",
    "here is a possible confirmation message:",
    "here's a possible confirmation message:",
    "here is a friendly confirmation message:",
    "here's a friendly confirmation message:",
    "here is a confirmation message:",
    "here's a confirmation message:",
    "possible message:",
    "possible confirmation message:",
    "friendly confirmation message:",
    "confirmation message:",
    "message:",
    "berikut adalah mesej:",
    "berikut adalah cadangan mesej:",
    "ini adalah mesej:",
    "cadangan mesej:",
    "mesej:",
)
# Words that start trailing notes; the message is cut before the first one.
ENGLISH_NOTE_WORDS = ("translation", "note", "explanation", "meaning")
MALAY_NOTE_WORDS = ("terjemahan", "nota", "penjelasan")

_WS = r"[\s\x1c-\x1f]"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def _quote(s: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in s)


def clean_message(text: Column) -> Column:
    """Strip wrapper text from a generated message so only the customer-facing words remain."""
    t = _strip(F.coalesce(text, F.lit("")))
    lead = "|".join(_quote(p) for p in LEAD_INS)
    t = _strip(F.regexp_replace(t, f"(?i)^(?:{lead})", ""))
    for words in (ENGLISH_NOTE_WORDS, MALAY_NOTE_WORDS):
        t = _strip(F.regexp_replace(t, rf"(?isU)\b(?:{'|'.join(words)})\s*:.*$", ""))
    t = _strip(t)
    t = F.regexp_replace(t, r'^"+|"+$', "")
    t = F.regexp_replace(t, r"^'+|'+$", "")
    t = _strip(t)
    t = _strip(F.regexp_replace(t, r"^```[a-zA-Z0-9_-]*", ""))
    t = _strip(F.regexp_replace(t, r"```$", ""))
    t = F.regexp_replace(t, rf"(?U){_WS}+", " ")
    return F.regexp_replace(t, r"(?U)(?<!^)(?<![.?!]\s)\bAnda\b", "anda")


# Meta text that makes a generated message unusable in any language.
META_MARKERS = ("translation:", "note:", "explanation:", "meaning:", "possible confirmation message",
                "friendly confirmation message", "here is a ", "here's a ", "ini adalah", "berikut adalah")
# English words that must not appear in a Malay message.
ENGLISH_IN_MALAY = ("hello", "did you", "reply yes", "reply no", "payment", "transaction of", "we noticed",
                    "we want")
# A Malay message needs at least one of these.
MALAY_MARKERS = ("adakah", "transaksi", "balas", "anda", "sahkan", "sekat", "luar biasa", "kami")


def _any_contains(text: Column, needles) -> Column:
    expr = None
    for n in needles:
        c = text.contains(n)
        expr = c if expr is None else (expr | c)
    return expr


def reject_message(cleaned: Column, language: Column) -> Column:
    """True when a cleaned message must be replaced by the template (plain substring tests)."""
    stripped = _strip(F.coalesce(cleaned, F.lit("")))
    low = F.lower(stripped)
    meta = _any_contains(low, META_MARKERS)
    malay_bad = (_any_contains(low, ENGLISH_IN_MALAY) | ~low.contains("ya") | ~low.contains("tidak")
                 | ~_any_contains(low, MALAY_MARKERS))
    english_bad = low.startswith("you ") | ~low.contains("yes") | ~low.contains("no")
    return (stripped == "") | meta | F.when(language == MALAY, malay_bad).otherwise(english_bad)


# Recovery conversation copy: (button, customer echo, system reply) per language and action.
CONFIRMATION_COPY = {
    (ENGLISH, "confirm"): ("YES", "YES, this was my payment.", "Confirmed by user. The transaction can continue."),
    (MALAY, "confirm"): ("YA", "YA, ini transaksi saya.", "Disahkan oleh pengguna. Transaksi akan diteruskan."),
    (ENGLISH, "deny"): ("NO", "NO, block this payment.", "Blocked after denial and escalated to manual review."),
    (MALAY, "deny"): ("TIDAK", "TIDAK, sekat transaksi ini.", "Transaksi disekat dan dihantar untuk semakan manual."),
}
