"""Quality rules: a short-circuit cascade of cheap text rules, ordered by rejections per unit of cost."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .common import SPACES, UPPER, column, let, stored, table, unpacked, whole_row, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8                    # words of a repeated passage
SAMPLE_ROWS = 1000            # documents on which costs and rejections are estimated


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that occur twice or more in the text, the first one included.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay for sorting the windows; the
    covered words follow from the gaps between the repeated windows' positions, so no step is quadratic.
    """
    def hashes(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def same(a: Column, b: Column) -> Column:
        return F.coalesce(a["h"] == b["h"], F.lit(False))

    def repeats(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1)))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, g: total + g)

    def count(h: Column) -> Column:
        placed = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return (F.when(F.size(F.array_distinct(h)) == F.size(h), 0)
                .otherwise(let(F.sort_array(placed), lambda s: let(repeats(s), covered))))

    return F.when(F.size(words) <= WINDOW, 0).otherwise(let(words, lambda w: let(hashes(w), count)))


def text_counts(text: Column) -> dict[str, Column]:
    """The counts that the rules build on. A null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    worded = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "n_words": F.size(words_of(text)),
        "word_chars": F.char_length(without(text, SPACES)),
        "n_symbols": F.char_length(text) - F.char_length(without(text, SYMBOLS)),
        "n_dup_lines": let(worded, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))),
        "n_repeat_words": repeated_words(words_of(text)),
    }


def rejection_rules(text: Column) -> dict[str, Column]:
    """Further rules, each true for a text to reject, and false for texts with no words."""
    text = F.coalesce(text, F.lit(""))
    n_words = F.size(words_of(text))
    capitals = F.char_length(text) - F.char_length(without(text, UPPER))
    small = F.char_length(text) - F.char_length(without(text, UPPER.lower()))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return {
        "symbols": F.char_length(text) - F.char_length(without(text, SYMBOLS)) > 0.1 * n_words,
        "capitals": capitals > small,
        "repeated_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)) > 0.5 * F.size(x)),
        "word_length": ~(F.char_length(without(text, SPACES)) / F.greatest(n_words, F.lit(1))).between(2, 20)
                       & (n_words > 0),
    }


def cascade_order(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by rejection share per second of work on the sample, best first; ties by name."""
    def worth(rule: Column) -> float:
        began = time.perf_counter()
        rejected, rows = sample.agg(F.sum(rule.cast("int")), F.count(F.lit(1))).first()
        return (rejected or 0) / max(rows, 1) / max(time.perf_counter() - began, 1e-6)

    scores = {name: worth(rule) for name, rule in rules.items()}
    return sorted(scores, key=lambda name: (-scores[name], name))


def apply_quality_rules(docs: DataFrame, rules: Callable[[Column], dict[str, Column]] = rejection_rules,
                        text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every text by a cascade of rules that stops at the first rule to reject it.

    The cost and the rejections of each rule are measured on the first ``sample_rows`` texts; the order changes
    the time taken, never the verdict. ``rules`` gives for a text column named boolean columns, true to reject. A rule
    that gives null does not reject.

    Returns the input rows and columns plus the counts of :func:`text_counts` (long) and ``kept``; input columns
    of those names are replaced. Texts without words pass these rules: too few words is for the caller to judge.
    """
    rows = docs.select(whole_row(docs).alias("row"), column(docs, text_col).alias("text"))
    named = rules(F.col("text"))
    verdict = F.lit(False)
    for name in reversed(cascade_order(stored(rows.select("text").limit(sample_rows), "rule-sample"), named)):
        verdict = F.when(named[name], True).otherwise(verdict)
    counts = {name: count.cast("long") for name, count in text_counts(F.col("text")).items()}
    return unpacked(rows, "row", docs.columns, **counts, kept=~verdict)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict per document; too few words or too much repeated text also reject."""
    judged = apply_quality_rules(table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))
