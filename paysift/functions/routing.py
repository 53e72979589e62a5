"""Probability, score and route expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVE, FLAG, BLOCK = "Approve", "Flag", "Block"
STATUSES = (APPROVE, FLAG, BLOCK)

# Deployed cut-offs: scores below approve are approved, above block are blocked.
DEFAULT_APPROVE_THRESHOLD = 63
DEFAULT_BLOCK_THRESHOLD = 98

# Probabilities are rounded to 9 decimals before ranking so equal model
# outputs tie exactly.
PROBABILITY_DECIMALS = 9


def route_status(score: Column, approve: int | Column, block: int | Column) -> Column:
    """Approve below ``approve``, Block above ``block``, Flag in between (both bounds inclusive)."""
    a = approve if isinstance(approve, Column) else F.lit(approve)
    b = block if isinstance(block, Column) else F.lit(block)
    return F.when(score < a, F.lit(APPROVE)).when(score > b, F.lit(BLOCK)).otherwise(F.lit(FLAG))


def clip_unit(p: Column) -> Column:
    """Clip to [0, 1]; null stays null (Spark's least/greatest would skip it)."""
    return F.when(p.isNotNull(), F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)))


def round_probability(p: Column) -> Column:
    return F.bround(p, PROBABILITY_DECIMALS)


def identity_calibration(p_raw: Column) -> Column:
    """Clip to [0, 1] and round to 9 decimals; null stays null."""
    return round_probability(clip_unit(p_raw))


def platt_calibration(p_raw: Column, a: float, b: float) -> Column:
    """sigmoid(a * p + b), clipped to [0, 1] and rounded to 9 decimals; null stays null."""
    z = F.lit(float(a)) * p_raw + F.lit(float(b))
    return round_probability(clip_unit(F.lit(1.0) / (F.lit(1.0) + F.exp(-z))))


def score_from_cutpoints(p: Column, cutpoints: Sequence[float | None]) -> Column:
    """Percentile risk score from the 100 cut-points of a reference distribution.

    ``cutpoints[k-1]`` is the least reference probability whose score is at
    least k (None when no reference probability reaches k). The score of p is
    the number of cut-points at or below p -- exactly the rounded percentile
    of p among the reference probabilities. A null probability scores 100.
    """
    cuts = sorted(float(c) for c in cutpoints if c is not None)
    if not cuts:
        return F.when(p.isNull(), F.lit(100)).otherwise(F.lit(0))
    return F.when(p.isNull(), F.lit(100)).otherwise(_count_at_or_below(p, cuts, 0, len(cuts))).cast("int")


def status_from_cutpoints(p: Column, cutpoints: Sequence[float | None], approve: int, block: int) -> Column:
    """The route of the score that :func:`score_from_cutpoints` gives, from two comparisons.

    A filter on the route then needs no score and stays short wherever the optimizer moves it.
    """
    cuts = sorted(float(c) for c in cutpoints if c is not None)

    def reaches(score: int) -> Column:
        if score <= 0:
            return F.lit(True)
        if score <= len(cuts):
            return p.isNull() | (p >= F.lit(cuts[score - 1]))
        return p.isNull() & F.lit(score <= 100)

    return F.when(~reaches(approve), F.lit(APPROVE)).when(reaches(block + 1), F.lit(BLOCK)).otherwise(F.lit(FLAG))


def _count_at_or_below(p: Column, cuts: list[float], lo: int, hi: int) -> Column:
    """Number of sorted cut-points at or below p, as a balanced comparison tree.

    About seven comparisons per row for 100 cut-points, all inside generated
    code (no per-row array or lambda evaluation). Invariant: the answer lies in
    [lo, hi] (cuts[:lo] are known to be at or below p, cuts[hi:] above it).
    """
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    # cuts[mid] <= p means at least mid + 1 cut-points are at or below p
    return F.when(p >= F.lit(cuts[mid]), _count_at_or_below(p, cuts, mid + 1, hi)) \
        .otherwise(_count_at_or_below(p, cuts, lo, mid))


def score_without_reference(p: Column) -> Column:
    """Fallback when no reference exists: round-half-even(100 * p), clipped to 0..100."""
    return F.when(p.isNull(), F.lit(100)).otherwise(
        F.least(F.greatest(F.bround(p * 100, 0), F.lit(0.0)), F.lit(100.0))).cast("int")
