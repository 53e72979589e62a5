"""Running totals and order statistics without a single-task window.

An ordered running total ("how many earlier rows", "sum of earlier amounts",
"rank among all probabilities") is naturally a window over one partition per
group. When a group is huge -- one hot card, the whole table for a global
rank -- that window lands on a single task. The helpers here split every
group into ordered buckets: totals per (group, bucket) form a small table
whose running sum gives each bucket's offset, and the row-level window runs
per (group, bucket). The result is exact and the big data is shuffled once.

Bucket expressions must be monotone in the ordering: every row of bucket b
sorts before every row of bucket b' > b within the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNB = Window.unboundedPreceding


def _zero_of(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    return F.lit(0).cast(dtype)


def null_safe_keys(df: DataFrame, cols: Sequence[str], prefix: str = "__k") -> tuple[DataFrame, list[str]]:
    """Replace each key column by (is-null flag, filled value) so nulls group and join with plain equality."""
    names: list[str] = []
    exprs = {}
    for i, c in enumerate(cols):
        flag, value = f"{prefix}{i}_null", f"{prefix}{i}_val"
        exprs[flag] = F.col(c).isNull()
        exprs[value] = F.coalesce(F.col(c), _zero_of(df.schema[c].dataType))
        names += [flag, value]
    return (df.withColumns(exprs) if exprs else df), names


def monotone_bucket(x: Column | str, scale: float = 1.0, per_doubling: int = 64) -> Column:
    """Order-preserving bucket for any double: sign(x) * floor(log2(|x| * scale + 1) * per_doubling)."""
    col = F.col(x) if isinstance(x, str) else x
    mag = F.floor(F.log2(F.abs(col) * F.lit(scale) + F.lit(1.0)) * F.lit(per_doubling))
    return (F.signum(col) * mag).cast("long")


def running_before(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[str | Column],
                   bucket: Column, measures: dict[str, Column], ties: str = "exclude",
                   group_attrs: DataFrame | None = None, totals: bool = False, peers: bool = False) -> DataFrame:
    """Add, for every row, the sum of each measure over the earlier rows of its group.

    ``ties="exclude"``: rows whose order key equals this row's are not earlier
    (repeated deliveries do not see each other). ``ties="row"``: rows are
    numbered in order (ties broken arbitrarily) and each row sees the rows
    numbered before it; use it for positions.
    Measures must be non-null columns (wrap nullable values in ``coalesce``).

    ``totals=True`` also adds ``<measure>_total``: the measure summed over the
    whole group (taken from the small bucket table, no extra pass).
    ``peers=True`` (with ``ties="exclude"``) adds ``<measure>_at``: the measure
    summed over the rows whose order key equals this row's, itself included.

    ``group_attrs`` (optional) is a table keyed by ``partition_cols`` whose
    other columns are attached to every row of the group. It rides on the
    small per-bucket offsets table, so the rows need no extra shuffle; groups
    missing from it get nulls.
    """
    if ties not in ("exclude", "row"):
        raise ValueError("ties must be 'exclude' or 'row'")
    peers_wanted = peers
    if peers_wanted and ties != "exclude":
        raise ValueError("peer sums need ties='exclude'")
    d, gkeys = null_safe_keys(df, partition_cols)
    keys = gkeys + ["__bucket"]
    mcols = {f"__m_{name}": expr for name, expr in measures.items()}
    d = d.withColumns({"__bucket": bucket, **mcols})
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    in_bucket = Window.partitionBy(*keys).orderBy(*orders)
    if ties == "exclude":
        upto = in_bucket.rangeBetween(_UNB, Window.currentRow)
        peers = Window.partitionBy(*keys, *orders)
        within = {f"__w_{n}": F.sum(F.col(m)).over(upto) - F.sum(F.col(m)).over(peers) for n, m in
                  zip(measures, mcols)}
        if peers_wanted:
            within.update({f"{n}_at": F.sum(F.col(m)).over(peers) for n, m in zip(measures, mcols)})
    else:
        before = in_bucket.rowsBetween(_UNB, -1)
        within = {f"__w_{n}": F.coalesce(F.sum(F.col(m)).over(before), F.lit(0).cast(d.schema[m].dataType))
                  for n, m in zip(measures, mcols)}
    # Each row also carries its bucket's total (a window over the same partitioning), so the small
    # per-bucket table is read off the window output: the input and its shuffle are computed once.
    whole_bucket = Window.partitionBy(*keys)
    rows = d.withColumns(within).withColumns(
        {f"__b_{n}": F.sum(F.col(m)).over(whole_bucket) for n, m in zip(measures, mcols)})
    per_bucket = rows.groupBy(*keys).agg(*[F.max(f"__b_{n}").alias(f"__t_{n}") for n in measures])
    prior_buckets = Window.partitionBy(*gkeys).orderBy("__bucket").rowsBetween(_UNB, -1)
    whole_group = Window.partitionBy(*gkeys)
    offsets = per_bucket.select(*keys, *[
        F.coalesce(F.sum(f"__t_{n}").over(prior_buckets), F.lit(0).cast(per_bucket.schema[f"__t_{n}"].dataType))
        .alias(f"__o_{n}") for n in measures], *([
            F.sum(f"__t_{n}").over(whole_group).alias(f"{n}_total") for n in measures] if totals else []))
    if group_attrs is not None:
        if not partition_cols:
            raise ValueError("group_attrs needs partition columns")
        attrs, akeys = null_safe_keys(group_attrs, partition_cols)
        attrs = attrs.drop(*partition_cols)
        offsets = offsets.join(attrs, akeys, "left")
    # Every bucket of the rows has an offsets entry; a left join lets the optimizer drop the join
    # entirely in plans that use none of its outputs.
    out = rows.join(offsets, keys, "left")
    out = out.withColumns({n: F.col(f"__o_{n}") + F.col(f"__w_{n}") for n in measures})
    helper = set(keys) | set(mcols) | {c for c in within if c.startswith("__")} | {f"__o_{n}" for n in measures} \
        | {f"__b_{n}" for n in measures}
    return out.drop(*[c for c in out.columns if c in helper])


def value_histogram_ranks(hist: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str,
                          bucket: Column) -> DataFrame:
    """For a histogram (group, value, count) add ``n_below``: rows of the group with a smaller value."""
    return running_before(hist, group_cols, [value_col], bucket, {"n_below": F.col(count_col)}, ties="exclude")


def nearest_rank_from_histogram(hist: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str,
                                quantiles: dict[str, float], bucket: Column | None = None) -> DataFrame:
    """Per group, the value at 0-based position round-half-even((n-1) * q) of the ascending values.

    ``hist`` holds one row per (group, distinct value) with its count. The
    histogram is ranked with ``running_before``, so no group is ever gathered
    into one task. Returns one row per group: the group columns, ``n`` and a
    column per quantile name.
    """
    if bucket is None:
        bucket = monotone_bucket(value_col, scale=1000.0)
    ranked = value_histogram_ranks(hist, group_cols, value_col, count_col, bucket)
    sizes = hist.groupBy(*group_cols).agg(F.sum(count_col).alias("n"))
    d, keys = null_safe_keys(ranked, group_cols, prefix="__g")
    s, _ = null_safe_keys(sizes, group_cols, prefix="__g")
    joined = d.join(s.drop(*group_cols), keys, "inner")
    picks = []
    for name, q in quantiles.items():
        pos = F.bround((F.col("n") - 1) * F.lit(q), 0)
        hit = (F.col("n_below") <= pos) & (pos < F.col("n_below") + F.col(count_col))
        picks.append(F.max(F.when(hit, F.col(value_col))).alias(name))
    return joined.groupBy(*keys).agg(*[F.first(c).alias(c) for c in group_cols], F.first("n").alias("n"), *picks) \
        .drop(*keys)


def nearest_rank_values(values: DataFrame, group_cols: Sequence[str], value_col: str,
                        quantiles: dict[str, float], bucket: Column | None = None) -> DataFrame:
    """``nearest_rank_from_histogram`` over raw values (nulls ignored)."""
    hist = values.where(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).agg(F.count("*").alias("__cnt"))
    return nearest_rank_from_histogram(hist, group_cols, value_col, "__cnt", quantiles, bucket)


def exact_medians(values: DataFrame, group_col: str, value_col: str, bucket: Column | None = None) -> DataFrame:
    """Exact median per group (mean of the two middle values for an even count), as a lazy DataFrame.

    Groups with no non-null value are absent. The distinct-value histogram is
    ranked with ``running_before``; no group is sorted in one task.
    """
    if bucket is None:
        bucket = monotone_bucket(value_col, scale=1.0)
    hist = values.where(F.col(value_col).isNotNull()).groupBy(group_col, value_col) \
        .agg(F.count("*").alias("__cnt"))
    ranked = running_before(hist, [group_col], [value_col], bucket, {"n_below": F.col("__cnt")}, totals=True)
    n = F.col("n_below_total")
    lo, hi = F.floor((n - 1) / 2), F.floor(n / 2)

    def covers(pos):
        return (F.col("n_below") <= pos) & (pos < F.col("n_below") + F.col("__cnt"))

    picked = ranked.groupBy(group_col).agg(F.max(F.when(covers(lo), F.col(value_col))).alias("__lo"),
                                           F.max(F.when(covers(hi), F.col(value_col))).alias("__hi"))
    return picked.select(group_col, ((F.col("__lo") + F.col("__hi")) / 2.0).alias("median"))


def exact_median(values: DataFrame, value_col: str, bucket: Column | None = None) -> float | None:
    """Exact median (mean of the two middle values for an even count); None when there are no values.

    Ranks the distinct-value histogram with ``running_before`` and brings only
    the one or two middle values to the driver.
    """
    if bucket is None:
        bucket = monotone_bucket(value_col, scale=1.0)
    hist = values.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count("*").alias("__cnt"))
    n = hist.agg(F.sum("__cnt")).first()[0]
    if not n:
        return None
    lo, hi = (n - 1) // 2, n // 2
    ranked = value_histogram_ranks(hist, [], value_col, "__cnt", bucket)
    picked = ranked.where(
        ((F.col("n_below") <= lo) & (F.lit(lo) < F.col("n_below") + F.col("__cnt")))
        | ((F.col("n_below") <= hi) & (F.lit(hi) < F.col("n_below") + F.col("__cnt")))
    ).select(value_col, "n_below", "__cnt").collect()
    def at(k: int) -> float:
        for r in picked:
            if r["n_below"] <= k < r["n_below"] + r["__cnt"]:
                return float(r[value_col])
        raise RuntimeError("median position not found")
    return (at(lo) + at(hi)) / 2.0
