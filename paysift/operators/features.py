"""Per-payment features: clock fields, leak-free card history and card-graph degrees."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.prefix import running_before
from paysift.sources.schemas import AMOUNT, CARD, DEVICE, EMAIL, ID, TIME

# Width of the time buckets that split one card's history into independent
# window partitions (see ``prefix.running_before``).
HISTORY_BUCKET_SECONDS = 60

# Card-to-attribute pairs of the bipartite card graph and the feature each yields.
GRAPH_PAIRS = ((DEVICE, "card1_device_degree"), (EMAIL, "card1_email_degree"))


def hour_of_day(t: Column) -> Column:
    return F.pmod(F.floor(t / F.lit(3600)), F.lit(24)).cast("long")


def day_of_week(t: Column) -> Column:
    """Day index on the payment clock (day 0 is the clock origin, not a calendar weekday)."""
    return F.pmod(F.floor(t / F.lit(86400)), F.lit(7)).cast("long")


def add_time_features(df: DataFrame, time_col: str = TIME) -> DataFrame:
    """hour = floor(t / 3600) mod 24, day = floor(t / 86400) mod 7; null when the clock is absent."""
    if time_col not in df.columns:
        return df.withColumns({"hour": F.lit(None).cast("long"), "day": F.lit(None).cast("long")})
    t = F.col(time_col)
    return df.withColumns({"hour": hour_of_day(t), "day": day_of_week(t)})


def join_identity(payments: DataFrame, identity: DataFrame) -> DataFrame:
    """Every payment row with every identity row of its id; identity columns null when none.

    Identity records grow with the payments. Few of their columns are read, so Spark takes their file for a small table
    and would send it whole to the driver and every executor; the hint has both sides sorted instead.
    """
    return payments.join(identity.hint("merge"), ID, "left")


def card_attribute_degree(rows: DataFrame, attr: str, card: str = CARD, name: str = "degree") -> DataFrame:
    """Distinct non-null ``attr`` strings per non-null card (exact comparison, no trimming)."""
    pairs = rows.where(F.col(card).isNotNull() & F.col(attr).isNotNull()).select(card, attr).distinct()
    return pairs.groupBy(card).agg(F.count(F.lit(1)).alias(name))


def card_degrees(rows: DataFrame, card: str = CARD) -> DataFrame:
    """One row per card having any device or email: both degrees (null when the card has none)."""
    out = None
    for attr, name in GRAPH_PAIRS:
        deg = card_attribute_degree(rows, attr, card, name)
        out = deg if out is None else out.join(deg, card, "full")
    return out


def _mask_degrees(df: DataFrame, card: str) -> DataFrame:
    return df.withColumns({
        name: F.when(F.col(card).isNotNull() & F.col(attr).isNotNull(), F.col(name)).cast("long")
        for attr, name in GRAPH_PAIRS})


def add_graph_features(rows: DataFrame, card: str = CARD) -> DataFrame:
    """Attach card-to-device and card-to-email degrees to each row, null where the pair is incomplete."""
    joined = rows.join(card_degrees(rows, card), card, "left")
    return _mask_degrees(joined, card)


def add_graph_features_as_of(rows: DataFrame, cutoff: int, card: str = CARD, time_col: str = TIME) -> DataFrame:
    """Degrees counted only over rows with ``time_col < cutoff``; 0 when the card has none before it."""
    before = rows.where(F.col(time_col) < F.lit(cutoff))
    joined = rows.join(card_degrees(before, card), card, "left")
    joined = joined.withColumns({name: F.coalesce(F.col(name), F.lit(0)) for _, name in GRAPH_PAIRS})
    return _mask_degrees(joined, card)


def add_graph_features_so_far(rows: DataFrame, card: str = CARD, time_col: str = TIME, id_col: str = ID,
                              bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Degrees as they stood at each row: attribute values seen up to its (time, id), the row itself included.

    A value adds one to its card's degree at its first occurrence. These additions join the rows as rows of their own,
    and one running total per card gives the degrees: no card's values are gathered.
    """
    added = None
    for attr, name in GRAPH_PAIRS:
        first = rows.where(F.col(card).isNotNull() & F.col(attr).isNotNull()).groupBy(card, attr).agg(
            F.min(F.struct(time_col, id_col)).alias("at"))
        new = first.groupBy(card, "at").agg(F.count(F.lit(1)).alias("n"))
        new = new.select(card, F.col(f"at.{time_col}").alias(time_col), F.col(f"at.{id_col}").alias(id_col),
                         *[(F.col("n") if n == name else F.lit(0).cast("long")).alias(f"new_{n}") for _, n in GRAPH_PAIRS])
        added = new if added is None else added.unionByName(new)
    marked = rows.withColumn("is_row", F.lit(True)).unionByName(added, allowMissingColumns=True)
    names = [name for _, name in GRAPH_PAIRS]
    total = running_before(marked, [card], [time_col, id_col], F.floor(F.col(time_col) / F.lit(bucket_seconds)).cast("long"),
                           {name: F.coalesce(f"new_{name}", F.lit(0).cast("long")) for name in names}, ties="exclude", peers=True)
    total = total.where("is_row").withColumns({name: F.col(name) + F.col(f"{name}_at") for name in names})
    return _mask_degrees(total, card).select(*[c for c in rows.columns if c not in names], *names)


def add_behaviour_features(rows: DataFrame, card: str = CARD, time_col: str = TIME, id_col: str = ID,
                           amount: str = AMOUNT, bucket_seconds: int = HISTORY_BUCKET_SECONDS,
                           group_attrs: DataFrame | None = None) -> DataFrame:
    """Leak-free card history: earlier rows on the card and their mean amount.

    Earlier = same card (all null cards form one group) and a smaller
    (time, id); rows equal in both do not see each other. The mean divides the
    sum of earlier amounts (null as 0) by the earlier row count and is null on
    a first row or when the row's own amount is null. The hot-card window is
    split by ``bucket_seconds`` buckets of the clock.
    """
    if card not in rows.columns or amount not in rows.columns:
        return rows.withColumns({"card1_txn_count_past": F.lit(None).cast("double"),
                                 "card1_amt_mean_past": F.lit(None).cast("double")})
    out = running_before(
        rows, [card], [time_col, id_col], F.floor(F.col(time_col) / F.lit(bucket_seconds)).cast("long"),
        {"card1_txn_count_past": F.lit(1).cast("long"),
         "past_amount_sum": F.coalesce(F.col(amount), F.lit(0.0))},
        ties="exclude", group_attrs=group_attrs)
    n = F.col("card1_txn_count_past")
    mean = F.when(F.col(amount).isNotNull() & (n > 0), F.col("past_amount_sum") / n)
    return out.withColumns({"card1_txn_count_past": n.cast("double"), "card1_amt_mean_past": mean}) \
        .drop("past_amount_sum")


def build_feature_rows(payments: DataFrame, identity: DataFrame,
                       bucket_seconds: int = HISTORY_BUCKET_SECONDS) -> DataFrame:
    """Joined payment rows with clock, history and graph features.

    The rows are shuffled once for the history window (by card and clock
    bucket); card degrees travel on the small per-bucket table instead of a
    second join over the rows.
    """
    joined = join_identity(payments, identity)
    degrees = card_degrees(joined)
    out = add_behaviour_features(joined, bucket_seconds=bucket_seconds, group_attrs=degrees)
    out = _mask_degrees(out, CARD)
    out = add_time_features(out)
    return out.select(*joined.columns, "hour", "day", "card1_txn_count_past", "card1_amt_mean_past",
                      *[name for _, name in GRAPH_PAIRS])


def link_degrees(rows: DataFrame, pairs: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """Attach one degree for each (left column, right column, feature name), such as the cards that share a device.

    A degree counts the distinct right values seen with the row's left value. It is null where the row lacks either
    value, and in every row where the table lacks either column. Without pairs, cards are linked to devices and emails.
    """
    out = rows
    for left, right, name in pairs or [(CARD, attr, name) for attr, name in GRAPH_PAIRS]:
        if not {left, right} <= set(rows.columns):
            out = out.withColumn(name, F.lit(None).cast("long"))
            continue
        degrees = card_attribute_degree(rows, right, left, "__degree").withColumnRenamed(left, "__left")
        out = out.join(degrees, out[left] == degrees["__left"], "left").withColumn(
            name, F.when(F.col(right).isNotNull(), F.col("__degree")).cast("long")).drop("__left", "__degree")
    return out
