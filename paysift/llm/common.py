"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysift.session import work_dir

SPACES = " \t\n\x0b\x0c\r"                       # [\x20\x09-\x0D]
SPACE_RUN = "[\\x20\\x09-\\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def column(df: DataFrame, name: str) -> Column:
    """The column of that name, whatever characters it holds."""
    return df["`" + name.replace("`", "``") + "`"]


def whole_row(df: DataFrame) -> Column:
    """All columns as one struct, so that a caller's extra columns cannot clash with working columns."""
    return F.struct(*[column(df, c).alias(c) for c in df.columns])


def unpacked(df: DataFrame, row: str, names: list[str], **changed: Column) -> DataFrame:
    """Columns ``names`` of struct ``row``; ``changed`` replaces columns of the same name or adds new ones."""
    field = lambda c: F.col(row).getField(c)
    kept = [changed[c].alias(c) if c in changed else field(c).alias(c) for c in names]
    return df.select(*kept, *[v.alias(k) for k, v in changed.items() if k not in names])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    This cuts the lineage: a lost executor costs the running stage, not the work before it.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Pass texts to Python in small batches: they can be long, and every worker holds a batch several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words between runs of white space; null and blank texts have none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE_RUN))
