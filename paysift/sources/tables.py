"""Typed readers: declared schemas, no inference, NaN turned into null."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.sources import schemas

# Physical types that widen losslessly into a declared type.
_WIDENINGS = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType),
    T.DoubleType: (T.DoubleType, T.FloatType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


class SchemaMismatch(ValueError):
    """A file lacks a declared column or stores it with an incompatible type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, source: str) -> None:
    """Fail when a declared column is missing or has a type that cannot hold it losslessly."""
    by_name = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        found = by_name.get(field.name)
        if found is None:
            problems.append(f"missing column {field.name}")
            continue
        allowed = _WIDENINGS.get(type(field.dataType), (type(field.dataType),))
        if not isinstance(found, allowed):
            problems.append(f"{field.name}: stored {found.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every double/float column (Spark treats NaN as a value)."""
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not floats:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast(df.schema[c].dataType)) for c in floats})


def conform(df: DataFrame, declared: T.StructType, source: str = "input") -> DataFrame:
    """Check ``df`` against ``declared`` and project it to exactly those columns and types."""
    check_schema(df.schema, declared, source)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def content_key(spark: SparkSession, *paths: str) -> str:
    """A short text that changes whenever a file under ``paths`` is added, removed or rewritten (no data is read)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    n, total = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}-{total or 0:x}"


def path_exists(spark: SparkSession, path: str) -> bool:
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def read_declared(spark: SparkSession, path: str, declared: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` against a declared schema; NaN becomes null in double columns.

    Parquet files are checked against the declaration from their footers (no
    data is read); CSV and JSON are read with the declared schema in FAILFAST
    mode, so a value that cannot take its type fails the job.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        df = conform(df, declared, path)
    elif fmt in ("csv", "json"):
        reader = spark.read.schema(declared).option("mode", "FAILFAST")
        if fmt == "csv":
            reader = reader.option("header", "true").option("enforceSchema", "false")
            df = reader.csv(path)
        else:
            df = reader.json(path)
    else:
        raise ValueError(f"unsupported format {fmt}")
    return nan_to_null(df)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known feeds from ``data_dir`` with its declared schema."""
    return read_declared(spark, table_path(data_dir, name), schemas.TABLES[name])


def load_payments_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The payments feed, typed and with NaN as null: the first step of every batch job."""
    return read_table(spark, data_dir, "payments")


def load_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_identity")


def stream_path(path: str) -> str:
    """Turn a single-file table path into a glob a file stream source accepts."""
    head, _, last = path.rstrip("/").rpartition("/")
    if not last.endswith(".parquet") or "*" in last or "[" in last:
        return path
    stem = last[: -len(".parquet")]
    return f"{head}/{stem[:-1]}[{stem[-1]}].parquet"
