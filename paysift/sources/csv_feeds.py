"""Import of the payment and identity feeds from CSV files into the typed tables that all jobs read."""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysift.sources import schemas, sinks
from paysift.sources.tables import SchemaMismatch, nan_to_null, table_path


def header_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Files under ``path`` by their header line. Every file is expected to begin with one."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias("place"),
        F.rtrim(F.col("value"), F.lit("\r")).alias("value"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_csv_feed(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read CSV files with header lines into the declared columns, which each file may hold in its own order.

    Undeclared columns are left out. Empty text and NaN become null; other text is kept as it is, with quotes doubled
    inside quoted values. A file without one of the declared columns, or with a value that cannot take its declared
    type, fails the job.
    """
    kinds = {f.name: f.dataType for f in declared}
    parts = None
    for header, files in header_lines(spark, path).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        missing = [c for c in kinds if c not in names]
        if missing:
            raise SchemaMismatch(f"{files[0]}: missing column {', '.join(missing)}")
        stored = T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in names])
        part = (spark.read.schema(stored).csv(files, header=True, enforceSchema=False, mode="FAILFAST", multiLine=True, lineSep="\n",
                                              quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
                .select(*kinds))
        parts = part if parts is None else parts.union(part)
    if parts is None:
        raise SchemaMismatch(f"{path}: no files")
    texts = [c for c, kind in kinds.items() if isinstance(kind, T.StringType)]
    return nan_to_null(parts.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}))


def import_csv_feeds(spark: SparkSession, payments: str, identity: str, out_dir: str) -> None:
    """Write both feeds as typed tables to ``out_dir``, from which every other job can run."""
    sinks.write_table(read_csv_feed(spark, payments, schemas.PAYMENTS), table_path(out_dir, "payments"))
    sinks.write_table(read_csv_feed(spark, identity, schemas.IDENTITY), table_path(out_dir, "payment_identity"))
