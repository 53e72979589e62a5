"""Running a streaming job to completion over the data available now, and reading its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paysift.session import work_dir
from paysift.sources.tables import nan_to_null, stream_path, table_path
from pyspark.sql import types as T


# Each micro-batch has fixed costs, so small files are read together up to this size.
BATCH_BYTES = 256 * 2**20


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_trigger: int = 1,
                bytes_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``path`` (a folder, or a single Parquet file) with a declared schema; NaN as null.

    ``bytes_per_trigger`` limits a micro-batch by the size of its files instead of their number.
    """
    limit = ("maxBytesPerTrigger", bytes_per_trigger) if bytes_per_trigger else ("maxFilesPerTrigger", files_per_trigger)
    return nan_to_null(spark.readStream.schema(schema).option(*limit).parquet(stream_path(path)))


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                      bytes_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(data_dir, name), schema, bytes_per_trigger=bytes_per_trigger)


_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
_ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state off the JVM heap: use RocksDB unless a provider was chosen explicitly.

    The provider is fixed by a query's checkpoint at its first run; restarts keep what they started with.
    """
    current = spark.conf.get(_STATE_STORE_KEY, _DEFAULT_STATE_STORE)
    if current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_STATE_STORE)


def run_available_now(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available, then stop; the checkpoint keeps offsets and state for a restart."""
    prefer_rocksdb_state(SparkSession.getActiveSession())
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def job_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) for one run of a streaming job under the shared checkpoint folder."""
    base = work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"
