"""Shared pieces of the streaming jobs: sources, idempotent sinks and paths.

Every job keeps its checkpoint and its output side by side under one base
folder, so a restart finds both. Outputs are written either by Spark's
exactly-once file sink, or from ``foreachBatch`` into a folder partitioned by
batch id and overwritten per batch, so a batch replayed after a failure
replaces its own rows instead of adding them again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sirenworks.functions.dates import clock_timestamp
from sirenworks.schema import CALLS_SCHEMA

BATCH_COL = "_batch"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Bytes of new files that one micro-batch takes; it takes one file at least.
BATCH_BYTES = 64 << 30


@dataclass
class StreamPaths:
    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def sink(self) -> str:
        return f"{self.base}/sink"

    @property
    def metrics(self) -> str:
        return f"{self.base}/metrics"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) unless a provider was chosen.

    The default provider holds all state in executor memory, which does not
    last for state that grows with the number of records.
    """
    current = spark.conf.get(STATE_PROVIDER_KEY, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def batch_limit(files_per_batch: int | None) -> tuple[str, int]:
    """The source option that limits a batch: to ``files_per_batch`` files, or to about ``BATCH_BYTES`` without it."""
    return ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)


def files_stream(
    spark: SparkSession, schema: StructType, source_dir: str, pattern: str, files_per_batch: int | None = None
) -> DataFrame:
    """Rows arriving as Parquet files in a folder, oldest file first.

    A batch takes ``files_per_batch`` files, or about ``BATCH_BYTES`` when that is not given.
    """
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", pattern)
        .option(*batch_limit(files_per_batch))
        .option("latestFirst", False)
        .parquet(source_dir)
    )


def calls_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Dispatch records arriving as Parquet files in a folder."""
    return files_stream(spark, CALLS_SCHEMA, source_dir, pattern, files_per_batch)


def event_time(col: str = "available_dttm"):
    """A unit's availability time as an event-time timestamp (for windows and watermarks)."""
    return clock_timestamp(col).cast("timestamp")


def table_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str]:
    """Folder and file pattern to stream one stored table from.

    A table stored as a single ``<table>.parquet`` file is picked out of its
    folder by name; a table stored as a folder of part files is streamed
    from that folder.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, "*.parquet"
    return tables_dir, f"{table}.parquet"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows under its batch id, replacing what an earlier attempt wrote."""
    (
        df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COL)
        .parquet(path)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def latest_per_key(changelog: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values each key had in the latest batch that emitted it (update-mode changelog)."""
    latest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return changelog.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A written output folder, or an empty frame of that schema when nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        text = str(err)
        if "PATH_NOT_FOUND" in text or "UNABLE_TO_INFER_SCHEMA" in text or "Unable to infer schema" in text:
            return spark.createDataFrame([], schema)
        raise
