"""Helpers for creating streaming sources and starting queries.

These jobs do not use watermarks because lines and forms can arrive months late, and late data must not be dropped.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardcast.schema import TABLES, Schema, to_ddl
from wardcast.session import use_default_conf, make_work_path
from wardcast.sources.folder import Folder
from wardcast.sources.tables import load, table_path

REPLAY_BATCHES = 3

# Use RocksDB for unbounded state, which must stay off the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Tracking the state row count for progress reports adds a lookup before every write.
DISABLE_STATE_ROW_TRACKING_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def watch_folder(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a folder."""
    reader = spark.readStream.schema(to_ddl(schema)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay_table(
    spark: SparkSession, folder: str, name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored standard table as a stream of micro-batches for a backfill.

    A table with at least `n_batches` files is streamed in place. Otherwise it is first copied into smaller files.
    """
    df = load(spark, folder, name)
    path = table_path(folder, name)
    if Folder(spark, path).count("*.parquet") < n_batches:
        path = make_work_path(spark, f"replay-{name}")
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / n_batches)).parquet(
            path
        )
    n_files = Folder(spark, path).count("*.parquet")
    return watch_folder(spark, path, TABLES[name], max(n_files // n_batches, 1))


def start(
    writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that resumes from <output>/checkpoint.

    The query triggers at the given interval, such as '1 minute'. Without one, it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    output: str,
    interval: str | None,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> StreamingQuery:
    """Start a foreachBatch query. The handler must be idempotent because a restart can replay the last batch."""
    return start(
        stream.writeStream.outputMode(mode).foreachBatch(handler), output, interval
    )


@contextmanager
def inherit_aqe_setting(
    batch_session: SparkSession, spark: SparkSession
) -> Iterator[None]:
    """Temporarily apply the parent session's adaptive query execution (AQE) setting to the batch session.

    A stateful stream disables AQE, including in its batch handler. Writes are then not rebalanced, so every task
    writes a file to every monthly partition.
    """
    previous_value = batch_session.conf.get(_AQE_ENABLED_KEY)
    batch_session.conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        batch_session.conf.set(_AQE_ENABLED_KEY, previous_value)


def use_stream_defaults(
    spark: SparkSession, extra_conf: Mapping[str, str] | None = None
) -> AbstractContextManager:
    """Apply default config to queries started in this context. User settings take precedence; each query keeps a copy.

    State partitioning is permanently fixed by the shuffle partition count and AQE cannot coalesce it, so that count
    defaults to the cluster's parallelism.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return use_default_conf(spark, shuffle_conf | dict(extra_conf or {}))
