"""Streaming append and upsert sinks with exactly-once semantics."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from loanloom.sources.storage import is_local_mode
from loanloom.streaming.keyed import MergeOnReadTable

# Use RocksDB so that state is not limited by heap size. With changelog checkpointing, a batch uploads only its changes.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


class StreamingTable(NamedTuple):
    """A running streaming query and a function that reads the current snapshot of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return the output table."""
        try:
            self.query.awaitTermination()
        finally:
            self.query.stop()
        return self.read()


def deduplicate_stream(
    df: DataFrame, key_col: str, event_time_col: str, forget_after: str | None = None
) -> DataFrame:
    """Deduplicate a stream by ``key_col``.

    By default there is no watermark, so every key stays in the on-disk state store. ``forget_after`` (such as
    '30 days') sets a watermark delay that bounds the state; rows older than the watermark are then dropped.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(np.asarray(batch[key_col]), return_index=True)[1]
            )

    # Spark does no map-side deduplication on streams, so every duplicate of a hot key would be shuffled to one task.
    partially_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    if forget_after is None:
        return partially_deduped_df.dropDuplicates([key_col])
    return partially_deduped_df.withWatermark(
        event_time_col, forget_after
    ).dropDuplicatesWithinWatermark([key_col])


def append_table(
    df: DataFrame,
    output: str,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingTable:
    """Append to the Parquet table at ``output/table``, whose commit log hides uncommitted files from readers."""
    spark, path = df.sparkSession, f"{output}/table"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamingTable(
        _start_query(spark, writer, output, every),
        lambda: spark.read.schema(df.schema).parquet(path),
    )


def upsert_table(
    updates_df: DataFrame, output: str, keys: Sequence[str], every: str | None = None
) -> StreamingTable:
    """Upsert a streaming aggregation by key into the ``MergeOnReadTable`` at ``output/table``."""
    spark = updates_df.sparkSession
    table = MergeOnReadTable(f"{output}/table", keys)
    return for_each_batch(
        updates_df,
        table.upsert,
        lambda: table.read(spark, updates_df.schema),
        output,
        every,
    )


def for_each_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    read_snapshot: Callable[[], DataFrame],
    output: str,
    every: str | None = None,
) -> StreamingTable:
    """Call ``write_batch`` with each micro-batch's new or updated rows and its batch ID.

    The last batch is replayed after a crash, so ``write_batch`` must be idempotent.
    """
    writer = df.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamingTable(
        _start_query(df.sparkSession, writer, output, every), read_snapshot
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start the query, temporarily applying any unset ``STATE_STORE_CONF`` options. The query keeps its own copy."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    default_conf = dict(STATE_STORE_CONF)
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark's default of 200 is meant for a cluster.
        default_conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _start_lock:
        unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        try:
            return (
                writer.option("checkpointLocation", f"{output}/progress")
                .trigger(**trigger)
                .start()
            )
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
