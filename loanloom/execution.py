"""Helpers for safely materialising intermediate results and running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from loanloom.functions.sql import sum_exprs, to_column_exprs, ident
from loanloom.sources.storage import ensure_checkpoint_dir

# Size limits for holding a DataFrame in memory and broadcasting it.
MAX_PINNED_ROWS = 200_000
MAX_PINNED_BYTES = 32 * 2**20

MAX_CONCURRENT_JOBS = 8


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class Stored:
    """A checkpointed DataFrame and its executor-reported size. Task retries can only inflate the size."""

    table: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_rows <= MAX_PINNED_ROWS and self.n_bytes <= MAX_PINNED_BYTES


def checkpoint_with_stats(df: DataFrame) -> Stored:
    """Checkpoint a DataFrame and collect its row count and estimated byte size in the same pass."""
    row_bytes = sum_exprs(
        (_estimate_bytes_sql(ident(field.name), field.dataType) for field in df.schema),
        "0L",
    )
    observed_df = df.observe(
        "stored_size",
        *to_column_exprs(
            "count(*) AS n_rows", f"coalesce(sum({row_bytes}), 0) AS n_bytes"
        ),
    )
    checkpointed_df = checkpoint(observed_df)
    # Read the metrics directly: an Observation blocks on the listener bus, which drops events under heavy load.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("stored_size")
    return Stored(checkpointed_df, metrics.getLong(0), metrics.getLong(1))


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the in-memory size of a value in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(data_type, StructType):
        return sum_exprs(
            (
                _estimate_bytes_sql(f"{expr}.{ident(field.name)}", field.dataType)
                for field in data_type
            ),
            "0L",
        )
    if isinstance(data_type, ArrayType):
        return f"coalesce(aggregate({expr}, 8L, (n, item) -> n + {_estimate_bytes_sql('item', data_type.elementType)}), 8L)"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _estimate_bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
    return "8L"


def materialize(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame that is expected to be small, so it is computed only once.

    If the measured size is within the limits, return a local DataFrame (``isLocal()``) that is safe to broadcast.
    Otherwise return the checkpoint without collecting any rows to the driver.
    """
    if df.isLocal():
        return df
    stored = checkpoint_with_stats(df)
    return (
        df.sparkSession.createDataFrame(stored.table.toArrow(), df.schema)
        if stored.is_small
        else stored.table
    )


def has_at_most_rows(df: DataFrame, max_rows: int) -> bool:
    """Check whether a DataFrame has at most ``max_rows`` rows, reading only the first partitions of a large scan."""
    return not df.select().offset(max_rows).take(1)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows for use in a model or schema. Raise ``ValueError`` above ``limit`` rather than truncating."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame of parameters or results, which Spark scans without Python workers."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch scan that has fewer partitions than cores, so expensive per-row work uses every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.isStreaming or df.rdd.getNumPartitions() >= n_cores
        else df.repartition(n_cores)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run callables that trigger Spark jobs in a thread pool, and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
