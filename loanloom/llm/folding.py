"""Tree aggregation of a DataFrame of any size into a fixed-size array, used for all model fitting in this package."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanloom.execution import checkpoint_with_stats

# Maximum bytes of partial aggregates sent to any one process. Larger volumes are merged by tree aggregation.
GATHERED_BYTES = 32 * 2**20

# Maximum slices per partial aggregate. Each task merges one slice from many partials, which keeps the tree shallow.
MAX_SLICES = 256

# Partition size bounds for repeatedly scanned tables. Within these bounds, use one partition per core.
LEAST_TASK_BYTES = 2**20
MOST_TASK_BYTES = 64 * 2**20


def checkpoint_for_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame for repeated scans and coalesce it to a partition count based on its size."""
    checkpointed = checkpoint_with_stats(df)
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        checkpointed.n_bytes // LEAST_TASK_BYTES,
    )
    return checkpointed.table.coalesce(
        max(1, parallelism, checkpointed.n_bytes // MOST_TASK_BYTES)
    )


def aggregate_batches(
    rows: DataFrame,
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    combine: np.ufunc = np.add,
) -> np.ndarray:
    """Accumulate each partition's batches into a zero-initialised array, then merge the arrays with ``combine``."""
    fan_in = max(2, GATHERED_BYTES // (math.prod(shape) * np.dtype(dtype).itemsize))
    n_partials = rows.rdd.getNumPartitions()
    n_slices = min(max(1, math.ceil(n_partials / fan_in)), MAX_SLICES)

    def split_into_slices(acc: np.ndarray) -> list[np.ndarray]:
        return np.array_split(acc.reshape(-1), n_slices)

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        acc = np.zeros(shape, dtype)
        slices = split_into_slices(acc)
        for batch in batches:
            for slice_id, values in zip(batch["slice"].to_pylist(), batch["total"]):
                combine(
                    slices[slice_id],
                    np.frombuffer(values.as_buffer(), dtype),
                    out=slices[slice_id],
                )
        return acc

    def serialize_slices(acc: np.ndarray) -> Iterator[pa.RecordBatch]:
        for slice_id, values in enumerate(split_into_slices(acc)):
            if values.any():
                yield pa.record_batch(
                    {"slice": [slice_id], "total": [values.tobytes()]}
                )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in batches:
            add_batch(acc, batch)
        yield from serialize_slices(acc)

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from serialize_slices(merge_partials(batches))

    schema = "slice long, total binary"
    partials_df = rows.mapInArrow(aggregate_partition, schema)
    partitions_per_partial = 1
    while n_partials > fan_in:
        n_partials = math.ceil(n_partials / (fan_in * n_slices))
        group_expr = (
            f"(spark_partition_id() DIV {partitions_per_partial}) % {n_partials}"
        )
        assigned_df = partials_df.selectExpr(
            "*", f"int({group_expr} * {n_slices} + slice) AS task"
        )
        partials_df = assigned_df.repartitionById(
            n_partials * n_slices, "task"
        ).mapInArrow(merge_partition, schema)
        partitions_per_partial = n_slices
    return merge_partials(partials_df.toArrow().to_batches())
