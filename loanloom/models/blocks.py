"""Training examples cached across the cluster as NumPy blocks, for iterative learners.

Each pass maps the blocks to small arrays of partial sums and combines them with ``treeReduce``. This is the library's
only use of RDDs: they avoid query planning on every pass, and DataFrames have no tree reduction.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from loanloom.arrays import rebatch, to_matrix
from loanloom.functions.sql import array_of
from loanloom.sources.storage import ensure_checkpoint_dir

Block = dict[str, np.ndarray]

ROWS_PER_BLOCK = 4_096
ROWS_PER_MERGED_BLOCK = 65_536
MAX_MERGED_PARTITIONS = 16
SUMS_PER_REDUCER = 32
UPDATES_PER_CHECKPOINT = 8
OBJECTS_OF_IMPORTED_MODULES = 10_000
REUSED_BYTES = 31 * 2**20

# Blocks are already bytes when they reach the JVM. A serialised cache would add a decompression and a copy to each pass.
CACHE_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER


class CachedBlocks:
    """Context manager that caches examples as blocks and unpersists them on exit.

    Each block contains the requested columns plus ``picks``, a boolean mask with one row per example and one column
    per SQL predicate in ``subsets``. ``encode`` can transform each block before it is cached.

    Each task and block adds fixed overhead to every pass. Learners whose sums are exact, and thus independent of row
    grouping, can set ``merged`` to use larger blocks and coalesce to one task per core where the data size allows.
    """

    def __init__(
        self,
        examples: DataFrame,
        columns: Sequence[str],
        subsets: Sequence[str],
        encode: Callable[[Block], Block],
        merged: bool = False,
    ) -> None:
        block_size = ROWS_PER_MERGED_BLOCK if merged else ROWS_PER_BLOCK

        def serialise_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in rebatch(batches, block_size):
                yield pa.record_batch(
                    {"block": [pickle.dumps(encode(_as_block(rows)))]}
                )

        ensure_checkpoint_dir(examples.sparkSession)
        flagged_df = examples.selectExpr(*columns, f"{array_of(subsets)} AS picks")
        if merged:
            n_cores = examples.sparkSession.sparkContext.defaultParallelism
            tasks_per_core = math.ceil(
                flagged_df.rdd.getNumPartitions() / (n_cores * MAX_MERGED_PARTITIONS)
            )
            flagged_df = flagged_df.coalesce(n_cores * max(1, tasks_per_core))
        blocks_df = flagged_df.mapInArrow(serialise_blocks, "block binary")
        self._cached = [
            blocks_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
                CACHE_STORAGE_LEVEL
            )
        ]
        self._tree_depth = max(
            1,
            math.ceil(
                math.log(max(self._cached[0].getNumPartitions(), 1), SUMS_PER_REDUCER)
            ),
        )
        self._updates = 0

    def __enter__(self) -> CachedBlocks:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def total(self, summarise: Callable[[Iterable[Block]], np.ndarray]) -> np.ndarray:
        """Aggregate each partition's blocks into an array with ``summarise`` and sum the arrays, in one pass."""
        partial_sums = self._cached[-1].mapPartitions(partial(_run_task, summarise))
        result = partial_sums.treeReduce(np.add, self._tree_depth)
        self._release(keep=1)
        return result

    def by_key(
        self, shared: Any, map_fn: Callable, combine_fn: Callable, finalise_fn: Callable
    ) -> list[tuple]:
        """Aggregate by key in one pass with a shuffle, for partial results too large to merge on a single node.

        ``map_fn(shared, blocks)`` yields a partition's key-value pairs, and ``combine_fn`` merges a list of values.
        Returns each key paired with ``finalise_fn(shared, key, value)``.
        """
        blocks_rdd = self._cached[-1]
        # Unlike the default broadcast pickling, cloudpickle also works when workers do not have the library installed.
        shared_broadcast = blocks_rdd.context.broadcast(cloudpickle.dumps(shared))
        pairs_rdd = blocks_rdd.mapPartitions(
            lambda blocks: map_fn(pickle.loads(shared_broadcast.value), blocks)
        )
        grouped_rdd = pairs_rdd.groupByKey(blocks_rdd.getNumPartitions())

        def reduce_partition(groups: Iterable[tuple]) -> Iterator[tuple]:
            shared_value = pickle.loads(shared_broadcast.value)
            for key, values in groups:
                combined = []
                for batch in batched(values, SUMS_PER_REDUCER):
                    combined = [combine_fn([*combined, *batch])]
                yield key, finalise_fn(shared_value, key, *combined)

        results = grouped_rdd.mapPartitions(reduce_partition).collect()
        grouped_rdd.cleanShuffleDependencies()
        shared_broadcast.destroy()
        return results

    def class_sizes(self) -> np.ndarray:
        """Count the non-defaults and defaults in each subset."""

        def count_classes(blocks: Iterable[Block]) -> np.ndarray:
            return sum(block["picks"].T @ np.eye(2)[block["label"]] for block in blocks)

        return self.total(count_classes)

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Lazily transform every block on the next pass. Periodic checkpoints truncate the lineage to speed recovery."""
        self._cached.append(
            self._cached[-1].map(transform).persist(CACHE_STORAGE_LEVEL)
        )
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._cached[-1].checkpoint()

    def _release(self, keep: int) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


class PickledFunction:
    """A function pickled once and reused across passes, since library code is serialised by value with every job."""

    def __init__(self, function: Callable) -> None:
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _run_task(
    summarise: Callable[[Iterable[Block]], np.ndarray], blocks: Iterable[Block]
) -> list[np.ndarray]:
    # Spark runs GC after every Python task. Freeze imported modules, as scanning them would take longer than a pass.
    if gc.get_freeze_count() < OBJECTS_OF_IMPORTED_MODULES:
        gc.freeze()
        # Freeing an array of this size raises glibc's mmap threshold, so smaller arrays reuse memory without remapping.
        np.empty(REUSED_BYTES, np.uint8)
    return [summarise(blocks)]


def _as_block(rows: pa.Table) -> Block:
    columns = zip(rows.schema.names, rows.columns)
    return {
        name: to_matrix(values) if pa.types.is_list(values.type) else np.asarray(values)
        for name, values in columns
    }
