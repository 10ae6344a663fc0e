"""Moving rows of numbers between Arrow lists and NumPy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    values = np.asarray(pc.list_flatten(lists))
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """The same rows in the same order, exactly so many at a time except at the end."""
    held, n_held = [], 0
    for batch in batches:
        while batch.num_rows:
            held.append(batch.slice(0, n_rows - n_held))
            batch = batch.slice(held[-1].num_rows)
            n_held = n_held + held[-1].num_rows
            if n_held == n_rows:
                yield pa.Table.from_batches(held)
                held, n_held = [], 0
    if held:
        yield pa.Table.from_batches(held)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of a flat array, of the given lengths, as lists."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
