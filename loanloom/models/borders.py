"""Exact quantiles for every feature of a large dataset, without exploding or shuffling the values.

Each block stores its sorted distinct values. Every pass counts the values below a set of pivots to resolve a few more
bits of each quantile (radix selection), so the pass count and result size do not depend on the number of examples.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from loanloom.models.blocks import Block, CachedBlocks

BITS_PER_PASS = 4

_SIGN_BIT = np.uint64(2**63)


def feature_quantiles(examples: DataFrame, n_bins: int) -> np.ndarray:
    """Return each feature's sorted values at ranks (n - 1) * k // n_bins, for k from 0 to ``n_bins``."""
    with CachedBlocks(
        examples,
        ["CAST(features AS array<double>) AS features"],
        ["true"],
        _build_cumulative_counts,
        merged=True,
    ) as blocks:
        sizes = blocks.total(
            lambda partition: sum(block["sizes"] for block in partition)
        )
        ranks = (sizes[:, None, None] - 1) * np.arange(n_bins + 1)[:, None] // n_bins
        keys, digits = np.zeros(ranks.shape, np.uint64), np.arange(
            1, 2**BITS_PER_PASS, dtype=np.uint64
        )
        for shift in reversed(range(0, 64, BITS_PER_PASS)):
            counts_below = blocks.total(partial(_count_below, keys | (digits << shift)))
            keys |= (counts_below <= ranks).sum(
                axis=2, dtype=np.uint64, keepdims=True
            ) << shift
    return np.where(keys >= _SIGN_BIT, keys ^ _SIGN_BIT, ~keys).view(float)[:, :, 0]


def _to_sort_keys(values: np.ndarray) -> np.ndarray:
    """Encode doubles as order-preserving unsigned integers, mapping -0.0 and 0.0 to the same key."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >= _SIGN_BIT, ~bits, bits ^ _SIGN_BIT)


def _build_cumulative_counts(block: Block) -> Block:
    """Compute each feature's distinct sort ``keys``, cumulative counts starting at 0 (``below``) and total count."""
    values, counts = zip(
        *(np.unique(column, return_counts=True) for column in block["features"].T)
    )
    cumulative = [np.append(0, c.cumsum()).astype(np.int32) for c in counts]
    return {
        "keys": list(map(_to_sort_keys, values)),
        "below": cumulative,
        "sizes": np.array([c.sum() for c in counts]),
    }


def _count_below(trials: np.ndarray, blocks: Iterable[Block]) -> np.ndarray:
    counts = np.zeros(trials.shape, np.int64)
    for block in blocks:
        for count, pivots, keys, cumulative in zip(
            counts, trials, block["keys"], block["below"]
        ):
            count += cumulative.take(keys.searchsorted(pivots))
    return counts
