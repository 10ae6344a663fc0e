"""Feature hashing for words and stems, and selection of the features that predict a label."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import checkpoint_with_stats
from loanloom.llm.documents import join_sparse_results
from loanloom.llm.folding import aggregate_batches
from loanloom.llm.text_blocks import TextBlock, iter_block_slices

N_BUCKETS = 2**19

# Word prefixes of these lengths also count as terms, so that inflected forms match.
STEM_LENGTHS = (3, 4, 5, 6)

# A term is predictive of a label if it reaches this odds ratio and passes a G-test at p = 0.005.
MIN_ODDS_RATIO, MIN_G_STATISTIC = 8, 7.88


class Terms:
    """The lowercased words of a block of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self.lowered = pc.utf8_lower(texts)
        self._block = TextBlock(self.lowered)
        self._starts, self._ends, self.owners = self._block.words()
        self.hashes = self._block.hashes.of(self._starts, self._ends)
        self.n_words = self._block.count(self.owners)

    @cached_property
    def buckets(self) -> tuple[np.ndarray, np.ndarray]:
        """The word index and hash bucket of every word and stem."""
        word_idx = [np.arange(len(self.hashes))]
        hashes = [self.hashes]
        for length in STEM_LENGTHS:
            word_idx.append(np.flatnonzero(self._ends - self._starts > length))
            starts = self._starts[word_idx[-1]]
            hashes.append(~self._block.hashes.of(starts, starts + length))
        return np.concatenate(word_idx), (
            np.concatenate(hashes) & (N_BUCKETS - 1)
        ).view(np.int64)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text."""
        return self._block.count(self.owners[selection])


def _with_duplicate_count(df: DataFrame) -> DataFrame:
    """Add ``copies``, the number of rows that have the same ``text``."""
    text_hash = F.xxhash64("text")
    duplicates_df = (
        df.groupBy(text_hash.alias("key"))
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    return join_sparse_results(
        df, checkpoint_with_stats(duplicates_df), text_hash
    ).fillna(1, "copies")


def rank_positive_buckets(
    df: DataFrame, target_fn: Callable[[Terms, pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return all buckets predictive of label 1 over the distinct texts in ``df``, by descending G-statistic.

    ``target_fn`` returns the probability of label 1 for each ``text`` in a batch. Duplicate texts count once, with
    their mean probability, so that duplication does not make their ordinary words look predictive.
    """

    def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for bounds in iter_block_slices(batch["text"]):
            terms = Terms(batch["text"][bounds])
            weights = 1 / np.asarray(batch["copies"][bounds])
            pos_weights = weights * np.round(target_fn(terms, batch[bounds]) * 64) / 64
            word_idx, buckets = terms.buckets
            keys = np.sort(terms.owners[word_idx] * N_BUCKETS + buckets)
            text_idx, buckets = np.divmod(
                keys[np.diff(keys, prepend=-1) > 0], N_BUCKETS
            )
            np.add.at(acc[0], buckets, weights[text_idx])
            np.add.at(acc[1], buckets, pos_weights[text_idx])
            acc[:, -1] += weights.sum(), pos_weights.sum()

    # Round both probabilities and sums to multiples of 1/64 so that the result is independent of row order.
    counts = (
        np.round(
            aggregate_batches(_with_duplicate_count(df), add_batch, (2, N_BUCKETS + 1))
            * 64
        )
        / 64
    )
    (n_docs, n_positive), candidates = counts[:, -1], np.flatnonzero(counts[1, :-1] > 1)
    doc_freq, pos_freq = counts[:, candidates]
    neg_freq = doc_freq - pos_freq
    observed = np.array(
        [[pos_freq, neg_freq], [n_positive - pos_freq, n_docs - n_positive - neg_freq]]
    )
    expected = (
        observed.sum(axis=0) * observed.sum(axis=1, keepdims=True) / max(n_docs, 1)
    )
    ratios = np.divide(
        observed, expected, out=np.ones_like(observed), where=observed > 0
    )
    g_statistic = 2 * (observed * np.log(ratios)).sum(axis=(0, 1))
    odds = (observed[:, 0] + 0.5) / (observed[:, 1] + 0.5)
    selected_idx = np.flatnonzero(
        (odds[0] >= MIN_ODDS_RATIO * odds[1]) & (g_statistic >= MIN_G_STATISTIC)
    )
    return candidates[
        selected_idx[np.argsort(-g_statistic[selected_idx], kind="stable")]
    ]
