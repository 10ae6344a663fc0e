"""A generative label model that converts noisy labeling function (LF) votes into the probability of a latent label.

Based on data programming (Ratner et al., 2016). An LF either fires or abstains. Conditional on the label, each LF
depends on at most one other, so that LFs with correlated errors are not double-counted. Expectation-maximisation (EM)
learns the firing rates and these dependencies, the latter as a Chow-Liu forest over conditional mutual information.
Each iteration is a single pass that computes per-class co-occurrence counts for every pair of LFs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.llm.folding import aggregate_batches, checkpoint_for_iteration
from loanloom.llm.linear import sigmoid, with_intercept

MAX_LABELING_FUNCTIONS = 63
MAX_ITERATIONS = 25

# EM has converged when no per-class vote count changes by more than this fraction of the document count.
TOLERANCE = 5e-4

# Conditional rates are shrunk towards the marginal rates with a pseudocount of this value times sqrt(class size).
# Otherwise the majority class can explain away a few documents on which all LFs agree as a chain of dependencies.
DEPENDENCY_PENALTY = 0.2


def pack_votes(vote_matrix: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix with one column per LF into an integer bitmask."""
    if vote_matrix.shape[1] > MAX_LABELING_FUNCTIONS:
        raise ValueError(f"more than {MAX_LABELING_FUNCTIONS} voters")
    return vote_matrix @ (1 << np.arange(vote_matrix.shape[1]))


def _unpack_votes(votes: np.ndarray, n_lfs: int) -> np.ndarray:
    return (votes[:, None] >> np.arange(n_lfs)) & 1


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model: the positive class prior, each LF's parent, and the learned LF statistics.

    ``evidence[LF, parent fired, LF fired]`` is added to the log-odds; an independent LF is its own parent.
    ``accuracies`` holds how often each LF is correct when it fires. ``correlations`` holds within-class correlations.
    """

    prior: float
    parents: np.ndarray
    evidence: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the label is 1 for each set of packed votes."""
        vote_matrix = _unpack_votes(votes, len(self.parents))
        evidence = self.evidence[
            np.arange(len(self.parents)), vote_matrix[:, self.parents], vote_matrix
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + evidence.sum(axis=1))


def fit_label_model(votes_df: DataFrame, polarities: np.ndarray) -> LabelModel:
    """Fit the model on all rows of packed ``votes``. A non-null ``label`` is treated as observed rather than latent.

    ``polarities`` holds the label each LF votes for. EM is initialised with a soft majority vote in which highly
    correlated LFs share a single vote.
    """
    pattern_counts_df = checkpoint_for_iteration(
        votes_df.groupBy("votes", F.col("label").cast("double").alias("label")).count()
    )
    matrix_size = len(polarities) + 1

    def count_cooccurrences(
        posterior: Callable[[np.ndarray], np.ndarray],
    ) -> np.ndarray:
        def add_batch(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            votes = np.asarray(batch["votes"])
            labels = batch["label"].to_numpy(zero_copy_only=False)
            positive_probs = np.where(np.isnan(labels), posterior(votes), labels)
            vote_matrix = with_intercept(_unpack_votes(votes, len(polarities)))
            for counts, class_probs in zip(acc, (1 - positive_probs, positive_probs)):
                counts += (
                    vote_matrix.T * class_probs * np.asarray(batch["count"])
                ) @ vote_matrix

        return aggregate_batches(
            pattern_counts_df, add_batch, (2, matrix_size, matrix_size)
        )

    correlations = _maximize_likelihood(
        count_cooccurrences(lambda votes: 0.5), polarities
    ).correlations
    vote_weights = (2 * polarities - 1) / np.maximum((correlations**2).sum(axis=1), 1)
    cooccurrences = count_cooccurrences(
        lambda votes: np.tanh(
            _unpack_votes(votes, len(polarities)) @ vote_weights
        ).clip(0)
    )
    for _ in range(MAX_ITERATIONS):
        previous = cooccurrences
        cooccurrences = count_cooccurrences(
            _maximize_likelihood(cooccurrences, polarities).posterior
        )
        if (
            np.abs(cooccurrences - previous).max()
            <= TOLERANCE * cooccurrences[:, 0, 0].sum()
        ):
            break
    return _maximize_likelihood(cooccurrences, polarities)


def _maximize_likelihood(
    cooccurrences: np.ndarray, polarities: np.ndarray
) -> LabelModel:
    """Estimate the model from expected co-occurrence counts (M-step). LF index 0 is an intercept that always fires."""
    class_counts = cooccurrences[:, 0, 0]
    fire_counts = cooccurrences[:, 0, 1:]
    both = cooccurrences[:, 1:, 1:]
    priors = (class_counts + 1) / (class_counts.sum() + 2)
    only_first = fire_counts[:, :, None] - both
    only_second = fire_counts[:, None, :] - both
    neither = class_counts[:, None, None] - only_first - only_second - both
    # Contingency tables indexed by [first fired, second fired, class, first LF, second LF]. Each cell is smoothed with
    # one pseudocount split across classes by their priors, so that unseen combinations contribute no evidence.
    contingency = (
        np.maximum([[neither, only_second], [only_first, both]], 0)
        + priors[:, None, None]
    )
    conditional_rates = contingency / contingency.sum(axis=1, keepdims=True)
    marginal_rates = contingency.sum(axis=0, keepdims=True) / contingency.sum(
        axis=(0, 1), keepdims=True
    )
    gains = (contingency * np.log(conditional_rates / marginal_rates)).sum(
        axis=(0, 1, 2)
    )

    lf_indices = np.arange(len(polarities))
    is_active = fire_counts.sum(axis=0) > 0
    parents = _maximum_spanning_forest(
        gains * np.outer(is_active, is_active) - np.log(class_counts.sum() + 2)
    )
    shrinkage = DEPENDENCY_PENALTY * np.sqrt(class_counts + 1)[:, None, None]
    shrunk_rates = (contingency + shrinkage * marginal_rates) / (
        contingency.sum(axis=1, keepdims=True) + shrinkage
    )
    rates = np.where(
        parents == lf_indices,
        marginal_rates[..., lf_indices, lf_indices],
        shrunk_rates[..., parents, lf_indices],
    )
    evidence = (
        np.log(rates[:, :, 1] / rates[:, :, 0]).transpose(2, 0, 1)
        * is_active[:, None, None]
    )

    covariance = (
        both
        - fire_counts[:, :, None]
        * fire_counts[:, None, :]
        / np.maximum(class_counts, 1)[:, None, None]
    ).sum(axis=0)
    std_devs = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
    accuracies = (fire_counts[polarities, lf_indices] + 0.5) / (
        fire_counts.sum(axis=0) + 1
    )
    return LabelModel(
        float(priors[1]),
        parents,
        evidence,
        accuracies,
        covariance / np.outer(std_devs, std_devs),
    )


def _maximum_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest over edges with positive gain (Prim's algorithm)."""
    parents = np.arange(len(gains))
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        is_better = unvisited & (gains[node] > best_gains)
        parents[is_better], best_gains[is_better] = node, gains[node, is_better]
    return parents
