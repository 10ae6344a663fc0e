"""A toxicity classifier trained with weak supervision.

1. Ground-truth labels, if provided, add lexicon-based labeling functions: terms that are overrepresented in toxic
   documents, in any language.
2. Every labeling function is applied to every document, and a generative label model estimates its accuracy.
3. The model's posterior labels are used to select features and train a logistic regression, again on all documents.

The classifier can therefore learn terms that no labeling function covers. Duplicate texts are shuffled only if their
count table is too large to broadcast, other texts are rarely shuffled, and task results have a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.arrays import to_list_array
from loanloom.execution import checkpoint, create_local_df
from loanloom.llm.documents import text_or_empty
from loanloom.llm.folding import checkpoint_for_iteration
from loanloom.llm.label_model import LabelModel, fit_label_model
from loanloom.llm.linear import sigmoid
from loanloom.llm.terms import N_BUCKETS, Terms, rank_positive_buckets
from loanloom.llm.text_blocks import map_text_blocks
from loanloom.llm.toxicity_voters import LabelingFunctionSet

TOXICITY_THRESHOLD = 0.5

# A feature is the square root of a term's frequency per this many words. Shorter texts are treated as this long.
RATE_WORDS = 50


def _extract_sparse_features(
    terms: Terms, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-zero features in COO format: text indices, column indices and values."""
    bucket_to_column = np.full(N_BUCKETS, -1, np.int32)
    bucket_to_column[buckets] = np.arange(len(buckets))
    word_idx, term_buckets = terms.buckets
    columns = bucket_to_column.take(term_buckets)
    keys, counts = np.unique(
        terms.owners[word_idx[columns >= 0]] * N_BUCKETS + columns[columns >= 0],
        return_counts=True,
    )
    text_idx, columns = np.divmod(keys, N_BUCKETS)
    return (
        text_idx,
        columns,
        np.sqrt(counts / np.maximum(terms.n_words[text_idx] / RATE_WORDS, 1)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: term buckets, intercept and weights, plus its labeling functions and label model."""

    buckets: np.ndarray
    weights: np.ndarray
    panel: LabelingFunctionSet
    label_model: LabelModel

    def score(self) -> Column:
        """Return the probability that a document is toxic. Null and empty texts get the intercept-only score."""
        buckets, weights = self.buckets, self.weights

        def predict_proba(texts: pa.Array) -> pa.Array:
            text_idx, columns, values = _extract_sparse_features(Terms(texts), buckets)
            return pa.array(
                sigmoid(
                    weights[0]
                    + np.bincount(text_idx, values * weights[1:][columns], len(texts))
                )
            )

        return map_text_blocks(predict_proba, "double")

    def voter_accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy when it votes, or 0.5 if it always abstained."""
        return dict(zip(self.panel.polarities, self.label_model.accuracies.tolist()))


def _with_labels(
    docs: DataFrame, labels: DataFrame | None, max_labels: int
) -> DataFrame:
    """Return every document's ``text``, with a ``label`` for at most ``max_labels`` ids sampled by hash."""
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    if labels is None:
        return texts_df.select("text", F.lit(None).cast("double").alias("label"))
    valid_df = labels.select("doc_id", F.col("label").cast("double")).filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    sample_df = checkpoint(
        consistent_df.orderBy(F.xxhash64("doc_id")).limit(max_labels)
    )
    return texts_df.join(F.broadcast(sample_df), "doc_id", "left").drop("doc_id")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    labeling_functions: LabelingFunctionSet | None = None,
    max_labels: int = 50_000,
    l2_penalty: float = 0.1,
) -> ToxicityModel:
    """Train a toxicity classifier on the posterior labels of all documents.

    ``labels`` optionally provides ``doc_id`` and ``label`` (1 for toxic, 0 otherwise) for some documents, of which at
    most ``max_labels`` are used. Null, invalid and conflicting labels and unknown ids are ignored. Every term that is
    predictive of toxicity is used. Duplicate texts count once for feature selection and once per occurrence for model
    fitting. If all labeling functions always abstain, every text gets the same low score.
    """
    texts_df = _with_labels(docs, labels, max_labels)
    labeled_df = texts_df.filter("label IS NOT NULL")
    learned_buckets = rank_positive_buckets(
        labeled_df, lambda _, batch: np.asarray(batch["label"])
    )
    lf_set = replace(
        labeling_functions or LabelingFunctionSet(),
        learned=tuple(learned_buckets.tolist()),
    )

    votes = map_text_blocks(
        lambda block: pa.array(lf_set.vote(Terms(block))), "long"
    ).alias("votes")
    label_model = fit_label_model(
        texts_df.select(votes, "label"), np.array([*lf_set.polarities.values()])
    )

    def posterior(terms: Terms) -> np.ndarray:
        return label_model.posterior(lf_set.vote(terms))

    buckets = rank_positive_buckets(
        docs.select(text_or_empty().alias("text")), lambda terms, _: posterior(terms)
    )

    def build_examples(block: pa.Array) -> pa.Array:
        terms = Terms(block)
        text_idx, columns, values = _extract_sparse_features(terms, buckets)
        lengths = np.bincount(text_idx, minlength=len(block))
        fields = (
            posterior(terms),
            to_list_array(columns.astype(np.int32), lengths),
            to_list_array(values, lengths),
        )
        return pa.StructArray.from_arrays(fields, ["posterior", "columns", "values"])

    example = map_text_blocks(
        build_examples,
        "struct<posterior: double, columns: array<int>, values: array<double>>",
    )
    weights = _fit_soft_labels(
        docs.select(example.alias("example")).select("example.*"),
        len(buckets),
        l2_penalty,
    )
    return ToxicityModel(buckets, weights, lf_set, label_model)


def _fit_soft_labels(
    examples_df: DataFrame, n_features: int, l2_penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression with ``posterior`` as the soft label, and return the intercept and weights.

    Identical examples, notably the many without features, are aggregated first. One pseudo-example with posterior 0.5
    keeps the intercept finite.
    """
    prior_df = create_local_df(
        examples_df.sparkSession, [(0.5, [], [])], examples_df.schema.toDDL()
    )
    grouped = examples_df.union(prior_df).groupBy("columns", "values")
    totals_df = checkpoint_for_iteration(
        grouped.agg(F.count("*").alias("n"), F.sum("posterior").alias("positive"))
    )
    weighted_df = totals_df.selectExpr(
        "stack(2, 1D, positive, 0D, n - positive) AS (label, weight)",
        "columns",
        "values",
    )

    def to_sparse_vectors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_type = np.zeros(len(batch), np.int8)
            size = np.full(len(batch), max(n_features, 1), np.int32)
            fields = {
                "type": vector_type,
                "size": size,
                "indices": batch["columns"],
                "values": batch["values"],
            }
            yield batch.select(["label", "weight"]).append_column(
                "features", pa.record_batch(fields).to_struct_array()
            )

    schema = (
        StructType()
        .add("label", "double")
        .add("weight", "double")
        .add("features", VectorUDT())
    )
    reg_param = l2_penalty / totals_df.agg(F.sum("n")).first()[0]
    estimator = LogisticRegression(
        weightCol="weight", regParam=reg_param, standardization=False, family="binomial"
    )
    model = estimator.fit(weighted_df.mapInArrow(to_sparse_vectors, schema))
    return np.r_[model.intercept, model.coefficients.toArray()[:n_features]]
