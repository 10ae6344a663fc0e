"""Predefined reports over a directory containing the ``documents``, ``labels`` and ``benchmark`` tables.

Each report applies one operator to all documents and returns one row per document, with flat columns for review.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.execution import checkpoint
from loanloom.llm import (
    decontamination,
    licenses,
    line_frequency,
    mixing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    token_counts,
    toxicity,
)
from loanloom.llm.documents import count_words, read_corpus_table, text_or_empty
from loanloom.llm.license_rules import BASE_RULES
from loanloom.llm.spans import format_spans

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def _read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", *columns
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _held_out_for_quality() -> Column:
    return _in_fold(2, 4)


def _held_out_for_toxicity() -> Column:
    return _in_fold(0, 5)


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _count_spans(spans_col: str, field: str, value: str) -> Column:
    return (
        F.size(F.filter(spans_col, lambda span: span[field] == value))
        .cast("long")
        .alias(f"n_{value}")
    )


def _span_summary_columns(spans_col: str, base_kinds: tuple[str, ...]) -> list[Column]:
    base_spans = F.filter(spans_col, lambda span: span["kind"].isin(*base_kinds))
    counts = [_count_spans(spans_col, "kind", kind) for kind in base_kinds]
    return [
        *counts,
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    ]


def get_trusted_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids marked as good quality in ``labels``, excluding the 25% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~_held_out_for_quality()).select(
        "doc_id"
    )


def build_source_curriculum(docs: DataFrame) -> DataFrame:
    """Build a schedule that starts with uniform source weights and averages to 1, 2, 3, assigned round-robin."""
    return mixing.build_ramp_schedule(mixing.cycle_weights(docs, SOURCE_WEIGHTS))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the quality ``score``, the ``predicted`` class and whether the label was ``held_out`` of training."""
    docs = _read_documents(spark, data_dir)
    model = quality.fit_quality_model(docs, get_trusted_doc_ids(spark, data_dir))
    return _build_predictions(
        docs, _held_out_for_quality(), model.score(), quality.QUALITY_THRESHOLD
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``contaminated`` flag, the number of matching benchmark items and the highest item coverage."""
    docs = _read_documents(spark, data_dir)
    overlaps = decontamination.find_overlaps(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs, overlaps).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans and counts by kind and verdict, treating sources as owners and documents as repositories.

    ``base_sha256`` is the hash of the base detectors' spans, which are reported regardless of ownership.
    """
    scanned = secret_scan.scan_secrets(
        _read_documents(spark, data_dir, "source"), owner="source", repository="doc_id"
    )
    verdict_counts = (
        _count_spans("secrets", "verdict", verdict) for verdict in secret_scan.VERDICTS
    )
    return scanned.select(
        "doc_id",
        *_span_summary_columns("secrets", secret_scan.BASE_KINDS),
        *verdict_counts,
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ``licenses`` remaining after suppression, their ``score`` and the positions of base rule matches.

    Base rule matches are counted even when suppressed. ``labels`` combines their labels with ``licenses``.
    """
    base_detections = F.filter(
        "detections", lambda detection: detection["rule"] < len(BASE_RULES)
    )

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_detections).cast("long").alias("n_base"),
        F.array_min(base_detections["start"]).alias("first_word"),
        F.array_max(base_detections["start"]).alias("last_word"),
        format_labels(base_detections["label"]).alias("base_labels"),
        format_labels(F.concat(base_detections["label"], "licenses")).alias("labels"),
        F.col("confidence").alias("score"),
        F.array_join("licenses", ",").alias("licenses"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the toxicity ``score``, the ``predicted`` class and whether the label was ``held_out`` of training."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~_held_out_for_toxicity()
    )
    model = toxicity.fit_toxicity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("label"))
    )
    return _build_predictions(
        docs, _held_out_for_toxicity(), model.score(), toxicity.TOXICITY_THRESHOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SimHash ``fingerprint`` as 16 hex digits and the ``component_id`` of the near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report repetition and boilerplate metrics and whether each document is ``kept``, treating sources as hosts."""
    return line_frequency.evaluate_quality_rules(
        _read_documents(spark, data_dir, "source"), host="source"
    ).select(
        "key.doc_id",
        *line_frequency.METRIC_COLUMNS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "words_left",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words ``taken`` from each document by the curriculum, ordered by first position."""
    doc_sizes = _read_documents(spark, data_dir, "source").select(
        "doc_id", "source", count_words(text_or_empty()).alias("size")
    )
    docs = checkpoint(doc_sizes)
    with_positions = mixing.assign_positions(
        docs, build_source_curriculum(docs), F.col("size")
    )
    return with_positions.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        "source",
        F.array_min("positions").alias("first_position"),
        F.array_max("positions").alias("last_position"),
    ).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and spans of email and IP addresses, card and phone numbers, and the terms that disclose them.

    ``base_sha256`` is the hash of the spans of the four base kinds.
    """
    scanned = personal_data.find_personal_data(_read_documents(spark, data_dir))
    summary_columns = _span_summary_columns("personal_data", personal_data.BASE_KINDS)
    return scanned.select(
        "doc_id", *summary_columns, _count_spans("personal_data", "kind", "term")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report ``n_bytes``, ``n_tokens`` and an ``over_limit`` flag. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = token_counts.count_tokens(_read_documents(spark, data_dir), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )
