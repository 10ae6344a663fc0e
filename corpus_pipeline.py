"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, sanitise and mix.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage preserves all input columns, accepts nulls in any column, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm import decontamination, mixing, personal_data, quality, simhash
from loanloom.llm.documents import read_corpus_table
from loanloom.llm.queries import build_source_curriculum, get_trusted_doc_ids
from loanloom.session import build_session
from loanloom.sources.storage import publish_table, make_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null and blank texts are always rejected."""
    return quality.filter_by_quality_score(
        docs, quality.fit_quality_model(docs, get_trusted_doc_ids(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the row with the smallest id per group."""
    return simhash.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, in any order. Texts with no words are kept."""
    overlaps = decontamination.find_overlaps(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, overlaps)


def sanitise_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that reveal it, and recompute ``n_chars`` if present. No rows are dropped."""
    sanitised = personal_data.redact_personal_data(docs)
    return (
        sanitised.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else sanitised
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in training order, with ``epoch`` and ``position``. Drop blank texts."""
    positioned_docs = mixing.assign_positions(docs, build_source_curriculum(docs))
    return mixing.build_training_order(positioned_docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii_sanitisation", sanitise_personal_data),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written as Parquet and read back by the next stage.

    Tables are written under ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = publish_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or through spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data", required=True, metavar="PATH", help="folder of the tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="PATH",
        help="folder for the table of each stage",
    )
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
