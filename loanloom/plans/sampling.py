"""Queries that split loans and balance their classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint
from loanloom.operators import sampling, synthetic
from loanloom.plans.common import ROLES, resolve_output_dir, read_loans
from loanloom.sources.storage import publish_table


def _read_labels(spark: SparkSession, data_dir: str, dataset: str | None) -> DataFrame:
    return read_loans(spark, data_dir, dataset).select("loan_id", "default_flag")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split all labelled loans 70:30, stratified by the default flag."""
    return sampling.stratified_split(_read_labels(spark, data_dir, None), ROLES)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training loans to five stratified folds."""
    return sampling.stratified_folds(_read_labels(spark, data_dir, "train"), ROLES)


def random_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training loans by randomly oversampling the minority class."""
    balanced = sampling.oversample(_read_labels(spark, data_dir, "train"), ROLES)
    return balanced.select("loan_id", "copy_number", "default_flag")


def random_undersample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the training loans by randomly undersampling the majority class."""
    return sampling.undersample(_read_labels(spark, data_dir, "train"), ROLES)


def _publish_and_select_synthetic(balanced: DataFrame, output: str | None) -> DataFrame:
    published_df = publish_table(
        balanced, f"{resolve_output_dir(balanced.sparkSession, output)}/balanced_loans"
    )
    return published_df.filter("gap IS NOT NULL").withColumnRenamed(
        "sample_id", "synthetic_id"
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Oversample with SMOTE, write the balanced training table and return the synthetic loans.

    SMOTE interpolates between nearest neighbours in the minority class.
    """
    return _publish_and_select_synthetic(
        synthetic.smote(read_loans(spark, data_dir, "train"), ROLES), output
    )


def adasyn_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Oversample with ADASYN, write the balanced training table and return the synthetic loans.

    ADASYN generates more samples around minority-class loans with more majority-class neighbours.
    """
    return _publish_and_select_synthetic(
        synthetic.adasyn(read_loans(spark, data_dir, "train"), ROLES), output
    )


def smote_enn_resample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resample with SMOTE-ENN and return the original and synthetic loans.

    The `kept` column flags loans whose neighbours share their class. Only those loans are written.
    """
    flagged_df = checkpoint(
        synthetic.smote_enn(read_loans(spark, data_dir, "train"), ROLES)
    )
    publish_table(
        flagged_df.filter("kept").drop("kept"),
        f"{resolve_output_dir(spark, output)}/resampled_loans",
    )
    return flagged_df
