"""Queries that clean, encode and scale loan features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import run_concurrently, materialize
from loanloom.functions.sql import literal
from loanloom.jobs.processing import process
from loanloom.operators import cleaning, encoding, features, scaling
from loanloom.plans.common import (
    ROLES,
    resolve_output_dir,
    read_loans,
    build_default_config,
)
from loanloom.sources.storage import publish_table
from loanloom.sources.tables import LoanSource, table_path


def process_loan_data(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the processing job and return the stored train and test loans, with active dummy names as an array."""
    processed = process(spark, build_default_config(spark, data_dir, output))
    loans_df = processed.read("train", "test")
    preparation = processed.preparation
    numeric_columns = [
        *ROLES.numerical,
        *features.date_part_columns(ROLES.date),
        "loan_age_months",
    ]
    numeric_columns += [*features.INTERACTIONS, *features.RISK_FLAGS, "high_risk_flag"]
    return loans_df.selectExpr(
        "loan_id",
        "dataset",
        "default_flag",
        *(column for column in numeric_columns if column in loans_df.columns),
        f"{encoding.active_dummies_sql(preparation.dummies, preparation.categorical, preparation.slots)} AS dummies",
    )


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values with the mean and missing categorical values with 'Unknown'.

    Feature columns missing from the table are skipped with a warning.
    """
    loans_df = LoanSource(table_path(data_dir, "loans")).read(spark)
    roles = ROLES.within(loans_df)
    means = cleaning.fit_fill_values(loans_df, roles.numerical, "mean")
    imputed_df = cleaning.fill_missing(
        loans_df, means, roles.categorical, count_as="n_filled"
    )
    return imputed_df.selectExpr(
        "loan_id", *roles.numerical, *roles.categorical, "n_filled"
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capping bounds and outlier counts per dataset and numeric feature."""
    return cleaning.count_outliers(
        read_loans(spark, data_dir), ["dataset"], ROLES.numerical
    )


def remove_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep loans whose numeric features all lie between their 1st and 99th percentiles."""
    loans_df = read_loans(spark, data_dir).selectExpr("loan_id", *ROLES.numerical)
    return cleaning.remove_outliers(loans_df, ROLES.numerical)


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode each category as its index in sorted order, and write the mapping table."""
    loans_df = read_loans(spark, data_dir)
    mapping_df = materialize(encoding.fit_label_encoding(loans_df, ROLES.categorical))
    publish_table(mapping_df, f"{resolve_output_dir(spark, output)}/label_codes")
    encoded_df = encoding.apply_encoding(
        loans_df, mapping_df, ROLES.categorical, "_code"
    )
    return encoded_df.selectExpr(
        "loan_id", *(f"{column}_code" for column in ROLES.categorical)
    )


def woe_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply weight of evidence (WoE) encoding fitted on the training loans; unseen categories map to 0."""
    mapping_df = encoding.fit_woe_encoding(read_loans(spark, data_dir, "train"), ROLES)
    encoded_df = encoding.apply_encoding(
        read_loans(spark, data_dir), mapping_df, ROLES.categorical, "_woe", unseen=0.0
    )
    return encoded_df.selectExpr(
        "loan_id", *(f"{column}_woe" for column in ROLES.categorical)
    )


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each loan's numeric features with min-max, standard and robust scalers fitted on the training loans."""
    train_df = read_loans(spark, data_dir, "train")
    fitted_scales = run_concurrently(
        spark,
        *(
            partial(scaling.fit_scales, train_df, ROLES.numerical, m)
            for m in scaling.METHODS
        ),
    )
    stack_args = [
        expr
        for c in ROLES.numerical
        for expr in (
            literal(c),
            *(scaling.scaled_sql(c, scales) for scales in fitted_scales),
        )
    ]
    aliases = ", ".join(f"{method}_value" for method in scaling.METHODS)
    stack_expr = f"stack({len(ROLES.numerical)}, {', '.join(stack_args)}) AS (feature, {aliases})"
    return read_loans(spark, data_dir).selectExpr("loan_id", stack_expr)
