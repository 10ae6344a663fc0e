"""Shared inputs and defaults for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import literal
from loanloom.jobs.config import JobConfig, Paths
from loanloom.models.preparation import Preparation
from loanloom.models.terms import TermModel
from loanloom.operators.curves import filter_labelled_scores
from loanloom.roles import ColumnRoles
from loanloom.sources.storage import make_scratch_path
from loanloom.sources.tables import LoanSource, read_table, table_path

ROLES = ColumnRoles()
REPORTING_DATE = date(2025, 6, 30)
PREPARATION = Preparation(as_of=REPORTING_DATE)
PROTECTED_ATTRIBUTES = ("employment_status", "housing_status")
BY_MODEL = ("model_name",)


def read_loans(
    spark: SparkSession, data_dir: str, dataset: str | None = None
) -> DataFrame:
    """Read the loans table, optionally filtered to the 'train', 'test' or 'current' dataset."""
    loans_df = read_table(spark, data_dir, "loans")
    return loans_df.filter(f"dataset = {literal(dataset)}") if dataset else loans_df


def loan_source(data_dir: str, dataset: str) -> LoanSource:
    """Return a job input source for one dataset of the loans table."""
    return LoanSource(
        table_path(data_dir, "loans"), where=f"dataset = {literal(dataset)}"
    )


def read_validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the validation scores that have a valid probability and a known label."""
    return filter_labelled_scores(read_table(spark, data_dir, "validation_scores"))


def load_stored_model(spark: SparkSession, data_dir: str, model_name: str) -> TermModel:
    """Load a stored model: 'portfolio' for scoring loans or 'application' for scoring requests."""
    return TermModel.from_table(read_table(spark, data_dir, "model_terms"), model_name)


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return the given output directory, falling back to a new scratch path."""
    return output or make_scratch_path(spark, "loanloom")


def build_default_config(
    spark: SparkSession, data_dir: str, output: str | None
) -> JobConfig:
    """Build the default job configuration for a data directory."""
    paths = Paths.under(resolve_output_dir(spark, output))
    return JobConfig(
        loan_source(data_dir, "train"),
        loan_source(data_dir, "test"),
        paths,
        ROLES,
        PREPARATION,
    )
