"""Data profiling queries for the loan portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import correlation, histograms, profiling, trends
from loanloom.operators.quantiles import approximate_quantiles
from loanloom.plans.common import ROLES, read_loans

PROFILE_PERCENTS = (1, 10, 25, 50, 75, 90, 99)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, class balance and missing value rate of each dataset."""
    return profiling.overview(read_loans(spark, data_dir), ROLES, ["dataset"])


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loan columns with missing values by missing count, descending."""
    return profiling.missing_values(read_loans(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric feature's distribution and its correlation with the default flag."""
    return profiling.numeric_summary(read_loans(spark, data_dir), ROLES)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles used for capping, profiling and drift baselines in a single pass."""
    return approximate_quantiles(
        read_loans(spark, data_dir), ["dataset"], ROLES.numerical, PROFILE_PERCENTS
    )


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's information value from the weight of evidence of its decile bins."""
    return profiling.information_value(read_loans(spark, data_dir), ROLES)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each categorical feature's values and its association with the default flag."""
    return profiling.categorical_summary(read_loans(spark, data_dir), ROLES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations between the numeric features."""
    return correlation.pearson_and_spearman(read_loans(spark, data_dir), ROLES)


def kendall_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Kendall rank correlations between the numeric features."""
    return correlation.kendall_tau(read_loans(spark, data_dir), ROLES)


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of each categorical feature by default rate."""
    return profiling.default_rates_by_category(read_loans(spark, data_dir), ROLES)


def numeric_bin_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate in ten equal-width bins of each numeric feature."""
    return histograms.default_rates_by_bin(read_loans(spark, data_dir), ROLES)


def class_density_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build density histograms of each numeric feature for defaults and non-defaults."""
    return histograms.class_densities(read_loans(spark, data_dir), ROLES)


def default_rate_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and loan volume by origination day, week, month, quarter and year."""
    return trends.default_rate_over_time(
        read_loans(spark, data_dir), ROLES, list(trends.FREQUENCIES)
    )


def numeric_trend_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's mean and standard deviation by origination month."""
    return trends.numeric_trend(read_loans(spark, data_dir), ROLES)


def category_mix_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical feature's distribution by origination month."""
    return trends.category_mix(read_loans(spark, data_dir), ROLES)
