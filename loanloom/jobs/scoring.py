"""Scoring jobs for the full loan portfolio, application batches, and underwriting decisions with explanations."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from loanloom.execution import checkpoint, run_concurrently
from loanloom.functions.risk import DEFAULT_THRESHOLD
from loanloom.functions.sql import with_columns
from loanloom.functions.values import utc_date
from loanloom.jobs.reporting import set_aside
from loanloom.models.bundle import ModelBundle
from loanloom.models.explanations import explain_with
from loanloom.operators.scoring import select_decisions, portfolio_scores
from loanloom.sources.requests import (
    extract_valid_applications,
    validate_applications,
    validate_requests,
)
from loanloom.sources.storage import publish_table

ID_COLUMNS = ("loan_id", "customer_id")


def score_loans(
    model: Transformer,
    loans: DataFrame,
    output_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Publish each loan's default probability, prediction, risk score and tier, with any available ID columns."""
    id_columns = [column for column in ID_COLUMNS if column in loans.columns]
    return publish_table(
        portfolio_scores(model.transform(loans), id_columns, threshold), output_dir
    )


def decide_requests(
    model: Transformer, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Publish ``decisions`` for the applications in valid requests, and write invalid requests to ``rejected``."""
    validated_df = checkpoint(
        validate_requests(requests).selectExpr(
            "* EXCEPT (body)", "if(size(faults) > 0, body, NULL) AS body"
        )
    )
    decisions_df = select_decisions(
        model.transform(extract_valid_applications(validated_df)),
        ["request_id", "item_index", "batch_count", "customer_id"],
    )
    rejected_df = validated_df.filter("size(faults) > 0").drop("applications")
    published_df, _ = run_concurrently(
        requests.sparkSession,
        lambda: publish_table(decisions_df.distinct(), f"{output_dir}/decisions"),
        lambda: set_aside(
            rejected_df.distinct(), f"{output_dir}/rejected", "faulty requests"
        ),
    )
    return published_df


def assess(
    model_path: str, applications: DataFrame, output_dir: str, n_factors: int = 5
) -> DataFrame:
    """Score valid applications with a saved model and publish ``assessments``, one row per decision and top factor.

    Input rows are deduplicated, and invalid applications are written to ``invalid`` with their ``faulty_fields``.
    If the model cannot be loaded, nothing is scored or written.
    """
    spark = applications.sparkSession
    model = ModelBundle.load(spark, model_path)
    validated_df = checkpoint(validate_applications(applications.distinct()))
    valid_df = with_columns(
        validated_df.filter("size(faulty_fields) = 0"),
        {"origination_date": utc_date("received_at")},
    )
    explanations = explain_with(
        model, valid_df, ["application_id", "customer_id"], n_factors
    )
    detail_columns = [
        "factor_rank",
        "customer_id",
        "feature",
        "contribution",
        "other_contribution",
        "base_value",
    ]
    published_df, _ = run_concurrently(
        spark,
        lambda: publish_table(
            select_decisions(explanations, ["application_id", *detail_columns]),
            f"{output_dir}/assessments",
        ),
        lambda: set_aside(
            validated_df.filter("size(faulty_fields) > 0"),
            f"{output_dir}/invalid",
            "invalid applications",
        ),
    )
    return published_df
