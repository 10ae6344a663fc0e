"""Streaming validation and scoring of loan applications."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame

from loanloom.functions.sql import with_columns
from loanloom.functions.values import utc_date
from loanloom.operators.scoring import select_decisions
from loanloom.sources.requests import validate_applications
from loanloom.streaming.sinks import StreamingTable, append_table, deduplicate_stream

DECIDED_FILTER = "outcome = 'decided'"
INVALID_FILTER = "outcome = 'invalid'"


def decide_applications(
    model: Transformer,
    applications: DataFrame,
    output: str,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingTable:
    """Deduplicate applications and append each with its decision, or with its ``faulty_fields`` if it is invalid.

    Both outcomes are partitions of one table, so they are committed atomically. Select them with ``DECIDED_FILTER``
    and ``INVALID_FILTER``.
    """
    validated_df = validate_applications(
        deduplicate_stream(applications, "application_id", "received_at", forget_after)
    )
    scored_df = model.transform(
        with_columns(validated_df, {"origination_date": utc_date("received_at")})
    )
    is_valid = "size(faulty_fields) = 0"
    outcome_exprs = {
        "default_probability": f"if({is_valid}, default_probability, NULL)",
        "outcome": f"if({is_valid}, 'decided', 'invalid')",
    }
    keep_cols = [
        "application_id",
        "customer_id",
        "received_at",
        "origination_date",
        "faulty_fields",
        "outcome",
    ]
    return append_table(
        select_decisions(with_columns(scored_df, outcome_exprs), keep_cols),
        output,
        ["outcome"],
        every,
    )
