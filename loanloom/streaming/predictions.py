"""Streaming jobs for the prediction log, its daily statistics and its daily population stability index (PSI).

Late-arriving rows update the day of their event time. Input is deduplicated first; see ``deduplicate_stream`` for
``forget_after``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.execution import checkpoint, materialize
from loanloom.functions.risk import tier_shares
from loanloom.functions.sql import array_of, to_column_exprs, literal
from loanloom.functions.values import utc_date
from loanloom.operators import drift
from loanloom.operators.curves import filter_valid_scores
from loanloom.operators.joins import join_lookup
from loanloom.sources.storage import publish_table, read_published
from loanloom.streaming.keyed import MergeOnReadTable
from loanloom.streaming.sinks import (
    StreamingTable,
    append_table,
    deduplicate_stream,
    for_each_batch,
    upsert_table,
)

DAY_KEYS = ("model_name", "score_date")
QUANTILE_ACCURACY = 1_000


def _deduplicate_with_score_date(
    log_df: DataFrame, forget_after: str | None
) -> DataFrame:
    deduped_df = deduplicate_stream(log_df, "prediction_id", "scored_at", forget_after)
    return deduped_df.selectExpr("*", f"{utc_date('scored_at')} AS score_date")


def _daily_scores(log_df: DataFrame, forget_after: str | None) -> DataFrame:
    scores_df = filter_valid_scores(log_df).select(
        "prediction_id", "scored_at", "model_name", "default_probability"
    )
    return _deduplicate_with_score_date(scores_df, forget_after)


def start_clean_log_stream(
    log_df: DataFrame,
    output: str,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingTable:
    """Append deduplicated predictions with their UTC ``score_date``, without filtering out invalid values."""
    return append_table(
        _deduplicate_with_score_date(log_df, forget_after), output, every=every
    )


def start_daily_statistics_stream(
    log_df: DataFrame,
    output: str,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingTable:
    """Upsert exact moments, exact tier shares and approximate quantiles (from a bounded sketch) per model and day."""
    levels = array_of(map(literal, drift.SCORE_LEVELS.values()))
    percentile_expr = (
        f"percentile_approx(default_probability, {levels}, {QUANTILE_ACCURACY})"
    )
    quantiles = [
        f"{percentile_expr}[{index}] AS {name}"
        for index, name in enumerate(drift.SCORE_LEVELS)
    ]
    agg_exprs = to_column_exprs(
        *drift.SCORE_MOMENTS, *quantiles, *tier_shares("default_probability")
    )
    return upsert_table(
        _daily_scores(log_df, forget_after).groupBy(*DAY_KEYS).agg(*agg_exprs),
        output,
        DAY_KEYS,
        every,
    )


def start_daily_psi_stream(
    log_df: DataFrame,
    expected_df: DataFrame,
    output: str,
    every: str | None = None,
    forget_after: str | None = None,
    psi_threshold: float = drift.HIGH_PSI,
) -> StreamingTable:
    """Upsert the PSI per model and day against the scores in ``expected_df``; see also ``read_alerts``.

    The counts in the streaming state depend on the bin edges, so the bins are saved to ``output/baseline`` on the
    first run and reused on restart. Changing the baseline requires a new output directory.
    """
    baseline_df = _load_or_create_baseline(expected_df, f"{output}/baseline")
    scores_df = join_lookup(
        _daily_scores(log_df, forget_after), baseline_df, ["model_name"], "left"
    )
    count_exprs = to_column_exprs(
        "count(*) AS n_predictions", f"{drift.bin_counts()} AS actual"
    )
    daily_counts_df = (
        drift.with_score_bin(scores_df).groupBy(*DAY_KEYS).agg(*count_exprs)
    )
    psi_df = drift.with_psi(
        join_lookup(daily_counts_df, baseline_df, ["model_name"], "left")
    ).selectExpr(
        *DAY_KEYS,
        "n_predictions",
        "n_binned",
        "psi",
        f"coalesce(psi > {literal(psi_threshold)}, false) AS retrain_alert",
    )
    table = MergeOnReadTable(f"{output}/table", DAY_KEYS)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        table.upsert(batch_df, batch_id)
        _alerts_table(output).upsert(batch_df, batch_id)

    return for_each_batch(
        psi_df,
        write_batch,
        lambda: table.read(log_df.sparkSession, psi_df.schema),
        output,
        every,
    )


def _alerts_table(output: str) -> MergeOnReadTable:
    return MergeOnReadTable(f"{output}/alerts", DAY_KEYS, retained="retrain_alert")


def read_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Return active retraining alerts. An alert clears if late data brings that day's PSI back within the threshold."""
    return _alerts_table(output).read(spark)


def _load_or_create_baseline(expected_df: DataFrame, output: str) -> DataFrame:
    try:
        return materialize(read_published(expected_df.sparkSession, output))
    except FileNotFoundError:
        baseline_df = drift.score_baseline(
            filter_valid_scores(expected_df), ["model_name"]
        )
        publish_table(baseline_df, output)
        return baseline_df
