"""Skew-tolerant joins between a large table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.execution import (
    Stored,
    checkpoint,
    collect_bounded,
    create_local_df,
    materialize,
    checkpoint_with_stats,
)
from loanloom.functions.sql import (
    to_column_exprs,
    ident,
    quote_identifiers,
    literal,
    unique_column_name,
)
from loanloom.functions.values import clip

# Keys with more rows than this are salted across tasks. They are detected by sampling one row in SAMPLE_STEP.
ROWS_PER_SALT = 50_000
SAMPLE_STEP = 500
MAX_SALTS = 2_048
MAX_HOT_KEYS = 10_000

# Bloom filter sizing: keys per 64-bit word, and a cap that keeps the filter small enough to broadcast.
KEYS_PER_WORD, MAX_FILTER_WORDS = 4, 2**20

MAX_SERIES_DATES = 200_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table on ``keys`` using null-safe equality.

    The lookup is broadcast if ``materialize`` found it small. Otherwise a shuffle join with salted hot keys is used.
    """
    if lookup.isLocal():
        return _null_safe_join(rows, F.broadcast(lookup.coalesce(1)), keys, how)
    return salted_join(rows, lookup, keys, how, same_keys)


def join_stored_lookup(
    rows: DataFrame, lookup: Stored, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``join_lookup``, but the lookup was sized by ``checkpoint_with_stats``, so it never leaves the JVM."""
    if lookup.is_small:
        return _null_safe_join(rows, F.broadcast(lookup.table), keys, how)
    return salted_join(rows, lookup.table, keys, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting the hot keys in ``rows`` to spread each across several tasks.

    ``rows`` is scanned twice. Streams cannot be rescanned, so they are joined unsalted in bounded micro-batches.
    If given, ``same_keys`` is used for hot key detection instead: a cheaper table with the same keys row for row.
    """
    if (
        rows.isStreaming
        or not (
            hot_keys := _find_hot_keys(rows if same_keys is None else same_keys, keys)
        ).n_rows
    ):
        return _null_safe_join(rows, lookup, keys, how)
    salt_col = unique_column_name(rows, "_salt")
    n_salts_col = unique_column_name(rows, "_salts")
    hot_keys_df = F.broadcast(hot_keys.table.withColumnRenamed("_salts", n_salts_col))
    # Hashing the row keeps the salt stable across task retries; including the partition id spreads duplicate rows too.
    row_salt_sql = f"if({n_salts_col} IS NULL, 0, int(pmod(xxhash64(spark_partition_id(), string(struct(*))), {n_salts_col}))) AS {salt_col}"
    all_salts_sql = (
        f"explode(sequence(0, coalesce({n_salts_col}, 1) - 1)) AS {salt_col}"
    )
    salted_rows = _null_safe_join(rows, hot_keys_df, keys, "left").selectExpr(
        f"* EXCEPT ({n_salts_col})", row_salt_sql
    )
    salted_lookup = _null_safe_join(lookup, hot_keys_df, keys, "left").selectExpr(
        f"* EXCEPT ({n_salts_col})", all_salts_sql
    )
    return _null_safe_join(salted_rows, salted_lookup, [*keys, salt_col], how).drop(
        salt_col
    )


def _null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {
        key: unique_column_name(rows, f"_lookup_key_{index}")
        for index, key in enumerate(keys)
    }
    condition = (
        " AND ".join(f"{ident(key)} <=> {alias}" for key, alias in key_aliases.items())
        or "true"
    )
    return rows.join(
        lookup.withColumnsRenamed(key_aliases), F.expr(condition), how
    ).drop(*key_aliases.values())


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Stored:
    """Find the most frequent keys with too many rows for one task, and the number of ``_salts`` each needs."""
    n_salts_sql = f"int(least(ceil(count(*) * {SAMPLE_STEP} / {ROWS_PER_SALT}), {MAX_SALTS})) AS _salts"
    salt_counts = (
        rows.select(*quote_identifiers(keys))
        .sample(1 / SAMPLE_STEP, seed=0)
        .groupBy(*quote_identifiers(keys))
        .agg(*to_column_exprs(n_salts_sql))
    )
    return checkpoint_with_stats(
        salt_counts.filter("_salts > 1").orderBy(F.desc("_salts")).limit(MAX_HOT_KEYS)
    )


def apply_bloom_filter(
    rows: DataFrame, filter_keys: Stored, key: str, how: str = "semi"
) -> DataFrame:
    """Keep rows whose key is in ``filter_keys``, plus a few Bloom filter false positives, without shuffling ``rows``.

    With ``how="anti"``, return the remaining rows instead.
    """
    n_words = min(filter_keys.n_rows // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (0, 6, 12)
    )

    def add_bloom_columns(df: DataFrame) -> DataFrame:
        hashed = df.selectExpr("*", f"xxhash64({ident(key)}) AS _digest")
        return hashed.selectExpr(
            "*",
            f"shiftrightunsigned(_digest, 18) % {n_words} AS _word",
            f"{bitmask} AS _bits",
        )

    bloom_filter = (
        add_bloom_columns(filter_keys.table)
        .groupBy(F.col("_word").alias("_place"))
        .agg(F.bit_or("_bits").alias("_known"))
    )
    might_contain = F.expr("_word = _place AND (_known & _bits) = _bits")
    return (
        add_bloom_columns(rows)
        .join(F.broadcast(checkpoint(bloom_filter)), might_contain, how)
        .select(*quote_identifiers(rows.columns))
    )


def join_nearest_date(
    rows: DataFrame, date_sql: str, series: DataFrame, series_date: str
) -> DataFrame:
    """Join each row to the series entry whose date is nearest to ``date_sql``. Ties go to the earlier date.

    The series must have one row per date. Each entry is exploded over all the days it is nearest to, which turns the
    search into an equi-join. Dates outside the series are clamped to its first or last date.
    """
    valid_series = series.filter(f"{ident(series_date)} IS NOT NULL")
    dates = sorted(
        row[0]
        for row in collect_bounded(
            valid_series.select(ident(series_date)),
            MAX_SERIES_DATES,
            "dates in the series",
        )
    )
    end_dates = [
        earlier + timedelta((later - earlier).days // 2)
        for earlier, later in pairwise(dates)
    ] + dates[-1:]
    start_dates = dates[:1] + [end + timedelta(1) for end in end_dates[:-1]]
    date_ranges = create_local_df(
        rows.sparkSession,
        zip(dates, start_dates, end_dates),
        f"{ident(series_date)} date, _first date, _last date",
    )
    entries = valid_series.join(F.broadcast(date_ranges), series_date)
    daily_lookup = entries.selectExpr(
        "* EXCEPT (_first, _last)", "explode(sequence(_first, _last)) AS _day"
    )
    clamped_date = (
        clip(date_sql, literal(dates[0]), literal(dates[-1])) if dates else date_sql
    )
    return join_lookup(
        rows.selectExpr("*", f"{clamped_date} AS _day"),
        materialize(daily_lookup),
        ["_day"],
        "left",
    ).drop("_day")
