"""Helpers for reading corpus tables and joining results back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.execution import Stored
from loanloom.functions.sql import unique_column_name
from loanloom.operators.joins import join_stored_lookup, apply_bloom_filter
from loanloom.sources.tables import table_path

ASCII_WHITESPACE = r"\x20\x09-\x0D"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.expr("make_valid_utf8(coalesce(string(text), ''))")


def count_words(text: Column) -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(f"[^{ASCII_WHITESPACE}]+")).cast("long")


def document_key(*extra_columns: Column) -> Column:
    """Build a key from ``doc_id`` and a text ``digest`` to identify documents even with null or duplicate IDs."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty(), *extra_columns).alias("digest")
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns of the same name."""
    temp_column = unique_column_name(df, "_fields")
    with_struct_df = df.withColumn(temp_column, struct)
    return with_struct_df.withColumns(
        {
            field: F.col(temp_column)[field]
            for field in with_struct_df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_results(
    docs_df: DataFrame, results: Stored, how: str, join_key: Column | None = None
) -> DataFrame:
    """Join documents to results that have one row per ``key``. Documents are not shuffled if the results are small."""
    key_column = unique_column_name(docs_df, "_key")
    result_columns = [column for column in results.table.columns if column != "key"]
    keyed_df = docs_df.withColumn(
        key_column, document_key() if join_key is None else join_key
    ).drop(*result_columns)
    lookup = Stored(
        results.table.withColumnRenamed("key", key_column),
        results.n_rows,
        results.n_bytes,
    )
    return join_stored_lookup(keyed_df, lookup, [key_column], how).drop(key_column)


def join_sparse_results(
    docs_df: DataFrame, results: Stored, join_key: Column
) -> DataFrame:
    """Run a left ``join_results`` without shuffling unmatched documents, except for Bloom filter false positives."""
    if results.is_small:
        return join_results(docs_df, results, "left", join_key)
    keyed_df = docs_df.select(F.struct("*").alias("document"), join_key.alias("key"))
    candidates_df, unmatched_df = (
        apply_bloom_filter(keyed_df, results, "key", how).select("document.*")
        for how in ("semi", "anti")
    )
    result_columns = results.table.drop("key").columns
    return join_results(candidates_df, results, "left", join_key).unionByName(
        unmatched_df.drop(*result_columns), allowMissingColumns=True
    )
