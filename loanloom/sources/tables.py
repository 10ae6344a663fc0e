"""Readers for stored tables, loan extracts and directories of raw files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import ident, with_columns
from loanloom.sources.schemas import TABLES, to_ddl


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Read a source table as a file stream. Any backlog is processed in micro-batches of bounded size."""
    # The file source treats a plain path as a directory, whereas a glob pattern can also match a single file.
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(data_dir))
    reader = spark.readStream.schema(to_ddl(TABLES[name])).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    return reader.parquet(table_path(escaped_dir, f"{{{name}}}"))


def read_text_files(
    spark: SparkSession, input_dir: str, pattern: str = "*"
) -> DataFrame:
    """Read each file that matches the glob ``pattern`` as one row with ``file_name`` and ``body`` columns."""
    files_df = spark.read.text(input_dir, wholetext=True, pathGlobFilter=pattern)
    return files_df.selectExpr("_metadata.file_name AS file_name", "value AS body")


@dataclass(frozen=True)
class LoanSource:
    """A loan extract, defined by a path, a Spark file format and an optional SQL filter."""

    path: str
    format: str = "parquet"
    where: str = "true"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the extract with the columns present in the source.

        For CSV and JSON, unparsable loan fields become null, and undeclared columns need a schema inference pass.
        """
        if self.format not in ("csv", "json"):
            return spark.read.load(self.path, self.format).filter(self.where)
        reader = spark.read.format(self.format).options(
            header=True, escape='"', enforceSchema=False
        )
        source_types = dict(reader.load(self.path).dtypes)
        if self.format == "csv" and not source_types.keys() <= TABLES["loans"].keys():
            source_types = dict(reader.load(self.path, inferSchema=True).dtypes)
        declared_types = {
            name: dtype
            for name, dtype in TABLES["loans"].items()
            if name in source_types
        }
        raw_df = reader.load(
            self.path,
            schema=to_ddl(source_types | dict.fromkeys(declared_types, "string")),
        )
        casts = {
            name: _parse_number(ident(name), dtype)
            for name, dtype in declared_types.items()
            if dtype != "string"
        }
        return with_columns(raw_df, casts).filter(self.where)


def _parse_number(expr: str, dtype: str) -> str:
    """Build a SQL cast from string to ``dtype``, via double because exports often write integers as 1.0."""
    as_double = f"try_cast({expr} AS double)"
    return (
        as_double
        if dtype == "double"
        else f"if({as_double} % 1 = 0, try_cast({as_double} AS {dtype}), NULL)"
    )
