"""Versioned storage for tables, models and small JSON documents on any Hadoop-compatible file system.

Each output is a directory of numbered versions. A rerun writes the next version and adds a commit marker once it is
complete, which atomically switches all readers to it. If a run fails, readers keep seeing the previous version.
Versions are never deleted.
"""

from __future__ import annotations

import atexit
import json
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_COMMIT_MARKER = "_PUBLISHED"
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*])?", spark.sparkContext.master))


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which all executors can reach; checkpoints are set up to use it.

    A local session without that setting gets a temporary folder, which goes when the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loanloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for runs without an explicit output path."""
    return f"{ensure_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new file, failing if the file already exists."""
    content = json.dumps(document, indent=2, allow_nan=False).encode()
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by ``write_json``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def list_folder_numbers(
    spark: SparkSession, output: str, prefix: str = "v"
) -> list[int]:
    """Return the numbers of the subdirectories named ``<prefix><number>``, in descending order."""
    fs, hadoop_path = _get_fs_and_path(spark, output)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    matches = (
        re.fullmatch(rf"{prefix}(\d+)", entry.getPath().getName()) for entry in entries
    )
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def _version_path(output: str, version: int) -> str:
    return f"{output}/v{version:06d}"


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the directory for the next version of ``output`` and commit it if the block succeeds."""
    version_dir = _version_path(
        output, max(list_folder_numbers(spark, output), default=0) + 1
    )
    yield version_dir
    write_json(spark, f"{version_dir}/{_COMMIT_MARKER}", {})


def get_latest_version_path(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest committed version of ``output``."""
    for version in list_folder_numbers(spark, output):
        version_dir = _version_path(output, version)
        if exists(spark, f"{version_dir}/{_COMMIT_MARKER}"):
            return version_dir
    raise FileNotFoundError(f"nothing has been published at {output}")


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a table to a new directory. CSV output includes a header and preserves strings exactly."""
    df.write.save(path, file_format, **(_CSV_OPTIONS if file_format == "csv" else {}))


def publish_table(
    df: DataFrame, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Publish ``df`` as a new version of ``output`` and return it read back from storage."""
    with new_version(df.sparkSession, output) as version_dir:
        write_table(df, version_dir, file_format)
    return df.sparkSession.read.load(
        version_dir, file_format, df.schema, **_read_options(file_format)
    )


def read_published(
    spark: SparkSession, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the latest committed version of the table at ``output``."""
    return spark.read.load(
        get_latest_version_path(spark, output),
        file_format,
        **_read_options(file_format),
    )


def _read_options(file_format: str) -> dict[str, Any]:
    return (
        {**_CSV_OPTIONS, "multiLine": True, "inferSchema": True}
        if file_format == "csv"
        else {}
    )
