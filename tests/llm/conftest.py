"""Fixture that builds a data directory from the regular documents plus edge-case and test-specific ones."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_parquet_rows


@pytest.fixture
def folder_with(small_dir, tmp_path):
    def write_data_dir(*texts):
        extra_rows = [
            {
                "doc_id": 10_000 + index,
                "text": text,
                "source": ["src0", None, "Zürich", "zoo"][index % 4],
            }
            for index, text in enumerate([*EDGE_CASE_TEXTS, *texts])
        ]
        pq.write_table(
            pa.Table.from_pylist(read_parquet_rows(small_dir) + extra_rows),
            tmp_path / "documents.parquet",
        )
        for name in ("labels", "benchmark"):
            shutil.copyfile(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
        return str(tmp_path)

    return write_data_dir
