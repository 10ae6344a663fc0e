"""A merge-on-read Parquet table for streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.execution import create_local_df
from loanloom.functions.sql import over
from loanloom.sources.storage import list_folder_numbers

BATCHES_PER_GENERATION = 100


@dataclass(frozen=True)
class MergeOnReadTable:
    """An append-only changelog, deduplicated on read to the first row per key when ordered by ``newest``.

    A regular micro-batch appends its rows without reading or listing files. Every ``BATCHES_PER_GENERATION`` batches,
    the current rows are compacted into a new generation directory to bound read cost. Readers scan the latest two
    generations because the latest may be incomplete; older ones can be expired. Rows hold full values rather than
    deltas, so replaying a batch after a crash is idempotent. A key is deleted when its current row does not satisfy
    the ``retained`` predicate.
    """

    folder: str
    keys: Sequence[str]
    newest: str = "_batch DESC"
    retained: str = "true"

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, compacting the previous generation if this batch starts a new one."""
        generation, batch_index = divmod(batch_id, BATCHES_PER_GENERATION)
        df = updates_df.selectExpr("*", f"{batch_id}L AS _batch")
        if generation and not batch_index:
            df = df.union(self._current(df.sparkSession, [generation - 1], df.schema))
        df.write.mode("append").parquet(self._path(generation))

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """Return the current row for each key. Pass ``schema`` to allow reading before the first batch is written."""
        generations = list_folder_numbers(spark, self.folder, "g")[:2]
        if schema and not generations:
            return create_local_df(spark, [], schema.toDDL())
        storage_schema = schema and StructType([*schema]).add("_batch", "long")
        return self._current(spark, generations, storage_schema).drop("_batch")

    def _path(self, generation: int) -> str:
        return f"{self.folder}/g{generation:06d}"

    def _current(
        self, spark: SparkSession, generations: Sequence[int], schema: StructType | None
    ) -> DataFrame:
        changelog_df = spark.read.load(
            [self._path(generation) for generation in generations], "parquet", schema
        )
        ranked_df = changelog_df.selectExpr(
            "*", f"row_number() {over(self.keys, self.newest)} AS _rank"
        )
        return ranked_df.filter("_rank = 1").filter(self.retained).drop("_rank")
