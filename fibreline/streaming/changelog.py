"""An append-only change log whose current table is the latest row per key.

Streaming aggregations in update mode emit, per micro-batch, the full
current value of every key that changed. Appending those rows tagged with
the batch id, and reading the latest row per key, gives the current table
without rewriting it on every batch. A batch replayed after a restart
appends rows equal to the first attempt's, so the current table is the same.

The log is kept in generations. ``compact`` writes the current table as the
base of a new generation and records it in a small pointer table; readers
and writers use the newest generation only, so reading stays proportional to
the table plus the changes since the last compaction, not to all history.
Earlier generations stay on disk untouched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fibreline.operators.merge import last_by_key
from fibreline.sources.schemas import column_names


class ChangeLogTable:
    """``order`` names the columns by which a key's last row is found: the batch unless given."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str, order: Sequence[str] = ("batch_id",)):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.order = list(order)

    def _generation(self) -> int:
        try:
            row = self.spark.read.schema("generation bigint").parquet(f"{self.path}/_generations").agg(
                F.max("generation")
            ).first()
        except AnalysisException:
            return 0
        return int(row[0] or 0)

    def _folder(self, generation: int) -> str:
        return f"{self.path}/generation={generation:06d}"

    def append(self, rows: DataFrame, batch_id: int) -> None:
        out = rows.select(*column_names(self.schema)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        out.write.mode("append").parquet(self._folder(self._generation()))

    def log(self) -> DataFrame:
        """Every row of the newest generation with its batch id."""
        schema = self.schema + ", batch_id bigint"
        try:
            return self.spark.read.schema(schema).parquet(self._folder(self._generation()))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The latest row per key."""
        return last_by_key(self.log(), self.keys, self.order).select(*column_names(self.schema))

    def compact(self, batch_id: int) -> None:
        """Start a new generation whose base is the current table, tagged with ``batch_id``."""
        nxt = self._generation() + 1
        self.current().withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(
            self._folder(nxt)
        )
        self.spark.createDataFrame([(nxt,)], "generation bigint").coalesce(1).write.mode("append").parquet(
            f"{self.path}/_generations"
        )

    def append_and_maybe_compact(self, rows: DataFrame, batch_id: int, every: int) -> None:
        """Append a batch's rows; every ``every`` batches, compact."""
        self.append(rows, batch_id)
        if every > 0 and batch_id > 0 and batch_id % every == 0:
            self.compact(batch_id)
