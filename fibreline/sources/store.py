"""Versioned Parquet targets published together through an append-only commit log.

No row-level table format is assumed. Each published version of a target is
written once into its own folder and never overwritten, so a job can read a
target while writing its next version. A version becomes current only when a
commit row naming it lands in the commit log; all targets of one run share one
commit, written as a single file in one Spark write. A run that fails before
its commit leaves the prior versions current, and readers never see part of
a run.

A dated target is a set of folders, one for each date, which its commit rows list.
A version that changes few dates writes only those and lists the folders of the
others again, so its cost follows what changed and not all that was ever stored.

The commit log also records which (job, brand, run date) triples were
published, so a repeated dated run can be recognised and skipped.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fibreline.sources.schemas import TARGET_SCHEMAS, struct_of

LOG_SCHEMA = (
    "seq bigint, target string, path string, job string, brand string, run_date date, committed_at timestamp_ntz, "
    "folders map<string,string>"
)

# Targets with a folder for each value of a date column.
DATED = {"evolucion_obras": "fecha", "cierres_facturacion": "run_date"}


class TableStore:
    """Current and past versions of the published targets below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"
        self._rows: list | None = None

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _log_rows(self) -> list:
        """The commit log's rows; read once per store object and refreshed by its own publishes.

        One store object is meant for one writer; ``refresh`` re-reads the log
        when another process may have published.
        """
        if self._rows is None:
            log = self._log()
            self._rows = [] if log is None else log.collect()
        return self._rows

    def refresh(self) -> None:
        self._rows = None

    def current(self) -> dict[str, str]:
        """Target name to the folder of its current version."""
        latest: dict[str, tuple[int, str]] = {}
        for r in self._log_rows():
            if r["target"] not in latest or r["seq"] > latest[r["target"]][0]:
                latest[r["target"]] = (r["seq"], r["path"])
        return {t: p for t, (_, p) in latest.items()}

    def folders(self, target: str) -> dict[str, str]:
        """Date to folder of a dated target's current version."""
        versions = [r for r in self._log_rows() if r["target"] == target]
        return dict(max(versions, key=lambda r: r["seq"])["folders"]) if versions else {}

    def read(self, target: str, dates: Iterable | None = None) -> DataFrame:
        """The current version of a target, or of a dated one the given dates only; empty when never published."""
        schema = struct_of(TARGET_SCHEMAS[target])
        if target in DATED:
            wanted = None if dates is None else {str(day) for day in dates}
            paths = [path for day, path in sorted(self.folders(target).items()) if wanted is None or day in wanted]
        else:
            paths = [path for name, path in self.current().items() if name == target]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_versions(self, target: str) -> DataFrame:
        """Every published version of a target under each other, with ``seq`` and ``run_date`` of its commit."""
        schema = struct_of(TARGET_SCHEMAS[target])
        versions = [
            self.spark.read.schema(schema).parquet(r["path"]).select(
                F.lit(r["seq"]).cast("bigint").alias("seq"), F.lit(r["run_date"]).cast("date").alias("run_date"), *schema.fieldNames()
            )
            for r in sorted(self._log_rows(), key=lambda r: r["seq"])
            if r["target"] == target
        ]
        none = self.spark.createDataFrame([], f"seq bigint, run_date date, {TARGET_SCHEMAS[target]}")
        return reduce(DataFrame.unionByName, versions, none)

    def published(self, job: str, brand: str | None, run_date) -> bool:
        """True when a commit of ``job`` for this brand and run date exists."""
        day = None if run_date is None else dt.date.fromisoformat(str(run_date))
        return any(
            r["job"] == job and r["brand"] == brand and r["run_date"] == day for r in self._log_rows()
        )

    def publish(
        self,
        targets: Mapping[str, DataFrame],
        job: str,
        brand: str | None = None,
        run_date=None,
        dates: Iterable | None = None,
    ) -> int:
        """Write new versions of ``targets`` and make them current together; return the commit number.

        With ``dates``, a dated target holds all rows of these dates and of no other, and the
        other dates of its version before stay as they are.
        """
        if not targets:
            return -1
        self.refresh()
        rows = self._log_rows()
        seq = 1 + max((r["seq"] for r in rows), default=0)
        token = uuid.uuid4().hex[:8]
        paths = {name: f"{self.root}/{name}/v{seq:06d}-{token}" for name in targets}
        replaced = {str(day) for day in dates or ()}

        def write(name: str) -> dict[str, str] | None:
            """Write one target; of a dated one, return the folders of its new version."""
            rows = targets[name].select(*struct_of(TARGET_SCHEMAS[name]).fieldNames())
            if name not in DATED:
                rows.write.mode("errorifexists").parquet(paths[name])
                return None
            # Rows of a folder come together, in tasks of even size, so a folder gets few files.
            dated = rows.withColumn("day", F.col(DATED[name]).cast("string")).hint("rebalance", "day")
            dated.write.mode("errorifexists").partitionBy("day").parquet(paths[name])
            schema = f"{TARGET_SCHEMAS[name]}, day string"
            written = self.spark.read.schema(schema).parquet(paths[name]).select("day").distinct().collect()
            kept = {} if dates is None else {d: p for d, p in self.folders(name).items() if d not in replaced}
            return kept | {r["day"]: f"{paths[name]}/day={r['day']}" for r in written}

        # The targets of a run are independent Spark jobs; they are written side
        # by side, and only the commit row below makes them current.
        with ThreadPoolExecutor(max_workers=len(targets)) as pool:
            folders = dict(zip(targets, pool.map(write, targets), strict=True))
        day = None if run_date is None else dt.date.fromisoformat(str(run_date))
        now = dt.datetime.now().replace(microsecond=0)
        commit = self.spark.createDataFrame(
            [(seq, name, path, job, brand, day, now, folders[name]) for name, path in paths.items()], LOG_SCHEMA
        )
        commit.coalesce(1).write.mode("append").parquet(self.log_path)
        self._rows = None
        return seq

    def history(self) -> DataFrame:
        """The commit log: one row per published target version."""
        log = self._log()
        return log if log is not None else self.spark.createDataFrame([], LOG_SCHEMA)


def empty_like(spark: SparkSession, target: str) -> DataFrame:
    return spark.createDataFrame([], struct_of(TARGET_SCHEMAS[target]))


def with_schema(df: DataFrame, target: str) -> DataFrame:
    """Cast and order the columns of ``df`` as the target declares them."""
    schema = struct_of(TARGET_SCHEMAS[target])
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
