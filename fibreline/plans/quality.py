"""Checks of the raw extracts before any job runs.

Every extract is read with its declared schema (a missing column or a changed
type fails the check run). Per table the job counts rows, exact duplicate
rows, null and repeated first-column keys, and rows whose reference to a
parent table dangles; dangling rows are written to a quarantine folder per
table, and the counts to a check table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fibreline.session import scratch_path
from fibreline.sources.extracts import read_extract
from fibreline.sources.schemas import RAW_SCHEMAS, column_names

# Child table, its reference column, parent table and the parent's key.
REFERENCES = {
    "task_properties": ("task_id", "tasks", "task_id"),
    "ports": ("device_id", "devices", "device_id"),
    "contracts": ("customer_id", "customers", "customer_id"),
    "customer_log": ("customer_id", "customers", "customer_id"),
    "movements": ("customer_id", "customers", "customer_id"),
    "contract_details": ("contract_id", "contracts", "contract_id"),
}

CHECK_SCHEMA = "table_name string, check string, violations bigint"
HASHES = ["long_hash", "short_hash"]


def _fingerprints(df: DataFrame) -> list[Column]:
    """Two independent hashes of a whole row; equal rows have equal ones."""
    return [F.xxhash64(*df.columns).alias("long_hash"), F.hash(*df.columns).alias("short_hash")]


def _write_repeated(tables: dict[str, DataFrame], path: str) -> None:
    """Write the row hashes that occur more than once, per table.

    Only hashes are shuffled. Written out, their size is known, so that Spark broadcasts them
    where they are few and otherwise joins by shuffling.
    """
    repeated = [
        df.groupBy(*_fingerprints(df)).count().filter("count > 1").select(F.lit(name).alias("table_name"), *HASHES)
        for name, df in tables.items()
    ]
    reduce(DataFrame.unionByName, repeated).write.partitionBy("table_name").mode("errorifexists").parquet(path)


def _metrics(name: str, df: DataFrame, repeated: DataFrame) -> DataFrame:
    """rows, exact_duplicates, null_first and duplicate_first of one table, as long rows.

    Rows, null keys and repeated keys come from one aggregate by the first
    column (nulls form their own group); exact duplicates from comparing whole
    rows, but only those whose hashes are in ``repeated``.
    """
    first = column_names(RAW_SCHEMAS[name])[0]
    by_key = df.groupBy(first).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("n"))), F.lit(0)).alias("null_first"),
        F.coalesce(F.sum(F.when(F.col(first).isNotNull(), F.col("n") - 1)), F.lit(0)).alias("duplicate_first"),
    )
    doubtful = df.select("*", *_fingerprints(df)).join(repeated.filter(F.col("table_name") == name), HASHES, "left_semi")
    exact = doubtful.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("exact_duplicates")
    )

    def long(d: DataFrame, check: str) -> DataFrame:
        return d.select(
            F.lit(name).alias("table_name"), F.lit(check).alias("check"), F.col(check).cast("bigint").alias("violations")
        )

    return reduce(
        DataFrame.unionByName,
        [long(by_key, "rows"), long(exact, "exact_duplicates"), long(by_key, "null_first"), long(by_key, "duplicate_first")],
    )


def orphans(child: DataFrame, parent: DataFrame, column: str, key: str) -> DataFrame:
    """Rows of ``child`` whose non-null reference matches no parent row."""
    keys = parent.select(F.col(key).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti").select(*child.columns)


def check_extracts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the checks, write quarantine folders and the check table below ``out_dir``; return the checks."""
    tables = {name: read_extract(spark, data_dir, name) for name in RAW_SCHEMAS}

    def quarantine(child: str) -> None:
        column, parent, key = REFERENCES[child]
        bad = orphans(tables[child], tables[parent], column, key)
        bad.write.mode("errorifexists").parquet(f"{out_dir}/quarantine/{child}")

    # These writes are independent Spark jobs; they run side by side.
    with ThreadPoolExecutor(max_workers=len(REFERENCES) + 1) as pool:
        writes = [pool.submit(_write_repeated, tables, f"{out_dir}/repeated")]
        for done in writes + [pool.submit(quarantine, child) for child in REFERENCES]:
            done.result()
    repeated = spark.read.schema("long_hash bigint, short_hash int, table_name string").parquet(f"{out_dir}/repeated")
    parts = [_metrics(name, df, repeated) for name, df in tables.items()]
    for child in REFERENCES:
        counted = spark.read.parquet(f"{out_dir}/quarantine/{child}").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            counted.select(F.lit(child).alias("table_name"), F.lit("orphans").alias("check"), "violations")
        )
    checks = reduce(DataFrame.unionByName, parts).coalesce(1)
    checks.write.mode("errorifexists").parquet(f"{out_dir}/checks")
    return spark.read.schema(CHECK_SCHEMA).parquet(f"{out_dir}/checks")


def validate_source_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, duplicate and dangling-reference violations per extract, before any job runs."""
    return check_extracts(spark, data_dir, scratch_path(spark, "extract-checks"))


def _orphan_sql(child: str, column: str, parent: str, key: str) -> str:
    return (
        f"SELECT '{child}' AS table_name, 'orphans' AS \"check\", count(*) AS violations FROM {child} c "
        f"WHERE c.{column} IS NOT NULL AND c.{column} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    )


def _table_sql(name: str) -> str:
    cols = column_names(RAW_SCHEMAS[name])
    first = cols[0]
    return (
        f"SELECT '{name}' AS table_name, 'rows' AS \"check\", count(*) AS violations FROM {name} "
        f"UNION ALL SELECT '{name}', 'exact_duplicates', (SELECT count(*) FROM {name}) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(cols)} FROM {name})) "
        f"UNION ALL SELECT '{name}', 'null_first', count(*) FILTER (WHERE {first} IS NULL) FROM {name} "
        f"UNION ALL SELECT '{name}', 'duplicate_first', count({first}) - count(DISTINCT {first}) FROM {name}"
    )


VALIDATE_SOURCE_EXTRACTS_SQL = " UNION ALL ".join(
    [_table_sql(n) for n in RAW_SCHEMAS] + [_orphan_sql(c, col, p, k) for c, (col, p, k) in REFERENCES.items()]
)
