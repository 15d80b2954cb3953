"""Readers of the raw extracts with their declared schemas.

Extracts land as Parquet, one folder or file per table. ``read_extract``
checks the landed schema against the declared one and fails on a missing
column or a changed type, so a broken extract stops a job before it writes.
``read_jdbc`` reads a table straight from a source database in parallel
slices of a numeric key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fibreline.sources.schemas import LOG_SCHEMAS, RAW_SCHEMAS, struct_of

_SCHEMAS = RAW_SCHEMAS | LOG_SCHEMAS


class ExtractSchemaError(ValueError):
    """An extract lacks a declared column or carries it with another type."""


def extract_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def check_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in declared order, or raise."""
    declared = struct_of(_SCHEMAS[table])
    landed = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in landed:
            problems.append(f"missing column {field.name}")
        elif landed[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {landed[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise ExtractSchemaError(f"{table}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_extract(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one landed extract, checked against its declared schema."""
    return check_schema(spark.read.parquet(extract_path(data_dir, table)), table)


class Extracts:
    """Lazy, checked access to all extracts of one landing folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_") or table not in _SCHEMAS:
            raise AttributeError(table)
        if table not in self._cache:
            self._cache[table] = read_extract(self.spark, self.data_dir, table)
        return self._cache[table]


class ExtractFrames:
    """Extracts given as DataFrames (for example re-read from another system), checked like landed ones."""

    def __init__(self, **tables: DataFrame):
        self._tables = {name: check_schema(df, name) for name, df in tables.items()}

    def __getattr__(self, table: str) -> DataFrame:
        if table.startswith("_"):
            raise AttributeError(table)
        try:
            return self._tables[table]
        except KeyError as missing:
            raise AttributeError(table) from missing


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a source table over JDBC in ``partitions`` parallel slices of ``key``.

    The slices split ``[lower, upper)`` evenly; rows outside still load, in the
    first or last slice. Land large tables as Parquet first when later joins
    need their keys, because join keys are not pushed into JDBC.
    """
    return spark.read.jdbc(
        url=url,
        table=table,
        column=key,
        lowerBound=lower,
        upperBound=upper,
        numPartitions=partitions,
        properties=properties or {},
    )
