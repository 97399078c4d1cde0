"""File sources: partition-directory scans and literal rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


# Characters Spark escapes as %XX in partition directory names (besides control characters).
PATH_SPECIAL = set('"#%\'*/:=?\\\x7f{[]^')


def partition_value(value: str) -> str:
    """A value as Spark writes it in a ``column=value`` directory name."""
    return "".join(f"%{ord(c):02X}" if c in PATH_SPECIAL or ord(c) < 32 else c for c in value)


def partition_dir(base_path: str, column: str, value: str) -> str:
    """Hive-style directory of one partition value."""
    return f"{base_path.rstrip('/')}/{column}={partition_value(value)}"


def read_partitions(
    spark: SparkSession,
    base_path: str,
    column: str,
    values: Iterable[str],
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read only the chosen partition directories; ``column`` is restored from their names.

    ``basePath`` makes Spark keep the partition column although each path points inside
    the table. Passing the table's schema keeps the column's declared type instead of
    an inferred one.
    """
    dirs = [partition_dir(base_path, column, v) for v in values]
    reader = spark.read.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*dirs)


def distribute_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group rows by the partition columns ahead of a partitioned write.

    Adaptive execution sizes the tasks from the data that was shuffled and splits a
    partition value that holds a large share of the rows (a hot hour) over several tasks.
    """
    return df.hint("rebalance", *columns)


def write_partitioned(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Write one directory per value of ``columns``, distributed by ``distribute_for_write``."""
    distribute_for_write(df, columns).write.mode(mode).partitionBy(*columns).parquet(path)


def rows_source(spark: SparkSession, rows: Sequence[Sequence | dict], schema: T.StructType | str) -> DataFrame:
    """A small table from literal rows, for seeding or appending."""
    return spark.createDataFrame(list(rows), schema)


def values_source(spark: SparkSession, values_sql: str, alias: str, columns: Sequence[str]) -> DataFrame:
    """An inline relation ``(VALUES ...) AS alias(columns)``, typed as Spark types the literals."""
    return spark.sql(f"SELECT * FROM (VALUES {values_sql}) AS {alias}({', '.join(columns)})")
