"""Projections, filters, grouped measures, ordering and single-value lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str], renames: Mapping[str, str] | None = None) -> DataFrame:
    """Pick ``columns`` in order, renaming those in ``renames``."""
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def where_equal(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Rows whose columns equal all the given values; a null never matches.

    Bare columns compared with literals reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def time_range(df: DataFrame, column: str, lo: Column | None, hi: Column | None, closed: str = "both") -> DataFrame:
    """Rows with ``lo <= column <= hi``; ``closed`` is ``both``, ``right``, ``left`` or ``neither``.

    A missing bound is open-ended; a null time never matches.
    """
    col = F.col(column)
    cond = col.isNotNull()
    if lo is not None:
        cond = cond & ((col >= lo) if closed in ("both", "left") else (col > lo))
    if hi is not None:
        cond = cond & ((col <= hi) if closed in ("both", "right") else (col < hi))
    return df.where(cond)


def group_count_avg(df: DataFrame, key: str, measure: str, count_name: str = "comment_count", avg_name: str = "avg_star") -> DataFrame:
    """Rows per ``key`` (every row counts) and the mean of non-null ``measure`` values."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(measure).alias(avg_name),
    ).select(count_name, avg_name, key)


def with_position(df: DataFrame, order: Sequence[Column], partition: Sequence[str] = ()) -> DataFrame:
    """Add ``position``: the 1-based place of each row under ``order`` (within ``partition``).

    Without a partition the numbering needs a global order: Spark range-partitions the
    rows, sorts each range and numbers them with per-range offsets, but the window has
    to see one sorted stream, so use it on grouped results, not raw detail rows.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w).cast("int"))


class AmbiguousLookup(ValueError):
    """More than one row matched a lookup that must find at most one."""


def single_value(df: DataFrame, where: Column, column: str):
    """The value of ``column`` in the only row matching ``where``; None when no row matches.

    At most two rows are fetched, so a duplicated entry fails instead of being picked at random.
    """
    rows = df.where(where).select(column).limit(2).collect()
    if len(rows) > 1:
        raise AmbiguousLookup(f"several rows match the lookup for {column}")
    return rows[0][0] if rows else None
