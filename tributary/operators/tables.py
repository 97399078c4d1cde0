"""Table writes and row changes on catalog tables, and the row logic of UPDATE and MERGE.

``assign_where`` and ``merge_frames`` hold the semantics of ``UPDATE ... SET ... WHERE``
and ``MERGE INTO`` as DataFrame transformations; the versioned store and the plain
catalog helpers below both use them.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class AmbiguousMergeSource(ValueError):
    """Two different source rows share a merge key."""


def assign_where(df: DataFrame, where: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``SET col = expr, ...`` on rows where ``where`` is true; others unchanged.

    Every expression sees the row as it was before the update (one projection, not a
    chain of ``withColumn``), and a null condition leaves the row alone.
    """
    hit = where.eqNullSafe(F.lit(True))
    cols = []
    for name in df.columns:
        if name in assignments:
            target_type = df.schema[name].dataType
            cols.append(F.when(hit, assignments[name].cast(target_type)).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def check_unique_keys(source: DataFrame, on: Sequence[str]) -> None:
    """Fail when two different source rows share a non-null key (the merge would be ambiguous)."""
    has_key = F.lit(True)
    for k in on:
        has_key = has_key & F.col(k).isNotNull()
    dup = source.where(has_key).groupBy(*on).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise AmbiguousMergeSource(f"several source rows share the merge key {dup[0].asDict()}")


def merge_frames(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    columns: Sequence[str],
    update: Mapping[str, Column] | None = None,
    matched_condition: Column | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame | None, DataFrame]:
    """Row sets of ``MERGE INTO target USING source ON equal keys``.

    Returns ``(matched_before, matched_after, inserted, cached)``: the matched target rows, the
    same rows after ``update`` (default: every column from the source, by name), and the
    source rows that match no target row (None when the source lacks target columns).
    Expressions refer to ``t.<col>`` and ``s.<col>``. Null keys never match. Each matched
    target copy changes; two source rows for one key is an error.

    The target is read once, in an inner join with the source, which adaptive execution
    broadcasts when the source is small; the keys that matched then decide which source
    rows are new, so unmatched target rows are neither shuffled nor rewritten. The
    matched rows are cached because both the before and after images come from them;
    ``cached`` is that frame, to unpersist once the result is written.
    """
    check_unique_keys(source, on)
    t = target.alias("t")
    s = source.alias("s")
    cond = None
    for k in on:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "inner")
    if matched_condition is not None:
        joined = joined.where(matched_condition.eqNullSafe(F.lit(True)))
    update = update or {c: F.col(f"s.{c}") for c in columns}
    schema = target.schema
    matched = joined.select(
        *[F.col(f"t.{c}").alias(f"_before_{c}") for c in columns],
        *[(update[c].cast(schema[c].dataType) if c in update else F.col(f"t.{c}")).alias(f"_after_{c}") for c in columns],
        *[F.col(f"s.{k}").alias(f"_key_{k}") for k in on],
    ).persist()
    matched_before = matched.select(*[F.col(f"_before_{c}").alias(c) for c in columns])
    matched_after = matched.select(*[F.col(f"_after_{c}").alias(c) for c in columns])
    inserted = None
    if set(columns) <= set(source.columns):
        if matched_condition is None:
            hit_keys = matched.select(*[F.col(f"_key_{k}").alias(k) for k in on]).distinct()
        else:
            hit_keys = target.join(source.select(*on), list(on), "left_semi").select(*on).distinct()
        inserted = source.join(hit_keys, list(on), "left_anti").select(
            *[F.col(c).cast(schema[c].dataType).alias(c) for c in columns]
        )
    return matched_before, matched_after, inserted, matched


def merged_table(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    update: Mapping[str, Column] | None = None,
    matched_condition: Column | None = None,
) -> DataFrame:
    """The whole target after the merge: unmatched target rows, updated rows, new rows.

    One left join carries each target row with its (at most one) source row; the
    source's keys are unique, so the join never multiplies target rows.
    """
    check_unique_keys(source, on)
    columns = target.columns
    schema = target.schema
    t = target.alias("t")
    s = source.withColumn("_matched", F.lit(True)).alias("s")
    cond = None
    for k in on:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    hit = F.col("s._matched").eqNullSafe(F.lit(True))
    if matched_condition is not None:
        hit = hit & matched_condition.eqNullSafe(F.lit(True))
    update = update or {c: F.col(f"s.{c}") for c in columns}
    kept = t.join(s, cond, "left").select(
        *[
            (F.when(hit, update[c].cast(schema[c].dataType)).otherwise(F.col(f"t.{c}")) if c in update else F.col(f"t.{c}")).alias(c)
            for c in columns
        ]
    )
    inserted = source.join(target.select(*on).distinct(), list(on), "left_anti").select(
        *[F.col(c).cast(schema[c].dataType).alias(c) for c in columns]
    )
    return kept.unionByName(inserted)


# -- catalog tables ------------------------------------------------------------------------------


def create_table(df: DataFrame, table: str, properties: Mapping[str, str] | None = None, partitioned_by: Sequence[str] = ()) -> None:
    """Create ``table`` from ``df`` with table properties; fails if it exists."""
    writer = df.writeTo(table).using("parquet")
    for k, v in (properties or {}).items():
        writer = writer.tableProperty(k, v)
    if partitioned_by:
        writer = writer.partitionedBy(*[F.col(c) for c in partitioned_by])
    writer.create()


def create_table_as(spark: SparkSession, table: str, query: str) -> None:
    """``CREATE TABLE ... AS SELECT``: the table takes the query's column types."""
    spark.sql(f"CREATE TABLE {table} USING parquet AS {query}")


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Create the table's database if missing, then create the table or replace its rows and schema."""
    database = table.rsplit(".", 1)[0] if "." in table else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    df.write.mode("overwrite").option("overwriteSchema", "true").format("parquet").saveAsTable(table)


def insert_by_position(spark: SparkSession, df: DataFrame, table: str, view: str | None = None) -> None:
    """Register ``df`` as a session view and ``INSERT INTO table SELECT * FROM view``.

    Columns go by position, as in SQL ``INSERT``; duplicates are kept.
    """
    view = view or f"staged_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} SELECT * FROM {view}")


def rewrite_table(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Replace a plain table with ``df`` although ``df`` reads it.

    Spark cannot overwrite a table it is reading, so the result is written to a new
    table first; the old one is then dropped and the new one takes its name.
    """
    staging = f"{table}__{uuid.uuid4().hex[:8]}"
    df.write.format("parquet").saveAsTable(staging)
    spark.sql(f"DROP TABLE {table}")
    spark.sql(f"ALTER TABLE {staging} RENAME TO {table}")


def merge_into_table(
    spark: SparkSession,
    table: str,
    source: DataFrame,
    on: Sequence[str],
    update: Mapping[str, Column] | None = None,
    matched_condition: Column | None = None,
) -> None:
    """``MERGE INTO`` for a plain catalog table, by rewriting it."""
    source = source.persist()
    try:
        rewrite_table(spark, merged_table(spark.table(table), source, on, update, matched_condition), table)
    finally:
        source.unpersist()
