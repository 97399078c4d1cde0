"""Inspecting and maintaining versioned review tables from their logs.

Reads take the snapshot log, the history log and the row change log of a set of
versioned tables. Rollback and expiry load the logs into a ``VersionStore`` first,
since they append to them.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.time import utc_literal
from tributary.operators import versions as V
from tributary.operators.versioned import VersionStore
from tributary.session import fresh_path, read_table

DATA_COLUMNS = ["review_id", "customer_id", "product_id", "product_category", "star_rating", "review_headline", "review_date"]


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "snapshot_log"),
        read_table(spark, data_dir, "history_log"),
        read_table(spark, data_dir, "review_changelog"),
    )


def first_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each table's first snapshot: the parent-less snapshot that the current one descends from.

    A table whose history branched may hold other parent-less snapshots on abandoned
    branches; only the root of the current state counts as the table's first snapshot.
    """
    current = V.current_snapshots(history, snapshots).select("table_name", "snapshot_id")
    return V.roots_of(V.ancestry(current, snapshots), snapshots).select("table_name", "snapshot_id")


def imported_store(spark: SparkSession, data_dir: str) -> VersionStore:
    """A store holding the versioned review tables of ``data_dir``."""
    snapshots, history, changes = _logs(spark, data_dir)
    store = VersionStore(spark, fresh_path(spark, "versions")).initialize()
    store.import_logs(snapshots, history, changes, changes.select(*DATA_COLUMNS).schema)
    return store


# Runnable jobs over a data folder -------------------------------------------------------


def table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained snapshots of every table and the operation that made each."""
    snapshots = read_table(spark, data_dir, "snapshot_log")
    return snapshots.select("table_name", "committed_at", "snapshot_id", "parent_id", "operation")


def history_snapshot_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """History entries labelled with their snapshot's operation."""
    snapshots, history, _ = _logs(spark, data_dir)
    return history.join(snapshots.select("table_name", "snapshot_id", "operation"), ["table_name", "snapshot_id"]).select(
        "table_name", "made_current_at", "snapshot_id", "operation"
    )


def sort_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's labelled history, newest first, numbered within the table."""
    labelled = history_snapshot_join(spark, data_dir)
    ranked = V.newest_first(labelled, ["table_name"], [F.col("made_current_at").desc(), F.col("snapshot_id").desc()])
    return ranked.select("table_name", F.col("position").cast("int"), "made_current_at", "snapshot_id", "operation")


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """History entries with parent and whether each is an ancestor of the current state."""
    snapshots, history, _ = _logs(spark, data_dir)
    return V.history_with_ancestry(history, snapshots)


def current_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current snapshot of every table, with its operation."""
    snapshots, history, _ = _logs(spark, data_dir)
    cur = V.current_snapshots(history, snapshots)
    return cur.join(snapshots.select("table_name", "snapshot_id", "operation"), ["table_name", "snapshot_id"], "left").select(
        "table_name", "snapshot_id", "made_current_at", "operation"
    )


def snapshot_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's current snapshot and its ancestors, with their distance."""
    snapshots, history, _ = _logs(spark, data_dir)
    cur = V.current_snapshots(history, snapshots).select("table_name", "snapshot_id")
    chain = V.ancestry(cur, snapshots)
    return chain.select("table_name", F.col("ancestor_id").alias("snapshot_id"), F.col("depth").cast("int"))


def read_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table as it was at each of its snapshots."""
    snapshots, _, changes = _logs(spark, data_dir)
    return V.rows_at(V.all_snapshots(snapshots), snapshots, changes, DATA_COLUMNS)


AS_OF_TIME = datetime(2024, 3, 15, tzinfo=timezone.utc)


def read_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table as it was at 2024-03-15 00:00 UTC (tables created later are absent)."""
    snapshots, history, changes = _logs(spark, data_dir)
    at = V.current_snapshots(history, snapshots, at=utc_literal(AS_OF_TIME)).select("table_name", "snapshot_id")
    return V.rows_at(at, snapshots, changes, DATA_COLUMNS)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rows of every versioned table."""
    snapshots, history, changes = _logs(spark, data_dir)
    cur = V.current_snapshots(history, snapshots).select("table_name", "snapshot_id")
    return V.rows_at(cur, snapshots, changes, DATA_COLUMNS).drop("snapshot_id")


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each table held at each snapshot."""
    snapshots, _, changes = _logs(spark, data_dir)
    counts = V.row_counts(snapshots, changes, DATA_COLUMNS)
    return snapshots.select("table_name", "snapshot_id", "operation").join(counts, ["table_name", "snapshot_id"], "left").select(
        "table_name", "snapshot_id", "operation", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows added and removed between each table's first and current snapshot.

    One ancestry walk serves both sides: the current snapshot's chain ends in the
    table's first snapshot, whose own rows are just its changes.
    """
    snapshots, history, changes = _logs(spark, data_dir)
    cur = V.current_snapshots(history, snapshots).select("table_name", "snapshot_id")
    chain = V.ancestry(cur, snapshots)
    first = V.rows_from_chain(V.roots_of(chain, snapshots), changes, DATA_COLUMNS).drop("snapshot_id")
    now = V.rows_from_chain(chain, changes, DATA_COLUMNS).drop("snapshot_id")
    return V.multiset_diff(first, now, ["table_name"], DATA_COLUMNS)


def rollback_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll every table back to its first snapshot and read the tables afterwards.

    One walk of the current snapshots' ancestry both finds each table's first snapshot
    and proves it is an ancestor, as a rollback requires.
    """
    store = imported_store(spark, data_dir)
    snapshots = store.snapshots()
    current = V.current_snapshots(store.history(), snapshots).select("table_name", "snapshot_id")
    chain = V.ancestry(current, snapshots)
    store.rollback_all(V.roots_of(chain, snapshots), current_chain=chain)
    after = V.current_snapshots(store.history(), snapshots).select("table_name", "snapshot_id")
    return V.rows_at(after, snapshots, store.changes(None, store_schema(store)), DATA_COLUMNS).drop("snapshot_id")


def store_schema(store: VersionStore):
    first = store.properties().where(F.col("key") == F.lit("schema")).select("table_name").first()
    return store.schema(first.table_name)


EXPIRY_RUN_TIME = datetime(2024, 3, 20, tzinfo=timezone.utc)


def expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire snapshots older than a day at 2024-03-20 00:00 UTC; list the retained ones."""
    store = imported_store(spark, data_dir)
    store.clock = lambda: EXPIRY_RUN_TIME
    retained = store.expire(timedelta(hours=24), store_schema(store))
    return retained.select("table_name", "snapshot_id", "committed_at", "operation")


def snapshot_expiry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, what expiring snapshots older than a day at 2024-03-20 00:00 UTC did.

    Columns: snapshots before, expired, rebased into new roots, retained, and change
    folders deleted. A maintenance run's audit trail: retained plus expired equals the
    snapshots before, and the current snapshot is always retained.
    """
    store = imported_store(spark, data_dir)
    store.clock = lambda: EXPIRY_RUN_TIME
    before = read_table(spark, data_dir, "snapshot_log").groupBy("table_name").agg(
        F.count(F.lit(1)).alias("snapshots_before")
    )
    retained = store.expire(timedelta(hours=24), store_schema(store))
    marks = spark.read.parquet(f"{store.root}/expired_log").groupBy("table_name").agg(F.count(F.lit(1)).alias("expired"))
    rebased = spark.read.parquet(f"{store.root}/rebased_log").groupBy("table_name").agg(F.count(F.lit(1)).alias("rebased"))
    kept = retained.groupBy("table_name").agg(F.count(F.lit(1)).alias("retained"))
    deleted = spark.createDataFrame(
        [(folder.split("table_name=", 1)[1].split("/", 1)[0],) for folder in store.last_expiry.get("deleted", [])],
        "table_part string",
    ).groupBy("table_part").agg(F.count(F.lit(1)).alias("folders_deleted"))
    out = (
        before.join(marks, "table_name", "left")
        .join(rebased, "table_name", "left")
        .join(kept, "table_name", "left")
        .join(deleted, F.col("table_name") == F.col("table_part"), "left")
    )
    return out.select(
        "table_name",
        "snapshots_before",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["expired", "rebased", "retained", "folders_deleted"]],
    )


# Reference SQL (DuckDB, tables as views under their names) ------------------------------

_CURRENT_SQL = """
latest AS (SELECT table_name, max(made_current_at) AS t FROM history_log {where} GROUP BY table_name),
tied AS (SELECT DISTINCT h.table_name, h.snapshot_id, h.made_current_at FROM history_log h
         JOIN latest l ON h.table_name = l.table_name AND h.made_current_at = l.t),
cur AS (SELECT * FROM tied x WHERE NOT EXISTS (
          SELECT 1 FROM tied y JOIN snapshot_log s ON s.table_name = y.table_name AND s.snapshot_id = y.snapshot_id
          WHERE y.table_name = x.table_name AND s.parent_id = x.snapshot_id))
"""
CURRENT_SQL = _CURRENT_SQL.format(where="")

_CHAIN_SQL = """
chain(table_name, snapshot_id, ancestor_id, depth) AS (
  SELECT table_name, snapshot_id, snapshot_id, 0 FROM {start}
  UNION ALL
  SELECT c.table_name, c.snapshot_id, p.snapshot_id, c.depth + 1
  FROM chain c
  JOIN snapshot_log s ON s.table_name = c.table_name AND s.snapshot_id = c.ancestor_id
  JOIN snapshot_log p ON p.table_name = s.table_name AND p.snapshot_id = s.parent_id)
"""

_DATA_SQL = ", ".join(DATA_COLUMNS)


def _rows_at_sql(start: str, keep_snapshot: bool = True, prefix: str = "") -> str:
    snap = "snapshot_id, " if keep_snapshot else ""
    return f"""
WITH RECURSIVE {prefix}{_CHAIN_SQL.format(start=start)},
counted AS (
  SELECT ch.table_name, ch.snapshot_id, {", ".join("c." + c for c in DATA_COLUMNS)},
         sum(CASE WHEN c._change_type = 'DELETE' THEN -1 ELSE 1 END) AS copies
  FROM chain ch JOIN review_changelog c
    ON c.table_name = ch.table_name AND c._commit_snapshot_id = ch.ancestor_id
  GROUP BY ALL)
SELECT table_name, {snap}{_DATA_SQL} FROM counted, range(CAST(copies AS BIGINT)) WHERE copies > 0
"""


LABELLED_HISTORY_SQL = """
SELECT h.table_name, h.made_current_at, h.snapshot_id, s.operation
FROM history_log h JOIN snapshot_log s ON h.table_name = s.table_name AND h.snapshot_id = s.snapshot_id
"""

NUMBERED_HISTORY_SQL = f"""
SELECT table_name,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY made_current_at DESC, snapshot_id DESC) AS INTEGER) AS position,
       made_current_at, snapshot_id, operation
FROM ({LABELLED_HISTORY_SQL})
"""

SNAPSHOT_LIST_SQL = "SELECT table_name, committed_at, snapshot_id, parent_id, operation FROM snapshot_log"

CURRENT_SNAPSHOTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT c.table_name, c.snapshot_id, c.made_current_at, s.operation
FROM cur c LEFT JOIN snapshot_log s ON s.table_name = c.table_name AND s.snapshot_id = c.snapshot_id
"""

CURRENT_ANCESTRY_SQL = f"""
WITH RECURSIVE {CURRENT_SQL}, {_CHAIN_SQL.format(start="(SELECT table_name, snapshot_id FROM cur)")}
SELECT table_name, ancestor_id AS snapshot_id, CAST(depth AS INTEGER) AS depth FROM chain
"""

HISTORY_WITH_ANCESTRY_SQL = f"""
WITH RECURSIVE {CURRENT_SQL}, {_CHAIN_SQL.format(start="(SELECT table_name, snapshot_id FROM cur)")}
SELECT h.table_name, h.made_current_at, h.snapshot_id, s.parent_id,
       EXISTS (SELECT 1 FROM chain c WHERE c.table_name = h.table_name AND c.ancestor_id = h.snapshot_id)
         AS is_current_ancestor
FROM history_log h LEFT JOIN snapshot_log s ON s.table_name = h.table_name AND s.snapshot_id = h.snapshot_id
"""

ROWS_AT_EVERY_SNAPSHOT_SQL = _rows_at_sql("(SELECT table_name, snapshot_id FROM snapshot_log)")

CURRENT_ROWS_SQL = _rows_at_sql("(SELECT table_name, snapshot_id FROM cur)", keep_snapshot=False, prefix=CURRENT_SQL + ",")

ROWS_AS_OF_TIME_SQL = _rows_at_sql(
    "(SELECT table_name, snapshot_id FROM cur)",
    prefix=_CURRENT_SQL.format(where="WHERE made_current_at <= TIMESTAMPTZ '2024-03-15 00:00:00+00'") + ",",
)

FIRST_SNAPSHOT_ROWS_SQL = _rows_at_sql(
    "(SELECT table_name, snapshot_id FROM current_root)",
    keep_snapshot=False,
    prefix=CURRENT_SQL
    + ", "
    + _CHAIN_SQL.format(start="(SELECT table_name, snapshot_id FROM cur)").replace("chain(", "cur_chain(", 1)
    .replace("FROM chain c", "FROM cur_chain c")
    + """,
current_root AS (
  SELECT DISTINCT c.table_name, c.ancestor_id AS snapshot_id FROM cur_chain c
  JOIN snapshot_log s ON s.table_name = c.table_name AND s.snapshot_id = c.ancestor_id
  WHERE s.parent_id IS NULL),""",
)

SNAPSHOT_ROW_COUNTS_SQL = f"""
WITH held AS ({ROWS_AT_EVERY_SNAPSHOT_SQL})
SELECT s.table_name, s.snapshot_id, s.operation, count(h.table_name) AS row_count
FROM snapshot_log s LEFT JOIN held h ON h.table_name = s.table_name AND h.snapshot_id = s.snapshot_id
GROUP BY ALL
"""

FIRST_TO_CURRENT_DIFF_SQL = f"""
WITH first_rows AS ({FIRST_SNAPSHOT_ROWS_SQL}),
now_rows AS ({CURRENT_ROWS_SQL}),
net AS (
  SELECT table_name, {_DATA_SQL}, sum(side) AS n FROM (
    SELECT *, -1 AS side FROM first_rows UNION ALL SELECT *, 1 AS side FROM now_rows)
  GROUP BY ALL HAVING sum(side) <> 0)
SELECT table_name, CASE WHEN n > 0 THEN 'add' ELSE 'remove' END AS change, {_DATA_SQL},
       CAST(abs(n) AS BIGINT) AS copies
FROM net
"""

RETAINED_SNAPSHOTS_SQL = f"""
WITH {CURRENT_SQL}
SELECT s.table_name, s.snapshot_id, s.committed_at, s.operation FROM snapshot_log s
WHERE s.committed_at >= TIMESTAMPTZ '2024-03-19 00:00:00+00'
   OR EXISTS (SELECT 1 FROM cur c WHERE c.table_name = s.table_name AND c.snapshot_id = s.snapshot_id)
"""
