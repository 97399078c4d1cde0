"""Publishing the row changes of versioned review tables, and taking one update back.

A downstream copy that applies the published changes in order of time follows every commit and
rollback. Undoing an update leaves everything committed after it in place.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json import encode_row
from tributary.operators import versions as V
from tributary.operators.changes import STATE, change_feed, undo
from tributary.operators.versioned import VersionStore
from tributary.plans.history import CURRENT_SQL, DATA_COLUMNS, ROWS_AT_EVERY_SNAPSHOT_SQL, imported_store, store_schema
from tributary.session import checkpoint_root, fresh_path, read_table
from tributary.sources.topics import TopicSource, read_topic, write_topic

PUBLICATIONS = "run string, status string, table_name string, until timestamp"
TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def publish_changes(feed: DataFrame, sink: TopicSource, topic: str, log_path: str) -> None:
    """Publish one message for each change of ``feed`` that no earlier run published.

    The log at ``log_path`` says up to which time each table is published. A run notes that it begins
    before it sends anything; if it stops halfway, the next run reads the topic and sends only what is
    missing. A review's changes share a message key, so that a broker keeps their order.
    """
    spark = feed.sparkSession
    checkpoint_root(spark)
    spark.createDataFrame([], PUBLICATIONS).write.mode("append").parquet(log_path)
    log = spark.read.schema(PUBLICATIONS).parquet(log_path)
    done = log.where("status = 'done'")
    stopped = not log.where("status = 'begun'").join(done, "run", "left_anti").isEmpty()
    until = done.groupBy("table_name").agg(F.max("until").alias("_until"))
    new = feed.join(until, "table_name", "left").where("_until IS NULL OR made_current_at > _until").drop("_until").checkpoint()
    run = secrets.token_hex(8)
    marks = new.groupBy("table_name").agg(F.max("made_current_at").alias("until"))
    for status in ("begun", "done"):
        if status == "done":
            key = F.concat_ws("/", "table_name", "review_id").alias("key")
            messages = new.select(key, "made_current_at", "change", encode_row(new.columns, TIMES).alias("value"))
            if stopped:
                sent = read_topic(spark, sink, topic).select(F.col("value").cast("string").alias("value"))
                messages = messages.join(sent, "value", "left_anti")
            # what a state removes comes before what it adds
            messages = messages.repartition("key").sortWithinPartitions("made_current_at", F.desc("change"))
            write_topic(messages, sink, topic, key="key")
        marks.select(F.lit(run).alias("run"), F.lit(status).alias("status"), "table_name", "until").write.mode("append").parquet(log_path)


def first_updates(chain: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each table's earliest update that its current state still builds on, as ``table_name, snapshot_id``."""
    updates = snapshots.where("operation = 'overwrite'").select("table_name", F.col("snapshot_id").alias("ancestor_id"))
    found = chain.join(updates, ["table_name", "ancestor_id"], "left_semi").groupBy("table_name")
    return found.agg(F.max_by("ancestor_id", "depth").alias("snapshot_id"))


def undo_commits(store: VersionStore, commits: DataFrame, chain: DataFrame, schema: T.StructType) -> DataFrame:
    """Undo one commit of each table in a new version; returns the reviews left alone because they changed again."""
    back, changed = undo(commits, chain, store.changes(None, schema), schema.fieldNames(), "review_id")
    store.commit_all(back, schema)
    return changed


# Runnable jobs over a data folder -------------------------------------------------------


def table_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every row change of the versioned review tables, rollbacks included, and read the messages."""
    snapshots, history, changes = (read_table(spark, data_dir, t) for t in ("snapshot_log", "history_log", "review_changelog"))
    feed = change_feed(history, snapshots, changes, DATA_COLUMNS)
    sink = TopicSource("parquet", fresh_path(spark, "topic"))
    publish_changes(feed, sink, "review_changes", fresh_path(spark, "published"))
    change = F.from_json(F.col("value").cast("string"), feed.schema, TIMES).alias("_change")
    return read_topic(spark, sink, "review_changes").select(change).select("_change.*")


def commit_undo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undo the earliest update of each versioned review table, and read the tables afterwards.

    Reviews left alone because they changed again are written to ``undo_conflicts`` in the store's folder.
    """
    store = imported_store(spark, data_dir)
    schema, snapshots = store_schema(store), store.snapshots()
    chain = V.ancestry(V.current_snapshots(store.history(), snapshots), snapshots)
    undo_commits(store, first_updates(chain, snapshots), chain, schema).write.parquet(f"{store.root}/undo_conflicts")
    current = V.current_snapshots(store.history(), store.snapshots())
    return V.rows_at(current, store.snapshots(), store.changes(None, schema), DATA_COLUMNS).drop("snapshot_id")


# Reference SQL (DuckDB, tables as views under their names) ------------------------------

_DATA = ", ".join(DATA_COLUMNS)

STATE_CHANGES_SQL = f"""
WITH held AS ({ROWS_AT_EVERY_SNAPSHOT_SQL}),
listed AS (
  SELECT DISTINCT h.table_name, h.made_current_at, h.snapshot_id, s.parent_id
  FROM history_log h JOIN snapshot_log s ON s.table_name = h.table_name AND s.snapshot_id = h.snapshot_id),
states AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY made_current_at) AS n FROM listed x
  WHERE NOT EXISTS (SELECT 1 FROM listed y WHERE y.table_name = x.table_name
                    AND y.made_current_at = x.made_current_at AND y.parent_id = x.snapshot_id)),
net AS (
  SELECT table_name, n, {_DATA}, sum(side) AS more FROM (
    SELECT s.n + later AS n, CASE later WHEN 0 THEN 1 ELSE -1 END AS side, h.*
    FROM states s JOIN held h ON h.table_name = s.table_name AND h.snapshot_id = s.snapshot_id, range(2) AS r(later))
  GROUP BY ALL HAVING sum(side) <> 0)
SELECT table_name, s.made_current_at, s.snapshot_id, CASE WHEN more > 0 THEN 'add' ELSE 'remove' END AS change,
       {_DATA}, CAST(abs(more) AS BIGINT) AS copies
FROM net JOIN states s USING (table_name, n)
"""

FIRST_UPDATE_UNDONE_SQL = f"""
WITH RECURSIVE {CURRENT_SQL},
line(table_name, snapshot_id, parent_id, operation, depth) AS (
  SELECT s.table_name, s.snapshot_id, s.parent_id, s.operation, 0 FROM cur c JOIN snapshot_log s USING (table_name, snapshot_id)
  UNION ALL
  SELECT s.table_name, s.snapshot_id, s.parent_id, s.operation, l.depth + 1
  FROM line l JOIN snapshot_log s ON s.table_name = l.table_name AND s.snapshot_id = l.parent_id),
undone AS (
  SELECT table_name, arg_max(snapshot_id, depth) AS snapshot_id, arg_max(coalesce(parent_id, -1), depth) AS parent_id
  FROM line WHERE operation = 'overwrite' GROUP BY table_name),
held AS ({ROWS_AT_EVERY_SNAPSHOT_SQL}),
now_rows AS (SELECT h.* FROM held h JOIN cur USING (table_name, snapshot_id)),
named AS (
  SELECT DISTINCT c.table_name, c.review_id FROM review_changelog c
  JOIN undone u ON u.table_name = c.table_name AND u.snapshot_id = c._commit_snapshot_id),
changed AS (
  SELECT DISTINCT table_name, review_id FROM (
    SELECT table_name, {_DATA} FROM (
      SELECT 1 AS side, * FROM now_rows UNION ALL SELECT -1, h.* FROM held h JOIN undone USING (table_name, snapshot_id))
    GROUP BY ALL HAVING sum(side) <> 0)),
free AS (SELECT * FROM named EXCEPT SELECT * FROM changed)
SELECT table_name, {_DATA} FROM now_rows ANTI JOIN free USING (table_name, review_id)
UNION ALL
SELECT h.table_name, {", ".join("h." + c for c in DATA_COLUMNS)} FROM held h
JOIN undone u ON u.table_name = h.table_name AND u.parent_id = h.snapshot_id
SEMI JOIN free f ON f.table_name = h.table_name AND f.review_id = h.review_id
"""
