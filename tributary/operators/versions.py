"""Table versions from three logs: snapshots, history and row changes.

A versioned table is described by

* ``snapshots``: ``table_name, snapshot_id, parent_id, operation, committed_at``;
* ``history``: ``table_name, made_current_at, snapshot_id`` (one row per commit or rollback);
* ``changes``: ``table_name, _commit_snapshot_id, _change_type`` (``INSERT``/``DELETE``) and
  the data columns.

The rows at snapshot S are a multiset: the rows at S's parent, plus S's inserts, minus
S's deletes. Everything here is a DataFrame or SQL job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root

INSERT = "INSERT"
DELETE = "DELETE"
#: Keys that every task may hold in a join with a much larger table.
MOST_BROADCAST = 1_000_000


def current_snapshots(history: DataFrame, snapshots: DataFrame, at: Column | None = None) -> DataFrame:
    """The current snapshot of every table: ``table_name, snapshot_id, made_current_at``.

    It is the snapshot of the table's latest history row (at or before ``at`` when
    given). Consecutive commits may share a time; among tied rows the one whose
    snapshot is nobody else's parent wins.
    """
    h = history if at is None else history.where(F.col("made_current_at") <= at)
    h = h.select("table_name", "made_current_at", "snapshot_id").distinct()
    latest = h.groupBy("table_name").agg(F.max("made_current_at").alias("made_current_at"))
    tied = h.join(latest, ["table_name", "made_current_at"], "left_semi")
    parents_of_tied = (
        tied.join(snapshots.select("table_name", "snapshot_id", "parent_id"), ["table_name", "snapshot_id"])
        .where(F.col("parent_id").isNotNull())
        .select("table_name", F.col("parent_id").alias("snapshot_id"))
    )
    return tied.join(parents_of_tied, ["table_name", "snapshot_id"], "left_anti").select(
        "table_name", "snapshot_id", "made_current_at"
    )


def ancestry(targets: DataFrame, snapshots: DataFrame, include_unlisted_start: bool = True) -> DataFrame:
    """Every ancestor of each target: ``table_name, snapshot_id, ancestor_id, depth``.

    ``targets`` holds ``table_name, snapshot_id``. Depth 0 is the target itself; the walk
    follows ``parent_id`` until a null parent or a snapshot that is not listed. Each round
    doubles the length of the jumps, so their number grows with the logarithm of the depth.
    """
    checkpoint_root(targets.sparkSession)
    start = targets.select("table_name", "snapshot_id")
    if not include_unlisted_start:
        start = start.join(snapshots.select("table_name", "snapshot_id"), ["table_name", "snapshot_id"], "left_semi")
    listed = snapshots.select("table_name", F.col("snapshot_id").alias("to")).distinct()
    links = snapshots.select("table_name", F.col("snapshot_id").alias("from"), F.col("parent_id").alias("to")).distinct()
    jumps = links.join(listed, ["table_name", "to"], "left_semi").select("table_name", "from", "to").checkpoint()
    chain = start.select("table_name", "snapshot_id", F.col("snapshot_id").alias("ancestor_id"), F.lit(0).alias("depth")).checkpoint()
    length, most = 1, None
    while not jumps.isEmpty():
        most = jumps.count() if most is None else most
        if length > most:
            raise ValueError("a snapshot is its own ancestor")
        further = chain.withColumnRenamed("ancestor_id", "from").join(jumps, ["table_name", "from"])
        further = further.select("table_name", "snapshot_id", "to", F.col("depth") + length)
        chain = chain.union(further).checkpoint()
        onward = jumps.select("table_name", F.col("from").alias("to"), F.col("to").alias("_next"))
        jumps = jumps.join(onward, ["table_name", "to"]).select("table_name", "from", F.col("_next").alias("to")).checkpoint()
        length *= 2
    return chain


def all_snapshots(snapshots: DataFrame) -> DataFrame:
    """``table_name, snapshot_id`` of every listed snapshot."""
    return snapshots.select("table_name", "snapshot_id").distinct()


def signed(changes: DataFrame) -> Column:
    return F.when(F.col("_change_type") == F.lit(DELETE), F.lit(-1)).otherwise(F.lit(1))


def replicate(df: DataFrame, copies: str) -> DataFrame:
    """One row per copy: a row with ``copies`` = n becomes n rows."""
    return df.where(F.col(copies) > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies).cast("int")))).drop(
        "_copy", copies
    )


def join_side(keys: DataFrame) -> DataFrame:
    """``keys`` for joins that pick rows of a much larger table by them; they are counted at once.

    Few keys go to every task, so the table is not shuffled. More are joined by sorting. Left alone,
    Spark may shuffle the table and then broadcast the keys after all, and it reads the table back in
    whole outputs of earlier tasks: one task can get most of the rows.
    """
    return keys.hint("broadcast" if keys.count() <= MOST_BROADCAST else "merge")


def resolve_changes(applied: DataFrame, keys: Sequence[str], data_cols: Sequence[str]) -> DataFrame:
    """Collapse signed change rows into the rows they leave, one per copy, per ``keys`` group.

    Rows are equal when all data columns are equal, nulls included. Inserted rows that
    no delete of their group can cancel pass straight through; only rows whose hash
    also appears among the group's deletes are counted exactly, so an update touching
    few rows costs a small aggregation, not a shuffle of the whole table.
    """
    cols = list(data_cols)
    keys = list(keys)
    hashed = applied.withColumn("_h", F.xxhash64(*[F.col(c) for c in cols]))
    key = [*keys, "_h"]
    adds = hashed.where(F.col("_change_type") != F.lit(DELETE))
    dels = hashed.where(F.col("_change_type") == F.lit(DELETE))
    del_keys = join_side(dels.select(*key).distinct())
    untouched = adds.join(del_keys, key, "left_anti").select(*keys, *cols)
    touched = adds.join(del_keys, key, "left_semi").unionByName(dels)
    counted = touched.groupBy(*keys, *cols).agg(F.sum(signed(touched)).alias("_copies"))
    return untouched.unionByName(replicate(counted, "_copies").select(*keys, *cols))


def rows_from_chain(chain: DataFrame, changes: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Rows of each ``snapshot_id`` given its ancestry rows ``table_name, snapshot_id, ancestor_id``."""
    links = chain.select("table_name", "snapshot_id", F.col("ancestor_id").alias("_commit_snapshot_id"))
    applied = changes.select("table_name", "_commit_snapshot_id", "_change_type", *data_cols).join(
        links, ["table_name", "_commit_snapshot_id"]
    )
    return resolve_changes(applied, ["table_name", "snapshot_id"], data_cols)


def rows_at(targets: DataFrame, snapshots: DataFrame, changes: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """The rows of each target snapshot: ``table_name, snapshot_id`` and ``data_cols``, one per copy."""
    return rows_from_chain(ancestry(targets, snapshots), changes, data_cols)


def roots_of(chain: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The parent-less snapshot each chain ends in, as its own one-row chain."""
    roots = snapshots.where(F.col("parent_id").isNull()).select("table_name", F.col("snapshot_id").alias("ancestor_id"))
    return (
        chain.join(roots, ["table_name", "ancestor_id"], "left_semi")
        .select("table_name", F.col("ancestor_id").alias("snapshot_id"), "ancestor_id")
        .distinct()
    )


def row_counts(snapshots: DataFrame, changes: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Rows each table held at each snapshot, as replaying its changes gives them.

    Rows that no change of the table deletes are only counted, once per commit; the others
    are replayed, since a delete of an absent row removes nothing.
    """
    chain = ancestry(all_snapshots(snapshots), snapshots)
    key = ["table_name", "_h"]
    hashed = changes.withColumn("_h", F.xxhash64(*data_cols))
    deleted = hashed.where(F.col("_change_type") == F.lit(DELETE)).select(*key).distinct()
    added = hashed.join(deleted, key, "left_anti").groupBy("table_name", F.col("_commit_snapshot_id").alias("ancestor_id")).agg(F.count("*").alias("_rows"))
    replayed = rows_from_chain(chain, hashed.join(deleted, key, "left_semi"), data_cols)
    parts = chain.join(added, ["table_name", "ancestor_id"]).select("table_name", "snapshot_id", "_rows").union(
        replayed.groupBy("table_name", "snapshot_id").agg(F.count("*").alias("_rows"))
    )
    return parts.groupBy("table_name", "snapshot_id").agg(F.sum("_rows").alias("row_count"))


def multiset_diff(before: DataFrame, after: DataFrame, key_cols: Sequence[str], data_cols: Sequence[str]) -> DataFrame:
    """Rows gained (``add``) and lost (``remove``) from ``before`` to ``after`` with copy counts."""
    cols = [*key_cols, *data_cols]
    counted = before.select(*cols, F.lit(-1).alias("_s")).unionByName(after.select(*cols, F.lit(1).alias("_s")))
    net = counted.groupBy(*cols).agg(F.sum("_s").alias("_net")).where(F.col("_net") != 0)
    return net.select(
        *key_cols,
        F.when(F.col("_net") > 0, F.lit("add")).otherwise(F.lit("remove")).alias("change"),
        *data_cols,
        F.abs("_net").cast("long").alias("copies"),
    )


def history_with_ancestry(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """History rows with the snapshot's parent and whether it is an ancestor of the current state."""
    current = current_snapshots(history, snapshots).select("table_name", "snapshot_id")
    chain = ancestry(current, snapshots, include_unlisted_start=True).select(
        "table_name", F.col("ancestor_id").alias("snapshot_id"), F.lit(True).alias("_on_chain")
    ).distinct()
    parents = snapshots.select("table_name", "snapshot_id", "parent_id")
    return (
        history.join(parents, ["table_name", "snapshot_id"], "left")
        .join(chain, ["table_name", "snapshot_id"], "left")
        .select(
            "table_name",
            "made_current_at",
            "snapshot_id",
            "parent_id",
            F.coalesce(F.col("_on_chain"), F.lit(False)).alias("is_current_ancestor"),
        )
    )


def expired_snapshots(history: DataFrame, snapshots: DataFrame, cutoff: Column) -> DataFrame:
    """Snapshots committed strictly before ``cutoff`` that are not their table's current one."""
    current = current_snapshots(history, snapshots).select("table_name", "snapshot_id")
    return (
        snapshots.where(F.col("committed_at") < cutoff)
        .join(current, ["table_name", "snapshot_id"], "left_anti")
    )


def newest_first(df: DataFrame, partition: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``position``: 1-based place within ``partition`` under ``order``."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w))
