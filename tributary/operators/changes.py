"""What changed between the states of versioned tables, and how to take one commit back.

Both follow the rows that commits name instead of comparing whole tables, so their work grows
with the changes. A row is the multiset member that ``versions`` describes: equal in all data
columns, nulls included, with a number of copies that no delete brings below zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.operators import versions as V
from tributary.session import checkpoint_root

STATE = ["table_name", "made_current_at", "snapshot_id"]


def table_states(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The listed snapshot that each table had from each time on: ``STATE``, ``parent_id`` and ``previous_id``.

    Of several snapshots made current at one time, it is the one that is no other's parent
    (the largest, should there be more). ``previous_id`` is the state before, null for the first.
    """
    links = snapshots.select("table_name", "snapshot_id", "parent_id").distinct()
    listed = history.select(*STATE).distinct().join(links, ["table_name", "snapshot_id"])
    parents = listed.select("table_name", "made_current_at", F.col("parent_id").alias("snapshot_id"))
    last = listed.join(parents, STATE, "left_anti").groupBy("table_name", "made_current_at")
    last = last.agg(F.max(F.struct("snapshot_id", "parent_id")).alias("_last")).select("table_name", "made_current_at", "_last.*")
    in_time = Window.partitionBy("table_name").orderBy("made_current_at")
    return last.withColumn("previous_id", F.lag("snapshot_id").over(in_time))


def commits_between(states: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The commits that lead from each state's predecessor to it: ``STATE``, ``_commit_snapshot_id`` and ``_side``.

    ``_side`` is 1 for a commit that the state adds and -1 for one that it abandons. An ordinary commit
    is its own only step; ancestors are looked up for first states, rollbacks and what follows a gap.
    """
    ordinary = F.coalesce(F.col("parent_id") == F.col("previous_id"), F.lit(False))
    steps = states.where(ordinary).select(*STATE, F.col("snapshot_id").alias("_commit_snapshot_id"), F.lit(1).cast("long").alias("_side"))
    jumps = states.where(~ordinary)
    ends = jumps.select(*STATE, F.col("snapshot_id").alias("_end"), F.lit(1).alias("_side")).union(
        jumps.where("previous_id IS NOT NULL").select(*STATE, "previous_id", F.lit(-1))
    )
    chain = V.ancestry(ends.select("table_name", F.col("_end").alias("snapshot_id")).distinct(), snapshots)
    chain = chain.select("table_name", F.col("snapshot_id").alias("_end"), F.col("ancestor_id").alias("_commit_snapshot_id"))
    # ancestors of both ends cancel out
    across = ends.join(chain, ["table_name", "_end"]).groupBy(*STATE, "_commit_snapshot_id").agg(F.sum("_side").alias("_side"))
    return steps.union(across.where("_side <> 0"))


def change_feed(history: DataFrame, snapshots: DataFrame, changes: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Every row whose number of copies changed from one state of its table to the next.

    Gives ``STATE``, ``change`` (``add`` or ``remove``), ``data_cols`` and ``copies``. Applied in order of time to
    an empty copy, a table's changes give each of its states in turn. The first state is all added.
    """
    checkpoint_root(history.sparkSession)
    commits = commits_between(table_states(history, snapshots).checkpoint(), snapshots)
    rows = changes.select("table_name", "_commit_snapshot_id", *data_cols, V.signed(changes).alias("_sign"))
    net = rows.join(commits, ["table_name", "_commit_snapshot_id"]).groupBy(*STATE, *data_cols)
    net = net.agg(F.sum(F.col("_sign") * F.col("_side")).alias("_net")).where("_net <> 0")
    total = F.sum("_net").over(Window.partitionBy("table_name", *data_cols).orderBy("made_current_at"))
    held = net.withColumn("_total", total)
    none = F.lit(0).cast("long")
    held = held.withColumn("_more", F.greatest("_total", none) - F.greatest(F.col("_total") - F.col("_net"), none))
    change = F.when(F.col("_more") > 0, "add").otherwise("remove").alias("change")
    return held.where("_more <> 0").select(*STATE, change, *data_cols, F.abs("_more").alias("copies"))


def undo(
    commits: DataFrame, chain: DataFrame, changes: DataFrame, data_cols: Sequence[str], key: str
) -> tuple[DataFrame, DataFrame]:
    """Take back one commit of each table, and keep what was committed after it.

    ``commits`` holds ``table_name, snapshot_id``, one for each table, and ``chain`` the current snapshots'
    ancestry. All rows whose ``key`` such a commit names become what they were before it, unless they
    have changed since. Returns the changes to commit (``table_name``, ``_change_type``, ``data_cols``, one
    row per copy) and the ``table_name, key`` pairs left alone because they changed again. Rows without a
    key stay as they are.
    """
    item = ["table_name", key]
    undone = commits.select("table_name", F.col("snapshot_id").alias("_commit_snapshot_id"))
    place = chain.select("table_name", F.col("ancestor_id").alias("_commit_snapshot_id"), "depth")
    depth = place.join(undone, ["table_name", "_commit_snapshot_id"]).select("table_name", F.col("depth").alias("_undone"))
    named = changes.join(undone, ["table_name", "_commit_snapshot_id"], "left_semi").select(*item).distinct()
    rows = changes.join(named, item, "left_semi").join(place.join(depth, "table_name"), ["table_name", "_commit_snapshot_id"])

    def copies(applied):
        return F.greatest(F.sum(F.when(applied, V.signed(rows)).otherwise(0)), F.lit(0).cast("long"))

    counted = rows.groupBy("table_name", *data_cols).agg(
        copies(F.lit(True)).alias("_now"),
        copies(F.col("depth") >= F.col("_undone")).alias("_then"),
        copies(F.col("depth") > F.col("_undone")).alias("_before"),
    )
    counted = counted.checkpoint()
    changed = counted.where("_now <> _then").select(*item).distinct()
    more = counted.join(changed, item, "left_anti").withColumn("_more", F.col("_before") - F.col("_now")).where("_more <> 0")
    kind = F.when(F.col("_more") > 0, V.INSERT).otherwise(V.DELETE).alias("_change_type")
    return V.replicate(more.select("table_name", kind, *data_cols, F.abs("_more").alias("_copies")), "_copies"), changed
