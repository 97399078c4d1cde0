"""A store of versioned tables kept as plain Parquet datasets.

Stock Spark tables cannot be updated, merged, rolled back or read as of a version.
This store gives those operations to ordinary Parquet by keeping, under one root:

* ``snapshot_log``, ``history_log``: one row per snapshot and per change of the
  current snapshot (a commit or a rollback);
* ``changes/table_name=T/_commit_snapshot_id=S``: the rows each snapshot inserted or
  deleted, written once and never rewritten (expiry deletes folders that no retained
  snapshot reads);
* ``bases/...``: full rows of a snapshot that expiry turned into a new root;
* ``expired_log``, ``rebased_log``, ``properties``: expiry bookkeeping and table properties.

All logs are append-only. A commit writes its data first and its log rows last, so a
failed or retried commit leaves only unlisted files that no reader sees. One writer
per table is assumed; no locks are taken.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.time import utc_literal
from tributary.operators import versions as V
from tributary.operators.tables import assign_where, merge_frames
from tributary.session import checkpoint_root
from tributary.sources.files import partition_value

SNAPSHOT_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("operation", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("summary", T.MapType(T.StringType(), T.StringType())),
    ]
)
HISTORY_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("made_current_at", T.TimestampType()),
        T.StructField("snapshot_id", T.LongType()),
    ]
)
MARK_LOG = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("marked_at", T.TimestampType()),
    ]
)
PROPERTIES = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def new_snapshot_id() -> int:
    """A random positive 62-bit id, unique across tables with overwhelming probability."""
    return secrets.randbits(62) or 1


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class VersionStore:
    """Versioned tables under ``root``. Times come from ``clock`` so jobs can be replayed."""

    spark: SparkSession
    root: str
    clock: Callable[[], datetime] = _now
    _schemas: dict = field(default_factory=dict, repr=False)
    _written: set = field(default_factory=set, repr=False)
    last_expiry: dict = field(default_factory=dict, repr=False)

    # -- layout --------------------------------------------------------------------------

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self._path(name))

    def _rows(self, name: str, schema: T.StructType, rows: list) -> None:
        self._append(name, self.spark.createDataFrame(rows, schema).coalesce(1))

    def initialize(self) -> VersionStore:
        """Create the folders of a new store; every log is read with its schema, so empty folders read as empty logs."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in ("snapshot_log", "history_log", "expired_log", "rebased_log", "properties", "changes", "bases"):
            path = jvm.org.apache.hadoop.fs.Path(self._path(name))
            path.getFileSystem(conf).mkdirs(path)
        return self

    # -- logs as readers see them ----------------------------------------------------------

    def properties(self, table: str | None = None) -> DataFrame:
        p = self._read("properties", PROPERTIES)
        return p if table is None else p.where(F.col("table_name") == F.lit(table))

    def snapshots(self) -> DataFrame:
        """Retained snapshots; a snapshot rebased by expiry has no parent any more."""
        expired = self._read("expired_log", MARK_LOG).select("table_name", "snapshot_id")
        rebased = self._read("rebased_log", MARK_LOG).select("table_name", "snapshot_id", F.lit(True).alias("_rebased"))
        return (
            self._read("snapshot_log", SNAPSHOT_LOG)
            .join(expired, ["table_name", "snapshot_id"], "left_anti")
            .join(rebased.distinct(), ["table_name", "snapshot_id"], "left")
            .withColumn("parent_id", F.when(F.col("_rebased"), F.lit(None).cast("long")).otherwise(F.col("parent_id")))
            .select(*SNAPSHOT_LOG.fieldNames())
        )

    def history(self) -> DataFrame:
        expired = self._read("expired_log", MARK_LOG).select("table_name", "snapshot_id")
        return self._read("history_log", HISTORY_LOG).join(expired, ["table_name", "snapshot_id"], "left_anti")

    def schema(self, table: str) -> T.StructType:
        if table in self._schemas:
            return self._schemas[table]
        row = self.properties(table).where(F.col("key") == F.lit("schema")).select("value").first()
        if row is None:
            raise ValueError(f"table {table!r} does not exist")
        self._schemas[table] = T.StructType.fromJson(json.loads(row.value))
        return self._schemas[table]

    def exists(self, table: str) -> bool:
        return not self.properties(table).where(F.col("key") == F.lit("schema")).isEmpty()

    def changes(self, table: str | None = None, schema: T.StructType | None = None) -> DataFrame:
        """Change rows of one table (or of all tables sharing ``schema``), bases included."""
        deltas, bases = self._change_files(schema or self.schema(table))
        # A rebased snapshot is read from its base only: its delta assumed the expired parent.
        out = deltas.join(self._rebased(), ["table_name", "_commit_snapshot_id"], "left_anti").unionByName(bases)
        return out if table is None else out.where(F.col("table_name") == F.lit(table))

    def _change_files(self, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
        """The change rows of all snapshots, and the rows of rebased ones."""
        keys = [T.StructField("table_name", T.StringType()), T.StructField("_commit_snapshot_id", T.LongType())]
        change = T.StructField("_change_type", T.StringType())
        deltas = self.spark.read.schema(T.StructType([*keys, change, *schema.fields])).parquet(self._path("changes"))
        bases = self.spark.read.schema(T.StructType([*keys, *schema.fields])).parquet(self._path("bases"))
        columns = ["table_name", "_commit_snapshot_id", "_change_type", *schema.fieldNames()]
        return deltas.select(*columns), bases.withColumn("_change_type", F.lit(V.INSERT)).select(*columns)

    def _rebased(self) -> DataFrame:
        marks = self._read("rebased_log", MARK_LOG)
        return marks.select("table_name", F.col("snapshot_id").alias("_commit_snapshot_id")).distinct()

    def _own_snapshots(self, table: str) -> DataFrame:
        """The table's retained snapshots, computed once for the steps that follow links between them."""
        checkpoint_root(self.spark)
        return self.snapshots().where(F.col("table_name") == F.lit(table)).checkpoint()

    def _current(self, table: str, snapshots: DataFrame) -> DataFrame:
        # the current snapshot is never an expired one, so the log is read as it is
        history = self._read("history_log", HISTORY_LOG).where(F.col("table_name") == F.lit(table))
        return V.current_snapshots(history, snapshots).select("table_name", "snapshot_id")

    def current_snapshot(self, table: str) -> int | None:
        """The snapshot of the latest history row; among tied rows, the one that is nobody's parent."""
        snapshots = self.snapshots().where(F.col("table_name") == F.lit(table))
        return self._current(table, snapshots).agg(F.min("snapshot_id")).first()[0]

    def chain(self, table: str, snapshot_id: int | None = None) -> DataFrame:
        """``snapshot_id``, or the current snapshot, and its retained ancestors as ``ancestor_id``, with their ``depth``."""
        snapshots = self._own_snapshots(table)
        if snapshot_id is None:
            return V.ancestry(self._current(table, snapshots), snapshots)
        return V.ancestry(self.spark.createDataFrame([(table, snapshot_id)], "table_name string, snapshot_id long"), snapshots)

    def first_snapshot(self, table: str) -> int | None:
        """The parent-less snapshot the current snapshot descends from (None if the chain is cut)."""
        root = V.roots_of(self.chain(table), self.snapshots().where(F.col("table_name") == F.lit(table))).first()
        return None if root is None else root.snapshot_id

    # -- reads ---------------------------------------------------------------------------------

    def _applied(self, table: str, snapshot_id: int | None) -> DataFrame:
        """The change rows that lead to a snapshot, or to the current one.

        Change files are partitioned by snapshot, so the join with the ancestry makes Spark
        read these snapshots' files only.
        """
        key = ["table_name", "_commit_snapshot_id"]
        commits = self.chain(table, snapshot_id).select("table_name", F.col("ancestor_id").alias("_commit_snapshot_id"))
        commits = commits.join(self._rebased().withColumn("_rebased", F.lit(True)), key, "left").checkpoint()
        deltas, bases = self._change_files(self.schema(table))
        own = F.col("table_name") == F.lit(table)
        # one row for each commit, whatever the table's size
        applied = deltas.where(own).join(F.broadcast(commits.where(own & F.col("_rebased").isNull())), key, "left_semi")
        rebased = commits.where(own & F.col("_rebased"))
        return applied if rebased.isEmpty() else applied.unionByName(bases.where(own).join(F.broadcast(rebased), key, "left_semi"))

    def read_matching(self, table: str, keys: DataFrame, on: Sequence[str]) -> DataFrame:
        """Current rows of ``table`` whose ``on`` columns equal a row of ``keys`` (nulls never match).

        The changes are narrowed to those keys before replay (a semi join that broadcasts
        the keys when they are few), so a merge touching a few keys does not replay the
        whole table.
        """
        applied = self._applied(table, None).join(V.join_side(keys.select(*on).distinct()), list(on), "left_semi")
        return V.resolve_changes(applied, [], self.schema(table).fieldNames())

    def read_at(self, table: str, snapshot_id: int | None, where: Column | None = None) -> DataFrame:
        """Rows of ``table`` at ``snapshot_id``, one per copy; only rows where ``where`` is true.

        Only the files of the snapshot's ancestry are read. A row predicate is
        applied to the changes before they are replayed, which gives the same rows
        (replay only ever cancels identical rows) and lets the predicate reach the
        scan of inserts and deletes alike.
        """
        applied = self._applied(table, snapshot_id)
        if where is not None:
            # A null condition drops the row like a false one, and the bare predicate can be pushed down.
            applied = applied.where(where)
        return V.resolve_changes(applied, [], self.schema(table).fieldNames())

    def read(self, table: str, where: Column | None = None) -> DataFrame:
        """Current rows of ``table`` (only those where ``where`` is true, when given)."""
        return self.read_at(table, None, where)

    # -- commits ---------------------------------------------------------------------------------

    def _write_changes(self, table: str, snapshot_id: int, inserts: DataFrame | None, deletes: DataFrame | None, cols: list[str]) -> None:
        parts = []
        if deletes is not None:
            parts.append(deletes.select(*cols, F.lit(V.DELETE).alias("_change_type")))
        if inserts is not None:
            parts.append(inserts.select(*cols, F.lit(V.INSERT).alias("_change_type")))
        data = parts[0]
        for p in parts[1:]:
            data = data.unionByName(p)
        (
            data.withColumn("table_name", F.lit(table))
            .withColumn("_commit_snapshot_id", F.lit(snapshot_id).cast("long"))
            .write.mode("append")
            .partitionBy("table_name", "_commit_snapshot_id")
            .parquet(self._path("changes"))
        )
        self._written.add((table, snapshot_id))

    def _change_dir(self, table: str, snapshot_id: int, folder: str = "changes") -> str:
        return f"{self._path(folder)}/table_name={partition_value(table)}/_commit_snapshot_id={snapshot_id}"

    def _drop_obsolete(self, pairs: list[tuple[str, int]]) -> None:
        """Delete change folders that no retained snapshot reads.

        Only folders this store instance wrote are deleted. Those of earlier runs stay
        listed by ``unreferenced_folders`` until someone removes them.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        deleted = []
        for table, sid in pairs:
            folder = self._change_dir(table, sid)
            if (table, sid) in self._written:
                path = jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(conf).delete(path, True)
                self._written.discard((table, sid))
                deleted.append(folder)
        self.last_expiry = {"deleted": deleted, "unreferenced": []}

    def _log_commit(self, table: str, snapshot_id: int, parent: int | None, operation: str, summary: Mapping[str, str]) -> None:
        at = self.clock()
        self._rows("snapshot_log", SNAPSHOT_LOG, [(table, snapshot_id, parent, operation, at, dict(summary))])
        self._rows("history_log", HISTORY_LOG, [(table, at, snapshot_id)])

    def create(self, table: str, df: DataFrame, properties: Mapping[str, str] | None = None) -> int:
        """A new table holding ``df``; fails if the table exists."""
        if self.exists(table):
            raise ValueError(f"table {table!r} already exists")
        sid = new_snapshot_id()
        self._write_changes(table, sid, df, None, df.columns)
        props = [(table, "schema", df.schema.json())] + [(table, k, v) for k, v in (properties or {}).items()]
        self._rows("properties", PROPERTIES, props)
        self._log_commit(table, sid, None, "append", {"operation": "create"})
        return sid

    def append(self, table: str, df: DataFrame) -> int:
        """Append ``df``'s rows by position, as a new snapshot with operation ``append``."""
        schema = self.schema(table)
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{table!r} has {len(schema.fields)} columns, the rows have {len(df.columns)}")
        rows = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])
        parent = self.current_snapshot(table)
        sid = new_snapshot_id()
        self._write_changes(table, sid, rows, None, schema.fieldNames())
        self._log_commit(table, sid, parent, "append", {})
        return sid

    def overwrite_rows(self, table: str, before: DataFrame, after: DataFrame, operation: str = "overwrite") -> int:
        """Commit a row-level change: ``before`` rows are deleted and ``after`` rows inserted."""
        schema = self.schema(table)
        parent = self.current_snapshot(table)
        sid = new_snapshot_id()
        self._write_changes(table, sid, after, before, schema.fieldNames())
        self._log_commit(table, sid, parent, operation, {})
        return sid

    def commit_all(self, changes: DataFrame, schema: T.StructType, operation: str = "overwrite") -> None:
        """One new snapshot for every table that ``changes`` names; all of these tables share ``schema``.

        ``changes`` holds ``table_name``, ``_change_type`` and the data columns. Tables without changes get no snapshot.
        """
        checkpoint_root(self.spark)
        current = V.current_snapshots(self.history(), self.snapshots()).select("table_name", F.col("snapshot_id").alias("parent_id"))
        new_id = F.xxhash64("table_name", F.lit(secrets.token_hex(16))).bitwiseAND(F.lit(2**62 - 1))
        commits = changes.select("table_name").distinct().join(current, "table_name", "left").withColumn("snapshot_id", new_id).checkpoint()
        (
            changes.withColumn("_commit_snapshot_id", new_id)
            .select("table_name", "_commit_snapshot_id", "_change_type", *schema.fieldNames())
            .hint("rebalance", "table_name", "_commit_snapshot_id")
            .write.mode("append")
            .partitionBy("table_name", "_commit_snapshot_id")
            .parquet(self._path("changes"))
        )
        commits = commits.withColumns(
            {
                "operation": F.lit(operation),
                "committed_at": utc_literal(self.clock()),
                "summary": F.create_map().cast("map<string,string>"),
            }
        )
        self._append("snapshot_log", commits.select(*SNAPSHOT_LOG.fieldNames()))
        self._append("history_log", commits.select("table_name", F.col("committed_at").alias("made_current_at"), "snapshot_id"))

    def update(self, table: str, where: Column, assignments: Mapping[str, Column]) -> int:
        """``UPDATE table SET col = expr, ... WHERE where``; only changed rows are written."""
        changed = self.read(table, where).persist()
        after = assign_where(changed, F.lit(True), assignments)
        try:
            return self.overwrite_rows(table, changed, after)
        finally:
            changed.unpersist()

    def merge(
        self,
        table: str,
        source: DataFrame,
        on: Sequence[str],
        update: Mapping[str, Column] | None = None,
        insert: bool = True,
        matched_condition: Column | None = None,
    ) -> int:
        """``MERGE INTO`` on equal ``on`` keys: matched rows updated, new source rows inserted.

        ``matched_condition`` limits which matched rows are updated. Only matched target
        rows (deleted and re-inserted) and inserted rows are written.
        """
        schema = self.schema(table)
        # The source feeds the key check, the match and the insert; compute it once.
        source = source.persist()
        try:
            current = self.read_matching(table, source, on)
            matched_before, matched_after, inserted, cached = merge_frames(
                current, source, on, schema.fieldNames(), update, matched_condition
            )
            try:
                if insert and inserted is None:
                    raise ValueError("the merge source lacks columns of the table, so it cannot insert rows")
                after = matched_after.unionByName(inserted) if insert else matched_after
                return self.overwrite_rows(table, matched_before, after)
            finally:
                cached.unpersist()
        finally:
            source.unpersist()

    def rollback(self, table: str, snapshot_id: int) -> None:
        """Make an earlier snapshot current again; only an ancestor of the current one is accepted.

        A rollback adds a history row and no snapshot; later snapshots stay readable.
        """
        if self.chain(table).where(F.col("ancestor_id") == F.lit(snapshot_id)).isEmpty():
            raise ValueError(f"snapshot {snapshot_id} is not an ancestor of the current state of {table!r}")
        self._rows("history_log", HISTORY_LOG, [(table, self.clock(), snapshot_id)])

    def rollback_all(self, targets: DataFrame, current_chain: DataFrame | None = None) -> None:
        """Roll many tables back at once; ``targets`` holds ``table_name, snapshot_id``.

        Every target must be the current snapshot or one of its ancestors, else nothing
        is written. ``current_chain`` is the ancestry of the current snapshots when the
        caller has already walked it.
        """
        if current_chain is None:
            current = V.current_snapshots(self.history(), self.snapshots()).select("table_name", "snapshot_id")
            current_chain = V.ancestry(current, self.snapshots())
        chain = current_chain.select("table_name", F.col("ancestor_id").alias("snapshot_id"))
        wanted = targets.select("table_name", "snapshot_id").persist()
        try:
            bad = wanted.join(chain, ["table_name", "snapshot_id"], "left_anti").limit(5).collect()
            if bad:
                raise ValueError(f"rollback targets outside the current ancestry: {bad}")
            at = utc_literal(self.clock())
            self._append("history_log", wanted.select("table_name", at.alias("made_current_at"), "snapshot_id"))
        finally:
            wanted.unpersist()

    def _by_schema(self, tables: list[str], schema: T.StructType | None) -> list[tuple[T.StructType, list[str]]]:
        """The tables in groups that share a schema; all in one group if ``schema`` is given."""
        if schema is not None:
            return [(schema, tables)] if tables else []
        groups: dict[str, list[str]] = {}
        for table in tables:
            groups.setdefault(self.schema(table).json(), []).append(table)
        return [(self.schema(names[0]), names) for names in groups.values()]

    def unreferenced_folders(self) -> list[str]:
        """Change folders that no retained snapshot reads, from the logs of all runs on this root."""
        gone = self._read("expired_log", MARK_LOG).union(self._read("rebased_log", MARK_LOG)).select("table_name", "snapshot_id").distinct()
        layout = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("_commit_snapshot_id", T.LongType())])
        held = self.spark.read.schema(layout).parquet(self._path("changes")).select("table_name", F.col("_commit_snapshot_id").alias("snapshot_id"))
        pairs = gone.join(held, ["table_name", "snapshot_id"], "left_semi").collect()
        return [self._change_dir(t, s) for t, s in sorted(map(tuple, pairs))]

    def expire(self, older_than: timedelta = timedelta(hours=24), schema: T.StructType | None = None) -> DataFrame:
        """Expire snapshots committed before now minus ``older_than``, except current ones.

        Each retained snapshot whose parent expires becomes a root: its full rows are
        written as a base first, then it is marked rebased, then the expired ones are
        marked, and last the change folders only expired snapshots needed (and the
        deltas that bases replaced) are deleted. Every retained snapshot reads the same
        rows before and after, and a second run with the same cut-off finds nothing to
        expire. Returns the retained snapshots.
        """
        now = self.clock()
        cutoff = utc_literal(now - older_than)
        snaps = self.snapshots().persist()
        cached = [snaps]
        try:
            history = self.history()
            expired = V.expired_snapshots(history, snaps, cutoff).select("table_name", "snapshot_id").persist()
            cached.append(expired)
            self.last_expiry = {"deleted": [], "unreferenced": []}
            if not expired.isEmpty():
                obsolete = [(r.table_name, r.snapshot_id) for r in expired.collect()]
                retained = snaps.join(expired, ["table_name", "snapshot_id"], "left_anti")
                new_roots = (
                    retained.where(F.col("parent_id").isNotNull())
                    .join(expired.withColumnRenamed("snapshot_id", "parent_id"), ["table_name", "parent_id"], "left_semi")
                    .select("table_name", "snapshot_id")
                    .persist()
                )
                cached.append(new_roots)
                # Collected before any log write: writing a log re-caches the frames that read it.
                roots = [(r.table_name, r.snapshot_id) for r in new_roots.collect()]
                for data_schema, tables in self._by_schema(sorted({t for t, _ in roots}), schema):
                    own = F.col("table_name").isin(tables)
                    base_rows = V.rows_at(
                        new_roots.where(own), snaps.where(own), self.changes(None, data_schema).where(own), data_schema.fieldNames()
                    )
                    (
                        base_rows.withColumnRenamed("snapshot_id", "_commit_snapshot_id")
                        .hint("rebalance", "table_name", "_commit_snapshot_id")
                        .write.mode("append")
                        .partitionBy("table_name", "_commit_snapshot_id")
                        .parquet(self._path("bases"))
                    )
                if roots:
                    self._rows("rebased_log", MARK_LOG, [(t, sid, now) for t, sid in roots])
                self._rows("expired_log", MARK_LOG, [(t, sid, now) for t, sid in obsolete])
                self._drop_obsolete(obsolete + roots)
            self.last_expiry["unreferenced"] = self.unreferenced_folders()
        finally:
            for frame in cached:
                frame.unpersist()
        return self.snapshots()

    # -- erasure ---------------------------------------------------------------------------------

    def erase(self, table: str, where: Column) -> None:
        """Take the rows where ``where`` is true out of every version of ``table``, and out of its files.

        No version changes otherwise. Files without such rows stay as they are. What the others keep is
        written aside first and noted in the table's properties; then it replaces them. A run that
        stopped between is finished by the next call, whatever that one erases.
        """
        self._finish_erasures(table)
        own, key = F.col("table_name") == F.lit(table), ["table_name", "_commit_snapshot_id"]
        aside = f"erasing-{secrets.token_hex(8)}"
        gone = F.coalesce(where, F.lit(False))
        for folder, rows in zip(("changes", "bases"), self._change_files(self.schema(table)), strict=True):
            held = rows.where(own & gone).select(*key).distinct()
            kept = rows.join(held, key, "left_semi").where(~gone)
            kept.write.partitionBy(*key).parquet(self._path(f"{aside}/{folder}"))
            held.join(kept.select(*key), key, "left_anti").write.parquet(self._path(f"{aside}/{folder}-emptied"))
        self._rows("properties", PROPERTIES, [(table, "erasing", aside)])
        self._finish_erasures(table)

    def _finish_erasures(self, table: str) -> None:
        """Replace the files of erasures that were noted and not finished."""
        noted = self.properties(table)
        begun = noted.where("key = 'erasing'").select("value").join(noted.where("key = 'erased'").select("value"), "value", "left_anti")
        for aside in sorted(r.value for r in begun.collect()):
            for folder, rows in zip(("changes", "bases"), self._change_files(self.schema(table)), strict=True):
                kept = self.spark.read.schema(rows.schema).parquet(self._path(f"{aside}/{folder}"))
                kept = kept if folder == "changes" else kept.drop("_change_type")
                writer = kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                writer.partitionBy("table_name", "_commit_snapshot_id").parquet(self._path(folder))
                # an overwrite leaves partitions alone that it has no rows for
                for r in self.spark.read.parquet(self._path(f"{aside}/{folder}-emptied")).toLocalIterator():
                    nothing = kept.drop("table_name", "_commit_snapshot_id").limit(0)
                    nothing.write.mode("overwrite").parquet(self._change_dir(table, r["_commit_snapshot_id"], folder))
            self._rows("properties", PROPERTIES, [(table, "erased", aside)])

    # -- bulk import -------------------------------------------------------------------------------

    def import_logs(self, snapshot_log: DataFrame, history_log: DataFrame, changes: DataFrame, data_schema: T.StructType) -> None:
        """Load existing logs of many tables that share ``data_schema`` into this store."""
        self._append("snapshot_log", snapshot_log.select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT_LOG.fields]))
        self._append("history_log", history_log.select(*[F.col(f.name).cast(f.dataType) for f in HISTORY_LOG.fields]))
        (
            changes.select("table_name", "_commit_snapshot_id", "_change_type", *data_schema.fieldNames())
            .hint("rebalance", "table_name", "_commit_snapshot_id")
            .write.mode("append")
            .partitionBy("table_name", "_commit_snapshot_id")
            .parquet(self._path("changes"))
        )
        self._written.update(
            (r.table_name, r._commit_snapshot_id) for r in changes.select("table_name", "_commit_snapshot_id").distinct().collect()
        )
        tables = snapshot_log.select("table_name").distinct().select(
            "table_name", F.lit("schema").alias("key"), F.lit(data_schema.json()).alias("value")
        )
        self._append("properties", tables)
