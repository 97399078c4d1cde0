"""Incremental movement between tables and topics, driven by stored positions.

* ``export_increment`` publishes a table's rows newer than the table's export
  checkpoint and moves the checkpoint only after publishing succeeded (at-least-once).
* ``ingest_increment`` appends the topic messages after the stored per-partition
  offsets. Each run writes its planned offset ranges before its data and marks them
  done after. A retried run re-reads exactly its own ranges and adds only the records
  that the failed one had not written.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json import encode_row
from tributary.functions.time import PART_COLUMNS, utc_literal
from tributary.operators.relational import AmbiguousLookup, single_value, time_range
from tributary.operators.tables import merge_into_table
from tributary.plans.events import EVENTS, PERSON_SCHEMA, EventSpec
from tributary.plans.ingest import BRONZE_ORDER, bronze_records, ingest_event, topic_source
from tributary.session import fresh_path, new_workspace, read_table
from tributary.sources.files import distribute_for_write
from tributary.sources.topics import TopicSource, read_topic, read_topic_after, write_topic

CHECKPOINT_SCHEMA = T.StructType(
    [T.StructField("tablename", T.StringType()), T.StructField("dtintegration", T.TimestampType())]
)


def export_bound(checkpoints: DataFrame, tablename: str):
    """The table's checkpoint time in UTC; None when missing or null; several entries are an error."""
    # As a number, because a collected timestamp is in the driver's time zone and doesn't say so.
    micros = checkpoints.withColumn("dtintegration", F.unix_micros("dtintegration"))
    try:
        found = single_value(micros, F.col("tablename") == F.lit(tablename), "dtintegration")
    except AmbiguousLookup:
        raise AmbiguousLookup(f"export checkpoint of {tablename!r} is duplicated; nothing exported") from None
    return None if found is None else datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=found)


def partition_time_filter(df: DataFrame, lo: datetime | None, hi: datetime) -> DataFrame:
    """A predicate on the hourly partition columns implied by a time range, for partition pruning.

    It only narrows what is read; the exact range is applied on the time column.
    """
    day = F.make_date("year", "month", "day")
    cond = day <= F.lit(hi.astimezone(timezone.utc).date())
    if lo is not None:
        cond = cond & (day >= F.lit(lo.astimezone(timezone.utc).date()))
    return df.where(cond)


def publish_range(
    table: DataFrame, sink: TopicSource, topic: str, lo: datetime | None, hi: datetime, time_column: str = "timestamp"
) -> DataFrame:
    """Publish rows with lo < time <= hi as keyless JSON messages; returns those rows. No checkpoint is read or moved."""
    rows = table
    if set(PART_COLUMNS) <= set(table.columns):
        rows = partition_time_filter(rows, lo, hi)
    rows = time_range(rows, time_column, utc_literal(lo) if lo else None, utc_literal(hi), closed="right")
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    write_topic(rows.select(encode_row(rows.columns, options).alias("value")), sink, topic)
    return rows


def export_increment(
    table: DataFrame,
    checkpoints_table: str,
    tablename: str,
    sink: TopicSource,
    topic: str,
    run_time: datetime,
    time_column: str = "timestamp",
) -> DataFrame:
    """Publish rows with checkpoint < time <= run_time as keyless JSON messages, then advance the checkpoint.

    Returns the exported rows. A failed publish leaves the checkpoint where it was.
    """
    spark = table.sparkSession
    lo = export_bound(spark.table(checkpoints_table), tablename)
    rows = publish_range(table, sink, topic, lo, run_time, time_column)
    advance = spark.createDataFrame([(tablename, run_time)], CHECKPOINT_SCHEMA)
    merge_into_table(spark, checkpoints_table, advance, ["tablename"])
    return rows


OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
    ]
)


def _run_id(starts: list[tuple]) -> str:
    text = ";".join(f"{t}/{p}/{o}" for t, p, o in sorted(starts))
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def unwritten(records: DataFrame, written: DataFrame) -> DataFrame:
    """The records that ``written`` lacks, copy for copy: a capture may hold a message twice."""
    place = ["_partition", "_offset", "_place"]
    counts = written.groupBy(*place).agg(F.count("*").alias("_written"))
    numbered = records.withColumn("_copy", F.row_number().over(Window.partitionBy(*place).orderBy(*place)))
    missing = numbered.join(counts, place, "left").where(F.col("_copy") > F.coalesce("_written", F.lit(0)))
    return missing.select(*records.columns)


def ingest_increment(spark: SparkSession, source: TopicSource, spec: EventSpec, table_path: str, offsets_path: str) -> str:
    """Append the event's messages after the stored offsets to the bronze dataset at ``table_path``.

    Returns the run id ("" when nothing is new). Only per-partition offset bounds reach
    the driver; the read is limited to the planned ranges at the source.
    """
    offsets = spark.read.schema(OFFSETS_SCHEMA).parquet(offsets_path)
    done = offsets.where(F.col("status") == "done")
    planned = offsets.where(F.col("status") == "planned").join(done.select("run_id"), "run_id", "left_anti")
    pending = planned.select("run_id", "topic", "partition", "start_offset", "end_offset").collect()
    if len({r.run_id for r in pending}) > 1:
        raise RuntimeError("several unfinished ingest runs; resolve them before ingesting")
    if pending:
        run_id = pending[0].run_id
        bounds = pending
    else:
        stored = done.groupBy("topic", "partition").agg(F.max("end_offset").alias("start_offset"))
        known = {r.partition: r.start_offset for r in stored.where(F.col("topic") == F.lit(spec.topic)).collect()}
        latest = {
            r.partition: r.end_offset
            for r in read_topic_after(spark, source, spec.topic, known).groupBy("partition").agg(F.max("offset").alias("end_offset")).collect()
        }
        # Idle partitions keep equal ends: a broker wants an offset for each partition.
        bounds = [
            Row(topic=spec.topic, partition=p, start_offset=known.get(p, -1), end_offset=latest.get(p, known.get(p, -1)))
            for p in sorted(known.keys() | latest.keys())
        ] if latest else []
        if not bounds:
            return ""
        run_id = _run_id([(b.topic, b.partition, b.start_offset) for b in bounds])
        plan = [(run_id, "planned", b.topic, b.partition, b.start_offset, b.end_offset) for b in bounds]
        spark.createDataFrame(plan, OFFSETS_SCHEMA).coalesce(1).write.mode("append").parquet(offsets_path)
    ranges = {b.partition: (b.start_offset, b.end_offset) for b in bounds}
    msgs = read_topic(spark, source, spec.topic, ranges)
    records = bronze_records(msgs, spec, extra=["partition", "offset"], position="_place")
    records = records.withColumnRenamed("partition", "_partition").withColumnRenamed("offset", "_offset")
    if pending and _has_data(spark, f"{table_path}/_run={run_id}"):
        records = unwritten(records, spark.read.parquet(f"{table_path}/_run={run_id}"))
    (
        distribute_for_write(records.withColumn("_run", F.lit(run_id)), PART_COLUMNS)
        .write.mode("append")
        .partitionBy("_run", *PART_COLUMNS)
        .parquet(table_path)
    )
    marks = [(run_id, "done", b.topic, b.partition, b.start_offset, b.end_offset) for b in bounds]
    spark.createDataFrame(marks, OFFSETS_SCHEMA).coalesce(1).write.mode("append").parquet(offsets_path)
    return run_id


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")) or (
        fs.exists(hpath) and len(fs.listStatus(hpath)) > 0
    )


# Runnable jobs over a data folder -------------------------------------------------------

EXPORT_RUN_TIME = datetime(2024, 3, 25, tzinfo=timezone.utc)


def _checkpoints_table(spark: SparkSession, data_dir: str) -> str:
    ws = new_workspace(spark, "control")
    table = ws.table("export_checkpoints")
    read_table(spark, data_dir, "export_checkpoints").select(
        *[F.col(f.name).cast(f.dataType) for f in CHECKPOINT_SCHEMA.fields]
    ).write.format("parquet").saveAsTable(table)
    return table


def incremental_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze person rows added since the person checkpoint, up to 2024-03-25 00:00 UTC."""
    ws = new_workspace(spark, "bronze")
    bronze = ingest_event(spark, topic_source(data_dir), "person", ws)
    checkpoints = _checkpoints_table(spark, data_dir)
    sink = TopicSource("parquet", fresh_path(spark, "topic"))
    exported = export_increment(spark.table(bronze), checkpoints, "person", sink, "person", EXPORT_RUN_TIME)
    return exported.select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)


def export_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bronze person rows of 2024-03-10 to 2024-03-15 UTC again, leaving export checkpoints alone."""
    bronze = ingest_event(spark, topic_source(data_dir), "person", new_workspace(spark, "bronze"))
    sink = TopicSource("parquet", fresh_path(spark, "topic"))
    lo, hi = datetime(2024, 3, 10, tzinfo=timezone.utc), datetime(2024, 3, 15, tzinfo=timezone.utc)
    return publish_range(spark.table(bronze), sink, "person", lo, hi).select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)


def first_row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person export checkpoint; null when missing, an error when duplicated."""
    value = export_bound(read_table(spark, data_dir, "export_checkpoints"), "person")
    return spark.createDataFrame([("person", value)], CHECKPOINT_SCHEMA)


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export checkpoint name with its entry count, single time and status."""
    cps = read_table(spark, data_dir, "export_checkpoints")
    grouped = cps.groupBy("tablename").agg(
        F.count(F.lit(1)).alias("entries"),
        F.first("dtintegration").alias("_t"),
    )
    return grouped.select(
        "tablename",
        "entries",
        F.when(F.col("entries") == 1, F.col("_t")).alias("dtintegration"),
        F.when(F.col("entries") > 1, F.lit("ambiguous"))
        .when(F.col("_t").isNull(), F.lit("null_time"))
        .otherwise(F.lit("ok"))
        .alias("status"),
    )


def incremental_topic_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the person messages after the stored offsets; a second run finds nothing new."""
    root = fresh_path(spark, "incremental")
    table_path, offsets_path = f"{root}/person", f"{root}/offsets"
    spark.createDataFrame([], OFFSETS_SCHEMA).write.mode("append").parquet(offsets_path)
    for _ in range(2):
        ingest_increment(spark, topic_source(data_dir), EVENTS["person"], table_path, offsets_path)
    return spark.read.parquet(table_path).select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)



# Reference SQL (DuckDB, tables as views under their names) ------------------------------

PERSON_CHECKPOINT_SQL = """
SELECT 'person' AS tablename, (SELECT dtintegration FROM export_checkpoints WHERE tablename = 'person') AS dtintegration
"""

CHECKPOINT_STATUS_SQL = """
SELECT tablename, count(*) AS entries,
       CASE WHEN count(*) = 1 THEN min(dtintegration) END AS dtintegration,
       CASE WHEN count(*) > 1 THEN 'ambiguous' WHEN min(dtintegration) IS NULL THEN 'null_time' ELSE 'ok' END AS status
FROM export_checkpoints GROUP BY tablename
"""
