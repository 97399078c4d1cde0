"""Topic to bronze table: decode each event type's messages and file them by UTC hour.

``bronze_records`` is the transformation shared by the batch, incremental and
streaming loads, so all three produce the same rows for the same messages.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json import decode, payload_text
from tributary.functions.time import PART_COLUMNS, utc_parts, with_load_time_parts
from tributary.plans.events import EVENTS, PERSON_SCHEMA, EventSpec, event_spec
from tributary.session import Workspace, new_workspace, table_path
from tributary.sources.files import distribute_for_write
from tributary.sources.topics import TopicSource, read_topic

BRONZE_ORDER = ["timestamp", *PART_COLUMNS]


def decode_event(messages: DataFrame, spec: EventSpec, keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """The event's records with their envelope columns ``keep``, converted to table types."""
    keep = keep or []
    text = messages.select(*keep, payload_text("value").alias("value_text"))
    records = decode(text, spec.payload, "value_text", keep=keep, position=position)
    if spec.converters:
        records = records.withColumns({c: fn(F.col(c)) for c, fn in spec.converters.items()})
    if spec.renames:
        records = records.withColumnsRenamed(spec.renames)
    return records


def bronze_records(messages: DataFrame, spec: EventSpec, extra: list[str] | None = None, position: str | None = None) -> DataFrame:
    """Decoded records with ``timestamp`` and its UTC year, month, day and hour.

    The event time is the payload's ``time_field`` when the spec names one, else the
    envelope timestamp. ``extra`` envelope columns are carried after the parts, then, if
    ``position`` names it, the record's place within its message.
    """
    extra = extra or []
    keep = ["timestamp", *[c for c in extra if c != "timestamp"]]
    records = decode_event(messages, spec, keep=keep, position=position)
    if spec.time_field:
        records = records.withColumn("timestamp", F.col(spec.time_field).cast("timestamp"))
    cols = [*spec.columns, "timestamp"]
    return records.withColumns(utc_parts("timestamp")).select(*cols, *PART_COLUMNS, *keep[1:], *([position] if position else []))


def replace_partitioned_table(df: DataFrame, table: str, partition_by: list[str] = PART_COLUMNS) -> None:
    """Replace the whole table, every old partition included, laid out by ``partition_by``.

    ``partitionOverwriteMode=static`` holds even when the session asks for dynamic
    overwrites, which would keep the partitions this write does not touch.
    """
    (
        distribute_for_write(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
        .format("parquet")
        .saveAsTable(table)
    )


def ingest_event(spark: SparkSession, source: TopicSource, event: str, workspace: Workspace) -> str:
    """Rebuild the hourly-partitioned bronze table of ``event`` from every message of its topic.

    An unknown event name fails before anything is read or written. Returns the table name.
    """
    spec = event_spec(event)
    table = workspace.table(spec.table_name)
    replace_partitioned_table(bronze_records(read_topic(spark, source, spec.topic), spec), table)
    return table


def hourly_record_counts(bronze: DataFrame) -> DataFrame:
    """Rows per hourly partition; only partition columns are read from storage."""
    return bronze.groupBy(*PART_COLUMNS).agg(F.count(F.lit(1)).alias("records"))


def latest_per_key(records: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """For each non-null ``key``, the ``values`` of its greatest row by ``order``.

    ``max`` over a struct is a partial aggregate, so each task reduces a hot key to
    one candidate before the shuffle.
    """
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(v).alias(f"_v{i}") for i, v in enumerate(values)]
    best = F.max(F.struct(*fields)).alias("_best")
    return (
        records.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best)
        .select(key, *[F.col("_best").getField(f"_v{i}").alias(v) for i, v in enumerate(values)])
    )


def topic_source(data_dir: str) -> TopicSource:
    """The captured message log of a data folder, read as a topic source.

    The log is one file or a folder of part files. A stream takes a single file only through
    a pattern, so the name stands in braces, which match exactly that name.
    """
    return TopicSource("parquet", f"{data_dir.rstrip('/')}/{{topic_messages.parquet}}")


# Runnable jobs over a data folder -------------------------------------------------------


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bronze person table from the person topic and read it back."""
    ws = new_workspace(spark, "bronze")
    table = ingest_event(spark, topic_source(data_dir), "person", ws)
    return spark.table(table).select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)


def multi_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one bronze table per registered event type; report records per hour."""
    ws = new_workspace(spark, "bronze")
    counts = []
    for name in sorted(EVENTS):
        table = ingest_event(spark, topic_source(data_dir), name, ws)
        counts.append(hourly_record_counts(spark.table(table)).select(F.lit(name).alias("event"), *PART_COLUMNS, "records"))
    out = counts[0]
    for other in counts[1:]:
        out = out.unionByName(other)
    return out


def hourly_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze person records in each hourly partition."""
    ws = new_workspace(spark, "bronze")
    table = ingest_event(spark, topic_source(data_dir), "person", ws)
    return hourly_record_counts(spark.table(table))


def hourly_distinct_persons_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct person ids per hour of the bronze person table (HyperLogLog++)."""
    ws = new_workspace(spark, "bronze")
    table = ingest_event(spark, topic_source(data_dir), "person", ws)
    return (
        spark.table(table)
        .groupBy(*PART_COLUMNS)
        .agg(F.approx_count_distinct("ID", rsd=0.01).alias("persons"))
    )


def event_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC year, month, day and hour of every message's timestamp."""
    msgs = spark.read.parquet(table_path(data_dir, "topic_messages"))
    return msgs.select("topic", "partition", "offset", *[c.alias(n) for n, c in utc_parts("timestamp").items()])


LOAD_RUN_TIME = datetime(2024, 3, 31, 22, 15, tzinfo=timezone.utc)


def load_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person records stamped with the run time's parts instead of their own time."""
    msgs = read_topic(spark, topic_source(data_dir), "person")
    records = decode_event(msgs, EVENTS["person"])
    return with_load_time_parts(records, LOAD_RUN_TIME).select(*PERSON_SCHEMA.fieldNames(), *PART_COLUMNS)


def upsert_latest(store, table: str, latest: DataFrame) -> int:
    """Upsert latest records keyed by ID; a stored record newer than the incoming one stays."""
    return store.merge(
        table,
        latest,
        ["ID"],
        update={c: F.col(f"s.{c}") for c in ["Nome", "Sexo", "timestamp"]},
        matched_condition=F.col("s.timestamp") >= F.col("t.timestamp"),
    )


def person_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record per person id, upserted into a versioned person table keyed by ID."""
    from tributary.operators.versioned import VersionStore
    from tributary.session import fresh_path

    msgs = read_topic(spark, topic_source(data_dir), "person")
    records = decode_event(msgs, EVENTS["person"], keep=["timestamp", "partition", "offset"], position="_element")
    latest = latest_per_key(
        records, "ID", ["timestamp", "partition", "offset", "_element"], ["Nome", "Sexo", "timestamp"]
    ).select("ID", "Nome", "Sexo", "timestamp")
    schema = T.StructType([*PERSON_SCHEMA.fields, T.StructField("timestamp", T.TimestampType())])
    store = VersionStore(spark, fresh_path(spark, "silver")).initialize()
    store.create("person", spark.createDataFrame([], schema))
    upsert_latest(store, "person", latest)
    return store.read("person")


# Reference SQL (DuckDB, tables as views under their names) ------------------------------

MESSAGE_TIME_PARTS_SQL = """
SELECT topic, "partition", "offset",
       CAST(year("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS day,
       CAST(hour("timestamp" AT TIME ZONE 'UTC') AS INTEGER) AS hour
FROM topic_messages
"""
