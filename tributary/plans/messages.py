"""Jobs over captured topic messages: scans, decoding, audits and schema discovery."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json import infer_schema_of_column, leaf_paths, payload_text, top_level_types
from tributary.functions.time import utc_literal
from tributary.operators.messages import dedup_positions, late_messages, undecodable_messages
from tributary.operators.relational import time_range
from tributary.operators.tables import replace_table
from tributary.plans.events import EVENTS, PERSON_SCHEMA
from tributary.plans.ingest import (
    BRONZE_ORDER,
    bronze_records,
    decode_event,
    replace_partitioned_table,
    topic_source,
)
from tributary.session import fresh_path, new_workspace, read_table
from tributary.sources.files import rows_source
from tributary.sources.topics import ENVELOPE_COLUMNS, POSITION, read_topic


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def discovered_schemas(spark: SparkSession, messages: DataFrame) -> dict[str, T.StructType]:
    """The schema Spark's JSON reader infers for each topic's payloads.

    One inference pass per topic, each reading only that topic's rows; only the
    schemas (one per topic) come back to the driver.
    """
    texts = messages.select("topic", payload_text("value").alias("value_text"))
    topics = [r.topic for r in messages.select("topic").distinct().collect()]
    return {
        t: infer_schema_of_column(
            texts.where(F.col("topic") == F.lit(t)), "value_text", fresh_path(spark, "schema-staging")
        )
        for t in topics
    }


# Runnable jobs over a data folder -------------------------------------------------------


def topic_batch_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained message of the person topic with its full envelope."""
    return read_topic(spark, topic_source(data_dir), "person").select(*ENVELOPE_COLUMNS)


def topic_scan_with_data_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the person topic tolerating deleted offsets, and report what each partition lost.

    With a broker the read uses ``failOnDataLoss=false``, so offsets removed by retention
    while reading are skipped instead of failing the job. The report gives, per topic
    partition, the first and last retained offset, the messages read and the offsets
    missing between them.
    """
    msgs = dedup_positions(read_topic(spark, topic_source(data_dir), "person"))
    return msgs.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("messages"),
    ).withColumn("lost_offsets", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages"))


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message's payload as UTF-8 text."""
    return _messages(spark, data_dir).select("topic", "partition", "offset", payload_text("value").alias("value_text"))


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person messages decoded under the declared person schema, never failing on bad input."""
    msgs = read_topic(spark, topic_source(data_dir), "person")
    return decode_event(msgs, EVENTS["person"], keep=["topic", "partition", "offset"])


RANGE_START = datetime(2024, 3, 10, tzinfo=timezone.utc)
RANGE_END = datetime(2024, 3, 12, tzinfo=timezone.utc)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped from 2024-03-10 to 2024-03-12 00:00 UTC, both ends included."""
    msgs = _messages(spark, data_dir)
    kept = time_range(msgs, "timestamp", utc_literal(RANGE_START), utc_literal(RANGE_END), closed="both")
    return kept.select("topic", "partition", "offset", "timestamp")


def message_offset_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic position, written to a deduplicated message table."""
    ws = new_workspace(spark, "bronze")
    table = ws.table("messages_dedup")
    dedup_positions(_messages(spark, data_dir)).write.format("parquet").saveAsTable(table)
    return spark.table(table).select(*POSITION, "key", "value", "timestamp", "timestampType")


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages stamped earlier than a message before them in their topic partition."""
    return late_messages(_messages(spark, data_dir)).select(*POSITION, "timestamp", "lateness_seconds")


def malformed_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine undecodable person messages; load the rest into the bronze table."""
    msgs = read_topic(spark, topic_source(data_dir), "person")
    ws = new_workspace(spark, "bronze")
    bad = undecodable_messages(msgs).select(*POSITION, "value_text").dropDuplicates(POSITION)
    bad.write.format("parquet").saveAsTable(ws.table("person_quarantine"))
    good = msgs.join(spark.table(ws.table("person_quarantine")).select(*POSITION), POSITION, "left_anti")
    replace_partitioned_table(bronze_records(good, EVENTS["person"]), ws.table("person"))
    return spark.table(ws.table("person_quarantine"))


def json_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred schema of each topic's messages, one row per leaf field path."""
    schemas = discovered_schemas(spark, _messages(spark, data_dir))
    rows = [(topic, path, typ) for topic, schema in sorted(schemas.items()) for path, typ in leaf_paths(schema)]
    return spark.createDataFrame(rows, "topic string, path string, type string")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared person fields against the fields actually found in the person topic."""
    msgs = read_topic(spark, topic_source(data_dir), "person")
    found = discovered_schemas(spark, msgs).get("person", T.StructType([]))
    declared = spark.createDataFrame(top_level_types(PERSON_SCHEMA), "field string, declared_type string")
    discovered = spark.createDataFrame(top_level_types(found), "field string, discovered_type string")
    both = declared.join(discovered, "field", "full")
    status = (
        F.when(F.col("declared_type").isNull(), F.lit("extra"))
        .when(F.col("discovered_type").isNull(), F.lit("missing"))
        .when(F.col("declared_type") == F.col("discovered_type"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("field", "declared_type", "discovered_type", status.alias("status"))


SEED_PERSONS = [(1, "Fulano de Tal", "M"), (2, "Beltrana Souza", "F")]


def table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed bronze.person with two rows, then replace its rows and schema with the decoded topic."""
    ws = new_workspace(spark, "bronze")
    table = ws.table("person")
    seed = rows_source(spark, SEED_PERSONS, "ID int, Nome string, Sexo string")
    replace_table(spark, seed, table)
    decoded = decode_event(read_topic(spark, topic_source(data_dir), "person"), EVENTS["person"])
    replace_table(spark, decoded.select(*PERSON_SCHEMA.fieldNames()), table)
    return spark.table(table)


REPLACE_DAY = datetime(2024, 3, 1, tzinfo=timezone.utc)
NEXT_DAY = datetime(2024, 3, 2, tzinfo=timezone.utc)


def table_replace_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full bronze table, then replace it whole with one day's rows."""
    ws = new_workspace(spark, "bronze")
    table = ws.table("person")
    records = bronze_records(read_topic(spark, topic_source(data_dir), "person"), EVENTS["person"])
    replace_partitioned_table(records, table)
    day = time_range(spark.table(table), "timestamp", utc_literal(REPLACE_DAY), utc_literal(NEXT_DAY), closed="left")
    day_path = fresh_path(spark, "day")
    day.write.parquet(day_path)
    replace_partitioned_table(spark.read.parquet(day_path), table)
    return spark.table(table).select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)


# Reference SQL (DuckDB, tables as views under their names) ------------------------------

PERSON_TOPIC_SQL = """
SELECT "key", "value", topic, "partition", "offset", "timestamp", timestampType
FROM topic_messages WHERE topic = 'person'
"""

MESSAGES_IN_RANGE_SQL = """
SELECT topic, "partition", "offset", "timestamp" FROM topic_messages
WHERE "timestamp" BETWEEN TIMESTAMPTZ '2024-03-10 00:00:00+00' AND TIMESTAMPTZ '2024-03-12 00:00:00+00'
"""

DISTINCT_POSITIONS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       topic, "partition", "offset", "key", "value", "timestamp", timestampType
FROM topic_messages
"""

LATE_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM topic_messages),
w AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM m)
SELECT topic, "partition", "offset", "timestamp",
       CAST(epoch_us(prev) - epoch_us("timestamp") AS DOUBLE) / 1e6 AS lateness_seconds
FROM w WHERE "timestamp" < prev
"""

PARTITION_GAPS_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset" FROM topic_messages WHERE topic = 'person')
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
       count(*) AS messages, max("offset") - min("offset") + 1 - count(*) AS lost_offsets
FROM m GROUP BY topic, "partition"
"""
