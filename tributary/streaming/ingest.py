"""Structured Streaming loads from topics into hourly-partitioned tables.

Each stream decodes messages with the same ``bronze_records`` transformation as the
batch load and appends to Spark's file sink, whose commit log, together with the
source offsets kept in the checkpoint, makes every message land exactly once across
stops and restarts. Restarting with the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.time import PART_COLUMNS
from tributary.plans.events import EVENTS, PERSON_SCHEMA, event_spec
from tributary.plans.ingest import BRONZE_ORDER, bronze_records, hourly_record_counts, topic_source
from tributary.session import fresh_path
from tributary.sources.topics import POSITION, TopicSource, read_topic_stream

#: Tasks that share the writing of an hour's messages in a micro-batch, and so its files.
HOUR_WRITERS = 4
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_event_stream(
    spark: SparkSession,
    source: TopicSource,
    event: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append ``event``'s arriving messages to its table at ``table_path``, partitioned by hour.

    ``available_now`` processes everything present and stops (a scheduled incremental
    job); otherwise the stream keeps running in micro-batches.
    """
    spec = event_spec(event)
    messages = read_topic_stream(spark, source, [spec.topic], max_files_per_trigger)
    # A live batch is nearly all one hour, so each hour is dealt to several writers.
    records = bronze_records(messages, spec)
    writer_number = F.pmod(F.xxhash64(*records.columns), F.lit(HOUR_WRITERS))
    records = records.repartition(spark.sparkContext.defaultParallelism, *PART_COLUMNS, writer_number)
    writer = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(*PART_COLUMNS)
        .option("checkpointLocation", checkpoint)
        .queryName(f"ingest_{event}_{abs(hash(checkpoint)) % 10**8}")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(table_path)


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams that start in this context keep their state in RocksDB; they copy the session's settings."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)


def start_dedup_stream(
    spark: SparkSession, source: TopicSource, topics: list[str], table_path: str, checkpoint: str
) -> StreamingQuery:
    """Append each topic position once, dropping redelivered copies however late they come.

    Without a watermark the seen positions are kept for good, which is what "at any
    distance" requires. They would outgrow the executors' memory, so new streams keep them in
    RocksDB, on disk; a stream that restarts goes on with the store it began with.
    """
    messages = read_topic_stream(spark, source, topics)
    writer = (
        messages.dropDuplicates(POSITION)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with rocksdb_state(spark):
        return writer.start(table_path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now stream to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# Runnable jobs over a data folder -------------------------------------------------------


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream person messages into the bronze table, then restart from the checkpoint."""
    root = fresh_path(spark, "stream")
    table, checkpoint = f"{root}/person", f"{root}/_checkpoints/person"
    for _ in range(2):
        run_to_end(start_event_stream(spark, topic_source(data_dir), "person", table, checkpoint))
    return spark.read.parquet(table).select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)


def stream_multi_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stream per registered event type into its own table; records per hour afterwards."""
    root = fresh_path(spark, "stream")
    out = None
    for name in sorted(EVENTS):
        table, checkpoint = f"{root}/{name}", f"{root}/_checkpoints/{name}"
        for _ in range(2):
            run_to_end(start_event_stream(spark, topic_source(data_dir), name, table, checkpoint))
        counts = hourly_record_counts(spark.read.parquet(table)).select(F.lit(name).alias("event"), *PART_COLUMNS, "records")
        out = counts if out is None else out.unionByName(counts)
    return out


def stream_offset_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into a table holding each topic position once."""
    root = fresh_path(spark, "stream")
    table, checkpoint = f"{root}/messages", f"{root}/_checkpoints/messages"
    for _ in range(2):
        run_to_end(start_dedup_stream(spark, topic_source(data_dir), None, table, checkpoint))
    return spark.read.parquet(table).select(*POSITION, "key", "value", "timestamp", "timestampType")
