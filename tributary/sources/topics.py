"""Message topics as DataFrames with the seven envelope columns of Spark's Kafka source.

A topic is any source or sink that carries the envelope. On a cluster that is Spark's
``kafka`` format; a Parquet folder of envelope rows (a captured log) serves the same
role without a broker, which is how the tests and local runs use it.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]
POSITION = ["topic", "partition", "offset"]


@dataclass(frozen=True)
class TopicSource:
    """Where a topic's messages come from: a format and its options.

    ``kafka`` takes the broker list in ``options["kafka.bootstrap.servers"]``; ``parquet``
    takes ``path``, a folder of envelope rows that may hold several topics.
    """

    format: str = "parquet"
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_topic(
    spark: SparkSession,
    source: TopicSource,
    topic: str,
    ranges: Mapping[int, tuple[int, int]] | None = None,
) -> DataFrame:
    """Every retained message of ``topic`` up to the latest offset, as a bounded batch.

    ``ranges`` limits the read to offsets ``start < offset <= end`` per partition (other
    partitions are not read). Kafka receives them as starting and ending offsets; a
    captured log gets the overall bounds as pushed-down filters, which skip row groups,
    and the exact per-partition bounds on top. Lost offsets (deleted by retention while
    reading) are skipped rather than failing the job, as ``failOnDataLoss=false`` does.
    """
    if source.format == "kafka":
        reader = spark.read.format("kafka").option("subscribe", topic).option("failOnDataLoss", "false")
        if ranges:
            start = {topic: {str(p): lo + 1 for p, (lo, _) in ranges.items()}}
            end = {topic: {str(p): hi + 1 for p, (_, hi) in ranges.items()}}
            reader = reader.option("startingOffsets", json.dumps(start)).option("endingOffsets", json.dumps(end))
        else:
            reader = reader.option("startingOffsets", "earliest").option("endingOffsets", "latest")
        return reader.options(**source.options).load().select(*ENVELOPE_COLUMNS)
    msgs = (
        spark.read.schema(ENVELOPE)
        .options(**source.options)
        .format(source.format)
        .load(source.path)
        .where(F.col("topic") == F.lit(topic))
    )
    if not ranges:
        return msgs
    lo = min(r[0] for r in ranges.values())
    hi = max(r[1] for r in ranges.values())
    exact = F.lit(False)
    for p, (start, end) in ranges.items():
        exact = exact | ((F.col("partition") == F.lit(p)) & (F.col("offset") > F.lit(start)) & (F.col("offset") <= F.lit(end)))
    return msgs.where((F.col("offset") > F.lit(lo)) & (F.col("offset") <= F.lit(hi))).where(exact)


def read_topic_after(spark: SparkSession, source: TopicSource, topic: str, after: Mapping[int, int]) -> DataFrame:
    """Messages of ``topic`` after the given offset of each partition.

    Of a captured log, partitions not named are read from their start. A broker starts at the
    offsets, so ``after`` must name every partition, with -1 for a new one, or none at all.
    """
    if source.format == "kafka" and after:
        starts = json.dumps({topic: {str(p): offset + 1 for p, offset in after.items()}})
        options = {**source.options, "startingOffsets": starts, "endingOffsets": "latest"}
        return read_topic(spark, TopicSource(source.format, source.path, options), topic)
    seen = F.lit(False)
    for p, offset in after.items():
        seen = seen | ((F.col("partition") == F.lit(p)) & (F.col("offset") <= F.lit(offset)))
    return read_topic(spark, source, topic).where(~seen)


def read_topic_stream(
    spark: SparkSession, source: TopicSource, topics: list[str] | None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving messages of ``topics`` (all topics when None) as a streaming DataFrame."""
    if source.format == "kafka":
        subscription = {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
        return (
            spark.readStream.format("kafka")
            .options(**subscription)
            .option("startingOffsets", "earliest")
            .option("failOnDataLoss", "false")
            .options(**source.options)
            .load()
            .select(*ENVELOPE_COLUMNS)
        )
    reader = spark.readStream.schema(ENVELOPE).format(source.format).options(**source.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source.path)
    return stream.where(F.col("topic").isin(topics)) if topics else stream


def write_topic(df: DataFrame, sink: TopicSource, topic: str, value: str = "value", key: str | None = None) -> None:
    """Publish one message per row: ``value`` as the payload, ``key`` or no key.

    The Parquet sink appends envelope rows stamped with the publish time; partition
    and offset stay null there because only a broker assigns them.
    """
    key_col = F.col(key).cast("binary") if key else F.lit(None).cast("binary")
    messages = df.select(key_col.alias("key"), F.col(value).cast("binary").alias("value"))
    if sink.format == "kafka":
        (
            messages.write.format("kafka")
            .option("topic", topic)
            .options(**sink.options)
            .save()
        )
        return
    (
        messages.select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(None).cast("int").alias("timestampType"),
        )
        .write.mode("append")
        .format(sink.format)
        .options(**sink.options)
        .save(sink.path)
    )
