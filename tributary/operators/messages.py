"""Operators on captured messages: redelivery removal, late-message audit, quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.json import is_undecodable, payload_text
from tributary.sources.topics import POSITION

DEFAULT_OFFSET_BLOCK = 1 << 20


def dedup_positions(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): copies of a message collapse to one.

    Rows at one position are copies, so any of them represents the message. Producer
    retries sit at new offsets and stay. The aggregation is partial per task before
    the shuffle, so heavily redelivered positions cost no more than others.
    """
    return messages.dropDuplicates(POSITION)


def late_messages(messages: DataFrame, offset_block: int = DEFAULT_OFFSET_BLOCK) -> DataFrame:
    """Messages stamped earlier than some message at a smaller offset of their partition.

    Adds ``previous_max`` (the greatest earlier timestamp) and ``lateness_seconds``.

    A topic partition can hold far more rows than one task should, so the running
    maximum is computed in two levels: per block of ``offset_block`` offsets first,
    then a prefix maximum over blocks, and finally a running maximum inside each
    block that starts from the blocks before it. No task sees more than one block.
    """
    msgs = dedup_positions(messages.select(*POSITION, "timestamp")).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(offset_block))
    )
    part = ["topic", "partition"]
    block_max = msgs.groupBy(*part, "_block").agg(F.max("timestamp").alias("_block_max"))
    before = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    block_prefix = block_max.select(*part, "_block", F.max("_block_max").over(before).alias("_before_block"))
    inside = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = (
        msgs.withColumn("_inside", F.max("timestamp").over(inside))
        .join(block_prefix, [*part, "_block"], "left")
        .withColumn("previous_max", F.greatest("_inside", "_before_block"))
    )
    micros = F.unix_micros("previous_max") - F.unix_micros("timestamp")
    return (
        with_prev.where(F.col("timestamp") < F.col("previous_max"))
        .select(*POSITION, "timestamp", "previous_max", (micros / F.lit(1_000_000.0)).alias("lateness_seconds"))
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is text but not a JSON object or an array of objects."""
    text = payload_text("value")
    return messages.withColumn("value_text", text).where(is_undecodable(F.col("value_text")))
