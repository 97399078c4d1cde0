"""Every person's history, which name and sex were on record from when to when, and the erasure of a person.

A version of a person begins with a record that differs from the one before it. One person may
have a large share of all records, so no step puts a person's records in one task: records
are compared within hours first, and only one row for each person and hour joins the hours up.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.time import utc_literal
from tributary.operators.versioned import VersionStore
from tributary.plans.events import PERSON_SCHEMA, event_spec
from tributary.plans.ingest import BRONZE_ORDER, bronze_records, topic_source
from tributary.session import fresh_path, new_workspace
from tributary.sources.topics import POSITION, read_topic

PLACE = ["timestamp", "partition", "offset", "_place"]


def versions_of(records: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """Runs of equal ``values`` among the records of each ``key``, ordered by ``order``, whose first column is a time.

    Gives ``key``, ``version`` from 1, ``values``, ``valid_from``, ``valid_to`` (null for the last) and
    ``records``. Nulls equal each other; records without a key are left out.
    """
    time = order[0]
    rows = records.where(F.col(key).isNotNull()).select(
        key, F.date_trunc("hour", time).alias("_hour"), F.struct(*order).alias("_at"), F.struct(*values).alias("_state")
    )
    in_hour = Window.partitionBy(key, "_hour").orderBy("_at")
    differs = (~F.col("_state").eqNullSafe(F.lag("_state").over(in_hour))).cast("int")
    runs = rows.withColumn("_starts", differs).withColumn("_run", F.sum("_starts").over(in_hour))
    runs = runs.groupBy(key, "_hour", "_run").agg(
        F.min(F.struct("_at", "_state")).alias("_first"), F.count("*").alias("records")
    )

    # an hour that goes on as the one before it ended begins no version with its first run
    hours = runs.groupBy(key, "_hour").agg(
        F.max("_run").alias("_runs"), F.min(F.struct("_run", "_first._state")).alias("_begin"), F.max(F.struct("_run", "_first._state")).alias("_end")
    )
    by_hour = Window.partitionBy(key).orderBy("_hour")
    goes_on = F.col("_begin._state").eqNullSafe(F.lag("_end._state").over(by_hour)).cast("int")
    hours = hours.withColumn("_same", goes_on).withColumn("_new", F.col("_runs") - F.col("_same"))
    hours = hours.select(key, "_hour", (F.sum("_new").over(by_hour) - F.col("_runs")).alias("_before"))

    versions = runs.join(hours, [key, "_hour"]).groupBy(key, (F.col("_before") + F.col("_run")).alias("version")).agg(
        F.min("_first").alias("_first"), F.sum("records").alias("records")
    )
    versions = versions.select(key, "version", "_first._state.*", F.col(f"_first._at.{time}").alias("valid_from"), "records")
    following = versions.select(key, (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, [key, "version"], "left").select(key, "version", *values, "valid_from", "valid_to", "records")


# Runnable jobs over a data folder -------------------------------------------------------

ERASED_PERSON = "7300451"
SECOND_LOAD = datetime(2024, 3, 15, tzinfo=timezone.utc)


def person_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the person records as two versions of a table, erase one person from both, and read the newest."""
    messages = read_topic(spark, topic_source(data_dir), "person")
    records = bronze_records(messages, event_spec("person")).select(*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER)
    late = F.col("timestamp") >= utc_literal(SECOND_LOAD)
    store = VersionStore(spark, fresh_path(spark, "persons")).initialize()
    store.create("person", records.where(~late))
    store.append("person", records.where(late))
    store.erase("person", F.col("ID") == F.lit(ERASED_PERSON))
    return store.read("person")


def person_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of all persons from the person topic, and read it back."""
    messages = read_topic(spark, topic_source(data_dir), "person").dropDuplicates(POSITION)
    records = bronze_records(messages, event_spec("person"), extra=["partition", "offset"], position="_place")
    table = new_workspace(spark, "silver").table("person_history")
    versions_of(records, "ID", ["Nome", "Sexo"], PLACE).write.format("parquet").saveAsTable(table)
    return spark.table(table)
