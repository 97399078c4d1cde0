"""Merging the small files that a stream leaves in the hours of its table.

A stream's folder holds a log of its files, which only the stream may change. So merged rows go to a
folder of their own, with a note of the files they replace, and ``read_merged`` reads both. The stream can
append at any time, also while files are merged, and no file is changed or deleted. Under ``merged``:

* ``rows/run=R/part=P/...``: the merged files of a run, by hour; a large hour has several parts;
* ``replaced/run=R``: the files whose rows they hold;
* ``runs``: one row for each finished run. A run counts from the moment this row is written.

One merge of a table may run at a time.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.time import PART_COLUMNS
from tributary.session import checkpoint_root

TARGET_BYTES = 128 * 1024 * 1024


def _log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A log that is empty until something is written to it."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _placed_rows(spark: SparkSession, table: str, merged: str) -> DataFrame:
    """The table's rows, each with its file, the file's size, its place there, and whether the stream wrote it."""
    runs = [r.run for r in _log(spark, f"{merged}/runs", "run string").collect()]
    replaced = _log(spark, f"{merged}/replaced", "file string, run string")
    # names only; a filter on the file's path keeps Spark from opening these files
    gone = [r.file for r in replaced.where(F.col("run").isin(runs)).select("file").toLocalIterator()]
    streamed = spark.read.parquet(table)
    layout = T.StructType([*streamed.schema.fields, T.StructField("run", T.StringType()), T.StructField("part", T.LongType())])
    spark.createDataFrame([], layout).write.mode("ignore").parquet(f"{merged}/rows")
    earlier = spark.read.schema(layout).parquet(f"{merged}/rows").where(F.col("run").isin(runs))
    place = [F.col(f"_metadata.{c}").alias(f"_{c}") for c in ("file_path", "file_size", "row_index")]
    current = [
        rows.where(~F.col("_metadata.file_path").isin(gone)).select(*streamed.columns, *place, F.lit(new).alias("_streamed"))
        for rows, new in ((streamed, True), (earlier, False))
    ]
    return current[0].unionByName(current[1])


def read_merged(spark: SparkSession, table: str, merged: str) -> DataFrame:
    """All rows of a stream's table, once each, from merged files where there are any."""
    rows = _placed_rows(spark, table, merged)
    return rows.select(*[c for c in rows.columns if not c.startswith("_")])


def _hours(rows: DataFrame) -> DataFrame:
    files = rows.groupBy(*PART_COLUMNS, "_file_path", "_file_size", "_streamed").agg(F.count("*").alias("records"))
    return files.groupBy(*PART_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.count("*").alias("files"),
        F.sum("_file_size").alias("_bytes"),
        F.max("_streamed").alias("_streamed"),
    )


def hourly_files(spark: SparkSession, table: str, merged: str) -> DataFrame:
    """The number of ``records`` and data ``files`` of each hour; no data column is read."""
    return _hours(_placed_rows(spark, table, merged)).select(*PART_COLUMNS, "records", "files")


def merge_small_files(spark: SparkSession, table: str, merged: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge each hour's files into as few as ``target_bytes`` for a file allows.

    Hours without new files, and hours that have as few files already, stay as they are, so a second
    run changes nothing. A run that fails leaves the table as it was.
    """
    checkpoint_root(spark)
    rows = _placed_rows(spark, table, merged)
    hours = _hours(rows).withColumn("_wanted", F.ceil(F.col("_bytes") / target_bytes)).where("_streamed AND files > _wanted")
    hours = hours.select(*PART_COLUMNS, "_wanted").checkpoint()
    if hours.isEmpty():
        return
    run = secrets.token_hex(8)
    # one row for each hour of the calendar
    old = rows.join(F.broadcast(hours), PART_COLUMNS)
    part = F.pmod(F.xxhash64("_file_path", "_row_index"), F.col("_wanted"))
    columns = [c for c in rows.columns if not c.startswith("_")]
    (
        old.select(*columns, F.lit(run).alias("run"), part.alias("part"))
        .repartition(*PART_COLUMNS, "part")
        .write.mode("append")
        .partitionBy("run", "part", *PART_COLUMNS)
        .parquet(f"{merged}/rows")
    )
    replaced = old.select(F.col("_file_path").alias("file")).distinct()
    replaced.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{merged}/replaced")
    _finish(spark, merged, run)


def _finish(spark: SparkSession, merged: str, run: str) -> None:
    """Switch readers to the merged files of a run in one step: the appearance of one small file."""
    spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(f"{merged}/runs")
