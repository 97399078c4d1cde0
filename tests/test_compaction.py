"""Merging a stream's small files: the rows stay, a failure changes nothing, and the stream goes on."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import normalized
from tributary.operators import compaction
from tributary.operators.compaction import hourly_files, merge_small_files, read_merged
from tributary.plans.ingest import bronze_records, topic_source
from tributary.plans.events import event_spec
from tributary.session import fresh_path
from tributary.sources.topics import TopicSource, read_topic
from tributary.streaming.ingest import run_to_end, start_event_stream


def test_merging_between_batches_of_a_stream(spark, sf0001, monkeypatch):
    root = fresh_path(spark, "test-merge")
    table, merged = f"{root}/person", f"{root}/merged"
    messages = read_topic(spark, topic_source(sf0001), "person").where("day(timestamp) < 4").checkpoint()
    rows = lambda df: Counter(normalized(df.collect()))
    files = lambda: {tuple(r)[:4]: (r.records, r.files) for r in hourly_files(spark, table, merged).collect()}

    def arrive(part):
        messages.where(F.pmod("offset", F.lit(3)) == part).write.mode("append").parquet(f"{root}/landing")
        run_to_end(start_event_stream(spark, TopicSource("parquet", f"{root}/landing"), "person", table, f"{root}/checkpoint"))

    arrive(0)
    arrive(1)
    before, streamed = files(), rows(read_merged(spark, table, merged))
    assert max(n for _, n in before.values()) > 1

    def stopped(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(compaction, "_finish", stopped)
    with pytest.raises(RuntimeError, match="stopped"):
        merge_small_files(spark, table, merged)
    monkeypatch.undo()
    assert files() == before and rows(read_merged(spark, table, merged)) == streamed

    merge_small_files(spark, table, merged)
    after = files()
    assert after == {hour: (records, 1) for hour, (records, _) in before.items()}
    assert rows(read_merged(spark, table, merged)) == streamed
    opened = read_merged(spark, table, merged).select(F.input_file_name().alias("f")).distinct().collect()
    merge_small_files(spark, table, merged)
    assert sorted(opened) == sorted(read_merged(spark, table, merged).select(F.input_file_name().alias("f")).distinct().collect())

    arrive(2)
    merge_small_files(spark, table, merged)
    assert {n for _, n in files().values()} == {1}
    assert rows(read_merged(spark, table, merged)) == rows(bronze_records(messages, event_spec("person")))


def test_a_target_size_keeps_large_hours_in_several_files(spark):
    root = fresh_path(spark, "test-merge")
    hour = [F.lit(n).alias(c) for c, n in (("year", 2024), ("month", 3), ("day", 1), ("hour", 5))]
    numbers = spark.range(0, 60000, 1, 12).select(F.xxhash64("id").alias("n"), *hour)
    numbers.write.partitionBy("year", "month", "day", "hour").parquet(f"{root}/numbers")
    merge_small_files(spark, f"{root}/numbers", f"{root}/merged", target_bytes=200_000)
    found = hourly_files(spark, f"{root}/numbers", f"{root}/merged").first()
    assert found.records == 60000 and 1 < found.files <= 3
    assert read_merged(spark, f"{root}/numbers", f"{root}/merged").exceptAll(numbers).isEmpty()
