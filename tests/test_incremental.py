"""Restartable and incremental movement: streams, offset-resuming ingest and checkpointed export."""

from __future__ import annotations

import datetime as dt
import time
from collections import Counter

import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import normalized
from tributary.operators.relational import AmbiguousLookup
from tributary.plans.events import EVENTS, PERSON_SCHEMA
from tributary.plans.export import (
    CHECKPOINT_SCHEMA,
    OFFSETS_SCHEMA,
    export_increment,
    incremental_topic_ingest,
    ingest_increment,
    publish_range,
)
from tributary.plans.ingest import BRONZE_ORDER
from tributary.session import fresh_path
from tributary.sources.topics import TopicSource
from tributary.streaming.ingest import (
    run_to_end,
    start_dedup_stream,
    start_event_stream,
    stream_ingest,
    stream_multi_event_ingest,
    stream_offset_dedup,
)

BRONZE = [*PERSON_SCHEMA.fieldNames(), *BRONZE_ORDER]


def split_log(spark, folder: str, parts: int) -> tuple[str, list]:
    """Copy the message log into ``parts`` files cut at offset boundaries (all partitions at once)."""
    table = pq.read_table(f"{folder}/topic_messages.parquet")
    offsets = sorted(set(table.column("offset").to_pylist()))
    cuts = [offsets[len(offsets) * i // parts] for i in range(1, parts)] + [offsets[-1] + 1]
    # Input files are written with pyarrow, so they go to a plain local folder.
    src = tempfile.mkdtemp(prefix="log-")
    pieces, lo = [], -1
    for k, hi in enumerate(cuts):
        mask = pc.and_(pc.greater(table.column("offset"), lo), pc.less(table.column("offset"), hi))
        pieces.append((f"{src}/part-{k:03d}.parquet", table.filter(mask)))
        lo = hi - 1
    return src, pieces


def test_stream_restarts_without_loss_or_duplicates(spark, sf0001):
    src, pieces = split_log(spark, sf0001, 3)
    out = fresh_path(spark, "stream-out")
    ckpt = fresh_path(spark, "stream-ckpt")
    source = TopicSource("parquet", src)
    for path, piece in pieces:
        pq.write_table(piece, path)
        run_to_end(start_event_stream(spark, source, "person", out, ckpt))
    run_to_end(start_event_stream(spark, source, "person", out, ckpt))
    got = Counter(normalized(spark.read.parquet(out).select(*BRONZE).collect()))
    assert got == Counter(normalized(bf.bronze_person_rows(sf0001)))


def test_stream_dedup_drops_copies_across_batches(spark, sf0001):
    src, pieces = split_log(spark, sf0001, 2)
    out, ckpt = fresh_path(spark, "dedup-out"), fresh_path(spark, "dedup-ckpt")
    source = TopicSource("parquet", src)
    for path, piece in pieces:
        pq.write_table(piece, path)
        run_to_end(start_dedup_stream(spark, source, None, out, ckpt))
    # A late redelivery of the whole first piece changes nothing.
    pq.write_table(pieces[0][1], f"{src}/part-redelivered.parquet")
    run_to_end(start_dedup_stream(spark, source, None, out, ckpt))
    first_batch = "\n".join(r.value for r in spark.read.text(f"{ckpt}/offsets/0").collect())
    assert "RocksDBStateStoreProvider" in first_batch
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    rows = spark.read.parquet(out).select("topic", "partition", "offset").collect()
    positions = {(m["topic"], m["partition"], m["offset"]) for m in bf.messages(sf0001)}
    assert len(rows) == len(positions) and {tuple(r) for r in rows} == positions


def test_incremental_ingest_in_runs_and_retry(spark, sf0001):
    src, pieces = split_log(spark, sf0001, 3)
    root = fresh_path(spark, "incremental")
    table, offsets = f"{root}/person", f"{root}/offsets"
    spark.createDataFrame([], OFFSETS_SCHEMA).write.parquet(offsets)
    source = TopicSource("parquet", src)
    for path, piece in pieces:
        pq.write_table(piece, path)
        ingest_increment(spark, source, EVENTS["person"], table, offsets)
    expected = Counter(normalized(bf.bronze_person_rows(sf0001)))
    assert Counter(normalized(spark.read.parquet(table).select(*BRONZE).collect())) == expected

    # A run that wrote its data but failed before marking its offsets done is retried.
    retry_offsets = f"{root}/offsets-retry"
    log = spark.read.parquet(offsets)
    last = log.where(F.col("status") == "planned").orderBy(F.col("end_offset").desc()).first().run_id
    log.where((F.col("status") == "done") & (F.col("run_id") != last) | (F.col("run_id") == last) & (F.col("status") == "planned")).write.parquet(retry_offsets)
    ingest_increment(spark, source, EVENTS["person"], table, retry_offsets)
    assert Counter(normalized(spark.read.parquet(table).select(*BRONZE).collect())) == expected
    assert ingest_increment(spark, source, EVENTS["person"], table, retry_offsets) == ""


def checkpoints(spark, rows):
    from tributary.session import new_workspace

    ws = new_workspace(spark, "cp")
    spark.createDataFrame(rows, CHECKPOINT_SCHEMA).write.format("parquet").saveAsTable(ws.table("export_checkpoints"))
    return ws.table("export_checkpoints")


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_consecutive_exports_are_disjoint_and_cover_the_range(spark):
    rows = [(str(i), "n", "M", utc(2024, 3, 1) + dt.timedelta(hours=i)) for i in range(10)]
    rows.append(("x", "n", "F", None))
    table = spark.createDataFrame(rows, "ID string, Nome string, Sexo string, timestamp timestamp")
    cps = checkpoints(spark, [("person", utc(2024, 3, 1, 2)), ("other", utc(2020, 1, 1))])
    sink = TopicSource("parquet", fresh_path(spark, "sink"))
    first = {r.ID for r in export_increment(table, cps, "person", sink, "person", utc(2024, 3, 1, 5)).collect()}
    second = {r.ID for r in export_increment(table, cps, "person", sink, "person", utc(2024, 3, 1, 8)).collect()}
    assert first == {"3", "4", "5"} and second == {"6", "7", "8"}
    published = spark.read.parquet(sink.path)
    assert published.count() == 6 and published.where(F.col("key").isNotNull()).count() == 0
    stored = {r.tablename: r.dtintegration for r in spark.table(cps).collect()}
    assert stored["person"].replace(tzinfo=None) == dt.datetime(2024, 3, 1, 8)
    assert stored["other"].replace(tzinfo=None) == dt.datetime(2020, 1, 1)


def test_failed_publish_and_duplicated_checkpoint_leave_checkpoints_alone(spark):
    table = spark.createDataFrame([("1", "n", "M", utc(2024, 3, 2))], "ID string, Nome string, Sexo string, timestamp timestamp")
    cps = checkpoints(spark, [("person", utc(2024, 3, 1))])
    broken = TopicSource("no-such-format", fresh_path(spark, "sink"))
    with pytest.raises(Exception):
        export_increment(table, cps, "person", broken, "person", utc(2024, 3, 5))
    assert spark.table(cps).first().dtintegration.replace(tzinfo=None) == dt.datetime(2024, 3, 1)

    dup = checkpoints(spark, [("person", utc(2024, 3, 1)), ("person", utc(2024, 3, 3))])
    sink = TopicSource("parquet", fresh_path(spark, "sink"))
    with pytest.raises(AmbiguousLookup):
        export_increment(table, dup, "person", sink, "person", utc(2024, 3, 5))
    assert spark.table(dup).count() == 2


def test_missing_or_null_checkpoint_exports_from_the_start(spark):
    table = spark.createDataFrame([("1", "n", "M", utc(2001, 1, 1))], "ID string, Nome string, Sexo string, timestamp timestamp")
    for rows in ([("other", utc(2024, 1, 1))], [("person", None)]):
        cps = checkpoints(spark, rows)
        sink = TopicSource("parquet", fresh_path(spark, "sink"))
        assert export_increment(table, cps, "person", sink, "person", utc(2024, 3, 5)).count() == 1


def test_a_run_that_wrote_a_part_is_completed(spark, sf0001):
    src, pieces = split_log(spark, sf0001, 1)
    pq.write_table(pieces[0][1], pieces[0][0])
    root, source = fresh_path(spark, "incremental"), TopicSource("parquet", src)
    whole, part, offsets = f"{root}/whole", f"{root}/part", f"{root}/offsets"
    spark.createDataFrame([], OFFSETS_SCHEMA).write.parquet(offsets)
    run = ingest_increment(spark, source, EVENTS["person"], whole, offsets)
    spark.read.parquet(whole).limit(10).write.partitionBy("_run", "year", "month", "day", "hour").parquet(part)
    spark.read.parquet(offsets).where("status = 'planned'").write.parquet(f"{root}/retry")
    assert ingest_increment(spark, source, EVENTS["person"], part, f"{root}/retry") == run
    expected = Counter(normalized(bf.bronze_person_rows(sf0001)))
    assert Counter(normalized(spark.read.parquet(part).select(*BRONZE).collect())) == expected


@pytest.mark.parametrize("zone", ["America/Sao_Paulo", "Asia/Tokyo"])
def test_export_bound_in_any_time_zone(spark, monkeypatch, zone):
    rows = [(str(i), "n", "M", utc(2024, 3, 1) + dt.timedelta(hours=i)) for i in range(10)]
    table = spark.createDataFrame(rows, "ID string, Nome string, Sexo string, timestamp timestamp")
    cps = checkpoints(spark, [("person", utc(2024, 3, 1, 2))])
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        sink = TopicSource("parquet", fresh_path(spark, "sink"))
        assert {r.ID for r in export_increment(table, cps, "person", sink, "person", utc(2024, 3, 1, 5)).collect()} == {"3", "4", "5"}
    finally:
        monkeypatch.undo()
        time.tzset()


def test_replay_publishes_a_range_and_nothing_else(spark):
    rows = [(str(i), "n", "M", utc(2024, 3, 1) + dt.timedelta(hours=i)) for i in range(6)]
    table = spark.createDataFrame(rows, "ID string, Nome string, Sexo string, timestamp timestamp")
    sink = TopicSource("parquet", fresh_path(spark, "sink"))
    for times in (1, 2):
        assert {r.ID for r in publish_range(table, sink, "person", utc(2024, 3, 1, 1), utc(2024, 3, 1, 3)).collect()} == {"2", "3"}
        assert spark.read.parquet(sink.path).where("key IS NULL").count() == 2 * times


def test_increment_from_a_log_of_several_files(spark, parted):
    assert incremental_topic_ingest(spark, parted).count() == 9


def test_stream_from_a_log_of_several_files(spark, parted):
    assert stream_ingest(spark, parted).count() == 9


def test_streams_of_all_events_from_a_log_of_several_files(spark, parted):
    counts = stream_multi_event_ingest(spark, parted).select("event", "records").collect()
    assert sorted(map(tuple, counts)) == [("person", 9), ("reviews", 3)]


def test_each_position_once_from_a_log_of_several_files(spark, parted):
    assert stream_offset_dedup(spark, parted).count() == 11
