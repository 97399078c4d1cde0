"""Ingest, decoding and audit jobs against plain-Python versions of their rules."""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import functions as F

from tests import brute_force as bf
from tests.conftest import normalized
from tributary.plans import ingest, messages, reviews


def _rows(df):
    return Counter(normalized(df.collect()))


def test_bronze_ingest_matches_brute_force(spark, sf0001):
    got = _rows(ingest.bronze_ingest(spark, sf0001))
    expected = Counter(normalized(bf.bronze_person_rows(sf0001)))
    assert got == expected


def test_json_decode_matches_brute_force(spark, sf001):
    got = _rows(messages.json_decode(spark, sf001))
    expected = Counter()
    for m in bf.messages(sf001):
        if m["topic"] == "person":
            for rec in bf.decode_payload(m["value"], ["ID", "Nome", "Sexo"]):
                expected[(m["topic"], m["partition"], m["offset"], *rec)] += 1
    assert got == Counter(normalized(expected.elements()))


def test_hourly_counts_of_both_event_types(spark, sf0001):
    got = Counter({(r.event, r.year, r.month, r.day, r.hour): r.records for r in ingest.multi_event_ingest(spark, sf0001).collect()})
    expected = Counter()
    review_fields = reviews.REVIEW_COLUMNS
    for m in bf.messages(sf0001):
        ts = bf.utc(m["timestamp"])
        fields = ["ID", "Nome", "Sexo"] if m["topic"] == "person" else review_fields
        n = len(bf.decode_payload(m["value"], fields))
        if n:
            expected[(m["topic"], ts.year, ts.month, ts.day, ts.hour)] += n
    assert got == expected
    person = {k[1:]: v for k, v in expected.items() if k[0] == "person"}
    assert {(r.year, r.month, r.day, r.hour): r.records for r in ingest.hourly_partition_counts(spark, sf0001).collect()} == person


def test_unknown_event_type_is_rejected(spark, sf0001):
    import pytest

    from tributary.session import new_workspace

    with pytest.raises(ValueError):
        ingest.ingest_event(spark, ingest.topic_source(sf0001), "transaction", new_workspace(spark, "t"))


def test_quarantine_holds_exactly_the_malformed_person_messages(spark, sf001):
    got = {(r.topic, r.partition, r.offset) for r in messages.malformed_message_quarantine(spark, sf001).collect()}
    expected = {
        (m["topic"], m["partition"], m["offset"]) for m in bf.messages(sf001) if m["topic"] == "person" and bf.is_malformed(m["value"])
    }
    assert got == expected and expected


def test_latest_person_state(spark, sf001):
    best = {}
    for m in bf.messages(sf001):
        if m["topic"] != "person":
            continue
        for pos, rec in enumerate(bf.decode_payload(m["value"], ["ID", "Nome", "Sexo"])):
            if rec[0] is None:
                continue
            key = (bf.utc(m["timestamp"]), m["partition"], m["offset"], pos)
            if rec[0] not in best or key > best[rec[0]][0]:
                best[rec[0]] = (key, rec)
    expected = Counter(normalized([(i, r[1], r[2], k[0]) for i, (k, r) in best.items()]))
    assert _rows(ingest.person_latest_state(spark, sf001)) == expected


def test_late_rows_with_small_offset_blocks(spark, sf001, duck001):
    from tributary.operators.messages import late_messages

    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    expected = Counter(normalized(duck001.execute(messages.LATE_MESSAGES_SQL).fetchall()))
    for block in (3, 64):
        got = late_messages(msgs, offset_block=block).select("topic", "partition", "offset", "timestamp", "lateness_seconds")
        assert _rows(got) == expected, block


def test_payload_text_replaces_invalid_bytes(spark, sf001):
    got = {(r.topic, r.partition, r.offset): r.value_text for r in messages.payload_to_string(spark, sf001).collect()}
    for m in bf.messages(sf001):
        raw = m["value"]
        expected = None if raw is None else raw.decode("utf-8", errors="replace")
        assert got[(m["topic"], m["partition"], m["offset"])] == expected


def test_encoded_reviews_decode_back(spark, sf0001):
    from tributary.plans.events import REVIEW_SCHEMA

    encoded = reviews.json_encode(spark, sf0001)
    back = encoded.select(F.from_json("value", REVIEW_SCHEMA).alias("r")).select("r.*")
    assert _rows(back) == _rows(spark.read.parquet(f"{sf0001}/product_reviews.parquet"))
    sample = encoded.where(F.col("value").contains("review_body")).first().value
    assert ", " not in sample[:20] and json.loads(sample)


def test_topic_sink_publishes_one_keyless_message_per_row(spark, sf0001):
    out = reviews.topic_batch_sink(spark, sf0001)
    rows = out.collect()
    assert {r.topic for r in rows} == {"reviews_export"} and all(r.key is None for r in rows)
    assert Counter(r.value for r in rows) == Counter(r.value for r in reviews.json_encode(spark, sf0001).collect())


def test_schema_discovery_keeps_case_and_flags_corrupt_messages(spark, sf001):
    found = {(r.topic, r.path): r.type for r in messages.json_schema_discovery(spark, sf001).collect()}
    assert found[("person", "ID")] == "string"
    assert ("person", "_corrupt_record") in found
    assert found[("reviews", "star_rating")] == "bigint"
    drift = {r.field: r.status for r in messages.schema_drift_report(spark, sf001).collect()}
    assert drift["ID"] == "same" and drift["_corrupt_record"] == "extra"


def test_approximate_distinct_counts_are_close(spark, sf001):
    exact = {
        r.product_category: r.n
        for r in spark.read.parquet(f"{sf001}/product_reviews.parquet").groupBy("product_category").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    for r in reviews.category_distinct_reviewers_approx(spark, sf001).collect():
        assert abs(r.reviewers - exact[r.product_category]) <= 0.05 * exact[r.product_category]
    seen = {}
    for row in bf.bronze_person_rows(sf001):
        seen.setdefault(row[4:], set())
        if row[0] is not None:
            seen[row[4:]].add(row[0])
    for r in ingest.hourly_distinct_persons_approx(spark, sf001).collect():
        n = len(seen[(r.year, r.month, r.day, r.hour)])
        assert abs(r.persons - n) <= max(1, 0.05 * n)


def test_a_log_of_several_files_is_read_whole(spark, parted):
    assert ingest.bronze_ingest(spark, parted).count() == 9
