"""The change feed's law, its publication in several runs, and undoing updates."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary.operators import versions as V
from tributary.operators.changes import change_feed
from tributary.operators.versioned import VersionStore
from tributary.plans import changes as plan
from tributary.plans.history import store_schema
from tributary.session import fresh_path
from tributary.sources.topics import TopicSource, read_topic

COLUMNS = ["review_id", "stars"]


@pytest.fixture
def store(spark):
    """Two commits, a rollback of the second, two more commits, and a table of its own beside it."""
    rows = lambda *r: spark.createDataFrame(r, "review_id string, stars int")
    store = VersionStore(spark, fresh_path(spark, "test-store")).initialize()
    first = store.create("reviews", rows(("a", 1), ("a", 1), ("b", None), ("c", 3)))
    store.update("reviews", F.col("review_id") == "a", {"stars": F.lit(5)})
    store.rollback("reviews", first)
    store.update("reviews", F.col("review_id").isin("b", "c"), {"stars": F.lit(4)})
    store.append("reviews", rows(("d", 2), ("a", 1)))
    store.update("reviews", F.col("review_id") == "c", {"stars": F.lit(2)})
    store.create("others", rows(("a", 1)))
    return store


def _feed(store):
    return change_feed(store.history(), store.snapshots(), store.changes(None, store_schema(store)), COLUMNS)


def test_changes_applied_in_turn_give_every_state(store):
    feed = _feed(store).collect()
    for table in ("reviews", "others"):
        copy = Counter()
        for state in store.history().where(F.col("table_name") == table).orderBy("made_current_at").collect():
            for r in feed:
                if (r.table_name, r.made_current_at) == (table, state.made_current_at):
                    copy[r.review_id, r.stars] += r.copies if r.change == "add" else -r.copies
            assert +copy == Counter(map(tuple, store.read_at(table, state.snapshot_id).collect()))
            assert min(copy.values()) >= 0


def test_each_change_is_published_once(spark, store, monkeypatch):
    sink, log = TopicSource("parquet", fresh_path(spark, "topic")), fresh_path(spark, "published")
    feed = _feed(store).checkpoint()
    half = feed.where("table_name = 'others'")
    write = plan.write_topic

    def half_sent(messages, *args, **kwargs):
        write(messages.where("key = 'reviews/a'"), *args, **kwargs)
        raise RuntimeError("stopped")

    plan.publish_changes(half, sink, "changes", log)
    monkeypatch.setattr(plan, "write_topic", half_sent)
    with pytest.raises(RuntimeError, match="stopped"):
        plan.publish_changes(feed, sink, "changes", log)
    monkeypatch.undo()
    assert half.count() < read_topic(spark, sink, "changes").count() < feed.count()
    for _ in range(2):
        plan.publish_changes(feed, sink, "changes", log)
        sent = [bytes(r.value) for r in read_topic(spark, sink, "changes").collect()]
        assert len(sent) == len(set(sent)) == feed.count()


def test_undo_keeps_later_changes(store):
    snapshots, schema = store.snapshots(), store_schema(store)
    versions = lambda: {r.snapshot_id: Counter(map(tuple, store.read_at("reviews", r.snapshot_id).collect())) for r in snapshots.where("table_name = 'reviews'").collect()}
    chain = V.ancestry(V.current_snapshots(store.history(), snapshots), snapshots).checkpoint()
    undone, before = plan.first_updates(chain, snapshots).checkpoint(), versions()
    left = plan.undo_commits(store, undone, chain, schema)
    assert [tuple(r) for r in left.collect()] == [("reviews", "c")]
    after = Counter(map(tuple, store.read("reviews").collect()))
    assert after == Counter([("a", 1)] * 3 + [("b", None), ("c", 2), ("d", 2)])
    assert store.snapshots().count() == snapshots.count() + 1 == 7 and versions() == before

    again = store.snapshots()
    chain = V.ancestry(V.current_snapshots(store.history(), again), again)
    plan.undo_commits(store, undone, chain, schema)
    assert store.snapshots().count() == 7 and Counter(map(tuple, store.read("reviews").collect())) == after
