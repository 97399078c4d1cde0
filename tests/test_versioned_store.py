"""The versioned store against a list-of-rows model, and the report scenario with exact values."""

from __future__ import annotations

import datetime as dt
import time
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators.tables import AmbiguousMergeSource
from tributary.operators import versions as V
from tributary.operators.versioned import VersionStore
from tributary.session import fresh_path


class Clock:
    """A clock that moves one minute per reading, so commits get distinct times."""

    def __init__(self, start: dt.datetime):
        self.t = start

    def __call__(self) -> dt.datetime:
        self.t += dt.timedelta(minutes=1)
        return self.t


def store(spark, start=dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)) -> VersionStore:
    return VersionStore(spark, fresh_path(spark, "test-store"), clock=Clock(start)).initialize()


def review(review_id, customer_id, rating, headline, category="Industrial_Supplies"):
    return (
        "US", customer_id, review_id, "P" + review_id, 1, "thing", rating, 0, 0, "N", "Y",
        headline, "body", dt.date(2022, 2, 1), 2022, category,
    )


# Five reviews made up for the test; their ratings average 3.8.
ADDED = [
    review("TST-0001", 501, 5, "Holds paint well"),
    review("TST-0002", 502, 3, "Lid came loose"),
    review("TST-0003", 503, 2, "Smaller than shown"),
    review("TST-0004", 504, 5, "Quiet and quick"),
    review("TST-0005", 505, 4, "Good, slow delivery"),
]
SEED_REPORT = [
    (1240, Decimal("4.20729367860598"), "Camera"),
    (95, Decimal("4.80167540490342"), "Industrial_Supplies"),
    (663, Decimal("3.80123467540571"), "PC"),
]


def test_rollback_rejects_snapshot_outside_current_ancestry(spark):
    st = store(spark)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    first = st.create("t", spark.createDataFrame([(1, "a")], schema))
    second = st.append("t", spark.createDataFrame([(2, "b")], schema))
    st.rollback("t", first)
    st.append("t", spark.createDataFrame([(3, "c")], schema))
    with pytest.raises(ValueError):
        st.rollback("t", second)
    assert sorted(r.k for r in st.read("t").collect()) == [1, 3]
    assert sorted(r.k for r in st.read_at("t", second).collect()) == [1, 2]


def test_merge_with_ambiguous_source_writes_nothing(spark):
    st = store(spark)
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    st.create("t", spark.createDataFrame([("a", 1)], schema))
    before = st.current_snapshot("t")
    source = spark.createDataFrame([("a", 2), ("a", 3)], schema)
    with pytest.raises(AmbiguousMergeSource):
        st.merge("t", source, ["k"])
    assert st.current_snapshot("t") == before


def model_apply(rows: Counter, op, arg) -> Counter:
    rows = Counter(rows)
    if op == "append":
        rows.update(arg)
    elif op == "update":
        for row, n in list(rows.items()):
            if row[0] == arg:
                del rows[row]
                rows[(row[0], None if row[1] is None else row[1] + 100)] += n
    elif op == "merge":
        keys = {k for k, _ in arg}
        src = dict(arg)
        out = Counter()
        for row, n in rows.items():
            out[(row[0], src[row[0]]) if row[0] in keys and row[0] is not None else row] += n
        present = {r[0] for r in rows}
        for k, v in arg:
            if k is None or k not in present:
                out[(k, v)] += 1
        rows = out
    return rows


def test_random_changes_match_a_list_model_and_survive_expiry(spark):
    rng = random.Random(7)
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    st = store(spark)
    model = Counter([(1, 1), (1, 1), (2, None), (None, 5)])
    st.create("t", spark.createDataFrame(list(model.elements()), schema))
    states = {st.current_snapshot("t"): Counter(model)}
    for step in range(6):
        op = rng.choice(["append", "update", "merge", "rollback"])
        if op == "append":
            arg = [(rng.randint(1, 4), rng.randint(0, 9)) for _ in range(3)]
            st.append("t", spark.createDataFrame(arg, schema))
        elif op == "update":
            arg = rng.randint(1, 4)
            st.update("t", F.col("k") == F.lit(arg), {"v": F.col("v") + F.lit(100)})
        elif op == "merge":
            keys = rng.sample([1, 2, 3, 5], 2)
            arg = [(k, rng.randint(0, 9)) for k in keys] + [(None, 42)]
            st.merge("t", spark.createDataFrame(arg, schema), ["k"])
        else:
            ancestors = st.chain("t", st.current_snapshot("t")).orderBy("depth").collect()
            target = rng.choice(ancestors).ancestor_id
            st.rollback("t", target)
            model = Counter(states[target])
            states[st.current_snapshot("t")] = Counter(model)
            continue
        model = model_apply(model, op, arg)
        states[st.current_snapshot("t")] = Counter(model)
        assert Counter(tuple(r) for r in st.read("t").collect()) == model, (step, op, arg)

    cutoff_clock = st.clock.t + dt.timedelta(hours=24, minutes=-3)
    st.clock = lambda: cutoff_clock
    retained = {r.snapshot_id for r in st.expire(dt.timedelta(hours=24)).collect()}
    assert st.current_snapshot("t") in retained
    deleted = st.last_expiry["deleted"]
    assert deleted and not st.last_expiry["unreferenced"]
    import os

    assert not any(os.path.exists(d.replace("file:", "")) for d in deleted)
    for sid in retained:
        assert Counter(tuple(r) for r in st.read_at("t", sid).collect()) == states[sid]
    again = {r.snapshot_id for r in st.expire(dt.timedelta(hours=24)).collect()}
    assert again == retained


def test_other_writers_commits_are_seen(spark):
    schema = T.StructType([T.StructField("k", T.LongType())])
    a = store(spark)
    a.create("t", spark.createDataFrame([(1,)], schema))
    b = VersionStore(spark, a.root, clock=Clock(dt.datetime(2024, 3, 2, tzinfo=dt.timezone.utc)))
    assert [r.k for r in a.read("t").collect()] == [1]
    b.append("t", spark.createDataFrame([(2,)], schema))
    assert sorted(r.k for r in a.read("t").collect()) == [1, 2]


def test_reads_are_pruned_to_the_ancestry(spark):
    st = store(spark)
    st.create("t", spark.createDataFrame([(1,)], "k long"))
    first = st.current_snapshot("t")
    for k in range(4):
        st.append("t", spark.createDataFrame([(k,)], "k long"))
    old = st.read_at("t", first)
    assert "dynamicpruning" in old._jdf.queryExecution().executedPlan().toString()
    assert [r.k for r in old.collect()] == [1]


def test_expiry_report_accounts_for_every_snapshot(spark, sf001, duck001):
    from tributary.plans import history

    report = {r.table_name: r for r in history.snapshot_expiry_report(spark, sf001).collect()}
    retained = dict(
        duck001.execute(f"SELECT table_name, count(*) FROM ({history.RETAINED_SNAPSHOTS_SQL}) GROUP BY 1").fetchall()
    )
    before = dict(duck001.execute("SELECT table_name, count(*) FROM snapshot_log GROUP BY 1").fetchall())
    assert set(report) == set(before)
    for table, r in report.items():
        assert (r.snapshots_before, r.retained, r.expired) == (before[table], retained[table], before[table] - retained[table])
        assert 0 < r.folders_deleted <= r.expired + r.rebased
        assert r.folders_deleted >= r.rebased


def test_filtered_replay_equals_filtering_the_replayed_rows(spark):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    st = store(spark)
    st.create("t", spark.createDataFrame([("a", 1), ("a", 1), ("b", None), (None, 3), ("c", 4)], schema))
    st.update("t", F.col("k") == "a", {"v": F.col("v") + 10})
    st.merge("t", spark.createDataFrame([("c", 40), ("d", 5), (None, 6)], schema), ["k"])
    everything = st.read("t")
    for cond in [F.col("v") > 4, F.col("k") == "a", F.col("v").isNull(), F.col("k").isin("c", "d")]:
        expected = Counter(tuple(r) for r in everything.where(cond).collect())
        assert Counter(tuple(r) for r in st.read("t", cond).collect()) == expected
    keys = spark.createDataFrame([("a",), ("d",), (None,), ("zz",)], "k string")
    expected = Counter(tuple(r) for r in everything.join(keys, "k", "left_semi").collect())
    assert Counter(tuple(r) for r in st.read_matching("t", keys, ["k"]).collect()) == expected


def test_expiry_keeps_tables_of_different_schemas(spark):
    now = [dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)]
    st = VersionStore(spark, fresh_path(spark, "test-store"), clock=lambda: now[0]).initialize()
    tables = {"a": ("k long, v string", [(1, "x"), (2, None)]), "b": ("name string, score double", [("keep me", 2.5), ("me too", 3.5)])}
    for name, (schema, rows) in tables.items():
        st.create(name, spark.createDataFrame(rows[:1], schema))
    now[0] += dt.timedelta(minutes=5)
    for name, (schema, rows) in tables.items():
        st.append(name, spark.createDataFrame(rows[1:], schema))
    now[0] += dt.timedelta(days=3)
    later = VersionStore(spark, st.root, clock=lambda: now[0])
    later.expire()
    for name, (_, rows) in tables.items():
        assert sorted(map(tuple, later.read(name).collect())) == sorted(rows)
    # another process deletes nothing, but every run lists what can go
    listed = later.last_expiry["unreferenced"]
    assert len(listed) == 4 and later.last_expiry["deleted"] == []
    again = VersionStore(spark, st.root, clock=lambda: now[0])
    again.expire()
    assert again.last_expiry["unreferenced"] == listed


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo", "America/Sao_Paulo"])
def test_current_snapshot_in_any_time_zone(spark, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        # the clocks of New York go back between the two commits
        times = iter([dt.datetime(2024, 11, 3, 5, 50, tzinfo=dt.timezone.utc), dt.datetime(2024, 11, 3, 6, 10, tzinfo=dt.timezone.utc)])
        st = VersionStore(spark, fresh_path(spark, "test-store"), clock=lambda: next(times)).initialize()
        st.create("t", spark.createDataFrame([(1,)], "k long"))
        st.append("t", spark.createDataFrame([(2,)], "k long"))
        assert st.read("t").count() == 2
    finally:
        monkeypatch.undo()
        time.tzset()


def test_counts_of_a_long_history(spark):
    n = 3000
    snapshots = spark.range(n).selectExpr("'t' AS table_name", "id AS snapshot_id", "nullif(id - 1, -1) AS parent_id")
    chain = V.ancestry(spark.createDataFrame([("t", n - 1)], "table_name string, snapshot_id long"), snapshots)
    assert chain.count() == n and chain.agg(F.max("depth")).first()[0] == n - 1


def test_deleting_an_absent_row_counts_as_nothing(spark):
    snapshots = spark.createDataFrame([("t", 1, None), ("t", 2, 1)], "table_name string, snapshot_id long, parent_id long")
    changes = spark.createDataFrame(
        [("t", 1, "INSERT", "a"), ("t", 1, "INSERT", "b"), ("t", 2, "DELETE", "c"), ("t", 2, "DELETE", "b")],
        "table_name string, _commit_snapshot_id long, _change_type string, k string",
    )
    counts = {r.snapshot_id: r.row_count for r in V.row_counts(snapshots, changes, ["k"]).collect()}
    assert counts == {1: 2, 2: 1}


@pytest.fixture
def changed(spark):
    """A table with one changed row, in a session that takes the table for too large to broadcast."""
    st = store(spark)
    st.create("t", spark.createDataFrame([(k, k % 3) for k in [*range(9), 4]], "k int, v int"))
    st.update("t", F.col("k") == 5, {"v": F.lit(7)})
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield st
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_merge_looks_up_few_keys_without_shuffling_the_table(spark, changed):
    found = changed.read_matching("t", spark.createDataFrame([(4,), (5,)], "k int"), ["k"])
    assert "SortMergeJoin" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [(4, 1), (4, 1), (5, 7)]


def test_more_keys_than_are_broadcast_change_the_same_rows(spark, changed, monkeypatch):
    monkeypatch.setattr(V, "MOST_BROADCAST", 1)
    found = changed.read_matching("t", spark.createDataFrame([(4,), (5,), (5,)], "k int"), ["k"])
    assert "SortMergeJoin" in plan(found)
    assert sorted(map(tuple, found.collect())) == [(4, 1), (4, 1), (5, 7)]


def test_few_changed_rows_do_not_shuffle_the_table(changed):
    rows = changed.read("t")
    assert "SortMergeJoin" not in plan(rows)
    assert sorted(map(tuple, rows.collect())) == sorted([(k, 7 if k == 5 else k % 3) for k in [*range(9), 4]])
