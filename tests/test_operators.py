"""Relational and table operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tributary.functions.time import utc_literal
from tributary.operators.relational import AmbiguousLookup, project, single_value, time_range, where_equal, with_position
from tributary.operators.tables import AmbiguousMergeSource, assign_where, merged_table
from tributary.sources.files import rows_source, values_source


def utc(*args):
    return dt.datetime(*args, tzinfo=dt.timezone.utc)


def test_literal_sources(spark):
    rows = rows_source(spark, [(1, "Fulano"), (2, None)], "ID int, Nome string")
    assert rows.schema.simpleString() == "struct<ID:int,Nome:string>" and rows.count() == 2
    vals = values_source(spark, "(95, 4.80167540490342, 'Industrial_Supplies')", "t", ["comment_count", "avg_star", "product_category"])
    r = vals.first()
    assert vals.schema["avg_star"].dataType.simpleString() == "decimal(15,14)" and r.comment_count == 95


def test_time_range_ends(spark):
    ts = [utc(2024, 3, 10), utc(2024, 3, 11), utc(2024, 3, 12), utc(2024, 3, 12, 0, 0, 0, 1), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t timestamp")
    lo, hi = utc_literal(utc(2024, 3, 10)), utc_literal(utc(2024, 3, 12))

    def ids(closed):
        return sorted(r.i for r in time_range(df, "t", lo, hi, closed).collect())

    assert ids("both") == [0, 1, 2]
    assert ids("right") == [1, 2]
    assert ids("left") == [0, 1]
    assert ids("neither") == [1]
    assert sorted(r.i for r in time_range(df, "t", None, hi, "right").collect()) == [0, 1, 2]


def test_equality_filter_and_projection(spark):
    df = spark.createDataFrame(
        [("Camera", "Y", " h "), ("camera", "Y", "x"), ("Camera", None, "y"), (None, "Y", "z"), ("Camera", "Y", "w")],
        "c string, v string, h string",
    )
    kept = project(where_equal(df, {"c": "Camera", "v": "Y"}), ["h"], {"h": "headline"})
    assert sorted(r.headline for r in kept.collect()) == [" h ", "w"]


def test_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([("b", 2.0), ("a", None), ("B", 1.0), ("a", 1.0)], "k string, m double")
    out = with_position(df, [F.col("k").asc(), F.col("m").asc()]).orderBy("position").collect()
    assert [(r.position, r.k, r.m) for r in out] == [(1, "B", 1.0), (2, "a", None), (3, "a", 1.0), (4, "b", 2.0)]


def test_single_value_lookup(spark):
    df = spark.createDataFrame([("person", 1), ("other", 2), ("dup", 3), ("dup", 4)], "name string, v int")
    assert single_value(df, F.col("name") == "person", "v") == 1
    assert single_value(df, F.col("name") == "missing", "v") is None
    with pytest.raises(AmbiguousLookup):
        single_value(df, F.col("name") == "dup", "v")


def test_update_sees_old_row_and_skips_null_conditions(spark):
    df = spark.createDataFrame([(3, "a"), (3, "a"), (None, "b"), (4, "c")], "r long, h string")
    out = assign_where(df, F.col("r") == 3, {"r": F.lit(5), "h": F.concat(F.col("h"), F.col("r").cast("string"))})
    assert Counter(tuple(x) for x in out.collect()) == Counter({(5, "a3"): 2, (None, "b"): 1, (4, "c"): 1})


def test_merge_matches_every_copy_and_inserts_unmatched_and_null_keys(spark):
    target = spark.createDataFrame([("k1", 1), ("k1", 1), ("k2", 2), (None, 9)], "k string, v long")
    source = spark.createDataFrame([("k1", 10), ("k3", 30), (None, 40)], "k string, v long")
    out = Counter(tuple(r) for r in merged_table(target, source, ["k"]).collect())
    assert out == Counter({("k1", 10): 2, ("k2", 2): 1, (None, 9): 1, ("k3", 30): 1, (None, 40): 1})
    with pytest.raises(AmbiguousMergeSource):
        merged_table(target, spark.createDataFrame([("k1", 1), ("k1", 2)], "k string, v long"), ["k"])


def test_merge_by_name_and_with_a_match_condition(spark):
    target = spark.createDataFrame([("k1", 5, "old")], "k string, v long, note string")
    source = spark.createDataFrame([("new", 7, "k1"), ("x", 1, "k9")], "note string, v long, k string")
    assert sorted(tuple(r) for r in merged_table(target, source, ["k"]).collect()) == [("k1", 7, "new"), ("k9", 1, "x")]
    kept = merged_table(target, source, ["k"], matched_condition=F.col("s.v") < F.col("t.v"))
    assert sorted(tuple(r) for r in kept.collect()) == [("k1", 5, "old"), ("k9", 1, "x")]
