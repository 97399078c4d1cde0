"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.dates import parse_date
from tributary.functions.json import decode, encode_row, is_undecodable, leaf_paths
from tributary.functions.time import utc_parts

AB = T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])

# Payload text and the records a permissive JSON reader gives for it.
DECODE_CASES = [
    ('{"a":1,"b":"x","z":3}', [("1", "x")]),
    ('{"A":"1"}', [(None, None)]),
    ('{"a":{"q":1}}', [('{"q":1}', None)]),
    ("{}", [(None, None)]),
    ('[{"a":"1"},{"a":"2"}]', [("1", None), ("2", None)]),
    ("[]", []),
    ("", []),
    ("  \n ", []),
    ("{bad", [(None, None)]),
    ("null", [(None, None)]),
    ("7", [(None, None)]),
    ('"text"', [(None, None)]),
    ('[{"a":"1"},3]', [(None, None)]),
    ('[{"a":"1"},null]', [(None, None)]),
    ('{"a":"1"}{"a":"2"}', [("1", None)]),
    ('{\n  "a": "x\\n y",\n  "b": [1, true]\n}', [("x\n y", "[1,true]")]),
    ('{"a":"  padded  ","b":"\\u00e7"}', [("  padded  ", "ç")]),
    (None, []),
]


def test_decode_follows_reader_rules(spark):
    rows = [(i, text) for i, (text, _) in enumerate(DECODE_CASES)]
    df = spark.createDataFrame(rows, "i int, t string")
    got = decode(df, AB, "t", keep=["i"]).collect()
    by_case: dict[int, list] = {}
    for r in got:
        by_case.setdefault(r.i, []).append((r.a, r.b))
    for i, (text, expected) in enumerate(DECODE_CASES):
        assert sorted(by_case.get(i, []), key=repr) == sorted(expected, key=repr), text


def test_undecodable_marks_only_malformed_text(spark):
    texts = ["{bad", "null", "7", '[{"a":1},2]', '[{"a":1},null]', '{"a":1}', "[]", "", " ", None, '{"a":1} tail', '[{"a":1}]']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    flags = [r.bad for r in df.select(is_undecodable(F.col("t")).alias("bad")).collect()]
    assert flags == [True, True, True, True, True, False, False, False, False, False, False, False]


def test_parse_date_accepts_only_exact_real_dates(spark):
    texts = ["2024-02-01", "2024/02/01", "01-02-2024", "Feb 1, 2024", "2024-02-30", " 2024-02-01", "2024-02-01 ", "", None, "2024-2-1", "12024-02-01", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_date("t").alias("d")).collect()]
    assert got == [dt.date(2024, 2, 1), None, None, None, None, None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_time_parts_ignore_session_zone(spark):
    ts = dt.datetime(2024, 3, 31, 23, 30, 0, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/Sao_Paulo", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(*[c.alias(n) for n, c in utc_parts("ts").items()]).first()
            assert (r.year, r.month, r.day, r.hour) == (2024, 3, 31, 23), zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_time_parts_before_epoch(spark):
    ts = dt.datetime(1969, 12, 31, 22, 59, 59, tzinfo=dt.timezone.utc)
    r = spark.createDataFrame([(ts,)], "ts timestamp").select(*[c.alias(n) for n, c in utc_parts("ts").items()]).first()
    assert (r.year, r.month, r.day, r.hour) == (1969, 12, 31, 22)


def test_encode_then_decode_round_trips(spark):
    schema = T.StructType(
        [
            T.StructField("s", T.StringType()),
            T.StructField("n", T.LongType()),
            T.StructField("d", T.DateType()),
        ]
    )
    rows = [('quote " back \\ tab \t é 😀', 12, dt.date(2024, 1, 2)), (None, None, None), ("", -1, dt.date(1999, 12, 31))]
    df = spark.createDataFrame(rows, schema)
    encoded = df.select(encode_row(["s", "n", "d"]).alias("j"))
    assert encoded.collect()[1].j == "{}"
    back = encoded.select(F.from_json("j", schema).alias("r")).select("r.*").collect()
    assert [tuple(r) for r in back] == rows


def test_leaf_paths_walks_nested_structs():
    schema = T.StructType(
        [
            T.StructField("a", T.StructType([T.StructField("b", T.LongType()), T.StructField("c", T.StringType())])),
            T.StructField("d", T.ArrayType(T.DoubleType())),
        ]
    )
    assert leaf_paths(schema) == [("a.b", "bigint"), ("a.c", "string"), ("d", "array<double>")]


@pytest.mark.parametrize("text", ["null", "[null]", '{"a": "x\ny"}', "{", "7"])
def test_a_single_malformed_message_shows_in_the_schema(spark, text):
    from tributary.functions.json import infer_schema_of_column

    good = [('{"a": 1}',), ('[{"a": 2}]',), ("",), (None,)]
    assert infer_schema_of_column(spark.createDataFrame(good, "t string"), "t").fieldNames() == ["a"]
    found = infer_schema_of_column(spark.createDataFrame([*good, (text,)], "t string"), "t")
    assert set(found.fieldNames()) == {"a", "_corrupt_record"}


def test_partition_folders_are_escaped(spark, tmp_path):
    from tributary.sources.files import read_partitions

    rows = spark.createDataFrame([("Home/Kitchen", 1), ("Toys", 2)], "category string, n int")
    rows.write.partitionBy("category").parquet(f"{tmp_path}/t")
    assert [tuple(r) for r in read_partitions(spark, f"{tmp_path}/t", "category", ["Home/Kitchen"]).collect()] == [(1, "Home/Kitchen")]
