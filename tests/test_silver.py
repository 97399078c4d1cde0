"""Cleaned reviews and their monthly trend, from tables that the tests make up."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from tributary.plans.events import REVIEW_COLUMNS, REVIEW_SCHEMA
from tributary.plans.silver import category_trend, gold_category_trend, silver_reviews_build
from tributary.sources.topics import ENVELOPE


def review(review_id, stars, headline, customer=1, date=dt.date(2024, 1, 5), category="PC"):
    return ("US", customer, review_id, "P", 1, "thing", stars, 0, 0, "N", "Y", headline, None, date, 2024, category)


def event(offset, rows, minute=0, partition=0):
    named = [{k: str(v) if k == "review_date" else v for k, v in zip(REVIEW_COLUMNS, r, strict=True)} for r in rows]
    at = dt.datetime(2024, 3, 1, 0, minute, tzinfo=dt.timezone.utc)
    return (None, json.dumps(named).encode(), "reviews", partition, offset, at, 1)


@pytest.fixture()
def lake(spark, tmp_path):
    """Sources that share reviews; the newest one wins as a whole, nulls included."""
    put = lambda rows, schema, name: pq.write_table(spark.createDataFrame(rows, schema).toArrow(), f"{tmp_path}/{name}.parquet")
    put([review("bulk", 1, "bulk")] * 2 + [review(r, 1, "bulk") for r in ("staged", "event", "Event")], REVIEW_SCHEMA, "product_reviews")
    staged = [(*review("staged", None, "staged")[:13], "2024-02-01", 2024, "PC"), (*review("event", 2, "staged")[:13], "2024-02-01", 2024, "PC")]
    unreadable = (*review("bulk", 2, "unreadable")[:13], "2024-02-31", 2024, "PC")
    text_dates = ", ".join(f"{f.name} {'string' if f.name == 'review_date' else f.dataType.simpleString()}" for f in REVIEW_SCHEMA.fields)
    put([*staged, unreadable], text_dates, "review_staging")
    events = [
        event(5, [review("event", 3, "late, lower offset")], minute=9),
        event(9, [review("event", 4, "early")], minute=1),
        event(4, [review("twice", 3, "first"), review("twice", None, "second"), review(None, 1, "no id")]),
    ]
    put(events + events[:1], ENVELOPE, "topic_messages")
    edits = [(1, "1", "bulk", 5, None, None), (2, "1", "bulk", None, "edited", None), (3, "2", "staged", 5, "wrong customer", None)]
    put(edits, "request_id long, customer_id string, review_id string, star_rating long, review_headline string, requested_at timestamp", "review_edits")
    return str(tmp_path)


def test_one_whole_row_for_each_review(spark, lake):
    built = silver_reviews_build(spark, lake)
    assert built.columns == REVIEW_COLUMNS
    got = {r["review_id"]: (r["star_rating"], r["review_headline"]) for r in built.collect()}
    assert built.count() == len(got) and got == {
        "bulk": (5, "edited"), "staged": (None, "staged"), "event": (3, "late, lower offset"), "Event": (1, "bulk"), "twice": (None, "second"),
    }
    assert sorted(map(repr, built.collect())) == sorted(map(repr, silver_reviews_build(spark, lake).collect()))


def test_trend_has_every_month(spark, lake):
    rows = [review("a", 5, "", date=dt.date(2023, 1, 31)), review("b", None, "", date=dt.date(2023, 3, 1)), review("c", 2, "", date=dt.date(2024, 1, 1))]
    rows += [review("d", 1, "", category=None), review("e", 1, "", date=None), review("f", 4, "", category="pc")]
    got = [tuple(r) for r in category_trend(spark.createDataFrame(rows, REVIEW_SCHEMA)).orderBy("product_category", "month").collect()]
    assert len(got) == 14 and got[0] == ("PC", dt.date(2023, 1, 1), 1, 5.0, 1, 5.0)
    assert got[2] == ("PC", dt.date(2023, 3, 1), 1, None, 2, 5.0) and got[11] == ("PC", dt.date(2023, 12, 1), 0, None, 2, 5.0)
    assert got[12] == ("PC", dt.date(2024, 1, 1), 1, 2.0, 2, 2.0) and got[13][0] == "pc"
    assert gold_category_trend(spark, lake).agg({"comment_count": "sum"}).first()[0] == 5
