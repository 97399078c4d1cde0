"""Registered event types: which topic they arrive on and the schema of their payload.

Adding an event type means adding an ``EventSpec`` to ``EVENTS``; every ingest job,
batch or stream, then handles it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import types as T

from tributary.functions.dates import parse_date

PERSON_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.StringType()),
        T.StructField("Nome", T.StringType()),
        T.StructField("Sexo", T.StringType()),
    ]
)

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("marketplace", T.StringType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("review_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_parent", T.LongType()),
        T.StructField("product_title", T.StringType()),
        T.StructField("star_rating", T.LongType()),
        T.StructField("helpful_votes", T.LongType()),
        T.StructField("total_votes", T.LongType()),
        T.StructField("vine", T.StringType()),
        T.StructField("verified_purchase", T.StringType()),
        T.StructField("review_headline", T.StringType()),
        T.StructField("review_body", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("year", T.LongType()),
        T.StructField("product_category", T.StringType()),
    ]
)
REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]


@dataclass(frozen=True)
class EventSpec:
    """One event type.

    ``payload`` is the schema the JSON is decoded under; ``converters`` turn payload
    text into the table's types after decoding (for instance date text into dates).
    ``time_field`` names a payload field holding event time; without one the
    envelope's ``timestamp`` is the event time. ``renames`` gives payload fields a
    table name, needed when a field shares its name with an hour partition column.
    """

    name: str
    topic: str
    payload: T.StructType
    database: str = "bronze"
    table: str | None = None
    time_field: str | None = None
    converters: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    renames: dict[str, str] = field(default_factory=dict)

    @property
    def table_name(self) -> str:
        return self.table or self.name

    @property
    def columns(self) -> list[str]:
        """Table column names of the payload fields, after renames."""
        return [self.renames.get(f.name, f.name) for f in self.payload.fields]


def _review_payload() -> T.StructType:
    """Review payload as sent: the date arrives as ``yyyy-MM-dd`` text."""
    return T.StructType(
        [T.StructField(f.name, T.StringType() if f.name == "review_date" else f.dataType) for f in REVIEW_SCHEMA.fields]
    )


EVENTS: dict[str, EventSpec] = {
    "person": EventSpec("person", "person", PERSON_SCHEMA),
    "reviews": EventSpec(
        "reviews",
        "reviews",
        _review_payload(),
        converters={"review_date": parse_date},
        renames={"year": "review_year"},
    ),
}


def event_spec(name: str) -> EventSpec:
    """The registered event type called ``name``; an unknown name is an error."""
    try:
        return EVENTS[name]
    except KeyError:
        raise ValueError(f"unknown event type {name!r}; registered: {sorted(EVENTS)}") from None
