"""Date text parsing that never fails a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(text: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Text to date by ``pattern``; other shapes, impossible dates, spaces and null give null.

    For the ISO pattern the text must be exactly four digits, dash, two digits, dash,
    two digits; ``try_to_date`` then rejects dates such as 2024-02-30.
    """
    col = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_date(col, pattern)
    if pattern == "yyyy-MM-dd":
        return F.when(col.rlike(ISO_DATE_SHAPE), parsed)
    return parsed
