"""Pick out the rows whose keys may be among given ones, without shuffling the others.

The keys are kept as bits, one for each hash value of 26 bits. That is at most 2 ** 20 words of 64
bits, few enough for every task, however many keys there are. A row whose bit is not set has none
of the keys. Of the others some have none either, so an exact join follows, over far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_mark(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``marked``: false only where ``key`` equals no value of ``keys``' column of that name.

    A null equals none.
    """
    word, bit = f"shiftright(xxhash64({key}), 44)", f"cast(xxhash64({key}) & 63 AS int)"
    words = keys.groupBy(F.expr(word).alias("_word")).agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits"))
    marked = rows.join(F.broadcast(words), F.expr(word) == F.col("_word"), "left")
    return marked.select(*rows.columns, F.expr(f"{key} IS NOT NULL AND coalesce(getbit(_bits, {bit}) = 1, false)").alias("marked"))
