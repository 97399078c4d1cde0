"""Remove byte strings that already occurred earlier in the corpus, wherever they start.

This finds what a suffix array of the corpus would show about strings of one length, without
ranking every position. Fingerprints of sampled places and of the text around them are compared
in three steps, and what is unique leaves after the first:

1. Every string of the threshold's length has one anchor, the place within it where a hash
   of the next ``ANCHOR`` bytes is smallest. Neighbouring strings mostly share it, so one row
   stands for a run of them. Runs whose anchor bytes are unique leave.
2. Runs are ranked by all the bytes they span. Equal runs hold equal strings, so only the
   first of them can hold first occurrences.
3. Only where different runs share an anchor are single strings ranked by their full length.

Ranks are 64-bit fingerprints. Runs that equal an earlier one of their own document are settled
where the text is read and never shuffled. So a document sends a run once however often it
holds it, and texts found in many documents spread over as many keys as they have anchors.

Documents are ordered by id, nulls first, then by a hash of the text; rows with the same id and
text are one document. Strings never cross documents. A null text counts as empty. The smallest
64-bit integer stands for a missing id, so it can't be one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.textbytes import Prefixes, split_batches, text_buffer
from tributary.session import fresh_path, read_table

LENGTH = 100
#: Bytes at an anchor that are ranked first; less than LENGTH.
ANCHOR = 32
PLACE = np.uint64((1 << 30) - 1)

KEY = "doc_id bigint, page int"
NO_ID = -(1 << 63)


def runs(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Text number, first and last start, anchor rank and whole rank of every run of strings with one anchor."""
    data, bounds = text_buffer(texts)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none
    prefixes = Prefixes(data)
    anchor = min(ANCHOR, length)
    ranks = prefixes.fixed(anchor)
    # the high bits decide, then the place, so the first of equal anchors is taken
    least = ranks & ~PLACE | np.arange(len(ranks), dtype=np.uint64)
    width, span = 1, length - anchor + 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = np.concatenate([none, *[np.arange(a, b - length + 1) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]])
    if not len(starts):
        return none, none, none, none, none
    place = (least[starts] & PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    low, high = starts[first], starts[np.append(first[1:], len(starts)) - 1]
    owner = np.searchsorted(bounds, low, side="right") - 1
    whole = prefixes.of(low, high + length)
    return owner, low - bounds[owner], high - bounds[owner], ranks[place[first]].astype(np.int64), whole.astype(np.int64)


def first_in_text(owner: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Whether each run is the first of its text with its whole rank; runs come in order of place."""
    order = np.lexsort((whole, owner))
    first = np.ones(len(order), bool)
    first[order[1:]] = (owner[order[1:]] != owner[order[:-1]]) | (whole[order[1:]] != whole[order[:-1]])
    return first


def spans_of(rows: DataFrame) -> DataFrame:
    """Per document, its ``low`` and ``high`` values as two arrays in one order; no longer than its text."""
    pairs = F.collect_set(F.struct("low", "high"))
    return rows.groupBy("doc_id", "page").agg(pairs.alias("s")).select("doc_id", "page", F.col("s.low").alias("lows"), F.col("s.high").alias("highs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) for every row.

    A byte goes if some string of ``length`` bytes that covers it also starts earlier. Strings are
    judged on the input, so removing one never saves another.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "repeats")
    # keys that are never null let both joins below read one shuffle of the texts
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID))
    docs = docs.select(doc_id.alias("doc_id"), F.hash("text", F.isnull("doc_id")).alias("page"), "text")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            found = runs(batch.column("text"), length)
            sent = first_in_text(found[0], found[4])
            owner, low, high, anchor, whole = (x[sent] for x in found)
            keys = [batch.column(c).take(pa.array(owner)) for c in ("doc_id", "page")]
            places = [pa.array(x.astype(np.int32)) for x in (low, high)]
            yield pa.RecordBatch.from_arrays(
                [*keys, *places, pa.array(anchor), pa.array(whole)], names=["doc_id", "page", "low", "high", "anchor", "whole"]
            )

    found = docs.mapInArrow(find_runs, f"{KEY}, low int, high int, anchor bigint, whole bigint")
    order = ["doc_id", "page", "low"]
    same_anchor = Window.partitionBy("anchor").orderBy("whole").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = found.select(
        "*",
        # the same place twice is the same document twice, and neither is later
        (F.rank().over(Window.partitionBy("anchor", "whole").orderBy(*order)) > 1).alias("later"),
        (F.min("whole").over(same_anchor) != F.max("whole").over(same_anchor)).alias("shared"),
    )
    ranked.where("later OR shared").select("doc_id", "page", "low", "high", "later").write.parquet(f"{path}/runs")
    repeated = spark.read.parquet(f"{path}/runs")

    def find_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, bounds = text_buffer(batch.column("text"))
            prefixes = Prefixes(data)
            counts, starts = [], []
            for at, lows, highs in zip(bounds, batch.column("lows"), batch.column("highs")):
                pairs = zip(lows.values.to_pylist(), highs.values.to_pylist(), strict=True)
                starts.append(np.concatenate([np.arange(a, b + 1) for a, b in pairs]) + at)
                counts.append(len(starts[-1]))
            owner, start = np.repeat(np.arange(len(counts)), counts), np.concatenate(starts)
            keys = [batch.column(c).take(pa.array(owner)) for c in ("doc_id", "page")]
            rank = prefixes.of(start, start + length).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [*keys, pa.array((start - bounds[owner]).astype(np.int32)), pa.array(rank)], names=["doc_id", "page", "low", "rank"]
            )

    unsettled = spans_of(repeated.where("NOT later"))
    texts = docs.join(unsettled, ["doc_id", "page"])
    strings = texts.mapInArrow(find_strings, f"{KEY}, low int, rank bigint")
    later = F.rank().over(Window.partitionBy("rank").orderBy(*order)) > 1
    strings = strings.withColumn("later", later).where("later").select("doc_id", "page", "low", F.col("low").alias("high"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, bounds = text_buffer(batch.column("text"))
            steps = np.zeros(len(data) + 1, np.int64)
            for at, lows, highs in zip(bounds, batch.column("lows"), batch.column("highs")):
                if lows.is_valid:
                    np.add.at(steps, lows.values.to_numpy() + at, 1)
                    np.add.at(steps, highs.values.to_numpy() + at + length, -1)
            owner, low, high, _, whole = runs(batch.column("text"), length)
            again = ~first_in_text(owner, whole)
            np.add.at(steps, (low + bounds[owner])[again], 1)
            np.add.at(steps, (high + bounds[owner])[again] + length, -1)
            gone = np.cumsum(steps)[:-1] > 0
            rows = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                out = gone[a:b]
                begins = int(out[:1].sum()) + int((out[1:] & ~out[:-1]).sum())
                rows.append((b - a, int(out.sum()), begins, data[a:b][~out].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    removed = spans_of(repeated.where("later").drop("later").union(strings))
    joined = docs.join(removed, ["doc_id", "page"], "left").select("doc_id", "text", "lows", "highs")
    result = joined.mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    return result.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 100 bytes of earlier text, and a digest of what remains."""
    kept = remove_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
