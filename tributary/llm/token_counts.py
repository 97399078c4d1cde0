"""Exact token totals for every context limit, from a histogram of encoded lengths.

Documents are reduced to one row per encoded length. Sums over the lengths from a limit
upwards then answer, for every limit at once, how many tokens the corpus has if documents
are truncated there, how many documents are longer, and which share is shorter.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.subwords import default_tokenizer, read_tokenizer, word_ids
from tributary.llm.textbytes import split_batches
from tributary.session import read_table


def encoded_lengths(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``length``, the number of ids of each row's whole text; 0 for a null or empty text."""
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in split_batches(batches):
            lengths = [len(encoder.text(t)) // 4 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["length"])

    return docs.select("text").mapInArrow(measure, "length bigint")


def length_totals(lengths: DataFrame) -> DataFrame:
    """One row per ``length`` that occurs, as a context limit, with exact figures for it.

    ``n_docs`` documents have that length; ``n_longer`` have more; ``tokens`` is the corpus's
    total; ``tokens_truncated`` is what remains if no document keeps more than ``length`` ids;
    ``share_within`` is the share of documents that fit. An empty input gives no rows.
    """
    # the histogram has at most as many rows as the longest document has ids
    histogram = lengths.groupBy("length").agg(F.count("*").alias("n_docs")).withColumn("n_tokens", F.expr("length * n_docs"))
    longer = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summed = histogram.select(
        "length",
        "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("n_longer"),
        F.coalesce(F.sum("n_tokens").over(longer), F.lit(0)).alias("_tokens_longer"),
        F.sum("n_tokens").over(everything).alias("tokens"),
        F.sum("n_docs").over(everything).alias("_docs"),
    )
    return summed.select(
        "length",
        "n_docs",
        "n_longer",
        "tokens",
        F.expr("tokens - _tokens_longer + length * n_longer").alias("tokens_truncated"),
        F.expr("1 - n_longer / _docs").alias("share_within"),
    )


def totals_at(totals: DataFrame, limits: list[int]) -> DataFrame:
    """The exact figures of ``length_totals`` for each of ``limits``, whether or not a document has that length."""
    each = totals.select("length", "n_docs", F.explode(F.array_distinct(F.lit(limits).cast("array<bigint>"))).alias("limit"))
    n_longer = F.sum(F.expr("if(length > limit, n_docs, 0)"))
    return each.groupBy("limit").agg(
        n_longer.alias("n_longer"),
        F.sum(F.expr("length * n_docs")).alias("tokens"),
        F.sum(F.expr("least(length, limit) * n_docs")).alias("tokens_truncated"),
        (1 - n_longer / F.sum("n_docs")).alias("share_within"),
    )


def length_quantile(totals: DataFrame, share: float) -> DataFrame:
    """The smallest length within which at least ``share`` of the documents fit, as one row."""
    return totals.where(F.col("share_within") >= share - 1e-12).agg(F.min("length").alias("length"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents for every context limit that is some document's length."""
    return length_totals(encoded_lengths(read_table(spark, data_dir, "documents"), default_tokenizer()))
