"""Prepare a corpus of documents for training, stage by stage.

Toxic documents go; lines that a source repeats go from its texts; one document of each group of
near copies stays; documents with benchmark passages go; and the rest is encoded. Each stage
works on all that the one before it kept, which is written and read again in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.llm.boilerplate import drop_boilerplate
from tributary.llm.decontaminate import drop_contaminated
from tributary.llm.jaccard import drop_similar
from tributary.llm.pieces import default_model, encode_pieces
from tributary.llm.toxicity import drop_toxic, train_toxicity
from tributary.session import fresh_path, read_table

#: A line goes on more than this share of a source's documents. Sources are wider than sites and share less of their text.
REPEATED_LINES = 0.065


def without_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, learned from the labelled ones, doesn't find toxic."""
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines found on many documents of their source.

    Near copies are still there, and the one that stays later must keep its lines.
    """
    return drop_boilerplate(docs, "source", ratio=REPEATED_LINES, near_copies=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word sequences."""
    return drop_similar(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no ten neighbouring words with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's ids, and the text that they decode to."""
    return encode_pieces(docs, default_model(), keep_words=False)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line deduplication", without_repeated_lines),
    ("n-gram Jaccard join", without_near_copies),
    ("benchmark decontamination", without_benchmark_passages),
    ("piece encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus: all stages over the whole ``documents`` table."""
    docs, path = read_table(spark, sf_dir, "documents"), fresh_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
