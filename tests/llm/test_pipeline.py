"""The corpus pipeline over the small tables, each stage judged by what went into it."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).dropDuplicates(["doc_id"])
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], sf001).checkpoint())
    sizes = [d.count() for d in kept]
    assert all(d.columns == docs.columns for d in kept[:5])
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] == sizes[5] > 0
    gone = docs.join(kept[1], "doc_id", "left_anti").join(labels, "doc_id")
    assert gone.where("toxic = 1").count() > 5 * gone.where("toxic = 0").count()
    last = kept[5].join(kept[4], "doc_id")
    assert last.where("decoded = text").count() == sizes[5]


def test_most_repeated_line_goes_from_every_source(spark, sf001):
    larger = os.path.join(os.path.dirname(sf001), "sf0.1")  # smaller sources hold the line once or twice
    docs = spark.read.parquet(os.path.join(larger, "documents.parquet"))
    lines = lambda frame: frame.select("source", "doc_id", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).where("trim(line) <> ''")
    top = lines(docs).groupBy("line").agg(F.count("*").alias("n"), F.countDistinct("source").alias("sources")).orderBy(F.desc("n")).first()
    assert top["n"] > 1000 and top["sources"] == docs.select("source").distinct().count()
    cleaned = corpus_pipeline.without_repeated_lines(spark, docs, larger)
    assert lines(cleaned).where(F.col("line") == top["line"]).count() == 0


def test_near_copies_keep_their_lines(spark, sf0001):
    rng = random.Random(5)
    line = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(12))
    shared = "\n".join(line() for _ in range(6))
    rows = [(i, f"{shared}\nprinted {i}", "news") for i in range(20)] + [(100 + i, f"Read more\n{line()}\n{line()}", "news") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_repeated_lines(spark, docs, sf0001).collect()}
    assert got == {i: text.removeprefix("Read more\n") for i, text, _ in rows}


def test_odd_rows_in_every_stage(spark, sf0001):
    # made up for the test: other line ends, blank lines with tabs, and columns named as in the operators' own tables
    texts = [None, "", "one\r\n\r\ntwo\r\n\t\nthree", "the same line\r\n\r\nof text 1", "the same line\n\t\nof text 2", "only text"]
    names = ["_page", "_kept", "kept", "page", "row", "site", "found", "group", "line"]
    schema = "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in names)
    rows = [(i, t, [None, "s"][i % 2], *names) for i, t in enumerate(texts * 2)] + [(None, "no id", None, *names), (3, texts[3], "s", *names)]
    docs = spark.createDataFrame(rows, schema)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, sf0001).schema.names == docs.columns
        assert set(stage(spark, docs, sf0001).collect()) <= set(docs.collect()) or stage is corpus_pipeline.without_repeated_lines
        assert stage(spark, docs.where("false"), sf0001).collect() == []
    assert corpus_pipeline.as_pieces(spark, docs, sf0001).count() == len(rows)
    lines = corpus_pipeline.without_repeated_lines(spark, docs.where("source = 's'"), sf0001).where("doc_id = 3").first()["text"]
    assert lines.split("\n")[-2:] == ["\r", "of text 1"]


def test_run(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == ["doc_id", "piece_ids", "decoded"] and out.count() > 0
