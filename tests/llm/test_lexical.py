"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tributary.llm import lexical

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected_rows(docs, items, best):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    found_in = Counter(t for _, c in counts for t in c)
    asked = {}
    for i, text in items:
        if i is not None:
            asked.setdefault(i, set()).update(terms(text))
    for item, wanted in asked.items():
        scores = []
        for i, c in counts:
            length = 100 - 50 + 50 * c.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) for t in wanted & c.keys()}
            scores.append((-sum(w * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * length)) for t, w in weight.items()), i))
        for rank, (score, i) in enumerate(sorted(s for s in scores if s[0] < 0)[:best], 1):
            yield item, rank, i, -score


def test_every_document_for_every_query(spark, monkeypatch):
    monkeypatch.setattr(lexical, "BLOCK_DOCS", 40)  # many blocks, so that later ones are searched with bounds
    rng = random.Random(9)
    word = lambda: rng.choice(["T{}", "é{}", "{}"]).format(min(int(rng.expovariate(0.04)), 400))
    docs = [(rng.randrange(10**6), rng.choice([" ", "-", "\n"]).join(word() for _ in range(rng.choice([1, 9, 60])))) for _ in range(900)]
    docs += [(k, docs[5][1]) for k in range(70)] + [docs[6]] * 2 + [(None, docs[7][1]), (-1, None), (-2, ""), (-3, "T1 " * 40_000)]
    items = [(k, " ".join(word() for _ in range(rng.choice([1, 2, 7, 30])))) for k in range(60)]
    items += [(60, None), (61, "-"), (62, "nowhere"), (None, "T1"), (3, "T1 é2"), (63, docs[5][1])]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, rank int, terms string").coalesce(2)
    asked = spark.createDataFrame([(*i, 7) for i in items], "item_id bigint, text string, score int")
    for best in (5, 50):
        expected = sorted(expected_rows(docs, items, best))
        assert sorted(map(tuple, lexical.ranked_documents(frame, asked, best).collect())) == expected
    monkeypatch.setattr(lexical, "QUERIES_AT_ONCE", 25)
    assert sorted(map(tuple, lexical.ranked_documents(frame, asked, best).collect())) == expected


def test_bounds_of_pairs_are_closer():
    import numpy as np
    import pyarrow as pa

    queries = lexical.Queries([1], pa.array(["a b"]))
    queries.weigh(10, np.array([2, 2]))
    # each document has one of the terms often and the other once
    lists = [pa.array([[0, 1], [0, 1]], pa.list_(pa.int32())), pa.array([[9, 1], [1, 9]], pa.list_(pa.int32()))]
    bounds = lexical.block_lists(pa.table({"doc_id": [1, 2], "n": [10, 10], "terms": lists[0], "counts": lists[1]}), queries, 10, 100)[-1]
    assert max(bounds[:2]) < bounds[2] < bounds[0] + bounds[1]


def test_no_documents_and_no_queries(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([("q", "some text")], "item_id string, text string")
    assert lexical.ranked_documents(empty, items).collect() == []
    assert lexical.ranked_documents(items.selectExpr("1L AS doc_id", "text"), items.limit(0)).collect() == []
    items.selectExpr("7L AS doc_id", "text").union(items.selectExpr("8L", "'other'")).write.parquet(f"{tmp_path}/documents.parquet")
    items.write.parquet(f"{tmp_path}/benchmark.parquet")
    assert [r[:3] for r in lexical.benchmark_matches(spark, str(tmp_path)).collect()] == [("q", 1, 7)]
