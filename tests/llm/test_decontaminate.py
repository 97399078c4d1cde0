"""Benchmark passages found in documents, against a brute-force search."""

from __future__ import annotations

import hashlib
import os
import random
import re

from tributary.llm.decontaminate import contaminated_texts, document_contamination, drop_contaminated

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(docs, items):
    wanted = {}
    for item, text in items:
        w = words(text)
        n = min(len(w), 10)
        if item is not None and n:
            for k in range(len(w) - n + 1):
                wanted.setdefault(tuple(w[k : k + n]), set()).add(str(item))
    sizes = {len(k) for k in wanted}
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in wanted:
                    hit.update(range(k, k + n))
                    found |= wanted[tuple(w[k : k + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        out.append((doc_id, len(w), len(hit), len(found), digest, bool(hit)))
    return sorted(out, key=repr)


def test_small_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice("the of rain sun é3 tree,Sky".split()) for _ in range(n))
    items = [(i, some(rng.randint(1, 30))) for i in range(12)] + [(3, "one short item"), (10, None), (11, ""), (None, some(20)), (12, "...")]
    docs = [(i, some(rng.randint(0, 40))) for i in range(60)]
    docs += [(100, "X " + items[0][1].upper().replace(" ", "\n-- ") + " y"), (101, None), (102, ""), (None, items[1][1]), (100, "one SHORT? item")]
    docs += [(103, "word " * 5000 + items[2][1]), (104, docs[0][1])]
    frame = spark.createDataFrame([(a, b, "q") for a, b in docs], "doc_id bigint, text string, page string")
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(map(tuple, document_contamination(spark, str(tmp_path)).collect()), key=repr)
    assert got == expected(docs, items)
    clean = drop_contaminated(frame, benchmark)
    assert clean.columns == frame.columns and clean.count() == sum(not r[5] for r in got)
    assert contaminated_texts(frame, benchmark.limit(0)).count() == 0
    assert contaminated_texts(frame.limit(0), benchmark).count() == 0


def test_document_table(spark, sf001):
    tables = [spark.read.parquet(os.path.join(sf001, f"{t}.parquet")).select(k, "text").collect() for t, k in (("documents", "doc_id"), ("benchmark", "item_id"))]
    got = sorted(map(tuple, document_contamination(spark, sf001).collect()), key=repr)
    assert got == expected(*tables) and any(r[5] for r in got)
