"""Removed repeats against a brute-force search for every string."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from tributary.llm.repeats import documents_without_repeats, remove_repeats


def expected(rows, length):
    first, out = {}, []
    unique = sorted({(d is not None, d or 0, (t or "").encode()) for d, t in rows})
    for known, doc_id, text in unique:
        for p in range(len(text) - length + 1):
            first.setdefault(text[p : p + length], (known, doc_id, p))
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            if first[data[p : p + length]] != (doc_id is not None, doc_id or 0, p):
                gone[p : p + length] = b"\1" * length
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((doc_id, len(data), sum(gone), spans, kept))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("length", "alphabet"), [(100, "abcdefgh é\n"), (40, "ab"), (20, "abc")])
def test_small_odd_rows(spark, length, alphabet):
    rng = random.Random(length)
    some = lambda n: "".join(rng.choice(alphabet) for _ in range(n))
    passages = [some(rng.randrange(length - 3, 3 * length)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [some(rng.randrange(0, 80)) for _ in range(3)]
        rows.append((i, parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randrange(9) :] + parts[2]))
    rows += [(100 + i, rows[5][1]) for i in range(4)] + [(200, "x" * 700), (201, "xy" * 300), (202, "x" * length), (203, "x" * (length - 1))]
    rows += [(204, None), (205, ""), rows[7], (None, rows[8][1]), (206, some(30_000)), (207, "no " * 3 + rows[0][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, low string").repartition(3)
    got = sorted((tuple(r[:4]) + (bytes(r[4]),) for r in remove_repeats(frame, length).collect()), key=repr)
    assert got == expected(rows, length)
    assert remove_repeats(frame.limit(0), length).count() == 0


def test_document_table(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).select("doc_id", "text").collect()]
    got = sorted(map(tuple, documents_without_repeats(spark, sf0001).collect()), key=repr)
    assert got == sorted(((*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in expected(rows, 100)), key=repr)
