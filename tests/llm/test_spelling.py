"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from tributary.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected_rows(count):
    near = {w: [x for x in count if one_edit_apart(w, x)] for w in count}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-count[x], x), default=None)
        if best is not None and count[best] >= 5 * count[w]:
            form[w] = best
    for w, n in count.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), count.get(form.get(w))


def test_all_words(spark, tmp_path):
    rng, texts = random.Random(3), []
    stems = ["".join(rng.choice("abéÿ") for _ in range(rng.randint(6, 8))) for _ in range(25)]
    for _ in range(260):  # made-up words and misspellings of them
        words = []
        for _ in range(60):
            w = stems[min(int(rng.expovariate(0.25)), 24)]
            k = rng.randrange(len(w))
            words.append(rng.choice([w] * 12 + [w.upper(), w[:k] + w[k + 1 :], w[:k] + rng.choice("abc") + w[k:], w[:k] + "d" + w[k + 1 :]]))
        texts.append(rng.choice([" ", "-", "\n", "1", "ł"]).join(words))
    texts.append("flowera " * 8 + "flowerab " * 45 + "flowerabc " * 240 + "FLOWERABCD " * 1300)
    rows = [*enumerate(texts), (None, None), (-1, ""), (-2, " ".join(["q" * 3000, "q" * 2999] * 6)), (None, "without id " * 7)]
    rows = [(i, t, "x", 1) for i, t in rows] + [(0, texts[0], "x", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, word string, n int").write.parquet(f"{tmp_path}/documents.parquet")

    count = Counter()
    for i, text, *_ in rows:
        for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            w = re.sub("[A-Z]", lambda m: m[0].lower(), w)
            h = zlib.crc32(f"{i}:{w}".encode())
            if i is not None and h % 199 == 0:
                w = w[: h % len(w)] + w[h % len(w) + 1 :]
            count[w] += len(w) >= 6
    expected = sorted(expected_rows({w: n for w, n in count.items() if n >= 5}))
    assert sum(r[1] is not None and r[1] != r[2] for r in expected) >= 2  # forms of forms
    got = spelling.document_spellings(spark, str(tmp_path))
    assert sorted(map(tuple, got.collect())) == expected


def test_full_filters_lose_nothing(spark, monkeypatch):
    rng = random.Random(4)
    words = {"".join(rng.choice("abc") for _ in range(7)): 5 for _ in range(900)}
    frame = spark.createDataFrame(sorted(words.items()), "word string, n bigint")
    found = lambda: sorted(map(tuple, spelling.near_pairs(frame).select("a", "b").collect()))
    pairs = found()
    assert len(pairs) == sum(one_edit_apart(a, b) for a in words for b in words) // 2
    monkeypatch.setattr(spelling, "MOST_BLOCKS", 3)
    assert found() == pairs


def test_no_words(spark):
    frame = spark.createDataFrame([], "word string, n bigint")
    assert spelling.spelling_groups(frame).collect() == []
