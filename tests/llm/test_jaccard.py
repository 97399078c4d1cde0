"""Similar documents and their groups against a brute-force join."""

from __future__ import annotations

import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tributary.llm import jaccard
from tributary.llm.components import components, forest
from tributary.llm.jaccard import document_groups, drop_similar, similar_documents
from tributary.llm.sketches import with_mark


def shingles(text, n):
    words = [bytes(w) for w in re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))]
    return {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def expected(rows, n, percent):
    sets = [shingles(t, n) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in enumerate(sets):
        for g in s:
            holders.setdefault(g, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for g in s for j in holders[g] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(i)] = min(doc_id, least.get(find(i), doc_id))
    return sorted(((d, len(s), least.get(find(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=repr)


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out, common = [], " ".join(f"common{i}" for i in range(30))
    for g in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.choice([4, 60, 200]))]
        out += [edited(rng, base, rng.randrange(6)) for _ in range(rng.choice([1, 2, 25]))]
    out += [f"{common} {' '.join(f'x{rng.randrange(10**6)}' for _ in range(40))}" for _ in range(40)]
    out += [out[0], out[0].upper(), out[1].replace(" ", "\n\t"), None, "", "  \n", "one", "ONE", "one two", "two one", "a a a a a a", "a a a"]
    out += ["long " * 30_000, "b c " * 5000]
    named = [(i * 7 % 1000, t) for i, t in enumerate(out)]
    return [*named, named[3], (None, named[4][1]), (None, "nobody else has this text")]


@pytest.mark.parametrize(("words", "percent", "block"), [(3, 90, 1024), (5, 80, 1024), (2, 50, 8)])
def test_groups(spark, rows, monkeypatch, words, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(map(tuple, similar_documents(frame, words, percent).collect()), key=repr)
    assert got == expected(rows, words, percent)


def test_one_of_each_group_stays(spark, rows):
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, node string")
    kept = drop_similar(frame)
    assert kept.columns == frame.columns
    groups = expected(rows, 5, 80)
    assert {r[0] for r in kept.collect()} == {d for d, _, c in groups if d == c}
    assert drop_similar(frame.limit(0)).count() == 0


def test_document_table(spark, sf001):
    table = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    got = sorted(map(tuple, document_groups(spark, sf001).collect()), key=repr)
    assert got == expected([tuple(r) for r in table], 3, 90)
    assert len({c for _, _, c in got}) < len({d for d, _, _ in got})


def test_components_of_a_long_path(spark):
    rng = np.random.default_rng(1)
    edges = [(i, i + 1) for i in range(500) if i != 250] + [(900, 900)]
    rng.shuffle(edges)
    frame = spark.createDataFrame([(int(a), int(b)) for a, b in edges], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in components(frame).collect()}
    assert len(found) == 501 and len({found[i] for i in range(251)}) == len({found[i] for i in range(251, 501)}) == 1
    assert found[0] != found[500] and components(frame.limit(0)).count() == 0


def test_links_are_the_same_for_any_range_of_ngrams(monkeypatch):
    import numpy as np
    import pyarrow as pa

    from tributary.llm import jaccard

    rng = np.random.default_rng(3)
    base = np.unique(rng.integers(0, 2**64, 400, dtype=np.uint64))
    sets = [np.union1d(rng.choice(base, rng.integers(300, 400), replace=False), rng.integers(0, 2**64, 9, dtype=np.uint64)) for _ in range(40)]
    near = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    expected = [(a, b) for a in range(40) for b in range(a + 1, 40) if (a < 25) == (b < 25) and near(sets[a], sets[b])]
    table = pa.table({"grams": pa.array([s.tobytes() for s in sets], pa.binary())})
    for size in (1 << 17, 1000, 7):
        monkeypatch.setattr(jaccard, "RANGE_GRAMS", size)
        a, b = jaccard.really_linked(80)(table, np.array([0, 25]))
        assert expected and sorted(zip(a.tolist(), b.tolist(), strict=True)) == expected


def test_large_groups_are_compared_in_little_memory():
    base = [f"w{k}" for k in range(120)]
    texts = [" ".join([*base[:60], f"n{i}", *base[60:]]) for i in range(1600)] + ["quite another text"]
    table, link = pa.table({"text": texts}), jaccard.linked_texts(5, 80)
    tracemalloc.start()
    try:
        root = forest(*link(table, np.zeros(1, np.int64)), len(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert root.tolist() == [0] * 1600 + [1600]
    assert peak < 50e6


def test_near_copies_are_compared_once(spark, monkeypatch):
    seen, linked_within = {}, jaccard.linked_within

    def counted(rows, key, payload, link):
        seen[key] = rows.count()
        return linked_within(rows, key, payload, link)

    monkeypatch.setattr(jaccard, "linked_within", counted)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(words), " ".join([*words, "more"]), *(" ".join(f"{c}{k}" for k in range(300)) for c in "abcdef")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert groups == {0: 0, 1: 0} | {k: k for k in range(2, 8)}
    assert seen["gram"] <= 4 and seen["component"] == 2


def test_marks_miss_no_key_and_pass_few_others(spark):
    rows = spark.range(-20000, 20000).withColumnRenamed("id", "k").union(spark.sql("SELECT CAST(NULL AS bigint)"))
    marked = with_mark(rows, rows.where("k % 10 = 0"), "k")
    assert marked.count() == 40001
    assert marked.where("k % 10 = 0 AND NOT marked").isEmpty()
    assert marked.where("marked").count() < 4100
