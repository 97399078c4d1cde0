"""Mixing sources to target weights: budgets met to the word, and the texts of the mix itself."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tributary.llm import mixing

SCHEMA = "doc_id bigint, text string, source string, place string, _source int"


def made_up_rows():
    """Invented texts; the last two columns have names that the operator uses itself."""
    rows = []
    for i in range(400):
        source = [None, "a", "b", "ä", "z", ""][i % 6 if i < 200 else 1]
        rows.append((i, " ".join(f"w{k}" for k in range(i % 23)) + ["", "\n", "\r\n \t"][i % 3], source, "here", i))
    odd = [(None, None, None, None, None), (None, "no id", "b", None, None), (900, "", "only blanks", None, 1), (901, "x " * 50_000, "z", None, 2)]
    return rows + odd + [rows[7]] * 3


def expected_targets(sizes):
    """Shares of 150 % by weights 3, 1, 2 in turn, no more than twice a source's size."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    total, capped = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in sizes if s not in capped]
        level = (total - sum(2 * sizes[s] for s in capped)) / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            return {s: 2 * sizes[s] if s in capped else weight[s] * level for s in sizes}
        capped |= above


def test_words_taken(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = mixing.document_mixture(spark, str(tmp_path)).collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sorted((r["doc_id"] or -1, r["size"]) for r in got) == sorted((r[0] or -1, count(r[1])) for r in rows)

    source = {r[0]: r[2] for r in rows if r[0] is not None}
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for _, text, name, *_ in rows:
        sizes[name] += count(text)
    for r in got:
        assert 0 <= r["taken"] <= 2 * r["size"]
        if r["doc_id"] is not None:
            name = source[r["doc_id"]]
            taken[name] += r["taken"]
            target[name] = r["target"]
            assert r["source_size"] == sizes[name]
    taken["b"] += sum(r["taken"] for r in got if r["doc_id"] is None and r["size"] == 2)
    assert target == pytest.approx(expected_targets(sizes))
    assert all(abs(taken[s] - target[s]) < 4 for s in target)  # four equal rows may leave three words
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.document_mixture(spark, str(tmp_path)).collect()), key=repr)


def test_texts_of_the_mix(spark):
    docs = spark.createDataFrame(made_up_rows()[:400], SCHEMA)
    places = mixing.measured_documents(docs)
    plan = mixing.mixture(places, mixing.source_targets(mixing.weights_in_turn(mixing.source_sizes(places)), 1.2, 2.0))
    mixed = mixing.mixed_documents(docs, plan)
    assert mixed.schema == docs.schema
    whole, words, cut = {r["doc_id"]: r["text"] for r in docs.collect()}, defaultdict(int), defaultdict(int)
    for r in mixed.collect():
        words[r["source"]] += len(r["text"].split())
        assert whole[r["doc_id"]].startswith(r["text"])
        cut[r["source"]] += r["text"] != whole[r["doc_id"]]
    assert words == {r["source"]: int(r["target"]) for r in plan.collect() if r["target"] >= 1}
    assert max(cut.values()) == 1


def test_nothing_to_mix(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert mixing.document_mixture(spark, str(tmp_path)).collect() == []
