"""Held-out accuracy of the text classifiers, and their results for odd rows."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import quality, textbytes, toxicity

# made up for the test: every document is random words; the rude ones hold some of these
RUDE = ["grobble", "snarfed", "wizzock"]


def made_up_texts(n):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(n):
        words = [f"w{k}" for k in rng.zipf(1.4, 60) if k < 5000]
        rude = i % 5 == 0
        if rude:
            words[3:3] = [RUDE[k].upper() for k in rng.integers(0, 3, 3)]
        rows.append((i, " ".join(words), int(rude)))
    return rows


def test_toxicity_on_unseen_rows(spark):
    frame = spark.createDataFrame(made_up_texts(900), "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(frame.drop("toxic"), frame.where("doc_id < 600"))
    assert len(model[0]) < 300
    odd = spark.createDataFrame([(None, None), (-1, ""), (-2, "  \n"), (-3, "x" * 100_000)], "doc_id bigint, text string")
    scored = toxicity.score_toxicity(frame.select("doc_id", "text").union(odd), model)
    rows = {r["doc_id"]: r["score"] for r in scored.collect()}
    unseen = [(rows[i] >= 0.3) == (i % 5 == 0) for i in range(600, 900)]
    assert np.mean(unseen) > 0.97
    assert all(0 <= rows[i] < 0.3 for i in (None, -1, -2, -3))


def test_as_many_models_as_shards(spark, monkeypatch):
    frame = spark.createDataFrame(made_up_texts(1800), "doc_id bigint, text string, toxic int")
    scores = {}
    for shards in (1, 2, 6):
        monkeypatch.setattr(toxicity, "SHARD_ROWS", 1800 // shards)
        names, weights = toxicity.train_toxicity(frame.drop("toxic"), frame)
        strongest = np.sort(weights)[-3:]
        scored = toxicity.score_toxicity(frame, (names, weights)).orderBy("doc_id").toPandas()["score"].to_numpy()
        scores[shards] = strongest, scored
    for shards in (2, 6):
        assert np.mean((scores[shards][1] >= 0.3) == (scores[1][1] >= 0.3)) > 0.98
        assert scores[shards][0].min() > 0.6 * scores[1][0].min()


def test_learned_weights_equal_a_plain_version():
    rng, n_features = np.random.default_rng(5), 30
    rows = [np.unique(rng.integers(1, n_features, 8)).astype(np.uint64) for _ in range(300)]
    labels = np.array([float(3 in r) for r in rows])
    z, n, order, shuffler = {}, {}, np.arange(len(rows)), np.random.default_rng(1)

    def weight(i):
        l1 = 0 if i == 0 else toxicity.L1
        if abs(z.get(i, 0)) <= l1:
            return 0.0
        return (np.sign(z[i]) * l1 - z[i]) / ((toxicity.BETA + n[i] ** 0.5) / toxicity.ALPHA + toxicity.L2)

    for _ in range(toxicity.EPOCHS):
        shuffler.shuffle(order)
        for k in order:
            features = [*map(int, rows[k]), 0]
            w = [weight(i) for i in features]
            g = 1 / (1 + np.exp(-sum(w))) - labels[k]
            for i, wi in zip(features, w, strict=True):
                before = n.get(i, 0.0)
                n[i] = before + g * g
                z[i] = z.get(i, 0.0) + g - (n[i] ** 0.5 - before**0.5) / toxicity.ALPHA * wi
    expected = {i: weight(i) for i in z if weight(i) or i == 0}
    names, weights = toxicity.learn_weights(rows, labels, seed=1)
    assert dict(zip(names.tolist(), weights.tolist(), strict=True)) == pytest.approx(expected)


def test_rare_ngrams_take_little_memory():
    rng = np.random.default_rng(4)
    rows = [np.union1d(rng.integers(1000, 2**32, 5000), np.arange(k % 2, 200, 2)).astype(np.uint32) for k in range(200)]
    tracemalloc.start()
    try:
        names, _ = toxicity.learn_weights(rows, np.arange(200) % 2.0, seed=1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert 1 < len(names) <= 201
    assert peak < 3 * sum(r.nbytes for r in rows)


def test_very_long_text_is_scored_in_parts(monkeypatch):
    import pyarrow as pa

    rng = np.random.default_rng(2)
    text = " ".join(f"{'AB'[k % 2]}é{k}" + "  " * (k % 5) for k in rng.integers(0, 3000, 20_000))
    features = np.unique(toxicity.ngram_features(pa.array([text]))[0])[::7]
    model = features, rng.normal(0, 0.05, len(features))
    whole = toxicity.toxicity_scores(pa.array([text]), model)
    for size in (7, 1000, 65_536):
        monkeypatch.setattr(toxicity, "BATCH_BYTES", size)
        monkeypatch.setattr(textbytes, "BATCH_BYTES", size)
        assert toxicity.toxicity_scores(pa.array([text]), model) == pytest.approx(whole)


def test_toxicity_without_labels(spark):
    frame = spark.createDataFrame(made_up_texts(5), "doc_id bigint, text string, toxic int")
    model = toxicity.train_toxicity(frame, frame.where("doc_id < 0"))
    assert [r["score"] for r in toxicity.score_toxicity(frame, model).collect()] == [0.5] * 5


def test_quality_on_unseen_documents(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).dropDuplicates(["doc_id"])
    rows = quality.document_quality(spark, sf001).where("held_out").join(labels.where("quality IS NOT NULL"), "doc_id").collect()
    assert len(rows) > 50 and np.mean([r["predicted"] == r["quality"] for r in rows]) > 0.93


def test_quality_of_odd_rows(spark):
    rows = [(None, None), (1, ""), (2, "WHY!! " * 50), (3, "A plain sentence about rain. " * 9), (4, "x" * 200_000), (3, "again")]
    statistics = quality.document_statistics(spark.createDataFrame(rows, "doc_id bigint, text string"))
    labels = spark.createDataFrame([(2, 0), (3, 1), (None, 1), (4, None)], "doc_id bigint, quality int")
    scores = quality.score_quality(statistics, quality.train_quality(statistics, labels)).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    unlearned = quality.train_quality(statistics, labels.where(F.lit(False)))
    assert {r["score"] for r in quality.score_quality(statistics, unlearned).collect()} == {0.5}


def test_isotonic_pools_falling_shares():
    knots, shares = quality.isotonic(np.array([0.1, 0.2, 0.3]), np.array([1.0, 0.0, 3.0]), np.array([2.0, 2.0, 3.0]))
    assert np.allclose(shares, [0.25, 1.0]) and np.allclose(knots, [0.15, 0.3])
