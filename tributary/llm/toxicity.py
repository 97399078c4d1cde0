"""Find toxic documents with logistic regression over hashed word n-grams.

Features are the words, word pairs and skip-grams (two words with one between them) of a
whole text, hashed into 2 ** 32 places and counted once per document. Weights are learned by
follow-the-regularised-leader with a learning rate for each coordinate; its L1 penalty leaves
few weights, which every scoring task receives.

Learning uses a bounded sample of the labelled documents (``sample_rows``, the ones with the
smallest hashes of their id), dealt to tasks of ``SHARD_ROWS`` whose weights are averaged. Scoring
covers every document and its whole text; a very long one is read in parts to bound memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.textbytes import BATCH_BYTES, combined, hashed_words, overlapping_parts, split_batches
from tributary.session import read_table

SAMPLE_ROWS = 24_000
SHARD_ROWS = 4000
EPOCHS = 8
#: Learning leaves out n-grams found in fewer of a task's documents.
LEAST_DOCS = 5
#: Learning rates alpha / (beta + root of squared gradients); penalties l1 and l2.
ALPHA, BETA, L1, L2 = 1.0, 1.0, 12.0, 0.0
#: The feature that every document has.
BIAS = np.uint64(0)

#: Word bytes: digits, letters and all bytes beyond ASCII.
WORD = np.zeros(256, bool)
WORD[48:58] = WORD[97:123] = WORD[128:] = True
WORD_ANY_CASE = WORD.copy()
WORD_ANY_CASE[65:91] = True


def ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed n-grams of all texts, in no order, and the number of the text each is from."""
    words, bounds = hashed_words(texts, WORD)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    features, owners = [words], [owner]
    pairs = combined(words, 2)
    skips = combined(np.stack([words[:-2], words[2:]], axis=1).ravel(), 2)[::2] ^ np.uint64(0x5DEECE66D) if len(words) > 2 else pairs[:0]
    for values, gap in ((pairs, 1), (skips, 2)):
        inside = owner[: len(values)] == owner[gap : gap + len(values)]
        features.append(values[inside])
        owners.append(owner[: len(values)][inside])
    return np.concatenate(features) >> np.uint64(32), np.concatenate(owners)


def learn_weights(rows: list[np.ndarray], labels: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Features with weights other than 0, the bias in any case, and the weights, from one task's documents."""
    every = np.concatenate(rows)
    every.sort()
    later = every[LEAST_DOCS - 1 :]  # an n-gram of enough documents is found again that many places on
    names = np.concatenate([[BIAS], np.unique(later[later == every[: len(later)]])])
    del every, later
    examples = []
    for row in rows:
        at = np.searchsorted(names[1:], row)
        at = at[names[1:][np.minimum(at, len(names) - 2)] == row] if len(names) > 1 else at[:0]
        examples.append(np.append(at + 1, 0))
    penalty = np.full(len(names), L1)
    penalty[0] = 0
    z, n = np.zeros(len(names)), np.zeros(len(names))
    order, rng = np.arange(len(rows)), np.random.default_rng(seed)

    def weights(at: np.ndarray) -> np.ndarray:
        zi, l1 = z[at], penalty[at]
        w = (np.sign(zi) * l1 - zi) / ((BETA + np.sqrt(n[at])) / ALPHA + L2)
        return np.where(np.abs(zi) <= l1, 0, w)

    for _ in range(EPOCHS):
        rng.shuffle(order)
        for k in order:
            at = examples[k]
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - labels[k]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    w = weights(np.arange(len(names)))
    kept = (w != 0) | (names == BIAS)
    return names[kept], w[kept]


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features and their weights, learned from the documents that ``labels`` (doc_id, toxic) marks.

    Null ids or labels teach nothing. Without any labelled document there are no weights.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").alias("_toxic"))
    known = known.dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most sample_rows small rows

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, marks = [], []
        for whole in batches:
            for batch in split_batches(iter([whole])):
                features, owners = ngram_features(batch.column("text"))
                order = np.lexsort((features, owners))
                features, owners = features[order], owners[order]
                cuts = np.searchsorted(owners, np.arange(1, batch.num_rows))
                examples += [np.unique(x).astype(np.uint32) for x in np.split(features, cuts)]  # they have 32 bits
                marks += batch.column("_toxic").to_pylist()
        if examples:
            names, weights = learn_weights(examples, np.array(marks, float), seed=17)
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(weights)], names=["feature", "weight"])

    shards = max(1, round(sample.count() / SHARD_ROWS))
    shard = F.pmod(F.xxhash64("doc_id", F.lit("shard")), F.lit(shards)).cast("int")
    learned = rows.repartitionById(shards, shard).select("text", "_toxic").mapInArrow(learn, "feature bigint, weight double")
    found = learned.groupBy("feature").agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).orderBy("feature").toPandas()
    models = found["n"].max() if len(found) else 1  # each model has a bias
    return found["feature"].to_numpy(np.uint64), found["weight"].to_numpy(float) / models


def weighted_features(texts: pa.Array, names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Once for each text and feature of ``names`` that it has: the text's number and the feature's."""
    features, owners = ngram_features(texts)
    # few features have a weight, so a small table rules out most of them at once
    maybe = np.zeros(1 << 20, bool)
    maybe[names >> np.uint64(12)] = True
    kept = np.flatnonzero(maybe[features >> np.uint64(12)])
    features, owners = features[kept], owners[kept]
    at = np.minimum(np.searchsorted(names, features), max(len(names) - 1, 0))
    hit = names[at] == features if len(names) else np.zeros(0, bool)
    once = np.unique(np.stack([owners[hit], at[hit]]), axis=1)
    return once[0], once[1]


def toxicity_scores(texts: pa.Array, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A score from 0 to 1 for each whole text; one without words scores the bias alone."""
    names, weights = model
    if len(texts) == 1 and texts[0].is_valid and texts[0].as_buffer().size > BATCH_BYTES:
        parts = overlapping_parts(texts[0].as_buffer().to_pybytes(), WORD_ANY_CASE, words=2)
        found = np.unique(np.concatenate([weighted_features(pa.array([part]), names)[1] for part in parts]))
        owners = np.zeros(len(found), np.int64)
    else:
        owners, found = weighted_features(texts, names)
    total = np.bincount(owners, weights[found], minlength=len(texts)) + weights[names == BIAS].sum()
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = toxicity_scores(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(scores)], names=[key, "score"])

    schema = docs.select(key, F.lit(0.0).alias("score")).schema
    return docs.select(F.col(key), "text").mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray], limit: float = 0.3) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns and without a shuffle."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.filter(pa.array(toxicity_scores(batch.column("text"), shared.value) < limit))

    return docs.mapInArrow(keep, docs.schema)


def held_out(remainder: int, modulus: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``remainder``; a null id is never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fixed quarter of the ids is kept out of learning."""
    docs, out = read_table(spark, data_dir, "documents"), held_out(2, 4)
    model = train_toxicity(docs, read_table(spark, data_dir, "labels").where(~out))
    return score_toxicity(docs, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
