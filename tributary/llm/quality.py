"""Score text quality with a kernel model over simple statistics of each document.

Every text is reduced to a few statistics. Random Fourier features of them approximate a
Gaussian kernel; the normal equations of a ridge regression are summed over partitions, so
learning uses every labelled document and moves only small matrices. Isotonic regression on
documents kept out of that fit turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.textbytes import NOT_SPACE, Prefixes, lowered, split_batches, text_buffer, word_spans
from tributary.llm.toxicity import held_out
from tributary.session import fresh_path, read_table

FEATURES = 256
#: Width of the kernel over standardised statistics, and the ridge penalty for each document.
WIDTH, RIDGE = 3.0, 1e-4
#: Raw scores are counted in this many steps before calibration.
STEPS = 2000

STATISTICS = (
    "log_bytes", "log_words", "mean_word", "upper", "digits", "marks", "symbols", "beyond_ascii",
    "repeated_words", "log_line", "ends", "repeated_pairs", "shouted",
)


def _among(values: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values.encode())] = True
    return table


UPPER = _among("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
LOWER = _among("abcdefghijklmnopqrstuvwxyz")
DIGITS = _among("0123456789")
MARKS = _among(".,;:!?'\"()-")
SYMBOLS = _among("#$%&*+/<=>@[\\]^_`{|}~")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; all 0 for a null or empty text."""
    data, bounds = text_buffer(texts)
    n = len(bounds) - 1

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds]).astype(float)

    starts, ends, owner = word_spans(data, bounds, NOT_SPACE)
    words = np.bincount(owner, minlength=n).astype(float)
    hashes = Prefixes(lowered(data)).of(starts, ends)

    def different(values: np.ndarray, of: np.ndarray) -> np.ndarray:
        order = np.lexsort((values, of))
        values, of = values[order], of[order]
        new = np.ones(len(of), bool)
        new[1:] = (values[1:] != values[:-1]) | (of[1:] != of[:-1])
        return np.bincount(of[new], minlength=n)

    same = owner[1:] == owner[:-1]
    pairs = (hashes[:-1] * np.uint64(3) + hashes[1:])[same]
    size, count, upper = np.diff(bounds), np.maximum(words, 1), per_text(UPPER[data])
    some = np.maximum(size, 1)
    lines = per_text(data == 10) + 1
    columns = [
        np.log1p(size), np.log1p(words), np.bincount(owner, ends - starts, minlength=n) / count, upper / some,
        per_text(DIGITS[data]) / some, per_text(MARKS[data]) / count, per_text(SYMBOLS[data]) / count,
        per_text(data >= 128) / some, 1 - different(hashes, owner) / count, np.log1p(size / lines),
        per_text(data == 46) / count, 1 - different(pairs, owner[:-1][same]) / np.maximum(words - 1, 1),
        upper / np.maximum(upper + per_text(LOWER[data]), 1),
    ]  # in the order of STATISTICS
    return np.where(size[:, None] > 0, np.stack(columns, axis=1), 0.0)


@dataclass
class QualityModel:
    """Everything that scoring needs; a few kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale)

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.features(statistics) @ self.weights, self.knots, self.shares), 0, 1)


def fourier_features(x: np.ndarray) -> np.ndarray:
    """Random cosines whose products approximate a Gaussian kernel, and a constant."""
    rng = np.random.default_rng(5)
    directions = rng.normal(size=(x.shape[1], FEATURES)) / WIDTH
    waves = np.cos(np.clip(x, -8, 8) @ directions + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.concatenate([waves, np.ones((len(x), 1))], axis=1)


def isotonic(scores: np.ndarray, positive: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of positives that never fall as the score rises, by pooling neighbours that do."""
    blocks: list[list[float]] = []
    for s, p, t in zip(scores, positive, total, strict=True):
        blocks.append([s * t, p, t])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([s / t for s, _, t in blocks]), np.array([p / t for _, p, t in blocks])


def document_statistics(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key`` and ``statistics`` for every row."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows = text_statistics(batch.column("text"))
            values = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(key), values], names=[key, "statistics"])

    schema = docs.select(key, F.array(F.lit(0.0)).alias("statistics")).schema
    return docs.select(F.col(key), "text").mapInArrow(measure, schema)


def _rows(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("statistics").to_pylist(), float).reshape(-1, len(STATISTICS))


def _summed(rows: DataFrame, of) -> np.ndarray:
    """The sum over all rows of the matrix that ``of(statistics, labels)`` returns for a batch.

    Partitions are summed where they are; one small matrix for each reaches the final sum.
    """

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + of(_rows(batch), batch.column("_label").to_numpy(zero_copy_only=False).astype(float)).ravel()
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["at", "value"])

    sums = rows.mapInArrow(part, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.orderBy("at").toPandas()["value"].to_numpy(float)


def train_quality(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``statistics`` of the documents that ``labels`` (doc_id, quality) marks.

    A fifth of them, by a hash of the id, calibrates the scores. Null ids or labels teach
    nothing; without any labelled document every score is 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").dropDuplicates(["doc_id"])
    rows = statistics.join(known.select("doc_id", F.col("quality").alias("_label")), "doc_id")
    size = len(STATISTICS)
    sums = _summed(rows, lambda x, y: np.concatenate([[len(x)], x.sum(0), (x * x).sum(0)]))
    if not len(sums):
        return QualityModel(np.zeros(size), np.ones(size), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, 0.5))
    mean = sums[1 : size + 1] / sums[0]
    scale = np.sqrt(np.maximum(sums[size + 1 :] / sums[0] - mean**2, 1e-6))
    model = QualityModel(mean, scale, np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        f = model.features(x)
        return f.T @ np.column_stack([f, y])

    fifth = F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(5)) == 0
    system = _summed(rows.where(~fifth), equations)
    if len(system):
        system = system.reshape(FEATURES + 1, FEATURES + 2)
        penalty = RIDGE * max(system[-1, -2], 1) * np.eye(FEATURES + 1)
        penalty[-1, -1] = 1e-9
        model.weights = np.linalg.solve(system[:, :-1] + penalty, system[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        step = np.clip(((model.features(x) @ model.weights + 0.5) / 2 * STEPS).astype(int), 0, STEPS - 1)
        return np.stack([np.bincount(step, y, minlength=STEPS), np.bincount(step, minlength=STEPS)])

    counted = _summed(rows.where(fifth), histogram)
    if not len(counted):  # too few documents to keep some for calibration
        counted = _summed(rows, histogram)
    positive, total = counted.reshape(2, STEPS)
    seen = np.flatnonzero(total)
    model.knots, model.shares = isotonic((seen + 0.5) / STEPS * 2 - 0.5, positive[seen], total[seen])
    return model


def score_quality(statistics: DataFrame, model: QualityModel, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for better texts) for every row of ``document_statistics``."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(shared.value.score(_rows(batch)))], names=[key, "score"])

    return statistics.mapInArrow(score, statistics.select(key, F.lit(0.0).alias("score")).schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; a fixed fifth of the ids is kept out of learning."""
    path, out = fresh_path(spark, "text-statistics"), held_out(0, 5)
    document_statistics(read_table(spark, data_dir, "documents")).write.parquet(path)  # read four times below
    statistics = spark.read.parquet(path)
    model = train_quality(statistics, read_table(spark, data_dir, "labels").where(~out))
    return score_quality(statistics, model).select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
