"""Approximate nearest neighbours by cosine, from one-bit codes of randomly rotated vectors.

A code keeps the signs of a rotated unit vector, packed into bits, and one scalar that
corrects the inner products estimated from it. The rotation also bounds the estimates'
error. A vector is compared exactly, in double precision, only if its upper bound reaches
the k-th best lower bound.

Vectors are dealt by a hash of their id to shards, queries to blocks, and each pair of a
shard and a block is one bounded task that returns at most k rows for each query.

Vectors that are null, empty, zero or hold null or non-finite components, and rows without an
id, take no part. Rows with one id count once, with the smallest of their vectors. Only vectors of
equal length are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import read_table

#: Rows in a task: vectors of a shard and queries of a block.
SHARD_ROWS, BLOCK_ROWS = 8192, 2048
#: Width of the error bounds in standard deviations.
CERTAINTY = 3.0

USABLE = (
    "vec_id IS NOT NULL AND size(embedding) > 0 "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0)"
)


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same one for the same size."""
    q, r = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in the directions of ``vectors``, rotated."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ rotation(vectors.shape[1])


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs, and each code's inner product with the vector it stands for."""
    turned = rotated(vectors)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimates(codes: np.ndarray, fit: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines, queries by vectors, and each vector's error bound."""
    size = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    found = rotated(queries).astype(np.float32) @ signs.T / np.sqrt(size) / fit
    return found, CERTAINTY * np.sqrt(np.maximum(1 - fit**2, 0)) / fit / np.sqrt(max(size - 1, 1))


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that take part, one for each id."""
    plain = vectors.where(USABLE).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return plain.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def index_vectors(vectors: DataFrame) -> DataFrame:
    """Every usable vector with its ``code`` and the code's correction ``fit``."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for _, rows in frame.groupby(frame["embedding"].map(len)):
                codes, fit = encode(np.stack(rows["embedding"].to_numpy()))
                arrays = [pa.array(rows["vec_id"]), pa.array(rows["embedding"]), pa.array([c.tobytes() for c in codes]), pa.array(fit)]
                yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "embedding", "code", "fit"])

    return vectors.mapInArrow(encoded, "vec_id bigint, embedding array<double>, code binary, fit double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For every usable vector for which ``is_query`` holds, its k nearest others, nearest first.

    Ties go to the smaller ``vec_id``. Fewer rows come back if there are fewer candidates.
    """
    usable = usable_vectors(vectors)
    # of equal vectors only the k + 1 smallest ids can be among a query's k nearest
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    different = usable.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    index = index_vectors(different)
    queries = usable.where(is_query)
    shards = -(-max(usable.count(), 1) // SHARD_ROWS)
    blocks = -(-max(queries.count(), 1) // BLOCK_ROWS)

    def part(salt: str, n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {n - 1}L)"))

    placed = index.withColumn("shard", part("shard", shards)).withColumn("block", every(blocks))
    asked = queries.withColumn("block", part("block", blocks)).withColumn("shard", every(shards))

    def compare(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        for size, asking in wanted.groupby(wanted["embedding"].map(len)):
            rows = found[found["embedding"].map(len) == size]
            if not len(rows):
                continue
            ids, data = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
            codes = np.stack([np.frombuffer(c, np.uint8) for c in rows["code"]])
            norms = np.sqrt((data * data).sum(axis=1))
            vectors_asked = np.stack(asking["embedding"].to_numpy())
            guess, error = estimates(codes, rows["fit"].to_numpy(), vectors_asked)
            own = ids[None, :] == asking["vec_id"].to_numpy()[:, None]
            low = np.where(own, -np.inf, guess - error)
            limit = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(low), -np.inf)
            likely = (guess + error >= limit[:, None]) & ~own
            for q, query_id in enumerate(asking["vec_id"]):
                at = np.flatnonzero(likely[q])
                v = vectors_asked[q]
                score = (data[at] * v).sum(axis=1) / (norms[at] * np.sqrt((v * v).sum()))
                best = np.lexsort((ids[at], -score))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[at[best]], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    pairs = placed.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    scored = pairs.applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest neighbours of every vector whose id is divisible by 50."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
