"""Rank all documents for each of many text queries, by the weights of the terms they share.

Rare terms weigh more, repeats count less and less, and long documents less than short ones. All
scores are integers, so equal documents tie exactly; ties go to the smaller id.

An index made once for a set of queries holds blocks of documents. For each term, a block lists the documents
that have it and what it adds to their scores (its impact). For pairs of terms that queries ask
together, it also lists the largest joint impacts on documents with both, and keeps the largest
that the pair adds to any document. That is a closer bound than the sum of both terms' own largest impacts,
since a document rarely has the largest of both.

A search goes through the blocks and keeps each query's best documents so far. Pairs whose bounds
together stay below the worst of these can't bring in a new document alone, so only the lists of the
other pairs are read in full. The documents found there are looked up in the remaining lists, fewer
after each pair, as those drop out that its bounds leave behind. No document is dropped that could still be among the best.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z lowered. Null texts have none.
Documents without an id and queries without an id are left out; queries of the same id are one. Terms
are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.textbytes import hashed_words, split_batches
from tributary.llm.toxicity import WORD
from tributary.session import fresh_path, read_table

BEST = 50
BLOCK_DOCS = 1 << 12
#: Bytes of lists that are written and read together; a block has a few million.
ROW_GROUP = 16 << 20
#: Queries that are sent to all tasks at once; a larger set is searched in parts.
QUERIES_AT_ONCE = 10_000
#: Joint impacts kept for each pair; searches for more documents than that do without them.
JOINT_IMPACTS = 64
#: A block's columns and their types. Impacts are stored without the terms' weights, in half the space.
LISTS = {"doc_ids": np.int64, "starts": np.int64, "docs": np.uint16, "shares": np.uint32, "joint": np.int64, "bounds": np.int64}


class Queries:
    """The terms of a set of queries, as numbers, and the pairs in which the search takes them."""

    def __init__(self, ids: list, texts: pa.Array):
        hashes, bounds = hashed_words(texts, WORD)
        self.terms, numbers = np.unique(hashes, return_inverse=True)
        of: dict = {}
        for key, a, b in zip(ids, bounds[:-1], bounds[1:], strict=True):
            of.setdefault(key, []).append(numbers[a:b])
        self.ids = list(of)
        self.terms_of = [np.unique(np.concatenate(x)) for x in of.values()]

    def weigh(self, documents: int, found_in: np.ndarray) -> None:
        """Set the terms' weights, and pair each query's terms by frequency: frequent pairs recur in many queries."""
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in found_in], np.int64)
        pairs: dict[tuple[int, int], int] = {}
        self.units_of = []
        for terms in self.terms_of:
            terms = terms[np.argsort(-found_in[terms], kind="stable")].tolist()
            units = [pairs.setdefault((a, b), len(self.terms) + len(pairs)) for a, b in zip(terms[::2], terms[1::2])]
            self.units_of.append(np.array(units + terms[len(units) * 2 :], np.int64))
        self.pairs = np.array(list(pairs), np.int64).reshape(-1, 2)

    def members(self, unit: int) -> list[int]:
        """The terms of a pair, or the single term itself."""
        return [unit] if unit < len(self.terms) else self.pairs[unit - len(self.terms)].tolist()


def wanted_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document with any term: ``doc_id``, its number of terms ``n``, and which of ``terms`` it has how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        for batch in split_batches(batches):
            hashes, bounds = hashed_words(batch.column("text"), WORD)
            n = np.diff(bounds)
            at = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
            hit = np.flatnonzero(wanted[at] == hashes) if len(wanted) else np.zeros(0, np.int64)
            owner = np.searchsorted(bounds, hit, side="right") - 1
            both, count = np.unique(owner * len(wanted) + at[hit], return_counts=True)
            ends = np.searchsorted(both, np.arange(len(n) + 1) * len(wanted)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, x.astype(np.int32)) for x in (both % max(len(wanted), 1), count)]
            out = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), *lists], names=["doc_id", "n", "terms", "counts"])
            yield out.filter(pa.array(n > 0))

    plain = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return plain.mapInArrow(describe, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def block_lists(rows: pa.Table, queries: Queries, documents: int, terms_in_all: int) -> list[np.ndarray]:
    """The lists of one block, as in LISTS; ``starts`` and ``bounds`` have first all terms, then all pairs."""
    n, inverse = np.unique(rows.column("n").to_numpy(), return_inverse=True)
    length = np.array([50 + 50 * int(x) * documents // terms_in_all for x in n], np.int64)[inverse]
    terms, counts = (rows.column(c).combine_chunks() for c in ("terms", "counts"))
    doc = np.repeat(np.arange(len(rows)), np.diff(terms.offsets.to_numpy()))
    term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
    order = np.argsort(term, kind="stable")
    doc, term, tf = doc[order], term[order], tf[order]
    share = 1_000_000_000 * tf // (1000 * tf + 20 * length[doc])
    impact = queries.weights[term] * share
    starts = np.searchsorted(term, np.arange(len(queries.terms) + 1))
    bounds = [int(impact[a:b].max(initial=0)) for a, b in zip(starts[:-1], starts[1:], strict=True)]

    joint, ends = [np.zeros(0, np.int64)], [starts, [0]]
    beside = np.zeros(len(rows), np.int64)
    for a, b in queries.pairs:
        first, second = slice(starts[a], starts[a + 1]), slice(starts[b], starts[b + 1])
        beside[doc[first]] = impact[first]
        both = beside[doc[second]] > 0
        together = np.sort(impact[second][both] + beside[doc[second][both]])[-JOINT_IMPACTS:]
        beside[doc[first]] = 0
        joint.append(together)
        ends.append(ends[-1][-1:] + np.array([len(together)]))
        bounds.append(max(bounds[a], bounds[b], int(together.max(initial=0))))
    lists = rows.column("doc_id").to_numpy(), np.concatenate(ends), doc, share, np.concatenate(joint), np.array(bounds)
    return [x.astype(t) for x, t in zip(lists, LISTS.values(), strict=True)]


class Best:
    """A query's best documents so far."""

    def __init__(self, size: int):
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """What a document has to score at least to be among them."""
        return int(self.scores[-1]) if len(self.scores) == self.size else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]


def search_block(block: list[np.ndarray], queries: Queries, query: int, best: Best) -> None:
    """Add a block's documents that are among the query's best."""
    doc_ids, starts, docs, impacts, joint, bounds = block
    units = queries.units_of[query]
    units = units[np.argsort(bounds[units], kind="stable")]
    upto = np.cumsum(bounds[units])
    least = best.least()
    for unit in units[units >= len(queries.terms)]:
        # as many documents with both terms score at least this much
        together = joint[starts[unit + 1] : starts[unit + 2]]
        if len(together) >= best.size:
            least = max(least, int(together[-best.size]))
    first = int(np.searchsorted(upto, least))  # the units before can't reach it together
    if first == len(units):
        return
    lists = [slice(starts[t], starts[t + 1]) for u in units[first:] for t in queries.members(u)]
    # sums stay far below 2 ** 53, so doubles are exact
    total = np.bincount(np.concatenate([docs[x] for x in lists]), np.concatenate([impacts[x] for x in lists]), len(doc_ids))
    left = np.flatnonzero(total)
    total = total[left].astype(np.int64)
    for k in range(first - 1, -1, -1):
        enough = total + upto[k] >= least
        left, total = left[enough], total[enough]
        for t in queries.members(units[k]):
            listed = docs[starts[t] : starts[t + 1]]
            if len(listed) and len(left):
                at = np.minimum(np.searchsorted(listed, left), len(listed) - 1)
                total += np.where(listed[at] == left, impacts[starts[t] + at], 0)
    enough = total >= least
    best.add(total[enough], doc_ids[left[enough]])


def write_index(docs: DataFrame, queries: Queries, path: str) -> None:
    """Write the blocks of an index that serves ``queries``, and set the queries' weights from all documents."""
    spark = docs.sparkSession
    wanted_terms(docs, queries.terms).write.parquet(f"{path}/terms")
    described = spark.read.parquet(f"{path}/terms")
    documents, terms_in_all = described.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = np.zeros(len(queries.terms), np.int64)
    for term, n in described.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():  # a row for each of the queries' terms
        found_in[term] = n
    queries.weigh(documents, found_in)
    shared = spark.sparkContext.broadcast(queries)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (batch.slice(k, BLOCK_DOCS) for batch in batches for k in range(0, batch.num_rows, BLOCK_DOCS)):
            lists = block_lists(pa.Table.from_batches([rows]), shared.value, documents, terms_in_all)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in lists], names=list(LISTS))

    written = described.mapInArrow(blocks, ", ".join(f"{c} binary" for c in LISTS)).write
    written.option("parquet.block.size", ROW_GROUP).parquet(f"{path}/blocks")


def search_index(spark: SparkSession, path: str, queries: Queries, best: int = BEST) -> DataFrame:
    """``query`` (its number), ``doc_id`` and ``score`` of each query's ``best`` documents, with their ``rank``."""
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in shared.value.ids]
        for row in (batch.slice(k, 1) for batch in batches for k in range(batch.num_rows)):
            block = [np.frombuffer(row.column(c)[0].as_buffer(), t) for c, t in LISTS.items()]
            of_terms = np.diff(block[1][: len(shared.value.terms) + 1])
            block[2] = block[2].astype(np.int64)
            block[3] = block[3] * np.repeat(shared.value.weights, of_terms)
            for k, best_so_far in enumerate(found):
                if len(shared.value.units_of[k]):
                    search_block(block, shared.value, k, best_so_far)
        for k, x in enumerate(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x.ids), k)), pa.array(x.ids), pa.array(x.scores)], names=["query", "doc_id", "score"])

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(search, "query bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def ranked_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each row of ``items`` (item_id, text)."""
    spark = docs.sparkSession
    asked = items.where("item_id IS NOT NULL").select("item_id", "text")
    parts = max(1, math.ceil(asked.count() / QUERIES_AT_ONCE))
    results = []
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).toArrow()
        queries, path = Queries(rows.column("item_id").to_pylist(), rows.column("text").combine_chunks()), fresh_path(spark, "lexical-index")
        write_index(docs, queries, path)
        names = spark.createDataFrame(list(enumerate(queries.ids)), spark.createDataFrame([], "query bigint").join(asked.select("item_id")).schema)
        results.append(search_index(spark, path, queries, best).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, results)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
