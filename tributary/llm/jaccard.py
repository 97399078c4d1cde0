"""Link documents whose sets of word n-grams are similar, and find the groups they form.

A document is the set of its n-grams, a row of a sparse incidence matrix. Two documents link
when the Jaccard similarity of their sets reaches a percentage, and the join is exact:

1. N-grams get one order for all documents, in which frequent ones come last. A sketch of
   fixed size counts them; its errors change the order, never the result.
2. Linked sets must share one of their first n-grams in that order; how many count as first
   follows from the set's size. Documents are listed under those n-grams.
3. Within a list, pairs whose difference is too large for their sizes are discarded. Parity
   bits of the sets give a lower bound on it. What remains falls apart into small groups.
4. In each group, products of blocks of the incidence matrix give the overlaps, which decide.

Documents with equal sets are one row of the matrix. Lists and groups larger than a block are
split into pairs of blocks, each a task of its own that returns a spanning forest of its
links, so no task holds an unbounded group and no step writes out all pairs of one.

Words are runs of bytes other than ASCII white space, with A-Z lowered. A text with fewer than n
words is one n-gram; a null text or one without words has an empty set and links with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import components, forest
from tributary.llm.sketches import with_mark
from tributary.llm.textbytes import combined, hashed_words, mixed, split_batches
from tributary.session import fresh_path, read_table

WORDS, PERCENT = 5, 80
#: Counters of the frequency sketch, as a power of 2; 4 bytes each.
SKETCH_BITS = 20
#: Documents in a block of a list or group.
BLOCK = 1024
#: Most parity bits of a set; a set has about as many bits as n-grams up to this.
PARITY_BITS = 2048
#: About how many n-grams of a group are compared at once.
RANGE_GRAMS = 1 << 17
#: About how many pairs of a group are judged at once.
STRIPE = 1 << 18
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """What runs in this context hands texts to Python in batches of a few MB, which executors hold outside their heap."""
    before = spark.conf.get(ARROW_ROWS)
    spark.conf.set(ARROW_ROWS, str(min(rows, int(before)) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(ARROW_ROWS, before)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The different n-gram hashes of each text, ascending, and where each text's begin (one more entry for the end)."""
    words, bounds = hashed_words(texts)
    count = np.diff(bounds)
    owner = np.repeat(np.arange(len(count)), count)
    grams = combined(words, n)
    inside = owner[: len(grams)] == owner[n - 1 :] if len(grams) else np.zeros(0, bool)
    values, owners = [grams[inside]], [owner[: len(grams)][inside]]
    for short in range(1, n):
        texts_of = np.flatnonzero(count == short)
        if len(texts_of):
            values.append(combined(words, short)[bounds[texts_of]])
            owners.append(texts_of)
    value, own = np.concatenate(values), np.concatenate(owners)
    order = np.lexsort((value, own))
    value, own = value[order], own[order]
    new = np.ones(len(own), bool)
    new[1:] = (value[1:] != value[:-1]) | (own[1:] != own[:-1])
    value, own = value[new], own[new]
    return value, np.searchsorted(own, np.arange(len(count) + 1))


def set_names(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, the same for equal sets."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(values + np.uint64(99)), dtype=np.uint64)])
    return mixed(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).astype(np.int64)


def least_overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """The fewest n-grams that a set of this size shares with any set it links with."""
    return -(-percent * size // 100)


def frequency_sketch(docs: DataFrame, n: int) -> np.ndarray:
    """How many documents have an n-gram of each of 2 ** SKETCH_BITS hash values."""
    chunk = 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for batch in split_batches(batches):
            values, _ = ngram_sets(batch.column("text"), n)
            total += np.bincount((values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=len(total))
        if total.any():
            parts = total.astype(np.uint32).reshape(-1, chunk)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(parts))), pa.array([p.tobytes() for p in parts])], names=["part", "counts"])

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in rows:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([s.tobytes() for s in sums.values()])], names=["part", "counts"])

    schema = "part bigint, counts binary"
    total = np.zeros((1 << SKETCH_BITS) // chunk * chunk, np.int64).reshape(-1, chunk)
    for row in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        total[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return total.ravel()


def in_blocks(members: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """``members`` once for each pair of blocks it belongs to, as ``low`` and ``high`` beside ``key``.

    ``sizes`` has the number ``n`` of members of each key. Up to BLOCK members are one block.
    """
    blocks = members.join(sizes, key).withColumn("_blocks", F.ceil(F.col("n") / BLOCK)).drop("n")
    own = blocks.withColumn("_own", F.pmod(F.xxhash64("node"), F.col("_blocks")))
    other = own.withColumn("_other", F.explode(F.expr("sequence(0L, _blocks - 1)")))
    return other.select(
        "*", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high")
    ).drop("_blocks", "_own", "_other")


def linked_within(rows: DataFrame, key: str, payload: str, link: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Edges a-b of a spanning forest of the links that ``link`` finds among rows of one key and pair of blocks.

    ``link`` gets whole groups, sorted, and where they begin; it returns the row numbers of linked pairs.
    ``payload`` is the column that it compares.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def edges(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            nodes = table.column("node").to_numpy()
            root = forest(*link(table, starts), len(nodes))
            moved = np.flatnonzero(root != np.arange(len(nodes)))
            return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])

        for batch in split_batches(batches, payload):
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            if not len(table):
                continue
            groups = np.stack([table.column(c).to_numpy() for c in (key, "low", "high")])
            starts = np.flatnonzero(np.concatenate([[True], (groups[:, 1:] != groups[:, :-1]).any(axis=0)]))
            held = table.slice(starts[-1])  # the last group may go on in the next batch
            if starts[-1]:
                yield edges(table.slice(0, starts[-1]), starts[:-1])
        if held is not None and len(held):
            yield edges(held, np.zeros(1, np.int64))

    ordered = rows.repartition(key, "low", "high").sortWithinPartitions(key, "low", "high")
    return ordered.mapInArrow(search, "a bigint, b bigint").where("a <> b").distinct()


def parity_bits(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """For each set, whether an odd number of its n-grams falls to each bit.

    Where the bits of two sets differ, at least one n-gram is in one set only.
    """
    out = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        bits = min(PARITY_BITS, max(64, 1 << int(b - a).bit_length()))
        counts = np.bincount((values[a:b] & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
        out.append(np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes())
    return out


def maybe_linked(percent: int) -> Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Pairs of a list whose sizes and parity bits allow a link."""

    def link(table: pa.Table, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size = table.column("size").to_numpy()
        parity = table.column("parity").to_pylist()
        width = np.array([len(p) for p in parity])
        bits = np.zeros((len(parity), width.max()), np.uint8)
        for w in np.unique(width):
            at = np.flatnonzero(width == w)
            bits[at, :w] = np.frombuffer(b"".join(parity[k] for k in at), np.uint8).reshape(-1, w)
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(size))))
        lefts, rights = [], []
        for gap in range(1, int(np.diff(np.append(starts, len(size))).max())):
            a = np.flatnonzero(group[:-gap] == group[gap:])
            b = a + gap
            allowed = (100 - percent) * (size[a] + size[b]) // (100 + percent)
            near = np.abs(size[a] - size[b]) <= allowed
            a, b, allowed = a[near], b[near], allowed[near]
            # wider bits fold onto narrower ones and stay parities
            narrow = np.minimum(width[a], width[b])
            differ = np.zeros(len(a), np.int64)
            for w in np.unique(narrow):
                at = np.flatnonzero(narrow == w)
                folded = [np.bitwise_xor.reduce(bits[x[at]].reshape(len(at), -1, w), axis=1) for x in (a, b)]
                differ[at] = np.bitwise_count(folded[0] ^ folded[1]).sum(axis=1)
            lefts.append(a[differ <= allowed])
            rights.append(b[differ <= allowed])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *lefts]), np.concatenate([none, *rights])

    return link


def overlaps(group: list[np.ndarray]) -> np.ndarray:
    """How many n-grams each set shares with itself and with those after it; what is below the diagonal has no meaning."""
    n = len(group)
    overlap = np.zeros((n, n), np.float32)
    step, stripe = max(1, 4 * STRIPE // n), max(1, STRIPE // n)
    # sets are ascending, so ranges of hashes cut all of them into parts that fit in memory
    parts = max(1, -(-sum(map(len, group)) // RANGE_GRAMS))
    edges = np.array([k * (1 << 64) // parts for k in range(1, parts)], np.uint64)
    cuts = np.stack([np.concatenate([[0], np.searchsorted(s, edges), [len(s)]]) for s in group])
    for low, high in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        row = np.repeat(np.arange(n), high - low)
        grams = np.concatenate([s[i:j] for s, i, j in zip(group, low, high, strict=True)])
        _, column, documents = np.unique(grams, return_inverse=True, return_counts=True)
        shared = documents[column] > 1  # other columns add nothing to a product of two rows
        row, column = row[shared], (np.cumsum(documents > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            i, j = np.searchsorted(column, [start, start + step])
            block = np.zeros((n, min(step, int(column[-1]) + 1 - start)), np.float32)
            block[row[i:j], column[i:j] - start] = 1
            for top in range(0, n, stripe):
                overlap[top : top + stripe, top:] += block[top : top + stripe] @ block[top:].T
    return overlap


def really_linked(percent: int, spanning: bool = False) -> Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Pairs of a group whose overlap, a product of incidence rows, reaches the bound that their sizes set.

    With ``spanning``, only pairs that connect the same rows as all of them: a large group of near
    copies has millions of links.
    """

    def link(table: pa.Table, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("grams")]
        lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for first, after in zip(starts, np.append(starts[1:], len(sets)), strict=True):
            size = np.array([len(s) for s in sets[first:after]])
            overlap, stripe = overlaps(sets[first:after]), max(1, STRIPE // len(size))
            for top in range(0, len(size), stripe):
                both = np.rint(overlap[top : top + stripe]).astype(np.int64)
                enough = both * (100 + percent) >= percent * (size[top : top + stripe, None] + size[None, :])
                a, b = np.nonzero(np.triu(enough, top + 1))
                a += top
                if spanning:
                    root = forest(a, b, len(size))
                    a = np.flatnonzero(root != np.arange(len(size)))
                    b = root[a]
                lefts.append(a + first)
                rights.append(b + first)
        return np.concatenate(lefts), np.concatenate(rights)

    return link


def linked_texts(words: int, percent: int) -> Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Pairs that connect the texts of a group whose n-grams ``really_linked`` links."""
    linked = really_linked(percent, spanning=True)

    def grams(batch: pa.RecordBatch) -> pa.Array:
        values, bounds = ngram_sets(batch.column("text"), words)
        return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.large_binary())

    def link(table: pa.Table, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return linked(pa.table({"grams": pa.chunked_array([grams(b) for b in split_batches(table.to_batches())])}), starts)

    return link


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest id that links lead to, the document's own included. Rows
    without an id take part; only a component without any id has a null one.
    """
    with small_batches(docs.sparkSession):
        return _grouped_documents(docs, words, percent)


def _grouped_documents(docs: DataFrame, words: int, percent: int) -> DataFrame:
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "similar-documents")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("page"))
    # frequent n-grams stand out above the usual count of a sketch value; below that, any order does
    sketch = frequency_sketch(docs, words)
    usual = max(float(np.median(sketch)), 1.0)
    rank = spark.sparkContext.broadcast(np.log2(np.maximum(sketch - usual, 1)).astype(np.uint8))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            values, bounds = ngram_sets(batch.column("text"), words)
            size = np.diff(bounds)
            owner = np.repeat(np.arange(len(size)), size)
            order = np.lexsort((values, rank.value[(values >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)], owner))
            place = np.arange(len(values)) - bounds[owner]
            first = place < (size - least_overlap(size, percent) + 1)[owner]
            ends = np.concatenate([[0], np.cumsum(np.bincount(owner[first], minlength=len(size)))]).astype(np.int32)
            columns = [
                batch.column("doc_id"), batch.column("page"), pa.array(set_names(values, bounds)), pa.array(size), pa.array(parity_bits(values, bounds), pa.binary()),
                pa.ListArray.from_arrays(ends, values[order][first].astype(np.int64)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "page", "node", "size", "parity", "first"])

    schema = "doc_id bigint, page bigint, node bigint, size bigint, parity binary, first array<bigint>"
    docs.mapInArrow(describe, schema).write.parquet(f"{path}/documents")
    described = spark.read.parquet(f"{path}/documents")

    # one row for each set, however many documents have it
    described.where("size > 0").select("node", "size", "parity", "first").dropDuplicates(["node"]).write.parquet(f"{path}/sets")
    sets = spark.read.parquet(f"{path}/sets")
    listed = sets.select("node", F.explode("first").alias("gram"))
    lists = listed.groupBy("gram").agg(F.count("*").alias("n"), F.expr("bit_xor(xxhash64(node))").alias("members")).where("n > 1")
    # near copies meet in many lists; of lists with the same members one is enough
    lists = lists.groupBy("n", "members").agg(F.min("gram").alias("gram")).select("gram", "n")
    candidates = in_blocks(listed, lists, "gram").join(sets.select("node", "size", "parity"), "node")
    groups = components(linked_within(candidates, "gram", "parity", maybe_linked(percent)))
    groups.write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    # one text stands for each set, and only the sets in groups are fetched; n-grams would take more room than texts
    sizes = groups.groupBy("component").agg(F.count("*").alias("n"))
    chosen = described.join(groups, "node").groupBy("node", "component").agg(F.min("page").alias("page"))
    in_blocks(chosen, sizes, "component").write.parquet(f"{path}/chosen")
    chosen = spark.read.parquet(f"{path}/chosen")
    texts = with_mark(docs.select("page", "text"), chosen, "page").where("marked").select("page", "text").dropDuplicates(["page"])
    members = texts.join(chosen, "page").select("node", "component", "low", "high", "text")
    linked = components(linked_within(members, "component", "text", linked_texts(words, percent)))

    grouped = described.select("doc_id", "size", "node").join(linked, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # an empty set links with nothing, not even with another empty one
    with_words = grouped.where("size > 0").join(smallest, "component")
    return with_words.select("doc_id", F.col("size").alias("n_shingles"), "component_id").union(
        grouped.where("size = 0").select("doc_id", "size", "doc_id")
    )


def drop_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One document, the one with the smallest id, of each group of similar ones, with all its columns.

    Documents without words stay, and so do rows without an id. Of rows with the same id
    and text one stays. Columns may have any names.
    """
    spark, path = docs.sparkSession, fresh_path(docs.sparkSession, "similar-groups")
    similar_documents(docs, words, percent).where("doc_id IS NOT NULL").write.parquet(path)
    groups = spark.read.parquet(path)
    several = groups.groupBy("component_id").agg(F.count("*").alias("n")).where("n > 1")
    members = groups.join(several, "component_id").select("doc_id", "component_id")
    kept = members.where("doc_id = component_id").select("doc_id")
    gone = members.join(kept, "doc_id", "left_anti").select(F.col("doc_id").alias("gone")).distinct()

    # most documents are alone in their group and stay where they are
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    named = with_mark(docs.select(row, F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("page")), members, "doc_id")
    first = named.where("marked").join(gone, F.col("doc_id") == F.col("gone"), "left_anti").dropDuplicates(["doc_id", "page"])
    return first.select("row").union(named.where("NOT marked").select("row")).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 90 % of their three-word sequences."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
