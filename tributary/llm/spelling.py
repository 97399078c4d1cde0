"""Group the spelling variants of a corpus's words: pairs that one inserted, deleted or replaced letter turns into each other.

Comparing all words with each other is out of the question, and so is shuffling every possible edit.
Instead, the vocabulary is packed into Bloom filters, one for each word length, which every task
receives. A task generates the edits of its words as hashes and probes the filter of the edit's length.
Only the few that it lets through are written out as words and joined with the vocabulary, which
removes the filter's false positives. The result is exact whatever the filter's error.

Each pair is found once: a shorter neighbour by deleting a letter of the longer word, one of equal length
by replacing a letter with a smaller one. The filters take at most ``MOST_BLOCKS`` blocks of 64 bits. A
vocabulary beyond that fills them more, which lets more edits through to the join.

Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z lowered. A null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.textbytes import BASE, INVERSE, mixed, powers
from tributary.session import fresh_path, read_table

LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word's form is a neighbour at least this many times as frequent.
TIMES_AS_FREQUENT = 5
#: Words for each block of 64 bits, the most blocks of all filters together (128 MB), and bits set for a word.
BLOCK_WORDS, MOST_BLOCKS, WORD_BITS = 2, 1 << 24, 4
#: Edits probed at once, and words of a probing task.
PROBES, TASK_WORDS = 1 << 20, 1 << 15

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint32)


def misspelt_now_and_then(run: str = "run", doc_id: str = "doc_id", one_in: int = 199) -> str:
    """SQL for a run that lost one letter if a hash of it and its document says so; this plants variants to find."""
    h = f"crc32(cast(concat(cast({doc_id} AS string), ':', {run}) AS binary))"
    at = f"cast({h} % length({run}) AS int)"
    return f"if({h} % {one_in} = 0, concat(left({run}, {at}), substr({run}, {at} + 2)), {run})"


def vocabulary(docs: DataFrame, word: str = "run", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts, for words of enough letters and occurrences.

    ``word`` is SQL over ``run`` (a lowered run of letters) and the columns of ``docs``; it must not be longer than the run.
    """
    # a run that is too short can't become a word, so it isn't even listed
    found = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    runs = docs.select("doc_id", F.explode(found).alias("run")).withColumn("run", F.translate("run", CAPITALS, CAPITALS.lower()))
    words = runs.select(F.expr(word).alias("word")).where(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Letters:
    """Words of one length as a matrix of letters, with sums from which the hash of any edit follows."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
        self.length = self.codes.shape[1]
        self.power, self.inverse = powers(BASE, self.length + 1), np.uint64(INVERSE)
        self.sums = np.zeros((len(words), self.length + 1), np.uint64)
        np.cumsum(mixed(self.codes) * self.power[:-1], axis=1, out=self.sums[:, 1:])

    def hashes(self) -> np.ndarray:
        return mixed(self.sums[:, -1])

    def without(self, at: int) -> np.ndarray:
        """Hashes of the words without the letter at a place."""
        return mixed(self.sums[:, at] + (self.sums[:, -1] - self.sums[:, at + 1]) * self.inverse)

    def replaced(self, at: int, letter: np.uint32) -> np.ndarray:
        """Hashes of the words with another letter at a place."""
        return mixed(self.sums[:, -1] + (mixed(np.array([letter])) - mixed(self.codes[:, at])) * self.power[at])


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """Each length and the numbers of the words that have it."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(sizes):
        yield int(length), np.flatnonzero(sizes == length)


def places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and the bits that it sets there."""
    bits = np.zeros(len(hashes), np.uint64)
    for k in range(WORD_BITS):
        bits |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits


def length_filters(words: DataFrame) -> dict[int, np.ndarray]:
    """A blocked Bloom filter for each length that occurs in ``words`` (word)."""
    counts = {r["length"]: r["n"] for r in words.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    per_block = max(BLOCK_WORDS, sum(counts.values()) / MOST_BLOCKS)
    size = {length: max(1, int(n / per_block)) for length, n in counts.items()}

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("word").to_pylist()
            for length, at in by_length(found):
                block, bits = places(Letters([found[k] for k in at]).hashes(), size[length])
                columns = [pa.array(np.full(len(at), length)), pa.array(block), pa.array(bits.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["length", "block", "bits"])

    filled = words.select("word").mapInArrow(fill, "length bigint, block bigint, bits bigint")
    rows = filled.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toArrow()  # at most MOST_BLOCKS rows
    length, block, bits = (rows.column(c).to_numpy() for c in ("length", "block", "bits"))
    out = {k: np.zeros(n, np.uint64) for k, n in size.items()}
    for k, blocks in out.items():
        blocks[block[length == k]] = bits[length == k].view(np.uint64)
    return out


def near_pairs(words: DataFrame) -> DataFrame:
    """Each pair of words one edit apart, once, as ``a``, ``n_a``, ``b`` and ``n_b``. ``words`` has different words and their ``n``."""
    filters = words.sparkSession.sparkContext.broadcast(length_filters(words))

    def let_through(hashes: np.ndarray, blocks: np.ndarray | None) -> np.ndarray:
        if blocks is None:
            return np.zeros(0, np.int64)
        block, bits = places(hashes, len(blocks))
        return np.flatnonzero(blocks[block] & bits == bits)

    def edits(words: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
        """Numbers of words and an edit of each that may be in the vocabulary."""
        letters = Letters(words)
        same, shorter = filters.value.get(letters.length), filters.value.get(letters.length - 1)
        for at in range(letters.length):
            # of equal letters in a row, deleting any gives the same word
            hits = let_through(letters.without(at), shorter)
            hits = hits[letters.codes[hits, at] != letters.codes[hits, at - 1]] if at else hits
            yield hits, [words[k][:at] + words[k][at + 1 :] for k in hits]
            for letter in ALPHABET[ALPHABET < letters.codes[:, at].max(initial=0)]:
                larger = np.flatnonzero(letters.codes[:, at] > letter)
                hits = larger[let_through(letters.replaced(at, letter)[larger], same)]
                yield hits, [words[k][:at] + chr(letter) + words[k][at + 1 :] for k in hits]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            for length, same_length in by_length(found):
                step = max(1, PROBES // length)
                for at in (same_length[k : k + step] for k in range(0, len(same_length), step)):
                    for hits, others in edits([found[k] for k in at]):
                        if len(hits):
                            columns = [pa.array([found[k] for k in at[hits]]), pa.array(n[at[hits]]), pa.array(others)]
                            yield pa.RecordBatch.from_arrays(columns, names=["a", "n_a", "b"])

    dealt = words.select("word", "n").repartition(1 + words.count() // TASK_WORDS, "word")
    maybe = dealt.mapInArrow(probe, "a string, n_a bigint, b string")
    return maybe.join(words.select(F.col("word").alias("b"), F.col("n").alias("n_b")), "b")


def spelling_groups(words: DataFrame, times_as_frequent: int = TIMES_AS_FREQUENT) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of ``words`` (word, n).

    ``form`` is the most frequent word one edit away, the first by code points on ties, if it is frequent enough; ``root``
    is where following forms ends. ``n_near`` counts all words one edit away.
    """
    spark, path = words.sparkSession, fresh_path(words.sparkSession, "spelling")
    words.select("word", "n").write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    pairs = near_pairs(words)
    directions = "inline(array(struct(a AS word, struct(-n_b AS n, b AS form) AS near), struct(b AS word, struct(-n_a AS n, a AS form) AS near)))"
    nearest = pairs.select(F.expr(directions)).groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    frequent = -F.col("near.n") >= times_as_frequent * F.col("n")
    words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("near.form")).alias("form"), F.when(frequent, -F.col("near.n")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")

    # every round follows twice as many forms; counts grow with each form, so chains are short
    forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")).write.parquet(f"{path}/roots-0")
    level, roots = 0, spark.read.parquet(f"{path}/roots-0")
    while not roots.join(roots.select(F.col("word").alias("root")), "root", "left_semi").isEmpty():
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        level += 1
        roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).write.parquet(f"{path}/roots-{level}")
        roots = spark.read.parquet(f"{path}/roots-{level}")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spelling variants among all words of the documents, some of which lost a letter beforehand."""
    return spelling_groups(vocabulary(read_table(spark, data_dir, "documents"), misspelt_now_and_then()))
