"""Write token ids as entropy-coded files and read them back in parallel.

The file format is a Parquet dataset of blocks. A block holds the ids of neighbouring
documents, coded by a static range asymmetric numeral system: one table of frequencies,
counted over the whole corpus, serves all blocks. Each block's ids are dealt to interleaved
lanes that share nothing, so numpy codes a lane each in one step and any block can be
decoded alone. Every row also keeps the place of its first id in the corpus (a checkpoint
from which a reader can start), the documents' ids and lengths, and a checksum of the ids.

``frequencies`` beside the blocks has the table. Order is by document id, nulls first; rows
with the same id are ordered by a hash of their encoded text. A null or empty text has only the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.subwords import default_tokenizer, read_tokenizer, word_ids
from tributary.llm.textbytes import split_batches
from tributary.session import fresh_path, read_table

#: Frequencies sum to 2 ** SCALE_BITS.
SCALE_BITS = 22
LANES = 2048
#: Ids in a block, unless one document alone has more.
BLOCK_IDS = 1 << 20
END_ID = 2
LOW = np.uint64(1 << 31)
SCALE = np.uint64(SCALE_BITS)

BLOCK_SCHEMA = (
    "part int, block int, first_id bigint, doc_ids array<bigint>, lengths array<bigint>, "
    "codes binary, states binary, checksum bigint"
)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts as integers that sum to 2 ** SCALE_BITS; every id that occurs keeps at least one."""
    total, target = int(counts.sum()), 1 << SCALE_BITS
    seen = counts > 0
    if seen.sum() > target:
        raise ValueError("more different ids than the frequency table can hold")
    out = np.where(seen, np.maximum(counts.astype(np.float64) / max(total, 1) * target, 1), 0).astype(np.int64)
    order = np.argsort(-out, kind="stable")
    while (excess := int(out.sum()) - target) and total:
        if excess < 0:
            out[order[0]] -= excess
        else:
            room = out[order] - 1
            taken = np.minimum(np.maximum(room, 0), np.maximum(excess - (np.cumsum(room.clip(0)) - room.clip(0)), 0))
            out[order] -= taken
    return out


class LaneCoder:
    """Codes arrays of ids with one frequency table, LANES ids at a step."""

    def __init__(self, frequencies: np.ndarray):
        self.f = frequencies.astype(np.uint64)
        self.start = np.concatenate([[0], np.cumsum(self.f)[:-1]]).astype(np.uint64)
        self.slots: np.ndarray | None = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """32-bit words in the order in which decoding takes them, and the lanes' last states."""
        state = np.full(LANES, LOW, np.uint64)
        words = []
        for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if len(ids) else ():
            step = ids[at : at + LANES]
            f, x = self.f[step], state[: len(step)]
            full = x >= (f << np.uint64(63 - SCALE_BITS))
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            q = x // f
            state[: len(step)] = (q << SCALE) + (x - q * f) + self.start[step]
        return b"".join(w.tobytes() for w in reversed(words)), state.tobytes()

    def decode(self, codes: bytes, states: bytes, n: int) -> np.ndarray:
        if self.slots is None:
            self.slots = np.repeat(np.arange(len(self.f), dtype=np.uint32), self.f.astype(np.int64))
        words, state = np.frombuffer(codes, np.uint32), np.frombuffer(states, np.uint64).copy()
        out, at, mask = np.empty(n, np.uint32), 0, np.uint64((1 << SCALE_BITS) - 1)
        for k in range(0, n, LANES):
            x = state[: min(LANES, n - k)]
            slot = x & mask
            ids = self.slots[slot]
            out[k : k + len(x)] = ids
            x = self.f[ids] * (x >> SCALE) + slot - self.start[ids]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << np.uint64(32) | words[at : at + len(low)]
            at += len(low)
            state[: len(x)] = x
        return out


def narrow(ids: np.ndarray) -> bytes:
    return ids.astype(np.uint16).tobytes() if not len(ids) or ids.max() < 1 << 16 else b"\0" + ids.tobytes()


def widened(data: bytes) -> np.ndarray:
    return np.frombuffer(data[1:], np.uint32) if len(data) % 2 else np.frombuffer(data, np.uint16).astype(np.uint32)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> None:
    """Encode ``text`` of every row and write the blocks and their frequency table under ``path``.

    The encoded texts are kept beside them (``path``/encoded) so that they are encoded once;
    both later passes read that table.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in split_batches(batches):
            ids = [np.frombuffer(encoder.text(t) + end, np.uint32) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([narrow(x) for x in ids], pa.binary())], names=["doc_id", "ids"]
            )

    plain = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    encoded_path = f"{path}/encoded"
    plain.mapInArrow(encode, "doc_id bigint, ids binary").write.parquet(encoded_path)
    encoded = spark.read.parquet(encoded_path)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in split_batches(batches, "ids"):
            ids = np.concatenate([widened(data) for data in batch.column("ids").to_pylist()])
            found = np.bincount(ids, minlength=len(total))  # as long as the vocabulary, so not for each text
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["id", "n"])

    encoded.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).write.parquet(
        f"{path}/frequencies"
    )
    coder = spark.sparkContext.broadcast(LaneCoder(read_frequencies(spark, path)))

    # one task per range of ids; ranges are even because every document is one row
    ordered = encoded.repartitionByRange(F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")).sortWithinPartitions(
        F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")
    )

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, held, n = [], [], 0

        def coded() -> pa.RecordBatch:
            ids = np.concatenate(held)
            codes, states = coder.value.encode(ids)
            row = {
                "part": part, "block": block, "first_id": first, "doc_ids": doc_ids, "lengths": [len(x) for x in held],
                "codes": codes, "states": states, "checksum": zlib.crc32(ids.tobytes()),
            }
            return pa.RecordBatch.from_pylist([row], schema=block_arrow_schema())

        for batch in batches:
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), batch.column("ids"), strict=True):
                ids = widened(data.as_py())
                if held and n + len(ids) > BLOCK_IDS:
                    yield coded()
                    block, first, doc_ids, held, n = block + 1, first + n, [], [], 0
                doc_ids.append(doc_id)
                held.append(ids)
                n += len(ids)
        if held:
            yield coded()

    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


def block_arrow_schema() -> pa.Schema:
    longs = pa.list_(pa.int64())
    return pa.schema(
        [("part", pa.int32()), ("block", pa.int32()), ("first_id", pa.int64()), ("doc_ids", longs), ("lengths", longs),
         ("codes", pa.binary()), ("states", pa.binary()), ("checksum", pa.int64())]
    )


def read_frequencies(spark: SparkSession, path: str) -> np.ndarray:
    """The shared table of scaled frequencies; at most one row for each id of the vocabulary."""
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return scaled_frequencies(counts)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit) from the files.

    A block whose ids don't match its checksum raises an error.
    """
    coder = spark.sparkContext.broadcast(LaneCoder(read_frequencies(spark, path)))
    blocks = spark.read.parquet(f"{path}/blocks")
    # one row per file part: where its first id stands in the corpus
    sizes = blocks.groupBy("part").agg(F.sum(F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")).alias("n")).collect()
    before, total = {}, 0
    for row in sorted(sizes, key=lambda r: r["part"]):
        before[row["part"]] = total
        total += row["n"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for k in range(batch.num_rows) for r in batch.slice(k, 1).to_pylist()):
                lengths = np.array(row["lengths"], np.int64)
                ids = coder.value.decode(row["codes"], row["states"], int(lengths.sum()))
                if zlib.crc32(ids.tobytes()) != row["checksum"]:
                    raise ValueError(f"block {row['part']}/{row['block']} is damaged")
                ends = np.cumsum(lengths)
                data = [ids[e - n : e].tobytes() for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(before[row["part"]] + row["first_id"] + ends - lengths),
                        pa.array(data, pa.binary()),
                    ],
                    names=["doc_id", "start", "ids"],
                )

    return blocks.mapInArrow(decode, "doc_id bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place, length and checksum."""
    path = fresh_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        F.expr("cast(octet_length(ids) div 4 AS bigint)").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
