"""Vectorised hashing of words and substrings over batches of UTF-8 texts.

A batch of texts is one byte buffer with the texts' boundaries. Every function works on
the whole buffer with numpy, so a text is never cut and a word costs a few nanoseconds.
Hashes are 64 bits wide and depend only on the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: The most text bytes handled at once, unless one text alone is longer.
BATCH_BYTES = 1 << 18


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the SplitMix64 finaliser); a bijection."""
    x = x.astype(U64, copy=True)
    x ^= x >> U64(30)
    x *= U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_VALUES = mixed(np.arange(1, 257, dtype=U64))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    out = np.full(max(n, 1), base, dtype=U64)
    out[0] = 1
    return np.multiply.accumulate(out)[:n] if n else out[:0]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts (one more entry for the end).

    A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = texts.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_batches(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most BATCH_BYTES of text each; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(np.searchsorted(ends, before + BATCH_BYTES, side="right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop


def overlapping_parts(text: bytes, inside: np.ndarray, words: int) -> Iterator[bytes]:
    """A long text in parts of about BATCH_BYTES that end between words; each begins with the last ``words`` of the one before."""
    start, end = 0, 0
    while end < len(text) or not end:
        end = min(end + BATCH_BYTES, len(text))
        while end < len(text) and inside[text[end - 1]] and inside[text[end]]:
            end += 1
        yield text[start:end]
        if not text:
            return
        start = end
        for _ in range(words):
            while start > 0 and not inside[text[start - 1]]:
                start -= 1
            while start > 0 and inside[text[start - 1]]:
                start -= 1


def lowered(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, every other byte as it is."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table[data]


class Prefixes:
    """Hashes of any substrings of a buffer, from one running sum over its bytes."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=U64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.inverse = powers(INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of data[start:end] for each pair; equal bytes give equal hashes."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(U64))

    def fixed(self, length: int) -> np.ndarray:
        """The hashes of all substrings of one length, by start."""
        if len(self.sums) <= length:
            return np.zeros(0, U64)
        return mixed((self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.sums) - length] + U64(length))


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every maximal run of bytes for which ``inside`` is true.

    ``inside`` has an entry for each of the 256 byte values. Runs never cross texts.
    """
    word = inside[data]
    before = np.zeros(len(data), bool)
    before[1:] = word[:-1]
    before[bounds[:-1][bounds[:-1] < len(data)]] = False
    starts = np.flatnonzero(word & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = word[1:]
    last = bounds[1:] - 1
    after[last[last >= 0]] = False
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


#: Bytes of words that white space separates: all but space, tab, line feed, vertical tab, form feed, return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False


def hashed_words(texts: pa.Array, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word with A-Z lowered, and where each text's words start (one more entry for the end)."""
    data, bounds = text_buffer(texts)
    data = lowered(data)
    starts, ends, owner = word_spans(data, bounds, inside)
    hashes = Prefixes(data).of(starts, ends)
    return hashes, np.searchsorted(owner, np.arange(len(bounds)))


def combined(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every n neighbouring values, by the first one's place."""
    if len(hashes) < n:
        return np.zeros(0, U64)
    out = np.zeros(len(hashes) - n + 1, U64)
    for k in range(n):
        out = out * U64(BASE) + hashes[k : len(hashes) - n + 1 + k]
    return mixed(out + U64(n))
