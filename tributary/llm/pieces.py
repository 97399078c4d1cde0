"""Encode and decode texts with a merge-type (BPE) SentencePiece vocabulary.

A text is cut where no piece of the vocabulary can cross, which leaves words that repeat
often and are encoded once per Python worker. A word is encoded without a merge queue:
Aho-Corasick finds every piece at every position; the longest is tried first; a piece may
follow another only if merging the two pieces' characters again yields just those two; and
positions from which no piece leads on are marked in a bitfield and never tried again. The
result is the one that merging by score gives.

Texts are never cut short. A null text counts as empty. Ids are those of the sentencepiece
library without sampling, with the begin and end ids around them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.textbytes import split_batches
from tributary.session import read_table

SPACE = "▁"
#: Encoded words that a worker adds before it drops those unused since the last time; bounds its memory, not the result.
CACHED_WORDS = 120_000
CACHED_PAIRS = 500_000


def read_vocabulary(model_file: str) -> dict:
    """The pieces of a model file as plain values that can be sent to executors."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.vocab_size())
    return {
        "pieces": [model.id_to_piece(i) for i in ids],
        "scores": [model.get_score(i) for i in ids],
        "plain": [not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids],
        "bytes": {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)},
        "begin": model.bos_id(),
        "end": model.eos_id(),
        "unknown": model.unk_id(),
    }


class PieceCoder(dict):
    """Maps a word, written without its leading space mark, to its ids and its decoded bytes."""

    def __init__(self, vocabulary: dict):
        super().__init__()
        import ahocorasick

        self.pieces, self.scores = vocabulary["pieces"], vocabulary["scores"]
        self.bytes, self.unknown = vocabulary["bytes"], vocabulary["unknown"]
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.ids = {p: i for i, p in enumerate(self.pieces) if vocabulary["plain"][i]}
        self.chars = {p for p in self.ids if len(p) == 1}
        self.automaton = ahocorasick.Automaton()
        # when merging makes a piece, from which two, for the pieces that merging can make
        self.made: dict[str, tuple[float, str, str]] = {}
        for piece, i in self.ids.items():
            last = self.last_merge(piece)
            if last is not None:
                self.automaton.add_word(piece, (i, len(piece) - 1))
                self.made[piece] = (-self.scores[i], *last)
        self.automaton.make_automaton()
        self.size = [len(p) for p in self.pieces]
        # the next shorter piece that a piece begins with; -1 after the shortest
        self.shorter = [-1] * len(self.pieces)
        for piece in self.made:
            starts = (piece[:k] for k in range(len(piece) - 1, 0, -1))
            self.shorter[self.ids[piece]] = next((self.ids[x] for x in starts if x in self.made), -1)
        self.crossing = any(SPACE in p.lstrip(SPACE) for p in self.ids)
        self.fits: dict[tuple[int, int], bool] = {}
        self.older: dict[str, tuple[bytes, bytes]] = {}

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two parts from which merging makes the piece; empty for a character, None if it never does.

        Neighbours of highest score merge first, leftmost on ties.
        """
        parts, last = list(piece), ("", "")
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self.ids.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.scores[i] > best):
                    best, at = self.scores[i], k
            if at < 0:
                return None
            last = parts[at], parts[at + 1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return last

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the two pieces' characters again gives the same two pieces.

        Takes the merges next to the border back, latest first. The pieces don't fit if at
        some point the two neighbours at the border would have merged before the merge
        taken back last; of equal merges, the left one comes first.
        """
        a, b = self.pieces[left], self.pieces[right]
        limit = (float("inf"), 0)
        while True:
            across = self.ids.get(a + b)
            if across is not None and (-self.scores[across], 1) < limit:
                known = False
                break
            if len(a) == len(b) == 1:
                known = True
                break
            when_a = (self.made[a][0], 0) if len(a) > 1 else (float("-inf"), 0)
            when_b = (self.made[b][0], 2) if len(b) > 1 else (float("-inf"), 0)
            if when_a > when_b:
                limit, a = when_a, self.made[a][2]
            else:
                limit, b = when_b, self.made[b][1]
        if len(self.fits) >= CACHED_PAIRS:
            self.fits.clear()
        self.fits[left, right] = known
        return known

    def known(self, text: str) -> list[int]:
        """Ids of a text whose characters are all pieces."""
        longest = [0] * len(text)
        for last, (i, back) in self.automaton.iter(text):
            longest[last - back] = i  # longer pieces end later
        chosen: list[int] = []
        at, dead, piece = 0, 0, longest[0]
        fits, size, shorter = self.fits, self.size, self.shorter
        while True:
            after = at + size[piece]
            if not dead >> after & 1:
                fit = not chosen or fits.get((chosen[-1], piece))
                if fit is None:
                    fit = self.fit(chosen[-1], piece)
                if fit:
                    chosen.append(piece)
                    if after == len(text):
                        return chosen
                    at, piece = after, longest[after]
                    continue
            piece = shorter[piece]
            while piece < 0:  # nothing leads on from here: take back the piece before
                dead |= 1 << at
                before = chosen.pop()
                at -= size[before]
                piece = shorter[before]

    def encoded(self, text: str) -> list[int]:
        """Ids of a text with space marks; characters outside the vocabulary become their bytes."""
        if self.chars.issuperset(text):
            return self.known(text)
        out: list[int] = []
        start = 0
        for k, char in enumerate(text):
            if char not in self.chars:
                out += self.known(text[start:k]) if k > start else []
                out += [self.bytes.get(b, self.unknown) for b in char.encode()]
                start = k + 1
        return out + (self.known(text[start:]) if start < len(text) else [])

    def decoded(self, ids: list[int]) -> bytes:
        """The text that ids stand for, in UTF-8, with every space mark as a space."""
        if self.byte_of.keys().isdisjoint(ids) and self.unknown not in ids:
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ").encode()
        out, pending = [], bytearray()
        for i in [*ids, None]:
            if i in self.byte_of:
                pending.append(self.byte_of[i])
                continue
            if pending:
                out.append(pending.decode(errors="replace"))
                pending.clear()
            if i is not None:
                out.append(" ⁇ " if i == self.unknown else self.pieces[i].replace(SPACE, " "))
        return "".join(out).encode()

    def __missing__(self, word: str) -> tuple[bytes, bytes]:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        out = self.older.get(word)
        if out is None:
            ids = self.encoded(SPACE + word)
            out = array("I", ids).tobytes(), self.decoded(ids)
        self[word] = out
        return out

    def forget(self) -> None:
        """Drop all encoded words and tried pairs."""
        self.clear()
        self.older.clear()
        self.fits.clear()
        pa.default_memory_pool().release_unused()

    def text(self, text: str) -> tuple[bytes, bytes]:
        """Ids as little-endian 32-bit integers, and the decoded text."""
        if not text:
            return b"", b""
        if self.crossing:
            words = [text.replace(" ", SPACE)]
        elif SPACE in text or "  " in text or text[0] == " " or text[-1] == " ":
            marked = SPACE + text.replace(" ", SPACE)
            words = [w[1:] for w in re.findall(f"{SPACE}+[^{SPACE}]*", marked)]
        else:
            words = text.split(" ")
        both = [self[w] for w in words]
        return b"".join([x[0] for x in both]), b"".join([x[1] for x in both])[1:]


_coders: dict[int, PieceCoder] = {}


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", key: str = "doc_id", keep_words: bool = True) -> DataFrame:
    """``key``, ``piece_ids`` (little-endian 32-bit ids with begin and end) and ``decoded`` for every row.

    One row comes back for each row, repeated or null keys included. Other columns of
    ``docs`` are not read, so their names can't clash. With ``keep_words`` a worker keeps the words
    it encoded for its next task, which saves a tenth of the time and holds about 80 MB until the worker ends.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(model_file))
    number = vocabulary.id if hasattr(vocabulary, "id") else id(vocabulary)
    schema = docs.select(F.col(key), F.lit(b"").alias("piece_ids"), F.lit("").alias("decoded")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coders.get(number)
        if coder is None:
            _coders.clear()
            coder = _coders[number] = PieceCoder(vocabulary.value)
        begin, end = (vocabulary.value[x].to_bytes(4, "little") for x in ("begin", "end"))
        for batch in split_batches(batches):
            rows = [coder.text(t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key),
                    pa.array([begin + ids + end for ids, _ in rows], pa.binary()),
                    pa.array([plain for _, plain in rows], pa.binary()).cast(pa.string()),
                ],
                names=[key, "piece_ids", "decoded"],
            )
        if not keep_words:
            coder.forget()

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(encode, schema)


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its number of ids, and digests of the ids and of the text decoded from them."""
    return piece_digests(encode_pieces(read_table(spark, data_dir, "documents"), default_model()))


def piece_digests(encoded: DataFrame) -> DataFrame:
    """``encode_pieces``'s rows with the ids and the decoded text as a count and SHA-256 digests."""
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(piece_ids) div 4 AS bigint)").alias("n_tokens"),
        F.sha2("piece_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
