"""Encoders against the public libraries, and exact round trips through token files."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from tributary.llm.pieces import PieceCoder, default_model, encode_pieces, piece_digests, read_vocabulary
from tributary.llm.subwords import WordIds, default_tokenizer, read_tokenizer
from tributary.llm.token_counts import encoded_lengths, length_quantile, length_totals, totals_at
from tributary.llm.token_files import LaneCoder, read_token_files, scaled_frequencies, write_token_files

# made up for the test: odd white space, marks that stand for spaces, rare characters, long runs
TEXTS = [
    None, "", " ", "  a  b ", "one two\nthree", "▁", "▁▁x y", "tab\tand\r\nbreaks \n next", "naïve 😀 ① \x00 end",
    "It's we'll DON'T", "a" * 3000, "-" * 77 + " " * 40, "<|endoftext|> <s> </s>", "é ́x", "word " * 4000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", b"clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, ids binary").repartition(3)


def test_pieces_equal_the_library_on_random_texts():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    coder = PieceCoder(read_vocabulary(default_model()))
    rng = random.Random(7)
    for _ in range(3000):
        text = "".join(rng.choice("abcdeinorst  ▁\nTHé.,-01") for _ in range(rng.randint(0, 40)))
        ids, decoded = coder.text(text)
        expected = library.encode(text)
        assert np.frombuffer(ids, np.uint32).tolist() == expected, text
        assert decoded.decode() == library.decode(expected), text


def test_piece_rows(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=default_model())

    def expected(doc_id, text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digest = hashlib.sha256(np.array(ids, np.uint32).tobytes()).hexdigest()
        return doc_id, len(ids), digest, hashlib.sha256(library.decode(ids).encode()).hexdigest()

    got = sorted(map(tuple, piece_digests(encode_pieces(docs, default_model())).collect()), key=repr)
    assert got == sorted((expected(r["doc_id"], r["text"]) for r in docs.collect()), key=repr)
    assert encode_pieces(docs.limit(0), default_model()).count() == 0


def test_words_equal_the_library():
    from tokenizers import Tokenizer

    library, words = Tokenizer.from_file(default_tokenizer()), WordIds(read_tokenizer(default_tokenizer()))
    rng = random.Random(3)
    drawn = ["".join(rng.choice("abstTHéÉß×ſK\u0301.,;!'-1 \n") for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    for text in TEXTS + drawn:
        assert np.frombuffer(words.text(text), np.uint32).tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_lanes_round_trip():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.zipf(1.3, 50_000), 40_000).astype(np.uint32)
    coder = LaneCoder(scaled_frequencies(np.bincount(ids)))
    for n in (0, 1, 2047, 2048, 2049, 50_000):
        codes, states = coder.encode(ids[:n])
        assert (coder.decode(codes, states, n) == ids[:n]).all()
    assert len(codes) < 2 * len(ids)
    assert scaled_frequencies(np.array([5])).sum() == scaled_frequencies(np.array([0, 1, 10**12])).sum()


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(default_tokenizer())
    path = os.path.join(str(tmp_path), "tokens")
    write_token_files(docs, path, default_tokenizer())
    got = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == sorted([r["doc_id"] for r in docs.collect()], key=lambda x: (x is not None, x))
    texts, start = dict(enumerate(TEXTS)) | {None: "no id"}, 0
    for r in got:
        ids = np.array(library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2], np.uint32)
        assert r["start"] == start and zlib.crc32(r["ids"]) == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_empty_token_files(spark, docs, tmp_path):
    path = os.path.join(str(tmp_path), "none")
    write_token_files(docs.limit(0), path, default_tokenizer())
    assert read_token_files(spark, path).collect() == []


def test_length_totals(spark, docs):
    lengths = [r["length"] for r in encoded_lengths(docs, default_tokenizer()).collect()]
    totals = length_totals(encoded_lengths(docs, default_tokenizer()))
    rows = {r["length"]: r for r in totals.collect()}
    assert set(rows) == set(lengths)
    for limit, r in rows.items():
        assert r["tokens"] == sum(lengths) and r["n_docs"] == lengths.count(limit)
        assert r["tokens_truncated"] == sum(min(x, limit) for x in lengths)
        assert r["n_longer"] == sum(x > limit for x in lengths)
    assert length_quantile(totals, 0.5).collect()[0][0] == sorted(lengths)[(len(lengths) - 1) // 2]
    assert length_totals(encoded_lengths(docs.limit(0), default_tokenizer())).count() == 0


def test_totals_at_any_limit(spark):
    lengths = [3, 3, 10, 700, 5000]
    totals = length_totals(spark.createDataFrame([(x,) for x in lengths], "length bigint"))
    limits = [0, 2, 3, 512, 2048, 4096, 5000, 10**6]
    got = {r["limit"]: r for r in totals_at(totals, limits + [512]).collect()}
    assert sorted(got) == limits
    for limit, r in got.items():
        longer = sum(x > limit for x in lengths)
        assert tuple(r)[1:4] == (longer, sum(lengths), sum(min(x, limit) for x in lengths))
        assert r["share_within"] == 1 - longer / len(lengths)
    assert totals_at(totals, []).count() == totals_at(totals.limit(0), limits).count() == 0
