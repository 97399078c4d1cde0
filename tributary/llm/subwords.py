"""Encode texts with a tokenizers vocabulary that drops white space, one word at a time.

Such a vocabulary never joins what white space separates, so texts are cut at spaces and
line feeds and each different word is encoded once per Python worker. Nothing is cut short.

Most words are Latin letters, perhaps with signs before or behind them. If the vocabulary keeps letters
together and signs apart, these go straight to its merges, without the patterns that
split other words.
"""

from __future__ import annotations

import os
import re
from array import array

#: Encoded words that a worker adds before it drops those unused since the last time; bounds its memory, not the result.
CACHED_WORDS = 400_000
LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Signs that stand apart from letters: neither apostrophes nor parts of special tokens.
SIGNS = '.,;:!?$&*%#()[]{}"/+=~@^'


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_tokenizer(tokenizer_file: str) -> str:
    """The tokenizer as text, small enough to send to every executor."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


class WordIds(dict):
    """Maps a word to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.seen_as = {ord(c): "".join(self.pieces(c)) for c in map(chr, range(256)) if LETTERS.fullmatch(c)}
        self.plain = self.pieces(f"{SIGNS}Aé{SIGNS}") == [SIGNS, "Aé".translate(self.seen_as), SIGNS]
        self.older: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """What the vocabulary's merges get to see of a text."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        if normalizer is None or splitter is None:
            return [text]
        return [piece for piece, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text))]

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        out = self.older.get(word)
        if out is None:
            out = self.encoded(word)
        self[word] = out
        return out

    def encoded(self, word: str) -> bytes:
        letters = word.strip(SIGNS)
        if not (self.plain and LETTERS.fullmatch(letters)):
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if letters == word:
            return array("I", [token.id for token in self.model.tokenize(word.translate(self.seen_as))]).tobytes()
        at = word.index(letters)
        return self[word[:at]] + self[letters] + self[word[at + len(letters) :]]

    def text(self, text: str | None) -> bytes:
        """The ids of a whole text; none for a null or empty one."""
        return b"".join([self[w] for w in (text or "").replace("\n", " ").split(" ")])


_encoders: dict[int, WordIds] = {}


def word_ids(shared) -> WordIds:
    """This worker's encoder for a broadcast tokenizer, made at its first use."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordIds(shared.value)
    return _encoders[key]
