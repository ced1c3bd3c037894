"""Token ids from public byte-pair vocabularies, each distinct word encoded once.

Both vocabularies split text into words before they merge characters, so a
word's ids don't depend on its neighbours.  A task keeps the ids of the words it
has met, up to ``REMEMBERED`` of them.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

REMEMBERED = 500_000

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits text, and its one special token.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_SPECIAL = {"<|endoftext|>": 50256}


def tokenizer_folder(folder: str | None = None) -> str:
    """The given folder of vocabulary files, or the one named by ``TOKENIZER_DIR``."""
    return folder or os.environ["TOKENIZER_DIR"]


class Memo(dict):
    """Results of a function by argument; starts anew when full."""

    def __init__(self, function: Callable, limit: int = REMEMBERED):
        super().__init__()
        self.function, self.limit = function, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.function(key)
        return value


def as_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def byte_letters() -> list[str]:
    """The visible character that stands for each byte: itself, or one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordEncoder:
    """The vocabulary with word ends: lower case, white space dropped."""

    # str.split() also splits at these four, which the vocabulary encodes.
    _SEPARATORS = re.compile("[\x1c-\x1f]")
    _BLANK = re.compile("[^\\S\x1c-\x1f]+")
    _MARKS = ".,;:!?#%&*$|"
    _LETTERS = byte_letters()

    def __init__(self, folder: str):
        self._tokenizer = Tokenizer.from_file(os.path.join(folder, WORD_VOCABULARY))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = Memo(self._encode)

    def _encode(self, word: str) -> tuple[bytes, bytes]:
        # Normalising may split a letter into one and a mark, which then are two words.
        plain = "".join(c.lower() for c in unicodedata.normalize("NFC", word))
        letters = plain.rstrip(self._MARKS)
        if letters != plain and letters.isalpha():  # the vocabulary splits letters from other marks
            (ids, text), (more, marks) = self._words[letters], self._words[plain[len(letters) :]]
            return ids + more, text + b" " + marks
        if plain.isalpha():  # a single word for the merges, without the steps before them
            tokens = self._tokenizer.model.tokenize("".join(map(self._LETTERS.__getitem__, plain.encode())))
            return as_bytes([t.id for t in tokens]), " ".join([t.value for t in tokens]).encode()
        encoding = self._tokenizer.encode(word, add_special_tokens=False)
        return as_bytes(encoding.ids), " ".join(map(self._tokenizer.id_to_token, encoding.ids)).encode()

    def words(self, text: str) -> list[str]:
        if self._SEPARATORS.search(text):
            return [word for word in self._BLANK.split(text) if word]
        return text.split()

    def encode(self, words: list[str]) -> tuple[bytes, bytes]:
        """The words' ids and their decoded text (tokens joined by spaces)."""
        parts = list(map(self._words.__getitem__, words))
        return b"".join([ids for ids, _ in parts]), b" ".join([text for _, text in parts if text])


class ByteEncoder:
    """The byte-level vocabulary; a word carries the space before it."""

    # Where white space stands on both sides of a space, the split depends on the whole run.
    _RUN = re.compile(r"\s \s")

    def __init__(self, folder: str):
        with open(os.path.join(folder, BYTE_VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._vocabulary = tiktoken.Encoding(
            "byte-level", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens=BYTE_SPECIAL
        )
        self._spaced = Memo(lambda word: self._plain(" " + word))

    def _plain(self, text: str) -> bytes:
        if "<|" in text:
            return as_bytes(self._vocabulary.encode(text, allowed_special="all"))
        return as_bytes(self._vocabulary.encode_ordinary(text))

    def encode(self, text: str) -> bytes:
        """The text's ids as bytes."""
        if self._RUN.search(text):
            return self._plain(text)
        first, *rest = text.split(" ")
        return self._plain(first) + b"".join(map(self._spaced.__getitem__, rest))
