"""Word and shingle hashes of many texts at once.

Words are runs of anything but ASCII white space.  All hashes depend on the
bytes alone, so every task computes the same ones.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_RNG = np.random.default_rng(20)
_LETTERS = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACES = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor`` modulo 2^64."""
    if len(_powers.get(factor, ())) < n:
        factors = np.full(max(n, 1 << 16), factor, np.uint64)
        factors[0] = 1
        _powers[factor] = np.cumprod(factors)
    return _powers[factor][:n]


def mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def not_blank(data: np.ndarray) -> np.ndarray:
    return ~((data == 32) | ((data >= 9) & (data <= 13)))


def word_spans(
    texts: list[bytes], inside: Callable[[np.ndarray], np.ndarray] = not_blank
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, one behind the other with a line feed after each, and their words.

    A word is a run of bytes for which ``inside`` holds; it must not hold for a
    line feed.  Returns the bytes, where words start and end, and how many words
    each text has.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    change = np.flatnonzero(np.diff(np.concatenate([[False], inside(data), [False]]).astype(np.int8)))
    start, end = change[::2], change[1::2]
    borders = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return data, start, end, np.diff(np.searchsorted(start, borders), prepend=0)


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    # A polynomial in the span's letters, taken from running sums and moved to power 0.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTERS[data] * powers(_FACTOR, len(data)))])
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, in text order, and the number of words of each text."""
    data, start, end, counts = word_spans(texts)
    return span_hashes(data, start, end), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words, and the number of runs of each text.

    A text with fewer words has one run of all of them; a text without words has none.
    """
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    first = np.cumsum(counts) - counts
    start = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first, runs)
    end = np.repeat(first + counts, runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(start), np.uint64)
    for place in range(size):
        total += np.where(start + place < end, padded[start + place], 0).astype(np.uint64) * _PLACES[place]
    return mix(total), runs
