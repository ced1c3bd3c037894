"""A run-compressed Burrows-Wheeler index over a small set of strings.

The index answers one question for every position of its strings: how long is
the longest match that starts there and also starts anywhere else?  In
repetitive text most neighbouring suffixes are preceded by the same character,
so the transform has few runs.  The match with the neighbouring suffix is
measured only at the ends of runs; every other position follows from the one
before it, whose match is longer by exactly one.
"""

from __future__ import annotations

import numpy as np


def _suffix_order(text: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Positions in the order of their suffixes.

    ``left`` counts the characters to the end of the position's own string,
    where its suffix ends.  Equal suffixes of different strings keep their
    string order.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    key = np.ndarray((n,), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)
    # Seven characters, cut at the string's end, then how many of them there are.
    held = np.minimum(left, 7).astype(np.uint64)
    spare = np.uint64(64) - held * np.uint64(8)
    key = ((key >> spare) << spare) | held
    depth, longest = 7, int(left.max())
    while True:
        order = np.argsort(key)
        ordered = key[order]
        new = np.empty(n, np.int64)
        new[0] = 1
        new[1:] = ordered[1:] != ordered[:-1]
        ranks = np.cumsum(new)
        rank = np.empty(n, np.int64)
        rank[order] = ranks
        if depth >= longest or ranks[-1] == n:
            return np.argsort(rank, kind="stable")
        ahead = np.zeros(n, np.int64)
        ahead[: n - depth] = rank[depth:] if depth < n else 0
        ahead[left <= depth] = 0
        key = rank * (n + 1) + ahead
        depth *= 2


def _common_prefix(text: np.ndarray, left: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and at ``b``."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((len(text) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    most = np.minimum(left[a], left[b])
    length = np.zeros(len(a), np.int64)
    open_ = np.flatnonzero(most > 0)
    while len(open_):
        done = length[open_]
        differ = words[a[open_] + done] ^ words[b[open_] + done]
        lowest = differ & (~differ + np.uint64(1))
        # Index of the first differing byte, 8 if the words are equal.
        same = np.where(differ == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64) // 8)
        length[open_] = np.minimum(done + same, most[open_])
        open_ = open_[(same == 8) & (length[open_] < most[open_])]
    return length


def longest_other_match(strings: list[bytes]) -> list[np.ndarray]:
    """For each position of each string, the longest match that also starts elsewhere."""
    sizes = np.array([len(s) for s in strings], np.int64)
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"".join(strings), np.uint8)
    n = len(text)
    if n == 0:
        return [np.zeros(0, np.int64) for _ in strings]
    starts = ends - sizes
    left = np.repeat(ends, sizes) - np.arange(n)
    order = _suffix_order(text, left)

    # The transform: the character before each suffix; each string's start has one of its own.
    first = np.zeros(n, bool)
    first[starts[sizes > 0]] = True
    before = np.where(first[order], -1 - order, text[order - 1].astype(np.int64))
    run_start = np.ones(n, bool)
    run_start[1:] = before[1:] != before[:-1]

    # Matches with the suffix above, at run starts, and with the one below, at run ends.
    heads = np.flatnonzero(run_start)
    inner = heads[heads > 0]
    shared = _common_prefix(text, left, order[inner], order[inner - 1])
    best = np.zeros(n, np.int64)
    at = np.arange(n)
    for sampled in (order[inner], order[inner - 1]):
        reach = np.zeros(n, np.int64)
        reach[sampled] = shared + sampled
        best = np.maximum(best, np.maximum.accumulate(reach) - at)
    return np.split(np.maximum(best, 0), ends[:-1])
