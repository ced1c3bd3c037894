"""Cheapest repairs of conversations' role sequences, shared through a grammar.

A turn is one symbol: its role's initial and what is wrong with it.  What a run of
turns costs, and which edits it takes, depends only on the role expected before and
after it, so a run is a small matrix of (cost, edits) and runs join by a min-plus
product.  Pairs of symbols that stand together more than once become rules
(Re-Pair), and a rule's matrix is computed once for all conversations that use it.

Edits are written as letters: K keeps a turn, R gives it the expected role, D deletes
it and I inserts an empty turn.  Equal costs are settled by the letters' order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A repaired conversation is empty or (system)? (user assistant)+.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STATES = 4
KEPT = {
    "s": {START: AFTER_SYSTEM},
    "u": {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_ASSISTANT: AFTER_USER},
    "a": {AFTER_USER: AFTER_ASSISTANT},
    "?": {},
}
EXPECTED = KEPT["u"] | KEPT["a"]  # where the role that is due leads to
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

DELETED = 8  # the symbol of a turn that must go
SYMBOLS = [(role, truncated) for truncated in (False, True) for role in "sua?"]

# Edits are a rope: a string, or a pair of ropes that other ropes may share.
Rope = str | tuple
Cell = tuple[int, Rope]
Matrix = list[list[Cell | None]]
SHORT = 256


def pieces(rope: Rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        rope = waiting.pop()
        if isinstance(rope, str):
            yield rope
        else:
            waiting += rope[::-1]


def _joined(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= SHORT else (a, b)


def _before(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b`` in the order of their letters."""
    if isinstance(a, str) and isinstance(b, str):
        return a < b
    left, right, x, y = pieces(a), pieces(b), "", ""
    while True:
        x, y = x or next(left, ""), y or next(right, "")
        size = min(len(x), len(y))
        if not size or x[:size] != y[:size]:
            return x < y
        x, y = x[size:], y[size:]


def better(a: Cell | None, b: Cell | None) -> Cell | None:
    if a is None or b is None:
        return a or b
    return b if b[0] < a[0] or (b[0] == a[0] and b[1] is not a[1] and _before(b[1], a[1])) else a


def product(a: Matrix, b: Matrix) -> Matrix:
    """The matrix of one run of turns followed by another."""
    result: Matrix = [[None] * STATES for _ in a]
    for row, out in zip(a, result, strict=True):
        for middle, cell in enumerate(row):
            for last, following in enumerate(b[middle] if cell else ()):
                if following:
                    cost = cell[0] + following[0]
                    if out[last] is None or cost <= out[last][0]:
                        out[last] = better(out[last], (cost, _joined(cell[1], following[1])))
    return result


def whole(runs: list[Matrix]) -> Matrix:
    """The matrix of runs that follow each other, joined in pairs so that few long edits are compared."""
    while len(runs) > 1:
        runs = [product(*runs[i : i + 2]) if i + 1 < len(runs) else runs[i] for i in range(0, len(runs), 2)]
    return runs[0]


def _single(symbol: int) -> Matrix:
    """One turn, with up to two turns inserted before it."""
    edits: Matrix = [[None] * STATES for _ in range(STATES)]
    role, truncated = SYMBOLS[symbol] if symbol != DELETED else ("?", False)
    for state in range(STATES):
        edits[state][state] = (DELETE, "D")
        if symbol != DELETED:
            for leads, cost, letter in ((KEPT[role], 0, "K"), (EXPECTED, REROLE, "R")):
                if state in leads:
                    cell = (cost + TRUNCATED * truncated, letter)
                    edits[state][leads[state]] = better(edits[state][leads[state]], cell)
    inserts: Matrix = [[None] * STATES for _ in range(STATES)]
    for state in range(STATES):
        reached = state
        for count in range(3):
            inserts[state][reached] = better(inserts[state][reached], (count * INSERT, "I" * count))
            reached = EXPECTED[reached]
    return product(inserts, edits)


SINGLE = [_single(symbol) for symbol in range(DELETED + 1)]
BEGINNING: Matrix = [[(0, ""), None, None, None]]


def cheapest(run: Matrix) -> Cell:
    """Cost and edits of a whole conversation, given the product of ``BEGINNING`` and its runs."""
    missing = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    best = None
    for state, inserts in missing.items():
        if run[0][state]:
            cost, edits = run[0][state]
            best = better(best, (cost + INSERT * inserts, _joined(edits, "I" * inserts)))
    return best


def grammar(sequences: list[np.ndarray]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rules and rewritten sequences; rule ``i`` is the symbol ``len(SINGLE) + i``.

    The pair that occurs most often becomes the next rule, until none occurs twice.
    """
    line = np.concatenate([part for s in sequences for part in (s, [-1])]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while True:
        size = len(SINGLE) + len(rules)
        places = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
        codes, times = np.unique(line[places] * size + line[places + 1], return_counts=True)
        if not len(codes) or times.max() < 2:
            break
        pair = divmod(int(codes[np.argmax(times)]), size)
        found = places[(line[places] == pair[0]) & (line[places + 1] == pair[1])]
        if pair[0] == pair[1]:  # of overlapping pairs every other one counts
            first = np.concatenate([[True], np.diff(found) > 1])
            run_start = np.maximum.accumulate(np.where(first, found, 0))
            found = found[(found - run_start) % 2 == 0]
            if len(found) < 2:
                break
        line[found] = size
        line = np.delete(line, found + 1)
        rules.append(pair)
    ends = np.flatnonzero(line < 0)
    return rules, [line[a:b].tolist() for a, b in zip([0, *(ends + 1)], ends, strict=False)]


def matrices(sequences: list[np.ndarray]) -> list[Matrix]:
    """The matrix of each sequence (of at least one turn)."""
    rules, rewritten = grammar(sequences)
    known = list(SINGLE)
    for a, b in rules:
        known.append(product(known[a], known[b]))
    return [whole([known[symbol] for symbol in symbols]) for symbols in rewritten]
