"""Content-defined anchors that cut texts into pieces for exact repeat search.

Every window of ``length`` bytes owns an anchor: the smallest hash among its
byte runs of ``ANCHOR_BYTES``.  Equal windows have equal anchors wherever they
stand, so a search for repeated windows can be dealt out by anchor.  Neighbouring
windows mostly share their anchor and travel together as one piece.
"""

from __future__ import annotations

import numpy as np

ANCHOR_BYTES = 64


def _run_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of ``ANCHOR_BYTES`` bytes, by its first position."""
    n = len(text) - ANCHOR_BYTES + 1
    words = np.ndarray((len(text) - 7,), dtype="<u8", buffer=text, strides=(1,))
    value = np.full(n, 0x9E3779B97F4A7C15, np.uint64)
    for part in range(ANCHOR_BYTES // 8):
        value ^= words[8 * part : 8 * part + n]
        value *= np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(31)
    return value


def pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text's windows of ``length`` bytes into runs with a common anchor.

    Returns five arrays with one entry for each piece: the text's index, the
    first window's start, the number of windows, the anchor, and whether the
    anchor stands in the piece again, as it does wherever windows of one piece
    are equal.  A piece has at most ``length`` windows; texts shorter than
    ``length`` have none.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none.astype(bool)
    smallest = runs = _run_hashes(joined)
    span, held = length - ANCHOR_BYTES + 1, 1
    while 2 * held <= span:
        smallest = np.minimum(smallest[:-held], smallest[held:])
        held *= 2
    if held < span:
        smallest = np.minimum(smallest[: len(smallest) - (span - held)], smallest[span - held :])

    ends = np.cumsum(sizes)
    begins = ends - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(smallest)]
    whole = np.arange(len(smallest)) + length <= ends[owner]
    new = np.ones(len(smallest), bool)
    new[1:] = (smallest[1:] != smallest[:-1]) | (owner[1:] != owner[:-1]) | (whole[1:] != whole[:-1])
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, len(smallest)))
    kept = whole[start]
    start, count = start[kept], count[kept]
    # Periodic text keeps one anchor for long: cut such runs.
    parts = -(-count // length)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(start, parts) + within * length
    count = np.minimum(np.repeat(count, parts) - within * length, length)
    text = owner[first]
    # A window that begins with the anchor passes it on to the next one only if it stands there again.
    passed = np.concatenate([[0], np.cumsum(runs[: len(smallest)] == smallest)])
    again = passed[first + count - 1] > passed[first]
    return text, first - begins[text], count, smallest[first].view(np.int64), again
