"""Candidates for near duplicates from a forest of MinHash signatures.

Each text has a signature of ``TREES`` paths of ``DEEPEST`` values.  Texts whose paths in
some tree begin alike stand side by side in that tree's sorted order.

1. Texts that share a whole path meet first.  Among those that meet, signatures are
   compared as wholes, so texts that share a path by chance go no further.
2. If the least similar pair linked so far could have been missed too often, the
   matched prefixes are shortened to the length that finds such pairs with the wanted
   recall, and the texts meet again.

Texts that meet are not compared pair by pair.  Leaders are chosen so that every text is
close to one; since Jaccard distances obey the triangle inequality, two near duplicates
are always linked through a leader.  A task holds the leaders of one prefix and a batch
of signatures.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.llm.tables import written
from cargolake.llm.words import mix

TREES = 24
DEEPEST = 8
VALUES = TREES * DEEPEST
# Share of equal values from which a text follows a leader, and from which it is linked to one.
FOLLOWS = 0.93
LINKED = 0.57


def signatures(shingles: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """A row of one-byte MinHash values for each text; every text must have shingles."""
    draws = np.random.default_rng(9).integers(1, 1 << 63, VALUES, dtype=np.uint64) | np.uint64(1)
    starts = np.cumsum(runs) - runs
    smallest = [np.minimum.reduceat((shingles * factor) >> np.uint64(20), starts) for factor in draws]
    return (mix(np.stack(smallest, axis=1)) & np.uint64(255)).astype(np.uint8)


def matched_depth(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix that finds a pair of this similarity in some tree with this probability."""
    depth = DEEPEST
    while depth > 1 and 1 - (1 - similarity**depth) ** trees < recall:
        depth -= 1
    return depth


class Meeting:
    """Texts with one prefix, linked as they stream by."""

    def __init__(self):
        self.leaders = np.zeros((0, VALUES), np.uint8)
        self.ids = np.zeros(0, np.int64)
        self.parts = np.zeros(0, np.int64)  # the part of the linked texts that a leader is in

    def add(self, ids: np.ndarray, values: np.ndarray) -> list[tuple[int, int, float]]:
        """Links that join parts: leader, text, share of equal values."""
        known = len(self.ids)
        ids, values = np.concatenate([self.ids, ids]), np.concatenate([self.leaders, values])
        parts = np.concatenate([self.parts, ids[known:]])
        follows = np.arange(len(ids)) < known
        leads, links, at = follows.copy(), [], 0
        while at < len(ids):
            like = (values == values[at]).mean(axis=1)
            near = np.flatnonzero((like >= LINKED) & (parts != parts[at]))
            _, first = np.unique(parts[near], return_index=True)
            links += [(int(ids[at]), int(ids[i]), float(like[i])) for i in near[first]]
            parts[np.isin(parts, parts[near])] = parts[at]
            leads[at] = True
            follows |= like >= FOLLOWS
            follows[at] = True
            # Known leaders first, then each text that follows nobody yet.
            at = at + 1 if at + 1 < known else known + int(np.argmin(np.append(follows[known:], False)))
        self.leaders, self.ids, self.parts = values[leads], ids[leads], parts[leads]
        return links


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among each run of rows with one prefix."""
    prefix, meeting = None, Meeting()
    for batch in batches:
        prefixes, ids = (batch.column(c).to_numpy() for c in ("prefix", "text_id"))
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, VALUES)
        borders = [0, *(np.flatnonzero(np.diff(prefixes)) + 1).tolist(), len(ids)]
        links = []
        for a, b in zip(borders, borders[1:], strict=False):
            if a < b:
                if prefixes[a] != prefix:
                    prefix, meeting = prefixes[a], Meeting()
                links += meeting.add(ids[a:b], values[a:b])
        columns = zip(*links, strict=True) if links else [[]] * 3
        types = (pa.int64(), pa.int64(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["a", "b", "likeness"])


def _links_at(texts: DataFrame, depth: int) -> DataFrame:
    """Links between texts that share a prefix of this length in some tree."""
    prefixes = [F.xxhash64(F.lit(tree), F.substring("signature", tree * DEEPEST + 1, depth)) for tree in range(TREES)]
    standing = texts.select("text_id", F.explode(F.array(*prefixes)).alias("prefix"))
    shared = standing.groupBy("prefix").agg(F.count(F.lit(1)).alias("held")).filter("held > 1").select("prefix")
    meeting = standing.join(shared, "prefix").join(texts, "text_id")
    return (
        meeting.select("prefix", "text_id", "signature").repartition("prefix").sortWithinPartitions("prefix", "text_id")
        .mapInArrow(_met, "a long, b long, likeness double")
    )


def candidate_links(texts: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Links (``a``, ``b``) through which all pairs of at least this similarity hang together.

    ``texts`` has ``text_id`` and ``signature``.  A pair is missed with a probability of
    at most 1 - ``recall``, as long as links of its similarity were found at all.
    """
    depth = DEEPEST
    while True:
        links = written(_links_at(texts, depth), "candidate-links")
        least = links.filter(F.col("likeness") >= similarity).agg(F.min("likeness")).first()[0]
        # Signatures tell similarities to a few hundredths.
        needed = matched_depth(max(similarity, least - 0.05), recall) if least else depth
        if needed >= depth:
            return links.select("a", "b")
        depth = needed
