"""A minimal perfect hash over 64-bit keys with compact value arrays.

Each key gets its own slot in ``0 .. n-1`` without the keys being stored.  Keys
go through levels of bit tables: a key that is alone in its place of a level
stays there, the others move on to the next one.  A slot is the number of bits
set before the key's bit.  Strangers also land on some slot; the fingerprint
kept there tells them apart.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

PLACES_PER_KEY = 2


def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(33)).astype(np.int64) % size


def _levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit tables that give each of the distinct ``keys`` a place of its own."""
    tables = []
    while len(keys):
        size = max(8, PLACES_PER_KEY * len(keys))
        place = _place(keys, len(tables), size)
        taken = np.bincount(place, minlength=size)
        tables.append(taken == 1)
        keys = keys[taken[place] > 1]
    return tables


@dataclass
class LineIndex:
    """Fingerprint, document count and last document of each key, by slot."""

    tables: list[np.ndarray]
    fingerprints: np.ndarray
    counts: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray, last: np.ndarray) -> LineIndex:
        """Index distinct keys; of keys given twice, the first stays."""
        keys, first = np.unique(keys.view(np.uint64), return_index=True)
        index = cls(_levels(keys), *(np.empty(len(keys), np.int64) for _ in range(3)))
        slots = index.slots(keys)
        for array, values in ((index.fingerprints, fingerprints), (index.counts, counts), (index.last, last)):
            array[slots] = values[first]
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 where no level has a bit for it."""
        keys = keys.view(np.uint64)
        slots = np.full(len(keys), -1, np.int64)
        left, before = np.arange(len(keys)), 0
        for level, table in enumerate(self.tables):
            rank = np.cumsum(table)
            place = _place(keys[left], level, len(table))
            here = table[place]
            slots[left[here]] = before + rank[place[here]] - 1
            left, before = left[~here], before + int(rank[-1])
        return slots

    def find(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """Slots of the keys that are indexed with this fingerprint, -1 for the rest."""
        slots = self.slots(keys)
        if not len(self.fingerprints):
            return slots
        return np.where((slots >= 0) & (self.fingerprints[slots] == fingerprints), slots, -1)

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.fingerprints), len(self.tables), *map(len, self.tables)], np.int64)
        bits = [np.packbits(table).tobytes() for table in self.tables]
        arrays = (sizes, self.fingerprints, self.counts.astype(np.int32), self.last)
        return b"".join([*(a.tobytes() for a in arrays), *bits])

    @classmethod
    def from_bytes(cls, data: bytes) -> LineIndex:
        n, levels = np.frombuffer(data, np.int64, 2).tolist()
        sizes = np.frombuffer(data, np.int64, levels, 16).tolist()
        at = 16 + 8 * levels
        arrays = []
        for kind, width in ((np.int64, 8), (np.int32, 4), (np.int64, 8)):
            arrays.append(np.frombuffer(data, kind, n, at))
            at += width * n
        tables = []
        for size in sizes:
            packed = -(-size // 8)
            tables.append(np.unpackbits(np.frombuffer(data, np.uint8, packed, at), count=size).astype(bool))
            at += packed
        return cls(tables, *arrays)
