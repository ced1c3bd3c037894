"""Quality scores from histogram gradient-boosted trees over document statistics.

1. Every text becomes a row of numbers: shares of its kinds of characters, how
   its words and lines repeat, and how long they are.  Spark computes them for
   the labelled documents and for all others by the same function.
2. The trees grow leaf by leaf.  Each leaf keeps a histogram of the loss's slope
   and curvature for each column; a child's histogram is counted for the smaller
   side only and is the difference for the other.
3. The nodes of all trees stand one behind the other in flat arrays, and a batch
   of rows walks down all trees at once.

Only the numbers of at most ``SAMPLE`` labelled documents reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import appended, read_table, texts_of
from cargolake.llm.words import mix, not_blank, span_hashes, word_spans

SAMPLE = 20_000
GOOD_FROM = 0.7
BINS = 128
LEAVES = 12
TREES = 80
RATE = 0.15
PENALTY = 2.0  # added to a leaf's curvature, so that small leaves move little

CHARACTERS = {
    "capitals": range(65, 91),
    "small": range(97, 123),
    "digits": range(48, 58),
    "stops": b".!?",
    "pauses": b",;:",
    "shouts": b"!",
    "symbols": b"#*$%&|<>~^_=+\\/@",
    "brackets": b"()[]{}\"'`",
    "blanks": b" \t\r\x0b\x0c",
    "line feeds": b"\n",
    "first bytes beyond ASCII": range(0xC0, 0x100),
}


def _distinct(owner: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each text: how many different hashes it has, and how often its commonest one occurs."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, times = np.unique(keys, return_index=True, return_counts=True)
    commonest = np.zeros(texts, np.int64)
    np.maximum.at(commonest, owner[first], times)
    return np.bincount(owner[first], minlength=texts), commonest


def document_statistics(texts: list[str]) -> np.ndarray:
    """One row of numbers for each text; a text without words has zeros only."""
    raw, n = [t.encode() for t in texts], len(texts)
    data, start, end, words = word_spans(raw)
    owner = np.repeat(np.arange(n), [len(t) + 1 for t in raw])
    letters = np.bincount(owner * 256 + data, minlength=n * 256).reshape(n, 256)
    letters[:, 10] -= 1  # the line feed that ends every text
    kinds = np.stack([letters[:, list(kind)].sum(axis=1) for kind in CHARACTERS.values()], axis=1)
    size = letters.sum(axis=1)
    share = letters / np.maximum(size, 1)[:, None]
    surprise = -(share * np.log2(np.where(share > 0, share, 1))).sum(axis=1)

    word_of = np.repeat(np.arange(n), words)
    hashes = span_hashes(data, start, end)
    distinct, commonest = _distinct(word_of, hashes, n)
    same_text = word_of[1:] == word_of[:-1]
    pairs = mix(hashes[:-1] * np.uint64(3) + hashes[1:])[same_text]
    distinct_pairs, _ = _distinct(word_of[1:][same_text], pairs, n)
    last = data[end - 1]
    marked = np.bincount(word_of[~((last >= 128) | ((last | 32) >= 97) & ((last | 32) <= 122))], minlength=n)

    _, line_start, line_end, lines = word_spans(raw, lambda d: d != 10)
    line_of = np.repeat(np.arange(n), lines)
    distinct_lines, _ = _distinct(line_of, span_hashes(data, line_start, line_end), n)

    some_words, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    filled = np.bincount(owner, not_blank(data), minlength=n)
    rows = np.column_stack(
        [
            kinds / np.maximum(size, 1)[:, None], surprise, np.log1p(words), filled / some_words, distinct / some_words,
            commonest / some_words, distinct_pairs / np.maximum(words - 1, 1), marked / some_words,
            distinct_lines / some_lines, words / some_lines,
        ]
    )
    return np.where(words[:, None] > 0, rows, 0.0)


@dataclass
class FlatTrees:
    """Nodes of all trees in one row of arrays; a leaf's children are the leaf itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Likelihood of label 1 for each row."""
        node = np.repeat(self.roots[None, :], len(x), axis=0)
        rows = np.arange(len(x))[:, None]
        for _ in range(self.depth):
            low = x[rows, self.feature[node]] <= self.threshold[node]
            node = np.where(low, self.left[node], self.right[node])
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(axis=1)))


@dataclass
class _Leaf:
    node: int
    depth: int
    rows: np.ndarray
    sums: np.ndarray  # slope and curvature for each column and bin
    gain: float = 0.0
    feature: int = 0
    bin: int = 0

    def find_split(self) -> _Leaf:
        below = np.cumsum(self.sums, axis=2)
        whole = below[:, :, -1:]
        above = whole - below
        worth = lambda part: part[0] ** 2 / (part[1] + PENALTY)
        gains = np.where((below[1] > 1) & (above[1] > 1), worth(below) + worth(above) - worth(whole), 0)
        self.feature, self.bin = (int(i) for i in np.unravel_index(np.argmax(gains), gains.shape))
        self.gain = float(gains[self.feature, self.bin])
        return self


def fit_trees(x: np.ndarray, labels: np.ndarray) -> FlatTrees:
    """Boosted trees for labels 0 and 1; without rows every score is one half."""
    labels = np.asarray(labels, float)
    columns = x.shape[1]
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    bins = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T, strict=True)])
    codes = bins + np.arange(columns) * BINS
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(x), base)
    roots, feature, threshold, left, right, value, deepest = [], [], [], [], [], [], 0

    def new_node() -> int:
        node = len(feature)
        for array, start in ((feature, 0), (threshold, 0.0), (left, node), (right, node), (value, 0.0)):
            array.append(start)
        return node

    for _ in range(TREES if len(x) else 0):
        p = 1 / (1 + np.exp(-odds))
        loss = np.stack([p - labels, p * (1 - p)])

        def counted(rows: np.ndarray, loss: np.ndarray = loss) -> np.ndarray:
            where = codes[rows].ravel()
            return np.stack([np.bincount(where, np.repeat(part[rows], columns), columns * BINS) for part in loss]).reshape(2, columns, BINS)

        roots.append(new_node())
        every = np.arange(len(x))
        leaves = [_Leaf(roots[-1], 0, every, counted(every)).find_split()]
        while len(leaves) < LEAVES:
            best = max(leaves, key=lambda leaf: leaf.gain)
            if best.gain <= 1e-6:
                break
            leaves.remove(best)
            high = bins[best.rows, best.feature] > best.bin
            sides = [best.rows[~high], best.rows[high]]
            smaller = int(len(sides[1]) < len(sides[0]))
            sums = {smaller: counted(sides[smaller])}
            sums[1 - smaller] = best.sums - sums[smaller]
            feature[best.node], threshold[best.node] = best.feature, edges[best.feature][best.bin]
            left[best.node], right[best.node] = new_node(), new_node()
            deepest = max(deepest, best.depth + 1)
            for side, node in enumerate((left[best.node], right[best.node])):
                leaves.append(_Leaf(node, best.depth + 1, sides[side], sums[side]).find_split())
        for leaf in leaves:
            slope, curve = leaf.sums[:, 0].sum(axis=1)
            value[leaf.node] = -RATE * slope / (curve + PENALTY)
            odds[leaf.rows] += value[leaf.node]
    arrays = (np.array(a) for a in (feature, threshold, left, right, value))
    return FlatTrees(np.array(roots, np.int64), *arrays, base, deepest)


def _with_numbers(docs: DataFrame, function: Callable[[np.ndarray], np.ndarray], added: str) -> DataFrame:
    """``docs`` with ``text`` replaced by what ``function`` makes of its statistics."""
    return appended(
        docs, lambda rows: [pa.array(list(function(document_statistics(texts_of(rows)))))], added, ["text"], limit=1 << 20
    )


def held_out(doc_id: Column) -> Column:
    """A quarter of all ids, whose labels are never learned."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit_quality_classifier(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FlatTrees:
    """Trees for the labels' ``quality`` (1: good), from at most ``sample`` documents outside the held-out quarter.

    Labels without an id or a value teach nothing; a repeated label counts as often as it stands there.
    """
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
    rows = _with_numbers(known, lambda x: x, "numbers array<double>").toPandas()
    x = np.stack(rows.numbers) if len(rows) else document_statistics([])
    order = np.lexsort([*x.T, rows.quality])  # the same trees however Spark returns the rows
    return fit_trees(x[order], rows.quality.to_numpy()[order])


def classify_documents(docs: DataFrame, trees: FlatTrees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every text, read to its end.

    A null text counts as empty, and an empty text gets the score of a row of
    zeros.  Repeated rows and rows without an id are scored like any other; extra
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)
    return _with_numbers(docs.select("doc_id", "text"), lambda x: shared.value.scores(x), "score double")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class of every document, by trees fitted to the quality labels."""
    docs = read_table(spark, folder, "documents")
    trees = fit_quality_classifier(docs, read_table(spark, folder, "labels"))
    return classify_documents(docs, trees).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
