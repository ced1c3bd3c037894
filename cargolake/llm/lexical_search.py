"""Ranked search: the best documents for each of a set of query texts.

A term's weight grows with its rarity, and its impact on a document with its share
of the text.  Both are whole numbers, so scores and ties are exact.

1. Queries are taken in blocks of bounded size.  A block's terms are its
   vocabulary; of a document only the terms in it are counted and kept.
2. The counted documents give the corpus totals and each term's documents.
3. Inside each task, tiles of document impacts are multiplied with tiles of query
   weights as float64 matrices.  A tile is cut so that no partial sum reaches 2^53,
   which keeps the products exact; whole scores are added up as 64-bit integers.
4. A task keeps each query's best documents only, and Spark ranks what they return.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table, text_slices, texts_of, written
from cargolake.llm.words import span_hashes, word_spans

BEST = 10
QUERIES = 256  # in a block
QUERY_BYTES = 8 << 20  # in a block, unless one query alone is longer
TERMS = 1024  # in a tile
DOCUMENTS = 1024  # in a tile
LARGEST_IMPACT = 1_000_000
EXACT = 1 << 53
LOWEST_ID = -(1 << 63)

_BYTES = np.arange(256)
_CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = np.where(_CAPITALS, _BYTES + 32, _BYTES).astype(np.uint8)
_IN_TERM = _CAPITALS | ((_BYTES >= 97) & (_BYTES <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57)) | (_BYTES >= 128)


def term_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each term, in text order, and the number of terms of each text."""
    data, start, end, counts = word_spans([t.encode() for t in texts], lambda d: _IN_TERM[d])
    return span_hashes(_LOWER[data], start, end), counts


@dataclass
class QueryBlock:
    """Queries and their terms: entry ``i`` says that ``query[i]`` holds ``term[i]`` ``times[i]`` times."""

    ids: list[int | None]
    vocabulary: np.ndarray
    query: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, rows: list[Row]) -> QueryBlock:
        hashes, counts = term_hashes([row.text or "" for row in rows])
        vocabulary, term = np.unique(hashes, return_inverse=True)
        entries = np.stack([term, np.repeat(np.arange(len(rows)), counts)])
        (term, query), times = np.unique(entries, axis=1, return_counts=True)
        return cls([row.item_id for row in rows], vocabulary, query, term, times)

    def count_terms(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's number of terms, and where and how often it has terms of the vocabulary."""
        hashes, counts = term_hashes(texts)
        size = len(self.vocabulary)
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), size - 1)
        known = self.vocabulary[place] == hashes
        held, times = np.unique(np.repeat(np.arange(len(texts)), counts)[known] * size + place[known], return_counts=True)
        return counts, held // size, held % size, times


def query_blocks(queries: DataFrame) -> Iterator[QueryBlock]:
    """Cut the queries into blocks; the driver holds one block and one partition of queries at a time."""
    held, size = [], 0
    for row in queries.select("item_id", "text").toLocalIterator():
        length = len(row.text or "")
        if held and (len(held) == QUERIES or size + length > QUERY_BYTES):
            yield QueryBlock.of(held)
            held, size = [], 0
        held.append(row)
        size += length
    if held:
        yield QueryBlock.of(held)


def tile_edges(bounds: np.ndarray, width: int = TERMS) -> list[int]:
    """Cut terms into tiles of at most ``width`` whose bounds add up to less than 2^53, or of one term."""
    edges, total = [0], 0
    for term, bound in enumerate(bounds.tolist()):
        if term > edges[-1] and (total + bound >= EXACT or term - edges[-1] == width):
            edges.append(term)
            total = 0
        total += bound
    return [*edges, len(bounds)]


@dataclass
class Scorer:
    """Scores tiles of documents for a block of queries."""

    block: QueryBlock
    weights: np.ndarray  # one for each term
    documents: int
    terms: int

    def __post_init__(self):
        self.entry_weights = self.weights[self.block.term] * self.block.times
        heaviest = np.zeros(len(self.weights), np.int64)
        np.maximum.at(heaviest, self.block.term, self.entry_weights)
        self.bounds = heaviest * LARGEST_IMPACT
        self.edges = tile_edges(self.bounds)

    def scores(self, lengths: np.ndarray, row: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores (queries, documents) from the documents' lengths and counted terms."""
        norm = 25 + (75 * lengths * self.documents) // max(self.terms, 1)
        impact = (1_000_000_000 * times) // (1000 * times + 8 * norm[row])
        order = np.argsort(term, kind="stable")
        row, term, impact = row[order], term[order], impact[order]
        total = np.zeros((len(self.block.ids), len(lengths)), np.int64)
        for first, last in zip(self.edges, self.edges[1:], strict=False):
            a, b = np.searchsorted(term, [first, last])
            if a == b:
                continue
            c, d = np.searchsorted(self.block.term, [first, last])
            exact = np.float64 if self.bounds[first:last].sum() < EXACT else np.int64
            weights = np.zeros((len(total), last - first), exact)
            weights[self.block.query[c:d], self.block.term[c:d] - first] = self.entry_weights[c:d]
            impacts = np.zeros((last - first, len(lengths)), exact)
            impacts[term[a:b] - first, row[a:b]] = impact[a:b]
            total += (weights @ impacts).astype(np.int64)
        return total


def best_rows(query: np.ndarray, doc: np.ndarray, score: np.ndarray, best: int) -> np.ndarray:
    """Places of each query's ``best`` highest scores, equal ones by ascending document."""
    order = np.lexsort([doc, -score, query])
    ordered = query[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < best]


def _counted(docs: DataFrame, block: QueryBlock) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20):
            counts, row, term, times = shared.value.count_terms(texts_of(rows))
            offsets = pa.array(np.searchsorted(row, np.arange(len(counts) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())) for values in (term, times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(counts), *lists], ["doc_id", "length", "terms", "times"])

    known = docs.select(F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("doc_id"), "text")
    return written(known.mapInArrow(run, "doc_id long, length long, terms array<long>, times array<long>"), "counted-terms")


def _scored(counted: DataFrame, scorer: Scorer, best: int) -> DataFrame:
    """Each task's best documents for each query of the block."""
    shared = counted.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = shared.value
        held = np.zeros((3, 0), np.int64)  # query, document, score
        least = np.ones(len(scorer.block.ids), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS):
                rows = batch.slice(start, DOCUMENTS)
                docs, lengths = (rows.column(c).to_numpy() for c in ("doc_id", "length"))
                terms, times = (rows.column(c) for c in ("terms", "times"))
                row = np.repeat(np.arange(len(docs)), np.diff(terms.offsets.to_numpy()))
                scores = scorer.scores(lengths, row, terms.flatten().to_numpy(), times.flatten().to_numpy())
                query, doc = np.nonzero(scores >= least[:, None])
                held = np.concatenate([held, [query, docs[doc], scores[query, doc]]], axis=1)
                held = held[:, best_rows(*held, best)]
                full = np.bincount(held[0], minlength=len(least)) == best
                lowest = np.full(len(least), np.iinfo(np.int64).max)
                np.minimum.at(lowest, held[0], held[2])
                least = np.where(full, lowest, least)  # equal scores may still win by their document
        ids = pa.array([scorer.block.ids[q] for q in held[0].tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(held[0]), ids, *map(pa.array, held[1:])], ["query", "item_id", "doc_id", "score"])

    return counted.mapInArrow(run, "query long, item_id long, doc_id long, score long")


def _ranked(scored: DataFrame, best: int) -> DataFrame:
    """Rank by query, first inside parts so that no task gets what all tasks returned for one query."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = scored.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    kept = parts.withColumn("rank", F.row_number().over(Window.partitionBy("query", "part").orderBy(*order))).filter(F.col("rank") <= best)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= best)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") != LOWEST_ID, F.col("doc_id")).alias("doc_id"), "score")


def _search(docs: DataFrame, block: QueryBlock, best: int) -> DataFrame:
    counted = _counted(docs, block)
    totals = counted.agg(F.count_if(F.col("length") > 0).alias("documents"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
    holders = Counter({r.term: r["count"] for r in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()})
    rarity = lambda term: math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * holders[term] + 1)))
    weights = np.array([rarity(term) for term in range(len(block.vocabulary))], np.int64)
    return _ranked(_scored(counted, Scorer(block, weights, totals.documents, totals.terms), best), best)


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents for each row of ``queries``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
    only A to Z are lower-cased.  Ranks start at 1; equal scores rank by ascending
    ``doc_id``, a missing id first.  Documents without any of a query's terms are
    never listed, so null and empty queries or documents give no rows.  Repeated
    rows count and rank each on their own, on either side; extra columns are
    ignored.
    """
    results = [_search(docs, block, best) for block in query_blocks(queries) if len(block.vocabulary)]
    if not results:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to see what the corpus knows of it."""
    return search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
