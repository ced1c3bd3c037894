"""Similarity join of documents by the Jaccard similarity of their word runs.

1. Documents with the same words are one text with several copies.
2. A forest of MinHash signatures links the texts that may be near duplicates (see
   ``signature_forest``); texts that only share some passages are not linked.
3. Linked texts form a group.  Inside a group the similarity of every pair is computed
   exactly, as a product of incidence matrices, in blocks that are bounded in texts and
   in bytes.  Only each text's number of links and a spanning set of links leave the
   task, never all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.components import connected_components
from cargolake.llm.signature_forest import candidate_links, signatures
from cargolake.llm.tables import read_table, text_slices, texts_of, written
from cargolake.llm.words import shingle_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
BLOCK = 2048  # texts on either side of one exact comparison
BLOCK_SHINGLES = 4 << 20  # and their shingles, of 8 bytes each
LOWEST_ID = -(1 << 63)


def _word_digests(words: np.ndarray, counts: np.ndarray) -> list[bytes]:
    ends = np.cumsum(counts).tolist()
    return [hashlib.blake2b(words[a:b], digest_size=16).digest() for a, b in zip([0, *ends], ends, strict=False)]


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of the words, number of shingles and signature of every text; no signature without words."""
    for rows in text_slices(batches):
        words, counts = word_hashes([t.encode() for t in texts_of(rows)])
        shingles, runs = shingle_hashes(words, counts, SHINGLE_WORDS)
        made = iter(signatures(shingles, runs[runs > 0]) if len(shingles) else ())
        signed = [next(made).tobytes() if n else None for n in runs.tolist()]
        columns = [pa.array(_word_digests(words, counts), pa.binary()), pa.array(runs, pa.int64()), pa.array(signed, pa.binary())]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *columns], ["doc_id", "words", "size", "signature"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct shingles of the texts that stand for their copies."""
    for rows in text_slices(batches):
        words, counts = word_hashes([t.encode() for t in texts_of(rows)])
        shingles, runs = shingle_hashes(words, counts, SHINGLE_WORDS)
        ends = np.cumsum(runs).tolist()
        digests = _word_digests(words, counts)
        own = [d == w for d, w in zip(digests, rows.column("words").to_pylist(), strict=True)]
        sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip([0, *ends], ends, strict=False)]
        names = ["text_id", "copies", "group", "blocks"]
        batch = pa.RecordBatch.from_arrays(
            [*(rows.column(n) for n in names), pa.array(sets, pa.binary())], [*names, "shingles"]
        )
        yield batch.filter(pa.array(own))


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of distinct-value sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets], np.float32)
    owner = np.repeat(np.arange(len(sets)), sizes.astype(np.int64))
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held > 1  # a value in one set alone joins nothing
    number = np.cumsum(shared) - 1
    kept = shared[column]
    owner, column = owner[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((len(sets), width), np.float32)
        part[owner[a:b], column[a:b] - first] = 1
        common += part @ part.T
    result = common >= np.float32(similarity) * (sizes[:, None] + sizes - common) - 1e-3
    np.fill_diagonal(result, False)
    return result


def _compared(similarity: float):
    """Count links and find a spanning set of them for each run of rows with one key."""

    def links(rows: list[tuple]) -> pa.RecordBatch:
        rows = list({row[1]: row for row in rows}.values())  # repeated input rows
        ids, copies, side = (np.array([row[i] for row in rows]) for i in (1, 2, 3))
        near = linked([np.frombuffer(row[4], np.uint64) for row in rows], similarity)
        if rows[0][0][1] != rows[0][0][2]:
            near &= side[:, None] != side  # pairs inside a block are compared elsewhere
        root = ids.copy()
        while True:
            lowest = np.minimum(root, np.where(near, root, np.iinfo(np.int64).max).min(axis=1))
            if (lowest == root).all():
                break
            root = lowest
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(root), pa.array(near @ copies)], ["a", "b", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            keys = zip(columns["group"], columns["low"], columns["high"], strict=True)
            for row in zip(keys, *(columns[c] for c in ("text_id", "copies", "block", "shingles")), strict=True):
                if held and row[0] != held[-1][0]:
                    yield links(held)
                    held = []
                held.append(row)
        if held:
            yield links(held)

    return run


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, block: int = BLOCK
) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``n_links``.

    Documents link if the Jaccard similarity of their sets of five-word runs is
    at least ``similarity``; texts with fewer words are one run.  ``n_links`` is
    the number of other documents that a document links to, copies included.
    Linked documents share a class, named after its smallest ``doc_id``.  Null
    and empty texts are copies of each other; a null id counts as the smallest
    and names its class null; extra columns are ignored.
    """
    signed = written(
        docs.select("doc_id", "text").mapInArrow(_signed, "doc_id long, words binary, size long, signature binary"), "signatures"
    )
    ids = F.coalesce("doc_id", F.lit(LOWEST_ID))
    texts = written(
        signed.groupBy("words").agg(
            F.min(ids).alias("text_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("size").alias("size"),
            F.first("signature").alias("signature"),
        ),
        "distinct-texts",
    )
    links = candidate_links(texts.filter("signature IS NOT NULL").select("text_id", "signature"), similarity, recall)
    groups = connected_components(links)
    groups = groups.union(groups.select("root", "root").distinct()).toDF("text_id", "group")
    parts = F.greatest(F.count(F.lit(1)) / block, F.sum("size") / BLOCK_SHINGLES)
    sizes = texts.join(groups, "text_id").groupBy("group").agg(F.ceil(parts).cast("int").alias("blocks"))
    members = texts.select("text_id", "words", "copies").join(groups, "text_id").join(sizes, "group")

    sets = (
        docs.select(ids.alias("text_id"), "text").join(members, "text_id")
        .select("text_id", "text", "words", "copies", "group", "blocks")
        .mapInArrow(_sets, "text_id long, copies long, group long, blocks int, shingles binary")
    )
    own = F.pmod(F.xxhash64("text_id"), "blocks").cast("int")
    dealt = (
        sets.withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
            "text_id", "copies", "block", "shingles",
        )
    )
    compared = written(
        dealt.repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high")
        .mapInArrow(_compared(similarity), "a long, b long, links long"),
        "links",
    )
    classes = connected_components(compared.select("a", "b"))
    counted = compared.groupBy(F.col("a").alias("text_id")).agg(F.sum("links").alias("links"))
    named = (
        texts.select("words", "text_id", "copies")
        .join(counted, "text_id", "left")
        .join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select(
            "words",
            F.coalesce("root", "text_id").alias("class"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return signed.select("doc_id", "words").join(named, "words").select(
        "doc_id", F.when(F.col("class") != LOWEST_ID, F.col("class")).alias("class_id"), "n_links"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
