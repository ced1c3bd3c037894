"""Removal of lines that many documents share.

A line's key is the line without surrounding white space and with A-Z in lower
case.  Keys of at least ``min_chars`` characters that ``min_documents`` documents
hold lose their lines everywhere except in the document with the largest id.

Line texts never leave the task that reads them.  Hashes of the keys are counted
by a group-by; the frequent ones are dealt to shards, each a minimal perfect hash
with arrays for fingerprint, document count and last document
(``line_index.py``).  Documents send the hashes of their lines to the shards,
where each block of them is looked up in the arrays at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.line_index import LineIndex
from cargolake.llm.tables import appended, carried, read_table, text_slices, texts_of, written

MIN_CHARS = 40
MIN_DOCUMENTS = 5
KEYS_PER_SHARD = 100_000
SALTS = 8  # parts, at least, in which a shard is asked, so that a line found everywhere doesn't fill one task
LINES_PER_COPY = 1_000_000  # line hashes in one part, on average

_BLANK = " \t\n\x0b\x0c\r"


def line_hash(line: str, min_chars: int) -> bytes | None:
    """Sixteen bytes for the line's key, or None if the key is short."""
    key = line.strip(_BLANK)
    if len(key) < min_chars:
        return None
    return hashlib.blake2b(key.encode().lower(), digest_size=16).digest()  # bytes lower A-Z only


def _hashed(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            counts, found = [], []
            for text in texts_of(rows):
                own = {line_hash(line, min_chars) for line in text.split("\n")} - {None}
                counts.append(len(own))
                found.extend(own)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            owner = pa.array(np.repeat(np.arange(len(counts)), counts))
            yield pa.RecordBatch.from_arrays(
                [rows.column("id").take(owner), pa.array(halves[:, 0]), pa.array(halves[:, 1])],
                ["id", "key", "fingerprint"],
            )

    return run


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One index for each run of rows of a shard; rows arrive sorted by shard."""
    table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if table is None:
        return
    shard = table.column("shard").to_numpy()
    for number in np.unique(shard).tolist():
        own = table.filter(pa.array(shard == number))
        index = LineIndex.build(*(own.column(c).to_numpy() for c in ("key", "fingerprint", "documents", "last")))
        yield pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int32()), pa.array([index.to_bytes()], pa.binary())], ["shard", "index"]
        )


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look lines up; in each shard the index comes before the rows that ask."""
    index, shard = None, None
    for batch in batches:
        held = batch.column("index")
        shards = batch.column("shard").to_numpy()
        marks = np.flatnonzero(held.is_valid().to_numpy(zero_copy_only=False)).tolist()
        for start, end in zip([0, *marks], [*marks, batch.num_rows], strict=True):
            if start in marks:
                index, shard = LineIndex.from_bytes(held[start].as_py()), shards[start]
                start += 1
            if start >= end or index is None:
                continue
            part = batch.slice(start, end - start)
            key, fingerprint, ids = (part.column(c).to_numpy() for c in ("key", "fingerprint", "id"))
            slots = index.find(key, fingerprint)
            drop = (slots >= 0) & (part.column("shard").to_numpy() == shard)
            drop[drop] = index.last[slots[drop]] != ids[drop]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[drop]), pa.array(key[drop]), pa.array(fingerprint[drop])], ["id", "key", "fingerprint"]
            )


def _without_lines(min_chars: int):
    def run(rows: pa.RecordBatch) -> list[pa.Array]:
        kept, sizes, dropped = [], [], []
        for text, hits in zip(texts_of(rows), rows.column("hits").to_pylist(), strict=True):
            lines = text.split("\n")
            sizes.append(len(lines))
            if hits:
                gone = {np.array([h["key"], h["fingerprint"]], np.int64).tobytes() for h in hits}
                lines = [line for line in lines if line_hash(line, min_chars) not in gone]
            dropped.append(sizes[-1] - len(lines))
            kept.append("\n".join(lines))
        return [pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]

    return run


def index_copies(lines: int, shards: int) -> int:
    """How many copies of each shard's index share the work of looking up this many lines."""
    return max(SALTS, -(-lines // (shards * LINES_PER_COPY)))


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    keys_per_shard: int = KEYS_PER_SHARD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Drop lines that ``min_documents`` or more documents hold, except in the last of them.

    Returns ``doc_id``, ``n_lines`` (before), ``n_dropped`` and ``kept``, the other
    lines joined by line feeds.  A null or empty text is one empty line.  Each
    row counts as a document; rows that share the largest id all keep the line;
    a null id counts as the smallest.  Of other columns only those named in
    ``carry`` stay, in a struct ``carried``.
    """
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
        F.coalesce("text", F.lit("")).alias("text"),
        *carried(carry),
    )
    lines = written(
        texts.select("id", "text").mapInArrow(_hashed(min_chars), "id long, key long, fingerprint long"), "line-hashes"
    )
    frequent = written(
        lines.groupBy("key", "fingerprint")
        .agg(F.count(F.lit(1)).alias("documents"), F.max("id").alias("last"))
        .filter(F.col("documents") >= min_documents),
        "frequent-lines",
    )
    shards = 1 + frequent.count() // keys_per_shard
    salts = index_copies(lines.count(), shards)
    shard = F.pmod("key", F.lit(shards)).cast("int").alias("shard")
    index = (
        frequent.select(shard, "key", "fingerprint", "documents", "last")
        .repartition(shards, "shard")
        .mapInArrow(_build, "shard int, index binary")
    )
    asked = lines.select(
        shard, F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"), F.lit(None).cast("binary").alias("index"),
        "id", "key", "fingerprint",
    )
    offered = index.select(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"), "index",
        *(F.lit(None).cast("long").alias(c) for c in ("id", "key", "fingerprint")),
    )
    hits = (
        offered.unionByName(asked)
        .repartition("shard", "salt")
        .sortWithinPartitions("shard", "salt", F.col("index").isNull())
        .mapInArrow(_probe, "id long, key long, fingerprint long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("key", "fingerprint")).alias("hits"))
    )
    joined = texts.join(hits, "id", "left").drop("id")
    return appended(joined, _without_lines(min_chars), "n_lines long, n_dropped long, kept string", ["text", "hits"])


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once lines shared by five or more documents are removed."""
    return remove_repeated_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")
    )
