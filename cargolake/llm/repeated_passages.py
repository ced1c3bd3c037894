"""Removal of passages that repeat anywhere in the corpus, byte for byte.

A byte goes if some window of ``length`` bytes that covers it also starts at
another place, in the same text or in another one.

1. Texts are cut into pieces at content-defined anchors (``anchors.py``), so
   equal windows always meet under the same anchor.  Only anchors that occur
   more than once go on, be it in two pieces or twice in one.
2. Pieces are grouped by their content.  A piece that occurs twice or more is a
   repeat as a whole, however many copies it has.
3. Different pieces under one anchor, and single pieces that may repeat inside
   themselves, are indexed together, a bounded number at a time, in a run-compressed Burrows-Wheeler index (``run_index.py``), which
   marks their long matches.  Anchors with more than ``INDEXED`` different
   pieces are settled by counting their single windows instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.anchors import pieces
from cargolake.llm.run_index import longest_other_match
from cargolake.llm.tables import appended, as_batch, carried, read_table, text_slices, texts_of, written

WINDOW_BYTES = 200
INDEXED = 4096  # different pieces under one anchor that one index takes
INDEX_BYTES = 200_000  # text indexed at a time, if its anchors allow

_KEY = ["id", "text_hash"]


def _keyed(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Texts under a key that rows share only if both id and text are equal."""
    return docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(1 << 63))).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).alias("text"),
        *carried(carry),
    )


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            *_, anchor, again = pieces([t.encode() for t in texts_of(rows)], length)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(anchor, anchor[again]))], ["anchor"])

    return run


def _pieces(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            texts = [t.encode() for t in texts_of(rows)]
            owner, start, windows, anchor, _ = pieces(texts, length)
            ends = start + windows + length - 1
            digests = [
                hashlib.blake2b(texts[t][a:b], digest_size=16).digest()
                for t, a, b in zip(owner.tolist(), start.tolist(), ends.tolist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id").take(pa.array(owner)),
                    rows.column("text_hash").take(pa.array(owner)),
                    pa.array(start, pa.int32()),
                    pa.array(windows, pa.int32()),
                    pa.array(anchor),
                    pa.array(digests, pa.binary()),
                ],
                ["id", "text_hash", "start", "windows", "anchor", "content"],
            )

    return run


_CUT = pa.schema(
    [
        ("id", pa.int64()),
        ("text_hash", pa.int64()),
        ("start", pa.int32()),
        ("anchor", pa.int64()),
        ("single", pa.bool_()),
        ("wide", pa.bool_()),
        ("piece", pa.binary()),
    ]
)


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            out: dict[str, list] = {field.name: [] for field in _CUT}
            ids, hashes = rows.column("id").to_pylist(), rows.column("text_hash").to_pylist()
            for i, text, spots in zip(range(len(ids)), texts_of(rows), rows.column("spots").to_pylist(), strict=True):
                data = text.encode()
                for spot in spots:
                    start = spot["start"]
                    out["id"].append(ids[i])
                    out["text_hash"].append(hashes[i])
                    out["start"].append(start)
                    out["anchor"].append(spot["anchor"])
                    out["single"].append(spot["single"])
                    out["wide"].append(spot["wide"])
                    out["piece"].append(data[start : start + spot["windows"] + length - 1])
            yield as_batch(_CUT, **out)

    return run


_SPAN = pa.schema([("id", pa.int64()), ("text_hash", pa.int64()), ("begin", pa.int32()), ("end", pa.int32())])


def _indexed(length: int):
    """Mark repeated windows among pieces that arrive sorted by anchor."""

    def spans(held: list[tuple]) -> pa.RecordBatch:
        matches = longest_other_match([row[4] for row in held])
        out: dict[str, list] = {field.name: [] for field in _SPAN}
        for (_, ident, text_hash, start, _, single), match in zip(held, matches, strict=True):
            if not single:
                continue  # already known to repeat as a whole
            repeated = np.flatnonzero(np.diff(np.concatenate([[0], match >= length, [0]]).astype(np.int8)))
            for a, b in repeated.reshape(-1, 2).tolist():
                out["id"].append(ident)
                out["text_hash"].append(text_hash)
                out["begin"].append(start + a)
                out["end"].append(start + b + length - 1)
        return as_batch(_SPAN, **out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("anchor", "id", "text_hash", "start", "piece", "single")]
            for row in zip(*columns, strict=True):
                if size >= INDEX_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield spans(held)

    return run


def _windows(length: int):
    """Every single window of each piece with a digest of its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, piece in enumerate(batch.column("piece").to_pylist()):
                count = len(piece) - length + 1
                row = batch.slice(i, 1)
                begin = row.column("start")[0].as_py() + np.arange(count, dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(pa.array([row.column(c)[0].as_py()] * count, row.column(c).type) for c in ("id", "text_hash", "single")),
                        pa.array(begin),
                        pa.array([hashlib.blake2b(piece[a : a + length], digest_size=16).digest() for a in range(count)]),
                    ],
                    ["id", "text_hash", "single", "begin", "window"],
                )

    return run


def repeated_spans(texts: DataFrame, length: int = WINDOW_BYTES, indexed: int = INDEXED) -> DataFrame:
    """Byte spans (id, text_hash, begin, end) covered by repeated windows; they may overlap."""
    anchors = (
        texts.select("text")
        .mapInArrow(_anchors(length), "anchor long")
        .groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor")
    )
    found = texts.select(*_KEY, "text").mapInArrow(
        _pieces(length), "id long, text_hash long, start int, windows int, anchor long, content binary"
    )
    found = written(found.join(anchors, "anchor", "left_semi"), "repeated-anchors")
    contents = written(
        found.groupBy("anchor", "content").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct(*_KEY, "start", "windows")).alias("at")
        ),
        "piece-contents",
    )

    # Pieces that occur more than once, in all their places.
    whole = found.join(contents.filter("copies > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    whole = whole.select(*_KEY, F.col("start").alias("begin"), (F.col("start") + F.col("windows") + length - 1).alias("end"))

    # Anchors with different pieces, or with a single one that holds the anchor twice:
    # fetch one text for each content and compare them.
    varied = (
        contents.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("contents"), F.sum("copies").alias("places"))
        .filter("contents > 1 or places = 1")
        .drop("places")
    )
    spots = (
        contents.join(varied, "anchor")
        .select(
            "at.id",
            "at.text_hash",
            F.struct(
                "at.start", "at.windows", "anchor",
                (F.col("copies") == 1).alias("single"),
                (F.col("contents") > indexed).alias("wide"),
            ).alias("spot"),
        )
        .groupBy(*_KEY)
        .agg(F.collect_list("spot").alias("spots"))
    )
    cut = written(
        texts.select(*_KEY, "text")
        .join(spots, _KEY)
        .mapInArrow(_cut(length), "id long, text_hash long, start int, anchor long, single boolean, wide boolean, piece binary"),
        "varied-pieces",
    )
    matched = (
        cut.filter("not wide")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_indexed(length), "id long, text_hash long, begin int, end int")
    )
    windows = cut.filter("wide").mapInArrow(
        _windows(length), "id long, text_hash long, single boolean, begin int, window binary"
    )
    frequent = windows.groupBy("window").count().filter("count > 1")
    counted = (
        windows.join(frequent, "window", "left_semi")
        .filter("single")
        .select(*_KEY, "begin", (F.col("begin") + length).alias("end"))
    )
    return whole.unionByName(matched).unionByName(counted)


def _without_spans(rows: pa.RecordBatch) -> list[pa.Array]:
    sizes, removed, counts, kept = [], [], [], []
    for text, spans in zip(texts_of(rows), rows.column("spans").to_pylist(), strict=True):
        data, parts, end, runs = text.encode(), [], 0, 0
        for span in sorted((s["begin"], s["end"]) for s in spans or ()):
            if span[0] > end or not runs:
                parts.append(data[end : span[0]])
                runs += 1
            end = max(end, span[1])
        parts.append(data[end:])
        rest = b"".join(parts)
        sizes.append(len(data))
        removed.append(len(data) - len(rest))
        counts.append(runs)
        kept.append(rest)
    return [*(pa.array(column, pa.int64()) for column in (sizes, removed, counts)), pa.array(kept, pa.binary())]


def remove_repeated_passages(
    docs: DataFrame, length: int = WINDOW_BYTES, indexed: int = INDEXED, carry: Sequence[str] = ()
) -> DataFrame:
    """Drop every byte covered by a repeated window of ``length`` bytes (at least 64).

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs) and ``kept`` (the remaining bytes; a cut may split a character).  Null
    texts count as empty; every row counts as a text of its own, so repeated
    rows are copies of each other; an empty table gives an empty result; of
    other columns only those named in ``carry`` stay, in a struct ``carried``.
    """
    texts = _keyed(docs)
    spans = (
        repeated_spans(texts, length, indexed)
        .groupBy(*_KEY)
        .agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )
    joined = _keyed(docs, carry).join(spans, _KEY, "left").drop(*_KEY)
    return appended(
        joined, _without_spans, "n_bytes long, n_removed long, n_spans long, kept binary", ["text", "spans"]
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once repeated 200-byte passages are removed."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
