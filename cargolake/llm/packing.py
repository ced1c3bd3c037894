"""Packing documents into fixed-length training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared lengths).  Pieces are placed from the longest down.  Each goes to the
open sequence that has room in every respect and is left with the smallest
weighted norm of residual capacity, or, on request, to the one whose residual
capacity has the largest weighted dot product with the piece's demand.

Pieces are dealt at random into groups that tasks pack on their own; a group
leaves at most a sequence or so partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table, text_slices, texts_of, written
from cargolake.llm.tokens import ByteEncoder, as_bytes, tokenizer_folder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PIECES_PER_GROUP = 8192


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each residual counts when choosing."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS**2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    choose: str = "norm"  # or "dot"


def best_fit(lengths: np.ndarray, capacity: Capacity = Capacity()) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece; every length must fit an empty sequence."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], np.float64)
    weights = np.array(capacity.weights)[:, None]
    sequence = np.empty(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    # Residual capacities of the open sequences, one column each, and their numbers.
    residual = np.zeros((3, len(lengths)))
    number = np.zeros(len(lengths), np.int64)
    open_, made = 0, 0
    order = np.argsort(-lengths, kind="stable")
    shortest = int(lengths.min()) if len(lengths) else 0
    for piece in order.tolist():
        length = int(lengths[piece])
        demand = np.array([length, 1.0, float(length) ** 2])
        if (demand > limits).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        left = residual[:, :open_] - demand[:, None]
        fits = np.flatnonzero((left >= 0).all(axis=0))
        if len(fits):
            if capacity.choose == "dot":
                score = -(weights[:, 0] * demand / limits**2) @ residual[:, fits]
            else:
                score = (weights * (left[:, fits] / limits[:, None]) ** 2).sum(axis=0)
            at = int(fits[np.argmin(score)])
        else:
            at = open_
            residual[:, at], number[at] = limits, made
            open_, made = open_ + 1, made + 1
        offset[piece] = capacity.tokens - residual[0, at]
        sequence[piece] = number[at]
        residual[:, at] -= demand
        if residual[0, at] < shortest or residual[1, at] < 1:  # full: close it
            open_ -= 1
            residual[:, at], number[at] = residual[:, open_], number[open_]
    return sequence, offset


def _tokenized(folder: str, tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(folder)
        end = as_bytes([END_OF_DOCUMENT])
        for rows in text_slices(batches):
            owner, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(texts_of(rows)):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                # The first piece takes what whole pieces leave.
                edges = [0, *range(total % tokens or tokens, total + 1, tokens)]
                for number, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    owner.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id").take(pa.array(owner, pa.int64())),
                    pa.array(piece, pa.int32()),
                    *(pa.array(column, pa.int64()) for column in (start, length, crc)),
                ],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def pack_documents(docs: DataFrame, folder: str | None = None, capacity: Capacity = Capacity()) -> DataFrame:
    """Tokenize every text and place its pieces in sequences.

    A document is its ids and an end mark; documents longer than a sequence are
    cut into full pieces, with the shorter piece first.  Returns one row for
    each piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id``, ``offset``.  Null texts count as empty (only the end mark),
    every row is a document of its own, extra columns are ignored.
    """
    pieces = written(
        docs.select("doc_id", "text").mapInArrow(
            _tokenized(tokenizer_folder(folder), capacity.tokens),
            "doc_id long, piece int, start long, length long, ids_crc32 long",
        ),
        "token-pieces",
    )
    groups = 1 + pieces.count() // PIECES_PER_GROUP

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = best_fit(table.column("length").to_numpy(), capacity)
        first = table.column("group")[0].as_py() << 32
        return (
            table.drop_columns(["group"])
            .append_column("sequence_id", pa.array(first + sequence))
            .append_column("offset", pa.array(offset))
        )

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (
        pieces.withColumn("group", group)
        .groupBy("group")
        .applyInArrow(
            pack,
            "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        )
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
