"""Token ids and decoded text, with chunks that documents share encoded once.

Texts are cut where a rolling hash of the last ``ROLLED`` bytes meets a pattern,
so a passage that several documents share is cut at the same places in each.  A
task encodes each distinct chunk once.  The cut may split a word, so the ids at
the ends of a chunk are not final: at every join the text between the two
chunks is encoded again, over as much of both as it takes to reach white space
on either side.  From there on the ids agree with those of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table, text_slices, texts_of
from cargolake.llm.tokens import Memo, WordEncoder, tokenizer_folder

ROLLED = 16
CHUNK_BYTES = 1024  # mean distance of cuts
CHUNKS_HELD = 16_000


def cuts(text: bytes) -> list[int]:
    """Positions between characters where the text before them calls for a cut."""
    if len(text) <= ROLLED + 8:
        return []
    data = np.frombuffer(text, np.uint8)
    words = np.ndarray((len(data) - 7,), dtype="<u8", buffer=data, strides=(1,))
    mixed = words[:-8] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:] * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed * np.uint64(0x94D049BB133111EB)) >> np.uint64(40)
    found = np.flatnonzero(mixed % np.uint64(CHUNK_BYTES) == 0) + ROLLED
    found = found[found < len(data)]
    return found[(data[found] & 0xC0) != 0x80].tolist()


class ChunkEncoder:
    """Encodes texts from remembered chunks."""

    def __init__(self, folder: str):
        self._encoder = WordEncoder(folder)
        self._chunks = Memo(self._chunk, CHUNKS_HELD)

    def _chunk(self, data: bytes) -> tuple[str, tuple[bytes, bytes] | None, str]:
        """Text before the first white space, ids and decoded text up to the last, text after it.

        A chunk without white space is all open text: its middle is None.
        """
        text = data.decode()
        words = self._encoder.words(text)
        whole = self._encoder.words(f"|{text}|")  # the bars show whether white space stands at the ends
        if len(whole) == 1:
            return text, None, ""
        head, tail = whole[0][1:], whole[-1][:-1]
        return head, self._encoder.encode(words[bool(head) : len(words) - bool(tail)]), tail

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The text's ids, as little-endian 32-bit integers, and its decoded text."""
        data = text.encode()
        edges = [0, *cuts(data), len(data)]
        ids, decoded, open_text = [], [], ""

        def settle() -> None:
            joined = self._encoder.encode([open_text] if open_text else [])
            ids.append(joined[0])
            decoded.append(joined[1])

        for start, end in zip(edges, edges[1:], strict=False):
            head, middle, tail = self._chunks[data[start:end]]
            open_text += head
            if middle is None:
                continue  # still no white space: the window grows
            settle()
            ids.append(middle[0])
            decoded.append(middle[1])
            open_text = tail
        settle()
        return b"".join(ids), b" ".join(filter(None, decoded))


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Encode and decode every text with the word vocabulary of ``folder``.

    Returns ``doc_id``, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``.  A null text counts as empty and has no ids; rows are
    independent of each other; extra columns are ignored.
    """
    folder = tokenizer_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(folder)
        for rows in text_slices(batches):
            pairs = [encoder.encode(text) for text in texts_of(rows)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([p[0] for p in pairs], pa.binary()), pa.array([p[1] for p in pairs], pa.binary())],
                ["doc_id", "ids", "decoded"],
            )

    encoded = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded binary")
    return encoded


def encoded_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Number of tokens, ids and decoded text of every document, the latter two as digests."""
    return encode_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
