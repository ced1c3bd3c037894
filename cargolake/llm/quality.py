"""Quality rules: fixed limits first, then boosted trees over text statistics.

The statistics are counted over whole texts, a batch of texts at a time.  The
trees are fitted on the driver on at most ``SAMPLE`` labelled documents; their
verdict can only get worse as the shares of symbols, repeated lines, repeated
words and capitals grow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cargolake.llm import boosted_trees
from cargolake.llm.labels import labelled_sample
from cargolake.llm.tables import read_table, text_slices, texts_of
from cargolake.llm.words import mix, not_blank, shingle_hashes, span_hashes, word_spans

SAMPLE = 4000
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Columns the trees see, with the direction in which the verdict may move.
FEATURES = {
    "symbols_per_word": -1,
    "duplicate_lines": -1,
    "repeated_words": -1,
    "capitals": -1,
    "log_words": 0,
    "word_length": 0,
    "distinct_words": 0,
    "marks_per_word": 0,
    "digits": 0,
    "words_per_line": 0,
}


def _first_seen(owner: np.ndarray, hashes: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct hashes each text has, and how often each entry's hash occurs in its text."""
    keys = mix(hashes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, inverse, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    return np.bincount(owner[first], minlength=texts), times[inverse]


def text_statistics(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The base counts (texts, 5) and the trees' columns (texts, 10)."""
    raw = [t.encode() for t in texts]
    data, start, end, n_words = word_spans(raw)
    n = len(texts)
    borders = np.concatenate([[0], np.cumsum([len(t) + 1 for t in raw], dtype=np.int64)])

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[borders])

    filled = not_blank(data)
    word_chars = per_text(filled & ((data & 0xC0) != 0x80))
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOLS)] = True
    n_symbols = per_text(symbols[data])

    # Lines that hold a word; a line that equals an earlier one of its text is a duplicate.
    _, line_start, line_end, lines = word_spans(raw, lambda d: d != 10)
    owner = np.repeat(np.arange(n), lines)
    words_before = np.concatenate([[0], np.cumsum(filled)])
    real = words_before[line_end] > words_before[line_start]
    line_hash = span_hashes(data, line_start[real], line_end[real])
    n_lines = np.bincount(owner[real], minlength=n)
    n_dup_lines = n_lines - _first_seen(owner[real], line_hash, n)[0]

    # Words inside runs of five words that occur more than once in their text.
    hashes = span_hashes(data, start, end)
    distinct = _first_seen(np.repeat(np.arange(n), n_words), hashes, n)[0]
    runs_hash, runs = shingle_hashes(hashes, n_words, REPEAT_WINDOW)
    owner = np.repeat(np.arange(n), runs)
    full = n_words[owner] >= REPEAT_WINDOW
    repeated = (_first_seen(owner, runs_hash, n)[1] > 1) & full
    place = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(np.cumsum(n_words) - n_words, runs)
    edges = np.zeros(len(hashes) + REPEAT_WINDOW + 1, np.int64)
    np.add.at(edges, place[repeated], 1)
    np.add.at(edges, place[repeated] + REPEAT_WINDOW, -1)
    covered = np.cumsum(edges)[: len(hashes)] > 0
    n_repeat = np.bincount(np.repeat(np.arange(n), n_words)[covered], minlength=n)

    upper = per_text((data >= 65) & (data <= 90))
    lower = per_text((data >= 97) & (data <= 122))
    marks = per_text(filled & (data < 128)) - upper - lower
    digits = per_text((data >= 48) & (data <= 57))
    words = np.maximum(n_words, 1)
    columns = [
        n_symbols / words, n_dup_lines / np.maximum(n_lines, 1), n_repeat / words, upper / np.maximum(upper + lower, 1),
        np.log1p(n_words), word_chars / words, distinct / words, marks / words, digits / words, n_words / np.maximum(n_lines, 1),
    ]
    return np.stack([n_words, word_chars, n_symbols, n_dup_lines, n_repeat], axis=1), np.stack(columns, axis=1)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> boosted_trees.Trees:
    """Trees for the ``quality`` label (1: good) of at most ``sample`` documents."""
    texts, good = labelled_sample(docs, labels, "quality", sample)
    if not texts:
        return boosted_trees.fit(np.zeros((1, len(FEATURES))), np.ones(1), [*FEATURES.values()])
    rows = [text_statistics(texts[a : a + 200])[1] for a in range(0, len(texts), 200)]
    return boosted_trees.fit(np.concatenate(rows), good, [*FEATURES.values()])


def judge_documents(docs: DataFrame, trees: boosted_trees.Trees) -> DataFrame:
    """Base counts and verdict of every text.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``quality`` (0 to 1) and
    ``kept``.  Null texts have no words and fail; extra columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=2 << 20):
            counts, columns = text_statistics(texts_of(rows))
            failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEATED_PERCENT * counts[:, 0])
            quality = 1 / (1 + np.exp(-shared.value.predict(columns)))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *map(pa.array, counts.T.copy()), pa.array(failed), pa.array(quality), pa.array(~failed & (quality >= 0.5))],
                ["doc_id", *COUNTS, "base_failed", "quality", "kept"],
            )

    schema = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document, by trees fitted to the quality labels."""
    docs = read_table(spark, folder, "documents")
    return judge_documents(docs, fit_quality(docs, read_table(spark, folder, "labels")))
