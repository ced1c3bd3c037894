"""Toxicity scores from a recurrent network over words and their characters.

Each word enters the network with what the training texts say about it: the
evidence of the word itself, and the strongest and mean evidence of its runs of
four characters, which also speaks for words never seen before.  The network
reads overlapping windows of ``WINDOW`` words in both directions; a text's score
comes from its strongest windows, over its whole length.

The model is fitted on the driver on at most ``SAMPLE`` labelled documents and is
a few hundred kilobytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm import gated_network as network
from cargolake.llm.labels import held_out, labelled_sample
from cargolake.llm.tables import appended, carried, read_table, texts_of
from cargolake.llm.words import span_hashes, word_spans

SAMPLE = 4000
WINDOW = 32
STRIDE = 16
BUCKETS = 1 << 16
INPUTS = 4
THRESHOLD = 0.5
PART = 200  # training texts held as arrays at a time


def _letters(data: np.ndarray) -> np.ndarray:
    lower = data | 32
    return ((lower >= 97) & (lower <= 122)) | (data >= 128)


@dataclass
class Words:
    """Hashed words and character runs of a batch of texts."""

    words: np.ndarray  # bucket of each word
    counts: np.ndarray  # words of each text
    runs: np.ndarray  # buckets of all runs of four characters
    lengths: np.ndarray  # runs of each word

    @classmethod
    def of(cls, texts: list[str]) -> Words:
        data, start, end, counts = word_spans([t.encode() for t in texts], _letters)
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        buckets = (span_hashes(data, start, end) % np.uint64(BUCKETS)).astype(np.int32)
        lengths = np.maximum(end - start - 3, 0)
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(start, lengths)
        four = np.ndarray((max(len(data) - 3, 0),), "<u4", data, strides=(1,))[at].astype(np.uint64)
        runs = ((four * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32)
        return cls(buckets, counts, runs, lengths)


def _holders(owner: np.ndarray, buckets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """How many other and how many toxic texts hold each bucket (2, BUCKETS)."""
    seen = np.unique(owner.astype(np.int64) * BUCKETS + buckets)
    toxic = labels[seen // BUCKETS] > 0
    return np.stack([np.bincount(seen[toxic == side] % BUCKETS, minlength=BUCKETS) for side in (False, True)])


def _evidence(holders: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Smoothed log ratio, by bucket, of the shares of toxic and other texts that hold it."""
    good, bad = holders
    ratio = np.log((bad + 0.5) / (labels.sum() + 1)) - np.log((good + 0.5) / (len(labels) - labels.sum() + 1))
    return (ratio * (bad + good) / (bad + good + 4)).astype(np.float32)


@dataclass
class ToxicityModel:
    word_evidence: np.ndarray
    run_evidence: np.ndarray
    weights: dict[str, np.ndarray]
    scale: np.ndarray  # of the strongest window, of the strongest four, and a constant

    def inputs(self, words: Words) -> np.ndarray:
        """Four numbers for each word."""
        out = np.zeros((len(words.words) + 1, INPUTS), np.float32)  # the last row stands for no word
        out[:-1, 0] = self.word_evidence[words.words]
        long = np.flatnonzero(words.lengths)
        if len(long):
            values = self.run_evidence[words.runs]
            first = (np.cumsum(words.lengths) - words.lengths)[long]
            out[long, 1] = np.maximum.reduceat(values, first)
            out[long, 2] = np.add.reduceat(values, first) / words.lengths[long]
        out[:-1, 3] = np.minimum(words.lengths, 20) / 10
        return out

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Inputs and presence of all overlapping windows, their texts, and their plain evidence."""
        counts = words.counts
        held = 1 + np.maximum(-(-(counts - WINDOW) // STRIDE), 0)
        text = np.repeat(np.arange(len(counts)), held)
        number = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
        place = number * STRIDE + np.arange(WINDOW)[:, None]
        present = place < counts[text]
        index = np.where(present, (np.cumsum(counts) - counts)[text] + place, len(words.words))
        x = self.inputs(words)[index]
        return x, present.astype(np.float32), text, x[:, :, :3].sum(axis=(0, 2))

    def features(self, words: Words) -> np.ndarray:
        x, present, text, _ = self.windows(words)
        logits = np.concatenate(
            [network.predict(x[:, a : a + 1024], present[:, a : a + 1024], self.weights) for a in range(0, len(text), 1024)]
        )
        order = np.lexsort((-logits, text))
        held = np.bincount(text, minlength=len(words.counts))
        first = np.cumsum(held) - held
        logits = logits[order]
        best = [logits[first + np.minimum(k, held - 1)] for k in range(4)]
        return np.stack([best[0], np.mean(best, axis=0), np.ones(len(held))], axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return network.sigmoid(self.features(Words.of(texts)) @ self.scale)


def fit(texts: list[str], labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Fit on labelled texts: evidence from one half, network and scale from the other."""
    half = len(texts) // 2
    labels = np.asarray(labels, np.float32)
    parts = [slice(a, min(a + PART, end)) for first, end in ((0, half), (half, len(texts))) for a in range(first, end, PART)]
    word_holders, run_holders = np.zeros((2, 2, BUCKETS), np.int64)
    for part in [p for p in parts if p.stop <= half]:
        words = Words.of(texts[part])
        owner = np.repeat(np.arange(len(words.counts)), words.counts)
        word_holders += _holders(owner, words.words, labels[part])
        run_holders += _holders(np.repeat(owner, words.lengths), words.runs, labels[part])
    model = ToxicityModel(
        _evidence(word_holders, labels[:half]),
        _evidence(run_holders, labels[:half]),
        network.new_weights(INPUTS),
        np.array([1.0, 0.0, 0.0]),
    )
    rng, own, second = np.random.default_rng(seed), labels[half:], [p for p in parts if p.stop > half]
    if not second:
        return model
    chosen = []
    for part in second:
        x, present, text, evidence = model.windows(Words.of(texts[part]))
        # From each text its most suspicious window, and from the clean ones another.
        order = np.lexsort((-evidence, text))
        held = np.bincount(text, minlength=len(texts[part]))
        start = np.cumsum(held) - held
        others = order[start + rng.integers(0, held)][labels[part] == 0]
        picked = np.concatenate([order[start], others])
        chosen.append((x[:, picked], present[:, picked], labels[part][text[picked]]))
    x, present, marks = (np.concatenate([c[i] for c in chosen], axis=-1 if i != 0 else 1) for i in range(3))
    model.weights = network.train(x, present, marks, seed=seed)
    found = np.concatenate([model.features(Words.of(texts[part])) for part in second])
    for _ in range(30):  # Newton steps of a logistic fit with a small penalty
        p = network.sigmoid(found @ model.scale)
        slope = found.T @ (p - own) + 0.1 * model.scale
        curve = (found * (p * (1 - p))[:, None]).T @ found + 0.1 * np.eye(3)
        model.scale = model.scale - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return model


def fit_on_tables(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """The model of the labelled documents; ``labels`` has ``doc_id`` and ``toxic`` (0 or 1)."""
    return fit(*labelled_sample(docs, labels, "toxic", sample))


def score_documents(docs: DataFrame, model: ToxicityModel, carry: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every text, read to its end.

    Null texts count as empty and get the score of a text without words; of
    other columns only those named in ``carry`` stay, in a struct ``carried``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return appended(
        docs.select("doc_id", "text", *carried(carry)),
        lambda rows: [pa.array(shared.value.scores(texts_of(rows)), pa.float64())],
        "score double",
        ["text"],
        limit=1 << 20,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the label-free fifth marked."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_tables(docs, read_table(spark, folder, "labels"))
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
