"""Document fingerprints by consistent weighted sampling.

A text's terms are its runs of five words, weighted by how often they occur.
The weights are whole numbers, so a term of weight w stands for w numbered
copies, and each copy has a hash of its own.  The copies are dealt over
``SLOTS`` slots by hash, and each slot keeps its smallest one as a sample.  A
heavy term thus spreads over many slots, and every slot samples the whole
weight of the text.  Two texts agree on a slot that either fills with the
probability of their generalised Jaccard similarity (sum of minimum weights over
sum of maximum weights), at the cost of one hash for each word of a text.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargolake.llm.tables import read_table

SHINGLE_WORDS = 5
SLOTS = 128  # 7 bits of a sample
LOWEST_ID = -(1 << 63)

# A sample is one long: slot (7 bits), then the rest of the copy's hash (56 bits).
_SLOT_SHIFT = 56


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times inside ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _terms(text: Column) -> Column:
    """Sorted hashes of the word runs that start at each word (shorter at the end)."""

    def shingles(words: Column) -> Column:
        runs = [F.slice(words, start + 1, F.size(words)).alias(f"w{start}") for start in range(SHINGLE_WORDS)]
        names = [f"w{start}" for start in range(SHINGLE_WORDS)]
        return F.transform(F.arrays_zip(*runs), lambda run: F.xxhash64(*[run[name] for name in names]))

    return F.sort_array(_let(F.split(text, r"\s+"), shingles))


def signature(text: Column) -> Column:
    """A text's samples, one long for each slot that has terms, in slot order."""

    def copies(terms: Column) -> Column:
        first = F.array_compact(
            F.transform(
                terms,
                lambda term, i: F.when((i == 0) | (term != F.get(terms, i - 1)), i),
            )
        )
        return _let(
            first,
            lambda starts: F.flatten(
                F.transform(
                    starts,
                    lambda start, i: F.transform(
                        F.sequence(F.lit(0), F.coalesce(F.get(starts, i + 1), F.size(terms)) - start - 1),
                        lambda copy: F.shiftrightunsigned(F.xxhash64(F.get(terms, start), copy), 1),
                    ),
                )
            ),
        )

    def smallest(samples: Column) -> Column:
        slot = lambda sample: F.shiftright(sample, _SLOT_SHIFT)
        return F.filter(
            samples, lambda sample, i: (i == 0) | (slot(sample) != slot(F.get(samples, i - 1)))
        )

    return _let(F.sort_array(_let(_terms(text), copies)), smallest)


def likeness(one: Column, other: Column) -> Column:
    """Share of agreeing samples among the slots that either signature fills."""
    slots = lambda samples: F.transform(samples, lambda s: F.shiftright(s, _SLOT_SHIFT))
    return F.size(F.array_intersect(one, other)) / F.size(F.array_union(slots(one), slots(other)))


def as_text(samples: Column) -> Column:
    """Five hexadecimal digits for each sample: its slot and 13 bits of its hash."""
    digits = lambda s: F.shiftleft(F.shiftright(s, _SLOT_SHIFT), 13) + s.bitwiseAND(F.lit((1 << 13) - 1))
    return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(digits(s)), 5, "0")), ""))


def _with_next(docs: DataFrame, blocks: int) -> tuple[DataFrame, Window]:
    """Deal documents into ``blocks`` ranges of ids, each with the first row of the next range.

    Range edges are quantiles of the ids.  The rows are shuffled once; a window
    over ``block`` then sees every document followed by its successor.  Copied
    rows have ``copied`` 1 and sort last.
    """
    keyed = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(LOWEST_ID)).alias("id")
    )
    edges = keyed.approxQuantile("id", [i / blocks for i in range(1, blocks)], 0.2 / blocks) if blocks > 1 else []
    edges = sorted({int(edge) for edge in edges})
    lowest = keyed.agg(F.min("id")).first()[0]
    step = max(1, int(len(edges) ** 0.5))
    groups = [edges[i : i + step] for i in range(0, len(edges), step)]

    def array(values: list) -> Column:
        return F.array(*[F.lit(v).cast("long") for v in values]) if values else F.array().cast("array<bigint>")

    def passed(values: Column) -> Column:
        return F.size(F.filter(values, lambda edge: edge <= F.col("id")))

    # Edges at or below the id: whole groups first, then inside the last group begun.
    begun = passed(array([group[0] for group in groups]))
    inside = passed(F.coalesce(F.element_at(F.array(*map(array, groups)), F.greatest(F.col("begun"), F.lit(1))), array([]))) if groups else F.lit(0)
    placed = keyed.withColumn("begun", begun).withColumn(
        "own", F.when(F.col("begun") == 0, 0).otherwise((F.col("begun") - 1) * step + inside)
    )
    is_edge = (F.get(array(edges), F.col("own") - 1) == F.col("id")) if edges else F.lit(False)
    places = F.array_compact(
        F.array(
            F.struct(F.col("own").alias("block"), F.lit(0).alias("copied")),
            F.when((F.col("own") > 0) & is_edge, F.struct((F.col("own") - 1).alias("block"), F.lit(1).alias("copied"))),
            F.when(F.col("id") == F.lit(lowest), F.struct(F.lit(len(edges)).alias("block"), F.lit(1).alias("copied"))),
        )
    )
    dealt = placed.select("doc_id", "id", "text", F.explode(places).alias("place")).select(
        "doc_id", "id", "text", "place.block", "place.copied"
    )
    return dealt, Window.partitionBy("block").orderBy("copied", "id", "text")


def document_fingerprints(docs: DataFrame, blocks: int | None = None) -> DataFrame:
    """Fingerprint each text and its edited version, and compare both with their neighbours.

    The edited text replaces the last half of the code points by the beginning
    of the next document in ascending ``doc_id`` order (after the last comes
    the first).  Null texts count as empty, null ids sort first, rows that
    share an id are ordered by text; extra columns are ignored.  An empty table
    gives an empty result.  ``blocks`` is the number of id ranges (default:
    four for each shuffle partition).
    """
    spark = docs.sparkSession
    blocks = blocks or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt, order = _with_next(docs, blocks)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = (
        dealt.withColumn("next_text", F.lead("text").over(order))
        .withColumn(
            "edited",
            F.concat(
                F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                F.coalesce(F.substring(F.col("next_text"), F.lit(1), half), F.lit("")),
            ),
        )
        .select(
            "doc_id", "id", "text", "block", "copied",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited"), 256).alias("edited_sha256"),
            signature(F.col("text")).alias("own"),
            F.when(F.col("copied") == 0, signature(F.col("edited"))).alias("changed"),
        )
    )
    compared = edited.withColumn("following", F.lead("own").over(order)).filter("copied = 0")
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def fingerprint_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of the corpus and of its edited text."""
    return document_fingerprints(read_table(spark, folder, "documents"))
