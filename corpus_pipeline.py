"""A training corpus from raw documents, in five stages.

Each stage reads what the one before it kept: toxic documents go, then lines that
many documents share, near duplicates but one of each class, and passages that
repeat anywhere; what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.llm import toxicity
from cargolake.llm.near_duplicates import near_duplicate_classes
from cargolake.llm.packing import pack_documents
from cargolake.llm.repeated_lines import remove_repeated_lines
from cargolake.llm.repeated_passages import remove_repeated_passages
from cargolake.llm.tables import read_table, written


def _replaced(docs: DataFrame, result: DataFrame, text: Column, removed: str) -> DataFrame:
    """The documents with their new texts, without those that lost all they had."""
    columns = {name: F.col(f"carried.{name}") for name in docs.columns}
    columns["text"] = F.when(F.col(removed) == 0, F.col("carried.text")).otherwise(text)
    columns["n_chars"] = F.length(columns["text"]).cast(docs.schema["n_chars"].dataType)
    return result.filter((F.col(removed) == 0) | (F.trim(text) != "")).select(
        *(value.alias(name) for name, value in columns.items())
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit_on_tables(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    scored = toxicity.score_documents(docs, model, docs.columns)
    return scored.filter(F.col("score") < toxicity.THRESHOLD).select("carried.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    return _replaced(docs, remove_repeated_lines(docs, carry=docs.columns), F.col("kept"), "n_dropped")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates: the one with the smallest id."""
    classes = near_duplicate_classes(docs)
    others = classes.filter(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that occur elsewhere."""
    # A cut inside a character leaves broken bytes at its edges.
    readable = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", "")
    return _replaced(docs, remove_repeated_passages(docs, carry=docs.columns), readable, "n_removed")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens from all that is left."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
