"""Keyed loads into Parquet folder targets.

``insert_if_absent``
    Star tables: keep one row per key, refuse rows with a null key part,
    drop keys the target already holds (an anti join against the target's
    keys) and append the rest.  Existing rows never change, so loading the
    same input twice inserts nothing the second time.

``append_snapshot``
    Analytic tables: every run appends all rows with fresh surrogate ids
    that continue after the largest id already in the target.

Both assume a single writer per target.  A target folder that does not exist
yet counts as empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from cargolake.operators.broadcast import BROADCAST_ROW_LIMIT
from cargolake.operators.computed import computed_once
from cargolake.operators.dealing import dealt_by_key
from cargolake.operators.ranking import first_per_key, sort_key
from cargolake.operators.surrogate import assign_sequential_ids


# A missing folder, and one without data files.
NOTHING_WRITTEN = {"PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"}


def read_target(spark: SparkSession, path: str) -> DataFrame | None:
    """The target's rows, or None when nothing was written there yet.

    Any other trouble with reading the target is raised, so that a damaged
    table never counts as an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in NOTHING_WRITTEN:
            return None
        raise


def repeated_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The keys that several rows share; only keys are shuffled."""
    counts = dealt_by_key(rows.select(*keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    return computed_once(counts.where(F.col("_rows") > 1).select(*keys))


def _one_per_key(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of each key by ``order``; rows that are alone with their key stay where they are."""
    repeated, by = repeated_keys(rows, keys), [sort_key(c) for c in order]
    if repeated.count() > BROADCAST_ROW_LIMIT:
        return first_per_key(dealt_by_key(rows, keys), keys, by)
    alone, shared = (rows.join(F.broadcast(repeated), list(keys), how) for how in ("left_anti", "left_semi"))
    return alone.unionByName(first_per_key(shared, keys, by)).select(*rows.columns)


def rows_to_insert(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
) -> DataFrame:
    """One row per new non-null key: the first by ``order`` (default: all other columns)."""
    order = list(order) if order is not None else [c for c in incoming.columns if c not in keys]
    not_null = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    candidates = incoming.where(not_null)
    if not order:
        candidates = candidates.dropDuplicates(list(keys))
    elif existing is None:
        return _one_per_key(candidates, keys, order)
    else:
        # Dealt by key first, so that rows are sorted only once, also to meet the stored keys.
        candidates = first_per_key(dealt_by_key(candidates, keys), keys, [sort_key(c) for c in order])
    return candidates if existing is None else candidates.join(existing.select(*keys).hint("merge"), list(keys), "left_anti")


def insert_if_absent(
    spark: SparkSession,
    incoming: DataFrame,
    target: str,
    keys: Sequence[str],
    order: Sequence[str] | None = None,
) -> int:
    """Append the rows whose key is new to ``target``; return how many were inserted.

    ``incoming`` is read several times, so it should be cheap to read.  The number
    inserted is the growth of the target, counted before and after from file metadata.
    """
    existing = read_target(spark, target)
    before = existing.count() if existing is not None else 0
    rows_to_insert(incoming, existing, keys, order).write.mode("append").option("compression", "zstd").parquet(target)
    return spark.read.parquet(target).count() - before


def max_id(existing: DataFrame | None, id_col: str) -> int:
    if existing is None:
        return 0
    value = existing.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def append_snapshot(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    id_col: str,
    order: Sequence[str] | None = None,
) -> None:
    """Append ``rows`` with ids ``max + 1 .. max + n`` in column ``id_col`` first."""
    start = max_id(read_target(spark, target), id_col)
    order = list(order) if order is not None else rows.columns
    with_ids = assign_sequential_ids(rows, id_col, order, start=start)
    with_ids.select(id_col, *rows.columns).write.mode("append").option("compression", "zstd").parquet(target)
