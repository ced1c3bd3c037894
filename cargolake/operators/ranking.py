"""Ranks that stay distributed.

``first_per_key``
    Keeps one row per key by a total order.  Spark plans it as a window with
    a group limit, which already cuts each key to one row per map task before
    the shuffle, so a hot key (even the one holding null ids) costs one row per
    task on the reduce side.

``dense_rank_values``
    A global dense rank computed over the *distinct* values only, then joined
    back.  The window that numbers the values runs in one partition, so it is
    meant for columns whose distinct values are bounded by the lookup
    dimensions (a mean per carrier and port) rather than by the number of orders.

``number_values``
    The same ranks over any number of distinct values, numbered by the whole cluster.

``rank_within_groups``
    SQL ``rank()`` (gaps after ties) inside groups, computed from counts per
    (group, value): the rank of a row is one plus the number of rows of its
    group that sort strictly before its value.  A hot group is pre-aggregated
    map-side instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.operators.broadcast import broadcast_measured
from cargolake.operators.running import running_totals


def sort_key(column: str, ascending: bool = True, nulls_last: bool = False) -> Column:
    c = F.col(column)
    if ascending:
        return c.asc_nulls_last() if nulls_last else c.asc_nulls_first()
    return c.desc_nulls_last() if nulls_last else c.desc_nulls_first()


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (null keys form one group): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_first_rn", F.row_number().over(w)).where(F.col("_first_rn") == 1).drop("_first_rn")


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join on ``keys`` where null equals null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def dense_rank_values(
    df: DataFrame,
    value: str,
    rank_col: str,
    ascending: bool = True,
    nulls_last: bool = False,
) -> DataFrame:
    """Distinct ``value`` (null included when present) with its dense rank as ``rank_col``."""
    distinct = df.select(value).distinct()
    w = Window.orderBy(sort_key(value, ascending, nulls_last))
    return distinct.withColumn(rank_col, F.dense_rank().over(w).cast("int"))


def number_values(df: DataFrame, value: str, rank_col: str, ascending: bool = True, nulls_last: bool = False) -> DataFrame:
    """As ``dense_rank_values``, without a limit on the number of distinct values."""
    distinct = df.select(value).distinct().withColumn("_one", F.lit(1).cast("bigint"))
    numbered = running_totals(distinct, [], [sort_key(value, ascending, nulls_last)], "_one", rank_col)
    return numbered.select(value, F.col(rank_col).cast("int").alias(rank_col))


def with_dense_rank(
    df: DataFrame,
    value: str,
    rank_col: str,
    ascending: bool = True,
    nulls_last: bool = False,
    ranked_over: DataFrame | None = None,
) -> DataFrame:
    """Add the global dense rank of ``value`` to every row of ``df``.

    ``ranked_over`` names the rows whose values define the ranking when it is
    a superset of ``df`` (ranks then keep the gaps of the larger set).
    """
    ranks = dense_rank_values(ranked_over if ranked_over is not None else df, value, rank_col, ascending, nulls_last)
    return null_safe_join(df, ranks, [value], "left")


def rank_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    rank_col: str,
    ascending: bool = True,
    nulls_last: bool = False,
) -> DataFrame:
    """Add SQL ``rank()`` of ``value`` inside ``groups`` (null groups are one group).

    The ranks are counted first, so that ``df`` isn't shuffled to reach them when they are few.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_rows"))
    w = (
        Window.partitionBy(*groups)
        .orderBy(sort_key(value, ascending, nulls_last))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = counts.select(
        *groups,
        value,
        (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return null_safe_join(df, broadcast_measured(ranks), [*groups, value], "left")
