"""Size-checked broadcast of lookup sides.

A join side is broadcast only when its row count is known to be under a
limit: below it the side is shipped to every executor, above it the join
falls back to a shuffle join (sort-merge, with adaptive skew splitting).

The bound is a count of the feed the side is reduced from: a lookup reduced to
one row per key never has more rows than its source, so one job that counts the
source feeds bounds every lookup built from them.  An aggregate of the orders has no
such bound; it is computed once and counted before anything is joined to it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.session import checkpoint_root

# Largest lookup broadcast to every executor: 64 MB of rows of at most 128 bytes.
BROADCAST_ROW_LIMIT = (64 << 20) // 128


def broadcast_within(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when ``row_bound`` (a proven upper bound on its rows) is small."""
    return F.broadcast(df) if row_bound <= max_rows else df


def broadcast_measured(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Compute ``df`` once, into the checkpoint folder, and mark it for broadcast when it turned out small."""
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    return broadcast_within(kept, kept.count(), max_rows)


def row_counts(*frames: DataFrame) -> list[int]:
    """Row counts of several DataFrames in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n") for i, df in enumerate(frames)]
    found = {r.i: r.n for r in reduce(lambda a, b: a.unionByName(b), parts).collect()}
    return [found[i] for i in range(len(frames))]
