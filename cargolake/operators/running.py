"""Running totals over rows sorted by the whole cluster.

A running count and sum within ``partition``, in some order, takes one shuffle:

1. rows are sorted into ranges of (partition, order), so a partition key that holds
   a large share of all rows, or one busy day of it, is dealt over many tasks;
2. each task adds up its own range, group by group, and the result is written once;
3. only the first group of a range can have begun before it.  What it had by then
   follows from one row of totals for each range, and is added when the rows are read.

No row is shuffled again to fetch an offset.  The numbers of distinct values, in
order, are their dense ranks, so ranks over unbounded values use the same steps.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake.operators.computed import WORK_TABLE_OPTIONS
from cargolake.operators.dealing import tasks_for
from cargolake.session import new_work_dir

# Where a row stands in its range, and the totals of its group up to it.  Sums are kept
# in two halves of 32 bits each, so that they stay exact beyond 64 bits.
TOTALS = ["_n", "_some", "_high", "_low"]
ADDED = ["_range", "_place", *TOTALS]
SUM_TYPE = "decimal(38,0)"


def _totals(partition: Sequence[str], summed: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, place, before, carried, opening = TaskContext.get().partitionId(), 0, None, np.zeros((len(TOTALS), 1), np.int64), True
        for batch in batches:
            size = batch.num_rows
            if not size:
                continue
            new = np.zeros(size, bool)
            for column in map(batch.column, partition):
                codes = column.dictionary_encode().indices.fill_null(-1).to_numpy()
                new[1:] |= codes[1:] != codes[:-1]
            keys = batch.select([*partition])
            first, last = (tuple(c[i].as_py() for c in keys.columns) for i in (0, size - 1))
            new[0] = before is not None and first != before
            value = batch.column(summed)
            some = value.is_valid().to_numpy(zero_copy_only=False)
            value = value.fill_null(0).to_numpy()
            running = np.cumsum([np.ones(size, np.int64), some, value >> 32, value & 0xFFFFFFFF], axis=1) + carried
            # Where a group begins, the totals before it are taken off.
            start = np.maximum.accumulate(np.where(new, np.arange(size), -1))
            earlier = np.concatenate([carried, running], axis=1)[:, np.maximum(start, 0)]
            running = np.where(start >= 0, running - earlier, running)
            opened = opening & (start < 0)
            before, carried, opening = last, running[:, -1:], bool(opened[-1])
            added = [np.full(size, number), np.arange(place, place + size), *running]
            place += size
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, added), pa.array(opened)], [*batch.schema.names, *ADDED, "_open"])

    return run


def _offsets(ranges: DataFrame, partition: Sequence[str]) -> list[tuple[int, int, int, Decimal]]:
    """For each range whose first group began earlier: its number and that group's totals so far."""
    ends = ranges.groupBy("_range").agg(
        F.min_by(F.struct(F.lit(0), *partition), "_place").alias("first"),
        F.max_by(F.struct(F.lit(0), *partition), "_place").alias("last"),
        F.max_by(F.struct("_open", *TOTALS), "_place").alias("totals"),
    )
    offsets, key, carried = [], None, (0, 0, 0)
    for row in sorted(ends.collect(), key=lambda r: r["_range"]):  # one row for each range
        if row["first"] != key:
            carried = (0, 0, 0)
        elif carried[0]:
            offsets.append((row["_range"], carried[0], carried[1], Decimal(carried[2])))
        opened, n, some, high, low = row["totals"]
        own = (n, some, (high << 32) + low)
        carried = tuple(map(sum, zip(carried, own, strict=True))) if opened else own
        key = row["last"]
    return offsets


def running_totals(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], summed: str, count_col: str, sum_col: str | None = None
) -> DataFrame:
    """Add a running row count and a running sum of ``summed`` (a bigint; nulls skipped).

    The totals run from the start of the row's ``partition`` to the row itself, in the
    given order; null is a partition of its own.  The order must be total within a
    partition for the result to be repeatable.  The sum is exact, and null while there
    is nothing to add.  The rows are written to the shared work folder.  ``df`` is read
    three times (to count, to find the ranges, to sort), so it should be cheap to read.
    """
    spark = df.sparkSession
    sort = [*(F.col(c).asc_nulls_first() for c in partition), *order]
    fields = [*df.schema.fields, *(T.StructField(name, T.LongType()) for name in ADDED), T.StructField("_open", T.BooleanType())]
    path = f"{new_work_dir(spark, 'running-totals')}/ranges"
    ranged = df.repartitionByRange(tasks_for(df), *sort).sortWithinPartitions(*sort)
    totals = ranged.mapInArrow(_totals(partition, summed), T.StructType(fields))
    totals.write.options(**WORK_TABLE_OPTIONS).parquet(path)
    ranges = spark.read.schema(T.StructType(fields)).parquet(path)

    offsets = spark.createDataFrame(_offsets(ranges, partition), f"_range long, _n0 long, _some0 long, _sum0 {SUM_TYPE}")
    joined = ranges.join(F.broadcast(offsets.withColumn("_open", F.lit(True))), ["_range", "_open"], "left")
    upto = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("_n0", "_some0", "_sum0")}
    own = F.col("_high").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("_low")
    results = [(F.col("_n") + upto["_n0"]).alias(count_col)]
    if sum_col:
        results.append(F.when(F.col("_some") + upto["_some0"] > 0, (own + upto["_sum0"]).cast(SUM_TYPE)).alias(sum_col))
    return joined.select(*df.columns, *results)
