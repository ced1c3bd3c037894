"""Shared helpers of the training-data operators: table access and bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargolake.session import new_work_dir

# Text handled at a time inside a task, in bytes.  Byte-level work needs about
# sixteen times this much memory.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then start from files that survive a lost executor.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose texts hold about ``limit`` bytes.

    A single longer text still comes whole, alone in its run.
    """
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, length in enumerate(lengths.tolist()):
            if held and held + length > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length
        if start < batch.num_rows:
            yield batch.slice(start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The column's texts, with null as the empty text."""
    return batch.column(column).fill_null("").to_pylist()


def as_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of ``schema`` from one array or list for each field."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], type=field.type) for field in schema], schema=schema
    )


def carried(columns: Sequence[str]) -> list[Column]:
    """A struct ``carried`` of the named columns, for results that keep them; nothing if none is named."""
    return [F.struct(*columns).alias("carried")] if columns else []


def appended(
    df: DataFrame, function: Callable[[pa.RecordBatch], list[pa.Array]], added: str, used: Sequence[str], limit: int = SLICE_BYTES
) -> DataFrame:
    """Add the columns ``added`` (a schema in DDL form) that ``function`` computes, and drop the ``used`` ones."""
    new = StructType.fromDDL(added)
    kept = [field for field in df.schema.fields if field.name not in used]
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, limit=limit):
            yield pa.RecordBatch.from_arrays([*map(rows.column, names), *function(rows)], [*names, *new.names])

    return df.mapInArrow(run, StructType([*kept, *new.fields]))
