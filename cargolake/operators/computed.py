"""Rows that several steps read, computed once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cargolake.session import new_work_dir

# Work tables are read by Spark alone, so they use Parquet's newer encodings: running
# numbers and sorted ids take almost no room.
WORK_TABLE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def computed_once(df: DataFrame) -> DataFrame:
    """``df``, written as Parquet to the shared work folder and read from there.

    Unlike a checkpoint, the copy is compressed, and readers take only the columns they need.
    """
    path = f"{new_work_dir(df.sparkSession, 'computed')}/rows"
    df.write.options(**WORK_TABLE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
