"""The six supply-chain feeds as DataFrames.

``Feeds`` bundles them so that every job receives the same inputs.  The
landing folder holds one Parquet table per feed (``order_list.parquet`` and
so on); columns are selected by name and cast to the declared schema, so
extra columns and a different column order do no harm.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake.schemas import FEED_SCHEMAS, FEED_TABLES


@dataclass(frozen=True)
class Feeds:
    """The raw feeds, typed and named canonically."""

    orders: DataFrame
    freight: DataFrame
    capacity: DataFrame
    cost: DataFrame
    products: DataFrame
    ports: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(
        *[
            (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType)).alias(
                f.name
            )
            for f in schema.fields
        ]
    )


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """One feed from the landing folder, with its declared schema."""
    return conform_to_schema(read_table(spark, folder, FEED_TABLES[feed]), FEED_SCHEMAS[feed])


def load_feeds(spark: SparkSession, folder: str) -> Feeds:
    """All six feeds from a folder of Parquet tables."""
    return Feeds(**{feed: read_feed(spark, folder, feed) for feed in FEED_TABLES})
