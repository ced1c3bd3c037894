"""Publish the mart as typed tables in Spark's catalog.

The star tables live in one schema and the analytic tables in another.
Creation is idempotent (``IF NOT EXISTS``); publishing replaces each table's
rows by column name, so publishing the same mart again leaves the same
tables.  Money and percentages are decimals with the serving scales but room
for large values.  Weights stay doubles, as they can be NaN.  A value that a column
cannot hold fails the publish instead of turning into null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake.schemas import STAR_TABLES

# Column definitions of the published tables.
CATALOG_COLUMNS = {
    "dim_warehouses": "plant_id STRING, daily_capacity INT, unit_storage_cost DECIMAL(18,4)",
    "dim_products": "product_id BIGINT",
    "dim_carriers": "carrier_id STRING, origin_port STRING, destination_port STRING, tpt_day_cnt INT",
    "bridge_products_per_plant": "plant_id STRING, product_id BIGINT",
    "fact_orders": (
        "order_id BIGINT, product_id BIGINT, plant_id STRING, carrier_id STRING, destination_port STRING, "
        "unit_quantity INT, unit_weight DOUBLE, order_date DATE, estimated_transit_days INT, "
        "estimated_delivery_date DATE"
    ),
    "warehouse_health": (
        "plant_id STRING, report_date DATE, daily_order_count BIGINT, utilization_pct DECIMAL(18,2), "
        "unit_storage_cost DECIMAL(18,4)"
    ),
    "carrier_performance": (
        "carrier_id STRING, destination_port STRING, avg_transit_days DECIMAL(18,2), order_count BIGINT, "
        "rank_by_speed INT"
    ),
    "order_routing_priority": (
        "order_id BIGINT, utilization_pct DECIMAL(18,2), estimated_transit_days INT, risk_score DECIMAL(18,2), "
        "risk_rank INT"
    ),
}


def _schema_of(table: str, star_schema: str, analytics_schema: str) -> str:
    return star_schema if table in STAR_TABLES else analytics_schema


def create_catalog_tables(
    spark: SparkSession, star_schema: str = "star", analytics_schema: str = "analytics", location: str | None = None
) -> None:
    """Create both schemas and the eight tables when absent."""
    for schema in (star_schema, analytics_schema):
        where = f" LOCATION '{location.rstrip('/')}/{schema}.db'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}{where}")
    for table, columns in CATALOG_COLUMNS.items():
        schema = _schema_of(table, star_schema, analytics_schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {schema}.{table} ({columns}) USING parquet")


def _typed(spark: SparkSession, df: DataFrame, qualified: str) -> DataFrame:
    """``df`` with each column cast to the published table's type, by name."""

    def fitting(field: T.StructField):
        value = F.col(field.name).try_cast(field.dataType)
        lost = F.concat(F.lit(f"{qualified}.{field.name} cannot hold "), F.col(field.name).cast("string"))
        return F.when(value.isNotNull() | F.col(field.name).isNull(), value).otherwise(F.raise_error(lost).cast(field.dataType))

    return df.select(*[fitting(field).alias(field.name) for field in spark.table(qualified).schema.fields])


def publish_catalog_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    star_schema: str = "star",
    analytics_schema: str = "analytics",
    location: str | None = None,
) -> DataFrame:
    """Create the tables if absent, replace their rows by name, return (table_name, row_count)."""
    create_catalog_tables(spark, star_schema, analytics_schema, location)
    counts = []
    for table, df in tables.items():
        qualified = f"{_schema_of(table, star_schema, analytics_schema)}.{table}"
        view = f"_publish_{table}"
        _typed(spark, df, qualified).createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {qualified} BY NAME SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
        counts.append(
            spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(table).alias("table_name"), "row_count"
            )
        )
    return reduce(lambda a, b: a.unionByName(b), counts)
