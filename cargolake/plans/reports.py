"""The ten analytic reports over the mart.

Each report is a small plan over enriched orders or an analytic table.  The
group-bys aggregate map-side before their shuffle, limits become a top-k, and
the per-group ranks are computed from pre-aggregated counts so that no single
warehouse or product is sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.functions.scalar import utilization_tier
from cargolake.operators.broadcast import broadcast_measured
from cargolake.operators.ranking import rank_within_groups, sort_key
from cargolake.operators.running import running_totals
from cargolake.plans.mart import Lookups

UTILIZATION_THRESHOLD = 90.0
OVERFLOW_THRESHOLD = 3
TOP_CARRIERS = 10


def overloaded_warehouses(health: DataFrame, threshold: float = UTILIZATION_THRESHOLD) -> DataFrame:
    """Health rows whose rounded utilisation is strictly above ``threshold``."""
    return health.where(F.col("utilization_pct") > F.lit(float(threshold)))


def fastest_carriers(enriched: DataFrame, k: int = TOP_CARRIERS, nulls_last: bool = False) -> DataFrame:
    """The ``k`` carriers with the lowest mean quoted transit.

    Carriers whose orders matched no lane (null mean) come first unless
    ``nulls_last``; ties go to the smaller carrier code.
    """
    per_carrier = enriched.groupBy("carrier").agg(
        F.avg("tpt_day_cnt").alias("avg_transit_days"), F.count("order_id").alias("order_count")
    )
    return per_carrier.orderBy(sort_key("avg_transit_days", nulls_last=nulls_last), sort_key("carrier")).limit(k)


def orders_per_warehouse(enriched: DataFrame) -> DataFrame:
    """Non-null order ids per plant code."""
    return enriched.groupBy("plant_code").agg(F.count("order_id").alias("total_orders"))


def carrier_rank_per_port(performance: DataFrame, nulls_last: bool = False) -> DataFrame:
    """Performance rows re-ranked (with gaps) by mean transit inside each destination port."""
    ranked = rank_within_groups(
        performance.drop("rank_by_speed"),
        ["destination_port"],
        "avg_transit_days",
        "rank_by_speed",
        nulls_last=nulls_last,
    )
    return ranked.select("carrier_id", "destination_port", "avg_transit_days", "order_count", "rank_by_speed")


def overflow_days(enriched: DataFrame, threshold: int = OVERFLOW_THRESHOLD) -> DataFrame:
    """(plant, day) groups with more than ``threshold`` enriched rows; capacity plays no part."""
    return (
        enriched.groupBy("plant_code", "order_date")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") > threshold)
    )


def running_order_totals(enriched: DataFrame) -> DataFrame:
    """Per plant, in (date, id) order: a running row count and a running sum of order ids."""
    rows = enriched.select("order_id", "plant_code", "order_date")
    order = [sort_key("order_date"), sort_key("order_id")]
    return running_totals(rows, ["plant_code"], order, "order_id", "running_order_count", "running_order_id_sum")


def carriers_without_rates(enriched: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct order carriers with no freight rate row; a null carrier is reported too."""
    return enriched.select("carrier").distinct().join(lookups.rated_carriers, "carrier", "left_anti")


def cost_per_utilization_tier(health: DataFrame) -> DataFrame:
    """Unweighted mean plant storage cost per utilisation tier."""
    return (
        health.withColumn("utilization_tier", utilization_tier("utilization_pct"))
        .groupBy("utilization_tier")
        .agg(F.avg("unit_storage_cost").alias("avg_cost"))
    )


def orders_per_port(enriched: DataFrame) -> DataFrame:
    """Non-null order ids per destination port, over all enriched orders."""
    return enriched.groupBy("destination_port").agg(F.count("order_id").alias("total_orders"))


def product_warehouse_risk(enriched: DataFrame, health: DataFrame) -> DataFrame:
    """Each order with its plant's health figures, ranked in its product by plant utilisation."""
    figures = health.select(
        F.col("plant_id").alias("plant_code"), "report_date", "daily_order_count", "utilization_pct"
    )
    joined = enriched.select("order_id", "product_id", "plant_code", "unit_storage_cost").join(
        broadcast_measured(figures), "plant_code", "inner"
    )
    ranked = rank_within_groups(
        joined, ["product_id"], "utilization_pct", "risk_rank", ascending=False, nulls_last=True
    )
    return ranked.select(
        "order_id",
        "product_id",
        "plant_code",
        "report_date",
        "daily_order_count",
        "utilization_pct",
        "unit_storage_cost",
        "risk_rank",
    )



def order_lookup(priority: DataFrame, order_ids: list[int]) -> DataFrame:
    """Routing-priority rows of the given orders, ranked over all orders beforehand."""
    return priority.where(F.col("order_id").isin(list(order_ids)))
