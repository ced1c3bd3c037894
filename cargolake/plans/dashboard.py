"""Datasets behind the logistics dashboard.

Each chart's numbers are computed on Spark and returned as a small
DataFrame; drawing is left to whatever front end reads them.  Only
aggregates ever reach the Spark driver.

Where a chart needs a statistic of the whole series (a total, a minimum and
maximum, a standard deviation), it is taken over the series' *value counts*,
whose size is bounded by the number of distinct values (ports, transit
days), never by the number of orders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.scalar import share_pct
from cargolake.operators.ranking import sort_key

# Warehouse shown by the single-plant trend, and ports shown as heat-map columns.
TREND_PLANT = "PLX007"
HEATMAP_PORTS = ["PTCAS", "PTHOL", "PTIRO", "PTLUM", "PTNIB", "PTQUA", "PTVEL", "PTWEN", "PTZER"]

CALENDAR_PREVIEW = 20
HISTOGRAM_BINS = 15
DENSITY_POINTS = 200
LONG_TRANSIT_DAYS = 7
OVERLOAD_PCT = 90.0


def daily_order_trend(enriched: DataFrame) -> DataFrame:
    """Non-null order ids per (day, plant), in date order; empty days get no row."""
    return (
        enriched.groupBy("order_date", "plant_code")
        .agg(F.count("order_id").alias("count"))
        .orderBy(sort_key("order_date"), sort_key("plant_code"))
    )


def plant_order_trend(enriched: DataFrame, plant_code: str = TREND_PLANT) -> DataFrame:
    """Non-null order ids per day for one plant (exact code match), in date order."""
    return (
        enriched.where(F.col("plant_code") == F.lit(plant_code))
        .groupBy("order_date", "plant_code")
        .agg(F.count("order_id").alias("count"))
        .orderBy(sort_key("order_date"))
    )


def order_calendar(enriched: DataFrame, n: int = CALENDAR_PREVIEW) -> DataFrame:
    """The first ``n`` distinct order dates, null first."""
    return enriched.select("order_date").distinct().orderBy(sort_key("order_date")).limit(n)


def utilization_series(health: DataFrame) -> DataFrame:
    """Utilisation per warehouse."""
    return health.select("plant_id", "utilization_pct")


def carrier_transit_series(performance: DataFrame) -> DataFrame:
    """Per carrier, the plain mean of its per-port mean transit times."""
    return performance.groupBy("carrier_id").agg(F.avg("avg_transit_days").alias("avg_transit_days"))


def port_order_share(fact: DataFrame) -> DataFrame:
    """Fact orders per non-null destination port and each port's share in percent."""
    per_port = fact.where(F.col("destination_port").isNotNull()).groupBy("destination_port").agg(
        F.count(F.lit(1)).alias("orders")
    )
    # One row per port: the total over ports is a window over that small table.
    total = F.sum("orders").over(Window.partitionBy())
    return per_port.select("destination_port", "orders", share_pct(F.col("orders"), total).alias("share_pct"))


def _transit_value_counts(fact: DataFrame) -> DataFrame:
    """(x, n): each distinct non-null transit time with its number of fact orders."""
    return (
        fact.where(F.col("estimated_transit_days").isNotNull())
        .groupBy(F.col("estimated_transit_days").cast("double").alias("x"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def transit_histogram(fact: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width histogram of fact transit days from min to max, last bin closed.

    When every value is equal the range is widened by 0.5 on each side.  All
    bins are returned, empty ones with 0; no values give no rows.
    """
    counts = _transit_value_counts(fact)
    everything = Window.partitionBy()
    lo_raw, hi_raw = F.min("x").over(everything), F.max("x").over(everything)
    ranged = counts.withColumn("_lo", F.when(lo_raw == hi_raw, lo_raw - 0.5).otherwise(lo_raw)).withColumn(
        "_hi", F.when(lo_raw == hi_raw, hi_raw + 0.5).otherwise(hi_raw)
    )
    per_bin = (
        ranged.withColumn(
            "bin",
            F.least(F.floor((F.col("x") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))), F.lit(bins - 1)).cast(
                "int"
            ),
        )
        .groupBy("bin")
        .agg(F.sum("n").alias("orders"))
    )
    frame = (
        counts.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
            F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        )
    )
    width = (F.col("hi") - F.col("lo")) / bins
    return (
        frame.join(per_bin, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + F.col("bin").cast("double") * width).alias("bin_start"),
            (F.col("lo") + (F.col("bin") + 1).cast("double") * width).alias("bin_end"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        )
    )


def transit_density(fact: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Gaussian kernel density of fact transit days on an even grid, scaled to histogram counts.

    Bandwidth is Scott's rule (sample standard deviation times n^(-1/5)).
    Each distinct value contributes ``n * kernel`` at every grid point, so the
    work grows with distinct values times grid points, not with orders.  No
    rows when fewer than two values or zero spread.
    """
    counts = _transit_value_counts(fact)
    everything = Window.partitionBy()
    with_stats = (
        counts.withColumn("_n", F.sum("n").over(everything))
        .withColumn("_mean", F.sum(F.col("n") * F.col("x")).over(everything) / F.col("_n"))
        .withColumn("_lo", F.min("x").over(everything))
        .withColumn("_hi", F.max("x").over(everything))
        .withColumn(
            "_var",
            F.sum(F.col("n") * F.pow(F.col("x") - F.col("_mean"), 2)).over(everything) / (F.col("_n") - 1),
        )
        .withColumn("_h", F.sqrt("_var") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
        .where((F.col("_n") >= 2) & (F.col("_h") > 0))
    )
    step = (F.col("_hi") - F.col("_lo")) / (points - 1)
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    contributions = with_stats.select(
        "n", "x", "_n", "_h", "_lo", "_hi", F.posexplode(grid).alias("point", "_j")
    ).withColumn("transit_days", F.col("_lo") + F.col("point") * step)
    kernel = F.exp(-F.pow((F.col("transit_days") - F.col("x")) / F.col("_h"), 2) / 2)
    scale = (F.col("_hi") - F.col("_lo")) / bins / (F.col("_h") * math.sqrt(2 * math.pi))
    return (
        contributions.groupBy("point", "transit_days")
        .agg(F.sum(F.col("n") * kernel).alias("_mass"), F.first(scale).alias("_scale"))
        .select(F.col("point").cast("int").alias("point"), "transit_days", (F.col("_mass") * F.col("_scale")).alias("density"))
    )


def carrier_port_matrix(performance: DataFrame, ports: Sequence[str] = tuple(HEATMAP_PORTS)) -> DataFrame:
    """Carrier by port matrix of mean transit; carriers with nothing at the listed ports are dropped."""
    ports = list(ports)
    matrix = (
        performance.where(F.col("carrier_id").isNotNull() & F.col("destination_port").isNotNull())
        .groupBy("carrier_id")
        .pivot("destination_port", ports)
        .agg(F.avg("avg_transit_days"))
    )
    any_value = F.lit(False)
    for p in ports:
        any_value = any_value | F.col(p).isNotNull()
    return matrix.where(any_value).select("carrier_id", *[F.col(p).cast("double").alias(p) for p in ports])


def kpi_summary(health: DataFrame, performance: DataFrame, fact: DataFrame) -> DataFrame:
    """One row: overloaded warehouses, the fastest carrier and long-transit fact orders.

    The three inputs are tagged and unioned so that one global aggregate
    yields the row; no join is needed.
    """
    cols = ["_src", "_plant", "_util", "_carrier", "_avg", "_transit"]
    null = F.lit(None)
    rows = (
        health.select(
            F.lit(0).alias("_src"),
            F.col("plant_id").alias("_plant"),
            F.col("utilization_pct").alias("_util"),
            null.cast("string").alias("_carrier"),
            null.cast("double").alias("_avg"),
            null.cast("int").alias("_transit"),
        )
        .unionByName(
            performance.select(
                F.lit(1).alias("_src"),
                null.cast("string").alias("_plant"),
                null.cast("double").alias("_util"),
                F.col("carrier_id").alias("_carrier"),
                F.col("avg_transit_days").alias("_avg"),
                null.cast("int").alias("_transit"),
            )
        )
        .unionByName(
            fact.select(
                F.lit(2).alias("_src"),
                null.cast("string").alias("_plant"),
                null.cast("double").alias("_util"),
                null.cast("string").alias("_carrier"),
                null.cast("double").alias("_avg"),
                F.col("estimated_transit_days").alias("_transit"),
            )
        )
        .select(*cols)
    )
    fastest_order = F.when(
        F.col("_src") == 1, F.struct(F.col("_avg").isNull(), F.col("_avg"), F.col("_carrier").isNull(), F.col("_carrier"))
    )
    return rows.agg(
        F.count_distinct(F.when((F.col("_src") == 0) & (F.col("_util") > OVERLOAD_PCT), F.col("_plant"))).alias(
            "warehouses_above_90"
        ),
        F.min_by(F.col("_carrier"), fastest_order).alias("fastest_carrier"),
        F.count_if((F.col("_src") == 2) & (F.col("_transit") > LONG_TRANSIT_DAYS)).alias("at_risk_orders"),
    )
