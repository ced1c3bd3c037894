"""Expected orders and utilisation of each warehouse in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.operators.computed import computed_once

# Days before the forecast that are learned from, and the age at which a day counts half.
HISTORY_DAYS = 364
HALF_LIFE_DAYS = 56

# How many days of a warehouse's own weekday figures weigh as much as the common weekly pattern.
COMMON_PATTERN_DAYS = 4.0


def warehouse_load_forecast(enriched: DataFrame, first_day: dt.date, days: int = 28) -> DataFrame:
    """Expected orders per warehouse for ``days`` days from ``first_day``, learned from earlier order dates only.

    A day's figure is the warehouse's mean for that weekday, where recent weeks count
    more, drawn towards the warehouse's level times the weekly pattern of all
    warehouses; so a warehouse with few orders gets a steady figure, too.  Every
    warehouse with an earlier order is forecast; one without any for ``HISTORY_DAYS``
    is expected to get none.
    """
    start = F.lit(first_day)
    history_start = F.date_sub(start, HISTORY_DAYS)
    # A row per warehouse and day; several steps below read them.
    daily = computed_once(
        enriched.where(F.col("plant_code").isNotNull() & (F.col("order_date") < start))
        .groupBy("plant_code", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), F.min("daily_capacity").alias("daily_capacity"))
    )
    opened = daily.groupBy("plant_code").agg(
        F.min("order_date").alias("first_order"), F.min("daily_capacity").alias("daily_capacity")
    )
    # Days without orders count as well: every day since the first order is a day of the warehouse.
    history = F.explode(F.sequence(history_start, F.date_sub(start, 1)))
    calendar = opened.withColumn("order_date", history).select(
        "plant_code",
        "order_date",
        F.lit(0).alias("orders"),
        F.when(F.col("order_date") >= F.col("first_order"), 1).otherwise(0).alias("days"),
        "daily_capacity",
    )
    observed = daily.where(F.col("order_date") >= history_start).withColumn("days", F.lit(0))
    recency = F.pow(F.lit(0.5), F.date_diff(start, "order_date") / HALF_LIFE_DAYS)
    weekdays = (
        calendar.unionByName(observed)
        .groupBy("plant_code", F.weekday("order_date").alias("weekday"))
        .agg(
            F.sum(F.col("orders") * recency).alias("orders"),
            F.sum(F.col("days") * recency).alias("days"),
            F.min("daily_capacity").alias("daily_capacity"),
        )
    )
    week = Window.partitionBy("plant_code")
    level = F.sum("orders").over(week) / F.sum("days").over(week)
    # Seven rows: how each weekday compares with the mean day, over all warehouses.
    rates = weekdays.groupBy("weekday").agg(F.try_divide(F.sum("orders"), F.sum("days")).alias("rate"))
    pattern = rates.select("weekday", F.coalesce(F.try_divide("rate", F.avg("rate").over(Window.partitionBy())), F.lit(1.0)).alias("share"))
    expected = (F.col("orders") + COMMON_PATTERN_DAYS * F.col("level") * F.col("share")) / (F.col("days") + COMMON_PATTERN_DAYS)
    horizon = F.sequence(start, F.date_add(start, days - 1))
    return (
        weekdays.withColumn("level", level)
        .join(F.broadcast(pattern), "weekday")
        .withColumn("expected_orders", expected)
        .withColumn("order_date", F.explode(F.filter(horizon, lambda day: F.weekday(day) == F.col("weekday"))))
        .select(
            F.col("plant_code").alias("plant_id"),
            "order_date",
            "expected_orders",
            (F.try_divide("expected_orders", "daily_capacity") * 100).alias("expected_utilization_pct"),
        )
    )
