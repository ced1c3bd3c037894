"""Boundary cases on small hand-made feeds (all rows here are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cargolake.functions.scalar import utilization_tier
from cargolake.plans import dashboard, mart, reports
from cargolake.schemas import FEED_SCHEMAS
from cargolake.sources.feeds import Feeds

D = dt.date(2024, 1, 1)
LANDED = dt.datetime(2024, 2, 1)


def _order(oid, day=D, plant="A", carrier="X", qty=1, weight=1.0, product=1, dest="D1"):
    return (oid, day, "O1", carrier, product, plant, dest, qty, weight, "c", "D2D", "f1", LANDED)


def _feeds(spark, orders, freight=None, capacity=None, cost=None):
    freight = freight if freight is not None else [("X", "O1", "D1", 2, "air")]
    capacity = capacity if capacity is not None else [("A", 10)]
    cost = cost if cost is not None else [("A", 1.0)]
    fr = spark.createDataFrame(
        [(c, o, d, None, None, None, None, None, None, t, k) for c, o, d, t, k in freight], FEED_SCHEMAS["freight"]
    )
    return Feeds(
        orders=spark.createDataFrame(orders, FEED_SCHEMAS["orders"]),
        freight=fr,
        capacity=spark.createDataFrame(capacity, FEED_SCHEMAS["capacity"]),
        cost=spark.createDataFrame(cost, FEED_SCHEMAS["cost"]),
        products=spark.createDataFrame([("A", 1)], FEED_SCHEMAS["products"]),
        ports=spark.createDataFrame([("A", "O1")], FEED_SCHEMAS["ports"]),
    )


def test_tier_edges(spark):
    df = spark.createDataFrame([(49.99,), (50.0,), (79.99,), (80.0,), (None,)], "u double")
    tiers = [r.t for r in df.select(utilization_tier("u").alias("t")).collect()]
    assert tiers == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH"]


def test_exact_thresholds_are_not_selected(spark):
    # 9 orders at capacity 10 is exactly 90 %; 3 orders on one day; transit exactly 7 days.
    orders = [_order(i) for i in range(1, 10)]
    feeds = _feeds(spark, orders, freight=[("X", "O1", "D1", 7, "air")])
    enriched = mart.enriched_orders(feeds)
    health = mart.warehouse_health(enriched, D)
    assert [r.utilization_pct for r in health.collect()] == [90.0]
    assert reports.overloaded_warehouses(health).count() == 0
    three = _feeds(spark, [_order(i) for i in range(1, 4)])
    assert reports.overflow_days(mart.enriched_orders(three)).count() == 0
    lookups = mart.Lookups.of(feeds)
    fact = mart.fact_orders_from(enriched, lookups)
    perf = mart.carrier_performance(enriched, lookups)
    kpi = dashboard.kpi_summary(health, perf, fact).first()
    assert (kpi.warehouses_above_90, kpi.fastest_carrier, kpi.at_risk_orders) == (0, "X", 0)


def test_null_date_row_wins(spark):
    orders = [_order(1, day=D, qty=5), _order(1, day=None, qty=7)]
    rows = mart.enriched_orders(_feeds(spark, orders)).collect()
    assert [(r.order_date, r.unit_quantity) for r in rows] == [(None, 7)]


def test_null_ids_form_one_order(spark):
    orders = [_order(None, qty=2), _order(None, qty=3, day=D + dt.timedelta(days=1)), _order(5)]
    feeds = _feeds(spark, orders)
    enriched = mart.enriched_orders(feeds)
    assert sorted((r.order_id is None, r.unit_quantity) for r in enriched.collect()) == [(False, 1), (True, 2)]
    lookups = mart.Lookups.of(feeds)
    priority = mart.order_routing_priority(enriched, mart.warehouse_health(enriched, D), lookups)
    assert [r.order_id for r in priority.collect()] == [5]
    counts = {r.plant_code: r.total_orders for r in reports.orders_per_warehouse(enriched).collect()}
    assert counts == {"A": 1}


def test_equal_transit_days_fill_the_middle_bin(spark):
    feeds = _feeds(spark, [_order(i) for i in range(1, 6)])
    fact = mart.fact_orders(feeds)
    hist = {r.bin: r.orders for r in dashboard.transit_histogram(fact).collect()}
    assert len(hist) == 15 and hist[7] == 5 and sum(hist.values()) == 5
    assert dashboard.transit_density(fact).count() == 0


def test_empty_orders_feed(spark):
    feeds = _feeds(spark, [])
    enriched = mart.enriched_orders(feeds)
    lookups = mart.Lookups.of(feeds)
    fact = mart.fact_orders_from(enriched, lookups)
    health = mart.warehouse_health(enriched, D)
    perf = mart.carrier_performance(enriched, lookups)
    assert enriched.count() == fact.count() == health.count() == perf.count() == 0
    assert dashboard.transit_histogram(fact).count() == 0
    kpi = dashboard.kpi_summary(health, perf, fact).collect()
    assert [(r.warehouses_above_90, r.fastest_carrier, r.at_risk_orders) for r in kpi] == [(0, None, 0)]


def test_zero_capacity_gives_null_utilisation(spark):
    feeds = _feeds(spark, [_order(1)], capacity=[("A", 0)])
    health = mart.warehouse_health(mart.enriched_orders(feeds), D).first()
    assert health.daily_order_count == 1 and health.utilization_pct is None


@pytest.mark.parametrize("weight,expected", [(None, 0.0), (float("nan"), "nan")])
def test_weight_fill_keeps_nan(spark, weight, expected):
    row = mart.enriched_orders(_feeds(spark, [_order(1, weight=weight)])).select(F.col("weight")).first()
    assert (row.weight != row.weight) if expected == "nan" else row.weight == expected
