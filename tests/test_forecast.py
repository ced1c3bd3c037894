"""The load forecast against what came, and against repeating the last week."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest

from cargolake import runs
from cargolake.plans.forecast import warehouse_load_forecast

START = runs.FORECAST_START


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_better_than_repeating_the_last_week(spark, root, scale):
    enriched = runs.enriched_orders(spark, f"{root}/{scale}")
    counts = enriched.groupBy("plant_code", "order_date").count().collect()
    came = Counter({(r.plant_code, r.order_date): r["count"] for r in counts})
    rows = runs.warehouse_load_forecast(spark, f"{root}/{scale}").collect()
    plants = {p for p, day in came if p is not None and day is not None and day < START}
    assert {(r.plant_id, r.order_date) for r in rows} == {(p, START + dt.timedelta(d)) for p in plants for d in range(28)}
    assert len(rows) == 28 * len(plants)
    ours = sum((r.expected_orders - came[r.plant_id, r.order_date]) ** 2 for r in rows)
    week = lambda day: START - dt.timedelta(7 - (day - START).days % 7)
    repeated = sum((came[r.plant_id, week(r.order_date)] - came[r.plant_id, r.order_date]) ** 2 for r in rows)
    assert ours <= 0.75 * repeated


def test_new_closed_and_unmeasured_warehouses(spark):
    day = lambda before: START - dt.timedelta(before)
    orders = [("new", day(1), 10)] * 3 + [("closed", day(2000), 10)] + [("no capacity", day(7 * w), None) for w in range(1, 50)]
    orders += [("zero", day(9), 0), (None, day(3), 5), ("late", START, 5), ("undated", None, 5)]
    schema = "plant_code string, order_date date, daily_capacity int"
    found = warehouse_load_forecast(spark.createDataFrame(orders, schema), START).collect()
    assert Counter(r.plant_id for r in found) == dict.fromkeys(["new", "closed", "no capacity", "zero"], 28)
    for r in found:
        assert math.isfinite(r.expected_orders) and r.expected_orders >= 0
        assert (r.expected_utilization_pct is None) == (r.plant_id in ("no capacity", "zero"))
        assert r.plant_id != "closed" or r.expected_orders == 0
    assert warehouse_load_forecast(spark.createDataFrame([], schema), START).count() == 0
