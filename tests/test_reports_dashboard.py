"""Reports and dashboard datasets against their reference SQL."""

from __future__ import annotations

import pytest

from cargolake import runs
from tests.sql_compare import assert_same_rows

UNORDERED = [
    "overloaded_warehouses",
    "orders_per_warehouse",
    "carrier_rank_per_port",
    "carrier_rank_per_port_fanout",
    "overflow_days",
    "running_order_totals",
    "carriers_without_rates",
    "cost_per_utilization_tier",
    "orders_per_port",
    "product_warehouse_risk",
    "utilization_series",
    "carrier_transit_series",
    "port_order_share",
    "transit_histogram",
    "transit_density",
    "carrier_port_matrix",
    "kpi_summary",
]
ORDERED = ["fastest_carriers", "daily_order_trend", "plant_order_trend", "order_calendar"]


@pytest.mark.parametrize("name", ORDERED)
def test_matches_reference_sql_in_order(spark, folder, name):
    assert_same_rows(getattr(runs, name)(spark, folder), folder, name, ordered=True)
