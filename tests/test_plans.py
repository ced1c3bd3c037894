"""Plan shape: no Python in the order plans, pruned scans, no order rows in one partition,
and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from cargolake import runs

ORDER_LEVEL = [
    "enriched_orders",
    "fact_orders",
    "order_routing_priority",
    "running_order_totals",
    "product_warehouse_risk",
    "warehouse_health",
    "carrier_performance",
    "conform_types",
    "foreign_key_violations",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.fixture(scope="module")
def sf(root):
    return os.path.join(root, "sf0.001")


def _plan(df, mode="simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", ORDER_LEVEL)
def test_no_python_and_no_single_partition_of_order_rows(spark, sf, name):
    df = getattr(runs, name)(spark, sf)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only aggregated rows (distinct scores, per-port totals) may meet in one partition.
            child = next(x for x in lines[i + 1 :] if x.strip())
            assert "HashAggregate" in child, f"{name}: single partition over {child.strip()}"


def test_scans_read_only_needed_columns(spark, sf):
    plan = _plan(runs.dim_products(spark, sf), "formatted")
    assert "ReadSchema: struct<product_id:bigint>" in plan
    plan = _plan(runs.arrival_log(spark, sf), "formatted")
    assert "ReadSchema: struct<source_file:string,landed_at:timestamp>" in plan


@pytest.mark.parametrize("name", ["enriched_orders", "order_routing_priority", "running_order_totals"])
def test_results_do_not_depend_on_partition_count(spark, sf, name):
    results = []
    for partitions in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        try:
            results.append(getattr(runs, name)(spark, sf).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(repr, results[0])) == sorted(map(repr, results[1]))


def test_orders_are_read_once_for_the_routing_priority(spark, sf):
    # The priorities start from checkpointed orders, which one scan builds.
    assert "order_list.parquet" not in _plan(runs.order_routing_priority(spark, sf), "extended")
    assert _plan(runs.open_mart(spark, sf).enriched).count("order_list.parquet") == 1


@pytest.mark.parametrize("name", ["order_routing_priority", "running_order_totals", "product_warehouse_risk"])
def test_order_rows_reach_small_tables_without_a_shuffle(spark, sf, name):
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(getattr(runs, name)(spark, sf))
    finally:
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan


def test_mart_orders_leave_out_columns_that_the_mart_does_not_use(spark, sf):
    plan = _plan(runs.open_mart(spark, sf).enriched, "formatted")
    assert "weight" in plan and "source_file" not in plan and "customer" not in plan


def test_carrier_speed_is_ranked_with_one_read_of_the_orders(spark, sf):
    assert _plan(runs.carrier_performance(spark, sf)).count("order_list.parquet") == 1
    assert "order_list.parquet" not in _plan(runs.carrier_rank_per_port(spark, sf))


def test_the_forecast_starts_from_daily_counts(spark, sf):
    assert "order_list.parquet" not in _plan(runs.warehouse_load_forecast(spark, sf))


def test_order_versions_take_one_shuffle(spark, sf):
    assert _plan(runs.order_history(spark, sf)).count("Exchange hashpartitioning") == 1


def test_health_backfill_shuffles_orders_once(spark, sf):
    plan = _plan(runs.health_snapshot_backfill(spark, sf))
    assert plan.count("Exchange hashpartitioning(order_id") == 1 and "source_file" not in plan
