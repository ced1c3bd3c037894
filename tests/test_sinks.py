"""Sinks and keyed loads: round trips, idempotence and surrogate ids."""

from __future__ import annotations

import os

import pytest

from cargolake import runs
from cargolake.sinks import keyed
from tests.sql_compare import duckdb_rows


@pytest.fixture(scope="module")
def sf(root):
    return os.path.join(root, "odd")


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_raw_csv_sink_round_trip(spark, sf):
    counts = _counts(runs.raw_csv_sink(spark, sf))
    _, expected = duckdb_rows(sf, "feed_row_counts")
    by_feed = dict(expected)
    assert counts == {
        "order_list": by_feed["orders"],
        "freight_rates": by_feed["freight"],
        "wh_capacities": by_feed["capacity"],
        "wh_costs": by_feed["cost"],
        "products_per_plant": by_feed["products"],
        "plant_ports": by_feed["ports"],
    }


def test_curated_sink_counts_equal_queries_and_rerun_replaces(spark, sf):
    first = _counts(runs.curated_parquet_sink(spark, sf))
    assert first["fact_orders"] == runs.fact_orders(spark, sf).count()
    assert first["dim_carriers"] == runs.dim_carriers(spark, sf).count()
    assert first == _counts(runs.curated_parquet_sink(spark, sf))


def test_published_weights_keep_nan(spark, root):
    folder = os.path.join(root, "odd")
    nan = runs.fact_orders(spark, folder).where("isnan(unit_weight)").count()
    runs.publish_catalog_tables(spark, folder)
    published = spark.table("star.fact_orders")
    assert nan > 0 and published.where("isnan(unit_weight)").count() == nan
    assert published.where("unit_weight IS NULL").count() == 0


def test_publish_catalog_tables_is_repeatable(spark, sf):
    first = _counts(runs.publish_catalog_tables(spark, sf))
    assert first["order_routing_priority"] == runs.order_routing_priority(spark, sf).count()
    assert first == _counts(runs.publish_catalog_tables(spark, sf))


def test_star_insert_if_absent_second_run_inserts_nothing(spark, sf):
    rows = {(r.run, r.table_name): r.inserted_rows for r in runs.star_insert_if_absent(spark, sf).collect()}
    assert all(rows[(2, t)] == 0 for t in ("dim_warehouses", "dim_products", "dim_carriers", "fact_orders"))
    fact_ids = runs.fact_orders(spark, sf).where("order_id IS NOT NULL").select("order_id").distinct().count()
    assert rows[(1, "fact_orders")] == fact_ids
    carriers = runs.dim_carriers(spark, sf).where("carrier_id IS NOT NULL").select("carrier_id").distinct().count()
    assert rows[(1, "dim_carriers")] == carriers


def test_dim_carriers_insert_keeps_first_lane(spark, sf):
    out = runs.dim_carriers_insert_if_absent(spark, sf)
    _, expected = duckdb_rows(sf, "dim_carriers")
    best = {}
    for carrier, origin, dest, days in expected:
        if carrier is None:
            continue
        key = (origin is not None, origin or "", dest is not None, dest or "", days is not None, days or 0)
        if carrier not in best or key < best[carrier][0]:
            best[carrier] = (key, (carrier, origin, dest, days))
    assert sorted(tuple(r) for r in out.collect()) == sorted(v for _, v in best.values())


def test_load_reconciliation(spark, sf):
    row = runs.load_reconciliation(spark, sf).first()
    assert row.order_present is True
    assert row.fact_rows == runs.fact_orders(spark, sf).where("order_id IS NOT NULL").select("order_id").distinct().count()


@pytest.mark.parametrize(
    "name,id_col,source",
    [
        ("warehouse_health_snapshot", "health_id", "warehouse_health"),
        ("carrier_performance_snapshot", "performance_id", "carrier_performance"),
        ("routing_priority_snapshot", "priority_id", "order_routing_priority"),
    ],
)
def test_snapshots_append_with_continuing_ids(spark, sf, name, id_col, source):
    out = getattr(runs, name)(spark, sf)
    n = getattr(runs, source)(spark, sf).count()
    ids = sorted(r[0] for r in out.select(id_col).collect())
    assert ids == list(range(1, 2 * n + 1))
    assert out.columns[0] == id_col


def test_insert_if_absent_refuses_null_keys_and_keeps_existing(spark, scratch):
    target = os.path.join(scratch, "t")
    first = spark.createDataFrame([(1, "a"), (1, "b"), (None, "z"), (2, "c")], "k long, v string")
    assert keyed.insert_if_absent(spark, first, target, ["k"]) == 2
    second = spark.createDataFrame([(1, "changed"), (3, "d")], "k long, v string")
    assert keyed.insert_if_absent(spark, second, target, ["k"]) == 1
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_order_lookup_keeps_full_ranks(spark, sf):
    looked = {r.order_id: r for r in runs.order_lookup(spark, sf).collect()}
    full = runs.order_routing_priority(spark, sf)
    assert 1 not in looked
    assert len(looked) == 2
    for oid, row in looked.items():
        assert full.where(f"order_id = {oid}").first() == row
