"""Order versions over time, and serving rows that fell behind."""

from __future__ import annotations

from pyspark.sql import functions as F

from cargolake import runs
from cargolake.plans.history import serving_drift
from tests.sql_compare import assert_same_rows


def test_order_history_matches_reference_sql(spark, folder):
    assert_same_rows(runs.order_history(spark, folder), folder, "order_history")


def test_last_accepted_versions_are_the_enriched_orders(spark, folder):
    last = runs.order_history(spark, folder).where("valid_to IS NULL AND accepted").select("order_id")
    orders = runs.enriched_orders(spark, folder).where("order_id IS NOT NULL").select("order_id")
    assert last.exceptAll(orders).count() == orders.exceptAll(last).count() == 0


def test_drift_names_the_changed_columns(spark):
    schema = "order_id long, plant_id string, unit_weight double, unit_quantity int"
    nan = float("nan")
    stored = [(1, "A", nan, None), (2, "A", 1.0, 5), (3, "A", None, 5), (4, "A", 1.0, 5)]
    facts = [(1, "A", nan, None), (2, "a", 1.0, None), (3, "A", 0.0, 5), (5, "A", 1.0, 5), (None, "A", 1.0, 5)]
    found = serving_drift(spark.createDataFrame(stored, schema), spark.createDataFrame(facts, schema))
    assert sorted(map(tuple, found.collect())) == [
        (2, "changed", "plant_id,unit_quantity"),
        (3, "changed", "unit_weight"),
        (4, "gone", None),
    ]


def test_only_orders_of_the_first_load_can_drift(spark, folder):
    drift = runs.serving_drift(spark, folder)
    first = runs.order_history(spark, folder).where(f"valid_from < TIMESTAMP '{runs.FIRST_LOAD_END}'").select("order_id")
    assert drift.count() > 0
    assert drift.join(first, "order_id", "left_anti").count() == 0
    assert set(drift.columns) == {"order_id", "drift", "changed_columns"}


def test_health_snapshots_match_a_rebuild_for_every_date(spark, folder):
    assert_same_rows(runs.health_snapshot_backfill(spark, folder), folder, "health_snapshot_backfill")


def test_last_health_snapshot_is_the_current_health(spark, folder):
    snapshots = runs.health_snapshot_backfill(spark, folder)
    last = snapshots.where(F.col("report_date") == snapshots.agg(F.max("report_date")).first()[0]).drop("report_date")
    now = runs.warehouse_health(spark, folder).select(last.columns)
    assert last.exceptAll(now).count() == now.exceptAll(last).count() == 0
