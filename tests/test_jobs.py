"""The batch job and the report and dashboard runs built on it."""

from __future__ import annotations

import os

import pytest

from cargolake import runs
from cargolake.plans import jobs
from cargolake.plans.mart import Lookups
from cargolake.sources.feeds import load_feeds
from tests.sql_compare import assert_same_rows


@pytest.mark.parametrize("name", ["batch_elt", "run_record", "report_run", "dashboard_run"])
def test_run_counts_match_reference_sql(spark, root, name):
    folder = os.path.join(root, "odd")
    assert_same_rows(getattr(runs, name)(spark, folder), folder, name)


def test_batch_reloads_are_idempotent_for_star_and_append_for_analytics(spark, root, scratch):
    folder = os.path.join(root, "odd")
    feeds = load_feeds(spark, folder)
    curated, serving = os.path.join(scratch, "curated"), os.path.join(scratch, "serving")
    first = jobs.run_batch(spark, feeds, curated, serving)
    assert first.probe_order_present
    assert first.feed_counts["orders"] == feeds.orders.count()
    expected_set_aside = runs.quarantined_load_rows(spark, folder).count()
    assert first.quarantined_rows == expected_set_aside
    fact_after_first = spark.read.parquet(os.path.join(serving, "fact_orders")).count()
    health_after_first = spark.read.parquet(os.path.join(serving, "warehouse_health")).count()
    first_counts = sorted(first.table_counts().collect())
    second = jobs.run_batch(spark, feeds, curated, serving)
    assert second.loaded_fact_rows == fact_after_first == first.loaded_fact_rows
    assert spark.read.parquet(os.path.join(serving, "warehouse_health")).count() == 2 * health_after_first
    assert first_counts == sorted(second.table_counts().collect())


def test_fail_mode_refuses_a_mart_with_orphans(spark, root, scratch):
    feeds = load_feeds(spark, os.path.join(root, "odd"))
    with pytest.raises(jobs.LoadRefused):
        jobs.run_batch(spark, feeds, os.path.join(scratch, "c"), os.path.join(scratch, "s"), on_violation="fail")
    assert not os.path.exists(os.path.join(scratch, "s", "fact_orders"))


def test_rows_are_either_loaded_or_set_aside(spark, root, scratch):
    tables = runs.open_mart(spark, os.path.join(root, "odd"), materialize=True).tables()
    set_aside = jobs.load_serving(spark, tables, scratch)
    quarantine = spark.read.parquet(jobs.quarantine_path(scratch))
    assert quarantine.count() == set_aside
    for name in ("warehouse_health", "carrier_performance", "order_routing_priority"):
        loaded = spark.read.parquet(f"{scratch}/{name}").count()
        assert loaded + quarantine.where(f"table_name = '{name}'").count() == tables[name].count()


def test_typed_tables_have_the_serving_types(spark, root, scratch):
    tables = runs.open_mart(spark, os.path.join(root, "odd"), materialize=True).tables()
    typed = jobs.write_typed(spark, tables, scratch)
    assert dict(typed["fact_orders"].dtypes)["unit_weight"] == "decimal(10,2)"
    rejected = runs.conform_types(spark, os.path.join(root, "odd")).where("table_name = 'fact_orders'").count()
    assert typed["fact_orders"].count() + rejected == tables["fact_orders"].count()


def test_each_run_adds_a_record(spark, root, scratch):
    folder = os.path.join(root, "odd")
    feeds = load_feeds(spark, folder)
    for _ in range(2):
        run = jobs.run_batch(spark, feeds, f"{scratch}/curated", f"{scratch}/serving")
    kept = {name: spark.read.parquet(f"{jobs.runs_path(f'{scratch}/serving')}/{name}") for name in ("feeds", "files")}
    assert kept["feeds"].count() == 12 and kept["files"].count() == 2 * run.record.count()
    lines = run.record.selectExpr("sum(line_count) AS n").first().n
    assert lines == run.feed_counts["orders"]
