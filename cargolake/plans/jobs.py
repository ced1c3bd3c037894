"""The batch job and the reporting and dashboard runs built on it.

``run_batch`` is the nightly job: read the feeds, count them, build the
enriched orders once (written to the curated zone and read back, which also
cuts the lineage), build the star schema and the analytic tables from that,
replace the curated Parquet folders, then load the serving targets: star
tables insert only new keys, analytic tables append a snapshot with new
surrogate ids.  Rows the serving types or keys would refuse are set aside in
a quarantine table (or, with ``on_violation="fail"``, nothing is loaded).
Finally the loaded fact table is read back, held against the run's record
(``run_record``) and the record is added to the run tables below the serving root.

Reports and dashboard datasets then run on the *written* tables, not on the
lineage that built them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.operators.computed import computed_once
from cargolake.plans import checks, dashboard, mart, reports, run_record
from cargolake.schemas import ANALYTIC_TABLES, PRIMARY_KEYS, STAR_TABLES, SURROGATE_IDS
from cargolake.session import new_work_dir
from cargolake.sinks import files, keyed
from cargolake.sources.feeds import Feeds

BUILT_TABLES = ["enriched_orders", *STAR_TABLES, *ANALYTIC_TABLES]


@dataclass
class BatchRun:
    """What one batch run produced."""

    feed_counts: dict[str, int]
    tables: dict[str, DataFrame]
    quarantined_rows: int
    loaded_fact_rows: int
    probe_order_present: bool
    record: DataFrame

    def table_counts(self) -> DataFrame:
        """(table_name, row_count) of the nine built tables, read from the curated zone."""
        parts = [
            self.tables[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count"
            )
            for name in BUILT_TABLES
        ]
        return reduce(lambda a, b: a.unionByName(b), parts)


class LoadRefused(RuntimeError):
    """Raised when the mart breaks a key or type rule and set-aside rows are not allowed."""


def build_mart(
    feeds: Feeds, enriched: DataFrame, report_date: dt.date | None, lookups: mart.Lookups
) -> dict[str, DataFrame]:
    """The eight mart tables from already-enriched orders."""
    health = mart.warehouse_health(enriched, report_date)
    return {
        "dim_warehouses": mart.dim_warehouses(feeds.capacity, feeds.cost),
        "dim_products": mart.dim_products(feeds.products),
        "dim_carriers": mart.dim_carriers(feeds.freight),
        "bridge_products_per_plant": mart.plant_product_bridge(feeds.products, lookups),
        "fact_orders": mart.fact_orders_from(enriched, lookups),
        "warehouse_health": health,
        "carrier_performance": mart.carrier_performance(enriched, lookups),
        "order_routing_priority": mart.order_routing_priority(enriched, health, lookups),
    }


def quarantine_path(serving_root: str) -> str:
    """Where a load into ``serving_root`` lists the rows it set aside."""
    return f"{serving_root}/_quarantine"


def runs_path(serving_root: str) -> str:
    """The run tables of the loads into ``serving_root``."""
    return f"{serving_root}/_runs"


def write_typed(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write the rows that fit the serving types, in those types, one folder per table."""
    typed = {name: checks.typed_rows(df, name) for name, df in tables.items()}
    return {name: spark.read.parquet(path) for name, path in files.write_curated_parquet(typed, root).items()}


def load_serving(
    spark: SparkSession, tables: dict[str, DataFrame], serving_root: str, on_violation: str = "quarantine"
) -> int:
    """Load the mart into keyed Parquet targets; return the number of set-aside rows.

    Every row is judged once: the tables are written with their reason to be set
    aside, and both the quarantine and the loads start from there.
    """
    judged = files.write_curated_parquet(checks.set_aside_rows(tables), new_work_dir(spark, "judged"))
    flagged = {name: spark.read.parquet(path) for name, path in judged.items()}
    checks.quarantined_rows(flagged).write.mode("overwrite").option("compression", "zstd").parquet(quarantine_path(serving_root))
    set_aside = spark.read.parquet(quarantine_path(serving_root)).count()
    if set_aside and on_violation == "fail":
        raise LoadRefused(f"{set_aside} mart rows break key or type rules; see {quarantine_path(serving_root)}")
    for name in [*STAR_TABLES, *ANALYTIC_TABLES]:
        rows = checks.typed_rows(flagged[name].where(F.col("_reason").isNull()).drop("_reason"), name)
        if name in STAR_TABLES:
            keyed.insert_if_absent(spark, rows, f"{serving_root}/{name}", PRIMARY_KEYS[name])
        else:
            keyed.append_snapshot(spark, rows, f"{serving_root}/{name}", SURROGATE_IDS[name])
    return set_aside


def run_batch(
    spark: SparkSession,
    feeds: Feeds,
    curated_root: str,
    serving_root: str,
    report_date: dt.date | None = None,
    on_violation: str = "quarantine",
) -> BatchRun:
    """Run the whole nightly job and return what it built and loaded."""
    feed_counts = {r.feed: r.row_count for r in checks.feed_row_counts(feeds).collect()}
    lookups = mart.Lookups(
        feeds.freight,
        feeds.capacity,
        feeds.cost,
        feed_rows=(feed_counts["freight"], feed_counts["capacity"], feed_counts["cost"]),
    )
    # The enriched orders and the run's record both start from the lines picked for the orders.
    picked = computed_once(mart.pick_order_rows(feeds.orders, n_rows=feed_counts["orders"]))
    enriched_path = files.write_curated_parquet(
        {"enriched_orders": mart.enrich(picked, lookups)}, curated_root
    )["enriched_orders"]
    enriched = spark.read.parquet(enriched_path)
    paths = files.write_curated_parquet(build_mart(feeds, enriched, report_date, lookups), curated_root)
    tables = {name: spark.read.parquet(path) for name, path in paths.items()}
    set_aside = load_serving(spark, tables, serving_root, on_violation)
    loaded = spark.read.parquet(f"{serving_root}/fact_orders")
    probe = tables["fact_orders"].agg(F.max("order_id")).first()[0]
    fact_rows, present = loaded.agg(
        F.count(F.lit(1)), F.count_if(F.col("order_id") == F.lit(probe)) > 0
    ).first()
    lines = run_record.file_record(feeds.orders, picked, lookups)
    name = run_record.write_record(spark, runs_path(serving_root), feed_counts, lines)
    record = run_record.read_record(spark, runs_path(serving_root), name)
    expected = record.agg(F.coalesce(F.sum("loaded"), F.lit(0))).first()[0]
    run_record.check_facts(tables["fact_orders"], loaded, spark.read.parquet(quarantine_path(serving_root)), expected)
    return BatchRun(
        feed_counts=feed_counts,
        tables={"enriched_orders": enriched, **tables},
        quarantined_rows=set_aside,
        loaded_fact_rows=fact_rows,
        probe_order_present=bool(present),
        record=record,
    )


def _counts(frames: dict[str, DataFrame], label: str) -> DataFrame:
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")
        for name, df in frames.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def report_datasets(run: BatchRun, lookups: mart.Lookups) -> dict[str, DataFrame]:
    """The ten analytic reports over one batch run's tables, default parameters."""
    t = run.tables
    enriched, health, performance = t["enriched_orders"], t["warehouse_health"], t["carrier_performance"]
    return {
        "overloaded_warehouses": reports.overloaded_warehouses(health),
        "fastest_carriers": reports.fastest_carriers(enriched),
        "orders_per_warehouse": reports.orders_per_warehouse(enriched),
        "carrier_rank_per_port": reports.carrier_rank_per_port(performance),
        "overflow_days": reports.overflow_days(enriched),
        "running_order_totals": reports.running_order_totals(enriched),
        "carriers_without_rates": reports.carriers_without_rates(enriched, lookups),
        "cost_per_utilization_tier": reports.cost_per_utilization_tier(health),
        "orders_per_port": reports.orders_per_port(enriched),
        "product_warehouse_risk": reports.product_warehouse_risk(enriched, health),
    }


def report_counts(run: BatchRun, lookups: mart.Lookups) -> DataFrame:
    """(report, row_count) of the ten reports."""
    return _counts(report_datasets(run, lookups), "report")


def dashboard_datasets(run: BatchRun, ports: list[str] | None = None) -> dict[str, DataFrame]:
    """Every dashboard dataset over one batch run's tables."""
    t = run.tables
    enriched, health = t["enriched_orders"], t["warehouse_health"]
    performance, fact = t["carrier_performance"], t["fact_orders"]
    return {
        "daily_order_trend": dashboard.daily_order_trend(enriched),
        "order_calendar": dashboard.order_calendar(enriched),
        "utilization_series": dashboard.utilization_series(health),
        "carrier_transit_series": dashboard.carrier_transit_series(performance),
        "port_order_share": dashboard.port_order_share(fact),
        "transit_histogram": dashboard.transit_histogram(fact),
        "transit_density": dashboard.transit_density(fact),
        "carrier_port_matrix": dashboard.carrier_port_matrix(performance, ports or dashboard.HEATMAP_PORTS),
        "kpi_summary": dashboard.kpi_summary(health, performance, fact),
    }


def dashboard_counts(run: BatchRun) -> DataFrame:
    """(dataset, row_count) of every dashboard dataset."""
    return _counts(dashboard_datasets(run), "dataset")
