"""Named jobs over a landing folder of feed tables.

Each function takes ``(spark, folder)``, where ``folder`` holds the feeds as
Parquet tables (``order_list.parquet``, ``freight_rates.parquet``, ...), and
returns the job's result as a DataFrame.  They fix the parameters of the
reproducible runs (a report date of 2026-07-01, the dashboard's warehouse and
ports); the functions of ``cargolake.plans`` take every parameter
explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake.operators.computed import computed_once
from cargolake.plans import checks, dashboard, forecast, history, jobs, mart, reports
from cargolake.schemas import FEED_TABLES, PRIMARY_KEYS, STAR_TABLES, SURROGATE_IDS
from cargolake.session import new_work_dir
from cargolake.sinks import catalog, files, keyed
from cargolake.sources import notices, workbooks
from cargolake.sources.feeds import Feeds, load_feeds, read_feed, read_table

# Report date stamped on the analytic tables of reproducible runs.
REPORT_DATE = dt.date(2026, 7, 1)

# Order files that landed before this moment belong to the first serving load.
FIRST_LOAD_END = "2026-01-01T00:00:00Z"

# First day of the load forecast.
FORECAST_START = dt.date(2026, 6, 3)


class Mart:
    """Lazily built mart tables over one set of feeds, each built once.

    With ``materialize`` the enriched orders are written once to the shared
    work folder the first time they are needed, so a job that derives several
    tables, or runs several actions, deduplicates the orders only once.  They
    have the order columns that the mart uses; ``enriched_orders`` has them all.
    """

    def __init__(self, feeds: Feeds, report_date: dt.date | None = REPORT_DATE, materialize: bool = False):
        self.feeds = feeds
        self.report_date = report_date
        self.materialize = materialize
        self._cache: dict[str, object] = {}

    def with_report_date(self, report_date: dt.date | None) -> "Mart":
        """The same feeds, lookups and enriched orders, stamped with another report date."""
        other = Mart(self.feeds, report_date, self.materialize)
        other._cache["lookups"] = self.lookups
        other._cache["enriched"] = self.enriched
        return other

    def _get(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def lookups(self) -> mart.Lookups:
        if "lookups" not in self._cache:
            self._cache["lookups"] = mart.Lookups.of(self.feeds)
        return self._cache["lookups"]

    @property
    def enriched(self) -> DataFrame:
        return self._get("enriched", self._build_enriched)

    def _build_enriched(self) -> DataFrame:
        enriched = mart.enriched_orders(self.feeds, self.lookups, mart.MART_ORDER_COLUMNS)
        return computed_once(enriched) if self.materialize else enriched

    @property
    def dim_warehouses(self) -> DataFrame:
        return self._get("dim_warehouses", lambda: mart.dim_warehouses(self.feeds.capacity, self.feeds.cost))

    @property
    def dim_products(self) -> DataFrame:
        return self._get("dim_products", lambda: mart.dim_products(self.feeds.products))

    @property
    def dim_carriers(self) -> DataFrame:
        return self._get("dim_carriers", lambda: mart.dim_carriers(self.feeds.freight))

    @property
    def bridge(self) -> DataFrame:
        return self._get(
            "bridge", lambda: mart.plant_product_bridge(self.feeds.products, self.lookups)
        )

    @property
    def fact(self) -> DataFrame:
        return self._get(
            "fact", lambda: mart.fact_orders_from(self.enriched, self.lookups)
        )

    @property
    def health(self) -> DataFrame:
        return self._get("health", lambda: mart.warehouse_health(self.enriched, self.report_date))

    @property
    def health_daily(self) -> DataFrame:
        return self._get("health_daily", lambda: mart.warehouse_health_daily(self.enriched, self.report_date))

    @property
    def performance(self) -> DataFrame:
        return self._get("performance", lambda: mart.carrier_performance(self.enriched, self.lookups))

    @property
    def performance_fanout(self) -> DataFrame:
        return self._get(
            "performance_fanout",
            lambda: mart.carrier_performance_fanout(self.performance, self.dim_carriers, self.lookups),
        )

    @property
    def priority(self) -> DataFrame:
        return self._get(
            "priority",
            lambda: mart.order_routing_priority(self.enriched, self.health, self.lookups),
        )

    def tables(self) -> dict[str, DataFrame]:
        """The eight mart tables by serving name."""
        return {
            "dim_warehouses": self.dim_warehouses,
            "dim_products": self.dim_products,
            "dim_carriers": self.dim_carriers,
            "bridge_products_per_plant": self.bridge,
            "fact_orders": self.fact,
            "warehouse_health": self.health,
            "carrier_performance": self.performance,
            "order_routing_priority": self.priority,
        }


def open_mart(
    spark: SparkSession, folder: str, report_date: dt.date | None = REPORT_DATE, materialize: bool = False
) -> Mart:
    return Mart(load_feeds(spark, folder), report_date, materialize)


# ---------------------------------------------------------------- mart tables


def enriched_orders(spark: SparkSession, folder: str) -> DataFrame:
    return mart.enriched_orders(load_feeds(spark, folder))


def dim_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).dim_warehouses


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).dim_products


def dim_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).dim_carriers


def plant_product_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).bridge


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).fact


def warehouse_health(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).health


def warehouse_health_daily(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).health_daily


def carrier_performance(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).performance


def carrier_performance_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return open_mart(spark, folder).performance_fanout


# What the routing priority needs of the enriched orders.
PRIORITY_COLUMNS = ["order_id", "plant_code", "carrier", "tpt_day_cnt", "daily_capacity", "unit_storage_cost"]


def order_routing_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score and rank of every fact order; the orders are read and deduplicated once."""
    m = open_mart(spark, folder)
    enriched = computed_once(m.enriched.select(*PRIORITY_COLUMNS))
    return mart.order_routing_priority(enriched, mart.warehouse_health(enriched), m.lookups)


# ---------------------------------------------------------------- reports


def overloaded_warehouses(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overloaded_warehouses(open_mart(spark, folder).health)


def fastest_carriers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fastest_carriers(open_mart(spark, folder).enriched)


def orders_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_per_warehouse(open_mart(spark, folder).enriched)


def carrier_rank_per_port(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_rank_per_port(computed_once(open_mart(spark, folder).performance))


def carrier_rank_per_port_fanout(spark: SparkSession, folder: str) -> DataFrame:
    return reports.carrier_rank_per_port(computed_once(open_mart(spark, folder).performance_fanout))


def overflow_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overflow_days(open_mart(spark, folder).enriched)


def running_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    enriched = open_mart(spark, folder).enriched.select("order_id", "plant_code", "order_date")
    return reports.running_order_totals(computed_once(enriched))


def carriers_without_rates(spark: SparkSession, folder: str) -> DataFrame:
    m = open_mart(spark, folder)
    return reports.carriers_without_rates(m.enriched, m.lookups)


def cost_per_utilization_tier(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cost_per_utilization_tier(open_mart(spark, folder).health)


def orders_per_port(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orders_per_port(open_mart(spark, folder).enriched)


def product_warehouse_risk(spark: SparkSession, folder: str) -> DataFrame:
    m = open_mart(spark, folder, materialize=True)
    return reports.product_warehouse_risk(m.enriched, m.health)


# ---------------------------------------------------------------- dashboard


def daily_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.daily_order_trend(open_mart(spark, folder).enriched)


def plant_order_trend(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.plant_order_trend(open_mart(spark, folder).enriched, dashboard.TREND_PLANT)


def order_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.order_calendar(open_mart(spark, folder).enriched)


def utilization_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.utilization_series(open_mart(spark, folder).health)


def carrier_transit_series(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.carrier_transit_series(open_mart(spark, folder).performance)


def port_order_share(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.port_order_share(open_mart(spark, folder).fact)


def transit_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.transit_histogram(open_mart(spark, folder).fact)


def transit_density(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.transit_density(open_mart(spark, folder).fact)


def carrier_port_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return dashboard.carrier_port_matrix(open_mart(spark, folder).performance, dashboard.HEATMAP_PORTS)


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = open_mart(spark, folder)
    return dashboard.kpi_summary(m.health, m.performance, m.fact)


# ---------------------------------------------------------------- checks


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return checks.feed_row_counts(load_feeds(spark, folder))


def feed_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    raw = {feed: read_table(spark, folder, table) for feed, table in FEED_TABLES.items()}
    return checks.feed_schema_report(spark, raw)


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.foreign_key_violations(open_mart(spark, folder, materialize=True).tables())


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return checks.primary_key_violations(open_mart(spark, folder, materialize=True).tables())


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_mart(spark, folder, materialize=True).tables()
    jobs.write_typed(spark, tables, new_work_dir(spark, "typed"))
    return checks.conform_types(tables)


def quarantined_load_rows(spark: SparkSession, folder: str) -> DataFrame:
    serving = new_work_dir(spark, "serving")
    jobs.load_serving(spark, open_mart(spark, folder, materialize=True).tables(), serving)
    return spark.read.parquet(jobs.quarantine_path(serving))


# ---------------------------------------------------------------- sinks and loads


def raw_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    tables = {table: read_table(spark, folder, table) for table in FEED_TABLES.values()}
    return files.raw_csv_sink(spark, tables, new_work_dir(spark, "raw-zone"))


def curated_parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_mart(spark, folder, materialize=True).tables()
    return files.curated_parquet_sink(spark, tables, new_work_dir(spark, "curated"))


def publish_catalog_tables(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.publish_catalog_tables(
        spark, open_mart(spark, folder, materialize=True).tables(), location=new_work_dir(spark, "catalog")
    )


# Which row a keyed target keeps when several rows share a key.
DIM_CARRIER_ORDER = ["origin_port", "destination_port", "tpt_day_cnt"]


def star_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    tables = open_mart(spark, folder, materialize=True).tables()
    root = new_work_dir(spark, "star-targets")
    results = []
    for run in (1, 2):
        for table in STAR_TABLES:
            order = DIM_CARRIER_ORDER if table == "dim_carriers" else None
            inserted = keyed.insert_if_absent(spark, tables[table], f"{root}/{table}", PRIMARY_KEYS[table], order)
            results.append((run, table, inserted))
    schema = T.StructType(
        [
            T.StructField("run", T.IntegerType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("inserted_rows", T.LongType()),
        ]
    )
    return spark.createDataFrame(results, schema)


def dim_carriers_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    carriers = open_mart(spark, folder).dim_carriers
    target = f"{new_work_dir(spark, 'dim-carriers-target')}/dim_carriers"
    for _ in range(2):
        keyed.insert_if_absent(spark, carriers, target, ["carrier_id"], DIM_CARRIER_ORDER)
    return spark.read.parquet(target)


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    fact = open_mart(spark, folder, materialize=True).fact
    target = f"{new_work_dir(spark, 'fact-target')}/fact_orders"
    keyed.insert_if_absent(spark, fact, target, ["order_id"])
    probe = fact.agg(F.max("order_id")).first()[0]
    loaded = spark.read.parquet(target)
    return loaded.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        (F.count_if(F.col("order_id") == F.lit(probe)) > 0).alias("order_present"),
    )


def _snapshot_twice(spark: SparkSession, first: DataFrame, second: DataFrame, table: str) -> DataFrame:
    target = f"{new_work_dir(spark, table + '-target')}/{table}"
    for rows in (first, second):
        keyed.append_snapshot(spark, rows, target, SURROGATE_IDS[table])
    return spark.read.parquet(target)


def warehouse_health_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    first_run = open_mart(spark, folder, materialize=True)
    first = first_run.health
    second = first_run.with_report_date(REPORT_DATE + dt.timedelta(days=1)).health
    return _snapshot_twice(spark, first, second, "warehouse_health")


def carrier_performance_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    performance = open_mart(spark, folder, materialize=True).performance
    return _snapshot_twice(spark, performance, performance, "carrier_performance")


def routing_priority_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    priority = computed_once(open_mart(spark, folder, materialize=True).priority)
    return _snapshot_twice(spark, priority, priority, "order_routing_priority")


def order_lookup(spark: SparkSession, folder: str) -> DataFrame:
    m = open_mart(spark, folder, materialize=True)
    lowest, highest = m.fact.agg(F.min("order_id"), F.max("order_id")).first()
    ids = [i for i in (lowest, highest, 1) if i is not None]
    return reports.order_lookup(m.priority, ids)


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every order, for audits of corrected and late rows."""
    return history.order_history(read_feed(spark, folder, "orders"))


def health_snapshot_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Warehouse health as it stood at the end of every date on which orders landed."""
    feeds = load_feeds(spark, folder)
    return history.health_snapshots(feeds.orders, mart.Lookups.of(feeds))


def warehouse_load_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected orders and utilisation per warehouse for the four weeks from the forecast's first day."""
    return forecast.warehouse_load_forecast(open_mart(spark, folder).enriched, FORECAST_START)


def serving_drift(spark: SparkSession, folder: str) -> DataFrame:
    """What an insert-only serving table, filled in two loads, holds differently from the current facts."""
    feeds = load_feeds(spark, folder)
    lookups = mart.Lookups.of(feeds)
    landed_first = F.col("landed_at") < F.lit(FIRST_LOAD_END).cast("timestamp")
    picked = computed_once(mart.pick_for_two_loads(feeds.orders, landed_first, mart.MART_ORDER_COLUMNS))
    first, current = (
        mart.fact_orders_from(mart.enrich(picked.where(load), lookups), lookups) for load in ("_first", "_current")
    )
    target = f"{new_work_dir(spark, 'fact-target')}/fact_orders"
    for facts in (first, current):
        keyed.insert_if_absent(spark, facts, target, ["order_id"])
    return history.serving_drift(spark.read.parquet(target), current)


# ---------------------------------------------------------------- uploads and landing notices


def workbook_to_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The uploaded workbooks as one raw feed per sheet, with each feed's row count."""
    uploads = read_table(spark, folder, "workbooks")
    return workbooks.workbook_to_raw_zone(uploads, f"{new_work_dir(spark, 'workbooks')}/raw")


def _put_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "put_events").select("message_id", "received_at", "payload")


def put_event_records(spark: SparkSession, folder: str) -> DataFrame:
    events = _put_events(spark, folder)
    quarantine = f"{new_work_dir(spark, 'notice-quarantine')}/put_events"
    notices.quarantined_notices(events).write.mode("overwrite").parquet(quarantine)
    return notices.notice_records(events)


def object_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return notices.object_arrivals(notices.notice_records(_put_events(spark, folder)))


def arrival_log(spark: SparkSession, folder: str) -> DataFrame:
    return notices.arrival_log(read_feed(spark, folder, "orders"))


# ---------------------------------------------------------------- whole runs


def _batch(spark: SparkSession, folder: str) -> tuple[jobs.BatchRun, Feeds]:
    feeds = load_feeds(spark, folder)
    work = new_work_dir(spark, "batch")
    run = jobs.run_batch(spark, feeds, f"{work}/curated", f"{work}/serving", report_date=REPORT_DATE)
    return run, feeds


def batch_elt(spark: SparkSession, folder: str) -> DataFrame:
    return _batch(spark, folder)[0].table_counts()


def run_record(spark: SparkSession, folder: str) -> DataFrame:
    """What a batch run into an empty serving store did with every line of every order file."""
    return _batch(spark, folder)[0].record


def report_run(spark: SparkSession, folder: str) -> DataFrame:
    run, feeds = _batch(spark, folder)
    return jobs.report_counts(run, mart.Lookups.of(feeds))


def dashboard_run(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.dashboard_counts(_batch(spark, folder)[0])
