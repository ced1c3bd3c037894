"""The mart: enriched orders, the star schema and the analytic tables.

Every function maps DataFrames to a DataFrame and stays lazy.  The order feed
is the only input that grows with the business; every other input is a
lookup that is first reduced to one row per key and then joined through a
size-checked broadcast, so the order rows are shuffled once (for the
per-order deduplication) and never multiplied by lookup rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.scalar import report_date_col, risk_score, utilization_pct
from cargolake.operators.broadcast import BROADCAST_ROW_LIMIT, broadcast_within, row_counts
from cargolake.operators.dealing import dealt_by_key
from cargolake.operators.ranking import dense_rank_values, first_per_key, null_safe_join, sort_key
from cargolake.schemas import ENRICHED_COLUMNS
from cargolake.sources.feeds import Feeds

# Tie-break order that picks the one row kept for an order id: earliest date
# first, then the remaining order columns, each ascending with nulls first.
ORDER_PICK_COLUMNS = [
    "order_date",
    "origin_port",
    "carrier",
    "product_id",
    "plant_code",
    "destination_port",
    "unit_quantity",
    "weight",
    "customer",
    "landed_at",
    "service_level",
    "source_file",
]

# The order columns that the mart tables, the reports and the dashboard are made of.
MART_ORDER_COLUMNS = ["order_date", "carrier", "product_id", "plant_code", "destination_port", "unit_quantity", "weight"]


# ---------------------------------------------------------------- lookups


def lane_quotes(freight: DataFrame) -> DataFrame:
    """One quote per lane (carrier, origin, destination): the fastest, then the lowest carrier type."""
    lanes = freight.select(
        "carrier",
        F.col("orig_port_cd").alias("origin_port"),
        F.col("dest_port_cd").alias("destination_port"),
        "tpt_day_cnt",
        "carrier_type",
    )
    return first_per_key(
        lanes,
        ["carrier", "origin_port", "destination_port"],
        [sort_key("tpt_day_cnt", nulls_last=True), sort_key("carrier_type", nulls_last=True)],
    )


def plant_lookup(capacity: DataFrame, cost: DataFrame) -> DataFrame:
    """One row per plant code with its lowest daily capacity and lowest storage cost."""
    # One aggregate over both feeds instead of a full outer join of two.
    both = capacity.select("plant_code", "daily_capacity", F.lit(None).cast("double").alias("unit_storage_cost")).unionByName(
        cost.select("plant_code", F.lit(None).cast("int").alias("daily_capacity"), "unit_storage_cost")
    )
    return both.groupBy("plant_code").agg(
        F.min("daily_capacity").alias("daily_capacity"), F.min("unit_storage_cost").alias("unit_storage_cost")
    )


def known_plants(capacity: DataFrame) -> DataFrame:
    """Plant codes that have a capacity row."""
    return capacity.select("plant_code").where(F.col("plant_code").isNotNull()).distinct()


def rated_carriers(freight: DataFrame) -> DataFrame:
    """Carrier codes that have at least one freight rate row."""
    return freight.select("carrier").where(F.col("carrier").isNotNull()).distinct()


class Lookups:
    """The static lookup sides, reduced to one row per key and marked for broadcast when small.

    One job counts the freight, capacity and cost feeds at construction
    (unless their counts are passed in as ``feed_rows``); those counts bound
    every lookup reduced from them.
    """

    def __init__(
        self,
        freight: DataFrame,
        capacity: DataFrame,
        cost: DataFrame,
        max_rows: int = BROADCAST_ROW_LIMIT,
        feed_rows: tuple[int, int, int] | None = None,
    ):
        n_freight, n_capacity, n_cost = feed_rows or row_counts(freight, capacity, cost)
        self.freight, self.capacity, self.cost = freight, capacity, cost
        self.freight_rows, self.capacity_rows = n_freight, n_capacity
        self.max_rows = max_rows
        self.lanes = broadcast_within(lane_quotes(freight), n_freight, max_rows)
        self.plants = broadcast_within(plant_lookup(capacity, cost), n_capacity + n_cost, max_rows)
        self.known_plants = broadcast_within(known_plants(capacity), n_capacity, max_rows)
        self.rated_carriers = broadcast_within(rated_carriers(freight), n_freight, max_rows)

    @classmethod
    def of(cls, feeds: Feeds) -> "Lookups":
        return cls(feeds.freight, feeds.capacity, feeds.cost)

    def from_freight(self, df: DataFrame) -> DataFrame:
        """``df`` (derived from the freight feed, never longer) marked for broadcast when small."""
        return broadcast_within(df, self.freight_rows, self.max_rows)


# ---------------------------------------------------------------- enriched orders


def pick_order_rows(
    orders: DataFrame, columns: Sequence[str] = ORDER_PICK_COLUMNS, n_rows: int | None = None
) -> DataFrame:
    """The one row kept per order id (all null ids together count as one order), with at least ``columns``.

    Columns after the last of these in the tie-break order are left out: they only
    decide between rows that agree in everything that is kept.  Rows are dealt by order
    id before they are sorted, over as many tasks as can sort them in memory (``n_rows`` is
    their number, if it is known).
    """
    order = ORDER_PICK_COLUMNS[: 1 + max(ORDER_PICK_COLUMNS.index(c) for c in columns)]
    dealt = dealt_by_key(orders.select("order_id", *order), ["order_id"], n_rows)
    return first_per_key(dealt, ["order_id"], [sort_key(c) for c in order])


def pick_for_two_loads(orders: DataFrame, first_load: Column, columns: Sequence[str]) -> DataFrame:
    """The rows that ``pick_order_rows`` keeps of the ``first_load`` rows alone, and of all rows.

    A row has ``_first`` and ``_current`` to tell which of the two picked it.  The rows
    are dealt and sorted once for both.
    """
    order = ORDER_PICK_COLUMNS[: 1 + max(ORDER_PICK_COLUMNS.index(c) for c in columns)]
    early = F.coalesce(first_load, F.lit(False)).alias("_early")
    dealt = dealt_by_key(orders.select("order_id", *order, early), ["order_id"])
    w = Window.partitionBy("order_id").orderBy(*[sort_key(c) for c in order])
    so_far = F.count_if("_early").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = dealt.withColumns({"_current": F.row_number().over(w) == 1, "_first": F.col("_early") & (so_far == 1)})
    return numbered.where("_current OR _first").drop("_early")


def enrich(picked: DataFrame, lookups: Lookups) -> DataFrame:
    """Validate picked order rows and attach lane, capacity, cost and delivery date."""
    valid = picked.where(F.col("unit_quantity") > 0).withColumn(
        "weight", F.coalesce(F.col("weight"), F.lit(0.0))
    )
    columns = [c for c in ENRICHED_COLUMNS if c in picked.columns or c not in ORDER_PICK_COLUMNS]
    joined = valid.join(lookups.lanes, ["carrier", "origin_port", "destination_port"], "left").join(
        lookups.plants, "plant_code", "left"
    )
    return joined.withColumn(
        "estimated_delivery_date", F.date_add(F.col("order_date"), F.col("tpt_day_cnt"))
    ).select(*columns)


def enriched_orders(
    feeds: Feeds, lookups: Lookups | None = None, columns: Sequence[str] = ORDER_PICK_COLUMNS
) -> DataFrame:
    """One validated order per order id with its lane, warehouse figures and delivery date.

    The earliest row of each order wins (ties broken on the other columns);
    the order is dropped unless that row's quantity is above zero.  A missing
    weight becomes 0.0 (NaN stays).  The products catalogue removes nothing,
    so it is not joined.  With ``columns``, order columns that neither these nor the
    choice between them need are left out.
    """
    return enrich(pick_order_rows(feeds.orders, columns), lookups or Lookups.of(feeds))


# ---------------------------------------------------------------- star schema


def dim_warehouses(capacity: DataFrame, cost: DataFrame) -> DataFrame:
    """Each capacity row with its storage cost; plants without cost get null."""
    return (
        capacity.join(cost, "plant_code", "left")
        .select(F.col("plant_code").alias("plant_id"), "daily_capacity", "unit_storage_cost")
        .distinct()
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Every catalogue product once."""
    return products.select("product_id").distinct()


def dim_carriers(freight: DataFrame) -> DataFrame:
    """Each distinct quoted lane (carrier, origin, destination, transit days)."""
    return freight.select(
        F.col("carrier").alias("carrier_id"),
        F.col("orig_port_cd").alias("origin_port"),
        F.col("dest_port_cd").alias("destination_port"),
        "tpt_day_cnt",
    ).distinct()


def plant_product_bridge(products: DataFrame, lookups: Lookups) -> DataFrame:
    """Distinct (plant, product) pairs of plants that have a capacity row."""
    return (
        products.join(lookups.known_plants, "plant_code", "left_semi")
        .select(F.col("plant_code").alias("plant_id"), "product_id")
        .distinct()
    )


def known_fact_rows(enriched: DataFrame, lookups: Lookups) -> DataFrame:
    """Enriched rows whose plant has capacity and whose carrier has a rate (semi joins)."""
    return enriched.join(lookups.known_plants, "plant_code", "left_semi").join(
        lookups.rated_carriers, "carrier", "left_semi"
    )


def fact_orders_from(enriched: DataFrame, lookups: Lookups) -> DataFrame:
    return known_fact_rows(enriched, lookups).select(
        "order_id",
        "product_id",
        F.col("plant_code").alias("plant_id"),
        F.col("carrier").alias("carrier_id"),
        "destination_port",
        "unit_quantity",
        F.col("weight").alias("unit_weight"),
        "order_date",
        F.col("tpt_day_cnt").alias("estimated_transit_days"),
        "estimated_delivery_date",
    )


def fact_orders(feeds: Feeds, enriched: DataFrame | None = None) -> DataFrame:
    """Enriched orders whose warehouse and carrier are known; product and lane need not be."""
    lookups = Lookups.of(feeds)
    enriched = enriched if enriched is not None else enriched_orders(feeds, lookups)
    return fact_orders_from(enriched, lookups)


# ---------------------------------------------------------------- analytics


def _health(enriched: DataFrame, keys: list[str], report_date: dt.date | None) -> DataFrame:
    # Every enriched row of one plant carries that plant's single capacity and
    # cost, so the group's mean equals its minimum; taking the minimum keeps
    # the exact value instead of a floating-point sum divided back.
    agg = enriched.groupBy(*keys).agg(
        F.count("order_id").alias("daily_order_count"),
        F.min("daily_capacity").alias("_capacity"),
        F.min("unit_storage_cost").alias("unit_storage_cost"),
    )
    out = agg.withColumn("utilization_pct", utilization_pct("daily_order_count", "_capacity")).withColumn(
        "report_date", report_date_col(report_date)
    )
    extra = [k for k in keys if k != "plant_code"]
    return out.select(
        F.col("plant_code").alias("plant_id"),
        *extra,
        "report_date",
        "daily_order_count",
        "utilization_pct",
        "unit_storage_cost",
    )


def warehouse_health(enriched: DataFrame, report_date: dt.date | None = None) -> DataFrame:
    """Per plant: orders of all dates against one day's capacity, with storage cost."""
    return _health(enriched, ["plant_code"], report_date)


def warehouse_health_daily(enriched: DataFrame, report_date: dt.date | None = None) -> DataFrame:
    """Per plant and order day: that day's orders against daily capacity."""
    return _health(enriched, ["plant_code", "order_date"], report_date)


def carrier_performance(enriched: DataFrame, lookups: Lookups, nulls_last: bool = False) -> DataFrame:
    """Mean quoted transit per rated carrier and destination port, dense-ranked from fastest.

    A (carrier, port) whose orders matched no lane has a null mean, which
    ranks first unless ``nulls_last``.
    """
    per_port = (
        enriched.join(lookups.rated_carriers, "carrier", "left_semi")
        .groupBy(F.col("carrier").alias("carrier_id"), "destination_port")
        .agg(F.avg("tpt_day_cnt").alias("avg_transit_days"), F.count("order_id").alias("order_count"))
    )
    # One row per carrier and port, so they are ranked where they meet, and the orders are read once.
    by_speed = Window.orderBy(sort_key("avg_transit_days", nulls_last=nulls_last))
    ranked = per_port.withColumn("rank_by_speed", F.dense_rank().over(by_speed).cast("int"))
    return ranked.select("carrier_id", "destination_port", "avg_transit_days", "order_count", "rank_by_speed")


def carrier_performance_fanout(performance: DataFrame, carriers: DataFrame, lookups: Lookups) -> DataFrame:
    """Each performance row repeated once per carrier dimension row of its carrier."""
    lanes = lookups.from_freight(carriers.select("carrier_id"))
    return performance.join(lanes, "carrier_id", "inner").select(
        "carrier_id", "destination_port", "avg_transit_days", "order_count", "rank_by_speed"
    )


def order_routing_priority(enriched: DataFrame, health: DataFrame, lookups: Lookups) -> DataFrame:
    """Per fact order: risk score from plant utilisation and transit days, dense-ranked over all orders.

    The ranking covers every enriched order; only then are non-fact orders
    dropped, so ranks keep their gaps.  A score depends only on (plant, transit
    days), so scores and ranks are settled on these pairs, and the orders only
    look theirs up.
    """
    # Only plants with a capacity row have a utilisation, so the capacity feed bounds this side.
    utilization = health.select(F.col("plant_id").alias("plant_code"), "utilization_pct").where(
        F.col("plant_code").isNotNull() & F.col("utilization_pct").isNotNull()
    )
    pairs = ["plant_code", "tpt_day_cnt"]
    scored = (
        enriched.select(*pairs)
        .distinct()
        .join(broadcast_within(utilization, lookups.capacity_rows, lookups.max_rows), "plant_code", "left")
        .withColumn("risk_score", risk_score("utilization_pct", "tpt_day_cnt"))
    )
    # Facts have a known plant, and transit days from a freight row or none; only they have scores.
    bound = lookups.capacity_rows * (lookups.freight_rows + 1)
    ranks = dense_rank_values(scored, "risk_score", "risk_rank", ascending=False, nulls_last=True)
    known = scored.join(lookups.known_plants, "plant_code", "left_semi")
    known = null_safe_join(known, broadcast_within(ranks, bound, lookups.max_rows), ["risk_score"])
    facts = known_fact_rows(enriched.select("order_id", "carrier", *pairs), lookups).where(F.col("order_id").isNotNull())
    ranked = null_safe_join(facts, broadcast_within(known, bound, lookups.max_rows), pairs)
    return ranked.select(
        "order_id",
        "utilization_pct",
        F.col("tpt_day_cnt").alias("estimated_transit_days"),
        "risk_score",
        "risk_rank",
    )
