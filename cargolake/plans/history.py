"""How orders changed as files landed, and where the serving table fell behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.scalar import utilization_pct
from cargolake.operators.dealing import dealt_by_key
from cargolake.plans.mart import ORDER_PICK_COLUMNS, Lookups

# A change in one of these starts a new version of an order.
VERSION_COLUMNS = [
    "order_date",
    "origin_port",
    "carrier",
    "product_id",
    "plant_code",
    "destination_port",
    "unit_quantity",
    "weight",
    "customer",
    "service_level",
]


SECONDS_A_DAY = 86_400


def order_history(orders: DataFrame) -> DataFrame:
    """Every version of each order with the time from and until which it was current.

    The current row is the one the enriched orders would pick among the rows
    landed so far.  Rows are shuffled once, by order, for all steps.  The file that
    a row comes from only decides between equal versions, so it is left out.
    """
    compared = [c for c in ORDER_PICK_COLUMNS if c != "source_file"]
    by_landing = (
        orders.where(F.col("order_id").isNotNull())
        .select("order_id", *compared)
        .transform(dealt_by_key, ["order_id"])
        .groupBy("order_id", "landed_at")
        .agg(F.min(F.struct(*compared)).alias("first_row"))
    )
    landings = Window.partitionBy("order_id").orderBy("landed_at")
    current = by_landing.select("order_id", "landed_at", F.min("first_row").over(landings).alias("picked")).select(
        "order_id", F.col("landed_at").alias("valid_from"), F.struct(*[f"picked.{c}" for c in VERSION_COLUMNS]).alias("row")
    )
    times = Window.partitionBy("order_id").orderBy("valid_from")
    started = current.withColumn("before", F.lag("row").over(times)).where(~F.col("row").eqNullSafe(F.col("before")))
    return started.select(
        "order_id",
        F.row_number().over(times).alias("version"),
        "valid_from",
        F.lead("valid_from").over(times).alias("valid_to"),
        F.coalesce(F.col("row.unit_quantity") > 0, F.lit(False)).alias("accepted"),
        "row.*",
    )


def serving_drift(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Stored orders that the current facts no longer have (gone) or hold with other values (changed)."""
    values = [c for c in facts.columns if c != "order_id"]
    now = facts.select("order_id", F.struct(*values).alias("now"))
    changed = F.concat_ws(",", *[F.when(~F.col(c).eqNullSafe(F.col(f"now.{c}")), F.lit(c)) for c in values])
    compared = dealt_by_key(stored, ["order_id"]).join(now, "order_id", "left").select(
        "order_id",
        F.when(F.col("now").isNull(), "gone").otherwise("changed").alias("drift"),
        F.when(F.col("now").isNotNull(), changed).alias("changed_columns"),
    )
    return compared.where((F.col("drift") == "gone") | (F.col("changed_columns") != ""))


def health_snapshots(orders: DataFrame, lookups: Lookups) -> DataFrame:
    """Warehouse health as a nightly job would have stored it on every date on which orders landed.

    An order counts for the warehouse of the row that was current at the end of the
    date.  Each order is reduced to the dates on which its warehouse changed, these to
    daily changes per warehouse, and only the changes are added up: no run's orders
    are ever rebuilt.  Dates are UTC dates.
    """
    landed_on = F.date_from_unix_date(F.floor(F.unix_seconds("landed_at") / SECONDS_A_DAY).cast("int"))
    # Later columns only decide between rows of the same plant and quantity.
    compared = ORDER_PICK_COLUMNS[: 1 + ORDER_PICK_COLUMNS.index("unit_quantity")]
    by_date = (
        orders.select("order_id", landed_on.alias("run_date"), *compared)
        .transform(dealt_by_key, ["order_id"])
        .groupBy("order_id", "run_date")
        .agg(F.min(F.struct(*compared)).alias("first_row"))
    )
    dates = Window.partitionBy("order_id").orderBy("run_date")
    # A place is null while the order is invalid; its plant may be null, too.
    placed = by_date.withColumn("picked", F.min("first_row").over(dates)).select(
        "order_id", "run_date", F.when(F.col("picked.unit_quantity") > 0, F.struct("picked.plant_code")).alias("place")
    )
    moved = placed.withColumn("left", F.lag("place").over(dates)).where(~F.col("place").eqNullSafe(F.col("left")))
    steps = F.array(F.struct("place", F.lit(1).alias("step")), F.struct(F.col("left").alias("place"), F.lit(-1).alias("step")))
    changes = (
        moved.select("order_id", "run_date", F.inline(steps))
        .where(F.col("place").isNotNull())
        .groupBy("place.plant_code", "run_date")
        # The order without an id makes its warehouse appear, but isn't counted.
        .agg(F.sum("step").alias("rows"), F.sum(F.when(F.col("order_id").isNotNull(), F.col("step")).otherwise(0)).alias("orders"))
    )
    so_far = Window.partitionBy("plant_code").orderBy("run_date")
    runs = orders.select(landed_on.alias("report_date")).distinct()
    last = F.lit(runs.agg(F.max("report_date")).first()[0]).cast("date")
    levels = changes.select(
        "plant_code",
        F.sum("rows").over(so_far).alias("rows"),
        F.sum("orders").over(so_far).alias("daily_order_count"),
        F.col("run_date").alias("since"),
        F.coalesce(F.date_sub(F.lead("run_date").over(so_far), 1), last).alias("until"),
    ).where("rows > 0")
    return (
        levels.withColumn("report_date", F.explode(F.sequence("since", "until")))
        .join(runs, "report_date", "left_semi")
        .join(lookups.plants, "plant_code", "left")
        .select(
            F.col("plant_code").alias("plant_id"),
            "report_date",
            "daily_order_count",
            utilization_pct("daily_order_count", "daily_capacity").alias("utilization_pct"),
            "unit_storage_cost",
        )
    )
