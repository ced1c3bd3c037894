"""When each warehouse listed each product, kept up to date as full catalogue exports land.

All rows with one landing time are one export, and each export replaces the one before.
A pair's period is stored by the first and last export that had it; when it ended
follows from the list of exports, so an export changes only the pairs that it holds.

The stream's state lies below one folder:

* ``periods/slot=0`` and ``slot=1``: periods that the latest exports touched.  Triggers
  take turns, so a repeated trigger finds what it started from.
* ``ended/trigger=N``: periods that no later file can continue.
* ``exports/trigger=N``: the landing times taken in.  It is written last; a trigger
  without it doesn't count yet.

An export may be spread over files that arrive in different triggers.  So periods stay
open to change until an export later than the one that ended them has begun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cargolake.sinks.keyed import read_target

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("plant_code", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
PAIR = ["plant_code", "product_id"]
_PERIODS = "plant_code string, product_id long, first_seen timestamp, last_seen timestamp, ended boolean"


def joined_periods(parts: DataFrame, exports: DataFrame) -> DataFrame:
    """Join parts of periods that overlap or that no export lies between.

    ``parts`` has a pair with ``first_seen`` and ``last_seen``; ``exports`` lists all
    landing times.  ``ended`` marks periods that stopped before the last export but one.
    """
    # The list of exports is short: one row for each full export ever taken in.
    numbered = exports.select("landed_at", F.row_number().over(Window.orderBy("landed_at")).alias("number"))
    first, last = (numbered.select(F.col("landed_at").alias(f"{side}_seen"), F.col("number").alias(side)) for side in ("first", "last"))
    placed = parts.join(first, "first_seen").join(last, "last_seen")
    earlier = Window.partitionBy(*PAIR).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    breaks = F.coalesce(F.col("first") > F.max("last").over(earlier) + 1, F.lit(True)).cast("int")
    upto = Window.partitionBy(*PAIR).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    periods = (
        placed.withColumn("break", breaks)
        .withColumn("period", F.sum("break").over(upto))
        .groupBy(*PAIR, "period")
        .agg(F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.max("last").alias("last"))
    )
    count = numbered.agg(F.max("number").alias("exports"))
    return periods.join(F.broadcast(count)).select(*PAIR, "first_seen", "last_seen", (F.col("last") < F.col("exports") - 1).alias("ended"))


class CataloguePeriods:
    """Listing periods below ``state``, fed by a stream of export rows."""

    def __init__(self, spark: SparkSession, state: str):
        self.spark, self.state = spark, state

    def _exports(self) -> DataFrame:
        """Landing times taken in so far, with their trigger."""
        found = read_target(self.spark, f"{self.state}/exports")
        return self.spark.createDataFrame([], "landed_at timestamp, trigger int") if found is None else found

    def _periods(self, trigger: int) -> DataFrame:
        """The periods as ``trigger`` left them, without those that ended before."""
        found = read_target(self.spark, f"{self.state}/periods/slot={trigger % 2}") if trigger >= 0 else None
        return self.spark.createDataFrame([], _PERIODS) if found is None else found

    def take_in(self, rows: DataFrame, trigger: int) -> None:
        """Add the exports, or parts of exports, of one trigger."""
        known = self._exports().where(F.col("trigger") < trigger).select("landed_at")
        arriving = f"{self.state}/arriving/slot={trigger % 2}"
        rows.select("landed_at").distinct().write.mode("overwrite").parquet(arriving)
        new = self.spark.read.schema("landed_at timestamp").parquet(arriving)
        latest, earliest = known.agg(F.max("landed_at")).first()[0], new.agg(F.min("landed_at")).first()[0]
        if latest and earliest and earliest < latest:
            raise ValueError(f"an export landed at {earliest} came after that of {latest}")
        seen = rows.select(*PAIR, "landed_at").distinct().select(*PAIR, F.col("landed_at").alias("first_seen"), F.col("landed_at").alias("last_seen"))
        parts = self._periods(trigger - 1).where(~F.col("ended")).drop("ended").unionByName(seen)
        joined_periods(parts, known.union(new).distinct()).write.mode("overwrite").parquet(f"{self.state}/periods/slot={trigger % 2}")
        ended = self._periods(trigger).where("ended")
        ended.write.mode("overwrite").parquet(f"{self.state}/ended/trigger={trigger}")
        new.write.mode("overwrite").parquet(f"{self.state}/exports/trigger={trigger}")

    def start(self, exports: DataFrame) -> StreamingQuery:
        """Take in a stream of export rows up to its present end; run again on a schedule."""
        writer = exports.writeStream.option("checkpointLocation", f"{self.state}/checkpoint")
        return writer.foreachBatch(self.take_in).trigger(availableNow=True).start()

    def listed(self) -> DataFrame:
        """Each period: ``plant_id``, ``product_id``, ``listed_from``, ``listed_until`` (null: still listed)."""
        exports = self._exports()
        last = exports.agg(F.max("trigger")).first()[0]
        periods = self._periods(-1 if last is None else last).where(~F.col("ended")).drop("ended")
        ended = read_target(self.spark, f"{self.state}/ended")
        if ended is not None:
            periods = periods.unionByName(ended.where(F.col("trigger") <= F.lit(last)).select(*periods.columns))
        times = exports.select("landed_at").distinct()
        following = times.select(F.col("landed_at").alias("last_seen"), F.lead("landed_at").over(Window.orderBy("landed_at")).alias("listed_until"))
        return periods.join(following, "last_seen").select(
            F.col("plant_code").alias("plant_id"), "product_id", F.col("first_seen").alias("listed_from"), "listed_until"
        )
