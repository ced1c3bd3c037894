"""Large inputs: rows are dealt over enough tasks, and only what has to move is shuffled."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cargolake import runs
from cargolake.operators import dealing
from cargolake.operators.computed import computed_once
from cargolake.operators.ranking import sort_key
from cargolake.operators.running import running_totals
from cargolake.plans import mart
from cargolake.sinks import keyed
from cargolake.sources.feeds import load_feeds


@pytest.fixture()
def few_rows_a_task(monkeypatch):
    monkeypatch.setattr(dealing, "ROWS_PER_TASK", 10)


def _orders(spark, n):
    return spark.range(n).select(F.col("id").alias("order_id"), *[F.lit("1").alias(c) for c in mart.ORDER_PICK_COLUMNS])


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_order_rows_are_dealt_over_more_tasks_when_there_are_many(spark, few_rows_a_task):
    assert mart.pick_order_rows(_orders(spark, 200)).rdd.getNumPartitions() == 20


def test_sorted_ids_take_little_room_in_work_tables(spark):
    kept = computed_once(spark.range(0, 1_000_000, 1, 1))
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in kept.inputFiles())
    assert size < 100_000 and kept.count() == 1_000_000


def test_running_totals_use_more_ranges_for_more_rows(spark, few_rows_a_task):
    rows = running_totals(spark.range(200), [], [sort_key("id")], "id", "n", "total")
    assert len(rows.inputFiles()) > 10
    assert all(r.n == r.id + 1 and r.total == r.id * (r.id + 1) // 2 for r in rows.collect())


@pytest.mark.parametrize("limit", [0, 100])
def test_new_tables_take_the_first_row_of_each_key(spark, monkeypatch, limit):
    monkeypatch.setattr(keyed, "BROADCAST_ROW_LIMIT", limit)
    rows = spark.createDataFrame([(1, "b"), (1, "a"), (None, "z"), (2, "c"), (3, None), (3, "d")], "k long, v string")
    found = keyed.rows_to_insert(rows, None, ["k"]).collect()
    assert sorted(map(tuple, found)) == [(1, "a"), (2, "c"), (3, None)]


def test_two_loads_pick_the_rows_that_each_would_pick_alone(spark, root):
    orders = load_feeds(spark, os.path.join(root, "sf0.001")).orders
    early = F.col("landed_at") < F.lit(runs.FIRST_LOAD_END).cast("timestamp")
    both = mart.pick_for_two_loads(orders, early, mart.MART_ORDER_COLUMNS)
    for load, rows in (("_first", orders.where(early)), ("_current", orders)):
        alone = mart.pick_order_rows(rows, mart.MART_ORDER_COLUMNS)
        found = both.where(load).select(alone.columns)
        assert found.count() == alone.count() and found.exceptAll(alone).count() == 0


def test_a_known_number_of_rows_is_not_counted_again(spark, few_rows_a_task):
    assert mart.pick_order_rows(_orders(spark, 5), n_rows=300).rdd.getNumPartitions() == 30
