"""The distributed operators against plain (single-sort) Spark windows on random rows.

Rows are small, random and include nulls, ties and repeated keys.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargolake.operators.ranking import number_values, rank_within_groups, sort_key, with_dense_rank
from cargolake.operators.running import running_totals

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),  # group
        st.one_of(st.none(), st.integers(0, 5)),  # coarse order key
        st.one_of(st.none(), st.integers(-50, 50)),  # value / fine key
    ),
    min_size=1,
    max_size=40,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
SCHEMA = "g int, c int, v long"


def _frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@SETTINGS
@given(rows=ROWS, ascending=st.booleans(), nulls_last=st.booleans())
def test_dense_rank_equals_plain_window(spark, rows, ascending, nulls_last):
    df = _frame(spark, rows)
    ours = with_dense_rank(df, "v", "r", ascending=ascending, nulls_last=nulls_last)
    plain = df.withColumn("r", F.dense_rank().over(Window.orderBy(sort_key("v", ascending, nulls_last))))
    assert sorted(map(tuple, ours.select("g", "c", "v", "r").collect()), key=repr) == sorted(
        map(tuple, plain.collect()), key=repr
    )


@SETTINGS
@given(rows=ROWS, ascending=st.booleans(), nulls_last=st.booleans())
def test_rank_within_groups_equals_plain_rank(spark, rows, ascending, nulls_last):
    df = _frame(spark, rows)
    ours = rank_within_groups(df, ["g"], "v", "r", ascending=ascending, nulls_last=nulls_last)
    w = Window.partitionBy("g").orderBy(sort_key("v", ascending, nulls_last))
    plain = df.withColumn("r", F.rank().over(w))
    assert sorted(map(tuple, ours.select("g", "c", "v", "r").collect()), key=repr) == sorted(
        map(tuple, plain.collect()), key=repr
    )


@SETTINGS
@given(rows=ROWS, scale=st.sampled_from([1, 1 << 56]))
def test_running_totals_equal_plain_window(spark, rows, scale):
    # A total order inside each group: (c, v) made unique by dropping repeats.
    df = _frame(spark, rows).dropDuplicates(["g", "c", "v"]).withColumn("v", F.col("v") * scale)
    ours = running_totals(df, ["g"], [sort_key("c"), sort_key("v")], "v", "n", "s")
    w = (
        Window.partitionBy("g")
        .orderBy(sort_key("c"), sort_key("v"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    plain = df.withColumn("n", F.count(F.lit(1)).over(w)).withColumn("s", F.sum(F.col("v").cast("decimal(38,0)")).over(w))
    assert sorted(map(tuple, ours.select("g", "c", "v", "n", "s").collect()), key=repr) == sorted(
        map(tuple, plain.collect()), key=repr
    )


def test_running_totals_over_many_ranges(spark):
    """One group holds almost all rows, and batches are shorter than ranges."""
    df = spark.range(5000).select(F.when(F.col("id") % 50 > 0, "hot").otherwise(F.col("id").cast("string")).alias("g"), F.col("id").alias("v"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = running_totals(df, ["g"], [sort_key("v", ascending=False)], "v", "n", "s").collect()
        ranks = {r.v: r["rank"] for r in number_values(df, "v", "rank", ascending=False).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    count = total = 0
    for row in sorted((r for r in rows if r.g == "hot"), key=lambda r: -r.v):
        count, total = count + 1, total + row.v
        assert (row.n, row.s) == (count, total)
    assert len(rows) == 5000 and all((r.n, r.s) == (1, r.v) for r in rows if r.g != "hot")
    assert ranks == {v: 5000 - v for v in range(5000)}
