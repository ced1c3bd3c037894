"""Listing periods are the same however the exports arrive."""

from __future__ import annotations

import pytest

from cargolake.streaming.catalogue_periods import EXPORT_SCHEMA, CataloguePeriods

# Exports made up for the test: the products of each, by day of landing.
EXPORTS = {1: "ab", 2: "abc", 3: "ac", 4: "abc", 5: "cd", 6: "cd", 7: "bd"}
EXPECTED = {("a", 1, 5), ("b", 1, 3), ("b", 4, 5), ("b", 7, None), ("c", 2, 7), ("d", 5, None)}


def _rows(spark, *parts: tuple[int, str]):
    lines = [(product, ord(product), "f", f"2025-01-0{day}") for day, products in parts for product in products]
    rows = spark.createDataFrame(lines * 2, "plant_code string, product_id long, source_file string, landed_at string")
    return rows.withColumn("landed_at", rows.landed_at.cast("timestamp"))


def _listed(job):
    return {(r.plant_id, r.listed_from.day, r.listed_until and r.listed_until.day) for r in job.listed().collect()}


@pytest.mark.parametrize("groups", [[7], [1, 1, 1, 1, 1, 1, 1], [2, 4, 1]])
def test_periods_do_not_depend_on_the_grouping(spark, scratch, groups):
    job, left = CataloguePeriods(spark, scratch), [*EXPORTS.items()]
    for trigger, size in enumerate(groups):
        for _ in range(2 if trigger else 1):  # a repeated trigger changes nothing
            job.take_in(_rows(spark, *left[:size]), trigger)
        left = left[size:]
    assert _listed(job) == EXPECTED and job.listed().count() == len(EXPECTED)


def test_an_export_may_arrive_in_parts(spark, scratch):
    job = CataloguePeriods(spark, scratch)
    assert job.listed().count() == 0
    parts = [((1, "a"),), ((1, "b"), (2, "c")), ((2, "a"),), ((2, "b"), (3, "a")), ((3, "c"), (4, "a")), ((4, "cb"), (5, "cd"), (6, "cd"), (7, "b")), ((7, "d"),)]
    for trigger, part in enumerate(parts):
        job.take_in(_rows(spark, *part), trigger)
    assert _listed(job) == EXPECTED
    with pytest.raises(ValueError, match="came after"):
        job.take_in(_rows(spark, (3, "a")), len(parts))


def test_a_restarted_stream_reads_new_exports_only(spark, scratch):
    taken = []

    class Watched(CataloguePeriods):
        def take_in(self, rows, trigger):
            taken.append(sorted(r.landed_at.day for r in rows.select("landed_at").distinct().collect()))
            super().take_in(rows, trigger)

    job = Watched(spark, f"{scratch}/state")
    for days in ([1, 2], [3, 4, 5], [], [6, 7]):
        if days:
            _rows(spark, *((day, EXPORTS[day]) for day in days)).write.mode("append").parquet(f"{scratch}/landing")
        job.start(spark.readStream.schema(EXPORT_SCHEMA).parquet(f"{scratch}/landing")).awaitTermination()
    assert taken == [[1, 2], [3, 4, 5], [6, 7]]
    assert _listed(job) == EXPECTED
