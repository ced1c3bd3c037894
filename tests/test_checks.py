"""Data checks against their reference SQL, plus the schema report's shape."""

from __future__ import annotations

import pytest

from cargolake import runs
from tests.sql_compare import assert_same_rows


@pytest.mark.parametrize(
    "name",
    ["feed_row_counts", "foreign_key_violations", "primary_key_violations", "conform_types", "quarantined_load_rows"],
)
def test_matches_reference_sql(spark, folder, name):
    assert_same_rows(getattr(runs, name)(spark, folder), folder, name)


def test_feed_schema_report_lists_every_column(spark, folder):
    rows = {(r.feed, r.column_name): (r.position, r.data_type) for r in runs.feed_schema_report(spark, folder).collect()}
    assert rows[("orders", "order_id")] == (1, "bigint")
    assert rows[("orders", "landed_at")] == (13, "timestamp")
    assert rows[("capacity", "daily_capacity")] == (2, "int")
    assert rows[("freight", "mode_dsc")][1] == "string"
    assert {feed for feed, _ in rows} == {"orders", "freight", "capacity", "cost", "products", "ports"}
