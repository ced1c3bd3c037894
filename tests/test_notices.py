"""Landing notices and the arrival log against their reference SQL."""

from __future__ import annotations

import os

import pytest

from cargolake import runs
from tests.sql_compare import assert_same_rows


@pytest.mark.parametrize("name", ["put_event_records", "object_arrivals", "arrival_log"])
def test_matches_reference_sql(spark, folder, name):
    assert_same_rows(getattr(runs, name)(spark, folder), folder, name)


@pytest.mark.parametrize("name", ["put_event_records", "object_arrivals"])
def test_larger_scale_matches_reference_sql(spark, root, name):
    folder = os.path.join(root, "sf0.1")
    assert_same_rows(getattr(runs, name)(spark, folder), folder, name)
