"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import os

from cargolake import runs
from cargolake.__main__ import job_names, main


def test_job_names_cover_the_main_jobs():
    names = job_names()
    for job in ("enriched_orders", "order_routing_priority", "batch_elt", "kpi_summary", "put_event_records"):
        assert job in names
    assert "open_mart" not in names


def test_runs_a_job_into_parquet(spark, root, scratch):
    out = os.path.join(scratch, "kpi")
    assert main(["kpi_summary", os.path.join(root, "odd"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 1 and rows[0].at_risk_orders > 0
