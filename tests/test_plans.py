"""Physical plans: native expressions only, pruned scans, pushed filters."""

from __future__ import annotations

import uuid

import pytest

from spillway.plans import marketing, ticker
from spillway.session import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: marketing.stage_load(read_table(s, d, "ad_stage_lines")),
    lambda s, d: ticker.ticks(read_table(s, d, "quote_messages")),
])
def test_jobs_run_without_python(spark, small_dir, build):
    assert "EvalPython" not in plan(build(spark, small_dir))


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    p = plan(marketing.campaign_kpis(marketing.stage_load(read_table(spark, small_dir, "ad_stage_lines"))))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in p
    assert "ReadSchema: struct<line_no:int,line:string>" in p
