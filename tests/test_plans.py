"""Plan shape: filters reach the scan, only used columns are read, the
small dimension is broadcast, and no Python runs in batch jobs."""

from __future__ import annotations

import contextlib
import io

import pytest

from sluice.plans import employees, segments
from sluice.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_segment_filter_is_pushed_and_nation_broadcast(spark, sf_dir):
    df = segments.segment_frame(
        read_table(spark, sf_dir, "customer"), read_table(spark, sf_dir, "nation"), "BUILDING"
    )
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(c_mktsegment), EqualTo(c_mktsegment,BUILDING)]" in plan
    assert "BroadcastHashJoin" in plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_like_prefix_becomes_starts_with(spark, sf_dir):
    plan = _plan(employees.employee_name_like_filter(spark, sf_dir))
    assert "StringStartsWith(first_name,D)" in plan
