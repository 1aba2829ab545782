"""Reports on currencies, yearly extremes, late rows and changed employees."""

from __future__ import annotations

import pytest

from sluice.plans import employees, parts


def test_a_version_does_not_differ_from_itself(spark, sf_dir):
    rows = employees.start_rows(spark.read.parquet(f"{sf_dir}/employees.parquet"))
    assert employees.version_diff(rows, rows, "employee_id").isEmpty()
