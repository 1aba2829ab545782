"""Reservoir, debt, retail and customer reports against DuckDB."""

from __future__ import annotations

import pytest

from sluice.plans import customers, debt, reservoir, retail
from tests.oracle import assert_matches_sql

CASES = [
    (reservoir.reservoir_daily_average, reservoir.RESERVOIR_DAILY_AVERAGE_SQL),
    (reservoir.reservoir_monthly_change, reservoir.RESERVOIR_MONTHLY_CHANGE_SQL),
    (reservoir.reservoir_rolling_30d, reservoir.RESERVOIR_ROLLING_30D_SQL),
    (reservoir.reservoir_low_level_runs, reservoir.RESERVOIR_LOW_LEVEL_RUNS_SQL),
    (reservoir.reservoir_missing_days, reservoir.RESERVOIR_MISSING_DAYS_SQL),
    (reservoir.reservoir_late_readings, reservoir.RESERVOIR_LATE_READINGS_SQL),
    (reservoir.reservoir_trend_fit, reservoir.RESERVOIR_TREND_FIT_SQL),
    (reservoir.reservoir_reading_validation, reservoir.RESERVOIR_READING_VALIDATION_SQL),
    (debt.debt_series_typed, debt.DEBT_SERIES_TYPED_SQL),
    (debt.debt_yearly_totals, debt.DEBT_YEARLY_TOTALS_SQL),
    (debt.debt_file_validation, debt.DEBT_FILE_VALIDATION_SQL),
    (retail.retail_customers_current, retail.RETAIL_CUSTOMERS_CURRENT_SQL),
    (retail.retail_customers_by_state_segment, retail.RETAIL_CUSTOMERS_BY_STATE_SEGMENT_SQL),
    (retail.retail_customers_typed, retail.RETAIL_CUSTOMERS_TYPED_SQL),
    (retail.retail_history_overlaps, retail.RETAIL_HISTORY_OVERLAPS_SQL),
    (retail.retail_units_validation, retail.RETAIL_UNITS_VALIDATION_SQL),
    (customers.wh_customers_latest_by_alternate_key, customers.WH_CUSTOMERS_LATEST_BY_ALTERNATE_KEY_SQL),
    (customers.wh_customer_income_by_education, customers.WH_CUSTOMER_INCOME_BY_EDUCATION_SQL),
    (customers.wh_customer_age_bands, customers.WH_CUSTOMER_AGE_BANDS_SQL),
    (customers.wh_customer_duplicate_emails, customers.WH_CUSTOMER_DUPLICATE_EMAILS_SQL),
    (customers.wh_customer_copy_if_absent, customers.WH_CUSTOMER_COPY_IF_ABSENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir, rel=1e-5)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_duckdb(spark, odd_dir, query, sql):
    odd = odd_dir
    assert_matches_sql(query(spark, odd), sql, odd, rel=1e-5)
