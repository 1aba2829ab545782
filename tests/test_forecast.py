"""Monthly forecasts of reservoir levels."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from sluice.plans import forecast
from sluice.plans.reservoir import daily_averages

COLUMNS = "reservoir_code string, day date, avg_occupancy double"


def test_error_is_at_most_half_the_baselines(spark, sf_dir):
    out = forecast.reservoir_occupancy_forecast(spark, sf_dir).toPandas()
    assert out.forecast.between(0, 1).all() and (out.groupby("reservoir_code").size() == 12).all()
    both = out.dropna()
    assert (both.forecast - both.actual).abs().mean() <= 0.5 * (both.baseline - both.actual).abs().mean()


def test_later_days_change_only_the_measured_values(spark, sf_dir):
    daily = daily_averages(spark.read.parquet(f"{sf_dir}/dam_readings.parquet"))
    learned = lambda d: sorted(forecast.seasonal_forecast(d).select("reservoir_code", "month", "forecast", "baseline").collect(), key=str)
    before = learned(daily.where("day < '2024-01-01'"))
    for a, b in zip(before, learned(daily), strict=True):
        assert a[:2] == b[:2] and a[2:] == pytest.approx(b[2:], abs=1e-9)


def test_season_and_trend_are_found_exactly_and_short_series_give_values(spark):
    level = lambda d: 0.4 + 0.02 * d.month + 0.01 * (d.year - 2020)
    days = [date(2020, 1, 1) + timedelta(days=9 * k) for k in range(160)]
    rows = [("steady", d, level(d)) for d in days] + [("once", date(2023, 5, 5), 0.9), ("new", date(2024, 2, 1), 0.5)]
    out = {(r.reservoir_code, r.month.month): r for r in forecast.seasonal_forecast(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(out) == 24
    for m in range(1, 13):
        assert out["steady", m].forecast == pytest.approx(level(date(2024, m, 1)))
        assert out["once", m].forecast == pytest.approx(0.9) and out["once", m].actual is None
        assert out["once", m].baseline == (0.9 if m == 5 else None)
