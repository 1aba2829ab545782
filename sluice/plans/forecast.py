"""Monthly forecasts of reservoir levels from their season and trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.plans.reservoir import daily_averages
from sluice.session import read_table, use_utc

YEAR = 2024


def seasonal_forecast(daily: DataFrame, year: int = YEAR) -> DataFrame:
    """Forecast the twelve months of ``year`` for each reservoir, from earlier days only.

    ``daily`` is as given by ``daily_averages``. Every calendar month has a level
    of its own, and one straight line through the years is shared by all twelve:
    its slope is the least-squares one over each day's distance from the mean of
    its calendar month. All of it follows from sums per reservoir and calendar
    month, so days combine in each task and no series is gathered.

    A calendar month without earlier days takes the reservoir's mean level. The
    slope is 0 if all days of each calendar month are from one year. Forecasts
    stay between 0 and 1. Returns ``reservoir_code``, ``month``, ``forecast``,
    ``baseline`` (the calendar month's mean in earlier years) and ``actual``.
    """
    t, y = F.year("day") - year, F.col("avg_occupancy")
    daily = daily.withColumn("m", F.month("day"))
    sums = daily.where(F.year("day") < year).groupBy("reservoir_code", "m").agg(
        F.count(F.lit(1)).alias("n"), F.sum(t).alias("t"), F.sum(y).alias("y"),
        F.sum(t * t).alias("tt"), F.sum(t * y).alias("ty"),
    )
    spread = F.sum(F.col("tt") - F.col("t") * F.col("t") / F.col("n"))
    fits = sums.groupBy("reservoir_code").agg(
        F.when(spread > 1e-9, F.sum(F.col("ty") - F.col("t") * F.col("y") / F.col("n")) / spread).otherwise(0.0).alias("slope"),
        (F.sum("y") / F.sum("n")).alias("mean_level"), (F.sum("t") / F.sum("n")).alias("mean_time"),
    ).withColumn("m", F.explode(F.sequence(F.lit(1), F.lit(12))))
    actual = daily.where(F.year("day") == year).groupBy("reservoir_code", "m").agg(F.avg(y).alias("actual"))
    baseline = F.col("y") / F.col("n")
    level = F.coalesce(baseline, "mean_level") - F.col("slope") * F.coalesce(F.col("t") / F.col("n"), "mean_time")
    return fits.join(sums, ["reservoir_code", "m"], "left").join(actual, ["reservoir_code", "m"], "left").select(
        "reservoir_code", F.make_date(F.lit(year), "m", F.lit(1)).alias("month"),
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), level)).alias("forecast"), baseline.alias("baseline"), "actual",
    )


def reservoir_occupancy_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reservoir's monthly occupancy in 2024: forecast, plain mean and measured."""
    use_utc(spark)
    return seasonal_forecast(daily_averages(read_table(spark, source_dir, "dam_readings")))
