"""Reservoir level jobs: CSV deliveries, validation and time series.

Readings arrive as lines of daily CSV deliveries. A *valid* reading has a
strict ``yyyy-MM-dd`` date naming a real day and an occupancy rate in
[0, 1]; re-delivered lines (same reservoir, date, values and source file)
count once. Time-series reports first reduce readings to one daily
average per reservoir and day, so every window below holds at most one
row per calendar day of one reservoir, however many lines arrive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FloatType, StructField, StructType

from sluice.functions.dates import strict_date, whole_days_between
from sluice.operators.relational import group_avg, group_avg_by_alias, order_by
from sluice.session import Workspace, new_workspace, read_table, use_utc
from sluice.sources.csv import csv_external_table, csv_scan_schema, land_dated, read_landed
from sluice.sources.files import file_inventory
from sluice.sources.tables import temp_view_from_query

DEDUP_COLUMNS = ["reservoir_code", "reading_date", "occupancy_rate", "reserved_water", "source_file"]
TREND_EPOCH = "2005-01-01"

# The delivery's three columns under the DataFrame job's names and the SQL
# job's names; both bind by position.
READING_SCHEMA = StructType(
    [
        StructField("reading_date", DateType()),
        StructField("occupancy_rate", FloatType()),
        StructField("reserved_water", FloatType()),
    ]
)
READING_SQL_SCHEMA = StructType(
    [
        StructField("DATE", DateType()),
        StructField("GENERAL_DAM_OCCUPANCY_RATE", FloatType()),
        StructField("GENERAL_DAM_RESERVED_WATER", FloatType()),
    ]
)

# Valid, de-duplicated readings in SQL, shared by the SQL statements below.
VALID_SQL = """
valid AS (
  SELECT DISTINCT reservoir_code, reading_date, occupancy_rate, reserved_water, source_file,
         CAST(reading_date AS DATE) AS d
  FROM reading_dates
  WHERE ok AND occupancy_rate IS NOT NULL AND occupancy_rate BETWEEN 0 AND 1),
"""
DATES_SQL = """
reading_dates AS (
  SELECT *, coalesce(regexp_matches(reading_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                     AND TRY_CAST(reading_date AS DATE) IS NOT NULL, false) AS ok
  FROM dam_readings),
"""
DAILY_SQL = """
daily AS (
  SELECT reservoir_code, d, count(*) AS readings, avg(CAST(occupancy_rate AS DOUBLE)) AS avg_occ,
         avg(CAST(reserved_water AS DOUBLE)) AS avg_water
  FROM valid GROUP BY 1, 2)
"""


def _readings(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "dam_readings")


def valid_readings(readings: DataFrame) -> DataFrame:
    """Valid, de-duplicated readings with the parsed date as ``day``."""
    day = strict_date("reading_date")
    rate = F.col("occupancy_rate")
    return (
        readings.select(*DEDUP_COLUMNS)
        .where(day.isNotNull() & rate.isNotNull() & (rate >= 0) & (rate <= 1))
        .distinct()
        .withColumn("day", strict_date("reading_date"))
    )


def daily_averages(readings: DataFrame) -> DataFrame:
    """(reservoir_code, day, readings, avg_occupancy, avg_water)."""
    return valid_readings(readings).groupBy("reservoir_code", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("occupancy_rate").cast("double")).alias("avg_occupancy"),
        F.avg(F.col("reserved_water").cast("double")).alias("avg_water"),
    )


RESERVOIR_DAILY_AVERAGE_SQL = f"""
WITH {DATES_SQL} {VALID_SQL} {DAILY_SQL}
SELECT reservoir_code, d AS reading_date, readings, avg_occ AS avg_occupancy, avg_water FROM daily
"""


def reservoir_daily_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily mean occupancy and reserve per reservoir over valid readings."""
    daily = daily_averages(_readings(spark, source_dir))
    return daily.select(
        "reservoir_code", F.col("day").alias("reading_date"), "readings", "avg_occupancy", "avg_water"
    )


RESERVOIR_MONTHLY_CHANGE_SQL = f"""
WITH {DATES_SQL} {VALID_SQL}
monthly AS (SELECT reservoir_code, CAST(date_trunc('month', d) AS DATE) AS month,
                   avg(CAST(occupancy_rate AS DOUBLE)) AS mean_occupancy FROM valid GROUP BY 1, 2)
SELECT m.reservoir_code, m.month, m.mean_occupancy, m.mean_occupancy - p.mean_occupancy AS change
FROM monthly m LEFT JOIN monthly p
  ON p.reservoir_code = m.reservoir_code AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def reservoir_monthly_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly mean occupancy and its change from the previous calendar
    month (null when that month has no valid readings)."""
    valid = valid_readings(_readings(spark, source_dir))
    monthly = valid.groupBy("reservoir_code", F.trunc("day", "month").alias("month")).agg(
        F.avg(F.col("occupancy_rate").cast("double")).alias("mean_occupancy")
    )
    w = Window.partitionBy("reservoir_code").orderBy("month")
    prev_month, prev_mean = F.lag("month").over(w), F.lag("mean_occupancy").over(w)
    return monthly.select(
        "reservoir_code", "month", "mean_occupancy",
        F.when(prev_month == F.add_months("month", -1), F.col("mean_occupancy") - prev_mean).alias("change"),
    )


RESERVOIR_ROLLING_30D_SQL = f"""
WITH {DATES_SQL} {VALID_SQL} {DAILY_SQL}
SELECT reservoir_code, d AS reading_date,
       avg(avg_occ) OVER w AS rolling_avg, CAST(count(*) OVER w AS INTEGER) AS days_in_window
FROM daily
WINDOW w AS (PARTITION BY reservoir_code ORDER BY d RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""


def reservoir_rolling_30d(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Trailing ``days``-calendar-day mean of the daily averages."""
    daily = daily_averages(_readings(spark, source_dir)).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("reservoir_code").orderBy("dn").rangeBetween(-(days - 1), 0)
    return daily.select(
        "reservoir_code", F.col("day").alias("reading_date"),
        F.avg("avg_occupancy").over(w).alias("rolling_avg"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_in_window"),
    )


RESERVOIR_LOW_LEVEL_RUNS_SQL = f"""
WITH {DATES_SQL} {VALID_SQL} {DAILY_SQL},
low AS (SELECT reservoir_code, d, avg_occ,
               d - CAST(row_number() OVER (PARTITION BY reservoir_code ORDER BY d) AS INTEGER) AS grp
        FROM daily WHERE avg_occ < 0.3)
SELECT reservoir_code, min(d) AS run_start, max(d) AS run_end, CAST(count(*) AS INTEGER) AS days,
       min(avg_occ) AS min_occupancy
FROM low GROUP BY reservoir_code, grp HAVING count(*) >= 7
"""


def reservoir_low_level_runs(
    spark: SparkSession, source_dir: str, threshold: float = 0.3, min_days: int = 7
) -> DataFrame:
    """Runs of consecutive days whose daily average stayed below
    ``threshold``, at least ``min_days`` long. Consecutive low days share
    (day number - their rank), the classic gaps-and-islands key."""
    daily = daily_averages(_readings(spark, source_dir)).where(F.col("avg_occupancy") < threshold)
    w = Window.partitionBy("reservoir_code").orderBy("day")
    islands = daily.withColumn("grp", F.unix_date("day") - F.row_number().over(w))
    runs = islands.groupBy("reservoir_code", "grp").agg(
        F.min("day").alias("run_start"), F.max("day").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("days"), F.min("avg_occupancy").alias("min_occupancy"),
    )
    return runs.where(F.col("days") >= min_days).drop("grp")


RESERVOIR_MISSING_DAYS_SQL = f"""
WITH {DATES_SQL} {VALID_SQL}
days AS (SELECT DISTINCT reservoir_code, d FROM valid),
nxt AS (SELECT reservoir_code, d, lead(d) OVER (PARTITION BY reservoir_code ORDER BY d) AS d2 FROM days)
SELECT reservoir_code, CAST(d + 1 AS DATE) AS gap_start, CAST(d2 - 1 AS DATE) AS gap_end,
       CAST(d2 - d - 1 AS INTEGER) AS missing_days
FROM nxt WHERE d2 - d - 1 >= 7
"""


def reservoir_missing_days(spark: SparkSession, source_dir: str, min_gap: int = 7) -> DataFrame:
    """Gaps of at least ``min_gap`` days between reporting days."""
    days = valid_readings(_readings(spark, source_dir)).select("reservoir_code", "day").distinct()
    w = Window.partitionBy("reservoir_code").orderBy("day")
    nxt = days.withColumn("next_day", F.lead("day").over(w))
    missing = F.datediff("next_day", "day") - 1
    return nxt.where(missing >= min_gap).select(
        "reservoir_code", F.date_add("day", 1).alias("gap_start"),
        F.date_sub("next_day", 1).alias("gap_end"), missing.cast("int").alias("missing_days"),
    )


RESERVOIR_LATE_READINGS_SQL = f"""
WITH {DATES_SQL} x AS (SELECT * FROM reading_dates WHERE ok)
SELECT reading_id, reservoir_code, CAST(reading_date AS DATE) AS reading_date, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(CAST(reading_date AS DATE) AS TIMESTAMPTZ)))
                  / 86400000000.0) AS INTEGER) AS lag_days
FROM x
WHERE loaded_at > CAST(CAST(reading_date AS DATE) AS TIMESTAMPTZ) + INTERVAL 8 DAYS
"""


def reservoir_late_readings(spark: SparkSession, source_dir: str, max_days: int = 8) -> DataFrame:
    """Lines loaded more than ``max_days`` after the start of their day."""
    r = _readings(spark, source_dir)
    day = strict_date("reading_date")
    start = F.to_timestamp(day)
    return r.where(
        day.isNotNull() & (F.col("loaded_at") > start + F.make_interval(days=F.lit(max_days)))
    ).select(
        "reading_id", "reservoir_code", day.alias("reading_date"), "loaded_at",
        whole_days_between(start, "loaded_at").alias("lag_days"),
    )


RESERVOIR_TREND_FIT_SQL = f"""
WITH {DATES_SQL} {VALID_SQL} {DAILY_SQL},
pts AS (SELECT reservoir_code, (d - DATE '{TREND_EPOCH}') / 365.25 AS t, avg_occ AS y FROM daily),
s AS (SELECT reservoir_code, count(*) AS n, regr_slope(y, t) AS slope, regr_intercept(y, t) AS icpt,
             var_pop(t) AS vt, var_pop(y) AS vy, regr_r2(y, t) AS r2 FROM pts GROUP BY 1)
SELECT reservoir_code, n AS n_days,
       CASE WHEN n >= 2 AND vt > 0 THEN slope END AS slope_per_year,
       CASE WHEN n >= 2 AND vt > 0 THEN icpt END AS intercept,
       CASE WHEN n >= 2 AND vt > 0 AND vy > 0 THEN r2 END AS r2
FROM s
"""


def reservoir_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares line of daily average occupancy against years since
    2005-01-01, per reservoir, from one pass of moment aggregates."""
    daily = daily_averages(_readings(spark, source_dir))
    t = F.datediff("day", F.lit(TREND_EPOCH).cast("date")) / F.lit(365.25)
    pts = daily.select("reservoir_code", t.alias("t"), F.col("avg_occupancy").alias("y"))
    m = pts.groupBy("reservoir_code").agg(
        F.count(F.lit(1)).alias("n_days"), F.covar_pop("t", "y").alias("cty"),
        F.var_pop("t").alias("vt"), F.var_pop("y").alias("vy"),
        F.avg("t").alias("mt"), F.avg("y").alias("my"),
    )
    fits = (F.col("n_days") >= 2) & (F.col("vt") > 0)
    slope = F.col("cty") / F.col("vt")
    return m.select(
        "reservoir_code", "n_days",
        F.when(fits, slope).alias("slope_per_year"),
        F.when(fits, F.col("my") - slope * F.col("mt")).alias("intercept"),
        F.when(fits & (F.col("vy") > 0), F.col("cty") * F.col("cty") / (F.col("vt") * F.col("vy"))).alias("r2"),
    )


RESERVOIR_READING_VALIDATION_SQL = f"""
WITH {DATES_SQL} x AS (
  SELECT reading_id, reservoir_code, reading_date,
         CASE WHEN NOT ok THEN 'bad_date'
              WHEN occupancy_rate IS NULL THEN 'missing_rate'
              WHEN occupancy_rate < 0 OR occupancy_rate > 1 THEN 'rate_out_of_range'
              WHEN reserved_water IS NULL THEN 'missing_water' END AS reason
  FROM reading_dates)
SELECT * FROM x WHERE reason IS NOT NULL
"""


def reading_checks(readings: DataFrame) -> DataFrame:
    """Each reading with ``reason``: its first failing check, or null."""
    rate = F.col("occupancy_rate")
    reason = (
        F.when(strict_date("reading_date").isNull(), F.lit("bad_date"))
        .when(rate.isNull(), F.lit("missing_rate"))
        .when((rate < 0) | (rate > 1), F.lit("rate_out_of_range"))
        .when(F.col("reserved_water").isNull(), F.lit("missing_water"))
    )
    return readings.withColumn("reason", reason)


def reservoir_reading_validation(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Write passing lines to a clean table and failing ones, with their
    first failing reason, to a quarantine table; return the quarantine."""
    ws = workspace or new_workspace(spark, "reading_checks")
    checked = reading_checks(_readings(spark, source_dir)).checkpoint()
    clean, quarantine = ws.table("readings_clean"), ws.table("readings_quarantine")
    (
        checked.where(F.col("reason").isNull()).drop("reason")
        .withColumn("reading_date", strict_date("reading_date"))
        .write.mode("overwrite").format("parquet").saveAsTable(clean)
    )
    (
        checked.where(F.col("reason").isNotNull())
        .select("reading_id", "reservoir_code", "reading_date", "reason")
        .write.mode("overwrite").format("parquet").saveAsTable(quarantine)
    )
    return spark.table(quarantine)


# ------------------------------------------------------------ CSV delivery
def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """A reading delivery under the declared (date, float, float) schema,
    bound by position; unreadable values become null, no line is lost."""
    return csv_scan_schema(spark, path, READING_SCHEMA)


def yearly_averages_frame(readings: DataFrame) -> DataFrame:
    """Yearly means with the year as text, nulls first."""
    with_year = readings.withColumn("year", F.date_format("reading_date", "yyyy"))
    avgs = group_avg(with_year, ["year"], ["occupancy_rate", "reserved_water"]).select(
        "year",
        F.col("`avg(occupancy_rate)`").alias("avg_occupancy_rate"),
        F.col("`avg(reserved_water)`").alias("avg_reserved_water"),
    )
    return order_by(avgs, ["year"])


def yearly_reservoir_averages(
    spark: SparkSession, delivery: str, load_date: date, workspace: Workspace | None = None
) -> DataFrame:
    """Land a delivery for ``load_date``, read the landed copy under the
    declared schema, and report yearly averages (year as text)."""
    use_utc(spark)
    ws = workspace or new_workspace(spark, "reservoir_yearly")
    landed = land_dated(spark, delivery, ws.folder("landing"), load_date)
    return yearly_averages_frame(read_delivery(spark, landed))


def yearly_reservoir_averages_sql(
    spark: SparkSession, delivery: str, load_date: date, workspace: Workspace | None = None
) -> DataFrame:
    """The SQL form: land the delivery, register it as a typed external
    table only if absent, and report through a session view with an
    integer year grouped by its alias."""
    use_utc(spark)
    ws = workspace or new_workspace(spark, "reservoir_yearly_sql")
    landed = land_dated(spark, delivery, ws.folder("landing"), load_date)
    table = ws.table("dam_levels")
    csv_external_table(spark, table, READING_SQL_SCHEMA, landed)
    csv_external_table(spark, table, READING_SQL_SCHEMA, landed)
    view = f"{ws.database}_yearly_levels"
    return temp_view_from_query(
        spark, view,
        f"""
        SELECT year(DATE) AS year,
               avg(GENERAL_DAM_OCCUPANCY_RATE) AS avg_occupancy_rate,
               avg(GENERAL_DAM_RESERVED_WATER) AS avg_reserved_water
        FROM {table}
        GROUP BY year
        ORDER BY year ASC NULLS FIRST
        """,
    )


def yearly_sql_by_alias(readings: DataFrame) -> DataFrame:
    """The same report through the DataFrame API, grouped by an alias."""
    return order_by(
        group_avg_by_alias(
            readings, "year", F.year("reading_date"),
            {"occupancy_rate": "avg_occupancy_rate", "reserved_water": "avg_reserved_water"},
        ),
        ["year"],
    )


def reservoir_csv_typed_read(spark: SparkSession, delivery: str) -> DataFrame:
    """Every delivered line under the declared positional schema."""
    return read_delivery(spark, delivery)


def land_dated_readings(
    spark: SparkSession, delivery: str, load_dates: list[date], workspace: Workspace | None = None
) -> DataFrame:
    """Land one delivery for each date in turn (a date may repeat, as a
    rerun) and read the landing dataset back."""
    ws = workspace or new_workspace(spark, "reservoir_landing")
    root = ws.folder("landing")
    for d in load_dates:
        land_dated(spark, delivery, root, d)
    return read_landed(spark, root)


def landed_file_inventory(
    spark: SparkSession, delivery: str, load_date: date, workspace: Workspace | None = None
) -> DataFrame:
    """Land a delivery and list the landed data files with their sizes."""
    ws = workspace or new_workspace(spark, "reservoir_inventory")
    root = ws.folder("landing")
    land_dated(spark, delivery, root, load_date)
    return file_inventory(spark, root)


RESERVOIR_YEARLY_EXTREMES_SQL = f"""
WITH {DATES_SQL} {VALID_SQL} {DAILY_SQL}
SELECT reservoir_code, CAST(year(d) AS INTEGER) AS year, count(*) AS days,
       min(avg_occ) AS min_occupancy, min(d) FILTER (WHERE avg_occ = mn) AS min_day,
       max(avg_occ) AS max_occupancy, min(d) FILTER (WHERE avg_occ = mx) AS max_day
FROM (SELECT *, min(avg_occ) OVER (PARTITION BY reservoir_code, year(d)) AS mn,
             max(avg_occ) OVER (PARTITION BY reservoir_code, year(d)) AS mx FROM daily)
GROUP BY 1, 2
"""


def reservoir_yearly_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each reservoir's lowest and highest daily average occupancy per
    year, with the first day each was reached. One aggregate over the daily
    averages: ``min_by``/``max_by`` on (value, day) keep the first day."""
    daily = daily_averages(_readings(spark, source_dir))
    low = F.struct(F.col("avg_occupancy"), F.col("day"))
    high = F.struct(F.col("avg_occupancy"), F.unix_date("day") * -1, F.col("day"))
    out = daily.groupBy("reservoir_code", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.min(low).alias("lo"), F.max(high).alias("hi")
    )
    return out.select(
        "reservoir_code", "year", "days",
        F.col("lo.avg_occupancy").alias("min_occupancy"), F.col("lo.day").alias("min_day"),
        F.col("hi.avg_occupancy").alias("max_occupancy"), F.col("hi.day").alias("max_day"),
    )
