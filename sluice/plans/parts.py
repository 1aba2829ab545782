"""Audits of the parts feed as a batch job over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import read_table, use_utc

PARTS_LATE_ARRIVALS_REPORT_SQL = """
WITH b AS (SELECT batch_id, max(arrived_at) AS mx FROM parts_feed GROUP BY 1),
wm AS (SELECT batch_id, max(mx) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 2 HOUR AS watermark FROM b)
SELECT f.batch_id, f.p_partkey, f.p_type, f.arrived_at,
       time_bucket(INTERVAL 1 HOUR, f.arrived_at) + INTERVAL 1 HOUR AS window_end, wm.watermark
FROM parts_feed f JOIN wm USING (batch_id)
WHERE time_bucket(INTERVAL 1 HOUR, f.arrived_at) + INTERVAL 1 HOUR <= wm.watermark
"""


def late_arrivals(feed: DataFrame, event_time: str = "arrived_at", batch: str = "batch_id",
                  window: str = "1 hour", delay_hours: int = 2) -> DataFrame:
    """Rows a watermarked hourly count drops: those whose window ends at or
    before the watermark in force for their batch, the largest event time
    of all earlier batches minus the delay.

    The per-batch maxima are one row per batch, so the running maximum over
    them is a small window; the result joins back to the rows by batch.
    """
    per_batch = feed.groupBy(batch).agg(F.max(event_time).alias("batch_max"))
    earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        batch, (F.max("batch_max").over(earlier) - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("watermark")
    )
    ends = F.window(event_time, window).getField("end")
    rows = feed.join(marks, batch).withColumn("window_end", ends)
    return rows.where(F.col("window_end") <= F.col("watermark"))


def parts_late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feed rows that arrive after their hourly window closed under a
    two-hour watermark, with the window end and the watermark."""
    use_utc(spark)
    feed = read_table(spark, source_dir, "parts_feed")
    return late_arrivals(feed).select(
        "batch_id", "p_partkey", "p_type", "arrived_at", "window_end", "watermark"
    )
