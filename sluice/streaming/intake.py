"""Take in reading files as they land, each once, and keep a report up to date.

A run processes the files that no earlier run took in and then stops. Spark's
checkpoints remember the files, the valid lines seen so far and the sums behind
every average. So a line delivered twice counts once, however far apart the
deliveries are, a restart continues where the last run ended, and the cost of a
run follows its new files, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import strict_date
from sluice.session import use_utc
from sluice.streaming.jobs import stream_complete_sink, stream_file_sink

READING_FILE_SCHEMA = (
    "reading_id string, reservoir_code string, reading_date string, occupancy_rate string, "
    "reserved_water string, source_file string, loaded_at string"
)
LINE = ["reservoir_code", "reading_date", "occupancy_rate", "reserved_water", "source_file"]


def new_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all CSV files under ``folder`` as a stream, as text, with
    ``problem``: why a line is no valid reading, or null.

    A file counts as new whatever its modification time says, so a delivery
    copied from an archive is taken in too.
    """
    lines = (
        spark.readStream.schema(READING_FILE_SCHEMA)
        .option("header", True).option("recursiveFileLookup", True).option("maxFileAge", "36500d")
        .csv(folder)
    )
    rate = F.col("occupancy_rate").try_cast("float")
    return lines.withColumn(
        "problem",
        F.when(strict_date("reading_date").isNull(), "bad_date")
        .when(rate.isNull() | F.isnan(rate), "bad_rate")
        .when((rate < 0) | (rate > 1), "rate_out_of_range"),
    )


def yearly_report(lines: DataFrame) -> DataFrame:
    """Readings and mean occupancy and reserve per reservoir and year over
    the different valid lines.

    Values are added up as decimals. Their sums don't depend on the order of
    the lines, so neither does the report depend on how files fall into runs.
    """
    value = lambda c: F.col(c).cast("double").try_cast("decimal(30,15)")
    return (
        lines.where("problem is null").drop("problem")
        .select("reservoir_code", "reading_date", *[F.col(c).try_cast("float").alias(c) for c in LINE[2:4]], "source_file")
        .dropDuplicates(LINE)
        .groupBy("reservoir_code", F.year(strict_date("reading_date")).alias("year"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg(value("occupancy_rate")).cast("double").alias("avg_occupancy_rate"),
            F.avg(value("reserved_water")).cast("double").alias("avg_reserved_water"),
        )
    )


def take_in_readings(spark: SparkSession, folder: str, report: str, quarantine: str, checkpoint: str) -> None:
    """One run: take in all new files under ``folder``.

    Replaces the report named ``report`` and appends invalid lines, with their
    problem, to the Parquet folder ``quarantine``. Both follow the files on their
    own, so if a run fails between them, the next one completes what is missing.
    """
    use_utc(spark)
    lines = new_lines(spark, folder)
    bad = lines.where("problem is not null")
    for query in (
        stream_file_sink(bad, quarantine, f"{checkpoint}/quarantine", trigger=None),
        stream_complete_sink(yearly_report(lines), report, f"{checkpoint}/report", trigger=None),
    ):
        query.awaitTermination()
