"""CSV sources: typed and text reads, dated landing, messy files.

All readers are lazy DataFrame scans that split files across tasks.
Where a job needs the position of a line inside its file (headers that
are not on the first line, extra lines to skip), ``read_lines`` numbers
lines without sending a whole file through one task: each split of each
file is counted once, and the counts become per-file offsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from csv import reader as split_csv
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.functions.text import CSV_OPTIONS, csv_fields


def csv_scan_schema(
    spark: SparkSession, path: str | Sequence[str], schema: StructType, header: bool = True,
    date_format: str = "yyyy-MM-dd", sep: str = ",",
) -> DataFrame:
    """Read CSV under a declared schema bound by position, not by header
    name. A value that does not parse (a date not in exact ``date_format``
    naming a real day, a non-number) becomes null on its own; the line and
    its other fields are kept. Empty fields are null."""
    reader = (
        spark.read.schema(schema)
        .option("header", header)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", date_format)
        .option("sep", sep)
    )
    return reader.csv(path if isinstance(path, str) else list(path))


def csv_scan_header(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV with a header: names from the header, every column text,
    no type inference. Works for a file, several files or a folder."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", CSV_OPTIONS["quote"])
        .option("escape", CSV_OPTIONS["escape"])
        .csv(path if isinstance(path, str) else list(path))
    )


def csv_scan_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file of a folder (with headers) as one text table."""
    return csv_scan_header(spark, folder)


def csv_external_table(
    spark: SparkSession, name: str, schema: StructType, path: str, header: bool = True,
    delimiter: str = ",", date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """Register CSV files in place as a typed table, only if the name is
    free. Columns bind by position under the declared names. Registering
    again changes nothing."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING CSV "
        f"OPTIONS (header '{str(header).lower()}', sep '{delimiter}', "
        f"dateFormat '{date_format}', path '{path}')"
    )
    return spark.table(name)


def land_dated(
    spark: SparkSession, source: str | Sequence[str], landing_root: str, load_date: date,
) -> str:
    """Copy a CSV delivery into ``landing_root`` partitioned by ``load_date``.

    Values are kept as text exactly as delivered (spaces included, empty
    as null). Only the given date's folder is replaced, so a rerun for one
    date leaves every other date untouched. The load date is a parameter;
    the clock is never read. Returns the landed folder of that date.
    """
    delivered = csv_scan_header(spark, source)
    (
        delivered.withColumn("load_date", F.lit(load_date).cast("date"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("quote", CSV_OPTIONS["quote"])
        .option("escape", CSV_OPTIONS["escape"])
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .partitionBy("load_date")
        .csv(landing_root)
    )
    return f"{landing_root}/load_date={load_date.isoformat()}"


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """The whole landing dataset as text, with ``load_date`` as a date."""
    df = csv_scan_header(spark, landing_root)
    return df.withColumn("load_date", F.col("load_date").cast("date"))


def read_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Every line of every file as (file_name, line_no, line), 1-based.

    Lines are numbered per split (the position inside a task is increasing
    within a split) and each split's line count becomes an offset for the
    splits after it in the same file. Only one row per split is shuffled
    to compute the offsets, so a very large file is never read by a single
    task.
    """
    raw = spark.read.text(path if isinstance(path, str) else list(path)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"),
    )
    blocks = raw.groupBy("file_path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first_pos")
    )
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(
        "file_path", "block", "first_pos",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"),
    )
    return raw.join(offsets, ["file_path", "block"]).select(
        "file_name",
        (F.col("offset") + F.col("pos") - F.col("first_pos") + 1).cast("int").alias("line_no"),
        "line",
    )


def csv_skip_rows(
    spark: SparkSession, path: str | Sequence[str], before_header: int = 0, after_header: int = 0,
) -> DataFrame:
    """Read CSV files whose header is preceded or followed by extra lines.

    In each file the first ``before_header`` lines are skipped, the next
    line is the header, and ``after_header`` lines after it are skipped.
    The remaining lines are parsed as text fields named by the header of
    the first file (read on the driver: one line).
    """
    lines = read_lines(spark, path)
    header_no = before_header + 1
    header = (
        lines.where(F.col("line_no") == header_no).orderBy("file_name").select("line").limit(1).collect()
    )
    if not header:
        raise ValueError("no header line found")
    names = [n.strip() for n in next(split_csv([header[0].line]))]
    body = lines.where(F.col("line_no") > header_no + after_header)
    return body.select(csv_fields("line", names).alias("f")).select("f.*")

