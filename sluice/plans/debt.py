"""External debt CSV files: messy headers, typed series, yearly totals.

Each file has a header line, usually one extra non-data line before or
after it, then one line per year. The jobs work on numbered lines
(file_name, line_no, line): either read from a folder of files with
``read_lines`` or given as a table of lines. The header is found per file
by exact text, so extra lines anywhere around it are dropped no matter
how the files are split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import csv_field_count, csv_fields
from sluice.operators.latest import latest_per_key
from sluice.session import Workspace, new_workspace, read_table
from sluice.sources.csv import csv_scan_header, read_lines
from sluice.sources.files import file_inventory

# The header line of every debt file, and its seven column names in order.
DEBT_HEADER = "borrower_code,year,total_debt_usd,long_term_usd,short_term_usd,interest_paid_usd,note"
DEBT_COLUMNS = DEBT_HEADER.split(",")
AMOUNT_COLUMNS = ["total_debt_usd", "long_term_usd", "short_term_usd", "interest_paid_usd"]
YEAR_SHAPE = r"^[0-9]{4}$"

# Header position and quote-aware fields of every line, in SQL, shared by
# the SQL statements of the results below.
DEBT_LINES_SQL = f"""
h AS (SELECT file_name, min(line_no) AS header_line FROM debt_csv_lines
      WHERE line = '{DEBT_HEADER}' GROUP BY 1),
f AS (SELECT l.file_name, l.line_no, l.line, h.header_line,
             regexp_extract_all(l.line || ',', '("([^"]|"")*"|[^,]*),') AS parts
      FROM debt_csv_lines l LEFT JOIN h USING (file_name)),
g AS (SELECT *, list_transform(parts,
               lambda p: nullif(replace(trim(rtrim(p, ','), '"'), '""', '"'), '')) AS v
      FROM f),
x AS (SELECT *, regexp_matches(coalesce(v[2], ''), '^[0-9]{{4}}$') AS year_like FROM g)
"""
DEBT_SERIES_TYPED_SQL = f"""
WITH {DEBT_LINES_SQL}
SELECT file_name, line_no, v[1] AS borrower_code, CAST(v[2] AS INTEGER) AS year,
       TRY_CAST(replace(v[3], ',', '') AS DOUBLE) AS total_debt_usd,
       TRY_CAST(replace(v[4], ',', '') AS DOUBLE) AS long_term_usd,
       TRY_CAST(replace(v[5], ',', '') AS DOUBLE) AS short_term_usd,
       TRY_CAST(replace(v[6], ',', '') AS DOUBLE) AS interest_paid_usd,
       v[7] AS note
FROM x WHERE line_no > header_line AND year_like
"""
DEBT_YEARLY_TOTALS_SQL = f"""
WITH t AS ({DEBT_SERIES_TYPED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY borrower_code, year
                                   ORDER BY file_name DESC, line_no DESC) AS rn FROM t)
SELECT year, count(total_debt_usd) AS borrowers, sum(total_debt_usd) AS total_debt,
       sum(interest_paid_usd) AS interest_paid
FROM r WHERE rn = 1 GROUP BY year
"""
DEBT_FILE_VALIDATION_SQL = f"""
WITH {DEBT_LINES_SQL}
SELECT file_name, CAST(max(header_line) AS INTEGER) AS header_line,
       coalesce(bool_or(line_no < header_line AND line <> ''), false) AS extra_before,
       coalesce(bool_or(line_no = header_line + 1 AND NOT year_like), false) AS extra_after,
       count(*) FILTER (WHERE line_no > header_line AND year_like) AS data_lines,
       count(*) FILTER (WHERE line_no > header_line AND year_like AND len(parts) < 7) AS short_lines,
       count(*) FILTER (WHERE line = '') AS blank_lines
FROM x GROUP BY file_name
"""


def with_header_line(lines: DataFrame) -> DataFrame:
    """Lines with ``header_line``: the first line_no of their file that
    equals the header exactly (null when the file has none). One row per
    file is aggregated and joined back."""
    headers = lines.where(F.col("line") == DEBT_HEADER).groupBy("file_name").agg(
        F.min("line_no").alias("header_line")
    )
    return lines.join(headers, "file_name", "left")


def second_field(line: str = "line"):
    """The second CSV field of a line (quote-aware), or null."""
    return csv_fields(line, ["a", "b"]).getField("b")


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after their file's header whose second field is a year."""
    h = with_header_line(lines)
    return h.where(
        (F.col("line_no") > F.col("header_line")) & second_field().rlike(YEAR_SHAPE)
    ).select("file_name", "line_no", "line")


def parse_text(data: DataFrame) -> DataFrame:
    """Data lines split into the seven text columns (quotes removed,
    empty and missing fields null)."""
    return data.select(
        "file_name", "line_no", csv_fields("line", DEBT_COLUMNS).alias("f")
    ).select("file_name", "line_no", *[F.col(f"f.{c}").alias(c) for c in DEBT_COLUMNS])


def to_typed(text: DataFrame) -> DataFrame:
    """Text rows as a typed series: year int, amounts double after removing
    thousands separators; empty, '..' and missing amounts null."""
    def amount(c: str):
        return F.regexp_replace(F.col(c), ",", "").try_cast("double")

    return text.select(
        "file_name", "line_no", "borrower_code",
        F.col("year").try_cast("int").alias("year"),
        *[amount(c).alias(c) for c in AMOUNT_COLUMNS],
        F.when(F.col("note") != "", F.col("note")).alias("note"),
    )


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "debt_csv_lines").select("file_name", "line_no", "line")


def debt_series_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed yearly series per borrower from the table of file lines."""
    return to_typed(parse_text(data_lines(_lines(spark, source_dir))))


def yearly_totals(typed: DataFrame) -> DataFrame:
    """Per year: borrowers with a total, and summed debt and interest. A
    (borrower, year) given by several lines counts once, from the line
    greatest in (file_name, line_no)."""
    latest = latest_per_key(typed, ["borrower_code", "year"], ["file_name", "line_no"])
    return latest.groupBy("year").agg(
        F.count("total_debt_usd").alias("borrowers"),
        F.sum("total_debt_usd").alias("total_debt"),
        F.sum("interest_paid_usd").alias("interest_paid"),
    )


def debt_yearly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrowers, total debt and interest per year from the table of file lines."""
    return yearly_totals(debt_series_typed(spark, source_dir))


def profile_files(lines: DataFrame) -> DataFrame:
    """Per file: header position, extra lines around it, and counts of
    data, short and blank lines."""
    h = with_header_line(lines)
    has_header = F.col("header_line").isNotNull()
    blank = F.col("line") == ""
    year_like = F.coalesce(second_field().rlike(YEAR_SHAPE), F.lit(False))
    after = has_header & (F.col("line_no") > F.col("header_line"))
    is_data = after & year_like
    return h.groupBy("file_name").agg(
        F.first("header_line").cast("int").alias("header_line"),
        F.coalesce(F.max(has_header & (F.col("line_no") < F.col("header_line")) & ~blank), F.lit(False))
        .alias("extra_before"),
        F.coalesce(F.max(has_header & (F.col("line_no") == F.col("header_line") + 1) & ~year_like), F.lit(False))
        .alias("extra_after"),
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & (csv_field_count("line") < len(DEBT_COLUMNS))).alias("short_lines"),
        F.count_if(blank).alias("blank_lines"),
    )


def debt_file_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per debt file from the table of file lines."""
    return profile_files(_lines(spark, source_dir))


def messy_debt_csv_ingest(
    spark: SparkSession, folder: str, workspace: Workspace | None = None
) -> DataFrame:
    """Read a folder of debt CSV files: list the files and their sizes
    into a table, number every line, find each file's header, and return
    the data lines as text with their file name and line number."""
    ws = workspace or new_workspace(spark, "debt_ingest")
    file_inventory(spark, folder, glob="*.csv").write.mode("overwrite").format("parquet").saveAsTable(
        ws.table("debt_files")
    )
    lines = read_lines(spark, f"{folder}/*.csv")
    return parse_text(data_lines(lines))


def debt_csv_header_read(spark: SparkSession, path: str) -> DataFrame:
    """One debt file read with its first line as header, all text, without
    removing any extra line: shows the raw shape of a delivery. If the extra
    line comes first, it becomes the header and the real header is a row.
    Files differ in their first line, so ``path`` names a single file."""
    return csv_scan_header(spark, path)
