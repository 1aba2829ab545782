"""Reseller sales as managed tables: exports, layout, upserts, loads.

* ``partitioned_export`` writes Parquet partitioned by order year and
  month; rewriting a month replaces only that month's folder.
* ``compact`` and ``cluster`` rewrite a versioned table's current rows into
  fewer or better-arranged files as a new version.
* ``merge_daily_extracts`` keeps a fact table keyed by order line where the
  latest load of a line wins.
* ``IncrementalCopy`` appends new source rows by a ``loaded_at``
  high-water mark stored with each committed run.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.dates import month_start
from sluice.operators.latest import latest_per_key
from sluice.operators.versioned import VersionedTable
from sluice.plans.sales import LINE_KEY, LINE_ORDER
from sluice.session import Workspace, new_workspace, read_table, saved, use_utc

EXPORT_MONTH = (2024, 3)


def _sales(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "reseller_sales")


# ------------------------------------------------------------------ export
def with_order_month(sales: DataFrame) -> DataFrame:
    """Adds the integer year and month of ``order_date``."""
    return sales.withColumn("order_year", F.year("order_date")).withColumn(
        "order_month", F.month("order_date")
    )


def partitioned_export(df: DataFrame, path: str, max_rows_per_file: int = 5_000_000) -> None:
    """Write ``df`` (with order_year and order_month) partitioned by both.

    Only the months present in ``df`` are replaced (dynamic partition
    overwrite). A rebalance on the partition columns lets adaptive
    execution size the write tasks: a large month is split over several
    tasks and files, small months are packed together, so no month funnels
    through one task and no task writes a sliver of every month. No file
    grows past ``max_rows_per_file``.
    """
    (
        df.hint("rebalance", "order_year", "order_month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy("order_year", "order_month")
        .parquet(path)
    )


RESELLER_SALES_PARTITIONED_EXPORT_SQL = """
SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
FROM reseller_sales
"""


def reseller_sales_partitioned_export(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export every row, then export one month again; read the folder back."""
    ws = workspace or new_workspace(spark, "sales_export")
    path = ws.folder("reseller_sales_by_month")
    sales = with_order_month(_sales(spark, source_dir))
    partitioned_export(sales, path)
    year, month = EXPORT_MONTH
    partitioned_export(sales.where((F.col("order_year") == year) & (F.col("order_month") == month)), path)
    return spark.read.parquet(path)


# ------------------------------------------------------------------ layout
RESELLER_SALES_ZORDER_SQL = "SELECT * FROM reseller_sales"


def reseller_sales_zorder(
    spark: SparkSession, source_dir: str, num_files: int = 64, workspace: Workspace | None = None
) -> DataFrame:
    """Load the sales into a versioned table, cluster it on reseller and
    order date into ``num_files`` files as a new version, read it back."""
    ws = workspace or new_workspace(spark, "sales_zorder")
    table = VersionedTable.create_from(spark, ws.folder("reseller_sales"), _sales(spark, source_dir))
    version = table.cluster(["reseller_key", "order_date"], num_files)
    return table.read(version)


# ------------------------------------------------------------------ upsert
def merged_days(table: VersionedTable) -> set[str]:
    """The days of all extracts merged into the table so far."""
    texts = table.history().select(F.col("parameters")["days"].alias("days")).where("days is not null").collect()
    return {day for row in texts for day in row.days.split(",")}


def winning_rows(current: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` that a merge into ``current`` would insert or put in
    place of a stored row. Only stored rows with a key of the batch are compared.
    Equal rows go to the stored one, as ``_stored`` is the last column compared."""
    stored = current.join(batch.select(*keys), list(keys), "left_semi").select(*batch.columns)
    both = stored.withColumn("_stored", F.lit(True)).unionByName(batch.withColumn("_stored", F.lit(False)))
    return latest_per_key(both, keys, order).where(~F.col("_stored")).drop("_stored")


def merge_daily_extracts(
    table: VersionedTable, extracts: DataFrame, day: str = "load_day",
    keys: Sequence[str] = LINE_KEY, order: Sequence[str] = LINE_ORDER,
) -> int:
    """Merge daily extracts (rows tagged with their ``day``) into a keyed
    table: per key the row greatest in ``order`` wins, whether stored or
    new. Merging a day again changes nothing, unless rows of that day have
    arrived since; those are merged.

    Because "greatest wins" is a total order, merging several days in one
    job yields exactly the table that merging them one day at a time would;
    the given days are merged together, in one shuffle on the key.

    If all days were merged before, their rows are first compared with the
    stored ones. The table is only rewritten if one of them wins.
    """
    days = sorted(r[0].isoformat() for r in extracts.select(day).where(F.col(day).isNotNull()).distinct().collect())
    batch = extracts.drop(day).select(*table.schema.fieldNames())
    parameters = {"days": ",".join(days)}
    if days and merged_days(table).issuperset(days):
        # Once written, the size of the batch is known, so it is only broadcast if it is small.
        batch = saved(latest_per_key(batch, list(keys), list(order)), "merged_again")
        if winning_rows(table.read(), batch, keys, order).isEmpty():
            return table.confirm("MERGE", parameters)
    combined = table.read().unionByName(batch)
    return table.replace_with(latest_per_key(combined, list(keys), list(order)), "MERGE", parameters)


# Ties on the load order go to the row greatest in the remaining columns,
# nulls lowest, as the merge breaks them.
TIE_BREAK_COLUMNS = [
    "product_key", "reseller_key", "employee_key", "order_date", "due_date", "ship_date",
    "currency_code", "order_quantity", "unit_price", "discount_pct", "extended_amount",
    "discount_amount", "sales_amount", "tax_amount", "freight", "carrier_tracking_number",
    "customer_po_number", "loaded_at",
]
SALES_UPSERT_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY sales_order_number, sales_order_line_number
                               ORDER BY loaded_at DESC, sales_amount DESC, order_quantity DESC,
                               {", ".join(c + " DESC NULLS LAST" for c in TIE_BREAK_COLUMNS)}) AS rn
  FROM reseller_sales) WHERE rn = 1
"""


def sales_upsert_latest(
    spark: SparkSession, source_dir: str, split_day: str = "2022-06-30",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Keep the fact table current from daily extracts: merge the days up
    to ``split_day``, then the rest, then rerun a merged day (no change)."""
    ws = workspace or new_workspace(spark, "sales_upsert")
    sales = _sales(spark, source_dir)
    extracts = sales.withColumn("load_day", F.to_date("loaded_at"))
    table = VersionedTable.create(spark, ws.folder("reseller_sales_current"), sales.schema)
    merge_daily_extracts(table, extracts.where(F.col("load_day") <= split_day))
    merge_daily_extracts(table, extracts.where(F.col("load_day") > split_day))
    merge_daily_extracts(table, extracts.where(F.col("load_day") == split_day))
    return table.read()


# ------------------------------------------------------- incremental load
class IncrementalCopy:
    """Append new source rows to a versioned target by a high-water mark.

    A run copies rows with ``mark < loaded_at <= run_end`` and commits the
    new mark in the same history row as the data, so the mark and the rows
    move together. A run that dies before committing leaves an unread batch
    folder and the old mark, and the next run starts from that mark.
    """

    def __init__(self, table: VersionedTable, column: str = "loaded_at"):
        self.table = table
        self.column = column

    def mark(self) -> datetime | None:
        """The high-water mark of the last committed run, or None before the first."""
        text = None
        for row in self.table.history().select(F.col("parameters")["high_water_mark"].alias("m")).collect():
            if row.m and (text is None or row.m > text):
                text = row.m
        return datetime.fromisoformat(text) if text else None

    def pending(self, source: DataFrame, run_end: datetime) -> DataFrame:
        """The source rows after the mark and up to ``run_end``."""
        mark = self.mark()
        ts = F.col(self.column)
        rows = source.where(ts <= F.lit(run_end))
        return rows if mark is None else rows.where(ts > F.lit(mark))

    def stage(self, source: DataFrame, run_end: datetime) -> tuple[str, int]:
        """Write the run's rows as an uncommitted batch; returns its path
        and row count. Nothing reads it until ``commit``."""
        rows = self.pending(source, run_end)
        version = self.table.current_version() + 1
        path = self.table.write_batch(rows.select(*self.table.schema.fieldNames()), version)
        return path, self.table.count_batch(path, self.table.schema)

    def commit(self, batch: str, rows: int, run_end: datetime) -> int:
        """Make a staged batch visible and store its run end as the new mark."""
        return self.table.append_batch(batch, rows, {"high_water_mark": run_end.isoformat()})

    def run(self, source: DataFrame, run_end: datetime) -> int:
        """Stage and commit one run up to ``run_end``."""
        batch, rows = self.stage(source, run_end)
        return self.commit(batch, rows, run_end)

    def run_each(self, source: DataFrame, run_ends: Sequence[datetime]) -> None:
        """Catch up on runs that are due together, in order, each with its own
        commit and mark. Their rows are taken from the source in one pass. Only
        the first run of all reads it by itself, as it copies all earlier rows."""
        ends = list(run_ends)
        if ends and self.mark() is None:
            self.run(source, ends.pop(0))
        if len(ends) > 1:
            source = saved(self.pending(source, ends[-1]), "due_rows")
        for end in ends:
            self.run(source, end)


# ----------------------------------------------------------------- pruning
def stored_months(table: DataFrame) -> DataFrame:
    """Rows of each order month in each stored file: ``file``, ``month``, ``rows``."""
    return table.groupBy(
        F.col("_metadata.file_path").alias("file"), month_start("order_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))


def pruning_report(export: DataFrame, plain: DataFrame) -> DataFrame:
    """What a filter for one month reads from an export partitioned by order
    year and month, and from a table without partitions.

    Every figure comes from the rows and names of the stored files. A file of
    the export is read if its folder names the month, one of the plain table always.
    """
    folder = F.when(F.col("order_year").isNotNull(), F.make_date("order_year", "order_month", F.lit(1)))
    kept = export.groupBy(folder.alias("month")).agg(
        F.count(F.lit(1)).alias("partitioned_rows_read"),
        F.countDistinct("_metadata.file_path").alias("partitioned_files_read"),
    )
    files = stored_months(plain)
    whole = files.agg(F.sum("rows").alias("rows"), F.countDistinct("file").alias("files")).first()
    return files.where("month is not null").groupBy("month").agg(F.sum("rows").alias("matching_rows")).join(kept, "month").select(
        "month", "matching_rows", "partitioned_rows_read", F.lit(whole.rows or 0).cast("bigint").alias("plain_rows_read"),
        "partitioned_files_read", F.lit(whole.files).cast("bigint").alias("plain_files_read"),
    )


def reseller_sales_partition_pruning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all sales lines both ways and report what each month's filter reads."""
    ws = new_workspace(spark, "pruning_report")
    sales = _sales(spark, source_dir)
    partitioned_export(with_order_month(sales), ws.folder("export"))
    sales.write.parquet(ws.folder("plain"))
    return pruning_report(spark.read.parquet(ws.folder("export")), spark.read.parquet(ws.folder("plain")))


RESELLER_SALES_PARTITION_PRUNING_REPORT_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS matching_rows,
       count(*) AS partitioned_rows_read, (SELECT count(*) FROM reseller_sales) AS plain_rows_read
FROM reseller_sales WHERE order_date IS NOT NULL GROUP BY 1
"""
