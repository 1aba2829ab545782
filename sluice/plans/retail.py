"""Retail customer files: raw layer load, current records, cleaned types.

Customer rows come as text from a folder of CSV files, each customer in
one to five validity versions (``valid_from``/``valid_to`` text dates, an
empty ``valid_to`` marking the current version).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.dates import strict_date
from sluice.functions.text import trim_upper
from sluice.operators.latest import latest_per_key
from sluice.session import Workspace, new_workspace, read_table
from sluice.sources.csv import csv_scan_directory
from sluice.sources.tables import save_as_table, table_scan

TEXT_COLUMNS = [
    "customer_id", "customer_name", "email", "state", "city", "postcode", "street",
    "loyalty_segment", "units_purchased", "valid_from", "valid_to",
]
# Among a customer's current candidates: greatest valid_from, then these.
CURRENT_TIE_BREAK = ["customer_name", "state", "city", "street", "loyalty_segment", "source_file"]


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "retail_customers")


def raw_layer_load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read every CSV file of ``folder`` (header names, all text, empty
    fields null) into a managed raw table, replacing it, and read the table
    back by name."""
    save_as_table(csv_scan_directory(spark, folder), table)
    return table_scan(spark, table)


def raw_layer_customers_load(
    spark: SparkSession, folder: str, workspace: Workspace | None = None
) -> DataFrame:
    """Load a folder of customer CSV files into the raw table of a new workspace."""
    ws = workspace or new_workspace(spark, "retail_raw")
    return raw_layer_load(spark, folder, ws.table("customers_raw"))


def current_records(customers: DataFrame) -> DataFrame:
    """One current record per trimmed customer_id (rows with empty
    valid_to; greatest valid_from as text, then the tie-break columns)."""
    candidates = customers.where(F.col("valid_to") == "").withColumn(
        "customer_id", F.trim("customer_id")
    )
    order: list[str | Column] = ["valid_from", *CURRENT_TIE_BREAK]
    return latest_per_key(candidates, ["customer_id"], order)


RETAIL_CUSTOMERS_CURRENT_SQL = """
WITH c AS (SELECT *, trim(customer_id) AS cid FROM retail_customers WHERE valid_to = ''),
w AS (SELECT *, row_number() OVER (PARTITION BY cid ORDER BY valid_from DESC, customer_name DESC,
        state DESC, city DESC, street DESC, loyalty_segment DESC, source_file DESC) AS rn FROM c)
SELECT cid AS customer_id, customer_name, email, upper(trim(state)) AS state, city, loyalty_segment,
       units_purchased, valid_from
FROM w WHERE rn = 1
"""


def retail_customers_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's current record, with trimmed id and normalised state."""
    cur = current_records(_customers(spark, source_dir))
    return cur.select(
        "customer_id", "customer_name", "email", trim_upper("state").alias("state"), "city",
        "loyalty_segment", "units_purchased", "valid_from",
    )


RETAIL_CUSTOMERS_BY_STATE_SEGMENT_SQL = f"""
WITH cur AS ({RETAIL_CUSTOMERS_CURRENT_SQL})
SELECT state, loyalty_segment, count(*) AS customers FROM cur GROUP BY 1, 2
"""


def retail_customers_by_state_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers per state and loyalty segment."""
    cur = retail_customers_current(spark, source_dir)
    return cur.groupBy("state", "loyalty_segment").agg(F.count(F.lit(1)).alias("customers"))


RETAIL_CUSTOMERS_TYPED_SQL = """
SELECT DISTINCT TRY_CAST(trim(customer_id) AS BIGINT) AS customer_id, customer_name, email,
       upper(trim(state)) AS state, city, postcode, street,
       TRY_CAST(loyalty_segment AS INTEGER) AS loyalty_segment,
       CASE WHEN regexp_matches(trim(units_purchased), '^[0-9]+$')
            THEN TRY_CAST(trim(units_purchased) AS INTEGER) END AS units_purchased,
       CASE WHEN regexp_matches(valid_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(valid_from AS DATE) END AS valid_from,
       CASE WHEN regexp_matches(valid_to, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(valid_to AS DATE) END AS valid_to
FROM retail_customers
"""


def typed_customers(customers: DataFrame) -> DataFrame:
    """Distinct rows with typed ids, segments, units and validity dates."""
    units = F.trim("units_purchased")
    return customers.select(
        F.trim("customer_id").try_cast("bigint").alias("customer_id"),
        "customer_name", "email", trim_upper("state").alias("state"), "city", "postcode", "street",
        F.col("loyalty_segment").try_cast("int").alias("loyalty_segment"),
        F.when(units.rlike("^[0-9]+$"), units.try_cast("int")).alias("units_purchased"),
        strict_date("valid_from").alias("valid_from"),
        strict_date("valid_to").alias("valid_to"),
    ).distinct()


def retail_customers_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct typed rows for the cleaned layer."""
    return typed_customers(_customers(spark, source_dir))


RETAIL_HISTORY_OVERLAPS_SQL = """
WITH v AS (SELECT DISTINCT trim(customer_id) AS customer_id,
             CASE WHEN regexp_matches(valid_from, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN TRY_CAST(valid_from AS DATE) END AS valid_from,
             CASE WHEN regexp_matches(valid_to, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN TRY_CAST(valid_to AS DATE) END AS valid_to,
             valid_to = '' AS open_end
           FROM retail_customers),
r AS (SELECT *, lead(valid_from) OVER (PARTITION BY customer_id
                 ORDER BY valid_from, open_end, valid_to NULLS FIRST) AS next_valid_from
      FROM v WHERE valid_from IS NOT NULL)
SELECT customer_id, valid_from, valid_to, next_valid_from,
       CAST(CASE WHEN open_end THEN NULL ELSE valid_to - next_valid_from END AS INTEGER) AS overlap_days
FROM r WHERE next_valid_from IS NOT NULL AND (open_end OR valid_to > next_valid_from)
"""


def retail_history_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions whose validity runs past the start of the next version.

    The window per customer holds that customer's few versions only.
    """
    c = _customers(spark, source_dir)
    versions = c.select(
        F.trim("customer_id").alias("customer_id"),
        strict_date("valid_from").alias("valid_from"),
        strict_date("valid_to").alias("valid_to"),
        (F.col("valid_to") == "").alias("open_end"),
    ).distinct().where(F.col("valid_from").isNotNull())
    w = Window.partitionBy("customer_id").orderBy("valid_from", "open_end", "valid_to")
    nxt = versions.withColumn("next_valid_from", F.lead("valid_from").over(w))
    overlapping = F.col("next_valid_from").isNotNull() & (
        F.col("open_end") | (F.col("valid_to") > F.col("next_valid_from"))
    )
    return nxt.where(overlapping).select(
        "customer_id", "valid_from", "valid_to", "next_valid_from",
        F.when(~F.col("open_end"), F.datediff("valid_to", "next_valid_from")).cast("int").alias("overlap_days"),
    )


RETAIL_UNITS_VALIDATION_SQL = """
SELECT DISTINCT trim(customer_id) AS customer_id, valid_from, units_purchased AS units_text,
       CASE WHEN trim(units_purchased) = '' THEN 'empty'
            WHEN regexp_matches(trim(units_purchased), '^-[0-9]+$') THEN 'negative'
            WHEN regexp_matches(trim(units_purchased), '^[0-9]+\\.[0-9]+$') THEN 'decimal'
            ELSE 'not_a_number' END AS reason
FROM retail_customers
WHERE NOT regexp_matches(trim(units_purchased), '^[0-9]+$')
"""


def units_checks(customers: DataFrame) -> DataFrame:
    """Each row with the reason its units text is not a whole non-negative number, or null."""
    u = F.trim("units_purchased")
    reason = (
        F.when(u.rlike("^[0-9]+$"), F.lit(None))
        .when(u == "", F.lit("empty"))
        .when(u.rlike("^-[0-9]+$"), F.lit("negative"))
        .when(u.rlike(r"^[0-9]+\.[0-9]+$"), F.lit("decimal"))
        .otherwise(F.lit("not_a_number"))
    )
    return customers.select(
        F.trim("customer_id").alias("customer_id"), "valid_from",
        F.col("units_purchased").alias("units_text"), reason.alias("reason"),
    )


def retail_units_validation(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Quarantine the units texts that are not whole non-negative numbers."""
    ws = workspace or new_workspace(spark, "retail_units")
    bad = units_checks(_customers(spark, source_dir)).where(F.col("reason").isNotNull()).distinct()
    target = ws.table("units_quarantine")
    bad.write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target)
