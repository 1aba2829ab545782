"""Warehouse customer dimension: latest records, profiles, local copies.

The extract re-imports some customers under a new surrogate key; the
business key (``customer_alternate_key``) identifies a customer, and its
latest load wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.components import connected_groups, shared_value_links
from sluice.operators.latest import latest_per_key
from sluice.session import Workspace, new_workspace, read_table, use_utc
from sluice.sources.tables import create_table_if_absent

AGE_REFERENCE_DATE = "2026-01-01"

LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_alternate_key
                                 ORDER BY loaded_at DESC, customer_key DESC) AS rn,
              count(*) OVER (PARTITION BY customer_alternate_key) AS versions
    FROM wh_customers) WHERE rn = 1)
"""


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "wh_customers")


def latest_customers(customers: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per business key: the latest load, ties to the greater
    surrogate key."""
    return latest_per_key(
        customers, ["customer_alternate_key"], ["loaded_at", "customer_key"], count_as=count_as
    )


WH_CUSTOMERS_LATEST_BY_ALTERNATE_KEY_SQL = f"""
WITH {LATEST_SQL}
SELECT customer_alternate_key, customer_key, first_name, last_name, email_address,
       yearly_income, country_code, loaded_at, versions FROM latest
"""


def wh_customers_latest_by_alternate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per business key, its latest load, with how many loads share the key."""
    cols = ["customer_alternate_key", "customer_key", "first_name", "last_name", "email_address",
            "yearly_income", "country_code", "loaded_at"]
    latest = latest_customers(_customers(spark, source_dir).select(*cols), count_as="versions")
    return latest.select(*cols, "versions")


WH_CUSTOMER_INCOME_BY_EDUCATION_SQL = f"""
WITH {LATEST_SQL}
SELECT education, count(*) AS customers, count(yearly_income) AS with_income,
       avg(yearly_income) AS avg_income FROM latest GROUP BY education
"""


def wh_customer_income_by_education(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, customers with an income, and mean income per education level, over latest records."""
    cols = ["customer_alternate_key", "customer_key", "loaded_at", "education", "yearly_income"]
    latest = latest_customers(_customers(spark, source_dir).select(*cols))
    return latest.groupBy("education").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("yearly_income").alias("with_income"),
        F.avg("yearly_income").alias("avg_income"),
    )


WH_CUSTOMER_AGE_BANDS_SQL = f"""
WITH {LATEST_SQL},
a AS (SELECT *, 2026 - year(birth_date)
        - CASE WHEN (month(birth_date), day(birth_date)) > (1, 1) THEN 1 ELSE 0 END AS age
      FROM latest)
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS band_start, count(*) AS customers,
       count(*) FILTER (WHERE house_owner_flag = '1') AS homeowners
FROM a GROUP BY 1
"""


def full_years(birth, on: str):
    """Whole years from ``birth`` to the date ``on``; a birthday on that
    day counts as reached."""
    ref = F.lit(on).cast("date")
    before_birthday = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth))
    )
    return F.year(ref) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)


def wh_customer_age_bands(spark: SparkSession, source_dir: str, on: str = AGE_REFERENCE_DATE) -> DataFrame:
    """Latest records per ten-year age band at the date ``on``, with homeowners."""
    cols = ["customer_alternate_key", "customer_key", "loaded_at", "birth_date", "house_owner_flag"]
    latest = latest_customers(_customers(spark, source_dir).select(*cols))
    band = (F.floor(full_years(F.col("birth_date"), on) / 10) * 10).cast("int")
    return latest.groupBy(band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("house_owner_flag") == "1").alias("homeowners"),
    )


WH_CUSTOMER_DUPLICATE_EMAILS_SQL = """
SELECT lower(trim(email_address)) AS email, count(DISTINCT customer_alternate_key) AS customers,
       list_sort(list(DISTINCT customer_alternate_key)) AS alternate_keys
FROM wh_customers WHERE email_address IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_alternate_key) >= 2
"""


def wh_customer_duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised e-mails shared by two or more business keys.

    Distinct (email, key) pairs are taken first, so the grouped lists hold
    each key once and the shuffle carries no repeated pairs.
    """
    c = _customers(spark, source_dir)
    pairs = c.where(F.col("email_address").isNotNull()).select(
        F.lower(F.trim("email_address")).alias("email"), "customer_alternate_key"
    ).distinct()
    grouped = pairs.groupBy("email").agg(
        F.count(F.lit(1)).alias("customers"),
        F.array_sort(F.collect_list("customer_alternate_key")).alias("alternate_keys"),
    )
    return grouped.where(F.col("customers") >= 2)


WH_CUSTOMER_COPY_IF_ABSENT_SQL = "SELECT * FROM wh_customers WHERE country_code = 'TR'"


def wh_customer_copy_if_absent(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Create a local table from the 'TR' customers only if absent; a later
    run asking for every customer leaves it unchanged."""
    ws = workspace or new_workspace(spark, "customer_copy")
    table = ws.table("customers_tr")
    c = _customers(spark, source_dir)
    create_table_if_absent(spark, table, c.where(F.col("country_code") == "TR"))
    create_table_if_absent(spark, table, c)
    return spark.table(table)


WH_CUSTOMER_HOUSEHOLDS_SQL = """
WITH RECURSIVE value AS (
  SELECT customer_key AS k, 'a' || customer_alternate_key AS v FROM wh_customers WHERE customer_alternate_key != ''
  UNION SELECT customer_key, 'e' || lower(trim(email_address)) FROM wh_customers WHERE trim(email_address) != ''
  UNION SELECT customer_key, 'p' || regexp_replace(phone, '[^0-9]', '', 'g') FROM wh_customers
        WHERE regexp_replace(phone, '[^0-9]', '', 'g') != ''),
link AS (SELECT DISTINCT x.k AS a, y.k AS b FROM value x JOIN value y USING (v)),
reach AS (SELECT customer_key AS a, customer_key AS b FROM wh_customers
          UNION SELECT reach.a, link.b FROM reach JOIN link ON reach.b = link.a),
household AS (SELECT a AS customer_key, min(b) AS household_id FROM reach GROUP BY 1)
SELECT customer_key, household_id, members
FROM wh_customers JOIN household USING (customer_key)
JOIN (SELECT household_id, count(DISTINCT customer_alternate_key) AS members
      FROM wh_customers JOIN household USING (customer_key) GROUP BY 1) USING (household_id)
"""


def households(customers: DataFrame) -> DataFrame:
    """Each customer row's household: all rows connected by shared business
    keys, e-mail addresses or phone numbers.

    E-mail addresses are compared without case and outer spaces, phone numbers
    by their digits. Nulls and values left empty link nothing. ``members``
    counts the different business keys of the household.
    """
    values = [
        F.col("customer_alternate_key"), F.lower(F.trim("email_address")), F.regexp_replace("phone", "[^0-9]", ""),
    ]
    groups = connected_groups(shared_value_links(customers, "customer_key", values))
    rows = customers.select("customer_key", "customer_alternate_key").join(
        groups.withColumnRenamed("key", "customer_key"), "customer_key", "left"
    ).withColumn("household_id", F.coalesce("group", "customer_key"))
    sizes = rows.groupBy("household_id").agg(F.countDistinct("customer_alternate_key").alias("members"))
    return rows.join(sizes, "household_id").select("customer_key", "household_id", "members")


def wh_customer_households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Households of all warehouse customers, so that each is contacted once."""
    return households(_customers(spark, source_dir))
