"""Customer segment table: join, filter, publish.

Three separate jobs hand off through a table: build the segment table from
``customer`` and ``nation``, export it to Parquet, and publish a copy in a
second database. Every step replaces its output, so a re-run leaves the
same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.relational import filter_equals, left_join, project_alias
from sluice.session import Workspace, new_workspace, read_table, use_utc
from sluice.sources.tables import copy_table, parquet_overwrite, replace_table_as

# The segment report as plain SQL over the source tables.
SEGMENT_CUSTOMERS_SQL = """
SELECT c.c_name AS customer_name, n.n_name AS nation, c.c_acctbal AS comment
FROM customer c
LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
WHERE c.c_mktsegment = 'BUILDING'
"""


def segment_frame(customer: DataFrame, nation: DataFrame, segment: str) -> DataFrame:
    """Customers of one market segment with their nation name.

    ``c_acctbal`` stands in for a comment column. The nation side is a
    fixed 25-row dimension, so the planner broadcasts it; the segment
    filter and the three used columns reach the customer scan.
    """
    kept = filter_equals(customer, "c_mktsegment", segment)
    joined = left_join(kept, nation, F.col("c_nationkey") == F.col("n_nationkey"))
    return project_alias(
        joined, {"c_name": "customer_name", "n_name": "nation", "c_acctbal": "comment"}
    )


def segment_customers(
    spark: SparkSession,
    source_dir: str,
    segment: str = "BUILDING",
    workspace: Workspace | None = None,
) -> DataFrame:
    """Build, export and publish the segment table; return the published copy."""
    use_utc(spark)
    ws = workspace or new_workspace(spark, "segment")
    customer = read_table(spark, source_dir, "customer")
    nation = read_table(spark, source_dir, "nation")

    segment_table = ws.table("customer_segment")
    replace_table_as(spark, segment_table, segment_frame(customer, nation, segment))

    parquet_overwrite(spark.table(segment_table), ws.folder("customer_segment_export"))

    published_db = f"{ws.database}_published"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{published_db}` LOCATION '{ws.folder('_published_db')}'"
    )
    published = f"{published_db}.customer_segment"
    copy_table(spark, segment_table, published)
    return spark.table(published)
