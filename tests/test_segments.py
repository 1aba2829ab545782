"""The segment table: oracle match, left-join semantics and re-runs."""

from __future__ import annotations

from pyspark.sql import Row

from sluice.plans import segments
from sluice.session import new_workspace
from tests.oracle import assert_matches_sql


def test_matches_duckdb(spark, sf_dir):
    out = segments.segment_customers(spark, sf_dir)
    assert_matches_sql(out, segments.SEGMENT_CUSTOMERS_SQL, sf_dir)


def test_left_join_keeps_null_and_unmatched_keys(spark):
    customer = spark.createDataFrame(
        [Row(c_name="a", c_nationkey=1, c_acctbal=1.0, c_mktsegment="BUILDING"),
         Row(c_name="b", c_nationkey=None, c_acctbal=2.0, c_mktsegment="BUILDING"),
         Row(c_name="c", c_nationkey=99, c_acctbal=3.0, c_mktsegment="BUILDING"),
         Row(c_name="c", c_nationkey=99, c_acctbal=3.0, c_mktsegment="BUILDING"),
         Row(c_name="d", c_nationkey=1, c_acctbal=4.0, c_mktsegment="building "),
         Row(c_name="e", c_nationkey=1, c_acctbal=5.0, c_mktsegment=None)],
        "c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    nation = spark.createDataFrame([(1, "X")], "n_nationkey int, n_name string")
    rows = sorted(segments.segment_frame(customer, nation, "BUILDING").collect())
    assert rows == [("a", "X", 1.0), ("b", None, 2.0), ("c", None, 3.0), ("c", None, 3.0)]


def test_rerun_replaces_rows(spark, small_dir):
    ws = new_workspace(spark, "segtest")
    first = segments.segment_customers(spark, small_dir, workspace=ws).count()
    second = segments.segment_customers(spark, small_dir, workspace=ws).count()
    exported = spark.read.parquet(ws.folder("customer_segment_export")).count()
    assert first == second == exported


def test_odd_rows_match_duckdb(spark, odd_dir):
    out = segments.segment_customers(spark, odd_dir)
    assert_matches_sql(out, segments.SEGMENT_CUSTOMERS_SQL, odd_dir)
