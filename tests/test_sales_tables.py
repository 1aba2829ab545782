"""Exports, clustering and upserts of the sales table."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest

from pyspark.sql import functions as F

from sluice.operators.versioned import VersionedTable
from sluice.plans import sales_tables as st
from sluice.session import new_workspace, read_table
from tests.oracle import assert_matches_sql


def test_partitioned_export_matches_source(spark, sf_dir):
    out = st.reseller_sales_partitioned_export(spark, sf_dir)
    assert_matches_sql(out, st.RESELLER_SALES_PARTITIONED_EXPORT_SQL, sf_dir)


def test_zorder_keeps_rows_and_prunes_files(spark, sf_dir):
    out = st.reseller_sales_zorder(spark, sf_dir)
    assert_matches_sql(out, st.RESELLER_SALES_ZORDER_SQL, sf_dir)
    files = out.inputFiles()
    stats = (
        out.withColumn("f", F.input_file_name())
        .groupBy("f")
        .agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"),
             F.min("reseller_key").alias("rlo"), F.max("reseller_key").alias("rhi"),
             F.count_if(F.col("reseller_key") == 3001).alias("hot"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert len(files) == 64
    hot_files = [r for r in stats if r.hot > 0]
    assert len(hot_files) > 1  # the hot reseller is spread over several files
    biggest = max(r.n for r in stats)
    assert biggest < 3 * out.count() / 64
    month_lo, month_hi = "2023-03-01", "2023-04-01"
    touching = [r for r in stats if str(r.lo) < month_hi and str(r.hi) >= month_lo]
    assert len(touching) < len(stats)
    keys = sorted(r.reseller_key for r in out.select("reseller_key").distinct().collect()
                  if r.reseller_key is not None)
    one = keys[len(keys) // 2]
    with_key = [r for r in stats if r.rlo is not None and r.rlo <= one <= r.rhi]
    assert len(with_key) < len(stats) // 2


def test_upsert_equals_latest_over_all_rows(spark, sf_dir):
    out = st.sales_upsert_latest(spark, sf_dir)
    assert_matches_sql(out, st.SALES_UPSERT_LATEST_SQL, sf_dir)


def test_day_by_day_merge_equals_one_merge(spark, small_dir):
    sales = read_table(spark, small_dir, "reseller_sales")
    extracts = sales.withColumn("load_day", F.to_date("loaded_at"))
    days = sorted(r[0] for r in extracts.select("load_day").distinct().collect())[:40]
    some = extracts.where(F.col("load_day").isin(days))
    ws = new_workspace(spark, "upsert_days")
    one = VersionedTable.create(spark, ws.folder("one"), sales.schema)
    st.merge_daily_extracts(one, some)
    daily = VersionedTable.create(spark, ws.folder("daily"), sales.schema)
    for d in reversed(days[-5:]):  # late days first: order must not matter
        st.merge_daily_extracts(daily, some.where(F.col("load_day") == d))
    st.merge_daily_extracts(daily, some)
    v = daily.current_version()
    st.merge_daily_extracts(daily, some.where(F.col("load_day") == days[0]))
    assert daily.current_version() == v + 1
    assert sorted(map(str, daily.read().collect())) == sorted(map(str, daily.read(v).collect()))  # a rerun changes nothing
    assert sorted(one.read().collect()) == sorted(daily.read().collect())
    assert isinstance(days[0], date)


@pytest.mark.parametrize("query,sql", [
    (st.reseller_sales_partitioned_export, st.RESELLER_SALES_PARTITIONED_EXPORT_SQL),
    (st.reseller_sales_zorder, st.RESELLER_SALES_ZORDER_SQL),
    (st.sales_upsert_latest, st.SALES_UPSERT_LATEST_SQL),
], ids=["export", "zorder", "upsert"])
def test_odd_rows_match_duckdb(spark, odd_dir, query, sql):
    assert_matches_sql(query(spark, odd_dir), sql, odd_dir)


def test_rows_that_arrive_after_their_day_was_merged_are_merged(spark, small_dir):
    extracts = read_table(spark, small_dir, "reseller_sales").withColumn("load_day", F.to_date("loaded_at"))
    day = extracts.agg(F.min("load_day")).first()[0]
    rows = extracts.where(F.col("load_day") == day)
    table = VersionedTable.create(spark, new_workspace(spark, "late").folder("t"), rows.drop("load_day").schema)
    st.merge_daily_extracts(table, rows)
    late = rows.limit(1).withColumn("sales_order_number", F.lit("late order"))
    st.merge_daily_extracts(table, rows.unionByName(late))
    assert table.read().where("sales_order_number = 'late order'").count() == 1


def test_merging_a_day_again_rewrites_the_table_only_for_rows_that_win(spark):
    # Made-up lines for the test, one with a null key and one that comes twice.
    schema = "k int, v int, note string, load_day date"
    day = date(2024, 5, 1)
    rows = [(1, 5, "a", day), (1, 4, "b", day), (2, 1, None, day), (2, 1, None, day)]
    batch = spark.createDataFrame(rows, schema)
    table = VersionedTable.create(spark, new_workspace(spark, "again").folder("t"), batch.drop("load_day").schema)
    merge = lambda df: st.merge_daily_extracts(table, df, keys=["k"], order=["v"])
    merge(batch)
    files = sorted(table.read().inputFiles())
    assert merge(batch) == 2 and sorted(table.read().inputFiles()) == files
    assert [(r.operation, r.parameters["days"], r.num_rows) for r in table.history().take(2)] == [("MERGE", "2024-05-01", 2)] * 2
    merge(spark.createDataFrame([(1, 5, "c", day), (2, 0, "old", day), (None, 3, "n", day)], schema))
    for _ in range(2):
        assert sorted(map(tuple, table.read().collect()), key=str) == [(1, 5, "c"), (2, 1, None), (None, 3, "n")]
        merge(spark.createDataFrame([(None, 3, "n", day), (2, 1, None, day)], schema))


def test_runs_due_together_read_the_source_once_and_commit_one_by_one(spark, monkeypatch):
    # Made-up rows for the test: repeated ones, a null time, and a day without rows.
    at = lambda day: datetime(2024, 5, day, 12, tzinfo=timezone.utc)
    rows = [(1, at(1)), (2, at(2)), (3, at(3)), (3, at(3)), (5, at(5)), (6, at(6)), (7, None)]
    ws = new_workspace(spark, "due_runs")
    spark.createDataFrame(rows, "n int, loaded_at timestamp").write.parquet(ws.folder("source"))
    source = spark.read.parquet(ws.folder("source"))
    table = VersionedTable.create(spark, ws.folder("t"), source.schema)
    copy, given = st.IncrementalCopy(table), []
    stage = copy.stage
    monkeypatch.setattr(copy, "stage", lambda df, end: given.append(df is source) or stage(df, end))
    copy.run_each(source, [at(2), at(3), at(4), at(5)])
    assert given == [True, False, False, False]
    assert [sorted(r.n for r in table.read(v).collect()) for v in range(5)] == [[], [1, 2], [1, 2, 3, 3], [1, 2, 3, 3], [1, 2, 3, 3, 5]]
    assert copy.mark() == at(5)
    copy.run_each(source, [at(6)])
    assert sorted(r.n for r in table.read().collect()) == [1, 2, 3, 3, 5, 6]


def test_pruning_report_takes_its_figures_from_the_stored_files(spark, sf_dir, odd_dir):
    for source in (sf_dir, odd_dir):
        out = st.reseller_sales_partition_pruning_report(spark, source)
        counts = out.drop("partitioned_files_read", "plain_files_read")
        assert_matches_sql(counts, st.RESELLER_SALES_PARTITION_PRUNING_REPORT_SQL, source)


def test_every_file_of_a_split_month_counts(spark):
    ws = new_workspace(spark, "pruning_test")
    rows = [(datetime(2024, 1 + k % 2, 3), k) for k in range(90)] + [(None, 1)]
    sales = spark.createDataFrame(rows, "order_date timestamp, n int")
    st.partitioned_export(st.with_order_month(sales), ws.folder("export"), max_rows_per_file=20)
    sales.repartition(4).write.parquet(ws.folder("plain"))
    export, plain = (spark.read.parquet(ws.folder(x)) for x in ("export", "plain"))
    found = {str(r.month): tuple(r)[1:] for r in st.pruning_report(export, plain).collect()}
    assert found == {"2024-01-01": (45, 45, 91, 3, 4), "2024-02-01": (45, 45, 91, 3, 4)}
    assert len(export.inputFiles()) == 3 + 3 + 1  # one more holds the row without a date
