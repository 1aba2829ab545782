"""Versioned-table merges: copy-on-write and merge-on-read agree."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators.versioned import VersionedTable
from sluice.session import new_workspace, read_table


def _batches(sales, n=4):
    keyed = sales.withColumn("b", F.pmod(F.hash("loaded_at"), F.lit(n)))
    return [keyed.where(F.col("b") == i).drop("b") for i in range(n)]


def test_second_writer_of_a_version_fails(spark):
    import pytest
    ws = new_workspace(spark, "two_writers")
    rows = spark.range(3).toDF("x")
    first = VersionedTable.create(spark, ws.folder("t"), rows.schema)
    second = VersionedTable(spark, ws.folder("t"))
    assert second.current_version() == 0
    staged = second.write_batch(spark.range(5).toDF("x"), 1)  # both have seen version 0 and write version 1
    first.insert(rows)
    with pytest.raises(Exception):
        second._commit(1, "INSERT", [staged], rows.schema, num_rows=5, rows_changed=5)
    assert VersionedTable(spark, ws.folder("t")).read().count() == 3
    assert second.insert(rows) == 2  # starting afterwards, it sees version 1
    assert VersionedTable(spark, ws.folder("t")).read().count() == 6


def _small(spark, name):
    ws = new_workspace(spark, name)
    rows = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (3, 1, None)], "k int, v int, t string")
    return VersionedTable.create_from(spark, ws.folder("t"), rows), rows


def test_a_commit_that_died_does_not_block_the_next(spark):
    table, rows = _small(spark, "dead")
    # What a job leaves that dies after creating its history folder: no row.
    jvm = spark._jvm.org.apache.hadoop.fs
    folder = jvm.Path(f"{table.history_path}/{1:012d}/_temporary/0")
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    assert table.insert(rows) == 1
    assert VersionedTable(spark, table.path).read().count() == 6


def test_an_open_reader_sees_newer_versions(spark):
    table, rows = _small(spark, "reader")
    reader = VersionedTable(spark, table.path)
    assert reader.read().count() == 3
    table.insert(rows)
    table.insert(rows)
    assert reader.read().count() == 9 and reader.current_version() == 2
    table.merge_latest(rows, ["k"], ["v"], label="later")
    assert reader.applied("later") and not reader.applied("never")


def test_delete_after_an_appended_merge_counts_the_rows(spark):
    table, _ = _small(spark, "mor_delete")
    table.merge_latest(spark.createDataFrame([(1, 5, "z"), (9, 1, "n")], "k int, v int, t string"), ["k"], ["v"], layout="append")
    table.delete(F.col("k") >= 3)
    assert table.history().first().rows_changed == 2
    assert sorted(r.k for r in table.read().collect()) == [1, 2]


def test_detail_describes_the_current_version(spark):
    table, rows = _small(spark, "detail")
    table.insert(rows.coalesce(1))
    row = table.detail().first()
    assert (row.format, row.version, row.num_rows, row.location) == ("parquet", 1, 6, table.path)
    assert row.num_files == len(table.read().inputFiles()) and row.size_bytes > 0
