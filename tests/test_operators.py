"""Source, sink and relational operators on small rows built by the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sluice.operators import relational as rel
from sluice.session import new_workspace
from sluice.sources import csv
from sluice.sources.files import file_inventory


def _write(folder: str, name: str, text: str) -> None:
    path = folder.replace("file:", "")
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write(text)


def test_read_lines_numbers_split_files(spark):
    ws = new_workspace(spark, "lines")
    folder = ws.folder("txt")
    _write(folder, "a.txt", "\n".join(f"a{i}" for i in range(1, 2001)) + "\n")
    _write(folder, "b.txt", "\n".join(f"b{i}" for i in range(1, 301)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        lines = csv.read_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 4
        rows = lines.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 2300
    assert all(r.line == f"{r.file_name[0]}{r.line_no}" for r in rows)


def test_csv_skip_rows_before_and_after_header(spark):
    ws = new_workspace(spark, "skip")
    before, after = ws.folder("before"), ws.folder("after")
    # Made-up deliveries with one junk line around the header.
    _write(before, "x.csv", "junk line\nk,v\n1,a\n2,\"b,c\"\n")
    _write(after, "x.csv", "k,v\n# note\n1,a\n2,\"b,c\"\n")
    for folder, kw in ((before, {"before_header": 1}), (after, {"after_header": 1})):
        got = sorted(tuple(r) for r in csv.csv_skip_rows(spark, folder, **kw).collect())
        assert got == [("1", "a"), ("2", "b,c")]
    quoted = ws.folder("quoted")
    _write(quoted, "x.csv", "junk\n\"debt, total\",\"the \"\"`note`\"\"\"\n\"1,5\",a\n")
    found = csv.csv_skip_rows(spark, quoted, before_header=1)
    assert found.columns == ["debt, total", 'the "`note`"'] and [tuple(r) for r in found.collect()] == [("1,5", "a")]


def test_typed_csv_binds_by_position_and_nulls_bad_values(spark):
    ws = new_workspace(spark, "typed")
    folder = ws.folder("d")
    _write(folder, "r.csv", "x,y,z\n2020-02-29,0.5,\n2020-02-30,abc,1.5\n 2020-01-01,,2\n")
    from sluice.plans.reservoir import READING_SCHEMA
    rows = csv.csv_scan_schema(spark, folder, READING_SCHEMA).collect()
    assert [str(r.reading_date) for r in rows] == ["2020-02-29", "None", "None"]
    assert rows[1].occupancy_rate is None and rows[1].reserved_water == 1.5


def test_relational_operators(spark):
    df = spark.createDataFrame(
        [Row(k="b", d="2021-03-04", v=1.0), Row(k=None, d="2020-01-01", v=None), Row(k="a", d="2021-05-06", v=3.0),
         Row(k="a", d="2020-07-08", v=5.0)],
        "k string, d string, v double",
    ).withColumn("d", F.to_date("d"))
    assert [r.k for r in rel.order_by(df, ["k"]).collect()][:1] == [None]
    avg = {r.k: r["avg(v)"] for r in rel.group_avg(df, ["k"], ["v"]).collect()}
    assert avg == {"a": 4.0, "b": 1.0, None: None}
    by_year = rel.group_avg_by_alias(df, "year", F.year("d"), {"v": "avg_v"})
    assert {r.year: r.avg_v for r in by_year.collect()} == {2021: 2.0, 2020: 5.0}
    assert rel.group_count(df, ["k"]).where("k = 'a'").collect()[0].total == 2
    assert rel.filter_like(df, "k", "a%").count() == 2
    assert rel.filter_equals(df, "k", "b").count() == 1
    assert rel.limit_rows(df, 1, [F.desc("v")]).collect()[0].v == 5.0
    from sluice.functions import extract_year, format_date, scale_column
    row = df.select(format_date("d").alias("y"), extract_year("d").alias("i"), scale_column("v", 2).alias("s")).first()
    assert (row.y, row.i, row.s) == ("2021", 2021, 2.0)


def test_file_inventory_skips_hidden_and_empty(spark):
    ws = new_workspace(spark, "inventory")
    folder = ws.folder("f")
    _write(folder, "a.csv", "x\n1\n")
    _write(folder, "_SUCCESS", "")
    _write(folder, ".hidden.csv", "x\n")
    _write(folder, "empty.csv", "")
    names = [r.name for r in file_inventory(spark, folder).collect()]
    assert names == ["a.csv"]
