"""Reading files taken in once, in runs of any size."""

from __future__ import annotations

from sluice.session import new_workspace
from sluice.streaming.intake import READING_FILE_SCHEMA, take_in_readings

# Invented deliveries: a line that comes again later, equal values from another file, and bad lines.
FILES = [
    [("1", "R1", "2020-01-01", "0.1", "5.5", "a", "x"), ("2", "R1", "2020-01-02", "0.7", None, "a", "x"), ("3", "R1", "2020-13-01", "0.5", "1", "a", "x")],
    [("4", "R1", "2020-01-01", "0.1", "5.5", "a", "y"), ("5", "R1", "2020-01-01", "0.10", "5.5", "b", "y"), ("6", "R2", "2021-05-05", "1.5", "1", "b", "y")],
    [("7", "R1", "2020-01-02", "0.7", None, "a", "z"), ("8", "R2", "2021-05-05", "1", None, "b", "z"), ("9", "R2", "2021-05-06", "much", "1", "b", "z")],
    [("10", "R2", "2021-05-06", "0.3", "2", "c", "z"), ("11", "R2", " 2021-05-07", "0.3", "2", "c", "z")],
]


def _reported(spark, runs: list[list[int]]):
    ws = new_workspace(spark, "intake_test")
    paths = ws.folder("landing"), ws.table("report"), ws.folder("bad"), ws.folder("checkpoint")
    for files in runs:
        for k in files:
            rows = spark.createDataFrame(FILES[k], READING_FILE_SCHEMA).coalesce(1)
            rows.write.option("header", True).option("ignoreLeadingWhiteSpace", False).csv(f"{paths[0]}/{k}")
        take_in_readings(spark, *paths)
    bad = {(r.reading_id, r.problem) for r in spark.read.parquet(paths[2]).collect()}
    assert spark.read.parquet(paths[2]).count() == len(bad)
    return sorted(map(tuple, spark.table(paths[1]).collect())), bad


def test_the_report_is_the_same_however_files_fall_into_runs(spark):
    whole, bad = _reported(spark, [[0, 1, 2, 3]])
    third = lambda x: round(x, 6)
    assert [(*r[:3], third(r[3]), r[4]) for r in whole] == [("R1", 2020, 3, third(0.3), 5.5), ("R2", 2021, 2, 0.65, 2.0)]
    assert bad == {("3", "bad_date"), ("6", "rate_out_of_range"), ("9", "bad_rate"), ("11", "bad_date")}
    assert _reported(spark, [[0], [1, 2], [], [3]]) == (whole, bad)
    assert _reported(spark, [[3, 1], [2, 0]]) == (whole, bad)
