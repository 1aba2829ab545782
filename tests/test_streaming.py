"""Streaming jobs on small appended tables built by the tests."""

from __future__ import annotations

from datetime import datetime


from sluice.operators.versioned import VersionedTable
from sluice.session import new_workspace
from sluice.sources.files import file_inventory
from sluice.streaming import jobs

SCHEMA = "k string, t timestamp, v double, b int"
FAST = "100 milliseconds"


def _t(s: str) -> datetime:
    return datetime.fromisoformat(s)


def _source(spark, ws, rows):
    table = ws.table("src")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.format("parquet").saveAsTable(table)
    return table


def _append(spark, table, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").format("parquet").saveAsTable(table)


def test_sessions_split_at_exactly_the_gap(spark):
    ws = new_workspace(spark, "st_sessions")
    table = _source(spark, ws, [("x", _t("2026-01-01 00:00:00"), 1.0, 0),
                                ("x", _t("2026-01-01 00:09:59.999999"), 1.0, 0)])
    target = ws.table("sessions")
    stream = jobs.stream_table_source(spark, table)
    q = jobs.stream_complete_sink(jobs.arrival_sessions(stream, "t", "k"), target, ws.folder("ck"), FAST)
    q.processAllAvailable()
    # The gap to the next row is exactly ten minutes: a new session. A late
    # row inside the first session arrives afterwards and joins it.
    _append(spark, table, [("x", _t("2026-01-01 00:19:59.999999"), 1.0, 1),
                           ("x", _t("2026-01-01 00:05:00"), 1.0, 1)])
    q.processAllAvailable()
    q.stop()
    spark.catalog.refreshTable(target)
    got = sorted((str(r.session_start), str(r.session_end), r.rows) for r in spark.table(target).collect())
    assert got == [("2026-01-01 00:00:00", "2026-01-01 00:19:59.999999", 3),
                   ("2026-01-01 00:19:59.999999", "2026-01-01 00:29:59.999999", 1)]


def test_windowed_counts_drop_rows_behind_the_watermark(spark):
    ws = new_workspace(spark, "st_windows")
    table = _source(spark, ws, [("a", _t("2026-01-01 10:30:00"), 1.0, 0)])
    log = ws.folder("updates")
    stream = jobs.stream_table_source(spark, table, max_files_per_trigger=1)
    q = jobs.stream_update_log(jobs.windowed_counts(stream, "t", ["k"]), log, ws.folder("ck"), FAST)
    q.processAllAvailable()
    _append(spark, table, [("a", _t("2026-01-01 14:10:00"), 1.0, 1)])  # watermark now 12:10
    q.processAllAvailable()
    # 11:59 is in window 11:00-12:00, closed by the 12:10 watermark: dropped.
    # 12:05 is in window 12:00-13:00, still open: kept.
    _append(spark, table, [("a", _t("2026-01-01 11:59:00"), 1.0, 2), ("a", _t("2026-01-01 12:05:00"), 1.0, 2)])
    q.processAllAvailable()
    q.stop()
    got = sorted((str(r.window_start), r.parts) for r in
                 jobs.read_update_log(spark, log, ["window_start", "window_end", "k"], ["parts"]).collect())
    assert got == [("2026-01-01 10:00:00", 1), ("2026-01-01 12:00:00", 1), ("2026-01-01 14:00:00", 1)]


def test_first_seen_emits_each_key_once_across_restarts(spark):
    ws = new_workspace(spark, "st_first")
    table = _source(spark, ws, [("a", _t("2026-01-01 00:00:00"), 1.0, 0)])
    out = ws.folder("first")

    def start():
        stream = jobs.stream_table_source(spark, table)
        return jobs.stream_file_sink(jobs.first_seen(stream, "k", "b"), out, ws.folder("ck"), FAST)

    q = start()
    q.processAllAvailable()
    _append(spark, table, [("a", _t("2026-01-01 01:00:00"), 2.0, 1), ("b", _t("2026-01-01 01:00:00"), 3.0, 2),
                           ("b", _t("2026-01-01 01:00:00"), 4.0, 1)])
    q.processAllAvailable()
    q.stop()
    _append(spark, table, [("b", _t("2026-01-01 02:00:00"), 5.0, 3), ("c", _t("2026-01-01 02:00:00"), 6.0, 3)])
    q = start()
    q.processAllAvailable()
    q.stop()
    got = sorted((r.k, r.b) for r in spark.read.parquet(out).collect())
    assert got == [("a", 0), ("b", 1), ("c", 3)]


def test_first_seen_takes_many_keys_at_a_time(spark):
    """Null keys count as one key. Spark remembers the keys; a Python call for each would be too slow for large tables."""
    ws = new_workspace(spark, "st_many")
    at = _t("2026-01-01 00:00:00")
    table = _source(spark, ws, [(k, at, float(b), b) for b in (2, 1, 3) for k in [None, *map(str, range(500))]])
    first = jobs.first_seen(jobs.stream_table_source(spark, table), "k", "b")
    out = ws.folder("first")
    jobs.stream_file_sink(first, out, ws.folder("ck"), None).awaitTermination()
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 501 and {r.k for r in rows} == {None, *map(str, range(500))}
    assert {(r.b, r.v) for r in rows} == {(1, 1.0)}
    assert "Deduplicate" in first._jdf.queryExecution().analyzed().toString()


def test_keyed_merge_is_replay_safe(spark):
    ws = new_workspace(spark, "st_merge")
    table = _source(spark, ws, [("a", _t("2026-01-01 00:00:00"), 1.0, 0)])
    target = VersionedTable.create(spark, ws.folder("latest"), spark.createDataFrame([], SCHEMA).schema)

    def start():
        return jobs.stream_keyed_merge(jobs.stream_table_source(spark, table), target, ["k"], ["t", "b", "v"],
                                       ws.folder("ck"), trigger=FAST, layout="append", compact_every=2)

    q = start()
    q.processAllAvailable()
    _append(spark, table, [("a", _t("2026-01-01 00:00:00"), 0.5, 0), ("b", _t("2026-01-01 03:00:00"), 2.0, 1)])
    q.processAllAvailable()
    q.stop()
    _append(spark, table, [("a", _t("2025-12-31 23:00:00"), 9.0, 2)])  # older: loses
    q = start()
    q.processAllAvailable()
    q.stop()
    got = sorted((r.k, r.v) for r in target.read().collect())
    assert got == [("a", 1.0), ("b", 2.0)]


def test_group_count_equals_batch_count(spark):
    ws = new_workspace(spark, "st_counts")
    table = _source(spark, ws, [("a", None, 1.0, 0), (None, None, 1.0, 0)])
    target = ws.table("counts")
    view, counts_view = f"{ws.database}_v", f"{ws.database}_c"
    jobs.stream_table_source(spark, table, view)
    counts = jobs.stream_group_count(spark, view, ["k"], counts_view)
    q = jobs.stream_complete_sink(counts, target, ws.folder("ck"), FAST)
    q.processAllAvailable()
    _append(spark, table, [("a", None, 1.0, 1), ("a ", None, 1.0, 1), (None, None, 2.0, 1)])
    q.processAllAvailable()
    q.stop()
    spark.catalog.refreshTable(target)
    got = sorted((r.k or "", r.total) for r in spark.table(target).collect())
    batch = sorted((r.k or "", r["count"]) for r in spark.table(table).groupBy("k").count().collect())
    assert got == batch == [("", 2), ("a", 2), ("a ", 1)]


def test_each_trigger_writes_only_the_changed_groups(spark):
    ws = new_workspace(spark, "st_brands")
    table = _source(spark, ws, [("a", None, 1.0, 0), ("b", None, 5.0, 0)])
    schema = "k string, parts bigint, min_price double, max_price double, avg_price double"
    target = VersionedTable.create(spark, ws.folder("stats"), spark.createDataFrame([], schema).schema)
    stats = jobs.brand_price_stats(jobs.stream_table_source(spark, table), "k", "v")
    q = jobs.stream_keyed_merge(stats, target, ["k"], ["parts"], ws.folder("ck"), "update", FAST, layout="append")
    q.processAllAvailable()
    _append(spark, table, [("a", None, 3.0, 1)])
    q.processAllAvailable()
    q.stop()
    assert [r.rows_changed for r in target.history().collect()] == [1, 2, 0]
    assert sorted(map(tuple, target.read().collect())) == [("a", 2, 1.0, 3.0, 2.0), ("b", 1, 5.0, 5.0, 5.0)]


def test_readers_always_find_a_full_result(spark):
    ws = new_workspace(spark, "st_readers")
    table = _source(spark, ws, [(str(k), None, 1.0, 0) for k in range(50)])
    target = ws.table("counts")
    counts = jobs.stream_table_source(spark, table).groupBy("k").count()
    q = jobs.stream_complete_sink(counts, target, ws.folder("ck"), FAST)
    q.processAllAvailable()
    seen = []
    for _ in range(5):
        _append(spark, table, [(str(k), None, 1.0, 0) for k in range(50)])
        while not seen or seen[-1] % 50 or q.status["isDataAvailable"] or q.status["isTriggerActive"]:
            rows = [r["count"] for r in spark.table(target).collect()]
            assert len(rows) == 50
            seen.append(sum(rows))
    q.processAllAvailable()
    q.stop()
    assert spark.table(target).agg({"count": "sum"}).first()[0] == 300
    assert seen == sorted(seen) and all(n % 50 == 0 for n in seen)
    kept = {r.path.split("/")[-2] for r in file_inventory(spark, f"{ws.folder('ck')}-results/*").collect()}
    assert len(kept) == 3
