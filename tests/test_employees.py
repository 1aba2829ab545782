"""Employee jobs against DuckDB, plus versioned-table and merge laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice.operators.versioned import VersionedTable, VersionNotFound
from sluice.plans import employees as emp
from sluice.session import new_workspace
from tests.oracle import assert_matches_sql

CASES = [
    (emp.employee_name_like_filter, emp.EMPLOYEE_NAME_LIKE_FILTER_SQL),
    (emp.employee_salary_by_department, emp.EMPLOYEE_SALARY_BY_DEPARTMENT_SQL),
    (emp.employee_insert_cast, emp.EMPLOYEE_INSERT_CAST_SQL),
    (emp.employee_quarantine_bad_rows, emp.EMPLOYEE_QUARANTINE_BAD_ROWS_SQL),
    (emp.employee_salary_update, emp.EMPLOYEE_SALARY_UPDATE_SQL),
    (emp.employee_delete_where, emp.EMPLOYEE_DELETE_WHERE_SQL),
    (emp.employee_time_travel, emp.EMPLOYEE_TIME_TRAVEL_SQL),
    (emp.employee_restore_version, emp.EMPLOYEE_RESTORE_VERSION_SQL),
    (emp.employee_table_history, emp.EMPLOYEE_TABLE_HISTORY_SQL),
    (emp.employee_table_lifecycle, emp.EMPLOYEE_TABLE_LIFECYCLE_SQL),
    (emp.employee_cdc_merge, emp.EMPLOYEE_CDC_MERGE_SQL),
    (emp.employee_org_hierarchy, emp.EMPLOYEE_ORG_HIERARCHY_SQL),
    (emp.employee_team_salary_rollup, emp.EMPLOYEE_TEAM_SALARY_ROLLUP_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, query, sql):
    assert_matches_sql(query(spark, sf_dir), sql, sf_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_duckdb(spark, odd_dir, query, sql):
    odd = odd_dir
    assert_matches_sql(query(spark, odd), sql, odd)


def test_unknown_version_is_an_error(spark, small_dir):
    table = emp.employees_table(spark, small_dir)
    with pytest.raises(VersionNotFound):
        table.read(7)
    assert sorted(table.read(1).collect()) == sorted(table.read_spec("x@v1").collect())


def test_old_versions_never_change(spark, small_dir):
    table = emp.employees_table(spark, small_dir)
    before = sorted(table.read(1).collect())
    emp.double_d_salaries(table)
    table.delete()
    table.restore(2)
    table.compact(2)
    assert sorted(table.read(1).collect()) == before
    assert sorted(table.read(4).collect()) == sorted(table.read(2).collect())
    assert sorted(table.read(5).collect()) == sorted(table.read(2).collect())
    ops = [r.operation for r in table.history().collect()]
    assert ops == ["OPTIMIZE", "RESTORE", "DELETE", "UPDATE", "INSERT", "CREATE"]


def test_delete_keeps_schema_and_null_predicates(spark):
    ws = new_workspace(spark, "deltest")
    t = VersionedTable.create(spark, ws.folder("t"), emp.EMPLOYEE_SCHEMA)
    # Made-up raw rows for the test.
    raw = spark.createDataFrame(
        [(1, "Dan", "A", "DA", 5551234, "2020-02-30", "J", 100, 0, 1),
         (2, " Dee", "B", "DB", None, "2020-02-28", "J", None, 1, 1),
         (3, "dora", "C", "DC", 7, "NULL", "J", 5000, 1, 2)],
        "employee_id bigint, first_name string, last_name string, email string, phone_number bigint,"
        " hire_date string, job_id string, salary bigint, manager_id bigint, department_id int")
    t.insert(raw)
    rows = {r.employee_id: r for r in t.read().collect()}
    assert rows[1].hire_date is None and rows[1].phone_number == "5551234"
    assert str(rows[2].hire_date) == "2020-02-28"
    v = t.delete(F.col("salary") < 3000)
    assert sorted(r.employee_id for r in t.read(v).collect()) == [2, 3]
    v = t.delete(F.col("salary") > 0)
    assert [r.employee_id for r in t.read(v).collect()] == [2]
    v = t.delete()
    assert t.read(v).count() == 0 and t.read(v).schema == emp.EMPLOYEE_SCHEMA
    assert t.detail().collect()[0].num_files >= 1


def test_cdc_merge_is_idempotent_and_split_free(spark, small_dir):
    from sluice.operators import merge
    from sluice.session import read_table
    raw = read_table(spark, small_dir, "employees")
    updates = emp.typed_changes(read_table(spark, small_dir, "employee_updates"))
    start = merge.as_change_state(emp.start_rows(raw))
    changes = merge.changes_as_state(updates, emp.COLUMNS)
    once = merge.apply_changes(start, changes, "employee_id")
    twice = merge.apply_changes(once, changes, "employee_id")
    split = start
    ids = sorted(r[0] for r in updates.select("change_id").collect())
    cut = ids[len(ids) // 2]
    split = merge.apply_changes(split, changes.where(F.col("_change_id") >= cut), "employee_id")
    split = merge.apply_changes(split, changes.where(F.col("_change_id") < cut), "employee_id")
    a = sorted(merge.visible(once).collect())
    assert a == sorted(merge.visible(twice).collect())
    assert a == sorted(merge.visible(split).collect())


def _scd2_brute_force(raw_rows, change_rows):
    """Apply changes one at a time, per employee, in (changed_at, change_id) order."""
    cols = [c for c in emp.COLUMNS if c != "employee_id"]
    hist = {}
    for r in raw_rows:
        hist.setdefault(r.employee_id, [[tuple(r[c] for c in cols), None, None]])
    for ch in sorted(change_rows, key=lambda c: (c.changed_at, c.change_id)):
        versions = hist.setdefault(ch.employee_id, [])
        open_row = versions[-1] if versions and versions[-1][2] is None else None
        if ch.change_type == "delete":
            if open_row is not None:
                open_row[2] = ch.changed_at
            continue
        image = tuple(ch[c] for c in cols)
        if open_row is not None and open_row[0] == image:
            continue
        if open_row is not None:
            open_row[2] = ch.changed_at
        versions.append([image, ch.changed_at, None])
    out = []
    for eid, versions in hist.items():
        for i, (image, vf, vt) in enumerate(versions, start=1):
            out.append((eid, i, *image, vf, vt, vt is None))
    return sorted(out, key=lambda t: (t[0], t[1]))


def test_scd2_matches_brute_force(spark, small_dir):
    from sluice.session import read_table
    out = emp.employee_scd2_history(spark, small_dir)
    raw = emp.start_rows(read_table(spark, small_dir, "employees")).collect()
    changes = emp.typed_changes(read_table(spark, small_dir, "employee_updates")).collect()
    expected = _scd2_brute_force(raw, changes)
    got = sorted((tuple(r) for r in out.collect()), key=lambda t: (t[0], t[1]))
    assert len(got) == len(expected)
    assert got == expected
    current = out.groupBy("employee_id").agg(F.sum(F.col("is_current").cast("int")).alias("c"))
    assert current.where("c > 1").count() == 0


def test_hierarchy_breaks_and_cycles(spark):
    edges = spark.createDataFrame(
        [(1, 0), (2, 1), (3, 2), (4, 99), (5, 4), (6, 7), (7, 6), (8, 6)],
        "employee_id bigint, manager_id bigint")
    from sluice.operators.hierarchy import resolve_chains
    got = {r.node: (r.top, r.depth, r.ends) for r in resolve_chains(edges).collect()}
    assert got[1] == (1, 0, "root") and got[3] == (1, 2, "root")
    assert got[4][2] == "broken" and got[5][2] == "broken"
    assert got[6][2] == got[7][2] == got[8][2] == "cycle"


def _rollup_brute_force(rows):
    """Walk up from every employee, stopping before a repeat, 0 or a missing manager."""
    manager = {e: m for e, m, _ in rows}
    salary = {e: s for e, _, s in rows}
    below = {e: set() for e in manager}
    for b in manager:
        seen, cur = {b}, manager[b]
        while cur != 0 and cur in manager and cur not in seen:
            below[cur].add(b)
            seen.add(cur)
            cur = manager[cur]
    out = {}
    for a in manager:
        team = [salary[x] for x in below[a] | {a} if salary[x] is not None]
        direct = sum(1 for x in manager if manager[x] == a)
        out[a] = (direct, len(below[a]), float(sum(team)) if team else None)
    return out


def test_rollup_with_cycles_and_breaks(spark):
    from sluice.operators.hierarchy import resolve_chains, subtree_rollup
    # Made-up reporting lines: a tree, a broken chain, and two cycles with
    # employees hanging below them.
    rows = [(1, 0, 10.0), (2, 1, 5.0), (3, 2, None), (4, 99, 7.0), (5, 4, 1.0),
            (6, 7, 2.0), (7, 8, 3.0), (8, 6, None), (9, 6, 4.0), (10, 9, 6.0),
            (11, 12, 1.0), (12, 11, 1.0), (13, 11, None)]
    edges = spark.createDataFrame([(e, m) for e, m, _ in rows], "employee_id bigint, manager_id bigint")
    values = spark.createDataFrame([(e, s) for e, _, s in rows], "node bigint, salary double")
    got = {r.node: (r.direct_reports, r.all_reports, r.team_sum)
           for r in subtree_rollup(resolve_chains(edges), values, "salary").collect()}
    assert got == _rollup_brute_force(rows)


def test_scd2_merge_of_bucketed_tables_shuffles_only_the_batch(spark, small_dir):
    from sluice.operators import merge
    from sluice.session import read_table, save_in_buckets
    ws = new_workspace(spark, "scd2_buckets")
    stored = lambda rows, name: save_in_buckets(rows, ws.table(name), "employee_id", 3)
    updates = emp.typed_changes(read_table(spark, small_dir, "employee_updates"))
    start = stored(emp.start_rows(read_table(spark, small_dir, "employees")), "start")
    history = stored(merge.scd2_history(start, updates.limit(0), "employee_id", emp.COLUMNS), "history")
    merged, log = merge.merge_scd2_batch(
        history, updates.limit(0), stored(updates, "batch"), start, "employee_id", emp.COLUMNS,
        extend_log=lambda new: stored(new, "log"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    expected = merge.scd2_history(start, updates, "employee_id", emp.COLUMNS)
    assert sorted(map(str, merged.collect())) == sorted(map(str, expected.collect()))


def test_scd2_merge_again_adds_nothing_with_null_and_repeated_ids(spark):
    from sluice.operators import merge
    # Made-up rows for the test.
    start = spark.createDataFrame([(1, "a"), (None, "n")], "k long, v string")
    batch = spark.createDataFrame(
        [(1, "b", 10, "update", 1), (1, "b", 10, "update", 1), (2, "c", None, "insert", 2), (None, "x", 11, "insert", 3)],
        "k long, v string, change_id long, change_type string, at int",
    ).select("k", "v", "change_id", "change_type", F.timestamp_seconds("at").alias("changed_at"))
    history = merge.scd2_history(start, batch.limit(0), "k", ["k", "v"])
    once, log = merge.merge_scd2_batch(history, batch.limit(0), batch, start, "k", ["k", "v"])
    again, log_again = merge.merge_scd2_batch(once, log, batch, start, "k", ["k", "v"])
    rows = [(r.k, r.version, r.v, r.is_current) for r in once.collect()]
    assert sorted(rows, key=str) == [(1, 1, "a", False), (1, 2, "b", True), (2, 1, "c", True), (None, 1, "n", True)]
    assert sorted(map(str, again.collect())) == sorted(map(str, once.collect()))
    assert log.count() == log_again.count() == 3


def test_department_headcounts_match_replay(spark, small_dir):
    """Count each department's open versions at the end of every day."""
    out = emp.employee_department_headcount_history(spark, small_dir).collect()
    hist = emp.employee_scd2_history(spark, small_dir).collect()
    days = sorted({r.day for r in out if r.day is not None})
    for r in out:
        def open_at(v):
            opened = v.valid_from is None or (r.day is not None and v.valid_from.date() <= r.day)
            closed = v.valid_to is not None and r.day is not None and v.valid_to.date() <= r.day
            return opened and not closed
        expected = sum(1 for v in hist if v.department_id == r.department_id and open_at(v))
        assert r.headcount == expected, (r, expected)
    assert days == sorted(days)


def test_delete_plus_deleted_rows_is_version_one(spark, sf_dir):
    table = emp.employees_table(spark, sf_dir)
    v2 = table.delete(F.col("salary") < 3000)
    deleted = table.read(1).where(F.col("salary") < 3000)
    rebuilt = table.read(v2).unionByName(deleted)
    assert rebuilt.exceptAll(table.read(1)).count() == 0
    assert table.read(1).exceptAll(rebuilt).count() == 0


def test_roots_cover_every_employee_reaching_them(spark, sf_dir):
    rollup = emp.employee_team_salary_rollup(spark, sf_dir)
    chains = emp.employee_org_hierarchy(spark, sf_dir)
    roots = chains.where("manager_id = 0").select("employee_id")
    covered = rollup.join(roots, "employee_id").agg(F.sum(F.col("all_reports") + 1)).first()[0]
    assert covered == chains.where(F.col("level").isNotNull()).count()


def test_null_parent_breaks_the_chain(spark):
    from sluice.operators.hierarchy import resolve_chains
    edges = spark.createDataFrame([(1, None), (2, 1)], "employee_id int, manager_id int")
    assert {r.node: (r.top, r.depth, r.ends) for r in resolve_chains(edges).collect()} == {
        1: (1, 0, "broken"), 2: (1, 1, "broken"),
    }


def test_a_thousand_levels_take_a_round_for_each_doubling(spark, monkeypatch):
    from sluice.operators import hierarchy
    rounds, save = [], hierarchy.saved
    monkeypatch.setattr(hierarchy, "saved", lambda df, name: rounds.append(name) or save(df, name))
    edges = spark.range(1, 1_001).select(F.col("id").alias("employee_id"), (F.col("id") - 1).alias("manager_id"))
    values = edges.select(F.col("employee_id").alias("node"), F.lit(2.0).alias("salary"))
    got = {r.node: (r.direct_reports, r.all_reports, r.team_sum) for r in hierarchy.subtree_rollup(hierarchy.resolve_chains(edges), values, "salary").collect()}
    assert got == {k: (int(k < 1_000), 1_000 - k, 2.0 * (1_001 - k)) for k in range(1, 1_001)}
    assert len(rounds) == 1 + 10
