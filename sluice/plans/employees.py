"""Employee jobs: typed loads, quarantine, a versioned table and its
history, change-feed merges and the management hierarchy.

The raw ``employees`` rows carry values the way an ``INSERT ... VALUES``
list gives them: phone numbers and salaries as integers and hire dates as
text. Loading binds them by position to the typed schema below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sluice.functions.dates import strict_date
from sluice.functions.casting import cast_to_schema, cast_value
from sluice.operators import merge
from sluice.operators.hierarchy import ROOT, resolve_chains, subtree_rollup
from sluice.operators.relational import filter_like, order_by
from sluice.operators.versioned import VersionedTable
from sluice.session import Workspace, new_workspace, read_table, save_in_buckets, use_utc
from sluice.sources.tables import create_table

EMPLOYEE_SCHEMA = StructType(
    [
        StructField("employee_id", LongType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("email", StringType()),
        StructField("phone_number", StringType()),
        StructField("hire_date", DateType()),
        StructField("job_id", StringType()),
        StructField("salary", DoubleType()),
        StructField("manager_id", LongType()),
        StructField("department_id", IntegerType()),
    ]
)
COLUMNS = EMPLOYEE_SCHEMA.fieldNames()
RAW_COLUMNS = COLUMNS  # the raw rows hold the same columns in the same order

# The typed rows in SQL, shared by the SQL statements of the results below.
TYPED_SQL = """
SELECT employee_id, first_name, last_name, email, CAST(phone_number AS VARCHAR) AS phone_number,
       CASE WHEN regexp_matches(hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
            THEN TRY_CAST(hire_date AS DATE) END AS hire_date,
       job_id, CAST(salary AS DOUBLE) AS salary, manager_id, department_id
"""
D_SALARY_SQL = "CASE WHEN first_name LIKE 'D%' THEN salary * 2 ELSE salary END"


def _employees(spark: SparkSession, source_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, source_dir, "employees")


def typed(raw: DataFrame) -> DataFrame:
    """Raw employee rows bound by position to the typed schema."""
    return cast_to_schema(raw.select(*RAW_COLUMNS), EMPLOYEE_SCHEMA)


EMPLOYEE_NAME_LIKE_FILTER_SQL = """
SELECT employee_id AS id, first_name AS name, department_id AS department
FROM employees WHERE first_name LIKE 'D%'
"""


def employee_name_like_filter(spark: SparkSession, source_dir: str, pattern: str = "D%") -> DataFrame:
    """Employees whose first name matches a case-sensitive LIKE pattern."""
    emp = _employees(spark, source_dir)
    return filter_like(emp, "first_name", pattern).select(
        F.col("employee_id").alias("id"), F.col("first_name").alias("name"),
        F.col("department_id").alias("department"),
    )


EMPLOYEE_SALARY_BY_DEPARTMENT_SQL = """
SELECT department_id, count(*) AS headcount, avg(CAST(salary AS DOUBLE)) AS avg_salary,
       CAST(min(salary) AS DOUBLE) AS min_salary, CAST(max(salary) AS DOUBLE) AS max_salary
FROM (SELECT DISTINCT * FROM employees) GROUP BY department_id ORDER BY department_id
"""


def employee_salary_by_department(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headcount and salary statistics per department over distinct rows."""
    emp = _employees(spark, source_dir).distinct()
    salary = F.col("salary").cast("double")
    stats = emp.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("headcount"), F.avg(salary).alias("avg_salary"),
        F.min(salary).alias("min_salary"), F.max(salary).alias("max_salary"),
    )
    return order_by(stats, ["department_id"])


EMPLOYEE_INSERT_CAST_SQL = TYPED_SQL + "FROM employees"


def bad_hire_dates(raw: DataFrame) -> DataFrame:
    """Distinct (employee_id, raw hire_date) whose date text is unreadable."""
    return (
        raw.where(F.col("hire_date").isNotNull() & strict_date("hire_date").isNull())
        .select("employee_id", "hire_date")
        .distinct()
    )


def employee_insert_cast(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Insert raw rows into a typed table by position; bad dates become
    null there and their raw text goes to a quarantine table."""
    raw = _employees(spark, source_dir)
    ws = workspace or new_workspace(spark, "employee_load")
    target, quarantine = ws.table("employees"), ws.table("employees_bad_hire_date")
    create_table(spark, target, EMPLOYEE_SCHEMA)
    typed(raw).write.insertInto(target)
    bad_hire_dates(raw).write.mode("overwrite").format("parquet").saveAsTable(quarantine)
    return spark.table(target)


EMPLOYEE_QUARANTINE_BAD_ROWS_SQL = """
WITH e AS (SELECT DISTINCT * FROM employees),
ids AS (SELECT DISTINCT employee_id FROM employees)
SELECT employee_id, 'bad_hire_date' AS reason FROM e
 WHERE hire_date IS NOT NULL AND NOT (regexp_matches(hire_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       AND TRY_CAST(hire_date AS DATE) IS NOT NULL)
UNION SELECT employee_id, 'missing_hire_date' FROM e WHERE hire_date IS NULL
UNION SELECT employee_id, 'missing_salary' FROM e WHERE salary IS NULL
UNION SELECT employee_id, 'unknown_manager' FROM e
 WHERE manager_id <> 0 AND manager_id NOT IN (SELECT employee_id FROM ids)
"""


def validate_employees(raw: DataFrame) -> DataFrame:
    """Distinct raw rows with ``reasons``: every check each row fails."""
    rows = raw.distinct()
    ids = raw.select(F.col("employee_id").alias("known_manager")).distinct()
    checked = rows.join(ids, rows["manager_id"] == ids["known_manager"], "left")
    reasons = F.array(
        F.when(F.col("hire_date").isNotNull() & strict_date("hire_date").isNull(), F.lit("bad_hire_date")),
        F.when(F.col("hire_date").isNull(), F.lit("missing_hire_date")),
        F.when(F.col("salary").isNull(), F.lit("missing_salary")),
        F.when((F.col("manager_id") != 0) & F.col("known_manager").isNull(), F.lit("unknown_manager")),
    )
    return checked.select(*RAW_COLUMNS, F.filter(reasons, lambda r: r.isNotNull()).alias("reasons"))


def employee_quarantine_bad_rows(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Split rows into a clean typed table and a quarantine of
    (employee_id, reason) rows; return the quarantine."""
    raw = _employees(spark, source_dir)
    ws = workspace or new_workspace(spark, "employee_checks")
    checked = validate_employees(raw).checkpoint()
    clean, quarantine = ws.table("employees_clean"), ws.table("employees_quarantine")
    typed(checked.where(F.size("reasons") == 0)).write.mode("overwrite").format("parquet").saveAsTable(clean)
    (
        checked.where(F.size("reasons") > 0)
        .select("employee_id", F.explode("reasons").alias("reason"))
        .distinct()
        .write.mode("overwrite").format("parquet").saveAsTable(quarantine)
    )
    return spark.table(quarantine)


# ----------------------------------------------------------- versioned table
def employees_table(spark: SparkSession, source_dir: str, workspace: Workspace | None = None
                    ) -> VersionedTable:
    """A new versioned employees table: version 0 created empty, version 1
    holding every raw row, repeats included, cast to the typed schema."""
    raw = _employees(spark, source_dir)
    ws = workspace or new_workspace(spark, "employees_versions")
    table = VersionedTable.create(spark, ws.folder("employees"), EMPLOYEE_SCHEMA)
    table.insert(raw.select(*RAW_COLUMNS))
    return table


def double_d_salaries(table: VersionedTable) -> int:
    """Double the salary where first_name starts with upper-case D."""
    return table.update({"salary": F.col("salary") * 2}, F.col("first_name").like("D%"))


EMPLOYEE_SALARY_UPDATE_SQL = f"""
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id,
       {D_SALARY_SQL} AS salary, manager_id, department_id
FROM ({TYPED_SQL} FROM employees)
"""


def employee_salary_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version 2 of the table: D names with doubled salary."""
    table = employees_table(spark, source_dir)
    version = double_d_salaries(table)
    return table.read(version)


EMPLOYEE_DELETE_WHERE_SQL = f"""
SELECT * FROM ({TYPED_SQL} FROM employees) WHERE NOT coalesce(salary < 3000, false)
"""


def employee_delete_where(spark: SparkSession, source_dir: str, threshold: float = 3000.0) -> DataFrame:
    """Version 2: rows with salary below the threshold deleted; rows with
    a null salary have a null predicate and stay."""
    table = employees_table(spark, source_dir)
    version = table.delete(F.col("salary") < F.lit(threshold))
    return table.read(version)


EMPLOYEE_TIME_TRAVEL_SQL = TYPED_SQL + "FROM employees"


def employee_time_travel(spark: SparkSession, source_dir: str) -> DataFrame:
    """After an update and a full delete, read version 1 back by its
    ``@v1`` suffix; ``table.read(1)`` names the same snapshot."""
    table = employees_table(spark, source_dir)
    double_d_salaries(table)
    table.delete()
    return table.read_spec(f"{table.path}@v1")


EMPLOYEE_RESTORE_VERSION_SQL = EMPLOYEE_SALARY_UPDATE_SQL


def employee_restore_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore version 2 after a full delete; the restore is version 4."""
    table = employees_table(spark, source_dir)
    updated = double_d_salaries(table)
    table.delete()
    table.restore(updated)
    return table.read()


EMPLOYEE_TABLE_HISTORY_SQL = f"""
WITH t AS (SELECT {D_SALARY_SQL} AS s FROM employees),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE s IS NULL OR s >= 3000) AS k FROM t)
SELECT CAST(v AS BIGINT) AS version, op AS operation, CAST(r AS BIGINT) AS restored_version,
       CAST(rows AS BIGINT) AS num_rows
FROM (SELECT 6 AS v, 'OPTIMIZE' AS op, NULL AS r, k AS rows FROM c
      UNION ALL SELECT 5, 'RESTORE', 3, k FROM c
      UNION ALL SELECT 4, 'DELETE', NULL, 0 FROM c
      UNION ALL SELECT 3, 'DELETE', NULL, k FROM c
      UNION ALL SELECT 2, 'UPDATE', NULL, n FROM c
      UNION ALL SELECT 1, 'INSERT', NULL, n FROM c
      UNION ALL SELECT 0, 'CREATE', NULL, 0 FROM c)
ORDER BY version DESC
"""


def employee_table_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every operation on the table, newest first."""
    table = employees_table(spark, source_dir)
    double_d_salaries(table)
    table.delete(F.col("salary") < 3000)
    deleted_some = table.current_version()
    table.delete()
    table.restore(deleted_some)
    table.cluster(["employee_id"], num_files=4)
    return table.history().select("version", "operation", "restored_version", "num_rows")


def employee_table_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row summary of the table after an insert and an update."""
    table = employees_table(spark, source_dir)
    double_d_salaries(table)
    return table.detail()


EMPLOYEE_TABLE_LIFECYCLE_SQL = f"""
WITH t AS (SELECT CAST(salary AS DOUBLE) AS s1, CAST({D_SALARY_SQL} AS DOUBLE) AS s2,
                  first_name LIKE 'D%' AS hit FROM employees),
c AS (SELECT count(*) AS n, sum(s1) AS t1, sum(s2) AS t2, count(*) FILTER (WHERE hit) AS u FROM t)
SELECT CAST(v AS BIGINT) AS version, op AS operation, CAST(rows AS BIGINT) AS num_rows,
       CAST(total AS DOUBLE) AS salary_total, CAST(changed AS BIGINT) AS rows_changed
FROM (SELECT 0 AS v, 'CREATE' AS op, 0 AS rows, NULL AS total, 0 AS changed FROM c
      UNION ALL SELECT 1, 'INSERT', n, t1, n FROM c
      UNION ALL SELECT 2, 'UPDATE', n, t2, u FROM c
      UNION ALL SELECT 3, 'DELETE', 0, NULL, n FROM c
      UNION ALL SELECT 4, 'RESTORE', n, t2, NULL FROM c
      UNION ALL SELECT 5, 'OPTIMIZE', n, t2, NULL FROM c)
"""


def employee_table_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create, insert, update, delete, restore and cluster, then read every
    version back by number: one row per version with its operation, rows,
    salary total and changed rows."""
    table = employees_table(spark, source_dir)
    updated = double_d_salaries(table)
    table.delete()
    table.restore(updated)
    last = table.cluster(["employee_id"], num_files=4)

    totals = None
    for v in range(last + 1):
        part = table.read(v).select(F.lit(v).cast("bigint").alias("version"), "salary")
        totals = part if totals is None else totals.unionByName(part)
    sums = totals.groupBy("version").agg(F.sum("salary").alias("salary_total"))
    return (
        table.history()
        .join(sums, "version", "left")
        .select("version", "operation", "num_rows", "salary_total", "rows_changed")
        .orderBy("version")
    )


# ------------------------------------------------------------ change feeds
def start_rows(raw: DataFrame) -> DataFrame:
    """Distinct typed employees: the state before any change."""
    return typed(raw).distinct()


def typed_changes(updates: DataFrame) -> DataFrame:
    """Change rows with their row image typed like the employees table."""
    return updates.select(
        *[cast_value(F.col(f.name), f.dataType).alias(f.name) for f in EMPLOYEE_SCHEMA.fields],
        "change_id", "change_type", "changed_at",
    )


EMPLOYEE_CDC_MERGE_SQL = f"""
WITH start AS (SELECT DISTINCT * FROM ({TYPED_SQL} FROM employees)),
ch AS ({TYPED_SQL}, changed_at, change_id, change_type FROM employee_updates),
u AS (SELECT *, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id,
             'start' AS change_type, 0 AS src FROM start
      UNION ALL SELECT *, 1 AS src FROM ch),
w AS (SELECT *, row_number() OVER (PARTITION BY employee_id
        ORDER BY src DESC, changed_at DESC, change_id DESC) AS rn FROM u)
SELECT employee_id, first_name, last_name, email, phone_number, hire_date, job_id, salary,
       manager_id, department_id
FROM w WHERE rn = 1 AND lower(change_type) <> 'delete'
"""


def employee_cdc_merge(
    spark: SparkSession, source_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Merge the change feed into the employees table as a new version.

    The stored state keeps each row's deciding change and tombstones for
    deletes, so merging the feed again, or in batches split by change_id,
    yields the same table.
    """
    state, version = _with_feed_merged(spark, source_dir, workspace or new_workspace(spark, "employee_cdc"))
    return merge.visible(state.read(version))


def _with_feed_merged(spark: SparkSession, source_dir: str, ws: Workspace) -> tuple[VersionedTable, int]:
    """The employees before the change feed as version 0, and the version after it."""
    raw = _employees(spark, source_dir)
    updates = read_table(spark, source_dir, "employee_updates")
    state = VersionedTable.create_from(spark, ws.folder("employees_state"), merge.as_change_state(start_rows(raw)))
    changes = merge.changes_as_state(typed_changes(updates), COLUMNS)
    merged = merge.apply_changes(state.read(), changes, "employee_id")
    return state, state.replace_with(merged, "MERGE", {"feed": "employee_updates"})


_DIFFERING_SQL = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in sorted(COLUMNS[1:]))
EMPLOYEE_VERSION_DIFF_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM ({TYPED_SQL} FROM employees)), b AS ({EMPLOYEE_CDC_MERGE_SQL}),
d AS (
  SELECT coalesce(a.employee_id, b.employee_id) AS employee_id,
         CASE WHEN a.employee_id IS NULL THEN 'inserted' WHEN b.employee_id IS NULL THEN 'deleted' ELSE 'updated' END AS change,
         list_filter([{_DIFFERING_SQL}], lambda c: c IS NOT NULL) AS differing,
         a.salary AS old_salary, b.salary AS new_salary
  FROM a FULL JOIN b ON a.employee_id = b.employee_id)
SELECT employee_id, change, CASE WHEN change = 'updated' THEN differing END AS changed_columns, old_salary, new_salary
FROM d WHERE change <> 'updated' OR len(differing) > 0
"""


def version_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows that two versions of a table don't share, matched by ``key``:
    ``key``, ``change`` (inserted, deleted or updated), ``changed_columns``
    (sorted, only for updates) and both rows as the structs ``old`` and ``new``."""
    rows = lambda df, name: df.select(key, F.struct(*df.columns).alias(name))
    both = rows(old, "old").join(rows(new, "new"), key, "full")
    differs = lambda c: F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
    changed = F.filter(F.array(*[differs(c) for c in sorted(old.columns) if c != key]), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.size(changed) > 0, "updated")
    return both.withColumn("change", change).where("change is not null").select(
        key, "change", F.when(F.col("change") == "updated", changed).alias("changed_columns"), "old", "new"
    )


def employee_version_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Who the change feed added, removed or changed, in which columns, with both salaries."""
    state, after = _with_feed_merged(spark, source_dir, new_workspace(spark, "employee_diff"))
    return version_diff(merge.visible(state.read(0)), merge.visible(state.read(after)), "employee_id").select(
        "employee_id", "change", "changed_columns",
        F.col("old.salary").alias("old_salary"), F.col("new.salary").alias("new_salary"),
    )


# Rows of employees and changes in one bucket of the tables that history merges
# read. There are at least as many buckets as cores.
ROWS_PER_BUCKET = 250_000


def employee_scd2_history(
    spark: SparkSession, source_dir: str, batches: int = 4, workspace: Workspace | None = None
) -> DataFrame:
    """Type-2 history built by merging the change feed batch by batch.

    The feed is split into ``batches`` ranges of change_id, in arrival
    order; each merge rebuilds only the employees the batch touches. Start
    rows, changes and history are stored in buckets of employee_id, so that
    merging them needs no further shuffle.
    """
    raw = _employees(spark, source_dir)
    updates = typed_changes(read_table(spark, source_dir, "employee_updates"))
    ws = workspace or new_workspace(spark, "employee_scd2")
    steps = new_workspace(spark, "employee_scd2_steps")
    changes, lo, hi = updates.agg(F.count(F.lit(1)), F.min("change_id"), F.max("change_id")).first()
    buckets = max(spark.sparkContext.defaultParallelism, (raw.count() + changes) // ROWS_PER_BUCKET + 1)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        return save_in_buckets(rows, steps.table(name), "employee_id", buckets)

    start = stored(start_rows(raw), "start_rows")
    history = merge.scd2_history(start, updates.limit(0), "employee_id", COLUMNS)
    log = updates.limit(0)
    if lo is not None:
        step = (hi - lo) // batches + 1
        for b in range(batches):
            batch = updates.where(
                (F.col("change_id") >= lo + b * step) & (F.col("change_id") < lo + (b + 1) * step)
            )
            history, log = merge.merge_scd2_batch(
                stored(history, f"history_{b}"), log, stored(batch, f"batch_{b}"), start, "employee_id", COLUMNS,
                extend_log=lambda new: stored(new, "applied_changes"),
            )
    target = ws.table("employees_history")
    history.write.mode("overwrite").format("parquet").saveAsTable(target)
    return spark.table(target)


# ---------------------------------------------------------------- hierarchy
EMPLOYEE_ORG_HIERARCHY_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id FROM employees),
walk(start_id, cur, steps) AS (
  SELECT employee_id, employee_id, 0 FROM e
  UNION ALL
  SELECT w.start_id, e.manager_id, w.steps + 1 FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE e.manager_id <> 0 AND w.steps < (SELECT count(*) FROM e)),
ends AS (SELECT w.start_id, w.cur, w.steps FROM walk w JOIN e ON e.employee_id = w.cur
         WHERE e.manager_id = 0)
SELECT e.employee_id, e.manager_id, CAST(ends.steps AS INTEGER) AS level,
       ends.cur AS top_manager_id
FROM e LEFT JOIN ends ON ends.start_id = e.employee_id
"""


def employee_org_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Level below the top and top manager of every employee; null when
    the chain breaks at a missing manager or loops."""
    edges = _employees(spark, source_dir).select("employee_id", "manager_id").distinct()
    chains = resolve_chains(edges)
    reached = F.col("ends") == ROOT
    return chains.select(
        F.col("node").alias("employee_id"), F.col("parent").alias("manager_id"),
        F.when(reached, F.col("depth")).cast("int").alias("level"),
        F.when(reached, F.col("top")).cast("bigint").alias("top_manager_id"),
    )


EMPLOYEE_TEAM_SALARY_ROLLUP_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT employee_id, manager_id, salary FROM employees),
walk(start_id, cur, steps) AS (
  SELECT employee_id, employee_id, 0 FROM e
  UNION ALL
  SELECT w.start_id, e.manager_id, w.steps + 1 FROM walk w JOIN e ON e.employee_id = w.cur
  WHERE e.manager_id <> 0 AND w.steps < (SELECT count(*) FROM e)),
below AS (SELECT DISTINCT w.start_id AS b, w.cur AS a FROM walk w
          WHERE w.steps >= 1 AND w.cur <> w.start_id AND w.cur IN (SELECT employee_id FROM e)),
agg AS (SELECT below.a, count(*) AS n, sum(e.salary) AS s
        FROM below JOIN e ON e.employee_id = below.b GROUP BY below.a),
direct AS (SELECT manager_id, count(*) AS d FROM e GROUP BY manager_id)
SELECT e.employee_id, coalesce(direct.d, 0) AS direct_reports, coalesce(agg.n, 0) AS all_reports,
       CASE WHEN e.salary IS NULL AND agg.s IS NULL THEN NULL
            ELSE CAST(coalesce(e.salary, 0) + coalesce(agg.s, 0) AS DOUBLE) END AS team_salary
FROM e LEFT JOIN agg ON agg.a = e.employee_id LEFT JOIN direct ON direct.manager_id = e.employee_id
"""


def employee_team_salary_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct and indirect report counts and total team salary per employee."""
    rows = _employees(spark, source_dir).select("employee_id", "manager_id", "salary").distinct()
    chains = resolve_chains(rows.select("employee_id", "manager_id"))
    values = rows.select(F.col("employee_id").alias("node"), "salary")
    rolled = subtree_rollup(chains, values, "salary")
    return rolled.select(
        F.col("node").alias("employee_id"), "direct_reports", "all_reports",
        F.col("team_sum").alias("team_salary"),
    )


def department_headcounts(history: DataFrame) -> DataFrame:
    """Headcount per department after each day on which it changes.

    Every history version adds one to its department on the day it opens
    and removes one on the day it closes; start rows open before any day
    (``day`` null). Deltas are summed per (department, day) first, so the
    running sum per department runs over one row per changed day.
    """
    opens = history.select(
        "department_id", F.to_date("valid_from").alias("day"), F.lit(1).alias("delta")
    )
    closes = history.where(F.col("valid_to").isNotNull()).select(
        "department_id", F.to_date("valid_to").alias("day"), F.lit(-1).alias("delta")
    )
    daily = opens.unionByName(closes).groupBy("department_id", "day").agg(
        F.sum("delta").alias("change")
    )
    running = Window.partitionBy("department_id").orderBy(F.col("day").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "department_id", "day", F.col("change").cast("bigint").alias("change"),
        F.sum("change").over(running).cast("bigint").alias("headcount"),
    )


def employee_department_headcount_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Department headcounts before the change feed (day null) and after
    every day of it on which a department gained or lost employees."""
    return department_headcounts(employee_scd2_history(spark, source_dir))
