"""Versioned Parquet tables: numbered snapshots, time travel and restore.

A versioned table is a folder of write-once Parquet *batches* plus a
small Parquet *history* with one row per operation. A version is the list
of batches it reads:

* create writes an empty batch as version 0;
* insert writes only the new rows and adds that batch to the list;
* update, delete, merge, compact and cluster write one batch that
  replaces the list (each rewrites the table, so cost follows table size);
* a merge-on-read merge writes only its batch, reduced to one row per key,
  and marks the version so that reads collapse to the latest row per key;
  compact folds such batches back into one;
* restore writes no data and repeats an earlier list under a new number.

Data is always written before its history row, so a job that dies midway
leaves the previous version current and its half-written batch unread.
Each history row is its own folder named by version number and created
only if absent, so two writers racing for one version number cannot both
succeed silently; the pattern still expects one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sluice.functions.casting import cast_to_schema
from sluice.operators.latest import latest_per_key

HISTORY_SCHEMA = StructType(
    [
        StructField("version", LongType(), False),
        StructField("committed_at", TimestampType(), False),
        StructField("operation", StringType(), False),
        StructField("parameters", MapType(StringType(), StringType()), True),
        StructField("batches", ArrayType(StringType()), False),
        StructField("num_rows", LongType(), True),
        StructField("rows_changed", LongType(), True),
        StructField("restored_version", LongType(), True),
        StructField("schema_json", StringType(), False),
    ]
)


def _collapse_params(entry: Row) -> dict[str, str]:
    """The merge-on-read marker of a version, to carry onto a version that
    extends its batch list."""
    params = entry.parameters or {}
    if params.get("collapse") != "true":
        return {}
    return {"collapse": "true", "keys": params["keys"], "order": params["order"]}


class VersionNotFound(LookupError):
    """Raised when a version number that was never committed is read."""


class VersionedTable:
    """A versioned table stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.history_path = f"{self.path}/history"
        self._history_glob = f"{self.history_path}/*"
        # Committed history rows never change, so they are kept once read.
        # Others may have committed newer versions since, so the latest one
        # is looked up on every use, from the last one known onward.
        self._known: dict[int, Row] = {}
        self._latest: int | None = None
        self._labels: set[str] | None = None

    # ------------------------------------------------------------ metadata
    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: StructType) -> "VersionedTable":
        """Create the table as version 0, empty, with ``schema``."""
        table = cls(spark, path)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {path}")
        batch = table.write_batch(spark.createDataFrame([], schema), 0)
        table._commit(0, "CREATE", [batch], schema, num_rows=0, rows_changed=0)
        return table

    @classmethod
    def create_from(cls, spark: SparkSession, path: str, df: DataFrame) -> "VersionedTable":
        """Create the table from a query result as version 0."""
        table = cls(spark, path)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {path}")
        batch = table.write_batch(df, 0)
        rows = table.count_batch(batch, df.schema)
        table._commit(0, "CREATE", [batch], df.schema, num_rows=rows, rows_changed=rows)
        return table

    def exists(self) -> bool:
        """True when a history with at least one version is stored at the path."""
        try:
            return len(self.spark.read.schema(HISTORY_SCHEMA).parquet(self._history_glob).take(1)) > 0
        except AnalysisException:
            return False

    def history(self) -> DataFrame:
        """One row per operation, newest first."""
        return (
            self.spark.read.schema(HISTORY_SCHEMA)
            .parquet(self._history_glob)
            .drop("schema_json")
            .orderBy(F.desc("version"))
        )

    def _committed(self, version: int) -> Row | None:
        """The history row of one version, or None while it has none."""
        try:
            rows = self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.history_path}/{version:012d}").take(1)
        except AnalysisException:
            return None
        return rows[0] if rows else None

    def _remember(self, row: Row) -> None:
        self._known[int(row.version)] = row
        label = (row.parameters or {}).get("batch")
        if self._labels is not None and label is not None:
            self._labels.add(label)

    def _entry(self, version: int | None = None) -> Row:
        if version is None and self._latest is not None:
            while newer := self._committed(self._latest + 1):
                self._remember(newer)
                self._latest += 1
        wanted = self._latest if version is None else int(version)
        if wanted is not None and wanted in self._known:
            return self._known[wanted]
        hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(self._history_glob)
        if version is None:
            rows = hist.orderBy(F.desc("version")).limit(1).collect()
        else:
            rows = hist.where(F.col("version") == int(version)).collect()
        if not rows:
            raise VersionNotFound(f"version {version} of {self.path} does not exist")
        row = rows[0]
        self._known[int(row.version)] = row
        if version is None:
            self._latest = int(row.version)
        return row

    def current_version(self) -> int:
        """The newest committed version number."""
        return int(self._entry().version)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self._entry().schema_json))

    # --------------------------------------------------------------- reads
    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (current when None). A merge-on-read
        version collapses its batches to the latest row per key."""
        entry = self._entry(version)
        schema = StructType.fromJson(json.loads(entry.schema_json))
        rows = self.spark.read.schema(schema).parquet(*entry.batches)
        params = entry.parameters or {}
        if params.get("collapse") == "true":
            rows = latest_per_key(rows, params["keys"].split(","), params["order"].split(","))
        return rows

    def read_spec(self, spec: str) -> DataFrame:
        """Read by the short suffix spelling: ``'<anything>@v<version>'``."""
        _, _, suffix = spec.rpartition("@")
        if not suffix.lower().startswith("v") or not suffix[1:].isdigit():
            raise ValueError(f"not a version suffix: {spec!r}")
        return self.read(int(suffix[1:]))

    def detail(self) -> DataFrame:
        """One row: format, current version, rows, data files, bytes, location."""
        entry = self._entry()
        files = (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .load(list(entry.batches))
            .select("length")
        )
        return files.agg(
            F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("size_bytes")
        ).select(
            F.lit("parquet").alias("format"),
            F.lit(int(entry.version)).cast("bigint").alias("version"),
            F.lit(entry.num_rows).cast("bigint").alias("num_rows"),
            F.col("num_files").cast("bigint").alias("num_files"),
            F.col("size_bytes").cast("bigint").alias("size_bytes"),
            F.lit(self.path).alias("location"),
        )

    # ------------------------------------------------------------- changes
    def insert(self, df: DataFrame) -> int:
        """Append rows bound to the table's columns by position and cast
        to their types; returns the new version."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        version = int(entry.version) + 1
        batch = self.write_batch(cast_to_schema(df, schema), version)
        added = self.count_batch(batch, schema)
        carried = _collapse_params(entry)
        self._commit(
            version, "INSERT", list(entry.batches) + [batch], schema,
            num_rows=None if carried else entry.num_rows + added, rows_changed=added,
            parameters=carried,
        )
        return version

    def update(self, assignments: Mapping[str, Column], predicate: Column) -> int:
        """Set columns where ``predicate`` is true. Every assignment sees the
        old row; a null predicate leaves the row unchanged."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        current = self.read()
        hit = F.coalesce(predicate, F.lit(False))
        changed = current.where(hit).count()
        new = current.select(
            *[
                F.when(hit, assignments[f.name].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
                if f.name in assignments
                else F.col(f.name)
                for f in schema.fields
            ]
        )
        return self._replace(entry, schema, new, "UPDATE", rows_changed=changed,
                             parameters={"predicate": str(predicate)})

    def delete(self, predicate: Column | None = None) -> int:
        """Delete rows where ``predicate`` is true (all rows when None).
        Rows whose predicate is null are kept. The schema always stays."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        if predicate is None:
            new = self.spark.createDataFrame([], schema)
        else:
            new = self.read().where(~F.coalesce(predicate, F.lit(False)))
        return self._replace(entry, schema, new, "DELETE", rows_changed=None,
                             parameters={"predicate": str(predicate)}, count_removed=True)

    def restore(self, version: int) -> int:
        """Bring back an earlier version's contents as a new version."""
        old = self._entry(version)
        entry = self._entry()
        schema = StructType.fromJson(json.loads(old.schema_json))
        new_version = int(entry.version) + 1
        self._commit(
            new_version, "RESTORE", list(old.batches), schema,
            num_rows=old.num_rows, rows_changed=None, restored_version=int(version),
            parameters=_collapse_params(old),
        )
        return new_version

    def compact(self, num_files: int) -> int:
        """Rewrite the current rows into at most ``num_files`` balanced files."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        new = self.read().repartition(num_files)
        return self._replace(entry, schema, new, "OPTIMIZE", rows_changed=None,
                             parameters={"num_files": str(num_files)})

    def cluster(self, columns: Sequence[str], num_files: int) -> int:
        """Rewrite the rows into ``num_files`` files clustered on ``columns``
        (a range sort for one column, a Z-order curve for several)."""
        from sluice.operators.layout import cluster_frame

        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        new = cluster_frame(self.read(), columns, num_files)
        return self._replace(entry, schema, new, "OPTIMIZE", rows_changed=None,
                             parameters={"zorder_by": ",".join(columns), "num_files": str(num_files)})

    def merge_latest(
        self, batch: DataFrame, keys: Sequence[str], order: Sequence[str], label: str | None = None,
        layout: str = "rewrite",
    ) -> int:
        """Upsert ``batch`` by ``keys``: a row replaces the stored one when it
        is greater in ``order`` (column names), and is inserted when its key
        is new.

        ``layout="rewrite"`` writes the merged table as the new version
        (copy-on-write: cost follows table size). ``layout="append"`` writes
        only the batch, reduced to one row per key, and marks the version as
        merge-on-read: reads collapse to the latest row per key, and
        ``compact`` folds the appended batches back into one (cost follows
        batch size). The result does not depend on how rows are split into
        batches or on replays; a batch whose ``label`` was already merged is
        skipped.
        """
        entry = self._entry()
        if label is not None and self.applied(label):
            return int(entry.version)
        schema = StructType.fromJson(json.loads(entry.schema_json))
        params = {"keys": ",".join(keys), "order": ",".join(order)}
        if label is not None:
            params["batch"] = label
        incoming = batch.select(*schema.fieldNames())
        if layout == "append":
            version = int(entry.version) + 1
            path = self.write_batch(latest_per_key(incoming, list(keys), list(order)), version)
            self._commit(version, "MERGE", list(entry.batches) + [path], schema, num_rows=None,
                         rows_changed=self.count_batch(path, schema),
                         parameters={**params, "collapse": "true"})
            return version
        combined = self.read().unionByName(incoming)
        new = latest_per_key(combined, list(keys), list(order))
        return self._replace(entry, schema, new, "MERGE", rows_changed=None, parameters=params)

    def append_batch(self, batch: str, rows: int, parameters: Mapping[str, str] | None = None) -> int:
        """Commit a batch already written with ``write_batch`` as an insert.
        Until this call the batch is invisible to every reader."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        version = int(entry.version) + 1
        carried = _collapse_params(entry)
        self._commit(version, "INSERT", list(entry.batches) + [batch], schema,
                     num_rows=None if carried else entry.num_rows + rows, rows_changed=rows,
                     parameters={**carried, **(parameters or {})})
        return version

    def pending_merges(self) -> int:
        """Batches a merge-on-read version holds beyond its base (0 when the
        current version is not merge-on-read)."""
        entry = self._entry()
        if (entry.parameters or {}).get("collapse") != "true":
            return 0
        return len(entry.batches) - 1

    def applied(self, label: str) -> bool:
        """True when a batch with this label has been committed. The labels,
        one short text per merge, are read once and then kept up to date, so a
        stream's triggers don't scan the history each time."""
        if self._labels is None:
            self._entry()
            hist = self.spark.read.schema(HISTORY_SCHEMA).parquet(self._history_glob)
            labels = hist.select(F.col("parameters")["batch"].alias("label")).where("label is not null")
            self._labels = {r.label for r in labels.collect()}
        else:
            self._entry()
        return label in self._labels

    def replace_with(self, df: DataFrame, operation: str, parameters: Mapping[str, str] | None = None) -> int:
        """Write ``df`` (same columns) as the next version's full contents."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        return self._replace(entry, schema, df.select(*schema.fieldNames()), operation,
                             rows_changed=None, parameters=dict(parameters or {}))

    def confirm(self, operation: str, parameters: Mapping[str, str] | None = None) -> int:
        """Commit an operation that changed nothing: the next version reads the
        same batches as the current one, and no data is written."""
        entry = self._entry()
        schema = StructType.fromJson(json.loads(entry.schema_json))
        version = int(entry.version) + 1
        self._commit(version, operation, list(entry.batches), schema, num_rows=entry.num_rows,
                     rows_changed=None, parameters={**_collapse_params(entry), **(parameters or {})})
        return version

    # ------------------------------------------------------------ batches
    def write_batch(self, df: DataFrame, version: int) -> str:
        """Write rows as a new, not yet committed batch folder."""
        path = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def count_batch(self, batch: str, schema: StructType) -> int:
        """Rows in a written batch, from the Parquet footers."""
        return self.spark.read.schema(schema).parquet(batch).count()

    def _replace(self, entry: Row, schema: StructType, new: DataFrame, operation: str,
                 rows_changed: int | None, parameters: Mapping[str, str] | None = None,
                 count_removed: bool = False) -> int:
        version = int(entry.version) + 1
        batch = self.write_batch(new, version)
        rows = self.count_batch(batch, schema)
        if count_removed:
            before = self.read(int(entry.version)).count() if entry.num_rows is None else entry.num_rows
            rows_changed = before - rows
        self._commit(version, operation, [batch], schema, num_rows=rows,
                     rows_changed=rows_changed, parameters=parameters)
        return version

    def _commit(self, version: int, operation: str, batches: list[str], schema: StructType,
                num_rows: int | None, rows_changed: int | None,
                restored_version: int | None = None,
                parameters: Mapping[str, str] | None = None) -> None:
        row = (
            int(version), datetime.now(timezone.utc), operation, dict(parameters or {}),
            list(batches), num_rows, rows_changed, restored_version, schema.json(),
        )
        # One folder per version number, created only if absent: a second
        # writer committing the same number fails instead of forking history.
        # A folder without a row is left from a commit that died, and is filled.
        commit = self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write
        folder = f"{self.history_path}/{int(version):012d}"
        try:
            commit.mode("errorifexists").parquet(folder)
        except AnalysisException:
            if self._committed(int(version)) is not None:
                raise
            commit.mode("append").parquet(folder)
        self._remember(Row(**dict(zip(HISTORY_SCHEMA.fieldNames(), row))))
        self._latest = int(version)
