"""Session settings, scratch space and table loading.

Jobs that write intermediate or published data need a folder every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; sluice reads it from the session and never
falls back to a machine-local folder there. Only a local-mode session
without the setting (a laptop or a test) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "sluice", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the settings sluice expects.

    ``conf`` maps full Spark keys to values and overrides the defaults, for
    example ``build_session(**{"spark.sql.shuffle.partitions": "2000"})``.
    Adaptive execution is on, so shuffle partitions are coalesced towards
    the advisory size and skewed join partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Calendar fields (days, months, years) of the tables are UTC ones."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data: ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    which is then also used for ``DataFrame.checkpoint``. A cluster session
    without it is a configuration error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sluice-"))
    return sc.getCheckpointDir().rstrip("/")


@dataclass(frozen=True)
class Workspace:
    """A folder and a database owned by one run of a job.

    Every run gets new names, so re-running a job never collides with
    files, tables or checkpoints of an earlier run.
    """

    path: str
    database: str

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def new_workspace(spark: SparkSession, job: str) -> Workspace:
    """A new folder under the scratch root and a database located in it."""
    token = uuid.uuid4().hex[:12]
    path = f"{scratch_root(spark)}/{job}-{token}"
    database = f"{job}_{token}".lower()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{path}/_db'")
    return Workspace(path=path, database=database)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of a dataset folder holding ``<name>.parquet`` files."""
    return spark.read.parquet(os.path.join(source_dir, f"{name}.parquet"))


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder under the scratch root and read it back.

    Like a checkpoint, this cuts the lineage and survives the loss of an
    executor. A checkpoint also keeps all constraints that the optimiser
    derived so far. Jobs that run many rounds use this instead, as those
    constraints multiply from round to round until planning hardly ends.
    """
    path = f"{scratch_root(frame.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def save_in_buckets(frame: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Add a frame to a table kept in hash buckets of ``key``, creating it if
    needed, and return the whole table.

    Joins, windows and groups on the key need no shuffle between tables with
    the same number of buckets.
    """
    rows = frame.repartition(buckets, key)
    rows.write.mode("append").format("parquet").bucketBy(buckets, key).saveAsTable(table)
    return frame.sparkSession.table(table)
