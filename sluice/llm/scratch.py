"""Intermediate tables in the shared scratch folder, and size-checked joins."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import scratch_root

BROADCAST_ROWS = 1_000_000


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame to the folder in ``spark.checkpoint.dir`` and read it back.

    This cuts its lineage, keeps the rows when an executor is lost, and tells
    the optimiser the true size for later joins.
    """
    spark = frame.sparkSession
    path = f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame) -> DataFrame:
    """Give each row a number of its own: ``row``, and the whole row as ``record``.

    The number comes from the row's place in its Parquet file, so it is the same
    each time the frame is read, whatever happens to executors. A frame that
    doesn't come straight from Parquet files is written to some first.
    """
    try:
        placed = frame.select(
            F.struct("*").alias("record"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
        )
    except AnalysisException:
        return numbered(stored(frame, "rows"))
    names = placed.select("file").distinct()
    files = stored(names.select("file", (F.row_number().over(Window.orderBy("file")) - 1).alias("number")), "files")
    at = F.shiftleft(F.col("number").cast("bigint"), 40) + F.col("place")
    return placed.join(small_side(files), "file").select(at.alias("row"), "record")


def small_side(frame: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Ask for a broadcast of a narrow stored frame if it has few enough rows.

    A larger one is returned as it is, for a shuffled join.
    """
    return F.broadcast(frame) if frame.count() <= rows else frame


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
