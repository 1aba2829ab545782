"""File listings as tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_inventory(spark: SparkSession, path: str | Sequence[str], glob: str | None = None) -> DataFrame:
    """The data files of a dataset: path, name, size and modification time.

    Listing goes through Spark's file index, so it runs in parallel for
    large folders and skips hidden and bookkeeping files (names starting
    with ``_`` or ``.``); empty files are left out. File contents are never
    read. Partition folders (``key=value``) become columns.
    """
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path if isinstance(path, str) else list(path)).drop("content")
    return files.where(F.col("length") > 0).select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        *[c for c in files.columns if c not in ("path", "length", "modificationTime")],
    )


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder with all it holds. Only for folders that the caller itself made."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(target, True)
