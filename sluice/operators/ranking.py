"""Ranking within groups without sending a whole group to one task.

``rank_desc`` gives each row 1 plus the number of rows of its group with a
greater value (equal values share a rank, gaps follow), like SQL ``rank()``
ordered descending. A window partitioned by the group would sort each group
in a single task; here the (group, value) pairs are range-sorted across
all tasks instead, each task numbers its own slice, and a small table of
per-task counts turns those local numbers into group-wide ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import scratch_root


def rank_desc(df: DataFrame, group: str, value: str, name: str = "rank") -> DataFrame:
    """``df`` with ``name``: the descending rank of ``value`` within ``group``.

    Null values rank last, as in ``rank()`` over a descending order.
    """
    scratch_root(df.sparkSession)
    # Ranks come back by equality with the values. Sums of doubles can differ in
    # the last digit when computed again, so both sides read the same stored rows.
    df = df.checkpoint()
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    ordered = counts.repartitionByRange(F.col(group), F.col(value).desc()).sortWithinPartitions(
        F.col(group), F.col(value).desc()
    )
    # Partition ids follow the range order and positions follow the sort.
    # The (group, value, count) table, one row per distinct value, is
    # written once so both uses below see the same ids and positions, even
    # if range sampling would pick other bounds on a second evaluation.
    tagged = ordered.select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_i")
    ).checkpoint()

    before_in_task = F.coalesce(
        F.sum("_n").over(
            Window.partitionBy(group, "_p").orderBy("_i").rowsBetween(Window.unboundedPreceding, -1)
        ),
        F.lit(0),
    )
    local = tagged.select(group, value, "_p", before_in_task.alias("_before"))
    per_task = tagged.groupBy(group, "_p").agg(F.sum("_n").alias("_task_rows"))
    offsets = per_task.select(
        F.col(group).alias("_og"), F.col("_p").alias("_op"),
        F.coalesce(
            F.sum("_task_rows").over(
                Window.partitionBy(group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    ranks = local.join(
        offsets, F.col(group).eqNullSafe(F.col("_og")) & (F.col("_p") == F.col("_op"))
    ).select(
        F.col(group).alias("_g"), F.col(value).alias("_v"),
        (F.col("_offset") + F.col("_before") + 1).cast("int").alias(name),
    )
    joined = df.join(
        ranks, F.col(group).eqNullSafe(F.col("_g")) & F.col(value).eqNullSafe(F.col("_v")), "left"
    )
    return joined.drop("_g", "_v")
