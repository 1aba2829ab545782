"""Group rows that share values, directly or through other rows.

Rows with a common value are linked to the smallest of them only, so a value
shared by a million rows gives a million links, not their square. The links
are then rewired until every row points straight at the smallest key of its
group. Each round does this from both sides: larger neighbours of a row move to
the smallest one it sees, then smaller ones do. The number of rounds grows with
the logarithm of the number of rows, also for long chains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import saved


def shared_value_links(rows: DataFrame, key: str, values: Sequence[Column]) -> DataFrame:
    """Links ``high``, ``low`` between each row and the smallest key that has one of its values.

    Values only meet within their own column. Null and empty ones link nothing.
    """
    each = rows.select(
        F.col(key).alias("high"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), v.cast("string").alias("value")) for k, v in enumerate(values)])).alias("v"),
    ).where("high is not null and v.value != ''").select("high", "v.kind", "v.value")
    hubs = each.groupBy("kind", "value").agg(F.min("high").alias("low"))
    return each.join(hubs, ["kind", "value"]).where("high > low").select("high", "low").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """``key`` and ``group``, the smallest key connected with it, for every key
    of ``links`` (``high``, ``low``) that isn't the smallest of its group."""
    sorted_pair = F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")
    links = saved(links.where("high != low").select(*sorted_pair).distinct(), "links")
    while True:
        both = links.select(F.col("high").alias("a"), F.col("low").alias("b")).unionByName(
            links.select(F.col("low").alias("a"), F.col("high").alias("b"))
        )
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("high"), F.col("least").alias("low")).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high")
        moved = saved(
            smaller.select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(lowest.select("high", F.col("least").alias("low")))
            .where("high != low").distinct(),
            "links",
        )
        if moved.exceptAll(links).isEmpty() and links.exceptAll(moved).isEmpty():
            return moved.select(F.col("high").alias("key"), F.col("low").alias("group"))
        links = moved
