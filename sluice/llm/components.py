"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: ``id``, ``component``.

    ``links`` has the bigint columns ``a`` and ``b``, in either order. Every
    round takes the smallest label among the neighbours and then the label of
    that label, so the rounds grow with the logarithm of the longest path.
    Minima combine before each shuffle, so a much-linked id is no hot group.
    """
    both = stored(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .where("a != b").distinct(),
        "links",
    )
    labels = stored(
        both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
        .select("id", F.least("id", "m").alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels.withColumnRenamed("id", "b"), "b")
            .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("m"))
        )
        lower = labels.join(near, "id").select(
            "id", F.col("component").alias("was"), F.least("component", "m").alias("component")
        )
        of_label = labels.select(F.col("id").alias("component"), F.col("component").alias("next"))
        moved = stored(
            lower.join(of_label, "component", "left")
            .select("id", "was", F.least("component", "next").alias("component")),
            "labels",
        )
        labels = moved.select("id", "component")
        if moved.where("component != was").isEmpty():
            return labels
