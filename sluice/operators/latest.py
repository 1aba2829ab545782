"""Pick one row per key: the latest load, with explicit tie-breakers.

Written as ``max(struct(order..., rest...))`` per key rather than a
``row_number`` window: the aggregate combines candidates map-side before
the shuffle, so heavily repeated keys shrink early, and appending every
remaining column to the struct makes the choice total and repeatable even
when the ordering columns tie.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (a list of column
    names or ``desc``-free expressions compared ascending, greatest wins).

    Output columns are those of ``df`` in their original order. When
    ``count_as`` is given, a bigint column of that name counts the rows
    that shared the key.
    """
    order_exprs = [F.col(o) if isinstance(o, str) else o for o in order]
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(
        *[e.alias(f"__o{i}") for i, e in enumerate(order_exprs)],
        *[F.col(f"`{c}`").alias(c) for c in rest],
    )
    aggs = [F.max(packed).alias("__w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"`{c}`") if c in keys else F.col(f"__w.`{c}`").alias(c) for c in df.columns]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
