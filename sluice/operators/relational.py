"""Relational building blocks: projections, filters, joins, aggregates,
sorts and limits.

Each is a single DataFrame call so Catalyst sees the whole plan: filters
reach the Parquet scan, only used columns are read, and the planner picks
broadcast or sort-merge joins from the size of each side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_alias(df: DataFrame, mapping: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Select columns under new names. ``mapping`` maps a source column
    (qualified names allowed) to its output name; a sequence selects as-is,
    and ``"*"`` keeps every column."""
    if isinstance(mapping, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    return df.select(*mapping)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a computed column."""
    return df.withColumn(name, expr)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals a literal; null never matches."""
    return df.where(F.col(column) == F.lit(value))


def filter_like(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL LIKE; null never matches. A prefix pattern such
    as ``'D%'`` becomes a pushed-down ``StartsWith`` filter."""
    return df.where(F.col(column).like(pattern))


def left_join(left: DataFrame, right: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Left outer equi-join: every left row once per matching right row,
    or once with nulls when nothing matches (null keys included).

    No broadcast hint is given: the planner broadcasts the right side only
    when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``
    and otherwise sort-merges, and adaptive execution revisits the choice
    with the real sizes.
    """
    return left.join(right, on, "left")


def group_avg(df: DataFrame, keys: Sequence[str | Column], columns: Sequence[str]) -> DataFrame:
    """Mean of each column per group, ignoring nulls (``avg(c)`` names)."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(f"avg({c})") for c in columns])


def group_avg_by_alias(
    df: DataFrame, key_name: str, key_expr: Column, columns: Mapping[str, str]
) -> DataFrame:
    """Group by a computed expression under an alias; ``columns`` maps each
    averaged column to its output name."""
    return df.groupBy(key_expr.alias(key_name)).agg(
        *[F.avg(src).alias(dst) for src, dst in columns.items()]
    )


def group_count(df: DataFrame, keys: Sequence[str], name: str = "total") -> DataFrame:
    """Row count per multi-column key, as bigint. Works on batch and
    streaming frames alike; partial counts are combined map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def order_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort with nulls first."""
    cols = [F.col(k).asc_nulls_first() if isinstance(k, str) else k for k in keys]
    return df.orderBy(*cols)


def limit_rows(df: DataFrame, n: int, order: Sequence[str | Column] | None = None) -> DataFrame:
    """``n`` rows. Without an order, any ``n`` rows; with one, the first
    ``n`` in that order, planned as a per-partition top-n."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)
