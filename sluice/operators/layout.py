"""File layout: compaction and multi-column clustering.

Clustering on one column is a range partition plus a sort. For several
columns each value becomes a fixed-width code (its approximate-quantile
bucket, then its position inside the bucket) and the codes' bits are
interleaved into one Z-order key, so rows close in every column land in the
same files and Parquet min/max statistics let range filters on any of the
columns skip files.

Range bounds come from Spark's sampling of the key. A row hash breaks
ties after the key, so even a hot value that holds a large share of the
rows is split over several files instead of one oversized file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampType, TimestampNTZType


def _as_number(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, NumericType):
        return c.cast("double")
    raise TypeError(f"cannot cluster on {name} of type {dtype.simpleString()}")


def _bucket_of(value: Column, bounds: list[float]) -> Column:
    """Index of the first boundary above ``value`` (0..len(bounds)), as a
    balanced tree of comparisons: log2(len(bounds)) comparisons per row."""
    def pick(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), pick(lo, mid)).otherwise(pick(mid + 1, hi))

    return pick(0, len(bounds))


def with_z_order_key(df: DataFrame, columns: Sequence[str], name: str = "__z", buckets: int = 64,
                     relative_error: float = 0.001) -> DataFrame:
    """``df`` with a bigint Z-order key over ``columns`` (numbers, dates,
    timestamps) in column ``name``.

    Each column's code is its approximate-quantile bucket (high bits) then
    its linear position inside the bucket (low bits). Quantile buckets keep
    the codes spread when values are skewed: an outlier or a hot value does
    not squeeze every other value into the same high bits. One job computes
    the quantiles of all columns; nulls and constant columns map to code 0.
    Buckets and codes are separate projections, so each comparison tree is
    evaluated once per row.
    """
    k = len(columns)
    bits = min(20, 62 // k)
    inner_bits = max(0, bits - max(1, (buckets - 1).bit_length()))
    top = (1 << inner_bits) - 1
    numeric = df.select(*[_as_number(df, c).alias(f"__n{i}") for i, c in enumerate(columns)])
    quantiles = numeric.approxQuantile(
        [f"__n{i}" for i in range(k)], [i / buckets for i in range(1, buckets)], relative_error
    )
    out = df
    for i, c in enumerate(columns):
        bounds = sorted(set(quantiles[i]))
        if not bounds:
            out = out.withColumn(f"__c{i}", F.lit(0).cast("bigint"))
            continue
        out = out.withColumn(f"__v{i}", _as_number(df, c)).withColumn(
            f"__b{i}", _bucket_of(F.col(f"__v{i}"), bounds)
        )
        lows = F.array(*[F.lit(e) for e in [bounds[0]] + bounds])
        highs = F.array(*[F.lit(e) for e in bounds + [bounds[-1]]])
        lo = F.element_at(lows, F.col(f"__b{i}") + 1)
        width = F.element_at(highs, F.col(f"__b{i}") + 1) - lo
        inner = F.when(width > 0, F.floor((F.col(f"__v{i}") - lo) / width * F.lit(top))).otherwise(F.lit(0))
        inner = F.least(F.greatest(inner, F.lit(0)), F.lit(top)).cast("bigint")
        code = F.shiftleft(F.col(f"__b{i}").cast("bigint"), inner_bits) + inner
        out = out.withColumn(f"__c{i}", F.coalesce(code, F.lit(0).cast("bigint")))
    key = None
    for b in range(bits):
        for j in range(k):
            bit = F.shiftleft(F.shiftright(F.col(f"__c{j}"), b).bitwiseAND(F.lit(1)), b * k + (k - 1 - j))
            key = bit if key is None else key.bitwiseOR(bit)
    helpers = [f"__{p}{i}" for i in range(k) for p in ("v", "b", "c")]
    return out.withColumn(name, key).drop(*helpers)


def cluster_frame(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """``df`` arranged into ``num_files`` range partitions clustered on
    ``columns`` and sorted within each partition."""
    tie = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    if len(columns) == 1:
        key = F.col(f"`{columns[0]}`")
        return df.repartitionByRange(num_files, key, tie).sortWithinPartitions(key)
    keyed = with_z_order_key(df, columns, "__z")
    return (
        keyed.repartitionByRange(num_files, F.col("__z"), tie)
        .sortWithinPartitions("__z")
        .drop("__z")
    )
