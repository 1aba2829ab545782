"""Insert-time casts from raw values to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from sluice.functions.dates import strict_date


def cast_value(c: Column, target) -> Column:
    """Cast one value the way an INSERT into a typed column does, except
    that an unreadable value becomes null instead of failing the insert.

    Text becomes a date only in strict ``yyyy-MM-dd`` form; numbers become
    text as their digits; everything else is a safe ``try_cast``.
    """
    if isinstance(target, DateType):
        return F.when(c.isNotNull(), strict_date(c.cast("string")))
    if isinstance(target, StringType):
        return c.cast("string")
    return c.try_cast(target)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Bind ``df``'s columns to ``schema`` by position and cast each one.

    The frame must have at least as many columns as the schema; the names
    come from the schema, like a positional ``INSERT ... VALUES``.
    """
    if len(df.columns) < len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} values for {len(schema.fields)} columns of the target"
        )
    return df.select(
        *[
            cast_value(F.col(f"`{src}`"), field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def scale_column(c: Column | str, factor: float) -> Column:
    """Multiply a numeric column; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return c * F.lit(factor)
