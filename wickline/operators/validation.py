"""Column presence checks and NOT NULL enforcement.

``require_columns`` runs no job: it only inspects the schema. ``enforce_not_null``
keeps the check inside the plan: each column becomes
``coalesce(value, raise_error(message), typed_literal)``, which raises on the
first NULL while the job runs and lets Spark declare the column non-nullable.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five vendor columns the metrics need, checked in this order, by exact name.
REQUIRED_SOURCE_COLUMNS = ("Open time", "Open", "High", "Low", "Close")


def require_columns(df: DataFrame, names: Iterable[str] = REQUIRED_SOURCE_COLUMNS) -> DataFrame:
    """Raise ValueError naming the first missing column (case-sensitive); return ``df`` unchanged."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ValueError(f"Column '{name}' not found; available columns: {df.columns}")
    return df


def first_missing(header: Column, names: Iterable[str] = REQUIRED_SOURCE_COLUMNS) -> Column:
    """The first of ``names`` absent from an array of header names, or NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(list(names)):
        expr = F.when(~F.array_contains(header, F.lit(name)), F.lit(name)).otherwise(expr)
    return expr


def _placeholder(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return F.lit("").cast(dtype)
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit(0).cast("timestamp").cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("1970-01-01").cast("date")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    return F.lit(0).cast(dtype)


def not_null(col: Column, name: str, dtype: T.DataType, context: str = "") -> Column:
    """``col`` cast to ``dtype``, failing the job if any value is NULL; declared non-nullable."""
    where = f" in {context}" if context else ""
    msg = f"NULL value in non-nullable column '{name}'{where}"
    return F.coalesce(col.cast(dtype), F.raise_error(F.lit(msg)), _placeholder(dtype)).alias(name)


def enforce_not_null(df: DataFrame, schema: T.StructType, context: str = "") -> DataFrame:
    """Select the schema's fields in order; non-nullable fields fail the job on NULL."""
    cols = []
    for field in schema.fields:
        if field.nullable:
            cols.append(F.col(f"`{field.name}`").cast(field.dataType).alias(field.name))
        else:
            cols.append(not_null(F.col(f"`{field.name}`"), field.name, field.dataType, context))
    return df.select(*cols)
