"""Finite-value checks shared by cleaning, profiling and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

INF = float("inf")


def is_float_type(dt: DataType) -> bool:
    return isinstance(dt, (DoubleType, FloatType))


def is_finite(col: Column, dt: DataType) -> Column:
    """True when the value is not null, not NaN and not infinite."""
    if not is_float_type(dt):
        return col.isNotNull()
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(INF))


def is_missing(col: Column, dt: DataType) -> Column:
    """Null, or NaN for floating columns."""
    if not is_float_type(dt):
        return col.isNull()
    return col.isNull() | F.isnan(col)


def is_infinite(col: Column, dt: DataType) -> Column:
    if not is_float_type(dt):
        return F.lit(False)
    return F.coalesce(F.abs(col) == F.lit(INF), F.lit(False))


def nan_to_null(col: Column, dt: DataType) -> Column:
    """Map NaN to null and -0.0 to 0.0 so grouping treats them as equal values."""
    if not is_float_type(dt):
        return col
    return F.when(F.isnan(col), F.lit(None).cast(dt)).otherwise(col + F.lit(0.0).cast(dt))
