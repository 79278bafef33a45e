"""Wide per-column aggregations over the flow table, reshaped to long form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowlens import profile
from flowlens.functions.labels import normalize_label
from flowlens.functions.numeric import nan_to_null


def measure_columns(df: DataFrame, exclude: Sequence[str] = profile.ID_COLUMNS) -> list[str]:
    """Numeric columns in schema order, minus identifiers."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def dtype_of(df: DataFrame, name: str):
    return df.schema[name].dataType


def long_from_wide(wide: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide row of `<field>__<column>` aggregates into one row per column.

    `fields` maps an output field to its aggregate prefix.  The explode runs on
    the single aggregated row, so it never touches flow rows.
    """
    structs = [
        F.struct(F.lit(c).alias("column"), *[F.col(f"`{p}__{c}`").alias(f) for f, p in fields.items()])
        for c in columns
    ]
    return wide.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def with_normalized_label(df: DataFrame, col: str = "label") -> DataFrame:
    return df.withColumn(col, normalize_label(col))


def dedup_keys(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    """Grouping keys that make null, NaN, 0.0 and -0.0 compare as the dedup rule wants."""
    return [nan_to_null(F.col(c), dtype_of(df, c)).alias(f"_k{i}") for i, c in enumerate(measures)]


def duplicate_groups(df: DataFrame, measures: Sequence[str], label: str = "label") -> DataFrame:
    """One row per group of flows equal in all measures and the (normalised) label.

    `first` is the whole first row of the group by (source_file, flow_id) and
    `copies` the group size.  Tasks combine their own rows before the shuffle,
    so a group holding a large share of the table never lands whole in one task.
    """
    cols = df.columns
    keyed = df.select(*cols, *dedup_keys(df, measures))
    keys = [F.col(f"_k{i}") for i in range(len(measures))]
    return keyed.groupBy(F.col(label).alias("_label"), *keys).agg(
        F.min_by(F.struct(*cols), F.struct("source_file", "flow_id")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
