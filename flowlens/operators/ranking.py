"""Exact seeded ranks within groups, without funnelling a group into one task.

A plain Window.partitionBy(label) on flow rows would send the benign class
(most of the table) to a single task.  Ranks are instead computed per
(group, bucket), where the bucket is the top bits of the row's seeded hash, so
even a class holding a third of all rows spreads over many tasks.  A tiny
table of per-(group, bucket) counts gives each bucket its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.hashing import seeded_hash

HASH_BITS = 60


def seeded_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    id_col: str,
    seed: int,
    bucket_bits: int = 16,
    rank_col: str = "rank",
    hash_col: str = "_hash",
) -> DataFrame:
    """Add `rank_col`: 0-based position of each row within its group, in seeded-hash order.

    Ties of the hash are broken by `id_col`, so ranks are exact and unique.
    """
    group_cols = list(group_cols)
    bucket = "_bucket"
    hashed = df.withColumn(hash_col, seeded_hash(seed, id_col)).withColumn(
        bucket, F.shiftright(F.col(hash_col), HASH_BITS - bucket_bits)
    )
    counts = hashed.groupBy(*group_cols, bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy(bucket).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, bucket, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(*group_cols, bucket).orderBy(hash_col, id_col)
    ranked = hashed.join(offsets, on=[*group_cols, bucket], how="inner")
    return ranked.withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    ).drop(bucket, "_offset")


def group_sizes(df: DataFrame, group_cols: Sequence[str], name: str = "n") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(name))
