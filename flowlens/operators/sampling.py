"""Seeded, exact draws: uniform samples, stratified splits and folds, quotas, undersampling."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.operators.ranking import seeded_rank
from flowlens.session import materialize


def sample_exact(df: DataFrame, n: int, seed: int, id_col: str = "flow_id") -> DataFrame:
    """min(n, rows) rows drawn uniformly without replacement; the same whatever the partitioning."""
    return seeded_rank(df, [], id_col, seed).where(F.col("rank") < n).drop("rank", "_hash")


def largest_remainder_quotas(counts: DataFrame, label_col: str, share: float) -> DataFrame:
    """Test quotas per label: T = ceil(share * N) shared by largest remainder.

    Integer arithmetic throughout (T * n in 38-digit decimals), so quotas stay
    exact at any size.  `counts` has one row per label; windows run over that
    small table.  Equal remainders are broken by label order.
    """
    dec = "decimal(38,0)"
    all_rows = Window.partitionBy()
    n_total = F.sum("n").over(all_rows).cast(dec)
    t = F.ceil(F.lit(share) * F.sum("n").over(all_rows)).cast(dec)
    tn = t * F.col("n").cast(dec)
    rem = F.pmod(tn, n_total)
    staged = counts.select(label_col, "n", t.alias("_T"), ((tn - rem) / n_total).cast("bigint").alias("_base"), rem.alias("_rem"))
    staged = staged.withColumn("_left", F.col("_T") - F.sum("_base").over(all_rows))
    order = F.row_number().over(Window.orderBy(F.desc("_rem"), label_col))
    staged = staged.withColumn("_order", order)
    n_test = (F.col("_base") + F.when(F.col("_order") <= F.col("_left"), 1).otherwise(0)).cast("bigint")
    return staged.select(label_col, "n", n_test.alias("n_test"))


def stratified_split(
    df: DataFrame, label_col: str = "label", test_share: float = 0.2, seed: int = 42, id_col: str = "flow_id"
) -> tuple[DataFrame, DataFrame]:
    """Assign 'train' or 'test' to every row; return (rows with split, per-label quota table)."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    # Written first, so that its size is known and the join need not gather each label in one task.
    quotas = materialize(largest_remainder_quotas(counts, label_col, test_share), "quotas")
    ranked = seeded_rank(df, [label_col], id_col, seed)
    # One quota row per label.
    joined = ranked.join(quotas.select(label_col, "n_test"), on=label_col, how="inner")
    split = F.when(F.col("rank") < F.col("n_test"), F.lit("test")).otherwise(F.lit("train"))
    return joined.withColumn("split", split).drop("rank", "_hash", "n_test"), quotas


def stratified_folds(
    df: DataFrame, target_col: str, k: int = 5, seed: int = 42, id_col: str = "flow_id"
) -> DataFrame:
    """Fold 0..k-1 per row: a seeded shuffle within each class, dealt round-robin.

    Each class starts where the previous one stopped, so folds stay balanced overall.
    """
    counts = df.groupBy(target_col).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(target_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(target_col, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    ranked = seeded_rank(df, [target_col], id_col, seed)
    # One offset row per class.
    joined = ranked.join(offsets, on=target_col, how="inner")
    fold = F.pmod(F.col("rank") + F.col("_start"), F.lit(k)).cast("int")
    return joined.withColumn("fold", fold).drop("rank", "_hash", "_start")


def class_weights(df: DataFrame, class_col: str = "model_class") -> DataFrame:
    """Balanced weights N / (K * n_class) from the given rows."""
    counts = df.where(F.col(class_col).isNotNull()).groupBy(F.col(class_col).alias("class")).agg(
        F.count(F.lit(1)).alias("n")
    )
    all_rows = Window.partitionBy()
    return counts.select(
        "class", "n", (F.sum("n").over(all_rows) / (F.count(F.lit(1)).over(all_rows) * F.col("n"))).alias("weight")
    )


def undersample(
    df: DataFrame, cap: int, seed: int = 42, class_col: str = "model_class",
    majority: str = profile.BENIGN, id_col: str = "flow_id",
) -> DataFrame:
    """Keep min(cap, n) rows of the majority class by a seeded draw, and every other row."""
    major = df.where(F.col(class_col) == F.lit(majority))
    rest = df.where(~F.col(class_col).eqNullSafe(F.lit(majority)))
    kept = seeded_rank(major, [], id_col, seed).where(F.col("rank") < cap).drop("rank", "_hash")
    return kept.unionByName(rest)


def quota_sample(
    df: DataFrame, quotas: dict[str, int], label_col: str = "label", seed: int = 42, id_col: str = "flow_id"
) -> DataFrame:
    """Exactly quota rows per label, shuffled and numbered row_no 1..total; fails if a label is short."""
    spark = df.sparkSession
    q = spark.createDataFrame(list(quotas.items()), f"{label_col} string, quota bigint")
    wanted = df.join(q, on=label_col, how="inner")
    have = wanted.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    short = q.join(have, on=label_col, how="left").where(F.coalesce("n", F.lit(0)) < F.col("quota")).collect()
    if short:
        names = ", ".join(sorted(r[label_col] for r in short))
        raise ValueError(f"labels with fewer rows than their quota: {names}")
    ranked = seeded_rank(wanted, [label_col], id_col, seed).where(F.col("rank") < F.col("quota"))
    drawn = ranked.drop("rank", "_hash", "quota")
    # The drawn rows are bounded by the sum of the quotas; shuffle them by a second seeded hash.
    shuffled = seeded_rank(drawn, [], id_col, seed + 1, rank_col="_pos")
    return shuffled.withColumn("row_no", (F.col("_pos") + 1).cast("bigint")).drop("_pos", "_hash")


def ceil_share(n: int, share: float) -> int:
    return int(math.ceil(share * n))
