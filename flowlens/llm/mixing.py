"""Mix corpus sources to target weights with hash-threshold histograms.

Each source has a budget of words.  Documents get a hash that depends on their
content alone; a source takes the documents below a threshold hash.  The
threshold is found from sums of words by (source, hash bucket): the bucket in
which the budget runs out is split again and again until it holds one
document.  Nothing is sorted, a hot source is summed before it is shuffled,
and the thresholds (one row per source) are all that the last pass needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.words import count_words
from flowlens.session import materialize
from flowlens.sources.tables import read_table

HASH_BITS = 60
LEVEL_BITS = 12


def _content_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def source_targets(totals: DataFrame, weights: Sequence[int], share: float, max_repeats: int) -> DataFrame:
    """Budget of each source: `share` of all words, dealt by weight, at most `max_repeats` times its size.

    `totals` has one row per source: source, source_size.  Weights go to the
    sources in code-point order, null last, and repeat.  What a source cannot
    take goes to the others by weight.  Adds `target`.
    """
    every = Window.partitionBy()
    deal = Window.orderBy(F.col("source").asc_nulls_last())
    fill = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(deal) - 1) % len(weights) + 1)
    capped = totals.withColumn("weight", weight.cast("double")).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    # Sources fill up in order of cap / weight; `level` is the budget per weight once all earlier ones are full.
    levels = capped.withColumn("full_at", F.col("cap") / F.col("weight")).withColumn(
        "level",
        (F.sum("source_size").over(every) * share - F.coalesce(F.sum("cap").over(fill), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(fill), F.lit(0.0))),
    )
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(every)
    return levels.withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap")))).select(
        "source", "source_size", "target"
    )


def _thresholds(sized: DataFrame, targets: DataFrame) -> tuple[DataFrame, int]:
    """One row per source (full passes over it, and where the last, partial pass ends), and a shift.

    A document with hash h joins the partial pass if (h >> shift) < edge; of
    the rows at the edge itself, the share `edge_share` joins.
    """
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    cuts = targets.withColumn("passes", passes.cast("bigint")).select(
        "*",
        (F.col("target") - F.col("passes") * F.col("source_size")).alias("left"),
        F.lit(0).cast("bigint").alias("edge"),
    )
    shift = HASH_BITS
    while shift > 0:
        parent, shift = shift, shift - LEVEL_BITS
        cuts = materialize(cuts, "mix-cuts")
        near = cuts.select(F.col("source").alias("of"), "edge", "left")
        buckets = (
            sized.join(near, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", parent) == F.col("edge")))
            .groupBy("source", F.shiftright("hash", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.count("*").alias("rows"), F.first("left").alias("budget"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        found = (
            buckets.withColumn("before", upto - F.col("words"))
            .where((F.col("before") <= F.col("budget")) & (F.col("budget") < F.col("before") + F.col("words")))
            .select(F.col("source").alias("of"), "bucket", "before", F.col("rows").alias("edge_rows"), F.col("words").alias("edge_words"))
        )
        cuts = materialize(
            cuts.select("source", "source_size", "target", "passes", "left")
            .join(found, F.col("source").eqNullSafe(F.col("of")), "left")
            .select(
                "source", "source_size", "target", "passes",
                (F.col("left") - F.coalesce("before", F.lit(0))).alias("left"),
                F.coalesce("bucket", F.lit(0)).alias("edge"),
                "edge_rows", "edge_words",
            ),
            "mix-cuts",
        )
        if not cuts.where("edge_rows > 1").limit(1).count():
            break
    portion = F.coalesce(F.col("left") / F.col("edge_words"), F.lit(0.0))
    cut = F.struct(
        "source_size", "target", "passes", "edge",
        F.when(F.col("edge_rows") > 1, portion).otherwise(F.round(portion)).alias("edge_share"),
    )
    return materialize(cuts.select(F.col("source").alias("of"), cut.alias("cut")), "mix-thresholds"), shift


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Decide how often each document enters the mix.

    Adds to `docs`: size (words), source_size, target (the budget of its
    source, in words) and repeats (0 to `max_repeats`); they replace columns of
    those names.  Equal input gives equal decisions.  Null text has size 0;
    null is a source of its own; a source without words has target 0.  Among
    exact copies of one row, the budget may take some and leave others.  An
    empty table stays empty.
    """
    added = {"size", "source_size", "target", "repeats"}
    size = count_words(F.col("text"))
    sized = materialize(docs.select("source", _content_hash().alias("hash"), size.alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts, shift = _thresholds(sized, source_targets(totals, weights, share, max_repeats))
    place = F.shiftright("hash", shift)
    draw = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / float(1 << 30)
    joins = (place < F.col("cut.edge")) | ((place == F.col("cut.edge")) & (draw < F.col("cut.edge_share")))
    repeats = F.least(F.col("cut.passes") + joins.cast("bigint"), F.lit(max_repeats).cast("bigint"))
    return (
        docs.select(
            F.struct(*[c for c in docs.columns if c.lower() not in added]).alias("doc"),
            "source", size.alias("size"), _content_hash().alias("hash"), F.monotonically_increasing_id().alias("row"),
        )
        .join(cuts, F.col("source").eqNullSafe(F.col("of")))
        .select("doc.*", "size", "cut.source_size", "cut.target", repeats.alias("repeats"))
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of weights 1, 2, 3 takes from each document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source", "repeats")
