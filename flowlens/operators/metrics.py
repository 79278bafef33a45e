"""Classification metrics from predictions: confusion counts first, everything else from them.

Predictions are reduced to (group, truth, predicted) counts in one aggregation;
per-class precision, recall and F1, macro averages and confusion tables are
computed on that small table.  Ranking metrics (average precision, PR curves)
reduce rows to counts per distinct score before any window runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.gating import argmax_position
from flowlens.functions.labels import model_class, normalize_label


def safe_ratio(a: Column, b: Column) -> Column:
    """a / b with 0/0 (or anything over 0) counted as 0."""
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def f1(precision: Column, recall: Column) -> Column:
    return F.when(precision + recall == 0, F.lit(0.0)).otherwise(
        2 * precision * recall / (precision + recall)
    )


def class_literal(classes: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in classes])


def predictions_with_truth(
    predictions: DataFrame, flows: DataFrame, classes: Sequence[str]
) -> DataFrame:
    """Join stored predictions to their flow's model class (null truth dropped) and add the argmax class."""
    truth = flows.select("flow_id", model_class(normalize_label("label")).alias("truth")).where(
        F.col("truth").isNotNull()
    )
    j = predictions.join(truth, on="flow_id", how="inner")
    return j.withColumn(
        "predicted", F.element_at(class_literal(classes), argmax_position(F.col("class_probs")))
    )


def confusion_counts(pred: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return pred.groupBy(*group_cols, "truth", "predicted").agg(F.count(F.lit(1)).alias("n"))


def class_grid(groups: DataFrame, classes: Sequence[str], name: str = "class") -> DataFrame:
    """Every group paired with every class, generated per group row (no join)."""
    return groups.select("*", F.explode(class_literal(classes)).alias(name))


def class_metrics(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and class seen in truth or prediction: support, predicted, tp, precision, recall, f1."""
    g = list(group_cols)
    support = counts.groupBy(*g, F.col("truth").alias("class")).agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(*g, F.col("predicted").alias("class")).agg(F.sum("n").alias("predicted_n"))
    tp = (
        counts.where(F.col("truth") == F.col("predicted"))
        .groupBy(*g, F.col("truth").alias("class"))
        .agg(F.sum("n").alias("tp"))
    )
    m = support.join(predicted, on=[*g, "class"], how="full").join(tp, on=[*g, "class"], how="left")
    m = m.select(
        *g,
        "class",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted_n", F.lit(0)).cast("bigint").alias("predicted_n"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
    )
    precision = safe_ratio(F.col("tp"), F.col("predicted_n"))
    recall = safe_ratio(F.col("tp"), F.col("support"))
    return m.withColumn("precision", precision).withColumn("recall", recall).withColumn(
        "f1", f1(F.col("precision"), F.col("recall"))
    )


def macro_scores(metrics: DataFrame, group_cols: Sequence[str], benign: str = profile.BENIGN) -> DataFrame:
    """Unweighted mean F1 over the classes present, and over the same classes except benign."""
    return metrics.groupBy(*group_cols).agg(
        F.avg("f1").alias("macro_f1"),
        F.avg(F.when(F.col("class") != F.lit(benign), F.col("f1"))).alias("macro_f1_attacks"),
        F.sum("support").alias("n"),
    )


def dense_class_metrics(counts: DataFrame, group_cols: Sequence[str], classes: Sequence[str]) -> DataFrame:
    """class_metrics for every class of the list, zero-filled."""
    g = list(group_cols)
    grid = class_grid(counts.select(*g).distinct(), classes)
    m = grid.join(class_metrics(counts, g), on=[*g, "class"], how="left")
    return m.select(
        *g,
        "class",
        F.coalesce("support", F.lit(0)).cast("bigint").alias("support"),
        F.coalesce("predicted_n", F.lit(0)).cast("bigint").alias("predicted_n"),
        F.coalesce("tp", F.lit(0)).cast("bigint").alias("tp"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def score_counts(pred: DataFrame, group_cols: Sequence[str], classes: Sequence[str]) -> DataFrame:
    """One-vs-rest score table: per group, class and distinct score, rows and positives."""
    g = list(group_cols)
    exploded = pred.select(*g, "truth", F.posexplode("class_probs").alias("pos", "score"))
    exploded = exploded.withColumn("class", F.element_at(class_literal(classes), F.col("pos") + 1))
    return exploded.groupBy(*g, "class", "score").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("truth") == F.col("class")).alias("npos"),
    )


def cumulative_from_top(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Rows and positives with score >= t for each distinct score t of each group."""
    w = Window.partitionBy(*group_cols).orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy(*group_cols)
    return scores.select(
        "*",
        F.sum("n").over(w).alias("cum_n"),
        F.sum("npos").over(w).alias("cum_pos"),
        F.sum("npos").over(total).alias("positives"),
    )


def average_precision(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Step-wise AP: sum over distinct thresholds of (recall gain) x precision; 0 without positives."""
    c = cumulative_from_top(scores, group_cols)
    ap = c.groupBy(*group_cols).agg(
        F.sum(F.col("npos") * F.col("cum_pos") / F.col("cum_n")).alias("_s"),
        F.max("positives").alias("positives"),
    )
    return ap.select(
        *group_cols,
        F.when(F.col("positives") == 0, F.lit(0.0)).otherwise(F.col("_s") / F.col("positives")).alias("ap"),
        F.col("positives").cast("bigint"),
    )


def pr_points(scores: DataFrame, group_cols: Sequence[str], max_points: int = 400) -> DataFrame:
    """Precision-recall points by rising threshold, ending at (1, 0); thinned to max_points."""
    g = list(group_cols)
    c = cumulative_from_top(scores, g)
    pts = c.select(
        *g,
        "score",
        (F.col("cum_pos") / F.col("cum_n")).alias("precision"),
        F.when(F.col("positives") == 0, F.lit(1.0)).otherwise(F.col("cum_pos") / F.col("positives")).alias("recall"),
    )
    last = pts.groupBy(*g).agg(F.max("score").alias("_top")).select(
        *g, F.lit(float("inf")).alias("score"), F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall")
    )
    allp = pts.unionByName(last)
    w = Window.partitionBy(*g).orderBy("score")
    allp = allp.withColumn("position", (F.row_number().over(w) - 1).cast("bigint")).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*g))
    )
    k = max_points - 1
    i = F.floor((F.col("position") * k + F.col("_n") - 2) / (F.col("_n") - 1))
    kept = (F.col("_n") <= max_points) | (F.floor(i * (F.col("_n") - 1) / k) == F.col("position"))
    return allp.where(kept).select(*g, F.col("position").cast("int").alias("position"), "precision", "recall")
