"""The scorer's log: current verdicts, gated classes, anomaly flags, current labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.gating import gated_columns
from flowlens.functions.labels import normalize_label

MANIFEST_COLUMNS = (
    "model_version",
    "classes",
    "gate_class",
    "gate_threshold",
    "attack_threshold",
    "cutoff_0_5",
    "cutoff_1",
    "cutoff_2",
)


def distinct_records(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated log records; records equal in `key` are identical copies."""
    return df.dropDuplicates([key])


def current_per_row(df: DataFrame, order: list[str]) -> DataFrame:
    """The record of each (file_id, row_no) with the largest `order` tuple.

    Tasks combine their own records before the shuffle, so a row scored many
    times sends one record per task.
    """
    cols = [c for c in df.columns]
    picked = df.groupBy("file_id", "row_no").agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_cur")
    )
    return picked.select("_cur.*")


def current_verdicts(verdicts: DataFrame) -> DataFrame:
    """Latest scored_at, then larger verdict_id, per scored upload row."""
    return current_per_row(verdicts, ["scored_at", "verdict_id"])


def current_labels(labels: DataFrame) -> DataFrame:
    """Latest labeled_at, then larger label_id, per row; the label normalised."""
    cur = current_per_row(labels, ["labeled_at", "label_id"])
    return cur.withColumn("label", normalize_label("label"))


def with_manifest(verdicts: DataFrame, versions: DataFrame) -> DataFrame:
    """Attach each verdict's model manifest (one row per deployed version).

    Verdicts of an unknown version stay, without a class, so totals are whole.
    """
    manifest = versions.select(*MANIFEST_COLUMNS)
    return verdicts.join(manifest, on="model_version", how="left")


def with_gated_class(df: DataFrame) -> DataFrame:
    cols = gated_columns(
        F.col("class_probs"), F.col("classes"), F.col("gate_class"), F.col("gate_threshold")
    )
    return df.withColumns(cols)


def budget_cutoff(budget_pct: float) -> F.Column:
    try:
        return F.col(profile.BUDGET_CUTOFF_COLUMN[float(budget_pct)])
    except KeyError as exc:
        raise ValueError(f"budget must be one of {profile.BUDGETS}, got {budget_pct}") from exc


def anomalous(score: F.Column, cutoff: F.Column) -> F.Column:
    """Strictly below the stored cut-off; a null score is not anomalous."""
    return F.coalesce(score < cutoff, F.lit(False))


def triaged_verdicts(verdicts: DataFrame, versions: DataFrame, budget_pct: float = 1.0) -> DataFrame:
    """Current verdicts with gated class, confidence and the anomaly flag."""
    cur = with_gated_class(with_manifest(current_verdicts(verdicts), versions))
    return cur.withColumn("anomalous", anomalous(F.col("anomaly_score"), budget_cutoff(budget_pct)))


def labeled_verdicts(verdicts: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct verdicts joined to the current label of their row."""
    cur = current_labels(labels).select("file_id", "row_no", F.col("label").alias("true_label"))
    return distinct_records(verdicts, "verdict_id").join(cur, on=["file_id", "row_no"], how="inner")
