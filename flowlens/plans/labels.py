"""Analyst ground truth: the label store and how deployed verdicts agree with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.gating import gated_sql
from flowlens.functions.labels import normalize_label, normalize_label_sql
from flowlens.operators.verdicts import (
    current_labels,
    current_verdicts,
    distinct_records,
    labeled_verdicts,
    triaged_verdicts,
    with_gated_class,
    with_manifest,
)
from flowlens.sources.tables import read_table

_G = gated_sql("class_probs", "classes", "gate_class", "gate_threshold")
_NL = normalize_label_sql("label")

CURRENT_LABELS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (label_id) * FROM analyst_labels ORDER BY label_id),
cl AS (
  SELECT file_id, row_no, {_NL} AS true_label, label_id, labeled_at FROM l
  QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY labeled_at DESC, label_id DESC) = 1
)
"""

CURRENT_VERDICTS_SQL = """
, v AS (SELECT DISTINCT ON (verdict_id) * FROM verdicts ORDER BY verdict_id),
cur AS (
  SELECT * FROM v
  QUALIFY row_number() OVER (PARTITION BY file_id, row_no ORDER BY scored_at DESC, verdict_id DESC) = 1
)
"""


def merge_label_records(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Add incoming analyst records to a record log; repeated records (same label_id) count once.

    Merging the same records again, or in other batches or orders, gives the same log.
    """
    cols = ["label_id", "file_id", "row_no", "label", "analyst", "labeled_at"]
    incoming = distinct_records(incoming.select(*cols), "label_id")
    if existing is None:
        return incoming
    fresh = incoming.join(existing.select("label_id"), on="label_id", how="left_anti")
    return existing.select(*cols).unionByName(fresh)


def label_store(records: DataFrame) -> DataFrame:
    """One current label per scored row, latest entry winning, with its history counts."""
    records = distinct_records(records, "label_id")
    cur = current_labels(records).select("file_id", "row_no", "label", "label_id", "labeled_at")
    history = records.groupBy("file_id", "row_no").agg(
        F.count_distinct("label_id").alias("n_records"),
        (F.count_distinct(normalize_label("label")) > 1).alias("changed"),
    )
    return cur.join(history, on=["file_id", "row_no"], how="inner")


def upsert_analyst_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label store built by merging every analyst record."""
    records = merge_label_records(None, read_table(spark, tables_dir, "analyst_labels"))
    return label_store(records).select(
        "file_id", "row_no", "label", "label_id", "labeled_at", "n_records", "changed"
    )


UPSERT_ANALYST_LABELS_SQL = (
    CURRENT_LABELS_SQL
    + f"""
, h AS (
  SELECT file_id, row_no, count(DISTINCT label_id) AS n_records,
         count(DISTINCT {_NL}) > 1 AS changed
  FROM l GROUP BY file_id, row_no
)
SELECT file_id, row_no, true_label AS label, label_id, labeled_at, n_records, changed
FROM cl JOIN h USING (file_id, row_no)
"""
)


def _f1(p: F.Column, r: F.Column) -> F.Column:
    return F.when(p + r == 0, F.lit(0.0)).otherwise(2 * p * r / (p + r))


def _ratio(a: F.Column, b: F.Column) -> F.Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack-versus-normal recall, precision and macro-F1 of deployed verdicts, per version."""
    verdicts = read_table(spark, tables_dir, "verdicts")
    labels = read_table(spark, tables_dir, "analyst_labels")
    versions = read_table(spark, tables_dir, "model_versions")
    df = with_manifest(labeled_verdicts(verdicts, labels), versions)
    pred = F.col("attack_probability") >= F.col("attack_threshold")
    actual = F.col("true_label") != F.lit(profile.BENIGN)
    c = df.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pred & actual).alias("tp"),
        F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"),
        F.count_if(~pred & ~actual).alias("tn"),
    )
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    n_recall = _ratio(F.col("tn"), F.col("tn") + F.col("fp"))
    n_precision = _ratio(F.col("tn"), F.col("tn") + F.col("fn"))
    return c.select(
        "model_version", "n", "tp", "fp", "fn", "tn",
        recall.alias("recall"),
        precision.alias("precision"),
        ((_f1(precision, recall) + _f1(n_precision, n_recall)) / 2).alias("macro_f1"),
    )


BINARY_METRICS_SQL = (
    CURRENT_LABELS_SQL
    + f"""
, v AS (SELECT DISTINCT ON (verdict_id) * FROM verdicts ORDER BY verdict_id),
j AS (
  SELECT v.model_version, v.attack_probability >= m.attack_threshold AS pred,
         cl.true_label <> '{profile.BENIGN}' AS actual
  FROM v JOIN cl USING (file_id, row_no) JOIN model_versions m USING (model_version)
),
c AS (
  SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE pred AND actual) AS tp, count(*) FILTER (WHERE pred AND NOT actual) AS fp,
    count(*) FILTER (WHERE NOT pred AND actual) AS fn, count(*) FILTER (WHERE NOT pred AND NOT actual) AS tn
  FROM j GROUP BY model_version
),
r AS (
  SELECT *, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall,
            CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS nr,
            CASE WHEN tn + fn = 0 THEN 0.0 ELSE tn / (tn + fn) END AS np
  FROM c
)
SELECT model_version, n, tp, fp, fn, tn, recall, precision,
  ((CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END)
 + (CASE WHEN np + nr = 0 THEN 0.0 ELSE 2 * np * nr / (np + nr) END)) / 2 AS macro_f1
FROM r
"""
)


def rare_class_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the classes left out of the multiclass model, and how many the binary verdict caught."""
    verdicts = read_table(spark, tables_dir, "verdicts")
    labels = read_table(spark, tables_dir, "analyst_labels")
    versions = read_table(spark, tables_dir, "model_versions")
    cur = with_manifest(current_verdicts(verdicts), versions)
    lab = current_labels(labels).select("file_id", "row_no", F.col("label").alias("class"))
    j = cur.join(lab, on=["file_id", "row_no"], how="inner").where(
        F.col("class").isin(*profile.EXCLUDED_CLASSES)
    )
    counts = j.groupBy("class").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("attack_probability") >= F.col("attack_threshold")).alias("detected"),
    )
    classes = spark.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in profile.EXCLUDED_CLASSES])).alias("class")
    )
    out = classes.join(counts, on="class", how="left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    d = F.coalesce(F.col("detected"), F.lit(0)).cast("bigint")
    return out.select(
        "class", n.alias("n"), d.alias("detected"),
        F.when(n == 0, F.lit(None).cast("double")).otherwise(d / n).alias("share"),
    )


RARE_CLASS_DETECTION_SQL = (
    CURRENT_LABELS_SQL
    + CURRENT_VERDICTS_SQL
    + f"""
, j AS (
  SELECT cl.true_label AS class, cur.attack_probability >= m.attack_threshold AS det
  FROM cur JOIN cl USING (file_id, row_no) JOIN model_versions m USING (model_version)
),
k AS (SELECT unnest(['{profile.EXCLUDED_CLASSES[0]}', '{profile.EXCLUDED_CLASSES[1]}']) AS class)
SELECT k.class, count(j.class) AS n, count(j.class) FILTER (WHERE det) AS detected,
       CASE WHEN count(j.class) = 0 THEN NULL
            ELSE (count(j.class) FILTER (WHERE det)) / count(j.class) END AS share
FROM k LEFT JOIN j USING (class) GROUP BY k.class
"""
)


def label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per version: share of labeled verdicts whose attack-or-normal call matches the analyst."""
    verdicts = read_table(spark, tables_dir, "verdicts")
    labels = read_table(spark, tables_dir, "analyst_labels")
    versions = read_table(spark, tables_dir, "model_versions")
    df = with_gated_class(with_manifest(labeled_verdicts(verdicts, labels), versions))
    agree = (F.col("class") == F.lit(profile.BENIGN)) == (F.col("true_label") == F.lit(profile.BENIGN))
    c = df.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n_labeled"), F.count_if(agree).alias("agree")
    )
    return c.withColumn("share", F.col("agree") / F.col("n_labeled"))


LABEL_AGREEMENT_SQL = (
    CURRENT_LABELS_SQL
    + f"""
, v AS (SELECT DISTINCT ON (verdict_id) * FROM verdicts ORDER BY verdict_id),
g AS (
  SELECT v.*, cl.true_label, m.classes, m.gate_class, m.gate_threshold
  FROM v JOIN cl USING (file_id, row_no) JOIN model_versions m USING (model_version)
),
t AS (SELECT model_version, {_G['class']} AS class, true_label FROM g)
SELECT model_version, count(*) AS n_labeled,
       count(*) FILTER (WHERE (class = '{profile.BENIGN}') = (true_label = '{profile.BENIGN}')) AS agree,
       (count(*) FILTER (WHERE (class = '{profile.BENIGN}') = (true_label = '{profile.BENIGN}'))) / count(*) AS share
FROM t GROUP BY model_version
"""
)


def daily_false_alarm_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per scoring day and version: alert and anomaly rates on analyst-confirmed normal rows."""
    verdicts = read_table(spark, tables_dir, "verdicts")
    labels = read_table(spark, tables_dir, "analyst_labels")
    versions = read_table(spark, tables_dir, "model_versions")
    t = triaged_verdicts(verdicts, versions, 1.0)
    lab = current_labels(labels).where(F.col("label") == F.lit(profile.BENIGN)).select("file_id", "row_no")
    j = t.join(lab, on=["file_id", "row_no"], how="inner")
    c = j.groupBy(F.to_date("scored_at").alias("day"), "model_version").agg(
        F.count(F.lit(1)).alias("benign_n"),
        F.count_if(F.col("class") != F.lit(profile.BENIGN)).alias("alerts"),
        F.count_if(F.col("anomalous")).alias("anomalies"),
    )
    return c.select(
        "day", "model_version", "benign_n", "alerts",
        (F.col("alerts") / F.col("benign_n")).alias("alert_rate"),
        "anomalies",
        (F.col("anomalies") / F.col("benign_n")).alias("anomaly_rate"),
    )


DAILY_FALSE_ALARM_DRIFT_SQL = (
    CURRENT_LABELS_SQL
    + CURRENT_VERDICTS_SQL
    + f"""
, g AS (
  SELECT cur.*, m.classes, m.gate_class, m.gate_threshold, m.cutoff_1
  FROM cur JOIN cl USING (file_id, row_no) JOIN model_versions m USING (model_version)
  WHERE cl.true_label = '{profile.BENIGN}'
),
t AS (SELECT CAST(scored_at AS DATE) AS day, model_version, {_G['class']} AS class,
             coalesce(anomaly_score < cutoff_1, false) AS anomalous FROM g)
SELECT day, model_version, count(*) AS benign_n,
       count(*) FILTER (WHERE class <> '{profile.BENIGN}') AS alerts,
       (count(*) FILTER (WHERE class <> '{profile.BENIGN}')) / count(*) AS alert_rate,
       count(*) FILTER (WHERE anomalous) AS anomalies,
       (count(*) FILTER (WHERE anomalous)) / count(*) AS anomaly_rate
FROM t GROUP BY day, model_version
"""
)


def cv_holdout_gap(
    spark: SparkSession, tables_dir: str, model: str = "trees", technique: str = "weights"
) -> DataFrame:
    """Does each deployed version's macro-F1 on labeled traffic lie within 3 fold deviations of CV?"""
    from flowlens.functions.labels import model_class
    from flowlens.operators.metrics import class_metrics, confusion_counts, macro_scores
    from flowlens.plans.experiments import leaderboard

    lb = leaderboard(spark, tables_dir).where((F.col("model") == model) & (F.col("technique") == technique))
    cv = lb.select(F.col("macro_f1_mean").alias("cv_mean"), F.col("macro_f1_sd").alias("cv_sd"), F.lit(1).alias("_one"))
    verdicts = read_table(spark, tables_dir, "verdicts")
    labels = read_table(spark, tables_dir, "analyst_labels")
    versions = read_table(spark, tables_dir, "model_versions")
    cur = with_gated_class(with_manifest(current_verdicts(verdicts), versions))
    lab = current_labels(labels).select("file_id", "row_no", model_class("label").alias("truth"))
    j = cur.join(lab, ["file_id", "row_no"]).where("truth IS NOT NULL").withColumnRenamed("class", "predicted")
    m = macro_scores(class_metrics(confusion_counts(j, ["model_version"]), ["model_version"]), ["model_version"])
    out = m.withColumn("_one", F.lit(1)).join(cv, "_one")
    gap = F.col("macro_f1") - F.col("cv_mean")
    return out.select(
        "model_version", "cv_mean", "cv_sd", F.col("macro_f1").alias("test_macro_f1"),
        F.col("n").cast("bigint").alias("n_test"), gap.alias("gap"), (F.abs(gap) <= 3 * F.col("cv_sd")).alias("passes"),
    )


def _cv_holdout_gap_sql() -> str:
    from flowlens.functions.labels import model_class_sql
    from flowlens.plans.experiments import LEADERBOARD_SQL, _metrics_sql

    return (
        f"WITH lb AS ({LEADERBOARD_SQL}),\n"
        + CURRENT_LABELS_SQL.replace("WITH l AS", "l AS", 1)
        + CURRENT_VERDICTS_SQL
        + f"""
, g AS (
  SELECT cur.*, {model_class_sql('cl.true_label')} AS truth, m.classes, m.gate_class, m.gate_threshold
  FROM cur JOIN cl USING (file_id, row_no) JOIN model_versions m USING (model_version)
),
q AS (SELECT model_version, truth, {_G['class']} AS predicted FROM g WHERE truth IS NOT NULL)
"""
        + _metrics_sql("model_version", "q")
        + """
, t AS (SELECT model_version, avg(f1) AS test_macro_f1, CAST(sum(support) AS BIGINT) AS n_test FROM cm GROUP BY ALL)
SELECT model_version, lb.macro_f1_mean AS cv_mean, lb.macro_f1_sd AS cv_sd, test_macro_f1, n_test,
       test_macro_f1 - lb.macro_f1_mean AS gap, abs(test_macro_f1 - lb.macro_f1_mean) <= 3 * lb.macro_f1_sd AS passes
FROM t, lb WHERE lb.model = 'trees' AND lb.technique = 'weights'
"""
    )


CV_HOLDOUT_GAP_SQL = _cv_holdout_gap_sql()


GROUPS = ("alerted", "binary_only", "anomaly_only", "unflagged")


def flag_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current verdicts with `group`: the first of alert queue, binary verdict and anomaly detector that flags the row."""
    triaged = triaged_verdicts(read_table(spark, tables_dir, "verdicts"), read_table(spark, tables_dir, "model_versions"))
    group = (
        F.when(F.col("class") != profile.BENIGN, "alerted")
        .when(F.col("attack_probability") >= F.col("attack_threshold"), "binary_only")
        .when(F.col("anomalous"), "anomaly_only")
        .otherwise("unflagged")
    )
    return triaged.withColumn("group", group)


def second_look_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analyst label, how many rows the alert queue holds, how many only another detector flags, and how many none does."""
    truth = current_labels(read_table(spark, tables_dir, "analyst_labels")).select("file_id", "row_no", "label")
    rows = flag_groups(spark, tables_dir).select("file_id", "row_no", "group").join(truth, ["file_id", "row_no"])
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("group") == g).alias(g) for g in GROUPS])


def write_second_look(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write the rows that only the binary verdict or the anomaly detector flags, labeled or not; an existing path is never overwritten."""
    queue = flag_groups(spark, tables_dir).where(F.col("group").isin("binary_only", "anomaly_only"))
    columns = ("file_id", "row_no", "verdict_id", "model_version", "scored_at", "attack_probability", "anomaly_score", "group")
    queue.select(*columns).write.mode("errorifexists").parquet(path)


SECOND_LOOK_REVIEW_SQL = (
    CURRENT_LABELS_SQL
    + CURRENT_VERDICTS_SQL
    + f"""
, g AS (
  SELECT file_id, row_no,
         CASE WHEN {_G['class']} <> '{profile.BENIGN}' THEN 'alerted'
              WHEN attack_probability >= attack_threshold THEN 'binary_only'
              WHEN anomaly_score < cutoff_1 THEN 'anomaly_only' ELSE 'unflagged' END AS flagged
  FROM cur LEFT JOIN model_versions USING (model_version)
)
SELECT true_label AS label, count(*) AS n, {', '.join(f"count(*) FILTER (flagged = '{x}') AS {x}" for x in GROUPS)}
FROM g JOIN cl USING (file_id, row_no) GROUP BY true_label
"""
)
