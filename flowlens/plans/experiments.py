"""Reports over stored out-of-fold predictions of earlier cross-validation runs.

Every report starts from the same join of fold_predictions to the flows' model
class and the argmax class (model_versions class order, first on ties), so one
query covers all models, techniques and folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.gating import gated_columns
from flowlens.functions.labels import model_class_sql, normalize_label_sql
from flowlens.operators.metrics import (
    average_precision,
    class_grid,
    class_literal,
    class_metrics,
    confusion_counts,
    dense_class_metrics,
    macro_scores,
    pr_points,
    predictions_with_truth,
    score_counts,
)
from flowlens.sources.tables import read_table

RUN = ["model", "technique"]
RUN_FOLD = ["model", "technique", "fold"]


def latest_classes(spark: SparkSession, tables_dir: str) -> list[str]:
    """Class order of the most recent model manifest (a one-row read)."""
    versions = read_table(spark, tables_dir, "model_versions")
    row = versions.orderBy(F.desc("trained_at")).select("classes").first()
    return list(row["classes"])


def oof_predictions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[str]]:
    classes = latest_classes(spark, tables_dir)
    pred = predictions_with_truth(
        read_table(spark, tables_dir, "fold_predictions"), read_table(spark, tables_dir, "flow_records"), classes
    )
    return pred, classes


# ---------------------------------------------------------------- shared SQL
_TRUTH = model_class_sql("nl")
PREDICTIONS_SQL = f"""
WITH m AS (SELECT classes FROM model_versions ORDER BY trained_at DESC LIMIT 1),
fr AS (SELECT flow_id, {_TRUTH} AS truth FROM (SELECT flow_id, {normalize_label_sql('label')} AS nl FROM flow_records)),
p AS (
  SELECT fp.model, fp.technique, fp.fold, fp.flow_id, fp.class_probs, fr.truth,
         m.classes[list_position(fp.class_probs, list_max(fp.class_probs))] AS predicted
  FROM fold_predictions fp JOIN fr USING (flow_id) CROSS JOIN m WHERE fr.truth IS NOT NULL
)
"""


def _metrics_sql(group: str, src: str = "p", tag: str = "") -> str:
    return f"""
, c{tag} AS (SELECT {group}, truth, predicted, count(*) AS n FROM {src} GROUP BY ALL),
s{tag} AS (SELECT {group}, truth AS class, sum(n) AS support FROM c{tag} GROUP BY ALL),
pn{tag} AS (SELECT {group}, predicted AS class, sum(n) AS predicted_n FROM c{tag} GROUP BY ALL),
tp{tag} AS (SELECT {group}, truth AS class, sum(n) AS tp FROM c{tag} WHERE truth = predicted GROUP BY ALL),
cm0{tag} AS (
  SELECT {group}, class, CAST(coalesce(support, 0) AS BIGINT) AS support,
         CAST(coalesce(predicted_n, 0) AS BIGINT) AS predicted_n, CAST(coalesce(tp, 0) AS BIGINT) AS tp
  FROM s{tag} FULL JOIN pn{tag} USING ({group}, class) LEFT JOIN tp{tag} USING ({group}, class)
),
cm1{tag} AS (
  SELECT *, CASE WHEN predicted_n = 0 THEN 0.0 ELSE tp / predicted_n END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM cm0{tag}
),
cm{tag} AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM cm1{tag})
"""


_SCORES_SQL = """
, e AS (SELECT model, technique, fold, truth, unnest(class_probs) AS score, unnest(range(1, len(class_probs) + 1)) AS pos FROM p),
sc AS (
  SELECT model, technique, fold, m.classes[pos] AS class, score, count(*) AS n,
         count(*) FILTER (WHERE truth = m.classes[pos]) AS npos
  FROM e CROSS JOIN m GROUP BY ALL
)
"""


def _ap_sql(group: str, src: str) -> str:
    return f"""
SELECT {group}, class, CASE WHEN max(positives) = 0 THEN 0.0 ELSE sum(npos * cum_pos / cum_n) / max(positives) END AS ap,
       CAST(max(positives) AS BIGINT) AS positives
FROM (
  SELECT *, sum(n) OVER w AS cum_n, sum(npos) OVER w AS cum_pos,
         sum(npos) OVER (PARTITION BY {group}, class) AS positives
  FROM {src} WINDOW w AS (PARTITION BY {group}, class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) GROUP BY {group}, class
"""


# ---------------------------------------------------------------- reports
def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense actual x predicted counts per model and technique, pooled over folds."""
    pred, classes = oof_predictions(spark, tables_dir)
    counts = confusion_counts(pred, RUN)
    grid = class_grid(class_grid(counts.select(*RUN).distinct(), classes, "actual"), classes, "predicted")
    c = counts.select(*RUN, F.col("truth").alias("actual"), "predicted", "n")
    out = grid.join(c, on=[*RUN, "actual", "predicted"], how="left")
    return out.select(*RUN, "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


CONFUSION_MATRIX_SQL = (
    PREDICTIONS_SQL
    + """
, r AS (SELECT DISTINCT model, technique FROM p),
g AS (SELECT r.model, r.technique, a.c AS actual, b.c AS predicted
      FROM r, (SELECT unnest(classes) AS c FROM m) a, (SELECT unnest(classes) AS c FROM m) b),
c AS (SELECT model, technique, truth AS actual, predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT model, technique, actual, predicted, CAST(coalesce(n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (model, technique, actual, predicted)
"""
)


def confusion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-normalised confusion shares, actual classes ranked by size."""
    dense = confusion_matrix(spark, tables_dir)
    rows = F.sum("n").over(Window.partitionBy(*RUN, "actual"))
    with_rows = dense.withColumn("_rows", rows)
    sizes = with_rows.select(*RUN, "actual", "_rows").distinct()
    rank = F.row_number().over(Window.partitionBy(*RUN).orderBy(F.desc("_rows"), "actual"))
    ranks = sizes.select(*RUN, "actual", rank.cast("int").alias("actual_rank"))
    out = with_rows.join(ranks, on=[*RUN, "actual"])
    share = F.when(F.col("_rows") == 0, F.lit(None).cast("double")).otherwise(F.col("n") / F.col("_rows"))
    return out.select(*RUN, "actual", "predicted", share.alias("share"), "actual_rank")


CONFUSION_RATES_SQL = (
    CONFUSION_MATRIX_SQL.replace("SELECT model, technique, actual, predicted, CAST(coalesce(n, 0) AS BIGINT) AS n\nFROM g LEFT JOIN c USING (model, technique, actual, predicted)",
    """, d AS (SELECT model, technique, actual, predicted, CAST(coalesce(n, 0) AS BIGINT) AS n
      FROM g LEFT JOIN c USING (model, technique, actual, predicted)),
rw AS (SELECT model, technique, actual, sum(n) AS rows_n FROM d GROUP BY ALL),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY model, technique ORDER BY rows_n DESC, actual) AS INTEGER) AS actual_rank FROM rw)
SELECT d.model, d.technique, d.actual, d.predicted, CASE WHEN rows_n = 0 THEN NULL ELSE n / rows_n END AS share, actual_rank
FROM d JOIN rk USING (model, technique, actual)""")
)


def class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled precision, recall, F1 and support per class, with macro and weighted averages."""
    pred, _ = oof_predictions(spark, tables_dir)
    m = class_metrics(confusion_counts(pred, RUN), RUN)
    per = m.select(*RUN, "class", "precision", "recall", "f1", "support")
    tot = per.groupBy(*RUN).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("bigint").alias("all"),
    )
    macro = tot.select(*RUN, F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("all").alias("support"))
    weighted = tot.select(*RUN, F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"),
                          F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("all").alias("support"))
    return per.unionByName(macro).unionByName(weighted)


CLASS_REPORT_SQL = (
    PREDICTIONS_SQL
    + _metrics_sql("model, technique")
    + """
SELECT model, technique, class, precision, recall, f1, support FROM cm
UNION ALL
SELECT model, technique, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM cm GROUP BY ALL
UNION ALL
SELECT model, technique, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM cm GROUP BY ALL
"""
)


def fold_macro_f1(pred: DataFrame) -> DataFrame:
    m = class_metrics(confusion_counts(pred, RUN_FOLD), RUN_FOLD)
    return macro_scores(m, RUN_FOLD)


def macro_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold macro-F1 over all classes present and over the attack classes only."""
    pred, _ = oof_predictions(spark, tables_dir)
    return fold_macro_f1(pred).select(*RUN_FOLD, F.col("n").cast("bigint"), "macro_f1", "macro_f1_attacks")


MACRO_F1_SQL = (
    PREDICTIONS_SQL
    + _metrics_sql("model, technique, fold")
    + f"""
SELECT model, technique, fold, CAST(sum(support) AS BIGINT) AS n, avg(f1) AS macro_f1,
       avg(f1) FILTER (WHERE class <> '{profile.BENIGN}') AS macro_f1_attacks
FROM cm GROUP BY ALL
"""
)


def _ap_table(pred: DataFrame, classes: Sequence[str]) -> DataFrame:
    sc = score_counts(pred, RUN_FOLD, classes)
    per_fold = average_precision(sc, [*RUN_FOLD, "class"])
    pooled_scores = sc.groupBy(*RUN, "class", "score").agg(F.sum("n").alias("n"), F.sum("npos").alias("npos"))
    pooled = average_precision(pooled_scores, [*RUN, "class"]).withColumn("fold", F.lit(None).cast("int"))
    return per_fold.unionByName(pooled)


def average_precision_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-vs-rest step-wise average precision per class, per fold and pooled (fold null)."""
    pred, classes = oof_predictions(spark, tables_dir)
    return _ap_table(pred, classes).select(*RUN_FOLD, "class", "ap", "positives")


AVERAGE_PRECISION_SQL = (
    PREDICTIONS_SQL
    + _SCORES_SQL
    + ", ps AS (SELECT model, technique, class, score, sum(n) AS n, sum(npos) AS npos FROM sc GROUP BY ALL)\n"
    + "SELECT * FROM ("
    + _ap_sql("model, technique, fold", "sc")
    + ") UNION ALL SELECT model, technique, CAST(NULL AS INTEGER) AS fold, class, ap, positives FROM ("
    + _ap_sql("model, technique", "ps")
    + ")"
)


def pr_curve(
    spark: SparkSession, tables_dir: str, classes_of_interest: Sequence[str] = profile.PR_CURVE_CLASSES
) -> DataFrame:
    """Pooled one-vs-rest precision-recall points of the minority classes, at most 400 per curve."""
    pred, classes = oof_predictions(spark, tables_dir)
    sc = score_counts(pred, RUN, classes).where(F.col("class").isin(*classes_of_interest))
    return pr_points(sc, [*RUN, "class"]).select(*RUN, "class", "position", "precision", "recall")


def _pr_curve_sql() -> str:
    wanted = ", ".join(f"'{c}'" for c in profile.PR_CURVE_CLASSES)
    return (
        PREDICTIONS_SQL
        + _SCORES_SQL
        + f"""
, ps AS (SELECT model, technique, class, score, sum(n) AS n, sum(npos) AS npos FROM sc WHERE class IN ({wanted}) GROUP BY ALL),
cu AS (
  SELECT *, sum(n) OVER w AS cum_n, sum(npos) OVER w AS cum_pos, sum(npos) OVER (PARTITION BY model, technique, class) AS positives
  FROM ps WINDOW w AS (PARTITION BY model, technique, class ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pts AS (
  SELECT model, technique, class, score, cum_pos / cum_n AS precision,
         CASE WHEN positives = 0 THEN 1.0 ELSE cum_pos / positives END AS recall FROM cu
  UNION ALL
  SELECT DISTINCT model, technique, class, 'inf'::DOUBLE, 1.0, 0.0 FROM ps
),
num AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY model, technique, class ORDER BY score) - 1 AS INTEGER) AS position,
         count(*) OVER (PARTITION BY model, technique, class) AS n_pts FROM pts
)
SELECT model, technique, class, position, precision, recall FROM num
WHERE n_pts <= 400 OR (((position * 399 + n_pts - 2) // (n_pts - 1)) * (n_pts - 1)) // 399 = position
"""
    )


PR_CURVE_SQL = _pr_curve_sql()


def leaderboard_from(fold_scores: DataFrame) -> DataFrame:
    agg = fold_scores.groupBy(*RUN).agg(
        F.avg("macro_f1").alias("macro_f1_mean"),
        F.stddev_pop("macro_f1").alias("macro_f1_sd"),
        F.count(F.lit(1)).cast("int").alias("folds"),
    )
    rank = F.row_number().over(Window.orderBy(F.desc("macro_f1_mean"), *RUN))
    # One row per model and technique: the ranking window runs over that small table.
    return agg.withColumn("rank", rank.cast("int"))


def leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model and technique combinations by mean fold macro-F1, with the population deviation."""
    pred, _ = oof_predictions(spark, tables_dir)
    return leaderboard_from(fold_macro_f1(pred)).select(*RUN, "macro_f1_mean", "macro_f1_sd", "folds", "rank")


LEADERBOARD_SQL = (
    MACRO_F1_SQL.replace(
        """SELECT model, technique, fold, CAST(sum(support) AS BIGINT) AS n, avg(f1) AS macro_f1,""",
        """, mf AS (SELECT model, technique, fold, CAST(sum(support) AS BIGINT) AS n, avg(f1) AS macro_f1,""",
    ).replace("FROM cm GROUP BY ALL\n", "FROM cm GROUP BY ALL)\n")
    + """
SELECT model, technique, avg(macro_f1) AS macro_f1_mean, stddev_pop(macro_f1) AS macro_f1_sd,
       CAST(count(*) AS INTEGER) AS folds,
       CAST(row_number() OVER (ORDER BY avg(macro_f1) DESC, model, technique) AS INTEGER) AS rank
FROM mf GROUP BY model, technique
"""
)


def per_fold_class_table(pred: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Per model, technique, fold and each class: support, tp, recall, precision, f1, ap."""
    counts = confusion_counts(pred, RUN_FOLD)
    dense = dense_class_metrics(counts, RUN_FOLD, classes)
    sc = score_counts(pred, RUN_FOLD, classes)
    ap = average_precision(sc, [*RUN_FOLD, "class"]).select(*RUN_FOLD, "class", "ap")
    return dense.join(ap, on=[*RUN_FOLD, "class"], how="left").select(
        *RUN_FOLD, "class", "support", "tp", "recall", "precision", "f1", F.coalesce("ap", F.lit(0.0)).alias("ap")
    )


def condense_experiment_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold, per-class metrics of every stored cross-validation run."""
    pred, classes = oof_predictions(spark, tables_dir)
    return per_fold_class_table(pred, classes)


def _dense_sql() -> str:
    return (
        PREDICTIONS_SQL
        + _metrics_sql("model, technique, fold")
        + _SCORES_SQL
        + """
, ap AS ("""
        + _ap_sql("model, technique, fold", "sc")
        + """),
r AS (SELECT DISTINCT model, technique, fold FROM p),
g AS (SELECT r.*, x.class FROM r, (SELECT unnest(classes) AS class FROM m) x),
dense AS (
  SELECT g.model, g.technique, g.fold, g.class, CAST(coalesce(cm.support, 0) AS BIGINT) AS support,
         CAST(coalesce(cm.tp, 0) AS BIGINT) AS tp, coalesce(cm.recall, 0.0) AS recall,
         coalesce(cm.precision, 0.0) AS precision, coalesce(cm.f1, 0.0) AS f1, coalesce(ap.ap, 0.0) AS ap
  FROM g LEFT JOIN cm USING (model, technique, fold, class) LEFT JOIN ap USING (model, technique, fold, class)
)
"""
    )


CONDENSE_EXPERIMENT_RESULTS_SQL = _dense_sql() + "SELECT * FROM dense"


def class_fold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation over folds of per-class recall, precision and average precision."""
    pred, classes = oof_predictions(spark, tables_dir)
    t = per_fold_class_table(pred, classes)
    long = t.unpivot([*RUN_FOLD, "class"], ["recall", "precision", "ap"], "metric", "value")
    return long.groupBy(*RUN, "class", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("sd")
    )


CLASS_FOLD_SUMMARY_SQL = (
    _dense_sql()
    + """
, l AS (UNPIVOT dense ON recall, precision, ap INTO NAME metric VALUE value)
SELECT model, technique, class, metric, avg(value) AS mean,
       CASE WHEN count(*) < 2 THEN NULL ELSE stddev_samp(value) END AS sd
FROM l GROUP BY ALL
"""
)

PIVOT_CLASSES = {
    "bot": "Bot",
    "web_attack": "Web Attack",
    "ssh_patator": "SSH-Patator",
    "dos_slowhttptest": "DoS Slowhttptest",
    "dos_slowloris": "DoS slowloris",
    "benign": profile.BENIGN,
}


def metric_pivot(spark: SparkSession, tables_dir: str, as_text: bool = False) -> DataFrame:
    """Minority-class metrics side by side, one row per metric, model and technique.

    Cells are means over folds, or with `as_text` 'mean ± sd' with three
    decimals.  Average precision is given for the minority classes only.
    """
    cell = F.col("mean")
    if as_text:
        cell = F.format_string("%.3f ± %.3f", "mean", "sd")
        cell = F.when(F.col("sd").isNull(), F.format_string("%.3f", "mean")).otherwise(cell)
    shown = ~((F.col("class") == profile.BENIGN) & (F.col("metric") == "ap"))
    cells = [F.max(F.when((F.col("class") == c) & shown, cell)).alias(name) for name, c in PIVOT_CLASSES.items()]
    return class_fold_summary(spark, tables_dir).groupBy("metric", *RUN).agg(*cells)


METRIC_PIVOT_SQL = f"""
SELECT metric, model, technique,
       {', '.join(f"max(mean) FILTER (class = '{c}' AND (class <> '{profile.BENIGN}' OR metric <> 'ap')) AS {name}" for name, c in PIVOT_CLASSES.items())}
FROM ({CLASS_FOLD_SUMMARY_SQL}) GROUP BY ALL
"""


def false_alarm_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of benign flows predicted as an attack, and the three classes taking most of them."""
    pred, _ = oof_predictions(spark, tables_dir)
    counts = confusion_counts(pred, RUN).where(F.col("truth") == F.lit(profile.BENIGN))
    wrong = counts.where(F.col("predicted") != F.lit(profile.BENIGN))
    top = wrong.groupBy(*RUN).agg(
        F.slice(F.sort_array(F.collect_list(F.struct(-F.col("n"), F.col("predicted")))), 1, 3).alias("_t")
    ).select(*RUN, F.transform("_t", lambda s: s["predicted"]).alias("top_classes"))
    tot = counts.groupBy(*RUN).agg(
        F.sum("n").cast("bigint").alias("benign_n"),
        F.sum(F.when(F.col("predicted") != F.lit(profile.BENIGN), F.col("n")).otherwise(0)).cast("bigint").alias(
            "false_alarms"
        ),
    )
    runs = pred.select(*RUN).distinct()
    out = runs.join(tot, RUN, "left").join(top, RUN, "left")
    b = F.coalesce("benign_n", F.lit(0)).cast("bigint")
    fa = F.coalesce("false_alarms", F.lit(0)).cast("bigint")
    return out.select(
        *RUN, b.alias("benign_n"), fa.alias("false_alarms"),
        F.when(b == 0, F.lit(0.0)).otherwise(fa / b).alias("rate"),
        F.coalesce("top_classes", F.array().cast("array<string>")).alias("top_classes"),
    )


FALSE_ALARM_BREAKDOWN_SQL = (
    PREDICTIONS_SQL
    + f"""
, c AS (SELECT model, technique, predicted, count(*) AS n FROM p WHERE truth = '{profile.BENIGN}' GROUP BY ALL),
t AS (SELECT model, technique, list(predicted ORDER BY n DESC, predicted)[1:3] AS top_classes
      FROM c WHERE predicted <> '{profile.BENIGN}' GROUP BY ALL),
b AS (SELECT model, technique, CAST(sum(n) AS BIGINT) AS benign_n,
             CAST(coalesce(sum(n) FILTER (WHERE predicted <> '{profile.BENIGN}'), 0) AS BIGINT) AS false_alarms
      FROM c GROUP BY ALL),
r AS (SELECT DISTINCT model, technique FROM p)
SELECT model, technique, coalesce(benign_n, 0) AS benign_n, coalesce(false_alarms, 0) AS false_alarms,
       CASE WHEN coalesce(benign_n, 0) = 0 THEN 0.0 ELSE false_alarms / benign_n END AS rate,
       coalesce(top_classes, []) AS top_classes
FROM r LEFT JOIN b USING (model, technique) LEFT JOIN t USING (model, technique)
"""
)


def majority_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Macro-F1 of predicting, in each fold, the most frequent class of the other folds."""
    classes = latest_classes(spark, tables_dir)
    pairs = read_table(spark, tables_dir, "fold_predictions").select("flow_id", "fold").distinct()
    flows = read_table(spark, tables_dir, "flow_records")
    from flowlens.functions.labels import model_class, normalize_label

    truth = flows.select("flow_id", model_class(normalize_label("label")).alias("truth")).where("truth IS NOT NULL")
    rows = pairs.join(truth, "flow_id")
    per = rows.groupBy("fold", "truth").agg(F.count(F.lit(1)).alias("n"))
    # Small tables from here on: one row per fold and class.
    folds = per.select("fold").distinct()
    known = F.array_position(class_literal(classes), F.col("truth"))
    every = class_grid(folds, classes, "truth").select("truth").union(per.select("truth")).distinct()
    grid = folds.join(every, F.lit(True)).withColumn("order", F.when(known > 0, known).otherwise(len(classes) + 1))
    g = grid.join(per, ["fold", "truth"], "left").fillna(0, ["n"])
    tot = g.groupBy("truth").agg(F.sum("n").alias("total"))
    g = g.join(tot, "truth").withColumn("others", F.col("total") - F.col("n"))
    choice = g.groupBy("fold").agg(
        F.min_by("truth", F.struct(-F.col("others"), "order", "truth")).alias("predicted_class"),
        F.sum("n").alias("n_test"),
    )
    j = g.join(choice, "fold")
    is_pred = F.col("truth") == F.col("predicted_class")
    prec = F.when(F.col("n_test") == 0, 0.0).otherwise(F.col("n") / F.col("n_test"))
    f1v = F.when(is_pred & (F.col("n") > 0), 2 * prec * 1.0 / (prec + 1.0)).otherwise(0.0)
    present = (F.col("n") > 0) | is_pred
    return j.where(present).groupBy("fold", "predicted_class").agg(
        F.first("n_test").cast("bigint").alias("n_test"), F.avg(f1v).alias("macro_f1")
    )


MAJORITY_BASELINE_SQL = f"""
WITH m AS (SELECT classes FROM model_versions ORDER BY trained_at DESC LIMIT 1),
fr AS (SELECT flow_id, {_TRUTH} AS truth FROM (SELECT flow_id, {normalize_label_sql('label')} AS nl FROM flow_records)),
rows AS (SELECT DISTINCT fp.flow_id, fp.fold, fr.truth FROM fold_predictions fp JOIN fr USING (flow_id) WHERE truth IS NOT NULL),
folds AS (SELECT DISTINCT fold FROM rows),
k AS (SELECT unnest(classes) AS c, unnest(range(1, len(classes) + 1)) AS o FROM m),
kk AS (SELECT * FROM k UNION ALL SELECT DISTINCT truth, 1000 FROM rows WHERE truth NOT IN (SELECT c FROM k)),
g AS (SELECT fold, c AS truth, o AS ord FROM folds, kk),
per AS (SELECT fold, truth, count(*) AS n FROM rows GROUP BY ALL),
gg AS (SELECT g.*, coalesce(per.n, 0) AS n FROM g LEFT JOIN per USING (fold, truth)),
tot AS (SELECT truth, sum(n) AS total FROM gg GROUP BY truth),
x AS (SELECT gg.*, total - n AS others FROM gg JOIN tot USING (truth)),
ch AS (SELECT fold, arg_max(truth, (others, -ord)) AS predicted_class, sum(n) AS n_test FROM x GROUP BY fold),
j AS (SELECT x.*, ch.predicted_class, ch.n_test FROM x JOIN ch USING (fold))
SELECT fold, predicted_class, CAST(any_value(n_test) AS BIGINT) AS n_test,
       avg(CASE WHEN truth = predicted_class AND n > 0 THEN 2 * (n / n_test) / ((n / n_test) + 1.0) ELSE 0.0 END) AS macro_f1
FROM j WHERE n > 0 OR truth = predicted_class GROUP BY fold, predicted_class
"""

GATE_THRESHOLDS = (0.5, 0.9, 0.95, 0.99, 0.995, 0.999, 0.9999)


def gate_sweep(
    spark: SparkSession,
    tables_dir: str,
    model: str = "trees",
    technique: str = "weights",
    thresholds: Sequence[float] = GATE_THRESHOLDS,
    gate_class: str = profile.GATE_CLASS,
) -> DataFrame:
    """Gated-class precision, recall and macro-F1 at each candidate gate, on pooled OOF rows."""
    pred, classes = oof_predictions(spark, tables_dir)
    pred = pred.where((F.col("model") == model) & (F.col("technique") == technique))
    swept = pred.select("truth", "class_probs", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    gated = gated_columns(F.col("class_probs"), class_literal(classes), F.lit(gate_class), F.col("threshold"))
    swept = swept.select("threshold", "truth", gated["class"].alias("predicted"))
    m = class_metrics(confusion_counts(swept, ["threshold"]), ["threshold"])
    macro = m.groupBy("threshold").agg(F.avg("f1").alias("macro_f1"))
    bot = m.where(F.col("class") == gate_class).select(
        "threshold", F.col("predicted_n").alias("bot_predicted"),
        F.col("precision").alias("bot_precision"), F.col("recall").alias("bot_recall"),
    )
    grid = spark.range(1).select(F.explode(F.array(*[F.lit(float(t)) for t in thresholds])).alias("threshold"))
    out = grid.join(bot, "threshold", "left").join(macro, "threshold", "left")
    return out.select(
        "threshold",
        F.coalesce("bot_predicted", F.lit(0)).cast("bigint").alias("bot_predicted"),
        F.coalesce("bot_precision", F.lit(0.0)).alias("bot_precision"),
        F.coalesce("bot_recall", F.lit(0.0)).alias("bot_recall"),
        "macro_f1",
    )


def _gate_sweep_sql() -> str:
    from flowlens.functions.gating import gated_sql

    g = gated_sql("class_probs", "classes", f"'{profile.GATE_CLASS}'", "threshold")
    ts = ", ".join(str(t) for t in GATE_THRESHOLDS)
    return (
        PREDICTIONS_SQL
        + f"""
, sw AS (SELECT p.truth, p.class_probs, m.classes, t.threshold FROM p CROSS JOIN m
         CROSS JOIN (SELECT unnest([{ts}]) AS threshold) t WHERE model = 'trees' AND technique = 'weights'),
q AS (SELECT threshold, truth, {g['class']} AS predicted FROM sw)
"""
        + _metrics_sql("threshold", "q")
        + f"""
, mac AS (SELECT threshold, avg(f1) AS macro_f1 FROM cm GROUP BY threshold),
bot AS (SELECT threshold, predicted_n AS bot_predicted, precision AS bot_precision, recall AS bot_recall FROM cm WHERE class = '{profile.GATE_CLASS}'),
grid AS (SELECT unnest([{ts}]) AS threshold)
SELECT grid.threshold, CAST(coalesce(bot_predicted, 0) AS BIGINT) AS bot_predicted, coalesce(bot_precision, 0.0) AS bot_precision,
       coalesce(bot_recall, 0.0) AS bot_recall, macro_f1
FROM grid LEFT JOIN bot USING (threshold) LEFT JOIN mac USING (threshold)
"""
    )


GATE_SWEEP_SQL = _gate_sweep_sql()


def write_experiment_reports(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the leaderboard, class-by-fold summary, PR curves and confusion matrix as CSV folders."""
    reports = {
        "leaderboard": leaderboard(spark, tables_dir),
        "class_fold_summary": class_fold_summary(spark, tables_dir),
        "pr_curve": pr_curve(spark, tables_dir),
        "confusion_matrix": confusion_matrix(spark, tables_dir),
    }
    for name, df in reports.items():
        df.write.mode("errorifexists").option("header", True).csv(f"{out_dir.rstrip('/')}/{name}")


def scan_results(
    spark: SparkSession, tables_dir: str, model: str = "trees", technique: str = "weights"
) -> DataFrame:
    """Stored evaluation results for one variant and decision rule, classes ordered by support.

    The per-class pooled report of the chosen run, with a display order
    (1 = most supported class) and the averages last.
    """
    rep = class_report(spark, tables_dir).where((F.col("model") == model) & (F.col("technique") == technique))
    is_avg = F.col("class").isin("macro avg", "weighted avg")
    # One row per class of one run: the ordering window runs over that small table.
    order = F.row_number().over(Window.orderBy(is_avg.cast("int"), F.desc("support"), "class"))
    return rep.withColumn("display_order", order.cast("int"))
