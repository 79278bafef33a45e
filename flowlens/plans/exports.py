"""Alert queues as CSV for analysts, with every flow as its upload delivered it."""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.operators.verdicts import triaged_verdicts
from flowlens.plans.triage import TRIAGED_VERDICTS_SQL, select_alerts
from flowlens.sources.tables import read_table

HEADINGS = {
    "row_no": "Row",
    "class": "Attack type",
    "confidence": "Confidence",
    "verdict": "Verdict",
    "attack_probability": "Attack probability",
    "anomalous": "Anomalous",
    "anomaly_score": "Anomaly score",
}
#: Upload rows whose alerts share one CSV part, so that a huge upload is written by many tasks.
PART_ROWS = 1_000_000


def alert_export(spark: SparkSession, tables_dir: str, budget_pct: float = 1.0, **choice) -> DataFrame:
    """Every alert beside the raw header and cells of its flow.

    `choice` takes the types, min_confidence and mode of `select_alerts`.  Of
    repeated lines the one with the smallest line_id counts; where the file or
    the line is missing, its columns are null.
    """
    verdicts, versions = (read_table(spark, tables_dir, t) for t in ("verdicts", "model_versions"))
    alerts = select_alerts(triaged_verdicts(verdicts, versions, budget_pct), **choice)
    files = read_table(spark, tables_dir, "csv_files").groupBy("file_id").agg(F.min("path").alias("path"))
    lines = read_table(spark, tables_dir, "csv_lines").select("file_id", "line_no", "line_id", "text")
    first = F.min_by("text", "line_id")
    names = lines.where("line_no = 1").groupBy("file_id").agg(F.split(first, ",", -1).alias("raw_names"))
    wanted = alerts.select("file_id", (F.col("row_no") + 1).alias("line_no"))
    cells = lines.join(wanted, ["file_id", "line_no"], "left_semi").groupBy("file_id", (F.col("line_no") - 1).alias("row_no"))
    cells = cells.agg(F.split(first, ",", -1).alias("raw_cells"))
    verdict = F.when(F.col("attack_probability") >= F.col("attack_threshold"), "Attack").otherwise("Normal")
    return (
        alerts.withColumn("verdict", verdict)
        .join(files, "file_id", "left").join(names, "file_id", "left").join(cells, ["file_id", "row_no"], "left")
        .select("file_id", "path", "row_no", "class", "confidence", "verdict", "attack_probability", "anomalous",
                "anomaly_score", "raw_names", "raw_cells")
    )


ALERT_EXPORT_SQL = (
    TRIAGED_VERDICTS_SQL
    + f"""
, l AS (SELECT file_id, line_no, arg_min(text, line_id) AS text FROM csv_lines GROUP BY ALL),
f AS (SELECT file_id, min(path) AS path FROM csv_files GROUP BY file_id)
SELECT t.file_id, f.path, t.row_no, t.class, t.confidence,
       CASE WHEN t.attack_probability >= t.attack_threshold THEN 'Attack' ELSE 'Normal' END AS verdict,
       t.attack_probability, t.anomalous, t.anomaly_score,
       string_split(h.text, ',') AS raw_names, string_split(r.text, ',') AS raw_cells
FROM t LEFT JOIN f ON f.file_id = t.file_id
LEFT JOIN l h ON h.file_id = t.file_id AND h.line_no = 1
LEFT JOIN l r ON r.file_id = t.file_id AND r.line_no = t.row_no + 1
WHERE t.class <> '{profile.BENIGN}'
"""
)


def _csv_line(cells: Column) -> Column:
    """Cells joined by commas; those that a reader would split or trim are quoted."""
    quoted = lambda c: F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.array_join(F.transform(cells, lambda c: F.when(c.rlike(r'[",\r\n]|^\s|\s$'), quoted(c)).otherwise(c)), ",", "")


def write_alerts(alerts: DataFrame, out_dir: str) -> None:
    """Write rows of `alert_export` as UTF-8 CSV, one folder per upload: `out_dir`/file_id=N/part=M/.

    Every CSV file starts with a header: readable headings, then the header
    names of the upload.  An existing folder is never overwritten.
    """
    none = F.array().cast("array<string>")
    values = F.array(*[F.col(c).cast("string") for c in HEADINGS])
    part = F.floor(F.col("row_no") / PART_ROWS).alias("part")
    rows = alerts.select("file_id", part, "row_no", _csv_line(F.concat(values, F.coalesce("raw_cells", none))).alias("line"))
    headings = F.array(*[F.lit(h) for h in HEADINGS.values()])
    heads = alerts.select("file_id", part, F.lit(-1).cast("bigint").alias("row_no"), F.coalesce("raw_names", none).alias("names")).distinct()
    heads = heads.select("file_id", "part", "row_no", _csv_line(F.concat(headings, "names")).alias("line"))
    lines = heads.union(rows).repartition("file_id", "part").sortWithinPartitions("file_id", "part", "row_no")
    # The lines are complete CSV, so the writer must neither quote nor trim them.
    as_is = {"sep": "\u0001", "quote": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    lines.select("file_id", "part", "line").write.partitionBy("file_id", "part").options(**as_is).csv(out_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description="Write the alert queue of every upload as CSV.")
    parser.add_argument("tables_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--budget", type=float, default=1.0, choices=profile.BUDGETS, help="anomaly budget in percent")
    args = parser.parse_args()
    session = SparkSession.builder.appName("alert-export").getOrCreate()
    write_alerts(alert_export(session, args.tables_dir, args.budget), args.out_dir)
