"""Hourly scored rows, alerts and anomalies from the scorer's log read as a stream.

Records arrive in logging order, days after they were scored, and some are
logged twice.  Copies are dropped by verdict_id within a 4-day watermark on
scoring time (dedup state stays bounded), the static manifest is joined per
batch, and hourly windows are aggregated with one small state row per hour.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.operators.verdicts import anomalous, with_gated_class, with_manifest
from flowlens.session import checkpoint_root
from flowlens.sources.tables import read_table

LATENESS = "4 days"
#: Size of the files read in one batch, at most; a batch costs seconds however little it reads.
BATCH_BYTES = 256 << 20


def hourly_alert_counts(verdict_stream: DataFrame, versions: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming aggregation: per hour of scored_at, distinct verdicts, alerts and anomalies."""
    # Watermarks need instants.  The hours are those of scored_at itself, which has no time zone.
    timed = verdict_stream.withColumn("_event", F.col("scored_at").cast("timestamp"))
    deduped = timed.withWatermark("_event", lateness).dropDuplicatesWithinWatermark(["verdict_id"])
    g = with_gated_class(with_manifest(deduped, versions))
    g = g.withColumn("anomalous", anomalous(F.col("anomaly_score"), F.col("cutoff_1")))
    return g.groupBy(F.window("scored_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("verdicts"),
        F.count_if(F.col("class") != F.lit(profile.BENIGN)).alias("alerts"),
        F.count_if("anomalous").alias("anomalies"),
    )


def run_alert_counts(
    spark: SparkSession, verdicts_path: str, versions: DataFrame, checkpoint: str, query_name: str
) -> DataFrame:
    """Drive the stream over everything available and return the final per-hour table."""
    schema = spark.read.parquet(verdicts_path).schema
    stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(verdicts_path)
    counts = hourly_alert_counts(stream, versions)
    q = (
        counts.writeStream.outputMode("complete")
        .format("memory")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.table(query_name).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"), "verdicts", "alerts", "anomalies"
    )


def stream_alert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of scoring time: verdicts, alerts and anomalies, from the log read as a stream."""
    versions = read_table(spark, tables_dir, "model_versions")
    run = uuid.uuid4().hex[:12]
    checkpoint = f"{checkpoint_root(spark)}/stream_alert_counts/{run}"
    # A one-character class turns the table file into a glob the file stream source accepts.
    path = f"{tables_dir.rstrip('/')}/verdicts.parque[t]"
    return run_alert_counts(spark, path, versions, checkpoint, f"alerts_{run}")
