"""Consolidate raw capture CSV files into one typed flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.labels import normalize_label
from flowlens.sources.csv_text import capture_value, cell_at, data_lines, file_lines, headers
from flowlens.sources.tables import read_table


class RepeatedColumnMismatch(ValueError):
    """A capture's repeated column differs from the original column."""


def consolidate(files: DataFrame, lines: DataFrame, measures=profile.MEASURES) -> DataFrame:
    """Parse every capture file into typed rows tagged with the file name; no row is dropped.

    Header names are cleaned and mapped to storage names.  A repeated name must
    carry the same cells as its first column on every line, else the job fails
    naming the file.
    """
    cap = file_lines(files, lines, "capture")
    h = headers(cap).withColumn(
        "snames", F.transform("names", lambda x: F.regexp_replace(F.lower(x), "[^0-9a-z]+", "_"))
    )
    wanted = list(measures) + ["label"]
    pos = {c: F.array_position(F.col("snames"), F.lit(c)).cast("int") for c in wanted}
    first_at = lambda i: F.array_position("names", F.element_at("names", i)).cast("int")
    places = F.transform(F.sequence(F.lit(1), F.size("names")), lambda i: F.struct(i.alias("at"), first_at(i).alias("first")))
    h = h.select("file_id", *[pos[c].alias(f"p_{c}") for c in wanted], F.filter(places, lambda p: p["first"] < p["at"]).alias("repeats"))
    paths = files.select("file_id", F.element_at(F.split("path", "/"), -1).alias("source_file"))
    rows = data_lines(cap).join(h, "file_id").join(paths, "file_id")
    cell = lambda at: cell_at(F.col("cells"), at)
    differs = F.exists("repeats", lambda p: ~cell(p["at"]).eqNullSafe(cell(p["first"])))
    bad = rows.where(differs).select("source_file").distinct().collect()
    if bad:
        names = ", ".join(sorted(r["source_file"] for r in bad))
        raise RepeatedColumnMismatch(f"repeated column differs from the original in: {names}")
    cols = [capture_value(cell_at(F.col("cells"), F.col(f"p_{c}")), profile.measure_type(c)).alias(c) for c in measures]
    label = normalize_label(cell_at(F.col("cells"), F.col("p_label"))).alias("label")
    return rows.select("file_id", "source_file", "row_no", *cols, label)


def consolidate_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every capture file's data lines as typed flow rows with file id, source file and row number."""
    return consolidate(read_table(spark, tables_dir, "csv_files"), read_table(spark, tables_dir, "csv_lines"))


def write_consolidated(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Batch entry: consolidate and write Parquet once, refusing to overwrite."""
    consolidate_captures(spark, tables_dir).write.mode("errorifexists").parquet(out_path)
