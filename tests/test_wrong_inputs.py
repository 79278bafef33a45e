"""Hand-made tables with results worked out by hand."""

import os

import pytest
from pyspark.sql import functions as F

from flowlens.operators.correlation import pairwise_pearson
from flowlens.operators.metrics import pr_points
from flowlens.plans import captures, experiments, profiling


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_every_repeated_column_is_compared(spark):
    files = spark.createDataFrame([(i, f"captures/s/F{i}.csv", "capture") for i in range(30)], "file_id bigint, path string, kind string")
    lines = [(i, 1, "Destination Port, Fwd Header Length,Fwd Header Length,Bwd Header Length,Bwd Header Length, Label") for i in range(30)]
    lines += [(i, 2, "80,5,5,5,99,BENIGN") for i in range(30)]
    df = spark.createDataFrame([(n, *x) for n, x in enumerate(lines)], "line_id bigint, file_id bigint, line_no int, text string")
    with pytest.raises(captures.RepeatedColumnMismatch) as error:
        captures.consolidate(files, df)
    assert all(f"F{i}.csv" in str(error.value) for i in range(30))


def test_baseline_with_attacks_fails_at_once(spark, scratch_dir):
    rows = [("Monday-a.csv", "BENIGN"), ("Monday-a.csv", "Bot")]
    folder = write(spark, scratch_dir, flow_records=(rows, "source_file string, label string"))
    with pytest.raises(ValueError):
        profiling.baseline_slice(spark, folder)


def test_baseline_has_both_slices(spark, scratch_dir):
    folder = write(spark, scratch_dir, flow_records=([("Monday-a.csv", " BENIGN")], "source_file string, label string"))
    got = {tuple(r) for r in profiling.baseline_slice(spark, folder).collect()}
    assert got == {("baseline", 1, 1, 0), ("rest", 0, 0, 0)}


def test_majority_baseline_counts_unknown_classes(spark, scratch_dir):
    folder = write(
        spark, scratch_dir,
        flow_records=([(i, "benign" if i % 3 == 0 else "BENIGN") for i in range(12)], "flow_id bigint, label string"),
        fold_predictions=([(i, i % 2) for i in range(12)], "flow_id bigint, fold int"),
        model_versions=([("v", 1, ["BENIGN", "Bot"])], "model_version string, trained_at int, classes array<string>"),
    )
    for r in experiments.majority_baseline(spark, folder).collect():
        # four of six rows are BENIGN: F1 is 0.8, and 0 for the other class
        assert (r["predicted_class"], r["n_test"]) == ("BENIGN", 6) and r["macro_f1"] == pytest.approx(0.4)


def test_long_curve_is_thinned(spark):
    scores = spark.range(6_000_000).select(F.lit(1).alias("g"), F.col("id").cast("double").alias("score"), F.lit(1).alias("n"), (F.col("id") % 2).alias("npos"))
    assert 399 <= pr_points(scores, ["g"]).count() <= 400


def test_correlation_skips_missing_cells_and_constants(spark):
    rows = [(1.0, 2.0, 5.1), (2.0, 4.0, 5.1), (3.0, None, 5.1), (float("nan"), 9.0, 5.1), (4.0, 9.0, 5.1)]
    # Complete pairs: (1, 2), (2, 4), (4, 9), with means 7/3 and 5.
    got = pairwise_pearson(spark.createDataFrame(rows, "a double, b double, c double"), ["a", "b", "c"])
    assert [x[:2] for x in got] == [("a", "b")] and got[0][2] == pytest.approx(11 / (42 / 9 * 26) ** 0.5)
