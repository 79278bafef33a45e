import pytest
from pyspark.sql import functions as F

from flowlens.plans import captures
from flowlens.sources.tables import read_table
from tests.conftest import data_dir

REQUIRED = ["Destination Port", "Flow Duration", "Flow IAT Mean", "Flow Bytes/s"]
GOOD = "80,100,5.0,10.5"


def _catalog(spark, files):
    """Invented upload batches for the test; every file is an upload."""
    cat = [(i, f"uploads/t/batch-{i}.csv", "upload") for i in files]
    lines = []
    lid = 0
    for i, body in files.items():
        for n, text in enumerate(body, start=1):
            lid += 1
            lines.append((lid, i, n, text))
    f = spark.createDataFrame(cat, "file_id bigint, path string, kind string")
    lf = spark.createDataFrame(lines, "line_id bigint, file_id bigint, line_no int, text string") if lines else None
    return f, lf


def test_consolidated_captures_match_flow_table(spark):
    d = data_dir("sf0.01")
    c = captures.consolidate_captures(spark, d)
    n_lines = read_table(spark, d, "csv_lines").join(
        read_table(spark, d, "csv_files").where("kind = 'capture'"), "file_id"
    ).where("line_no >= 2").count()
    assert c.count() == n_lines
    flows = read_table(spark, d, "flow_records")
    assert c.schema["flow_duration"].dataType == flows.schema["flow_duration"].dataType
    assert c.where(F.col("label").contains("–")).count() == 0


def test_repeated_column_mismatch_fails(spark):
    files = spark.createDataFrame([(1, "captures/s/Monday-x.pcap_flows.csv", "capture")], "file_id bigint, path string, kind string")
    lines = spark.createDataFrame(
        [(1, 1, 1, "Flow Duration, Fwd Header Length, Fwd Header Length, Label"), (2, 1, 2, "5,20,21,BENIGN")],
        "line_id bigint, file_id bigint, line_no int, text string",
    )
    with pytest.raises(captures.RepeatedColumnMismatch, match="Monday-x"):
        captures.consolidate(files, lines)
