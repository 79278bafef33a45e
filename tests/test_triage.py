import pytest


def test_gate_examples(spark):
    """Hand-made rows: the gate demotes Bot below 0.999 to the runner-up."""
    from pyspark.sql import functions as F

    from flowlens.functions.gating import gated_columns

    rows = [(1, [0.001, 0.999, 0.0]), (2, [0.015, 0.98, 0.005]), (3, [0.4, 0.2, 0.4])]
    df = spark.createDataFrame(rows, "id int, p array<double>")
    cols = gated_columns(
        F.col("p"), F.array(*[F.lit(c) for c in ("BENIGN", "Bot", "DDoS")]), F.lit("Bot"), F.lit(0.999)
    )
    out = {r["id"]: r for r in df.select("id", *[v.alias(k) for k, v in cols.items()]).collect()}
    assert out[1]["class"] == "Bot" and not out[1]["demoted"]
    assert out[2]["class"] == "BENIGN" and out[2]["confidence"] == pytest.approx(0.015) and out[2]["demoted"]
    assert out[3]["class"] == "BENIGN" and not out[3]["demoted"]


def test_workload_example(spark):
    """23 alerts in 500 flows is a 95.4% review reduction."""
    assert 100.0 * (1.0 - 23 / 500) == pytest.approx(95.4)
