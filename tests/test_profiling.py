import numpy as np
import pandas as pd
import pytest
from flowlens.plans import profiling as pr
from tests.conftest import data_dir
from tests.oracle import assert_frames_match, duckdb_frame

CASES = [
    ("normalize_labels", pr.normalize_labels, pr.NORMALIZE_LABELS_SQL, ["raw"]),
    ("label_views", pr.label_views, pr.LABEL_VIEWS_SQL, ["flow_id"]),
    ("class_distribution", pr.class_distribution, pr.CLASS_DISTRIBUTION_SQL, ["label"]),
    ("imbalance_summary", pr.imbalance_summary, pr.IMBALANCE_SUMMARY_SQL, None),
    ("source_class_crosstab", pr.source_class_crosstab, pr.SOURCE_CLASS_CROSSTAB_SQL, ["source_file", "label"]),
    ("dedup_rows", pr.dedup_rows, pr.DEDUP_ROWS_SQL, ["flow_id"]),
    ("dedup_impact", pr.dedup_impact, pr.DEDUP_IMPACT_SQL, ["label"]),
    ("quality_by_column", pr.quality_by_column, pr.QUALITY_BY_COLUMN_SQL, ["issue", "column"]),
    ("quality_summary", pr.quality_summary, pr.QUALITY_SUMMARY_SQL, None),
    ("negative_codes", pr.negative_codes, pr.NEGATIVE_CODES_SQL, ["column", "value"]),
    ("constant_columns", pr.constant_columns, pr.CONSTANT_COLUMNS_SQL, ["column"]),
    ("narrow_types", pr.narrow_types, pr.NARROW_TYPES_SQL, ["column"]),
    ("describe_features", pr.describe_features, pr.DESCRIBE_FEATURES_SQL, ["column"]),
    ("class_box_stats", pr.class_box_stats, pr.CLASS_BOX_STATS_SQL, ["column", "group"]),
    ("baseline_slice", pr.baseline_slice, pr.BASELINE_SLICE_SQL, ["slice"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,func,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, func, sql, key):
    d = data_dir(folder)
    assert_frames_match(func(spark, d).toPandas(), duckdb_frame(d, sql), key=key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, folder):
    d = data_dir(folder)
    out = pr.approx_feature_quantiles(spark, d).toPandas()
    flows = pd.read_parquet(f"{d}/flow_records.parquet")
    for row in out.itertuples():
        x = flows[row.column].astype("float64").to_numpy()
        x = x[np.isfinite(x)]
        assert row.n == len(x)
        if len(x) == 0:
            assert row.value is None or np.isnan(row.value)
            continue
        below = (x < row.value).sum()
        at_or_below = (x <= row.value).sum()
        tol = 0.001 * len(x)
        assert below <= row.q * len(x) + tol and at_or_below >= row.q * len(x) - tol
        assert row.value in set(x)


def test_label_normalisation_laws(spark):
    from pyspark.sql import functions as F

    from flowlens.functions.labels import normalize_label

    raw = ["Web Attack – XSS", "Web Attack - XSS", " DoS  Hulk ", "Web Attack � Brute Force",
           "Web Attack \u0096 Sql Injection", "benign", "BENIGN ", "\tPortScan　"]
    df = spark.createDataFrame([(r,) for r in raw], "raw string")
    out = df.select("raw", normalize_label("raw").alias("once"), normalize_label(normalize_label("raw")).alias("twice"))
    got = {r["raw"]: (r["once"], r["twice"]) for r in out.collect()}
    assert got["Web Attack – XSS"][0] == "Web Attack - XSS" == got["Web Attack - XSS"][0]
    assert got[" DoS  Hulk "][0] == "DoS Hulk"
    assert got["Web Attack � Brute Force"][0] == "Web Attack - Brute Force"
    assert got["Web Attack \u0096 Sql Injection"][0] == "Web Attack - Sql Injection"
    assert got["benign"][0] == "benign"
    assert got["BENIGN "][0] == "BENIGN"
    assert got["\tPortScan　"][0] == "PortScan"
    assert all(once == twice for once, twice in got.values())
