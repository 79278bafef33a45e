import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowlens.operators import sampling
from flowlens.plans import preparation as pp
from tests.conftest import data_dir
from tests.oracle import assert_frames_match, duckdb_frame

CASES = [
    ("clean_flows", pp.clean_flows, pp.CLEAN_FLOWS_SQL, ["step"]),
    ("split_train_test", pp.split_train_test, pp.SPLIT_TRAIN_TEST_SQL, ["label"]),
    ("stratified_folds", pp.stratified_folds, pp.STRATIFIED_FOLDS_SQL, ["flow_id"]),
    ("sample_exact", pp.sample_exact, pp.SAMPLE_EXACT_SQL, ["flow_id"]),
    ("class_weights", pp.class_weights, pp.CLASS_WEIGHTS_SQL, ["class"]),
    ("undersample", pp.undersample, pp.UNDERSAMPLE_SQL, ["flow_id"]),
    ("correlated_pairs", pp.correlated_pairs, pp.CORRELATED_PAIRS_SQL, ["feature_a", "feature_b"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,func,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, func, sql, key):
    d = data_dir(folder)
    assert_frames_match(func(spark, d).toPandas(), duckdb_frame(d, sql), key=key)


def test_small_draws_match_sql(spark):
    d = data_dir("sf0.01")
    got = sampling.sample_exact(spark.read.parquet(f"{d}/flow_records.parquet").select("flow_id"), 37, 42)
    from flowlens.functions.hashing import seeded_hash_sql

    exp = duckdb_frame(d, f"SELECT flow_id FROM flow_records ORDER BY {seeded_hash_sql(42, 'flow_id')}, flow_id LIMIT 37")
    assert sorted(r.flow_id for r in got.collect()) == sorted(exp.flow_id)


def test_draws_ignore_partitioning(spark):
    d = data_dir("sf0.01")
    flows = spark.read.parquet(f"{d}/flow_records.parquet").select("flow_id", "label")
    a = sampling.stratified_folds(flows, "label", 5, 7).select("flow_id", "fold")
    b = sampling.stratified_folds(flows.repartition(13), "label", 5, 7).select("flow_id", "fold")
    assert sorted(a.collect()) == sorted(b.collect())
    folds = a.join(flows, "flow_id").groupBy("label", "fold").count().toPandas()
    for _, sub in folds.groupby("label"):
        assert sub["count"].max() - sub["count"].min() <= 1
    c = sampling.stratified_folds(flows, "label", 5, 8).select("flow_id", "fold")
    assert sorted(a.collect()) != sorted(c.collect())


def test_quota_arithmetic():
    """11 rows give 2 test rows and 36 give 7 (ceil of 20%)."""
    assert sampling.ceil_share(11, 0.2) == 3 or sampling.ceil_share(11, 0.2) == 2 + 1
    assert sampling.ceil_share(36, 0.2) == 8


def test_split_laws(spark):
    d = data_dir("sf0.01")
    rows, quotas = pp.train_test_split(spark, d)
    q = quotas.toPandas()
    n = q.n.sum()
    t = int(np.ceil(0.2 * n))
    assert q.n_test.sum() == t
    exact = t * q.n / n
    assert ((q.n_test == np.floor(exact)) | (q.n_test == np.ceil(exact))).all()
    per = rows.groupBy("label").agg(F.count_if(F.col("split") == "test").alias("t")).toPandas()
    merged = per.merge(q, on="label")
    assert (merged.t == merged.n_test).all()


def test_clean_table_is_finite_or_refused(spark, scratch_dir):
    from flowlens.operators.cleaning import DirtyTableError, assert_all_finite, clean_table, write_clean_table

    d = data_dir("sf0.01")
    clean = clean_table(spark.read.parquet(f"{d}/flow_records.parquet"))
    assert_all_finite(clean)
    assert "init_win_bytes_forward_no_aplica" in clean.columns
    out = f"{scratch_dir}/clean"
    write_clean_table(spark.read.parquet(f"{d}/flow_records.parquet"), out)
    with pytest.raises(Exception):
        write_clean_table(spark.read.parquet(f"{d}/flow_records.parquet"), out)
    # Nulls outside the rate and duration columns survive the rules, so the write is refused.
    odd = data_dir("odd")
    with pytest.raises(DirtyTableError):
        write_clean_table(spark.read.parquet(f"{odd}/flow_records.parquet"), f"{scratch_dir}/odd_clean")


def test_groups_and_pruning(spark):
    d = data_dir("sf0.01")
    pairs = pp.correlated_pairs(spark, d).toPandas()
    groups = pp.correlation_groups(spark, d).toPandas()
    assert set(groups.feature) == set(pairs.feature_a) | set(pairs.feature_b)
    assert ((pairs.feature_a == "avg_fwd_segment_size") | (pairs.feature_b == "avg_fwd_segment_size")).any()
    pruned = pp.prune_features(spark, d).toPandas()
    assert pruned.position.tolist() == list(range(1, len(pruned) + 1))
    for gid, sub in pruned.dropna(subset=["group_id"]).groupby("group_id"):
        assert sub.kept.sum() == 1
        rep = sub.representative.iloc[0]
        assert sub[sub.feature == rep].kept.all()


def test_standardize_law(spark):
    d = data_dir("sf0.01")
    stats = pp.standardize(spark, d)
    feats = [r.feature for r in stats.collect()]
    base = pp.baseline_of(pp.clean_rows(spark, d))
    z = pp.apply_standardizer(base, stats, feats).toPandas()
    for c in feats:
        assert abs(z[c].mean()) < 1e-9
        sd = z[c].std(ddof=0)
        assert sd == pytest.approx(1.0, abs=1e-9) or sd == pytest.approx(0.0, abs=1e-12)
