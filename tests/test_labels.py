import pytest

from flowlens.plans import labels
from flowlens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_frames_match, duckdb_frame

CASES = [
    ("upsert_analyst_labels", labels.upsert_analyst_labels, labels.UPSERT_ANALYST_LABELS_SQL, ["file_id", "row_no"]),
    ("binary_metrics", labels.binary_metrics, labels.BINARY_METRICS_SQL, ["model_version"]),
    ("rare_class_detection", labels.rare_class_detection, labels.RARE_CLASS_DETECTION_SQL, ["class"]),
    ("label_agreement", labels.label_agreement, labels.LABEL_AGREEMENT_SQL, ["model_version"]),
    ("daily_false_alarm_drift", labels.daily_false_alarm_drift, labels.DAILY_FALSE_ALARM_DRIFT_SQL, ["day", "model_version"]),
    ("cv_holdout_gap", labels.cv_holdout_gap, labels.CV_HOLDOUT_GAP_SQL, ["model_version"]),
    ("second_look_review", labels.second_look_review, labels.SECOND_LOOK_REVIEW_SQL, ["label"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,func,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, func, sql, key):
    d = data_dir(folder)
    assert_frames_match(func(spark, d).toPandas(), duckdb_frame(d, sql), key=key)


def test_merge_is_idempotent_and_order_free(spark):
    d = data_dir("sf0.01")
    records = read_table(spark, d, "analyst_labels")
    first, second = records.randomSplit([0.5, 0.5], seed=3)
    once = labels.label_store(labels.merge_label_records(None, records))
    twice = labels.label_store(labels.merge_label_records(labels.merge_label_records(None, records), records))
    split = labels.label_store(labels.merge_label_records(labels.merge_label_records(None, second), first))
    cols = ["file_id", "row_no", "label", "label_id", "n_records", "changed"]
    base = sorted(once.select(*cols).collect())
    assert sorted(twice.select(*cols).collect()) == base
    assert sorted(split.select(*cols).collect()) == base


def test_second_look_queue_holds_what_only_other_detectors_flag(spark, tmp_path):
    d, path = data_dir("sf0.01"), str(tmp_path / "queue")
    labels.write_second_look(spark, d, path)
    counts = {r["group"]: r["count"] for r in labels.flag_groups(spark, d).groupBy("group").count().collect()}
    written = {r["group"]: r["count"] for r in spark.read.parquet(path).groupBy("group").count().collect()}
    assert written == {g: n for g, n in counts.items() if g in ("binary_only", "anomaly_only")} and written
    with pytest.raises(Exception, match="already exists"):
        labels.write_second_look(spark, d, path)
