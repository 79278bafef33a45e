import pytest

from flowlens.plans import experiments as ex
from tests.conftest import data_dir
from tests.oracle import assert_frames_match, duckdb_frame

CASES = [
    ("confusion_matrix", ex.confusion_matrix, ex.CONFUSION_MATRIX_SQL, ["model", "technique", "actual", "predicted"]),
    ("confusion_rates", ex.confusion_rates, ex.CONFUSION_RATES_SQL, ["model", "technique", "actual", "predicted"]),
    ("class_report", ex.class_report, ex.CLASS_REPORT_SQL, ["model", "technique", "class"]),
    ("macro_f1", ex.macro_f1, ex.MACRO_F1_SQL, ["model", "technique", "fold"]),
    ("average_precision", ex.average_precision_report, ex.AVERAGE_PRECISION_SQL, ["model", "technique", "fold", "class"]),
    ("pr_curve", ex.pr_curve, ex.PR_CURVE_SQL, ["model", "technique", "class", "position"]),
    ("leaderboard", ex.leaderboard, ex.LEADERBOARD_SQL, ["model", "technique"]),
    ("condense_experiment_results", ex.condense_experiment_results, ex.CONDENSE_EXPERIMENT_RESULTS_SQL,
     ["model", "technique", "fold", "class"]),
    ("class_fold_summary", ex.class_fold_summary, ex.CLASS_FOLD_SUMMARY_SQL, ["model", "technique", "class", "metric"]),
    ("false_alarm_breakdown", ex.false_alarm_breakdown, ex.FALSE_ALARM_BREAKDOWN_SQL, ["model", "technique"]),
    ("majority_baseline", ex.majority_baseline, ex.MAJORITY_BASELINE_SQL, ["fold"]),
    ("gate_sweep", ex.gate_sweep, ex.GATE_SWEEP_SQL, ["threshold"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,func,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, func, sql, key):
    d = data_dir(folder)
    assert_frames_match(func(spark, d).toPandas(), duckdb_frame(d, sql), key=key)


def test_scan_results_orders_by_support(spark):
    d = data_dir("sf0.01")
    out = ex.scan_results(spark, d).orderBy("display_order").toPandas()
    classes = out[~out["class"].isin(["macro avg", "weighted avg"])]
    assert classes.support.is_monotonic_decreasing
    assert list(out["class"].iloc[-2:]) in (["macro avg", "weighted avg"], ["weighted avg", "macro avg"])
    assert set(out.model) == {"trees"} and set(out.technique) == {"weights"}
