import math

import numpy as np
import pytest

from flowlens.plans import experiments
from tests.conftest import data_dir
from tests.oracle import assert_frames_match, duckdb_frame


def distance(a, b):
    """The largest difference of the two distribution functions, at every value."""
    at = np.unique(np.concatenate([a, b]))
    below = lambda v: np.searchsorted(np.sort(v), at, "right") / len(v)
    return np.abs(below(a) - below(b)).max()


def check_drift(found, rows, features):
    """Compare with distances and medians computed directly; `rows` is a pandas frame."""
    monday = rows.source_file.str.startswith("Monday").fillna(False).astype(bool)
    found = {(r.source_file, r.feature): r for r in found.collect()}
    files = rows[~monday].source_file.unique()
    assert len(found) == len(files) * len(features)
    for file in files:
        own = rows[~monday & (rows.source_file.isna() if file is None else rows.source_file == file)]
        for feature in features:
            a, b = (x[feature].astype(float).dropna().to_numpy() for x in (rows[monday], own))
            r = found[file, feature]
            assert (r.n_baseline, r.n) == (len(a), len(b))
            assert r.ks == (pytest.approx(distance(a, b), abs=1e-12) if len(a) and len(b) else None)
            for median, values in ((r.baseline_median, a), (r.median, b)):
                assert median == (pytest.approx(np.median(values)) if len(values) else None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_metric_pivot(spark, folder):
    d = data_dir(folder)
    assert_frames_match(experiments.metric_pivot(spark, d).toPandas(), duckdb_frame(d, experiments.METRIC_PIVOT_SQL),
                        key=["metric", "model", "technique"])
    texts = experiments.metric_pivot(spark, d, as_text=True)
    assert texts.where("bot not rlike '^[01][.][0-9]{3}( ± [01][.][0-9]{3})?$'").count() == 0
