"""Preparing flows for modelling: cleaning, splits, folds, draws, weights, feature pruning, scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.hashing import seeded_hash_sql
from flowlens.functions.labels import model_class, model_class_sql, normalize_label_sql
from flowlens.operators import cleaning, sampling
from flowlens.operators.correlation import connected_components, pairwise_pearson
from flowlens.operators.neighbours import oversample
from flowlens.operators.profiling import measure_columns
from flowlens.session import materialize
from flowlens.sources.tables import read_table

SEED = 42
_NL = normalize_label_sql("label")
_M = profile.MEASURES
_FM = set(profile.FLOAT_MEASURES)


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_records")


# ------------------------------------------------------------------ cleaning
def clean_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaning funnel: rows in and out of each step (columns dropped for the last)."""
    return cleaning.clean_with_funnel(_flows(spark, tables_dir))[1]


def _sql_key(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0 END" if c in _FM else c


def _sql_finite(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))" if c in _FM else f"({c} IS NOT NULL)"


_W = profile.SENTINEL_COLUMNS
CLEAN_ROWS_SQL = f"""
WITH f AS (SELECT * REPLACE ({_NL} AS label) FROM flow_records),
d AS (SELECT * FROM f QUALIFY row_number() OVER (
        PARTITION BY label, {', '.join(_sql_key(c) for c in _M)} ORDER BY source_file, flow_id) = 1),
r AS (SELECT * FROM d WHERE {' AND '.join(_sql_finite(c) for c in profile.RATE_COLUMNS)}),
c AS (
  SELECT * REPLACE ({', '.join(f"CASE WHEN {w} = -1 THEN 0 ELSE {w} END AS {w}" for w in _W)}),
         {', '.join(f"CAST(coalesce({w} = -1, false) AS TINYINT) AS {w}{profile.FLAG_SUFFIX}" for w in _W)}
  FROM r WHERE coalesce({profile.DURATION_COLUMN} >= 0, false)
)
"""

_CANDIDATES = list(_M) + [f"{w}{profile.FLAG_SUFFIX}" for w in _W]
CLEAN_FLOWS_SQL = (
    CLEAN_ROWS_SQL
    + f"""
, k AS (SELECT {' + '.join(f"CASE WHEN count(DISTINCT {_sql_key(c)}) <= 1 THEN 1 ELSE 0 END" for c in _CANDIDATES)} AS n_const FROM c),
n AS (SELECT (SELECT count(*) FROM f) AS n0, (SELECT count(*) FROM d) AS n1, (SELECT count(*) FROM r) AS n2,
             (SELECT count(*) FROM c) AS n3, (SELECT n_const FROM k) AS nk)
SELECT 1 AS step, 'dedup' AS name, n0 AS rows_in, n1 AS rows_out, n0 - n1 AS removed FROM n
UNION ALL SELECT 2, 'nonfinite', n1, n2, n1 - n2 FROM n
UNION ALL SELECT 3, 'negative_duration', n2, n3, n2 - n3 FROM n
UNION ALL SELECT 4, 'sentinel', n3, n3, 0 FROM n
UNION ALL SELECT 5, 'constant', n3, n3, nk FROM n
"""
)


def clean_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_table(_flows(spark, tables_dir))


# ------------------------------------------------------------------ split
def train_test_split(spark: SparkSession, tables_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(clean rows with a 'split' column, per-label quota table)."""
    return sampling.stratified_split(clean_rows(spark, tables_dir), "label", 0.2, seed)


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """80/20 split of the clean flows, stratified on the normalised labels: one row per label."""
    _, quotas = train_test_split(spark, tables_dir, seed)
    return quotas.select(
        "label", "n", "n_test", (F.col("n") - F.col("n_test")).alias("n_train"),
        (F.col("n_test") / F.col("n")).alias("test_share"),
    )


SPLIT_TRAIN_TEST_SQL = (
    CLEAN_ROWS_SQL
    + """
, cnt AS (SELECT label, count(*) AS n FROM c GROUP BY label),
tt AS (SELECT *, CAST(ceil(0.2 * sum(n) OVER ()) AS HUGEINT) AS T, CAST(sum(n) OVER () AS HUGEINT) AS NN FROM cnt),
b AS (SELECT *, (T * n) // NN AS base, (T * n) % NN AS rem FROM tt),
o AS (SELECT *, T - sum(base) OVER () AS leftover, row_number() OVER (ORDER BY rem DESC, label) AS ord FROM b),
q AS (SELECT label, n, CAST(base + CASE WHEN ord <= leftover THEN 1 ELSE 0 END AS BIGINT) AS n_test FROM o)
SELECT label, n, n_test, n - n_test AS n_train, n_test / n AS test_share FROM q
"""
)


def write_split(spark: SparkSession, tables_dir: str, path: str, seed: int = SEED) -> DataFrame:
    """Write flow_id and split for every clean row once; an existing split is never overwritten."""
    rows, quotas = train_test_split(spark, tables_dir, seed)
    rows.select("flow_id", "split").write.mode("errorifexists").parquet(path)
    return quotas


def split_rows(spark: SparkSession, tables_dir: str, which: str, seed: int = SEED) -> DataFrame:
    rows, _ = train_test_split(spark, tables_dir, seed)
    return rows.where(F.col("split") == which).drop("split")


# ------------------------------------------------------------------ draws
def _with_model_class(df: DataFrame) -> DataFrame:
    from flowlens.functions.labels import normalize_label

    return df.withColumn("model_class", model_class(normalize_label("label")))


def stratified_folds(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = SEED) -> DataFrame:
    """Five shuffled folds keeping every model class's proportion."""
    rows = _with_model_class(_flows(spark, tables_dir)).where("model_class IS NOT NULL")
    return sampling.stratified_folds(rows.select("flow_id", "model_class"), "model_class", k, seed).select(
        "flow_id", "fold"
    )


_MC = f"SELECT flow_id, {model_class_sql('nl')} AS model_class FROM (SELECT flow_id, {_NL} AS nl FROM flow_records)"
STRATIFIED_FOLDS_SQL = f"""
WITH f AS (SELECT * FROM ({_MC}) WHERE model_class IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model_class ORDER BY {seeded_hash_sql(SEED, 'flow_id')}, flow_id) - 1 AS rk FROM f),
o AS (SELECT model_class, coalesce(sum(count(*)) OVER (ORDER BY model_class ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
      FROM f GROUP BY model_class)
SELECT flow_id, CAST((rk + start) % 5 AS INTEGER) AS fold FROM r JOIN o USING (model_class)
"""


def sample_exact(spark: SparkSession, tables_dir: str, n: int = 500_000, seed: int = SEED) -> DataFrame:
    """A seeded uniform sample of exactly min(n, rows) flows."""
    return sampling.sample_exact(_flows(spark, tables_dir).select("flow_id"), n, seed)


SAMPLE_EXACT_SQL = f"SELECT flow_id FROM flow_records ORDER BY {seeded_hash_sql(SEED, 'flow_id')}, flow_id LIMIT 500000"


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights N / (K * n_class) over flows with a model class."""
    return sampling.class_weights(_with_model_class(_flows(spark, tables_dir)))


CLASS_WEIGHTS_SQL = f"""
WITH c AS (SELECT model_class AS class, count(*) AS n FROM ({_MC}) WHERE model_class IS NOT NULL GROUP BY 1)
SELECT class, n, sum(n) OVER () / (count(*) OVER () * n) AS weight FROM c
"""


def undersample(spark: SparkSession, tables_dir: str, cap: int = 200_000, seed: int = SEED) -> DataFrame:
    """Benign rows capped at `cap` by a seeded draw; every other model-class row kept."""
    rows = _with_model_class(_flows(spark, tables_dir)).where("model_class IS NOT NULL")
    return sampling.undersample(rows.select("flow_id", "model_class"), cap, seed)


UNDERSAMPLE_SQL = f"""
WITH f AS (SELECT * FROM ({_MC}) WHERE model_class IS NOT NULL)
SELECT flow_id, model_class FROM f WHERE model_class <> '{profile.BENIGN}'
UNION ALL
SELECT flow_id, model_class FROM f WHERE model_class = '{profile.BENIGN}'
QUALIFY row_number() OVER (ORDER BY {seeded_hash_sql(SEED, 'flow_id')}, flow_id) <= 200000
"""


# ------------------------------------------------------------------ features
def candidate_features(clean: DataFrame) -> list[str]:
    """Measures and flags of the clean table, in its schema order."""
    return measure_columns(clean)


def correlated_pairs_of(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    spark = df.sparkSession
    cols = candidate_features(df)
    pos = {c: i for i, c in enumerate(cols)}
    pairs = [(a, b, r) for a, b, r in pairwise_pearson(df, cols) if abs(r) > threshold]
    # Exact copies give equal r up to rounding noise; rank on 12 decimals, then positions.
    pairs.sort(key=lambda p: (-round(abs(p[2]), 12), pos[p[0]], pos[p[1]]))
    rows = [(a, b, r, abs(r), i + 1) for i, (a, b, r) in enumerate(pairs)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r double, abs_r double, rank int")


def correlated_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Pairs of clean-table features whose absolute Pearson r exceeds the threshold, strongest first."""
    return correlated_pairs_of(clean_rows(spark, tables_dir), threshold)


def _correlated_pairs_sql() -> str:
    cols = _CANDIDATES
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {i} AS pa, {cols.index(b)} AS pb, corr({a}, {b}) AS r FROM c")
    body = " UNION ALL ".join(parts)
    return (
        CLEAN_ROWS_SQL
        + f"""
, p AS ({body})
SELECT feature_a, feature_b, r, abs(r) AS abs_r,
       CAST(row_number() OVER (ORDER BY round(abs(r), 12) DESC, pa, pb) AS INTEGER) AS rank
FROM p WHERE r IS NOT NULL AND NOT isnan(r) AND abs(r) > 0.95
"""
    )


CORRELATED_PAIRS_SQL = _correlated_pairs_sql()


def correlation_groups_of(df: DataFrame, threshold: float = 0.95) -> DataFrame:
    spark = df.sparkSession
    cols = candidate_features(df)
    pos = {c: i + 1 for i, c in enumerate(cols)}
    pairs = [(a, b, abs(r)) for a, b, r in pairwise_pearson(df, cols) if abs(r) > threshold]
    roots = connected_components(cols, [(a, b) for a, b, _ in pairs])
    members: dict[str, list[str]] = {}
    for f, r in roots.items():
        members.setdefault(r, []).append(f)
    groups = sorted(members.values(), key=lambda m: (-len(m), min(pos[x] for x in m)))
    rows = []
    for gid, m in enumerate(groups, start=1):
        rs = [ar for a, b, ar in pairs if a in m]
        for f in sorted(m, key=pos.get):
            rows.append((f, pos[f], gid, len(m), min(rs), max(rs)))
    return spark.createDataFrame(
        rows, "feature string, position int, group_id int, group_size int, min_abs_r double, max_abs_r double"
    )


def correlation_groups(spark: SparkSession, tables_dir: str, threshold: float = 0.95) -> DataFrame:
    """Connected components of strongly correlated features, largest first."""
    return correlation_groups_of(clean_rows(spark, tables_dir), threshold)


def prune_features_of(
    train: DataFrame, threshold: float = 0.95, preferred: Sequence[str] = profile.PREFERRED_REPRESENTATIVES
) -> DataFrame:
    spark = train.sparkSession
    cols = candidate_features(train)
    pos = {c: i + 1 for i, c in enumerate(cols)}
    pairs = [(a, b) for a, b, r in pairwise_pearson(train, cols) if abs(r) > threshold]
    roots = connected_components(cols, pairs)
    members: dict[str, list[str]] = {}
    for f, r in roots.items():
        members.setdefault(r, []).append(f)
    rows = []
    rep_of: dict[str, str] = {}
    gid_of: dict[str, int] = {}
    for m in members.values():
        pref = [p for p in preferred if p in m]
        rep = pref[0] if pref else min(m, key=pos.get)
        gid = min(pos[x] for x in m)
        for f in m:
            rep_of[f], gid_of[f] = rep, gid
    for f in cols:
        rep = rep_of.get(f, f)
        rows.append((f, pos[f], rep == f, gid_of.get(f), rep))
    return spark.createDataFrame(rows, "feature string, position int, kept boolean, group_id int, representative string")


def prune_features(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """The model feature set: one representative per group of strongly correlated train features."""
    return prune_features_of(split_rows(spark, tables_dir, "train", seed))


def pruned_feature_list(pruned: DataFrame) -> list[str]:
    """Kept features in position order (a schema-sized list)."""
    return [r["feature"] for r in pruned.where("kept").orderBy("position").collect()]


def smote(spark: SparkSession, tables_dir: str, target: int = 20_000, k: int = 5, seed: int = SEED) -> DataFrame:
    """Train flows, with synthetic ones added to every model class below `target` rows."""
    train = split_rows(spark, tables_dir, "train", seed)
    features = pruned_feature_list(prune_features_of(train))
    rows = train.withColumn("class", model_class("label")).where("class is not null")
    return oversample(materialize(rows.select("flow_id", "class", *features), "train-rows"), features, target, k, seed)


# ------------------------------------------------------------------ scaling
def fit_standardizer(fit_slice: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: n, mean, population sd and scale (sd, or 1 when sd is 0)."""
    aggs = []
    for c in features:
        aggs += [
            F.count(c).alias(f"n__{c}"),
            F.avg(F.col(c).cast("double")).alias(f"mean__{c}"),
            F.stddev_pop(F.col(c).cast("double")).alias(f"sd__{c}"),
        ]
    from flowlens.operators.profiling import long_from_wide

    lg = long_from_wide(fit_slice.agg(*aggs), features, {"n": "n", "mean": "mean", "sd": "sd"})
    return lg.select(
        F.col("column").alias("feature"), "n", "mean", "sd",
        F.when(F.col("sd") == 0, F.lit(1.0)).otherwise(F.col("sd")).alias("scale"),
    )


def apply_standardizer(df: DataFrame, stats: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """z = (x - mean) / scale for every feature; the stats table has one row per feature."""
    st = {r["feature"]: (r["mean"], r["scale"]) for r in stats.collect()}
    cols = [((F.col(c).cast("double") - F.lit(st[c][0])) / F.lit(st[c][1])).alias(c) for c in features]
    return df.select(*keep, *cols)


def baseline_of(df: DataFrame) -> DataFrame:
    return df.where(F.col("source_file").startswith(profile.BASELINE_PREFIX))


def standardize(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Mean and population deviation of each pruned feature over the Monday baseline of the clean table."""
    features = pruned_feature_list(prune_features(spark, tables_dir, seed))
    return fit_standardizer(baseline_of(clean_rows(spark, tables_dir)), features)
