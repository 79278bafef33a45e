"""Profiling of the consolidated flow table: labels, imbalance, quality, distributions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegralType

from flowlens import profile
from flowlens.functions.labels import (
    binary_target,
    model_class,
    normalize_label,
    model_class_sql,
    normalize_label_sql,
)
from flowlens.functions.numeric import is_finite, is_infinite, is_missing
from flowlens.operators.positions import exact_quantiles
from flowlens.operators.profiling import (
    dtype_of,
    duplicate_groups,
    long_from_wide,
    measure_columns,
    with_normalized_label,
)
from flowlens.session import materialize
from flowlens.sources.tables import read_table

_NL = normalize_label_sql("label")
_M = profile.MEASURES
_FM = set(profile.FLOAT_MEASURES)


def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flow_records")


def _sql_key(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} + 0.0 END" if c in _FM else c


def _sql_finite(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c}))" if c in _FM else f"({c} IS NOT NULL)"


def _sql_missing(c: str) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in _FM else f"({c} IS NULL)"


def normalize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw label text, its normalised class name and its row count."""
    flows = _flows(spark, tables_dir)
    per_raw = flows.groupBy(F.col("label").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    return per_raw.select("raw", normalize_label("raw").alias("label"), "n")


NORMALIZE_LABELS_SQL = f"""
SELECT label AS raw, {_NL} AS label, count(*) AS n FROM flow_records GROUP BY label
"""


def label_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary and multiclass training targets of every flow."""
    flows = _flows(spark, tables_dir)
    lab = normalize_label("label")
    return flows.select(
        "flow_id",
        lab.alias("label"),
        binary_target(lab).alias("binary"),
        model_class(lab).alias("model_class"),
    )


LABEL_VIEWS_SQL = f"""
WITH f AS (SELECT flow_id, {_NL} AS label FROM flow_records)
SELECT flow_id, label, CAST(CASE WHEN label = '{profile.BENIGN}' THEN 0 ELSE 1 END AS TINYINT) AS binary,
       {model_class_sql('label')} AS model_class
FROM f
"""


def _label_counts(flows: DataFrame) -> DataFrame:
    return flows.groupBy(normalize_label("label").alias("label")).agg(F.count(F.lit(1)).alias("n"))


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per normalised label, their share and 'one in N' rarity."""
    counts = _label_counts(_flows(spark, tables_dir))
    # One row per label: the total is a window over the small per-label table.
    total = F.sum("n").over(Window.partitionBy())
    return counts.select(
        "label",
        "n",
        (100.0 * F.col("n") / total).alias("pct"),
        F.bround(total / F.col("n"), 0).cast("bigint").alias("one_in"),
    )


CLASS_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT {_NL} AS label, count(*) AS n FROM flow_records GROUP BY 1)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct,
       CAST(round_even(sum(n) OVER () / n, 0) AS BIGINT) AS one_in
FROM c
"""


def imbalance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: attack share, largest and rarest label and their ratio."""
    counts = _label_counts(_flows(spark, tables_dir))
    return counts.agg(
        F.sum("n").alias("n_rows"),
        (F.sum(F.when(F.col("label") != profile.BENIGN, F.col("n")).otherwise(0)) / F.sum("n")).alias(
            "attack_share"
        ),
        F.count(F.lit(1)).alias("n_labels"),
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("largest_label"),
        F.max("n").alias("largest_n"),
        F.min_by("label", F.struct(F.col("n"), F.col("label"))).alias("rarest_label"),
        F.min("n").alias("rarest_n"),
    ).select(
        F.col("n_rows").cast("bigint"),
        "attack_share",
        F.col("n_labels").cast("bigint"),
        "largest_label",
        "largest_n",
        "rarest_label",
        "rarest_n",
        (F.col("largest_n") / F.col("rarest_n")).alias("ratio"),
    )


IMBALANCE_SUMMARY_SQL = f"""
WITH c AS (SELECT {_NL} AS label, count(*) AS n FROM flow_records GROUP BY 1)
SELECT CAST(sum(n) AS BIGINT) AS n_rows,
       sum(CASE WHEN label <> '{profile.BENIGN}' THEN n ELSE 0 END) / sum(n) AS attack_share,
       count(*) AS n_labels,
       arg_min(label, (-n, label)) AS largest_label, max(n) AS largest_n,
       arg_min(label, (n, label)) AS rarest_label, min(n) AS rarest_n,
       max(n) / min(n) AS ratio
FROM c
"""


def source_class_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Capture file x label counts, zero-filled, with the number of files per label."""
    flows = with_normalized_label(_flows(spark, tables_dir))
    labels = [r["label"] for r in flows.select("label").distinct().collect()]
    # Pivot on the (bounded) label set; absent combinations become 0.
    wide = flows.groupBy("source_file").pivot("label", sorted(labels)).count().fillna(0)
    long = wide.unpivot("source_file", [f"`{lab}`" for lab in sorted(labels)], "label", "n")
    present = F.count_if(F.col("n") > 0).over(Window.partitionBy("label"))
    return long.select("source_file", "label", F.col("n").cast("bigint"), present.alias("n_sources"))


SOURCE_CLASS_CROSSTAB_SQL = f"""
WITH f AS (SELECT source_file, {_NL} AS label FROM flow_records),
s AS (SELECT DISTINCT source_file FROM f), l AS (SELECT DISTINCT label FROM f),
c AS (SELECT source_file, label, count(*) AS n FROM f GROUP BY ALL),
g AS (SELECT s.source_file, l.label, coalesce(c.n, 0) AS n
      FROM s CROSS JOIN l LEFT JOIN c ON c.source_file = s.source_file AND c.label = l.label)
SELECT source_file, label, n, count(*) FILTER (WHERE n > 0) OVER (PARTITION BY label) AS n_sources FROM g
"""

_DEDUP_KEYS_SQL = ", ".join(_sql_key(c) for c in _M)


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first flow of every group of duplicates, and how many copies the group had."""
    flows = with_normalized_label(_flows(spark, tables_dir))
    groups = duplicate_groups(flows, measure_columns(flows))
    return groups.select("first.flow_id", "first.source_file", "copies")


DEDUP_ROWS_SQL = f"""
WITH f AS (SELECT *, {_NL} AS nlabel FROM flow_records)
SELECT arg_min(flow_id, (source_file, flow_id)) AS flow_id,
       arg_min(source_file, (source_file, flow_id)) AS source_file, count(*) AS copies
FROM f GROUP BY nlabel, {_DEDUP_KEYS_SQL}
"""


def dedup_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per label: rows before and after removing duplicate flows, and the share lost."""
    flows = with_normalized_label(_flows(spark, tables_dir))
    groups = duplicate_groups(flows, measure_columns(flows))
    per = groups.groupBy(F.col("_label").alias("label")).agg(
        F.sum("copies").alias("n_before"), F.count(F.lit(1)).alias("n_after")
    )
    return per.select(
        "label",
        F.col("n_before").cast("bigint"),
        "n_after",
        (F.col("n_before") - F.col("n_after")).cast("bigint").alias("lost"),
        (100.0 * (F.col("n_before") - F.col("n_after")) / F.col("n_before")).alias("pct_lost"),
    )


DEDUP_IMPACT_SQL = f"""
WITH f AS (SELECT *, {_NL} AS nlabel FROM flow_records),
g AS (SELECT nlabel, count(*) AS copies FROM f GROUP BY nlabel, {_DEDUP_KEYS_SQL})
SELECT nlabel AS label, CAST(sum(copies) AS BIGINT) AS n_before, count(*) AS n_after,
       CAST(sum(copies) - count(*) AS BIGINT) AS lost,
       100.0 * (sum(copies) - count(*)) / sum(copies) AS pct_lost
FROM g GROUP BY nlabel
"""


def quality_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infinite, missing and negative counts per column; affected columns only, worst first."""
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    aggs = []
    for c in flows.columns:
        dt = dtype_of(flows, c)
        aggs.append(F.count_if(is_missing(F.col(c), dt)).alias(f"missing__{c}"))
        if c in measures:
            aggs.append(F.count_if(is_infinite(F.col(c), dt)).alias(f"inf__{c}"))
            aggs.append(F.count_if(F.col(c) < 0).alias(f"negative__{c}"))
    wide = flows.agg(*aggs)
    parts = []
    for issue, cols in (("inf", measures), ("missing", flows.columns), ("negative", measures)):
        lg = long_from_wide(wide, cols, {"n": issue})
        parts.append(lg.select(F.lit(issue).alias("issue"), "column", "n"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("n") > 0)
    rank = F.row_number().over(Window.partitionBy("issue").orderBy(F.desc("n"), "column"))
    return out.select("issue", "column", "n", rank.cast("int").alias("rank"))


def _quality_by_column_sql() -> str:
    cols = ["flow_id", "source_file", *_M, "label"]
    parts = []
    for c in _M:
        inf = f"isinf({c})" if c in _FM else "false"
        parts.append(f"SELECT 'inf' AS issue, '{c}' AS \"column\", count(*) FILTER (WHERE {inf}) AS n FROM flow_records")
        parts.append(f"SELECT 'negative', '{c}', count(*) FILTER (WHERE {c} < 0) FROM flow_records")
    for c in cols:
        parts.append(f"SELECT 'missing', '{c}', count(*) FILTER (WHERE {_sql_missing(c)}) FROM flow_records")
    body = "\nUNION ALL ".join(parts)
    return f"""
WITH u AS ({body})
SELECT issue, "column", n, CAST(row_number() OVER (PARTITION BY issue ORDER BY n DESC, "column") AS INTEGER) AS rank
FROM u WHERE n > 0
"""


QUALITY_BY_COLUMN_SQL = _quality_by_column_sql()


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row health summary: size, infinite and missing cells, duplicates, non-finite rows."""
    flows = with_normalized_label(_flows(spark, tables_dir))
    measures = measure_columns(flows)
    ncols = len(flows.columns)
    inf_cells = sum(F.count_if(is_infinite(F.col(c), dtype_of(flows, c))) for c in measures)
    missing_cells = sum(F.count_if(is_missing(F.col(c), dtype_of(flows, c))) for c in measures)
    any_bad = F.lit(False)
    for c in measures:
        any_bad = any_bad | ~is_finite(F.col(c), dtype_of(flows, c))
    base = flows.agg(
        F.count(F.lit(1)).alias("rows"),
        inf_cells.alias("inf_cells"),
        missing_cells.alias("missing_cells"),
        F.count_if(any_bad).alias("rows_nonfinite"),
    )
    groups = duplicate_groups(flows, measures).agg(F.count(F.lit(1)).alias("n_groups"))
    # Both sides are single aggregate rows.
    j = base.withColumn("_one", F.lit(1)).join(groups.withColumn("_one", F.lit(1)), "_one")
    return j.select(
        "rows",
        F.lit(ncols).cast("int").alias("columns"),
        (F.col("rows") * ncols).cast("bigint").alias("cells"),
        F.col("inf_cells").cast("bigint"),
        F.col("missing_cells").cast("bigint"),
        (F.col("rows") - F.col("n_groups")).alias("duplicate_rows"),
        "rows_nonfinite",
        (100.0 * (F.col("rows") - F.col("n_groups")) / F.col("rows")).alias("dup_pct"),
    )


def _quality_summary_sql() -> str:
    inf = " + ".join(f"count(*) FILTER (WHERE isinf({c}))" for c in _M if c in _FM)
    miss = " + ".join(f"count(*) FILTER (WHERE {_sql_missing(c)})" for c in _M)
    bad = " OR ".join(f"NOT {_sql_finite(c)}" for c in _M)
    return f"""
WITH f AS (SELECT *, {_NL} AS nlabel FROM flow_records),
g AS (SELECT count(*) AS n_groups FROM (SELECT 1 FROM f GROUP BY nlabel, {_DEDUP_KEYS_SQL})),
b AS (SELECT count(*) AS rows, CAST({inf} AS BIGINT) AS inf_cells, CAST({miss} AS BIGINT) AS missing_cells,
             count(*) FILTER (WHERE {bad}) AS rows_nonfinite FROM f)
SELECT rows, 34 AS columns, CAST(rows * 34 AS BIGINT) AS cells, inf_cells, missing_cells,
       rows - n_groups AS duplicate_rows, rows_nonfinite, 100.0 * (rows - n_groups) / rows AS dup_pct
FROM b, g
"""


QUALITY_SUMMARY_SQL = _quality_summary_sql()


def negative_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct negative values of each measure with their counts."""
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in measures]
    )
    # Only the negative cells of a row are emitted, so the explode stays small.
    neg = flows.select(F.explode(F.filter(entries, lambda e: e["value"] < 0)).alias("e"))
    return neg.groupBy("e.column", "e.value").agg(F.count(F.lit(1)).alias("n"))


NEGATIVE_CODES_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS value, count(*) AS n FROM flow_records WHERE {c} < 0 GROUP BY 2"
    for c in _M
)


def constant_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures carrying at most one distinct value (null and NaN are not values)."""
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    aggs = []
    for c in measures:
        dt = dtype_of(flows, c)
        v = F.when(~is_missing(F.col(c), dt), F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"lo__{c}"), F.max(v).alias(f"hi__{c}")]
    lg = long_from_wide(flows.agg(*aggs), measures, {"lo": "lo", "hi": "hi"})
    n = F.when(F.col("lo").isNull(), 0).when(F.col("lo") == F.col("hi"), 1).otherwise(2)
    return lg.select("column", n.cast("int").alias("n_distinct"), F.col("lo").alias("value")).where(
        F.col("n_distinct") <= 1
    )


def _constant_columns_sql() -> str:
    parts = []
    for c in _M:
        v = f"CASE WHEN NOT {_sql_missing(c)} THEN CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT '{c}' AS \"column\", min({v}) AS lo, max({v}) AS hi FROM flow_records")
    return f"""
WITH u AS ({' UNION ALL '.join(parts)})
SELECT "column", CAST(CASE WHEN lo IS NULL THEN 0 WHEN lo = hi THEN 1 ELSE 2 END AS INTEGER) AS n_distinct, lo AS value
FROM u WHERE lo IS NULL OR lo = hi
"""


CONSTANT_COLUMNS_SQL = _constant_columns_sql()

_INT_RANGES = (
    ("tinyint", -(2**7), 2**7 - 1),
    ("smallint", -(2**15), 2**15 - 1),
    ("int", -(2**31), 2**31 - 1),
    ("bigint", -(2**63), 2**63 - 1),
)


def narrow_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The narrowest storage type that keeps every value of each measure."""
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    ints = [c for c in measures if isinstance(dtype_of(flows, c), IntegralType)]
    aggs = [F.lit(0).alias("_none")]
    for c in ints:
        aggs += [F.min(c).cast("bigint").alias(f"lo__{c}"), F.max(c).cast("bigint").alias(f"hi__{c}")]
    wide = flows.agg(*aggs)
    rows = []
    for c in measures:
        dt = dtype_of(flows, c)
        if c in ints:
            lo, hi = F.col(f"lo__{c}"), F.col(f"hi__{c}")
            stored = F.lit("bigint")
            for name, a, b in reversed(_INT_RANGES[:-1]):
                stored = F.when((lo >= a) & (hi <= b), F.lit(name)).otherwise(stored)
            stored = F.when(lo.isNull(), F.lit("tinyint")).otherwise(stored)
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(dt.simpleString()).alias("source_type"),
                                 stored.alias("stored_type"), lo.alias("min_value"), hi.alias("max_value")))
        else:
            stored = F.lit("float") if isinstance(dt, (DoubleType, FloatType)) else F.lit(dt.simpleString())
            rows.append(F.struct(F.lit(c).alias("column"), F.lit(dt.simpleString()).alias("source_type"),
                                 stored.alias("stored_type"), F.lit(None).cast("bigint").alias("min_value"),
                                 F.lit(None).cast("bigint").alias("max_value")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _narrow_types_sql() -> str:
    parts = []
    for c in _M:
        if c in _FM:
            parts.append(f"SELECT '{c}' AS \"column\", 'double' AS source_type, 'float' AS stored_type, "
                         f"CAST(NULL AS BIGINT) AS min_value, CAST(NULL AS BIGINT) AS max_value")
        else:
            src = "bigint" if c in _BIGINT_DEFAULT else "int"
            parts.append(
                f"SELECT '{c}' AS \"column\", '{src}' AS source_type, CASE WHEN min({c}) IS NULL THEN 'tinyint' "
                f"WHEN min({c}) >= -128 AND max({c}) <= 127 THEN 'tinyint' "
                f"WHEN min({c}) >= -32768 AND max({c}) <= 32767 THEN 'smallint' "
                f"WHEN min({c}) >= -2147483648 AND max({c}) <= 2147483647 THEN 'int' ELSE 'bigint' END AS stored_type, "
                f"CAST(min({c}) AS BIGINT) AS min_value, CAST(max({c}) AS BIGINT) AS max_value FROM flow_records"
            )
    return " UNION ALL ".join(parts)


# Integer measures stored as 64-bit in the flow table.
_BIGINT_DEFAULT = {
    "flow_duration", "total_length_of_fwd_packets", "total_length_of_bwd_packets", "flow_iat_max",
    "fwd_iat_total", "fwd_header_length", "bwd_header_length", "subflow_fwd_bytes",
}
NARROW_TYPES_SQL = _narrow_types_sql()


def _cells(flows: DataFrame, measures: list[str], **keep: Column) -> DataFrame:
    """One row (at, x) per value of a measure that is not null, `at` being the measure's place, next to the columns to keep.

    Conditions on x belong after this step: repeated for every measure, they make code too long to be compiled.
    """
    rows = flows.select(*[c.alias(name) for name, c in keep.items()], F.array(*[F.col(c).cast("double") for c in measures]).alias("cells"))
    return rows.select(*keep, F.posexplode("cells").alias("at", "x")).where("x is not null")


def _named(at: str, measures: list[str]) -> Column:
    return F.array(*map(F.lit, measures))[F.col(at)].alias("column")


def describe_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, median and max of every measure.

    Moments come from one wide aggregate; medians from the distributed exact
    quantile operator over the long (column, value) form, so no column's
    values are gathered into one task.
    """
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    aggs = []
    for c in measures:
        dt = dtype_of(flows, c)
        v = F.when(~is_missing(F.col(c), dt), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"count__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"sd__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    fields = {k: k for k in ("count", "mean", "sd", "min", "max")}
    moments = long_from_wide(flows.agg(*aggs), measures, fields)
    values = _cells(flows, measures).where(~F.isnan("x"))
    medians = exact_quantiles(values, "x", [0.5], ["at"]).select(_named("at", measures), F.col("value").alias("median"))
    out = moments.join(medians, "column", "left")
    return out.select("column", "count", "mean", "sd", "min", "median", "max")


def _describe_features_sql() -> str:
    parts = []
    for c in _M:
        v = f"CASE WHEN NOT {_sql_missing(c)} THEN CAST({c} AS DOUBLE) END"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({v}) AS count, "
            f"CASE WHEN count({v}) = 0 THEN NULL ELSE sum({v}) / count({v}) END AS mean, "
            f"CASE WHEN count({v}) < 2 THEN NULL WHEN max(abs({v})) = 'inf'::DOUBLE THEN 'nan'::DOUBLE "
            f"ELSE stddev_samp({v}) END AS sd, "
            f"min({v}) AS min, quantile_cont({v}, 0.5) AS median, max({v}) AS max FROM flow_records"
        )
    return " UNION ALL ".join(parts)


DESCRIBE_FEATURES_SQL = _describe_features_sql()


def class_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of log1p(max(x, 0)) per measure, normal versus attack."""
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    group = F.when(normalize_label("label") == F.lit(profile.BENIGN), "normal").otherwise("attack")
    # Labels are normalized once each, not once per flow and pass.
    groups = materialize(flows.select("label").distinct().select(F.col("label").alias("raw"), group.alias("group")), "label-groups")
    grouped = flows.join(groups, F.col("label").eqNullSafe(F.col("raw")))
    values = _cells(grouped, measures, group=F.col("group")).where(~F.isnan("x") & (F.abs("x") != F.lit(float("inf"))))
    values = values.withColumn("x", F.log1p(F.greatest("x", F.lit(0.0))))
    at = lambda q: F.max(F.when(F.col("q") == q, F.col("value")))
    q = exact_quantiles(values, "x", [0.25, 0.5, 0.75], ["at", "group"]).groupBy("at", "group", "n")
    q = materialize(q.agg(at(0.25).alias("q1"), at(0.5).alias("median"), at(0.75).alias("q3")), "quartiles")
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    inside = values.join(q, ["at", "group"]).where(F.col("x").between(F.col("q1") - reach, F.col("q3") + reach))
    whiskers = inside.groupBy("at", "group").agg(F.min("x").alias("lower_whisker"), F.max("x").alias("upper_whisker"))
    return q.join(whiskers, ["at", "group"], "left").select(
        _named("at", measures), "group", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker"
    )


def _class_box_stats_sql() -> str:
    parts = []
    for c in _M:
        parts.append(
            f"SELECT '{c}' AS \"column\", CASE WHEN {_NL} = '{profile.BENIGN}' THEN 'normal' ELSE 'attack' END AS grp, "
            f"ln(1 + greatest(CAST({c} AS DOUBLE), 0.0)) AS y FROM flow_records WHERE {_sql_finite(c)}"
        )
    return f"""
WITH l AS ({' UNION ALL '.join(parts)}),
q AS (SELECT "column", grp, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
             quantile_cont(y, 0.75) AS q3 FROM l GROUP BY ALL)
SELECT q."column", q.grp AS "group", q.n, q.q1, q.median, q.q3,
       min(l.y) FILTER (WHERE l.y >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.y) FILTER (WHERE l.y >= q.q1 - 1.5 * (q.q3 - q.q1) AND l.y <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q JOIN l ON l."column" = q."column" AND l.grp = q.grp
GROUP BY q."column", q.grp, q.n, q.q1, q.median, q.q3
"""


CLASS_BOX_STATS_SQL = _class_box_stats_sql()


def approx_feature_quantiles(
    spark: SparkSession, tables_dir: str, probs=(0.25, 0.5, 0.75), rank_error: float = 0.001
) -> DataFrame:
    """Approximate quartiles of every measure over finite values, within `rank_error` of n.

    One pass of mergeable quantile sketches; memory per column is bounded by
    1 / rank_error, whatever the table size.
    """
    flows = _flows(spark, tables_dir)
    measures = measure_columns(flows)
    accuracy = int(round(10.0 / rank_error))
    aggs = []
    for c in measures:
        v = F.when(is_finite(F.col(c), dtype_of(flows, c)), F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.percentile_approx(v, list(probs), accuracy).alias(f"q__{c}"),
        ]
    lg = long_from_wide(flows.agg(*aggs), measures, {"n": "n", "qs": "q"})
    probs_col = F.array(*[F.lit(float(p)) for p in probs])
    z = lg.select("column", "n", F.arrays_zip(probs_col.alias("q"), F.col("qs").alias("value")).alias("z"))
    out = z.select("column", "n", F.explode("z").alias("p")).select(
        "column", F.col("p.q").alias("q"), "n", F.col("p.value").alias("value")
    )
    return out


def baseline_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday traffic (the detectors' baseline) against the rest; fails if the baseline has attacks."""
    flows = _flows(spark, tables_dir)
    monday = F.coalesce(F.col("source_file").startswith(profile.BASELINE_PREFIX), F.lit(False))
    benign = F.coalesce(normalize_label("label") == F.lit(profile.BENIGN), F.lit(False))
    part = lambda name, rows: F.struct(
        F.lit(name).alias("slice"), F.count_if(rows).alias("n_rows"), F.count_if(rows & benign).alias("n_benign"),
        F.count_if(rows & ~benign).alias("n_other"),
    )
    counts = materialize(flows.agg(F.array(part("baseline", monday), part("rest", ~monday)).alias("s")).select(F.inline("s")), "baseline-slice")
    if counts.where("slice = 'baseline' and n_other > 0").count():
        raise ValueError("the baseline slice holds non-benign flows")
    return counts


BASELINE_SLICE_SQL = f"""
SELECT CASE WHEN starts_with(source_file, '{profile.BASELINE_PREFIX}') THEN 'baseline' ELSE 'rest' END AS slice,
       count(*) AS n_rows, count(*) FILTER (WHERE {_NL} = '{profile.BENIGN}') AS n_benign,
       count(*) FILTER (WHERE {_NL} <> '{profile.BENIGN}') AS n_other
FROM flow_records GROUP BY 1
"""
