"""The cleaning funnel: dedup, non-finite rates, negative durations, -1 sentinel, constants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens import profile
from flowlens.functions.numeric import is_finite, is_missing
from flowlens.operators.profiling import duplicate_groups, dtype_of, measure_columns, with_normalized_label
from flowlens.session import materialize


class DirtyTableError(ValueError):
    """The clean table still holds a null, NaN or infinite value."""


def deduplicate(flows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Keep the first row (by source_file, flow_id) of each group equal in measures and label."""
    return duplicate_groups(flows, measures).select("first.*")


def finite_rates(df: DataFrame, rate_cols: Sequence[str] = profile.RATE_COLUMNS) -> F.Column:
    cond = F.lit(True)
    for c in rate_cols:
        cond = cond & is_finite(F.col(c), dtype_of(df, c))
    return cond


def valid_duration(col: str = profile.DURATION_COLUMN) -> F.Column:
    return F.coalesce(F.col(col) >= 0, F.lit(False))


def encode_sentinels(
    df: DataFrame,
    cols: Sequence[str] = profile.SENTINEL_COLUMNS,
    sentinel: int = profile.SENTINEL_VALUE,
    suffix: str = profile.FLAG_SUFFIX,
) -> DataFrame:
    """Add a 0/1 flag where the value is the sentinel, then replace the sentinel by 0."""
    flags = {f"{c}{suffix}": F.coalesce((F.col(c) == sentinel).cast("tinyint"), F.lit(0).cast("tinyint")) for c in cols}
    fixed = {c: F.when(F.col(c) == sentinel, F.lit(0).cast(dtype_of(df, c))).otherwise(F.col(c)) for c in cols}
    return df.withColumns(flags).withColumns(fixed)


def flag_columns(cols: Sequence[str] = profile.SENTINEL_COLUMNS, suffix: str = profile.FLAG_SUFFIX) -> list[str]:
    return [f"{c}{suffix}" for c in cols]


def clean_with_funnel(flows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Run the five cleaning steps; return (clean table, one row per step with rows in and out).

    The deduplicated rows are stored once: the step counts, the constant-column
    test and every later use of the clean table read them back.
    """
    spark = flows.sparkSession
    flows = with_normalized_label(flows)
    measures = measure_columns(flows)
    deduped = materialize(deduplicate(flows, measures), "deduplicated")
    keep_rates = finite_rates(deduped)
    keep_all = keep_rates & valid_duration()
    staged = encode_sentinels(deduped)
    candidates = measures + flag_columns()
    aggs = [
        F.count(F.lit(1)).alias("n_dedup"),
        F.count_if(keep_rates).alias("n_rates"),
        F.count_if(keep_all).alias("n_final"),
    ]
    for c in candidates:
        dt = dtype_of(staged, c)
        v = F.when(keep_all & ~is_missing(F.col(c), dt), F.col(c).cast("double"))
        aggs += [F.min(v).alias(f"lo__{c}"), F.max(v).alias(f"hi__{c}")]
    stats = staged.agg(*aggs).first()
    n_raw = flows.count()
    constant = [c for c in candidates if stats[f"lo__{c}"] is None or stats[f"lo__{c}"] == stats[f"hi__{c}"]]
    clean = staged.where(keep_all).drop(*constant)
    kept = [c for c in candidates if c not in constant]
    clean = clean.select("flow_id", "source_file", *kept, "label")
    n1, n2, n3 = stats["n_dedup"], stats["n_rates"], stats["n_final"]
    steps = spark.createDataFrame(
        [
            (1, "dedup", n_raw, n1, n_raw - n1),
            (2, "nonfinite", n1, n2, n1 - n2),
            (3, "negative_duration", n2, n3, n2 - n3),
            (4, "sentinel", n3, n3, 0),
            (5, "constant", n3, n3, len(constant)),
        ],
        "step int, name string, rows_in bigint, rows_out bigint, removed bigint",
    )
    return clean, steps


def clean_table(flows: DataFrame) -> DataFrame:
    return clean_with_funnel(flows)[0]


def assert_all_finite(clean: DataFrame) -> None:
    """Fail if any null, NaN or infinite value remains in the clean table."""
    bad = F.lit(False)
    for f in clean.schema.fields:
        bad = bad | ~is_finite(F.col(f.name), f.dataType)
    n = clean.where(bad).limit(1).count()
    if n:
        raise DirtyTableError("clean table holds null, NaN or infinite values")


def write_clean_table(flows: DataFrame, path: str) -> DataFrame:
    """Build, verify and write the clean table once; an existing path is never overwritten."""
    clean, steps = clean_with_funnel(flows)
    assert_all_finite(clean)
    clean.write.mode("errorifexists").parquet(path)
    return steps
