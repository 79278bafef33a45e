"""Label normalisation and the derived training targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlens import profile

# Characters that damaged exports put where a hyphen belongs:
# U+FFFD (replacement character), U+2013 (en dash), U+0096 (cp1252 en dash read as latin-1).
DAMAGED_DASHES = "�–\u0096"

# Unicode White_Space characters, as one regex class understood by Java and RE2.
WHITESPACE_RUN = (
    r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)


def normalize_label(col: Column | str) -> Column:
    """Damaged dashes become '-', white-space runs one space, then trim; case is kept."""
    c = F.col(col) if isinstance(col, str) else col
    fixed = F.translate(c, DAMAGED_DASHES, "-" * len(DAMAGED_DASHES))
    return F.trim(F.regexp_replace(fixed, WHITESPACE_RUN, " "))


def binary_target(label: Column | str, benign: str = profile.BENIGN) -> Column:
    """1 unless the normalised label is exactly the benign label."""
    c = F.col(label) if isinstance(label, str) else label
    return F.when(c == F.lit(benign), 0).otherwise(1).cast("tinyint")


def model_class(
    label: Column | str,
    excluded: tuple[str, ...] = profile.EXCLUDED_CLASSES,
    web_prefix: str = profile.WEB_ATTACK_PREFIX,
    web_class: str = profile.WEB_ATTACK_CLASS,
) -> Column:
    """Multiclass target: null for excluded classes, web attacks merged, else the label."""
    c = F.col(label) if isinstance(label, str) else label
    return (
        F.when(c.isin(*excluded), F.lit(None).cast("string"))
        .when(c.startswith(web_prefix), F.lit(web_class))
        .otherwise(c)
    )


def normalize_label_sql(col: str) -> str:
    """The same normalisation as DuckDB SQL text."""
    return (
        f"trim(regexp_replace(translate({col}, '{DAMAGED_DASHES}', '---'), "
        f"'{WHITESPACE_RUN}', ' ', 'g'))"
    )


def model_class_sql(col: str) -> str:
    excluded = ", ".join(f"'{c}'" for c in profile.EXCLUDED_CLASSES)
    return (
        f"CASE WHEN {col} IN ({excluded}) THEN NULL "
        f"WHEN starts_with({col}, '{profile.WEB_ATTACK_PREFIX}') THEN '{profile.WEB_ATTACK_CLASS}' "
        f"ELSE {col} END"
    )
