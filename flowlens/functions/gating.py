"""Gated argmax over class probabilities.

The most probable class wins, first in class order on ties.  If that class is
the gated class and its probability is below the gate, the most probable other
class wins instead.  Confidence is the final class's own probability.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_position(probs: Column) -> Column:
    """1-based position of the largest probability, first on ties."""
    return F.array_position(probs, F.array_max(probs)).cast("int")


def gated_columns(
    probs: Column, classes: Column, gate_class: Column, gate_threshold: Column
) -> dict[str, Column]:
    top = argmax_position(probs)
    top_class = F.element_at(classes, top)
    top_p = F.element_at(probs, top)
    demoted = F.coalesce((top_class == gate_class) & (top_p < gate_threshold), F.lit(False))
    masked = F.transform(probs, lambda p, i: F.when(i + 1 == top, F.lit(-1.0)).otherwise(p))
    runner_up = argmax_position(masked)
    final = F.when(demoted, runner_up).otherwise(top)
    return {
        "argmax_class": top_class,
        "class": F.element_at(classes, final),
        "confidence": F.element_at(probs, final),
        "demoted": demoted,
    }


def gated_sql(probs: str, classes: str, gate_class: str, gate_threshold: str) -> dict[str, str]:
    """DuckDB text of the same columns."""
    top = f"list_position({probs}, list_max({probs}))"
    masked = f"list_transform({probs}, lambda x, i: CASE WHEN i = {top} THEN -1.0 ELSE x END)"
    runner = f"list_position({masked}, list_max({masked}))"
    demoted = f"coalesce({classes}[{top}] = {gate_class} AND {probs}[{top}] < {gate_threshold}, false)"
    final = f"CASE WHEN {demoted} THEN {runner} ELSE {top} END"
    return {
        "argmax_class": f"{classes}[{top}]",
        "class": f"{classes}[{final}]",
        "confidence": f"{probs}[{final}]",
        "demoted": demoted,
    }
