"""Spans in a text as arrays of (start, rank, end, kind): code points, end exclusive, in order of start and rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(spans: Column, kinds: Sequence[str]) -> list[Column]:
    """Counts of the rules' spans per kind, their checksum (base_sha256), and all spans as text.

    A rule's spans have its place in `kinds` as their rank; further spans have higher ranks.
    """
    ranked = lambda test: F.filter(spans, lambda s: test(s["rank"]))
    return [
        *[F.size(ranked(lambda rank, i=i: rank == i)).cast("bigint").alias(f"n_{k}") for i, k in enumerate(kinds)],
        F.sha2(listed(ranked(lambda rank: rank < len(kinds))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
