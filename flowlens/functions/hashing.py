"""Seeded, partitioning-independent hash used for every random draw.

Draws never use rand(): a row's position in a shuffle is the first 60 bits of
md5(seed ':' key), so the same seed and input give the same rows whatever the
partitioning or file layout, and DuckDB can recompute the same value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    parts = [F.lit(str(seed))] + [
        (F.col(k) if isinstance(k, str) else k).cast("string") for k in keys
    ]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def seeded_hash_sql(seed: int, *keys: str) -> str:
    inner = " || ':' || ".join([f"'{seed}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"CAST(('0x' || substr(md5({inner}), 1, 15))::UBIGINT AS BIGINT)"


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """A value in [0, 1) drawn from the seeded hash."""
    return seeded_hash(seed, *keys).cast("double") / F.lit(float(2**60))
