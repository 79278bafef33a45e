"""Pearson correlation of every feature pair, connected components, representative choice."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.numeric import is_finite
from flowlens.operators.profiling import dtype_of


def pairwise_pearson(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str, float]]:
    """r for each pair (a before b) over rows where both values are finite; undefined pairs omitted.

    Each row becomes one vector of presence flags, values less their mean, and
    squares.  The sum of its outer products holds the count, sums and products
    of every pair.  Tasks add up their own rows, and the driver receives one
    matrix.
    """
    cols = list(columns)
    finite = [is_finite(F.col(c), dtype_of(df, c)) for c in cols]
    value = [F.when(f, F.col(c).cast("double")) for c, f in zip(cols, finite)]
    means = df.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(value)]).first()
    data = df.select(*[(v - F.lit(means[i] or 0.0)).alias(f"x{i}") for i, v in enumerate(value)])
    size = 3 * len(cols)

    def outer_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
            there = ~np.isnan(x)
            x = np.where(there, x, 0.0)
            rows = np.hstack([there, x, x * x])
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "total"])

    cells = data.mapInArrow(outer_products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    sums = np.zeros(size * size)
    for cell, total in cells:
        sums[cell] = total
    blocks = sums.reshape(3, len(cols), 3, len(cols))
    out = []
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            n, sa, sb = blocks[0, i, 0, j], blocks[1, i, 0, j], blocks[0, i, 1, j]
            saa, sbb, sab = blocks[2, i, 0, j], blocks[0, i, 2, j], blocks[1, i, 1, j]
            va, vb = n * saa - sa * sa, n * sbb - sb * sb
            # Rounding leaves a constant column a trace of variance.
            if n >= 2 and va > 1e-9 * n * saa and vb > 1e-9 * n * sbb:
                out.append((cols[i], cols[j], float(np.clip((n * sab - sa * sb) / np.sqrt(va * vb), -1.0, 1.0))))
    return out


def connected_components(nodes: Sequence[str], edges: Sequence[tuple[str, str]]) -> dict[str, str]:
    """Component root (its first node in `nodes` order) for every node touched by an edge.

    Runs on the schema-sized edge list (at most columns x columns entries).
    """
    order = {n: i for i, n in enumerate(nodes)}
    parent = {n: n for n in nodes}

    def find(a: str) -> str:
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if order[ra] < order[rb]:
                parent[rb] = ra
            else:
                parent[ra] = rb
    touched = {a for e in edges for a in e}
    return {n: find(n) for n in nodes if n in touched}
