"""Short codes for vectors: every part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are improved by Lloyd's rounds in exact integer arithmetic.  From the
second round on, a part whose entry did not move is compared with the moved
entries only: its stored distance still holds, and it already beat the others.
Parts whose own entry moved are compared with the whole codebook.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.session import materialize
from flowlens.sources.tables import read_table

#: Components are held within this magnitude, so that distances and sums stay exact in 64 bits.
LARGEST = 2**26
STATE = "codes binary, errors array<long>"


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null for vectors that are null, empty, or hold null or non-finite components."""
    usable = (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    held = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale)))
    return F.when(usable, F.transform(vector, lambda x: held(x).cast("long")))


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every row to every entry, exact for integers."""
    return (rows**2).sum(1)[:, None] - 2 * (rows @ entries.T) + (entries**2).sum(1)


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row, ties to the lower number, and its squared distance."""
    far = distances(rows, entries)
    codes = far.argmin(1)
    return codes, far[np.arange(len(rows)), codes]


def reassign(rows: np.ndarray, entries: np.ndarray, moved: np.ndarray, codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What `nearest` returns, from the assignment that held before the entries marked in `moved` changed."""
    codes, errors = codes.copy(), errors.copy()
    rescan, active = moved[codes], np.flatnonzero(moved)
    if rescan.any():
        codes[rescan], errors[rescan] = nearest(rows[rescan], entries)
    if len(active) and not rescan.all():
        kept = np.flatnonzero(~rescan)
        best, far = nearest(rows[kept], entries[active])
        best = active[best]
        wins = (far < errors[kept]) | ((far == errors[kept]) & (best < codes[kept]))
        codes[kept[wins]], errors[kept[wins]] = best[wins], far[wins]
    return codes, errors


def _cut(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """The vectors of a batch as (part, row, position within the part)."""
    flat = batch["vector"].flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(batch.num_rows, parts, -1).transpose(1, 0, 2)


def _assigner(books: np.ndarray, moved: np.ndarray | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Assign all parts of each row, from nothing or from the stored state."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _cut(batch, parts)
            if moved is None:
                found = [nearest(rows[p], books[p]) for p in range(parts)]
            else:
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts).astype(np.int64)
                errors = batch["errors"].flatten().to_numpy(zero_copy_only=False).reshape(-1, parts)
                found = [reassign(rows[p], books[p], moved[p], codes[:, p], errors[:, p]) for p in range(parts)]
            codes = np.stack([c for c, _ in found], 1).astype(np.uint8)
            errors = np.stack([e for _, e in found], 1).ravel()
            offsets = np.arange(0, len(errors) + 1, parts, dtype=np.int32)
            state = [pa.array([c.tobytes() for c in codes], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(errors, pa.int64()))]
            kept = [n for n in batch.schema.names if n not in ("codes", "errors")]
            yield pa.RecordBatch.from_arrays([batch[n] for n in kept] + state, names=[*kept, "codes", "errors"])

    return assign


def _summer(shape: tuple[int, int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many parts each entry has, and the sums of their components."""
    parts, entries, width = shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            if batch.num_rows:
                codes = np.frombuffer(b"".join(batch["codes"].to_pylist()), np.uint8).reshape(-1, parts)
                rows = _cut(batch, parts)
                for p in range(parts):
                    counts[p] += np.bincount(codes[:, p], minlength=entries)
                    np.add.at(sums[p], codes[:, p], rows[p])
        p, e = np.nonzero(counts)
        offsets = np.arange(0, len(p) * width + 1, width, dtype=np.int32)
        columns = [pa.array(p, pa.int32()), pa.array(e, pa.int32()), pa.array(counts[p, e]), pa.ListArray.from_arrays(offsets, pa.array(sums[p, e].ravel()))]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "entry", "n", "total"])

    return add


def _means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry as the rounded-down mean of its parts; entries without any stay."""
    width = books.shape[2]
    sums = state.select("vector", "codes").mapInArrow(_summer(books.shape), "part int, entry int, n long, total array<long>")
    totals = [F.sum(F.col("total")[i]).alias(f"total_{i}") for i in range(width)]
    new = books.copy()
    # One row per part and entry of the codebooks.
    for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        new[row["part"], row["entry"]] = [row[f"total_{i}"] // row["n"] for i in range(width)]
    return new


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Code every vector; return the rows with `codes` and `errors`, and the codebooks (part, entry, position).

    `vectors` has vec_id and vector (arrays of integers of one length, a
    multiple of `parts`); other columns are kept, but for earlier `codes` and
    `errors`.  `codes` holds a byte per part, `errors` its squared distance.
    Codebooks start with the parts of the `entries` (at most 256) rows of
    smallest vec_id, equal ids by vector, null ids last; fewer rows give
    smaller codebooks.  Null vectors are left out; repeated rows count each time.
    """
    rows = materialize(vectors.drop("codes", "errors").where("vector is not null"), "vectors")
    first = [r[0] for r in rows.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()]
    if not first:
        return rows.select("*", F.lit(b"").alias("codes"), F.array().cast("array<long>").alias("errors")), np.empty((parts, 0, 0), np.int64)
    widths = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if widths[0] != widths[1] or widths[0] % parts:
        raise ValueError(f"vectors of {widths[0]} to {widths[1]} components cannot be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + ", " + STATE
    state = materialize(rows.mapInArrow(_assigner(books, None), schema), "vector-codes")
    for _ in range(rounds):
        improved = _means(state, books)
        moved = (improved != books).any(2)
        if not moved.any():
            break
        books = improved
        state = materialize(state.mapInArrow(_assigner(books, moved), schema), "vector-codes")
    return state, books


def decompress(codes: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([books[p, c] for p, c in enumerate(codes)])


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with each row's error and that of all rows of its label."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "label", whole_numbers(F.col("embedding")).alias("vector"))
    state, books = compress(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e)
    coded = state.select("vec_id", "label", F.lower(F.hex("codes")).alias("code"), error.alias("error"))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
