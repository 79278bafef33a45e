"""Text quality as a factorisation machine over hashed words and structure.

Each text becomes a sparse vector: its distinct words, hashed, and a few ratios
that describe its layout.  The machine adds a weight per feature and a low-rank
weight per pair of features; the sum-of-squares identity scores all pairs in
time linear in the features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.shingles import text_blocks, word_hashes
from flowlens.session import materialize
from flowlens.sources.tables import read_table

#: Buckets for words; factors per feature; most labelled documents to learn from; passes over them.
WORD_BUCKETS, FACTORS, SAMPLE_DOCS, EPOCHS = 1 << 14, 4, 10_000, 6
MARKS = (b"!?", b"#*$%&<>", b"|", b".,;:", b"0123456789", b"\n", bytes(range(65, 91)))
#: Marks per character, word repetition (distinct, next to each other, three-word runs), word length, size, bias.
STRUCTURE = len(MARKS) + 6


class Features(NamedTuple):
    """Feature numbers and values of many texts, one after another; `starts` has the first of each text."""

    at: np.ndarray
    value: np.ndarray
    starts: np.ndarray


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text; null counts as empty."""
    for block in text_blocks(texts):
        words, ends = word_hashes(block)
        start = 0
        for text, end in zip(block, ends):
            own, start = words[start:end], end
            raw = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            counts = np.bincount(raw, minlength=256)
            size, n = max(1, len(raw)), max(1, len(own))
            runs = own[:-2] * np.uint64(3) + own[1:-1] * np.uint64(5) + own[2:] * np.uint64(7) if len(own) > 2 else own[:0]
            distinct = np.unique(own)
            ratios = [counts[list(marks)].sum() / size * 10 for marks in MARKS]
            ratios += [len(distinct) / n, (own[1:] == own[:-1]).sum() / n * 5, 1 - len(np.unique(runs)) / max(1, len(runs)), size / n / 10, np.log1p(n) / 10, 1.0]
            buckets = np.unique(distinct % np.uint64(WORD_BUCKETS)).astype(np.int32)
            values = np.concatenate([np.minimum(ratios, 3.0), np.full(len(buckets), 0.3 / np.sqrt(max(1, len(buckets))))])
            yield np.concatenate([np.arange(STRUCTURE, dtype=np.int32), buckets + STRUCTURE]), values.astype(np.float32)


def joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> Features:
    sizes = np.array([len(r[0]) for r in rows])
    return Features(np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes)


class FactorisationMachine:
    """Scores are probabilities of label 1."""

    def __init__(self, seed: int = 1):
        size = STRUCTURE + WORD_BUCKETS
        self.weight = np.zeros(size, np.float32)
        self.factors = np.random.default_rng(seed).normal(0, 0.05, (size, FACTORS)).astype(np.float32)

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        parts = self.factors[x.at] * x.value[:, None]
        sums = np.add.reduceat(parts, x.starts)
        margin = np.add.reduceat(self.weight[x.at] * x.value, x.starts) + 0.5 * (sums**2 - np.add.reduceat(parts**2, x.starts)).sum(1)
        return parts, sums, margin

    def score(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[2].astype(np.float64), -30, 30)))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, rate: float = 0.1, batch: int = 128) -> None:
        """AdaGrad on the log loss; both labels weigh the same in total."""
        draw = np.random.default_rng(2)
        share = np.clip(labels.mean(), 0.01, 0.99)
        gains = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        seen_weight, seen_factors = np.full_like(self.weight, 1e-2), np.full_like(self.factors, 1e-2)
        for _ in range(EPOCHS):
            order = draw.permutation(len(rows))
            for chosen in np.array_split(order, -(-len(order) // batch)):
                x = joined([rows[i] for i in chosen])
                parts, sums, margin = self._sums(x)
                slope = gains[chosen] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]) / len(chosen)
                row = np.repeat(np.arange(len(chosen)), np.diff(np.append(x.starts, len(x.at))))
                step = (slope[row] * x.value).astype(np.float32)
                used, place = np.unique(x.at, return_inverse=True)
                for target, seen, slopes in ((self.weight, seen_weight, step[:, None]), (self.factors, seen_factors, step[:, None] * (sums[row] - parts))):
                    total = np.stack([np.bincount(place, column, len(used)) for column in slopes.T], 1).reshape(len(used), *target.shape[1:])
                    seen[used] += total**2
                    target[used] -= rate * total / np.sqrt(seen[used])


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCS) -> FactorisationMachine:
    """Fit on about `most` documents (doc_id, text) chosen by hash among those with a label (doc_id, label).

    Null labels are left out; of several labels of one document the lowest counts.
    """
    labels = materialize(labels.where("label is not null and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label")), "labels")
    thin = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(1, labels.count())))
    chosen = materialize(labels.where(thin), "labelled")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(text_features(batch["text"]))
            coded = [pa.array([r[i].tobytes() for r in rows], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"].cast(pa.int32()), *coded], names=["doc_id", "label", "at", "value"])

    coded = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "label", "text")
    rows = coded.mapInArrow(run, "doc_id long, label int, at binary, value binary").toArrow().sort_by("doc_id")
    machine = FactorisationMachine()
    if len(rows):
        pairs = [(np.frombuffer(a.as_py(), np.int32), np.frombuffer(v.as_py(), np.float32)) for a, v in zip(rows["at"], rows["value"])]
        machine.fit(pairs, rows["label"].to_numpy())
    return machine


def quality_score(machine: FactorisationMachine) -> Column:
    """A function of a text column: the probability of good quality; null counts as empty."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = list(text_features(texts))
        return pa.array(np.concatenate([machine.score(joined(rows[i : i + 500])) for i in range(0, len(rows), 500)]) if rows else [], pa.float64())

    return score


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the share of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document by a model fitted on four fifths of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out())
    score = quality_score(learn_quality(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
