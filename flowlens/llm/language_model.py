"""Score text with context-tree weighting over bytes, and with word frequencies.

Texts are scored in chunks.  Each chunk is joined with the word counts and the
prices of byte runs that it holds, so a task never needs a whole model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.context_tree import Prices, count_runs, fit_prices
from flowlens.llm.quality_model import held_out
from flowlens.llm.shingles import text_blocks, word_hashes
from flowlens.session import materialize
from flowlens.sources.tables import read_table

#: Size of the documents whose words are counted and looked up together: bytes of text, and what a short text costs at least.
CHUNK_BYTES, ROW_BYTES = 1 << 25, 1 << 10


def in_chunks(docs: DataFrame) -> DataFrame:
    """Add `chunk`: neighbouring rows share one until it holds CHUNK_BYTES, so that its memory does not depend on long texts."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, before = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES
            ends = before + np.cumsum(sizes)
            before = int(ends[-1]) if len(ends) else before
            yield batch.append_column("chunk", pa.array(first + (ends - sizes) // CHUNK_BYTES, pa.int64()))

    docs = docs.select("doc_id", "held_out", "text")
    return docs.mapInArrow(number, "doc_id long, held_out boolean, text string, chunk long")


def count_words(chunks: DataFrame) -> DataFrame:
    """Occurrences in training texts of every word, for each chunk that holds it: chunk, word, count, first.

    `word` is a hash, and `first` marks one row of each word.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, of = batch["held_out"].to_numpy(zero_copy_only=False), batch["chunk"].to_numpy()
            for chunk in np.unique(of):
                rows = np.flatnonzero(of == chunk)
                parts = []
                for block, out in _aligned(batch["text"].take(pa.array(rows)), held[rows]):
                    words, ends = word_hashes(block)
                    parts.append((words, ~np.repeat(out, np.diff(ends, prepend=0))))
                words, train = (np.concatenate(p) for p in zip(*parts))
                found, place = np.unique(words, return_inverse=True)
                counts = np.bincount(place, train, len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), chunk, np.int64)), pa.array(found.view(np.int64)), pa.array(counts)], names=["chunk", "word", "n"]
                )

    parts = chunks.select("chunk", "held_out", "text").mapInArrow(run, "chunk long, word long, n long")
    word = Window.partitionBy("word")
    return parts.select(
        "chunk", "word", F.sum("n").over(word).alias("count"), (F.row_number().over(word.orderBy("chunk")) == 1).alias("first")
    )


def _aligned(texts: pa.Array, values: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    start = 0
    for block in text_blocks(texts):
        yield block, values[start : start + len(block)]
        start += len(block)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score `docs` (doc_id, held_out, text) with models learned from the rows that are not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 of smoothed word
    frequencies), score (log10 probability by the context tree) and
    bits_per_byte (code length by the context tree, the end counted as a byte).
    A null text is empty: its only token is the end.
    """
    chunks = materialize(in_chunks(docs.withColumn("doc_id", F.col("doc_id").cast("long"))), "chunks")
    runs = materialize(count_runs(chunks), "chunk-runs")
    words = materialize(count_words(chunks), "words")
    texts = chunks.where("not held_out").count()
    total, distinct = words.where("first").agg(F.coalesce(F.sum("count"), F.lit(0)), F.count(F.when(F.col("count") > 0, 1))).first()
    total, distinct = total + texts, distinct + (texts > 0)
    scale = total + 0.1 * (distinct + 1)

    def score(rows: pa.Table, known: pa.Table) -> pa.Table:
        is_word = pc.is_valid(known["count"])
        runs, known = known.filter(pc.invert(is_word)), known.filter(is_word)
        prices = Prices(runs["key"].to_numpy(), runs["price"].to_numpy())
        names, counts = known["key"].to_numpy().view(np.uint64), known["count"].to_numpy()
        order = np.argsort(names)
        names, counts = names[order], counts[order]
        column = rows["text"].combine_chunks()
        sizes, seen, base, likely = [], [], [], []
        for block in text_blocks(column):
            found, ends = word_hashes(block)
            count = counts[np.searchsorted(names, found)] if len(found) else np.empty(0, np.int64)
            upto = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends], prepend=0)
            sizes.append(np.diff(ends, prepend=0) + 1)
            seen.append(upto(count > 0) + (texts > 0))
            base.append(upto(np.log10((count + 0.1) / scale)) + np.log10((texts + 0.1) / scale))
            likely.append(prices.score(block))
        likely, size = np.concatenate(likely), pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False) + 1
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": join(sizes, pa.int64()), "n_known": join(seen, pa.int64()),
            "train_tokens": pa.array(np.full(len(rows), total), pa.int64()), "base_score": join(base, pa.float64()),
            "score": pa.array(likely, pa.float64()), "bits_per_byte": pa.array(-likely * np.log2(10) / size, pa.float64()),
        })

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double"
    known = words.select("chunk", F.col("word").alias("key"), "count", F.lit(None).cast("double").alias("price"))
    priced = runs.join(fit_prices(runs), "run").select("chunk", F.col("run").alias("key"), F.lit(None).cast("long").alias("count"), "price")
    return chunks.groupBy("chunk").cogroup(known.unionAll(priced).groupBy("chunk")).applyInArrow(score, schema)


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of each document under models of nine tenths of the corpus."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs.select("doc_id", held_out(folds=10).alias("held_out"), "text"))
