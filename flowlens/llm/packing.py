"""Hierarchical packing of documents into training sequences of several lengths.

A document first fills whole windows of the longest size.  What is left goes
to the tier of the shortest window that holds it.  Tiers are packed from the
longest down, and gaps in long windows take pieces of shorter tiers: the
longest that fits, or else a cut of one.  So every window ends up full, and
short documents train in short windows.  Windows are then dealt to step groups
so that groups are alike in tokens and in attention work.
"""

from __future__ import annotations

import os
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.tokens import SPACED_WORDS, piece_encoder
from flowlens.sources.tables import read_table

TIERS = (1024, 512, 256, 128)
#: Tokens of one step group, and those that a task packs at a time.
STEP_TOKENS, POOL_TOKENS = 32 * 1024, 4 << 20


class Piece(NamedTuple):
    """Ids `start` to `start + length` of a document; the order by length serves the search for the best fit."""

    length: int
    doc: int
    start: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(at, self.doc, self.start), Piece(self.length - at, self.doc, self.start + at)


def pack_pool(lengths: list[int], tiers: tuple[int, ...] = TIERS) -> list[list[Piece]]:
    """Pack documents of the given lengths; every sequence is full, or a last one of a power of two."""
    windows: list[list[Piece]] = []
    rest: list[Piece] = []
    for doc, length in enumerate(lengths):
        whole = length - length % tiers[0]
        windows += [[Piece(tiers[0], doc, at)] for at in range(0, whole, tiers[0])]
        if length > whole:
            rest.append(Piece(length - whole, doc, whole))
    rest.sort()
    for size, shorter in zip(tiers, (*tiers[1:], 0)):
        while rest and rest[-1].length > shorter:
            window, gap = [rest.pop()], size
            gap -= window[0].length
            while gap and rest:
                fit = bisect_right(rest, (gap, len(lengths), 0))
                if fit:
                    piece = rest.pop(fit - 1)
                else:
                    piece, left = rest.pop().cut(gap)
                    insort(rest, left)
                window.append(piece)
                gap -= piece.length
            windows += [window] if not gap else _powers_of_two(window)
    return windows


def _powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """Divide the last tokens of a pool into sequences that need no padding."""
    left, windows = sum(p.length for p in pieces), []
    pieces = pieces[::-1]
    while left:
        gap = 1 << (left.bit_length() - 1)
        left, window = left - gap, []
        while gap:
            piece = pieces.pop()
            if piece.length > gap:
                piece, later = piece.cut(gap)
                pieces.append(later)
            window.append(piece)
            gap -= piece.length
        windows.append(window)
    return windows


def deal_steps(windows: list[list[Piece]], step_tokens: int = STEP_TOKENS) -> list[int]:
    """The step group of each window: per length, windows go round in order of attention work."""
    sizes = [sum(p.length for p in w) for w in windows]
    groups = max(1, round(sum(sizes) / step_tokens))
    work = [sum(p.length**2 for p in w) for w in windows]
    steps = [0] * len(windows)
    for turn, i in enumerate(sorted(range(len(windows)), key=lambda i: (-sizes[i], -work[i]))):
        lap, at = divmod(turn, groups)
        steps[i] = groups - 1 - at if lap % 2 else at
    return steps


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """Tokenize and pack `docs` (doc_id, text) into sequences of up to 1,024 tokens.

    Returns one row per piece: doc_id, start, length, doc_tokens, sequence_id,
    offset, sequence_length, step_id, ids (little-endian unsigned 32-bit).
    `end_id` closes each document; a null text is that id alone.  Each task
    packs `pool_tokens` at a time, so memory does not grow with the table.  An
    empty table gives no sequences.
    """
    fields = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "doc_tokens": pa.int64(), "sequence_id": pa.int64(),
              "offset": pa.int64(), "sequence_length": pa.int64(), "step_id": pa.int64(), "ids": pa.binary()}
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer, SPACED_WORDS)
        sequence = step = TaskContext.get().partitionId() << 32

        def flush(pool: list[tuple[int | None, bytes]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, step
            windows = pack_pool([len(ids) // 4 for _, ids in pool])
            steps, rows = deal_steps(windows), []
            for window, group in zip(windows, steps):
                offset, total = 0, sum(p.length for p in window)
                for length, doc, start in window:
                    doc_id, ids = pool[doc]
                    rows.append((doc_id, start, length, len(ids) // 4, sequence, offset, total, step + group, ids[4 * start : 4 * (start + length)]))
                    offset += length
                sequence += 1
                if len(rows) >= 2_000:
                    yield _batch(rows, fields)
                    rows = []
            if rows:
                yield _batch(rows, fields)
            step += max(steps, default=-1) + 1

        pool, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                pool.append((doc_id, encoder.encode(text.as_py()) + end))
                held += len(pool[-1][1]) // 4
                if held >= pool_tokens:
                    yield from flush(pool)
                    pool, held = [], 0
        yield from flush(pool)

    return docs.select("doc_id", "text").mapInArrow(
        pack,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, sequence_length long, step_id long, ids binary",
    )


def _batch(rows: list[tuple], fields: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], names=list(fields))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of all documents in packed sequences, with checksums of their ids."""
    docs = read_table(spark, tables_dir, "documents")
    packed = pack_documents(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"
    )
