"""Context-tree weighting over bytes, with its counts in a distributed table.

A byte is eight binary decisions.  Each decision has a tree of contexts, from no
byte before it to the last five.  Every context estimates the decision from its
counts (Krichevsky-Trofimov), and the estimates of all depths are mixed by how
well they predicted the corpus.  A context that never occurred estimates as the
next shorter one does.

The model is a table with one price per run of six bytes that the texts hold, so
it grows with the corpus.  Contexts of three bytes and more are weighed in groups
that share their last three bytes; only the sums over contexts of up to two bytes,
2^24 at most and far fewer in real text, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.shingles import text_blocks
from flowlens.session import materialize

#: Bytes in the longest context, and in the longest one that is weighed centrally.
DEPTH, TOP = 5, 2
#: Distinct runs that a task weighs together, on average.
GROUP_RUNS = 250_000


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the lower-cased texts behind the five before it, and where each text ends.

    A run is one number: the nearest context byte is the highest, the byte itself
    the lowest.  A text ends with a zero byte and begins after zeros.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    ends, number = offsets[1:] - offsets[0], np.arange(1, len(texts) + 1)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    data = np.insert(data, np.repeat(ends, DEPTH), 0).astype(np.int64)
    ends = ends + DEPTH * number
    runs = data.copy()
    for back in range(1, DEPTH + 1):
        runs[back:] |= data[:-back] << (8 * (DEPTH + 1 - back))
    keep = np.ones(len(runs), bool)
    keep[(ends[:, None] - np.arange(1, DEPTH)).ravel()] = False  # of the zeros behind a text, one is its end
    return runs[keep], ends - (DEPTH - 1) * number


def count_runs(chunks: DataFrame) -> DataFrame:
    """Occurrences in training texts of every run, for each chunk that holds it: chunk, run, n."""

    def distinct(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(runs, kind="stable")
        runs, n = runs[order], n[order]
        at = np.flatnonzero(np.diff(runs, prepend=-1))
        return runs[at], np.add.reduceat(n, at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, of = batch["held_out"].to_numpy(zero_copy_only=False), batch["chunk"].to_numpy()
            for chunk in np.unique(of):
                parts = []
                for out in (False, True):
                    for block in text_blocks(batch["text"].take(pa.array(np.flatnonzero((of == chunk) & (held == out))))):
                        runs = np.sort(byte_runs(block)[0])
                        at = np.flatnonzero(np.diff(runs, prepend=-1))
                        parts.append((runs[at], np.diff(at, append=len(runs)) * (not out)))
                runs, n = distinct(*(np.concatenate(p) for p in zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(runs), chunk, np.int64)), pa.array(runs), pa.array(n)], names=["chunk", "run", "n"])

    return chunks.select("chunk", "held_out", "text").mapInArrow(run, "chunk long, run long, n long")


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + i) for i in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) - shift


class Contexts(NamedTuple):
    """The contexts of one length that rows lie in: the number of each row's, and the first row of each."""

    of: np.ndarray
    first: np.ndarray


def contexts(keys: np.ndarray) -> Contexts:
    _, first, of = np.unique(keys, return_index=True, return_inverse=True)
    return Contexts(of, first)


class Mix(NamedTuple):
    """The chance of a one is `one` + `rest` * the chance that longer contexts give it."""

    evidence: np.ndarray  # log probability of the counts, for each of the shortest contexts
    one: np.ndarray
    rest: np.ndarray
    guess: np.ndarray  # the estimate of the longest context that occurred


def weigh(lengths: list[Contexts], ones: np.ndarray, zeros: np.ndarray, guess: np.ndarray, longer: np.ndarray | None = None) -> Mix:
    """Mix the estimates of a binary decision over contexts of growing length.

    Rows carry their counts.  `guess` is the estimate of the next shorter context,
    and `longer` the evidence that contexts below the last length give each row;
    without it, the last length is the longest.
    """
    evidence, first, fitted = longer, np.arange(len(ones)), []
    for of, own_first in reversed(lengths):
        n1, n0 = np.bincount(of, ones, len(own_first)), np.bincount(of, zeros, len(own_first))
        here = _log_gamma(n1 + 0.5) + _log_gamma(n0 + 0.5) - np.log(np.pi) - _log_gamma(n1 + n0 + 1)
        split = here if evidence is None else np.bincount(of[first], evidence, len(own_first))
        both = np.logaddexp(here, split) - np.log(2)
        stop = np.ones(len(here)) if evidence is None else np.exp(here - np.log(2) - both)
        evidence, first = both, own_first
        fitted.append((of, n1, n1 + n0, stop))
    one, rest = np.zeros(len(ones)), np.ones(len(ones))
    for of, n1, n, stop in reversed(fitted):
        guess = np.where(n[of] > 0, (n1[of] + 0.5) / (n[of] + 1), guess)
        one += rest * stop[of] * guess
        rest *= 1 - stop[of]
    return Mix(evidence, one, rest, guess)


class Decisions(NamedTuple):
    """One of the eight decisions of each run's last byte."""

    bit: np.ndarray
    node: np.ndarray  # the two nearest bytes and the decisions before, as one number
    lengths: list[Contexts]


def decisions(runs: np.ndarray) -> Iterator[Decisions]:
    for level in range(8):
        before = (runs & 255) >> (8 - level)
        within = lambda size: (runs >> (8 * (DEPTH + 1 - size))) << level | before
        node = (runs >> (8 * (DEPTH + 1 - TOP))) << 8 | 1 << level | before
        yield Decisions((runs >> (7 - level)) & 1, node, [contexts(within(size)) for size in range(TOP + 1, DEPTH + 1)])


def central_sums(group: pa.Table) -> pa.Table:
    """Counts of a group's contexts of two bytes, and the evidence of all longer ones: node, longer, ones, zeros."""
    runs, n, parts = group["run"].to_numpy(), group["n"].to_numpy(), []
    for bit, node, lengths in decisions(runs):
        found = weigh(lengths, n * bit, n * (1 - bit), np.full(len(runs), 0.5))
        nodes, of = np.unique(node, return_inverse=True)
        sums = [np.bincount(of[lengths[0].first], found.evidence, len(nodes)), np.bincount(of, n * bit), np.bincount(of, n * (1 - bit))]
        parts.append([nodes, *sums])
    return pa.table([np.concatenate(p) for p in zip(*parts)], names=["node", "longer", "ones", "zeros"])


def central_mix(sums: pa.Table) -> tuple[np.ndarray, Mix]:
    """The sorted nodes of up to two bytes of context, and how each mixes."""
    sums = sums.sort_by("node")
    node, longer, ones, zeros = (sums[c].to_numpy() for c in ("node", "longer", "ones", "zeros"))
    lengths = [contexts(node & 255), contexts((node >> 16) << 8 | node & 255), contexts(node)]
    return node, weigh(lengths, ones, zeros, np.full(len(node), 0.5), longer)


def price_runs(runs: np.ndarray, n: np.ndarray, nodes: np.ndarray, central: Mix) -> np.ndarray:
    """Log10 probability of each run's last byte behind the others."""
    price = np.zeros(len(runs))
    for bit, node, lengths in decisions(runs):
        at = np.searchsorted(nodes, node)
        one = central.one[at] + central.rest[at] * weigh(lengths, n * bit, n * (1 - bit), central.guess[at]).one
        price += np.log10(np.where(bit == 1, one, 1 - one))
    return price


def fit_prices(counts: DataFrame) -> DataFrame:
    """The price of every run in `counts` (run, n; a run may have several rows): run, price."""
    runs = materialize(counts.groupBy("run").agg(F.sum("n").alias("n")), "runs")
    groups = 1 + runs.count() // GROUP_RUNS
    same_end = F.pmod(F.xxhash64(F.shiftright("run", 8 * (DEPTH - TOP))), F.lit(groups))
    grouped = runs.groupBy(same_end)
    sums = grouped.applyInArrow(central_sums, "node long, longer double, ones double, zeros double")
    sums = sums.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("longer", "ones", "zeros")])
    nodes, mix = central_mix(sums.toArrow())
    shared = counts.sparkSession.sparkContext.broadcast((nodes, tuple(mix)))

    def price(group: pa.Table) -> pa.Table:
        nodes, mix = shared.value
        found = price_runs(group["run"].to_numpy(), group["n"].to_numpy(), nodes, Mix(*mix))
        return pa.table({"run": group["run"], "price": found})

    return grouped.applyInArrow(price, "run long, price double")


class Prices:
    """Quick access to the prices of the runs that a chunk holds."""

    def __init__(self, runs: np.ndarray, prices: np.ndarray):
        order = np.argsort(runs)
        self.runs, self.prices = runs[order], prices[order]
        self.shift = np.uint64(64 - max(1, (4 * len(runs)).bit_length()))
        self.slots = np.zeros(1 << (64 - int(self.shift)), np.int32)
        self.slots[self._slot(self.runs)] = np.arange(len(runs))

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return (runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def score(self, texts: pa.Array) -> np.ndarray:
        """Log10 probability of each text, its end included."""
        runs, ends = byte_runs(texts)
        at = self.slots[self._slot(runs)]
        other = np.flatnonzero(self.runs[at] != runs)  # several runs share a slot
        at[other] = np.searchsorted(self.runs, runs[other])
        return np.add.reduceat(self.prices[at], np.concatenate([[0], ends[:-1]]))
