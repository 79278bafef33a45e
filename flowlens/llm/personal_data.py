"""Find personal data with rules and a semi-Markov conditional random field.

Rules find what is plainly an email address, IP address, card or phone number.
The field finds further spans that look like them.  It reads runs of
neighbouring words that hold a digit or an at sign, scores every span of up to
`MOST_WORDS` words as a whole (groups of digits, separators, checksums), and
chooses borders and kinds together by dynamic programming.  It learns its
weights from the spans that the rules find in a sample of the corpus.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from math import exp, log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.spans import SPANS, summary
from flowlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MOST_WORDS, MOST_CHARACTERS = 6, 80
#: Runs of words to learn from, at most, and passes over them.
SAMPLE_RUNS, EPOCHS = 2_000, 8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPACE = re.compile(r"[ \t-\r]")
_HINT = re.compile("[0-9@]")
_EDGE = ".,;:!?\"'<>[]{}|*#$%&"


class Span(NamedTuple):
    start: int
    rank: int
    end: int
    kind: str


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in text.split("."))


def rule_spans(text: str) -> list[Span]:
    """Spans of the plain rules; kinds may overlap.  Time is linear in the text."""
    found, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(Span(start, 0, m.end(), "email"))
            free = m.end()
    found += [Span(m.start(), 1, m.end(), "ip") for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _CARD.finditer(text):
        if 14 <= len(m[0]) and 14 <= len(number := _digits(m[0])) <= 19 and passes_luhn(number):
            found.append(Span(m.start(), 2, m.end(), "card"))
    found += [Span(m.start(), 3, m.end(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def word_runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with a digit or an at sign, one space apart, as (start, end) of each word."""
    run, end = [], 0
    for m in _HINT.finditer(text):
        if m.start() < end:
            continue
        start = m.start()
        while start > end and not _SPACE.match(text[start - 1]):
            start -= 1
        if run and not (start == end + 1 and text[end] == " "):
            yield run
            run = []
        gap = _SPACE.search(text, m.start())
        end = gap.start() if gap else len(text)
        run.append((start, end))
    if run:
        yield run


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    while start < end and text[start] in _EDGE:
        start += 1
    while end > start and text[end - 1] in _EDGE:
        end -= 1
    return start, end


def _possible(kind: str, span: str) -> bool:
    """Whether a span can be of a kind at all."""
    number = _digits(span)
    if kind == "email":
        return span.count("@") == 1 and "." in span.partition("@")[2] and " " not in span
    if "@" in span or re.search(r"[^0-9+(). -]", span):
        return False
    if kind == "ip":
        return bool(re.fullmatch(r"[0-9]+(\.[0-9]+){3}", span)) and _is_ip(span)
    if kind == "card":
        return 13 <= len(number) <= 19 and passes_luhn(number)
    return 10 <= len(number) <= 15


def span_features(kind: str, span: str) -> list[tuple]:
    """Features of a whole span; kind "" is a single word outside all entities."""
    groups = [len(g) for g in re.findall("[0-9]+", span)]
    signs = "".join(sorted(set(re.findall(r"[^0-9A-Za-z+]", span))))[:6]
    return [(kind,), (kind, "digits", min(sum(groups), 20)), (kind, "groups", *groups[-3:]), (kind, "signs", signs), (kind, "at", "@" in span)]


class SpanField:
    """A semi-Markov conditional random field with one weight per feature."""

    def __init__(self) -> None:
        self.weights: dict[tuple, float] = defaultdict(float)

    def _options(self, text: str, run: list[tuple[int, int]]) -> list[list[tuple[int, str, int, int, list[tuple]]]]:
        """For each word: (next word, kind, start, end, features) of the spans that begin there."""
        options = []
        for i, (start, end) in enumerate(run):
            here = [(i + 1, "", start, end, span_features("", text[start : min(end, start + MOST_CHARACTERS)]))]
            for j in range(i, min(len(run), i + MOST_WORDS)):
                a, b = _trimmed(text, start, run[j][1]) if run[j][1] - start <= MOST_CHARACTERS else (0, 0)
                here += [(j + 1, k, a, b, span_features(k, text[a:b])) for k in KINDS if a < b and _possible(k, text[a:b])]
            options.append(here)
        return options

    def _score(self, features: list[tuple]) -> float:
        return sum(self.weights.get(f, 0.0) for f in features)

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The best division of a run into spans and other words."""
        options = self._options(text, run)
        if all(len(o) == 1 for o in options):
            return []
        best: list[tuple[float, tuple | None]] = [(0.0, None)] * (len(run) + 1)
        for i in range(len(run) - 1, -1, -1):
            best[i] = max(((self._score(o[4]) + best[o[0]][0], o) for o in options[i]), key=lambda x: x[0])
        found, i = [], 0
        while i < len(run):
            i, kind, start, end, _ = best[i][1]
            if kind:
                found.append(Span(start, len(KINDS) + KINDS.index(kind), end, kind))
        return found

    def learn(self, text: str, run: list[tuple[int, int]], truth: set[tuple[str, int, int]], rate: float) -> None:
        """One step up the gradient of the log likelihood of the true spans."""
        options = self._options(text, run)
        add = lambda a, b: max(a, b) + log(1 + exp(-abs(a - b)))
        after = [0.0] * (len(run) + 1)
        for i in range(len(run) - 1, -1, -1):
            sums = [self._score(o[4]) + after[o[0]] for o in options[i]]
            after[i] = sums[0]
            for s in sums[1:]:
                after[i] = add(after[i], s)
        mass, steps, true_at = [1.0] + [0.0] * len(run), defaultdict(float), 0
        for i, here in enumerate(options):
            chosen = next((o for o in here if (o[1], o[2], o[3]) in truth), here[0]) if i == true_at else None
            for o in here:
                p = mass[i] * exp(self._score(o[4]) + after[o[0]] - after[i])
                mass[o[0]] += p
                for f in o[4]:
                    steps[f] += (o is chosen) - p
            true_at = chosen[0] if chosen else true_at
        for f, step in steps.items():
            self.weights[f] += rate * (step - 1e-3 * self.weights[f])


def fit_field(docs: DataFrame, most: int = SAMPLE_RUNS) -> SpanField:
    """Learn from the rules' spans in about `most` documents with a digit or at sign, chosen by hash."""
    hinted = docs.where(F.col("text").rlike("[0-9]{2}|@")).select("text")
    thin = F.pmod(F.xxhash64("text"), F.lit(max(1, hinted.count() // most))) == 0
    context = F.regexp_extract_all("text", F.lit(r"(?:[^\x20\x09-\x0D]{0,60}[0-9@][^\x20\x09-\x0D]{0,60} ?){1,12}"), F.lit(0))
    rows = hinted.where(thin).select(F.slice(context, 1, 4).alias("runs")).limit(most).collect()
    samples = sorted({t for r in rows for t in r["runs"]}, key=lambda t: (zlib.crc32(t.encode()), t))[: 2 * most]
    field = SpanField()
    for epoch in range(EPOCHS):
        for text in samples:
            truth = {(s.kind, s.start, s.end) for s in rule_spans(text)}
            for run in word_runs(text):
                field.learn(text, run, truth, 0.3 / (1 + epoch))
    field.weights = dict(field.weights)
    return field


def personal_spans(text: str | None, field: SpanField) -> list[Span]:
    """All spans of the rules, and those of the field that touch none of them."""
    if not text or not _HINT.search(text):
        return []
    found = rule_spans(text)
    taken = iter([*found, Span(len(text) + 1, 0, len(text) + 1, "")])
    near, reach, more = next(taken), 0, []
    for span in (s for run in word_runs(text) for s in field.decode(text, run)):
        while near.start < span.end:
            near, reach = next(taken), max(reach, near.end)
        if reach <= span.start:
            more.append(span)
    return sorted(found + more)


def find_personal_data(field: SpanField) -> Column:
    """A function of a text column: its spans of personal data.  Null and empty texts have none."""

    @F.arrow_udf(SPANS)
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
        return pa.array([[s._asdict() for s in personal_spans(t.as_py(), field)] for t in texts], kind)

    return find


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts per kind, and all spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find_personal_data(fit_field(docs))("text").alias("found"))
    return found.select("doc_id", *summary(F.col("found"), KINDS))
