"""Quality rules whose thresholds follow each language and source.

Fixed cut-offs suit one language and one kind of source.  Here every document
gets a few ratios (symbols, capitals, repeated lines, repeated passages, word
length); mergeable quantile sketches of each ratio are built per language and
source, and a document fails when a ratio lies far outside the quartiles of its
own group.  The thresholds are joined back to the documents.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.llm.words import split_words
from flowlens.session import materialize
from flowlens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
#: Each ratio with the least distance from the median at which a document may fail.
RATIOS = {"symbol_ratio": 0.1, "capital_ratio": 0.25, "duplicate_line_ratio": 0.35, "repeat_ratio": 0.4, "word_length": 4.0}
#: A group with fewer documents takes the sketches of its whole language.
LEAST_GROUP = 100
#: Quartile distances from the median beyond which a document fails.
FENCE = 6.0


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows found twice or more; `windows` is sorted by (hash, position)."""
    at = lambda i: F.get(windows, i)
    repeated = F.filter(windows, lambda w, i: (w["hash"] == at(i - 1)["hash"]) | (w["hash"] == at(i + 1)["hash"]))
    return F.transform(repeated, lambda w: w["at"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and n_capitals to `docs`.

    word_chars: characters in words.  n_symbols: characters of `SYMBOLS`.
    n_lines: lines with a word.  n_dup_lines: those that equal an earlier line.
    n_repeat_words: words in three-word windows that occur twice or more in the
    text.  n_capitals: A to Z.  Null and empty texts have zeros.
    """
    added = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals"}
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() not in added]).alias("doc"),
        split_words(F.col("text")).alias("words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).alias("word_chars"),
        _removed(text, SYMBOLS).alias("n_symbols"),
        _removed(text, string.ascii_uppercase).alias("n_capitals"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0).alias("lines"),
    )
    word = lambda i: F.get("words", i)
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)))
    rows = rows.select(
        "doc", F.size("words").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(F.size("words") > 3, hashes).alias("hashes"),
    )
    windows = F.array_sort(F.transform("hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    rows = rows.withColumn("windows", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), windows)).drop("hashes")
    rows = rows.withColumn("places", F.array_sort(_repeated_words(F.col("windows")))).drop("windows")
    covered = F.aggregate(
        "places",
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )
    return rows.select(
        "doc.*",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.col("n_capitals").cast("bigint").alias("n_capitals"),
    )


def with_ratios(stats: DataFrame) -> DataFrame:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns({
        "symbol_ratio": F.col("n_symbols") / words,
        "capital_ratio": F.col("n_capitals") / chars,
        "duplicate_line_ratio": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeat_ratio": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    })


def ratio_limits(rows: DataFrame) -> DataFrame:
    """Upper limits of every ratio per (lang, source), from quantile sketches.

    A limit is the median plus `FENCE` times the distance to the upper
    quartile, and at least the ratio's own least distance.  The sketches of
    small groups are replaced by the merged sketches of their language.
    """
    sketches = rows.groupBy("lang", "source").agg(
        F.count("*").alias("group_rows"), *[F.kll_sketch_agg_double(r).alias(r) for r in RATIOS]
    )
    sketches = materialize(sketches, "ratio-sketches")
    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(r).alias(f"lang_{r}") for r in RATIOS])
    both = sketches.join(merged.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))

    def limit(ratio: str, least: float) -> Column:
        sketch = F.when(F.col("group_rows") >= LEAST_GROUP, F.col(ratio)).otherwise(F.col(f"lang_{ratio}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        return (at(0.5) + F.greatest(F.lit(least), FENCE * (at(0.75) - at(0.5)))).alias(ratio)

    return both.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.struct(*[limit(*x) for x in RATIOS.items()]).alias("limits"))


def judge_statistics(stats: DataFrame) -> DataFrame:
    """Add base_failed and kept to documents that carry their text statistics.

    base_failed: fewer than 50 words, or more than half of the words in
    repeated windows.  kept: not base_failed and every ratio within the limits
    of its language and source.  Null languages and sources are groups of their
    own; null texts fail.  `stats` is read twice, so pass a stored table.
    """
    added = {*RATIOS, "base_failed", "kept"}
    rows = with_ratios(stats.select(*[c for c in stats.columns if c.lower() not in added]))
    limits = materialize(ratio_limits(rows), "ratio-limits")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    within = F.lit(True)
    for ratio in RATIOS:
        within = within & (F.col(ratio) <= F.col(f"limits.{ratio}"))
    group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return (
        rows.join(limits, group)
        .withColumns({"base_failed": failed, "kept": ~failed & within})
        .drop("of_lang", "of_source", "limits")
    )


def adaptive_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether it passes the rules of its group."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "lang", "source", "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats = materialize(text_statistics(docs).drop("text"), "text-statistics")
    return judge_statistics(stats).select("doc_id", *counts, "base_failed", "kept", "lang", "source")
