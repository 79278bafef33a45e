"""Find secrets in text with an incremental ledger of scanned contents.

Many paths and versions hold the same content.  A content is addressed by its
SHA-256 and scanned once per version of each rule; the ledger keeps what was
found, also when that is nothing.  A later scan reads only contents or rule
versions that the ledger lacks.  Findings are joined back to every document
that holds the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.spans import SPANS, summary
from flowlens.session import materialize, new_folder
from flowlens.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret: matches of `pattern`, leftmost first, whose `group` has at least `least` characters."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: A private key from its first line through its last.  Where the last line is missing: header lines, then
#: runs of base64 with what separates them in files, quotes and escaped strings, and a shorter run that ends a line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:\s*+(?:\\[nr])*+[A-Z][A-Za-z]*+-[A-Za-z]++: [^\s\\]++)*+"
    r"""(?:[\s"'\\,>#*|]*+[A-Za-z0-9+/]{16,}+={0,2}+)*+"""
    r"""(?:["'\\,+\x20\t]*+\r?\n?[\x20\t"'>#*|]*+[A-Za-z0-9+/]++(?:={1,2}+|(?=[\r\n"'\\]|\z)))?+)"""
)

RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 2, _PRIVATE_KEY),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("vendor_token", 1, r"gh[opusr]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35}|sk_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", 1, r"://[^\s/:@]{1,80}:[^\s/:@]{3,80}@"),
)
#: The kinds that every scan reports by count.
BASE_KINDS = ("assign", "access", "hex")


def find_spans(text: Column, rule: Rule) -> Column:
    """Array of (start, rank, end, kind) of a rule's matches: code points, end exclusive."""
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(hits, F.length).alias("hit"),
        F.transform(measured, F.length).alias("size"),
    )
    none = F.array().cast(SPANS)
    rank = BASE_KINDS.index(rule.kind) if rule.kind in BASE_KINDS else len(BASE_KINDS)

    def step(found: Column, part: Column) -> Column:
        start = found["at"] + part["gap"]
        end = start + F.coalesce(part["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(part["size"] >= rule.least, F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda found: found["spans"])
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), spans).otherwise(none)


def scan_contents(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows (content, scanned, spans) for what `docs` holds and the ledger lacks.

    scanned: keys of the rules run now.  Contents scanned with all rules
    before give no row.
    """
    text = F.coalesce("text", F.lit(""))
    contents = docs.select(F.sha2(text, 256).alias("content"), text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    done = F.array().cast("array<string>")
    if ledger is not None:
        before = ledger.groupBy("content").agg(F.flatten(F.collect_list("scanned")).alias("done"))
        contents, done = contents.join(before, "content", "left"), F.coalesce("done", done)
    due = F.array_except(F.array(*[F.lit(r.key) for r in rules]), done)
    contents = contents.withColumn("scanned", due).where(F.size("scanned") > 0)
    found = [F.when(F.array_contains("scanned", r.key), find_spans(F.col("text"), r)) for r in rules]
    return contents.select("content", "scanned", F.flatten(F.array_compact(F.array(*found))).alias("spans"))


def update_ledger(docs: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what is new in `docs`, append it to the ledger stored at `path`, and return the whole ledger."""
    spark = docs.sparkSession
    schema = f"content string, scanned array<string>, spans {SPANS}"
    none = F.lit(None)
    empty = spark.range(0).select(none.cast("string").alias("content"), none.cast("array<string>").alias("scanned"), none.cast(SPANS).alias("spans"))
    empty.write.mode("append").parquet(path)
    scan_contents(docs, spark.read.schema(schema).parquet(path), rules).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def locate_secrets(docs: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add `secrets` to `docs`: the spans that the ledger holds for each text, in order, or an empty array.

    Null texts count as empty.  An own column named `secrets` is replaced.
    """
    hits = (
        ledger.where(F.size("spans") > 0).groupBy("content")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))
    )
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c.lower() != "secrets"]).alias("doc"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("content"),
    )
    spans = F.coalesce("spans", F.array().cast(SPANS))
    return rows.join(materialize(hits, "secret-hits"), "content", "left").select("doc.*", spans.alias("secrets"))


def redact(text: Column, secrets: Column, mark: str = "[SECRET]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by `mark`."""

    def step(done: Column, span: Column) -> Column:
        clear = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = F.when(span["start"] >= done["at"], F.concat(done["text"], clear, F.lit(mark))).otherwise(done["text"])
        return F.struct(fresh.alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    whole = F.aggregate(
        secrets, F.struct(F.lit("").alias("text"), F.lit(0).alias("at")), step,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in each document: counts of the base kinds, and all spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = locate_secrets(docs, update_ledger(docs, new_folder(spark, "secret-ledger"))).drop("text")
    return found.select("doc_id", *summary(F.col("secrets"), BASE_KINDS))
