"""From raw documents to packed training sequences, in stages that each store their result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.mixing import mix_sources
from flowlens.llm.near_duplicates import group_near_duplicates
from flowlens.llm.packing import pack_documents
from flowlens.llm.quality_model import learn_quality, quality_score
from flowlens.llm.secrets import locate_secrets, redact, update_ledger
from flowlens.session import materialize, new_folder
from flowlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labels of the corpus, does not reject."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_score(learn_quality(docs, labels))
    return docs.where(score("text") >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles; of equal rows, one."""
    groups = group_near_duplicates(docs)
    dropped = materialize(groups.where("not kept").select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).distinct(), "dropped")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_text"))
    single = docs.join(dropped, same, "left_anti")
    return single.dropDuplicates(["doc_id", "text"])


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with each secret in their texts replaced by a mark."""
    found = locate_secrets(docs, update_ledger(docs, new_folder(spark, "secret-ledger")))
    return found.withColumn("text", redact(F.col("text"), F.col("secrets"))).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of its source takes it."""
    times = F.explode(F.sequence(F.lit(1), F.col("repeats")))
    return mix_sources(docs).where("repeats > 0").select(*docs.columns, times.alias("turn")).drop("turn")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences for training, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; each result is stored and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
