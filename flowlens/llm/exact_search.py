"""Exact nearest vectors by the threshold algorithm over sorted per-dimension lists.

Candidates lie in shards.  A shard keeps one list per dimension, sorted by
value.  For a query all lists are read from their best end in step, and every
vector met gets its full score.  No vector further down can score more than the
sum of the values at the current depth, so reading stops once the k-th best
score is above that bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.sources.tables import read_table

#: Vectors in a shard, and queries searched with it at a time.
SHARD_ROWS, QUERY_ROWS = 8_192, 2_048
FIRST_DEPTH = 16


def quantized(vector: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x); null for vectors that are null or hold null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def threshold_search(ids: np.ndarray, vectors: np.ndarray, query: np.ndarray, own: int, k: int, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The `k` best (score, id) of a shard for one query, ties to the smaller id; `own` is left out.

    `lists` holds, per dimension, the rows in ascending order of value.
    """
    rows, columns = len(ids), np.arange(len(query))
    seen = ids == own
    best_scores, best_ids = np.empty(0, np.int64), np.empty(0, np.int64)
    depth, end = 0, min(FIRST_DEPTH, rows)
    while True:
        met = np.where(query > 0, lists[rows - end : rows - depth], lists[depth:end])
        new = np.zeros(rows, bool)
        new[met.ravel()] = True
        new = np.flatnonzero(new & ~seen)
        seen[new] = True
        best_scores = np.concatenate([best_scores, vectors[new] @ query])
        best_ids = np.concatenate([best_ids, ids[new]])
        top = np.lexsort((best_ids, -best_scores))[:k]
        best_scores, best_ids = best_scores[top], best_ids[top]
        edge = np.where(query > 0, lists[rows - end], lists[end - 1])
        bound = (vectors[edge, columns] * query).sum()
        if end == rows or (len(top) == k and best_scores[-1] > bound):
            return best_scores, best_ids
        depth, end = end, min(2 * end, rows)


def top_matches(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query (vec_id, vector) its `k` rows of `vectors` with the highest inner product.

    Vectors are arrays of integers; null ones take no part, and only vectors of
    equal length are compared.  Rows with the query's own vec_id are left out;
    ties go to the smaller vec_id.  Returns query_id, rank, vec_id, score.
    """
    vectors = vectors.where("vector is not null").select("vec_id", "vector", F.size("vector").alias("width"))
    queries = queries.where("vector is not null").select("vec_id", "vector", F.size("vector").alias("width")).distinct()
    shards = -(-max(1, vectors.count()) // SHARD_ROWS)
    blocks = -(-max(1, queries.count()) // QUERY_ROWS)
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["width", "shard", "block"]
    left = vectors.withColumn("shard", spread(shards)).withColumn("block", every(blocks))
    right = queries.withColumn("block", spread(blocks)).withColumn("shard", every(shards))

    def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(asked):
            unpack = lambda t: t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
            ids, matrix = rows["vec_id"].to_numpy(), unpack(rows)
            lists = np.argsort(matrix, axis=0, kind="stable")
            for own, query in zip(asked["vec_id"].to_pylist(), unpack(asked)):
                scores, found = threshold_search(ids, matrix, query, own, k, lists)
                key = int(query @ np.arange(1, len(query) + 1))
                out += [(own, key, i, s) for i, s in zip(found.tolist(), scores.tolist())]
        columns = list(zip(*out)) or [()] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "query_key", "vec_id", "score"])

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, query_key long, vec_id long, score long")
    order = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector")).where("vec_id is not null")
    return top_matches(vectors, vectors.where("vec_id % 100 = 0"), k=10)
