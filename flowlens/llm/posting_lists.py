"""Approximate nearest vectors by balanced posting lists.

Centroids come from halving a sample again and again, so that lists are of about
equal size.  Vectors near a boundary stand in several lists.  A graph over the
centroids, held in memory, finds the lists near a query; those farther away than
a ratio of the nearest distance are left out.  The ratio is chosen from the
sample, so that the lists kept hold the share of neighbours asked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import materialize
from flowlens.sources.tables import read_table

#: Vectors that centroids are fitted on, at most, and vectors for which a list is made; together they bound the index.
SAMPLE_ROWS, LIST_ROWS = 65_536, 128
#: Vectors in a shard of lists, and queries searched in it at a time.
SHARD_ROWS, QUERY_ROWS = 65_536, 1_024
#: Lists that a vector stands in, at most, and how much farther than its nearest they may be.
COPIES, COPY_RATIO = 3, 1.02
LINKS, REACH = 16, 16
#: Rounds in which centroids move to the mean of the sample vectors nearest to them.
SETTLE = 3


def halve(rows: np.ndarray, members: np.ndarray, parts: int, out: list[np.ndarray]) -> None:
    """Cut the members into `parts` groups of equal size along the widest gaps found; append their means in order."""
    if parts == 1:
        out.append(rows[members].mean(0))
        return
    cut = len(members) * (parts // 2) // parts
    inside = rows[members]
    a, b = inside[0], inside[((inside - inside[0]) ** 2).sum(1).argmax()]
    for _ in range(6):
        order = np.argsort(inside @ (b - a), kind="stable")
        a, b = inside[order[:cut]].mean(0), inside[order[cut:]].mean(0)
    order = np.argsort(inside @ (b - a), kind="stable")
    halve(rows, members[order[:cut]], parts // 2, out)
    halve(rows, members[order[cut:]], parts - parts // 2, out)


def link(centroids: np.ndarray) -> np.ndarray:
    """Each centroid's links: its nearest ones, and steps of every power of two along the list, which tie all together."""
    count = len(centroids)
    near = min(LINKS, count - 1)
    norms = (centroids**2).sum(1)
    links = np.empty((count, near), np.int32)
    for start in range(0, count, 1024):
        far = norms - 2 * centroids[start : start + 1024] @ centroids.T
        far[np.arange(len(far)), np.arange(start, start + len(far))] = np.inf
        links[start : start + 1024] = np.argpartition(far, near - 1, 1)[:, :near] if near else 0
    steps = 2 ** np.arange(max(1, count - 1).bit_length())
    return np.hstack([links, ((np.arange(count)[:, None] + steps) % count).astype(np.int32)])


@dataclass
class Index:
    """Centroids with their graph, and the reach of a search; its size is bounded by SAMPLE_ROWS."""

    centroids: np.ndarray
    links: np.ndarray
    longest: float
    ratio: float = 1.0
    reach: int = REACH

    def lift(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """Add a component with which the nearest vectors are those of largest inner product."""
        rest = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(1), 0))
        return np.hstack([vectors, rest[:, None]]).astype(np.float32)

    def near(self, points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Up to `reach` centroids near each point, nearest first, and their distances, found by walking the graph."""
        rows, count = np.arange(len(points))[:, None], len(self.centroids)
        reach = min(reach, count)
        norms, own = (self.centroids**2).sum(1), (points**2).sum(1)[:, None]
        start = np.unique(np.linspace(0, count - 1, min(count, max(reach, 64))).astype(np.int64))
        ids = np.tile(start, (len(points), 1))
        far = own - 2 * points @ self.centroids[start].T + norms[start]
        seen = np.full((len(points), count), -1, np.int32)
        seen[:, start] = 0
        opened = np.zeros(ids.shape, bool)
        while True:
            order = np.argsort(far, 1, kind="stable")[:, :reach]
            ids, far, opened = ids[rows, order], far[rows, order], opened[rows, order]
            # Open the nearest ones whose links were not followed yet.
            fresh = ~opened & np.isfinite(far)
            pick = fresh & (fresh.cumsum(1) <= 8)
            if not pick.any():
                return ids, np.sqrt(np.maximum(far, 0))
            opened |= pick
            turn = np.argsort(~pick, 1, kind="stable")[:, :8]
            met = np.where(pick[rows, turn][:, :, None], self.links[ids[rows, turn]], ids[:, :1, None]).reshape(len(points), -1)
            known = seen[rows, met] >= 0
            column = np.arange(met.shape[1], dtype=np.int32)
            seen[rows, met] = np.where(known, seen[rows, met], column)
            new = ~known & (seen[rows, met] == column)
            found = own - 2 * np.einsum("qnd,qd->qn", self.centroids[met], points) + norms[met]
            ids, far = np.hstack([ids, met]), np.hstack([far, np.where(new, found, np.inf)])
            opened = np.hstack([opened, ~new])

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The lists that each vector stands in; -1 fills up."""
        ids, far = self.near(self.lift(vectors, False), COPIES)
        return np.where(far <= COPY_RATIO * far[:, :1], ids, -1)

    def probes(self, queries: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
        """The lists to search for each query, and farther ones while these hold fewer than `rows` rows; -1 fills up."""
        ids, far = self.near(self.lift(queries, True), self.reach)
        held = sizes[ids].cumsum(1) - sizes[ids]
        return np.where((far <= self.ratio * far[:, :1]) | (held < rows), ids, -1)


def fit_index(sample: np.ndarray, lists: int, longest: float, k: int, recall: float) -> Index:
    """An index with `lists` lists, whose reach finds `recall` of the `k` best among the sample for 512 of its vectors."""
    index = Index(np.empty((0, 0)), np.empty((0, 0)), longest)
    points, out = index.lift(sample, False), []
    halve(points, np.arange(len(points)), min(lists, len(points)), out)
    index.centroids = np.array(out, np.float32)
    for _ in range(SETTLE):
        norms = (index.centroids**2).sum(1)
        home = np.concatenate([(norms - 2 * points[i : i + 1024] @ index.centroids.T).argmin(1) for i in range(0, len(points), 1024)])
        order, count = np.argsort(home, kind="stable"), np.bincount(home, minlength=len(index.centroids))
        used = np.flatnonzero(count)
        starts = (count.cumsum() - count)[used]
        index.centroids[used] = np.add.reduceat(points[order], starts) / count[used, None]
    index.links = link(index.centroids)
    k = min(k, len(sample) - 1)
    if not k:
        return index
    asked, needed, reached = np.arange(0, len(sample), max(1, len(sample) // 512)), [], []
    for of in np.array_split(asked, -(-len(asked) // 64)):
        rows = np.arange(len(of))[:, None]
        scores = sample[of] @ sample.T
        scores[rows[:, 0], of] = -np.inf
        best = np.argpartition(scores, -k, 1)[:, -k:]
        ids, far = index.near(index.lift(sample[of], True), len(index.centroids))
        distance = np.full((len(of), len(index.centroids)), np.inf)
        distance[rows, ids] = far
        homes = index.homes(sample[best.ravel()]).reshape(len(of), -1)
        found = np.where(homes >= 0, distance[rows, homes], np.inf).reshape(len(of), k, -1).min(2)
        nearest = np.maximum(far[:, :1], 1e-12)
        needed.append(found / nearest)
        reached.append(far / nearest)
    index.ratio = float(np.quantile(np.concatenate(needed), recall)) * (1 + 1e-6)
    index.reach = max(REACH, int((np.concatenate(reached) <= index.ratio).sum(1).max()))
    return index


def usable(vector: Column) -> Column:
    """The vector in double precision; null if it is null or zero, or holds null or non-finite components."""
    fit = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return F.when(fit, vector.cast("array<double>"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _search(rows: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The `k` best rows of a shard for each query, among the lists that the query asks for."""
    found = []
    if len(rows) and len(asked):
        rows = rows.sort_by("list")
        ids, matrix, queries, own = rows["vec_id"].to_numpy(), _matrix(rows["vector"]), _matrix(asked["vector"]), asked["vec_id"].to_numpy()
        lists, starts = np.unique(rows["list"].to_numpy(), return_index=True)
        ends = np.append(starts[1:], len(ids))
        probes = asked["lists"].combine_chunks()
        who, which = np.repeat(np.arange(len(asked)), np.diff(probes.offsets.to_numpy())), probes.flatten().to_numpy()
        order = np.argsort(which, kind="stable")
        who, which = who[order], which[order]
        bound = np.full(len(asked), -np.inf)
        for number, start, end in zip(lists, starts, ends):
            q = who[np.searchsorted(which, number) : np.searchsorted(which, number, "right")]
            scores = queries[q] @ matrix[start:end].T
            # One more than k, as the query's own row may be among them.
            if end - start > k + 1:
                bound[q] = np.maximum(bound[q], np.partition(scores, end - start - k - 1, 1)[:, -k - 1])
            # Products of a matrix differ in their last digits; close ones are kept and computed again below.
            least = np.where(np.isfinite(bound[q]), bound[q] - 1e-9 * np.abs(bound[q]), -np.inf)
            a, b = np.nonzero(scores >= least[:, None])
            found.append((q[a], start + b))
    q, v = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))
    if len(q):
        other = ids[v] != own[q]
        q, v = q[other], v[other]
        scores = np.concatenate([(queries[q[i : i + 65_536]] * matrix[v[i : i + 65_536]]).sum(1) for i in range(0, max(1, len(q)), 65_536)])
        order = np.lexsort((ids[v], -scores, q))
        q, v, scores = q[order], v[order], scores[order]
        # Copies of a row stand side by side.
        single = np.ones(len(q), bool)
        single[1:] = (q[1:] != q[:-1]) | (ids[v[1:]] != ids[v[:-1]]) | (scores[1:] != scores[:-1])
        q, v, scores = q[single], v[single], scores[single]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        columns = [own[q[best]], asked["key"].to_numpy()[q[best]], ids[v[best]], scores[best]]
    else:
        columns = [np.empty(0, np.int64)] * 3 + [np.empty(0)]
    return pa.table([pa.array(c) for c in columns], names=["query_id", "key", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97) -> DataFrame:
    """For each query (vec_id, vector) about `recall` of its `k` rows of `vectors` with the largest inner product.

    All vectors have one length and are doubles.  Null ones, or rows without a
    vec_id, take no part.  Rows with the query's own vec_id are left out, and a
    repeated row counts once; ties go to the smaller vec_id.  The index is fitted
    on at most about SAMPLE_ROWS vectors drawn by hash, and holds every vector.
    Returns query_id, rank (from 1), vec_id, score; an empty table has no rows.
    """
    spark = vectors.sparkSession
    queries = queries.where("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
    vectors = vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector").distinct()
    # Equal vectors have equal scores, so only the first ids of many copies can be among the best.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    vectors = materialize(vectors.withColumn("copy", copy).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    facts = vectors.agg(F.count("*").alias("n"), F.max(norm).alias("longest"), F.min(F.size("vector")).alias("low"), F.max(F.size("vector")).alias("high")).first()
    result = "query_id long, key long, vec_id long, score double"
    if not facts["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if facts["low"] != facts["high"]:
        raise ValueError(f"vectors have {facts['low']} to {facts['high']} components")
    drawn = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 40)) < int(min(1.0, SAMPLE_ROWS / facts["n"]) * (1 << 40))
    sample = _matrix(vectors.where(drawn).select("vector").toArrow()["vector"])
    lists = max(1, min(facts["n"], SAMPLE_ROWS * 16) // LIST_ROWS)
    index = fit_index(sample, lists, facts["longest"], k, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 1024) for i in range(0, batch.num_rows, 1024)):
                homes = index.homes(_matrix(part["vector"]))
                row, place = np.nonzero(homes >= 0)
                kept = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([kept["vec_id"], kept["vector"], pa.array(homes[row, place], pa.int32())], names=["vec_id", "vector", "list"])

    filed = materialize(vectors.mapInArrow(file, "vec_id long, vector array<double>, list int"), "posting-lists")
    # One row per list, so bounded as the index is.
    sizes = np.zeros(len(index.centroids), np.int64)
    for row in filed.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    # Lists fill shards in order; longer ones are cut into shards of their own.
    pieces, first = -(-sizes // SHARD_ROWS), np.zeros(len(sizes), np.int64)
    shards = room = 0
    for i, size in enumerate(sizes.tolist()):
        if size > room:
            first[i], shards = shards, shards + int(pieces[i])
            room = max(0, SHARD_ROWS - size)
        else:
            first[i], room = max(0, shards - 1), room - size

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                probes = index.probes(_matrix(part["vector"]), sizes, COPIES * (k + 1))
                row, place = np.nonzero((probes >= 0) & (sizes[probes] > 0))
                number = probes[row, place]
                # A list in several shards is asked for in each.
                repeat = pieces[number]
                row, number = np.repeat(row, repeat), np.repeat(number, repeat)
                piece = np.arange(len(row)) - np.repeat(repeat.cumsum() - repeat, repeat)
                target = first[number] + piece
                order = np.lexsort((number, target, row))
                row, number, target = row[order], number[order], target[order]
                start = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (target[1:] != target[:-1]))) if len(row) else np.empty(0, int)
                asked = part.take(pa.array(row[start]))
                wanted = pa.ListArray.from_arrays(pa.array(np.append(start, len(row)), pa.int32()), pa.array(number, pa.int32()))
                yield pa.RecordBatch.from_arrays([asked["vec_id"], asked["key"], asked["vector"], pa.array(target[start], pa.int64()), wanted], names=["vec_id", "key", "vector", "shard", "lists"])

    keyed = queries.where(F.size("vector") == facts["low"]).withColumn("key", F.xxhash64("vector"))
    asked = materialize(keyed.mapInArrow(ask, "vec_id long, key long, vector array<double>, shard long, lists array<int>"), "list-queries")
    places = spark.createDataFrame([(i, int(f), int(p)) for i, (f, p) in enumerate(zip(first, pieces))], "list int, first long, pieces long")
    blocks = asked.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_ROWS).alias("blocks"))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.greatest(n, F.lit(1)))
    left = filed.join(F.broadcast(places), "list").withColumn("shard", F.col("first") + spread(F.col("pieces"))).drop("first", "pieces")
    left = left.join(blocks, "shard").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).drop("blocks")
    right = asked.join(blocks, "shard").withColumn("block", spread(F.col("blocks"))).drop("blocks")
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(lambda rows, of: _search(rows, of, k), result)
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest found for every twentieth embedding among all others."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", usable(F.col("embedding")).alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
