"""Near-duplicate documents by MinHash with one permutation.

Every set of word shingles is hashed once; its smallest hash in each of
`BINS` bins is the signature, and an empty bin borrows from another bin in an
order that all sets share.  Only texts most of whose shingles occur in other
texts can have a partner, and only they go on.  Bands of the signature are bucket keys.  In a
bucket every member is paired with one centre only, so a bucket of a million
copies gives a million pairs, not half a trillion.  Pairs are confirmed on the
full sets, and confirmed links joined into components.  Buckets can miss links,
so an exact join on the rarest shingles then finds every link left between
components.  It compares short marks of the sets first, which tell most texts
just below the limit apart, so few sets are sent to be compared in full.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.shingles import shingle_sets
from flowlens.session import materialize
from flowlens.sources.tables import read_table

BINS = 128
#: Bins per band.
BAND = 4
#: Bits of a set's marks, and most texts of a shingle that are compared with others in one go.
MARK_BITS, BLOCK = 1024, 1_000
#: Shingles that are compared with each other, and sent, in one go.
RANGE_SHINGLES, PART_SHINGLES, PART_SETS = 1_000_000, 4_000_000, 50_000
_BORROW = np.array([np.random.default_rng(i).permutation(BINS) for i in range(BINS)])


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin (32 bits of it), from sorted distinct 64-bit hashes."""
    bins = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    values, filled = np.zeros(BINS, np.uint32), np.zeros(BINS, bool)
    values[bins[first]] = (shingles[first] >> np.uint64(20)).astype(np.uint32)
    filled[bins[first]] = True
    empty = np.flatnonzero(~filled)
    donors = _BORROW[empty]
    values[empty] = values[donors[np.arange(len(empty)), filled[donors].argmax(1)]]
    return values


def _node(shingles: np.ndarray) -> int | None:
    """Documents with the same set are one node; those without words have none."""
    return int.from_bytes(hashlib.blake2b(shingles, digest_size=8).digest(), "little", signed=True) if len(shingles) else None


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, text_hash, n_shingles and node (identifies the set of shingles) of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _node(s)) for s in shingle_sets(batch["text"], width)]
            sizes, nodes = zip(*rows) if rows else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64())],
                names=["doc_id", "text_hash", "n_shingles", "node"],
            )

    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    return hashed.mapInArrow(run, "doc_id long, text_hash long, n_shingles long, node long")


def marks(shingles: np.ndarray) -> np.ndarray:
    """For each of `MARK_BITS` places, whether an odd number of hashes falls there, as 64-bit integers.

    A shingle that only one of two sets holds changes one bit, so the sets
    differ in at least as many shingles as their marks do in bits.
    """
    odd = np.bincount((shingles & np.uint64(MARK_BITS - 1)).astype(np.int64), minlength=MARK_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """node, its shingles, their marks and signature, for each document with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for s in shingle_sets(batch["text"], width) if len(s)]
            for i in range(0, len(sets), 1_000):
                part = sets[i : i + 1_000]
                shingles = pa.array([s.view(np.int64) for s in part], pa.list_(pa.int64()))
                marked = pa.array([marks(s) for s in part], pa.list_(pa.int64()))
                signed = pa.array([signature(s).tobytes() for s in part], pa.binary())
                nodes = pa.array([_node(s) for s in part], pa.int64())
                yield pa.RecordBatch.from_arrays([nodes, shingles, marked, signed], names=["node", "shingles", "marks", "signature"])

    return docs.select("text").mapInArrow(run, "node long, shingles array<long>, marks array<long>, signature binary")


def with_shared_shingles(docs: DataFrame, width: int, percent: int, ranges: int) -> DataFrame:
    """The nodes (node, repeated for equal texts) with at least `percent` of their shingles in other rows too.

    A node without them shares less than `percent` with any text.  Hashes are
    compared by range, with 32 more bits; the few that agree by chance only
    keep a node too many.
    """
    schema = "part long, range long, hashes binary, places binary"

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["part", "range", "hashes", "places"])

    def deal(part: int, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes, shingles = np.array([len(s) for s in sets], np.int64), np.concatenate(sets)
        of = ((shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        hashes, places, of = shingles[order].astype(np.uint32), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order], of[order]
        cuts = [*np.flatnonzero(np.diff(of, prepend=-1)), len(of)]
        rows = [(part, int(of[a]), hashes[a:b].tobytes(), places[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
        # The nodes of a part travel with it, in a range of their own.
        return table([*rows, (part, -1 - part, np.array([_node(s) for s in sets], np.int64).tobytes(), sizes.tobytes())])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sets, held = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for s in shingle_sets(batch["text"], width):
                if len(s):
                    sets.append(s)
                    held += len(s)
                if held >= PART_SHINGLES or len(sets) >= PART_SETS:
                    yield deal(part, sets)
                    part, sets, held = part + 1, [], 0
        if sets:
            yield deal(part, sets)

    def compare(rows: pa.Table) -> pa.Table:
        if rows["range"][0].as_py() < 0:
            return rows
        parts = [np.frombuffer(h, np.uint32) for h in rows["hashes"].to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        shared = np.zeros(len(hashes), bool)
        shared[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        shared = np.split(shared, np.cumsum([len(p) for p in parts])[:-1])
        places = [np.frombuffer(p, np.uint16)[s].tobytes() for p, s in zip(rows["places"].to_pylist(), shared)]
        return pa.table({"part": rows["part"], "range": rows["range"], "hashes": pa.nulls(len(rows), pa.binary()), "places": pa.array(places, pa.binary())})

    def judge(rows: pa.Table) -> pa.Table:
        own = rows["range"].to_numpy() < 0
        nodes, sizes = (np.frombuffer(rows[c].filter(pa.array(own))[0].as_py(), np.int64) for c in ("hashes", "places"))
        places = np.frombuffer(b"".join(rows["places"].filter(pa.array(~own)).to_pylist()), np.uint16)
        return pa.table({"node": nodes[100 * np.bincount(places, minlength=len(nodes)) >= percent * sizes]})

    return docs.select("text").mapInArrow(ask, schema).groupBy("range").applyInArrow(compare, schema).groupBy("part").applyInArrow(judge, "node long")


def star_pairs(nodes: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of `nodes` (node, signature): the members of each bucket with its centre, chosen by hash."""
    around = F.concat("signature", "signature")
    keys = [F.xxhash64(F.substring(around, 4 * at + 1, 4 * BAND), F.lit(at)) for at in range(0, BINS, BAND)]
    members = nodes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    # Buckets with the same members choose the same centre, which keeps pairs few.
    centres = members.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("node"), "node")).alias("least"), F.count("*").alias("held"))
    centres = centres.where("held > 1").select("bucket", F.col("least.node").alias("centre"))
    pairs = members.join(centres, "bucket").where("node != centre")
    return pairs.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def prefix_pairs(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b), a < b, of nodes of different components: all that can share `percent` of their union.

    Shingles are ordered from rare to common.  The first one that two sets
    share has a place in each, and the sets share no more than what follows
    it, which bounds the size of the other set (`reach`).  So a shingle that
    many texts hold pairs only those of fitting size and place.  Their marks
    must also agree as far as the sets have to.  Texts are compared in blocks
    of about `BLOCK`; those of one large component have blocks of their own,
    which are not compared with each other.
    """
    shingles = sets.select("node", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    common = shingles.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = shingles.join(common, "shingle").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("texts", "shingle"))).alias("common"))
    placed = ordered.select("node", "n", F.size("common").alias("left"), F.posexplode("common").alias("at", "of"))
    reach = F.floor((F.col("left") - F.col("at")) * (100 + percent) / percent + 1e-6) - F.col("n")
    placed = placed.select("node", "n", "of.*", reach.alias("reach")).where(100 * F.col("reach") >= percent * F.col("n"))
    placed = materialize(placed, "prefixes")

    sizes = roots.groupBy("root").agg((F.count("*") + 1).alias("members"))  # the root itself has no row
    known = sets.select("node", "marks").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")).join(sizes, "root", "left")
    home = F.when(F.col("members") >= BLOCK, F.col("root"))
    placed = placed.join(known.select("node", "marks", "root", home.alias("home")), "node")
    # Sets that share enough are in the same band of sizes or in neighbouring ones.
    band = F.floor(F.log("n") / max(1.01 * math.log(100 / percent), 0.01))
    block = F.pmod(F.xxhash64("node"), F.floor(F.col("texts") / BLOCK) + 1)
    key = [F.col("shingle"), band.alias("band"), F.col("home"), block.alias("block")]
    member = F.struct("node", "root", "n", "reach", "marks")
    held = lambda rows, name: rows.groupBy(*key).agg(F.collect_list(member).alias(name)).drop("block").withColumnRenamed("home", f"{name}_home")
    small = held(placed.where("reach >= n"), "small").withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    both = small.join(held(placed, "large"), ["shingle", "band"]).where("small_home is null or large_home is null or small_home != large_home")
    one = both.select(F.explode("small").alias("x"), "large")

    def fits(y: Column) -> Column:
        x = F.col("x")
        differ = F.aggregate(F.zip_with(x["marks"], y["marks"], lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0), lambda total, bits: total + bits)
        sized = (y["n"] >= x["n"]) & (y["n"] <= x["reach"]) & (y["reach"] >= x["n"]) & (y["root"] != x["root"])
        return sized & ((100 + percent) * differ <= (100 - percent) * (x["n"] + y["n"]))

    pairs = one.select(F.col("x.node").alias("one"), F.explode(F.filter("large", fits)).alias("y")).select("one", F.col("y.node").alias("other"))
    return pairs.select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b")).distinct()


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets share at least `percent` of their union."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"set_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """node and root (the smallest node reachable) of every node in `links` (a, b).

    Each round hangs all neighbours of a node on the smallest of them, first
    for larger neighbours and then for smaller ones, until nothing changes.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    seen = None
    while True:
        ways = links.union(links.select("b", "a"))
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = ways.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = materialize(smaller.distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state


def group_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets share `percent` of their union, directly or in a chain.

    Returns doc_id, n_shingles, component_id (the smallest doc_id of the
    group), kept (the document with that doc_id) and text_hash (xxhash64 of
    the text), one row per row.  Texts without words, also null, are alone.  Null
    doc_ids never name a group unless it has no other.
    """
    sketches = materialize(sketch(docs, width), "sketches")
    nodes = sketches.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize(nodes, "nodes")
    ranges = (sketches.agg(F.sum("n_shingles")).first()[0] or 0) // RANGE_SHINGLES + 1
    shared = with_shared_shingles(docs, width, percent, ranges).distinct()
    able = materialize(shared.join(nodes, "node"), "able")
    of_able = able.select(F.col("doc_id").alias("of"))
    own = docs.select("doc_id", "text").join(of_able, F.col("doc_id").eqNullSafe(F.col("of")), "left_semi")
    sets = full_sets(own, width).join(able.select("node"), "node", "left_semi").dropDuplicates(["node"])
    sets = materialize(sets, "sets")
    roots = components(confirmed(materialize(star_pairs(sets), "pairs"), sets, percent))
    missed = materialize(confirmed(materialize(prefix_pairs(sets, roots, percent), "pairs"), sets, percent), "confirmed")
    if not missed.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(missed))

    groups = roots.join(nodes.select("node", "doc_id"), "node").groupBy("root").agg(F.min("doc_id").alias("least"))
    rooted = nodes.select(F.col("node").alias("root"), F.col("doc_id").alias("root_doc"))
    groups = groups.join(rooted, "root").select("root", F.least("least", "root_doc").alias("group_doc"))
    named = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    named = materialize(named.join(groups, "root", "left").select("node", F.coalesce("group_doc", "doc_id").alias("component_id")), "components")
    return (
        sketches.select("doc_id", "text_hash", "n_shingles", "node").join(named, "node", "left")
        .withColumn("component_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return group_near_duplicates(docs, width=4, percent=80).select("doc_id", "n_shingles", "component_id", "kept")
