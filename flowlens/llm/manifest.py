"""A manifest that proves which rows a dataset holds: hash trees kept as append logs.

Rows are hashed to leaves, and leaves in order to one binary tree per group; the
groups' roots form a last tree.  The leaves of a tree are dealt to builders in
aligned blocks of 2^BLOCK_LEVELS.  A builder appends each node to its log as soon
as the node is complete, which is postorder, so a node's place in the log follows
from the sizes of the subtrees before it.  Block roots are the leaves of the next
tier.  A proof reads the siblings on the way up from their computed places.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.session import materialize
from flowlens.sources.tables import read_table

BLOCK_LEVELS = 12
#: Columns that the trees use themselves.
USED = ("tree", "index", "total", "slot", "chunk", "shift", "block", "place", "proof", "subroot", "root")
PROOF = "array<struct<sibling: string, left: boolean>>"


def digest(*values: Column) -> Column:
    """SHA-256 over the values' lengths and texts, so that no two rows share an input; nulls are marked `-`."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def build(leaves: list[str], levels: int) -> list[str]:
    """All nodes above and including `leaves`, in the order in which they are complete.

    Neighbours are hashed in pairs, a last one without a neighbour alone.
    """
    log, waiting, last = [], [""] * levels, len(leaves) - 1
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            if i >> level & 1:
                node = sha256((waiting[level] + node).encode()).hexdigest()
            elif i == last:
                node = sha256(node.encode()).hexdigest()
            else:
                waiting[level] = node
                break
            log.append(node)
    return log


def place(level: int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the log of a tree holds its nodes `index` of a level.

    Before leaf n, 2n less the number of ones in n nodes are complete; then
    follow the nodes that end with that leaf, from below.
    """
    end = np.minimum((index + 1) << level, leaves) - 1
    return 2 * end - np.bitwise_count(end) + level


def siblings(leaf: np.ndarray, log: pa.Array, leaves: int, levels: int) -> tuple[pa.Array, np.ndarray]:
    """For each leaf and level the sibling's hash (null if there is none), and whether it stands on the left."""
    at, left = np.zeros((len(leaf), levels), np.int64), np.zeros((len(leaf), levels), bool)
    for level in range(levels):
        other = (leaf >> level) ^ 1
        exists = other << level < leaves
        at[:, level] = np.where(exists, place(level, other, leaves), -1)
        left[:, level] = exists & (other < leaf >> level)
    at = at.ravel()
    return log.take(pa.array(at, mask=at < 0)), left.ravel()


@dataclass
class Trees:
    """Hash trees: their numbered leaves, the logs of each tier, one root per tree, and the levels of a full block."""

    leaves: DataFrame
    tiers: list[DataFrame]
    roots: DataFrame
    block_levels: int


def _levels(whole: int, block_levels: int) -> int:
    """Levels above a block's leaves: up to the root of a tree that fits in a block, else up to the next tier."""
    return min(block_levels, (whole - 1).bit_length())


def number_leaves(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's `index` among those of its `tree` in the given order, and their `total`.

    Rows are sorted by range, so a tree that holds most rows spreads over many tasks.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(rows.withColumn("slot", F.monotonically_increasing_id()), "ordered-leaves")
    chunk = F.shiftright("slot", 33)
    chunks = rows.groupBy("tree", chunk.alias("chunk")).agg(F.min("slot").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    starts = chunks.select("tree", "chunk", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    joined = rows.withColumn("chunk", chunk).join(starts, ["tree", "chunk"])
    return joined.withColumn("index", F.col("slot") + F.col("shift")).drop("slot", "shift", "chunk")


def _appender(block_levels: int) -> Callable[[tuple, pa.Table], pa.Table]:
    """Write the log of one block."""
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()), ("leaves", pa.int64()), ("levels", pa.int32()), ("total", pa.int64()), ("root", pa.string()), ("log", pa.binary())])

    def append(key: tuple, nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("index")
        total = nodes["total"][0].as_py()
        levels = _levels(total, block_levels)
        log = build(nodes["hash"].to_pylist(), levels)
        row = (key[0].as_py(), key[1].as_py(), len(nodes), levels, -(-total >> block_levels), log[-1], bytes.fromhex("".join(log)))
        return pa.Table.from_arrays([pa.array([v], f.type) for v, f in zip(row, schema)], schema=schema)

    return append


def grow_trees(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> Trees:
    """Build the trees over numbered leaves (tree, index, total, hash), tier by tier."""
    leaves, tiers = materialize(leaves, "leaves"), []
    nodes = leaves.select("tree", "index", "total", "hash")
    most = leaves.agg(F.max("total")).first()[0] or 0
    while True:
        blocks = nodes.groupBy("tree", F.shiftright("index", block_levels).alias("block"))
        logs = blocks.applyInArrow(_appender(block_levels), "tree string, block long, leaves long, levels int, total long, root string, log binary")
        tiers.append(materialize(logs, "tree-log"))
        nodes = tiers[-1].select("tree", F.col("block").alias("index"), "total", F.col("root").alias("hash"))
        if most <= 1 << block_levels:
            return Trees(leaves, tiers, nodes.select("tree", F.col("hash").alias("root")), block_levels)
        most = -(-most >> block_levels)


def _prove(nodes: pa.Table, logs: pa.Table) -> pa.Table:
    """The rows of one block with the siblings from each up to the root of all."""
    block = logs.to_pylist()[0]
    levels, data, above = block["levels"], block["log"], block["above"] or []
    log = pa.array([data[i : i + 32].hex() for i in range(0, len(data), 32)], pa.string())
    names, left = siblings(nodes["place"].to_numpy(), log, block["leaves"], levels)
    rows, width = len(nodes), levels + len(above)
    # Each row's own steps, then those above the block.
    own, shared = np.arange(rows * levels).reshape(rows, levels), rows * levels + np.arange(len(above))
    pick = np.hstack([own, np.tile(shared, (rows, 1))]).ravel().astype(np.int64)
    names = pa.concat_arrays([names, pa.array([s["sibling"] for s in above], pa.string())]).take(pa.array(pick))
    left = np.concatenate([left, np.array([s["left"] for s in above], bool)])[pick]
    steps = pa.StructArray.from_arrays([names, pa.array(left)], names=["sibling", "left"])
    proof = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()), steps)
    return nodes.drop_columns(["block", "place"]).append_column("proof", proof)


def extract_proofs(trees: Trees, above: DataFrame) -> DataFrame:
    """The leaves with `proof`: the siblings from each leaf to its root, and on along `above` (tree, above) of that tree.

    A step without a sibling is null: there a node is hashed alone.
    """
    above = above.select("tree", F.lit(0).cast("long").alias("block"), "above")
    for depth in reversed(range(len(trees.tiers))):
        below = trees.leaves if depth == 0 else trees.tiers[depth - 1].select("tree", F.col("block").alias("index"))
        block = F.shiftright("index", trees.block_levels)
        below = below.select("*", block.alias("block"), (F.col("index") - F.shiftleft(block, trees.block_levels)).alias("place"))
        logs = trees.tiers[depth].join(above, ["tree", "block"], "left")
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in below.drop("block", "place").schema) + f", proof {PROOF}"
        proven = below.groupBy("tree", "block").cogroup(logs.groupBy("tree", "block")).applyInArrow(_prove, schema)
        above = proven.select("tree", F.col("index").alias("block"), F.col("proof").alias("above")) if depth else None
    return proven


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    joined = lambda node, s: F.when(s["left"], F.concat(s["sibling"], node)).otherwise(F.concat(node, F.coalesce(s["sibling"], F.lit(""))))
    return F.aggregate(proof, leaf, lambda node, s: F.sha2(joined(node, s), 256))


def prove_rows(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Add `subroot`, `root` and `proof` to rows that have a `group` (may be null), a `key` to order them by, and a `hash`.

    One tree per group, its leaves by key (nulls first), equal keys by hash;
    the groups' trees by group, null first.  Equal rows are leaves of their own.
    An empty table has no root and gives no rows.  Other columns are kept, but
    for those named in USED, which are replaced or dropped.
    """
    # Null must differ from an empty text, and come first.
    rows = rows.drop(*USED).withColumn("tree", F.coalesce(F.concat(F.lit("="), "group"), F.lit("")))
    groups = grow_trees(number_leaves(rows, ["key", "hash"]), block_levels)
    roots = groups.roots.select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("hash"))
    top = grow_trees(number_leaves(roots, ["of"]), block_levels)
    root = top.roots.first()
    none = top.roots.select("tree", F.lit(None).cast(PROOF).alias("above"))
    upper = materialize(extract_proofs(top, none), "upper-proofs")
    proven = extract_proofs(groups, upper.select(F.col("of").alias("tree"), F.col("proof").alias("above")))
    subroots = upper.select(F.col("of").alias("tree"), F.col("hash").alias("subroot"))
    return proven.join(subroots, "tree").withColumn("root", F.lit(root["root"] if root else None).cast("string")).drop("tree", "index", "total")


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's leaf and proof in the corpus manifest, and whether a later reading still matches it.

    In every seventh document, by checksum of its id, the later reading has a
    changed length, which the proof must reveal.
    """
    docs = read_table(spark, tables_dir, "documents")
    row = lambda length: digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    hashed = docs.select(
        F.col("doc_id").alias("key"), F.col("lang").alias("group"), row(F.col("n_chars")).alias("hash"), F.when(changed, row(F.col("n_chars") + 1)).alias("reread")
    )
    proven = prove_rows(materialize(hashed, "document-hashes"))
    found = proven.select(
        F.col("key").alias("doc_id"), F.col("hash").alias("leaf"), "subroot", "root",
        F.sha2(F.array_join("proof.sibling", ""), 256).alias("proof_sha256"),
        fold(F.coalesce("reread", "hash"), F.col("proof")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
