"""The corpus manifest against hash trees built level by level."""

import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm.manifest import build, document_manifest, fold, place, prove_rows
from tests.llm.helpers import ODD, documents


def join(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([join(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def test_log_places_follow_from_subtree_sizes():
    for n in range(1, 70):
        tree = levels([str(i) for i in range(n)])
        log = build(tree[0], len(tree) - 1)
        assert len(log) == sum(map(len, tree))
        for level, nodes in enumerate(tree):
            assert [log[p] for p in place(level, np.arange(len(nodes)), n)] == nodes


@pytest.mark.parametrize("block_levels", [1, 3])
def test_proofs_of_trees_with_many_tiers(spark, block_levels):
    sizes = {None: 7, "": 1, "a": 33, "é": 64}
    rows = [(i, group, join(str(group), str(i)), "kept", i) for group, n in sizes.items() for i in range(n)]
    random.Random(1).shuffle(rows)
    data = spark.createDataFrame(rows, "key long, `group` string, hash string, note string, total long").repartition(6)
    root = levels([levels([join(str(g), str(i)) for i in range(n)])[-1][0] for g, n in sizes.items()])[-1][0]
    got = prove_rows(data, block_levels).withColumn("folded", fold(F.col("hash"), F.col("proof"))).collect()
    assert len(got) == len(rows) and {r["folded"] for r in got} == {r["root"] for r in got} == {root} and {r["note"] for r in got} == {"kept"}


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest_of_odd_documents(spark, tmp_path):
    rows = ODD + [(i, f"text {i}", "en", "a", i) for i in range(100, 150)]
    data = documents(spark, rows, root="'clash'", index="1")
    data.write.parquet(str(tmp_path / "a" / "documents.parquet"))
    leaf = lambda r, more=0: join(field(r[0]), field(r[3]), field(r[2]), field(None if r[4] is None else r[4] + more), field(r[1]))
    groups = {}
    for r in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(r[2], []).append(r)
    order = sorted(groups, key=lambda g: (g is not None, g or ""))
    trees = {g: levels([leaf(r) for r in groups[g]]) for g in order}
    top = levels([trees[g][-1][0] for g in order])
    expected = []
    for number, g in enumerate(order):
        for i, r in enumerate(groups[g]):
            steps = [(tree[at >> n ^ 1] if at >> n ^ 1 < len(tree) else "", at >> n & 1) for at, t in ((i, trees[g]), (number, top)) for n, tree in enumerate(t[:-1])]
            node = leaf(r, 1) if r[0] is not None and crc32(str(r[0]).encode()) % 7 == 0 else leaf(r)
            for sibling, left in steps:
                node = join(sibling, node) if left else join(node, sibling)
            expected.append((r[0] or 0, leaf(r), trees[g][-1][0], top[-1][0], join(*[s for s, _ in steps]), node, node == top[-1][0]))
    got = [(r[0] or 0, *r[1:]) for r in document_manifest(spark, str(tmp_path / "a")).collect()]
    assert sorted(got) == sorted(expected) and len({r[-1] for r in got}) == 2
    documents(spark, []).write.parquet(str(tmp_path / "b" / "documents.parquet"))
    assert document_manifest(spark, str(tmp_path / "b")).collect() == []
