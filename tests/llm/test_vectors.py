"""Vector codes and posting lists against brute force, over small tables with odd rows."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlens.llm import posting_lists
from flowlens.llm.posting_lists import fit_index, nearest_vectors, usable
from flowlens.llm.vector_codes import compress, decompress, embedding_codes, nearest, reassign, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, score double"
NAN = float("nan")


def table(spark, rows):
    return spark.createDataFrame([(i, v, label, "other", 0.5) for i, v, label in rows], SCHEMA)


def vectors(n, width, seed, groups=5):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(groups, width))
    return (centres[draw.integers(0, groups, n)] + 0.4 * draw.normal(size=(n, width))).astype(np.float32)


ODD = [(None, [0.5] * 8, 1), (900, None, 1), (901, [0.5] * 7 + [None], 2), (902, [0.5] * 7 + [NAN], None), (903, [float("inf")] * 8, None), (904, [0.0] * 8, 3)]


def lloyd(rows, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    rows = rows.reshape(len(rows), parts, -1)
    books = rows[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        codes = np.stack([((rows[:, p, None] - books[p]) ** 2).sum(2).argmin(1) for p in range(parts)], 1)
        for p in range(parts if left else 0):
            for e in set(codes[:, p].tolist()):
                members = rows[codes[:, p] == e, p]
                books[p, e] = members.sum(0) // len(members)
    return codes, sum(((rows[:, p] - books[p][codes[:, p]]) ** 2).sum(1) for p in range(parts)), books


@pytest.mark.parametrize("rounds", [0, 2, 9])
def test_codes_equal_full_comparison(spark, rounds):
    found = vectors(300, 8, 1)
    found[50:60] = found[3]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(found)]
    random.Random(1).shuffle(rows)
    data = table(spark, rows + ODD[1:5]).repartition(5).withColumn("vector", whole_numbers(F.col("embedding")))
    state, books = compress(data, parts=4, entries=16, rounds=rounds)
    codes, errors, expected = lloyd(np.floor(found.astype(np.float64) * 256).astype(np.int64), 4, 16, rounds)
    assert (books == expected).all()
    got = {r["vec_id"]: r for r in state.collect()}
    assert len(got) == 300
    for i, row in got.items():
        assert list(row["codes"]) == codes[i].tolist() and sum(row["errors"]) == errors[i]
        assert ((np.array(row["vector"]) - decompress(row["codes"], books)) ** 2).sum() == errors[i]


def test_only_moved_entries_matter():
    draw = np.random.default_rng(2)
    for _ in range(50):
        rows, books = draw.integers(-3, 4, (40, 2)), draw.integers(-3, 4, (8, 2))
        codes, errors = nearest(rows, books)
        moved = draw.random(8) < 0.3
        after = np.where(moved[:, None], draw.integers(-3, 4, (8, 2)), books)
        again, far = reassign(rows, after, moved, codes, errors)
        expected = nearest(rows, after)
        assert (again == expected[0]).all() and (far == expected[1]).all()


def test_codes_of_stored_tables(spark, tmp_path):
    found = vectors(90, 32, 3)
    rows = [(i, v.tolist(), i % 2 or None) for i, v in enumerate(found)]
    table(spark, rows + [(900, None, 1), (901, [NAN] * 32, None)]).write.parquet(str(tmp_path / "a" / "embeddings.parquet"))
    got = embedding_codes(spark, str(tmp_path / "a")).collect()
    codes, errors, books = lloyd(np.floor(found.astype(np.float64) * 256).astype(np.int64), 16, 64, 2)
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    by_label = [int(errors[i::2].sum()) for i in (0, 1)]
    assert {(r[0], r[1], r[2], r[3], r[4]) for r in got} == {(i, bytes(codes[i].tolist()).hex(), errors[i], by_label[i % 2], digest) for i in range(90)}
    table(spark, []).write.parquet(str(tmp_path / "b" / "embeddings.parquet"))
    assert embedding_codes(spark, str(tmp_path / "b")).collect() == []


def exact(rows, queries, k):
    """The best ids for each query, ties to the smaller id."""
    best = {}
    for i, v in queries:
        scored = sorted({(-float((np.float64(v) * np.float64(w)).sum()), j) for j, w in rows if j != i})
        best[i] = [j for _, j in scored[:k]]
    return best


def test_nearest_vectors_reach_the_recall_asked_for(spark):
    found = [(i, v) for i, v in enumerate(vectors(3000, 12, 4, groups=30) * np.random.default_rng(5).uniform(0.5, 2, (3000, 1)).astype(np.float32))]
    data = table(spark, [(i, v.tolist(), 0) for i, v in found]).withColumn("vector", usable(F.col("embedding"))).repartition(7)
    got = {}
    for r in nearest_vectors(data, data.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r)
        assert r["score"] == pytest.approx(float(np.float64(found[r["query_id"]][1]) @ np.float64(found[r["vec_id"]][1])), abs=1e-9)
    expected = exact(found, found[::20], 10)
    assert set(got) == set(expected) and all([r["rank"] for r in rows] == list(range(1, 11)) for rows in got.values())
    assert np.mean([len({r["vec_id"] for r in got[i]} & set(best)) / 10 for i, best in expected.items()]) >= 0.9


def test_copies_ties_and_odd_rows(spark):
    rows = [(i, [1.0, 0.0, 0.5], 0) for i in range(400)] + [(400 + i, [0.9, 0.1 * i, 0.0], 0) for i in range(5)]
    odd = [(i, v[-3:] if v else v, label) for i, v, label in ODD] + [(905, [0.1, NAN, 0.1], 0)]
    data = table(spark, rows + rows[:40] + odd).withColumn("vector", usable(F.col("embedding")))
    got = nearest_vectors(data, data.where("vec_id in (0, 7, 399, 404, 901, 903, 904)"), k=5).orderBy("query_id", "rank").collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == exact([(i, v) for i, v, _ in rows], [(i, rows[i][1]) for i in (0, 7, 399, 404)], 5)
    few = data.where("vec_id < 3")
    assert [(r["query_id"], r["vec_id"]) for r in nearest_vectors(few, few, k=20).orderBy("query_id", "rank").collect()] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert nearest_vectors(data.where("false"), data, k=3).collect() == [] == nearest_vectors(data, data.where("false"), k=3).collect()


def test_graph_walk_finds_the_nearest_centroids():
    points = vectors(4000, 10, 6, groups=60)
    index = fit_index(points, 250, float(np.sqrt((points**2).sum(1).max())), 10, 0.95)
    asked = index.lift(points[:200], True)
    ids, _ = index.near(asked, 20)
    far = ((asked[:, None] - index.centroids) ** 2).sum(2)
    assert np.mean([len(set(a) & set(b)) / 20 for a, b in zip(ids, np.argsort(far, 1)[:, :20])]) > 0.97


def test_long_lists_are_cut_over_shards(spark, monkeypatch):
    monkeypatch.setattr(posting_lists, "SHARD_ROWS", 50)
    monkeypatch.setattr(posting_lists, "QUERY_ROWS", 20)
    found = list(enumerate(vectors(600, 6, 7, groups=3)))
    data = table(spark, [(i, v.tolist(), 0) for i, v in found]).withColumn("vector", usable(F.col("embedding")))
    got = {}
    for r in nearest_vectors(data, data.where("vec_id % 10 = 0"), k=5, recall=1.0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert np.mean([len(got[i] & set(best)) / 5 for i, best in exact(found, found[::10], 5).items()]) >= 0.95
