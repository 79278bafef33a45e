"""Mixing, quality rules, quality model and near-duplicates against brute-force versions."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from flowlens.llm.mixing import mix_sources
from flowlens.llm.near_duplicates import group_near_duplicates, marks
from flowlens.llm.quality_model import FactorisationMachine, joined, learn_quality, quality_score, text_features
from flowlens.llm.quality_rules import judge_statistics, text_statistics
from flowlens.llm.shingles import shingle_sets
from flowlens.session import materialize
from tests.llm.helpers import ODD, documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n))


def test_mix_meets_resharing_targets(spark):
    draw = random.Random(1)
    rows = [(i, sentence(draw, draw.randint(1, 30)), "en", draw.choice(["a"] * 8 + ["b", "c", None]), 0) for i in range(1500)]
    got = mix_sources(documents(spark, rows, size="99")).collect()
    sizes = Counter()
    for _, text, _, source, _ in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, float(sum(sizes.values()))
    while open_ := [s for s in order if s not in targets]:  # deal, fix what is full, deal the rest again
        level = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if level * weights[s] > 3 * sizes[s]]
        targets |= {s: 3.0 * sizes[s] for s in full} or {s: level * weights[s] for s in open_}
        left -= sum(targets[s] for s in full)
    taken = Counter()
    for r in got:
        assert r["size"] == len(r["text"].split()) and 0 <= r["repeats"] <= 3
        assert r["target"] == pytest.approx(targets[r["source"]]) and r["source_size"] == sizes[r["source"]]
        taken[r["source"]] += r["size"] * r["repeats"]
    assert all(abs(taken[s] - targets[s]) <= 30 for s in order)


def test_mix_splits_copies_of_one_row(spark):
    rows = [(1, "one two three four", "en", "a", 0)] * 4000 + [(2, "five six", "en", "b", 0)] * 1000
    taken = Counter()
    for r in mix_sources(documents(spark, rows)).collect():
        taken[r["source"]] += r["size"] * r["repeats"]
    assert taken["b"] == 6000 and taken["a"] == pytest.approx(12000, rel=0.05)


def test_mix_repeats_no_document_beyond_the_limit(spark):
    rows = [(i, " " if i % 2 else "few words", "en", "a", 0) for i in range(200)] + [(900 + i, "some more words " * 90, "en", "b", 0) for i in range(9)]
    got = mix_sources(documents(spark, rows), weights=(9, 1)).collect()
    assert {r["repeats"] for r in got if r["source"] == "a"} == {3} and max(r["repeats"] for r in got) == 3


def test_marks_bound_how_far_sets_differ():
    draw = np.random.default_rng(8)
    for size in (1, 50, 3_000):
        whole = draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        for _ in range(50):
            one, other = (set(draw.choice(whole, size).tolist()) for _ in range(2))
            differ = marks(np.array([*one], np.uint64)) ^ marks(np.array([*other], np.uint64))
            bits = np.bitwise_count(differ.view(np.uint64)).sum()
            assert bits <= len(one ^ other)


def test_text_statistics_equal_counting(spark):
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["a", "B|", "c#", "dé\n", "\n\n"], k=draw.randint(0, 40))) for _ in range(200)]
    rows = ODD + [(100 + i, t, "en", "a", 0) for i, t in enumerate(texts)]
    for r in text_statistics(documents(spark, rows)).collect():
        text = r["text"] or ""
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected


def test_rules_drop_what_stands_out_in_its_group(spark):
    draw = random.Random(3)
    clean = [(i, sentence(draw, 80), "en", "a", 0) for i in range(10, 210)]
    noisy = [(900 + i, " ".join(w + "***" for w in sentence(draw, 80).split()), "en", "a", 0) for i in range(9)]
    stats = materialize(text_statistics(documents(spark, clean + noisy + ODD)), "stats")
    kept = {r["doc_id"]: r["kept"] for r in judge_statistics(stats).collect()}
    assert all(kept[i] for i in range(10, 200)) and not any(kept[900 + i] for i in range(9)) and not kept[1]


def test_rules_drop_texts_whose_lines_repeat(spark):
    unique = lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))
    rows = [(i, unique(i, 60), "en", "a", 0) for i in range(200)]
    rows.append((900, "\n".join(line for i in range(6) for line in ("read more here", unique(900 + i, 20))), "en", "a", 0))
    kept = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in judge_statistics(text_statistics(documents(spark, rows))).collect()}
    assert kept.pop(900) == (False, False) and set(kept.values()) == {(False, True)}


def test_shingles_equal_sets_of_tuples():
    draw = random.Random(4)
    texts = [None, "", " ", "a", "A b", "a b c d", "A B C D a b c d"] + ["".join(draw.choices("aAbé \n\t", k=50)) for _ in range(500)]
    for text, hashes in zip(texts, shingle_sets(pa.array(texts), 3)):
        words = WORD.findall((text or "").lower())
        expected = {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) >= 3 else set([tuple(words)] if words else [])
        assert len(hashes) == len(expected)


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array([" ".join(str(i * j) for j in range(300)) for i in range(10_000, 14_000)])
    tracemalloc.start()
    count = sum(len(hashes) for hashes in shingle_sets(texts, 4))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 4_000 * 297 and texts.nbytes > 8e6
    assert peak < 40e6


def test_near_duplicates_equal_all_pairs(spark):
    draw = random.Random(5)
    rows = [(i, sentence(draw, draw.randint(3, 120)), "en", "a", 0) for i in range(60)]
    for i in range(150):  # copies with up to four changed words
        words = rows[draw.randrange(60)][1].split()
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = "new"
        rows.append((100 + i, " ".join(words).title(), "en", "a", 0))
    sets = {i: s for (i, *_), s in zip(rows, shingle_sets(pa.array([r[1] for r in rows]), 4))}
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            shared = len(np.intersect1d(sets[a], sets[b]))
            if a < b and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = group_near_duplicates(documents(spark, rows), width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: find(i) for i in sets}


def test_near_duplicates_in_a_template_of_texts_without_partner(spark):
    draw = random.Random(7)
    template = " ".join(f"t{i}" for i in range(89))  # 86 shingles of four words
    tail = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    rows = [(i, f"{template} {tail(i, 14)}") for i in range(3_000)]
    for i in range(0, 400, 2):  # partners share four more shingles: 90 of 110
        rows[i + 1] = (i + 1, f"{template} {tail(i, 4)} {tail(i + 1, 10)}")
    draw.shuffle(rows)
    got = group_near_duplicates(documents(spark, rows), width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i - i % 2 if i < 400 else i for i in range(3_000)}


def test_near_duplicates_of_odd_rows(spark):
    got = group_near_duplicates(documents(spark, ODD)).collect()
    assert len(got) == len(ODD)
    assert all(r["component_id"] == r["doc_id"] for r in got if r["n_shingles"] == 0)
    assert group_near_duplicates(documents(spark, [])).count() == 0


def test_machine_scores_equal_sum_over_pairs():
    machine = FactorisationMachine()
    machine.weight[:] = np.random.default_rng(1).normal(size=len(machine.weight))
    (at, value), = text_features(pa.array(["a few words in a row"]))
    margin = (machine.weight[at] * value).sum()
    margin += sum(machine.factors[at[i]] @ machine.factors[at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
    assert machine.score(joined([(at, value)]))[0] == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-4)


def test_quality_model_separates_unseen_texts(spark):
    draw = random.Random(6)
    rows = [(i, sentence(draw, 60) if i % 4 else " ".join([sentence(draw, 1)] * 60), "en", "a", 0) for i in range(600)]
    docs = documents(spark, rows + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(10, 400)] + [(11, None), (None, 1)], "doc_id long, label int")
    score = quality_score(learn_quality(docs, labels))
    got = {r["doc_id"]: r["score"] for r in docs.select("doc_id", score("text").alias("score")).collect()}
    assert np.mean([(got[i] >= 0.5) == (i % 4 > 0) for i in range(400, 600)]) > 0.95 and all(0 <= s <= 1 for s in got.values())


def test_empty_tables_stay_empty(spark):
    none = documents(spark, [])
    assert mix_sources(none).count() == 0
    assert judge_statistics(materialize(text_statistics(none), "stats")).count() == 0
