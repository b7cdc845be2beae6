"""Near-duplicate classes of texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from farelane.llm.components import connected_components
from farelane.llm.near_duplicates import _common_runs, _likely_pairs, edits_within, near_duplicate_classes


def test_edits_match_the_full_table():
    rng = random.Random(3)
    for _ in range(300):
        a = [rng.randint(0, 3) for _ in range(rng.randint(0, 12))]
        b = [rng.randint(0, 3) for _ in range(rng.randint(0, 12))] if rng.random() < 0.5 else [x for x in a if rng.random() < 0.8]
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        for most in (0, 2, 5):
            assert edits_within(np.array(a), np.array(b), most) == (row[-1] if row[-1] <= most else None)


def test_classes(spark):
    rng = random.Random(4)

    def text(n):
        return [f"w{rng.randint(0, 5000)}" for _ in range(n)]

    groups = [text(rng.randint(60, 300)) for _ in range(30)]
    rows, want = [], {}
    for g, words in enumerate(groups):
        for k in range(g % 7 + 1):
            copy = list(words)
            if k > 1:
                copy[rng.randrange(len(copy))] = "changed"
            want[len(rows)] = g
            rows.append((len(rows), " ".join(copy) if k != 1 else ", ".join(copy).upper()))
    least = {}
    for i, g in want.items():
        least.setdefault(g, i)
    odd = [(900, None), (901, ""), (902, "a b"), (903, "A, b!"), (904, "a c"), (905, " "), (None, "a b"), (906, "x " * 9), (906, "x " * 9)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string").selectExpr("*", "1 AS content", "2 AS words").repartition(4)
    got = near_duplicate_classes(docs).collect()
    assert len(got) == len(rows) + len(odd)
    classes = {r.id: r.class_id for r in got}
    assert {i: classes[i] for i in want} == {i: least[g] for i, g in want.items()}
    assert [classes[i] for i in (900, 901, 902, 903, 904, 905, 906, None)] == [900, 901, 902, 902, 904, 905, 906, None]
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_copies_that_link_to_their_original_alone(spark):
    rng = random.Random(6)
    original = [f"w{rng.randint(0, 5000)}" for _ in range(300)]
    rows = [(5000, " ".join(original))]
    for k in range(1000):
        copy = list(original)
        for at in range(rng.randrange(50), 300, 55):
            copy[at] = f"changed{k}at{at}"
        rows.append((k, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert {r.class_id for r in near_duplicate_classes(docs).collect()} == {0}


def test_every_link_counts(spark):
    rng = random.Random(7)
    texts = []
    for g in range(12):
        original = [f"g{g}w{k}" for k in range(100)]
        for k in range(40):
            copy = list(original)
            for at in rng.sample(range(100), 3):
                copy[at] = f"changed{rng.randrange(4)}"
            texts.append(copy)
    runs = [{tuple(t[i : i + 5]) for i in range(96)} for t in texts]
    want = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if want[a] != want[b] and len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if x == high else x for x in want]
    assert 12 < len(set(want)) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    assert {r.id: r.class_id for r in near_duplicate_classes(docs).collect()} == dict(enumerate(want))


def test_a_group_of_copies_has_one_likeliest_pair_a_text(spark):
    # Every text shares all sketches with the first one, and half of them with all others.
    rows = [(i, [k if i == 0 or k % 2 else k * 1000 + i % 3 for k in range(20)]) for i in range(300)]
    pairs = _likely_pairs(spark.createDataFrame(rows, "content long, sketches array<long>")).collect()
    likeliest = [(p.a, p.b) for p in pairs if p.likeliest]
    assert len(likeliest) < len(rows) < len(pairs)
    assert {i for pair in likeliest for i in pair} == set(range(300))


def test_runs_are_counted_in_all_texts(spark):
    texts = spark.range(30_000).selectExpr("id", "'a b c d e' AS text")
    assert [n.tolist() for n in _common_runs(texts, 5, 4)[1:]] == [[30_000]]


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 41)}, **{k: 100 for k in range(101, 160)}, 201: 200}
