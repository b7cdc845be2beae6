"""Near-duplicate vectors against all cosines, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from farelane.llm import vector_duplicates as vd

SCHEMA = "vec_id long, embedding array<float>, content string, copies int"


def brute_force(ids: list, vectors: list, width: int, similarity: float) -> dict:
    """``id -> (links, smallest id reachable)`` from every cosine."""
    usable = [i for i, v in enumerate(vectors) if v is not None and len(v) == width and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[i] for i in usable], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= similarity
    found, label = {i: (0, i) for i in ids}, np.array([ids[i] for i in usable])
    for _ in usable:
        label = np.array([label[row].min() for row in near])
    found.update({ids[i]: (int(row.sum()) - 1, int(c)) for i, row, c in zip(usable, near, label, strict=True)})
    return found


def made_up(rng: np.random.Generator, n: int, width: int, noise: float) -> np.ndarray:
    """Vectors in groups of one, two and more, apart by noise, and one group with a quarter of all."""
    centres = rng.normal(size=(n, width))
    of = np.where(rng.random(n) < 0.25, 0, rng.integers(0, n, n))
    return centres[of] + noise * rng.normal(size=(n, width))


def check(spark, vectors: list, width: int, similarity: float = 0.9) -> None:
    ids = list(range(7, 7 + len(vectors)))
    rows = [(i, v, "same", 3) for i, v in zip(ids, vectors, strict=True)]
    found = vd.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), similarity=similarity).collect()
    assert {r["id"]: (r["n_links"], r["component_id"]) for r in found} == brute_force(ids, vectors, width, similarity)


def test_odd_vectors_and_copies(spark):
    x = made_up(np.random.default_rng(1), 300, 16, 0.05).tolist()
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, x[0][:5], [1e30 * v for v in x[0]], [1e-30 * v for v in x[0]]]
    check(spark, x + odd + x[:40] * 2, 16)


def test_many_keys_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vd, "KEY_ROWS", 16)
    monkeypatch.setattr(vd, "BLOCK_ROWS", 50)
    monkeypatch.setattr(vd, "STRIP", 7)
    check(spark, made_up(np.random.default_rng(2), 600, 24, 0.1).tolist(), 24)


def test_vectors_that_are_all_alike(spark, monkeypatch):
    monkeypatch.setattr(vd, "KEY_ROWS", 16)
    rng = np.random.default_rng(3)
    check(spark, (rng.normal(size=8) + 0.02 * rng.normal(size=(200, 8))).tolist(), 8)
    check(spark, [[1.0, 2.0]] * 200, 2)


def test_small_tables(spark):
    check(spark, [[1.0, 0.0]], 2)
    assert vd.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_most_pairs_at_just_the_wanted_similarity_meet():
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(4000, 64)) + 0.3
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    index = vd.fit_index(unit[:2000], 1_000_000, 0.9)
    a, b = index.codes(unit[2000:]), index.codes(vd._pairs_at(0.9, unit[2000:], rng))
    met = (index.keys(a) == index.keys(b)).any(axis=0) & (vd._different(a, b).sum(axis=1) <= index.most_different)
    assert met.mean() > 0.97
    # Keys are balanced: no bit is set in nearly all or nearly no codes.
    share = np.unpackbits(a.view(np.uint8), axis=1).mean(axis=0)
    assert 0.35 < share.min() and share.max() < 0.65
