"""Repeated strings and passages against brute force on small texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from farelane.llm import repeats
from farelane.llm import text_arrays as ta
from farelane.llm.repeats import COVERS
from farelane.llm.substring_dedup import remove_repeated_passages
from farelane.llm.suffix_dedup import remove_earlier_strings


def made_up_rows(seed: int) -> list[tuple[int | None, str | None]]:
    """Invented texts over a small vocabulary with copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = ["a", "bé", "the", "zzz", "#", "日本", "of", "long" * 3]
    shared = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(6)]
    rows: list[tuple[int | None, str | None]] = [(3, None), (4, ""), (5, " \n"), (None, shared[0]), (7, "x"), (7, "x " * 50)]
    for i in range(60):
        parts = [" ".join(f"{rng.choice(words)}{rng.randint(0, 99)}" for _ in range(rng.randint(0, 40)))]
        parts += rng.choices(shared, k=rng.randint(0, 3))
        rng.shuffle(parts)
        rows.append((rng.choice([100 + i, 100 + i // 2]), rng.choice([" ", "\n"]).join(parts)))
    return [*rows, *rng.sample(rows, 5)]


def ranges(mask: list[bool]) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer("1+", "".join("01"[x] for x in mask))]


def covered(starts: list[int], length: int, size: int) -> list[bool]:
    mask = [False] * size
    for s in starts:
        mask[s : s + length] = [True] * length
    return mask


@pytest.mark.parametrize("period", sorted(COVERS))
def test_covers_reach_every_distance(period):
    assert {(a - b) % period for a in COVERS[period] for b in COVERS[period]} == set(range(period))


@pytest.mark.parametrize("small_blocks", [False, True])
def test_earlier_strings_match_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(repeats.ta, "GROUP_BYTES", 1000)
    rows = made_up_rows(1)
    last = 2**63 - 1
    first: dict[bytes, int] = {}
    for i, t in rows:
        b = (t or "").encode()
        for p in range(len(b) - 49):
            first[b[p : p + 50]] = min(first.get(b[p : p + 50], last), last if i is None else i)
    want = []
    for i, t in rows:
        b = (t or "").encode()
        gone = covered([p for p in range(len(b) - 49) if first[b[p : p + 50]] < (last if i is None else i)], 50, len(b))
        want.append((i, len(b), ranges(gone), bytes(x for x, g in zip(b, gone, strict=True) if not g)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS block", "3 AS row").repartition(5)
    got = [(r.id, r.n_units, [tuple(x) for x in r.removed], bytes(r.kept)) for r in remove_earlier_strings(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(r[2] for r in want)


@pytest.mark.parametrize("small_blocks", [False, True])
def test_repeated_passages_match_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(repeats.ta, "GROUP_BYTES", 1000)
    rows = made_up_rows(2)
    split = [re.findall("[^\\x20\\x09-\\x0D]+", t or "") for _, t in rows]
    counts: dict[tuple, int] = {}
    for w in split:
        for p in range(len(w) - 34):
            counts[tuple(w[p : p + 35])] = counts.get(tuple(w[p : p + 35]), 0) + 1
    want = []
    for (i, _), w in zip(rows, split, strict=True):
        gone = covered([p for p in range(len(w) - 34) if counts[tuple(w[p : p + 35])] > 1], 35, len(w))
        want.append((i, len(w), ranges(gone), " ".join(x for x, g in zip(w, gone, strict=True) if not g).encode()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r.id, r.n_units, [tuple(x) for x in r.removed], bytes(r.kept)) for r in remove_repeated_passages(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(r[2] for r in want)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_strings(docs).count() == 0
    assert remove_repeated_passages(docs).count() == 0


def test_carried_columns_stay_with_their_row(spark):
    docs = spark.createDataFrame([(1, "x" * 60, "a"), (2, "x" * 60, "b")], "doc_id long, text string, lang string")
    got = {r.row.lang: bytes(r.kept) for r in remove_earlier_strings(docs, carry=["doc_id", "lang"]).collect()}
    assert got == {"a": b"x" * 60, "b": b""}


def test_a_bucket_gets_only_the_ids_of_its_own_names():
    names, ids = np.arange(1000, dtype=np.uint64), np.arange(1000)
    parcels = repeats._parcels(0, repeats.WHOLE, 100, np.repeat(np.arange(100), 10), names, ids)
    sent = [ta.unpack(x, np.uint64).tolist() for x in parcels["ids"].to_pylist()]
    assert sent == [list(range(10 * b, 10 * b + 10)) for b in range(100)]


def test_blocks_are_ranges_of_ids_with_like_shares_of_text(spark, monkeypatch):
    monkeypatch.setattr(repeats.ta, "GROUP_BYTES", 20_000)
    rng = random.Random(5)
    rows = [(i, "".join(rng.choices("abcdef", k=10 * (i % 40)))) for i in rng.sample(range(10**6), 2000)]
    docs = spark.createDataFrame([*rows, (None, "a"), (rows[0][0], "b")], "id long, text string")
    starts = repeats._range_starts(docs, len(rows) + 2, 20)
    block = {i: int(np.searchsorted(starts, i, side="right")) for i, _ in rows}
    sizes = np.bincount([block[i] for i, _ in rows], [len(t) for _, t in rows])
    assert len(sizes) == 20 and sizes.max() < 1.6 * sizes.mean()
    assert [block[i] for i in sorted(block)] == sorted(block.values())
