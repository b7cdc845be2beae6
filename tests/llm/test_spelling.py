"""Spelling variants against a brute-force search, on words made up for the test."""

from __future__ import annotations

import random

from farelane.llm.spelling import near_words, spelling_variants, word_counts


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_neighbours_match_brute_force(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 7))) for _ in range(250)}
    # Long words, one edit apart near the start, the middle and the end.
    long = "".join(rng.choice("abcdef") for _ in range(150))
    words |= {long, "x" + long, long[:70] + long[71:], long[:-1] + "z", long[:40] + "q" + long[41:], long + long}
    found = near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_forms_and_roots(spark):
    counts = {"colour": 1000, "color": 100, "colr": 20, "coulour": 7, "colourx": 200, "table": 9, "cable": 9, "alone": 3}
    found = spelling_variants(spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")).collect()
    found = {r["word"]: (r["form"], r["root"], r["n_near"], r["form_n"]) for r in found}
    assert found == {
        "colour": (None, "colour", 3, None),
        "color": ("colour", "colour", 2, 1000),
        "colr": ("color", "colour", 1, 100),
        "coulour": ("colour", "colour", 1, 1000),
        "colourx": ("colour", "colour", 1, 1000),
        "table": (None, "table", 1, None),
        "cable": (None, "cable", 1, None),
        "alone": (None, "alone", 0, None),
    }


def test_words_are_counted_over_whole_texts(spark):
    rows = [("Straße Æther ÆTHER straße, short longer1longer", "a"), ("longer" * 50, "b"), (None, "c"), ("", "d"), ("x" * 5, "e")]
    docs = spark.createDataFrame(rows + rows[:1], "text string, word string")
    found = {r["word"]: r["n"] for r in word_counts(docs, min_length=5, min_count=1).collect()}
    assert found == {"straße": 4, "Æther": 4, "short": 2, "longer": 4, "longer" * 50: 1, "xxxxx": 1}


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
