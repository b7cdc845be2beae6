"""The suffix tree's scores, against plain counts and on held-out texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from functools import cache

from pyspark.sql import functions as F

from farelane.llm import language_model
from farelane.llm.language_model import LEAST_COUNT, LEAST_GAIN, SMOOTHING, score_texts

WORD = "[^\\x20\\x09-\\x0D]+"


def _tokens(text):
    return [*re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def test_scores(spark):
    rng = random.Random(1)
    phrases = ["Der rote Hund", "la casa", "x y Z q", "é"]
    texts = [None, "", " \n", "new words", "É a b"] + [" ".join(rng.choices(phrases, k=rng.randint(1, 60))) for _ in range(120)]
    rows = [(i, t, i % 4 != 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fit boolean").selectExpr("*", "1 AS block", "2 AS train").repartition(3)
    got = {r.id: r for r in score_texts(docs, F.col("fit")).collect()}
    counts = Counter(w for _, t, fit in rows if fit for w in _tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, text, fit in rows:
        tokens, r = _tokens(text), got[i]
        want = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert (r.train, r.n_tokens, r.n_known, r.train_tokens) == (fit, len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert math.isclose(r.base_score, want, rel_tol=1e-9)
    held_out = [r for r in got.values() if not r.train]
    assert sum(r.score for r in held_out) > 0.8 * sum(r.base_score for r in held_out)
    assert all(r.score <= 0 for r in got.values())


def _tree_scores(rows):
    """Each text's score by a suffix tree held in one dictionary, and the length of its longest state."""
    follows, texts = defaultdict(Counter), {i: [None, *_tokens(t)] for i, t, _ in rows}
    for i, _, fit in rows:
        for end in range(1, len(texts[i])) if fit else ():
            for start in range(end + 1):
                follows[tuple(texts[i][start:end])][texts[i][end]] += 1
    words = Counter(w for i, _, fit in rows if fit for w in texts[i][1:])
    everything = sum(words.values()) + len(words) + 1

    @cache
    def chance(context, word, less):
        if not context:
            return (words[word] - less + 1) / everything
        own = follows[context]
        return (own[word] - less + SMOOTHING * chance(context[1:], word, less)) / (own.total() - less + SMOOTHING)

    @cache
    def stays(context):
        if not context:
            return True
        own = follows[context]
        if own.total() < LEAST_COUNT or not stays(context[1:]):
            return False
        return sum(n * math.log(chance(context, w, 1) / chance(context[1:], w, 1)) for w, n in own.items()) >= LEAST_GAIN

    scores, longest = {}, 0
    for i, text in texts.items():
        scores[i] = 0
        for end in range(1, len(text)):
            size = 0
            while size < end and stays(tuple(text[end - size - 1 : end])):
                size += 1
            longest = max(longest, size)
            scores[i] += math.log10(chance(tuple(text[end - size : end]), text[end], 0))
    return scores, longest


def test_states_of_any_length(spark):
    # What follows "x o o o" is told by its first word alone.
    rng = random.Random(3)
    parts = ["a o o o one", "b o o o two", "c o o o three", "d", "o", "D e"]
    rows = [(i, " ".join(rng.choices(parts, k=rng.randint(0, 25))), i % 5 != 0) for i in range(90)]
    want, longest = _tree_scores(rows)
    assert longest >= 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, fit boolean")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in ("3", before):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        got = {r.id: r.score for r in score_texts(docs, F.col("fit")).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[i], want[i], rel_tol=1e-9, abs_tol=1e-9) for i in want)


def test_blocks_end_in_different_rounds(spark, monkeypatch):
    # Texts of single words leave their blocks without a context to extend long before the others.
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 100)
    rng = random.Random(5)
    parts = ["a o o o one", "b o o o two", "c o o o three", "d"]
    rows = [(i, " ".join(rng.choices(parts, k=12)) if i % 3 == 0 else f"w{i}", True) for i in range(90)]
    want, longest = _tree_scores(rows)
    assert longest >= 4
    docs = spark.createDataFrame(rows, "doc_id long, text string, fit boolean")
    got = {r.id: r.score for r in score_texts(docs, F.col("fit")).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[i], want[i], rel_tol=1e-9, abs_tol=1e-9) for i in want)


def test_no_texts_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert [r.score for r in score_texts(docs, F.lit(False)).collect()] == [0.0, 0.0]
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
