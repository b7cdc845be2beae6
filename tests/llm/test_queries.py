"""Table-level jobs from documents to digests, against plain Python over small tables made up for the test."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from farelane.llm import queries

WORD = "[^\\x20\\x09-\\x0D]+"
ITEM_WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _digest(data):
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents that share passages, and benchmark items of which some stand in them."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)] + ["É", "x*y", "A|b"]
    passages = [" ".join(rng.choices(words, k=40)) for _ in range(6)]
    items = [("b", " ".join(rng.choices(words[:400], k=14))), ("a", "Only, four words HERE"), ("c", None), ("d", "w1 - w1")]
    extra = [*passages, items[0][1], items[1][1], "Apache License", "the MIT\nLicense", "general public license"]
    texts = [None, "", "  \n ", "w1 w1 w1"]
    for _ in range(60):
        parts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(3)]
        texts.append(rng.choice([" ", "\n"]).join([parts[0], rng.choice(extra), parts[1], rng.choice(extra), parts[2]]))
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, items


def _by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_contaminated_documents(spark, tables):
    folder, texts, items = tables
    got = _by_id(queries.contaminated_documents(spark, folder))
    for i, text in enumerate(texts):
        words, hit, found = re.findall(ITEM_WORD, _lower(text)), set(), set()
        for item, item_text in items:
            own = re.findall(ITEM_WORD, _lower(item_text))
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
            places = [k for k in range(len(words) - size + 1) if tuple(words[k : k + size]) in windows]
            hit.update(k + j for k in places for j in range(size))
            found.update([item] if places else [])
        r = got[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(found), bool(hit))
        assert r.items_sha256 == _digest(",".join(sorted(found)))
    assert any(r.contaminated for r in got.values())


def test_earlier_strings(spark, tables):
    folder, texts, _ = tables
    got, seen = _by_id(queries.earlier_strings(spark, folder)), set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(own) if s in seen for j in range(50)}
        seen.update(own)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        r = got[i]
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data), len(gone), sum(k - 1 not in gone for k in gone))
        assert r.kept_sha256 == _digest(kept)
    assert any(r.n_removed for r in got.values())


def test_repeated_passages(spark, tables):
    folder, texts, _ = tables
    got, places = _by_id(queries.repeated_passages(spark, folder)), {}
    words = [re.findall(WORD, t or "") for t in texts]
    for i, own in enumerate(words):
        for k in range(len(own) - 34):
            places.setdefault(tuple(own[k : k + 35]), []).append((i, k))
    gone = {(i, k + j) for found in places.values() if len(found) > 1 for i, k in found for j in range(35)}
    for i, own in enumerate(words):
        kept = [w for k, w in enumerate(own) if (i, k) not in gone]
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(own), len(own) - len(kept), _digest(" ".join(kept)))
    assert gone


def test_document_licenses(spark, tables):
    folder, texts, _ = tables
    got = _by_id(queries.document_licenses(spark, folder))
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    for i, text in enumerate(texts):
        words = re.findall(ITEM_WORD, _lower(text))
        found = [(k, label) for k in range(len(words)) for p, label in phrases.items() if tuple(words[k : k + len(p)]) == p]
        starts, labels, r = [k for k, _ in found], {label for _, label in found}, got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(found), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted(labels)) and labels <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_document_quality(spark, tables):
    folder, texts, _ = tables
    got = _by_id(queries.document_quality(spark, folder))
    for i, text in enumerate(texts):
        words, lines = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        r, failed = got[i], len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words, r.base_failed) == (len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and r.kept)
