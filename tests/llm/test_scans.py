"""Operators that judge each text by itself, against plain Python on small texts.

All texts, items and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from farelane.llm import decontamination, packing
from farelane.llm import text_arrays as ta
from farelane.llm.decontamination import find_benchmark_items
from farelane.llm.licenses import scan_licenses
from farelane.llm.packing import assign, pack_documents, sequence_sizes
from farelane.llm.quality import apply_quality_rules
from farelane.llm.urls import UrlRule, judge_urls, page_links

ODD = [None, "", " \n\t", "x", "MIT License", "É ß İ 日本 " * 30, "a\nb\na\n\n \n a", "the <|endoftext|> 'S don't é " * 5]
LOWER_WORD = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WORD = "[^\\x20\\x09-\\x0D]+"


def low(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed: int, words: list[str], n: int = 40) -> list[str | None]:
    rng = random.Random(seed)
    return ODD + [rng.choice(" \n").join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(n)] + ODD[:3]


@pytest.mark.parametrize("part_bytes", [40, 10**6])
def test_benchmark_items_match_brute_force(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    texts = made_up_texts(3, ["A", "b", "É", "c,"])
    rng = random.Random(4)
    items = [("1", "a b é"), ("2", None), ("3", "  "), ("10", "c b"), (None, "b b b b b")]
    items += [(str(20 + i), " ".join(rng.choices(["a", "b", "C"], k=rng.choice([8, 10, 12])))) for i in range(6)]
    items += [("40", " ".join(re.findall(LOWER_WORD, low(texts[12]))[:13])), ("40", "b a")]
    windows = defaultdict(set)
    for key, text in items:
        w = re.findall(LOWER_WORD, low(text))
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i : i + 10])].add(key)
    want = []
    for i, text in enumerate(texts):
        w, hit, found = re.findall(LOWER_WORD, low(text)), set(), set()
        for window, keys in windows.items():
            for p in range(len(w) - len(window) + 1):
                if tuple(w[p : p + len(window)]) == window:
                    hit |= {*range(p, p + len(window))}
                    found |= keys
        want.append((i, len(w), len(hit), sorted(found - {None})))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS hits", "2 AS item_id").repartition(3)
    got = find_benchmark_items(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((r.row.doc_id, r.n_words, sum(h.end - h.start for h in r.hits), sorted(r["items"])) for r in got) == want
    assert find_benchmark_items(docs, spark.createDataFrame([], "item_id string, text string")).where("size(hits) > 0").count() == 0


def test_packed_ids_are_the_tokenizers(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 3000)
    texts = made_up_texts(5, ["The", "thtion,", "don't", "éàç", "123", "#$%", " x"]) + ["word " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = pack_documents(docs, capacity=256).collect()
    tokenizer = packing.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        parts = sorted(pieces[i], key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in parts]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r.start for r in parts] == np.cumsum([0, *[r.length for r in parts]])[:-1].tolist()
    for parts in sequences.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *[r.length for r in parts]])[:-1].tolist()
        total = sum(r.length for r in parts)
        assert total <= 256 and total & (total - 1) == 0  # a full sequence or a power of two


def test_costs_are_balanced():
    lengths = [random.Random(6).randint(1, 300) for _ in range(2000)]
    cost = defaultdict(float)
    for _, _, n, k, _ in assign(lengths, 2048):
        cost[k] += packing.LINEAR * n + packing.QUADRATIC * n * n
    full = [c for k, c in cost.items() if sequence_sizes(sum(lengths), 2048)[k] == 2048]
    assert max(full) < 1.05 * min(full)


def test_licenses(spark):
    quoted = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [*made_up_texts(7, ["MIT", "license", "Apache", "general", "Public"]), f"x x {quoted}", "free of charge granted", "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(LOWER_WORD, low(text))
        want = [(p, label) for p in range(len(w)) for phrase, label in (("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")) if w[p : p + len(phrase.split())] == phrase.split()]
        assert (got[i].n_words, [tuple(x) for x in got[i].named]) == (len(w), want)
        assert 0 <= got[i].score <= 1
    assert [x.label for x in got[len(texts) - 3].quoted] == ["mit"]
    assert not got[len(texts) - 2].quoted
    assert [x.label for x in got[len(texts) - 1].quoted] == ["cc-by-nc"]


def test_quality_measures_match_brute_force(spark):
    texts = [*made_up_texts(8, ["a", "B#", "é|", "the", "of", "x" * 9]), "a a a a", "a b c a b c", "a b c", "l\n" * 9]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS kept", "2 AS measures")
    got = {r["row"].doc_id: r.measures for r in apply_quality_rules(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(WORD, text or "")
        n = Counter(zip(w, w[1:], w[2:], strict=False))
        repeated = {p + k for p in range(len(w) - 2) if n[tuple(w[p : p + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
        want = (len(w), sum(map(len, w)), len(re.findall("[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        m = got[i]
        assert (m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words) == want, text


def test_rules_and_aliases_of_urls(spark):
    rules = (UrlRule("com", "/", "allow"), UrlRule("bad.com", "/en/", "block"), UrlRule("www.bad.com", "/en/", "allow"), UrlRule("evil.net", "/", "block"))
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "https://WWW.bad.com/en/x?y", None, "www.bad.com", "/en/x", "www.bad.com/en/", "allow"),
        (2, "http://m.bad.com/en/", "", "m.bad.com", "/en/", "bad.com/en/", "block"),
        (3, "http://bad.com", "", "bad.com", "", None, "allow"),
        (4, "http://notbad.com/en/", "", "notbad.com", "/en/", "com/", "allow"),
        (5, None, "", "", "", None, "allow"),
        (6, "bad.com/en/", "", "", "", None, "allow"),
        (7, "http://a.org/1", link.format("http://b.org/2"), "a.org", "/1", None, "block"),
        (8, "http://b.org/2", '<META http-equiv="refresh" content="0; url=http://evil.net/z">', "b.org", "/2", None, "block"),
        (9, "http://c.org/3", link.format("http://good.com/") + link.format("http://evil.net/q"), "c.org", "/3", None, "allow"),
        (9, "http://c.org/3", "", "c.org", "/3", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string").selectExpr("*", "1 AS node", "'x' AS host", "2 AS a")
    got = judge_urls(pages, rules, page_links(pages)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(r[0], *r[3:]) for r in rows], key=str)


def test_links_in_all_their_forms(spark):
    link, refresh = '<link rel=canonical href="{}">', '<meta http-equiv="refresh" content="{}">'
    forms = [
        ("http://a.org/x/1?q#top", link.format("/z?a=1&amp;b=&#50;&#x33;&eacute;#end"), "http://a.org/z?a=1&b=23é"),
        ("http://a.org/x/1?q", link.format("2"), "http://a.org/x/2"),
        ("http://a.org", link.format("2"), "http://a.org/2"),
        ("http://a.org/x/y/1", link.format("../2/./3"), "http://a.org/x/2/3"),
        ("http://a.org/x/y/1", link.format(".."), "http://a.org/x/"),
        ("https://a.org/x", link.format("//b.org/"), "https://b.org/"),
        ("http://a.org/x?q", link.format("?r"), "http://a.org/x?r"),
        ("http://a.org/x", refresh.format("0; url='http://b.org/y'"), "http://b.org/y"),
        ("http://a.org/x", refresh.format("0;URL=/y"), "http://a.org/y"),
        ("http://a.org/x", refresh.format("30"), None),
        ("a.org/x", link.format("/"), None),
    ]
    pages = spark.createDataFrame([f[:2] for f in forms], "url string, html string")
    assert sorted(map(tuple, page_links(pages).collect())) == sorted((a, b) for a, _, b in forms if b)


def test_sites_with_links_to_their_own_start(spark):
    rules = (UrlRule("evil.net", "/", "block"),)
    rows = [
        (1, "http://evil.net/a", '<link rel="canonical" href="/">'),
        (2, "http://good.org/a", '<link rel="canonical" href="/">'),
        (3, "http://good.org/b#part", "<meta http-equiv=refresh content=\"0; url='http://evil.net/b'\">"),
        (4, "http://good.org/b", ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.id: r.verdict for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert got == {1: "block", 2: "allow", 3: "block", 4: "block"}


def test_words_and_hashes():
    data, starts = ta.text_bytes(ta.pa.array(["ab ab", None, "", "ab", "b ab"]))
    found = ta.find_words(data, starts, ta.NOT_SPACE)
    assert found.rows.tolist() == [0, 2, 2, 2, 3, 5]
    assert len(set(found.hashes.tolist())) == 2
    assert ta.unpack(ta.pack(np.array([3, 3, 2**40], np.uint64)), np.uint64).tolist() == [3, 3, 2**40]
