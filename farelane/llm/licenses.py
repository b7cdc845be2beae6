"""Find licence notices in texts through a positional index of rare words.

The index holds, for each notice, the places of its words that the fewest documents use.
Looked-up words of a text vote for the start that the notice would have there.
Where enough agree on one start, the notice's mandatory phrase must stand at
its place, and the share of equal words gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm import text_arrays as ta


@dataclass(frozen=True)
class Notice:
    """Opening words of a licence or of the notice that refers to it, and the phrase in it that must stand."""

    label: str
    text: str
    phrase: str


#: Usual notices of public licences.
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "hereby granted free of charge"),
    Notice("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at", "except in compliance with the license"),
    Notice("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation", "gnu lesser general public license"),
    Notice("agpl", "under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Notice("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "released into the public domain"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4 0"),
    Notice("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Notice("cc-by-nd", "licensed under cc by nd", "cc by nd"),
)

#: Phrases that name a licence by themselves.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Rare words looked up for each notice, and how many must agree on its start.
RARE_WORDS, AGREEING = 6, 2


def _words(text: pa.Array) -> ta.Words:
    data, starts = ta.text_bytes(text)
    return ta.find_words(ta.LOWER[data], starts, ta.ALPHANUMERIC)


def _document_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How many documents use each word of the ascending ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for group in ta.row_groups(batch, "text"):
                found = _words(group.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, found.hashes), len(vocabulary) - 1)
                at = np.flatnonzero(vocabulary[place] == found.hashes)
                row = np.searchsorted(found.rows, at, side="right")
                total += np.bincount(np.unique(row * len(vocabulary) + place[at]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.record_batch({"word": pa.array(np.arange(len(vocabulary))), "n": pa.array(total)})

    counts = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[row.word] = row.n
    return counts


def _phrase_starts(found: ta.Words, sums: np.ndarray, phrase: ta.Words) -> np.ndarray:
    """All places where the phrase's words stand consecutively in one text."""
    size = len(phrase.hashes)
    at = np.flatnonzero(found.hashes == phrase.hashes[0])
    at = at[at + size <= found.rows[np.searchsorted(found.rows, at, side="right")]]
    name = ta.run_hashes(ta.running_sums(phrase.hashes), np.array([0]), np.array([size]))
    return at[ta.run_hashes(sums, at, at + size) == name]


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, names: Mapping[str, str] = NAMES, notices: Sequence[Notice] = NOTICES
) -> DataFrame:
    """Label texts with the licences that they name or quote.

    Words are runs of digits, letters (A-Z in lower case) and characters beyond ASCII.
    Returns ``id``, ``n_words``, ``named`` (start and label of every phrase of ``names``,
    in order), ``quoted`` (start, label and share of equal words of every notice found)
    and ``score``: 1 where a licence is named, else the best share, else 0.  Null and
    empty texts name nothing.
    """
    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    phrases = [(_words(pa.array([phrase])), label) for phrase, label in names.items()]
    texts = [(_words(pa.array([n.text])), _words(pa.array([n.phrase])), n.label) for n in notices]
    vocabulary = ta.distinct(np.concatenate([t.hashes for t, _, _ in texts]))
    counts = _document_counts(named, vocabulary)

    def rare_places(notice: ta.Words) -> np.ndarray:
        return np.argsort(counts[np.searchsorted(vocabulary, notice.hashes)], kind="stable")[:RARE_WORDS]

    postings = sorted((int(t.hashes[p]), k, int(p)) for k, (t, _, _) in enumerate(texts) for p in rare_places(t))
    index = np.array([x[0] for x in postings], np.uint64)
    of, offset = (np.array([x[i] for x in postings], np.int64) for i in (1, 2))

    def quotes(found: ta.Words, sums: np.ndarray) -> list[tuple[int, int, str, float]]:
        """Row, start, label and share of each notice."""
        first = np.searchsorted(index, found.hashes)
        at = np.flatnonzero(index[np.minimum(first, len(index) - 1)] == found.hashes)
        n = np.searchsorted(index, found.hashes[at], side="right") - first[at]
        look = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at], n)
        at = np.repeat(at, n)
        row = np.searchsorted(found.rows, at, side="right") - 1
        start = at - offset[look]
        inside = start >= found.rows[row]
        votes, agree = np.unique(np.stack([row, start, of[look]])[:, inside], axis=1, return_counts=True)
        out = []
        for r, s, k in votes[:, agree >= AGREEING].T.tolist():
            notice, phrase, label = texts[k]
            end = min(s + len(notice.hashes), int(found.rows[r + 1]))
            here = ta.Words(found.begin[s:end], found.end[s:end], found.hashes[s:end], np.array([0, end - s]))
            place = _phrase_starts(notice, ta.running_sums(notice.hashes), phrase)
            if np.isin(place, _phrase_starts(here, ta.running_sums(here.hashes), phrase)).any():
                out.append((r, s - int(found.rows[r]), label, float((notice.hashes[: end - s] == here.hashes).sum() / len(notice.hashes))))
        return out

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in ta.row_groups(batch, "text"):
                found = _words(group.column("text"))
                sums = ta.running_sums(found.hashes)
                named_here: list[list[dict]] = [[] for _ in range(group.num_rows)]
                quoted: list[list[dict]] = [[] for _ in range(group.num_rows)]
                for phrase, label in phrases:
                    at = _phrase_starts(found, sums, phrase)
                    row = np.searchsorted(found.rows, at, side="right") - 1
                    for r, s in zip(row.tolist(), (at - found.rows[row]).tolist(), strict=True):
                        named_here[r].append({"start": s, "label": label})
                for r, s, label, share in quotes(found, sums) if len(found.hashes) else []:
                    quoted[r].append({"start": s, "label": label, "share": share})
                yield pa.record_batch({
                    "id": group.column("id"),
                    "n_words": pa.array(np.diff(found.rows), pa.int64()),
                    "named": pa.array([sorted(x, key=lambda y: (y["start"], y["label"])) for x in named_here], pa.list_(pa.struct({"start": pa.int64(), "label": pa.string()}))),
                    "quoted": pa.array(quoted, pa.list_(pa.struct({"start": pa.int64(), "label": pa.string(), "share": pa.float64()}))),
                    "score": pa.array([1.0 if n else max((x["share"] for x in q), default=0.0) for n, q in zip(named_here, quoted, strict=True)], pa.float64()),
                })

    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(
        scan,
        f"id {kind}, n_words long, named array<struct<start: long, label: string>>, quoted array<struct<start: long, label: string, share: double>>, score double",
    )
