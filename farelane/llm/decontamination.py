"""Find benchmark items inside documents with a prefix-filtered join.

An item is cut into windows of consecutive words.  A document holds a window only
if it holds each of its words, so the window's rarest word, by its count over all
documents, is enough to look for.  Each place of such a word gives the window's
start and end (positional and length bounds), and the words between are compared
through their hash.

Items are indexed in parts of bounded size; every part is sent to all tasks and
meets all documents in one scan, so any number of items gives whole results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm import text_arrays as ta

#: Bytes of item text that one index part holds at most, but for a single longer item.
PART_BYTES = 16_000_000

_HITS = "array<struct<start: long, end: long>>"


@dataclass
class _Part:
    """Windows of some items.  ``token`` .. ``size``: where to look; ``names`` .. ``items``: what is found there."""

    token: np.ndarray
    offset: np.ndarray
    size: np.ndarray
    names: np.ndarray
    first_item: np.ndarray
    items: np.ndarray
    ids: list[str | None]


def _words(text: pa.Array | pa.ChunkedArray) -> ta.Words:
    data, starts = ta.text_bytes(text)
    return ta.find_words(ta.LOWER[data], starts, ta.ALPHANUMERIC)


def _member(values: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Which values are in the ascending array ``ranked``."""
    if not len(ranked):
        return np.zeros(len(values), bool)
    return ranked[np.minimum(np.searchsorted(ranked, values), len(ranked) - 1)] == values


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the ascending ``vocabulary`` stands in all documents."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known.value), np.int64)
        for batch in batches:
            for part in ta.row_groups(batch, "text"):
                hashes = _words(part.column("text")).hashes
                place = np.minimum(np.searchsorted(known.value, hashes), len(total) - 1)
                total += np.bincount(place[known.value[place] == hashes], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch({"word": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    counts = np.zeros(len(vocabulary), np.int64)
    if len(vocabulary):
        for row in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
            counts[row.word] = row.n
    return counts


def _index(items: pa.Table, docs: DataFrame, window: int) -> _Part:
    found = _words(items["text"])
    vocabulary = ta.distinct(found.hashes)
    counts = _word_counts(docs, vocabulary)[np.searchsorted(vocabulary, found.hashes)]
    sums = ta.running_sums(found.hashes)
    begin, size, owner = [], [], []
    for item, (a, b) in enumerate(zip(found.rows[:-1].tolist(), found.rows[1:].tolist(), strict=True)):
        if b > a:
            starts = np.arange(a, max(a, b - window) + 1)
            begin.append(starts)
            size.append(np.full(len(starts), min(window, b - a)))
            owner.append(np.full(len(starts), item))
    none = np.zeros(0, np.int64)
    begin, size, owner = (np.concatenate(x) if x else none for x in (begin, size, owner))
    # The rarest word of each window: ranks past a short window's end never win.
    padded = np.concatenate([counts, np.full(window, np.iinfo(np.int64).max)])
    ahead = np.arange(window)
    ranks = np.where(ahead < size[:, None], padded[begin[:, None] + ahead], np.iinfo(np.int64).max)
    offset = ranks.argmin(axis=1) if len(begin) else none
    looks = np.unique(np.stack([found.hashes[begin + offset], offset.astype(np.uint64), size.astype(np.uint64)]), axis=1)
    names = ta.run_hashes(sums, begin, begin + size)
    pairs = np.unique(np.stack([names, owner.astype(np.uint64)]), axis=1)
    ranked, first = np.unique(pairs[0], return_index=True)
    return _Part(
        looks[0], looks[1].astype(np.int64), looks[2].astype(np.int64),
        ranked, np.append(first, pairs.shape[1]), pairs[1].astype(np.int64),
        items["id"].to_pylist(),
    )


def _expand(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All indices of the ranges, and the range that each belongs to."""
    n = last - first
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + first[which], which


def _search(part: _Part, found: ta.Words) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Starts and sizes of the windows found, and the ids of each row's items."""
    tokens = ta.distinct(part.token)
    at = np.flatnonzero(_member(found.hashes, tokens))
    look, which = _expand(np.searchsorted(part.token, found.hashes[at]), np.searchsorted(part.token, found.hashes[at], side="right"))
    at, size = at[which] - part.offset[look], part.size[look]
    row = np.searchsorted(found.rows, at + part.offset[look], side="right") - 1
    inside = (at >= found.rows[row]) & (at + size <= found.rows[row + 1])
    at, size, row = at[inside], size[inside], row[inside]
    names = ta.run_hashes(ta.running_sums(found.hashes), at, at + size)
    hit = _member(names, part.names)
    at, size, row, name = at[hit], size[hit], row[hit], np.searchsorted(part.names, names[hit])
    seen = np.unique(np.stack([row, name]), axis=1)
    item, which = _expand(part.first_item[seen[1]], part.first_item[seen[1] + 1])
    items: list[list[str]] = [[] for _ in range(len(found.rows) - 1)]
    for r, i in np.unique(np.stack([seen[0][which], part.items[item]]), axis=1).T.tolist():
        if part.ids[i] is not None:
            items[r].append(part.ids[i])
    return at, size, items


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", *, window: int = 10
) -> DataFrame:
    """Mark the words of each document that lie in a window of a benchmark item.

    Words are runs of digits, letters (A-Z in lower case) and characters beyond
    ASCII.  An item with fewer than ``window`` words is one window; one without words
    has none.  Returns the other columns of ``docs`` as struct ``row``, with ``text``,
    ``n_words``, ``hits`` (maximal word ranges) and ``items`` (distinct ids as strings; an item
    without an id is matched but not listed).  A null text has no words.
    """
    spark = docs.sparkSession
    items = items.select(items[item_id_col].cast("string").alias("id"), items[item_text_col].alias("text"))
    parts = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PART_BYTES)
    out = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c != text_col]).alias("row"),
        docs[text_col].alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(_HITS).alias("hits"),
        F.array().cast("array<string>").alias("items"),
    )
    fields = out.schema
    texts = docs.select(docs[text_col].alias("text"))
    for k in range(parts):
        some = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == k)
        index = spark.sparkContext.broadcast(_index(some.toArrow(), texts, window))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for group in ta.row_groups(batch, "text"):
                    yield _with_hits(group, index.value)

        out = out.mapInArrow(search, fields)
    return out.select("row", "text", "n_words", "hits", F.array_distinct("items").alias("items"))


def _with_hits(group: pa.RecordBatch, part: _Part) -> pa.RecordBatch:
    """Add what one index part finds to the hits and items so far."""
    found = _words(group.column("text"))
    at, size, items = _search(part, found)
    before = group.column("hits")
    if len(before.values):
        runs = before.flatten()
        row_start = np.repeat(found.rows[:-1], before.value_lengths().to_numpy(zero_copy_only=False))
        start, end = (runs.field(f).to_numpy() for f in ("start", "end"))
        at, size = np.concatenate([at, start + row_start]), np.concatenate([size, end - start])
    first, last, of_row = ta.spans(ta.covered(at, size, len(found.hashes)), found.rows)
    row_start = np.repeat(found.rows[:-1], np.diff(of_row))
    hits = pa.StructArray.from_arrays([pa.array(first - row_start, pa.int64()), pa.array(last - row_start, pa.int64())], ["start", "end"])
    listed = [old + new for old, new in zip(group.column("items").to_pylist(), items, strict=True)]
    return pa.record_batch({
        "row": group.column("row"),
        "text": group.column("text"),
        "n_words": pa.array(np.diff(found.rows), pa.int64()),
        "hits": ta.list_array(hits, of_row),
        "items": pa.array(listed, pa.list_(pa.string())),
    })
