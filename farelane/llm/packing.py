"""Pack tokenized documents into training sequences of even attention cost.

A piece of n tokens costs ``LINEAR * n + QUADRATIC * n * n``.  Documents go, the most
costly first, to the sequence with the lowest cost that has room for more tokens; what
does not fit there goes on to the next.  The sequences' sizes are set before: as many
full ones as the tokens fill, then powers of two for the rest, so none needs padding.

Each task packs its documents in groups of a few million tokens.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farelane.llm import text_arrays as ta

#: Cost of a token itself, and of each pair of tokens that attend to each other.
LINEAR, QUADRATIC = 1.0, 1 / 4096

#: Tokens that are packed together.
GROUP_TOKENS = 4_000_000

#: Distinct words whose tokens a worker remembers.
KNOWN_WORDS = 2_000_000


class WordTokens:
    """Token ids of texts, with each distinct word between white space encoded once.

    Right for tokenizers that drop white space and split at it before merging.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.clear()

    def clear(self) -> None:
        self.names = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and where each text's ids start (one more entry than texts)."""
        found = ta.find_words(data, starts, ta.NOT_SPACE)
        if len(self.names) > KNOWN_WORDS:
            self.clear()
        order = np.argsort(found.hashes)
        ranked = found.hashes[order]
        fresh = np.ones(len(ranked), bool)
        fresh[1:] = ranked[1:] != ranked[:-1]
        names, sample = ranked[fresh], order[fresh]
        if len(self.names):
            known = self.names[np.minimum(np.searchsorted(self.names, names), len(self.names) - 1)] == names
            names, sample = names[~known], sample[~known]
        if len(names):
            self._learn(names, [data[a:b].tobytes().decode() for a, b in zip(found.begin[sample].tolist(), found.end[sample].tolist(), strict=True)])
        if not len(found.hashes):
            return np.zeros(0, np.uint32), np.zeros(len(starts), np.int64)
        place = np.searchsorted(self.names, ranked[fresh])
        word = np.empty(len(order), np.int64)
        word[order] = place[np.cumsum(fresh) - 1]
        size = self.size[word]
        ends = np.cumsum(size)
        take = np.arange(ends[-1]) + np.repeat(self.first[word] - ends + size, size)
        return self.ids[take], np.concatenate([[0], ends])[found.rows]

    def _learn(self, names: np.ndarray, words: list[str]) -> None:
        each = [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, each), np.int64, len(each))
        at = np.searchsorted(self.names, names)
        self.first = np.insert(self.first, at, np.cumsum(sizes) - sizes + len(self.ids))
        self.size = np.insert(self.size, at, sizes)
        self.names = np.insert(self.names, at, names)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(each), np.uint32, int(sizes.sum()))])


@lru_cache(maxsize=1)
def _worker_words(definition: str) -> WordTokens:
    """The words that this worker process knows, kept from one task to the next."""
    return WordTokens(definition)


def sequence_sizes(tokens: int, capacity: int) -> list[int]:
    """Sizes that add up to ``tokens``: full sequences, then distinct powers of two."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces as (document, start in it, length, sequence, offset in that)."""
    pieces, sizes, rests = [], sequence_sizes(sum(lengths), capacity), []
    full = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, full, 0))
            full += 1
        if n % capacity:
            rests.append((n % capacity, doc))
    rests.sort(key=lambda x: (-x[0], x[1]))
    open_ = [(0.0, k, 0) for k in range(full, len(sizes))]
    for n, doc in rests:
        start = lengths[doc] - n
        while n:
            cost, k, used = heapq.heappop(open_)
            part = min(n, sizes[k] - used)
            pieces.append((doc, start, part, k, used))
            start, n, used = start + part, n - part, used + part
            if used < sizes[k]:
                heapq.heappush(open_, (cost + LINEAR * part + QUADRATIC * part * part, k, used))
    return pieces


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, tokenizer_path: str | None = None, capacity: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize texts, end each with ``end_id`` and cut them into sequences.

    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``; the driver
    reads it.  Returns one row for each piece: ``id``, ``start`` (ids of the
    document before it), ``length``, ``ids`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Null and empty texts give one
    piece with the end id alone.  Rows with the same id are packed as documents of their own.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, n_held = _worker_words(definition.value), [], 0
        next_sequence = TaskContext.get().partitionId() << 36
        for batch in batches:
            for group in ta.row_groups(batch, "text"):
                ids, starts = words.encode(*ta.text_bytes(group.column("text")))
                held.append((group.column("id"), np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))))
                n_held += int(held[-1][2][-1])
                if n_held >= GROUP_TOKENS:
                    out, used = _pieces(held, capacity, next_sequence)
                    yield out
                    held, n_held, next_sequence = [], 0, next_sequence + used
        if held:
            yield _pieces(held, capacity, next_sequence)[0]

    named = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(pack, f"id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def _pieces(held: list[tuple[pa.Array, np.ndarray, np.ndarray]], capacity: int, next_sequence: int) -> tuple[pa.RecordBatch, int]:
    names = pa.concat_arrays([x[0] for x in held])
    ids = np.concatenate([x[1] for x in held]).astype("<u4")
    lengths = np.concatenate([np.diff(x[2]) for x in held])
    doc, start, length, sequence, offset = np.array(assign(lengths.tolist(), capacity), np.int64).T
    first = (np.cumsum(lengths) - lengths)[doc] + start
    # Pieces in the order of their tokens can share the array of ids.
    order = np.argsort(first)
    doc, start, length, sequence, offset, first = (x[order] for x in (doc, start, length, sequence, offset, first))
    return pa.record_batch({
        "id": names.take(pa.array(doc)),
        "start": pa.array(start),
        "length": pa.array(length),
        "ids": ta.binary_array(ids.view(np.uint8), np.append(first, len(ids)) * 4),
        "doc_tokens": pa.array(lengths[doc]),
        "sequence_id": pa.array(sequence + next_sequence),
        "offset": pa.array(offset),
    }), int(sequence.max()) + 1
