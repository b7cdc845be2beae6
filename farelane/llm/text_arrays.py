"""Vectorised helpers over Arrow text columns: bytes, words and hashes of runs.

Tasks handle texts in groups of a few megabytes.  All texts of a group lie in
one byte array; a row's bytes are ``data[starts[i]:starts[i + 1]]``.  Words and
runs are compared by 64-bit hashes: at 10**12 compared runs the expected number
of false matches for one run is below 10**-7.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in groups of about this many bytes.
GROUP_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Every byte but white space (space, tab, line feed to carriage return) belongs to a word.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, lower-case letters and all bytes of characters beyond ASCII belong to a word.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, and where each row starts (one more entry than rows)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def row_groups(batch: pa.RecordBatch, text: str, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``limit`` bytes of text; a longer text stands alone."""
    _, starts = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole 64 bits, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


#: The longest tables of powers that this process has needed.  A worker lives through many tasks and keeps them.
_held_powers = np.ones((2, 1), np.uint64)


def _powers(size: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, for ``size`` units at least."""
    global _held_powers
    if size > _held_powers.shape[1]:
        steps = np.empty((2, 1 << (size - 1).bit_length()), np.uint64)
        steps[0], steps[1], steps[:, 0] = _BASE, pow(_BASE, -1, 2**64), 1
        _held_powers = np.multiply.accumulate(steps, axis=1, out=steps)
    return _held_powers


def running_sums(units: np.ndarray) -> np.ndarray:
    """Sums from which :func:`run_hashes` takes the hash of any run of units."""
    sums = np.empty(len(units) + 1, np.uint64)
    sums[0] = 0
    np.multiply(units, _powers(len(units))[0][: len(units)], out=sums[1:])
    return np.cumsum(sums, out=sums)


def run_hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the units from ``begin`` up to ``end``, for each pair; the same wherever the run stands."""
    out = sums[end]
    out -= sums[begin]
    out *= _powers(len(sums))[1][begin]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """Distinct values in ascending order."""
    ranked = np.sort(values)
    keep = np.ones(len(ranked), bool)
    np.not_equal(ranked[1:], ranked[:-1], out=keep[1:])
    return ranked[keep]


@dataclass
class Words:
    """Words of a group of texts: byte ranges, hashes, and each row's first word (one more entry than rows)."""

    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    rows: np.ndarray


def find_words(data: np.ndarray, starts: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of ``letters`` within each row."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(starts), np.int64))
    inside = letters[data]
    before = np.empty(len(data), bool)
    before[0] = False
    before[1:] = inside[:-1]
    cuts = starts[starts < len(data)]
    before[cuts] = False
    begin = np.flatnonzero(inside & ~before)
    after = np.empty(len(data), bool)
    after[-1] = False
    after[:-1] = inside[1:]
    after[cuts[cuts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    hashes = run_hashes(running_sums(_BYTE_VALUES[data]), begin, end)
    return Words(begin, end, hashes, np.searchsorted(begin, starts))


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return _BYTE_VALUES[data]


def row_ends(rows: np.ndarray) -> np.ndarray:
    """For each unit, the end of its row."""
    return np.repeat(rows[1:], np.diff(rows))


def covered(starts: np.ndarray, lengths: np.ndarray | int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in at least one of the runs."""
    edges = np.bincount(starts, minlength=size + 1).astype(np.int64)
    edges -= np.bincount(starts + lengths, minlength=size + 1)[: size + 1]
    return np.cumsum(edges[:size]) > 0


def spans(mask: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal true runs within rows: starts, ends, and each row's first run (one more entry than rows)."""
    if not len(mask):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(rows), np.int64)
    words = mask.copy()
    before = np.concatenate([[False], words[:-1]])
    before[rows[rows < len(mask)]] = False
    first = np.flatnonzero(words & ~before)
    after = np.concatenate([words[1:], [False]])
    inner = rows[(rows > 0) & (rows <= len(mask))]
    after[inner - 1] = False
    last = np.flatnonzero(words & ~after) + 1
    return first, last, np.searchsorted(first, rows)


def list_array(values: pa.Array, first: np.ndarray) -> pa.Array:
    """A list column whose row i holds ``values[first[i]:first[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)


def binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A binary column whose row i holds ``data[starts[i]:starts[i + 1]]``."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(np.ascontiguousarray(starts, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    ).cast(pa.binary())


def pack(values: np.ndarray) -> bytes:
    """Unsigned integers in few bytes: ascending ones take about the logarithm of their mean distance."""
    return _pack_planes(np.diff(values, prepend=values.dtype.type(0)))


def unpack(packed: bytes, kind: type) -> np.ndarray:
    """What :func:`pack` was given, as integers of the same ``kind``."""
    return np.cumsum(unpack_small(packed, kind), dtype=kind)


def pack_small(values: np.ndarray) -> bytes:
    """Unsigned integers in few bytes where most are small, in any order."""
    return _pack_planes(values)


def _pack_planes(steps: np.ndarray) -> bytes:
    planes = np.ascontiguousarray(steps.view(np.uint8).reshape(-1, steps.itemsize).T)
    return len(steps).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack_small(packed: bytes, kind: type) -> np.ndarray:
    """What :func:`pack_small` was given, as integers of the same ``kind``."""
    size, width = int.from_bytes(packed[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(packed[8:], size * width, codec="zstd"), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def squeeze_text(texts: pa.Array) -> pa.Array:
    """Each text compressed by itself; null as empty."""
    data, starts = text_bytes(texts)
    view = memoryview(data)
    sizes = zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
    return pa.array([(b - a).to_bytes(8, "little") + pa.compress(view[a:b], codec="zstd", asbytes=True) for a, b in sizes], pa.binary())


def squeezed_bytes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`text_bytes`, for texts from :func:`squeeze_text`."""
    packed = texts.to_pylist()
    sizes = [int.from_bytes(x[:8], "little") for x in packed]
    plain = b"".join([pa.decompress(x[8:], n, codec="zstd", asbytes=True) for x, n in zip(packed, sizes, strict=True)])
    return np.frombuffer(plain, np.uint8), np.cumsum([0, *sizes], dtype=np.int64)
