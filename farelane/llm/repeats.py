"""Runs of bytes or words that a corpus holds more than once, found with difference covers.

A run of ``length`` units is repeated if the same units stand elsewhere.  The
search takes three steps, each a shuffle of packed arrays:

1. *Sample.*  A difference cover of period ``v`` picks the positions of a text
   whose offset modulo ``v`` is in the cover.  For any two positions there is a
   shift below ``v`` that brings both onto sampled ones, so two equal runs hold an
   equal shorter run, of ``length - v + 1`` units, at sampled positions of both
   texts.  The short runs are sorted by name (a hash); runs whose name is unique
   are discarded.
2. *Merge.*  Positions within reach of a surviving sample name their whole run.
   The names are sorted and equal neighbours compared, which settles each run.
3. *Cover.*  The units under repeated runs are marked in every text.

Where only earlier texts count, a step before the second one names longer runs at
the surviving samples.  If an earlier text holds such a run, it holds every shorter
one inside and speaks for them, so a copy's inner positions need no names of their own.

Texts are dealt into blocks of about two megabytes by a hash of their id.  Where only
earlier texts count, each block is a range of ids, so the order of blocks tells which text
is earlier and names travel without ids.  All steps read the same shuffle of the texts.  A block sends each name once however
often it holds it, so a passage that stands in a third of all rows adds one entry
a block.  Answers return as one bit for each name sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm import text_arrays as ta

#: Perfect difference covers by period: every distance modulo the period is a difference of two members.
COVERS = {
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

#: Bits of a short run's name within its bucket: one in a thousand matches by chance, which later steps undo.
SHORT_BITS = 32

#: Names that one task sorts at a time.
BUCKET_NAMES = 4_000_000

#: Rows weighed for each block to find the ranges of ids.
WEIGHED_ROWS = 50

#: The steps that send names: short runs, long runs at the samples, and whole runs.
SHORT, LONG, WHOLE = 1, 2, 3

_TO_BUCKETS = "bucket int, block long, step int, names binary, ids binary, owners binary"
_TO_BLOCKS = "block long, step int, bucket int, found binary"


def _units(texts: pa.Table, words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, ta.Words | None]:
    """Bytes, row starts in bytes, unit hashes, row starts in units, and the words if those are the units."""
    data, starts = ta.squeezed_bytes(texts["text"])
    if not words:
        return data, starts, ta.byte_hashes(data), starts, None
    found = ta.find_words(data, starts, ta.NOT_SPACE)
    return data, starts, found.hashes, found.rows, found


def _squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts are shuffled once and read by every step, so they travel compressed."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "text", ta.squeeze_text(batch.column(at)))


def _plain_ids(ids: pa.Array) -> np.ndarray:
    """Ids with null after all others."""
    return ids.fill_null(2**63 - 1).to_numpy(zero_copy_only=False)


def _range_starts(named: DataFrame, rows: int, blocks: int) -> np.ndarray:
    """The first id of every block but the first, where blocks are ranges of ids with about as many bytes each.

    In a large table only some rows are weighed, picked by a hash.  They decide where blocks end, not what is found.
    """
    some = F.pmod(F.xxhash64("id"), F.lit(max(1, rows // (blocks * WEIGHED_ROWS)))) == 0
    size = F.least(F.coalesce(F.octet_length("text"), F.lit(0)), F.lit(ta.GROUP_BYTES)) + 1
    weighed = named.where(some).select("id", size.alias("size")).toArrow()
    ids, sizes = _plain_ids(weighed["id"].combine_chunks()), weighed["size"].to_numpy()
    if not len(ids):
        return ids
    order = np.argsort(ids)
    upto = np.cumsum(sizes[order], dtype=np.int64)
    return np.unique(ids[order][np.searchsorted(upto, upto[-1] * np.arange(1, blocks) / blocks)])


def _squeeze_into(starts: np.ndarray) -> Callable:
    """Like :func:`_squeeze`, with the block whose range holds each id."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _squeeze(batches):
            block = np.searchsorted(starts, _plain_ids(batch.column("id")), side="right")
            yield batch.append_column("block", pa.array(block, pa.int64()))

    return each


def _bucket_of(names: np.ndarray, buckets: int) -> np.ndarray:
    return ((names >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _samples(sums: np.ndarray, rows: np.ndarray, length: int, period: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Sampled positions, and their short runs' names: the bucket in the upper half, a few bits of the hash in the lower."""
    short = length - period + 1
    chosen = np.zeros(period, bool)
    chosen[list(COVERS[period])] = True
    # The cover's pattern, cut at each row's end and begun anew at its start.
    pattern = np.resize(chosen, int(np.diff(rows).max(initial=0)))
    keep = np.zeros(len(sums) - 1, bool)
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= short:
            keep[a : b - short + 1] = pattern[: b - a - short + 1]
    at = np.flatnonzero(keep)
    names = ta.run_hashes(sums, at, at + short)
    return at, (_bucket_of(names, buckets) << np.uint64(32)) | (names & np.uint64(2**SHORT_BITS - 1))


def _sorted_names(names: np.ndarray, ids: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]:
    """Distinct names in order, each input's place among them, counts, and the smallest id of each."""
    order = np.argsort(names)
    ranked = names[order]
    first = np.ones(len(ranked), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    begin = np.flatnonzero(first)
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(first) - 1
    counts = np.diff(np.append(begin, len(names)))
    least = np.minimum.reduceat(ids[order], begin) if ids is not None and len(ids) else ids
    return ranked[begin], place, counts, least


def _parcels(block: int, step: int, buckets: int, of: np.ndarray, names: np.ndarray, ids: np.ndarray | None) -> pa.Table:
    """One row for each bucket that gets names; ``of`` is ascending."""
    edges = np.searchsorted(of, np.arange(buckets + 1))
    used = np.flatnonzero(np.diff(edges))
    tables: list[bytes | None] = [None] * len(used)
    owners = tables.copy()
    if ids is not None:
        # Only the ids of a bucket's own names go there: with many buckets, each gets few of a block's ids.
        for i, b in enumerate(used):
            known, place = np.unique(ids[edges[b] : edges[b + 1]], return_inverse=True)
            tables[i], owners[i] = ta.pack(known.view(np.uint64)), ta.pack_small(place.astype(np.uint32))
    return pa.table({
        "bucket": pa.array(used, pa.int32()),
        "block": pa.array(np.full(len(used), block), pa.int64()),
        "step": pa.array(np.full(len(used), step), pa.int32()),
        "names": pa.array([ta.pack(names[edges[b] : edges[b + 1]]) for b in used], pa.binary()),
        "ids": pa.array(tables, pa.binary()),
        "owners": pa.array(owners, pa.binary()),
    })


def _answers(replies: pa.Table, step: int, of: np.ndarray, buckets: int) -> np.ndarray:
    """The bits that came back, in the order in which the names were sent."""
    found = np.zeros(len(of), bool)
    edges = np.searchsorted(of, np.arange(buckets + 1))
    for row_step, bucket, bits in zip(*(replies[c].to_pylist() for c in ("step", "bucket", "found")), strict=True):
        if row_step == step:
            n = edges[bucket + 1] - edges[bucket]
            found[edges[bucket] : edges[bucket + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n).astype(bool)
    return found


def _shared_names(step: int, earlier: bool) -> Callable[[pa.Table], pa.Table]:
    """For each block's names: whether another block sent them too, or with ``earlier`` sent them with a smaller id (a block's own place, where blocks follow each other)."""

    def settle(parcels: pa.Table) -> pa.Table:
        kind = np.uint32 if step == SHORT else np.uint64
        sent = [ta.unpack(x, kind) for x in parcels["names"].to_pylist()]
        names = np.concatenate(sent)
        if earlier:
            tables = [ta.unpack(x, np.uint64).view(np.int64) for x in parcels["ids"].to_pylist()]
            ids = np.concatenate([t[ta.unpack_small(x, np.uint32)] for t, x in zip(tables, parcels["owners"].to_pylist(), strict=True)])
            _, place, _, least = _sorted_names(names, ids)
            found = least[place] < ids
        else:
            ranked = np.sort(names)
            again = ranked[1:][ranked[1:] == ranked[:-1]]
            place = np.searchsorted(again, names)
            found = np.append(again, kind(0))[place] == names if len(again) else np.zeros(len(names), bool)
            found &= place < len(again)
        edges = np.cumsum([0, *map(len, sent)])
        return pa.table({
            "block": parcels["block"],
            "step": parcels["step"],
            "bucket": parcels["bucket"],
            "found": pa.array([np.packbits(found[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()),
        })

    return settle


def repeated_runs(
    docs: DataFrame,
    id_col: str | Column,
    text_col: str | Column,
    *,
    length: int,
    period: int,
    words: bool,
    earlier_only: bool,
    carry: list[str] | None = None,
) -> DataFrame:
    """Mark what each text shares with others and return what is left of it.

    ``words`` counts in words between white space, else in UTF-8 bytes.  With
    ``earlier_only`` a run counts as repeated if it also starts in a text with a
    smaller id, else if it starts at any other place.  A null id comes after all
    others.  Returns ``id``, ``n_units``, ``removed`` (array of ``start``/``end``
    in units), ``kept`` (binary: bytes left, or words left joined by one space)
    and the columns named in ``carry`` as struct ``row``.
    """
    longer = length + period - 1
    if period > length:
        raise ValueError(f"the cover's period {period} must not exceed the length {length}")
    named = docs.select(
        (docs[id_col] if isinstance(id_col, str) else id_col).cast("long").alias("id"),
        (docs[text_col] if isinstance(text_col, str) else text_col).alias("text"),
        *([F.struct(*[docs[c] for c in carry]).alias("row")] if carry else []),
    )
    size, rows = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    blocks = max(1, -(-size // ta.GROUP_BYTES))
    spread = min(blocks, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    units = size // 6 if words else size
    sampled = max(spread, int(units * len(COVERS[period]) / period) // BUCKET_NAMES + 1)
    merged = max(spread, units // 4 // BUCKET_NAMES + 1)
    parts = "id long, text binary" + (f", row {named.schema['row'].dataType.simpleString()}" if carry else "")
    if earlier_only:
        texts = named.mapInArrow(_squeeze_into(_range_starts(named, rows, blocks)), f"{parts}, block long")
    else:
        texts = named.mapInArrow(_squeeze, parts).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def sample(key: tuple, texts: pa.Table) -> pa.Table:
        _, _, units, rows, _ = _units(texts, words)
        names = ta.distinct(_samples(ta.running_sums(units), rows, length, period, sampled)[1])
        return _parcels(key[0].as_py(), SHORT, sampled, names >> np.uint64(32), names.astype(np.uint32), None)

    def row_ids(texts: pa.Table, rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The id of each position's row."""
        return _plain_ids(texts["id"].combine_chunks())[np.searchsorted(rows, at, side="right") - 1]

    def repeated_samples(sums: np.ndarray, rows: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Sampled positions whose short run is repeated."""
        at, short_names = _samples(sums, rows, length, period, sampled)
        names, place, counts, _ = _sorted_names(short_names, None)
        return at[((counts > 1) | _answers(replies, SHORT, names >> np.uint64(32), sampled))[place]]

    def long_runs(texts: pa.Table, sums: np.ndarray, rows: np.ndarray, samples: np.ndarray) -> tuple:
        """Those samples that may start a repeated long run, the run's distinct names and who holds them."""
        at = samples[samples + longer <= rows[np.searchsorted(rows, samples, side="right")]]
        # A repeated long run holds the next sample of the same residue too, repeated as well.
        again = np.zeros(len(sums) + period, bool)
        again[samples] = True
        at = at[again[at + period]]
        ids = row_ids(texts, rows, at)
        return at, ids, *_sorted_names(ta.run_hashes(sums, at, at + longer), ids)

    def spoken_for(texts: pa.Table, sums: np.ndarray, rows: np.ndarray, at: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Positions whose whole run lies in a long run that an earlier text holds."""
        at, ids, names, place, _, least = long_runs(texts, sums, rows, at)
        found = _answers(replies, LONG, _bucket_of(names, merged), merged)[place] | (least[place] < ids)
        return ta.covered(at[found], longer - length + 1, len(sums) - 1)

    def whole_runs(texts: pa.Table, replies: pa.Table, sums: np.ndarray, rows: np.ndarray) -> tuple:
        """Positions known to be repeated, those that may be, and the names of the latter's runs in the order sent."""
        at = repeated_samples(sums, rows, replies)
        begin = np.maximum(at - period + 1, rows[np.searchsorted(rows, at, side="right") - 1])
        near = ta.covered(begin, at + 1 - begin, len(sums) - 1)
        known = np.zeros(0, np.int64)
        if earlier_only:
            spoken = spoken_for(texts, sums, rows, at, replies)
            near &= ~spoken
            known = np.flatnonzero(spoken)
        at = np.flatnonzero(near)
        at = at[at + length <= rows[np.searchsorted(rows, at, side="right")]]
        ids = row_ids(texts, rows, at) if earlier_only else None
        return known, at, ids, *_sorted_names(ta.run_hashes(sums, at, at + length), ids)

    def parcels_of(block: int, step: int, names: np.ndarray) -> pa.Table:
        """Where only earlier texts count, the block's place among all stands for the ids of its texts."""
        ids = np.full(len(names), block) if earlier_only else None
        return _parcels(block, step, merged, _bucket_of(names, merged), names, ids)

    def name_long(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        _, _, units, rows, _ = _units(texts, words)
        sums = ta.running_sums(units)
        names = long_runs(texts, sums, rows, repeated_samples(sums, rows, replies))[2]
        return parcels_of(key[0].as_py(), LONG, names)

    def name_whole(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        _, _, units, rows, _ = _units(texts, words)
        names = whole_runs(texts, replies, ta.running_sums(units), rows)[3]
        return parcels_of(key[0].as_py(), WHOLE, names)

    def cover(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        data, starts, units, rows, found = _units(texts, words)
        known, at, ids, names, place, counts, least = whole_runs(texts, replies, ta.running_sums(units), rows)
        again = _answers(replies, WHOLE, _bucket_of(names, merged), merged)[place]
        again |= least[place] < ids if earlier_only else counts[place] > 1
        gone = ta.covered(np.concatenate([known, at[again]]), length, len(units))
        first, last, of_row = ta.spans(gone, rows)
        row_start = np.repeat(rows[:-1], np.diff(of_row))
        first, last = first - row_start, last - row_start
        if words:
            kept, ends = _join_words(data, found, ~gone)
        else:
            kept, ends = data[~gone], np.concatenate([[0], np.cumsum(~gone)])[starts]
        out = {
            "id": texts["id"],
            "n_units": pa.array(np.diff(rows), pa.int64()),
            "removed": ta.list_array(pa.StructArray.from_arrays([pa.array(first, pa.int64()), pa.array(last, pa.int64())], ["start", "end"]), of_row),
            "kept": ta.binary_array(kept, ends),
        }
        return pa.table(out | ({"row": texts["row"]} if carry else {}))

    def ask(replies: DataFrame, step: int, name: Callable) -> DataFrame:
        """The earlier replies, and those on the names that ``name`` sends with their help."""
        sent = texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(name, _TO_BUCKETS)
        return replies.union(sent.groupBy("bucket").applyInArrow(_shared_names(step, earlier_only), _TO_BLOCKS))

    sent = texts.groupBy("block").applyInArrow(sample, _TO_BUCKETS)
    replies = sent.groupBy("bucket").applyInArrow(_shared_names(SHORT, False), _TO_BLOCKS)
    if earlier_only:
        replies = ask(replies, LONG, name_long)
    replies = ask(replies, WHOLE, name_whole)
    out = "id long, n_units long, removed array<struct<start: long, end: long>>, kept binary"
    if carry:
        out += f", row {texts.schema['row'].dataType.simpleString()}"
    return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(cover, out)


def _join_words(data: np.ndarray, found: ta.Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each row joined by one space: bytes, and where each row starts."""
    begin, end = found.begin[keep], found.end[keep]
    rows = np.concatenate([[0], np.cumsum(keep)])[found.rows]
    ends = np.cumsum(end - begin + 1)
    if not len(begin):
        return np.zeros(0, np.uint8), np.zeros(len(rows), np.int64)
    take = np.arange(ends[-1]) + np.repeat(begin - np.concatenate([[0], ends[:-1]]), end - begin + 1)
    out = data[np.minimum(take, len(data) - 1)]
    out[ends - 1] = 0x20
    starts = np.concatenate([[0], ends])[rows]
    # A row's last word is followed by no space.
    full = np.flatnonzero(np.diff(rows))
    out = np.delete(out, starts[full + 1] - 1)
    dropped = np.concatenate([[0], np.cumsum(np.diff(rows) > 0)])
    return out, starts - dropped
