"""Group near-duplicate texts with order min-hashing and banded alignment.

Each text is a set of runs of ``run`` words, the same run labelled by how often it has
occurred before.  One sketch takes the labelled runs with the smallest hashes and
keeps them in text order, so texts share sketches if they hold the same runs in the
same order.  Texts that share a sketch are candidates.

Equal texts are one text to begin with.  Within a bucket every text meets three
others: the one whose buckets are the fullest, mostly the original of its copies, and the
first and last in an order drawn anew for each sketch.  The likeliest pair of each text is
compared first and the links are joined into classes; of the other pairs only those between
classes are compared.  So a large group of copies has about one link a text, and few links
between classes are left to find.

These are found exactly.  With the runs of all texts in one order, two texts that link share
one of the first runs of each; rare runs come first, so few others share them.  All
texts that share such a run and are not in one class yet are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm import text_arrays as ta
from farelane.llm.components import connected_components
from farelane.session import checkpointed, shuffle_partitions

#: Sketches of a text, and runs in each: two texts with similarity 0.8 share none once in 100,000 times.
SKETCHES, RUNS = 20, 3

#: Runs are counted by their first 40 bits, which take half the space.  Those that share them count together.
COUNTED_SHIFT = np.uint64(24)

#: The most common runs to know.  They set the order of runs alone.
COMMON_RUNS = 400_000

#: Texts whose ids are sent to every task that looks for their words, at most (some 16 bytes each).
BROADCAST_TEXTS = 1_000_000

#: Runs that leave a task, or meet in one, at a time.
PARCEL_RUNS = 500_000

#: Texts with one rare run that one task pairs with the others.
BLOCK = 500

#: More than the rounding error of a bound on shared runs.
ROUNDING = 1e-6

_ORDERS = np.random.default_rng(11).integers(0, 2**63, (SKETCHES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _labelled(runs: np.ndarray) -> np.ndarray:
    """Hashes of runs with the number of equal ones before each."""
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    first = np.ones(len(runs), bool)
    first[1:] = ranked[1:] != ranked[:-1]
    begin = np.flatnonzero(first)
    label = np.empty(len(runs), np.uint64)
    label[order] = np.arange(len(runs)) - np.repeat(begin, np.diff(np.append(begin, len(runs))))
    return ta.mix(runs + label * np.uint64(0x9E3779B97F4A7C15))


def sketch(runs: np.ndarray) -> np.ndarray:
    """The order min-hash sketches of one text's labelled runs."""
    if not len(runs):
        return np.zeros(0, np.int64)
    ranks = runs * _ORDERS
    least = np.sort(np.argpartition(ranks, RUNS - 1, axis=1)[:, :RUNS], axis=1) if len(runs) > RUNS else np.tile(np.arange(len(runs)), (SKETCHES, 1))
    out = np.zeros(SKETCHES, np.uint64)
    for k in range(least.shape[1]):
        out = ta.mix(out * np.uint64(31) + runs[least[:, k]])
    return out.view(np.int64)


def run_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared labelled runs of two texts as a share of all."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / max(1, len(a) + len(b) - shared)


def edits_within(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Word edits between two texts if at most ``most``, by furthest reach on each diagonal of a band."""
    if abs(len(a) - len(b)) > most:
        return None
    breaks: dict[int, np.ndarray] = {}

    def slide(i: int, k: int) -> int:
        """From a[i] and b[i + k] on, the first place that differs."""
        if k not in breaks:
            low, high = max(0, -k), min(len(a), len(b) - k)
            breaks[k] = np.append(np.flatnonzero(a[low:high] != b[low + k : high + k]) + low, high)
        at = breaks[k]
        return int(at[min(np.searchsorted(at, i), len(at) - 1)])

    reach = {0: slide(0, 0)}
    for edits in range(most + 1):
        if reach.get(len(b) - len(a), -1) >= len(a):
            return edits
        grown = {}
        for k in range(-edits - 1, edits + 2):
            if -len(a) <= k <= len(b):
                i = max(reach.get(k, -2) + 1, reach.get(k - 1, -2), reach.get(k + 1, -2) + 1)
                if i >= max(0, -k):
                    grown[k] = slide(min(i, len(a), len(b) - k), k)
        reach = grown
    return None


@dataclass
class _Runs:
    """The words of some texts, and sums for the hashes of their runs."""

    ids: pa.Array
    words: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    @property
    def content(self) -> np.ndarray:
        """A hash of each text's words."""
        return ta.run_hashes(self.sums, self.rows[:-1], self.rows[1:]).view(np.int64)

    def labelled(self, run: int) -> Iterator[np.ndarray]:
        """Each text's labelled runs."""
        for a, b in zip(self.rows[:-1].tolist(), self.rows[1:].tolist(), strict=True):
            at = np.arange(a, b - run + 1)
            yield _labelled(ta.run_hashes(self.sums, at, at + run))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Runs]:
    for batch in batches:
        for group in ta.row_groups(batch, "text"):
            data, starts = ta.text_bytes(group.column("text"))
            found = ta.find_words(ta.LOWER[data], starts, ta.ALPHANUMERIC)
            yield _Runs(group.column("id"), found.hashes, found.rows, ta.running_sums(found.hashes))


def _sketches(run: int):
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in _texts(batches):
            runs = list(texts.labelled(run))
            yield pa.record_batch({
                "id": texts.ids,
                "content": pa.array(texts.content, mask=np.diff(texts.rows) == 0),
                "size": pa.array([len(r) for r in runs], pa.int32()),
                "sketches": pa.array([sketch(r) for r in runs], pa.list_(pa.int64())),
            })

    return each


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's words as 32-bit hashes."""
    for texts in _texts(batches):
        words = texts.words.astype(np.uint32)
        yield pa.record_batch({
            "id": texts.ids,
            "content": pa.array(texts.content),
            "words": ta.binary_array(words.view(np.uint8), texts.rows * 4),
        })


def _bucket_parts(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, list[slice]]:
    """The buckets that ascending runs fall into, and each one's part of them."""
    edges = np.searchsorted(((runs >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(edges))
    return used, [slice(edges[b], edges[b + 1]) for b in used]


def _all_runs(run: int, buckets: int):
    """The first bits of every labelled run of every text, in order within each bucket."""

    def parcels(held: list[np.ndarray]) -> pa.RecordBatch:
        runs = np.sort(np.concatenate(held))
        used, parts = _bucket_parts(runs, buckets)
        return pa.record_batch({"bucket": pa.array(used, pa.int32()), "runs": pa.array([ta.pack(runs[p] >> COUNTED_SHIFT) for p in parts], pa.binary())})

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for texts in _texts(batches):
            for runs in texts.labelled(run):
                held.append(runs)
                n_held += len(runs)
            if n_held > PARCEL_RUNS:
                yield parcels(held)
                held, n_held = [], 0
        if n_held:
            yield parcels(held)

    return each


def _counted(key: tuple, parcels: pa.Table) -> pa.Table:
    """The bucket's runs that occur more than twice."""
    runs = np.concatenate([ta.unpack(x, np.uint64) for x in parcels["runs"].to_pylist()])
    runs.sort()
    often = ta.distinct(runs[2:][runs[2:] == runs[:-2]])
    n = np.searchsorted(runs, often, side="right") - np.searchsorted(runs, often)
    return pa.table({"run": often.view(np.int64), "n": n})


def _first_runs(run: int, similarity: float, common: np.ndarray, counts: np.ndarray, buckets: int):
    """The runs of each text that stand first by count and hash, one of which any text that links to it has among its own.

    They leave in parcels: for each bucket of runs the runs in order, and for each of them its text and its place there.
    """

    def first(runs: np.ndarray) -> np.ndarray:
        if len(common):
            counted = (runs.view(np.uint64) >> COUNTED_SHIFT).view(np.int64)
            near = np.minimum(np.searchsorted(common, counted), len(common) - 1)
            order = np.lexsort((runs, np.where(common[near] == counted, counts[near], 0)))
        else:
            order = np.argsort(runs)
        return runs[order[: math.floor((1 - similarity) * len(runs) + ROUNDING) + 1]]

    def parcels(runs: np.ndarray, content: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((content, runs))
        runs, content, place = runs[order], content[order], place[order]
        used, parts = _bucket_parts(runs, buckets)
        return pa.record_batch({
            "bucket": pa.array(used, pa.int32()),
            "runs": pa.array([ta.pack(runs[p]) for p in parts], pa.binary()),
            "texts": pa.array([content[p].tobytes() for p in parts], pa.binary()),
            "places": pa.array([ta.pack_small(place[p]) for p in parts], pa.binary()),
        })

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for texts in _texts(batches):
            firsts = [first(r.view(np.int64)).view(np.uint64) for r in texts.labelled(run)]
            sizes = list(map(len, firsts))
            place = np.concatenate([np.arange(n, dtype=np.uint32) for n in sizes])
            held.append((np.concatenate(firsts), np.repeat(texts.content, sizes), place))
            n_held += len(place)
            if n_held > PARCEL_RUNS:
                yield parcels(*map(np.concatenate, zip(*held, strict=True)))
                held, n_held = [], 0
        if n_held:
            yield parcels(*map(np.concatenate, zip(*held, strict=True)))

    return each


def _shared_runs(key: tuple, parcels: pa.Table) -> pa.Table:
    """The bucket's runs that stand in different texts, once for each of these."""
    runs = np.concatenate([ta.unpack(x, np.uint64) for x in parcels["runs"].to_pylist()])
    content = np.concatenate([np.frombuffer(x, np.int64) for x in parcels["texts"].to_pylist()])
    place = np.concatenate([ta.unpack_small(x, np.uint32) for x in parcels["places"].to_pylist()])
    order = np.lexsort((content, runs))
    runs, content, place = runs[order], content[order], place[order]
    same_run = runs[1:] == runs[:-1]
    # Equal texts count once.
    fresh = np.append(True, ~(same_run & (content[1:] == content[:-1])))
    runs, content, place = runs[fresh], content[fresh], place[fresh]
    same_run = runs[1:] == runs[:-1]
    shared = np.append(False, same_run) | np.append(same_run, False)
    return pa.table({"run": runs[shared].view(np.int64), "content": content[shared], "place": place[shared].astype(np.int32)})


def _verified(run: int, similarity: float):
    def runs_of(words: np.ndarray) -> np.ndarray:
        at = np.arange(max(0, len(words) - run + 1))
        return _labelled(ta.run_hashes(ta.running_sums(words.astype(np.uint64) * np.uint64(2) + np.uint64(1)), at, at + run))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("a_words"), batch.column("b_words"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint32) for x in (a, b))
                alike = min(len(a), len(b)) >= similarity * max(len(a), len(b)) and run_similarity(runs_of(a), runs_of(b)) >= similarity
                keep.append(alike and edits_within(a, b, int((1 - similarity) * max(len(a), len(b)))) is not None)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return each


def _members(links: DataFrame) -> DataFrame:
    """``content`` and ``component`` of every text with a link."""
    found = connected_components(links)
    return found.union(found.select("component", "component")).distinct().withColumnRenamed("node", "content")


def _likely_pairs(distinct: DataFrame) -> DataFrame:
    """Each text with three others of every bucket that it is in; ``likeliest`` marks the one with the fullest buckets."""
    buckets = distinct.select("content", F.posexplode("sketches").alias("k", "sketch"))
    shared = buckets.groupBy("k", "sketch").agg(F.count("*").alias("n")).where("n > 1")
    buckets = checkpointed(buckets.join(shared, ["k", "sketch"]))
    fullness = buckets.groupBy("content").agg(F.sum("n").alias("fullness"))
    turn = F.struct(F.xxhash64("content", "k").alias("turn"), F.col("content").alias("content"))
    ends = buckets.join(fullness, "content").groupBy("k", "sketch").agg(
        F.min(turn)["content"].alias("first"),
        F.max(turn)["content"].alias("last"),
        F.max(F.struct("fullness", "content")).alias("centre"),
    )
    # A text is in one bucket of each sketch at most, so its list is short.
    met = buckets.join(ends, ["k", "sketch"]).groupBy("content").agg(
        F.max("centre")["content"].alias("fullest"),
        F.array_distinct(F.flatten(F.collect_list(F.array("first", "last", "centre.content")))).alias("ends"),
    )
    return (
        met.select("content", "fullest", F.explode("ends").alias("end"))
        .where("content <> end")
        .groupBy(F.least("content", "end").alias("a"), F.greatest("content", "end").alias("b"))
        .agg(F.max(F.col("end") == F.col("fullest")).alias("likeliest"))
    )


def _between_classes(pairs: DataFrame, named: DataFrame) -> DataFrame:
    """The pairs whose texts are in different components."""
    a, b = (named.select(F.col("content").alias(end), F.col("component").alias(f"{end}_component")) for end in ("a", "b"))
    return pairs.join(a, "a").join(b, "b").where("a_component <> b_component").select("a", "b")


def _common_runs(texts: DataFrame, run: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The most common runs of all texts, in order, and how many texts hold each."""
    counts = texts.mapInArrow(_all_runs(run, buckets), "bucket int, runs binary").groupBy("bucket").applyInArrow(_counted, "run long, n long")
    table = counts.orderBy(F.desc("n"), "run").limit(COMMON_RUNS).toArrow()
    common, n = table.column("run").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(common)
    return common[order], n[order]


def _pairs_between_classes(texts: DataFrame, named: DataFrame, run: int, similarity: float) -> DataFrame:
    """All pairs of texts in different components that may share enough runs to link."""
    n_runs = named.agg(F.sum((1 - similarity) * F.col("size") + 1)).first()[0] or 0
    buckets = max(shuffle_partitions(texts.sparkSession), int(n_runs) // PARCEL_RUNS + 1)
    sent = texts.mapInArrow(_first_runs(run, similarity, *_common_runs(texts, run, buckets), buckets), "bucket int, runs binary, texts binary, places binary")
    shared = sent.groupBy("bucket").applyInArrow(_shared_runs, "run long, content long, place int")
    placed = checkpointed(shared.join(named.select("content", "component", "size"), "content"))
    open_runs = placed.groupBy("run").agg(F.count("*").alias("n"), F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = checkpointed(placed.join(open_runs.select("run", blocks.alias("blocks")), "run").withColumn("left", F.col("size") - F.col("place")))
    a = placed.withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int")).alias("a")
    b = placed.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("b")
    # No more runs can be shared than stand from the first shared one on.
    enough = F.least("a.left", "b.left") * (1 + similarity) >= similarity * (F.col("a.size") + F.col("b.size")) - ROUNDING
    met = (F.col("a.run") == F.col("b.run")) & (F.col("a.block") == F.col("b.block"))
    apart = (F.col("a.content") < F.col("b.content")) & (F.col("a.component") != F.col("b.component"))
    return a.join(b, met & apart & enough).select(F.col("a.content").alias("a"), F.col("b.content").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, run: int = 5, similarity: float = 0.8) -> DataFrame:
    """Return ``id`` and ``class_id``, the smallest id in the text's class, for every row.

    Two texts link if they share at least ``similarity`` of their ``run``-word runs and
    one becomes the other by editing at most the remaining share of words.
    Words are runs of digits, letters (A-Z in lower case) and characters beyond ASCII.
    Texts with equal words always link; shorter ones than ``run`` words link only so.
    A text without words stands alone, as does a row without an id (its class is null).
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), docs[text_col].alias("text"))
    listed = checkpointed(texts.mapInArrow(_sketches(run), "id long, content long, size int, sketches array<long>"))
    distinct = listed.where("content is not null").groupBy("content").agg(
        F.min("id").alias("least_id"), F.first("size").alias("size"), F.first("sketches").alias("sketches")
    )

    def words_of(pairs: DataFrame) -> DataFrame:
        # Only texts in some pair are read again, once for each content.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
        ids = checkpointed(distinct.select("content", F.col("least_id").alias("id")).join(wanted, "content"))
        chosen = texts
        if ids.count() <= BROADCAST_TEXTS:
            # Else the words of all texts are shuffled to find these.
            ids = F.broadcast(ids)
            chosen = texts.join(F.broadcast(ids.select("id").distinct()), "id", "left_semi")
        words = chosen.mapInArrow(_words, "id long, content long, words binary").join(ids, ["id", "content"])
        return checkpointed(words.groupBy("content").agg(F.first("words").alias("words")))

    def linked(pairs: DataFrame, words: DataFrame) -> DataFrame:
        both = pairs.join(words.toDF("a", "a_words"), "a").join(words.toDF("b", "b_words"), "b")
        return checkpointed(both.mapInArrow(_verified(run, similarity), "a long, b long"))

    def with_component(links: DataFrame) -> DataFrame:
        named = distinct.select("content", "least_id", "size").join(_members(links), "content", "left")
        return named.withColumn("component", F.coalesce("component", "content"))

    pairs = checkpointed(_likely_pairs(distinct))
    words = words_of(pairs)
    links = linked(pairs.where("likeliest"), words)
    named = checkpointed(with_component(links))
    more = linked(_between_classes(pairs.where("not likeliest"), named), words)
    if not more.isEmpty():
        links = links.union(more)
        named = checkpointed(with_component(links))
    pairs = checkpointed(_pairs_between_classes(texts, named, run, similarity))
    if not pairs.isEmpty():
        named = with_component(links.union(linked(pairs, words_of(pairs))))
    least = named.groupBy("component").agg(F.min("least_id").alias("class_id"))
    return (
        listed.select("id", "content")
        .join(named.join(least, "component").select("content", "class_id"), "content", "left")
        .select("id", F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"))
    )
