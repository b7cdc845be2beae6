"""Group near-duplicate embedding vectors with learned binary codes.

Iterative quantisation turns the vectors of a sample until their signs are balanced and lose
little; the signs of every turned vector are its code.  Tables keyed by a few bits of the code
bring vectors together, and those whose whole codes differ in few bits are compared by cosine.

The number of tables and the allowed difference are measured, not set: vectors at just the
wanted similarity are made from the sample, and tables are added until nearly all of these pairs
meet.  More rows get longer keys and more tables, so that the rows with one key stay few.

Codes take a sixteenth of a 64-number vector's room.  Only vectors with a similar code are moved
whole.  Equal vectors are one to begin with, and a key that many rows share is split into blocks
which are compared two at a time.  No pairs leave a task: only each vector's number of links
and one link that connects it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.llm.whitening import usable_vectors
from farelane.session import checkpointed

#: Vectors from which the codes are learned, and steps of learning.
SAMPLED, LEARNING_STEPS = 5_000, 30

#: Bits of a code, in two whole numbers.
BITS = 128

#: Share of pairs at just the wanted similarity that share a key, and whose codes are close enough.
MEETING, CLOSE = 0.99, 0.999

#: How many times as many bits may part such pairs as random directions through the origin would.
MOST_PARTED = 1.25

#: Rows that share a key on average, at most, and rows compared with the others at a time.
KEY_ROWS, STRIP = 2048, 256

#: Rows, and numbers in their vectors, in one block of a common key.
BLOCK_ROWS, BLOCK_NUMBERS = 8192, 2**22


@dataclass
class BinaryIndex:
    """Turned directions whose signs are the code, the bits that each table's key takes, and the most bits that may differ."""

    mean: np.ndarray
    directions: np.ndarray
    tables: np.ndarray
    most_different: int

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Two 64-bit numbers for each row of unit vectors."""
        return np.packbits((unit - self.mean) @ self.directions > 0, axis=1).view(np.uint64)

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """Each row's key in every table, one table a row."""
        return _keys(codes, self.tables)


def _keys(codes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(codes).view(np.uint8), axis=1)
    powers = 1 << np.arange(tables.shape[1], dtype=np.int64)
    return np.array([bits[:, t].astype(np.int64) @ powers for t in tables]).reshape(len(tables), len(codes))


def _different(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def learned_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A rotation after which the signs of the sample's vectors keep as much of them as possible."""
    turn, _ = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))
    for _ in range(LEARNING_STEPS):
        signs = np.where(centred @ turn > 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(centred.T @ signs)
        turn = u @ v
    return turn


def _pairs_at(similarity: float, sample: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each unit vector another one at just this cosine."""
    across = rng.normal(size=sample.shape)
    across -= (across * sample).sum(axis=1, keepdims=True) * sample
    across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-300)
    return similarity * sample + math.sqrt(1 - similarity**2) * across


def fit_index(sample: np.ndarray, n_rows: int, similarity: float) -> BinaryIndex:
    """Learn codes from unit vectors, and set up tables for ``n_rows`` of them."""
    rng = np.random.default_rng(13)
    other = _pairs_at(similarity, sample, rng)
    # Codes are balanced around the mean.  If the sample clings to it, that parts near vectors, and codes go by the origin.
    for mean in (sample.mean(axis=0), np.zeros(sample.shape[1])):
        turns = [learned_rotation(sample - mean, rng) for _ in range(-(-BITS // sample.shape[1]))]
        index = BinaryIndex(mean, np.hstack(turns)[:, :BITS], np.zeros((1, 0), np.int64), BITS)
        a, b = index.codes(sample), index.codes(other)
        different = _different(a, b).sum(axis=1, dtype=int)
        if different.mean() <= MOST_PARTED * BITS * math.acos(similarity) / math.pi:
            break
    index.most_different = int(np.quantile(different, CLOSE, method="higher"))
    bits = max(0, math.ceil(math.log2(max(1, n_rows) / KEY_ROWS)))
    if bits:
        tables, apart, order = [], np.ones(len(sample), bool), np.zeros(0, np.int64)
        while apart.mean() > 1 - MEETING:
            if len(order) < bits:
                order = rng.permutation(BITS)
            tables.append(order[:bits])
            order = order[bits:]
            apart &= _keys(a, tables[-1][None])[0] != _keys(b, tables[-1][None])[0]
        index.tables = np.array(tables)
    return index


def _unit(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # Scaled first, so that squares of very large or small numbers stay finite.
    x = x / np.maximum(np.abs(x).max(axis=1, keepdims=True, initial=0), 1e-300)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def _strips(key: dict, group: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Rows against rows, each pair of the group's two blocks once (``group`` in order of ``block``)."""
    n, same = group.num_rows, key["low"] == key["high"]
    first = n if same else int((group["block"].to_numpy() == key["low"]).sum())
    for a in range(0, first, STRIP):
        b = min(a + STRIP, first)
        others = slice(a, n) if same else slice(first, n)
        yield slice(a, b), others, np.arange(others.start, n) > np.arange(a, b)[:, None] if same else np.ones((b - a, n - first), bool)


def _key_of(key: tuple) -> dict:
    return dict(zip(("place", "key", "low", "high"), (k.as_py() for k in key), strict=True))


def _codes_of(group: pa.Table) -> np.ndarray:
    return np.column_stack([group[c].to_numpy() for c in ("code_a", "code_b")]).view(np.uint64)


def _linked(unit: np.ndarray, keys: np.ndarray, place: int, key: dict, group: pa.Table, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Each row's number of links, copies counted, and the first row that links connect it to."""
    copies, links, root = group["copies"].to_numpy(), np.zeros(len(unit), np.int64), np.arange(len(unit))
    for rows, others, wanted in _strips(key, group):
        i, j = np.nonzero(wanted & (unit[rows] @ unit[others].T >= similarity))
        i, j = i + rows.start, j + others.start
        # A pair counts in the first table where its keys are equal.
        fresh = ~(keys[:place, i] == keys[:place, j]).any(axis=0)
        i, j = i[fresh], j[fresh]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        for row, partners in zip(*_runs(i, j), strict=True):
            met = root[partners]
            if (met != root[row]).any():
                met = np.append(met, root[row])
                root[np.isin(root, met)] = met.min()
    return links, root


def _runs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The distinct values of ascending ``i``, each with its part of ``j``."""
    rows, begin = np.unique(i, return_index=True)
    return rows, np.split(j, begin[1:]) if len(rows) else []


def _met(distinct: DataFrame, index: BinaryIndex) -> DataFrame:
    """Every vector once for each table and for each pair of blocks that it takes part in."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = index.keys(_codes_of(pa.Table.from_batches([batch])))
            for place, of_table in enumerate(keys):
                added = [pa.array(np.full(batch.num_rows, place, np.int32)), pa.array(of_table)]
                yield pa.record_batch([*added, *batch.columns], names=["place", "key", *batch.schema.names])

    block_rows = max(1, min(BLOCK_ROWS, BLOCK_NUMBERS // len(index.mean)))
    placed = distinct.mapInArrow(each, "place int, key long, content long, copies long, code_a long, code_b long")
    sizes = placed.groupBy("place", "key").agg(F.count("*").alias("n")).where("n > 1")
    placed = placed.join(sizes.select("place", "key", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), ["place", "key"])
    placed = placed.withColumn("block", F.pmod(F.xxhash64("content"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    return placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")


def near_duplicate_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *, similarity: float = 0.9) -> DataFrame:
    """Return ``id``, ``n_links`` and ``component_id`` for every row.

    Vectors link if their cosine, in double precision, is at least ``similarity``.  ``n_links``
    counts the other rows that a row links to, copies too; ``component_id`` is the smallest id that
    links lead to.  No link is wrong.  About one in a hundred is missed of those with just the wanted
    similarity, and hardly any between closer vectors.

    A vector that is null, empty, all zero, of another width than most, or that holds null or
    non-finite numbers links with nothing, nor does any vector in a table without another.
    """
    vector = df[vector_col]
    listed = df.select(df[id_col].alias("id"), F.xxhash64(vector).alias("content"), vector.alias("vector"))
    usable = usable_vectors(listed, "content", "vector").where(F.exists("vector", lambda v: v != 0)).withColumnRenamed("id", "content")
    n_rows = usable.count()
    alone = listed.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if n_rows < 2:
        return alone
    one_in = -(-n_rows // SAMPLED)
    sample = usable.orderBy("content").limit(1).union(usable.where(F.pmod(F.xxhash64("content"), F.lit(one_in)) == 0))
    sample = sample.dropDuplicates(["content"]).limit(2 * SAMPLED).orderBy("content")
    index = fit_index(_unit(sample.select("vector").toArrow()["vector"]), n_rows, similarity)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = index.codes(_unit(batch.column("vector"))).view(np.int64)
            yield pa.record_batch({"content": batch.column("content"), "code_a": pa.array(codes[:, 0].copy()), "code_b": pa.array(codes[:, 1].copy())})

    distinct = checkpointed(
        usable.mapInArrow(coded, "content long, code_a long, code_b long")
        .groupBy("content").agg(F.count("*").alias("copies"), F.first("code_a").alias("code_a"), F.first("code_b").alias("code_b"))
    )

    def with_similar_codes(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        codes, found = _codes_of(group), np.zeros(group.num_rows, bool)
        for rows, others, wanted in _strips(_key_of(key), group):
            apart = sum(_different(codes[rows, w][:, None], codes[others, w]) for w in (0, 1))
            close = wanted & (apart <= index.most_different)
            found[rows] |= close.any(axis=1)
            found[others] |= close.any(axis=0)
        return group.filter(pa.array(found))

    def links(key: tuple, group: pa.Table) -> pa.Table:
        group, of = group.sort_by("block"), _key_of(key)
        count, root = _linked(_unit(group["vector"]), index.keys(_codes_of(group)), of["place"], of, group, similarity)
        content = group["content"].to_numpy()
        return pa.table({"content": content, "links": count, "root": content[root]}).filter(pa.array(count > 0))

    together = ["place", "key", "low", "high"]
    met = _met(distinct, index)
    close = checkpointed(met.groupBy(*together).applyInArrow(with_similar_codes, met.schema))
    whole = usable.join(close.select("content").distinct(), "content", "left_semi").groupBy("content").agg(F.first("vector").alias("vector"))
    found = checkpointed(
        close.join(whole, "content").groupBy(*together).applyInArrow(links, "content long, links long, root long")
    )
    component = connected_components(found, "content", "root")
    least = listed.join(distinct.select("content", "copies"), "content").groupBy("content").agg(F.min("id").alias("least_id"), F.first("copies").alias("copies"))
    least = least.join(component.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    smallest = least.groupBy("component").agg(F.min("least_id").alias("component_id"))
    known = least.join(smallest, "component").join(found.groupBy("content").agg(F.sum("links").alias("links")), "content", "left")
    known = known.select("content", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return listed.select("id", "content").join(known, "content", "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
