"""Score texts with a probabilistic suffix tree over words.

The tree's states are contexts of any length.  A context stays only if it predicts
the words that follow it better than its own suffix does, judged with each
place left out of the counts (the divergence test).  Contexts that stay are extended by
one word a round, until none passes the test.  A word's probability comes from the
longest state that ends before it, smoothed with those of its suffixes.

Counts live in no single place.  Texts are dealt into blocks.  Each round, a block sends
the distinct phrases behind its open contexts to buckets, one for all phrases with the same
context.  The bucket adds them up, tests the context and sends the counts back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm import text_arrays as ta
from farelane.session import checkpointed, shuffle_partitions

#: Bytes of text in one block, and phrases that one bucket adds up at a time.
BLOCK_BYTES, BUCKET_NAMES = 8_000_000, 1_500_000

#: Blocks that one task handles after each other.
TASK_BLOCKS = 16

#: Occurrences that a context needs, and weight of its suffix's distribution in occurrences.
LEAST_COUNT, SMOOTHING = 4, 5.0

#: Gain in natural logarithms that keeps a context.
LEAST_GAIN = 2.0

_END = np.uint64(0x5851F42D4C957F2D)
_UNKNOWN = np.iinfo(np.int64).max
_TO_BUCKETS = "bucket int, block long, contexts binary, sizes binary, phrases binary, counts binary, odds binary"
_TO_BLOCKS = "block long, depth int, bucket int, counts binary, totals binary, tokens long, words long"


@dataclass
class _Tokens:
    """The words and ends of a block's texts, with an end before the first: each text follows an end."""

    rows: np.ndarray
    sums: np.ndarray

    @property
    def first(self) -> np.ndarray:
        return self.rows[:-1]

    def phrases(self, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct phrases of ``depth`` words and the token at each place, in order of their contexts.

        Returns the phrases' contexts (without words, the phrases themselves), the phrases, and each place's among them.
        """
        names, place = _grouped(ta.run_hashes(self.sums, at + 1 - depth, at + 2))
        if not depth:
            return names, names, place
        contexts = np.empty_like(names)
        contexts[place] = ta.run_hashes(self.sums, at + 1 - depth, at + 1)
        order = np.lexsort((names, contexts))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return contexts[order], names[order], rank[place]


def _tokens(texts: pa.Table) -> _Tokens:
    data, starts = ta.squeezed_bytes(texts["text"])
    found = ta.find_words(ta.LOWER[data], starts, ta.NOT_SPACE)
    words = np.insert(found.hashes, found.rows[1:], _END)
    return _Tokens(found.rows + np.arange(len(found.rows)), ta.running_sums(np.append(_END, words)))


def _grouped(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct names in order, and each input's place among them."""
    order = np.argsort(names)
    ranked = names[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(names), np.int64)
    place[order] = np.cumsum(fresh) - 1
    return ranked[fresh], place


def _runs(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of ascending ones, and how often each stands."""
    begin = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    return ranked[begin], np.diff(np.append(begin, len(ranked)))


def _edges(contexts: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's part of the ascending contexts starts."""
    of = ((contexts >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
    return np.searchsorted(of, np.arange(buckets + 1, dtype=np.uint64))


def _parcels(block: int, buckets: int, contexts: np.ndarray, names: np.ndarray, counts: np.ndarray, odds: np.ndarray) -> pa.Table:
    edges = _edges(contexts, buckets)
    used = np.flatnonzero(np.diff(edges))
    parts = [slice(edges[b], edges[b + 1]) for b in used]
    runs = [_runs(contexts[p]) for p in parts]
    return pa.table({
        "bucket": pa.array(used, pa.int32()),
        "block": pa.array(np.full(len(used), block), pa.int64()),
        "contexts": pa.array([ta.pack(c) for c, _ in runs], pa.binary()),
        "sizes": pa.array([ta.pack_small(n.astype(np.uint32)) for _, n in runs], pa.binary()),
        # Without words before it, a phrase is its own context.
        "phrases": pa.array([None if names is contexts else ta.pack_small(names[p]) for p in parts], pa.binary()),
        "counts": pa.array([ta.pack_small(counts[p].astype(np.uint32)) for p in parts], pa.binary()),
        "odds": pa.array([None if names is contexts else ta.pack_small(odds[p].astype(np.float32)) for p in parts], pa.binary()),
    })


def _judge(depth: int) -> Callable:
    """Add up the phrases of all blocks, and keep the contexts that pass the divergence test."""

    def judge(key: tuple, parcels: pa.Table) -> pa.Table:
        def all_of(column: str, kind: type) -> list[np.ndarray]:
            return [ta.unpack_small(x, kind) for x in parcels[column].to_pylist()]

        own_contexts = [ta.unpack(x, np.uint64) for x in parcels["contexts"].to_pylist()]
        sizes, sent = all_of("sizes", np.uint32), all_of("counts", np.uint32)
        contexts, of_context = _grouped(np.concatenate(own_contexts))
        of_phrase = np.repeat(of_context, np.concatenate(sizes))
        names, place = (contexts, of_context) if not depth else _grouped(np.concatenate(all_of("phrases", np.uint64)))
        own = np.concatenate(sent).astype(np.int64)
        counts = np.bincount(place, own, len(names)).astype(np.int64)[place]
        totals = np.bincount(of_phrase, own, len(contexts)).astype(np.int64)
        words = int(np.count_nonzero(totals))
        if depth:
            odds, n = np.concatenate(all_of("odds", np.float32)).astype(float), totals[of_phrase]
            seen = (own > 0) & (n >= LEAST_COUNT)
            gain = np.zeros(len(own))
            gain[seen] = own[seen] * np.log((counts[seen] - 1 + SMOOTHING * odds[seen]) / (n[seen] - 1 + SMOOTHING) / odds[seen])
            totals[(np.bincount(of_phrase, gain, len(contexts)) < LEAST_GAIN) | (totals < LEAST_COUNT)] = 0
        ends, context_ends = np.cumsum([0, *map(len, sent)]), np.cumsum([0, *map(len, own_contexts)])
        replies = totals[of_context]
        out = pa.table({
            "block": parcels["block"],
            "depth": pa.array(np.full(len(sent), depth), pa.int32()),
            "bucket": parcels["bucket"],
            "counts": pa.array([ta.pack_small(counts[a:b].view(np.uint64)) for a, b in zip(ends, ends[1:], strict=False)], pa.binary()),
            "totals": pa.array([ta.pack_small(replies[a:b].view(np.uint64)) for a, b in zip(context_ends, context_ends[1:], strict=False)], pa.binary()),
            "tokens": pa.array([int(own.sum()), *[0] * (len(sent) - 1)], pa.int64()),
            "words": pa.array([words, *[0] * (len(sent) - 1)], pa.int64()),
        })
        kept = [not depth or bool(replies[a:b].any()) for a, b in zip(context_ends, context_ends[1:], strict=False)]
        return out.filter(pa.array(kept, pa.bool_()))

    return judge


def _answers(replies: pa.Table, depth: int, buckets: int, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each phrase that was sent, how often it and its context stand; no context's count where it did not stay."""
    counts, totals = np.full(len(contexts), _UNKNOWN), np.zeros(len(contexts), np.int64)
    edges = _edges(contexts, buckets)
    of_depth = replies.filter(pa.array(replies["depth"].to_numpy() == depth))
    for bucket, own, whole in zip(*(of_depth[c].to_pylist() for c in ("bucket", "counts", "totals")), strict=True):
        part = slice(edges[bucket], edges[bucket + 1])
        counts[part] = ta.unpack_small(own, np.uint64).view(np.int64)
        totals[part] = np.repeat(ta.unpack_small(whole, np.uint64).view(np.int64), _runs(contexts[part])[1])
    return counts, totals


@dataclass
class _Chances:
    """Each token's count and probabilities: alone, in its longest state, and there with its own place left out."""

    counts: np.ndarray
    alone: np.ndarray
    best: np.ndarray
    left_out: np.ndarray
    #: Places whose context may be extended.
    open: np.ndarray


def _chances(tokens: _Tokens, own: np.ndarray, replies: pa.Table, depths: int, buckets: int, everything: int) -> _Chances:
    """Follow each place's context as far as the first ``depths`` rounds have kept it."""
    at, starts = np.arange(len(own)), np.repeat(tokens.first, np.diff(tokens.rows))
    out, known = _Chances(*[np.zeros(0)] * 4, at), np.full(len(own), _UNKNOWN)
    for depth in range(depths):
        contexts, _, place = tokens.phrases(at, depth)
        n, total = (x[place] for x in _answers(replies, depth, buckets, contexts))
        # How often the phrase that ends at each place stands, as far as is known: never more often than a shorter one.
        known = np.where(known < LEAST_COUNT, 0, _UNKNOWN)
        known[at] = n
        if depth:
            kept = total > 0
            at, n, total = at[kept], n[kept], total[kept]
            out.best[at] = (n + SMOOTHING * out.best[at]) / (total + SMOOTHING)
            less = own[at]
            out.left_out[at] = np.maximum(n - less + SMOOTHING * out.left_out[at], 0) / (total - less + SMOOTHING)
        else:
            out.counts, out.alone = n, (n + 1) / everything
            out.best, out.left_out = out.alone.copy(), (n - own + 1) / everything
        # A longer context must lie in the text, and stand often enough.
        before = np.append(known[-1:], known[:-1])
        at = at[(at - depth >= starts[at]) & (before[at] >= LEAST_COUNT)]
        out.open = at
    return out


def _placed(blocks: DataFrame, tasks: int) -> DataFrame:
    """Write a table with each block's rows in one partition, so that every later round reads them where they lie.

    Adaptive plans do not record how their rows lie, so this one is not adaptive.
    """
    conf = blocks.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return checkpointed(blocks.repartition(tasks, "block"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model of those for which ``train`` holds.

    Tokens are the words between white space (A-Z in lower case) and one end for each text.
    Returns ``id``, ``train``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two base-10 log probabilities: ``base_score``, from
    single-token counts plus one, and ``score``, from the suffix tree.  Null and empty texts
    are an end alone.  A null ``train`` counts as false.  Without training texts both scores are 0.
    Repeated rows count, and are scored, each by itself.
    """
    spark = docs.sparkSession
    named = docs.select(docs[id_col].alias("id"), F.coalesce(train, F.lit(False)).alias("train"), docs[text_col].alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, buckets = max(1, -(-size // BLOCK_BYTES)), size // 6 // BUCKET_NAMES + 1
    buckets = max(buckets, min(blocks, shuffle_partitions(spark)))

    def squeeze(batches):
        for batch in batches:
            yield batch.set_column(2, "text", ta.squeeze_text(batch.column("text")))

    id_type = named.schema["id"].dataType.simpleString()
    texts = named.mapInArrow(squeeze, f"id {id_type}, train boolean, text binary")
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    tasks = max(min(blocks, shuffle_partitions(spark)), blocks // TASK_BLOCKS)
    texts = _placed(texts, tasks)

    def trained(texts: pa.Table, tokens: _Tokens) -> np.ndarray:
        return np.repeat(texts["train"].to_numpy(), np.diff(tokens.rows)).astype(np.int64)

    def send(depth: int, everything: int) -> Callable:
        def sent(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
            if depth and not np.any(replies["depth"].to_numpy() == depth - 1):
                # No context of this block stayed in the last round.
                texts, replies = texts.slice(0, 0), replies.slice(0, 0)
            tokens = _tokens(texts)
            own = trained(texts, tokens)
            found = _chances(tokens, own, replies, depth, buckets, everything)
            contexts, names, place = tokens.phrases(found.open, depth)
            odds = np.ones(len(names))
            if depth:
                learnt = own[found.open] > 0
                odds[place[learnt]] = found.left_out[found.open[learnt]]
            return _parcels(key[0].as_py(), buckets, contexts, names, np.bincount(place, own[found.open], len(names)), odds)

        return sent

    def with_replies(replies: DataFrame, use: Callable, schema: str) -> DataFrame:
        return texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(use, schema)

    replies, n_tokens, everything = spark.createDataFrame([], _TO_BLOCKS), 0, 1
    for depth in count():
        sent = with_replies(replies, send(depth, everything), _TO_BUCKETS)
        found = _placed(sent.groupBy("bucket").applyInArrow(_judge(depth), _TO_BLOCKS), tasks)
        if found.isEmpty():
            break
        replies = replies.union(found) if depth else found
        if not depth:
            n_tokens, n_words = found.agg(F.sum("tokens"), F.sum("words")).first()
            everything = n_tokens + n_words + 1

    def score(key: tuple, texts: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _tokens(texts)
        found = _chances(tokens, trained(texts, tokens), replies, max(1, depth), buckets, everything)
        return pa.table({
            "id": texts["id"],
            "train": texts["train"],
            "n_tokens": np.diff(tokens.rows),
            "n_known": np.add.reduceat((found.counts > 0).astype(np.int64), tokens.first),
            "train_tokens": np.full(len(tokens.first), n_tokens),
            "base_score": np.add.reduceat(np.log10(found.alone), tokens.first),
            "score": np.add.reduceat(np.log10(found.best), tokens.first),
        })

    scores = f"id {id_type}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return with_replies(replies, score, scores)
