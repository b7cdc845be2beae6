"""Group spelling variants: words of a corpus that one inserted, deleted or replaced letter turns into each other.

Neighbours are found by walking a trie with joins.  A frontier row is a word, the position
reached in it, a trie node, and whether the edit is spent; each level joins the frontier
with the edges that leave its nodes.  A row that reaches the end of a word with its
edit spent is a pair of neighbours.

Near the root every word would fan out into most of the trie.  So words enter half-way down:
one edit leaves either the first or the second half of a word alone, and a second trie, of
reversed words, serves those whose first half changes.  Only the shorter word of a pair, or the
smaller one of equal length, looks for the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.session import checkpointed, scratch_path

#: Letters A-Z, a-z and those of Western European languages beyond ASCII.
WORD = "[A-Za-z\\u00C0-\\u00FF]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Marks the end of a word in the trie; no word holds it.
END = "$"

#: Nodes lie one letter apart down to this depth, and ever further apart below, so that long words need few levels.
SINGLE_STEPS = 24


def word_counts(docs: DataFrame, text_col: str = "text", *, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n``: words of at least ``min_length`` letters that occur ``min_count`` times or more in all texts.

    A-Z become lower case; other letters stay.  Null and empty texts have no words, and repeated rows count again.
    """
    # A maximal run that is long enough is all that this matches: within a shorter one no start leads to a match.
    words = docs.select(F.explode(F.regexp_extract_all(docs[text_col], F.lit(f"({WORD}{{{min_length},}})"), F.lit(1))).alias("word"))
    ascii_only = F.octet_length("word") == F.char_length("word")
    lowered = F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", UPPER, LOWER))
    return words.groupBy(lowered.alias("word")).agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _depths(longest: int) -> list[int]:
    """Depths of the trie's nodes, from the root to below the end of the longest word."""
    depths = list(range(SINGLE_STEPS + 1))
    while depths[-1] <= longest:
        depths.append(depths[-1] * 3 // 2)
    return depths


def _node(backward: str, prefix: Column) -> Column:
    return F.xxhash64(backward, prefix)


def _trie(words: DataFrame, depths: list[int]) -> DataFrame:
    """One row for each node: its parent, the letters between them, and how many words lie below.

    A node with one word below is that word's whole ending (``target``); nodes under it are never reached.
    """
    steps = F.array(*[F.struct(F.lit(a).alias("above"), F.lit(b).alias("depth")) for a, b in zip(depths, depths[1:], strict=False)])
    # No word enters above half the length of a word that is one letter shorter than itself.
    entry = F.floor((F.char_length("word") - 1) / 2)
    reached = F.filter(steps, lambda s: (s["depth"] > entry) & (s["above"] <= F.char_length("word")))
    placed = words.select("backward", "word", F.explode(reached).alias("s")).select("backward", "word", "s.above", "s.depth")
    # The end mark makes a word a node of its own below its last letter.
    marked = placed.withColumn("marked", F.concat("word", F.lit(END)))
    prefix = F.substring("marked", F.lit(1), F.col("depth"))
    nodes = marked.groupBy("above", "depth", "backward", _node("backward", prefix).alias("node")).agg(
        F.count("*").alias("below"), F.min("word").alias("word")
    )
    tail = F.concat(F.col("word"), F.lit(END))
    single = F.col("below") == 1
    return nodes.select(
        F.col("above").alias("level"),
        _node("backward", F.substring("word", F.lit(1), F.col("above"))).alias("parent"),
        F.when(single, F.substring(tail, F.col("above") + 1, F.char_length(tail))).otherwise(
            F.substring(tail, F.col("above") + 1, F.col("depth") - F.col("above"))
        ).alias("label"),
        F.when(~single, F.col("node")).alias("child"),
        F.when(single, F.col("word")).alias("target"),
    )


def _step(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Follow every edge that the rest of the word allows: as it stands, or with one letter replaced or put in."""
    met = frontier.join(edges, F.col("node") == F.col("parent"))
    rest, size = F.col("rest"), F.char_length("label")

    def moved(taken: Column, edits: int) -> Column:
        return F.struct(F.substring(rest, taken + 1, F.char_length(rest)).alias("rest"), F.lit(edits).alias("edits"))

    same = rest.startswith(F.col("label"))
    long_enough = F.char_length(rest) >= size
    head, shorter = F.substring(rest, F.lit(1), size), F.substring(rest, F.lit(1), size - 1)
    unspent = F.col("edits") == 0
    replaced = unspent & long_enough & (head < F.col("label")) & (F.levenshtein(head, F.col("label"), 1) == 1)
    put_in = unspent & (F.char_length(rest) >= size - 1) & (F.levenshtein(shorter, F.col("label"), 1) == 1)
    moves = F.array_compact(F.array(
        F.when(same, F.struct(F.substring(rest, size + 1, F.char_length(rest)).alias("rest"), F.col("edits").alias("edits"))),
        F.when(replaced, moved(size, 1)),
        F.when(put_in, moved(size - 1, 1)),
    ))
    out = met.select("backward", "word", "child", "target", F.explode(moves).alias("m"))
    out = out.select("backward", "word", F.col("m.rest").alias("rest"), F.col("child").alias("node"), F.col("m.edits").alias("edits"), "target")
    # At the end of a target nothing may be left of the word, and the edit must be spent.
    return out.where("target is null or (rest = '' and edits = 1)").where("target is not null or rest <> ''")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: every ordered pair of distinct words that exactly one edited letter turns into each other."""
    both = words.select(F.lit(False).alias("backward"), "word").union(words.select(F.lit(True), F.reverse("word"))).transform(checkpointed)
    depths = _depths(both.agg(F.max(F.char_length("word"))).first()[0] or 0)
    spark, folder = words.sparkSession, scratch_path(words.sparkSession, "trie")
    _trie(both, depths).write.partitionBy("level").parquet(folder)
    trie = spark.read.schema("parent long, label string, child long, target string, level int").parquet(folder)
    half = F.floor((F.char_length("word") + F.col("backward").cast("int")) / 2)
    # The deepest node at or above the middle of the word.
    level = F.array_max(F.filter(F.array(*map(F.lit, depths)), lambda d: d <= half))
    entering = checkpointed(both.withColumn("level", level).select(
        "level", "backward", "word", F.concat(F.expr("substring(word, level + 1)"), F.lit(END)).alias("rest"),
        _node("backward", F.expr("substring(word, 1, level)")).alias("node"), F.lit(0).alias("edits"),
    ))
    first, last = entering.agg(F.min("level"), F.max("level")).first()
    found, frontier = [], entering.drop("level").limit(0)
    for level in depths[:-1] if first is not None else []:
        if level < first:
            continue
        frontier = frontier.union(entering.where(F.col("level") == level).drop("level"))
        reached = checkpointed(_step(frontier, trie.where(F.col("level") == level).drop("level")))
        found.append(reached.where("target is not null").select("backward", "word", "target"))
        frontier = reached.where("target is null").drop("target")
        if level >= last and frontier.isEmpty():
            break
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    turned = [F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)) for c in ("word", "target")]
    pairs = pairs.select(turned[0].alias("word"), turned[1].alias("near")).distinct()
    return pairs.union(pairs.select("near", "word"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form, by jumping twice as far along the forms each time.

    A form is more frequent than its word, so no chain of forms returns to its start.
    """
    jumps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        jumps = moved.drop("next")
        if moved.where("next is not null").isEmpty():
            return jumps


def spelling_variants(counts: DataFrame, *, ratio: int = 5) -> DataFrame:
    """For each word of ``counts`` (``word, n``, words distinct) the form that it is probably a misspelling of.

    Returns ``word, form, root, n, n_near, form_n``.  ``form`` is the most frequent word one edit
    away (ties: the first in code-point order) if it is at least ``ratio`` times as frequent, else null;
    ``root`` is where the forms of forms end, the word itself without one; ``n_near`` counts all
    words one edit away.  Null words are left out; an empty table gives an empty one.
    """
    counts = checkpointed(counts.select("word", "n").where("word is not null"))
    near = near_words(counts).join(counts.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    judged = counts.join(best, "word", "left")
    form_n = -F.col("best.less")
    judged = checkpointed(judged.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form_n >= ratio * F.col("n"), F.struct(F.col("best.near").alias("form"), form_n.alias("form_n"))).alias("f"),
    ).select("word", "n", "n_near", "f.form", "f.form_n"))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
