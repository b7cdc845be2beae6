"""Quality rules over texts: one table of thresholds, compiled into one projection.

Measures are built-in column expressions, so the scan, the measures and the
verdict run in one stage without user functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it for on that with as was be this are at by from "
    "der die das und zu in den von mit ist nicht ein für auf sich auch des im "
    "le la les de des et un une du que qui en est pour dans par sur avec au "
    "el los las y a un una por para con no se es su lo como"
)

_SPACE, _NOT_SPACE = r"[ \t-\r]+", r"[^ \t-\r]"
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class Rule:
    """Reject a text whose ``measure`` lies below ``least`` or above ``most``."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Length, symbol, stop-word, line and repetition limits for prose.
PROSE_RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_chars", least=2, most=20),
    Rule("symbols_per_word", most=0.3),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.6),
    Rule("repeat_word_share", most=0.5),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Number of words in three-word windows that the text holds twice or more."""
    windows = _let(
        words,
        lambda w: F.transform(F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))), lambda x, i: F.xxhash64(x, w[i + 1], w[i + 2])),
    )
    # Most texts repeat no window, which a hash set tells without sorting.
    return _let(windows, lambda names: F.when(F.size(F.array_distinct(names)) < F.size(names), _words_under_repeats(names)).otherwise(F.lit(0).cast("long")))


def _words_under_repeats(names: Column) -> Column:
    """Number of words in those three-word windows whose name stands twice or more."""
    repeated = _let(
        F.sort_array(F.transform(names, lambda x, i: F.struct(x.alias("name"), i.alias("at")))),
        lambda s: F.filter(
            s,
            lambda x, i: ((i > 0) & (F.get(s, i - 1)["name"] == x["name"])) | F.coalesce(F.get(s, i + 1)["name"] == x["name"], F.lit(False)),
        ),
    )
    # Each window adds the words that the one before it has not covered.
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["at"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda s, at: F.struct((s["n"] + F.least(F.lit(3), at - s["last"])).alias("n"), at.alias("last")),
        lambda s: s["n"],
    )


def text_measures(text: Column) -> Column:
    """Counts of one text as a struct.

    Words stand between white space.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line.  A null text measures like an empty one.
    """
    text = F.coalesce(text, F.lit(""))
    stops = sorted(set(STOP_WORDS.split()))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(_NOT_SPACE))
    return _let(
        F.array_remove(F.split(text, _SPACE), ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.size(lines).cast("long").alias("n_lines"),
            _repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda x: F.lower(x).isin(stops))).cast("long").alias("n_stop_words"),
        ),
    )


def _ratios(m: Column) -> dict[str, Column]:
    words = F.greatest(m["n_words"], F.lit(1))
    return {
        "n_words": m["n_words"],
        "mean_word_chars": m["word_chars"] / words,
        "symbols_per_word": m["n_symbols"] / words,
        "stop_word_share": m["n_stop_words"] / words,
        "dup_line_share": m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)),
        "repeat_word_share": m["n_repeat_words"] / words,
    }


def passes(measures: Column, rules: tuple[Rule, ...] = PROSE_RULES) -> Column:
    """Whether a text's measures keep all rules."""
    ratios, verdict = _ratios(measures), F.lit(True)
    for rule in rules:
        if rule.least is not None:
            verdict &= ratios[rule.measure] >= rule.least
        if rule.most is not None:
            verdict &= ratios[rule.measure] <= rule.most
    return verdict


def apply_quality_rules(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Return the columns of ``docs`` as struct ``row``, with ``measures`` and ``kept``.

    Null, empty and short texts fail the length rule.  Repeated rows are judged alike.
    """
    measured = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_measures(docs[text_col]).alias("measures"))
    return measured.withColumn("kept", passes(F.col("measures"), rules))
