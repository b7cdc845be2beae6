"""Remove byte strings that an earlier document already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelane.llm.repeats import repeated_runs


def remove_earlier_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, length: int = 50, period: int = 21, carry: list[str] | None = None
) -> DataFrame:
    """Remove every byte under a ``length``-byte string that also starts in a document with a smaller id.

    The order of suffixes matters only up to ``length`` bytes, so the
    difference-cover algorithm stops there: it names and sorts the sampled
    substrings, drops those whose name is unique, names the suffixes within
    reach of the others, merges them in one sorted order and compares
    neighbours.  Names are hashes, so equal prefixes lie side by side.

    Returns ``id``, ``n_units`` (bytes), ``removed`` (byte ranges), ``kept`` (bytes
    left) and, with ``carry``, those columns as ``row``.  Strings are judged on the
    input.  Rows with the same id do not remove from each other; a null id
    comes last; null and short texts keep all they have.
    """
    return repeated_runs(docs, id_col, text_col, length=length, period=period, words=False, earlier_only=True, carry=carry)
