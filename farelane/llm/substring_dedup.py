"""Remove long word passages that stand more than once anywhere in a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farelane.llm.repeats import repeated_runs


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, window: int = 35, period: int = 21) -> DataFrame:
    """Remove every word under a ``window``-word run that also starts at any other place.

    Difference-cover anchors: shorter windows are hashed only at positions whose
    offset modulo ``period`` is in a difference cover.  Two equal runs share an
    anchor at the same distance from their starts, and runs around repeated anchors are then
    extended to the whole window.  All copies go, the first included.

    Returns ``id``, ``n_units`` (words), ``removed`` (word ranges) and ``kept``
    (UTF-8 bytes of the words left, joined by one space).  Null, empty and short
    texts have nothing removed; repeated rows count as copies of each other.
    """
    return repeated_runs(docs, id_col, text_col, length=window, period=period, words=True, earlier_only=False)
