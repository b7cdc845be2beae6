"""Pseudonym dictionaries for terminals, carriers and customers, and applying them.

Places and carriers are numbered by first appearance when the legs are read
in customer and history order (for places: every origin, then every
destination).  Customers are numbered by the code-point order of their raw id.
Each dictionary is a two-column DataFrame, so it can be exported and reused.

First appearance is a ``min`` over a position struct per value (a partial
aggregation, safe with hot keys); the numbering itself uses the distributed
``number_rows`` rather than a one-task window.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.columns import LEG_COLUMNS, PSEUDONYM_ORDER, UNKNOWN_CARRIERS, UNKNOWN_CUSTOMER, UNKNOWN_PLACE
from farelane.operators.ranking import number_rows
from farelane.session import checkpointed


class Dictionaries(NamedTuple):
    places: DataFrame
    carriers: DataFrame
    customers: DataFrame


def _position(column_index: int) -> F.Column:
    return F.struct(
        F.lit(column_index).alias("column_index"),
        F.col("customer"),
        *[F.col(c) for c in PSEUDONYM_ORDER],
    )


def _first_seen_dictionary(
    legs: DataFrame, columns: list[str], keep: tuple[str, ...], key: str, prefix: str
) -> DataFrame:
    stacked = legs.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.col(c).alias("value"), _position(i).alias("pos"))
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("_s")
    ).select(F.col("_s.value").alias("value"), F.col("_s.pos").alias("pos"))
    firsts = (
        stacked.where(F.col("value").isNotNull() & ~F.col("value").isin(*keep))
        .groupBy("value")
        .agg(F.min("pos").alias("first_seen"))
    )
    numbered = number_rows(firsts, ["first_seen"], name="i")
    return numbered.select(
        F.col("value").alias(key), F.concat(F.lit(prefix), F.col("i").cast("string")).alias("label")
    )


def place_dictionary(legs: DataFrame) -> DataFrame:
    """``place`` -> ``rodoviaria_i`` over origins then destinations; ``'0'`` has no entry."""
    return _first_seen_dictionary(
        legs, ["origin", "destination"], (UNKNOWN_PLACE,), "place", "rodoviaria_"
    )


def carrier_dictionary(legs: DataFrame) -> DataFrame:
    """``carrier`` -> ``empresa_i`` by first appearance; ``'0'`` and ``'1'`` have no entry."""
    return _first_seen_dictionary(legs, ["carrier"], UNKNOWN_CARRIERS, "carrier", "empresa_")


def _ranked_dictionary(legs: DataFrame, column: str, prefix: str, keep: tuple[str, ...]) -> DataFrame:
    """``column`` -> ``prefix`` and the value's rank in code-point order."""
    distinct = legs.select(column).where(F.col(column).isNotNull() & ~F.col(column).isin(*keep)).distinct()
    numbered = number_rows(distinct, [column], name="i")
    return numbered.select(column, F.concat(F.lit(prefix), F.col("i").cast("string")).alias("label"))


def customer_dictionary(legs: DataFrame) -> DataFrame:
    """``customer`` -> ``cliente_i``, ``i`` the rank of the raw id in code-point order.

    The anonymous customer ``'0'`` keeps its id and has no entry.
    """
    return _ranked_dictionary(legs, "customer", "cliente_", (UNKNOWN_CUSTOMER,))


def purchase_dictionary(legs: DataFrame) -> DataFrame:
    """``purchase_id`` -> ``compra_i``, ``i`` the rank of the raw id in code-point order."""
    return _ranked_dictionary(legs, "purchase_id", "compra_", ())


def hide_purchase_ids(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Legs whose purchase ids are pseudonyms, and their dictionary, for tables that leave the company.

    A purchase's legs keep an id in common, so purchases can still be counted and legs paired.
    """
    dictionary = purchase_dictionary(legs).transform(checkpointed)
    return _replace(legs, "purchase_id", dictionary, "purchase_id", size_checked=False).select(*legs.columns), dictionary


def build_dictionaries(legs: DataFrame) -> Dictionaries:
    return Dictionaries(place_dictionary(legs), carrier_dictionary(legs), customer_dictionary(legs))


BROADCAST_DICTIONARY_ROWS = 2_000_000  # larger dictionaries are joined by shuffle


def _replace(df: DataFrame, column: str, dictionary: DataFrame, key: str, size_checked: bool = True) -> DataFrame:
    lookup = dictionary.select(F.col(key).alias("_k"), F.col("label").alias("_label"))
    if size_checked and lookup.count() <= BROADCAST_DICTIONARY_ROWS:
        # Terminal and carrier use is very skewed; a broadcast lookup never
        # routes one popular code's legs to a single task.
        lookup = F.broadcast(lookup)
    joined = df.join(lookup, df[column] == lookup["_k"], "left")
    return joined.withColumn(column, F.coalesce(F.col("_label"), F.col(column))).drop("_k", "_label")


def apply_dictionaries(legs: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Replace places, carriers and customers by their pseudonyms; sentinels stay.

    Place and carrier dictionaries are broadcast after a size check (a shuffle
    join beyond it).  The customer dictionary grows with the customers and is
    joined by shuffle; the anonymous customer's legs (one hot key) skip that
    join entirely and are appended back, so no task has to stream them
    through it.
    """
    out = _replace(legs, "origin", dicts.places.withColumnRenamed("place", "origin_key"), "origin_key")
    out = _replace(out, "destination", dicts.places.withColumnRenamed("place", "dest_key"), "dest_key")
    out = _replace(out, "carrier", dicts.carriers, "carrier")
    anonymous = out.where(F.col("customer") == UNKNOWN_CUSTOMER)
    known = _replace(
        out.where(F.col("customer") != UNKNOWN_CUSTOMER), "customer", dicts.customers, "customer", size_checked=False
    )
    return known.unionByName(anonymous).select(*LEG_COLUMNS)


def pseudonymize(legs: DataFrame) -> tuple[DataFrame, Dictionaries]:
    """Pseudonymize legs; returns the new legs and the three dictionaries.

    The three dictionaries and their application each read the legs, so the
    legs are checkpointed once rather than derived from the export four times.
    """
    legs = legs.transform(checkpointed)
    dicts = build_dictionaries(legs)
    return apply_dictionaries(legs, dicts), dicts
