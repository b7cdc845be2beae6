"""Find purchases that break the export's layout, and set them aside for correction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.columns import PURCHASE_COLUMNS
from farelane.functions import is_finite
from farelane.operators.prepare import purchase_timestamp
from farelane.session import checkpointed

#: Purchase ids with more different rows than this are looked up in a list of their own; missing ids can be one of them.
HOT_ID_ROWS = 1_000_000


def _missing(column: str) -> Column:
    return F.coalesce(F.col(column) == "", F.lit(True))


def _given(column: str) -> Column:
    return ~_missing(column) & (F.col(column) != "0")


def _own_problems() -> dict[str, Column]:
    """What one row shows by itself; ``ts`` is its parsed time."""
    tickets = F.col("total_tickets_quantity_success")
    return {
        "time": F.col("ts").isNull(),
        "customer": _missing("fk_contact"),
        "place": _missing("place_origin_departure") | _missing("place_destination_departure"),
        "return": _given("place_origin_return") != _given("place_destination_return"),
        "amount": ~is_finite("gmv_success"),
        "tickets": F.coalesce(tickets < 1, F.lit(True)),
    }


def _with_conflict(rows: DataFrame) -> DataFrame:
    """Add ``conflict`` to distinct rows: whether another one has the same purchase id (null equals null)."""
    key = "nk_ota_localizer_id"
    shared = rows.groupBy(F.col(key).alias("_id")).agg(F.count(F.lit(1)).alias("_variants")).where("_variants > 1")
    same = F.col(key).eqNullSafe(F.col("_id"))
    # One id for each million rows at most.
    hot = F.broadcast(shared.where(F.col("_variants") > HOT_ID_ROWS))
    others = rows.join(hot, same, "left_anti").join(shared, same, "left")
    found = rows.join(hot, same).unionByName(others)
    return found.withColumn("conflict", F.col("_variants").isNotNull()).drop("_id", "_variants")


def audited_purchases(purchases: DataFrame) -> DataFrame:
    """Each distinct purchase row with the number of its ``copies`` and the ``problems`` of every one of them.

    Problems: ``time`` (no valid date and time), ``customer``, ``place`` (missing outbound terminal),
    ``return`` (only one return terminal), ``amount`` (no finite number), ``tickets`` (none) and
    ``conflict`` (another row has the same purchase id but differs).
    """
    counted = purchases.groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).transform(checkpointed)
    judged = purchase_timestamp(_with_conflict(counted))
    problems = {**_own_problems(), "conflict": F.col("conflict")}
    named = F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in problems.items()]))
    return judged.select(*PURCHASE_COLUMNS, "copies", named.alias("problems"))


def purchase_problems(audited: DataFrame) -> DataFrame:
    """``purchase_id, problem``: a row for each purchase row and problem; all but one of equal rows are a ``copy`` too."""
    each = F.flatten(F.array_repeat("problems", F.col("copies").cast("int")))
    copies = F.array_repeat(F.lit("copy"), (F.col("copies") - 1).cast("int"))
    return audited.select(F.col("nk_ota_localizer_id").alias("purchase_id"), F.explode(F.concat(each, copies)).alias("problem"))


def quarantined_purchases(audited: DataFrame) -> DataFrame:
    """The purchase rows that have a problem, unchanged; of sound rows that are repeated, the repeats."""
    n = F.when(F.size("problems") > 0, F.col("copies")).otherwise(F.col("copies") - 1)
    return audited.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), n.cast("int")))).select(*PURCHASE_COLUMNS)
