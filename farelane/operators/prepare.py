"""Stage-one cleaning: timestamps, trailing window, paid purchases, prices and legs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.functions import is_round_trip, leg_value, parse_purchase_ts, ticket_price

HISTORY_DAYS = 365


def purchase_timestamp(purchases: DataFrame) -> DataFrame:
    """Add ``ts`` from ``date_purchase`` and ``time_purchase`` (NULL when either is bad)."""
    return purchases.withColumn("ts", parse_purchase_ts("date_purchase", "time_purchase"))


def trailing_window(
    df: DataFrame,
    ts: str = "ts",
    days: int = HISTORY_DAYS,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Keep rows with ``A - days < ts <= A``; rows with NULL ``ts`` drop.

    ``A`` is ``as_of`` when given (a literal, so file and partition pruning can
    use it), else the latest ``ts`` in ``df`` - computed before any amount
    filter, as a scalar subquery (one partial max per task, one value back).
    """
    if as_of is not None:
        anchor = F.lit(as_of).cast("timestamp_ntz")
    else:
        anchor = df.select(F.max(ts)).scalar()
    lower = anchor - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.where((F.col(ts) > lower) & (F.col(ts) <= anchor))


def latest_purchase(purchases: DataFrame) -> dt.datetime | None:
    """The latest valid purchase time; None without any."""
    return purchase_timestamp(purchases).agg(F.max("ts")).first()[0]


def recent_purchases(purchases: DataFrame, days: int = HISTORY_DAYS, as_of: dt.datetime | None = None) -> DataFrame:
    """Purchases of the ``days`` up to ``as_of`` (by default, the latest purchase), with their time ``ts``.

    The limits hold for the text of the date too, so files and row groups of other years are not read.
    """
    as_of = as_of or latest_purchase(purchases)
    if as_of is None:
        return purchase_timestamp(purchases).where(F.lit(False))
    first, last = (as_of - dt.timedelta(days=days)).date().isoformat(), as_of.date().isoformat()
    near = purchases.where(F.col("date_purchase").between(first, last))
    return trailing_window(purchase_timestamp(near), "ts", days, as_of)


def paid_purchases(df: DataFrame, amount: str = "gmv_success") -> DataFrame:
    """Keep rows whose amount is a number greater than 0 (NULL, NaN, zero and refunds drop)."""
    a = F.col(amount)
    return df.where(a.isNotNull() & ~F.isnan(a) & (a > 0))


def with_ticket_price(df: DataFrame) -> DataFrame:
    """Add ``ticket_price`` = amount / tickets (NULL for zero or missing tickets)."""
    return df.withColumn(
        "ticket_price", ticket_price("gmv_success", "total_tickets_quantity_success")
    )


def with_leg_value(df: DataFrame) -> DataFrame:
    """Add ``is_round_trip`` and ``leg_value`` (half the ticket price on round trips)."""
    return df.withColumn("is_round_trip", is_round_trip("place_origin_return")).withColumn(
        "leg_value", leg_value("ticket_price", F.col("is_round_trip"))
    )


def _zero_if_null(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit("0"))


def unfold_legs(purchases: DataFrame, return_leg: str = "actual") -> DataFrame:
    """Turn priced purchases into legs in one pass over the rows.

    Every purchase gives leg 0 (departure origin, destination and carrier); a
    round trip also gives leg 1.  With ``return_leg='actual'`` leg 1 travels the
    return route with the return carrier; ``'duplicate'`` repeats the outbound
    route and carrier instead.  NULL customer, place and carrier become ``'0'``.
    Expects ``ts``, ``ticket_price``, ``is_round_trip`` and ``leg_value``.
    """
    if return_leg not in ("actual", "duplicate"):
        raise ValueError("return_leg must be 'actual' or 'duplicate'")
    out_cols = ("place_origin_departure", "place_destination_departure", "fk_departure_ota_bus_company")
    back_cols = (
        out_cols
        if return_leg == "duplicate"
        else ("place_origin_return", "place_destination_return", "fk_return_ota_bus_company")
    )

    def leg_struct(cols, leg: int) -> F.Column:
        o, d, c = cols
        return F.struct(
            _zero_if_null(o).alias("origin"),
            _zero_if_null(d).alias("destination"),
            _zero_if_null(c).alias("carrier"),
            F.lit(leg).alias("leg"),
        )

    legs = F.array_compact(
        F.array(leg_struct(out_cols, 0), F.when(F.col("is_round_trip"), leg_struct(back_cols, 1)))
    )
    return purchases.select(
        F.col("nk_ota_localizer_id").alias("purchase_id"),
        _zero_if_null("fk_contact").alias("customer"),
        F.col("gmv_success").alias("amount"),
        F.col("total_tickets_quantity_success").alias("tickets"),
        "ts",
        "ticket_price",
        "leg_value",
        F.explode(legs).alias("_leg"),
    ).select(
        "purchase_id",
        "customer",
        F.col("_leg.origin").alias("origin"),
        F.col("_leg.destination").alias("destination"),
        F.col("_leg.carrier").alias("carrier"),
        "amount",
        "tickets",
        "ts",
        "ticket_price",
        "leg_value",
        F.col("_leg.leg").cast("int").alias("leg"),
    )


def clean_legs(
    purchases: DataFrame,
    days: int = HISTORY_DAYS,
    as_of: dt.datetime | None = None,
    return_leg: str = "actual",
) -> DataFrame:
    """Raw purchases -> legs: timestamp, trailing window, paid only, prices, unfold."""
    paid = paid_purchases(recent_purchases(purchases, days, as_of))
    priced = with_leg_value(with_ticket_price(paid))
    return unfold_legs(priced, return_leg)


def purchase_legs_unwindowed(purchases: DataFrame) -> DataFrame:
    """Legs of every purchase with a valid timestamp and a paid amount (no window).

    Used where the window's anchor is not yet known, as on a stream.
    """
    timed = purchase_timestamp(purchases).where(F.col("ts").isNotNull())
    priced = with_leg_value(with_ticket_price(paid_purchases(timed)))
    return unfold_legs(priced, "actual")
