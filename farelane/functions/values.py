"""Value expressions: prices, round trips, routes, finiteness and seeded hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ticket_price(amount: Column | str, tickets: Column | str) -> Column:
    """Amount per ticket; NULL when tickets is 0 or NULL (never an error or infinity)."""
    return F.try_divide(_c(amount), _c(tickets).cast("double"))


def is_round_trip(return_origin: Column | str) -> Column:
    """A purchase is a round trip when its return origin is present and not exactly ``'0'``."""
    return F.coalesce(_c(return_origin) != F.lit("0"), F.lit(False))


def leg_value(price: Column | str, round_trip: Column) -> Column:
    """Half the ticket price for each leg of a round trip, else the whole price."""
    p = _c(price)
    return F.when(round_trip, p / 2.0).otherwise(p)


def route_key(origin: Column | str, destination: Column | str) -> Column:
    """Directed route text ``origin - destination``."""
    return F.concat(_c(origin), F.lit(" - "), _c(destination))


def is_finite(col: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _c(col).cast("double")
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_zero(col: Column | str) -> Column:
    """The value as a double, with NULL, NaN and +/-infinity replaced by 0."""
    c = _c(col).cast("double")
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def md5_key(seed: int, *parts: Column | str) -> Column:
    """Lower-case hex MD5 of ``'<seed>|part1|part2...'``, a seeded, engine-independent draw."""
    pieces = [F.lit(str(seed))] + [_c(p).cast("string") for p in parts]
    return F.md5(F.concat_ws("|", *pieces))
