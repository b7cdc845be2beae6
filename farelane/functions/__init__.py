"""Column expressions used by the operators (all built-in Spark functions, no UDFs)."""

from farelane.functions.time import month_of, parse_purchase_ts, weekday_of, whole_days
from farelane.functions.values import (
    finite_or_zero,
    is_finite,
    is_round_trip,
    leg_value,
    md5_key,
    route_key,
    ticket_price,
)

__all__ = [
    "finite_or_zero",
    "is_finite",
    "is_round_trip",
    "leg_value",
    "md5_key",
    "month_of",
    "parse_purchase_ts",
    "route_key",
    "ticket_price",
    "weekday_of",
    "whole_days",
]
