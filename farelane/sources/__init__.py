"""Readers and writers: the raw purchase export, the given tables and stage outputs."""

from farelane.sources.purchases import check_required_columns, read_purchases, select_purchases
from farelane.sources.tables import (
    customers_from_export,
    legs_from_export,
    path_exists,
    read_customer_profiles,
    read_segment_names,
    read_stage_output,
    read_table,
    read_trip_legs,
    table_path,
    write_table,
)

__all__ = [
    "check_required_columns",
    "customers_from_export",
    "legs_from_export",
    "path_exists",
    "read_customer_profiles",
    "read_purchases",
    "read_segment_names",
    "read_stage_output",
    "read_table",
    "read_trip_legs",
    "select_purchases",
    "table_path",
    "write_table",
]
