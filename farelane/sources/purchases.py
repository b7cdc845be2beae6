"""The raw purchase export: schema check by name and typed selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelane.columns import PURCHASE_COLUMNS
from farelane.sources.tables import read_csv


def check_required_columns(schema: T.StructType | DataFrame, required=PURCHASE_COLUMNS) -> None:
    """Raise ``ValueError`` naming every required column that is missing (checked by name)."""
    if isinstance(schema, DataFrame):
        schema = schema.schema
    present = set(schema.fieldNames())
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(
            "The purchase export lacks required column(s): " + ", ".join(missing)
        )


def select_purchases(df: DataFrame) -> DataFrame:
    """Keep the twelve required columns by name, ids and codes as text.

    Codes stay strings exactly as stored (leading zeros and white space kept),
    the amount becomes a double (NaN kept) and the ticket count an int.
    Nothing is trimmed or filtered.
    """
    check_required_columns(df)
    text = [F.col(c).cast("string").alias(c) for c in PURCHASE_COLUMNS[:10]]
    amount = F.col("gmv_success")
    if not isinstance(df.schema["gmv_success"].dataType, T.DoubleType):
        amount = amount.try_cast("double")
    tickets = F.col("total_tickets_quantity_success")
    if not isinstance(df.schema["total_tickets_quantity_success"].dataType, T.IntegerType):
        tickets = tickets.try_cast("int")
    return df.select(
        *text,
        amount.alias("gmv_success"),
        tickets.alias("total_tickets_quantity_success"),
    )


def read_purchases(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the purchase export (Parquet or headed CSV) and return the typed twelve columns.

    CSV is read with every column as text (no type inference), so digit codes
    keep their exact spelling; the amount and ticket count are parsed afterwards.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = read_csv(spark, path)
    else:
        raw = spark.read.format(fmt).load(path)
    return select_purchases(raw)
