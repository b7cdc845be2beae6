"""Jobs over the raw purchase export (``ticket_purchases`` in a data folder).

Each job takes ``(spark, data_dir)`` and returns a DataFrame; nothing is
collected.  They cover stage one step by step and the raw-to-repurchase slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.columns import CUSTOMER_FEATURE_COLUMNS, LEG_COLUMNS
from farelane.functions import is_round_trip
from farelane.operators import audit
from farelane.operators import customers as cust
from farelane.operators import prepare as prep
from farelane.operators import profiles as prof
from farelane.operators import pseudonyms as pseudo
from farelane.operators import segments as seg
from farelane.plans import stages
from farelane.session import checkpointed, scratch_path
from farelane.sources import read_purchases, table_path, write_table

PURCHASES = "ticket_purchases"


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_purchases(spark, table_path(data_dir, PURCHASES))


def raw_legs(spark: SparkSession, data_dir: str, return_leg: str = "actual") -> DataFrame:
    """Legs of the windowed, paid purchases with raw ids (customer NULL as '0')."""
    return prep.clean_legs(load_purchases(spark, data_dir), return_leg=return_leg)


def read_purchases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve required columns, typed, after the by-name check."""
    return load_purchases(spark, data_dir)


def purchase_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, date_purchase, time_purchase, ts``."""
    timed = prep.purchase_timestamp(load_purchases(spark, data_dir))
    return timed.select(F.col("nk_ota_localizer_id").alias("purchase_id"), "date_purchase", "time_purchase", "ts")


def trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, customer, ts, amount, tickets`` of purchases in the 365 days to the latest one."""
    return prep.recent_purchases(load_purchases(spark, data_dir)).select(
        F.col("nk_ota_localizer_id").alias("purchase_id"),
        F.col("fk_contact").alias("customer"),
        "ts",
        F.col("gmv_success").alias("amount"),
        F.col("total_tickets_quantity_success").alias("tickets"),
    )


def paid_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, customer, amount, tickets`` of purchases with a positive amount."""
    paid = prep.paid_purchases(load_purchases(spark, data_dir))
    return paid.select(
        F.col("nk_ota_localizer_id").alias("purchase_id"),
        F.col("fk_contact").alias("customer"),
        F.col("gmv_success").alias("amount"),
        F.col("total_tickets_quantity_success").alias("tickets"),
    )


def ticket_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, amount, tickets, ticket_price`` for every purchase."""
    priced = prep.with_ticket_price(load_purchases(spark, data_dir))
    return priced.select(
        F.col("nk_ota_localizer_id").alias("purchase_id"),
        F.col("gmv_success").alias("amount"),
        F.col("total_tickets_quantity_success").alias("tickets"),
        "ticket_price",
    )


def leg_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, is_round_trip, ticket_price, leg_value`` for every purchase."""
    valued = prep.with_leg_value(prep.with_ticket_price(load_purchases(spark, data_dir)))
    return valued.select(F.col("nk_ota_localizer_id").alias("purchase_id"), "is_round_trip", "ticket_price", "leg_value")


def unfold_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs with the actual return route and carrier on round trips."""
    return raw_legs(spark, data_dir, "actual")


def unfold_legs_duplicate_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs where a round trip's second leg repeats the outbound route and carrier."""
    return raw_legs(spark, data_dir, "duplicate")


def place_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``place, label`` dictionary of terminals."""
    return pseudo.place_dictionary(raw_legs(spark, data_dir))


def carrier_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``carrier, label`` dictionary of bus companies."""
    return pseudo.carrier_dictionary(raw_legs(spark, data_dir))


def customer_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, label`` dictionary of customers."""
    return pseudo.customer_dictionary(raw_legs(spark, data_dir))


def purchase_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, label`` dictionary of purchases."""
    return pseudo.purchase_dictionary(raw_legs(spark, data_dir))


def prepare_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one's pseudonymized legs, read back from the table that it writes beside the three dictionaries."""
    layout = stages.RunLayout(scratch_path(spark, "legs"))
    stages.write_legs(spark, table_path(data_dir, PURCHASES), layout)
    return layout.legs(spark).select(*LEG_COLUMNS)


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer features of the raw legs (raw customer ids)."""
    return cust.customer_features(raw_legs(spark, data_dir)).select(*CUSTOMER_FEATURE_COLUMNS)


def prepare_and_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one end to end: writes legs, dictionaries, customers and the fit, and returns the segmented customers."""
    layout = stages.RunLayout(scratch_path(spark, "prepare"))
    stages.prepare_stage(spark, table_path(data_dir, PURCHASES), layout)
    return layout.customers(spark).select(*CUSTOMER_FEATURE_COLUMNS, "segment")


def repurchase_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchases -> each customer's repurchase flags and shortest gap."""
    return cust.repurchase_table(raw_legs(spark, data_dir))


def raw_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment profile of raw-purchase customers with deterministic stand-in segments."""
    features = cust.customer_features(raw_legs(spark, data_dir)).transform(checkpointed)
    outliers = seg.iqr_outliers(features)
    segmented = prof.stand_in_segments(features, outliers)
    return prof.segment_profile(segmented)


def segment_moves(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """``customer, old_segment, new_segment``: segments of ``days`` ago, and where the saved fit puts today's customers."""
    purchases = load_purchases(spark, data_dir)
    as_of = prep.latest_purchase(purchases)
    until = F.col("ts") <= F.lit(as_of and as_of - dt.timedelta(days=days)).cast("timestamp_ntz")
    earlier = prep.purchase_timestamp(purchases).where(until).drop("ts")
    features = cust.customer_features(prep.clean_legs(earlier)).transform(checkpointed)
    fitted, saved = seg.kmeans_segments(features, checkpoint_input=False), scratch_path(spark, "segmentation")
    fitted.save(saved)
    current = cust.customer_features(prep.clean_legs(purchases)).transform(checkpointed)
    return seg.segment_moves(fitted.segments, seg.Segmentation.load(spark, saved).assign(current))


def repurchase_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repurchase rules applied at the start of every past month, against what customers then bought."""
    purchases = load_purchases(spark, data_dir)
    paid = prep.purchase_timestamp(prep.paid_purchases(purchases)).select(
        F.coalesce("fk_contact", F.lit("0")).alias("customer"), "ts", F.when(is_round_trip("place_origin_return"), 2).otherwise(1).alias("n_legs")
    )
    return cust.repurchase_backtest(paid, prep.latest_purchase(purchases) or dt.datetime.min + dt.timedelta(days=365))


def audit_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, problem`` of every unsound purchase row; the rows themselves go to a quarantine table."""
    audited = audit.audited_purchases(load_purchases(spark, data_dir)).transform(checkpointed)
    write_table(audit.quarantined_purchases(audited), scratch_path(spark, "quarantine"))
    return audit.purchase_problems(audited)
