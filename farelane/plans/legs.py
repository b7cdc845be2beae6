"""Jobs over a legs table (``trip_legs`` in a data folder, exporter column names).

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  They cover the
repurchase rules, every history feature, the training set and the models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelane.columns import CUSTOMER_FEATURE_COLUMNS, HISTORY_ORDER, LEG_COLUMNS, LEGS_TO_EXPORT, MODEL_CATEGORICAL_FEATURES
from farelane.functions import month_of, route_key, weekday_of
from farelane.operators import customers as cust
from farelane.operators import flows
from farelane.operators import history as hist
from farelane.operators import metrics as met
from farelane.operators import models as mdl
from farelane.operators import sampling as smp
from farelane.operators import segments as seg
from farelane.operators import training as trn
from farelane.operators.ranking import number_rows
from farelane.plans import stages
from farelane.session import checkpoint_dir, scratch_path
from farelane.sources import read_customer_profiles, read_trip_legs, table_path

KEY = ["purchase_id", "leg", "customer", "ts"]


def legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_trip_legs(spark, data_dir)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.history_features(legs(spark, data_dir))


def _feature(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return history(spark, data_dir).select(*KEY, *cols)


# --- per-customer tables -------------------------------------------------------------

def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, recency, frequency, monetary``."""
    return cust.customer_rfm(legs(spark, data_dir))


def customer_ticket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, mean_ticket, std_ticket``."""
    return cust.customer_ticket_stats(legs(spark, data_dir))


def customer_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, n_destinations, n_carriers, n_months, n_weekdays``."""
    return cust.customer_diversity(legs(spark, data_dir))


def mean_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, mean_gap``."""
    return cust.mean_purchase_gap(legs(spark, data_dir))


def min_purchase_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """``customer, min_gap``."""
    return cust.min_purchase_gap(legs(spark, data_dir))


def legs_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-customer feature table."""
    return cust.customer_features(legs(spark, data_dir)).select(*CUSTOMER_FEATURE_COLUMNS)


def repurchase_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two: writes the repurchase table and returns it."""
    layout = stages.RunLayout(scratch_path(spark, "repurchase"))
    stages.repurchase_stage(spark, layout, legs(spark, data_dir))
    return spark.read.parquet(layout.path("repurchase"))


def top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``rank, customer, n``: the ``k`` customers with the most legs."""
    counts = legs(spark, data_dir).groupBy("customer").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.desc("n"), F.asc("customer")).limit(k)
    # At most k rows: numbering them in one task is bounded.
    w = Window.orderBy(F.desc("n"), F.asc("customer"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer", "n").orderBy("rank")


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The legs in history order with ``pos`` numbering the rows.

    The numbering deals the rows over tasks in order and keeps them so: they need no second sort.
    """
    ordered = number_rows(legs(spark, data_dir), ["customer", *HISTORY_ORDER], name="pos")
    renamed = ordered.select("pos", *[F.col(c).alias(LEGS_TO_EXPORT[c]) for c in LEG_COLUMNS])
    return renamed.select(
        "pos",
        "nk_ota_localizer_id",
        "fk_contact",
        "place_origin_departure",
        "place_destination_departure",
        "fk_departure_ota_bus_company",
        "gmv_success",
        "total_tickets_quantity_success",
        "purchase_datetime",
        "valor_passagem",
        "valor_trecho",
        "leg",
    )


# --- per-leg features ----------------------------------------------------------------

def route_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, leg, customer, route``."""
    return legs(spark, data_dir).select("purchase_id", "leg", "customer", route_key("origin", "destination").alias("route"))


def coerce_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, leg, customer, leg_value, destination, carrier`` with leg values made numeric."""
    coerced = hist.coerce_leg_values(legs(spark, data_dir))
    return coerced.select(
        "purchase_id", "leg", "customer", F.col("leg_value_0").alias("leg_value"),
        F.col("destination").cast("string"), F.col("carrier").cast("string"),
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, leg, customer, ts, month, weekday``."""
    return legs(spark, data_dir).select(
        *KEY, month_of("ts").cast("int").alias("month"), weekday_of("ts").cast("int").alias("weekday")
    )


def next_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "route", "next_route")


def days_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "days_to_next")


def purchase_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "seq")


def prior_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "prior_spend")


def prior_mean_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "prior_mean_ticket")


def days_since_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """``gap`` is NULL on a customer's first leg (``recency`` in the features is the same with 0)."""
    h = history(spark, data_dir)
    return h.select(*KEY, F.when(F.col("seq") > 1, F.col("recency")).alias("gap"))


def prior_mean_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "prior_mean_gap")


def tenure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "tenure")


def prior_mode_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "mode_route")


def prior_mode_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "mode_carrier")


def previous_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "previous_route")


def running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return _feature(spark, data_dir, "n_destinations", "n_carriers", "n_months", "n_weekdays")


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return history(spark, data_dir)


# --- training rows and models --------------------------------------------------------

TARGET_COLS = ["purchase_id", "leg", "customer", "ts", "next_route", "days_to_next"]


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.labelled_rows(history(spark, data_dir)).select(*TARGET_COLS)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.top_routes(history(spark, data_dir)).orderBy("rank")


def keep_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hist.keep_top_routes(history(spark, data_dir)).select(*TARGET_COLS)


def customer_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    snap = hist.customer_snapshot(history(spark, data_dir))
    return snap.select(
        "customer", "purchase_id", "leg", "ts", "recency", "seq", "prior_spend", "prior_mean_ticket",
        "n_destinations", "n_carriers", "n_months", "n_weekdays", "month", "weekday", "prior_mean_gap",
        "tenure", "mode_route", "mode_carrier", "previous_route",
    )


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one million legs, drawn by seeded hash of ``purchase_id|leg``, in exporter columns."""
    sampled = smp.cap_rows(legs(spark, data_dir), ["purchase_id", "leg"], ["customer", *HISTORY_ORDER])
    return sampled.select(*[F.col(c).alias(LEGS_TO_EXPORT[c]) for c in LEG_COLUMNS])


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return trn.encode_categories(history(spark, data_dir), MODEL_CATEGORICAL_FEATURES)


def split_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """History rows with a top-20 target and their train / test flag."""
    return trn.stratified_split(hist.keep_top_routes(history(spark, data_dir)))


def encode_route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return trn.encode_route_label(hist.keep_top_routes(history(spark, data_dir)))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).select("purchase_id", "leg", "customer", "next_route", "is_test")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    return trn.standardize_table(split_rows(spark, data_dir))


def fitted_run(spark: SparkSession, data_dir: str, within_window: bool = False) -> stages.RunLayout:
    """Stage three's outputs for the current legs table: models, predictions, metrics and scores.

    They are kept under the checkpoint folder by the table's version, so jobs of one
    session share one fit.  A changed table is fitted anew.
    """
    source = stages.input_version(spark, table_path(data_dir, "trip_legs"))
    name = f"farelane-next-purchase-{'window-' if within_window else ''}{source}"
    layout = stages.RunLayout(f"{checkpoint_dir(spark).rstrip('/')}/{name}")
    if not stages.stage_done(spark, layout, "next_purchase", source):
        def fit() -> None:
            stages.next_purchase_stage(spark, layout, legs(spark, data_dir), within_window=within_window)

        stages.run_stage(spark, layout, "next_purchase", fit, source)
    return layout


def _predictions(spark: SparkSession, data_dir: str, within_window: bool = False) -> DataFrame:
    return spark.read.parquet(fitted_run(spark, data_dir, within_window).path("predictions"))


def fit_next_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out route predictions of the fitted classifier."""
    return _predictions(spark, data_dir).select("purchase_id", "leg", "customer", "actual_route", "predicted_route")


def fit_days_to_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out days-to-next predictions of the fitted regressor."""
    return _predictions(spark, data_dir).select("purchase_id", "leg", "customer", "actual_days", "predicted_days")


def score_customers(spark: SparkSession, data_dir: str, customers: DataFrame | None = None) -> DataFrame:
    """Every customer with two or more legs, or those of a given list, scored by the saved models."""
    layout = fitted_run(spark, data_dir)
    models = mdl.NextPurchaseModels.load(layout.path("models"))
    return mdl.score_customers(models, hist.customer_snapshot(spark.read.parquet(layout.path("history"))), customers)


def score_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the ten customers with the most legs (those with two or more legs)."""
    return score_customers(spark, data_dir, top_customers(spark, data_dir).select("customer"))


def holdout_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-route precision, recall, F1 and support of the fitted classifier on its hold-out rows."""
    return spark.read.parquet(fitted_run(spark, data_dir, within_window=True).path("metrics/route_report"))


def holdout_report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted classifier's hold-out report computed separately for each customer segment.

    Segments come from the customer table; legs of customers without a
    profile form one group with a NULL segment.
    """
    routes = _predictions(spark, data_dir, within_window=True).select(
        "customer", F.col("actual_route").alias("actual"), F.col("predicted_route").alias("predicted")
    )
    segments = read_customer_profiles(spark, data_dir).select("customer", "segment")
    return met.classification_report(seg.attach_segment(routes, segments), group=["segment"])


def holdout_days_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """``n, rmse`` of the fitted days-to-next regressor on its hold-out rows."""
    return spark.read.parquet(fitted_run(spark, data_dir, within_window=True).path("metrics/days_rmse"))


def next_purchase_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three's held-out predictions (rows within 365 days of the latest leg)."""
    return _predictions(spark, data_dir, within_window=True).drop("segment")


# --- evaluation on deterministic stand-in predictions ------------------------------

def _stand_in_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = hist.keep_top_routes(history(spark, data_dir))
    return kept.select("customer", F.col("next_route").alias("actual"), F.col("mode_route").alias("predicted"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.classification_report(_stand_in_routes(spark, data_dir))


def prediction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.prediction_accuracy(_stand_in_routes(spark, data_dir))


def report_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    routes = _stand_in_routes(spark, data_dir)
    segments = read_customer_profiles(spark, data_dir).select("customer", "segment")
    return met.classification_report(seg.attach_segment(routes, segments), group=["segment"])


def rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = hist.labelled_rows(history(spark, data_dir))
    return met.rmse(labelled.select(F.col("days_to_next").alias("actual"), F.col("prior_mean_gap").alias("predicted")))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return met.majority_baseline(split_rows(spark, data_dir))


def attach_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``purchase_id, leg, customer, ts, segment`` for every leg (NULL without a profile)."""
    segments = read_customer_profiles(spark, data_dir).select("customer", "segment")
    return seg.attach_segment(legs(spark, data_dir).select(*KEY), segments).select(*KEY, "segment")


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs, tickets, value, customers and carriers of each route and month, and the traffic the other way."""
    return flows.route_flows(legs(spark, data_dir))
