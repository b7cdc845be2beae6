"""Per-customer features and the rule-based repurchase table.

All statistics are one ``groupBy(customer)`` with partial aggregation, so a hot
customer (such as the anonymous buyer) is combined map-side before the
shuffle.  Gaps between legs of one day are 0, so the gap statistics need only each
customer's first and last leg of every day: no customer has more rows than days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.functions import month_of, weekday_of, whole_days
from farelane.operators.prepare import HISTORY_DAYS
from farelane.session import checkpointed

REPURCHASE_RULES = {7: 3, 30: 15}  # horizon in days -> largest recency that predicts a purchase
MIN_REPEAT_FREQUENCY = 2  # customers with at least this many legs are expected to buy again


def latest_ts(legs: DataFrame) -> Column:
    """The latest leg time over the whole table, as a scalar subquery."""
    return legs.select(F.max("ts")).scalar()


def gap_stats(legs: DataFrame) -> DataFrame:
    """``customer``, ``mean_gap`` (mean of floored gaps) and ``min_gap``; both NULL with fewer than two timed legs."""
    days = legs.where("ts is not null").groupBy("customer", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n")
    )
    since_last = whole_days(F.lag("last_ts").over(Window.partitionBy("customer").orderBy("day")), F.col("first_ts"))
    gaps = days.select("customer", "n", since_last.alias("gap"))
    return gaps.groupBy("customer").agg(
        (F.coalesce(F.sum("gap"), F.lit(0)) / F.nullif(F.sum("n") - 1, F.lit(0))).alias("mean_gap"),
        F.least(F.min("gap"), F.min(F.when(F.col("n") > 1, F.lit(0)))).cast("long").alias("min_gap"),
    )


def _value_stats() -> list[Column]:
    v = F.col("leg_value")
    v = F.when(~F.isnan(v), v)
    return [
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("monetary"),
        F.avg(v).alias("mean_ticket"),
        F.stddev_samp(v).alias("std_ticket"),
    ]


def _diversity() -> list[Column]:
    # collect_set keeps at most the domain of each column per customer (terminals,
    # carriers, 12 months, 7 weekdays) and merges map-side, unlike several
    # COUNT(DISTINCT) that would expand every row once per column.
    return [
        F.size(F.collect_set("destination")).cast("long").alias("n_destinations"),
        F.size(F.collect_set("carrier")).cast("long").alias("n_carriers"),
        F.size(F.collect_set(month_of("ts"))).cast("long").alias("n_months"),
        F.size(F.collect_set(weekday_of("ts"))).cast("long").alias("n_weekdays"),
    ]


def customer_rfm(legs: DataFrame) -> DataFrame:
    """``customer, recency, frequency, monetary``.

    Recency is whole days from the customer's last leg to the latest leg of
    the table; frequency counts legs (a round trip counts twice); monetary
    sums non-null leg values (0 when there are none).
    """
    anchor = latest_ts(legs)
    agg = legs.groupBy("customer").agg(*_value_stats()[:3])
    return agg.select(
        "customer",
        whole_days(F.col("last_ts"), anchor).alias("recency"),
        "frequency",
        "monetary",
    )


def customer_ticket_stats(legs: DataFrame) -> DataFrame:
    """``customer, mean_ticket, std_ticket`` (sample deviation; NULL below two values)."""
    return legs.groupBy("customer").agg(*_value_stats()[3:])


def customer_diversity(legs: DataFrame) -> DataFrame:
    """``customer, n_destinations, n_carriers, n_months, n_weekdays`` (exact distinct counts)."""
    return legs.groupBy("customer").agg(*_diversity())


def mean_purchase_gap(legs: DataFrame) -> DataFrame:
    """``customer, mean_gap``: mean of whole-day gaps between consecutive legs; NULL with one leg."""
    customers = legs.select("customer").distinct()
    return customers.join(gap_stats(legs).select("customer", "mean_gap"), "customer", "left")


def min_purchase_gap(legs: DataFrame) -> DataFrame:
    """``customer, min_gap``: shortest whole-day gap between consecutive legs; NULL with one leg."""
    customers = legs.select("customer").distinct()
    return customers.join(gap_stats(legs).select("customer", "min_gap"), "customer", "left")


def customer_features(legs: DataFrame) -> DataFrame:
    """The full per-customer feature table used for segmentation.

    ``customer, recency, frequency, monetary, mean_ticket, std_ticket,
    mean_gap, n_destinations, n_carriers, n_months, n_weekdays``.
    """
    anchor = latest_ts(legs)
    agg = legs.groupBy("customer").agg(*_value_stats(), *_diversity())
    with_gaps = agg.join(gap_stats(legs).select("customer", "mean_gap"), "customer", "left")
    return with_gaps.select(
        "customer",
        whole_days(F.col("last_ts"), anchor).alias("recency"),
        "frequency",
        "monetary",
        "mean_ticket",
        "std_ticket",
        "mean_gap",
        "n_destinations",
        "n_carriers",
        "n_months",
        "n_weekdays",
    )


def repurchase_flags(
    rfm: DataFrame,
    rules: dict[int, int] | None = None,
    min_frequency: int = MIN_REPEAT_FREQUENCY,
) -> DataFrame:
    """Add ``buy_<h>d`` = 1 when recency <= rules[h] or frequency >= ``min_frequency``."""
    rules = rules or REPURCHASE_RULES
    out = rfm
    for horizon, max_recency in sorted(rules.items()):
        flag = (F.col("recency") <= max_recency) | (F.col("frequency") >= min_frequency)
        out = out.withColumn(f"buy_{horizon}d", F.coalesce(flag, F.lit(False)).cast("int"))
    return out


def repurchase_table(legs: DataFrame) -> DataFrame:
    """Stage two's table: ``customer, recency, frequency, monetary, buy_7d, buy_30d, min_gap``.

    The legs are read once: a customer's days are summed up first, then the customer.  The latest
    leg of all, from which recency counts, is then found among the customers.
    """
    v = F.col("leg_value")
    days = legs.groupBy("customer", F.to_date("ts").alias("day")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("n"), F.sum(F.when(~F.isnan(v), v)).alias("value")
    )
    since_last = whole_days(F.lag("last_ts").over(Window.partitionBy("customer").orderBy("day")), F.col("first_ts"))
    same_day = F.when(F.col("day").isNotNull() & (F.col("n") > 1), F.lit(0))
    customers = days.withColumn("gap", since_last).groupBy("customer").agg(
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("monetary"),
        F.least(F.min("gap"), F.min(same_day)).cast("long").alias("min_gap"),
    ).transform(checkpointed)
    latest = customers.select(F.max("last_ts")).scalar()
    flagged = repurchase_flags(customers.withColumn("recency", whole_days(F.col("last_ts"), latest)))
    return flagged.select("customer", "recency", "frequency", "monetary", "buy_7d", "buy_30d", "min_gap")


def repurchase_backtest(purchases: DataFrame, latest: dt.datetime) -> DataFrame:
    """How the repurchase rules would have done at the start of every past month.

    ``purchases`` has ``customer, ts, n_legs``; ``latest`` ends what is known.  At a month's first
    midnight the rules see the 365 days before, and their flags are compared with what was bought in
    the days after, for every month that these days are known of.  Returns ``cutoff, horizon,
    n_customers, n_flagged, n_bought, n_hits, precision, recall``; a share of nothing is 0.
    """
    longest = max(REPURCHASE_RULES)
    # All limits lie at midnight, so of a purchase only the midnight matters that it comes before, or at.
    at_midnight = F.col("ts") == F.to_date("ts").cast("timestamp_ntz")
    day = F.date_add(F.to_date("ts"), F.when(at_midnight, 0).otherwise(1))
    days = purchases.where("ts is not null").groupBy("customer", day.alias("day")).agg(F.sum("n_legs").alias("n_legs"))
    # A day matters to the months that start up to a year after it, and to those that it shows the outcome of.
    first = F.add_months(F.trunc(F.date_sub("day", longest + 1), "month"), 1)
    months = F.sequence(first, F.trunc(F.date_add("day", HISTORY_DAYS - 1), "month"), F.expr("interval 1 month"))
    met = days.withColumn("cutoff", F.explode(months)).where(F.col("cutoff") <= F.lit((latest - dt.timedelta(days=longest)).date()))
    known = F.col("day") <= F.col("cutoff")
    forecast = met.groupBy("cutoff", "customer").agg(
        F.datediff("cutoff", F.max(F.when(known, F.col("day")))).alias("recency"),
        F.sum(F.when(known, F.col("n_legs"))).alias("frequency"),
        F.min(F.when(~known, F.col("day"))).alias("next_day"),
    ).where("recency is not null")
    outcomes = [
        F.struct(
            F.lit(h).alias("horizon"),
            (F.col(f"buy_{h}d") == 1).alias("flagged"),
            F.coalesce(F.col("next_day") <= F.date_add("cutoff", h), F.lit(False)).alias("bought"),
        )
        for h in sorted(REPURCHASE_RULES)
    ]
    judged = repurchase_flags(forecast).select("cutoff", F.explode(F.array(*outcomes)).alias("o")).select("cutoff", "o.*")
    counts = judged.groupBy("cutoff", "horizon").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if("flagged").alias("n_flagged"),
        F.count_if("bought").alias("n_bought"),
        F.count_if(F.col("flagged") & F.col("bought")).alias("n_hits"),
    )
    return counts.select(
        "*",
        F.coalesce(F.try_divide("n_hits", "n_flagged"), F.lit(0.0)).alias("precision"),
        F.coalesce(F.try_divide("n_hits", "n_bought"), F.lit(0.0)).alias("recall"),
    )
