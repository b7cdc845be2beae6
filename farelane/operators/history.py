"""Point-in-time history features for every leg, and the rows the models learn from.

Every feature of a leg uses only that customer's current and earlier legs in
history order (time, then leg, purchase id and the other leg columns), so a
model trained on them never sees the future.  The two targets - the next
leg's route and the whole days until it - come from the following leg.

Ordinary customers go through windows partitioned by ``customer`` (or by
``customer`` plus one value, which the same hash partitioning satisfies), so
the table is shuffled once and only re-sorted per window.  A window puts a
customer's whole history in one task, so customers with more than
``hot_rows`` legs (the anonymous buyer, say) take a second path that spreads
one history over many tasks: legs are numbered with the distributed
``number_rows``, neighbours are found by equi-joins on ``(customer, seq)``,
and running aggregates are computed inside blocks of ``block_rows``
positions plus a carry from the earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.columns import HISTORY_ORDER
from farelane.functions import month_of, route_key, weekday_of, whole_days
from farelane.operators.ranking import number_rows
from farelane.session import partitions_for, shuffle_partitions

TOP_ROUTES = 20
HOT_CUSTOMER_ROWS = 300_000  # longer histories are spread over many tasks; one task takes about 3 kB for each leg
BLOCK_ROWS = 50_000  # positions per block on the spread path
TASK_ROWS = 100_000  # legs in one task, which sorts them once per window or join
HISTORY_COLUMNS = [
    "purchase_id", "leg", "customer", "ts", "route", "recency", "seq", "prior_spend", "prior_mean_ticket",
    "n_destinations", "n_carriers", "n_months", "n_weekdays", "month", "weekday", "prior_mean_gap", "tenure",
    "mode_route", "mode_carrier", "previous_route", "next_route", "days_to_next",
]


def _order() -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in HISTORY_ORDER]


def history_window(*extra: str) -> Window:
    return Window.partitionBy("customer", *extra).orderBy(*_order())


def _numbered_window(*extra: str) -> Window:
    """Like ``history_window`` once ``seq`` is set: exact repeats keep the order they were numbered in."""
    return Window.partitionBy("customer", *extra).orderBy("seq")


def _upto(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, -1)


def coerce_leg_values(legs: DataFrame) -> DataFrame:
    """``leg_value`` with NULL and NaN as 0, as the history features count it."""
    v = F.col("leg_value")
    return legs.withColumn("leg_value_0", F.when(v.isNull() | F.isnan(v), 0.0).otherwise(v))


def _prior_mode(value: str, skip_empty: bool) -> Column:
    """Most frequent earlier value, ties to the value seen first; NULL with no earlier value.

    ``n`` counts the value's rows so far and ``first`` is the position of its
    first row; the largest ``(n, -first)`` among earlier rows is the mode,
    because each value's count only grows along the history.
    """
    n = F.row_number().over(_numbered_window(value))
    first = F.min("seq").over(Window.partitionBy("customer", value))
    candidate = F.struct(n.alias("n"), (-first).alias("neg_first"), F.col(value).alias("v"))
    if skip_empty:
        candidate = F.when(F.col(value) != "", candidate)
    return F.max(candidate).over(_before(_numbered_window())).getField("v")


def _running_distinct(value: Column | str, name: str) -> Column:
    first_row = F.row_number().over(_numbered_window(name)) == 1
    return F.sum(first_row.cast("long")).over(_upto(_numbered_window()))


def _running_distinct_small(value: str, over: Window) -> Column:
    """Like ``_running_distinct`` for numbers below 31, one bit each, so that it needs no order of its own; NULL is a value too."""
    return F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, cast(coalesce({value}, 31) as int))")).over(_upto(over))).cast("long")


def _prepared(legs: DataFrame) -> DataFrame:
    return (
        coerce_leg_values(legs)
        .withColumn("route", route_key("origin", "destination"))
        .withColumn("month", month_of("ts"))
        .withColumn("weekday", weekday_of("ts"))
    )


def history_features(legs: DataFrame, hot_rows: int = HOT_CUSTOMER_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Features and targets for every leg (repeats kept).

    Columns: ``purchase_id, leg, customer, ts, route, recency, seq, prior_spend,
    prior_mean_ticket, n_destinations, n_carriers, n_months, n_weekdays, month,
    weekday, prior_mean_gap, tenure, mode_route, mode_carrier, previous_route,
    next_route, days_to_next``.  ``recency`` is the days since the previous leg
    (0 on the first), never the days to the next one.

    Customers with more than ``hot_rows`` legs are computed by the spread
    path; the two paths give identical rows.
    """
    sizes = legs.groupBy("customer").agg(F.count(F.lit(1)).alias("_n"))
    hot = sizes.where(F.col("_n") > hot_rows).select("customer")
    n_hot, n_ordinary = sizes.agg(*[F.sum(F.when(is_hot, F.col("_n"))) for is_hot in (F.col("_n") > hot_rows, F.col("_n") <= hot_rows)]).first()

    def tasks(n_legs: int | None) -> int:
        """The number of tasks grows with the legs, so that one task's share does not."""
        return max(shuffle_partitions(legs.sparkSession), partitions_for(n_legs or 0, TASK_ROWS))

    if not n_hot:
        return _windowed_history(legs, tasks(n_ordinary))
    # At most (rows / hot_rows) customers can be hot, so the list is small by construction.
    hot = F.broadcast(hot)
    ordinary = legs.join(hot, "customer", "left_anti")
    heavy = legs.join(hot, "customer", "left_semi")
    return _windowed_history(ordinary, tasks(n_ordinary)).unionByName(_spread_history(heavy, tasks(n_hot), block_rows))


def _windowed_history(legs: DataFrame, tasks: int) -> DataFrame:
    """History features by per-customer windows (one shuffle on ``customer``, over ``tasks`` tasks)."""
    w = history_window()
    base = _prepared(legs.repartition(tasks, "customer"))
    step1 = base.select(
        "*",
        F.row_number().over(w).cast("long").alias("seq"),
        F.lag("ts").over(w).alias("_prev_ts"),
        F.lead("ts").over(w).alias("_next_ts"),
        F.lag("route").over(w).alias("_prev_route"),
        F.lead("route").over(w).alias("next_route"),
        F.min("ts").over(_upto(w)).alias("_first_ts"),
        F.coalesce(F.sum("leg_value_0").over(_before(w)), F.lit(0.0)).alias("prior_spend"),
        F.avg("leg_value_0").over(_before(w)).alias("_prior_mean"),
        _running_distinct_small("month", w).alias("n_months"),
        _running_distinct_small("weekday", w).alias("n_weekdays"),
    )
    step2 = step1.withColumn("_gap", whole_days(F.col("_prev_ts"), F.col("ts")))
    step3 = step2.select(
        "*",
        F.coalesce(F.avg("_gap").over(_before(_numbered_window())), F.lit(0.0)).alias("prior_mean_gap"),
        _prior_mode("route", skip_empty=True).alias("_mode_route"),
        _prior_mode("carrier", skip_empty=True).alias("_mode_carrier"),
        _running_distinct("destination", "destination").alias("n_destinations"),
        _running_distinct("carrier", "carrier").alias("n_carriers"),
    )
    return step3.select(
        "purchase_id",
        "leg",
        "customer",
        "ts",
        "route",
        F.coalesce(F.col("_gap"), F.lit(0)).cast("long").alias("recency"),
        "seq",
        "prior_spend",
        F.coalesce(F.col("_prior_mean"), F.col("leg_value_0")).alias("prior_mean_ticket"),
        "n_destinations",
        "n_carriers",
        "n_months",
        "n_weekdays",
        F.col("month").cast("int").alias("month"),
        F.col("weekday").cast("int").alias("weekday"),
        "prior_mean_gap",
        whole_days(F.col("_first_ts"), F.col("ts")).alias("tenure"),
        F.coalesce(F.col("_mode_route"), F.col("route")).alias("mode_route"),
        F.coalesce(F.col("_mode_carrier"), F.col("carrier")).alias("mode_carrier"),
        F.coalesce(F.col("_prev_route"), F.col("route")).alias("previous_route"),
        "next_route",
        whole_days(F.col("ts"), F.col("_next_ts")).alias("days_to_next"),
    )


def _spread_history(legs: DataFrame, tasks: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """History features with each customer's history dealt over ``tasks`` tasks, in blocks where order matters."""
    base = _prepared(legs)
    numbered = number_rows(base, HISTORY_ORDER, ["customer"], "seq", tasks).withColumn(
        "_blk", F.floor((F.col("seq") - 1) / block_rows).cast("long")
    )

    def dealt(df: DataFrame, key: str) -> DataFrame:
        """``df`` over ``tasks`` tasks, where a plain shuffle has fewer."""
        return df.repartition(tasks, "customer", key) if tasks > shuffle_partitions(df.sparkSession) else df

    def keyed(df: DataFrame, shift: int, **cols: str) -> DataFrame:
        return df.select(
            F.col("customer").alias("_k_customer"),
            (F.col("seq") + shift).alias("_k_seq"),
            *[F.col(src).alias(dst) for dst, src in cols.items()],
        )

    def attach(df: DataFrame, other: DataFrame) -> DataFrame:
        cond = (df["customer"] == other["_k_customer"]) & (df["seq"] == other["_k_seq"])
        return df.join(other, cond, "left").drop("_k_customer", "_k_seq")

    # Neighbours: the previous and the next leg of the same customer.
    # The joins all follow the first table's partitions.
    x = attach(dealt(numbered, "seq"), keyed(numbered, 1, _prev_ts="ts", _prev_route="route"))
    x = attach(x, keyed(numbered, -1, _next_ts="ts", next_route="route"))
    x = x.withColumn("_gap", whole_days(F.col("_prev_ts"), F.col("ts")))

    # First leg time per customer (the spread path only holds the few hot customers).
    first = numbered.where(F.col("seq") == 1).select(F.col("customer").alias("_f_customer"), F.col("ts").alias("_first_ts"))
    x = x.join(F.broadcast(first), x["customer"] == first["_f_customer"], "left").drop("_f_customer")

    # First appearance of each value, marked on the leg where it happens.
    flags = None
    for name, value in [("_fd", "destination"), ("_fc", "carrier"), ("_fm", "month"), ("_fw", "weekday")]:
        firsts = numbered.groupBy("customer", value).agg(F.min("seq").alias("seq")).select(
            "customer", "seq", F.lit(name).alias("_kind")
        )
        flags = firsts if flags is None else flags.unionByName(firsts)
    flag_cols = flags.groupBy("customer", "seq").agg(
        *[F.max((F.col("_kind") == n).cast("long")).alias(n) for n in ["_fd", "_fc", "_fm", "_fw"]]
    )
    x = attach(x, flag_cols.select(F.col("customer").alias("_k_customer"), F.col("seq").alias("_k_seq"), "_fd", "_fc", "_fm", "_fw"))

    # Mode candidates: running count of the value and the position where it first appeared.
    def mode_candidates(value: str, skip_empty: bool, name: str) -> DataFrame:
        rows = numbered.select("customer", value, "seq")
        if skip_empty:
            rows = rows.where(F.col(value) != "")
        counted = number_rows(rows, ["seq"], ["customer", value], "_cnt", tasks)
        firsts = rows.groupBy("customer", value).agg(F.min("seq").alias("_first"))
        joined = counted.join(firsts, ["customer", value], "inner")
        return joined.select(
            F.col("customer").alias("_k_customer"),
            F.col("seq").alias("_k_seq"),
            F.struct(F.col("_cnt").alias("n"), (-F.col("_first")).alias("neg_first"), F.col(value).alias("v")).alias(name),
        )

    x = attach(x, mode_candidates("route", True, "_cand_route"))
    x = attach(x, mode_candidates("carrier", True, "_cand_carrier"))

    # Running aggregates inside each block, then a carry from the earlier blocks.
    w = Window.partitionBy("customer", "_blk").orderBy("seq")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = dealt(x, "_blk").select(
        "*",
        F.sum("leg_value_0").over(before).alias("_l_spend"),
        F.sum("_gap").over(before).alias("_l_gap_sum"),
        F.count("_gap").over(before).alias("_l_gap_n"),
        F.max("_cand_route").over(before).alias("_l_route"),
        F.max("_cand_carrier").over(before).alias("_l_carrier"),
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).over(upto).alias(f"_l{n}") for n in ["_fd", "_fc", "_fm", "_fw"]],
    )
    totals = x.groupBy("customer", "_blk").agg(
        F.sum("leg_value_0").alias("_t_spend"),
        F.sum("_gap").alias("_t_gap_sum"),
        F.count("_gap").alias("_t_gap_n"),
        F.max("_cand_route").alias("_t_route"),
        F.max("_cand_carrier").alias("_t_carrier"),
        *[F.sum(F.coalesce(F.col(n), F.lit(0))).alias(f"_t{n}") for n in ["_fd", "_fc", "_fm", "_fw"]],
    )
    earlier = Window.partitionBy("customer").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        F.col("customer").alias("_c_customer"),
        F.col("_blk").alias("_c_blk"),
        F.sum("_t_spend").over(earlier).alias("_c_spend"),
        F.sum("_t_gap_sum").over(earlier).alias("_c_gap_sum"),
        F.sum("_t_gap_n").over(earlier).alias("_c_gap_n"),
        F.max("_t_route").over(earlier).alias("_c_route"),
        F.max("_t_carrier").over(earlier).alias("_c_carrier"),
        *[F.sum(f"_t{n}").over(earlier).alias(f"_c{n}") for n in ["_fd", "_fc", "_fm", "_fw"]],
    )
    y = local.join(carry, (local["customer"] == carry["_c_customer"]) & (local["_blk"] == carry["_c_blk"]), "left")

    def plus(a: str, b: str) -> Column:
        return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

    spend = plus("_l_spend", "_c_spend").cast("double")
    gap_sum = plus("_l_gap_sum", "_c_gap_sum")
    gap_n = plus("_l_gap_n", "_c_gap_n")
    mode_route = F.greatest(F.col("_l_route"), F.col("_c_route")).getField("v")
    mode_carrier = F.greatest(F.col("_l_carrier"), F.col("_c_carrier")).getField("v")
    return y.select(
        "purchase_id",
        "leg",
        "customer",
        "ts",
        "route",
        F.coalesce(F.col("_gap"), F.lit(0)).cast("long").alias("recency"),
        F.col("seq").cast("long").alias("seq"),
        spend.alias("prior_spend"),
        F.when(F.col("seq") > 1, spend / (F.col("seq") - 1)).otherwise(F.col("leg_value_0")).alias("prior_mean_ticket"),
        plus("_l_fd", "_c_fd").cast("long").alias("n_destinations"),
        plus("_l_fc", "_c_fc").cast("long").alias("n_carriers"),
        plus("_l_fm", "_c_fm").cast("long").alias("n_months"),
        plus("_l_fw", "_c_fw").cast("long").alias("n_weekdays"),
        F.col("month").cast("int").alias("month"),
        F.col("weekday").cast("int").alias("weekday"),
        F.when(gap_n > 0, gap_sum / gap_n).otherwise(F.lit(0.0)).alias("prior_mean_gap"),
        whole_days(F.col("_first_ts"), F.col("ts")).alias("tenure"),
        F.coalesce(mode_route, F.col("route")).alias("mode_route"),
        F.coalesce(mode_carrier, F.col("carrier")).alias("mode_carrier"),
        F.coalesce(F.col("_prev_route"), F.col("route")).alias("previous_route"),
        "next_route",
        whole_days(F.col("ts"), F.col("_next_ts")).alias("days_to_next"),
    )


def labelled_rows(history: DataFrame) -> DataFrame:
    """History rows that have a next-route target (every leg but each customer's last)."""
    return history.where(F.col("next_route").isNotNull())


def top_routes(history: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """``rank, route, n``: the ``n`` most frequent targets of labelled rows, ties by route."""
    counts = labelled_rows(history).groupBy(F.col("next_route").alias("route")).agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.desc("n"), F.asc("route")).limit(n)
    # ``top`` has at most ``n`` rows, so numbering it in one task is bounded.
    w = Window.orderBy(F.desc("n"), F.asc("route"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "route", "n")


def keep_top_routes(history: DataFrame, n: int = TOP_ROUTES) -> DataFrame:
    """Labelled rows whose next route is among the ``n`` most frequent; others drop.

    The top list has at most ``n`` rows, so it is broadcast to a semi-join.
    """
    top = top_routes(history, n).select(F.col("route").alias("next_route"))
    return labelled_rows(history).join(F.broadcast(top), "next_route", "left_semi")


def customer_snapshot(history: DataFrame, min_history: int = 2) -> DataFrame:
    """Each customer's features at their last leg, for customers with ``min_history`` legs or more."""
    return history.where(F.col("next_route").isNull() & (F.col("seq") >= min_history))
