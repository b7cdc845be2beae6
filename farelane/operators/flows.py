"""Travel flows between terminals by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_flows(legs: DataFrame) -> DataFrame:
    """A row for each calendar month, origin and destination, with the traffic the other way beside it.

    ``month, origin, destination, n_legs, n_tickets, value, n_customers, n_carriers, main_carrier,
    main_share, n_back``.  Every leg counts, unknown places and carriers too.  ``value`` sums leg value
    times tickets, where both are known.  ``main_carrier`` has the most legs (ties: the first in code-point order).
    """
    route = ["month", "origin", "destination"]
    spent = F.col("leg_value") * F.col("tickets")
    timed = legs.withColumn("month", F.trunc("ts", "month"))
    flows = timed.groupBy(*route).agg(
        F.count(F.lit(1)).alias("n_legs"),
        F.coalesce(F.sum("tickets"), F.lit(0)).alias("n_tickets"),
        F.coalesce(F.sum(F.when(~F.isnan(spent), spent)), F.lit(0.0)).alias("value"),
        F.count_distinct("customer").alias("n_customers"),
        F.count_distinct("carrier").alias("n_carriers"),
    )
    carriers = timed.where("carrier is not null").groupBy(*route, "carrier").agg(F.count(F.lit(1)).alias("n"))
    main = carriers.groupBy(*route).agg(F.min(F.struct((-F.col("n")).alias("less"), "carrier")).alias("main"))

    def beside(left: DataFrame, right: DataFrame, **columns: str) -> DataFrame:
        """``right`` joined by month, origin and destination, which ``columns`` may swap; null equals null."""
        right = right.select(*[F.col(columns.get(c, c)).alias(f"_{c}") for c in route], *[c for c in right.columns if c not in route])
        same = F.lit(True)
        for c in route:
            same = same & left[c].eqNullSafe(right[f"_{c}"])
        return left.join(right, same, "left").drop(*[f"_{c}" for c in route])

    back = flows.select(*route, F.col("n_legs").alias("n_back"))
    found = beside(beside(flows, main), back, origin="destination", destination="origin")
    return found.select(
        *flows.columns,
        F.col("main.carrier").alias("main_carrier"),
        (-F.col("main.less") / F.col("n_legs")).alias("main_share"),
        F.coalesce("n_back", F.lit(0)).alias("n_back"),
    )
