"""Per-segment profiles: medians, suggested names, sizes and the tables behind the charts.

Inputs are customer tables with library column names (``customer``,
``segment`` and the numeric features).  Medians and quartiles are exact and
computed with the distributed ranking, grouped by segment and feature.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.columns import PROFILE_FEATURES
from farelane.functions import md5_key
from farelane.operators.customers import repurchase_flags
from farelane.operators.ranking import approx_quantiles_wide, exact_quantiles_wide
from farelane.operators.segments import OUTLIER_SEGMENT

BOX_K = 1.5
N_BINS = 10
GRID_POINTS = 200
SAMPLE_SIZE = 1000
SAMPLE_SEED = 42

# Suggested display names for segments (the names the business uses).
NAME_OUTLIERS = "Outliers"
NAME_VERY_FREQUENT = "Clientes muito frequentes"
NAME_FREQUENT = "Clientes frequentes"
NAME_OCCASIONAL = "Clientes ocasionais"
NAME_HIGH_TICKET = "Clientes de ticket alto e baixa frequência"
NAME_LOW_VALUE = "Clientes de baixo valor"
NAME_OTHER = "Outros"

MEDIAN_NAMES = {f: f"median_{f}" for f in PROFILE_FEATURES}


def _clean(c: str) -> Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _medians_wide(long: DataFrame, features: Sequence[str]) -> DataFrame:
    return long.groupBy("segment").agg(
        *[F.max(F.when(F.col("feature") == f, F.col("q"))).alias(MEDIAN_NAMES[f]) for f in features]
    )


def segment_medians(customers: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """``pos, segment, median_<feature>...``: exact medians, highest median frequency first."""
    sizes = customers.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"))
    medians = _medians_wide(exact_quantiles_wide(customers, features, [0.5], ["segment"]), features)
    table = sizes.join(medians, "segment", "left")
    # One row per segment: numbering this small summary in one task is bounded.
    w = Window.orderBy(F.desc_nulls_last("median_frequency"), F.asc("segment"))
    return table.select(F.row_number().over(w).cast("int").alias("pos"), "*")


def approx_segment_medians(
    customers: DataFrame, features: Sequence[str] = PROFILE_FEATURES, accuracy: int = 10000
) -> DataFrame:
    """``segment, n_customers, median_<feature>...`` from quantile sketches (rank error < 1%)."""
    aggs = [F.count(F.lit(1)).alias("n_customers")]
    for f in features:
        # A sketch gives the lower of two middle values; the negated values' sketch gives the upper.
        lower = F.percentile_approx(_clean(f), 0.5, accuracy).cast("double")
        upper = -F.percentile_approx(-_clean(f), 0.5, accuracy).cast("double")
        aggs.append(((lower + upper) / 2).alias(MEDIAN_NAMES[f]))
    return customers.groupBy("segment").agg(*aggs)


def name_segments(medians: DataFrame) -> DataFrame:
    """Add ``segment_name`` from median frequency and median ticket by fixed rules.

    Frequency >= 4, 3 and 2 give the frequent, regular and occasional names; a
    frequency of exactly 1 splits on whether the median ticket exceeds the
    median of all segments' median tickets; anything else is 'Outros'.  The
    outlier segment is always 'Outliers'.  A NULL comparison counts as false.
    """
    overall = medians.select(F.median("median_mean_ticket")).scalar()
    freq = F.col("median_frequency")
    ticket_high = F.coalesce(F.col("median_mean_ticket") > overall, F.lit(False))
    name = (
        F.when(F.col("segment") == OUTLIER_SEGMENT, F.lit(NAME_OUTLIERS))
        .when(freq >= 4, F.lit(NAME_VERY_FREQUENT))
        .when(freq == 3, F.lit(NAME_FREQUENT))
        .when(freq == 2, F.lit(NAME_OCCASIONAL))
        .when((freq == 1) & ticket_high, F.lit(NAME_HIGH_TICKET))
        .when(freq == 1, F.lit(NAME_LOW_VALUE))
        .otherwise(F.lit(NAME_OTHER))
    )
    return medians.withColumn("segment_name", name)


def segment_profile(customers: DataFrame, features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """``segment, n_customers, median_<feature>..., segment_name`` for every segment."""
    named = name_segments(segment_medians(customers, features))
    return named.select("segment", "n_customers", *[MEDIAN_NAMES[f] for f in features], "segment_name")


def label_segments(customers: DataFrame, rule_names: DataFrame, table_names: DataFrame | None = None) -> DataFrame:
    """``customer, segment, rule_name, table_name``: display names for each customer.

    ``rule_names`` holds ``segment, segment_name`` from ``name_segments``;
    ``table_names`` an optional fixed ``segment, segment_name`` lookup, falling
    back to the segment id.  Segments stay keyed by id even when names repeat.
    """
    rules = rule_names.select("segment", F.col("segment_name").alias("rule_name"))
    # One row for each segment, so the customers need not be shuffled by a handful of keys.
    out = customers.select("customer", "segment").join(F.broadcast(rules), "segment", "left")
    if table_names is not None:
        fixed = table_names.select("segment", F.col("segment_name").alias("_table_name"))
        out = out.join(F.broadcast(fixed), "segment", "left")
        table_name = F.coalesce(F.col("_table_name"), F.col("segment"))
    else:
        table_name = F.col("segment")
    return out.select("customer", "segment", "rule_name", table_name.alias("table_name"))


def segment_sizes(customers: DataFrame) -> DataFrame:
    """``segment, n``: customers per segment id."""
    return customers.groupBy("segment").agg(F.count(F.lit(1)).alias("n"))


def display_features(df: DataFrame, names: dict[str, str] | None, *columns: str) -> DataFrame:
    """Replace feature ids in ``columns`` by display names (for example the table's column names)."""
    if not names:
        return df
    out = df
    for c in columns:
        expr = F.col(c)
        for key, label in names.items():
            expr = F.when(F.col(c) == key, F.lit(label)).otherwise(expr)
        out = out.withColumn(c, expr)
    return out


def _stacked(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    return customers.select(
        "segment",
        F.explode(
            F.array(*[F.struct(F.lit(f).alias("feature"), _clean(f).alias("value")) for f in features])
        ).alias("_fv"),
    ).select("segment", F.col("_fv.feature").alias("feature"), F.col("_fv.value").alias("value")).where(
        F.col("value").isNotNull()
    )


def segment_box_stats(
    customers: DataFrame, features: Sequence[str] = PROFILE_FEATURES, k: float = BOX_K
) -> DataFrame:
    """``segment, feature, n, q1, median, q3, low, high, n_fliers`` per segment and feature.

    Whiskers are the furthest observed values inside ``[q1 - k iqr, q3 + k iqr]``.
    """
    stacked = _stacked(customers, features)
    long = exact_quantiles_wide(customers, features, [0.25, 0.5, 0.75], ["segment"])
    quart = long.groupBy("segment", "feature").agg(
        F.max(F.when(F.col("p") == 0.25, F.col("q"))).alias("q1"),
        F.max(F.when(F.col("p") == 0.5, F.col("q"))).alias("median"),
        F.max(F.when(F.col("p") == 0.75, F.col("q"))).alias("q3"),
    )
    fences = quart.select(
        "segment",
        "feature",
        "q1",
        "median",
        "q3",
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    # A row for each segment and feature.
    joined = stacked.join(F.broadcast(fences), ["segment", "feature"], "inner")
    v = F.col("value")
    return joined.groupBy("segment", "feature").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(v >= F.col("_lo"), v)).alias("low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("high"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("n_fliers"),
    )


def _inliers(customers: DataFrame) -> DataFrame:
    return customers.where(F.col("segment").isNull() | (F.col("segment") != OUTLIER_SEGMENT))


def _ranges(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    # Two numbers per feature come back to the driver.
    row = df.agg(*[F.min(_clean(f)).alias(f"lo_{f}") for f in features], *[F.max(_clean(f)).alias(f"hi_{f}") for f in features]).first()
    return {f: (row[f"lo_{f}"], row[f"hi_{f}"]) for f in features}


def _bin(f: str, lo: float | None, hi: float | None, n_bins: int) -> Column:
    v = _clean(f)
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(1))
    raw = F.floor(F.lit(float(n_bins)) * (v - F.lit(lo)) / F.lit(hi - lo)).cast("int") + 1
    # least() skips NULLs, so a missing value must stay NULL explicitly.
    return F.when(v.isNotNull(), F.least(raw, F.lit(n_bins)))


def segment_pair_bins(
    customers: DataFrame, features: Sequence[str] = PROFILE_FEATURES, n_bins: int = N_BINS
) -> DataFrame:
    """``segment, x, y, x_bin, y_bin, n``: 2-D counts for each feature pair over inlier customers.

    Each feature is cut into ``n_bins`` equal-width bins over its range on the inliers.
    """
    inliers = _inliers(customers)
    ranges = _ranges(inliers, features)
    binned = inliers.select("segment", *[_bin(f, *ranges[f], n_bins).alias(f"_b_{f}") for f in features])
    pairs = [(x, y) for i, x in enumerate(features) for y in features[i + 1 :]]
    exploded = binned.select(
        "segment",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(x).alias("x"),
                        F.lit(y).alias("y"),
                        F.col(f"_b_{x}").alias("x_bin"),
                        F.col(f"_b_{y}").alias("y_bin"),
                    )
                    for x, y in pairs
                ]
            )
        ).alias("_p"),
    ).select("segment", "_p.*")
    return (
        exploded.where(F.col("x_bin").isNotNull() & F.col("y_bin").isNotNull())
        .groupBy("segment", "x", "y", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def segment_density(
    customers: DataFrame, features: Sequence[str] = PROFILE_FEATURES, grid: int = GRID_POINTS
) -> DataFrame:
    """``segment, feature, i, x, density``: Gaussian kernel density per segment on a fixed grid.

    Bandwidth is Scott's rule (``std * n ** -0.2``) and each curve is scaled
    by the segment's share of the feature's values, so the curves of all
    segments add up to the density of the whole.  Equal values are weighted
    once per distinct value before the grid is applied.
    """
    inliers = _inliers(customers)
    ranges = _ranges(inliers, features)
    stacked = _stacked(inliers, features)
    totals = stacked.groupBy("feature").agg(F.count(F.lit(1)).alias("_total"))
    params = (
        stacked.groupBy("segment", "feature")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.stddev_samp("value").alias("_sd"),
            F.count_distinct("value").alias("_distinct"),
        )
        .where(F.col("_distinct") >= 2)
        .join(totals, "feature")
        .withColumn("_h", F.col("_sd") * F.pow(F.col("_n"), -0.2))
    )
    weights = stacked.groupBy("segment", "feature", "value").agg(F.count(F.lit(1)).alias("_w"))
    lo = F.lit(None).cast("double")
    hi = F.lit(None).cast("double")
    for f in features:
        lo = F.when(F.col("feature") == f, F.lit(ranges[f][0])).otherwise(lo)
        hi = F.when(F.col("feature") == f, F.lit(ranges[f][1])).otherwise(hi)
    step = (hi - lo) / F.lit(grid - 1)
    points = weights.join(F.broadcast(params), ["segment", "feature"]).withColumn("_lo", lo).withColumn("_step", step)

    def kernel(i: int) -> Column:
        z = (F.col("_lo") + i * F.col("_step") - F.col("value")) / F.col("_h")
        return F.sum(F.col("_w") * F.exp(-0.5 * z * z))

    # One sum for each grid point: a group's values meet the whole grid without becoming rows of their own.
    summed = points.groupBy("segment", "feature", "_n", "_total", "_h", "_lo", "_step").agg(
        F.array(*[kernel(i) for i in range(grid)]).alias("_sums")
    )
    density = (F.col("_n") / F.col("_total")) / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))) * F.col("_s")
    return summed.select("*", F.posexplode("_sums").alias("i", "_s")).select(
        "segment", "feature", "i", (F.col("_lo") + F.col("i") * F.col("_step")).alias("x"), density.alias("density")
    )


def sample_inliers(profiles: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED, key: str = "fk_contact", segment: str = "cluster") -> DataFrame:
    """At most ``n`` non-outlier rows: those with the smallest seeded MD5 of the key.

    The result does not depend on partitioning or row order.  The limit is the
    feature here (a fixed-size view), planned as a bounded top-k.
    """
    inl = profiles.where(F.col(segment).isNull() | (F.col(segment) != OUTLIER_SEGMENT))
    h = md5_key(seed, key)
    return inl.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def segment_repurchase_summary(customers: DataFrame) -> DataFrame:
    """``segment, n, n_buy_7d, n_buy_30d, share_buy_7d, share_buy_30d`` from the repurchase rules."""
    flagged = repurchase_flags(customers.select("segment", "recency", "frequency"))
    out = flagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("buy_7d").cast("long").alias("n_buy_7d"),
        F.sum("buy_30d").cast("long").alias("n_buy_30d"),
    )
    return out.withColumn("share_buy_7d", F.col("n_buy_7d") / F.col("n")).withColumn(
        "share_buy_30d", F.col("n_buy_30d") / F.col("n")
    )


def stand_in_segments(customers: DataFrame, outliers: DataFrame) -> DataFrame:
    """Deterministic segments in place of k-means: ``outliers`` when fenced, else ``cluster_<min(frequency, 4)>``."""
    joined = customers.join(outliers, "customer", "left")
    seg = F.when(F.coalesce(F.col("is_outlier"), F.lit(False)), F.lit(OUTLIER_SEGMENT)).otherwise(
        F.concat(F.lit("cluster_"), F.least(F.col("frequency"), F.lit(4)).cast("string"))
    )
    return joined.withColumn("segment", seg).drop("is_outlier")


def approx_quartiles(customers: DataFrame, features: Sequence[str]) -> DataFrame:
    """Approximate quartiles per feature (see ``approx_quantiles_wide``)."""
    return approx_quantiles_wide(customers, features, [0.25, 0.5, 0.75])
