"""Distributed row numbering and exact quantiles.

A global ``row_number()`` window without a partition key, or one keyed by a
low-cardinality column, sends every row to one task.  ``number_rows`` instead
range-partitions on the ordering key (so even a single hot group is split
across many tasks), numbers rows inside each range partition, and adds the row
counts of the earlier partitions of the same group as an offset.  Only one
small table of per-partition counts is combined, never the rows themselves.

``exact_quantiles`` finds the order statistics around ``p (n - 1)`` from counts of
distinct values and interpolates linearly between them, so exact quartiles and
medians never hold a whole column in one aggregation buffer, and a value that
most rows share is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.session import checkpointed, shuffle_partitions

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def _null_safe_join_condition(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    name: str = "rn",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` in ``order`` (ascending, nulls first).

    Rows that tie on every ordering column receive consecutive numbers in an
    arbitrary order.  The ordered rows are checkpointed to the shared
    checkpoint folder so that numbering is stable if tasks are re-run.
    """
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    group = list(group)
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    ordered = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .transform(checkpointed)
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PARTITION_SHIFT))
    )
    stats = ordered.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    stats = stats.select(
        F.col("_pid").alias("_s_pid"),
        *[F.col(g).alias(f"_s_{g}") for g in group],
        "_first",
        "_offset",
    )
    if not group:
        stats = F.broadcast(stats)  # one row per range partition
    cond = ordered["_pid"] == stats["_s_pid"]
    for g in group:
        cond = cond & ordered[g].eqNullSafe(stats[f"_s_{g}"])
    numbered = ordered.join(stats, cond, "inner").withColumn(
        name, (F.col("_offset") + F.col("_mid") - F.col("_first") + F.lit(1)).cast("long")
    )
    drop = ["_mid", "_pid", "_s_pid", "_first", "_offset", *[f"_s_{g}" for g in group]]
    return numbered.drop(*drop)


def counted_ranges(values: DataFrame, value: str, group: Sequence[str] = ()) -> DataFrame:
    """``group..., value, n, _part``: each distinct value once, dealt over tasks by group and value.

    However many rows hold one value, it is one row here: the counting combines them
    before they are shuffled, and every range of values gets a like share of rows.
    """
    keys = [*group, value]
    counted = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col(c).asc_nulls_first() for c in keys]
    dealt = counted.repartitionByRange(shuffle_partitions(values.sparkSession), *order)
    return dealt.withColumn("_part", F.spark_partition_id()).transform(checkpointed)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    group: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` by linear interpolation at ``p (n - 1)``.

    NULL and NaN values are skipped.  Returns ``group..., p, q`` with one row
    per group and probability; groups without values are absent.

    Distinct values are counted and dealt into ranges.  The ranges' sizes tell which
    of them holds each wanted rank, and only these are put in order.
    """
    group = list(group)
    v = F.col(value).cast("double")
    values = df.select(*group, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    ranges = counted_ranges(values, "_v", group)
    held = ranges.groupBy(*group, "_part").agg(F.sum("n").alias("_held"))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = held.select(
        *[F.col(g).alias(f"_t_{g}") for g in group],
        F.col("_part").alias("_t_part"),
        "_held",
        F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_held").over(Window.partitionBy(*group)).alias("_n"),
    )
    position = F.col("p") * (F.col("_n") - 1)
    wanted = (
        sizes.withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
        .withColumn("_lo", F.floor(position).cast("long") + 1)
        .withColumn("_frac", position - F.floor(position))
        .withColumn("_hi", F.least(F.col("_lo") + 1, F.col("_n")))
    )
    last = F.col("_before") + F.col("_held")
    # Two ranges at most for each group and probability; the groups are segments and features.
    wanted = F.broadcast(wanted.where((F.col("_hi") > F.col("_before")) & (F.col("_lo") <= last)))
    same = ranges["_part"] == wanted["_t_part"]
    for g in group:
        same = same & ranges[g].eqNullSafe(wanted[f"_t_{g}"])
    upto = Window.partitionBy(*group, "p", "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranges.join(wanted, same).withColumn("_rank", F.col("_before") + F.sum("n").over(upto))
    # A value's rows take the ranks up to ``_rank``: the first value to reach a rank holds it.
    picked = ranked.groupBy(*group, "p").agg(
        F.min(F.when(F.col("_rank") >= F.col("_lo"), F.col("_v"))).alias("_qlo"),
        F.min(F.when(F.col("_rank") >= F.col("_hi"), F.col("_v"))).alias("_qhi"),
        F.first("_frac").alias("_frac"),
    )
    return picked.select(*group, "p", (F.col("_qlo") + F.col("_frac") * (F.col("_qhi") - F.col("_qlo"))).alias("q"))


def exact_quantiles_wide(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles for several columns at once: ``group..., feature, p, q``.

    The columns are stacked into one ``(feature, value)`` table so a single
    ranking pass serves all of them.
    """
    group = list(group)
    stacked = df.select(
        *group,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"))
                    for c in columns
                ]
            )
        ).alias("_fv"),
    ).select(*group, F.col("_fv.feature").alias("feature"), F.col("_fv.value").alias("value"))
    return exact_quantiles(stacked, "value", probs, [*group, "feature"])


def approx_quantiles_wide(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles (rank error about 1 / accuracy): ``group..., feature, p, q``.

    One pass of mergeable sketches; suited to tables too large to rank.
    """
    group = list(group)
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        clean = F.when(~F.isnan(v), v)
        aggs.append(
            F.percentile_approx(clean, [float(p) for p in probs], accuracy).alias(c)
        )
    wide = df.groupBy(*group).agg(*aggs)
    rows = wide.select(
        *group,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.arrays_zip(
                            F.array(*[F.lit(float(p)) for p in probs]).alias("p"),
                            F.col(c).alias("q"),
                        ).alias("pq"),
                    )
                    for c in columns
                ]
            )
        ).alias("_f"),
    )
    return rows.select(*group, F.col("_f.feature").alias("feature"), F.explode("_f.pq").alias("_pq")).select(
        *group, "feature", F.col("_pq.p").alias("p"), F.col("_pq.q").alias("q")
    )
