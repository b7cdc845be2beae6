"""Training-set preparation: seeded stratified split, category codes and scaling statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.columns import MODEL_CATEGORICAL_FEATURES, MODEL_FEATURES, MODEL_NUMERIC_FEATURES
from farelane.functions import finite_or_zero, md5_key
from farelane.operators.ranking import number_rows
from farelane.session import checkpointed

SPLIT_SEED = 42
TEST_SHARE = 0.2


def stratified_split(
    rows: DataFrame, target: str = "next_route", test_share: float = TEST_SHARE, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``is_test``: within each target class, the first ``round(share * n)`` rows by seeded hash.

    The hash is the MD5 of ``'<seed>|purchase_id|leg'``; ties follow history
    order.  A one-row class stays in training.  The ranking is distributed, so
    one large class is split over many tasks.  The rows are checkpointed once,
    since the ranking and the class sizes each read them.
    """
    rows = rows.transform(checkpointed)
    hashed = rows.withColumn("_h", md5_key(seed, "purchase_id", "leg"))
    ranked = number_rows(hashed, ["_h", "customer", "ts", "seq"], [target], "_r")
    sizes = rows.groupBy(target).agg(F.count(F.lit(1)).alias("_class_n"))
    # One row per class; the classes are the (at most twenty) kept targets.
    out = ranked.join(F.broadcast(sizes), target, "inner")
    n_test = F.round(F.col("_class_n") * F.lit(test_share)).cast("long")
    return out.withColumn("is_test", F.col("_r") <= n_test).drop("_h", "_r", "_class_n")


def encode_categories(history: DataFrame, columns: Sequence[str] = MODEL_CATEGORICAL_FEATURES) -> DataFrame:
    """``column, value, code``: each value's 0-based position in code-point order, per column."""
    stacked = history.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in columns])).alias("_s")
    ).select("_s.column", "_s.value")
    distinct = stacked.where(F.col("value").isNotNull()).distinct()
    numbered = number_rows(distinct, ["value"], ["column"], "_r")
    return numbered.select("column", "value", (F.col("_r") - 1).cast("int").alias("code"))


def encode_route_label(rows: DataFrame, target: str = "next_route") -> DataFrame:
    """``route, label``: the distinct targets in code-point order, labelled from 0."""
    distinct = rows.select(F.col(target).alias("route")).where(F.col("route").isNotNull()).distinct()
    numbered = number_rows(distinct, ["route"], name="_r")
    return numbered.select("route", (F.col("_r") - 1).cast("int").alias("label"))


def apply_codes(df: DataFrame, codes: DataFrame, columns: Sequence[str] = MODEL_CATEGORICAL_FEATURES) -> DataFrame:
    """Replace each categorical column by its code from ``codes`` (-1 when unseen)."""
    out = df
    for c in columns:
        lookup = codes.where(F.col("column") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = out.join(lookup, out[c] == lookup[f"_v_{c}"], "left")
        out = out.withColumn(c, F.coalesce(F.col(f"_code_{c}"), F.lit(-1))).drop(f"_v_{c}", f"_code_{c}")
    return out


def scaling_stats(coded: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``position, feature, mean, std``: mean and population deviation (0 replaced by 1)."""
    aggs = []
    for f in features:
        v = finite_or_zero(f)
        aggs += [F.avg(v).alias(f"m_{f}"), F.stddev_pop(v).alias(f"s_{f}")]
    wide = coded.agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(i + 1).alias("position"),
                    F.lit(f).alias("feature"),
                    F.col(f"m_{f}").alias("mean"),
                    F.when(F.col(f"s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"s_{f}")).alias("std"),
                )
                for i, f in enumerate(features)
            ]
        )
    )
    return wide.select(rows.alias("r")).select("r.*")


def standardize_table(history_split: DataFrame) -> DataFrame:
    """Scaling statistics of the fifteen model features over the training rows.

    Category codes are fitted on the training rows only.
    """
    train = history_split.where(~F.col("is_test"))
    codes = encode_categories(train)
    coded = apply_codes(train, codes)
    return scaling_stats(coded, MODEL_NUMERIC_FEATURES + MODEL_CATEGORICAL_FEATURES)
