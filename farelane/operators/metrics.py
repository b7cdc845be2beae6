"""Evaluation: per-class report, accuracy, RMSE and the majority baseline.

Everything is computed from a confusion table ``(actual, predicted, n)``,
whose size is bounded by the number of classes squared, never by the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ns_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (a NULL segment is a group too)."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(renamed[f"_r_{k}"])
    out = left.join(renamed, cond, how)
    for k in keys:
        out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}"))) if how in ("full", "outer", "full_outer") else out
    return out.drop(*[f"_r_{k}" for k in keys])


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_report(
    predictions: DataFrame,
    actual: str = "actual",
    predicted: str = "predicted",
    group: Sequence[str] = (),
) -> DataFrame:
    """``group..., label, precision, recall, f1, support`` plus 'macro avg' and 'weighted avg' rows.

    Labels are every value seen as actual or predicted; any 0/0 is 0.  Both
    average rows carry the total row count as support.
    """
    group = list(group)
    conf = predictions.groupBy(*group, F.col(actual).alias("_a"), F.col(predicted).alias("_p")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    support = conf.groupBy(*group, F.col("_a").alias("label")).agg(F.sum("_n").alias("support"))
    n_pred = conf.groupBy(*group, F.col("_p").alias("label")).agg(F.sum("_n").alias("_n_pred"))
    correct = conf.where(F.col("_a") == F.col("_p")).groupBy(*group, F.col("_a").alias("label")).agg(
        F.sum("_n").alias("_correct")
    )
    labels = _ns_join(support, n_pred, [*group, "label"], "full_outer")
    labels = _ns_join(labels, correct, [*group, "label"], "left")
    p = _safe_ratio(F.coalesce(F.col("_correct"), F.lit(0)), F.col("_n_pred"))
    r = _safe_ratio(F.coalesce(F.col("_correct"), F.lit(0)), F.col("support"))
    per_label = labels.select(
        *group,
        "label",
        p.alias("precision"),
        r.alias("recall"),
        F.coalesce(F.col("support"), F.lit(0)).cast("long").alias("support"),
    ).withColumn(
        "f1", _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )
    macro = per_label.groupBy(*group).agg(
        F.avg("precision").alias("precision"),
        F.avg("recall").alias("recall"),
        F.avg("f1").alias("f1"),
        F.sum("support").cast("long").alias("support"),
    ).withColumn("label", F.lit("macro avg"))
    weighted = per_label.groupBy(*group).agg(
        _safe_ratio(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("precision"),
        _safe_ratio(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("recall"),
        _safe_ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("f1"),
        F.sum("support").cast("long").alias("support"),
    ).withColumn("label", F.lit("weighted avg"))
    cols = [*group, "label", "precision", "recall", "f1", "support"]
    return per_label.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))


def prediction_accuracy(predictions: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``n, n_correct, accuracy`` (accuracy NULL when there are no rows)."""
    hit = F.coalesce(F.col(actual) == F.col(predicted), F.lit(False))
    out = predictions.agg(F.count(F.lit(1)).alias("n"), F.count_if(hit).alias("n_correct"))
    return out.select(
        F.col("n").cast("long"),
        F.col("n_correct").cast("long"),
        F.try_divide(F.col("n_correct").cast("double"), F.col("n").cast("double")).alias("accuracy"),
    )


def rmse(predictions: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """``n, rmse``: root mean squared error (NULL when there are no rows)."""
    err = F.col(actual).cast("double") - F.col(predicted).cast("double")
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("n"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def majority_baseline(split_rows: DataFrame, target: str = "next_route") -> DataFrame:
    """``route, n_test, accuracy`` of always predicting the most common training target.

    Ties go to the route that sorts first; accuracy is NULL without test rows.
    """
    counts = split_rows.where(~F.col("is_test")).groupBy(target).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.orderBy(F.desc("_n"), F.asc(target)).limit(1).select(F.col(target).alias("_route"))
    route = best.scalar()
    test = split_rows.where(F.col("is_test"))
    hit = F.coalesce(F.col(target) == route, F.lit(False))
    out = test.agg(F.count(F.lit(1)).cast("long").alias("n_test"), F.count_if(hit).alias("_hits"))
    return out.select(
        route.alias("route"),
        "n_test",
        F.try_divide(F.col("_hits").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )
