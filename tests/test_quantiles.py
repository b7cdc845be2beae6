"""Exact quantiles against numpy, and how evenly their work is dealt, on values made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.operators.ranking import counted_ranges, exact_quantiles

PROBS = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def test_matches_numpy_when_most_rows_hold_one_value(spark):
    rng = np.random.default_rng(1)
    groups = {None: 400, "a": 3000, "b": 1, "c": 2}
    values = {g: np.where(rng.random(n) < 0.8, 2.0, rng.normal(size=n).round(3)) for g, n in groups.items()}
    rows = [(g, float(v)) for g, vs in values.items() for v in vs] + [("a", None), ("a", float("nan")), ("none", None)]
    found = exact_quantiles(spark.createDataFrame(rows, "g string, v double").repartition(5), "v", PROBS, ["g"]).collect()
    assert len(found) == len(groups) * len(PROBS)
    for r in found:
        assert r["q"] == pytest.approx(np.quantile(values[r["g"]], r["p"]), abs=1e-12)


def test_without_groups_and_without_rows(spark):
    rows = spark.range(11).select((F.col("id") % 3).alias("v"))
    found = {r["p"]: r["q"] for r in exact_quantiles(rows, "v", PROBS).collect()}
    assert found == {p: float(np.quantile(np.arange(11) % 3, p)) for p in PROBS}
    assert exact_quantiles(rows.limit(0), "v", PROBS).collect() == []


def test_no_task_gets_more_than_its_share(spark):
    # Four in five of 100,000 rows hold one value, the others 20,000 different ones.
    rows = spark.range(100_000).select(F.when(F.col("id") % 5 == 0, F.col("id")).otherwise(7).alias("v"))
    parts = [r["count"] for r in counted_ranges(rows, "v").groupBy("_part").count().collect()]
    assert sum(parts) == 20_001 and max(parts) < 2 * sum(parts) / len(parts)
