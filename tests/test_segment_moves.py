"""Today's customers placed in the segments of a month ago, against plain Python."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelane.columns import CLUSTER_FEATURES
from farelane.operators import customers as cust
from farelane.operators import prepare as prep
from farelane.operators import segments as seg
from farelane.plans import purchases as jobs


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_moves(spark, tables_root, folder):
    data_dir = f"{tables_root}/{folder}"
    found = {r["customer"]: (r["old_segment"], r["new_segment"]) for r in jobs.segment_moves(spark, data_dir).collect()}
    purchases = jobs.load_purchases(spark, data_dir)
    until = prep.latest_purchase(purchases) - dt.timedelta(days=30)
    before = prep.purchase_timestamp(purchases).where(F.col("ts") <= until).drop("ts")
    old, new = (
        {r["customer"]: tuple(r[f] for f in CLUSTER_FEATURES) for r in cust.customer_features(prep.clean_legs(p)).collect()}
        for p in (before, purchases)
    )
    assert set(found) == set(old) | set(new)
    assert all((a is not None) == (c in old) and (b is not None) == (c in new) for c, (a, b) in found.items())
    # Recency moves on with time, so few customers keep all six features.
    assert all(found[c][0] == found[c][1] for c in old if old[c] == new.get(c))


def test_saved_fit_places_customers_by_fence_and_nearest_mean(spark, scratch):
    rows = [(f"c{i}", *[float((i % 4) * 10 + i % 3)] * 6) for i in range(80)]
    schema = "customer string, " + ", ".join(f"{f} double" for f in CLUSTER_FEATURES)
    fit = seg.kmeans_segments(spark.createDataFrame(rows, schema))
    fit.save(f"{scratch}/fit")
    saved = seg.Segmentation.load(spark, f"{scratch}/fit")
    new = [("near", *[11.0] * 6), ("far", 1e6, *[11.0] * 5), ("gone", *[None] * 6)]
    placed = {r["customer"]: r["segment"] for r in saved.assign(spark.createDataFrame(new, schema)).collect()}
    means = {f"cluster_{i + 1}": c for i, c in enumerate(saved.centers)}

    def nearest(values):
        scaled = [0.0 if v is None else (v - saved.scaling.median[f]) / (saved.scaling.iqr[f] or 1) for f, v in zip(CLUSTER_FEATURES, values, strict=True)]
        return min(means, key=lambda k: sum((a - b) ** 2 for a, b in zip(scaled, means[k], strict=True)))

    assert placed == {"near": nearest(new[0][1:]), "far": "outliers", "gone": nearest(new[2][1:])}
    moves = seg.segment_moves(fit.segments, saved.assign(spark.createDataFrame(new, schema)))
    assert moves.count() == len(rows) + len(new) and moves.where("old_segment is null and new_segment is null").count() == 0
