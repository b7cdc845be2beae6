"""Properties checked against brute force or planted signals, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelane.columns import LEGS_SCHEMA
from farelane.operators import history as hist
from farelane.operators import ranking
from farelane.operators import segments as seg
from farelane.operators import training as trn


def test_number_rows_matches_sorting_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if rng.random() < 0.4 else f"g{rng.randint(0, 30)}", rng.randint(0, 50), rng.random()) for _ in range(3000)]
    rows += [(None, 1, 0.5), (None, 1, 0.5)]  # a NULL group and a repeated row
    df = spark.createDataFrame(rows, "g string, a int, b double")
    got = ranking.number_rows(df, ["a", "b"], ["g"], "rn", partitions=7).collect()
    by_group: dict = {}
    for r in got:
        by_group.setdefault(r["g"], []).append(r)
    for members in by_group.values():
        members.sort(key=lambda r: r["rn"])
        assert [r["rn"] for r in members] == list(range(1, len(members) + 1))
        keys = [(r["a"], r["b"]) for r in members]
        assert keys == sorted(keys)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = [float(v) for v in rng.lognormal(3, 1, 997)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = {r["p"]: r["q"] for r in ranking.exact_quantiles(df, "v", [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    clean = np.array([v for v in values if v is not None and not np.isnan(v)])
    for p, q in got.items():
        assert q == pytest.approx(float(np.quantile(clean, p)), rel=1e-12)


def test_approximate_quartiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(5)
    values = [float(v) for v in rng.exponential(10, 5000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = ranking.approx_quantiles_wide(df, ["v"], [0.25, 0.75]).collect()
    arr = np.array(values)
    for r in got:
        lo, hi = np.quantile(arr, r["p"] - 0.01), np.quantile(arr, r["p"] + 0.01)
        assert lo <= r["q"] <= hi


def _planted_customers(spark, n_per_group=60):
    rng = np.random.default_rng(11)
    centers = [(10, 2, 100, 50, 1, 1), (200, 2, 110, 55, 1, 1), (10, 9, 900, 100, 3, 2), (200, 9, 880, 98, 3, 2)]
    rows = []
    for g, c in enumerate(centers):
        for i in range(n_per_group):
            noise = rng.normal(0, [3, 0.0, 5, 2, 0, 0])
            vals = [float(x) for x in np.array(c) + noise]
            rows.append((f"g{g}_{i}", int(vals[0]), int(vals[1]), vals[2], vals[3], int(vals[4]), int(vals[5]), g))
    rows.append(("extreme", 5000, 2, 100.0, 50.0, 1, 1, -1))
    schema = "customer string, recency long, frequency long, monetary double, mean_ticket double, n_destinations long, n_carriers long, planted int"
    return spark.createDataFrame(rows, schema)


def test_kmeans_recovers_planted_groups(spark):
    customers = _planted_customers(spark)
    result = seg.kmeans_segments(customers, starts=4)
    labelled = result.segments.join(customers.select("customer", "planted"), "customer")
    assert labelled.where(F.col("segment").isNull()).count() == 0
    assert labelled.where(F.col("customer") == "extreme").first()["segment"] == "outliers"
    pairs = labelled.where(F.col("planted") >= 0).groupBy("planted").agg(F.collect_set("segment").alias("s")).collect()
    assert all(len(r["s"]) == 1 for r in pairs)
    assert len({r["s"][0] for r in pairs}) == 4


def _legs(spark, rows):
    return spark.createDataFrame(rows, LEGS_SCHEMA)


def _habit_legs(spark, customers=120, legs_each=12, cadence=None):
    """Made-up legs: each customer repeats one route, classes of unequal size."""
    rng = random.Random(13)
    routes = [("A", "B"), ("C", "D"), ("E", "F"), ("G", "H")]
    weights = [0.5, 0.25, 0.15, 0.10]
    rows = []
    start = dt.datetime(2024, 1, 1, 8, 0, 0)
    for c in range(customers):
        route = rng.choices(routes, weights)[0]
        step = cadence[c % len(cadence)] if cadence else rng.randint(3, 40)
        for k in range(legs_each):
            ts = start + dt.timedelta(days=step * k, hours=rng.randint(0, 3))
            price = 50.0 + routes.index(route) * 10
            rows.append((f"p{c}_{k}", f"c{c}", route[0], route[1], f"m{routes.index(route)}", price, 1, ts, price, price, 0))
    return _legs(spark, rows)


def test_split_sizes_are_exact(spark):
    rows = trn.stratified_split(hist.keep_top_routes(hist.history_features(_habit_legs(spark))))
    counts = rows.groupBy("next_route").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("t")).collect()
    for r in counts:
        assert r["t"] == int(r["n"] * 0.2 + 0.5)


def test_history_ignores_partitioning_and_later_rows(spark):
    legs = _habit_legs(spark, customers=30, legs_each=8)
    full = hist.history_features(legs.repartition(5)).drop("next_route", "days_to_next")
    again = hist.history_features(legs.repartition(2, "leg_value")).drop("next_route", "days_to_next")
    assert sorted(full.collect()) == sorted(again.collect())
    cutoff = dt.datetime(2024, 3, 1)
    early = hist.history_features(legs.where(F.col("ts") < cutoff)).drop("next_route", "days_to_next")
    assert sorted(early.collect()) == sorted(full.where(F.col("ts") < cutoff).collect())


def test_approximate_fences_only_differ_near_the_fence(spark, tables_root):
    from farelane.plans import customers as customer_jobs

    data_dir = f"{tables_root}/sf0.01"
    customers = customer_jobs.profiles(spark, data_dir)
    exact = {r["customer"]: r["is_outlier"] for r in seg.iqr_outliers(customers).collect()}
    approx = {r["customer"]: r["is_outlier"] for r in seg.iqr_outliers(customers, approx=True).collect()}
    rows = customers.collect()
    features = ["recency", "frequency", "monetary", "mean_ticket", "n_destinations", "n_carriers"]
    ranges = {}
    for f in features:
        vals = np.array([r[f] for r in rows if r[f] is not None], dtype=float)
        a1, b1 = np.quantile(vals, 0.24), np.quantile(vals, 0.26)
        a3, b3 = np.quantile(vals, 0.74), np.quantile(vals, 0.76)
        ranges[f] = ((2.5 * a1 - 1.5 * b3, 2.5 * b1 - 1.5 * a3), (2.5 * a3 - 1.5 * b1, 2.5 * b3 - 1.5 * a1))
    for r in rows:
        if exact[r["customer"]] == approx[r["customer"]]:
            continue
        near = any(
            r[f] is not None and (lo[0] <= r[f] <= lo[1] or hi[0] <= r[f] <= hi[1]) for f, (lo, hi) in ranges.items()
        )
        assert near, r["customer"]


def test_approximate_medians_within_rank_error(spark, tables_root):
    from farelane.operators import profiles as prof
    from farelane.plans import customers as customer_jobs

    customers = customer_jobs.profiles(spark, f"{tables_root}/sf0.01")
    rows = customers.collect()
    for r in prof.approx_segment_medians(customers).collect():
        for f in ["recency", "frequency", "monetary", "mean_ticket", "n_destinations"]:
            vals = np.array([c[f] for c in rows if c["segment"] == r["segment"] and c[f] is not None], dtype=float)
            got = r[f"median_{f}"]
            if len(vals) == 0:
                assert got is None
                continue
            assert np.quantile(vals, 0.49) - 1e-9 <= got <= np.quantile(vals, 0.51) + 1e-9


def test_windowed_history_shuffles_once_and_stays_in_the_jvm(spark, tables_root):
    import re

    from farelane.sources import read_trip_legs

    df = hist.history_features(read_trip_legs(spark, f"{tables_root}/sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert [e.split("#")[0] for e in exchanges if "_n" not in e] == ["customer"]
    assert "EvalPython" not in plan


def test_kmeans_assignments_are_nearest_to_their_cluster_means(spark, tables_root):
    from farelane.plans import customers as customer_jobs

    customers = customer_jobs.profiles(spark, f"{tables_root}/sf0.01")
    result = seg.kmeans_segments(customers, starts=3)
    features = ["recency", "frequency", "monetary", "mean_ticket", "n_destinations", "n_carriers"]
    inliers = seg.flag_outliers(customers).where(~F.col("is_outlier"))
    scaled = result.scaling.scale(inliers, features).join(result.segments, "customer")
    rows = scaled.collect()
    flagged = {r["customer"] for r in seg.iqr_outliers(customers).where("is_outlier").collect()}
    segments = {r["customer"]: r["segment"] for r in result.segments.collect()}
    assert {c for c, s in segments.items() if s == "outliers"} == flagged
    labels = sorted({r["segment"] for r in rows})
    assert labels == ["cluster_1", "cluster_2", "cluster_3", "cluster_4"]
    points = np.array([[r[f] for f in features] for r in rows])
    assigned = np.array([labels.index(r["segment"]) for r in rows])
    means = np.array([points[assigned == k].mean(axis=0) for k in range(len(labels))])
    dist = ((points[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(points)), assigned]
    assert np.all(own <= dist.min(axis=1) + 1e-9)


def test_saved_segmentation_labels_customers_the_same_way(spark, scratch):
    customers = _planted_customers(spark)
    result = seg.kmeans_segments(customers, starts=3)
    result.save(f"{scratch}/segmentation")
    reloaded = seg.Segmentation.load(spark, f"{scratch}/segmentation")
    again = {r["customer"]: r["segment"] for r in reloaded.assign(customers).collect()}
    original = {r["customer"]: r["segment"] for r in result.segments.collect()}
    assert again == original


def test_history_takes_more_tasks_for_more_legs(spark, monkeypatch):
    legs = _habit_legs(spark)
    want = sorted(map(str, hist.history_features(legs).collect()))
    monkeypatch.setattr(hist, "TASK_ROWS", 10)
    got = hist.history_features(legs)
    assert got.rdd.getNumPartitions() >= legs.count() / 10 > 8
    assert sorted(map(str, got.collect())) == want


def test_one_large_history_takes_more_tasks_for_more_legs(spark, monkeypatch):
    legs = _habit_legs(spark).withColumn("customer", F.lit("0"))
    want = sorted(map(str, hist.history_features(legs).collect()))
    monkeypatch.setattr(hist, "TASK_ROWS", 5)
    got = hist.history_features(legs, hot_rows=50, block_rows=7)
    assert got.rdd.getNumPartitions() >= legs.count() / 5 > 16
    assert sorted(map(str, got.collect())) == want


def test_history_is_sorted_once_per_kind_of_value(spark):
    """A customer's whole history is one task's work, and each sort holds all of it."""
    legs = _habit_legs(spark)
    plan = hist.history_features(legs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") <= 6


def test_no_task_holds_a_history_of_more_than_300_000_legs(spark, monkeypatch):
    monkeypatch.setattr(hist, "TASK_ROWS", 10_000)
    ts = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")).cast("timestamp_ntz")
    made = {"purchase_id": F.col("id").cast("string"), "customer": F.lit("0"), "ts": ts}
    legs = spark.range(300_001).select(
        *[made.get(f.name, F.lit("1").cast(f.dataType)).cast(f.dataType).alias(f.name) for f in LEGS_SCHEMA]
    )
    held = hist.history_features(legs).groupBy(F.spark_partition_id()).agg(F.count("seq").alias("n"), F.max("seq").alias("last")).collect()
    assert sum(r["n"] for r in held) == max(r["last"] for r in held) == 300_001
    assert max(r["n"] for r in held) < 300_001
