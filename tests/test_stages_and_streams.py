"""The resumable four-stage run and the restartable streams."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from farelane.operators.customers import customer_rfm, repurchase_table
from farelane.operators.prepare import purchase_legs_unwindowed
from farelane.plans import stages
from farelane.sources import read_purchases, read_trip_legs, table_path
from farelane.streaming import legs_stream, repurchase_stream


def _files(path):
    return sorted((p, os.path.getmtime(p)) for p in glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_full_run_writes_every_output_and_resumes(spark, small_dir, scratch):
    out = f"{scratch}/run"
    purchases = table_path(small_dir, "ticket_purchases")
    layout = stages.RunLayout(out)
    stages.prepare_stage(spark, purchases, layout)
    source = stages.input_version(spark, purchases)
    stages.mark_done(spark, layout, "prepare", source)
    legs_before = _files(layout.path("legs"))
    stages.run_all(spark, purchases, out)
    for name in ["legs", "customers", "repurchase", "predictions", "models/route_model", "scores", "profile",
                 "segment_labels", "charts/sizes", "charts/box_stats", "charts/pair_bins", "charts/density",
                 "metrics/route_report", "metrics/days_rmse", "dictionaries/places"]:
        assert os.path.exists(layout.path(name)), name
    assert _files(layout.path("legs")) == legs_before
    for stage in stages.STAGES:
        assert stages.stage_done(spark, layout, stage, source)
        assert not stages.stage_done(spark, layout, stage, "another export")
    repurchase = spark.read.parquet(layout.path("repurchase"))
    legs = spark.read.parquet(layout.path("legs"))
    assert repurchase.count() == legs.select("customer").distinct().count()
    profile_before = _files(layout.path("profile"))
    stages.run_all(spark, purchases, out)
    assert _files(layout.path("profile")) == profile_before
    os.rename(layout.path("repurchase"), f"{scratch}/moved")
    assert not stages.stage_done(spark, layout, "repurchase", source)
    stages.run_all(spark, purchases, out)
    assert spark.read.parquet(layout.path("repurchase")).count() == legs.select("customer").distinct().count()
    stages.mark_started(spark, layout, "prepare")
    assert not any(stages.stage_done(spark, layout, stage, source) for stage in stages.STAGES)


def test_later_stage_fails_clearly_without_legs(spark, scratch):
    layout = stages.RunLayout(f"{scratch}/empty")
    with pytest.raises(FileNotFoundError, match="legs"):
        stages.repurchase_stage(spark, layout)
    with pytest.raises(FileNotFoundError, match="customers"):
        stages.profile_stage(spark, layout)


def _split_source(spark, small_dir, target, parts):
    rows = read_purchases(spark, table_path(small_dir, "ticket_purchases")).withColumn("_part", F.abs(F.hash("nk_ota_localizer_id")) % parts)
    for i in range(parts):
        rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{target}/part={i}")


def test_legs_stream_survives_restart(spark, small_dir, scratch):
    source = f"{scratch}/source"
    os.makedirs(source)
    _split_source(spark, small_dir, f"{scratch}/staging", 3)
    out, ckpt = f"{scratch}/legs", f"{scratch}/ckpt"
    for i in range(3):
        os.rename(f"{scratch}/staging/part={i}", f"{source}/part={i}")
        query = legs_stream.start_legs_stream(spark, source, out, ckpt, max_files_per_trigger=1)
        query.awaitTermination()
    got = sorted(spark.read.parquet(out).collect())
    batch = purchase_legs_unwindowed(read_purchases(spark, table_path(small_dir, "ticket_purchases")))
    assert got == sorted(batch.collect())


@pytest.mark.parametrize(
    "job", [legs_stream.streaming_legs_job, repurchase_stream.streaming_customer_rfm_job, repurchase_stream.streaming_repurchase_rules_job]
)
def test_streams_read_folders_of_part_files(spark, small_dir, scratch, job):
    for name in ("ticket_purchases", "trip_legs"):
        spark.read.parquet(table_path(small_dir, name)).repartition(3).write.parquet(table_path(scratch, name))
    got, expected = (sorted(job(spark, d).drop("monetary").collect()) for d in (scratch, small_dir))
    assert got and got == expected


@pytest.mark.parametrize("folder,n_batches", [("sf0.001", 3), ("odd", 5)])
def test_repurchase_streams_match_batch_after_restarts(spark, tables_root, scratch, folder, n_batches):
    small_dir = f"{tables_root}/{folder}"
    legs = spark.read.parquet(table_path(small_dir, "trip_legs"))
    source = f"{scratch}/legs_source"
    parts = legs.withColumn("_part", F.abs(F.hash("nk_ota_localizer_id")) % n_batches)
    for i in range(n_batches):
        parts.where(F.col("_part") == i).drop("_part").write.parquet(f"{scratch}/legs_staging/part={i}")
    os.makedirs(source)
    root, ckpt = f"{scratch}/rep", f"{scratch}/rep_ckpt"
    rfm_root, rfm_ckpt = f"{scratch}/rfm", f"{scratch}/rfm_ckpt"
    for i in range(n_batches):
        os.rename(f"{scratch}/legs_staging/part={i}", f"{source}/part={i}")
        stream = repurchase_stream.legs_stream(spark, source, max_files_per_trigger=1)
        repurchase_stream.start_repurchase_stream(spark, stream, root, ckpt).awaitTermination()
        stream = repurchase_stream.legs_stream(spark, source, max_files_per_trigger=1)
        repurchase_stream.start_customer_rfm_stream(spark, stream, rfm_root, rfm_ckpt).awaitTermination()
    batch_legs = read_trip_legs(spark, small_dir)
    expected = sorted(repurchase_table(batch_legs).collect())
    got = sorted(repurchase_stream.read_repurchase(spark, root).collect())
    assert [r["customer"] for r in got] == [r["customer"] for r in expected]
    for g, e in zip(got, expected):
        assert g["recency"] == e["recency"] and g["frequency"] == e["frequency"] and g["min_gap"] == e["min_gap"]
        assert g["monetary"] == pytest.approx(e["monetary"])
    rfm = {r["customer"]: r for r in repurchase_stream.read_customer_rfm(spark, rfm_root).collect()}
    for e in customer_rfm(batch_legs).collect():
        assert rfm[e["customer"]]["frequency"] == e["frequency"]
        assert rfm[e["customer"]]["recency"] == e["recency"]
