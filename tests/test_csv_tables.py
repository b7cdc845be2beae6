"""Comma-separated tables keep every value, in single tables and through a whole run."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farelane.columns import LEG_COLUMNS, PURCHASE_SCHEMA
from farelane.plans import stages
from farelane.sources import read_purchases, table_path, write_table
from farelane.sources.tables import read_csv

# Texts made up to break a careless reader or writer.
TEXTS = [
    "a", "", None, "\\N", 'q"uote', '"', '""', "back\\slash", "\\", '\\"', "line\nbreak", "cr\rx", "crlf\r\nx", " lead", "trail ",
    "\t", "a,b", "#x", "null", "NaN", "0012", "﻿mark", "\n", "é€", "x\\", '"a","b"', "'",
]


def test_every_text_number_and_time_comes_back(spark, scratch):
    numbers = [0.1, -0.0, 1e300, 5e-324, float("nan"), float("inf"), None, 123456789.123456789]
    rows = [(i, t, numbers[i % len(numbers)], f"2024-02-29 10:00:00.{i:06d}" if i % 3 else None) for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "i long, t string, d double, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    write_table(df.repartition(3), f"{scratch}/t", "csv")
    back = read_csv(spark, f"{scratch}/t", df.schema)
    assert back.dtypes == df.dtypes
    for a, b in zip(df.orderBy("i").collect(), back.orderBy("i").collect(), strict=True):
        assert (a["i"], a["t"], a["at"]) == (b["i"], b["t"], b["at"])
        assert a["d"] == b["d"] or math.isnan(a["d"]) and math.isnan(b["d"])


def test_purchase_exports_keep_their_texts(spark, scratch):
    rows = [(str(i), t, *["x"] * 8, 1.5, 2) for i, t in enumerate(TEXTS)]
    write_table(spark.createDataFrame(rows, PURCHASE_SCHEMA), f"{scratch}/p.csv", "csv")
    back = read_purchases(spark, f"{scratch}/p.csv").collect()
    assert sorted(back, key=lambda r: int(r[0])) == rows


@pytest.fixture(scope="module")
def csv_run(spark, small_dir):
    import tempfile

    purchases = table_path(small_dir, "ticket_purchases")
    return purchases, stages.run_all(spark, purchases, f"{tempfile.mkdtemp(prefix='farelane-test-')}/run", csv=True)


def test_a_run_hands_over_csv_files(spark, scratch, csv_run):
    purchases, layout = csv_run
    plain = stages.RunLayout(f"{scratch}/plain")
    stages.write_legs(spark, purchases, plain)
    assert sorted(layout.legs(spark).select(*LEG_COLUMNS).collect()) == sorted(plain.legs(spark).select(*LEG_COLUMNS).collect())
    headers = {
        "legs": "nk_ota_localizer_id,fk_contact,place_origin_departure,place_destination_departure,fk_departure_ota_bus_company,"
        "gmv_success,total_tickets_quantity_success,purchase_datetime,valor_passagem,valor_trecho,leg",
        "customers": "fk_contact,recencia,frequencia,monetario,ticket_medio,destinos_unicos,tempo_entre_compras,std_valor_trecho,"
        "empresas_diferentes,meses_distintos,dias_semana_distintos,cluster",
        "repurchase": "fk_contact,recencia,frequencia,monetario,preve_comprar_7_dias,preve_comprar_30_dias,dias_ate_proxima",
        "route_predictions": "fk_contact,trecho_real,trecho_previsto,cluster",
    }
    for name, header in headers.items():
        assert spark.read.text(layout.path(name)).where(F.col("value") == header).count() > 0, name


def test_segment_reports_add_up_to_the_holdout(spark, csv_run):
    _, layout = csv_run
    predictions = spark.read.parquet(layout.path("predictions"))
    segments = {r["customer"]: r["segment"] for r in layout.customers(spark).collect()}
    assert all(r["segment"] == segments[r["customer"]] for r in predictions.collect())
    by_segment = spark.read.parquet(layout.path("metrics/route_report_by_segment"))
    labels = by_segment.where("label not in ('macro avg', 'weighted avg')")
    assert labels.agg(F.sum("support")).first()[0] == predictions.count()


def test_formats_do_not_mix(spark, csv_run):
    purchases, layout = csv_run
    assert stages.stage_done(spark, layout, "prepare", stages.source_version(spark, purchases, layout))
    assert not stages.stage_done(spark, layout, "prepare", stages.input_version(spark, purchases))
