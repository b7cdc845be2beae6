"""Stage three's queries share one fit, whose parts agree with separate computations."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from farelane.operators import metrics as met
from farelane.plans import legs as jobs
from farelane.plans import purchases as purchase_jobs


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    return jobs.fitted_run(spark, small_dir)


def test_scaling_statistics_are_those_of_the_training_rows(spark, small_dir, fitted):
    found = {r["feature"]: (r["mean"], r["std"]) for r in jobs.standardize(spark, small_dir).collect()}
    used = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(fitted.path("scaling")).collect()}
    assert set(found) == set(used) and len(found) == 15
    assert all(found[f] == pytest.approx(used[f]) for f in found)
    rows = spark.read.parquet(fitted.path("training_rows")).where("not is_test").toPandas()
    for f in ("recency", "prior_spend", "tenure"):
        assert found[f] == pytest.approx((rows[f].mean(), rows[f].std(ddof=0)))


def test_holdout_reports_match_the_predictions(spark, small_dir):
    pred = jobs.next_purchase_models(spark, small_dir).toPandas()
    report = {r["label"]: r for r in jobs.holdout_route_report(spark, small_dir).collect()}
    for route, rows in pred.groupby("actual_route"):
        hits = (rows["predicted_route"] == route).sum()
        assert report[route]["support"] == len(rows) and report[route]["recall"] == pytest.approx(hits / len(rows))
    rmse = jobs.holdout_days_rmse(spark, small_dir).first()
    assert rmse["n"] == len(pred) and rmse["rmse"] == pytest.approx(((pred["actual_days"] - pred["predicted_days"]) ** 2).mean() ** 0.5)
    by_segment = jobs.holdout_report_by_segment(spark, small_dir).where(~F.col("label").isin("macro avg", "weighted avg"))
    assert by_segment.agg(F.sum("support")).first()[0] == len(pred)
    assert met.prediction_accuracy(spark.createDataFrame(pred[["actual_route", "predicted_route"]]).toDF("actual", "predicted")).count() > 0


def test_ordered_legs_come_in_order(spark, small_dir):
    rows = jobs.order_history(spark, small_dir).collect()
    assert [r["pos"] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r["fk_contact"], r["purchase_datetime"], r["leg"], r["nk_ota_localizer_id"]) for r in rows]
    assert keys == sorted(keys)


def test_purchase_window_is_read_by_the_text_of_the_date(spark, small_dir):
    plan = purchase_jobs.trailing_window(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date_purchase" in plan


def test_hidden_purchase_ids_keep_legs_together(spark, small_dir):
    from farelane.operators.pseudonyms import hide_purchase_ids

    legs = jobs.legs(spark, small_dir)
    hidden, dictionary = hide_purchase_ids(legs)
    assert hidden.columns == legs.columns and hidden.count() == legs.count()
    assert hidden.select("purchase_id").distinct().count() == dictionary.count() == legs.select("purchase_id").distinct().count()
    assert hidden.join(legs, "purchase_id", "left_semi").isEmpty()
