"""Hand-checked edge cases on twelve made-up purchases.

The rows below are invented for the test: they cover the window cutoff, a
refund that sets the anchor, zero amounts and tickets, a midnight crossing,
a round trip with a different way back, a missing return origin and
customers exactly on the 3 and 15-day limits.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelane.columns import PURCHASE_SCHEMA
from farelane.operators import customers as cust
from farelane.operators import history as hist
from farelane.operators import prepare as prep
from farelane.operators import pseudonyms as pseudo
from farelane.sources import read_purchases, write_table

# Made-up purchases (no real customer, terminal or carrier).
ROWS = [
    ("t01", "a", "2024-01-01", "12:00:00", "X", "Y", "0", "0", "m", "1", 50.0, 1),
    ("t02", "a", "2024-01-01", "12:00:01", "X", "Z", "0", "0", "n", "1", 100.0, 2),
    ("t03", "a", "2024-03-01", "23:00:00", "X", "Y", "0", "0", "m", "1", 30.0, 1),
    ("t04", "a", "2024-03-02", "01:00:00", "X", "Y", None, None, "m", "1", 40.0, 1),
    ("t05", "a", "2024-06-10", "08:00:00", "X", "Z", "0", "0", "n", "1", 80.0, 1),
    ("t06", "a", "2024-12-20", "10:00:00", "Y", "X", "0", "0", "m", "1", 60.0, 3),
    ("t07", "b", "2024-05-05", "09:00:00", "Y", "W", "W", "Y", "n", "k", 200.0, 2),
    ("t08", "c", "2024-12-15", "10:00:00", "Z", "0", "0", "0", "1", "1", 70.0, 1),
    ("t09", "0", "2024-12-30", "10:00:00", "X", "Y", "0", "0", "m", "1", 10.0, 1),
    ("t10", "d", "2024-12-31", "12:00:00", "X", "Y", "0", "0", "m", "1", -10.0, 1),
    ("t11", "e", "2024-07-01", "00:00:00", "X", "Y", "0", "0", "m", "1", 0.0, 1),
    ("t12", "f", "2024-12-27", "09:00:00", "X", "Y", "0", "0", "m", "1", 25.0, 0),
]

EXPECTED_CUSTOMERS = {
    # customer: recency, frequency, monetary, mean_ticket, std_ticket, mean_gap, min_gap,
    #           n_destinations, n_carriers, n_months, n_weekdays, buy_7d, buy_30d
    "0": (0, 1, 10.0, 10.0, None, None, None, 1, 1, 1, 1, 1, 1),
    "a": (10, 5, 220.0, 44.0, 23.0217, 88.25, 0, 3, 2, 4, 3, 1, 1),
    "b": (239, 2, 100.0, 50.0, 0.0, 0.0, 0, 2, 2, 1, 1, 1, 1),
    "c": (15, 1, 70.0, 70.0, None, None, None, 1, 1, 1, 1, 0, 1),
    "f": (3, 1, 0.0, None, None, None, None, 1, 1, 1, 1, 1, 1),
}

EXPECTED_HISTORY_A = {
    # purchase: seq, gap, days_to_next, prior_spend, prior_mean_ticket, prior_mean_gap, tenure,
    #           mode_route, previous_route, n_destinations
    "t02": (1, None, 60, 0.0, 50.0, 0.0, 0, "X - Z", "X - Z", 1),
    "t03": (2, 60, 0, 50.0, 50.0, 0.0, 60, "X - Z", "X - Z", 2),
    "t04": (3, 0, 100, 80.0, 40.0, 60.0, 60, "X - Z", "X - Y", 2),
    "t05": (4, 100, 193, 120.0, 40.0, 30.0, 160, "X - Y", "X - Y", 2),
    "t06": (5, 193, None, 200.0, 50.0, 53.3333, 353, "X - Z", "X - Z", 3),
}


@pytest.fixture()
def purchases(spark):
    return spark.createDataFrame(ROWS, PURCHASE_SCHEMA)


def _approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) < 1e-4


def test_window_and_amount_filters(purchases):
    legs = prep.clean_legs(purchases)
    ids = sorted(r["purchase_id"] for r in legs.select("purchase_id").distinct().collect())
    assert ids == ["t02", "t03", "t04", "t05", "t06", "t07", "t08", "t09", "t12"]
    assert legs.count() == 10


def test_return_leg_actual_and_duplicate(purchases):
    actual = prep.clean_legs(purchases).where(F.col("purchase_id") == "t07").orderBy("leg").collect()
    assert [(r["origin"], r["destination"], r["carrier"], r["leg_value"]) for r in actual] == [
        ("Y", "W", "n", 50.0),
        ("W", "Y", "k", 50.0),
    ]
    dup = prep.clean_legs(purchases, return_leg="duplicate").where(F.col("purchase_id") == "t07").collect()
    assert {(r["origin"], r["destination"], r["carrier"]) for r in dup} == {("Y", "W", "n")}


def test_customer_table(purchases):
    legs = prep.clean_legs(purchases)
    features = {r["customer"]: r for r in cust.customer_features(legs).collect()}
    repurchase = {r["customer"]: r for r in cust.repurchase_table(legs).collect()}
    assert set(features) == set(EXPECTED_CUSTOMERS)
    for customer, exp in EXPECTED_CUSTOMERS.items():
        f, r = features[customer], repurchase[customer]
        got = (
            f["recency"], f["frequency"], f["monetary"], f["mean_ticket"], f["std_ticket"], f["mean_gap"],
            r["min_gap"], f["n_destinations"], f["n_carriers"], f["n_months"], f["n_weekdays"],
            r["buy_7d"], r["buy_30d"],
        )
        assert all(_approx(g, e) for g, e in zip(got, exp)), (customer, got, exp)


def test_history_of_one_customer(purchases):
    legs = prep.clean_legs(purchases)
    rows = {r["purchase_id"]: r for r in hist.history_features(legs).where(F.col("customer") == "a").collect()}
    for pid, exp in EXPECTED_HISTORY_A.items():
        r = rows[pid]
        gap = r["recency"] if r["seq"] > 1 else None
        got = (
            r["seq"], gap, r["days_to_next"], r["prior_spend"], r["prior_mean_ticket"], r["prior_mean_gap"],
            r["tenure"], r["mode_route"], r["previous_route"], r["n_destinations"],
        )
        assert all(_approx(g, e) if isinstance(e, float) else g == e for g, e in zip(got, exp)), (pid, got, exp)


def test_first_mean_ticket_stays_within_customer(purchases):
    legs = prep.clean_legs(purchases)
    first_b = hist.history_features(legs).where((F.col("customer") == "b") & (F.col("seq") == 1)).first()
    assert first_b["prior_mean_ticket"] == 50.0


def test_pseudonym_order(purchases):
    legs = prep.clean_legs(purchases)
    dicts = pseudo.build_dictionaries(legs)
    places = {r["place"]: r["label"] for r in dicts.places.collect()}
    carriers = {r["carrier"]: r["label"] for r in dicts.carriers.collect()}
    customers = {r["customer"]: r["label"] for r in dicts.customers.collect()}
    assert places == {"X": "rodoviaria_1", "Y": "rodoviaria_2", "W": "rodoviaria_3", "Z": "rodoviaria_4"}
    assert carriers == {"m": "empresa_1", "n": "empresa_2", "k": "empresa_3"}
    assert customers == {"a": "cliente_1", "b": "cliente_2", "c": "cliente_3", "f": "cliente_4"}
    renamed = pseudo.apply_dictionaries(legs, dicts)
    assert renamed.where(F.col("customer") == "0").count() == 1
    assert renamed.where(F.col("destination") == "0").count() == 1


def test_csv_round_trip_keeps_codes_as_text(spark, scratch):
    rows = [r[:4] + ("0123", " 7") + r[6:] for r in ROWS]
    df = spark.createDataFrame(rows, PURCHASE_SCHEMA)
    write_table(df, f"{scratch}/purchases.csv", fmt="csv")
    back = read_purchases(spark, f"{scratch}/purchases.csv", fmt="csv")
    assert back.count() == len(ROWS)
    first = back.where(F.col("nk_ota_localizer_id") == "t01").first()
    assert (first["place_origin_departure"], first["place_destination_departure"]) == ("0123", " 7")
    assert back.schema["gmv_success"].dataType.typeName() == "double"


def test_missing_columns_are_named(spark):
    df = spark.createDataFrame([("x", "y")], "nk_ota_localizer_id string, other string")
    with pytest.raises(ValueError) as err:
        from farelane.sources import select_purchases

        select_purchases(df)
    assert "fk_contact" in str(err.value) and "gmv_success" in str(err.value)


def test_legs_export_with_the_older_customer_column(spark, small_dir):
    from farelane.sources import legs_from_export, table_path

    raw = spark.read.parquet(table_path(small_dir, "trip_legs"))
    renamed = legs_from_export(raw.withColumnRenamed("fk_contact", "cliente"))
    assert renamed.columns[1] == "customer"
    assert sorted(renamed.collect()) == sorted(legs_from_export(raw).collect())
