"""Column expressions checked against plain Python on generated values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farelane.functions import parse_purchase_ts, whole_days

moments = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(moments, moments), min_size=1, max_size=60))
def test_whole_days_is_floor_of_elapsed_days(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    expected = [(b - a) // dt.timedelta(days=1) for a, b in pairs]
    assert got == expected


def test_whole_days_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        df = spark.createDataFrame(
            [(dt.datetime(2018, 11, 3, 12, 0), dt.datetime(2018, 11, 4, 12, 30))], "a timestamp_ntz, b timestamp_ntz"
        )
        assert df.select(whole_days("a", "b")).first()[0] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-/: ", max_size=12),
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2040, 1, 1)).map(lambda d: d.isoformat()),
)
times = st.one_of(
    st.none(),
    st.text(alphabet="0123456789: ", max_size=9),
    st.times().map(lambda t: t.strftime("%H:%M:%S")),
)


def _python_parse(d, t):
    if d is None or t is None or len(d) != 10 or len(t) != 8:
        return None
    if not (d[4] == d[7] == "-" and t[2] == t[5] == ":"):
        return None
    digits = d[:4] + d[5:7] + d[8:] + t[:2] + t[3:5] + t[6:]
    if not digits.isdigit() or not digits.isascii():
        return None
    try:
        return dt.datetime.strptime(f"{d} {t}", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, times), min_size=1, max_size=80))
def test_purchase_timestamps_are_strict(spark, pairs):
    df = spark.createDataFrame(pairs, "d string, t string")
    got = [r[0] for r in df.select(parse_purchase_ts(F.col("d"), F.col("t"))).collect()]
    assert got == [_python_parse(d, t) for d, t in pairs]
