import datetime as dt

from pyspark.sql import functions as F

from hourglass.functions import timekeys as tk
from hourglass.operators.lifecycle import retention_cutoff_key


def test_integer_keys(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 9, 7, 0),)], "ts timestamp_ntz")
    row = df.select(
        tk.date_sid("ts").alias("d"), tk.hour_sid("ts").alias("h"),
        tk.datehour_sid("ts").alias("dh"), tk.month_sid("ts").alias("m"),
    ).first()
    assert (row.d, row.h, row.dh, row.m) == (20240309, 7, 2024030907, 20240301)


def test_interval_labels(spark):
    labels = ["2024-03-08_05", "2024-03-08", "2024-03-08 20:00:00", "2024-02-30", "2024-03-08_05x", "", None, "2024-3-8"]
    df = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {
        r.label: (r.parsed, r.grain)
        for r in df.select("label", tk.parse_interval("label").alias("parsed"), tk.interval_grain("label").alias("grain")).collect()
    }
    assert got["2024-03-08_05"] == (dt.datetime(2024, 3, 8, 5), "hour")
    assert got["2024-03-08"] == (dt.datetime(2024, 3, 8), "day")
    assert got["2024-03-08 20:00:00"] == (dt.datetime(2024, 3, 8, 20), "full")
    for bad in ("2024-02-30", "2024-03-08_05x", "", None, "2024-3-8"):
        assert got[bad] == (None, None)


def test_day_pairs_with_short_last_step(spark):
    df = spark.createDataFrame([(dt.date(2015, 10, 1), dt.date(2015, 10, 11))], "a date, b date")
    pairs = df.select(F.explode(tk.day_pairs("a", "b", 3)).alias("p")).select("p.*").collect()
    assert [(p.pair_start.day, p.pair_end.day) for p in pairs] == [(1, 4), (4, 7), (7, 10), (10, 11)]
    one = spark.createDataFrame([(dt.date(2015, 10, 1), dt.date(2015, 10, 1))], "a date, b date")
    assert one.select(F.size(tk.day_pairs("a", "b", 3))).first()[0] == 0


def test_local_days_across_daylight_saving(spark):
    df = spark.createDataFrame(
        [("America/New_York", dt.date(2024, 3, 10)), ("America/New_York", dt.date(2024, 11, 3)),
         ("Asia/Kolkata", dt.date(2024, 3, 10)), ("UTC", dt.date(2024, 3, 10))],
        "zone string, d date",
    )
    rows = df.select(
        "zone", "d",
        tk.local_day_start_utc("d", "zone").alias("s"),
        tk.hours_between(tk.local_day_start_utc("d", "zone"), tk.local_day_end_utc("d", "zone")).alias("hours"),
    ).collect()
    hours = {(r.zone, r.d): r.hours for r in rows}
    assert hours[("America/New_York", dt.date(2024, 3, 10))] == 23
    assert hours[("America/New_York", dt.date(2024, 11, 3))] == 25
    assert hours[("UTC", dt.date(2024, 3, 10))] == 24
    start = {(r.zone, r.d): r.s for r in rows}
    assert start[("Asia/Kolkata", dt.date(2024, 3, 10))] == dt.datetime(2024, 3, 9, 18, 30)


def test_retention_months_are_31_days():
    assert retention_cutoff_key(dt.date(2024, 3, 31), "2 months", "date") == 20240129
    assert retention_cutoff_key(dt.date(2024, 3, 31), "2 months", "month") == 20240101
    assert retention_cutoff_key(dt.date(2024, 4, 2), "2 days", "date") == 20240331
