import datetime as dt

from pyspark.sql import functions as F

from schedule_analytics.functions.calendar_text import parse_day_first_date, parse_int
from schedule_analytics.functions.clock import clock_is_valid, duration_seconds, parse_clock, round_to_hour
from schedule_analytics.operators.workload import weekday_position


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_parse_clock(spark):
    texts = ["09h30", "09H30", "9h5", "24h00", "10h60", "9h", None, "", " 9h00", "9h00\n", "１9h00", "23h59", "0h0"]
    got = one(spark, parse_clock(F.lit(dt.date(2021, 1, 5)), F.col("t")), [(t,) for t in texts], "t string")
    d = dt.datetime(2021, 1, 5)
    assert got == [
        d.replace(hour=9, minute=30), d.replace(hour=9, minute=30), d.replace(hour=9, minute=5),
        None, None, None, None, None, None, None, None, d.replace(hour=23, minute=59), d,
    ]
    valid = one(spark, clock_is_valid("t"), [(t,) for t in texts], "t string")
    assert valid == [True, True, True] + [False] * 8 + [True, True]


def test_round_to_hour_and_duration(spark):
    rows = [(dt.datetime(2021, 1, 1, 9, 29, 59),), (dt.datetime(2021, 1, 1, 9, 30),), (dt.datetime(2021, 1, 1, 23, 30),)]
    assert one(spark, round_to_hour("t"), rows, "t timestamp_ntz") == [9, 10, 0]
    got = one(
        spark,
        duration_seconds("b", "e") / 3600.0,
        [(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 1, 1))],
        "b timestamp_ntz, e timestamp_ntz",
    )
    assert got == [-22.0]


def test_day_first_dates_and_ints(spark):
    texts = ["02/01/2019", "2/1/2019", "31/12/2024", "2019-01-02", None, "x"]
    assert one(spark, parse_day_first_date("t"), [(t,) for t in texts], "t string") == [
        dt.date(2019, 1, 2), dt.date(2019, 1, 2), dt.date(2024, 12, 31), None, None, None,
    ]
    assert one(spark, parse_int("t"), [("1",), ("0",), (None,), ("x",)], "t string") == [1, 0, None, None]


def test_weekday_position(spark):
    names = ["Domingo", "Sábado", "Terça-feira", "Funday", None]
    assert one(spark, weekday_position("w"), [(n,) for n in names], "w string") == [1, 7, 3, None, None]
