"""Reports with fixed expected values, on small tables made up for the test."""

import datetime as dt

from schedule_analytics import schemas
from schedule_analytics.functions.html_fields import extract_records
from schedule_analytics.operators import calendar as cal_ops
from schedule_analytics.operators import pages, workload
from schedule_analytics.sources.tables import read_calendar_csv


def _at(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_occupied_hours_count_shared_time_once(spark):
    spans = [
        (_at(2, 9), _at(2, 11)), (_at(2, 10), _at(2, 12)), (_at(2, 10), _at(2, 10, 30)), (_at(2, 9), _at(2, 11)),
        (_at(2, 14), _at(2, 13)), (_at(2, 15), _at(2, 15, 30)),
        (_at(3, 9), _at(3, 9)), (_at(4, 8), _at(4, 18)), (_at(4, 9), _at(4, 10)), (_at(4, 17), _at(4, 19)),
    ]
    df = spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(spans)], schemas.MEETINGS)
    got = {r.meeting_date.day: (r.hours, r.occupied_hours) for r in workload.occupied_hours_by_day(df).collect()}
    assert got == {2: (6.0, 3.5), 3: (0.0, 0.0), 4: (13.0, 11.0)}


def test_spellings_of_a_place_share_a_name(spark):
    texts = ["Sala 1"] * 2 + ["SALA-1", "sala 1 "] + ["Sede\u0301", "Sed\u00e9", "Sede", "--", "", "-", None]
    df = spark.createDataFrame([(i, _at(2, 9), _at(2, 9), None, t) for i, t in enumerate(texts)], schemas.MEETINGS)
    got = {r.location: (r.meetings, r.standard_name) for r in workload.standard_locations(df).collect()}
    assert got == {
        "Sala 1": (2, "Sala 1"), "SALA-1": (1, "Sala 1"), "sala 1 ": (1, "Sala 1"),
        "Sede\u0301": (1, "Sede\u0301"), "Sed\u00e9": (1, "Sede\u0301"), "Sede": (1, "Sede"),
        "--": (1, "--"), "": (1, ""), "-": (1, "-"),
    }


def test_change_against_the_month_before(spark):
    day = dt.date
    cal = [(day(2024, m, 5), day(2024, m, 1)) for m in range(1, 6)]
    rows = [(day(y, m, d), s) for y, m, d, s in [(2024, 2, 5, 2), (2024, 4, 5, 5), (2023, 1, 1, 9)]]
    meetings = spark.createDataFrame(
        [(i, dt.datetime(d.year, d.month, d.day, 9), dt.datetime(d.year, d.month, d.day, 9 + s), None, None)
         for i, (d, s) in enumerate(rows)],
        schemas.MEETINGS,
    )
    calendar = spark.createDataFrame([(*c, "x") for c in cal], "meeting_date date, month_start date, weekday_name string")
    got = workload.month_over_month_change(meetings, calendar).orderBy("month_start").collect()
    assert [(r.month_start.month, r.hours, r.previous_hours, r.change) for r in got] == [
        (2, 2.0, None, None), (3, 0.0, 2.0, -2.0), (4, 5.0, 0.0, 5.0)
    ]


def test_durations_ignore_clock_changes(spark):
    df = spark.createDataFrame([(1, dt.datetime(2018, 11, 4), dt.datetime(2018, 11, 4, 9), None, None)], schemas.MEETINGS)
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert workload.hours_by_day(df).first().hours == 9.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_field_values_come_from_one_child():
    fields = "<i class=f>{}</i>"
    cases = {
        "a &amp; b": "a & b", "<b>x</b>": "x", "<b><u>x</u></b>": None, "": None, "x<br>y": None, "<!-- n -->": None,
        "x<!-- n -->": None, "<b><!-- n --></b>": None, " pad ": " pad ",
    }
    for inner, value in cases.items():
        assert extract_records(f"<li class='item k'>{fields.format(inner)}</li>", "item", ("f",)) == [{"f": value}]


def test_calendar_from_a_csv_file(spark, tmp_path):
    file = tmp_path / "calendar.csv"
    file.write_text(
        "ano,data,mes_referencia,dia_da_semana,dia_util,feriado,semana_do_ano,mes,nota\n"
        "2024,02/01/2024,1/1/2024,Terça-feira,1,0,,1,x\n2024,late,1/1/2024,?,1,0,1,1,x\n",
        encoding="utf-8",
    )
    rows = cal_ops.type_calendar(read_calendar_csv(spark, str(file))).collect()
    assert [(r.meeting_date, r.weekday_name, r.is_business_day, r.week_of_year) for r in rows] == [
        (dt.date(2024, 1, 2), "Terça-feira", 1, None)
    ]


def test_date_spine_has_every_day_once(spark):
    days = pages.date_spine(spark, dt.date(2024, 2, 27), dt.date(2024, 3, 1)).collect()
    assert sorted(r[0].day for r in days) == [1, 27, 28, 29]
    assert pages.date_spine(spark, dt.date(2024, 3, 2), dt.date(2024, 3, 1)).collect() == []
