import datetime as dt

from schedule_analytics.operators import workload
from tests.workload_fixture import AS_OF, frames

D = dt.date


def as_dict(df, key, val):
    return {r[key]: r[val] for r in df.collect()}


def test_monthly_and_weekday(spark):
    meetings, cal = frames(spark)
    assert as_dict(workload.hours_by_month(meetings, cal), "month_start", "hours") == {
        D(2020, 12, 1): 3.0, D(2021, 1, 1): 6.25,
    }
    assert as_dict(workload.baseline_by_month(meetings, cal), "month_start", "baseline_hours") == {
        D(2020, 12, 1): 16, D(2021, 1, 1): 32,
    }
    assert as_dict(workload.hours_by_weekday(meetings, cal), "weekday_name", "hours") == {
        "Segunda-feira": 0.0, "Terça-feira": 6.0, "Quarta-feira": 3.0, "Sábado": 0.25,
    }
    base = {r.weekday_pos: r.baseline_hours for r in workload.baseline_by_weekday(meetings, cal).collect()}
    assert base == {1: 0, 2: 8, 3: 8, 4: 8, 5: 8, 6: 0, 7: 0}


def test_counts_and_daily(spark):
    meetings, cal = frames(spark)
    assert as_dict(workload.meetings_by_start_hour(meetings), "begin_hour", "meetings") == {
        0: 1, 8: 2, 9: 1, 10: 1, 14: 1, 15: 1,
    }
    assert as_dict(workload.meetings_by_location(meetings), "location", "meetings") == {"A": 4, "B": 1, "a": 1}
    assert as_dict(workload.hours_by_day(meetings), "meeting_date", "hours") == {
        D(2020, 12, 29): 1.0, D(2020, 12, 30): 3.0, D(2021, 1, 2): 0.25, D(2021, 1, 4): 0.0, D(2021, 1, 5): 6.0,
    }
    profile = {r.hour: (r.days_starting, r.days_ending) for r in workload.day_start_end_profile(meetings).collect()}
    assert profile == {0: (1, 1), 8: (2, 0), 9: (1, 1), 10: (1, 1), 14: (0, 1), 16: (0, 1)}


def test_cumulative(spark):
    meetings, cal = frames(spark)
    rows = sorted(workload.cumulative_hours(meetings, cal, AS_OF).collect(), key=lambda r: r.meeting_date)
    assert [r.cum_hours for r in rows] == [3, 3, 3, 3.25, 3.25, 3.25, 9.25, 9.25]
    assert [r.cum_baseline_hours for r in rows] == [8, 16, 16, 16, 16, 24, 32, 40]
    cwh = {r.meeting_date: r.hours for r in workload.calendar_with_hours(meetings, cal, AS_OF).collect()}
    assert cwh[D(2021, 1, 4)] == 0.0 and cwh[D(2021, 1, 6)] is None and D(2021, 2, 1) not in cwh


def test_results_do_not_depend_on_partitioning(spark):
    meetings, cal = frames(spark)
    a = sorted(workload.hours_by_month(meetings.repartition(7), cal).collect())
    b = sorted(workload.hours_by_month(meetings.coalesce(1), cal).collect())
    assert a == b
