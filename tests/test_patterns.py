"""Regularities of the schedule against plain Python versions; all meetings are made up for the tests."""

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from schedule_analytics import schemas
from schedule_analytics.operators import pages, patterns
from schedule_analytics.sources.length_summaries import LengthSummaries

DAY = dt.date(2025, 3, 3)
AGENDA_ROWS = "agenda string, page_date date, pos int, begin_ts timestamp_ntz, end_ts timestamp_ntz, location string"


def _clock(minute, day=DAY):
    return dt.datetime.combine(day, dt.time()) + dt.timedelta(minutes=minute)


@pytest.mark.parametrize("rows_per_block", [4, 1000])
def test_overlaps_equal_a_comparison_of_all_meetings(spark, rows_per_block):
    rnd = random.Random(2)
    places = ["Sala 1", "sala  1.", "SALA-1", "Pátio", "Pátio", "Patio", " - ", "", None]
    rows = []
    for i in range(250):
        begin = rnd.choice([0, 600, rnd.randint(0, 1439)])
        end = min(1439, begin + rnd.choice([-30, 0, 1, 30, 45, 300]))
        rows.append((rnd.choice("abcd"), DAY + dt.timedelta(rnd.randint(0, 1)), i, begin, end, rnd.choice(places)))
    names = {"Sala 1": 1, "sala  1.": 1, "SALA-1": 1, "Pátio": 2, "Pátio": 2, "Patio": 3}
    want = set()
    for a, b in itertools.permutations(rows, 2):
        begin, end = max(a[3], b[3]), min(a[4], b[4])
        same = a[1] == b[1] and names.get(a[5]) and names.get(a[5]) == names.get(b[5])
        if a[0] < b[0] and same and begin < end:
            want.add((a[1], a[0], a[2], b[0], b[2], a[5], _clock(begin, a[1]), _clock(end, a[1])))
    df = spark.createDataFrame([(a, d, p, _clock(b, d), _clock(e, d), at) for a, d, p, b, e, at in rows], AGENDA_ROWS)
    got = patterns.meeting_overlaps(df, rows_per_block).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 50
    assert patterns.meeting_overlaps(df.where("false")).collect() == []


def _meetings(spark, rows):
    """Meetings of (title, begin, minutes, location)."""
    full = [(i, b, b + dt.timedelta(minutes=m), t, at) for i, (t, b, m, at) in enumerate(rows)]
    return spark.createDataFrame(full, schemas.MEETINGS)


def test_weekly_series_and_missed_weeks(spark):
    week = lambda *numbers: [DAY + dt.timedelta(days=7 * n) for n in numbers]
    planted = {"Reunião geral": week(0, 1, 3, 4, 7, 8, 9, 10, 12), "de obras": week(0, 1, 2), "Visita": week(0, 3, 6, 9)}
    rows = [(t, _clock(540, d), 60, None) for t, days in planted.items() for d in days]
    rows += [("REUNIÃO: geral", _clock(900, DAY), 30, "x"), ("Reunião geral", _clock(0, DAY + dt.timedelta(1)), 30, "x")]
    rows += [(t, _clock(0, d), 5, None) for t in (None, "", "!") for d in week(0, 1, 2, 3)]
    got = patterns.recurring_meetings(_meetings(spark, rows)).collect()
    assert sorted(map(tuple, got)) == [
        ("reunião geral", *week(0, 4), 4, week(2)),
        ("reunião geral", *week(7, 12), 5, week(11)),
    ]


def test_day_patterns_equal_a_direct_count(spark):
    rnd = random.Random(6)
    rows = [
        (f"a{i}", DAY, p, _clock(60 * rnd.choice([9, 9, 10, 15]) + rnd.choice([0, 29, 30])), _clock(1400), rnd.choice(["p", "q", "", None]))
        for i in range(60)
        for p in range(rnd.randint(1, 4))
    ]
    days = defaultdict(set)
    for agenda, _, _, begin, _, place in rows:
        days[agenda] |= {(begin.hour + (begin.minute >= 30),)} | ({place} if place is not None else set())
    counts = Counter(frozenset(c) for items in days.values() for n in range(2, 9) for c in itertools.combinations(items, n))
    want = {
        (tuple(sorted(x for x in p if isinstance(x, str))), tuple(sorted(x[0] for x in p if isinstance(x, tuple))), n, n / 60)
        for p, n in counts.items()
        if n * 20 >= 60
    }
    got = patterns.day_patterns(spark.createDataFrame(rows, AGENDA_ROWS)).collect()
    assert {(tuple(r.locations), tuple(r.hours), r.days, r.share) for r in got} == want and len(got) == len(want)
    assert patterns.day_patterns(spark.createDataFrame([], AGENDA_ROWS)).collect() == []


CALENDAR = "meeting_date date, is_business_day int, is_holiday int"


def test_expected_hours_are_the_least_squares_of_past_days(spark):
    rnd = random.Random(7)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(250)]
    calendar = [(d, 1, rnd.choice([0, 0, 0, 1, None])) for d in days]
    rows = [("t", _clock(500, d), rnd.randint(0, 200), None) for d in days[:150] for _ in range(rnd.randint(0, 3))]
    rows += [("t", _clock(500, days[149]), 60, None), ("t", _clock(500, dt.date(2020, 1, 1)), 60, None)]
    got = patterns.expected_hours(_meetings(spark, rows), spark.createDataFrame(calendar, CALENDAR)).collect()
    hours = Counter()
    for _, begin, minutes, _ in rows:
        hours[begin.date()] += minutes / 60
    design = np.array([[1, *np.eye(7)[d.weekday()], *np.eye(12)[d.month - 1], h == 1] for d, _, h in calendar], dtype=float)
    solution = np.linalg.lstsq(design[:150], np.array([hours[d] for d in days[:150]]), rcond=None)[0]
    want = dict(zip(days, design @ solution))
    assert len(got) == 250
    for r in got:
        past, known = r.meeting_date <= days[149], r.meeting_date.month <= 5
        assert r.hours == (pytest.approx(hours[r.meeting_date]) if past else None)
        assert r.expected_hours == (pytest.approx(want[r.meeting_date]) if known else None)
        assert (r.difference is None) == (not past)


def _cheapest_split(values, least):
    """All splits compared: (cost, periods, bounds)."""
    n, penalty = len(values), np.var(values) * math.log(len(values))
    splits = [c for k in range(n // least) for c in itertools.combinations(range(least, n), k)]
    found = []
    for cuts in splits:
        bounds = [0, *cuts, n]
        if all(b - a >= least for a, b in zip(bounds, bounds[1:])):
            cost = sum(np.var(values[a:b]) * (b - a) + penalty for a, b in zip(bounds, bounds[1:]))
            found.append((round(cost, 6), len(bounds), bounds))
    return min(found)[2]


def test_level_periods_equal_an_exhaustive_search():
    draw = np.random.default_rng(4)
    for _ in range(60):
        n = int(draw.integers(6, 17))
        values = np.repeat(draw.integers(0, 4, n // 3 + 1) * 3.0, 3)[:n] + draw.choice([0, 0, 0.5], n)
        assert patterns.level_periods(values, 3) == _cheapest_split(values, 3)
    assert patterns.level_periods(np.zeros(100)) == [0, 100]
    assert patterns.level_periods(np.ones(5)) == [0, 5] and patterns.level_periods(np.zeros(0)) == [0]


def test_workload_changes(spark):
    days = [DAY + dt.timedelta(i) for i in range(90)]
    calendar = spark.createDataFrame([(d, int(d.weekday() < 5), 0) for d in days], CALENDAR)
    business = [d for d in days if d.weekday() < 5]
    rows = [("t", _clock(0, d), 60 if i < 25 else 300, None) for i, d in enumerate(business[:50]) if i != 3]
    got = patterns.workload_changes(_meetings(spark, rows), calendar).collect()
    assert [(r.from_date, r.to_date, r.days) for r in got] == [(business[0], business[24], 25), (business[25], business[49], 25)]
    assert got[0].change is None and got[1].change == pytest.approx(5 - 24 / 25)
    assert patterns.workload_changes(_meetings(spark, []), calendar).collect() == []


def test_length_quantiles_from_summaries_of_single_months(spark, scratch):
    rnd = random.Random(8)
    rows = [
        ("t", _clock(0, dt.date(2024, rnd.randint(1, 6), 5)), int(rnd.expovariate(0.01)) - 10, rnd.choice(["a", "a", "a", "", None]))
        for _ in range(30_000)
    ]
    meetings = _meetings(spark, rows)
    summaries = LengthSummaries(spark, scratch)
    for month in range(1, 7):
        summaries.add(meetings.where(f"month(begin_ts) = {month}"))
    lengths = defaultdict(list)
    for _, begin, minutes, place in rows:
        if place is not None:
            for month in (None, begin.date().replace(day=1)):
                lengths[place, month].append(minutes)
    got = summaries.quantiles().collect()
    assert {(r.location, r.month_start): r.meetings for r in got} == {k: len(v) for k, v in lengths.items()}
    for r in got:
        group = np.array(lengths[r.location, r.month_start]) / 60
        for q, value in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            assert np.isclose(group, value).any()
            assert (group < value - 1e-9).mean() <= q + 0.01 and (group <= value + 1e-9).mean() >= q - 0.01


def test_a_days_page_is_its_latest_one_with_a_body_read_once(spark, scratch):
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    rows = [
        (1, "a", DAY, at(1), 200, "old"), (2, "a", DAY, at(2), 200, "new"), (3, "a", DAY, at(3), 200, None),
        (4, "a", DAY, at(4), 404, "error"), (2, "a", DAY, at(2), 200, "new"), (5, "b", DAY, at(1), 200, None),
    ]
    schema = "page_id long, agenda string, page_date date, fetched_at timestamp, http_status int, html string"
    spark.createDataFrame(rows, schema).write.parquet(scratch)
    table = spark.read.parquet(scratch)
    chosen = pages.chosen_pages(table)
    assert [tuple(r) for r in chosen.collect()] == [("a", DAY, 2, "new")]
    assert [tuple(r) for r in pages.chosen_pages(table, latest=False).collect()] == [("a", DAY, 1, "old")]
    assert chosen._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1


ITEM = (
    '<li class="item-compromisso"><span class="compromisso-inicio">{}</span><span class="compromisso-fim">{}</span>'
    '<span class="compromisso-titulo">t</span><span class="compromisso-local">l</span></li>'
)


def test_counts_and_hours_of_chosen_pages(spark):
    """Pages made up for the test: an older version, a bad clock, an incomplete item and an empty day."""
    at = lambda hour: dt.datetime(2025, 1, 1, hour)
    latest = ITEM.format("09h00", "10h30") + ITEM.format("11h00", "x") + '<li class="item-compromisso"></li>'
    rows = [
        (1, "a", DAY, at(1), 200, ITEM.format("08h00", "20h00")), (2, "a", DAY, at(2), 200, latest),
        (3, "b", DAY, at(1), 200, "<p>none</p>"), (4, "c", DAY, at(1), 503, None),
    ]
    schema = "page_id long, agenda string, page_date date, fetched_at timestamp, http_status int, html string"
    chosen = pages.chosen_pages(spark.createDataFrame(rows, schema))
    classified = pages.classify_records(pages.html_records(chosen))
    counts = pages.page_record_counts(chosen, classified).collect()
    assert sorted(map(tuple, counts)) == [("a", DAY, 2, 3, 1), ("b", DAY, 3, 0, 0)]
    hours = pages.agenda_daily_hours(chosen, pages.typed_meetings(classified)).collect()
    assert sorted(map(tuple, hours)) == [("a", DAY, 1.5), ("b", DAY, 0.0)]


def test_overlaps_read_the_meetings_once(spark):
    day, read = dt.date(2025, 1, 2), spark.sparkContext.accumulator(0)
    at = [dt.datetime(2025, 1, 2, hour) for hour in (9, 10)]
    meetings = spark.createDataFrame(
        [(agenda, day, 1, *at, "Sala A") for agenda in ("a", "b")],
        "agenda string, page_date date, pos int, begin_ts timestamp_ntz, end_ts timestamp_ntz, location string",
    )

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    assert patterns.meeting_overlaps(meetings.mapInArrow(count, meetings.schema)).count() == 1
    assert read.value == 2
