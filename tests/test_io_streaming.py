import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from schedule_analytics import schemas
from schedule_analytics.operators import calendar as cal_ops
from schedule_analytics.operators import pages as page_ops
from schedule_analytics.operators import workload
from schedule_analytics.sources.calendar_store import CalendarStore
from schedule_analytics.sources.daily_table import DailyHoursTable
from schedule_analytics.sources.tables import read_agenda_pages, read_meetings, stream_path
from schedule_analytics.streaming import daily_hours, page_ingest


def feed_rows():
    day = dt.date(2024, 1, 1)
    out = []
    for i in range(10):
        d = day + dt.timedelta(days=i)
        out.append((f"{d.day}/{d.month}/{d.year}", f"1/{d.month}/{d.year}", "X", "1" if d.weekday() < 5 else "0", "0", None, str(d.month), str(d.year)))
    return out


def test_calendar_load_skips_stored_days_and_rejects_conflicts(spark, scratch):
    store = CalendarStore(spark, f"{scratch}/cal")
    feed = spark.createDataFrame(feed_rows() + feed_rows()[:3] + [("bad", "1/1/2024", "X", "1", "0", "1", "1", "2024")], schemas.CALENDAR_FEED)
    assert store.load(feed) == 10
    assert store.load(feed) == 0
    assert store.read().count() == 10
    conflicting = spark.createDataFrame(
        [("01/01/2024", "1/1/2024", "X", "1", "0", None, "1", "2024"), ("1/1/2024", "1/1/2024", "X", "0", "0", None, "1", "2024")],
        schemas.CALENDAR_FEED,
    )
    with pytest.raises(cal_ops.ConflictingCalendarRows):
        CalendarStore(spark, f"{scratch}/cal2").load(conflicting)


def test_streams_of_two_sources_add_up(spark, scratch):
    """Two offices' meetings on the same day, made up for the test."""
    day = dt.datetime(2024, 1, 1)
    table = DailyHoursTable(spark, f"{scratch}/t")
    for i, office in enumerate(["north", "south/west"]):
        rows = [(i, day, day + dt.timedelta(hours=i + 1), None, None)]
        spark.createDataFrame(rows, schemas.MEETINGS).write.parquet(f"{scratch}/{i}")
        for attempt in range(2):
            stream = daily_hours.meeting_stream(spark, f"{scratch}/{i}")
            daily_hours.start_daily_hours(stream, table, f"{scratch}/c{i}{attempt}", source=office).awaitTermination()
    assert [tuple(r) for r in table.current().collect()] == [(day.date(), 3 * 3600, 2)]


def test_daily_table_merge_is_idempotent(spark, scratch):
    table = DailyHoursTable(spark, f"{scratch}/daily")
    batch = spark.createDataFrame([(dt.date(2024, 1, 1), 3600, 1)], "meeting_date date, seconds bigint, meetings bigint")
    assert table.merge(batch, "b1")
    assert not table.merge(batch, "b1")
    assert table.merge(batch, "b2")
    assert [(r.seconds, r.meetings) for r in table.current().collect()] == [(7200, 2)]


class Stopped(Exception):
    """Ends a stream between its table write and Spark's commit of the batch."""


def _wait(query):
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()


def test_a_replayed_batch_of_daily_hours_changes_nothing(spark, scratch, sf_small):
    table = DailyHoursTable(spark, f"{scratch}/t")
    stream = lambda: daily_hours.meeting_stream(spark, stream_path(sf_small, "meetings"))
    merge = table.merge

    def stop_after_write(*args, **kwargs):
        merge(*args, **kwargs)
        raise Stopped

    table.merge = stop_after_write
    _wait(daily_hours.start_daily_hours(stream(), table, f"{scratch}/c"))
    table.merge = merge
    daily_hours.start_daily_hours(stream(), table, f"{scratch}/c").awaitTermination()
    rows = lambda df: sorted(map(tuple, df.collect()))
    want = rows(workload.daily_totals(read_meetings(spark, sf_small)))
    assert rows(table.current()) == want
    daily_hours.start_daily_hours(stream(), table, f"{scratch}/another").awaitTermination()
    assert rows(table.current()) == want


def test_pages_survive_restarts_and_a_second_stream(spark, scratch, sf_small):
    pages = read_agenda_pages(spark, sf_small).where("page_date < '2024-11-20'")
    halves = [f"{scratch}/a", f"{scratch}/b"]
    for i, path in enumerate(halves):
        pages.where(F.pmod(F.xxhash64("page_id"), F.lit(2)) == i).coalesce(1).write.parquet(path)
    store = page_ingest.PageVersionStore(spark, f"{scratch}/store")
    apply = store.apply

    def stop_after_write(batch):
        apply(batch)
        raise Stopped

    store.apply = stop_after_write
    _wait(page_ingest.start_page_ingest(page_ingest.page_stream(spark, halves[0]), store, f"{scratch}/c0"))
    store.apply = apply
    for i, path in enumerate(halves):
        page_ingest.start_page_ingest(page_ingest.page_stream(spark, path), store, f"{scratch}/c{i}").awaitTermination()
    chosen = page_ops.chosen_pages(pages)
    want = page_ops.typed_meetings(page_ops.classify_records(page_ops.html_records(chosen))).drop("page_id")
    got = store.current()
    key = lambda r: (r.agenda, r.page_date, r.pos)
    assert sorted(got.collect(), key=key) == sorted(want.select(*got.columns).collect(), key=key)


def test_streamed_daily_hours_equal_batch_and_survive_restart(spark, scratch, sf_small):
    table = DailyHoursTable(spark, f"{scratch}/t")
    ckpt = f"{scratch}/ckpt"
    for _ in range(2):
        q = daily_hours.start_daily_hours(daily_hours.meeting_stream(spark, stream_path(sf_small, "meetings")), table, ckpt)
        q.awaitTermination()
    got = {r.meeting_date: (r.seconds, r.meetings) for r in table.current().collect()}
    want = {r.meeting_date: (r.seconds, r.meetings) for r in workload.daily_totals(read_meetings(spark, sf_small)).collect()}
    assert got == want
