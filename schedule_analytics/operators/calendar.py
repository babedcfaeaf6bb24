"""Typing, checking and loading of the working calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schedule_analytics.functions.calendar_text import parse_day_first_date, parse_int

CALENDAR_COLUMNS = (
    "meeting_date",
    "month_start",
    "weekday_name",
    "is_business_day",
    "is_holiday",
    "week_of_year",
    "month",
    "year",
)


def _typed_columns(feed: DataFrame) -> DataFrame:
    return feed.select(
        parse_day_first_date("data").alias("meeting_date"),
        parse_day_first_date("mes_referencia").alias("month_start"),
        F.col("dia_da_semana").alias("weekday_name"),
        parse_int("dia_util").alias("is_business_day"),
        parse_int("feriado").alias("is_holiday"),
        parse_int("semana_do_ano").alias("week_of_year"),
        parse_int("mes").alias("month"),
        parse_int("ano").alias("year"),
        "data",
        "mes_referencia",
        "dia_util",
    )


def _parsed(c: DataFrame) -> F.Column:
    return (
        c.meeting_date.isNotNull()
        & c.month_start.isNotNull()
        & c.is_business_day.isNotNull()
    )


def type_calendar(feed: DataFrame) -> DataFrame:
    """Typed calendar rows, one per feed row whose key fields parse (repeats kept).

    Columns are selected by name, so the feed's column order does not matter.
    """
    typed = _typed_columns(feed)
    return typed.where(_parsed(typed)).select(*CALENDAR_COLUMNS)


def rejected_calendar_rows(feed: DataFrame) -> DataFrame:
    """Feed rows whose date, month or business-day flag does not parse."""
    typed = _typed_columns(feed)
    return typed.where(~_parsed(typed)).select(
        "data", "mes_referencia", "dia_util",
        F.when(typed.meeting_date.isNull(), F.lit("data"))
        .when(typed.month_start.isNull(), F.lit("mes_referencia"))
        .otherwise(F.lit("dia_util"))
        .alias("reason"),
    )


def calendar_days(feed: DataFrame) -> DataFrame:
    """The calendar as the marts use it: typed, one row per date.

    Repeated deliveries of a day are exact copies. Should two rows for a date
    differ, the first in column order counts, so that no hours are doubled; a
    load into the calendar store refuses such a feed.
    """
    others = [c for c in CALENDAR_COLUMNS if c != "meeting_date"]
    days = type_calendar(feed).groupBy("meeting_date").agg(F.min(F.struct(*others)).alias("day"))
    return days.select("meeting_date", "day.*").select(*CALENDAR_COLUMNS)


def calendar_duplicate_dates(feed: DataFrame) -> DataFrame:
    """Dates delivered more than once: number of rows and of distinct typed rows."""
    typed = type_calendar(feed)
    return (
        typed.groupBy("meeting_date")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(
                F.struct(*[F.col(c) for c in CALENDAR_COLUMNS])
            ).alias("variants"),
        )
        .where(F.col("copies") > 1)
    )


class ConflictingCalendarRows(ValueError):
    """Two different typed rows were delivered for one date."""


def checked_calendar_batch(feed: DataFrame) -> DataFrame:
    """Typed, de-duplicated batch; raises when one date has differing rows."""
    batch = type_calendar(feed).distinct()
    conflicts = batch.groupBy("meeting_date").count().where(F.col("count") > 1)
    sample = conflicts.limit(5).collect()
    if sample:
        dates = ", ".join(str(r.meeting_date) for r in sample)
        raise ConflictingCalendarRows(f"conflicting calendar rows for: {dates}")
    return batch


def new_calendar_days(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose date is not stored yet."""
    if stored is None:
        return batch
    return batch.join(stored.select("meeting_date"), "meeting_date", "left_anti")
