"""Workload marts: meeting hours by day, month and weekday against a baseline.

Design: the fact table is reduced once to one row per date (partial
aggregation on the map side absorbs busy days), and everything calendar
related is computed from that daily table joined with the small calendar.
Aggregating before the join keeps the join input at one row per day however
large the fact table grows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from schedule_analytics.functions.clock import duration_seconds, round_to_hour, seconds_to_hours
from schedule_analytics.functions.format import safe_ratio
from schedule_analytics.functions.unicode_text import composed
from schedule_analytics.settings import WEEKDAY_LABELS

MEETING_COLUMNS = ("meeting_id", "begin_ts", "end_ts", "title", "location")


def enrich_meetings(meetings: DataFrame, keep_seconds: bool = False) -> DataFrame:
    """Add rounded start and end hour, meeting date and signed duration.

    ``duration_s`` (whole seconds) is what the marts sum; it is summed as an
    integer and divided once, so totals carry no floating-point order noise.
    """
    out = meetings.select(
        *MEETING_COLUMNS,
        round_to_hour("begin_ts").alias("begin_hour"),
        round_to_hour("end_ts").alias("end_hour"),
        F.to_date("begin_ts").alias("meeting_date"),
        duration_seconds("begin_ts", "end_ts").alias("duration_s"),
    ).withColumn("hours", seconds_to_hours("duration_s"))
    return out if keep_seconds else out.drop("duration_s")


def _meeting_seconds(meetings: DataFrame) -> DataFrame:
    return meetings.select(
        F.to_date("begin_ts").alias("meeting_date"),
        duration_seconds("begin_ts", "end_ts").alias("duration_s"),
    )


def daily_totals(meetings: DataFrame) -> DataFrame:
    """One row per meeting date: summed seconds and number of meetings rows."""
    return (
        _meeting_seconds(meetings)
        .groupBy("meeting_date")
        .agg(F.sum("duration_s").alias("seconds"), F.count(F.lit(1)).alias("meetings"))
    )


def hours_by_day(meetings: DataFrame) -> DataFrame:
    return daily_totals(meetings).select(
        "meeting_date", seconds_to_hours("seconds").alias("hours")
    )


def weekday_position(name: Column | str, labels=WEEKDAY_LABELS) -> Column:
    """1 for the first label (Sunday) to 7; NULL for any other text."""
    name = F.col(name) if isinstance(name, str) else name
    pos = F.array_position(F.array(*[F.lit(x) for x in labels]), name).cast("int")
    return F.when(pos > 0, pos)


def meetings_with_calendar(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every meeting with its date's month, weekday and business-day flag."""
    cal = calendar.select("meeting_date", "month_start", "weekday_name", "is_business_day")
    enriched = meetings.select(
        "meeting_id",
        F.to_date("begin_ts").alias("meeting_date"),
        seconds_to_hours(duration_seconds("begin_ts", "end_ts")).alias("hours"),
    )
    return enriched.join(cal, "meeting_date", "left").select(
        "meeting_id", "meeting_date", "hours", "month_start", "weekday_name", "is_business_day"
    )


def _daily_in_calendar(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    cal = calendar.select("meeting_date", "month_start", "weekday_name")
    return daily_totals(meetings).join(cal, "meeting_date", "inner")


def hours_by_month(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Meeting hours per calendar month; meetings outside the calendar drop out."""
    return (
        _daily_in_calendar(meetings, calendar)
        .groupBy("month_start")
        .agg(seconds_to_hours(F.sum("seconds")).alias("hours"))
    )


def hours_by_weekday(meetings: DataFrame, calendar: DataFrame, labels=WEEKDAY_LABELS) -> DataFrame:
    return (
        _daily_in_calendar(meetings, calendar)
        .groupBy("weekday_name")
        .agg(seconds_to_hours(F.sum("seconds")).alias("hours"))
        .select(weekday_position("weekday_name", labels).alias("weekday_pos"), "weekday_name", "hours")
    )


def baseline_by_month(meetings: DataFrame, calendar: DataFrame, hours_per_day: int = 8) -> DataFrame:
    """Business days and standard hours per month, through the last month with meetings."""
    last_month = hours_by_month(meetings, calendar).select(F.max("month_start")).scalar()
    return (
        calendar.where(F.col("month_start") <= last_month)
        .groupBy("month_start")
        .agg(F.count_if(F.col("is_business_day") == 1).alias("business_days"))
        .select(
            "month_start",
            "business_days",
            (F.col("business_days") * F.lit(hours_per_day)).cast("long").alias("baseline_hours"),
        )
    )


def baseline_by_weekday(
    meetings: DataFrame, calendar: DataFrame, hours_per_day: int = 8, labels=WEEKDAY_LABELS
) -> DataFrame:
    """Business days and standard hours per weekday, up to the last meeting date."""
    last_day = meetings.select(F.max(F.to_date("begin_ts"))).scalar()
    return (
        calendar.where(F.col("meeting_date") <= last_day)
        .groupBy("weekday_name")
        .agg(F.count_if(F.col("is_business_day") == 1).alias("business_days"))
        .select(
            weekday_position("weekday_name", labels).alias("weekday_pos"),
            "weekday_name",
            "business_days",
            (F.col("business_days") * F.lit(hours_per_day)).cast("long").alias("baseline_hours"),
        )
    )


def meetings_by_start_hour(meetings: DataFrame) -> DataFrame:
    return (
        meetings.select(round_to_hour("begin_ts").alias("begin_hour"))
        .groupBy("begin_hour")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def meetings_by_location(meetings: DataFrame) -> DataFrame:
    """Meetings per exact location text; NULL locations are left out.

    One location may hold a large share of all rows; the partial aggregate on
    each map task collapses it before the shuffle.
    """
    return (
        meetings.where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.count(F.lit(1)).alias("meetings"))
    )


def hours_by_location(meetings: DataFrame) -> DataFrame:
    """Meeting hours and meetings per exact location text; NULL locations are left out."""
    return (
        meetings.where(F.col("location").isNotNull())
        .select("location", duration_seconds("begin_ts", "end_ts").alias("duration_s"))
        .groupBy("location")
        .agg(seconds_to_hours(F.sum("duration_s")).alias("hours"), F.count(F.lit(1)).alias("meetings"))
    )


def occupied_hours_by_day(meetings: DataFrame) -> DataFrame:
    """(meeting_date, hours, occupied_hours): the plain sum beside the time when any meeting was running.

    Meetings of one date that start together count as the longest of them, which
    leaves a date one row per start time however busy it is. Each row then adds
    the part that lies behind the latest end before it.
    """
    spans = meetings.select(F.to_date("begin_ts").alias("meeting_date"), "begin_ts", "end_ts")
    spans = spans.groupBy("meeting_date", "begin_ts").agg(F.max("end_ts").alias("end_ts"))
    before = Window.partitionBy("meeting_date").orderBy("begin_ts").rowsBetween(Window.unboundedPreceding, -1)
    start = F.greatest("begin_ts", F.max("end_ts").over(before))
    added = spans.select("meeting_date", F.greatest(duration_seconds(start, "end_ts"), F.lit(0)).alias("s"))
    occupied = added.groupBy("meeting_date").agg(seconds_to_hours(F.sum("s")).alias("occupied_hours"))
    return hours_by_day(meetings).join(occupied, "meeting_date")


def month_over_month_change(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Hours of each calendar month from the first to the last with meetings, and the change to the month before."""
    by_month = hours_by_month(meetings, calendar)
    ends = by_month.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    months = calendar.select("month_start").distinct().join(ends, F.col("month_start").between(F.col("first"), F.col("last")))
    filled = months.join(by_month, "month_start", "left").select(
        "month_start", F.coalesce("hours", F.lit(0.0)).alias("hours")
    )
    previous = F.lag("hours").over(Window.orderBy("month_start"))
    return filled.withColumn("previous_hours", previous).withColumn("change", F.col("hours") - F.col("previous_hours"))


def place_words(location: Column | str) -> Column:
    """The words of a location text after Unicode composition and lower-casing: equal for all spellings of a place."""
    return F.regexp_extract_all(F.lower(composed(location)), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def standard_locations(meetings: DataFrame) -> DataFrame:
    """(location, meetings, standard_name): spellings of a place share the most frequent one as their name.

    Texts name the same place when their words are the same after Unicode
    composition and lower-casing; a text without words is a place of its own.
    """
    counts = meetings_by_location(meetings)
    named = counts.withColumn("words", place_words("location"))
    place = F.struct("words", F.when(F.size("words") == 0, F.col("location")).alias("text"))
    named = named.select("location", "meetings", F.to_json(place).alias("place"))
    best = F.min(F.struct((-F.col("meetings")).alias("order"), F.col("location").alias("name")))["name"]
    return named.join(named.groupBy("place").agg(best.alias("standard_name")), "place").drop("place")


def _day_bounds(meetings: DataFrame) -> DataFrame:
    return (
        meetings.select(
            F.to_date("begin_ts").alias("meeting_date"),
            round_to_hour("begin_ts").alias("begin_hour"),
            round_to_hour("end_ts").alias("end_hour"),
        )
        .groupBy("meeting_date")
        .agg(F.min("begin_hour").alias("first_hour"), F.max("end_hour").alias("last_hour"))
    )


def day_start_histogram(meetings: DataFrame) -> DataFrame:
    return (
        _day_bounds(meetings)
        .groupBy(F.col("first_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def day_end_histogram(meetings: DataFrame) -> DataFrame:
    return (
        _day_bounds(meetings)
        .groupBy(F.col("last_hour").alias("hour"))
        .agg(F.count(F.lit(1)).alias("days"))
    )


def day_start_end_profile(meetings: DataFrame) -> DataFrame:
    """Per hour, days starting then and days ending then, in one aggregation.

    Each day contributes one start and one end entry; counting both kinds in
    the same group-by replaces a full outer join of the two histograms.
    """
    sides = _day_bounds(meetings).select(
        F.explode(
            F.array(
                F.struct(F.col("first_hour").alias("hour"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("last_hour").alias("hour"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("x")
    )
    return (
        sides.groupBy(F.col("x.hour").alias("hour"))
        .agg(F.sum("x.s").cast("long").alias("days_starting"), F.sum("x.e").cast("long").alias("days_ending"))
    )


def calendar_with_hours(meetings: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar days through ``as_of`` with their meeting hours (NULL when none)."""
    daily = daily_totals(meetings).where(F.col("meeting_date") <= F.lit(as_of))
    days = calendar.where(F.col("meeting_date") <= F.lit(as_of))
    return days.join(daily, "meeting_date", "left").select(
        *[F.col(c) for c in days.columns],
        seconds_to_hours("seconds").alias("hours"),
        F.col("seconds"),
    )


def cumulative_hours(
    meetings: DataFrame, calendar: DataFrame, as_of: dt.date, hours_per_day: int = 8
) -> DataFrame:
    """Running meeting hours and running standard hours, day by day.

    Running sums are taken in two levels so that no step orders the whole
    spine in one task: within each month by date, plus the totals of all
    earlier months (one row per month).
    """
    spine = calendar_with_hours(meetings, calendar, as_of).select(
        "meeting_date",
        F.trunc("meeting_date", "month").alias("bucket"),
        F.coalesce(F.col("seconds"), F.lit(0)).alias("seconds"),
        "is_business_day",
        F.when(F.col("is_business_day") == 1, 1).otherwise(0).alias("bd"),
    )
    in_bucket = Window.partitionBy("bucket").orderBy("meeting_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per_bucket = spine.groupBy("bucket").agg(
        F.sum("seconds").alias("b_seconds"), F.sum("bd").alias("b_bd")
    )
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "bucket",
        F.coalesce(F.sum("b_seconds").over(earlier), F.lit(0)).alias("off_seconds"),
        F.coalesce(F.sum("b_bd").over(earlier), F.lit(0)).alias("off_bd"),
    )
    running = spine.select(
        "*",
        F.sum("seconds").over(in_bucket).alias("run_seconds"),
        F.sum("bd").over(in_bucket).alias("run_bd"),
    ).join(offsets, "bucket")
    return running.select(
        "meeting_date",
        seconds_to_hours("seconds").alias("hours"),
        "is_business_day",
        seconds_to_hours(F.col("run_seconds") + F.col("off_seconds")).alias("cum_hours"),
        ((F.col("run_bd") + F.col("off_bd")) * F.lit(hours_per_day)).cast("long").alias("cum_baseline_hours"),
        (F.col("run_seconds") + F.col("off_seconds")).alias("cum_seconds"),
    )


def cumulative_ratio(cumulative: DataFrame) -> DataFrame:
    return cumulative.select(
        "meeting_date", safe_ratio("cum_hours", "cum_baseline_hours").alias("ratio")
    )


def latest_cumulative_row(cumulative: DataFrame) -> DataFrame:
    """The row of the latest date of the running totals."""
    last = cumulative.select(F.max("meeting_date")).scalar()
    return cumulative.where(F.col("meeting_date") == last)


def monthly_vs_baseline(meetings: DataFrame, calendar: DataFrame, hours_per_day: int = 8) -> DataFrame:
    return hours_by_month(meetings, calendar).join(
        baseline_by_month(meetings, calendar, hours_per_day).select("month_start", "baseline_hours"),
        "month_start",
        "full",
    ).select("month_start", "hours", "baseline_hours")


def weekday_vs_baseline(
    meetings: DataFrame, calendar: DataFrame, hours_per_day: int = 8, labels=WEEKDAY_LABELS
) -> DataFrame:
    joined = hours_by_weekday(meetings, calendar, labels).drop("weekday_pos").join(
        baseline_by_weekday(meetings, calendar, hours_per_day, labels).select("weekday_name", "baseline_hours"),
        "weekday_name",
        "full",
    )
    return joined.select(
        weekday_position("weekday_name", labels).alias("weekday_pos"),
        "weekday_name",
        "hours",
        "baseline_hours",
    )


def with_workload_ratio(side_by_side: DataFrame) -> DataFrame:
    """Read missing hours as 0 and add hours / baseline (NULL on a 0 or NULL baseline)."""
    hours = F.coalesce(F.col("hours"), F.lit(0.0))
    return side_by_side.withColumn("hours", hours).withColumn(
        "ratio", safe_ratio(F.col("hours"), F.col("baseline_hours"))
    )


def top_busy_days(meetings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with the most meeting hours, ties to the earlier date."""
    top = daily_totals(meetings).orderBy(F.desc("seconds"), F.asc("meeting_date")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("seconds"), F.asc("meeting_date")))
    return top.select(rank.cast("int").alias("rank"), "meeting_date", seconds_to_hours("seconds").alias("hours"))
