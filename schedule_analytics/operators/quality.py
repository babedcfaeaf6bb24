"""Data-quality reports over the fact table and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedule_analytics.functions.clock import duration_seconds, seconds_to_hours


def meetings_outside_calendar(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Meetings whose date has no calendar row; they drop out of calendar marts."""
    dates = calendar.select("meeting_date").distinct()
    return meetings.select("meeting_id", F.to_date("begin_ts").alias("meeting_date")).join(
        dates, "meeting_date", "left_anti"
    ).select("meeting_id", "meeting_date")


def overnight_meetings(meetings: DataFrame) -> DataFrame:
    """Meetings that end before they start; they subtract hours from totals."""
    return meetings.where(F.col("end_ts") < F.col("begin_ts")).select(
        "meeting_id",
        "begin_ts",
        "end_ts",
        seconds_to_hours(duration_seconds("begin_ts", "end_ts")).alias("hours"),
    )


def repeated_meetings(meetings: DataFrame) -> DataFrame:
    """Meetings stored more than once, under the same or different IDs.

    Grouping treats NULL as equal to NULL and compares text exactly.
    """
    return (
        meetings.groupBy("begin_ts", "end_ts", "title", "location")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("meeting_id").alias("distinct_ids"),
            F.min("meeting_id").alias("min_id"),
        )
        .where(F.col("copies") >= 2)
    )


SAME_MEETING = ("begin_ts", "end_ts", "title", "location")


def without_repeats(meetings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(meetings once each with their smallest ID, removed rows with the ID that stays).

    Kept and removed rows together are exactly the input rows.
    """
    kept = meetings.groupBy(*SAME_MEETING).agg(F.min("meeting_id").alias("meeting_id"))
    # One pass over the rows shows the removed ones, so nothing is joined back to them.
    same = Window.partitionBy(*SAME_MEETING).orderBy("meeting_id")
    placed = meetings.select(
        "meeting_id", *SAME_MEETING, F.first("meeting_id").over(same).alias("kept_id"), F.row_number().over(same).alias("place")
    )
    return kept.select("meeting_id", *SAME_MEETING), placed.where("place > 1").drop("place")
