"""Named jobs for regularities of the schedule; each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedule_analytics.operators import patterns, text
from schedule_analytics.operators.calendar import calendar_days
from schedule_analytics.plans.ingest_jobs import records_to_meetings_job
from schedule_analytics.session import fresh_folder
from schedule_analytics.sources.length_summaries import LengthSummaries
from schedule_analytics.sources.tables import read_calendar_feed, read_meetings, read_stop_words


def meeting_overlap_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Double-booked places: meetings of two agendas at one place and time."""
    return patterns.meeting_overlaps(records_to_meetings_job(spark, tables_dir))


def recurring_meetings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly meetings and the weeks in which they were missed."""
    return patterns.recurring_meetings(read_meetings(spark, tables_dir))


def day_patterns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places and starting hours that often occur on the same agenda day."""
    return patterns.day_patterns(records_to_meetings_job(spark, tables_dir))


def workload_change_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of steady daily hours, and by how much the level shifted between them."""
    calendar = calendar_days(read_calendar_feed(spark, tables_dir))
    return patterns.workload_changes(read_meetings(spark, tables_dir), calendar)


def expected_daily_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours to expect on every calendar date, beside the actual ones."""
    calendar = calendar_days(read_calendar_feed(spark, tables_dir))
    return patterns.expected_hours(read_meetings(spark, tables_dir), calendar)


def meeting_length_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of meeting length per location and month, from stored summaries."""
    summaries = LengthSummaries(spark, fresh_folder(spark, "meeting-lengths"))
    summaries.add(read_meetings(spark, tables_dir))
    return summaries.quantiles()


def monthly_key_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten title words that are most typical of each month."""
    words = text.stop_word_list(read_stop_words(spark, tables_dir))
    return text.monthly_key_words(read_meetings(spark, tables_dir), words)
