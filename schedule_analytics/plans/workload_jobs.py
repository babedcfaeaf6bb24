"""Named workload jobs: each reads a folder of tables and returns one result.

Every job takes ``(spark, tables_dir)`` plus optional settings; the folder
must hold ``meetings`` and ``calendar_feed`` (Parquet). The SQL constants
state the same results in plain SQL over the raw tables and serve as
independent checks of the DataFrame plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedule_analytics.operators import calendar as cal_ops
from schedule_analytics.operators import kpis, quality, workload
from schedule_analytics.session import fresh_folder
from schedule_analytics.settings import DEFAULT_SETTINGS, JobSettings
from schedule_analytics.sources.tables import read_calendar_feed, read_meetings


def _inputs(spark: SparkSession, tables_dir: str):
    return read_meetings(spark, tables_dir), cal_ops.calendar_days(read_calendar_feed(spark, tables_dir))


def enrich_meetings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.enrich_meetings(read_meetings(spark, tables_dir))


def meetings_with_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.meetings_with_calendar(*_inputs(spark, tables_dir))


def hours_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.hours_by_month(*_inputs(spark, tables_dir))


def baseline_by_month_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.baseline_by_month(*_inputs(spark, tables_dir), settings.hours_per_day)


def hours_by_weekday_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.hours_by_weekday(*_inputs(spark, tables_dir), settings.weekday_labels)


def baseline_by_weekday_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.baseline_by_weekday(
        *_inputs(spark, tables_dir), settings.hours_per_day, settings.weekday_labels
    )


def meetings_by_start_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.meetings_by_start_hour(read_meetings(spark, tables_dir))


def meetings_by_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.meetings_by_location(read_meetings(spark, tables_dir))


def location_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the time goes: hours and meetings per exact location text."""
    return workload.hours_by_location(read_meetings(spark, tables_dir))


def hours_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.hours_by_day(read_meetings(spark, tables_dir))


def day_start_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.day_start_histogram(read_meetings(spark, tables_dir))


def day_end_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.day_end_histogram(read_meetings(spark, tables_dir))


def day_start_end_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.day_start_end_profile(read_meetings(spark, tables_dir))


def calendar_with_hours_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.calendar_with_hours(*_inputs(spark, tables_dir), settings.report_as_of).drop("seconds")


def cumulative_hours_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.cumulative_hours(
        *_inputs(spark, tables_dir), settings.report_as_of, settings.hours_per_day
    ).drop("cum_seconds")


def cumulative_ratio_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.cumulative_ratio(
        workload.cumulative_hours(*_inputs(spark, tables_dir), settings.report_as_of, settings.hours_per_day)
    )


def latest_cumulative_row_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.latest_cumulative_row(
        workload.cumulative_hours(*_inputs(spark, tables_dir), settings.report_as_of, settings.hours_per_day)
    ).drop("cum_seconds")


def monthly_vs_baseline_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.monthly_vs_baseline(*_inputs(spark, tables_dir), settings.hours_per_day)


def weekday_vs_baseline_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.weekday_vs_baseline(
        *_inputs(spark, tables_dir), settings.hours_per_day, settings.weekday_labels
    )


def monthly_workload_ratio_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.with_workload_ratio(monthly_vs_baseline_job(spark, tables_dir, settings))


def weekday_workload_ratio_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return workload.with_workload_ratio(weekday_vs_baseline_job(spark, tables_dir, settings))


def top_busy_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.top_busy_days(read_meetings(spark, tables_dir), 10)


def idle_business_days_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return kpis.idle_business_days(*_inputs(spark, tables_dir), settings.report_as_of)


def idle_business_day_count_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return kpis.idle_business_day_count(*_inputs(spark, tables_dir), settings.report_as_of)


def mean_daily_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpis.mean_daily_hours(read_meetings(spark, tables_dir))


def mean_daily_hours_trailing_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return kpis.mean_daily_hours_trailing(
        read_meetings(spark, tables_dir), settings.report_as_of, settings.trailing_days
    )


def kpi_summary_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return kpis.kpi_summary(
        *_inputs(spark, tables_dir),
        settings.report_as_of,
        settings.trailing_days,
        settings.hours_per_day,
    )


def meetings_outside_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.meetings_outside_calendar(*_inputs(spark, tables_dir))


def overnight_meetings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.overnight_meetings(read_meetings(spark, tables_dir))


def repeated_meetings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.repeated_meetings(read_meetings(spark, tables_dir))


def type_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed feed rows; rows that do not parse are written to a quarantine folder."""
    feed = read_calendar_feed(spark, tables_dir)
    cal_ops.rejected_calendar_rows(feed).write.mode("errorifexists").parquet(
        fresh_folder(spark, "calendar-rejected")
    )
    return cal_ops.type_calendar(feed)


def calendar_duplicate_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal_ops.calendar_duplicate_dates(read_calendar_feed(spark, tables_dir))


def occupied_hours_by_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.occupied_hours_by_day(read_meetings(spark, tables_dir))


def month_over_month_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.month_over_month_change(*_inputs(spark, tables_dir))


def standard_locations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workload.standard_locations(read_meetings(spark, tables_dir))
