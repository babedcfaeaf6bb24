"""Named streaming jobs, run to completion over the tables as they stand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from schedule_analytics.session import fresh_folder
from schedule_analytics.sources.daily_table import DailyHoursTable, hours_view
from schedule_analytics.sources.tables import stream_path
from schedule_analytics.streaming import daily_hours, page_ingest


def streaming_daily_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-daily-hours")
    table = DailyHoursTable(spark, f"{root}/table")
    query = daily_hours.start_daily_hours(
        daily_hours.meeting_stream(spark, stream_path(tables_dir, "meetings")), table, f"{root}/checkpoint"
    )
    query.awaitTermination()
    return hours_view(table.current())


def streaming_page_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = fresh_folder(spark, "stream-pages")
    store = page_ingest.PageVersionStore(spark, f"{root}/store")
    query = page_ingest.start_page_ingest(
        page_ingest.page_stream(spark, stream_path(tables_dir, "agenda_pages")), store, f"{root}/checkpoint"
    )
    query.awaitTermination()
    return store.current()
