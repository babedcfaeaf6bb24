"""Named ingest jobs over a folder holding ``agenda_pages`` and ``meetings``.

Jobs that load write into a new store under the session's shared folder
(``spark.checkpoint.dir``); the given ``meetings`` table is that store's
read-only base, so the input folder is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedule_analytics.operators import pages as page_ops
from schedule_analytics.operators import quality
from schedule_analytics.plans import ingest
from schedule_analytics.session import cut_lineage, fresh_folder
from schedule_analytics.settings import DEFAULT_SETTINGS, JobSettings
from schedule_analytics.sources.meeting_store import MeetingStore
from schedule_analytics.sources.tables import read_agenda_pages, read_meetings, table_path


def page_plan_job(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    return page_ops.page_plan(
        read_agenda_pages(spark, tables_dir), settings.window_start, settings.ingest_as_of, settings.base_url
    )


def page_scan_job(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    return page_ops.chosen_pages(
        read_agenda_pages(spark, tables_dir), settings.window_start, settings.ingest_as_of
    )


def html_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.html_records(page_ops.successful_fetches(read_agenda_pages(spark, tables_dir)))


def complete_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.complete_records(html_records_job(spark, tables_dir))


def parse_clock_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.parsed_clocks(complete_records_job(spark, tables_dir))


def _classified_chosen(spark: SparkSession, tables_dir: str):
    chosen = page_ops.chosen_pages(read_agenda_pages(spark, tables_dir))
    return chosen, page_ops.classify_records(page_ops.html_records(chosen))


def records_to_meetings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, classified = _classified_chosen(spark, tables_dir)
    return page_ops.typed_meetings(classified).drop("page_id")


def assign_meeting_ids_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    # Numbering reads the rows three times: kept once, each page is parsed once.
    rows = cut_lineage(records_to_meetings_job(spark, tables_dir).select("agenda", "page_date", "pos"))
    return page_ops.assign_meeting_ids(rows, settings.numbering_offset).select(
        "meeting_id", "agenda", "page_date", "pos"
    )


def rejected_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records of every chosen page, written to a quarantine folder and read back."""
    _, classified = _classified_chosen(spark, tables_dir)
    path = fresh_folder(spark, "rejected-records")
    page_ops.rejected(classified).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def page_record_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    chosen, classified = _classified_chosen(spark, tables_dir)
    return page_ops.page_record_counts(chosen, classified)


def days_to_refetch_job(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    return page_ops.days_to_refetch(
        read_agenda_pages(spark, tables_dir), settings.window_start, settings.ingest_as_of
    )


def late_page_edits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_ops.late_page_edits(read_agenda_pages(spark, tables_dir))


def agenda_daily_hours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting hours per agenda and day; a day whose every fetch failed has no row."""
    chosen, classified = _classified_chosen(spark, tables_dir)
    return page_ops.agenda_daily_hours(chosen, page_ops.typed_meetings(classified))


def agenda_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each meeting appeared on its agenda page and when it was taken off again."""
    return page_ops.agenda_history(read_agenda_pages(spark, tables_dir))


def sync_late_edits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first version of every page, then bring the stored meetings to the latest versions."""
    first, latest = page_ops.first_and_latest_meetings(read_agenda_pages(spark, tables_dir))
    store = MeetingStore(spark, fresh_folder(spark, "meetings-sync"))
    store.replace(page_ops.assign_meeting_ids(first, 0), after=store.version())
    store.replace(page_ops.synchronised(store.read(), latest), after=store.version())
    return store.read()


def meetings_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the stored meetings without repeats; the removed rows go to a quarantine table beside the store."""
    store = store_over(spark, tables_dir, "meetings-repair")
    version = store.version()
    kept, removed = quality.without_repeats(store.read())
    removed.write.mode("errorifexists").parquet(f"{store.root}/removed/version={version + 1}")
    store.replace(kept, after=version)
    return store.read()


class StoppedLoad(RuntimeError):
    """The load was stopped on purpose."""


def ingest_restart_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Restart drill: stop a load after its write and before its commit, run it again, return the store."""

    def stop(stage: str) -> None:
        if stage == "written":
            raise StoppedLoad(stage)

    store = store_over(spark, tables_dir, "meetings-restart")
    load = (store, read_agenda_pages(spark, tables_dir), settings.ingest_as_of, settings.backfill_start)
    try:
        ingest.incremental_load(*load, on_stage=stop)
    except StoppedLoad:
        ingest.incremental_load(*load)
    return store.read()


def high_water_mark_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.high_water_mark(read_meetings(spark, tables_dir))


def store_over(spark: SparkSession, tables_dir: str, label: str) -> MeetingStore:
    """A new store whose base is the folder's ``meetings`` table."""
    return MeetingStore(spark, fresh_folder(spark, label), base_path=table_path(tables_dir, "meetings"))


def incremental_ingest_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load pages after the stored high-water mark; returns the appended rows."""
    store = store_over(spark, tables_dir, "meetings-store")
    result = ingest.incremental_load(
        store, read_agenda_pages(spark, tables_dir), settings.ingest_as_of, settings.backfill_start
    )
    return ingest.loaded_batch(store, result)


def backfill_ingest_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """First load into an empty store from ``backfill_start``; IDs start at 1."""
    store = MeetingStore(spark, fresh_folder(spark, "meetings-backfill"))
    result = ingest.incremental_load(
        store, read_agenda_pages(spark, tables_dir), settings.ingest_as_of, settings.backfill_start
    )
    return ingest.loaded_batch(store, result)


def batch_row_count_job(
    spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS
) -> DataFrame:
    store = store_over(spark, tables_dir, "meetings-store")
    result = ingest.incremental_load(
        store, read_agenda_pages(spark, tables_dir), settings.ingest_as_of, settings.backfill_start
    )
    return spark.range(1).select(F.lit(result.rows).cast("long").alias("rows"))


def date_spine_job(spark: SparkSession, tables_dir: str, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Dates a load would plan: from the day after the latest stored start through ``ingest_as_of``."""
    mark = ingest.high_water_mark(read_meetings(spark, tables_dir)).collect()[0]
    start = mark.resume_date or settings.backfill_start
    return page_ops.date_spine(spark, start, settings.ingest_as_of)


def meetings_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored meetings table with its declared schema."""
    return read_meetings(spark, tables_dir)
