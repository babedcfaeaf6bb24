"""Building and publishing the eleven workload marts.

All marts of one build are written under a new version folder; only when
every mart and the indicator row are written does the build record that
version as current. A failed build therefore leaves the previous version
in place. The types of a version's marts are kept beside them, so every mart
can be read back without its query.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedule_analytics.operators import kpis, workload
from schedule_analytics.plans.text_jobs import similarity_frame
from schedule_analytics.settings import JobSettings
from schedule_analytics.sources.csv_marts import read_csv, write_csv
from schedule_analytics.sources.fs import path_exists

MART_NAMES = (
    "enrich_meetings",
    "meetings_by_start_hour",
    "meetings_by_location",
    "hours_by_month",
    "hours_by_weekday",
    "baseline_by_month",
    "baseline_by_weekday",
    "cumulative_hours",
    "calendar_with_hours",
    "day_start_end_profile",
    "similarity_map",
)

# Marts in a fixed row order, with their keys. Weekdays run from Sunday.
MART_KEYS = {
    "meetings_by_start_hour": "begin_hour",
    "meetings_by_location": "location",
    "hours_by_month": "month_start",
    "hours_by_weekday": "weekday_name",
    "baseline_by_month": "month_start",
    "baseline_by_weekday": "weekday_name",
    "cumulative_hours": "meeting_date",
    "calendar_with_hours": "meeting_date",
    "day_start_end_profile": "hour",
}

GROUPED_MARTS = (
    "hours_by_month",
    "baseline_by_month",
    "hours_by_weekday",
    "baseline_by_weekday",
    "meetings_by_start_hour",
    "meetings_by_location",
    "day_start_end_profile",
)

TYPES_SCHEMA = "mart string, types string"

POINTER_SCHEMA = T.StructType(
    [T.StructField("version", T.StringType()), T.StructField("published_at", T.TimestampType())]
)


def mart_frames(
    meetings: DataFrame,
    calendar: DataFrame,
    words: list[str],
    settings: JobSettings,
    names: Sequence[str] = MART_NAMES,
) -> dict[str, DataFrame]:
    """The named marts, each a lazy query over the meetings and the calendar."""
    h = settings.hours_per_day
    frames = {
        "enrich_meetings": lambda: workload.enrich_meetings(meetings),
        "meetings_by_start_hour": lambda: workload.meetings_by_start_hour(meetings),
        "meetings_by_location": lambda: workload.meetings_by_location(meetings),
        "hours_by_month": lambda: workload.hours_by_month(meetings, calendar),
        "hours_by_weekday": lambda: workload.hours_by_weekday(meetings, calendar, settings.weekday_labels),
        "baseline_by_month": lambda: workload.baseline_by_month(meetings, calendar, h),
        "baseline_by_weekday": lambda: workload.baseline_by_weekday(meetings, calendar, h, settings.weekday_labels),
        "cumulative_hours": lambda: workload.cumulative_hours(meetings, calendar, settings.report_as_of, h).drop("cum_seconds"),
        "calendar_with_hours": lambda: workload.calendar_with_hours(meetings, calendar, settings.report_as_of).drop("seconds"),
        "day_start_end_profile": lambda: workload.day_start_end_profile(meetings),
        "similarity_map": lambda: similarity_frame(meetings, words, settings.pca_components),
    }
    return {name: frames[name]() for name in names}


def mart_order(name: str) -> list[Column]:
    """Sort columns of a mart; none for the marts with a row per meeting."""
    key = MART_KEYS.get(name)
    if key is None:
        return []
    return [F.asc_nulls_last("weekday_pos"), F.col(key)] if key == "weekday_name" else [F.col(key)]


class MartFolder:
    """Versioned mart CSV folders under ``root`` with a 'current' pointer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def pointer_path(self) -> str:
        return f"{self.root}/_current"

    def new_version(self) -> str:
        return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]

    def mart_path(self, version: str, name: str) -> str:
        return f"{self.root}/{version}/{name}"

    def publish(self, version: str) -> None:
        row = self.spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc))], POINTER_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.pointer_path)

    def current_version(self) -> str | None:
        if not path_exists(self.spark, self.pointer_path):
            return None
        rows = self.spark.read.schema(POINTER_SCHEMA).parquet(self.pointer_path).collect()
        return max(rows, key=lambda r: (r.published_at, r.version)).version if rows else None


def write_marts(
    folder: MartFolder,
    marts: dict[str, DataFrame],
    extra: dict[str, DataFrame] | None = None,
) -> tuple[str, dict[str, int]]:
    """Write every mart (and extra outputs) under a new version, then publish it."""
    version = folder.new_version()
    outputs = marts | (extra or {})
    counts = {name: write_csv(df, folder.mart_path(version, name), mart_order(name)) for name, df in outputs.items()}
    types = [(name, df.schema.json()) for name, df in outputs.items()]
    folder.spark.createDataFrame(types, TYPES_SCHEMA).coalesce(1).write.parquet(folder.mart_path(version, "_types"))
    folder.publish(version)
    return version, {name: counts[name] for name in marts}


def read_marts(folder: MartFolder, names: Sequence[str] = MART_NAMES) -> dict[str, DataFrame]:
    """The marts of the current version with their types; an error if one is missing."""
    version = folder.current_version()
    if version is None:
        raise LookupError(f"no marts are published under {folder.root}")
    rows = folder.spark.read.schema(TYPES_SCHEMA).parquet(folder.mart_path(version, "_types")).collect()
    types = {r.mart: T.StructType.fromJson(json.loads(r.types)) for r in rows}
    missing = [name for name in names if name not in types]
    if missing:
        raise LookupError(f"version {version} lacks the marts {', '.join(missing)}")
    return {name: read_csv(folder.spark, folder.mart_path(version, name), types[name]) for name in names}


def build_and_publish(
    spark: SparkSession,
    folder: MartFolder,
    meetings: DataFrame,
    calendar: DataFrame,
    words: list[str],
    settings: JobSettings,
    with_indicators: bool = False,
) -> DataFrame:
    marts = mart_frames(meetings, calendar, words, settings)
    extra = None
    if with_indicators:
        extra = {
            "kpi_summary": kpis.kpi_summary(
                meetings, calendar, settings.report_as_of, settings.trailing_days, settings.hours_per_day
            )
        }
    _, counts = write_marts(folder, marts, extra)
    return spark.createDataFrame(
        [(name, counts[name]) for name in MART_NAMES], "mart string, rows bigint"
    )
