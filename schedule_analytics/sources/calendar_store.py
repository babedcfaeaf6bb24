"""The stored calendar table: typed days, one row per date, append only.

A load writes its days to a folder of its own and then creates the commit file of the next
number. Of two overlapping loads only one can, so no date is stored twice.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from schedule_analytics.operators import calendar as cal_ops
from schedule_analytics.sources.fs import create_new_file, file_names
from schedule_analytics.sources.meeting_store import OverlappingLoad


class CalendarStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def days_path(self) -> str:
        return f"{self.root}/days"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def read(self) -> DataFrame | None:
        """The days of all committed loads; None before the first."""
        if not file_names(self.spark, self.commits_path):
            return None
        commits = self.spark.read.schema("load string").json(self.commits_path)
        days = self.spark.read.option("basePath", self.days_path).parquet(f"{self.days_path}/load=*")
        return days.join(commits, "load", "left_semi").select(*cal_ops.CALENDAR_COLUMNS)

    def load(self, feed: DataFrame) -> int:
        """Append the feed's days that are not stored yet; returns the number added.

        Rows that do not parse go to a quarantine folder; two different rows
        for one date stop the load before anything is written. Raises OverlappingLoad
        if another load has added days since this one began.
        """
        version = len(file_names(self.spark, self.commits_path)) + 1
        batch = cal_ops.checked_calendar_batch(feed)
        stored = self.read()
        new_days = cal_ops.new_calendar_days(batch, stored).select(*cal_ops.CALENDAR_COLUMNS)
        attempt = f"a{uuid.uuid4().hex[:12]}"
        cal_ops.rejected_calendar_rows(feed).write.mode("errorifexists").parquet(
            f"{self.root}/rejected/load={attempt}"
        )
        new_days = new_days.cache()
        added = new_days.count()
        if added:
            new_days.write.parquet(f"{self.days_path}/load={attempt}")
            if not create_new_file(self.spark, f"{self.commits_path}/{version:012d}.json", json.dumps({"load": attempt})):
                raise OverlappingLoad("another load has added days to the calendar; run this one again")
        new_days.unpersist()
        return added
