"""A stored per-day table of meeting hours and counts, maintained by merges.

Each merge writes a complete new version under a fresh folder and then
records it in a log, whose last entry names the current version. The table holds
one row per date, so a full rewrite per merge stays small.

Two kinds of merges can be repeated safely. ``add`` sums a batch into the table
and skips a batch whose key the log holds. ``replace`` sets the totals of the
batch's dates, which gives the same table however often it runs, and so needs no
key; a stream's replayed batch is thus read and written again.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from schedule_analytics.sources.fs import create_new_file, file_names

DAILY_SCHEMA = T.StructType(
    [
        T.StructField("meeting_date", T.DateType()),
        T.StructField("seconds", T.LongType()),
        T.StructField("meetings", T.LongType()),
    ]
)

LOG_SCHEMA = "path string, batch_key string"


class DailyHoursTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_log"

    def source(self, name: str) -> DailyHoursTable:
        """The part of the table that one source of meetings maintains; ``current`` adds up all parts."""
        return DailyHoursTable(self.spark, f"{self.root}/sources/{quote(name, safe='')}")

    def current(self) -> DataFrame:
        parts = [self.source(unquote(n)) for n in file_names(self.spark, f"{self.root}/sources")]
        if not parts:
            return self._own()
        rows = reduce(DataFrame.unionByName, [part.current() for part in parts], self._own())
        return rows.groupBy("meeting_date").agg(F.sum("seconds").alias("seconds"), F.sum("meetings").alias("meetings"))

    def _own(self) -> DataFrame:
        names = file_names(self.spark, self.log_path)
        if not names:
            return self.spark.createDataFrame([], DAILY_SCHEMA)
        path = self.spark.read.schema(LOG_SCHEMA).json(f"{self.log_path}/{names[-1]}").first().path
        return self.spark.read.schema(DAILY_SCHEMA).parquet(path)

    def _applied(self, batch_key: str) -> bool:
        if not file_names(self.spark, self.log_path):
            return False
        log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
        return not log.where(F.col("batch_key") == batch_key).isEmpty()

    def merge(self, batch: DataFrame, batch_key: str | None = None, mode: str = "add") -> bool:
        """Merge (meeting_date, seconds, meetings) rows; returns False when skipped.

        ``add`` needs a key and sums the batch into stored dates; ``replace``
        overwrites the stored values of the batch's dates with the batch's values.
        """
        if mode == "add" and (batch_key is None or self._applied(batch_key)):
            if batch_key is None:
                raise ValueError("a batch to be added needs a key")
            return False
        version = len(file_names(self.spark, self.log_path)) + 1
        cur = self._own().alias("c")
        new = batch.groupBy("meeting_date").agg(
            F.sum("seconds").alias("seconds"), F.sum("meetings").alias("meetings")
        ).alias("b")
        joined = cur.join(new, "meeting_date", "full")
        if mode == "add":
            seconds = F.coalesce(F.col("c.seconds"), F.lit(0)) + F.coalesce(F.col("b.seconds"), F.lit(0))
            meetings = F.coalesce(F.col("c.meetings"), F.lit(0)) + F.coalesce(F.col("b.meetings"), F.lit(0))
        elif mode == "replace":
            seconds = F.coalesce(F.col("b.seconds"), F.col("c.seconds"))
            meetings = F.coalesce(F.col("b.meetings"), F.col("c.meetings"))
        else:
            raise ValueError(f"unknown merge mode {mode!r}")
        merged = joined.select(
            "meeting_date", seconds.cast("long").alias("seconds"), meetings.cast("long").alias("meetings")
        )
        path = f"{self.root}/v{version:012d}-{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(path)
        entry = json.dumps({"path": path, "batch_key": batch_key})
        if not create_new_file(self.spark, f"{self.log_path}/{version:012d}.json", entry):
            raise RuntimeError("another merge has written this table at the same time")
        return True


def hours_view(daily: DataFrame) -> DataFrame:
    return daily.select(
        "meeting_date", (F.col("seconds").cast("double") / 3600.0).alias("hours"), "meetings"
    )
