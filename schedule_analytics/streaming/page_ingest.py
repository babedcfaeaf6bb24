"""Meetings of the latest page version per agenda day, from a stream of fetches.

Each micro-batch keeps its successful fetches, picks the newest one of every
(agenda, page_date) within the batch, parses only those and appends them,
with the page's version key (fetched_at, page_id), to a version table. A batch
counts once its commit row is written, so a half-written one is ignored.

Reading resolves the upsert: for every agenda day the version with the
greatest (fetched_at, page_id) wins, so a later fetch replaces the day's
meetings and an older fetch arriving late changes nothing. A batch that is
applied again after a restart, or by a second stream, adds the same versions and
changes nothing either.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from schedule_analytics import schemas
from schedule_analytics.operators import pages as page_ops
from schedule_analytics.sources.fs import path_exists

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("agenda", T.StringType()),
        T.StructField("page_date", T.DateType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

MEETING_ROW_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("agenda", T.StringType()),
        T.StructField("page_date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("begin_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("attempt", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


class PageVersionStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _committed(self, table: str, schema: T.StructType) -> DataFrame:
        """Rows of the committed batches."""
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.root}/_commits").select("attempt")
        schema = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{table}")
        return rows.join(commits, "attempt", "left_semi").drop("attempt")

    def apply(self, fetches: DataFrame) -> None:
        ok = page_ops.successful_fetches(fetches)
        newest = ok.groupBy("agenda", "page_date").agg(
            F.max(F.struct("fetched_at", "page_id")).alias("v")
        ).select("agenda", "page_date", F.col("v.page_id").alias("page_id"), F.col("v.fetched_at").alias("fetched_at"))
        chosen = newest.join(ok.select("page_id", "html"), "page_id").select("page_id", "agenda", "page_date", "html")
        kept = page_ops.typed_meetings(page_ops.classify_records(page_ops.html_records(chosen)))
        attempt = uuid.uuid4().hex[:12]
        newest.write.mode("errorifexists").parquet(f"{self.root}/versions/attempt={attempt}")
        kept.select(*[f.name for f in MEETING_ROW_SCHEMA.fields]).write.mode("errorifexists").parquet(
            f"{self.root}/meetings/attempt={attempt}"
        )
        row = self.spark.createDataFrame([(attempt, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def current(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/_commits"):
            return self.spark.createDataFrame([], MEETING_ROW_SCHEMA).drop("page_id")
        latest = self._committed("versions", VERSION_SCHEMA).groupBy("agenda", "page_date").agg(
            F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("page_id")
        )
        rows = self._committed("meetings", MEETING_ROW_SCHEMA).join(latest.select("page_id"), "page_id", "left_semi")
        return rows.dropDuplicates(["page_id", "pos"]).drop("page_id")


def page_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    return spark.readStream.schema(schemas.AGENDA_PAGES).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start_page_ingest(
    fetches: DataFrame, store: PageVersionStore, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = fetches.writeStream.foreachBatch(lambda batch, _: store.apply(batch)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
