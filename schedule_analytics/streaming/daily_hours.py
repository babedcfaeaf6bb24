"""Per-date meeting hours maintained from a stream of meeting rows.

The running totals are Structured Streaming state keyed by date, with no
watermark: rows for old dates still count, however late they arrive. Each
micro-batch emits the new totals of the dates it touched (``update`` mode)
and ``foreachBatch`` sets them in a :class:`DailyHoursTable`. Totals replace
totals, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from schedule_analytics import schemas
from schedule_analytics.functions.clock import duration_seconds
from schedule_analytics.sources.daily_table import DailyHoursTable


def meeting_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    return spark.readStream.schema(schemas.MEETINGS).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def daily_totals_stream(meetings: DataFrame) -> DataFrame:
    return (
        meetings.select(
            F.to_date("begin_ts").alias("meeting_date"),
            duration_seconds("begin_ts", "end_ts").alias("duration_s"),
        )
        .groupBy("meeting_date")
        .agg(F.sum("duration_s").alias("seconds"), F.count(F.lit(1)).alias("meetings"))
    )


def start_daily_hours(
    meetings: DataFrame, table: DailyHoursTable, checkpoint: str, available_now: bool = True, source: str | None = None
) -> StreamingQuery:
    """Keep the totals of a stream in ``table``.

    Streams over different meetings that share a table need a ``source`` name each: a
    stream sets the totals of its own source, and readers see the sum of all.
    """
    if source is not None:
        table = table.source(source)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, mode="replace")

    writer = (
        daily_totals_stream(meetings)
        .writeStream.outputMode("update")
        .foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
