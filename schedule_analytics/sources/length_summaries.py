"""Stored summaries of meeting lengths, from which quantiles of any span of months follow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedule_analytics.functions.clock import duration_seconds, seconds_to_hours

# With this size, the rank of a quantile is off by about 0.1 % of the group.
SKETCH_SIZE = 4096


class LengthSummaries:
    """One quantile sketch per location and month; a month that gets more meetings later has one per load.

    Sketches merge, so new months, or late meetings of old ones, are added without reading earlier meetings again.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(self, meetings: DataFrame) -> None:
        """Summarise a batch of meetings that was not added before; a NULL location is left out."""
        hours = seconds_to_hours(duration_seconds("begin_ts", "end_ts"))
        rows = meetings.where(F.col("location").isNotNull()).select(
            "location", F.trunc("begin_ts", "month").alias("month_start"), hours.alias("hours")
        )
        rows.groupBy("location", "month_start").agg(
            F.count(F.lit(1)).alias("meetings"), F.kll_sketch_agg_double("hours", F.lit(SKETCH_SIZE)).alias("lengths")
        ).write.mode("append").parquet(self.path)

    def quantiles(self) -> DataFrame:
        """(location, month_start, meetings, median_hours, p90_hours); month_start is NULL for all months together."""
        stored = self.spark.read.parquet(self.path)
        spans = stored.select(
            "location", F.explode(F.array("month_start", F.lit(None).cast("date"))).alias("month_start"), "meetings", "lengths"
        )
        merged = spans.groupBy("location", "month_start").agg(
            F.sum("meetings").alias("meetings"), F.kll_merge_agg_double("lengths", F.lit(SKETCH_SIZE)).alias("lengths")
        )
        at = [F.kll_sketch_get_quantile_double("lengths", F.lit(q)) for q in (0.5, 0.9)]
        return merged.select("location", "month_start", "meetings", at[0].alias("median_hours"), at[1].alias("p90_hours"))
