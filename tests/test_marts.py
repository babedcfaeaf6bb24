"""Publishing the marts and loading them back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from schedule_analytics import schemas
from schedule_analytics.operators import calendar as cal_ops
from schedule_analytics.plans import marts
from schedule_analytics.settings import DEFAULT_SETTINGS
from tests.test_io_streaming import feed_rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with a few meetings made up for the test, one of them at a place named like the NULL mark."""
    folder = f"{tmp_path_factory.mktemp('tables')}"
    at = lambda day, hour: dt.datetime(2024, 1, day, hour)
    rows = [
        (1, at(2, 9), at(2, 10), "Sala norte", "\\N"),
        (2, at(2, 13), at(2, 15), "\\N", " b"),
        (3, at(3, 8), at(3, 9), None, None),
        (3, at(3, 8), at(3, 9), None, None),
        (4, at(9, 18), at(9, 17), "Sala sul", "B"),
        (5, at(9, 18), at(9, 19), "Sala norte", ""),
    ]
    spark.createDataFrame(rows, schemas.MEETINGS).write.parquet(f"{folder}/meetings.parquet")
    spark.createDataFrame(feed_rows(), schemas.CALENDAR_FEED).write.parquet(f"{folder}/calendar_feed.parquet")
    spark.createDataFrame([("de",)], "word string").write.parquet(f"{folder}/title_stop_words.parquet")
    return folder


def test_a_failed_build_leaves_the_published_marts(spark, tables, scratch):
    folder = marts.MartFolder(spark, scratch)
    with pytest.raises(LookupError):
        marts.read_marts(folder)
    good = spark.createDataFrame([("a", 1)], "location string, meetings bigint")
    marts.write_marts(folder, {"meetings_by_location": good})
    bad = good.withColumn("meetings", F.raise_error(F.lit("broken on purpose")).cast("bigint"))
    with pytest.raises(Exception, match="broken on purpose"):
        marts.write_marts(folder, {"meetings_by_location": good.union(good), "hours_by_month": bad})
    assert marts.read_marts(folder, ["meetings_by_location"])["meetings_by_location"].count() == 1
    with pytest.raises(LookupError, match="hours_by_month"):
        marts.read_marts(folder, ["hours_by_month"])
