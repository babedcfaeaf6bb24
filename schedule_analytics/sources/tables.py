"""Readers for the stored tables.

Each reader takes the folder that holds the tables and applies the explicit
schema, so that column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from schedule_analytics import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.MEETINGS).parquet(table_path(tables_dir, "meetings"))


def read_agenda_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.AGENDA_PAGES).parquet(
        table_path(tables_dir, "agenda_pages")
    )


def read_calendar_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.CALENDAR_FEED).parquet(
        table_path(tables_dir, "calendar_feed")
    )


def read_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(schemas.STOP_WORDS).parquet(
        table_path(tables_dir, "title_stop_words")
    )


def stream_path(tables_dir: str, name: str) -> str:
    """A path pattern matching exactly the table's file or folder.

    The streaming file source lists a folder; the one-character class turns a
    single-file table into a pattern that the source can list as well.
    """
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def read_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """A calendar delivered as comma-separated text with a header, its columns taken by name and in any order."""
    delivered = spark.read.option("header", "true").csv(path)
    return delivered.select(*[F.col(f.name).cast("string") for f in schemas.CALENDAR_FEED.fields])
