"""Explicit schemas of the stored tables and of the extracted records."""

from pyspark.sql import types as T

MEETINGS = T.StructType(
    [
        T.StructField("meeting_id", T.LongType()),
        T.StructField("begin_ts", T.TimestampNTZType()),
        T.StructField("end_ts", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("location", T.StringType()),
    ]
)

AGENDA_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("agenda", T.StringType()),
        T.StructField("page_date", T.DateType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# The calendar arrives as text; every column is a string.
CALENDAR_FEED = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in (
            "data",
            "mes_referencia",
            "dia_da_semana",
            "dia_util",
            "feriado",
            "semana_do_ano",
            "mes",
            "ano",
        )
    ]
)

CALENDAR = T.StructType(
    [
        T.StructField("meeting_date", T.DateType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("weekday_name", T.StringType()),
        T.StructField("is_business_day", T.IntegerType()),
        T.StructField("is_holiday", T.IntegerType()),
        T.StructField("week_of_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
    ]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

# One extracted meeting element: the keys of ``fields`` are the field classes
# found inside it, so a missing element and an empty one stay apart.
RECORDS = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("agenda", T.StringType()),
        T.StructField("page_date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
    ]
)
