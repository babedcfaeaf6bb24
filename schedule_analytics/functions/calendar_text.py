"""Parsing of the text calendar feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates; zero padding is optional, so 02/01/2019 and 2/1/2019 are
# both 2 January 2019.
DAY_FIRST_FORMAT = "d/M/yyyy"


def parse_day_first_date(text: Column | str, fmt: str = DAY_FIRST_FORMAT) -> Column:
    """Day-first text -> DATE, NULL when the text does not parse."""
    text = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(text, fmt)


def parse_int(text: Column | str) -> Column:
    """Text -> INT, NULL when the text is NULL or not an integer."""
    text = F.col(text) if isinstance(text, str) else text
    return text.try_cast("int")
