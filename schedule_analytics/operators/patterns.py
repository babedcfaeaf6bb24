"""Regularities of the schedule: double bookings, weekly series, typical days, expected hours and level shifts."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schedule_analytics.functions.clock import round_to_hour
from schedule_analytics.operators.pairing import meet, pair_cells
from schedule_analytics.operators.text import with_tokens
from schedule_analytics.operators.workload import hours_by_day, place_words
from schedule_analytics.session import cut_lineage, ship_package

SLOT_MINUTES = 30


def _slot(ts) -> F.Column:
    return F.floor((F.hour(ts) * 60 + F.minute(ts)) / SLOT_MINUTES)


def meeting_overlaps(meetings: DataFrame, rows_per_block: int = 1000) -> DataFrame:
    """Pairs of meetings of two agendas that share time at one place.

    ``meetings`` has agenda, page_date, pos, begin_ts, end_ts and location, and each meeting
    ends on its date. A meeting is entered in every half hour that it touches, and two
    meetings are compared in the half hour in which the later one begins, so each pair is
    found once. A place with many meetings at a time is dealt over several tasks.
    """
    timed = meetings.where((F.col("begin_ts") < F.col("end_ts")) & F.col("location").isNotNull())
    timed = timed.select(
        "page_date", "agenda", "pos", "location", "begin_ts", "end_ts",
        F.array_join(place_words("location"), " ").alias("place"),
    ).where(F.col("place") != "")
    last = _slot(F.col("end_ts") - F.expr("INTERVAL 1 SECOND"))
    # Kept once: the search for busy places and the pairing both read the meetings, which may come from parsed pages.
    entered = cut_lineage(timed).select("*", F.explode(F.sequence(_slot("begin_ts"), last)).alias("slot"))
    keys = ["page_date", "place", "slot"]
    cells = cut_lineage(pair_cells(entered, keys, ["agenda", "pos"], rows_per_block))
    others = cells.select(
        *keys, "low", "high",
        *[F.col(c).alias(f"other_{c}") for c in ("agenda", "pos", "begin_ts", "end_ts", "block")],
    )
    begin, end = F.greatest("begin_ts", "other_begin_ts"), F.least("end_ts", "other_end_ts")
    pairs = cells.join(others, [*keys, "low", "high"]).where(
        (F.col("agenda") < F.col("other_agenda"))
        & (begin < end)
        & (F.col("slot") == _slot(begin))
        & meet(F.col("block"), F.col("other_block"))
    )
    return pairs.select(
        "page_date", "agenda", "pos", "other_agenda", "other_pos", "location",
        begin.alias("overlap_begin"), end.alias("overlap_end"),
    )


def recurring_meetings(meetings: DataFrame, least_held: int = 4) -> DataFrame:
    """(title, first_date, last_date, held, missed): weekly series, in which single weeks may be missed.

    Titles are the same when their words are. A series ends where two weeks in a row are missed.
    """
    days = with_tokens(meetings.select("title", F.to_date("begin_ts").alias("day")).distinct(), "title")
    days = days.select(F.array_join("tokens", " ").alias("title"), "day").where(F.col("title") != "").distinct()
    order = Window.partitionBy("title", F.weekday("day")).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(order))
    marked = days.select("title", "day", F.when(gap <= 14, 0).otherwise(1).alias("opens"))
    runs = marked.withColumn("run", F.sum("opens").over(order))
    series = runs.groupBy("title", F.weekday("day").alias("weekday"), "run").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        F.count(F.lit(1)).alias("held"),
        F.collect_list("day").alias("days"),
    )
    weeks = F.sequence("first_date", "last_date", F.expr("INTERVAL 7 DAYS"))
    return series.where(F.col("held") >= least_held).select(
        "title", "first_date", "last_date", "held", F.array_except(weeks, "days").alias("missed")
    )


def day_patterns(meetings: DataFrame, least_percent: int = 5) -> DataFrame:
    """(locations, hours, days, share): places and starting hours that often occur on one agenda day together.

    A pattern has two or more items and is found in full on at least ``least_percent`` % of
    all agenda days with meetings.
    """
    hour = F.struct(F.lit(None).cast("string").alias("location"), round_to_hour("begin_ts").alias("hour"))
    place = F.struct("location", F.lit(None).cast("int").alias("hour"))
    items = meetings.select("agenda", "page_date", F.explode(F.array(hour, place)).alias("item"))
    items = items.where(F.col("item.location").isNotNull() | F.col("item.hour").isNotNull())
    days = cut_lineage(items.groupBy("agenda", "page_date").agg(F.collect_set(F.to_json("item")).alias("items")))
    total = days.count()
    least = max(1, -(-total * least_percent // 100))
    # Half a day less keeps the product with the number of days from being rounded up.
    found = FPGrowth(minSupport=(least - 0.5) / max(total, 1)).fit(days).freqItemsets
    parts = F.transform("items", lambda i: F.from_json(i, "location string, hour int"))
    parts = found.where((F.size("items") > 1) & (F.col("freq") >= least)).select(parts.alias("p"), "freq")
    return parts.select(
        F.array_sort(F.filter("p.location", lambda x: x.isNotNull())).alias("locations"),
        F.array_sort(F.filter("p.hour", lambda x: x.isNotNull())).alias("hours"),
        F.col("freq").alias("days"),
        (F.col("freq") / F.lit(float(max(total, 1)))).alias("share"),
    )


def _daily_series(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar days with their hours: 0 without meetings, NULL after the latest meeting."""
    latest = meetings.select(F.max(F.to_date("begin_ts"))).scalar()
    hours = F.when(F.col("meeting_date") <= latest, F.coalesce("hours", F.lit(0.0)))
    return calendar.join(hours_by_day(meetings), "meeting_date", "left").withColumn("hours", hours)


def expected_hours(meetings: DataFrame, calendar: DataFrame) -> DataFrame:
    """(meeting_date, hours, expected_hours, difference) for every calendar date.

    Least squares over all past dates of the calendar, with one effect each for weekday, month of the year
    and holiday. Only the sums of their combinations, at most 168, reach the driver. A combination
    that the past dates don't determine has no expected hours.
    """
    spark = calendar.sparkSession
    kind = [F.weekday("meeting_date").alias("weekday"), F.month("meeting_date").alias("month")]
    kind.append(F.coalesce(F.col("is_holiday") == 1, F.lit(False)).alias("holiday"))
    days = _daily_series(meetings, calendar).select("meeting_date", "hours", *kind)
    sums = days.where(F.col("hours").isNotNull()).groupBy("weekday", "month", "holiday")
    sums = sums.agg(F.count(F.lit(1)).alias("n"), F.sum("hours").alias("total")).collect()

    def effects(weekday: int, month: int, holiday: bool) -> np.ndarray:
        row = np.zeros(21)
        row[[0, 1 + weekday, 7 + month]] = 1
        row[20] = holiday
        return row

    model = []
    if sums:
        weight = np.sqrt([r.n for r in sums])
        design = np.array([effects(r.weekday, r.month, r.holiday) for r in sums]) * weight[:, None]
        inverse = np.linalg.pinv(design, rcond=1e-10)
        solution = inverse @ (np.array([r.total / r.n for r in sums]) * weight)
        for key in ((w, m, h) for w in range(7) for m in range(1, 13) for h in (False, True)):
            row = effects(*key)
            if np.abs(row @ inverse @ design - row).max() < 1e-8:
                model.append((*key, float(row @ solution)))
    table = spark.createDataFrame(model, "weekday int, month int, holiday boolean, expected_hours double")
    joined = days.join(F.broadcast(table), ["weekday", "month", "holiday"], "left")
    return joined.select(
        "meeting_date", "hours", "expected_hours", (F.col("hours") - F.col("expected_hours")).alias("difference")
    )


def level_periods(values: np.ndarray, least_days: int = 20) -> list[int]:
    """First place of each period in the cheapest split of a series, and the series' length at the end.

    A split costs the squared distances from the period means, plus variance times log(length) per period. Of
    equally cheap splits, the one with fewer periods counts, then the one with earlier changes.
    """
    n = len(values)
    if n < 2 * least_days:
        return [0, n] if n else [0]
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (values, values**2))
    penalty, even = squares[-1] / n * math.log(n), 1e-9 * squares[-1]
    cost, periods, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    cost[n] = 0
    for start in range(n - least_days, -1, -1):
        ends = np.append(np.arange(start + least_days, n - least_days + 1), n)
        inside = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = inside + penalty + cost[ends]
        cheapest = np.flatnonzero(total <= total.min() + even)
        best = cheapest[np.lexsort((ends[cheapest], periods[ends[cheapest]]))[0]]
        cost[start], periods[start], following[start] = total[best], periods[ends[best]] + 1, ends[best]
    bounds = [0]
    while bounds[-1] < n:
        bounds.append(int(following[bounds[-1]]))
    return bounds


def workload_changes(meetings: DataFrame, calendar: DataFrame, least_days: int = 20) -> DataFrame:
    """(from_date, to_date, days, mean_hours, change): periods of business days with a steady level of hours.

    The series has one value per business day whatever the number of meetings, so one task splits it.
    """
    ship_package(meetings.sparkSession)
    days = _daily_series(meetings, calendar).where((F.col("is_business_day") == 1) & F.col("hours").isNotNull())

    def split(series):
        series = series.sort_by("meeting_date")
        dates, hours = series["meeting_date"].to_pylist(), series["hours"].to_numpy()
        bounds = level_periods(hours, least_days)
        means = [float(hours[a:b].mean()) for a, b in zip(bounds, bounds[1:])]
        columns = [
            pa.array([dates[a] for a in bounds[:-1]], pa.date32()),
            pa.array([dates[b - 1] for b in bounds[1:]], pa.date32()),
            pa.array(np.diff(bounds), pa.int64()),
            pa.array(means, pa.float64()),
            pa.array([None, *np.diff(means).tolist()][: len(means)], pa.float64()),
        ]
        return pa.table(columns, names=["from_date", "to_date", "days", "mean_hours", "change"])

    schema = "from_date date, to_date date, days long, mean_hours double, change double"
    series = days.select("meeting_date", "hours", F.lit(0).alias("series"))
    return series.groupBy("series").applyInArrow(split, schema)
