"""From fetched agenda pages to typed, numbered meeting rows.

Plan shape at scale:

* a day's page is chosen in one scan: the partial aggregate keeps one body
  per agenda day, so an agenda that is polled many times a day is thinned
  out before the shuffle;
* each page is parsed once, by Python running per partition on Arrow
  batches; no shuffle is needed because pages are independent;
* meeting IDs are assigned in two levels (counts per day and agenda, then a
  row number inside one page), so no step orders all rows in one task.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from schedule_analytics import schemas
from schedule_analytics.functions.clock import clock_is_valid, duration_seconds, parse_clock, seconds_to_hours
from schedule_analytics.functions.html_fields import extract_records
from schedule_analytics.session import cut_lineage, ship_package
from schedule_analytics.settings import FIELD_CLASSES, ITEM_CLASS

BEGIN, END, TITLE, LOCATION = FIELD_CLASSES

# Page bodies that a Python worker holds as text at a time.
PAGES_AT_ONCE = 100


def date_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """Every date from ``start`` through ``end``; empty when start > end."""
    return spark.range(1).select(
        F.explode(
            F.when(
                F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("page_date")
    )


def page_plan(pages: DataFrame, start: dt.date, end: dt.date, base_url: str) -> DataFrame:
    """One address per agenda seen and per date of the window."""
    agendas = pages.select("agenda").distinct()
    return agendas.select(
        "agenda",
        F.explode(
            F.when(
                F.lit(start) <= F.lit(end), F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))
            ).otherwise(F.array().cast("array<date>"))
        ).alias("page_date"),
    ).select(
        "agenda",
        "page_date",
        F.concat(F.lit(base_url), F.col("agenda"), F.lit("/"), F.date_format("page_date", "yyyy-MM-dd")).alias("url"),
    )


def _in_window(pages: DataFrame, start: dt.date | None, end: dt.date | None) -> DataFrame:
    if start is not None:
        pages = pages.where(F.col("page_date") >= F.lit(start))
    if end is not None:
        pages = pages.where(F.col("page_date") <= F.lit(end))
    return pages


def successful_fetches(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def chosen_pages(
    pages: DataFrame, start: dt.date | None = None, end: dt.date | None = None, latest: bool = True
) -> DataFrame:
    """Per (agenda, page_date), the latest (or earliest) successful fetch by (fetched_at, page_id)."""
    ok = successful_fetches(_in_window(pages, start, end))
    pick = F.max_by if latest else F.min_by
    page = pick(F.struct("page_id", "html"), F.struct("fetched_at", "page_id")).alias("page")
    return ok.groupBy("agenda", "page_date").agg(page).select("agenda", "page_date", "page.*")


def first_and_latest_meetings(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Meetings of each agenda day's earliest and latest successful fetch; a page that is both is parsed once."""
    ok, order = successful_fetches(pages), F.struct("fetched_at", "page_id")
    body = F.struct("page_id", "html")
    ends = ok.groupBy("agenda", "page_date").agg(F.min_by(body, order).alias("first"), F.max_by(body, order).alias("last"))
    once = F.when(F.col("first.page_id") == F.col("last.page_id"), F.array("last")).otherwise(F.array("first", "last"))
    chosen = ends.select("agenda", "page_date", F.inline(once))
    meetings = cut_lineage(typed_meetings(classify_records(html_records(chosen))))
    days = ok.groupBy("agenda", "page_date")
    first, latest = (days.agg(pick("page_id", order).alias("page_id")) for pick in (F.min_by, F.max_by))
    keys = ["agenda", "page_date", "page_id"]
    return meetings.join(first, keys, "left_semi"), meetings.join(latest, keys, "left_semi")


def _record_rows(batches, container: str, fields: tuple[str, ...]):
    out_schema = pa.schema(
        [
            ("page_id", pa.int64()),
            ("agenda", pa.string()),
            ("page_date", pa.date32()),
            ("pos", pa.int32()),
            ("fields", pa.map_(pa.string(), pa.string())),
        ]
    )
    slices = (batch.slice(i, PAGES_AT_ONCE) for batch in batches for i in range(0, batch.num_rows, PAGES_AT_ONCE))
    for pages in slices:
        cols = pages.to_pydict()
        page_id, agenda, page_date, pos, maps = [], [], [], [], []
        for pid, ag, day, html in zip(cols["page_id"], cols["agenda"], cols["page_date"], cols["html"]):
            for i, rec in enumerate(extract_records(html, container, fields), start=1):
                page_id.append(pid)
                agenda.append(ag)
                page_date.append(day)
                pos.append(i)
                maps.append(list(rec.items()))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(page_id, pa.int64()),
                pa.array(agenda, pa.string()),
                pa.array(page_date, pa.date32()),
                pa.array(pos, pa.int32()),
                pa.array(maps, pa.map_(pa.string(), pa.string())),
            ],
            schema=out_schema,
        )


def html_records(
    pages: DataFrame, container: str = ITEM_CLASS, fields: tuple[str, ...] = FIELD_CLASSES
) -> DataFrame:
    """One record per meeting element of each page: (page_id, agenda, page_date, pos, fields).

    ``pages`` needs page_id, agenda, page_date and html; each row is parsed
    independently, so the work spreads over all partitions of ``pages``. Rows
    that repeat a page are parsed each and give its records once: the records
    are far smaller than the bodies, so these need not be shuffled.
    """
    ship_package(pages.sparkSession)
    records = pages.select("page_id", "agenda", "page_date", "html").mapInArrow(
        lambda it: _record_rows(it, container, fields), schemas.RECORDS
    )
    return records.dropDuplicates(["page_id", "pos"])


def has_all_fields(fields_col: str = "fields", keys: tuple[str, ...] = FIELD_CLASSES):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.map_contains_key(F.col(fields_col), F.lit(k))
    return cond


def complete_records(records: DataFrame) -> DataFrame:
    """Records holding all four field elements, whatever their values."""
    return records.where(has_all_fields())


def parsed_clocks(records: DataFrame) -> DataFrame:
    """Start and end texts of each record with their timestamps and validity."""
    begin_text = F.col("fields").getItem(BEGIN)
    end_text = F.col("fields").getItem(END)
    return records.select(
        "page_id",
        "pos",
        begin_text.alias("begin_text"),
        end_text.alias("end_text"),
        parse_clock("page_date", begin_text).alias("begin_ts"),
        parse_clock("page_date", end_text).alias("end_ts"),
        (clock_is_valid(begin_text) & clock_is_valid(end_text)).alias("valid"),
    )


def classify_records(records: DataFrame) -> DataFrame:
    """Records with a ``reason``: NULL when kept, else 'incomplete' or 'bad_clock'."""
    begin_text = F.col("fields").getItem(BEGIN)
    end_text = F.col("fields").getItem(END)
    return records.select(
        "*",
        F.when(~has_all_fields(), F.lit("incomplete"))
        .when(~(clock_is_valid(begin_text) & clock_is_valid(end_text)), F.lit("bad_clock"))
        .alias("reason"),
    )


def typed_meetings(classified: DataFrame) -> DataFrame:
    """Kept records as meeting rows, with the page they came from."""
    fields = F.col("fields")
    return classified.where(F.col("reason").isNull()).select(
        "page_id",
        "agenda",
        "page_date",
        "pos",
        parse_clock("page_date", fields.getItem(BEGIN)).alias("begin_ts"),
        parse_clock("page_date", fields.getItem(END)).alias("end_ts"),
        fields.getItem(TITLE).alias("title"),
        fields.getItem(LOCATION).alias("location"),
    )


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "page_id", "agenda", "page_date", "pos", "reason"
    )


def assign_meeting_ids(rows: DataFrame, offset) -> DataFrame:
    """``meeting_id = offset + rank`` over (page_date, agenda, pos), gap-free.

    Two levels: the number of rows of every (page_date, agenda) gives each
    group its first ID through running sums over the small group table
    (per date over agendas, then over dates); inside a group, a row number
    by ``pos`` finishes the ID. ``offset`` may be a Column (a scalar subquery).
    """
    offset = F.lit(offset) if not hasattr(offset, "alias") else offset
    groups = rows.groupBy("page_date", "agenda").agg(F.count(F.lit(1)).alias("n"))
    per_day = groups.groupBy("page_date").agg(F.sum("n").alias("day_n"))
    before_day = per_day.select(
        "page_date",
        F.coalesce(
            F.sum("day_n").over(Window.orderBy("page_date").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("day_start"),
    )
    group_start = groups.join(before_day, "page_date").select(
        "page_date",
        "agenda",
        (
            F.col("day_start")
            + F.coalesce(
                F.sum("n").over(
                    Window.partitionBy("page_date").orderBy("agenda").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
        ).alias("group_start"),
    )
    in_group = F.row_number().over(Window.partitionBy("page_date", "agenda").orderBy("pos"))
    return rows.join(group_start, ["page_date", "agenda"]).select(
        (offset + F.col("group_start") + in_group).cast("long").alias("meeting_id"),
        *[c for c in rows.columns],
    )


def agenda_daily_hours(chosen: DataFrame, meetings: DataFrame) -> DataFrame:
    """(agenda, page_date, hours) for every chosen page; one without meetings has 0 hours."""
    seconds = meetings.groupBy("agenda", "page_date").agg(F.sum(duration_seconds("begin_ts", "end_ts")).alias("s"))
    days = chosen.select("agenda", "page_date").join(seconds, ["agenda", "page_date"], "left")
    return days.select("agenda", "page_date", seconds_to_hours(F.coalesce("s", F.lit(0))).alias("hours"))


def page_record_counts(chosen: DataFrame, classified: DataFrame) -> DataFrame:
    counts = classified.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("reason").isNull()).alias("kept")
    )
    return chosen.select("agenda", "page_date", "page_id").join(counts, "page_id", "left").select(
        "agenda",
        "page_date",
        "page_id",
        F.coalesce("items", F.lit(0)).alias("items"),
        F.coalesce("kept", F.lit(0)).alias("kept"),
    )


def days_to_refetch(pages: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Agenda days in the window with fetches but no successful one."""
    window = _in_window(pages, start, end).select(
        "agenda", "page_date", "page_id", "fetched_at", "http_status",
        ((F.col("http_status") == 200) & F.col("html").isNotNull()).alias("ok"),
    )
    return (
        window.groupBy("agenda", "page_date")
        .agg(
            F.max(F.col("ok").cast("int")).alias("any_ok"),
            F.count_distinct("page_id").alias("failed"),
            F.max(F.struct("fetched_at", "page_id", "http_status")).getField("http_status").alias("last_status"),
        )
        .where(F.col("any_ok") == 0)
        .select("agenda", "page_date", "failed", "last_status")
    )


def late_page_edits(pages: DataFrame) -> DataFrame:
    """Agenda days whose latest successful fetch differs from the earliest.

    Only the first and the last version of each day are parsed; the
    meetings of the two are compared as multisets by counting each distinct
    meeting on both sides.
    """
    ok = successful_fetches(pages).select("page_id", "agenda", "page_date", "fetched_at", "html")
    ends = ok.groupBy("agenda", "page_date").agg(
        F.count_distinct("page_id").alias("fetches"),
        F.min(F.struct("fetched_at", "page_id")).getField("page_id").alias("first_id"),
        F.max(F.struct("fetched_at", "page_id")).getField("page_id").alias("last_id"),
    ).where(F.col("fetches") >= 2)
    sides = ends.select(
        "agenda", "page_date", "fetches",
        F.explode(F.array(
            F.struct(F.col("first_id").alias("page_id"), F.lit(-1).alias("side")),
            F.struct(F.col("last_id").alias("page_id"), F.lit(1).alias("side")),
        )).alias("s"),
    ).select("agenda", "page_date", "fetches", "s.page_id", "s.side")
    parsed = html_records(
        sides.join(ok.select("page_id", "html"), "page_id").select("page_id", "agenda", "page_date", "html")
    )
    kept = typed_meetings(classify_records(parsed))
    signed = kept.join(sides.select("page_id", "side"), "page_id").groupBy(
        "agenda", "page_date", "begin_ts", "end_ts", "title", "location"
    ).agg(
        F.count_if(F.col("side") == 1).alias("in_last"),
        F.count_if(F.col("side") == -1).alias("in_first"),
    )
    diff = signed.groupBy("agenda", "page_date").agg(
        F.sum(F.greatest(F.col("in_last") - F.col("in_first"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("in_first") - F.col("in_last"), F.lit(0))).alias("removed"),
    )
    return ends.select("agenda", "page_date", "fetches").join(diff, ["agenda", "page_date"], "left").select(
        "agenda",
        "page_date",
        "fetches",
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        F.coalesce("removed", F.lit(0)).cast("long").alias("removed"),
    )


def agenda_history(pages: DataFrame) -> DataFrame:
    """One row per meeting and unbroken run of page versions that list it.

    ``removed_at`` is the fetch time of the first version without the meeting,
    NULL while the latest version still lists it.
    """
    ok = successful_fetches(pages)
    order = Window.partitionBy("agenda", "page_date").orderBy("fetched_at", "page_id")
    versions = ok.select("agenda", "page_date", "page_id", "fetched_at").distinct().select(
        "page_id",
        "fetched_at",
        F.row_number().over(order).alias("version"),
        F.lead("fetched_at").over(order).alias("next_at"),
    )
    meeting = ["agenda", "page_date", "begin_ts", "end_ts", "title", "location"]
    listed = typed_meetings(classify_records(html_records(ok))).select("page_id", *meeting).distinct()
    place = F.row_number().over(Window.partitionBy(*meeting).orderBy("version"))
    runs = listed.join(versions, "page_id").withColumn("run", F.col("version") - place)
    return runs.groupBy(*meeting, "run").agg(
        F.min(F.struct("version", "page_id", "fetched_at")).alias("first"),
        F.max(F.struct("version", "next_at")).alias("last"),
    ).select(
        "agenda", "page_date", F.col("first.page_id").alias("first_page_id"), "begin_ts", "end_ts", "title", "location",
        F.col("first.fetched_at").alias("listed_from"), F.col("last.next_at").alias("removed_at"),
    )


def synchronised(stored: DataFrame, target: DataFrame) -> DataFrame:
    """Stored meetings after the pages' later edits: (meeting_id, begin_ts, end_ts, title, location).

    ``stored`` has IDs, ``target`` the rows of the latest pages. A meeting on both
    sides keeps its smallest IDs, a withdrawn one goes, and new ones take the IDs
    after the largest stored one, in page order.
    """
    meeting = F.struct("begin_ts", "end_ts", "title", "location")
    same = Window.partitionBy("meeting")
    old = stored.select("meeting_id", meeting.alias("meeting"))
    old = old.withColumn("place", F.row_number().over(same.orderBy("meeting_id")))
    new = target.select("page_date", "agenda", "pos", meeting.alias("meeting"))
    new = new.withColumn("place", F.row_number().over(same.orderBy("page_date", "agenda", "pos")))
    matched = lambda a, b: a["meeting"].eqNullSafe(b["meeting"]) & (a["place"] == b["place"])
    stays = old.join(new, matched(old, new), "left_semi").select("meeting_id", "meeting")
    added = new.join(old, matched(new, old), "left_anti").select("page_date", "agenda", "pos", "meeting")
    largest = F.coalesce(stored.select(F.max("meeting_id")).scalar(), F.lit(0))
    return stays.unionByName(assign_meeting_ids(added, largest).select("meeting_id", "meeting")).select(
        "meeting_id", "meeting.*"
    )
