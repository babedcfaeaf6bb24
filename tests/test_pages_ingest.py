import datetime as dt
import gc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from schedule_analytics import schemas
from schedule_analytics.functions.html_fields import extract_records
from schedule_analytics.operators import pages as page_ops
from schedule_analytics.operators import quality
from schedule_analytics.settings import FIELD_CLASSES, ITEM_CLASS

PAGE = """<ul>
  <li class="destaque item-compromisso">
    <time class="compromisso-inicio">14h00</time><time class="compromisso-fim">15h30</time>
    <h4 class="compromisso-titulo"><b>Ciência &amp; Tecnologia</b></h4>
    <p class="compromisso-local">Sala A</p><p class="compromisso-local">Sala Z</p>
  </li>
  <li class="item-compromisso">
    <time class="compromisso-inicio">16h00</time>
    <h4 class="compromisso-titulo">Partida</h4><p class="compromisso-local">Sala B</p>
  </li>
  <li class="item-compromisso">
    <time class="compromisso-inicio">9h05</time><time class="compromisso-fim">10h00</time>
    <h4 class="compromisso-titulo">Linha 1<br>Linha 2</h4><p class="compromisso-local"> Sala B </p>
  </li>
  <li class="item-compromisso-wrapper">not a record</li>
  <script>var t = '<li class="item-compromisso">quoted</li>';</script>
</ul>"""


def page_row(page_id, day, html, fetched=None, status=200, agenda="ag"):
    fetched = fetched or dt.datetime(day.year, day.month, day.day, 12, tzinfo=dt.timezone.utc)
    return (page_id, agenda, day, f"https://x.invalid/{agenda}/{day}", fetched, status, html)


def test_extract_records_rules():
    recs = extract_records(PAGE, ITEM_CLASS, FIELD_CLASSES)
    assert len(recs) == 3
    assert recs[0]["compromisso-titulo"] == "Ciência & Tecnologia" and recs[0]["compromisso-local"] == "Sala A"
    assert "compromisso-fim" not in recs[1]
    assert recs[2]["compromisso-titulo"] is None and recs[2]["compromisso-local"] == " Sala B "
    assert extract_records("<html><body><p>Sem compromissos</p>", ITEM_CLASS, FIELD_CLASSES) == []
    assert extract_records(None, ITEM_CLASS, FIELD_CLASSES) == []
    # Truncated body: the closed item is read, the cut one keeps what was found.
    cut = '<li class="item-compromisso"><time class="compromisso-inicio">9h00</time></li><li class="item-comp'
    assert extract_records(cut, ITEM_CLASS, FIELD_CLASSES) == [{"compromisso-inicio": "9h00"}]


def _brute_force(pages_rows, start, end, offset):
    """Expected load computed in plain Python from the page rows."""
    best = {}
    for r in pages_rows:
        pid, agenda, day, _, fetched, status, html = r
        if status != 200 or html is None or not (start <= day <= end):
            continue
        key = (agenda, day)
        if key not in best or (fetched, pid) > best[key][0]:
            best[key] = ((fetched, pid), html)
    import re

    clock = re.compile(r"^([0-9]{1,2})[hH]([0-9]{1,2})\Z")
    rows = []
    for (agenda, day), (_, html) in sorted(best.items(), key=lambda kv: (kv[0][1], kv[0][0])):
        for pos, rec in enumerate(extract_records(html, ITEM_CLASS, FIELD_CLASSES), start=1):
            if set(FIELD_CLASSES) - set(rec):
                continue
            parsed = []
            for key in FIELD_CLASSES[:2]:
                m = clock.match(rec[key] or "")
                if not m or int(m.group(1)) > 23 or int(m.group(2)) > 59:
                    break
                parsed.append(dt.datetime(day.year, day.month, day.day, int(m.group(1)), int(m.group(2))))
            if len(parsed) == 2:
                rows.append((parsed[0], parsed[1], rec[FIELD_CLASSES[2]], rec[FIELD_CLASSES[3]]))
    return [(offset + i + 1, *r) for i, r in enumerate(rows)]


def item(b, e, title, loc):
    parts = [f'<time class="compromisso-inicio">{b}</time>' if b is not None else "",
             f'<time class="compromisso-fim">{e}</time>' if e is not None else "",
             f'<h4 class="compromisso-titulo">{title}</h4>',
             f'<p class="compromisso-local">{loc}</p>' if loc is not None else ""]
    return '<li class="item-compromisso">' + "".join(parts) + "</li>"


@pytest.fixture
def landed_pages(spark):
    d1, d2, d3 = dt.date(2025, 1, 2), dt.date(2025, 1, 3), dt.date(2025, 1, 4)
    t = lambda day, h: dt.datetime(day.year, day.month, day.day, h, tzinfo=dt.timezone.utc)
    rows = [
        page_row(1, d1, "<ul>" + item("9h00", "10h00", "Old", "X") + "</ul>", t(d1, 8)),
        page_row(2, d1, "<ul>" + item("9h00", "10h00", "New", "X") + item("24h00", "1h00", "Bad", "Y") + "</ul>", t(d1, 20)),
        page_row(2, d1, "<ul>" + item("9h00", "10h00", "New", "X") + item("24h00", "1h00", "Bad", "Y") + "</ul>", t(d1, 20)),
        page_row(3, d2, None, t(d2, 9), status=503),
        page_row(4, d2, "<ul>" + item("8h30", "9H00", "A &amp; B", " Sala ") + item("9h", "10h00", "C", "Z") + "</ul>", t(d2, 10)),
        page_row(5, d2, "<ul>" + item("7h00", "8h00", "Other", "Q") + "</ul>", t(d2, 10), agenda="ab"),
        page_row(6, d3, "<ul>" + item("10h00", "11h00", "Late", "W") + item("11h00", None, "NoEnd", "W") + "</ul>", t(d3, 9)),
        page_row(7, d3, "not html at all <<<", t(d3, 8), agenda="ab"),
    ]
    return rows, spark.createDataFrame(rows, schemas.AGENDA_PAGES)


def test_ids_are_gap_free_over_many_groups(spark):
    rows = [(dt.date(2025, 1, 1 + d % 5), f"ag{a}", p, None, None, None, None)
            for d in range(5) for a in range(7) for p in range(1, 1 + (d * 3 + a) % 4)]
    df = spark.createDataFrame(rows, "page_date date, agenda string, pos int, begin_ts timestamp_ntz, end_ts timestamp_ntz, title string, location string")
    got = page_ops.assign_meeting_ids(df.repartition(5), 1000).select("meeting_id", "page_date", "agenda", "pos").collect()
    expected = sorted((r[0], r[1], r[2]) for r in rows)
    by_key = {(r.page_date, r.agenda, r.pos): r.meeting_id for r in got}
    assert [by_key[k] for k in expected] == list(range(1001, 1001 + len(rows)))


def test_days_to_refetch_and_late_edits(spark, landed_pages):
    _, pages = landed_pages
    refetch = page_ops.days_to_refetch(pages, dt.date(2025, 1, 1), dt.date(2025, 1, 31)).collect()
    assert refetch == []
    edits = {(r.agenda, r.page_date): (r.fetches, r.added, r.removed) for r in page_ops.late_page_edits(pages).collect()}
    assert edits == {("ag", dt.date(2025, 1, 2)): (2, 1, 1)}


def test_malformed_pages_give_no_rows(spark, sf_small):
    from schedule_analytics.sources.tables import read_agenda_pages

    pages = spark.read.parquet(f"{sf_small}/pages.parquet")
    bodies = pages.select(
        F.col("page_id"), F.lit("x").alias("agenda"), F.lit(dt.date(2025, 1, 1)).alias("page_date"), F.col("html")
    )
    assert page_ops.html_records(bodies).count() == 0
    assert read_agenda_pages(spark, sf_small).count() > 0


def test_history_and_synchronised_edits(spark):
    """Four versions of one page made up for the test: a meeting vanishes and returns, another is listed twice."""
    day = dt.date(2025, 1, 2)
    at = lambda hour: dt.datetime(2025, 1, 2, hour, tzinfo=dt.timezone.utc)
    lists = [["A", "B"], ["B", "B"], ["A", "B", "C"], ["C", "B", "B", "D"]]
    rows = [
        page_row(10 + i, day, "".join(item("9h00", "10h00", t, "X") for t in titles), at(8 + i))
        for i, titles in enumerate(lists)
    ]
    pages = spark.createDataFrame(rows + rows[:1], schemas.AGENDA_PAGES)
    history = page_ops.agenda_history(pages).collect()
    hour = lambda ts: ts and ts.hour
    assert sorted((r.title, r.first_page_id, hour(r.listed_from), hour(r.removed_at)) for r in history) == [
        ("A", 10, 8, 9), ("A", 12, 10, 11), ("B", 10, 8, None), ("C", 12, 10, None), ("D", 13, 11, None)
    ]
    first, latest = (
        page_ops.typed_meetings(page_ops.classify_records(page_ops.html_records(page_ops.chosen_pages(pages, latest=last))))
        for last in (False, True)
    )
    stored = page_ops.assign_meeting_ids(first, 0)
    synced = page_ops.synchronised(stored, latest)
    assert sorted((r.meeting_id, r.title) for r in synced.collect()) == [(2, "B"), (3, "C"), (4, "B"), (5, "D")]
    again = page_ops.synchronised(synced, latest).collect()
    assert sorted(again) == sorted(synced.collect())


def test_page_trees_are_freed_without_the_cycle_collector():
    extract_records(PAGE, ITEM_CLASS, FIELD_CLASSES)
    gc.collect()
    gc.disable()
    try:
        extract_records(PAGE, ITEM_CLASS, FIELD_CLASSES)
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_pages_are_parsed_in_small_slices():
    n = 2 * page_ops.PAGES_AT_ONCE + 1
    pages = pa.RecordBatch.from_pydict(
        {"page_id": list(range(n)), "agenda": ["ag"] * n, "page_date": [dt.date(2025, 1, 2)] * n, "html": [PAGE] * n}
    )
    parts = list(page_ops._record_rows([pages], ITEM_CLASS, FIELD_CLASSES))
    assert len(parts) == 3
    assert [i for part in parts for i in part["page_id"].to_pylist()] == [i for i in range(n) for _ in range(3)]


def test_removed_meetings_are_found_in_one_shuffle(spark):
    day = dt.datetime(2025, 1, 2, 9)
    rows = [(i, day, day, title, None) for i, title in ((3, "a"), (1, "a"), (1, "a"), (2, None), (4, None), (5, "b"))]
    kept, removed = quality.without_repeats(spark.createDataFrame(rows, schemas.MEETINGS))
    assert removed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.meeting_id for r in kept.collect()) == [1, 2, 5]
    assert sorted((r.meeting_id, r.kept_id) for r in removed.collect()) == [(1, 1), (3, 1), (4, 2)]


def test_a_page_that_is_first_and_latest_is_parsed_once(spark, monkeypatch):
    parsed, parse = [], page_ops.html_records
    monkeypatch.setattr(page_ops, "html_records", lambda pages: parsed.append(pages.count()) or parse(pages))
    one, two = dt.date(2025, 1, 2), dt.date(2025, 1, 3)
    late = dt.datetime(2025, 1, 9, tzinfo=dt.timezone.utc)
    rows = [page_row(1, one, PAGE), page_row(3, two, PAGE), page_row(2, two, "<p></p>", fetched=late)]
    first, latest = page_ops.first_and_latest_meetings(spark.createDataFrame(rows, schemas.AGENDA_PAGES))
    assert parsed == [3]
    assert sorted({r.page_id for r in first.collect()}) == [1, 3]
    assert {r.page_id for r in latest.collect()} == {1}
