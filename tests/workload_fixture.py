"""A ten-day calendar and seven meetings covering the edge rules of the marts."""

import datetime as dt

from schedule_analytics import schemas

AS_OF = dt.date(2021, 1, 6)

CAL_DAYS = [dt.date(2020, 12, 30) + dt.timedelta(days=i) for i in range(9)] + [dt.date(2021, 2, 1)]
LABELS = ["Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira", "Sábado"]


def calendar_rows():
    rows = []
    for d in CAL_DAYS:
        label = LABELS[(d.weekday() + 1) % 7]
        business = 0 if d.weekday() >= 5 or d == dt.date(2021, 1, 1) else 1
        holiday = 1 if d == dt.date(2021, 1, 1) else 0
        rows.append((d, d.replace(day=1), label, business, holiday, d.isocalendar()[1], d.month, d.year))
    return rows


def meeting_rows():
    def m(i, day, b, e, loc):
        d = dt.datetime.combine(day, dt.time())
        return (i, d + b, d + e, f"t{i}", loc)

    h = lambda hh, mm=0: dt.timedelta(hours=hh, minutes=mm)
    return [
        m(1, dt.date(2020, 12, 29), h(8), h(9), "A"),
        m(2, dt.date(2020, 12, 30), h(9), h(10, 30), "A"),
        m(3, dt.date(2020, 12, 30), h(14, 29), h(14, 59), "A"),
        m(4, dt.date(2020, 12, 30), h(14, 30), h(15, 30), "a"),
        m(5, dt.date(2021, 1, 2), h(23, 30), h(23, 45), None),
        m(6, dt.date(2021, 1, 4), h(10), h(10), "A"),
        m(7, dt.date(2021, 1, 5), h(8), h(14), "B"),
    ]


def frames(spark):
    return (
        spark.createDataFrame(meeting_rows(), schemas.MEETINGS),
        spark.createDataFrame(calendar_rows(), schemas.CALENDAR),
    )
