"""Job parameters in one place.

Every date is an explicit argument rather than read from the system clock, so
that a rerun of a job gives the same answer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Weekday labels of the calendar feed, Sunday first; this order is the
# display order of every weekday mart.
WEEKDAY_LABELS = (
    "Domingo",
    "Segunda-feira",
    "Terça-feira",
    "Quarta-feira",
    "Quinta-feira",
    "Sexta-feira",
    "Sábado",
)

# Class tokens that mark a meeting on an agenda page: the container, then
# its start clock, end clock, title and location.
ITEM_CLASS = "item-compromisso"
FIELD_CLASSES = (
    "compromisso-inicio",
    "compromisso-fim",
    "compromisso-titulo",
    "compromisso-local",
)


@dataclass(frozen=True)
class JobSettings:
    """Parameters shared by the named jobs.

    report_as_of      last day counted by the calendar marts and indicators
    ingest_as_of      last page date that a load picks up
    window_start      first day of the page plan and of the refetch report
    backfill_start    first page date of a load into an empty store
    numbering_offset  offset used when numbering a batch on its own
    hours_per_day     standard hours of one business day
    trailing_days     length of the "recent days" window of the indicators
    base_url          address prefix of the agenda pages
    """

    report_as_of: dt.date = dt.date(2024, 12, 31)
    ingest_as_of: dt.date = dt.date(2025, 3, 31)
    window_start: dt.date = dt.date(2024, 12, 21)
    backfill_start: dt.date = dt.date(2024, 11, 1)
    numbering_offset: int = 1000
    hours_per_day: int = 8
    trailing_days: int = 30
    base_url: str = "https://agendas.portal.invalid/"
    weekday_labels: tuple[str, ...] = field(default=WEEKDAY_LABELS)
    pca_components: int = 2


DEFAULT_SETTINGS = JobSettings()
