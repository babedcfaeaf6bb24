"""Plain-SQL statements of job results, one ``<job>.sql`` file per job.

They are written for an embedded SQL engine over the raw tables registered
as views under their table names, and serve as independent checks of the
DataFrame plans.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
