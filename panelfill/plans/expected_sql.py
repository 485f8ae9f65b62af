"""Plain SQL statements of what the jobs return, for checking them with another engine.

Each ``<job>.sql`` file beside the job modules is a statement over the views ``observed_months``,
``missing_months`` and ``prior_predictions``. It may use the common views of
``panel_views.sql`` (``train``, ``test``, ``panel``, ``predictions``, ``wide``) as if they were
defined; ``expected_sql`` prepends them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent


@cache
def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != "panel_views")


def expected_sql(name: str) -> str:
    """The full statement for job ``name``, common views included."""
    views = _read("panel_views")
    body = _read(name)
    if body[:4].upper() == "WITH":
        return f"{views},\n{body[4:].lstrip()}"
    return f"{views}\n{body}"
