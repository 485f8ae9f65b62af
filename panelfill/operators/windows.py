"""Gap-aware series windows: row offsets, fills, nearest known values and their ages.

Every expression here is a built-in window function over the series frames of ``PanelSpec``.
Forward-looking values use the descending order with a ``(unbounded, -1)`` frame instead of an
``(1, unbounded following)`` frame, which Spark evaluates in quadratic time.

Offsets count rows, not months: a series with a calendar gap has neighbours across it. Ages are
calendar month distances to the row that supplied a value.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfill.functions.columns import col, month_index
from panelfill.spec import DEFAULT, PanelSpec, before, upto, whole


def lag(x: str | Column, k: int = 1, spec: PanelSpec = DEFAULT) -> Column:
    """Value ``k`` rows earlier in the series; NULL when there is none."""
    return F.lag(col(x), k).over(spec.asc())


def lead(x: str | Column, k: int = 1, spec: PanelSpec = DEFAULT) -> Column:
    """Value ``k`` rows later in the series; NULL when there is none."""
    return F.lead(col(x), k).over(spec.asc())


def forward_fill(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """The row's own value, else the latest earlier non-NULL value of the series."""
    return F.last(col(x), ignorenulls=True).over(upto(spec.asc()))


def backward_fill(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """The row's own value, else the earliest later non-NULL value of the series."""
    return F.last(col(x), ignorenulls=True).over(upto(spec.desc()))


def prev_observed(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """Nearest non-NULL value strictly before the row; its own value never counts."""
    return F.last(col(x), ignorenulls=True).over(before(spec.asc()))


def next_observed(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """Nearest non-NULL value strictly after the row; its own value never counts."""
    return F.last(col(x), ignorenulls=True).over(before(spec.desc()))


def _known_month(x: str | Column, spec: PanelSpec) -> Column:
    return F.when(col(x).isNotNull(), month_index(spec.period))


def seen_age(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """Months since ``x`` was last known, counting this row: 0 if known now, NULL if never."""
    last_seen = F.last(_known_month(x, spec), ignorenulls=True).over(upto(spec.asc()))
    return (month_index(spec.period) - last_seen).cast("int")


def prev_age(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """Months back to the ``prev_observed`` value, a positive number; NULL with it."""
    supplier = F.last(_known_month(x, spec), ignorenulls=True).over(before(spec.asc()))
    return (month_index(spec.period) - supplier).cast("int")


def next_age(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """Months to the ``next_observed`` value, a negative number (-2 for two months later)."""
    supplier = F.last(_known_month(x, spec), ignorenulls=True).over(before(spec.desc()))
    return (month_index(spec.period) - supplier).cast("int")


def series_first(x: str | Column, spec: PanelSpec = DEFAULT) -> Column:
    """The first non-NULL value of the whole series."""
    return F.first(col(x), ignorenulls=True).over(whole(spec.asc()))


def with_offsets(df: DataFrame, columns: Sequence[str], offsets: Iterable[int],
                 spec: PanelSpec = DEFAULT, lag_name: str = "{c}_lag{k}",
                 lead_name: str = "{c}_lead{k}") -> DataFrame:
    """Adds ``k``-row lags and leads of each column, all in one projection over one sort."""
    new = {}
    for c in columns:
        for k in offsets:
            new[lag_name.format(c=c, k=k)] = lag(c, k, spec)
            new[lead_name.format(c=c, k=k)] = lead(c, k, spec)
    return df.withColumns(new)


def with_edge_filled_neighbours(df: DataFrame, columns: Sequence[str], spec: PanelSpec = DEFAULT,
                                prev_name: str = "{c}_prev", next_name: str = "{c}_next") -> DataFrame:
    """Adds the nearest known values of each column on both sides, with the series ends filled.

    Previous: the nearest earlier known value; before the first known row, the series' first
    known value, provided that row is not the series' last (so the first known row sees its own
    value). Next: the nearest later known value; after the last known row, the series' last known
    value, provided that row is not the series' first. Both come from filling the one-sided
    value across the ends of the series, as a two-step window. All columns share one sort in
    each direction, as every sort holds a task's rows in memory.
    """
    for order, near, name in ((spec.asc(), prev_observed, prev_name), (spec.desc(), next_observed, next_name)):
        names = {c: name.format(c=c) for c in columns}
        df = df.withColumns({f"_{n}": near(c, spec) for c, n in names.items()})
        df = df.withColumns({n: F.coalesce(F.col(f"_{n}"), F.first(f"_{n}", ignorenulls=True).over(whole(order)))
                             for n in names.values()}).drop(*[f"_{n}" for n in names.values()])
    return df
