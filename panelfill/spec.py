"""Column roles of a monthly panel and the window frames every per-series operator shares.

A panel has one row per cell: a region, a service type and a month. Rows that share region and
service form a series, ordered by month. Operators take a ``PanelSpec`` so that column names are
arguments, not constants; the defaults match the health-service tables this library was built for.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# The 29 additive facility counts carried by every cell, in their delivered column order.
COUNT_COLUMNS: tuple[str, ...] = (
    "a", "b", "c", "cb", "d", "ds", "gd", "hd",
    "i1", "i2", "i3", "i4",
    "kb", "kc", "kg", "ki", "kj", "kk", "kl", "km", "ko", "kp", "kt", "ku",
    "s", "sa", "sb", "sc", "sd",
)

TRAIN = "Train"
TEST = "Test"


@dataclass(frozen=True)
class PanelSpec:
    """Names of the key, calendar, series and measure columns of a panel."""

    key: str = "row_id"
    period: str = "period"
    region: str = "region"
    service: str = "service"
    members: str = "members"
    split: str = "split"
    measures: tuple[str, ...] = ("cases", "unit_cost")
    counts: tuple[str, ...] = COUNT_COLUMNS
    # Service codes that are each other's sibling within a region and month.
    siblings: tuple[tuple[int, int], ...] = ((30, 40), (40, 30))

    @property
    def series(self) -> tuple[str, str]:
        return (self.region, self.service)

    @property
    def cell(self) -> tuple[str, str, str]:
        return (self.region, self.service, self.period)

    @property
    def attributes(self) -> tuple[str, ...]:
        """Columns a panel row carries besides its key and split."""
        return (self.period, self.region, self.service, self.members, *self.counts, *self.measures)

    @property
    def sibling_codes(self) -> tuple[int, ...]:
        return tuple(sorted({a for a, _ in self.siblings}))

    def sibling_of(self, service: Column) -> Column:
        """The sibling service code of ``service``; NULL for codes without one."""
        expr = None
        for code, other in self.siblings:
            expr = (F.when(service == code, F.lit(other)) if expr is None
                    else expr.when(service == code, F.lit(other)))
        return expr

    # Window frames. The panel is clustered by region, which satisfies every partitioning below,
    # so none of them adds a shuffle.
    def asc(self) -> WindowSpec:
        return Window.partitionBy(*self.series).orderBy(F.col(self.period).asc(), F.col(self.key).asc())

    def desc(self) -> WindowSpec:
        return Window.partitionBy(*self.series).orderBy(F.col(self.period).desc(), F.col(self.key).desc())

    def whole_series(self) -> WindowSpec:
        return Window.partitionBy(*self.series)

    def region_month(self) -> WindowSpec:
        return Window.partitionBy(self.region, self.period)


DEFAULT = PanelSpec()


def upto(w: WindowSpec) -> WindowSpec:
    """Frame from the start of the partition to the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before(w: WindowSpec) -> WindowSpec:
    """Frame from the start of the partition to the row before the current one."""
    return w.rowsBetween(Window.unboundedPreceding, -1)


def whole(w: WindowSpec) -> WindowSpec:
    """Frame covering the whole partition, in window order."""
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
