"""Wide views of a panel: both services of a region and month side by side, and their offsets."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfill.spec import DEFAULT, PanelSpec

WIDE_MEASURES = ("members", "cases", "unit_cost")


def pivot_services(rows: DataFrame, spec: PanelSpec = DEFAULT, services: Sequence[int] = (30, 40),
                   measures: Sequence[str] = WIDE_MEASURES) -> DataFrame:
    """One row per region and month: ``<measure>_<service>`` for each listed service.

    ``members`` is the first service's members, else the second's. The service list is passed
    to ``pivot`` so no extra job discovers it; should two rows claim a cell, the larger value is
    taken.
    """
    # Clustering by region serves this grouping and any later per-region window alike.
    kept = rows.where(F.col(spec.service).isin(list(services))).repartition(spec.region)
    wide = (kept.groupBy(spec.region, spec.period)
            .pivot(spec.service, list(services))
            .agg(*[F.max(m).alias(m) for m in measures]))
    renamed = wide.withColumnsRenamed({f"{s}_{m}": f"{m}_{s}" for s in services for m in measures})
    members = F.coalesce(*[F.col(f"{spec.members}_{s}") for s in services])
    return renamed.withColumn(spec.members, members)


def wide_rows(rows: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Region, period, members and both services' cases and unit cost."""
    wide = pivot_services(rows, spec)
    return wide.select(spec.region, spec.period, spec.members, "members_30", "members_40",
                       "cases_30", "cases_40", "unit_cost_30", "unit_cost_40")


def with_region_offsets(wide: DataFrame, columns: Sequence[str], offsets: Iterable[int],
                        spec: PanelSpec = DEFAULT, lags: bool = True, leads: bool = True) -> DataFrame:
    """Adds ``<c>_lag<k>`` and ``<c>_lead<k>``: values k wide rows earlier or later in the region.

    Offsets count rows, not months, and never cross regions. A region holds at most one wide
    row per month, so each window partition is small.
    """
    w = Window.partitionBy(spec.region).orderBy(spec.period)
    new = {}
    for c in columns:
        for k in offsets:
            if lags:
                new[f"{c}_lag{k}"] = F.lag(c, k).over(w)
            if leads:
                new[f"{c}_lead{k}"] = F.lead(c, k).over(w)
    return wide.withColumns(new)
