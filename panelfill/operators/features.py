"""The production feature table and the model input assembled from it.

``panel_features`` adds, in two window stages over the region-clustered panel:

* calendar and series keys: ``series_id``, ``month``, ``year``;
* sibling values: the other service's cases and unit cost in the same region and month,
  forward-filled along the series, and ``cases_sib_age``;
* adjacent members: ``members_prev``, ``members_next`` (rows, not months);
* nearest known values strictly before and after the row for cases, unit cost and the raw
  sibling values (``*_prev``, ``*_next``), and the month distances of the cases ones
  (``*_prev_age`` positive, ``*_next_age`` negative).

Sibling neighbours use the joined value before its forward fill, so a filled value never poses
as an observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.functions.columns import row_total, series_key
from panelfill.operators.sibling import with_sibling_values
from panelfill.operators.windows import (
    backward_fill,
    forward_fill,
    lag,
    lead,
    next_age,
    next_observed,
    prev_age,
    prev_observed,
    seen_age,
)
from panelfill.spec import DEFAULT, PanelSpec

CATEGORICAL_FEATURES = ("region", "service", "series_id", "month", "year")

# Nearest-known columns: targets and siblings, each previous and next.
NEIGHBOUR_SOURCES = ("cases", "unit_cost", "cases_sib", "unit_cost_sib")
AGE_SOURCES = ("cases", "cases_sib")


def with_date_features(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Adds ``series_id`` (``region-service``), ``month`` and ``year``."""
    return df.withColumns({
        "series_id": series_key(spec.region, spec.service),
        "month": F.month(spec.period),
        "year": F.year(spec.period),
    })


def panel_features(panel: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The panel with every production feature added (see the module description)."""
    cases, cost = spec.measures[0], spec.measures[1]
    staged = with_sibling_values(with_date_features(panel, spec), spec=spec)
    sib_cases, sib_cost = f"{cases}_sib", f"{cost}_sib"
    sources = (cases, cost, sib_cases, sib_cost)
    new = {
        f"{spec.members}_prev": lag(spec.members, 1, spec),
        f"{spec.members}_next": lead(spec.members, 1, spec),
    }
    for c in sources:
        new[f"{c}_prev"] = prev_observed(c, spec)
        new[f"{c}_next"] = next_observed(c, spec)
    for c in (cases, sib_cases):
        new[f"{c}_prev_age"] = prev_age(c, spec)
        new[f"{c}_next_age"] = next_age(c, spec)
    new[f"{sib_cases}_age"] = seen_age(sib_cases, spec)
    # The filled sibling columns replace the raw ones last, after the neighbours above used them.
    new[sib_cases] = forward_fill(sib_cases, spec)
    new[sib_cost] = forward_fill(sib_cost, spec)
    return staged.withColumns(new)


# The model's inputs, in order: categories, current values, siblings, neighbours, ages.
MODEL_FEATURES = (
    "region", "service", "series_id", "month", "year",
    "members", "count_total",
    "cases_sib", "unit_cost_sib",
    "members_prev", "members_next",
    "cases_prev", "unit_cost_prev", "cases_sib_prev", "unit_cost_sib_prev",
    "cases_next", "unit_cost_next", "cases_sib_next", "unit_cost_sib_next",
    "cases_sib_age", "cases_prev_age", "cases_sib_prev_age", "cases_next_age", "cases_sib_next_age",
)


def model_inputs(features: DataFrame, spec: PanelSpec = DEFAULT, fill_value: float | None = -1.0,
                 with_total: bool = True, with_counts: bool = False, backfill_prev: bool = True,
                 next_cases_default: float | None = 1.0) -> DataFrame:
    """The model input table built from ``panel_features``.

    In order: the previous values of both targets are back-filled along the series (the series
    start then sees its first known value); a missing next cases value becomes
    ``next_cases_default``; every other gap in a numeric feature becomes ``fill_value`` (``None``
    keeps NULLs); ``count_total`` is the sum of the facility counts, NULL counts as 0. Targets
    are never filled. The result keeps key, split, targets and ``MODEL_FEATURES`` (plus the raw
    counts with ``with_counts``).
    """
    cases, cost = spec.measures[0], spec.measures[1]
    out = features
    if backfill_prev:
        out = out.withColumns({f"{cases}_prev": backward_fill(f"{cases}_prev", spec),
                               f"{cost}_prev": backward_fill(f"{cost}_prev", spec)})
    if next_cases_default is not None:
        out = out.withColumn(f"{cases}_next", F.coalesce(F.col(f"{cases}_next"), F.lit(float(next_cases_default))))
    numeric = [c for c in MODEL_FEATURES if c not in CATEGORICAL_FEATURES and c != "count_total"]
    counts = list(spec.counts) if with_counts else []
    if fill_value is not None:
        # The gap value enters the total too, as it does when the filled table is summed.
        filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(float(fill_value))) for c in spec.counts}
        total = filled[spec.counts[0]]
        for c in spec.counts[1:]:
            total = total + filled[c]
        out = out.withColumn("count_total", total)
        out = out.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(float(fill_value)))
                               for c in numeric + counts})
    else:
        out = out.withColumns({c: F.col(c).cast("double") for c in numeric + counts})
        out = out.withColumn("count_total", row_total(spec.counts, skip_nulls=True).cast("double"))
    if not with_total:
        out = out.drop("count_total")
    keep = [spec.key, spec.period, spec.split, *spec.measures]
    feats = [c for c in MODEL_FEATURES if c in out.columns] + counts
    extra = [c for c in ("fold",) if c in out.columns]
    return out.select(*keep, *extra, *feats)
