"""Rule-based imputers: neighbour means, carried values, regional medians and seeded noise.

Each takes a panel (Train and Test rows, clustered by region) and returns it with prediction
columns ``predict_<name>`` for each measure; callers pick the rows they score or submit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.functions.columns import mean_of_pair, seeded_uniform
from panelfill.operators.windows import (
    forward_fill,
    lag,
    lead,
    next_observed,
    prev_observed,
    with_edge_filled_neighbours,
)
from panelfill.spec import DEFAULT, PanelSpec, before

# Prediction column of each measure, as in the submission file.
PREDICT_NAMES = {"cases": "predict_case", "unit_cost": "predict_unit_cost"}


def predict_name(measure: str) -> str:
    return PREDICT_NAMES.get(measure, f"predict_{measure}")


def _measures(measures: Sequence[str] | None, spec: PanelSpec) -> list[str]:
    return list(measures or spec.measures)


def two_sided_mean(panel: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT,
                   one_sided: bool = False) -> DataFrame:
    """Mean of the nearest known values before and after each row, series ends filled.

    This is the production unit cost prediction. Distance in months plays no part; the result is
    NULL when either side is unknown (a series with no known value, or with one known value on
    its first or last row). With ``one_sided`` such a row takes the side that is known instead.
    """
    ms = _measures(measures, spec)
    out = with_edge_filled_neighbours(panel, ms, spec, prev_name="_p_{c}", next_name="_n_{c}")
    for m in ms:
        mean = (F.col(f"_p_{m}") + F.col(f"_n_{m}")) / 2
        if one_sided:
            mean = F.coalesce(mean, F.col(f"_p_{m}"), F.col(f"_n_{m}"))
        out = out.withColumn(predict_name(m), mean).drop(f"_p_{m}", f"_n_{m}")
    return out


def previous_value(panel: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT,
                   leak_free: bool = False) -> DataFrame:
    """Nearest known earlier value, back-filled at the series start.

    At and before a series' first known row, the prediction is that first known value (unless it
    sits on the last row), so the first known row predicts its own value, a label leak kept on
    purpose to match the validation runs this baseline is compared with. With ``leak_free`` the
    start is not filled: rows with no earlier known value get NULL.
    """
    ms = _measures(measures, spec)
    if leak_free:
        return panel.withColumns({predict_name(m): prev_observed(m, spec) for m in ms})
    out = with_edge_filled_neighbours(panel, ms, spec, prev_name="_p_{c}", next_name="_n_{c}")
    return out.withColumns({predict_name(m): F.col(f"_p_{m}") for m in ms}).drop(*[f"_{side}_{m}" for m in ms for side in "pn"])


def next_value(panel: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT,
               default: float = 1.0) -> DataFrame:
    """Nearest known later value, or ``default`` when there is none."""
    return panel.withColumns({predict_name(m): F.coalesce(next_observed(m, spec), F.lit(float(default)))
                              for m in _measures(measures, spec)})


def blend(panel: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Mean of ``previous_value`` and ``next_value``; NULL when the previous value is."""
    ms = _measures(measures, spec)
    prev = previous_value(panel, ms, spec).withColumnsRenamed({predict_name(m): f"_prev_{m}" for m in ms})
    both = next_value(prev, ms, spec)
    return both.withColumns({predict_name(m): (F.col(f"_prev_{m}") + F.col(predict_name(m))) / 2 for m in ms}) \
        .drop(*[f"_prev_{m}" for m in ms])


def adjacent_mean(panel: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Mean of the previous and next rows' values, or the known one; NULLs are not skipped over."""
    return panel.withColumns({predict_name(m): mean_of_pair(lag(m, 1, spec), lead(m, 1, spec))
                              for m in _measures(measures, spec)})


def prev_in_split(x: str, split: str, spec: PanelSpec = DEFAULT):
    """Value of ``x`` on the nearest earlier row of the given split (NULL if that value is NULL)."""
    tagged = F.when(F.col(spec.split) == split, F.struct(F.col(x).alias("v")))
    return F.last(tagged, ignorenulls=True).over(before(spec.asc()))["v"]


def next_in_split(x: str, split: str, spec: PanelSpec = DEFAULT):
    """Value of ``x`` on the nearest later row of the given split (NULL if that value is NULL)."""
    tagged = F.when(F.col(spec.split) == split, F.struct(F.col(x).alias("v")))
    return F.last(tagged, ignorenulls=True).over(before(spec.desc()))["v"]


def split_adjacent_mean(panel: DataFrame, split: str, measures: Sequence[str] | None = None,
                        spec: PanelSpec = DEFAULT) -> DataFrame:
    """``adjacent_mean`` with neighbours taken among the rows of one split only."""
    return panel.withColumns({predict_name(m): mean_of_pair(prev_in_split(m, split, spec),
                                                            next_in_split(m, split, spec))
                              for m in _measures(measures, spec)})


def lead_fill(panel: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The next row's value, or else the latest earlier row's non-NULL next-row value."""
    ms = _measures(measures, spec)
    step = panel.withColumns({f"_f_{m}": lead(m, 1, spec) for m in ms})
    return step.withColumns({predict_name(m): forward_fill(f"_f_{m}", spec) for m in ms}) \
        .drop(*[f"_f_{m}" for m in ms])


def override_period(df: DataFrame, month, column: str = "predict_case", value: float = 1.0,
                    spec: PanelSpec = DEFAULT) -> DataFrame:
    """Forces ``column`` to ``value`` on rows of one month, as for an anomalous month."""
    return df.withColumn(column, F.when(F.col(spec.period) == F.lit(month).cast("date"), F.lit(float(value)))
                         .otherwise(F.col(column)))


def region_median(train: DataFrame, measures: Sequence[str] | None = None, spec: PanelSpec = DEFAULT,
                  by: Sequence[str] | None = None) -> DataFrame:
    """Each row's region median of each measure over all given rows, every service pooled.

    A region holds at most one row per month and service, so its median is over a bounded group.
    The medians are computed once per region and joined back on the region key.
    """
    by = list(by or [spec.region])
    ms = _measures(measures, spec)
    medians = train.groupBy(*by).agg(*[F.median(m).alias(predict_name(m)) for m in ms])
    return train.join(medians, by, "left")


def perturb(df: DataFrame, seed: int, ranges: dict[str, tuple[float, float]] | None = None,
            spec: PanelSpec = DEFAULT) -> DataFrame:
    """Stand-in predictions: each actual value times a seeded uniform factor.

    The factor of each measure is a hash of the seed, the measure name and the row key, so
    factors are independent between measures, differ between rows and do not depend on
    partitioning. NULL actuals stay NULL.
    """
    ranges = ranges or {"cases": (0.85, 1.15), "unit_cost": (0.95, 1.07)}
    new = {}
    for m, (lo, hi) in ranges.items():
        u = seeded_uniform(seed, spec.key, salt=m)
        new[predict_name(m)] = F.col(m) * (F.lit(lo) + F.lit(hi - lo) * u)
    return df.withColumns(new)
