"""Naive baselines over the panel and their scores.

The baselines are what any gap-filling model has to beat: carried values, neighbour means, a
regional median and seeded noise around the truth. Scores are MAPE (percent, zero actuals left
out and counted) and MAE over Train rows, computed in one grouped aggregation per job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.operators import baselines as B
from panelfill.operators.folds import assign_folds
from panelfill.operators.metrics import long_pairs, score
from panelfill.operators.windows import next_observed, with_edge_filled_neighbours
from panelfill.plans.common import measured_panel, only_test, only_train, train
from panelfill.spec import DEFAULT, TRAIN, PanelSpec

KEY_COLUMNS = ["row_id", "region", "service", "period", "split"]
PREDICTIONS = ["row_id", "predict_case", "predict_unit_cost"]
ANOMALOUS_MONTH = dt.date(2021, 6, 1)
MEASURE_PREDICTIONS = {"cases": "predict_case", "unit_cost": "predict_unit_cost"}


def _panel_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return measured_panel(spark, base_dir).select(*KEY_COLUMNS, "cases", "unit_cost")


def baseline_previous(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Train row's nearest known earlier cases and unit cost, back-filled at the series start."""
    return only_train(B.previous_value(_panel_measures(spark, base_dir))).select(*PREDICTIONS)


def baseline_next(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Train row's nearest known later cases and unit cost, or 1 when there is none."""
    return only_train(B.next_value(_panel_measures(spark, base_dir))).select(*PREDICTIONS)


def baseline_blend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of the previous-value and next-value baselines on each Train row."""
    return only_train(B.blend(_panel_measures(spark, base_dir))).select(*PREDICTIONS)


def baseline_adjacent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Test cell's mean of its adjacent rows' values, one side alone when the other is unknown."""
    return only_test(B.adjacent_mean(_panel_measures(spark, base_dir))).select(*PREDICTIONS)


def baseline_lead_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Next row's value, carried forward where unknown; Train rows with both predictions known."""
    out = only_train(B.lead_fill(_panel_measures(spark, base_dir)))
    return out.where(F.col("predict_case").isNotNull() & F.col("predict_unit_cost").isNotNull()).select(*PREDICTIONS)


def baseline_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each Train row's region median of cases and of unit cost, both services pooled."""
    t = train(spark, base_dir).select("row_id", "region", "cases", "unit_cost")
    return B.region_median(t).select(*PREDICTIONS)


def perturb_measures(spark: SparkSession, base_dir: str, seed: int = 2021) -> DataFrame:
    """Actual values times seeded uniform noise, as stand-in predictions with known error."""
    t = train(spark, base_dir).select("row_id", "cases", "unit_cost")
    return B.perturb(t, seed).select(*PREDICTIONS)


def override_period(spark: SparkSession, base_dir: str, month: dt.date = ANOMALOUS_MONTH) -> DataFrame:
    """The previous-value baseline with its case prediction forced to 1 in one anomalous month."""
    prev = only_train(B.previous_value(_panel_measures(spark, base_dir)))
    return B.override_period(prev, month).select(*PREDICTIONS)


def with_naive_baselines(p: DataFrame, spec: PanelSpec = DEFAULT, month: dt.date = ANOMALOUS_MONTH) -> DataFrame:
    """Adds ``<baseline>_<measure>`` for the previous, previous_override, next and blend baselines."""
    out = with_edge_filled_neighbours(p, spec.measures, spec, prev_name="previous_{c}", next_name="_n_{c}").drop(*[f"_n_{m}" for m in spec.measures])
    out = out.withColumns({f"next_{m}": F.coalesce(next_observed(m, spec), F.lit(1.0)) for m in spec.measures})
    for m in spec.measures:
        out = out.withColumn(f"blend_{m}", (F.col(f"previous_{m}") + F.col(f"next_{m}")) / 2)
        out = out.withColumn(f"previous_override_{m}", F.col(f"previous_{m}"))
    first = spec.measures[0]
    return out.withColumn(f"previous_override_{first}",
                          F.when(F.col(spec.period) == F.lit(month), F.lit(1.0))
                          .otherwise(F.col(f"previous_{first}")))


BASELINES = ("previous", "previous_override", "next", "blend")


def _baseline_long(p: DataFrame, keep=()) -> DataFrame:
    scored = only_train(with_naive_baselines(p))
    pairs = {f"{b}|{m}": (m, f"{b}_{m}") for b in BASELINES for m in ("cases", "unit_cost")}
    long = long_pairs(scored, pairs, label="_label", keep=keep)
    parts = F.split(F.col("_label"), r"\|")
    return long.withColumns({"baseline": parts[0], "measure": parts[1]}).drop("_label")


def baseline_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """MAPE and MAE of the four naive baselines over all Train rows, for cases and unit cost."""
    long = _baseline_long(_panel_measures(spark, base_dir))
    return score(long, ["baseline", "measure"]).select("baseline", "measure", "n", "n_zero", "mape", "mae")


def baseline_fold_scores(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 2021) -> DataFrame:
    """The same scores per cross-validation fold; folds split all panel rows, seed 2021."""
    p = assign_folds(_panel_measures(spark, base_dir), k=k, seed=seed)
    long = _baseline_long(p, keep=["fold"])
    return score(long, ["baseline", "measure", "fold"]).select(
        "baseline", "measure", "fold", "n", "n_zero", "mape", "mae")


def _adjacent_variants(p: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Train rows with ``<variant>_<measure>`` adjacent-row predictions of both variants.

    ``all_rows`` takes the previous and next panel rows; ``train_only`` the previous and next
    Train rows, found in the same window pass (no second window over a filtered copy, no join).
    What looks back comes first, so that the rows are sorted once in each direction.
    """
    back = {f"all_rows_{m}": B.mean_of_pair(B.lag(m, 1, spec), B.lead(m, 1, spec)) for m in spec.measures}
    back |= {f"_prev_{m}": B.prev_in_split(m, TRAIN, spec) for m in spec.measures}
    out = p.withColumns(back).withColumns({f"_next_{m}": B.next_in_split(m, TRAIN, spec) for m in spec.measures})
    return only_train(out.withColumns({f"train_only_{m}": B.mean_of_pair(F.col(f"_prev_{m}"), F.col(f"_next_{m}")) for m in spec.measures}), spec)


def baseline_adjacent_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacent-rows baseline scored on Train rows, neighbours from Train rows alone or all rows.

    A row is scored for a variant when both of its predictions are known; masking the other rows'
    predictions lets both variants and measures share one stacked table and one aggregation.
    """
    both = _adjacent_variants(_panel_measures(spark, base_dir))
    masked = {}
    for v in ("train_only", "all_rows"):
        ok = F.col(f"{v}_cases").isNotNull() & F.col(f"{v}_unit_cost").isNotNull()
        masked.update({f"{v}_{m}": F.when(ok, F.col(f"{v}_{m}")) for m in ("cases", "unit_cost")})
    pairs = {f"{v}|{m}": (m, f"{v}_{m}") for v in ("train_only", "all_rows") for m in ("cases", "unit_cost")}
    long = long_pairs(both.withColumns(masked), pairs, label="_label")
    parts = F.split(F.col("_label"), r"\|")
    long = long.withColumns({"variant": parts[0], "measure": parts[1]}).drop("_label")
    return score(long, ["variant", "measure"]).select("variant", "measure", "n", "n_zero", "mape", "mae")
