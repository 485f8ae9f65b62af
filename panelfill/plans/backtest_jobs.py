"""How far the neighbour imputers reach, and how well they do on cells whose truth is known.

``series_gap_profile`` measures each series' calendar gaps: neighbour rules average across gaps
of any length, so a series with long gaps gets stale neighbours. ``imputation_backtest`` hides a
seeded share of known Train cells, fills them as if they were open, and scores each imputer on
them: a held-out accuracy free of the label leak of scoring a rule on the rows it was built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.functions.columns import mean_of_pair, month_index, seeded_uniform
from panelfill.operators.metrics import long_pairs, score
from panelfill.operators.windows import lag, lead, next_observed, with_edge_filled_neighbours
from panelfill.plans.common import measured_panel
from panelfill.spec import DEFAULT, TEST, TRAIN, PanelSpec


def series_gap_profile(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Per series: first and last month, span, rows per split, gaps and the longest gap.

    A gap is a break between two consecutive panel rows of the series more than one month apart;
    its length is the number of months without a row. ``months_absent`` counts every month of
    the span without a row.
    """
    p = measured_panel(spark, base_dir).select(spec.key, *spec.series, spec.period, spec.split)
    step = p.withColumn("_gap", (month_index(spec.period) - month_index(lag(spec.period, 1, spec)) - 1))
    agg = step.groupBy(*spec.series).agg(
        F.min(spec.period).alias("first_period"), F.max(spec.period).alias("last_period"),
        F.count_if(F.col(spec.split) == TRAIN).alias("n_train"), F.count_if(F.col(spec.split) == TEST).alias("n_test"),
        F.countDistinct(spec.period).alias("_months"),
        F.count_if(F.col("_gap") > 0).alias("n_gaps"), F.max(F.greatest(F.col("_gap"), F.lit(0))).alias("_longest"))
    span = (month_index("last_period") - month_index("first_period") + 1).cast("int")
    return agg.select(*spec.series, "first_period", "last_period", span.alias("span_months"), "n_train", "n_test",
                      "n_gaps", F.coalesce(F.col("_longest"), F.lit(0)).cast("int").alias("longest_gap"),
                      (span - F.col("_months")).cast("int").alias("months_absent"))


IMPUTERS = ("two_sided", "previous", "next", "blend", "adjacent")


def imputation_backtest(spark: SparkSession, base_dir: str, share: float = 0.1, seed: int = 2021,
                        spec: PanelSpec = DEFAULT) -> DataFrame:
    """MAPE and MAE of each neighbour imputer on a seeded share of hidden Train cells.

    The hidden cells lose their measures and become open; every imputer then fills them from the
    remaining known cells of their series. The choice of cells is a hash of seed and key, so it
    does not depend on partitioning. One row per imputer and measure.
    """
    p = measured_panel(spark, base_dir).select(spec.key, *spec.series, spec.period, spec.split, *spec.measures)
    hidden = (F.col(spec.split) == TRAIN) & (seeded_uniform(seed, spec.key, salt="backtest") < share)
    masked = p.withColumn("_hidden", hidden).withColumns(
        {f"_true_{m}": F.col(m) for m in spec.measures}).withColumns(
        {m: F.when(~F.col("_hidden"), F.col(m)) for m in spec.measures})
    # What looks back comes first, so that the rows are sorted once in each direction.
    masked = masked.withColumns({f"adjacent_{m}": mean_of_pair(lag(m, 1, spec), lead(m, 1, spec)) for m in spec.measures})
    masked = with_edge_filled_neighbours(masked, spec.measures, spec, prev_name="_p_{c}", next_name="_n_{c}")
    new = {}
    for m in spec.measures:
        new[f"two_sided_{m}"] = (F.col(f"_p_{m}") + F.col(f"_n_{m}")) / 2
        new[f"previous_{m}"] = F.col(f"_p_{m}")
        new[f"next_{m}"] = F.coalesce(next_observed(m, spec), F.lit(1.0))
    filled = masked.withColumns(new).withColumns(
        {f"blend_{m}": (F.col(f"previous_{m}") + F.col(f"next_{m}")) / 2 for m in spec.measures})
    scored_rows = filled.where("_hidden")
    pairs = {f"{i}|{m}": (f"_true_{m}", f"{i}_{m}") for i in IMPUTERS for m in spec.measures}
    long = long_pairs(scored_rows, pairs, label="_label")
    parts = F.split(F.col("_label"), r"\|")
    long = long.withColumns({"imputer": parts[0], "measure": parts[1]}).drop("_label")
    return score(long, ["imputer", "measure"]).select("imputer", "measure", "n", "n_zero", "mape", "mae")
