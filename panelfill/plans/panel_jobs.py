"""Jobs over the panel: loading, calendar keys, neighbours, fills, sibling values and folds.

Every job reads the tables under ``base_dir`` and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfill.operators.baselines import two_sided_mean
from panelfill.operators.features import panel_features as build_features
from panelfill.operators.features import with_date_features
from panelfill.operators.folds import assign_folds
from panelfill.operators.sibling import with_observation_age, with_sibling_values
from panelfill.operators.windows import backward_fill as bfill
from panelfill.operators.windows import forward_fill as ffill
from panelfill.operators.windows import (
    lag,
    lead,
    next_age,
    next_observed,
    prev_age,
    prev_observed,
    with_offsets,
)
from panelfill.plans.common import measured_panel, only_test, panel
from panelfill.sources.cells import build_panel
from panelfill.sources.sinks import read_panel, scratch_path, write_panel
from panelfill.sources.tables import OBSERVED_SCHEMA, read_csv, read_missing, read_observed
from panelfill.spec import DEFAULT, TEST, TRAIN

PANEL_COLUMNS = (DEFAULT.key, *DEFAULT.attributes, DEFAULT.split)


def load_panel(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes the panel as a table partitioned for per-series reads and returns it read back.

    The table goes to ``path``, or to a new folder under the session's checkpoint folder.
    """
    path = path or scratch_path(spark, "panel")
    write_panel(panel(spark, base_dir).select(*PANEL_COLUMNS), path)
    return read_panel(spark, path).select(*PANEL_COLUMNS)


def impute_unit_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production cost prediction: each Test cell's mean of its nearest known unit costs."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "unit_cost", "split")
    return only_test(two_sided_mean(p, ["unit_cost"])).select("row_id", "predict_unit_cost")


def date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series identifier, calendar month and year of every panel row."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period")
    return with_date_features(p).select("row_id", "series_id", "month", "year")


def panel_head(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` panel rows by region, service and period, ranked from 1."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "split")
    top = p.orderBy("region", "service", "period", "row_id").limit(n)
    # A window over the n kept rows only; the top-n itself is a distributed partial sort.
    rank = F.row_number().over(Window.orderBy("region", "service", "period", "row_id"))
    return top.select(rank.cast("int").alias("rank"), "row_id", "region", "service", "period", "split")


def sibling_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """The other service's cases and unit cost for the same region and month, on every row."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "cases", "unit_cost", "split")
    return with_sibling_values(p).select("row_id", "cases_sib", "unit_cost_sib")


def lag_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Previous and next row's members, cases and unit cost within each series."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "members", "cases", "unit_cost")
    cols = ["members", "cases", "unit_cost"]
    out = p.withColumns({**{f"{c}_prev_row": lag(c) for c in cols}, **{f"{c}_next_row": lead(c) for c in cols}})
    return out.select("row_id", *[f"{c}_{d}_row" for c in cols for d in ("prev", "next")])


def multi_offset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases and members 1, 2, 3 and 6 rows back and ahead, over Train and Test rows together."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "members", "cases")
    out = with_offsets(p, ["cases", "members"], [1, 2, 3, 6])
    names = [f"{c}_{d}{k}" for c in ("cases", "members") for k in (1, 2, 3, 6) for d in ("lag", "lead")]
    return out.select("row_id", *names)


def forward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' last known cases and unit cost carried forward, without limit."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "cases", "unit_cost")
    return p.select("row_id", ffill("cases").alias("cases_ffill"), ffill("unit_cost").alias("unit_cost_ffill"))


def backward_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each series' next known cases and unit cost carried backward, without limit."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "cases", "unit_cost")
    return p.select("row_id", bfill("cases").alias("cases_bfill"), bfill("unit_cost").alias("unit_cost_bfill"))


def prev_observed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest known cases and unit cost strictly before each row, and the months back."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "cases", "unit_cost")
    return p.select("row_id", prev_observed("cases").alias("cases_prev"),
                    prev_observed("unit_cost").alias("unit_cost_prev"),
                    prev_age("cases").alias("cases_prev_age"))


def next_observed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest known cases and unit cost strictly after each row, and the months ahead."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "cases", "unit_cost")
    return p.select("row_id", next_observed("cases").alias("cases_next"),
                    next_observed("unit_cost").alias("unit_cost_next"),
                    next_age("cases").alias("cases_next_age"))


def observation_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sibling series' latest known cases and unit cost, and months since the cases were seen."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "cases", "unit_cost", "split")
    return with_observation_age(with_sibling_values(p)).select("row_id", "cases_sib", "unit_cost_sib",
                                                               "cases_sib_age")


def panel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The production feature table of every panel row."""
    return build_features(panel(spark, base_dir))


def stratified_folds(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 2021) -> DataFrame:
    """Fold 0 to k-1 of every panel row, balanced within each series and overall."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period")
    return assign_folds(p, k=k, seed=seed).select("row_id", "fold")


def revised_imputations(spark: SparkSession, base_dir: str, cutoff: str = "2024-01-01 00:00:00") -> DataFrame:
    """Open cells whose predicted unit cost differs since deliveries from ``cutoff`` on, or that opened or closed."""
    observed, missing = read_observed(spark, base_dir), read_missing(spark, base_dir)
    until = F.lit(cutoff).cast(observed.schema["loaded_at"].dataType)

    def imputed(deliveries: DataFrame, name: str) -> DataFrame:
        p = build_panel(deliveries, missing).select("row_id", "region", "service", "period", "unit_cost", "split")
        return (only_test(two_sided_mean(p, ["unit_cost"]))
                .select("row_id", F.struct("region", "service", "period").alias(f"{name}_cell"),
                        F.col("predict_unit_cost").alias(f"{name}_unit_cost")))

    both = imputed(observed.where(F.col("loaded_at") < until), "before").join(imputed(observed, "after"), "row_id", "full")
    status = (F.when(F.col("after_cell").isNull(), "closed").when(F.col("before_cell").isNull(), "opened")
              .when(~F.col("before_unit_cost").eqNullSafe(F.col("after_unit_cost")), "changed"))
    return (both.withColumns({"status": status, "cell": F.coalesce("before_cell", "after_cell")}).where("status is not null")
            .select("row_id", "cell.region", "cell.service", "cell.period", "status", "before_unit_cost", "after_unit_cost"))


def panel_from_csv(spark: SparkSession, train_path: str, validation_path: str) -> DataFrame:
    """The panel from two headed CSV files (or folders of them): known cells and cells to fill."""
    def rows(path: str, split: str) -> DataFrame:
        return read_csv(spark, path, OBSERVED_SCHEMA).withColumn("split", F.lit(split)).select(*PANEL_COLUMNS)

    return rows(train_path, TRAIN).unionByName(rows(validation_path, TEST))
