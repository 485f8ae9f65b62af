"""Exploration of the panel: coverage, monthly rollups, cell ratios, outliers and wide views.

These are the tables behind the charts and checks an analyst looks at before trusting a model:
which months and series are covered by which split, how totals move per month, whether the two
services of a region agree on members, and which values sit far from their series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfill.functions.columns import row_total, signature
from panelfill.operators.outliers import with_sigma_flags
from panelfill.operators.quantiles import describe, exact_percentiles
from panelfill.operators.reshape import pivot_services as pivot
from panelfill.operators.reshape import wide_rows, with_region_offsets
from panelfill.operators.windows import with_offsets
from panelfill.plans.common import measured_panel, only_test, panel, train
from panelfill.sources.predictions import run_predictions
from panelfill.sources.tables import read_predictions
from panelfill.spec import COUNT_COLUMNS, DEFAULT, TEST, TRAIN, upto


def monthly_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Panel rows per month and split."""
    return panel(spark, base_dir).groupBy("period", "split").agg(F.count(F.lit(1)).alias("n"))


def _rollup_columns() -> list:
    cost = F.col("unit_cost") * F.col("cases")
    return [F.sum("cases").alias("total_cases"), F.sum(cost).alias("total_cost"),
            F.countDistinct("region").alias("regions")]


def monthly_rollup_of(rows: DataFrame) -> DataFrame:
    """Per month and service: totals, case-weighted unit cost, regions and per-region averages."""
    agg = rows.groupBy("period", "service").agg(*_rollup_columns())
    return agg.select(
        "period", "service", "total_cases", "total_cost",
        F.try_divide("total_cost", "total_cases").alias("avg_cost"), "regions",
        F.try_divide("total_cases", "regions").alias("case_per_region"),
        F.try_divide("total_cost", "regions").alias("cost_per_region"))


def monthly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly totals per service over Train rows."""
    return monthly_rollup_of(train(spark, base_dir).select("period", "service", "region", "cases", "unit_cost"))


def cell_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region, month, service and facility signature: rows, sums and ratios.

    ``cost_per_case`` divides a sum of per-case costs by the cases; it is kept as the exploratory
    report defined it, not as a cost per case.
    """
    t = train(spark, base_dir).withColumn("signature", signature(COUNT_COLUMNS))
    agg = t.groupBy("region", "period", "service", "signature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("members").alias("members"), F.sum("cases").alias("cases"),
        F.sum("unit_cost").alias("unit_cost"))
    return agg.select("region", "period", "service", "signature", "n", "members", "cases",
                      F.try_divide(F.col("cases"), F.col("members").cast("double")).alias("case_ratio"),
                      "unit_cost", F.try_divide("unit_cost", "cases").alias("cost_per_case"))


def series_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: months with Train data and distinct facility signatures."""
    t = train(spark, base_dir).withColumn("signature", signature(COUNT_COLUMNS))
    return t.groupBy("region", "service").agg(F.countDistinct("period").alias("n_months"),
                                               F.countDistinct("signature").alias("n_signatures"))


def pair_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Region-months whose rows do not pair up two by two on equal members."""
    p = measured_panel(spark, base_dir).select("region", "period", "members")
    return p.groupBy("region", "period", "members").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") != 2)


def floor_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train rows per month whose case count is exactly 1."""
    t = train(spark, base_dir).select("period", "cases")
    return t.where(F.col("cases") == 1).groupBy("period").agg(F.count(F.lit(1)).alias("n"))


def series_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train rows with one case, their series' first and last Train month, and whether at the end."""
    t = train(spark, base_dir).select("row_id", "region", "service", "period", "cases")
    bounds = t.groupBy("region", "service").agg(F.min("period").alias("first_period"),
                                                F.max("period").alias("last_period"))
    ones = t.where(F.col("cases") == 1)
    return ones.join(bounds, ["region", "service"]).select(
        "row_id", "region", "service", "period", "first_period", "last_period",
        (F.col("period") == F.col("last_period")).alias("at_end"))


def period_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: minimum, maximum, exact median and mean of Train case counts."""
    t = train(spark, base_dir).select("period", "cases")
    base = t.groupBy("period").agg(F.min("cases").alias("cases_min"), F.max("cases").alias("cases_max"),
                                   F.avg("cases").alias("cases_mean"))
    med = exact_percentiles(t, ["period"], "cases", [0.5]).select("period", F.col("value").alias("cases_median"))
    return base.join(med, "period", "left").select("period", "cases_min", "cases_max", "cases_median", "cases_mean")


def split_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly Train and Test counts (NULL when a split is absent) and the Test share."""
    counts = panel(spark, base_dir).groupBy("period").pivot("split", [TRAIN, TEST]).agg(F.count(F.lit(1)))
    n_train = F.when(F.col(TRAIN) > 0, F.col(TRAIN))
    n_test = F.when(F.col(TEST) > 0, F.col(TEST))
    out = counts.select("period", n_train.alias("n_train"), n_test.alias("n_test"))
    return out.withColumn("test_ratio", F.col("n_test") / (F.col("n_test") + F.col("n_train")))


def coverage_grid(spark: SparkSession, base_dir: str, service: int = 30) -> DataFrame:
    """For one service, the split of each region and month."""
    p = measured_panel(spark, base_dir).select("region", "service", "period", "split")
    return p.where(F.col("service") == service).select("region", "period", "split")


def _series_split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    p = measured_panel(spark, base_dir).select("region", "service", "split")
    return p.groupBy("region", "service").agg(F.count_if(F.col("split") == TRAIN).alias("n_train"),
                                              F.count_if(F.col("split") == TEST).alias("n_test"))


def train_only_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Series with Train rows and no Test row, with their Train row counts."""
    c = _series_split_counts(spark, base_dir)
    return c.where((F.col("n_train") > 0) & (F.col("n_test") == 0)).select("region", "service", "n_train")


def series_test_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """For series in both splits, the share of their rows that are Test rows."""
    c = _series_split_counts(spark, base_dir).where((F.col("n_train") > 0) & (F.col("n_test") > 0))
    return c.select("region", "service", "n_train", "n_test",
                    (F.col("n_test") / (F.col("n_train") + F.col("n_test"))).alias("test_share"))


def region_series_of(p: DataFrame, regions: Sequence[int] | None = None) -> DataFrame:
    """Long regional table: mean members per region and month, cases per service with split."""
    if regions is not None:
        p = p.where(F.col("region").isin(list(regions)))
    members = p.groupBy("region", "period").agg(F.avg("members").alias("val")).select(
        "region", "period", F.lit("members").alias("metric"), "val", F.lit(None).cast("string").alias("split"))
    cases = p.where(F.col("service").isin(30, 40)).select(
        "region", "period", F.concat(F.lit("cases_"), F.col("service").cast("string")).alias("metric"),
        F.col("cases").cast("double").alias("val"), "split")
    return members.unionByName(cases)


def region_series(spark: SparkSession, base_dir: str, regions: Sequence[int] | None = None) -> DataFrame:
    """Each region's monthly members and per-service cases with their split."""
    return region_series_of(measured_panel(spark, base_dir).select("region", "service", "period", "members", "cases", "split"),
                            regions)


def region_series_imputed(spark: SparkSession, base_dir: str, run: str = "trees_v2",
                          regions: Sequence[int] | None = None) -> DataFrame:
    """The regional long table after Test cases are filled from a prediction run."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "members", "cases", "split")
    preds = run_predictions(read_predictions(spark, base_dir), run).select("row_id", "predict_case")
    filled = p.join(preds, "row_id", "left").withColumn(
        "cases", F.when(F.col("split") == TEST, F.col("predict_case")).otherwise(F.col("cases")))
    return region_series_of(filled, regions)


def pivot_services(spark: SparkSession, base_dir: str) -> DataFrame:
    """One Train row per region and month with both services' members, cases and unit cost."""
    wide = pivot(train(spark, base_dir).select("region", "service", "period", "members", "cases", "unit_cost"))
    return wide.select("region", "period", "members", "members_30", "members_40", "cases_30", "cases_40",
                       "unit_cost_30", "unit_cost_40")


WIDE_COLUMNS = ("members", "cases_30", "cases_40", "unit_cost_30", "unit_cost_40")


def wide_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide table with values one to three rows back and ahead within each region."""
    wide = wide_rows(train(spark, base_dir).select("region", "service", "period", "members", "cases", "unit_cost"))
    out = with_region_offsets(wide.select("region", "period", *WIDE_COLUMNS), WIDE_COLUMNS, [1, 2, 3])
    names = [f"{c}_{d}{k}" for c in WIDE_COLUMNS for k in (1, 2, 3) for d in ("lag", "lead")]
    return out.select("region", "period", *WIDE_COLUMNS, *names)


def feature_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per split, the share of rows on which each lag and lead of cases and members exists."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "members", "cases", "split")
    names = [f"{c}_{d}{k}" for c in ("cases", "members") for k in (1, 2, 3, 6) for d in ("lag", "lead")]
    wide = with_offsets(p, ["cases", "members"], [1, 2, 3, 6])
    long = wide.select("split", F.inline(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(n).isNotNull().alias("present")) for n in names])))
    agg = long.groupBy("split", "column").agg(F.count(F.lit(1)).alias("n_rows"),
                                              F.count_if("present").alias("n_present"))
    return agg.withColumn("share", F.col("n_present") / F.col("n_rows"))


def _flagged(spark: SparkSession, base_dir: str, x: str) -> DataFrame:
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "members", "cases", "split")
    return with_sigma_flags(p, x)


def sigma_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-sigma flags of cases and of members against each series' mean and deviation."""
    p = measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "members", "cases")
    out = with_sigma_flags(with_sigma_flags(p, "cases"), "members")
    cols = [f"{x}_{s}" for x in ("cases", "members") for s in ("mean", "sd", "lower", "upper", "outlier")]
    return out.select("row_id", *cols)


def case_outlier_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and percentage per (low, high) case-outlier flag pair, unknown flags left out."""
    f = _flagged(spark, base_dir, "cases").where(F.col("cases_lower").isNotNull())
    agg = f.groupBy(F.col("cases_lower").alias("is_lower"), F.col("cases_upper").alias("is_upper")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # At most four flag pairs, so the window over all of them is a single small partition.
    return agg.withColumn("pct", 100 * F.col("n") / F.sum("n").over(Window.partitionBy()))


def member_outlier_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and percentage per split and member-outlier flag pair, unknown flags as their own pair."""
    f = _flagged(spark, base_dir, "members")
    agg = f.groupBy("split", F.col("members_lower").alias("is_lower"), F.col("members_upper").alias("is_upper")) \
        .agg(F.count(F.lit(1)).alias("n"))
    return agg.withColumn("pct", 100 * F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def outlier_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly count and share of case outliers among rows with a known flag."""
    f = _flagged(spark, base_dir, "cases").where(F.col("cases_outlier").isNotNull())
    agg = f.groupBy("period").agg(F.count(F.lit(1)).alias("n"), F.count_if("cases_outlier").alias("n_outlier"))
    return agg.where(F.col("n_outlier") > 0).withColumn("rate", F.col("n_outlier") / F.col("n"))


def describe_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, NULLs, mean, deviation, quartiles and extremes of members, cases and unit cost."""
    return describe(train(spark, base_dir).select("members", "cases", "unit_cost"),
                    ["members", "cases", "unit_cost"])


def imputed_summary(spark: SparkSession, base_dir: str, run: str = "trees_v2") -> DataFrame:
    """The same summary of the Test values a prediction run filled in."""
    test = only_test(measured_panel(spark, base_dir).select("row_id", "region", "service", "period", "split"))
    preds = run_predictions(read_predictions(spark, base_dir), run)
    filled = test.join(preds, "row_id", "left").select("predict_case", "predict_unit_cost")
    return describe(filled, ["predict_case", "predict_unit_cost"])



def facility_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of months in which a series' facility counts stay the same, each compared with the one before."""
    p = panel(spark, base_dir).dropna(subset=list(COUNT_COLUMNS)).withColumn("counts", F.array(*COUNT_COLUMNS))
    in_series = DEFAULT.asc()
    changed = F.coalesce(F.col("counts") != F.lag("counts").over(in_series), F.lit(True)).cast("int")
    both = F.col("cases").isNotNull() & F.col("members").isNotNull()
    regimes = (p.withColumn("changed", changed).withColumn("regime", F.sum("changed").over(upto(in_series)).cast("int"))
               .groupBy("region", "service", "regime")
               .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"), F.count(F.lit(1)).alias("n_rows"),
                    F.min(row_total(COUNT_COLUMNS).cast("long")).alias("total"),
                    F.try_divide(F.sum(F.when(both, F.col("cases"))), F.sum(F.when(both, F.col("members")))).alias("case_rate")))
    following = Window.partitionBy("region", "service").orderBy("regime")
    return regimes.select("region", "service", "regime", "first_period", "last_period", "n_rows", "total",
                          (F.col("total") - F.lag("total").over(following)).alias("total_change"), "case_rate",
                          (F.col("case_rate") - F.lag("case_rate").over(following)).alias("rate_change"))
