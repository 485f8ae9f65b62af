"""The exploration report as one table of headline figures, section by section.

Each section condenses one of the exploration jobs into a few named numbers (coverage, monthly
totals, correlations, outliers, baseline scores, scores of submitted predictions), so the whole
report is one small DataFrame that can be written, diffed between deliveries or charted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.plans import baseline_jobs, correlation_jobs, prediction_jobs, profile_jobs


def _rows(df: DataFrame, section: str, item, value) -> DataFrame:
    return df.select(F.lit(section).alias("section"), item.cast("string").alias("item"),
                     value.cast("double").alias("value"))


def profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """``section, item, value``: the headline figures of the exploration of the panel."""
    counts = profile_jobs.monthly_row_counts(spark, base_dir)
    coverage = _rows(counts.groupBy("split").agg(F.sum("n").alias("n")), "coverage",
                     F.concat(F.lit("rows_"), F.lower("split")), F.col("n"))
    shares = profile_jobs.series_test_share(spark, base_dir).agg(
        F.count(F.lit(1)).alias("series_in_both"), F.avg("test_share").alias("mean_test_share"))
    only_train = profile_jobs.train_only_series(spark, base_dir).agg(F.count(F.lit(1)).alias("n"))
    rollup = profile_jobs.monthly_rollup(spark, base_dir).agg(
        F.sum("total_cases").alias("total_cases"), F.try_divide(F.sum("total_cost"), F.sum("total_cases")).alias("avg_cost"))
    corr = correlation_jobs.corr_matrix(spark, base_dir).where(F.col("x") < F.col("y"))
    outliers = profile_jobs.case_outlier_breakdown(spark, base_dir)
    baselines = baseline_jobs.baseline_scores(spark, base_dir)
    runs = prediction_jobs.score_predictions(spark, base_dir)
    parts = [
        coverage,
        _rows(shares, "coverage", F.lit("series_in_both_splits"), F.col("series_in_both")),
        _rows(shares, "coverage", F.lit("mean_test_share"), F.col("mean_test_share")),
        _rows(only_train, "coverage", F.lit("train_only_series"), F.col("n")),
        _rows(rollup, "rollup", F.lit("total_cases"), F.col("total_cases")),
        _rows(rollup, "rollup", F.lit("case_weighted_unit_cost"), F.col("avg_cost")),
        _rows(corr, "correlation", F.concat_ws("~", "x", "y"), F.col("r")),
        _rows(outliers.where(F.col("is_lower") | F.col("is_upper")).agg(F.sum("pct").alias("pct")),
              "outliers", F.lit("case_outlier_pct"), F.col("pct")),
        _rows(baselines, "baselines", F.concat_ws(".", "baseline", "measure", F.lit("mape")), F.col("mape")),
        _rows(runs, "predictions", F.concat_ws(".", "run_name", "measure", F.lit("mape")), F.col("mape")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
