"""Sketch-based versions of the monthly and regional summaries, for panels too large for exact ones.

``percentile_approx`` keeps a bounded quantile summary per group (rank error at most n divided by
the accuracy) and ``approx_count_distinct`` a HyperLogLog++ sketch; both merge map-side, so a
month holding a large share of all rows costs one fixed-size sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.plans.common import train

# Rank error of the median is at most n / ACCURACY, well inside 0.01 n.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch; 5% is five deviations away.
DISTINCT_RSD = 0.01


def approx_period_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: exact minimum, maximum and mean, approximate median of Train case counts."""
    t = train(spark, base_dir).select("period", "cases").where(F.col("cases").isNotNull())
    return t.groupBy("period").agg(F.min("cases").alias("cases_min"), F.max("cases").alias("cases_max"),
                                   F.avg("cases").alias("cases_mean"),
                                   F.percentile_approx("cases", 0.5, ACCURACY).alias("cases_p50"))


def approx_monthly_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month and service: exact total cases and an estimate of the reporting regions."""
    t = train(spark, base_dir).select("period", "service", "region", "cases")
    return t.groupBy("period", "service").agg(F.sum("cases").alias("total_cases"),
                                              F.approx_count_distinct("region", DISTINCT_RSD).alias("regions_est"))


def approx_region_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per region: counts and approximate medians of Train cases and unit cost, services pooled."""
    t = train(spark, base_dir).select("region", "cases", "unit_cost")
    return t.groupBy("region").agg(
        F.count("cases").alias("n_cases"), F.percentile_approx("cases", 0.5, ACCURACY).alias("cases_median"),
        F.count("unit_cost").alias("n_unit_cost"),
        F.percentile_approx("unit_cost", 0.5, ACCURACY).alias("unit_cost_median"))
