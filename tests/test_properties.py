"""Properties of the jobs whose exact output is free: folds, seeded noise, sketches, quantiles."""

from __future__ import annotations

import pytest
from conftest import duckdb_result
from pyspark.sql import functions as F

from panelfill.operators.correlation import pair_correlations
from panelfill.plans import approx_jobs, baseline_jobs, panel_jobs
from panelfill.plans.common import train
from panelfill.plans.expected_sql import expected_sql


def test_folds_are_balanced_and_repeatable(spark, odd_dir):
    folds = panel_jobs.stratified_folds(spark, odd_dir)
    panel = duckdb_result(odd_dir, expected_sql("load_panel"))
    assert folds.count() == len(panel)
    overall = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(overall) == 5 and max(overall) - min(overall) <= 1
    per_series = folds.join(spark.createDataFrame(panel[["row_id", "region", "service"]]), "row_id") \
        .groupBy("region", "service", "fold").count() \
        .groupBy("region", "service").agg(F.max("count").alias("hi"), F.min("count").alias("lo"),
                                          F.count(F.lit(1)).alias("k"))
    # Series with five or more rows cover every fold; none is uneven by more than one row.
    bad = per_series.where((F.col("hi") - F.col("lo") > 1) | ((F.col("k") < 5) & (F.col("hi") > 1)))
    assert bad.count() == 0
    again = panel_jobs.stratified_folds(spark, odd_dir)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = panel_jobs.stratified_folds(spark, odd_dir)
        assert other.exceptAll(again).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_perturbed_predictions_stay_in_range(spark, small_dir):
    p = baseline_jobs.perturb_measures(spark, small_dir, seed=7)
    t = train(spark, small_dir).select("row_id", "cases", "unit_cost")
    joined = p.join(t, "row_id")
    assert joined.count() == p.count() == t.count()
    u = F.try_divide(F.col("predict_case"), F.col("cases"))
    v = F.try_divide(F.col("predict_unit_cost"), F.col("unit_cost"))
    assert joined.where((u < 0.85) | (u > 1.15) | (v < 0.95) | (v > 1.07)).count() == 0
    assert joined.where(F.col("cases").isNull() != F.col("predict_case").isNull()).count() == 0
    assert joined.select(F.round(u, 9)).distinct().count() > 0.9 * joined.where("cases > 0").count()
    again = baseline_jobs.perturb_measures(spark, small_dir, seed=7)
    assert again.exceptAll(p).count() == 0
    other = baseline_jobs.perturb_measures(spark, small_dir, seed=8)
    assert other.exceptAll(p).count() > 0


def test_sketch_summaries_meet_their_bounds(spark, odd_dir):
    approx = approx_jobs.approx_period_distribution(spark, odd_dir).toPandas().set_index("period")
    rows = train(spark, odd_dir).where(F.col("cases").isNotNull()).select("period", "cases").toPandas()
    for period, row in approx.iterrows():
        values = sorted(rows.loc[rows["period"] == period, "cases"])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == row["cases_p50"]]
        assert ranks and min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 1
        assert row["cases_min"] == values[0] and row["cases_max"] == values[-1]
    regions = approx_jobs.approx_monthly_regions(spark, odd_dir)
    truth = train(spark, odd_dir).groupBy("period", "service").agg(F.countDistinct("region").alias("regions"))
    merged = regions.join(truth, ["period", "service"]).toPandas()
    assert len(merged) == truth.count()
    assert ((merged["regions_est"] - merged["regions"]).abs() <= 0.05 * merged["regions"]).all()


def test_constant_column_has_no_correlation(spark):
    # Made-up pairs: (1,1), (2,NULL), (3,5), (4,4), (NULL,9) and a constant column.
    df = spark.createDataFrame([(1.0, 1.0, 2.0), (2.0, None, 2.0), (3.0, 5.0, 2.0), (4.0, 4.0, 2.0), (None, 9.0, 2.0)],
                               "a double, b double, c double")
    rows = {(r["x"], r["y"]): r for r in pair_correlations(df, [("a", "b"), ("a", "c")]).collect()}
    assert rows[("a", "b")]["n"] == 3
    assert rows[("a", "b")]["r"] == pytest.approx(0.838628, abs=1e-6)
    assert rows[("a", "c")]["r"] is None


def test_backtest_scores_only_hidden_known_cells(spark, small_dir):
    from panelfill.functions.columns import seeded_uniform
    from panelfill.plans.backtest_jobs import imputation_backtest

    out = {(r["imputer"], r["measure"]): r for r in imputation_backtest(spark, small_dir, share=0.2).collect()}
    t = train(spark, small_dir)
    hidden = t.where(seeded_uniform(2021, "row_id", salt="backtest") < 0.2)
    known = hidden.where(F.col("cases").isNotNull()).count()
    # The next-value imputer always predicts (1 when nothing is known later), so it scores them all.
    assert out[("next", "cases")]["n"] == known
    assert all(r["n"] <= known or m != "cases" for (i, m), r in out.items())
    assert set(i for i, _ in out) == {"two_sided", "previous", "next", "blend", "adjacent"}
