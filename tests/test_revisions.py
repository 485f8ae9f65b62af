"""Jobs that are compared with other jobs' results instead of a statement."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelfill.plans import correlation_jobs, panel_jobs


def test_terms_are_ranked_by_strength(spark, small_dir):
    found = correlation_jobs.corr_focus(spark, small_dir).toPandas()
    ranked = correlation_jobs.ranked_correlations(spark, small_dir).toPandas().sort_values("rank")
    for target in ("cases", "unit_cost"):
        own = ranked[ranked.target == target]
        assert list(own["rank"]) == list(range(1, len(found) + 1)) and set(own["term"]) == set(found["term"])
        known = own["r"].dropna().abs()
        assert known.is_monotonic_decreasing and own["r"].isna().sum() == own["r"].iloc[len(known):].isna().sum()


def test_revisions_since_a_cutoff(spark, small_dir, tmp_path):
    cutoff = "2024-01-01 00:00:00"
    early = str(tmp_path)
    observed = spark.read.parquet(f"{small_dir}/observed_months.parquet")
    observed.where(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")).write.parquet(f"{early}/observed_months.parquet")
    spark.read.parquet(f"{small_dir}/missing_months.parquet").write.parquet(f"{early}/missing_months.parquet")
    before, after = ({r.row_id: r.predict_unit_cost for r in panel_jobs.impute_unit_cost(spark, d).collect()} for d in (early, small_dir))
    expected = {(i, "closed") for i in before.keys() - after.keys()} | {(i, "opened") for i in after.keys() - before.keys()}
    expected |= {(i, "changed") for i in before.keys() & after.keys() if before[i] != after[i]}
    assert {(r.row_id, r.status) for r in panel_jobs.revised_imputations(spark, small_dir, cutoff).collect()} == expected
    assert panel_jobs.revised_imputations(spark, small_dir, "2999-01-01 00:00:00").count() == 0


def test_panel_from_csv_matches_columns_by_name(spark, tmp_path):
    # Made-up cells; the columns are out of order and most are missing.
    (tmp_path / "train.csv").write_text("cases,row_id,unit_cost,period\n3.5,1,NA,2020-01-01\nNaN,2,0.1,2020-02-01\n")
    (tmp_path / "open.csv").write_text("period,row_id,a\n2020-03-01,3,7\n")
    rows = panel_jobs.panel_from_csv(spark, str(tmp_path / "train.csv"), str(tmp_path / "open.csv")).orderBy("row_id").collect()
    assert [(r.row_id, str(r.period), r.a, r.cases, r.unit_cost, r.split) for r in rows] == [
        (1, "2020-01-01", None, 3.5, None, "Train"), (2, "2020-02-01", None, None, 0.1, "Train"), (3, "2020-03-01", 7, None, None, "Test")]
