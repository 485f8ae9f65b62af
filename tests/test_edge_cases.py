"""Tables in other layouts, tables without faults, and logs after a crash. The rows are made up."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from panelfill.operators.correlation import focus_correlations, pair_correlations, unordered_pairs
from panelfill.plans import quality_jobs, stream_jobs
from panelfill.streaming.cells import compact_log, read_latest, write_batch


def test_streams_read_a_folder_of_part_files(spark, small_dir, tmp_path):
    observed = spark.read.parquet(f"{small_dir}/observed_months.parquet").where("region % 5 = 0")
    observed.repartition(3).write.parquet(f"{tmp_path}/parts/observed_months.parquet")
    os.makedirs(tmp_path / "single")
    observed.coalesce(1).write.parquet(f"{tmp_path}/one")
    part = next((tmp_path / "one").glob("part-*.parquet"))
    shutil.copy(part, tmp_path / "single" / "observed_months.parquet")
    key = ("period", "service", "total_cases", "regions")
    found = [sorted(tuple(r) for r in stream_jobs.stream_monthly_rollup(spark, f"{tmp_path}/{layout}").select(*key).collect())
             for layout in ("parts", "single")]
    assert found[0] and found[0] == found[1]


def test_clean_tables_have_no_rejected_rows(spark, small_dir, tmp_path):
    for name in ("observed_months", "missing_months"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert quality_jobs.reject_invalid_rows(spark, str(tmp_path)).count() == 0


def test_pairs_without_rows_are_listed(spark):
    empty = spark.createDataFrame([], "a double, b double, c double")
    found = pair_correlations(empty, unordered_pairs(["a", "b", "c"])).collect()
    assert sorted((r.x, r.y, r.n, r.r) for r in found) == [("a", "b", 0, None), ("a", "c", 0, None), ("b", "c", 0, None)]
    assert {(r.term, r.r_a) for r in focus_correlations(empty, ["b", "c"], ["a"]).collect()} == {("b", None), ("c", None)}


def test_a_batch_replayed_after_compaction_is_not_lost(spark, tmp_path):
    log = f"{tmp_path}/log"
    write_batch(spark.createDataFrame([(1, 10.0)], "row_id long, v double"), log, 0)
    late = spark.createDataFrame([(2, 20.0)], "row_id long, v double")
    late.write.parquet(f"{log}/batch_id=1/attempt=broken")
    os.remove(f"{log}/batch_id=1/attempt=broken/_SUCCESS")
    assert compact_log(spark, log, ["row_id"]) == 0
    write_batch(late, log, 1)
    assert {r.row_id for r in read_latest(spark, log, ["row_id"]).select(F.col("row_id")).collect()} == {1, 2}
