"""Plan checks: the feature pipeline stays in the JVM and never funnels the panel into one task."""

from __future__ import annotations

import re

import pytest

from panelfill.operators.history import version_spans
from panelfill.plans import backtest_jobs, baseline_jobs, history_jobs, panel_jobs
from panelfill.sources.tables import read_observed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_features_plan_has_no_python_and_no_single_partition(spark, small_dir):
    plan = _plan(panel_jobs.panel_features(spark, small_dir))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_panel_is_shuffled_once_after_dedupe(spark, small_dir):
    plan = _plan(panel_jobs.impute_unit_cost(spark, small_dir))
    # One exchange per input for the dedupe, one to cluster the panel by region; no more.
    assert plan.count("Exchange hashpartitioning") == 3, plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(panel_jobs.date_features(spark, small_dir))
    missing_scan = [line for line in plan.splitlines() if "missing_months" in line and "FileScan" in line]
    assert missing_scan and all("members" not in line for line in missing_scan), missing_scan


@pytest.mark.parametrize("job, most", [
    (backtest_jobs.imputation_backtest, 2), (baseline_jobs.baseline_adjacent_scores, 2), (baseline_jobs.baseline_scores, 2),
    (baseline_jobs.baseline_previous, 1)])
def test_windows_share_one_sort_in_each_direction(spark, small_dir, job, most):
    """Every sort holds a task's rows in memory. The two that merge the deliveries run in tasks of their own."""
    assert len(re.findall(r"[ -]Sort \[", _plan(job(spark, small_dir)))) <= most + 2


@pytest.mark.parametrize("job", [baseline_jobs.baseline_previous, baseline_jobs.baseline_blend, baseline_jobs.override_period, panel_jobs.stratified_folds])
def test_partitions_that_are_sorted_in_memory_are_not_merged(spark, small_dir, job):
    """Only exchanges of a given number of partitions keep it; others end up with one for each core on small rows."""
    exchanges = [line for line in _plan(job(spark, small_dir)).splitlines() if "Exchange hashpartitioning(row_id" in line or "Exchange hashpartitioning(region#" in line]
    panel = [line for line in exchanges if "REPARTITION_BY_NUM" in line]
    assert len(panel) >= 3 and all("REPARTITION_BY_NUM" in line for line in exchanges if "(row_id" in line), exchanges


def test_versions_of_cells_are_exchanged_once(spark, small_dir):
    assert _plan(version_spans(read_observed(spark, small_dir))).count("Exchange hashpartitioning") == 1
    assert _plan(history_jobs.screen_deliveries(spark, small_dir)).count("Exchange hashpartitioning") == 3  # by cell, series and file
