"""Correlations between the measures, their neighbours and the sibling service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.functions.columns import row_total
from panelfill.operators.correlation import (
    focus_correlations,
    ordered_pairs,
    pair_correlations,
    rank_correlations,
    touching,
    unordered_pairs,
)
from panelfill.operators.reshape import wide_rows, with_region_offsets
from panelfill.operators.windows import lag, lead
from panelfill.plans.common import only_train, panel, train
from panelfill.spec import COUNT_COLUMNS

BASE = ["members", "cases_30", "cases_40", "unit_cost_30", "unit_cost_40"]
MEASURE_COLUMNS = ["cases_30", "cases_40", "unit_cost_30", "unit_cost_40"]


def corr_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of members, cases and unit cost over Train rows, each pair on its own rows."""
    t = train(spark, base_dir).select("members", "cases", "unit_cost")
    return pair_correlations(t, ordered_pairs(["members", "cases", "unit_cost"])).select("x", "y", "n", "r")


def _wide(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = train(spark, base_dir).select("region", "service", "period", "members", "cases", "unit_cost")
    return wide_rows(rows).select("region", "period", *BASE)


def corr_complete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlations of members and both services' measures over region-months where all are known."""
    w = _wide(spark, base_dir).dropna(subset=BASE)
    return pair_correlations(w, unordered_pairs(BASE)).select("x", "y", "n", "r")


def _offset_pairs(spark: SparkSession, base_dir: str, lags: bool, leads: bool, focus: bool) -> DataFrame:
    w = with_region_offsets(_wide(spark, base_dir), BASE, [1], lags=lags, leads=leads)
    cols = list(BASE)
    if leads:
        cols += [f"{c}_lead1" for c in BASE]
    if lags:
        cols += [f"{c}_lag1" for c in BASE]
    complete = w.dropna(subset=cols)
    pairs = unordered_pairs(cols)
    if focus:
        pairs = touching(pairs, MEASURE_COLUMNS)
    return pair_correlations(complete, pairs).where(F.col("r").isNotNull()).select("x", "y", "n", "r")


def corr_pairs_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region-month's measures against the previous region-month's, over complete rows."""
    return _offset_pairs(spark, base_dir, lags=True, leads=False, focus=False)


def corr_pairs_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region-month's measures against the next region-month's, pairs involving a measure."""
    return _offset_pairs(spark, base_dir, lags=False, leads=True, focus=True)


def corr_pairs_both(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures against both the previous and next region-month's, pairs involving a measure."""
    return _offset_pairs(spark, base_dir, lags=True, leads=True, focus=True)


def corr_focus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric panel column and its one-row lag and lead, against cases and unit cost."""
    p = panel(spark, base_dir).withColumn("total", row_total(COUNT_COLUMNS, skip_nulls=False))
    shifted = [*COUNT_COLUMNS, "total", "cases", "unit_cost"]
    p = p.withColumns({**{f"{c}_lag": lag(c) for c in shifted}, **{f"{c}_lead": lead(c) for c in shifted}})
    terms = ["row_id", "region", "service", "members", *[c for c in COUNT_COLUMNS if c != "ds"], "total",
             *[f"{c}_lag" for c in shifted], *[f"{c}_lead" for c in shifted]]
    return focus_correlations(only_train(p), terms, ["cases", "unit_cost"]).select("term", "r_cases", "r_unit_cost")


def ranked_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The terms of ``corr_focus`` ranked by how strongly they go with cases and with unit cost."""
    return rank_correlations(corr_focus(spark, base_dir), ["cases", "unit_cost"])
