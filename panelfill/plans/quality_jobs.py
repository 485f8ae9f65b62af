"""Checks of the raw deliveries: rule violations for quarantine, key clashes, lateness, restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.functions.columns import timestamp_micros
from panelfill.sources.cells import latest_versions, normalise_measures
from panelfill.sources.sinks import scratch_path, write_quarantine
from panelfill.sources.tables import read_missing, read_observed
from panelfill.spec import DEFAULT, PanelSpec

OBSERVED, MISSING = "observed_months", "missing_months"


def invalid_rows(observed: DataFrame, missing: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """``(source, row_id, reason)`` for every broken panel rule, each combination once.

    * ``conflicting_versions``: an observed row_id whose latest delivery holds different rows;
    * ``no_sibling``: a row_id of either table whose service has no sibling code;
    * ``missing_measure``: an observed row_id whose latest row lacks cases or unit cost;
    * ``split_overlap``: a missing row_id whose cell also appears among the observed rows.
    """
    codes = list(spec.sibling_codes)
    versions = latest_versions(observed, spec)
    conflicting = versions.where("conflict").select(
        F.lit(OBSERVED).alias("source"), spec.key, F.lit("conflicting_versions").alias("reason"))
    lacking = versions.where(~F.col("conflict") & (
        F.col(f"latest.{spec.measures[0]}").isNull() | F.col(f"latest.{spec.measures[1]}").isNull())).select(
        F.lit(OBSERVED).alias("source"), spec.key, F.lit("missing_measure").alias("reason"))
    no_sib_obs = observed.where(~F.col(spec.service).isin(codes)).select(
        F.lit(OBSERVED).alias("source"), spec.key, F.lit("no_sibling").alias("reason"))
    no_sib_mis = missing.where(~F.col(spec.service).isin(codes)).select(
        F.lit(MISSING).alias("source"), spec.key, F.lit("no_sibling").alias("reason"))
    observed_cells = observed.select(*spec.cell).distinct()
    overlap = missing.join(observed_cells, list(spec.cell), "left_semi").select(
        F.lit(MISSING).alias("source"), spec.key, F.lit("split_overlap").alias("reason"))
    return conflicting.unionByName(lacking).unionByName(no_sib_obs).unionByName(no_sib_mis) \
        .unionByName(overlap).distinct()


def reject_invalid_rows(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Writes every rejected row_id with its reason to a quarantine table and returns it."""
    path = path or scratch_path(spark, "quarantine")
    write_quarantine(invalid_rows(read_observed(spark, base_dir), read_missing(spark, base_dir)), path)
    # With its schema given, a quarantine table without rows reads back as an empty one.
    return spark.read.schema("row_id long, source string, reason string").parquet(path).select("source", "row_id", "reason")


def check_panel_keys(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Cells claimed by two or more distinct row_ids across both tables, with counts per table."""
    cols = [spec.key, *spec.cell]
    obs = read_observed(spark, base_dir).select(*cols, F.lit(1).alias("_o"), F.lit(0).alias("_m"))
    mis = read_missing(spark, base_dir).select(*cols, F.lit(0).alias("_o"), F.lit(1).alias("_m"))
    claims = obs.unionByName(mis).groupBy(*cols).agg(F.max("_o").alias("_o"), F.max("_m").alias("_m"))
    per_cell = claims.groupBy(*spec.cell).agg(F.count(F.lit(1)).alias("n_row_ids"),
                                              F.sum("_o").cast("long").alias("n_observed"),
                                              F.sum("_m").cast("long").alias("n_missing"))
    return per_cell.where(F.col("n_row_ids") >= 2).select(spec.region, spec.service, spec.period,
                                                          "n_row_ids", "n_observed", "n_missing")


def delivery_lag_profile(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Per service month: rows, distinct rows, cells, restated cells, load times and lateness.

    Distinct rows come from grouping on every column, which collapses repeats map-side; the later
    groupings only see distinct rows and then one row per cell.
    """
    obs = read_observed(spark, base_dir)
    distinct_rows = obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_cell = distinct_rows.groupBy(spec.period, spec.key).agg(
        F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.min("loaded_at").alias("_first"), F.max("loaded_at").alias("_last"))
    per_month = per_cell.groupBy(spec.period).agg(
        F.sum("_rows").cast("long").alias("n_rows"), F.sum("_distinct").cast("long").alias("n_distinct"),
        F.count(F.lit(1)).alias("n_cells"), F.count_if(F.col("_distinct") > 1).alias("n_restated"),
        F.min("_first").alias("first_loaded"), F.max("_last").alias("last_loaded"))
    month_end = F.add_months(F.col(spec.period), 1).cast("timestamp_ntz")
    lag_days = F.floor((timestamp_micros("last_loaded") - timestamp_micros(month_end)) / 86_400_000_000)
    return per_month.select(spec.period, "n_rows", "n_distinct", "n_cells", "n_restated",
                            "first_loaded", "last_loaded", lag_days.cast("long").alias("max_lag_days"))


def cell_versions(observed: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Per row_id: count of load times and its first and latest version, each flagged on a clash.

    Stage one groups by (row_id, load time) and flags load times holding different rows; stage
    two takes each row_id's earliest and latest load time with a struct min and max. Both stages
    combine map-side.
    """
    obs = normalise_measures(observed, spec)
    value = F.struct(spec.period, spec.service, *spec.measures)
    row = F.struct(*[F.col(c) for c in obs.columns if c not in (spec.key, "loaded_at")])
    per_time = obs.groupBy(spec.key, "loaded_at").agg(F.max(F.struct(row.alias("r"), value.alias("v"))).alias("hi"),
                                                      F.min(row).alias("lo"))
    per_time = per_time.select(spec.key, "loaded_at", F.col("hi.v").alias("v"),
                               (~F.col("hi.r").eqNullSafe(F.col("lo"))).alias("clash"))
    return per_time.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(F.struct("loaded_at", "clash", "v")).alias("first"),
        F.max(F.struct("loaded_at", "clash", "v")).alias("latest"))


def restatement_drift(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """For restated cells, the first and latest delivered cases and unit cost and their change."""
    versions = cell_versions(read_observed(spark, base_dir), spec)
    kept = versions.where((F.col("versions") >= 2) & ~F.col("first.clash") & ~F.col("latest.clash"))
    cases, cost = spec.measures
    return kept.select(
        spec.key, F.col(f"latest.v.{spec.period}").alias(spec.period),
        F.col("first.loaded_at").alias("first_loaded"), F.col("latest.loaded_at").alias("latest_loaded"),
        "versions",
        F.col(f"first.v.{cases}").alias("first_cases"), F.col(f"latest.v.{cases}").alias("latest_cases"),
        F.col(f"first.v.{cost}").alias("first_unit_cost"), F.col(f"latest.v.{cost}").alias("latest_unit_cost"),
        (F.col(f"latest.v.{cases}") - F.col(f"first.v.{cases}")).alias("cases_change"))


def restatement_impact(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """How restatements moved monthly totals: first-delivered against current versions.

    Per month and service: total cases over every cell's first version (cells whose first load
    time holds conflicting rows left out), total cases over the current versions (cells whose
    latest load time conflicts left out), their difference, and the cells delivered more than
    once. Sums skip NULL terms and are NULL over none.
    """
    versions = cell_versions(read_observed(spark, base_dir), spec)
    cases = spec.measures[0]
    first_ok, latest_ok = ~F.col("first.clash"), ~F.col("latest.clash")
    rows = versions.select(
        F.col(f"latest.v.{spec.period}").alias(spec.period), F.col(f"latest.v.{spec.service}").alias(spec.service),
        F.when(first_ok, F.col(f"first.v.{cases}")).alias("_first"),
        F.when(latest_ok, F.col(f"latest.v.{cases}")).alias("_latest"),
        (F.col("versions") >= 2).alias("_restated"))
    agg = rows.groupBy(spec.period, spec.service).agg(
        F.sum("_first").alias("first_total_cases"), F.sum("_latest").alias("current_total_cases"),
        F.count_if("_restated").alias("n_restated"))
    return agg.select(spec.period, spec.service, "first_total_cases", "current_total_cases",
                      (F.col("current_total_cases") - F.col("first_total_cases")).alias("cases_change"),
                      "n_restated")
