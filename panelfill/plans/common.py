"""Shared first steps of the jobs: read the tables under a base folder and build the panel."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.sources.cells import build_panel, train_rows
from panelfill.sources.tables import read_missing, read_observed
from panelfill.spec import DEFAULT, TEST, TRAIN, PanelSpec


def panel(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The panel of current Train cells and open Test cells, clustered by region."""
    return build_panel(read_observed(spark, base_dir), read_missing(spark, base_dir), spec)


def measured_panel(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The panel without its many facility counts, which most jobs don't need and sorts would hold in memory."""
    return panel(spark, base_dir, replace(spec, counts=()))


def train(spark: SparkSession, base_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Current Train cells only, for jobs that never look at the missing table."""
    return train_rows(read_observed(spark, base_dir), spec)


def only_train(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    return df.where(F.col(spec.split) == TRAIN)


def only_test(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    return df.where(F.col(spec.split) == TEST)
