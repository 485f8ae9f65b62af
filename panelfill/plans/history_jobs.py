"""Jobs over the versions of cells: their history, past panels, and a screen of each delivered file."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.operators.history import panel_at, screened_rows, version_spans
from panelfill.sources.sinks import scratch_path, write_panel
from panelfill.sources.tables import read_missing, read_observed


def cell_history(spark: SparkSession, base_dir: str, path: str | None = None, moment: datetime | None = None) -> DataFrame:
    """Writes every version of each cell with its time of validity, and the panel of one past moment restored from it.

    The tables go to ``history`` and ``panel`` under ``path``. ``moment`` defaults to the last load but one.
    """
    path = path or scratch_path(spark, "cell-history")
    spans = version_spans(read_observed(spark, base_dir))
    spans.write.parquet(f"{path}/history")
    history = spark.read.schema(spans.schema).parquet(f"{path}/history")
    loads = history.select("valid_from").distinct().orderBy(F.desc("valid_from")).limit(2).collect()
    if moment or loads:
        write_panel(panel_at(history, read_missing(spark, base_dir), moment or loads[-1][0]), f"{path}/panel")
    return history


def screen_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file: its rows, and how many are new, restated, conflicting or implausible beside what came before."""
    return screened_rows(read_observed(spark, base_dir)).groupBy("source_file").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"),
        *[F.count_if(f"is_{name}").alias(column) for name, column in (
            ("new", "n_new"), ("restated", "n_restated"), ("conflicting", "n_conflicting"), ("judged", "n_judged"),
            ("outlier", "n_outliers"))])
