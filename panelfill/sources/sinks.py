"""Writers: the per-series panel table, the submission CSV, quarantine tables, and scratch storage.

Scratch output goes under the session's ``spark.checkpoint.dir`` (a shared folder on a cluster).
Only a local session without one gets a fresh private folder under the system temp directory.
Writers refuse an existing path: nothing here deletes data it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfill.spec import DEFAULT, PanelSpec


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set on the SparkContext if it was unset.

    A cluster must name one in ``spark.checkpoint.dir``; only local sessions fall back to a new
    private temporary folder.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="panelfill-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


SERIES_BUCKET = "series_bucket"


def series_bucket(spec: PanelSpec = DEFAULT, buckets: int = 64) -> F.Column:
    """Bucket of a series: a stable hash of region and service, used as a folder partition."""
    return F.pmod(F.xxhash64(F.col(spec.region), F.col(spec.service)), F.lit(buckets)).cast("int")


def write_panel(panel: DataFrame, path: str, spec: PanelSpec = DEFAULT) -> None:
    """Writes the panel in order of series and month, cut into ranges by size.

    The files don't overlap in region and service beyond their borders, so the statistics in them let
    a read of one series skip nearly all others. The number of files follows the size of the data,
    and a series that holds many rows is spread over several ranges.
    """
    order = (*spec.series, spec.period, spec.key)
    panel.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("errorifexists").parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_series(spark: SparkSession, path: str, region: int, service: int, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The rows of one series from a panel written by ``write_panel``."""
    return read_panel(spark, path).where((F.col(spec.region) == region) & (F.col(spec.service) == service))


def write_submission(predictions: DataFrame, path: str, key: str = "row_id") -> None:
    """Writes a headed CSV of the predictions ordered by ``key``.

    The range-partitioned sort keeps the order across part files, so no single task holds all rows.
    """
    predictions.orderBy(key).write.mode("errorifexists").option("header", True).csv(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Writes rejected row_ids with their reasons, partitioned by source table and reason."""
    rejected.write.mode("errorifexists").partitionBy("source", "reason").parquet(path)
