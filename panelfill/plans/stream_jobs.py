"""Streaming jobs: deliveries read as a stream and the tables they keep current.

Each job runs its stream over the deliveries under ``base_dir`` until no file is left
(``availableNow``), then returns the resulting table. The same functions run continuously with
a processing-time trigger; output and checkpoint folders live under the session's checkpoint
folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelfill.sources.sinks import scratch_path
from panelfill.sources.tables import read_missing
from panelfill.spec import COUNT_COLUMNS
from panelfill.streaming.cells import delivery_stream, file_system, read_current_cells, run_ingest
from panelfill.streaming.views import (
    initialise_neighbours,
    neighbour_handler,
    read_neighbours,
    read_rollup,
    rollup_handler,
)

CELL_COLUMNS = ["row_id", "period", "region", "service", "members", *COUNT_COLUMNS, "cases", "unit_cost",
                "loaded_at", "source_file", "versions"]


def _folders(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    out = out_dir or scratch_path(spark, name)
    return out, f"{out}/_checkpoint"


def _deliveries(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """The observed table as a stream, whether it is one file or a folder of part files."""
    name = "observed_months.parquet"
    fs, path, _ = file_system(spark, f"{base_dir.rstrip('/')}/{name}")
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return delivery_stream(spark, f"{base_dir.rstrip('/')}/{name}", "*.parquet", max_files_per_trigger=max_files_per_trigger)
    return delivery_stream(spark, base_dir, "observed_months*.parquet", max_files_per_trigger=max_files_per_trigger)


def ingest_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams deliveries into the current-cells table and returns it (conflicts quarantined)."""
    out, checkpoint = _folders(spark, "ingest", out_dir)
    stream = _deliveries(spark, base_dir, max_files_per_trigger)
    run_ingest(spark, stream, out, checkpoint).awaitTermination()
    return read_current_cells(spark, out).select(*CELL_COLUMNS)


def stream_monthly_rollup(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams deliveries and keeps monthly per-service totals of the current cells."""
    out, checkpoint = _folders(spark, "rollup", out_dir)
    stream = _deliveries(spark, base_dir, max_files_per_trigger)
    run_ingest(spark, stream, out, checkpoint, handlers=[rollup_handler(spark, out)]).awaitTermination()
    return read_rollup(spark, out).select("period", "service", "total_cases", "total_cost", "avg_cost", "regions")


def incremental_neighbour_features(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams deliveries and keeps each panel row's nearest known cases on both sides current."""
    out, checkpoint = _folders(spark, "neighbours", out_dir)
    missing = read_missing(spark, base_dir)
    initialise_neighbours(spark, out, missing)
    stream = _deliveries(spark, base_dir, max_files_per_trigger)
    run_ingest(spark, stream, out, checkpoint, handlers=[neighbour_handler(spark, out, missing)]).awaitTermination()
    return read_neighbours(spark, out)
