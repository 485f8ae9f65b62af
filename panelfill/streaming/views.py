"""Views kept current by the ingest stream: monthly totals and per-series neighbour features.

Both are maintained by recomputation of what a micro-batch touched, which makes retraction
automatic: a restated cell's old version is simply no longer among the current cells.

* Monthly totals: the (month, service) groups of the changed cells are recomputed from the
  current cells of those months. The month span is fixed, so a batch touches a bounded number
  of groups. Groups left without cells get a deletion marker.
* Neighbour features: every series with a changed cell is rebuilt from its current cells and its
  open cells in the static missing table, and its rows are rewritten; rows that left the panel
  (a Test cell now observed, a cell now in conflict) get deletion markers. Both logs are
  partitioned by series bucket, so a batch reads only the buckets of the series it touched.

Each view is a batch-partitioned log like the cell log, written idempotently per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfill.operators.windows import next_age, next_observed, prev_age, prev_observed
from panelfill.sources.cells import assemble_panel
from panelfill.sources.tables import OBSERVED_SCHEMA
from panelfill.spec import DEFAULT, TRAIN, PanelSpec
from panelfill.streaming.cells import committed_attempts, read_current_cells, read_latest, touched_buckets, write_batch

ROLLUP_LOG = "monthly_rollup_log"
FEATURES_LOG = "neighbour_log"


def rollup_of(cells: DataFrame) -> DataFrame:
    cost = F.col("unit_cost") * F.col("cases")
    agg = cells.groupBy("period", "service").agg(F.sum("cases").alias("total_cases"),
                                                 F.sum(cost).alias("total_cost"),
                                                 F.countDistinct("region").alias("regions"))
    return agg.select("period", "service", "total_cases", "total_cost",
                      F.try_divide("total_cost", "total_cases").alias("avg_cost"), "regions")


def rollup_handler(spark: SparkSession, out_dir: str):
    """A batch handler that keeps the monthly per-service totals of the current cells."""

    def handle(changed: DataFrame, batch_id: int) -> None:
        groups = changed.select("period", "service").distinct()
        cells = read_current_cells(spark, out_dir, columns=["period", "service", "region", "cases", "unit_cost"])
        current = cells.join(F.broadcast(groups), ["period", "service"], "left_semi")
        fresh = rollup_of(current).withColumn("deleted", F.lit(False))
        gone = groups.join(fresh, ["period", "service"], "left_anti").select(
            "period", "service", *[F.lit(None).cast(t).alias(c) for c, t in
                                   (("total_cases", "double"), ("total_cost", "double"),
                                    ("avg_cost", "double"), ("regions", "long"))],
            F.lit(True).alias("deleted"))
        write_batch(fresh.unionByName(gone), f"{out_dir}/{ROLLUP_LOG}", batch_id)

    return handle


def read_rollup(spark: SparkSession, out_dir: str) -> DataFrame:
    latest = read_latest(spark, f"{out_dir}/{ROLLUP_LOG}", ["period", "service"])
    return latest.where(~F.col("deleted")).drop("deleted")


NEIGHBOUR_COLUMNS = ("cases_prev", "cases_prev_age", "cases_next", "cases_next_age")


def _view_schema(spec: PanelSpec) -> T.StructType:
    values = [T.StructField(c, T.IntegerType() if c.endswith("age") else T.DoubleType()) for c in NEIGHBOUR_COLUMNS]
    return T.StructType([*[OBSERVED_SCHEMA[c] for c in (spec.key, *spec.series)], *values,
                         T.StructField("deleted", T.BooleanType())])


def neighbour_features(panel: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    c = spec.measures[0]
    return panel.select(spec.key, spec.region, spec.service,
                        prev_observed(c, spec).alias("cases_prev"), prev_age(c, spec).alias("cases_prev_age"),
                        next_observed(c, spec).alias("cases_next"), next_age(c, spec).alias("cases_next_age"))


def _train_rows(cells: DataFrame, spec: PanelSpec) -> DataFrame:
    return cells.select(spec.key, *spec.attributes).withColumn(spec.split, F.lit(TRAIN))


def neighbour_handler(spark: SparkSession, out_dir: str, missing: DataFrame, spec: PanelSpec = DEFAULT):
    """A batch handler that rebuilds the neighbour features of every series a batch touched."""
    log_path = f"{out_dir}/{FEATURES_LOG}"
    series = list(spec.series)

    def handle(changed: DataFrame, batch_id: int) -> None:
        touched = changed.select(*series).distinct()
        buckets = touched_buckets(changed, spec)
        cells = read_current_cells(spark, out_dir, spec, buckets, spec.attributes).join(touched, series, "left_semi")
        open_cells = missing.join(touched, series, "left_semi")
        fresh = neighbour_features(assemble_panel(_train_rows(cells, spec), open_cells, spec), spec)
        fresh = fresh.withColumn("deleted", F.lit(False))
        before = read_latest(spark, log_path, [spec.key], buckets, _view_schema(spec)).join(touched, series, "left_semi")
        gone = before.where(~F.col("deleted")).join(fresh, spec.key, "left_anti").select(
            spec.key, *series, *[F.lit(None).cast("double" if "age" not in c else "int").alias(c)
                                 for c in NEIGHBOUR_COLUMNS], F.lit(True).alias("deleted"))
        write_batch(fresh.unionByName(gone), log_path, batch_id, spec)

    return handle


def initialise_neighbours(spark: SparkSession, out_dir: str, missing: DataFrame, spec: PanelSpec = DEFAULT) -> None:
    """Writes the features of the open cells before any delivery (batch -1), once per output folder."""
    log_path = f"{out_dir}/{FEATURES_LOG}"
    if committed_attempts(spark, log_path):
        return
    wanted = (spec.key, *spec.attributes)
    fields = T.StructType([f for f in OBSERVED_SCHEMA.fields if f.name in wanted])
    empty = spark.createDataFrame([], fields).select(*wanted)
    panel = assemble_panel(empty.withColumn(spec.split, F.lit(TRAIN)), missing, spec)
    write_batch(neighbour_features(panel, spec).withColumn("deleted", F.lit(False)), log_path, -1, spec)


def read_neighbours(spark: SparkSession, out_dir: str, spec: PanelSpec = DEFAULT) -> DataFrame:
    latest = read_latest(spark, f"{out_dir}/{FEATURES_LOG}", [spec.key], schema=_view_schema(spec))
    return latest.where(~F.col("deleted")).select(spec.key, *NEIGHBOUR_COLUMNS)

