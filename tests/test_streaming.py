"""Streaming ingest: batching, arrival order, repeats and restarts must not change the result.

Deliveries are split into many files that land in scrambled order; the stream first sees only
some of them, stops, then resumes from its checkpoint when the rest land. The final tables must
equal the batch jobs over the whole input.
"""

from __future__ import annotations

import tempfile

import pyarrow.parquet as pq
from conftest import assert_same_rows
from pyspark.sql import functions as F

from panelfill.functions.columns import row_digest
from panelfill.plans import panel_jobs, profile_jobs, stream_jobs
from panelfill.sources.cells import current_cells
from panelfill.sources.tables import read_missing, read_observed
from panelfill.spec import DEFAULT
from panelfill.streaming.cells import (
    CELL_LOG,
    compact_log,
    delivery_stream,
    read_current_cells,
    read_quarantine,
    run_ingest,
)
from panelfill.streaming.views import (
    initialise_neighbours,
    neighbour_handler,
    read_neighbours,
    read_rollup,
    rollup_handler,
)

# Arrival order of the 12 delivery files: later versions of a cell can land before earlier ones.
ARRIVAL = [7, 2, 11, 0, 5, 9, 1, 4, 10, 3, 8, 6]


def _land(spark, obs, landing: str, parts) -> None:
    split = obs.withColumn("_part", F.pmod(F.xxhash64("row_id", "loaded_at", "source_file"), F.lit(12)))
    for part in parts:
        table = split.where(F.col("_part") == part).drop("_part").toArrow()
        pq.write_table(table, f"{landing}/observed_months_{ARRIVAL.index(part):02d}.parquet")


def _ingest(spark, landing, out, handlers):
    stream = delivery_stream(spark, landing, "*.parquet", max_files_per_trigger=2)
    run_ingest(spark, stream, out, f"{out}/_checkpoint", handlers=handlers).awaitTermination()


def test_ingest_resumes_and_matches_batch(spark, odd_dir):
    obs = read_observed(spark, odd_dir)
    missing = read_missing(spark, odd_dir)
    landing = tempfile.mkdtemp(prefix="panelfill-landing-")
    out = tempfile.mkdtemp(prefix="panelfill-ingest-")
    initialise_neighbours(spark, out, missing)
    handlers = [rollup_handler(spark, out), neighbour_handler(spark, out, missing)]

    _land(spark, obs, landing, ARRIVAL[:8])
    _ingest(spark, landing, out, handlers)
    before = read_current_cells(spark, out).count()
    assert before > 0
    # Compacting the cell log changes nothing that readers see.
    compact_log(spark, f"{out}/{CELL_LOG}", ["row_id"], DEFAULT)
    assert read_current_cells(spark, out).count() == before
    _land(spark, obs, landing, ARRIVAL[8:])
    # The second run resumes from the checkpoint and reads only the files that landed since.
    _ingest(spark, landing, out, handlers)

    expected = current_cells(obs)
    got = read_current_cells(spark, out).select(*expected.columns)
    assert_same_rows(got, expected.toPandas(), ["row_id"])
    assert read_quarantine(spark, out).join(got, "row_id").count() == 0

    rollup = read_rollup(spark, out).select("period", "service", "total_cases", "total_cost", "avg_cost", "regions")
    batch = profile_jobs.monthly_rollup(spark, odd_dir).drop("case_per_region", "cost_per_region")
    assert_same_rows(rollup, batch.toPandas(), ["period", "service"])

    prev = panel_jobs.prev_observed_job(spark, odd_dir).drop("unit_cost_prev")
    nxt = panel_jobs.next_observed_job(spark, odd_dir).drop("unit_cost_next")
    batch_n = prev.join(nxt, "row_id").select("row_id", "cases_prev", "cases_prev_age", "cases_next", "cases_next_age")
    assert_same_rows(read_neighbours(spark, out), batch_n.toPandas(), ["row_id"])


def test_versions_count_distinct_rows(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="panelfill-versions-")
    stream = delivery_stream(spark, odd_dir, "observed_months.parquet")
    run_ingest(spark, stream, out, f"{out}/_checkpoint").awaitTermination()
    obs = read_observed(spark, odd_dir)
    distinct = obs.withColumn("unit_cost", F.when(~F.isnan("unit_cost"), F.col("unit_cost"))).distinct()
    expected = distinct.groupBy("row_id").count()
    got = read_current_cells(spark, out).select("row_id", "versions")
    assert got.join(expected, "row_id").where(F.col("versions") != F.col("count")).count() == 0
    assert got.join(expected, "row_id").count() == got.count()


def test_replayed_batches_count_once(spark):
    from panelfill.streaming.cells import committed_attempts, read_latest, write_batch

    log = tempfile.mkdtemp(prefix="panelfill-log-") + "/log"
    rows = spark.createDataFrame([(1, 10.0), (2, 20.0)], "row_id long, v double")
    write_batch(rows, log, 0)
    write_batch(rows, log, 0)  # the same batch again, as after a restart
    write_batch(spark.createDataFrame([(1, 11.0)], "row_id long, v double"), log, 1)
    # An attempt that never completed: a folder without its _SUCCESS marker.
    broken = spark.createDataFrame([(3, 30.0)], "row_id long, v double")
    broken.write.parquet(f"{log}/batch_id=2/attempt=azzz")
    import os
    os.remove(f"{log}/batch_id=2/attempt=azzz/_SUCCESS")
    assert len(committed_attempts(spark, log)) == 2
    got = {r["row_id"]: r["v"] for r in read_latest(spark, log, ["row_id"]).collect()}
    assert got == {1: 11.0, 2: 20.0}


def test_neighbours_without_open_cells(spark, odd_dir):
    """With no open cell, the first write of the neighbour log has no rows."""
    out = tempfile.mkdtemp(prefix="panelfill-no-missing-")
    none = read_missing(spark, odd_dir).limit(0)
    initialise_neighbours(spark, out, none)
    assert read_neighbours(spark, out).count() == 0
    stream = delivery_stream(spark, odd_dir, "observed_months.parquet")
    run_ingest(spark, stream, out, f"{out}/_checkpoint", handlers=[neighbour_handler(spark, out, none)]).awaitTermination()
    assert read_neighbours(spark, out).count() == read_current_cells(spark, out).count() > 0


def test_an_empty_delivery_gives_empty_results(spark, small_dir):
    source = tempfile.mkdtemp(prefix="panelfill-empty-")
    pq.write_table(pq.read_table(f"{small_dir}/observed_months.parquet").slice(0, 0), f"{source}/observed_months.parquet")
    pq.write_table(pq.read_table(f"{small_dir}/missing_months.parquet"), f"{source}/missing_months.parquet")
    out = tempfile.mkdtemp(prefix="panelfill-ingest-")
    assert stream_jobs.ingest_observations(spark, source, f"{out}/cells").count() == 0
    assert compact_log(spark, f"{out}/cells/{CELL_LOG}", ["row_id"], DEFAULT) == -1
    assert stream_jobs.stream_monthly_rollup(spark, source, f"{out}/months").count() == 0
    features = stream_jobs.incremental_neighbour_features(spark, source, f"{out}/features")
    assert features.count() == read_missing(spark, small_dir).select("row_id").distinct().count()


def test_the_stream_keeps_no_cells_in_memory(spark, small_dir):
    """What was seen lies in the cell log; state kept by the stream would grow with the number of cells."""
    out = tempfile.mkdtemp(prefix="panelfill-stateless-")
    query = run_ingest(spark, delivery_stream(spark, small_dir, "observed_months.parquet"), out, f"{out}/_checkpoint")
    query.awaitTermination()
    assert query.recentProgress and not any(p["stateOperators"] for p in query.recentProgress)


def test_rows_that_differ_in_where_a_gap_lies_are_told_apart(spark):
    rows = spark.createDataFrame([(1, 1, None), (2, None, 1), (3, 1, None)], "id int, a int, b int")
    one, other, again = (r.d for r in rows.select("id", row_digest(["a", "b"]).alias("d")).orderBy("id").collect())
    assert one == again != other
