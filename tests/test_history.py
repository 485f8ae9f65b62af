"""Past panels restored from the versions of cells, against panels built from the deliveries up to then."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from panelfill.operators.history import panel_at, version_spans
from panelfill.plans.history_jobs import cell_history
from panelfill.sources.cells import build_panel
from panelfill.sources.tables import read_missing, read_observed


def test_past_panels_equal_those_of_earlier_deliveries(spark, odd_dir, tmp_path):
    observed, missing = read_observed(spark, odd_dir), read_missing(spark, odd_dir)
    history = cell_history(spark, odd_dir, str(tmp_path / "versions"))
    times = [r[0] for r in observed.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    restored = spark.read.parquet(str(tmp_path / "versions" / "panel"))
    for moment, found in ((times[0] - timedelta(days=1), None), (times[len(times) // 2], None), (times[-2], restored)):
        past = build_panel(observed.where(F.col("loaded_at") <= F.lit(moment).cast("timestamp_ntz")), missing)
        found = found or panel_at(history, missing, moment)
        assert sorted(map(repr, found.select(*past.columns).collect())) == sorted(map(repr, past.collect()))


def test_no_deliveries_have_no_history(spark, odd_dir):
    assert version_spans(read_observed(spark, odd_dir).limit(0)).count() == 0
