"""Sources: headed CSV input with missing-value markers, and the panel as written for series reads."""

from __future__ import annotations

import tempfile
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import types as T

from panelfill.sources.cells import train_rows
from panelfill.sources.tables import OBSERVED_SCHEMA, read_csv
from panelfill.spec import DEFAULT

SCHEMA = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("period", T.DateType()),
                       T.StructField("cases", T.DoubleType()), T.StructField("unit_cost", T.DoubleType())])


def test_csv_markers_load_as_null(spark):
    path = tempfile.mkdtemp(prefix="panelfill-csv-") + "/cells.csv"
    with open(path, "w") as out:
        out.write("row_id,period,cases,unit_cost\n1,2021-01-01,10,200.5\n2,2021-02-01,NA,NaN\n3,2021-03-01,,7\n")
    rows = {r["row_id"]: r for r in read_csv(spark, path, SCHEMA).collect()}
    assert rows[1]["cases"] == 10 and rows[1]["unit_cost"] == 200.5
    assert rows[2]["cases"] is None and rows[2]["unit_cost"] is None
    assert rows[3]["cases"] is None and rows[3]["unit_cost"] == 7
    assert str(rows[3]["period"]) == "2021-03-01"


def test_partition_sizing():
    from panelfill.session import PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 100 * 1024**4 // PARTITION_BYTES


def test_rows_that_differ_in_a_count_conflict_without_the_counts(spark):
    """A panel of measures alone exchanges no facility counts, but rows that differ in one are still told apart."""
    known = {"region": 1, "service": 30, "period": date(2021, 1, 1), "cases": 5.0, "unit_cost": 9.0, "source_file": "a"}
    rows = [(1, 1, 1), (1, 1, 1), (2, 1, 1), (2, 1, 2), (3, 1, 1), (3, 2, 2), (4, 1, 1), (4, 1, None)]  # row_id, day of the load, a count
    observed = spark.createDataFrame([tuple((known | {"row_id": key, "loaded_at": datetime(2022, 1, day), "kb": count}).get(c)
                                            for c in OBSERVED_SCHEMA.names) for key, day, count in rows], OBSERVED_SCHEMA)
    found = train_rows(observed, replace(DEFAULT, counts=()))
    assert sorted(r.row_id for r in found.collect()) == sorted(r.row_id for r in train_rows(observed).collect()) == [1, 3]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "kb" in line]
