"""Hand-derived values on an eleven-row panel built in the test.

Series 1-30 has no April row (a calendar gap), series 1-40 has a Test row in February, and
series 2-30 has a single known value on its first row. Expected values were worked out by hand
from the definitions of each operator.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelfill.operators import baselines as B
from panelfill.operators.features import panel_features
from panelfill.sources.cells import assemble_panel
from panelfill.spec import COUNT_COLUMNS, TEST, TRAIN

N = None
ROWS = [  # row_id, month, region, service, members, cases, unit_cost, split
    (1, 1, 1, 30, 100, N, N, TEST),
    (2, 2, 1, 30, 110, 10.0, 200.0, TRAIN),
    (3, 3, 1, 30, 120, N, N, TEST),
    (4, 5, 1, 30, 140, 20.0, 400.0, TRAIN),
    (5, 6, 1, 30, 150, N, N, TEST),
    (6, 1, 1, 40, 100, 2.0, 1000.0, TRAIN),
    (7, 2, 1, 40, 110, N, N, TEST),
    (8, 3, 1, 40, 120, 4.0, 3000.0, TRAIN),
    (9, 4, 1, 40, 130, 6.0, 5000.0, TRAIN),
    (10, 1, 2, 30, 50, 5.0, 700.0, TRAIN),
    (11, 2, 2, 30, 55, N, N, TEST),
]


@pytest.fixture(scope="module")
def golden(spark):
    schema = ("row_id long, period date, region long, service int, members long, cases double, "
              "unit_cost double, split string")
    data = [(r, dt.date(2021, m, 1), g, s, mem, c, u, sp) for r, m, g, s, mem, c, u, sp in ROWS]
    df = spark.createDataFrame(data, schema).withColumns({c: F.lit(1) for c in COUNT_COLUMNS})
    train = df.where(F.col("split") == TRAIN)
    missing = df.where(F.col("split") == TEST).drop("cases", "unit_cost", "split")
    return assemble_panel(train, missing)


def by_row(df, col):
    return {r["row_id"]: r[col] for r in df.select("row_id", col).collect()}


EXPECTED = {
    "cases_sib": [2, 2, 4, 4, 4, N, 10, 10, 10, N, N],
    "cases_sib_age": [0, 1, 0, 2, 3, N, 0, 1, 2, N, N],
    "cases_prev": [N, N, 10, 10, 20, N, 2, 2, 4, N, 5],
    "cases_prev_age": [N, N, 1, 3, 1, N, 1, 2, 1, N, 1],
    "cases_next": [10, 20, 20, N, N, 4, 4, 6, N, N, N],
    "cases_next_age": [-1, -3, -2, N, N, -2, -1, -1, N, N, N],
    "cases_sib_prev": [N, 2, 2, 4, 4, N, N, 10, 10, N, N],
    "cases_sib_prev_age": [N, 1, 2, 2, 3, N, N, 1, 2, N, N],
    "cases_sib_next": [4, 4, N, N, N, 10, N, N, N, N, N],
    "cases_sib_next_age": [-2, -1, N, N, N, -1, N, N, N, N, N],
}


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_features(golden, column):
    got = by_row(panel_features(golden), column)
    assert [got[i] for i in range(1, 12)] == EXPECTED[column]


def test_previous_value_backfills_the_series_start(golden):
    got = by_row(B.previous_value(golden, ["cases"]), "predict_case")
    assert [got[i] for i in range(1, 12)] == [10, 10, 10, 10, 20, 2, 2, 2, 4, 5, 5]


def test_adjacent_mean_on_all_rows(golden):
    got = by_row(B.adjacent_mean(golden, ["cases"]), "predict_case")
    assert [got[i] for i in range(1, 12)] == [10, N, 15, N, 20, N, 3, 6, 4, N, 5]


def test_lead_fill(golden):
    got = by_row(B.lead_fill(golden, ["cases"]), "predict_case")
    assert [got[i] for i in range(1, 12)] == [10, 10, 20, 20, 20, N, 4, 6, 6, N, N]


def test_two_sided_mean_of_unit_cost_on_test_rows(golden):
    got = by_row(B.two_sided_mean(golden, ["unit_cost"]), "predict_unit_cost")
    assert [got[i] for i in (1, 3, 5, 7, 11)] == [200, 300, 400, 2000, N]


def test_leak_free_previous_value_leaves_the_start_open(golden):
    got = by_row(B.previous_value(golden, ["cases"], leak_free=True), "predict_case")
    assert [got[i] for i in range(1, 12)] == [N, N, 10, 10, 20, N, 2, 2, 4, N, 5]


def test_one_sided_fallback_fills_a_lone_known_value(golden):
    got = by_row(B.two_sided_mean(golden, ["unit_cost"], one_sided=True), "predict_unit_cost")
    assert got[11] == 700 and got[1] == 200


def test_model_inputs_fill_rules(golden):
    from panelfill.operators.features import MODEL_FEATURES, model_inputs

    inputs = model_inputs(panel_features(golden))
    assert [c for c in inputs.columns if c in MODEL_FEATURES] == list(MODEL_FEATURES)
    prev = by_row(inputs, "cases_prev")
    nxt = by_row(inputs, "cases_next")
    age = by_row(inputs, "cases_next_age")
    total = by_row(inputs, "count_total")
    # Previous cases back-filled along the series: the first known value reaches the start.
    assert [prev[i] for i in range(1, 6)] == [10, 10, 10, 10, 20]
    # A missing next cases value becomes 1; other gaps become -1; targets stay untouched.
    assert nxt[4] == 1 and nxt[5] == 1 and age[4] == -1
    assert by_row(inputs, "cases")[1] is None
    assert set(total.values()) == {float(len(COUNT_COLUMNS))}


def test_written_panel_serves_one_series(spark, golden):
    import tempfile

    from panelfill.sources.sinks import read_panel, read_series, write_panel

    path = tempfile.mkdtemp(prefix="panelfill-panel-") + "/panel"
    write_panel(golden, path)
    assert read_panel(spark, path).count() == golden.count()
    one = read_series(spark, path, 1, 40)
    assert sorted(r["row_id"] for r in one.collect()) == [6, 7, 8, 9]
