"""Correlations against a plain calculation, whatever the partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfill.operators.correlation import pair_correlations


def test_pairs_on_their_own_complete_rows(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(1e6, 3, 900)
    rows = [(float(b), float(b * 2 + rng.normal()) if i % 3 else None, 0.1, float("nan") if i % 5 else float(i), None) for i, b in enumerate(base)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, e double")
    pairs = [("a", "b"), ("b", "a"), ("a", "c"), ("a", "d"), ("b", "d"), ("a", "e"), ("a", "a")]
    table = df.toPandas()
    for parts in (1, 7):
        found = {(r.x, r.y): (r.n, r.r) for r in pair_correlations(df.repartition(parts), pairs).collect()}
        assert len(found) == len(pairs)
        for x, y in pairs:
            own = table[[x, y]].dropna().to_numpy(float)
            assert found[x, y][0] == len(own)
            if len(own) < 2 or "c" in (x, y):
                assert found[x, y][1] is None
            else:
                assert found[x, y][1] == pytest.approx(np.corrcoef(own[:, 0], own[:, 1])[0, 1], rel=1e-9)
    assert {(r.n, r.r) for r in pair_correlations(df.where(F.lit(False)), pairs).collect()} == {(0, None)}
