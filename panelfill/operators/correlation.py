"""Pearson correlations over pairwise-complete rows, in one pass over the data.

Each task sums up its rows for all pairs at once: complete rows, means, squares and products around these means.
Such summaries can be merged, so no row is multiplied and only one summary for each task and pair is shuffled.
A pair with fewer than two complete rows, or a constant column among them, has a NULL coefficient.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(x: Column, y: Column) -> tuple[Column, Column]:
    """Aggregates ``(n, r)``: complete pairs and their Pearson coefficient, NULL when undefined."""
    n = F.regr_count(y, x)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return n, F.when(n >= 2, r)


SUMMARY = ("n", "mean_x", "mean_y", "xx", "yy", "xy", "low_x", "high_x", "low_y", "high_y")


def _summary(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Summary of each pair of columns, NaN standing for an unknown value; one row for each of ``SUMMARY``."""
    both = ~(np.isnan(x) | np.isnan(y))
    n = both.sum(axis=0)
    sides = []
    for values in (x, y):
        mean = np.where(both, values, 0).sum(axis=0) / np.maximum(n, 1)
        sides.append((mean, np.where(both, values - mean, 0), np.where(both, values, np.inf).min(axis=0), np.where(both, values, -np.inf).max(axis=0)))
    (mx, dx, low_x, high_x), (my, dy, low_y, high_y) = sides
    return np.stack([n, mx, my, (dx * dx).sum(axis=0), (dy * dy).sum(axis=0), (dx * dy).sum(axis=0), low_x, high_x, low_y, high_y])


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    n = np.maximum(a[0] + b[0], 1)
    dx, dy, both = b[1] - a[1], b[2] - a[2], a[0] * b[0] / n
    return np.stack([a[0] + b[0], a[1] + dx * b[0] / n, a[2] + dy * b[0] / n, a[3] + b[3] + dx * dx * both, a[4] + b[4] + dy * dy * both,
                     a[5] + b[5] + dx * dy * both, np.minimum(a[6], b[6]), np.maximum(a[7], b[7]), np.minimum(a[8], b[8]), np.maximum(a[9], b[9])])


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """``(x, y, n, r)`` for each listed pair of columns; a pair without rows has n = 0."""
    columns = list(dict.fromkeys(c for pair in pairs for c in pair))
    left, right = (np.array([columns.index(pair[i]) for pair in pairs], int) for i in (0, 1))

    def summaries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            table = batch.to_numpy(np.float64, na_value=np.nan)
            own = _summary(table[:, left], table[:, right])
            total = own if total is None else _merged(total, own)
        if total is not None:
            yield pd.DataFrame(total.T, columns=SUMMARY).assign(pair=np.arange(len(pairs)))

    found = (df.select(*[F.col(c).cast("double").alias(c) for c in columns])
             .mapInPandas(summaries, ", ".join(f"{c} double" for c in SUMMARY) + ", pair int").where("n > 0"))
    own = Window.partitionBy("pair")
    away = {side: F.col(f"mean_{side}") - F.sum(F.col("n") * F.col(f"mean_{side}")).over(own) / F.sum("n").over(own) for side in "xy"}
    moments = found.withColumns({f"away_{side}": a for side, a in away.items()}).groupBy("pair").agg(
        F.sum("n").cast("long").alias("n"), *[F.sum(F.col(a + b) + F.col("n") * F.col(f"away_{a}") * F.col(f"away_{b}")).alias(a + b) for a, b in ("xx", "yy", "xy")],
        *[(F.max(f"high_{side}") > F.min(f"low_{side}")).alias(f"varies_{side}") for side in "xy"])
    r = F.when((F.col("n") >= 2) & F.col("varies_x") & F.col("varies_y"), F.try_divide("xy", F.sqrt(F.col("xx") * F.col("yy"))))
    names = df.sparkSession.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, x string, y string")
    return names.join(moments, "pair", "left").select("x", "y", F.coalesce("n", F.lit(0).cast("long")).alias("n"), r.alias("r"))


def ordered_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for a in columns for b in columns if a != b]


def unordered_pairs(columns: Sequence[str]) -> list[tuple[str, str]]:
    """Pairs ``(a, b)`` with ``a`` before ``b`` in the given order."""
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def touching(pairs: Iterable[tuple[str, str]], focus: Sequence[str]) -> list[tuple[str, str]]:
    """The pairs with at least one column among ``focus``."""
    keep = set(focus)
    return [(a, b) for a, b in pairs if a in keep or b in keep]


def focus_correlations(df: DataFrame, terms: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """One row per term: its correlation ``r_<target>`` with each target column."""
    found = pair_correlations(df, [(term, target) for term in terms for target in targets])
    return found.groupBy(F.col("x").alias("term")).agg(*[F.max(F.when(F.col("y") == t, F.col("r"))).alias(f"r_{t}") for t in targets])


def rank_correlations(found: DataFrame, targets: Sequence[str]) -> DataFrame:
    """``target, term, rank, r`` from one row per term with ``r_<target>``: strongest first, NULL last.

    The sign doesn't count; ties go by term. There are as many rows as terms and targets.
    """
    long = found.select("term", F.inline(F.array(*[F.struct(F.lit(t).alias("target"), F.col(f"r_{t}").alias("r")) for t in targets])))
    strongest = Window.partitionBy("target").orderBy(F.abs("r").desc_nulls_last(), "term")
    return long.select("target", "term", F.row_number().over(strongest).cast("int").alias("rank"), "r")
