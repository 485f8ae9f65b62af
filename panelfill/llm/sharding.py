"""Reproducible shuffling and sharding by a keyed permutation of row numbers.

Rows are numbered from 0 in the order of a hash of their values. A Feistel network over a grid just
larger than the table permutes the numbers; a number sent outside the table is permuted again until it
falls inside (cycle walking). Shard and slot follow from the permuted number by division, so they can
be computed for any row number without looking at other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfill.llm.common import free_name, stored, sum_before

FEISTEL_ROUNDS = 4
#: Steps that stay outside have a chance below 1 in sqrt(rows) each. Up to 4,096 rows there are fewer
#: than 64 numbers outside, so the walk always ends in time; above, 64 misses have odds under 10**-100.
WALK_STEPS = 64


def _feistel(number: Column, seed: int, low: int, high: int) -> Column:
    """A permutation of 0 .. low*high-1: both digits are shifted in turn by a hash of the other."""
    start = F.struct((number % low).alias("a"), F.floor(number / low).cast("long").alias("b"))

    def turn(state: Column, key: Column) -> Column:
        first = F.pmod(state["a"] + F.pmod(F.xxhash64(state["b"], key), F.lit(low)), F.lit(low))
        second = F.transform(F.array(first), lambda a: F.struct(
            a.alias("a"), F.pmod(state["b"] + F.pmod(F.xxhash64(a, -key), F.lit(high)), F.lit(high)).alias("b")))
        return second[0]

    keys = F.array(*[F.lit(seed * 1_000 + r + 1).cast("long") for r in range(FEISTEL_ROUNDS)])
    return F.aggregate(keys, start, turn, lambda s: s["b"] * low + s["a"])


def permuted(number: Column, rows: int, seed: int) -> Column:
    """The place of row ``number`` in a keyed shuffle of ``rows`` rows: a bijection of 0 .. rows-1."""
    low = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    high = max(1, math.ceil(rows / low))
    steps = F.sequence(F.lit(1), F.lit(WALK_STEPS))
    walked = F.aggregate(steps, _feistel(number, seed, low, high),
                         lambda at, _: F.when(at < rows, at).otherwise(_feistel(at, seed, low, high)))
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("the walk left the table")).cast("long"))


def shard_rows(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in its shard) to every row.

    Shard sizes differ by one row at most. The result depends on the rows' values, the seed and the
    number of shards only, not on files or partitions. Equal rows share one entry until they are
    numbered, so a row repeated any number of times gathers nowhere. NULLs in any column are values
    like others; an empty table gives an empty result. ``df`` may not hold map columns.
    """
    order, copies = free_name(df, "row_hash"), free_name(df, "copies")
    first, number, place = free_name(df, "first_number"), free_name(df, "row_number"), free_name(df, "place")
    distinct = stored(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(copies))
                      .withColumn(order, F.xxhash64(*df.columns, F.lit(seed))), "distinct-rows")
    rows = distinct.agg(F.sum(copies)).first()[0] or 0
    numbered = (sum_before(distinct, [], order, df.columns, copies, first)
                .withColumn(number, F.explode(F.sequence(F.col(first), F.col(first) + F.col(copies) - 1))))
    return (numbered.withColumn(place, permuted(F.col(number), rows, seed))
            .select(*df.columns, (F.col(place) % shards).cast("int").alias("shard"),
                    F.floor(F.col(place) / shards).cast("long").alias("slot")))
