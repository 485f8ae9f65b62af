"""Helpers shared by the corpus operators: tables, intermediate storage, spreading and prefix sums."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfill.sources.sinks import scratch_path

#: White space as the corpus jobs read it: space and the control characters from tab to return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and returns it read back.

    This cuts lineage: a lost executor costs a read, not a recomputation, and later steps see the
    same rows in the same files however often they run.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def groups_for(spark: SparkSession, rows: int, rows_per_group: int) -> int:
    """How many groups to deal ``rows`` into: bounded groups, and enough to use every partition."""
    return max(4 * shuffle_partitions(spark), math.ceil(rows / rows_per_group))


def same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> Column:
    """Join condition under which NULL equals NULL."""
    return reduce(Column.__and__, [left[c].eqNullSafe(right[c]) for c in columns])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def sum_before(df: DataFrame, group: Sequence[str], order_hash: str, ties: Sequence[str], value: str,
               name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before this one within its group.

    Rows are ordered by ``order_hash`` (a 64-bit hash), then ``ties``. Each group is cut into ranges
    of the hash, summed per range, and the ranges' totals are added up, so that a group holding most
    of all rows is spread over many tasks. The result doesn't depend on the number of ranges.
    """
    bits = max(4, math.ceil(math.log2(4 * shuffle_partitions(df.sparkSession))))
    part, first = free_name(df, "hash_range"), free_name(df, "range_start")
    ranged = df.withColumn(part, F.shiftright(F.col(order_hash), 64 - bits))
    inner = (Window.partitionBy(*group, part).orderBy(order_hash, *ties)
             .rowsBetween(Window.unboundedPreceding, -1))
    outer = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy(*group, part).agg(F.sum(value).alias(first))
              .withColumn(first, F.coalesce(F.sum(first).over(outer), F.lit(0)))
              .select(*[F.col(c).alias(f"{c}__start") for c in (*group, part)], first))
    within = ranged.withColumn(name, F.coalesce(F.sum(value).over(inner), F.lit(0)))
    match = reduce(Column.__and__, [within[c].eqNullSafe(starts[f"{c}__start"]) for c in (*group, part)])
    return (within.join(starts, match).withColumn(name, F.col(name) + F.col(first))
            .select(*df.columns, name))
