"""Versions of cells over time: when each was current, and how each delivery looks beside what came before."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfill.functions.columns import timestamp_micros
from panelfill.sources.cells import assemble_panel, clustered, normalise_measures
from panelfill.spec import DEFAULT, TRAIN, PanelSpec


def version_spans(observed: DataFrame, spec: PanelSpec = DEFAULT, time_col: str = "loaded_at") -> DataFrame:
    """Every version of each cell with the time from ``valid_from`` until ``valid_to`` in which it was current.

    Exact repeats count once. Different rows of a cell with the same load time give no version, but end the one
    before. ``valid_to`` is NULL while nothing newer is known. ``changed`` tells whether any value but the source
    file differs from the cell's previous version, NULL on its first. An empty table gives no rows.
    """
    values = [c for c in observed.columns if c not in (spec.key, time_col)]
    row = F.struct(*values)
    # Dealt by cell once, the rows needn't be exchanged again for the windows, nor twice as wide.
    loads = (clustered(normalise_measures(observed, spec), spec.key).groupBy(spec.key, time_col)
             .agg(F.max(row).alias("_row"), F.min(row).alias("_other")))
    by_time = Window.partitionBy(spec.key).orderBy(time_col)
    body = F.struct(*[F.col(f"_row.{c}") for c in values if c != "source_file"])
    clear = F.col("_row").eqNullSafe(F.col("_other"))
    spans = loads.withColumns({
        "valid_to": F.lead(time_col).over(by_time),
        "_body": body,
        "_before": F.last(F.when(clear, body), ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, -1)),
    }).where(clear)
    ordered = [c for c in (*spec.attributes, *values) if c in values]
    return spans.select(
        spec.key, F.col(time_col).alias("valid_from"), "valid_to", *[F.col(f"_row.{c}").alias(c) for c in dict.fromkeys(ordered)],
        F.when(F.col("_before").isNotNull(), ~F.col("_before").eqNullSafe(F.col("_body"))).alias("changed"))


def panel_at(history: DataFrame, missing: DataFrame, moment: datetime, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The panel as it stood at ``moment``, from the spans of all versions and the cells to fill."""
    at = F.lit(moment).cast("timestamp_ntz")
    current = history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return assemble_panel(current.select(spec.key, *spec.attributes).withColumn(spec.split, F.lit(TRAIN)), missing, spec)


def screened_rows(observed: DataFrame, spec: PanelSpec = DEFAULT, time_col: str = "loaded_at") -> DataFrame:
    """Each distinct delivered row with its ``copies`` and flags that compare it with the panel just before its load.

    ``is_new``: its cell had no earlier row. ``is_restated``: the panel held the cell with another measure.
    ``is_conflicting``: another row of the cell has the same load time. ``is_judged``: its series held at least two
    known case counts of other cells; ``is_outlier``: it lies two or more sample deviations from their mean.

    Each version adds its cases to its series when it is loaded and takes them back when it is replaced, so one
    running total gives the moments of any past panel. They are exact for whole case counts.
    """
    cases, cost = spec.measures
    by_cell = Window.partitionBy(spec.key)
    earlier = (Window.unboundedPreceding, -1)
    values = [spec.region, spec.service, cases, cost]
    distinct = (clustered(normalise_measures(observed, spec), spec.key).groupBy(*observed.columns).agg(F.count(F.lit(1)).alias("copies"))
                .select(spec.key, "source_file", "copies", *values, timestamp_micros(time_col).alias("_time")))
    rows = distinct.withColumn("is_conflicting", F.count(F.lit(1)).over(Window.partitionBy(spec.key, "_time")) > 1)
    rows = rows.withColumns({
        "_past": F.last(F.struct("is_conflicting", *values)).over(by_cell.orderBy("_time").rangeBetween(*earlier)),
        "_until": F.last("_time").over(by_cell.orderBy(F.col("_time").desc()).rangeBetween(*earlier)),
    })
    held = F.col("_past").isNotNull() & ~F.col("_past.is_conflicting")
    rows = rows.withColumns({
        "is_new": F.col("_past").isNull(),
        "is_restated": F.coalesce(held, F.lit(False)) & ~(F.col(f"_past.{cases}").eqNullSafe(F.col(cases))
                                                         & F.col(f"_past.{cost}").eqNullSafe(F.col(cost))),
        "_own": F.when(held & (F.col(f"_past.{spec.region}") == F.col(spec.region))
                       & (F.col(f"_past.{spec.service}") == F.col(spec.service)), F.col(f"_past.{cases}")),
    })
    counts = ~F.col("is_conflicting") & F.col(cases).isNotNull()
    events = clustered(rows.withColumn("_event", F.explode(F.array_compact(F.array(
        F.struct(F.col("_time").alias("at"), F.when(counts, 1).otherwise(0).alias("sign")),
        F.when(counts & F.col("_until").isNotNull(), F.struct(F.col("_until").alias("at"), F.lit(-1).alias("sign"))))))), *spec.series)
    series = Window.partitionBy(*spec.series).orderBy("_event.at").rangeBetween(*earlier)

    def others(power: int) -> Column:
        term, own = (F.lit(1.0), F.col("_own").isNotNull().cast("double")) if power == 0 else (
            F.col(cases) ** power, F.coalesce(F.col("_own") ** power, F.lit(0.0)))
        change = F.when(F.col("_event.sign") == 0, 0.0).otherwise(F.col("_event.sign") * term)
        return F.coalesce(F.sum(change).over(series), F.lit(0.0)) - own

    judged = events.withColumns({"_n": others(0), "_sum": others(1), "_squares": others(2)}).where(F.col("_event.sign") >= 0)
    n, total = F.col("_n"), F.col("_sum")
    far = (n * F.col(cases) - total) ** 2 * (n - 1) >= 4 * n * (n * F.col("_squares") - total ** 2)
    is_judged = F.col(cases).isNotNull() & (n >= 2)
    return judged.select(spec.key, "source_file", "copies", "is_new", "is_restated", "is_conflicting",
                         is_judged.alias("is_judged"), F.coalesce(is_judged & far, F.lit(False)).alias("is_outlier"))
