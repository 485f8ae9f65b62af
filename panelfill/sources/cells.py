"""From raw deliveries to one panel of Train and Test cells.

* ``latest_versions``: per row_id, the rows delivered at its latest ``loaded_at``. One aggregation
  keyed by row_id keeps one row among those and the largest and smallest digest, so a row_id
  whose latest delivery holds two different rows is detected without a second pass, and only the
  columns asked for are exchanged. Rows are dealt by row_id first: each then travels with one digest, and the memory of a task
  doesn't grow with the table.
* ``current_cells``: the latest version of each row_id whose latest delivery is unambiguous.
* ``test_cells``: distinct rows of the missing table whose cell no Train row has.
* ``assemble_panel``: Train and Test stacked, tagged by split and clustered by region. A region
  holds at most one row per month and service, so every per-series or per-region-month window
  afterwards runs on that clustering without another shuffle and without skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfill.functions.columns import nan_to_null, row_digest, timestamp_micros
from panelfill.spec import DEFAULT, TEST, TRAIN, PanelSpec, whole


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """The rows dealt by the columns into as many partitions as the session's exchanges have.

    Without a number, adaptive execution merges partitions by their compressed size, down to one for each core. The
    sorts behind windows hold a partition unpacked in memory, so that a task's memory would grow with the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


def normalise_measures(df: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """NaN measures become NULL, so that NaN and NULL mean the same everywhere."""
    present = [m for m in spec.measures if m in df.columns]
    return df.withColumns({m: nan_to_null(m) for m in present}) if present else df


def latest_versions(observed: DataFrame, spec: PanelSpec = DEFAULT, time_col: str = "loaded_at",
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per row_id: ``latest`` (struct of a row at the latest load time), ``conflict``.

    ``conflict`` is true when the latest load time holds two or more different rows (exact
    repeats count once). Values are NaN-normalised before comparing. ``columns`` limits what
    ``latest`` holds, not what makes rows different, as all other values are compared by digest.
    """
    obs = normalise_measures(observed, spec)
    values = [c for c in obs.columns if c not in (spec.key, time_col)]
    row = F.struct(*[F.col(c) for c in (values if columns is None else columns)])
    hi = F.max(F.struct(F.col(time_col).alias("t"), F.col("_digest").alias("d"), row.alias("v")))
    lo = F.min(F.struct((-timestamp_micros(time_col)).alias("t"), F.col("_digest").alias("d")))
    needed = dict.fromkeys([spec.key, time_col, *(values if columns is None else columns)])
    dealt = clustered(obs.withColumn("_digest", row_digest(values)).select(*needed, "_digest"), spec.key)
    agg = dealt.groupBy(spec.key).agg(hi.alias("hi"), lo.alias("lo"))
    return agg.select(
        spec.key,
        F.col("hi.t").alias(time_col),
        F.col("hi.v").alias("latest"),
        (F.col("hi.d") != F.col("lo.d")).alias("conflict"),
    )


def current_cells(observed: DataFrame, spec: PanelSpec = DEFAULT, time_col: str = "loaded_at",
                  columns: Sequence[str] | None = None) -> DataFrame:
    """The latest version of every row_id whose latest delivery is unambiguous, NaN as NULL.

    With ``columns``, it has only these besides the key.
    """
    fields = [c for c in (observed.columns if columns is None else columns) if c not in (spec.key, time_col)]
    versions = latest_versions(observed, spec, time_col, fields).where(~F.col("conflict"))
    out = versions.select(spec.key, *[F.col(f"latest.{c}").alias(c) for c in fields], time_col)
    return out.select(*observed.columns) if columns is None else out.select(spec.key, *columns)


def train_rows(observed: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Current cells as panel rows: key, attributes and measures, split 'Train'."""
    return current_cells(observed, spec, columns=spec.attributes).withColumn(spec.split, F.lit(TRAIN))


def distinct_missing(missing: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """One row per row_id of the missing table (its repeated rows are exact copies)."""
    return clustered(missing, spec.key).dropDuplicates([spec.key])


def assemble_panel(train: DataFrame, missing: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Stacks Train rows and the Test cells no Train row holds, clustered by region.

    ``train`` carries the split column; ``missing`` is the raw missing table. The Test filter is a
    window over (region, service, period), which the region clustering already satisfies, so the
    stacking costs one shuffle of both inputs and nothing later re-shuffles the panel. It sorts by
    key as well, so that windows along the series find their rows in order.
    """
    test = distinct_missing(missing, spec).select(
        spec.key,
        *[F.col(c) if c not in spec.measures else F.lit(None).cast("double").alias(c)
          for c in spec.attributes],
    ).withColumn(spec.split, F.lit(TEST))
    stacked = clustered(train.unionByName(test), spec.region)
    is_train = (F.col(spec.split) == TRAIN).cast("int")
    has_train = F.max(is_train).over(whole(Window.partitionBy(*spec.cell).orderBy(spec.key)))
    return (stacked.withColumn("_has_train", has_train)
            .where((F.col(spec.split) == TRAIN) | (F.col("_has_train") == 0))
            .drop("_has_train"))


def build_panel(observed: DataFrame, missing: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """The panel from the raw tables: current Train cells plus the Test cells they leave open."""
    return assemble_panel(train_rows(observed, spec), missing, spec)


def test_cells(observed: DataFrame, missing: DataFrame, spec: PanelSpec = DEFAULT) -> DataFrame:
    """Distinct missing rows whose cell no current Train row holds."""
    panel = build_panel(observed, missing, spec)
    return panel.where(F.col(spec.split) == TEST)
