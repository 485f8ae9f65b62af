"""Declared schemas and readers of the three input tables, plus the headed-CSV reader.

The observed table is a raw delivery feed: exact repeats, restatements with later ``loaded_at``
and provisional months re-delivered weekly. The missing table lists the cells to fill. Prior
prediction runs are read back for scoring and merging.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfill.spec import COUNT_COLUMNS

_CELL_FIELDS = [
    T.StructField("row_id", T.LongType()),
    T.StructField("period", T.DateType()),
    T.StructField("region", T.LongType()),
    T.StructField("service", T.IntegerType()),
    T.StructField("members", T.LongType()),
    *[T.StructField(c, T.IntegerType()) for c in COUNT_COLUMNS],
]

MISSING_SCHEMA = T.StructType(_CELL_FIELDS)

OBSERVED_SCHEMA = T.StructType([
    *_CELL_FIELDS,
    T.StructField("cases", T.DoubleType()),
    T.StructField("unit_cost", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("predict_case", T.DoubleType()),
    T.StructField("predict_unit_cost", T.DoubleType()),
])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Reads ``<base_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_observed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "observed_months")


def read_missing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "missing_months")


def read_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "prior_predictions")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads headed CSV files; empty fields, ``NA`` and ``NaN`` load as NULL.

    Columns are matched by header name in any order. One that the files lack is NULL, and a value
    that doesn't fit its type is an error.
    """
    raw = spark.read.option("header", True).option("mode", "FAILFAST").csv(path)

    def value(field: T.StructField) -> Column:
        if field.name not in raw.columns:
            return F.lit(None).cast(field.dataType)
        text = F.trim(F.col(field.name))
        return F.when(~text.isin("", "NA", "NaN"), text).cast(field.dataType)

    return raw.select(*[value(f).alias(f.name) for f in schema.fields])
