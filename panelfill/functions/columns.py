"""Scalar column expressions: keys, calendar, month distances, errors and seeded noise.

All of these are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, pass through."""
    x = col(c)
    return F.when(~F.isnan(x), x)


def series_key(region: str | Column, service: str | Column, sep: str = "-") -> Column:
    """Composite series identifier such as ``'1201-30'``: plain decimal integers joined by ``sep``."""
    return F.concat_ws(sep, col(region).cast("string"), col(service).cast("string"))


def signature(columns: Iterable[str], sep: str = "|", null_text: str = "NA") -> Column:
    """The columns as decimal text joined by ``sep``, a NULL written as ``null_text``.

    An empty separator reproduces plain concatenation, where (1, 11) and (11, 1) collide.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit(null_text)) for c in columns])


def row_digest(columns: Iterable[str]) -> Column:
    """Hashes that tell rows apart by the values of the columns; NULL is a value of its own.

    Two hashes of the values with different seeds. They skip NULLs, so a third tells which columns hold one.
    """
    values = [F.col(c) for c in columns]
    gaps = F.concat(*[F.when(v.isNull(), "1").otherwise("0") for v in values])
    return F.struct(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b"), F.xxhash64(gaps).alias("gaps"))


def month_index(period: str | Column) -> Column:
    """Months since year 0 of a date; differences of it are calendar month distances."""
    p = col(period)
    return F.year(p) * 12 + F.month(p)


def month_distance(later: str | Column, earlier: str | Column) -> Column:
    """Signed calendar months from ``earlier`` to ``later`` (first-of-month dates)."""
    return (month_index(later) - month_index(earlier)).cast("int")


def timestamp_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Built from its calendar fields, so the session time zone (and its daylight-saving jumps)
    never enters: the value is strictly increasing in the timestamp.
    """
    t = col(ts)
    day_micros = ((F.hour(t) * 60 + F.minute(t)) * 60).cast("long") * 1_000_000
    second_micros = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("long")
    return F.unix_date(F.to_date(t)).cast("long") * 86_400_000_000 + day_micros + second_micros


def row_total(columns: Iterable[str], skip_nulls: bool = True) -> Column:
    """Sum of the columns; with ``skip_nulls`` a NULL counts as 0, otherwise it makes the sum NULL.

    With ``skip_nulls`` a row whose columns are all NULL sums to 0, as a row-wise pandas sum does.
    """
    cols = [F.coalesce(F.col(c), F.lit(0)) if skip_nulls else F.col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def clip_lower(c: str | Column, lower: float) -> Column:
    """Floors a value at ``lower``; NULL stays NULL (``greatest`` would turn NULL into the floor)."""
    x = col(c)
    return F.when(x < lower, F.lit(float(lower))).otherwise(x)


def percentage_error(actual: str | Column, predict: str | Column) -> Column:
    """|actual - predict| / |actual|; NULL when either is NULL or the actual is 0."""
    a, p = col(actual), col(predict)
    return F.abs(F.try_divide(a - p, a))


def mean_of_pair(left: str | Column, right: str | Column) -> Column:
    """Mean of two values, or the known one when only one is known."""
    a, b = col(left), col(right)
    return (F.coalesce(a, b) + F.coalesce(b, a)) / 2


def seeded_uniform(seed: int, *keys: str | Column, salt: str = "") -> Column:
    """A uniform number on [0, 1) that depends only on the seed, the salt and the key values.

    It is a hash of its inputs, so it does not depend on partitioning or row order.
    """
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *[col(k) for k in keys])
    return (F.shiftrightunsigned(h, 11)).cast("double") / float(1 << 53)
