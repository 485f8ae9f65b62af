"""Two-sigma outlier flags against each series' own mean and sample deviation.

Bounds are inclusive, so every row of a constant series is both a low and a high outlier; a
series with fewer than two known values has no deviation and its flags are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfill.spec import DEFAULT, PanelSpec


def with_sigma_flags(df: DataFrame, x: str, spec: PanelSpec = DEFAULT, k: float = 2.0,
                     prefix: str | None = None) -> DataFrame:
    """Adds ``<x>_mean``, ``<x>_sd``, ``<x>_lower``, ``<x>_upper`` and ``<x>_outlier``."""
    p = prefix or x
    w = spec.whole_series()
    m = F.avg(F.col(x).cast("double")).over(w)
    s = F.stddev_samp(F.col(x).cast("double")).over(w)
    step = df.withColumns({f"{p}_mean": m, f"{p}_sd": s})
    value = F.col(x).cast("double")
    known = value.isNotNull() & F.col(f"{p}_mean").isNotNull() & F.col(f"{p}_sd").isNotNull()
    lower = F.when(known, value <= F.col(f"{p}_mean") - k * F.col(f"{p}_sd"))
    upper = F.when(known, value >= F.col(f"{p}_mean") + k * F.col(f"{p}_sd"))
    return step.withColumns({f"{p}_lower": lower, f"{p}_upper": upper}) \
        .withColumn(f"{p}_outlier", F.col(f"{p}_lower") | F.col(f"{p}_upper"))
