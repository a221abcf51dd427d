"""Regression error aggregates in SQL form.

R squared follows two conventions. ``r2`` is NULL when the target is
constant (there is no variance to explain). ``r2_split`` reports 1 for a
perfect fit and 0 otherwise on a constant target, the convention of the
per-split training report.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def error_aggs(y: str = "y", p: str = "p") -> list[Column]:
    """Partial-aggregatable sums from which every metric is finished."""
    e = F.col(y) - F.col(p)
    return [
        F.count(F.lit(1)).alias("n_lots"),
        F.sum(F.abs(e)).alias("_sae"),
        F.sum(e * e).alias("_sse"),
        F.var_pop(F.col(y)).alias("_vy"),
        F.min(F.col(y)).alias("_ymin"),
        F.max(F.col(y)).alias("_ymax"),
    ]


def finish(constant_target: str = "null") -> list[Column]:
    """mae, rmse, r2 from the sums of :func:`error_aggs`.

    The total sum of squares is n * var_pop(y); Spark merges the variance
    with a stable update, so rates near 1e-4 keep their precision.
    """
    n = F.col("n_lots")
    sst = F.col("_vy") * n
    constant = F.col("_ymin") == F.col("_ymax")
    if constant_target == "null":
        r2 = F.when(constant, F.lit(None).cast("double")).otherwise(1 - F.col("_sse") / sst)
    else:
        r2 = F.when(constant, F.when(F.col("_sse") == 0, 1.0).otherwise(0.0)).otherwise(
            1 - F.col("_sse") / sst
        )
    return [
        (F.col("_sae") / n).alias("mae"),
        F.sqrt(F.col("_sse") / n).alias("rmse"),
        r2.alias("r2"),
    ]
