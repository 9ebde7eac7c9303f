"""Per-cell least-squares fits expressed as aggregations.

A one-feature least-squares fit needs only moments, which Spark combines
map-side, so fitting millions of cells is one shuffle of partial sums.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ols_moments(x: Column, y: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(y, x).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.avg(x).alias("_mx"),
        F.avg(y).alias("_my"),
        F.min(x).alias("_xmin"),
        F.max(x).alias("_xmax"),
    ]


def solve_ols(df: DataFrame, min_rows: int = 2, identity: bool = True) -> DataFrame:
    """Turn moment columns into slope ``w`` and intercept ``b``.

    A cell with fewer than ``min_rows`` rows or a constant input is
    untrained: ``w = 1, b = 0`` (the forecast itself) when ``identity``,
    else NULL.
    """
    trained = (F.col("n") >= min_rows) & (F.col("_xmin") < F.col("_xmax"))
    w = F.col("_cxy") / F.col("_vx")
    b = F.col("_my") - w * F.col("_mx")
    w_out = F.when(trained, w).otherwise(F.lit(1.0) if identity else F.lit(None).cast("double"))
    b_out = F.when(trained, b).otherwise(F.lit(0.0) if identity else F.lit(None).cast("double"))
    return (
        df.withColumn("trained", trained)
        .withColumn("w", w_out)
        .withColumn("b", b_out)
        .drop("_cxy", "_vx", "_mx", "_my", "_xmin", "_xmax")
    )


def fit_cells(df: DataFrame, keys: list, x: str, y: str, min_rows: int = 2) -> DataFrame:
    """Least-squares ``y = w x + b`` per cell of ``keys``."""
    return solve_ols(df.groupBy(*keys).agg(*ols_moments(F.col(x), F.col(y))), min_rows)
