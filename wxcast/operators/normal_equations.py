"""Multi-feature least squares per group from summed normal equations.

For features x (with an intercept) the sums X'X and X'y are additive, so
Spark aggregates them with map-side combining; a group with a third of
all rows costs no more than any other.  The k x k systems (one small row
per group) are then solved with NumPy inside ``mapInPandas``.
"""
from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal_sums(df: DataFrame, keys: list[str], features: list[Column], target: Column) -> DataFrame:
    """Per group: n, the upper triangle of X'X and X'y (intercept is feature 0)."""
    xs = [F.lit(1.0)] + [f.cast("double") for f in features]
    k = len(xs)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx_{i}_{j}"))
        aggs.append(F.sum(xs[i] * target).alias(f"xy_{i}"))
    return df.groupBy(*keys).agg(*aggs)


def solve_normal(
    sums: DataFrame,
    keys: list[str],
    n_features: int,
    ridge: float = 1e-6,
    min_rows: int | None = None,
    least_norm: bool = False,
) -> DataFrame:
    """Coefficients ``coef`` (intercept first) per group; NULL when the group has too few rows.

    With ``least_norm`` there is no ridge: of all best fits the smallest coefficients are taken, which
    also settles features that depend on each other.
    """
    k = n_features + 1
    min_rows = k if min_rows is None else min_rows
    key_types = dict(sums.dtypes)
    schema = ", ".join([f"`{c}` {key_types[c]}" for c in keys] + ["n long", "coef array<double>"])

    def solved(batch, found, enough):
        coef = [c.tolist() if ok else None for c, ok in zip(found[:, :, 0], enough)]
        return batch[[*keys, "n"]].assign(coef=pd.Series(coef, index=batch.index, dtype=object))

    def solve(batches):
        for batch in batches:
            a, b = np.empty((len(batch), k, k)), np.empty((len(batch), k, 1))
            for i in range(k):
                for j in range(i, k):
                    a[:, i, j] = a[:, j, i] = batch[f"xx_{i}_{j}"]
                b[:, i, 0] = batch[f"xy_{i}"]
            enough = (batch["n"] >= min_rows).to_numpy()
            a[~enough] = np.eye(k)
            if least_norm:
                # Features are brought to one scale, so that the cut-off treats them alike.
                scale = np.sqrt(np.diagonal(a, axis1=1, axis2=2))[:, :, None]
                scale = np.where(scale > 0, scale, 1)
                inverse = np.linalg.pinv(a / scale / scale.transpose(0, 2, 1), rcond=1e-10, hermitian=True)
                yield solved(batch, inverse @ (b / scale) / scale, enough)
                continue
            # The intercept is not penalised.
            a += ridge * np.diag([0.0] + [1.0] * n_features)
            a[~enough] = np.eye(k)
            try:
                found = np.linalg.solve(a, b)
            except np.linalg.LinAlgError:
                found = np.linalg.pinv(a, hermitian=True) @ b
            yield solved(batch, found, enough)

    return sums.mapInPandas(solve, schema)


def predict(coef: Column, features: list[Column]) -> Column:
    """Intercept plus the dot product of the coefficients with the features."""
    expr = F.element_at(coef, 1)
    for i, f in enumerate(features):
        expr = expr + F.element_at(coef, i + 2) * f
    return expr
