"""Grouped ordinary least squares.

The data never leaves Spark: one grouped aggregate sums the cross products
``X'X``, ``X'y`` and ``y'y`` per group (partial sums merge before the
shuffle). Only the resulting fixed-size moments, one row per group, reach
Python, where a ``mapInPandas`` task solves each small system with numpy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"


def _xx(i: int, j: int) -> str:
    return f"_xx_{i}_{j}"


def moments(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str) -> DataFrame:
    """Per group: usable rows and the sums of ``X'X`` (upper triangle), ``X'y`` and ``y'y``,
    with an intercept column of ones. Rows with any NULL feature or label are dropped."""
    complete = F.col(label).isNotNull()
    for f in features:
        complete = complete & F.col(f).isNotNull()
    terms = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    aggs = [F.count(F.lit(1)).alias("_n"), F.sum(y * y).alias("_yy")]
    for i in range(len(terms)):
        aggs.append(F.sum(terms[i] * y).alias(f"_xy_{i}"))
        for j in range(i, len(terms)):
            aggs.append(F.sum(terms[i] * terms[j]).alias(_xx(i, j)))
    return df.where(complete).groupBy(*keys).agg(*aggs)


def solve(row: pd.Series, p: int) -> tuple[np.ndarray, float] | None:
    """Coefficients and residual sum of squares from one group's moments, or None when
    the group has fewer rows than terms or linearly dependent features."""
    n = int(row["_n"])
    if n < p:
        return None
    xtx = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = row[_xx(i, j)]
    xty = np.array([row[f"_xy_{i}"] for i in range(p)], dtype=float)
    scale = np.sqrt(np.diag(xtx))
    if np.any(scale == 0) or not np.all(np.isfinite(xtx)):
        return None
    corr = xtx / np.outer(scale, scale)
    if np.linalg.matrix_rank(corr, tol=1e-10) < p:
        return None
    beta = np.linalg.solve(xtx, xty)
    sse = float(row["_yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    return beta, max(sse, 0.0)


def fit_long(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, key_schema: str) -> DataFrame:
    """OLS per group as long rows: ``keys, term, coefficient, used_rows``.

    ``key_schema`` gives the keys' DDL, e.g. ``"region string"``. Groups with too
    few rows or dependent features give no rows.
    """
    names = [INTERCEPT] + list(features)
    p = len(names)
    keys = list(keys)

    def fit_batches(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                solved = solve(row, p)
                if solved is None:
                    continue
                beta, _ = solved
                for name, b in zip(names, beta):
                    out.append([*(row[k] for k in keys), name, float(b), int(row["_n"])])
            yield pd.DataFrame(out, columns=[*keys, "term", "coefficient", "used_rows"])

    schema = f"{key_schema}, term string, coefficient double, used_rows bigint"
    return moments(df, keys, features, label).mapInPandas(fit_batches, schema)


def fit_wide(df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str, key_schema: str) -> DataFrame:
    """OLS per group as one row: ``keys, b0 .. bp-1, used_rows, rmse`` (b0 is the intercept)."""
    p = len(features) + 1
    keys = list(keys)

    def fit_batches(batches):
        for pdf in batches:
            out = []
            for _, row in pdf.iterrows():
                solved = solve(row, p)
                if solved is None:
                    continue
                beta, sse = solved
                n = int(row["_n"])
                out.append([*(row[k] for k in keys), *map(float, beta), n, float(np.sqrt(sse / n))])
            yield pd.DataFrame(out, columns=[*keys, *[f"b{i}" for i in range(p)], "used_rows", "rmse"])

    fields = ", ".join(f"b{i} double" for i in range(p))
    schema = f"{key_schema}, {fields}, used_rows bigint, rmse double"
    return moments(df, keys, features, label).mapInPandas(fit_batches, schema)

