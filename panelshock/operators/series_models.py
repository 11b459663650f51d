"""Models that need a whole series at once, one series per group.

Spark gathers each series (a region's days, bounded by the calendar) as one Arrow table;
numpy then works on its columns. Only the short result of each series leaves the task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that are factored at a time.
BLOCK_ROWS = 1024
#: Columns count as dependent when the smallest singular value of the scaled terms is below this.
DEPENDENT = 1e-11


def map_series(df: DataFrame, key: str, values: Sequence[str], function: Callable[..., tuple], result: str, order: str = "day") -> DataFrame:
    """One row per series: the key and what ``function`` makes of its value columns, which
    come as float arrays in ``order``, with NaN for NULL. ``result`` names the columns."""
    kind = df.schema[key].dataType.simpleString()
    names = [field.strip().split(" ")[0] for field in result.split(",")]
    schema = pa.schema([(name, {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}[field.strip().split(" ")[1]]) for name, field in zip(names, result.split(","), strict=True)])

    def apply(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        found = function(*(np.array(table.column(name).to_pandas(), dtype=float) for name in values))
        row = pa.table({name: pa.array([value], schema.field(name).type) for name, value in zip(names, found, strict=True)})
        return row.add_column(0, key, table.column(key).slice(0, 1))

    columns = [F.col(name).cast("double").alias(name) for name in values]
    return df.select(key, order, *columns).groupBy(key).applyInArrow(apply, f"{key} {kind}, {result}")


# ---------------------------------------------------------------- lagged correlation


def lagged_correlations(x: np.ndarray, y: np.ndarray, max_lag: int) -> np.ndarray:
    """Pearson r of ``x[t]`` and ``y[t + k]`` for k = 0..max_lag over all rows. What lies
    beyond the end counts as 0, and an undefined r is 0."""
    later = np.lib.stride_tricks.sliding_window_view(np.append(y, np.zeros(max_lag)), max_lag + 1)
    varies = (np.ptp(later, axis=0) > 0) & (np.ptp(x) > 0)
    x, later = x - x.mean(), later - later.mean(axis=0)
    spread = np.sqrt((x @ x) * (later**2).sum(axis=0))
    return np.where(varies, np.divide(x @ later, spread, out=np.zeros(max_lag + 1), where=varies & (spread > 0)), 0.0)


# ---------------------------------------------------------------- nested linear models


def incomplete_beta(x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):  # the fraction converges fast below this point only
        return 1 - incomplete_beta(1 - x, b, a)
    fraction = 1.0
    for n in range(100 + 10 * math.isqrt(int(a + b)), 0, -1):
        m = n // 2
        part = -(a + m) * (a + b + m) if n % 2 else m * (b - m)
        fraction = 1 + part * x / ((a + n - 1) * (a + n)) / fraction
    front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(front) / (a * fraction)


def upper_tail_of_f(value: float, top: int, bottom: int) -> float:
    """Probability that an F-distributed variable exceeds ``value``."""
    return incomplete_beta(bottom / (bottom + top * value), bottom / 2, top / 2)


def triangular_factor(terms: np.ndarray) -> np.ndarray:
    """R of the QR decomposition of many rows, merged from those of bounded blocks."""
    factor = np.empty((0, terms.shape[1]))
    for start in range(0, len(terms), BLOCK_ROWS):
        factor = np.linalg.qr(np.vstack([factor, terms[start : start + BLOCK_ROWS]]), mode="r")
    return factor


def compare_nested(terms: np.ndarray, target: np.ndarray, extra: int) -> tuple[float | None, float | None]:
    """F statistic and p-value of the last ``extra`` terms in a least-squares fit, or None
    when there are too few rows, dependent terms or no error left.

    Both fits and their errors come from one triangular factor of the terms and the target:
    the target's entries below the shorter model's terms are what that model leaves over.
    """
    rows, count = terms.shape
    if rows <= count:
        return None, None
    factor = triangular_factor(np.column_stack([terms, target]))
    scale = np.sqrt((factor[:, :count] ** 2).sum(axis=0))
    if not scale.all() or np.linalg.svd(factor[:, :count] / scale, compute_uv=False)[-1] < DEPENDENT:
        return None, None
    left = factor[:, count] ** 2
    gained, error = left[count - extra : count].sum(), left[count]
    if error <= left.sum() * 1e-26:  # rounding alone
        return None, None
    value = (gained / extra) / (error / (rows - count))
    return value, upper_tail_of_f(value, extra, rows - count)
