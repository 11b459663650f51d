"""Aggregate expressions for correlations.

Spark's ``corr`` returns NaN for a constant input, or fails under ANSI mode.
The jobs here want an undefined correlation to read 0.0, so they build
Pearson's r from ``covar_pop`` and ``stddev_pop``, which Spark computes with
mergeable central moments (stable partial aggregation, no catastrophic
cancellation of raw sums), and divide with ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelshock.functions.columns import as_column


def pearson(x, y) -> Column:
    """Population Pearson r of two columns over the group, NULL when undefined.

    The aggregates skip NULLs one column at a time; to use complete pairs only,
    null both sides first with :func:`pairwise`.
    """
    x, y = as_column(x), as_column(y)
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def pearson_or_zero(x, y) -> Column:
    """Pearson r, 0.0 when undefined (fewer than two rows, or either side constant)."""
    return F.coalesce(pearson(x, y), F.lit(0.0))


def zero_filled(c) -> Column:
    """Counts a NULL as 0."""
    return F.coalesce(as_column(c).cast("double"), F.lit(0.0))


def pairwise(x, y) -> tuple[Column, Column]:
    """Nulls both sides when either is NULL, so aggregates see complete pairs only."""
    x, y = as_column(x), as_column(y)
    both = x.isNotNull() & y.isNotNull()
    return F.when(both, x.cast("double")), F.when(both, y.cast("double"))
