"""Operators on daily panel series: calendar densification, gap filling, shocks.

A series is the set of rows sharing the key columns, ordered by ``day``.
Every operator here works inside ``Window.partitionBy(keys)``, so a whole
chain (densify, fill, previous price) costs one hash shuffle on the keys and
the partitioning is reused by the later windows. A window partition is one
series, whose size is bounded by its calendar span, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILL_NONE = "none"
FILL_FORWARD = "forward"
FILL_BOTH = "both"


def series_window(keys: Sequence[str], order: str = "day") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def densify(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    fill: str = FILL_NONE,
    day: str = "day",
    also: dict[str, str] | None = None,
) -> DataFrame:
    """Expands each series to every calendar day from its first to its last day.

    ``df`` holds at most one row per (keys, day); ``value`` may be NULL. A
    repeated (keys, day) fails the job. ``fill`` decides what the value of a
    day becomes:

    - ``none``: the day's own value, NULL for added days;
    - ``forward``: the latest non-NULL value on or before the day, NULL before
      the first known value;
    - ``both``: forward, then leading NULLs take the series' first known value.
      A series without any value stays NULL.

    ``also`` maps extra output column names to fill modes, so several fills
    come out of the same pass. Rows whose day is NULL add no days and lend no
    value, so callers need not filter them first (a filter on a parsed day would
    be pushed below the shuffle and parse the text twice).

    Instead of joining a generated calendar back to the data, each row spans
    the days up to the next row (``lead``) and is exploded, so the data is
    shuffled once, on the keys only.
    """
    keys = list(keys)
    w = series_window(keys, day)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    next_day = F.lead(day).over(w)
    repeated = F.raise_error(
        F.concat(
            F.lit("repeated series day: "),
            F.concat_ws("/", *[F.col(k).cast("string") for k in keys], F.col(day).cast("string")),
        )
    )
    last_day = F.when(next_day == F.col(day), repeated).otherwise(
        F.coalesce(F.date_sub(next_day, 1), F.col(day))
    )
    own = F.when(F.col(day).isNotNull(), F.col(value).cast("double"))
    forward = F.last(own, ignorenulls=True).over(upto)
    first_known = F.first(own, ignorenulls=True).over(whole)

    spans = df.select(
        *keys,
        F.col(day).alias("_from"),
        last_day.alias("_to"),
        own.alias("_own"),
        forward.alias("_forward"),
        first_known.alias("_first"),
    )

    def filled(mode: str) -> Column:
        if mode == FILL_NONE:
            return F.when(F.col(day) == F.col("_from"), F.col("_own"))
        if mode == FILL_FORWARD:
            return F.col("_forward")
        if mode == FILL_BOTH:
            return F.coalesce(F.col("_forward"), F.col("_first"))
        raise ValueError(f"unknown fill mode: {mode}")

    outputs = {value: fill, **(also or {})}
    exploded = spans.select(
        *keys, F.explode(F.sequence(F.col("_from"), F.col("_to"))).alias(day), "_from", "_own", "_forward", "_first"
    )
    return exploded.select(*keys, day, *[filled(mode).alias(name) for name, mode in outputs.items()])


def relative_change(df: DataFrame, keys: Sequence[str], value: str, out: str, day: str = "day") -> DataFrame:
    """Adds ``(v - previous) / previous`` per series, previous being the prior row.

    NULL on a series' first row, when either value is NULL, or when the
    previous value is 0 (whatever the ANSI setting).
    """
    prev = F.lag(value).over(series_window(keys, day))
    return df.withColumn(out, F.try_divide(F.col(value) - prev, prev))


def lead_pairs(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    max_lag: int,
    day: str = "day",
) -> DataFrame:
    """Pairs ``x`` of each row with ``y`` of the row ``k`` rows later, k = 0..max_lag.

    Returns ``keys, lag_days, x, y``; ``y`` is NULL beyond the series' last row.
    All leads share one window, and the rows are exploded after it, so the
    (max_lag + 1)-fold expansion never crosses a shuffle.
    """
    w = series_window(keys, day)
    value = F.col(y).cast("double")
    leads = [value.alias("_y0")] + [F.lead(value, k).over(w).alias(f"_y{k}") for k in range(1, max_lag + 1)]
    shifted = df.select(*keys, F.col(x).cast("double").alias("_x"), *leads)
    return shifted.select(
        *keys, "_x", F.posexplode(F.array(*[f"_y{k}" for k in range(max_lag + 1)])).alias("lag_days", "_y")
    ).select(*keys, "lag_days", F.col("_x").alias(x), F.col("_y").alias(y))
