"""Analytics layer: lag profiles, best lags, correlations and shock summaries.

Each table is one grouped plan: the lag sweep builds all leads over one window
per region and aggregates the exploded pairs by (region, lag), instead of one
Spark action per region and lag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelshock.config import ALLOWED_ITEMS, MAX_LAG
from panelshock.functions.stats import pairwise, pearson_or_zero, zero_filled
from panelshock.operators.ranking import best_per_group
from panelshock.operators.series import lead_pairs
from panelshock.session import computed_once


def _lag_correlations(
    df: DataFrame, keys: Sequence[str], x: str, y: str, max_lag: int, nulls: str = "zero"
) -> DataFrame:
    pairs = lead_pairs(df, keys, x, y, max_lag)
    if nulls == "zero":
        aggs = [pearson_or_zero(zero_filled(x), zero_filled(y)).alias("correlation")]
    elif nulls == "pairwise":
        px, py = pairwise(x, y)
        aggs = [pearson_or_zero(px, py).alias("correlation"), F.count(px).alias("pairs")]
    else:
        raise ValueError(f"unknown null handling: {nulls}")
    return pairs.groupBy(*keys, "lag_days").agg(*aggs)


def lag_profile(daily: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Pearson r of each region's shock_index at row t with its signal at row t + k,
    k = 0..max_lag rows, NULL counted as 0 and every row used; 0.0 when undefined.

    Rows that lie by region stay where they are. Stored ones should be dealt with
    ``session.by_region`` first, so that no task gets too many."""
    return _lag_correlations(daily, ["region"], "shock_index", "signal", max_lag).select(
        "region", "lag_days", "correlation"
    )


def lag_profile_pairwise(daily: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """As :func:`lag_profile`, but a pair is dropped when either side is NULL; adds the pair count."""
    return _lag_correlations(daily, ["region"], "shock_index", "signal", max_lag, nulls="pairwise").select(
        "region", "lag_days", "correlation", "pairs"
    )


def best_lag(profile: DataFrame) -> DataFrame:
    """Each region's lag with the highest signed correlation (rounded to 12 places
    for the comparison); ties go to the smallest lag."""
    return best_per_group(profile, ["region"]).select("region", "lag_days", "correlation")


def item_lag_profile(panel: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Per (region, item) series: r of the signed shock at row t with the signal at row t + k."""
    return _lag_correlations(panel, ["region", "item"], "shock", "signal", max_lag).select(
        "region", "item", "lag_days", "correlation"
    )


def item_best_lag(profile: DataFrame) -> DataFrame:
    """Each series' lag with the highest signed correlation (rounded to 12 places); ties
    go to the smallest lag."""
    return best_per_group(profile, ["region", "item"]).select("region", "item", "lag_days", "correlation")


def yearly_best_lag(daily: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Best lag per region and calendar year, the leads running within the year's rows."""
    yearly = daily.withColumn("year", F.year("day"))
    profile = _lag_correlations(yearly, ["region", "year"], "shock_index", "signal", max_lag)
    return best_per_group(profile, ["region", "year"]).select("region", "year", "lag_days", "correlation")


def pooled_lag_profile(daily: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Pairs are formed within each region as in :func:`lag_profile`, then pooled over
    all regions into one correlation per lag.

    The pooled r is merged from per-region partial moments by Spark's partial
    aggregation, so no region's pairs need to meet in one task.
    """
    pairs = lead_pairs(daily, ["region"], "shock_index", "signal", max_lag)
    x, y = zero_filled("shock_index"), zero_filled("signal")
    return (
        pairs.groupBy("lag_days")
        .agg(F.count(F.lit(1)).alias("pairs"), pearson_or_zero(x, y).alias("correlation"))
        .select("lag_days", "pairs", "correlation")
    )


def full_grid(values: DataFrame, items: Sequence[str], **absent: Column) -> DataFrame:
    """Every region of ``values`` with every item of it; a pair without a row gets the
    ``absent`` values.

    ``values`` is a small stored table of one row per region and item, since it is read
    three times. The items come from the bounded allowlist, trimmed to those present, so
    there is no cartesian join and nothing is collected to the driver.
    """
    every_item = F.explode(F.array(*[F.lit(i) for i in items])).alias("item")
    grid = values.select("region").distinct().select("region", every_item)
    return (
        grid.join(values.select("item").distinct(), "item", "left_semi")
        .join(values, ["region", "item"], "left")
        .select("region", "item", *[F.coalesce(name, value).alias(name) for name, value in absent.items()])
    )


def key_grid(panel: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Every region with every item, with the pair's panel row count (0 when absent)."""
    counts = panel.groupBy("region", "item").agg(F.count(F.lit(1)).alias("panel_rows"))
    return full_grid(computed_once(counts, "key-grid"), items, panel_rows=F.lit(0).cast("bigint"))


def same_day_correlation(panel: DataFrame) -> DataFrame:
    """r between each series' signed shock and the same-day signal, NULL counted as 0; 0.0
    when undefined."""
    return panel.groupBy("region", "item").agg(
        pearson_or_zero(zero_filled("shock"), zero_filled("signal")).alias("correlation")
    )


def item_correlation(panel: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """:func:`same_day_correlation` for the full grid of regions and items; 0.0 without rows."""
    return full_grid(computed_once(same_day_correlation(panel), "item-correlation"), items, correlation=F.lit(0.0))


def item_correlation_pairwise(panel: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """As :func:`item_correlation`, over rows where both shock and signal exist; adds the row count."""
    px, py = pairwise("shock", "signal")
    values = panel.groupBy("region", "item").agg(
        pearson_or_zero(px, py).alias("correlation"), F.count(px).alias("pairs")
    )
    stored = computed_once(values, "item-correlation-pairwise")
    return full_grid(stored, items, correlation=F.lit(0.0), pairs=F.lit(0).cast("bigint"))


def shock_threshold(daily: DataFrame) -> DataFrame:
    """One row: the mean shock_index over all region-days (not a mean of regional
    means) and the number of region-days it covers."""
    return daily.agg(
        F.avg("shock_index").alias("threshold"), F.count("shock_index").alias("region_days")
    )


def with_threshold(daily: DataFrame) -> tuple[DataFrame, Column]:
    """The daily table, and its global threshold as a scalar subquery evaluated inside the
    plan. The table is one row per region-day; it is stored once, since both read it."""
    daily = computed_once(daily, "region-daily")
    return daily, daily.agg(F.avg("shock_index")).scalar()


def shock_summary(daily: DataFrame) -> DataFrame:
    """Per region: mean and maximum shock_index and the count of days strictly above
    the global threshold."""
    daily, threshold = with_threshold(daily)
    return daily.groupBy("region").agg(
        F.avg("shock_index").alias("mean_abs_shock"),
        F.max("shock_index").alias("max_shock"),
        F.count_if(F.col("shock_index") > threshold).cast("bigint").alias("shock_days"),
    )
