"""Reports built on the gold and analytics tables: rankings, roll-ups,
volatility, co-movement, quantiles and the dashboard feed."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelshock.config import ALLOWED_ITEMS, MAX_LAG, TOP_N
from panelshock.functions.stats import pairwise, pearson_or_zero
from panelshock.operators.ranking import top_n
from panelshock.operators.series import lead_pairs, series_window
from panelshock.plans.analytics import with_threshold

# ---------------------------------------------------------------- ranked lists


def top_correlations(correlations: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n region-item pairs with the highest signed same-day correlation."""
    order = [F.col("correlation").desc(), F.col("region").asc(), F.col("item").asc()]
    return top_n(correlations, order, n, ["region", "item", "correlation"])


def top_shock_regions(summary: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n regions with the highest mean shock index (NULL last)."""
    order = [F.col("mean_abs_shock").desc_nulls_last(), F.col("region").asc()]
    return top_n(summary, order, n, ["region", "mean_abs_shock", "max_shock", "shock_days"])


def preview_rows(daily: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first n rows of the region daily series in (region, day) order."""
    order = [F.col("region").asc(), F.col("day").asc()]
    return top_n(daily, order, n, ["day", "region", "shock_index", "signal"])


def top_shock_days(daily: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n region-days with the highest shock index."""
    order = [F.col("shock_index").desc(), F.col("region").asc(), F.col("day").asc()]
    return top_n(daily.where(F.col("shock_index").isNotNull()), order, n, ["region", "day", "shock_index", "signal"])


def largest_price_moves(panel: DataFrame, n: int = TOP_N) -> DataFrame:
    """The n largest single-day relative price changes, up or down."""
    order = [F.abs("shock").desc(), F.col("region").asc(), F.col("item").asc(), F.col("day").asc()]
    return top_n(panel.where(F.col("shock").isNotNull()), order, n, ["region", "item", "day", "price", "shock"])


def region_series(daily: DataFrame, region: str | Column | None = None) -> DataFrame:
    """One region's daily shock index and signal, for a single-region chart.

    ``region`` is compared exactly; when omitted, the first region in binary
    order is shown, chosen inside the plan by a scalar subquery.
    """
    if region is None:
        region = daily.agg(F.min("region")).scalar()
    elif isinstance(region, str):
        region = F.lit(region)
    return daily.where(F.col("region") == region).select("day", "shock_index", "signal")


# ---------------------------------------------------------------- roll-ups


def yearly_shock_summary(daily: DataFrame) -> DataFrame:
    """Per region and calendar year: days, mean and maximum shock index, and days above
    the one global threshold computed over all years."""
    daily, threshold = with_threshold(daily)
    return daily.groupBy("region", F.year("day").alias("year")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("shock_index").alias("mean_abs_shock"),
        F.max("shock_index").alias("max_shock"),
        F.count_if(F.col("shock_index") > threshold).alias("shock_days"),
    )


def monthly_panel(daily: DataFrame) -> DataFrame:
    """Per region and month: days, mean shock index, shock days above the global
    threshold, mean signal and days with a signal."""
    daily, threshold = with_threshold(daily)
    return daily.groupBy("region", F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("shock_index").alias("mean_shock_index"),
        F.count_if(F.col("shock_index") > threshold).alias("shock_days"),
        F.avg("signal").alias("mean_signal"),
        F.count("signal").alias("signal_days"),
    )


def monthly_correlation(monthly: DataFrame) -> DataFrame:
    """Per region: r between monthly mean shock index and monthly mean signal, over
    months where both exist."""
    x, y = pairwise("mean_shock_index", "mean_signal")
    return monthly.groupBy("region").agg(F.count(x).alias("months"), pearson_or_zero(x, y).alias("correlation"))


def item_shock_summary(panel: DataFrame) -> DataFrame:
    """Per series: mean and largest absolute shock, and rising, falling and flat days."""
    shock = F.col("shock")
    return panel.groupBy("region", "item").agg(
        F.avg(F.abs(shock)).alias("mean_abs_shock"),
        F.max(F.abs(shock)).alias("max_abs_shock"),
        F.count_if(shock > 0).alias("up_days"),
        F.count_if(shock < 0).alias("down_days"),
        F.count_if(shock == 0).alias("flat_days"),
    )


def shock_contribution(panel: DataFrame) -> DataFrame:
    """Each item's share of its region's total absolute price change.

    The per-series totals are aggregated first; the regional sum is a window over
    that small result, so only one row per series reaches it.
    """
    totals = panel.groupBy("region", "item").agg(
        F.coalesce(F.sum(F.abs("shock")), F.lit(0.0)).alias("abs_total")
    )
    region_total = F.sum("abs_total").over(Window.partitionBy("region"))
    return totals.select("region", "item", "abs_total", F.try_divide(F.col("abs_total"), region_total).alias("share"))


# ---------------------------------------------------------------- volatility and co-movement


def rolling_volatility(panel: DataFrame, window: int = 30) -> DataFrame:
    """Sample standard deviation of each series' non-NULL shocks over the row and the
    ``window - 1`` rows before it; NULL with fewer than two shocks."""
    frame = series_window(["region", "item"]).rowsBetween(-(window - 1), Window.currentRow)
    vol = F.when(F.count("shock").over(frame) >= 2, F.stddev_samp("shock").over(frame))
    return panel.select("day", "region", "item", vol.alias("volatility"))


def region_volatility(daily: DataFrame) -> DataFrame:
    """Per region: days with a shock index, its sample standard deviation, and the share
    of those days on which any price moved."""
    si = F.col("shock_index")
    days = F.count(si)
    return daily.groupBy("region").agg(
        days.alias("days"),
        F.when(days >= 2, F.stddev_samp(si)).alias("stddev_shock"),
        F.when(days > 0, F.count_if(si > 0) / days).alias("moving_share"),
    )


def national_price_index(prices: DataFrame) -> DataFrame:
    """Per item and day across regions: priced regions, mean, min and max price, and the
    population standard deviation relative to the mean."""
    price = F.col("price")
    mean = F.avg(price)
    return prices.groupBy("item", "day").agg(
        F.count(price).alias("regions"),
        mean.alias("mean_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.try_divide(F.stddev_pop(price), mean).alias("dispersion"),
    )


def region_comovement(daily: DataFrame) -> DataFrame:
    """Per region: r between its shock index and the all-region mean shock index of the
    same day (itself included), over days where both exist."""
    all_regions = daily.groupBy("day").agg(F.avg("shock_index").alias("_all"))
    with_index = daily.select("region", "day", "shock_index").join(all_regions, "day")
    x, y = pairwise("shock_index", "_all")
    return with_index.groupBy("region").agg(F.count(x).alias("days"), pearson_or_zero(x, y).alias("correlation"))


def item_pair_correlation(panel: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Per region and unordered pair of items present in it: days on which both have a
    shock, and the r of their shocks over those days.

    Shocks are spread to one column per item (the item universe is the bounded
    allowlist), so each region-day is one row that gives all pairs at once, without
    joining rows to rows. The pairs are merged per task before they are shuffled.
    """
    items = sorted(items)
    wide = panel.groupBy("region", "day").agg(
        *[F.max(F.when(F.col("item") == item, F.col("shock"))).alias(f"shock{i}") for i, item in enumerate(items)],
        *[F.count_if(F.col("item") == item).alias(f"rows{i}") for i, item in enumerate(items)],
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(items[a]).alias("item_a"),
                F.lit(items[b]).alias("item_b"),
                F.col(f"shock{a}").alias("x"),
                F.col(f"shock{b}").alias("y"),
                F.col(f"rows{a}").alias("rows_a"),
                F.col(f"rows{b}").alias("rows_b"),
            )
            for a, b in combinations(range(len(items)), 2)
        ]
    )
    x, y = pairwise("x", "y")
    return (
        wide.select("region", F.inline(pairs))
        .groupBy("region", "item_a", "item_b")
        .agg(
            F.count(x).alias("days"),
            pearson_or_zero(x, y).alias("correlation"),
            F.max("rows_a").alias("rows_a"),
            F.max("rows_b").alias("rows_b"),
        )
        .where((F.col("rows_a") > 0) & (F.col("rows_b") > 0))
        .select("region", "item_a", "item_b", "days", "correlation")
    )


# ---------------------------------------------------------------- quantiles


def approx_shock_quantiles(daily: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each region's shock index.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial sketches
    are built before the shuffle; its rank error is at most n / accuracy.
    """
    q = F.percentile_approx("shock_index", [0.5, 0.9, 0.99], accuracy)
    return (
        daily.where(F.col("shock_index").isNotNull())
        .groupBy("region")
        .agg(F.count("shock_index").alias("days"), q.alias("_q"))
        .select("region", "days", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q90"), F.col("_q")[2].alias("q99"))
    )


def approx_item_price_quantiles(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate monthly quartiles of each item's price over all regions and days
    (filled days included)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy("item", F.trunc("day", "month").alias("month"))
        .agg(F.count("price").alias("row_count"), q.alias("_q"))
        .select("item", "month", "row_count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


# ---------------------------------------------------------------- event study


def shock_event_response(daily: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Average signal k rows after each shock day (shock index above the global
    threshold), beside the region's mean signal, for k = 0..max_lag."""
    daily, threshold = with_threshold(daily)
    pairs = lead_pairs(daily, ["region"], "shock_index", "signal", max_lag)
    after = (
        pairs.where(F.col("shock_index") > threshold)
        .groupBy("region", "lag_days")
        .agg(F.count("signal").alias("events"), F.avg("signal").alias("mean_after"))
    )
    baseline = daily.groupBy("region").agg(F.avg("signal").alias("baseline"))
    return after.join(baseline, "region").select(
        "region",
        "lag_days",
        "events",
        "mean_after",
        "baseline",
        (F.col("mean_after") - F.col("baseline")).alias("uplift"),
    )


# ---------------------------------------------------------------- dashboard


def dashboard_feeds(best: DataFrame, correlations: DataFrame, summary: DataFrame) -> DataFrame:
    """The data behind the four dashboard charts, as one long table.

    chart is 'correlation_by_region' and 'lag_by_region' (from the best lags),
    'correlation_by_item' (same-day correlation per region and item) or
    'shock_intensity' (mean shock index per region); value is the plotted number.
    """
    by_region = best.select(
        F.lit("correlation_by_region").alias("chart"), "region", F.lit(None).cast("string").alias("item"),
        "lag_days", F.col("correlation").alias("value"),
    )
    lag = best.select(
        F.lit("lag_by_region").alias("chart"), "region", F.lit(None).cast("string").alias("item"),
        "lag_days", F.col("lag_days").cast("double").alias("value"),
    )
    by_item = correlations.select(
        F.lit("correlation_by_item").alias("chart"), "region", "item",
        F.lit(None).cast("int").alias("lag_days"), F.col("correlation").alias("value"),
    )
    intensity = summary.select(
        F.lit("shock_intensity").alias("chart"), "region", F.lit(None).cast("string").alias("item"),
        F.lit(None).cast("int").alias("lag_days"), F.col("mean_abs_shock").alias("value"),
    )
    return by_region.unionByName(lag).unionByName(by_item).unionByName(intensity)
