"""Gold layer: price shocks with the search signal attached, and the region-day index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelshock.operators.series import densify, relative_change
from panelshock.plans.silver import SERIES_KEYS


def price_shocks(prices: DataFrame) -> DataFrame:
    """Adds ``shock = (price - p) / p`` with ``p`` the previous day's price of the same
    series: NULL on the first day, for NULL prices or when p is 0."""
    return relative_change(prices, SERIES_KEYS, "price", "shock")


def with_signal(panel: DataFrame, signals: DataFrame) -> DataFrame:
    """Adds the region's same-day signal, NULL if there is none.

    A region's signals are joined as one array of days, bounded by the calendar. So a panel
    that lies by region stays where it is, which a join by region and day would shuffle.
    """
    days = densify(signals.select("region", "day", "signal"), ["region"], "signal")
    in_order = F.sort_array(F.collect_list(F.struct("day", "signal")))
    series = days.groupBy("region").agg(F.min("day").alias("_first"), in_order.alias("_days")).select("region", "_first", F.col("_days.signal").alias("_signals"))
    return panel.join(series, "region", "left").withColumn("signal", F.get("_signals", F.datediff("day", "_first"))).drop("_first", "_signals")


def shock_panel(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """One row per price panel row with its shock and the region's same-day signal.
    Days with a signal but no price are dropped."""
    return with_signal(price_shocks(prices), signals).select("day", "region", "item", "price", "shock", "signal")


def shock_index(prices: DataFrame) -> DataFrame:
    """One row per (region, day): the unweighted mean of the items' absolute shocks."""
    return price_shocks(prices).groupBy("region", "day").agg(F.avg(F.abs("shock")).alias("shock_index"))


def region_daily_from_prices(prices: DataFrame, signals: DataFrame) -> DataFrame:
    """The same table as ``region_daily(shock_panel(prices, signals))``, planned cheaper:
    the shocks are reduced to one row per region-day first, and the signal is joined
    to that table, which is smaller than the panel by the number of items. Like the prices,
    its rows lie by region."""
    return with_signal(shock_index(prices), signals).select("day", "region", "shock_index", "signal")


def region_daily(panel: DataFrame) -> DataFrame:
    """One row per (region, day): the unweighted mean of the items' absolute shocks
    (NULL shocks skipped) and the day's signal, which is equal on all of its rows."""
    return panel.groupBy("region", "day").agg(
        F.avg(F.abs("shock")).alias("shock_index"), F.max("signal").alias("signal")
    ).select("day", "region", "shock_index", "signal")
