"""Runnable jobs: each takes a session and the folder holding the raw tables
(``price_cells.parquet``, ``trend_rows.parquet``, ``landed_files.parquet``) and
returns the job's result as a lazy DataFrame.

Most jobs also take ``root``, the folder of stored layers. With it, they start from the
stored silver or gold table they build on, and read no raw table.

These are thin compositions of the plan functions, which take and return
DataFrames and can be reused on tables from anywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelshock.plans import alerts, analytics, audits, files, gold, history, models, refresh, releases, reports, silver
from panelshock.session import by_region, computed_once, new_work_dir
from panelshock.sources import layers, tables


# ---------------------------------------------------------------- shared building blocks


def _prices(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return by_region(layers.read_table(spark, root, "price_silver")) if root else silver.price_silver(tables.price_cells(spark, data_dir))


def _signals(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    return by_region(layers.read_table(spark, root, "signal_silver")) if root else silver.signal_silver(tables.trend_rows(spark, data_dir))


def _panel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    if root:
        return by_region(layers.read_table(spark, root, "shock_panel"))
    return gold.shock_panel(_prices(spark, data_dir), _signals(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    if root:
        return by_region(layers.read_table(spark, root, "region_daily"))
    return gold.region_daily_from_prices(_prices(spark, data_dir), _signals(spark, data_dir))


# ---------------------------------------------------------------- silver and gold


def price_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gap-free daily price panel per region and commodity, filled from neighbouring days."""
    return _prices(spark, data_dir, root)


def signal_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily search signal per region, overlapping exports merged and scaled by the monthly anchor."""
    return _signals(spark, data_dir, root)


def shock_panel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Day-over-day relative price change of every series, with the region's same-day signal."""
    return _panel(spark, data_dir, root)


def region_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One unweighted food shock index per region-day, with the day's signal."""
    return _daily(spark, data_dir, root)


# ---------------------------------------------------------------- analytics


def lag_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pearson r of each region's shock_index at row t with its signal at row t + k, k = 0..max_lag
    rows, NULL counted as 0 and every row used; 0.0 when undefined."""
    return analytics.lag_profile(_daily(spark, data_dir, root))


def lag_profile_pairwise(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`lag_profile`, but a pair is dropped when either side is NULL; adds the pair count."""
    return analytics.lag_profile_pairwise(_daily(spark, data_dir, root))


def best_lag(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each region's lag with the highest signed correlation (rounded to 12 places for the comparison);
    ties go to the smallest lag."""
    return analytics.best_lag(analytics.lag_profile(_daily(spark, data_dir, root)))


def item_correlation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """r between each series' signed shock and the same-day signal, NULL counted as 0, for the full
    grid of regions and items; 0.0 when undefined or without rows."""
    return analytics.item_correlation(_panel(spark, data_dir, root))


def item_correlation_pairwise(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """As :func:`item_correlation`, over rows where both shock and signal exist; adds the row count."""
    return analytics.item_correlation_pairwise(_panel(spark, data_dir, root))


def item_lag_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per (region, item) series: r of the signed shock at row t with the signal at row t + k."""
    return analytics.item_lag_profile(_panel(spark, data_dir, root))


def item_best_lag(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region and commodity, the lag at which its shocks correlate most with later search
    interest (ties to the smallest lag)."""
    return analytics.item_best_lag(analytics.item_lag_profile(_panel(spark, data_dir, root)))


def yearly_best_lag(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Best lag per region and calendar year, the leads running within the year's rows."""
    return analytics.yearly_best_lag(_daily(spark, data_dir, root))


def pooled_lag_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Pairs are formed within each region as in :func:`lag_profile`, then pooled over all regions into
    one correlation per lag."""
    return analytics.pooled_lag_profile(_daily(spark, data_dir, root))


def key_grid(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every region with every item, with the pair's panel row count (0 when absent)."""
    return analytics.key_grid(_panel(spark, data_dir, root))


def shock_threshold(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """One row: the mean shock_index over all region-days (not a mean of regional means) and the number
    of region-days it covers."""
    return analytics.shock_threshold(_daily(spark, data_dir, root))


def shock_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region: mean and maximum shock_index and the count of days strictly above the global
    threshold."""
    return analytics.shock_summary(_daily(spark, data_dir, root))


def lag_significance(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Permutation test of each region's best lag correlation."""
    return models.lag_significance(_daily(spark, data_dir, root))


def search_causality(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whether past food shocks help to predict each region's search signal beyond its own past."""
    return models.search_causality(_daily(spark, data_dir, root))


def lag_regression(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region, OLS of signal at row t on an intercept and shock_index at rows t, t - 1, ..., t -
    max_lag. Rows missing any value are dropped; regions with fewer usable rows than terms or
    with dependent features give no rows."""
    return models.lag_regression(_daily(spark, data_dir, root))


def signal_forecast(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Forecast of each region's signal 1..horizon days past its last day."""
    return models.signal_forecast(_daily(spark, data_dir, root))


# ---------------------------------------------------------------- alerts


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-day prices that look like typing errors, and the region's shock index of that day with
    and without all such prices."""
    return alerts.suspect_prices(tables.price_cells(spark, data_dir))


def price_anomalies(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Months in which a price grew abnormally fast for the season."""
    return alerts.price_anomalies(_prices(spark, data_dir, root))


def response_outlook(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Shock days whose usual rise in searches is still to come."""
    return alerts.response_outlook(_daily(spark, data_dir, root))


def shock_transmission(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """For each region, the other region whose shocks best announce its own, and how many days ahead."""
    index = _daily(spark, data_dir, root) if root else gold.shock_index(_prices(spark, data_dir))
    return alerts.shock_transmission(index)


def signal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each region-day's search signal, with the time it was valid."""
    return history.signal_history(tables.trend_rows(spark, data_dir), tables.landed_files(spark, data_dir))


# ---------------------------------------------------------------- reports


def top_correlations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The n region-item pairs with the highest signed same-day correlation."""
    return reports.top_correlations(analytics.item_correlation(_panel(spark, data_dir, root)))


def top_shock_regions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The n regions with the highest mean shock index (NULL last)."""
    return reports.top_shock_regions(analytics.shock_summary(_daily(spark, data_dir, root)))


def preview_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The first n rows of the region daily series in (region, day) order."""
    return reports.preview_rows(_daily(spark, data_dir, root))


def top_shock_days(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The n region-days with the highest shock index."""
    return reports.top_shock_days(_daily(spark, data_dir, root))


def largest_price_moves(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The n largest single-day relative price changes, up or down."""
    return reports.largest_price_moves(_panel(spark, data_dir, root))


def region_series(spark: SparkSession, data_dir: str, root: str | None = None, region: str | None = None) -> DataFrame:
    """One region's daily shock index and signal, for a single-region chart; the first
    region by name unless one is given."""
    return reports.region_series(_daily(spark, data_dir, root), region)


def yearly_shock_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region and calendar year: days, mean and maximum shock index, and days above the one global
    threshold computed over all years."""
    return reports.yearly_shock_summary(_daily(spark, data_dir, root))


def monthly_panel(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region and month: days, mean shock index, shock days above the global threshold, mean signal
    and days with a signal."""
    return reports.monthly_panel(_daily(spark, data_dir, root))


def monthly_correlation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region: r between monthly mean shock index and monthly mean signal, over months where both
    exist."""
    return reports.monthly_correlation(reports.monthly_panel(_daily(spark, data_dir, root)))


def item_shock_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per series: mean and largest absolute shock, and rising, falling and flat days."""
    return reports.item_shock_summary(_panel(spark, data_dir, root))


def shock_contribution(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each item's share of its region's total absolute price change."""
    return reports.shock_contribution(_panel(spark, data_dir, root))


def rolling_volatility(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Sample standard deviation of each series' non-NULL shocks over the row and the ``window - 1``
    rows before it; NULL with fewer than two shocks."""
    return reports.rolling_volatility(_panel(spark, data_dir, root))


def region_volatility(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region: days with a shock index, its sample standard deviation, and the share of those days
    on which any price moved."""
    return reports.region_volatility(_daily(spark, data_dir, root))


def national_price_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per item and day across regions: priced regions, mean, min and max price, and the population
    standard deviation relative to the mean."""
    return reports.national_price_index(_prices(spark, data_dir, root))


def region_comovement(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region: r between its shock index and the all-region mean shock index of the same day
    (itself included), over days where both exist."""
    return reports.region_comovement(_daily(spark, data_dir, root))


def item_pair_correlation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region and unordered pair of items present in it: days on which both have a shock, and the r
    of their shocks over those days."""
    return reports.item_pair_correlation(_panel(spark, data_dir, root))


def approx_shock_quantiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each region's shock index."""
    return reports.approx_shock_quantiles(_daily(spark, data_dir, root))


def approx_item_price_quantiles(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Approximate monthly quartiles of each item's price over all regions and days (filled days
    included)."""
    return reports.approx_item_price_quantiles(_prices(spark, data_dir, root))


def shock_event_response(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Average signal k rows after each shock day (shock index above the global threshold), beside the
    region's mean signal, for k = 0..max_lag."""
    return reports.shock_event_response(_daily(spark, data_dir, root))


def dashboard_feeds(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The data behind the four dashboard charts, as one long table."""
    panel = _panel(spark, data_dir, root)
    daily = computed_once(gold.region_daily(panel), "region-daily")
    return reports.dashboard_feeds(
        analytics.best_lag(analytics.lag_profile(by_region(daily))),
        analytics.item_correlation(panel),
        analytics.shock_summary(daily),
    )


# ---------------------------------------------------------------- raw-data audits


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of all kept price workbooks as long text rows tagged with region, unparsed."""
    return silver.workbook_cells(tables.price_cells(spark, data_dir))


def anchor_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One anchor value per region and month from the anchor files; a repeated month fails."""
    return silver.anchor_csv_scan(tables.trend_rows(spark, data_dir))


def daily_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every daily search export (region, day, value), repeated days kept."""
    return silver.daily_rows(tables.trend_rows(spark, data_dir)).select("region", "day", "signal_raw")


def item_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item label of the kept workbooks (NULL is its own row): its cells, its regions, whether
    the price job keeps it, and the allowed label it nearly matches."""
    return audits.item_label_audit(tables.price_cells(spark, data_dir))


def day_label_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-NULL day header and the date it reads as (NULL if none)."""
    return audits.day_label_parse(tables.price_cells(spark, data_dir))


def price_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct non-NULL cell text and the price it reads as (NULL if not a price)."""
    return audits.price_text_parse(tables.price_cells(spark, data_dir))


def unparsed_price_cells(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Cells of kept series whose text is present (not only white space) but not a number. They are
    stored beside the silver tables under ``root``, or in a new folder in the session's checkpoint folder."""
    cells = audits.unparsed_price_cells(tables.price_cells(spark, data_dir))
    root = root or new_work_dir(spark, "layers")
    layers.write_table(cells, root, "price_quarantine")
    return layers.read_table(spark, root, "price_quarantine")


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """(region, item, day) keys given by two or more kept cells; empty exactly when the price job can
    run. prices_differ treats NULL as a value of its own."""
    return audits.duplicate_price_keys(tables.price_cells(spark, data_dir))


def series_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last parsed day of each kept series (priced or not), its days with a cell and its days
    with a parsed price."""
    return audits.series_bounds(tables.price_cells(spark, data_dir))


def calendar_densify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every calendar day of each kept series with its own parsed price; nothing filled."""
    return audits.calendar_densify(tables.price_cells(spark, data_dir))


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar of :func:`calendar_densify`, prices carried forward; leading gaps stay NULL."""
    return audits.forward_fill(tables.price_cells(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: panel days, days with their own price, days filled from neighbours, days empty in
    both, and the filled share."""
    return audits.series_coverage(tables.price_cells(spark, data_dir))


def yearly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and calendar year: panel days, days with their own price, and the mean, lowest and
    highest filled price."""
    return audits.yearly_price_summary(tables.price_cells(spark, data_dir))


def signal_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-days the daily exports give more than once, and how far the copies disagree."""
    return audits.signal_overlap_audit(tables.trend_rows(spark, data_dir))


def anchor_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region-months with daily rows but no anchor ('no_anchor'), or an anchor but no daily rows
    ('no_days')."""
    return audits.anchor_gaps(tables.trend_rows(spark, data_dir))


def signal_gaps(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per region: how complete the daily signal series is between its first and last day."""
    return audits.signal_gaps(_signals(spark, data_dir, root))


def quality_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Row and NULL counts for every column of the two silver tables."""
    return audits.quality_report({"price_silver": _prices(spark, data_dir, root), "signal_silver": _signals(spark, data_dir, root)})


# ---------------------------------------------------------------- landing log


def region_folder_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files exactly one folder below the ``pihps`` or ``trends`` root, with the folder as
    region; root, region and file name are kept as written."""
    return files.region_folder_scan(tables.landed_files(spark, data_dir))


def file_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file as a 'workbook', 'daily' export, 'anchor' file or 'ignored'; region is the
    folder for the first three roles."""
    return files.file_roles(tables.landed_files(spark, data_dir))


def csv_header_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The header line of every landed CSV read as one CSV record: field count, dialect ('wrapped' for
    one field, 'plain' for two, else 'other'), the column names and whether they are exactly
    Time and bansos."""
    return files.csv_header_dialects(tables.landed_files(spark, data_dir))


def late_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbooks and daily exports that landed after another file of the same region and kind covering
    a later period; overtaken_by counts those files."""
    return files.late_file_report(
        tables.landed_files(spark, data_dir), tables.price_cells(spark, data_dir), tables.trend_rows(spark, data_dir)
    )


def region_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region with a workbook, daily export or anchor file: its last price day, last search day and
    last file arrival."""
    return files.region_freshness(
        tables.landed_files(spark, data_dir), tables.price_cells(spark, data_dir), tables.trend_rows(spark, data_dir)
    )


def release_changes(spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2026, 6, 10)) -> DataFrame:
    """Regions' best lags before and after the files that landed since the last release, at ``cutoff``."""
    return releases.release_changes(
        tables.landed_files(spark, data_dir),
        tables.price_cells(spark, data_dir),
        tables.trend_rows(spark, data_dir),
        F.lit(cutoff).cast("timestamp_ntz"),
    )


# ---------------------------------------------------------------- stored layers


def layer_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuilds all layers under ``root``, or under a new folder in the session's checkpoint folder."""
    root = root or new_work_dir(spark, "layers")
    return refresh.layer_refresh(spark, tables.price_cells(spark, data_dir), tables.trend_rows(spark, data_dir), root)
