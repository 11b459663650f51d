"""A six-day, two-region panel worked through every layer by hand.

Prices: north rice and chili, south rice, 29 January to 3 February 2030 with no
column for 1 February. The expected values were computed by hand from the
definitions of each table.
"""

import datetime as dt

import numpy as np
import pytest

from panelshock.plans import analytics, audits, files, gold, reports, silver
from tests import builders

ITEMS = ("rice", "chili")
DAYS = ["29/01/2030", "30/01/2030", "31/01/2030", "02/02/2030", "03/02/2030"]


def d(day, month=1):
    return dt.date(2030, month, day)


@pytest.fixture(scope="module")
def raw(spark):
    cells = builders.price_cells(
        spark,
        {
            "pihps/north/prices_2030.xlsx": {
                "rice": dict(zip(DAYS, ["-", "10,000", "11,000", "9,900", "9,900"])),
                "chili": dict(zip(DAYS, ["20,000", "25,000", "20,000", "30,000", "-"])),
            },
            "pihps/south/prices_2030.xlsx": {"rice": dict(zip(DAYS, ["12,000"] * 5))},
        },
    )
    rows = builders.trend_rows(
        spark,
        {
            "trends/north/north2030.csv": [
                ("2030-01-29", "20"), ("2030-01-30", "40"), ("2030-01-31", "100"), ("2030-02-01", None),
                ("2030-02-02", "10"), ("2030-02-03", "100"),
            ],
            "trends/north/north2030b.csv": [("2030-01-31", "60")],
            "trends/north/anchor_north.csv": [("2030-01-01", "50"), ("2030-02-01", "80")],
            "trends/south/south2030.csv": [
                ("2030-01-28", "5"), ("2030-01-29", "10"), ("2030-01-30", "30"), ("2030-01-31", "50"), ("2030-02-01", "70"),
            ],
            "trends/south/anchor_south.csv": [("2030-01-01", "100")],
        },
    )
    return cells, rows


@pytest.fixture(scope="module")
def layers(raw):
    cells, rows = raw
    prices = silver.price_silver(cells, ITEMS).cache()
    signals = silver.signal_silver(rows).cache()
    panel = gold.shock_panel(prices, signals).cache()
    daily = gold.region_daily(panel).cache()
    profile = analytics.lag_profile(daily, max_lag=2).cache()
    return prices, signals, panel, daily, profile


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def test_row_counts(layers):
    prices, signals, panel, daily, profile = layers
    assert [prices.count(), signals.count(), panel.count(), daily.count(), profile.count()] == [18, 11, 18, 12, 6]


def test_prices_are_filled_both_ways(layers):
    prices = by_key(layers[0], "region", "item", "day")
    assert [prices[("north", "rice", d(x) if x > 3 else d(x, 2))]["price"] for x in (29, 30, 31, 1, 2, 3)] == [
        10000, 10000, 11000, 11000, 9900, 9900,
    ]
    assert [prices[("north", "chili", d(x) if x > 3 else d(x, 2))]["price"] for x in (29, 30, 31, 1, 2, 3)] == [
        20000, 25000, 20000, 20000, 30000, 30000,
    ]


def test_signal_merges_copies_and_scales_by_anchor(layers):
    signals = by_key(layers[1], "region", "day")
    assert signals[("north", d(31))]["signal"] == pytest.approx(40.0)
    assert signals[("north", d(1, 2))]["signal"] is None
    assert signals[("north", d(2, 2))]["signal"] == pytest.approx(8.0)
    assert signals[("south", d(28))]["signal"] == pytest.approx(5.0)
    assert signals[("south", d(1, 2))]["anchor"] is None


def test_shocks_and_index(layers):
    panel = by_key(layers[2], "region", "item", "day")
    assert panel[("north", "rice", d(29))]["shock"] is None
    assert panel[("north", "chili", d(30))]["shock"] == pytest.approx(0.25)
    assert panel[("north", "rice", d(2, 2))]["shock"] == pytest.approx(-0.1)
    daily = by_key(layers[3], "region", "day")
    assert daily[("north", d(29))]["shock_index"] is None
    assert daily[("north", d(31))]["shock_index"] == pytest.approx(0.15)
    assert daily[("north", d(2, 2))]["shock_index"] == pytest.approx(0.3)
    assert daily[("south", d(30))]["shock_index"] == 0.0


def test_lag_profile_and_best_lag(layers):
    profile = by_key(layers[4], "region", "lag_days")
    assert profile[("north", 0)]["correlation"] == pytest.approx(-0.236550, abs=1e-6)
    assert profile[("north", 1)]["correlation"] == pytest.approx(0.790322, abs=1e-6)
    assert profile[("north", 2)]["correlation"] == pytest.approx(-0.560782, abs=1e-6)
    assert all(profile[("south", k)]["correlation"] == 0.0 for k in range(3))
    best = by_key(analytics.best_lag(layers[4]), "region")
    assert (best[("north",)]["lag_days"], round(best[("north",)]["correlation"], 6)) == (1, 0.790322)
    assert (best[("south",)]["lag_days"], best[("south",)]["correlation"]) == (0, 0.0)


def test_pairwise_lag_profile(layers):
    profile = by_key(analytics.lag_profile_pairwise(layers[3], max_lag=2), "region", "lag_days")
    assert profile[("north", 0)]["correlation"] == pytest.approx(-0.890105, abs=1e-6)
    assert profile[("north", 1)]["correlation"] == pytest.approx(0.999492, abs=1e-6)
    assert profile[("north", 2)]["correlation"] == pytest.approx(-1.0, abs=1e-6)


def test_item_correlation_covers_the_grid(layers):
    corr = by_key(analytics.item_correlation(layers[2], ITEMS), "region", "item")
    assert len(corr) == 4
    assert corr[("north", "chili")]["correlation"] == pytest.approx(-0.369695, abs=1e-6)
    assert corr[("north", "rice")]["correlation"] == pytest.approx(0.340992, abs=1e-6)
    assert corr[("south", "rice")]["correlation"] == 0.0
    assert corr[("south", "chili")]["correlation"] == 0.0
    pairwise = by_key(analytics.item_correlation_pairwise(layers[2], ITEMS), "region", "item")
    assert pairwise[("north", "chili")]["correlation"] == pytest.approx(-0.672742, abs=1e-6)
    assert pairwise[("north", "rice")]["correlation"] == pytest.approx(0.413947, abs=1e-6)


def test_shock_summary(layers):
    threshold = analytics.shock_threshold(layers[3]).first()
    assert threshold["threshold"] == pytest.approx(0.0575)
    summary = by_key(analytics.shock_summary(layers[3]), "region")
    north, south = summary[("north",)], summary[("south",)]
    assert (round(north["mean_abs_shock"], 6), round(north["max_shock"], 6), north["shock_days"]) == (0.115, 0.3, 3)
    assert (south["mean_abs_shock"], south["max_shock"], south["shock_days"]) == (0.0, 0.0, 0)


def test_region_daily_from_prices_equals_panel_route(raw, layers):
    cells, rows = raw
    direct = gold.region_daily_from_prices(silver.price_silver(cells, ITEMS), silver.signal_silver(rows))
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, layers[3].collect()))


def rows(df, *columns):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in (r[c] for c in columns)) for r in df.collect())


def test_ranked_reports(layers):
    panel, daily = layers[2], layers[3]
    assert rows(reports.top_correlations(analytics.item_correlation(panel, ITEMS), 1), "region", "item") == [("north", "rice")]
    top = reports.top_shock_regions(analytics.shock_summary(daily), 1)
    assert rows(top, "region", "mean_abs_shock", "max_shock", "shock_days") == [("north", 0.115, 0.3, 3)]
    assert rows(reports.preview_rows(daily, 2), "region", "day") == [("north", d(29)), ("north", d(30))]
    assert rows(reports.top_shock_days(daily, 2), "region", "day", "shock_index", "signal") == [
        ("north", d(31), 0.15, 40.0), ("north", d(2, 2), 0.3, 8.0),
    ]
    assert rows(reports.largest_price_moves(panel, 2), "item", "day", "price", "shock") == [
        ("chili", d(30), 25000.0, 0.25), ("chili", d(2, 2), 30000.0, 0.5),
    ]
    assert rows(reports.region_series(daily, "south").where("signal > 10"), "day", "signal") == [(d(30), 30.0), (d(31), 50.0)]


def test_roll_ups(layers):
    panel, daily = layers[2], layers[3]
    monthly = reports.monthly_panel(daily)
    columns = ("region", "month", "days", "mean_shock_index", "shock_days", "mean_signal", "signal_days")
    assert rows(monthly.where("region = 'north'"), *columns) == [
        ("north", d(1), 3, 0.1375, 2, 23.333333, 3), ("north", d(1, 2), 3, 0.1, 1, 44.0, 2),
    ]
    # Two months: a lower shock index with a higher signal is a perfect negative line. South has one month with a signal.
    assert rows(reports.monthly_correlation(monthly), "region", "months", "correlation") == [("north", 2, -1.0), ("south", 1, 0.0)]
    yearly = reports.yearly_shock_summary(daily)
    assert rows(yearly, "region", "year", "days", "mean_abs_shock", "max_shock", "shock_days") == [
        ("north", 2030, 6, 0.115, 0.3, 3), ("south", 2030, 6, 0.0, 0.0, 0),
    ]
    summary = reports.item_shock_summary(panel)
    assert rows(summary, "region", "item", "mean_abs_shock", "max_abs_shock", "up_days", "down_days", "flat_days") == [
        ("north", "chili", 0.19, 0.5, 2, 1, 2), ("north", "rice", 0.04, 0.1, 1, 1, 3), ("south", "rice", 0.0, 0.0, 0, 0, 5),
    ]
    shares = reports.shock_contribution(panel)
    assert rows(shares, "region", "item", "abs_total", "share")[:2] == [
        ("north", "chili", 0.95, round(0.95 / 1.15, 6)), ("north", "rice", 0.2, round(0.2 / 1.15, 6)),
    ]


def test_volatility_and_comovement(layers):
    prices, _, panel, daily, _ = layers
    rolling = by_key(reports.rolling_volatility(panel, 2), "region", "item", "day")
    assert rolling[("north", "rice", d(30))]["volatility"] is None
    assert rolling[("north", "rice", d(31))]["volatility"] == pytest.approx(0.1 / 2**0.5)
    assert rows(reports.region_volatility(daily), "region", "days", "stddev_shock", "moving_share") == [
        ("north", 5, 0.124499, 0.6), ("south", 5, 0.0, 0.0),
    ]
    rice = reports.national_price_index(prices).where("item = 'rice' and day = '2030-01-30'")
    assert rows(rice, "regions", "mean_price", "min_price", "max_price", "dispersion") == [(2, 11000.0, 10000.0, 12000.0, 0.090909)]
    # South never moves, so the all-region mean is half of north's index.
    assert rows(reports.region_comovement(daily), "region", "days", "correlation") == [("north", 5, 1.0), ("south", 5, 0.0)]
    pairs = reports.item_pair_correlation(panel, ITEMS)
    assert rows(pairs, "region", "item_a", "item_b", "days", "correlation") == [("north", "chili", "rice", 5, -0.915992)]


def test_signal_after_shock_days(layers):
    after = reports.shock_event_response(layers[3], max_lag=1)
    assert rows(after, "region", "lag_days", "events", "mean_after", "baseline", "uplift") == [
        ("north", 0, 3, 22.666667, 31.6, -8.933333), ("north", 1, 2, 60.0, 31.6, 28.4),
    ]


def test_other_lag_profiles(layers):
    panel, daily = layers[2], layers[3]
    assert rows(analytics.yearly_best_lag(daily, 2), "region", "year", "lag_days") == [("north", 2030, 1), ("south", 2030, 0)]
    # The last day has no day after it, which counts as 0 like any missing signal.
    after = [20, 40, 0, 8, 80, 0]
    chili = by_key(analytics.item_lag_profile(panel, 1), "region", "item", "lag_days")[("north", "chili", 1)]
    assert chili["correlation"] == pytest.approx(np.corrcoef([0, 0.25, -0.2, 0, 0.5, 0], after)[0, 1])
    pooled = by_key(analytics.pooled_lag_profile(daily, 1), "lag_days")[(1,)]
    assert pooled["pairs"] == 12
    both = np.corrcoef([0, 0.125, 0.15, 0, 0.3, 0] + [0] * 6, [*after, 30, 50, 0, 0, 0, 0])
    assert pooled["correlation"] == pytest.approx(both[0, 1])
    assert rows(analytics.item_best_lag(analytics.item_lag_profile(panel, 0)), "region", "item", "lag_days") == [
        ("north", "chili", 0), ("north", "rice", 0), ("south", "rice", 0),
    ]
    assert rows(analytics.key_grid(panel, ITEMS), "region", "item", "panel_rows") == [
        ("north", "chili", 6), ("north", "rice", 6), ("south", "chili", 0), ("south", "rice", 6),
    ]


def test_dashboard_feeds(layers):
    _, _, panel, daily, profile = layers
    feeds = reports.dashboard_feeds(
        analytics.best_lag(profile), analytics.item_correlation(panel, ITEMS), analytics.shock_summary(daily)
    )
    assert rows(feeds.where("region = 'north' and item is null"), "chart", "value") == [
        ("correlation_by_region", 0.790322), ("lag_by_region", 1.0), ("shock_intensity", 0.115),
    ]
    assert rows(feeds.where("item is not null"), "chart", "region", "item", "value") == [
        ("correlation_by_item", "north", "chili", -0.369695), ("correlation_by_item", "north", "rice", 0.340992),
        ("correlation_by_item", "south", "chili", 0.0), ("correlation_by_item", "south", "rice", 0.0),
    ]


def test_price_audits(raw):
    cells, _ = raw
    assert rows(audits.item_label_audit(cells, ITEMS), "item_label", "cells", "regions", "kept") == [("chili", 5, 1, True), ("rice", 10, 2, True)]
    assert rows(audits.unparsed_price_cells(cells, ITEMS), "region", "item", "day", "cell_text") == [
        ("north", "chili", d(3, 2), "-"), ("north", "rice", d(29), "-"),
    ]
    assert rows(audits.series_bounds(cells, ITEMS), "region", "item", "first_day", "last_day", "cell_days", "price_days") == [
        ("north", "chili", d(29), d(3, 2), 5, 4), ("north", "rice", d(29), d(3, 2), 5, 4), ("south", "rice", d(29), d(3, 2), 5, 5),
    ]
    calendar = [d(29), d(30), d(31), d(1, 2), d(2, 2), d(3, 2)]
    for job, prices in (
        (audits.calendar_densify, [None, 10000.0, 11000.0, None, 9900.0, 9900.0]),
        (audits.forward_fill, [None, 10000.0, 11000.0, 11000.0, 9900.0, 9900.0]),
    ):
        assert rows(job(cells, ITEMS).where("region = 'north' and item = 'rice'"), "day", "price") == list(zip(calendar, prices))
    rice = "region = 'north' and item = 'rice'"
    assert rows(audits.series_coverage(cells, ITEMS).where(rice), "days", "own_days", "filled_days", "empty_days", "filled_share") == [
        (6, 4, 2, 0, 0.333333)
    ]
    assert rows(audits.yearly_price_summary(cells, ITEMS).where(rice), "year", "days", "own_days", "mean_price", "min_price", "max_price") == [
        (2030, 6, 4, 10300.0, 9900.0, 11000.0)
    ]


def test_search_audits(raw, layers):
    _, trends = raw
    overlap = audits.signal_overlap_audit(trends)
    assert rows(overlap, "region", "day", "copies", "files", "distinct_values", "low", "high", "mean") == [
        ("north", d(31), 2, 2, 2, 60.0, 100.0, 80.0)
    ]
    assert rows(audits.anchor_gaps(trends), "region", "month", "issue", "days", "anchor") == [("south", d(1, 2), "no_anchor", 1, None)]
    gaps = audits.signal_gaps(layers[1])
    assert rows(gaps, "region", "first_day", "last_day", "days_present", "days_missing", "null_signal_days", "zero_anchor_days") == [
        ("north", d(29), d(3, 2), 6, 0, 1, 0), ("south", d(28), d(1, 2), 5, 0, 1, 0),
    ]
    report = by_key(audits.quality_report({"price_silver": layers[0], "signal_silver": layers[1]}), "table_name", "column_name")
    assert (report[("price_silver", "price")]["row_count"], report[("price_silver", "price")]["nulls"]) == (18, 0)
    assert [report[("signal_silver", c)]["nulls"] for c in ("signal_raw", "anchor", "signal")] == [1, 1, 2]


def test_late_files(spark, raw):
    cells, trends = raw
    # The second northern export covers only 31 January, a later start than the first one's.
    paths = ["pihps/north/prices_2030.xlsx", "trends/north/north2030.csv", "trends/north/north2030b.csv"]
    landed = builders.landed_files(spark, [(i, path, 1, dt.datetime(2030, 3, 9 - i), None) for i, path in enumerate(paths)])
    late = files.late_file_report(landed, cells, trends)
    assert rows(late, "file_path", "first_day", "last_day", "overtaken_by") == [("trends/north/north2030.csv", d(29), d(3, 2), 1)]
