"""Models over whole series, against direct fits and comparisons of all pairs."""

import datetime as dt
import math

import numpy as np
import pytest

from panelshock.operators.series_models import lagged_correlations, triangular_factor, upper_tail_of_f
from panelshock.plans import analytics, models

START = dt.date(2021, 1, 1)
DAILY = "day date, region string, shock_index double, signal double"


def daily_rows(region, shock, signal):
    clean = lambda value: None if value is None or math.isnan(value) else float(value)
    return [(START + dt.timedelta(days=t), region, clean(a), clean(b)) for t, (a, b) in enumerate(zip(shock, signal, strict=True))]


def direct_test(shock, signal, lags):
    """The same comparison by two separate least-squares fits."""
    rows = [[1.0, *signal[t - lags : t], *shock[t - lags : t], signal[t]] for t in range(lags, len(signal))]
    rows = np.array([row for row in rows if not np.isnan(row).any()])
    y, errors = rows[:, -1], []
    for terms in (rows[:, : 1 + lags], rows[:, :-1]):
        fit = np.linalg.lstsq(terms, y, rcond=None)[0]
        errors.append(((y - terms @ fit) ** 2).sum())
    free = len(rows) - 2 * lags - 1
    return len(rows), ((errors[0] - errors[1]) / lags) / (errors[1] / free), free


def f_density_tail(value, top, bottom):
    """The same probability by adding up the density."""
    x = np.linspace(0, value, 400_001)[1:]
    front = math.lgamma((top + bottom) / 2) - math.lgamma(top / 2) - math.lgamma(bottom / 2) + top / 2 * math.log(top / bottom)
    density = np.exp(front + (top / 2 - 1) * np.log(x) - (top + bottom) / 2 * np.log1p(top * x / bottom))
    return 1 - np.trapezoid(density, x)


@pytest.mark.parametrize("value, top, bottom", [(1.0, 30, 40), (0.3, 30, 1), (2.5, 30, 2000), (1.57, 3, 100), (0.9, 4, 9), (8.0, 6, 12)])
def test_tail_of_f(value, top, bottom):
    assert upper_tail_of_f(value, top, bottom) == pytest.approx(f_density_tail(value, top, bottom), abs=2e-7)
    assert upper_tail_of_f(0.0, top, bottom) == 1


def test_factor_of_blocks_equals_that_of_all_rows():
    terms = np.random.default_rng(1).normal(size=(3000, 7)) * [1, 1e-6, 1e6, 1, 1, 1, 1]
    factor = triangular_factor(terms)
    assert np.allclose((factor.T @ factor) / (terms.T @ terms), 1, rtol=1e-6)


@pytest.fixture(scope="module")
def series():
    """Shocks, and a signal that follows them after two days or not at all."""
    rng = np.random.default_rng(3)
    shock = rng.gamma(1.0, 0.01, 260)
    noise = np.convolve(rng.normal(size=270), np.ones(10) / 10, "valid")[:260]
    led = noise + 80 * np.append([0, 0], shock[:-2])
    gaps = led.copy()
    gaps[[20, 90]] = np.nan
    return {"led": (shock, led), "free": (shock, noise), "gaps": (np.where(np.arange(260) == 0, np.nan, shock), gaps)}


def test_search_causality_equals_two_separate_fits(spark, series):
    rows = [row for region, values in series.items() for row in daily_rows(region, *values)]
    found = {row.region: row for row in models.search_causality(spark.createDataFrame(rows, DAILY), lags=5).collect()}
    for region, values in series.items():
        used, value, free = direct_test(*values, 5)
        assert (found[region].used_rows, found[region].f_stat) == (used, pytest.approx(value, rel=1e-9))
        assert found[region].p_value == pytest.approx(f_density_tail(value, 5, free), abs=1e-5)
    assert found["led"].p_value < 0.001 < found["free"].p_value


def test_scale_changes_nothing(spark, series):
    shock, signal = series["led"]
    scaled = {"same": (1, 1), "large": (1e7, 1e-7), "small": (1e-7, 1e5)}
    rows = [row for region, (a, b) in scaled.items() for row in daily_rows(region, shock * a, signal * b)]
    found = models.search_causality(spark.createDataFrame(rows, DAILY)).collect()
    assert len({row.p_value for row in found}) == 1 and {row.used_rows for row in found} == {230}
    assert max(row.f_stat for row in found) == pytest.approx(min(row.f_stat for row in found), rel=1e-8)


def test_search_causality_is_null_where_undefined(spark, series):
    shock, signal = series["free"]
    none = np.full(80, np.nan)
    cases = {
        "one day": (shock[:1], signal[:1]),
        "constant shock": (np.full(200, 0.1), signal[:200]),
        "constant signal": (shock[:200], np.full(200, 33.3)),
        "no signal": (shock[:80], none),
        "exact": (shock[:200], np.append([0], shock[:199])),
    }
    rows = [row for region, values in cases.items() for row in daily_rows(region, *values)]
    found = {row.region: (row.used_rows, row.f_stat, row.p_value) for row in models.search_causality(spark.createDataFrame(rows, DAILY), lags=5).collect()}
    assert found.pop("one day") == (0, None, None) and found.pop("no signal") == (0, None, None)
    assert all(used > 70 and undefined == [None, None] for used, *undefined in found.values())


def test_too_few_rows_for_the_terms(spark, series):
    shock, signal = series["free"]
    daily = spark.createDataFrame(daily_rows("a", shock[:16], signal[:16]) + daily_rows("b", shock[:17], signal[:17]), DAILY)
    found = {row.region: row for row in models.search_causality(daily, lags=5).collect()}
    assert (found["a"].used_rows, found["a"].f_stat) == (11, None)
    assert found["b"].used_rows == 12 and found["b"].f_stat is not None


def test_correlations_equal_the_lag_profile(spark, series):
    shock, signal = series["gaps"]
    daily = spark.createDataFrame(daily_rows("a", shock, signal) + daily_rows("flat", [0.5] * 40, [1.0] * 40), DAILY)
    profile = {(row.region, row.lag_days): row.correlation for row in analytics.lag_profile(daily, 12).collect()}
    expected = lagged_correlations(np.nan_to_num(shock), np.nan_to_num(signal), 12)
    assert [profile["a", lag] for lag in range(13)] == pytest.approx(list(expected), abs=1e-12)
    assert [profile["flat", lag] for lag in range(13)] == list(lagged_correlations(np.full(40, 0.5), np.ones(40), 12))


def test_significance_counts_rotations(spark, series):
    shock, signal = series["led"]
    (row,) = models.lag_significance(spark.createDataFrame(daily_rows("a", shock, signal), DAILY), 4, 19).collect()
    profile = lambda moved: max(round(r, 12) for r in lagged_correlations(shock, moved, 4))
    free = 260 - 9
    rotations = [np.append(signal[-shift:], signal[:-shift]) for shift in (5 + b * free // 19 for b in range(19))]
    assert row.exceed == sum(profile(moved) >= profile(signal) for moved in rotations)
    assert (row.lag_days, row.permutations, row.p_value) == (2, 19, (row.exceed + 1) / 20)
