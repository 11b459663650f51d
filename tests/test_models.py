"""Queries without a SQL statement, checked against brute force on small rows."""

import datetime as dt
import math

import numpy as np
import pytest

from panelshock.plans import models, reports


def _daily(spark, regions=("a", "b"), n=120, lag=3, seed=7):
    """Region daily rows where the signal follows the shock index ``lag`` rows later."""
    rng = np.random.default_rng(seed)
    rows = []
    start = dt.date(2021, 1, 1)
    for region in regions:
        shock = rng.gamma(1.0, 0.01, n)
        noise = rng.normal(0, 0.2, n)
        for t in range(n):
            sig = 10 + 400 * shock[t - lag] + noise[t] if t >= lag else None
            si = None if t == 0 else float(shock[t])
            rows.append((start + dt.timedelta(days=t), region, si, None if sig is None else float(sig)))
    return spark.createDataFrame(rows, "day date, region string, shock_index double, signal double")


def test_lag_regression_matches_numpy(spark):
    daily = _daily(spark)
    got = {(r["region"], r["term"]): r for r in models.lag_regression(daily, max_lag=7).collect()}
    pdf = daily.toPandas().sort_values(["region", "day"])
    for region, g in pdf.groupby("region"):
        x = g["shock_index"].to_numpy()
        y = g["signal"].to_numpy()
        rows = []
        for t in range(len(g)):
            feats = [x[t - j] if t - j >= 0 else np.nan for j in range(8)]
            if not np.isnan(y[t]) and not np.any(np.isnan(feats)):
                rows.append([1.0, *feats, y[t]])
        a = np.array(rows)
        beta = np.linalg.lstsq(a[:, :-1], a[:, -1], rcond=None)[0]
        for name, b in zip(["intercept"] + [f"lag_{j}" for j in range(8)], beta):
            assert got[(region, name)]["coefficient"] == pytest.approx(b, rel=1e-6, abs=1e-6)
            assert got[(region, name)]["used_rows"] == len(a)
    assert got[("a", "lag_3")]["coefficient"] == pytest.approx(400, rel=0.05)


def test_lag_regression_skips_dependent_features(spark):
    rows = [(dt.date(2021, 1, 1) + dt.timedelta(days=t), "flat", 0.0, float(t)) for t in range(40)]
    daily = spark.createDataFrame(rows, "day date, region string, shock_index double, signal double")
    assert models.lag_regression(daily).count() == 0


def test_lag_significance_finds_planted_lag(spark):
    result = {r["region"]: r for r in models.lag_significance(_daily(spark), max_lag=5, permutations=19).collect()}
    for region in ("a", "b"):
        assert result[region]["lag_days"] == 3
        assert result[region]["permutations"] == 19
        assert result[region]["p_value"] == pytest.approx(0.05)


def test_signal_forecast_predicts_held_out_days(spark):
    full = _daily(spark, n=200, lag=7)
    train = full.where("day < date'2021-07-01'")
    forecast = models.signal_forecast(train, horizon=5)
    held_out = {(r["region"], r["day"]): r["signal"] for r in full.collect()}
    errors, naive = [], []
    for r in forecast.collect():
        actual = held_out.get((r["region"], r["target_day"]))
        if actual is not None:
            errors.append(abs(r["forecast"] - actual))
            naive.append(abs(train.where(f"region = '{r['region']}'").agg({"signal": "avg"}).first()[0] - actual))
    assert len(errors) == 10
    assert np.mean(errors) < np.mean(naive)


@pytest.mark.parametrize("p_column,p", [("q50", 0.5), ("q90", 0.9), ("q99", 0.99)])
def test_approx_shock_quantiles_rank_bound(spark, p_column, p):
    daily = _daily(spark, n=300)
    got = {r["region"]: r for r in reports.approx_shock_quantiles(daily).collect()}
    pdf = daily.toPandas()
    for region, g in pdf.groupby("region"):
        values = np.sort(g["shock_index"].dropna().to_numpy())
        n = len(values)
        assert got[region]["days"] == n
        value = got[region][p_column]
        assert value in values
        ranks = np.nonzero(values == value)[0] + 1
        exact = math.ceil(p * n)
        assert np.min(np.abs(ranks - exact)) <= math.ceil(0.01 * n)


def test_region_series_picks_exact_region(spark):
    daily = _daily(spark)
    assert reports.region_series(daily, "a").count() == 120
    assert reports.region_series(daily, "A").count() == 0
