"""Statistical models on the region daily series: a distributed-lag regression,
a multi-horizon signal forecast, a permutation test of the best lag and a test of
whether shocks help to predict the signal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelshock.config import MAX_LAG
from panelshock.operators.regression import fit_long, fit_wide
from panelshock.operators.series import series_window
from panelshock.operators.series_models import compare_nested, lagged_correlations, map_series


def lag_regression(daily: DataFrame, max_lag: int = 7) -> DataFrame:
    """Per region, OLS of signal at row t on an intercept and shock_index at rows
    t, t - 1, ..., t - max_lag. Rows missing any value are dropped; regions with fewer
    usable rows than terms or with dependent features give no rows."""
    w = series_window(["region"])
    features = [f"lag_{j}" for j in range(max_lag + 1)]
    lagged = daily.select(
        "region",
        "signal",
        *[(F.col("shock_index") if j == 0 else F.lag("shock_index", j).over(w)).alias(f"lag_{j}") for j in range(max_lag + 1)],
    )
    return fit_long(lagged, ["region"], features, "signal", "region string")


RECENT_SHOCK_DAYS = 7
FORECAST_FEATURES = ("signal_now", "signal_week", *[f"shock_lag_{j}" for j in range(RECENT_SHOCK_DAYS)])


def _forecast_features(daily: DataFrame, horizon: int) -> DataFrame:
    w = series_window(["region"])
    trailing = w.rowsBetween(-(RECENT_SHOCK_DAYS - 1), Window.currentRow)
    shock = F.coalesce(F.col("shock_index"), F.lit(0.0))
    return daily.select(
        "region",
        "day",
        F.col("signal").alias("signal_now"),
        F.avg("signal").over(trailing).alias("signal_week"),
        *[(shock if j == 0 else F.lag(shock, j).over(w)).alias(f"shock_lag_{j}") for j in range(RECENT_SHOCK_DAYS)],
        F.row_number().over(w.orderBy(F.col("signal").isNull(), F.col("day").desc())).alias("_from_end"),
        *[F.lead("signal", h).over(w).alias(f"_target_{h}") for h in range(1, horizon + 1)],
    )


def signal_forecast(daily: DataFrame, horizon: int = 14) -> DataFrame:
    """Forecast of each region's signal 1..horizon days past its last day with a signal.

    One direct linear model per (region, horizon h) predicts the signal h rows
    ahead from today's signal, its trailing 7-day mean and the shock index of
    each of the last 7 days (a missing shock counts as no change). It is fitted
    on the region's own history with distributed sums and applied to the
    region's last row that has a signal. ``fit_rmse`` is the in-sample error, ``train_rows`` the
    usable rows.
    """
    feats = _forecast_features(daily, horizon)
    stacked = feats.select(
        "region",
        *FORECAST_FEATURES,
        F.posexplode(F.array(*[F.col(f"_target_{h}") for h in range(1, horizon + 1)])).alias("_h", "target"),
    ).withColumn("horizon_days", (F.col("_h") + 1).cast("int"))
    coefs = fit_wide(stacked, ["region", "horizon_days"], FORECAST_FEATURES, "target", "region string, horizon_days int")
    last = feats.where(F.col("_from_end") == 1).select("region", F.col("day").alias("origin_day"), *FORECAST_FEATURES)
    prediction = F.col("b0")
    for i, f in enumerate(FORECAST_FEATURES, start=1):
        prediction = prediction + F.col(f"b{i}") * F.col(f)
    return coefs.join(last, "region").select(
        "region",
        "horizon_days",
        "origin_day",
        F.date_add("origin_day", F.col("horizon_days")).alias("target_day"),
        prediction.alias("forecast"),
        F.col("used_rows").alias("train_rows"),
        F.col("rmse").alias("fit_rmse"),
    )


def lag_significance(daily: DataFrame, max_lag: int = MAX_LAG, permutations: int = 49) -> DataFrame:
    """Permutation test of each region's best lag correlation.

    The signal is rotated against the shock index by ``permutations`` circular
    shifts spread evenly over the series (a rotation keeps each series'
    autocorrelation but breaks its alignment). Shifts of up to ``max_lag`` rows in
    either direction are left out, since one of the lags would undo them. A series
    with fewer other shifts than ``permutations`` is too short: its p-value is NULL. For each rotation the whole lag
    profile is recomputed exactly as for the observed data and its best
    correlation kept. ``p_value = (1 + exceed) / (1 + permutations)``, where
    ``exceed`` counts rotations whose best correlation reaches the observed one.
    A region's series is gathered once, as an array, and rotated there.
    """

    def test(shock: np.ndarray, signal: np.ndarray) -> tuple:
        shock, signal = np.nan_to_num(shock), np.nan_to_num(signal)
        profile = lagged_correlations(shock, signal, max_lag)
        best = int(np.argmax(profile.round(12)))
        free = len(shock) - 2 * max_lag - 1
        if free < permutations:
            return best, profile[best], 0, 0, None
        shifts = [max_lag + 1 + number * free // permutations for number in range(permutations)]
        rotated = [lagged_correlations(shock, np.roll(signal, shift), max_lag).round(12).max() for shift in shifts]
        exceed = int((np.array(rotated) >= profile[best].round(12)).sum())
        return best, profile[best], permutations, exceed, (exceed + 1) / (permutations + 1)

    result = "lag_days int, correlation double, permutations bigint, exceed bigint, p_value double"
    return map_series(daily, "region", ["shock_index", "signal"], test, result)


def search_causality(daily: DataFrame, lags: int = MAX_LAG) -> DataFrame:
    """Whether past food shocks help to predict each region's search signal (a Granger test).

    The full model explains the signal by its own last ``lags`` rows and those of the shock
    index, the restricted one by its own alone. Both are fitted by least squares over the
    rows where all these values exist, ``used_rows`` in number. ``f_stat`` compares their
    errors, and ``p_value`` is the probability of a larger one by chance, to 6 decimals.
    Both are NULL with too few rows, with linearly dependent terms (a constant series, for
    instance) or when the full model leaves no error. The scale of a series has no effect.
    """

    def test(shock: np.ndarray, signal: np.ndarray) -> tuple:
        if len(signal) <= lags:
            return 0, None, None
        past = [np.lib.stride_tricks.sliding_window_view(values[:-1], lags) for values in (signal, shock)]
        rows = np.column_stack([np.ones(len(signal) - lags), *past, signal[lags:]])
        rows = rows[np.isfinite(rows).all(axis=1)]
        value, chance = compare_nested(rows[:, :-1], rows[:, -1], lags)
        return len(rows), value, None if chance is None else round(chance, 6)

    return map_series(daily, "region", ["shock_index", "signal"], test, "used_rows bigint, f_stat double, p_value double")
