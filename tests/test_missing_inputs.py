"""Inputs that are damaged, missing or too short are reported, not passed over."""

import datetime as dt
import math

import pytest

from panelshock.plans import files, models, silver


def test_region_without_anchor_file_fails_the_scan(spark):
    schema = "file_path string, time_text string, value_text string"
    rows = [("trends/a/anchor_a.csv", "2024-01-01", "50"), ("trends/a/a.csv", "2024-01-02", "7")]
    assert [tuple(r) for r in silver.anchor_csv_scan(spark.createDataFrame(rows, schema)).collect()] == [("a", dt.date(2024, 1, 1), 50.0)]
    with pytest.raises(Exception, match="no anchor file: b"):
        silver.anchor_csv_scan(spark.createDataFrame([*rows, ("trends/b/b.csv", "2024-01-02", "7")], schema)).collect()


def test_empty_header_fields_count(spark):
    lines = {",bansos": (2, "plain"), "Time,": (2, "plain"), "": (1, "wrapped"), ",": (2, "plain"), "a,,b": (3, "other"), '"Time,""bansos"""': (1, "wrapped")}
    rows = [(i, f"trends/a/{i}.csv", 1, dt.datetime(2024, 1, 1), line) for i, line in enumerate(lines)]
    landed = spark.createDataFrame(rows, "file_id bigint, file_path string, size_bytes bigint, landed_at timestamp_ntz, header_line string")
    found = {r["file_path"]: (r["fields"], r["dialect"]) for r in files.csv_header_dialects(landed).collect()}
    assert found == {f"trends/a/{i}.csv": expected for i, expected in enumerate(lines.values())}


def _daily(spark, days, lag, silent=0):
    """One region whose signal repeats the shock index ``lag`` days later."""
    shock = [math.sin(i * i * 0.7) ** 2 for i in range(days)]
    rows = [("a", dt.date(2023, 1, 1) + dt.timedelta(i), shock[i], 100 * shock[i - lag] if i < days - silent else None) for i in range(days)]
    return spark.createDataFrame(rows, "region string, day date, shock_index double, signal double")


def test_forecast_starts_at_the_last_signal(spark):
    found = models.signal_forecast(_daily(spark, 200, 20, silent=9), horizon=2).collect()
    assert len(found) == 2 and all(r["forecast"] is not None for r in found)
    assert {r["origin_day"] for r in found} == {dt.date(2023, 1, 1) + dt.timedelta(190)}


def test_strong_lag_has_the_lowest_p_value_and_short_series_none(spark):
    found = models.lag_significance(_daily(spark, 365, 20)).first()
    assert (found["lag_days"], found["p_value"]) == (20, pytest.approx(0.02))
    assert models.lag_significance(_daily(spark, 60, 5)).first()["p_value"] is None
