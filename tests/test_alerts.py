"""Warnings and the signal's history on small made-up rows, worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from panelshock.plans import history
from tests import builders

START = dt.date(2021, 1, 1)


def _day(n):
    return START + dt.timedelta(days=n)


def _cells(spark, series):
    return builders.price_cells(
        spark, {f"pihps/a/{i}.xlsx": {item: {f"{_day(n):%d/%m/%Y}": text for n, text in enumerate(texts)}} for i, (item, texts) in enumerate(series.items())}
    )


def _index(spark, values):
    rows = [(region, _day(n), None if v is None else float(v)) for region, numbers in values.items() for n, v in enumerate(numbers)]
    return spark.createDataFrame(rows, "region string, day date, shock_index double")


def test_versions_of_a_day(spark):
    rows = builders.trend_rows(
        spark,
        {
            "trends/a/one.csv": [("2021-01-01", "10"), ("2021-02-01", "7")],
            "trends/a/two.csv": [("2021-01-01", "20")],
            "trends/a/never.csv": [("2021-01-01", "99")],
            "trends/a/anchor_a.csv": [("2021-01-01", "50")],
        },
    )
    times = {"one": 1, "anchor_a": 2, "two": 3}
    at = {name: dt.datetime(2022, 1, day) for name, day in times.items()}
    landed = builders.landed_files(spark, [(i, f"trends/a/{name}.csv", 1, when, None) for i, (name, when) in enumerate(at.items())])
    found = [tuple(r)[1:] for r in history.signal_history(rows, landed).orderBy("day", "valid_from").collect()]
    assert found == [
        (START, at["one"], at["anchor_a"], 10.0, None, None),
        (START, at["anchor_a"], at["two"], 10.0, 50.0, 5.0),
        (START, at["two"], None, 15.0, 50.0, 7.5),
        (dt.date(2021, 2, 1), at["one"], None, 7.0, None, None),
    ]
