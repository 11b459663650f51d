"""Edge cases of parsing, file roles, failures and undefined statistics."""

import datetime as dt
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelshock.functions.parsing import day_label_date, decimal_number, price_number
from panelshock.functions.stats import pairwise, pearson_or_zero, zero_filled
from panelshock.operators.ranking import best_per_group
from panelshock.plans import analytics, files, gold, silver
from tests import builders


def test_price_text(spark):
    texts = ["12,500", "12500", "12500.0", " 13,250.5 ", "0", "-", "nan", "<1", "12d", "n/a", " ", "", "Infinity", "1e5", ".5", "+7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", price_number("t").alias("p"))
    got = {r["t"]: r["p"] for r in df.collect()}
    assert got["12,500"] == got["12500"] == got["12500.0"] == 12500.0
    assert got[" 13,250.5 "] == 13250.5 and got["0"] == 0.0 and got["+7"] == 7.0
    for bad in ["-", "nan", "<1", "12d", "n/a", " ", "", "Infinity", "1e5", ".5"]:
        assert got[bad] is None, bad


def test_day_labels(spark):
    labels = ["04/01/2021", "4/1/2021", "04/ 01/ 2021", "31/02/2021", "Keterangan", "2021-01-04", "001/1/2021", "29/02/2024"]
    df = spark.createDataFrame([(t,) for t in labels], "t string").select("t", day_label_date("t").alias("d"))
    got = {r["t"]: r["d"] for r in df.collect()}
    assert got["04/01/2021"] == got["4/1/2021"] == got["04/ 01/ 2021"] == got["2021-01-04"] == dt.date(2021, 1, 4)
    assert got["29/02/2024"] == dt.date(2024, 2, 29)
    assert got["31/02/2021"] is None and got["Keterangan"] is None and got["001/1/2021"] is None


def test_decimal_values(spark):
    df = spark.createDataFrame([("20",), ("<1",), (None,), (" 7 ",)], "t string").select(decimal_number("t").alias("v"))
    assert [r["v"] for r in df.collect()] == [20.0, None, None, 7.0]


def test_file_roles_and_regions(spark):
    landed = builders.landed_files(
        spark,
        [
            (1, "pihps/west a+b/book 2021.xlsx", 1, dt.datetime(2022, 1, 1), None),
            (2, "pihps/west a+b/~$book 2021.xlsx", 1, dt.datetime(2022, 1, 1), None),
            (3, "pihps/template.xlsx", 1, dt.datetime(2022, 1, 1), None),
            (4, "trends/west a+b/anchor_west a+b.csv", 1, dt.datetime(2022, 1, 1), '"Time","bansos"'),
            (5, "trends/west a+b/Old_ANCHOR.csv", 1, dt.datetime(2022, 1, 1), '"Time","bansos"'),
            (6, "trends/west a+b/westab2021.csv", 1, dt.datetime(2022, 1, 1), '"Time,""bansos"""'),
            (7, "trends/export.csv", 1, dt.datetime(2022, 1, 1), "Time,bansos,extra"),
            (8, "pihps/a/b/c.xlsx", 1, dt.datetime(2022, 1, 1), None),
        ],
    )
    roles = {r["file_path"]: (r["role"], r["region"]) for r in files.file_roles(landed).collect()}
    assert roles["pihps/west a+b/book 2021.xlsx"] == ("workbook", "west a+b")
    assert roles["pihps/west a+b/~$book 2021.xlsx"] == ("ignored", None)
    assert roles["pihps/template.xlsx"] == ("ignored", None)
    assert roles["trends/west a+b/anchor_west a+b.csv"] == ("anchor", "west a+b")
    assert roles["trends/west a+b/Old_ANCHOR.csv"] == ("ignored", None)
    assert roles["trends/west a+b/westab2021.csv"] == ("daily", "west a+b")
    assert roles["pihps/a/b/c.xlsx"] == ("ignored", None)
    scanned = {r["file_path"] for r in files.region_folder_scan(landed).collect()}
    assert "pihps/a/b/c.xlsx" not in scanned and "trends/export.csv" not in scanned and len(scanned) == 5
    headers = {r["file_path"]: r for r in files.csv_header_dialects(landed).collect()}
    assert headers["trends/west a+b/westab2021.csv"]["dialect"] == "wrapped"
    assert headers["trends/west a+b/westab2021.csv"]["names"] == ["Time", "bansos"]
    assert headers["trends/west a+b/anchor_west a+b.csv"]["dialect"] == "plain"
    assert headers["trends/west a+b/anchor_west a+b.csv"]["valid"] is True
    assert (headers["trends/export.csv"]["dialect"], headers["trends/export.csv"]["valid"]) == ("other", False)


def test_near_miss_labels_are_dropped(spark):
    cells = builders.price_cells(
        spark,
        {
            "pihps/r/b.xlsx": {
                "Beras": {"01/01/2021": "100"},
                "beras": {"01/01/2021": "100"},
                "Beras ": {"01/01/2021": "100"},
                "Beras Premium": {"01/01/2021": "100"},
            }
        },
    )
    assert [r["item"] for r in silver.price_silver(cells).collect()] == ["Beras"]


def test_series_without_price_stays_null(spark):
    cells = builders.price_cells(spark, {"pihps/r/b.xlsx": {"Beras": {"01/01/2021": "-", "03/01/2021": None}}})
    assert [r["price"] for r in silver.price_silver(cells).orderBy("day").collect()] == [None, None, None]


def test_repeated_price_key_fails(spark):
    cells = builders.price_cells(
        spark, {"pihps/r/a.xlsx": {"Beras": {"01/01/2021": "1"}}, "pihps/r/b.xlsx": {"Beras": {"1/1/2021": "2"}}}
    )
    with pytest.raises(PySparkException, match="repeated series day"):
        silver.price_silver(cells).collect()


def test_missing_anchor_file_and_repeated_month_fail(spark):
    no_anchor = builders.trend_rows(spark, {"trends/r/r.csv": [("2021-01-01", "5")]})
    with pytest.raises(PySparkException, match="no anchor file"):
        silver.signal_silver(no_anchor).collect()
    assert silver.signal_silver(no_anchor, require_anchor_file=False).first()["signal"] is None
    repeated = builders.trend_rows(
        spark,
        {"trends/r/r.csv": [("2021-01-01", "5")], "trends/r/anchor_r.csv": [("2021-01-01", "5"), ("2021-01-01", "6")]},
    )
    with pytest.raises(PySparkException, match="repeated anchor month"):
        silver.signal_silver(repeated).collect()


def test_unreadable_day_fails(spark):
    rows = builders.trend_rows(spark, {"trends/r/r.csv": [("01/02/2021", "5")], "trends/r/anchor_r.csv": [("2021-01-01", "5")]})
    with pytest.raises(PySparkException, match="unreadable"):
        silver.signal_silver(rows).collect()


def test_zero_anchor_zeroes_month_and_ignored_files(spark):
    rows = builders.trend_rows(
        spark,
        {
            "trends/r/r.csv": [("2021-01-05", "40"), ("2021-01-06", "<1")],
            "trends/r/anchor_r.csv": [("2021-01-01", "0"), ("2021-02-01", "50")],
            "trends/r/Old_ANCHOR.csv": [("2021-01-01", "99")],
            "trends/root.csv": [("2021-01-05", "99")],
        },
    )
    got = {r["day"]: (r["signal_raw"], r["signal"]) for r in silver.signal_silver(rows).collect()}
    assert got == {dt.date(2021, 1, 5): (40.0, 0.0), dt.date(2021, 1, 6): (None, None)}


def test_zero_previous_price_gives_null_shock(spark):
    cells = builders.price_cells(spark, {"pihps/r/b.xlsx": {"Beras": {"01/01/2021": "0", "02/01/2021": "5"}}})
    signals = silver.signal_silver(builders.trend_rows(spark, {"trends/r/anchor_r.csv": [("2021-01-01", "5")]}))
    panel = gold.shock_panel(silver.price_silver(cells), signals)
    assert [r["shock"] for r in panel.orderBy("day").collect()] == [None, None]


def test_null_counts_as_zero_or_is_dropped(spark):
    df = spark.createDataFrame([(None, 5.0), (1.0, 2.0), (2.0, 4.0), (3.0, 6.0), (4.0, None)], "x double, y double")
    zero = df.agg(pearson_or_zero(zero_filled("x"), zero_filled("y"))).first()[0]
    px, py = pairwise("x", "y")
    pair = df.agg(pearson_or_zero(px, py)).first()[0]
    assert zero == pytest.approx(-0.393919, abs=1e-6)
    assert pair == pytest.approx(1.0)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_undefined_correlation_is_zero(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [("const", 1.0, 2.0), ("const", 1.0, 3.0), ("one", 1.0, 1.0), ("nulls", None, None)], "g string, x double, y double"
        )
        got = {r["g"]: r["r"] for r in df.groupBy("g").agg(pearson_or_zero("x", "y").alias("r")).collect()}
        assert got == {"const": 0.0, "one": 0.0, "nulls": 0.0}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_best_lag_prefers_highest_signed_then_smallest_lag(spark):
    profile = spark.createDataFrame(
        [("a", 0, -0.9), ("a", 1, 0.2), ("a", 2, 0.2), ("b", 0, 0.3), ("b", 1, 0.3 + 1e-15)],
        "region string, lag_days int, correlation double",
    )
    best = {r["region"]: r["lag_days"] for r in best_per_group(profile, ["region"]).collect()}
    assert best == {"a": 1, "b": 0}


def test_lead_counts_rows_across_a_gap(spark):
    daily = spark.createDataFrame(
        [("r", dt.date(2021, 1, 1), 1.0, 1.0), ("r", dt.date(2021, 1, 5), 2.0, 5.0), ("r", dt.date(2021, 1, 6), 3.0, 2.0)],
        "region string, day date, shock_index double, signal double",
    )
    lag1 = analytics.lag_profile(daily, max_lag=1).where("lag_days = 1").first()["correlation"]
    # Pairs by row: (1, 5), (2, 2), (3, NULL -> 0).
    expected = spark.createDataFrame([(1.0, 5.0), (2.0, 2.0), (3.0, 0.0)], "x double, y double").agg(
        pearson_or_zero("x", "y")
    ).first()[0]
    assert lag1 == pytest.approx(expected)


def test_results_do_not_depend_on_partitioning(spark):
    cells = builders.price_cells(
        spark, {"pihps/r/b.xlsx": {"Beras": {f"{d:02d}/01/2021": str(100 + d * (d % 3)) for d in range(1, 29, 2)}}}
    )
    one = sorted(map(tuple, silver.price_silver(cells.coalesce(1)).collect()))
    many = sorted(map(tuple, silver.price_silver(cells.repartition(7)).collect()))
    assert one == many and len(one) == 27


def test_scaling_prices_keeps_shocks(spark):
    rows = {f"{d:02d}/01/2021": str(100 + (d * 7) % 11) for d in range(1, 15)}
    scaled = {k: str(int(v) * 3) for k, v in rows.items()}
    signals = silver.signal_silver(builders.trend_rows(spark, {"trends/r/anchor_r.csv": [("2021-01-01", "5")]}))
    a = gold.shock_panel(silver.price_silver(builders.price_cells(spark, {"pihps/r/b.xlsx": {"Beras": rows}})), signals)
    b = gold.shock_panel(silver.price_silver(builders.price_cells(spark, {"pihps/r/b.xlsx": {"Beras": scaled}})), signals)
    sa = [r["shock"] for r in a.orderBy("day").collect()]
    sb = [r["shock"] for r in b.orderBy("day").collect()]
    assert sa[0] is None and sb[0] is None
    assert sa[1:] == pytest.approx(sb[1:])


def test_forward_fill_is_idempotent(spark):
    from panelshock.operators.series import FILL_FORWARD, densify

    df = spark.createDataFrame(
        [("r", "i", dt.date(2021, 1, 2), None), ("r", "i", dt.date(2021, 1, 3), 5.0), ("r", "i", dt.date(2021, 1, 6), None)],
        "region string, item string, day date, price double",
    )
    once = densify(df, ["region", "item"], "price", fill=FILL_FORWARD)
    twice = densify(once, ["region", "item"], "price", fill=FILL_FORWARD)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert [r["price"] for r in once.orderBy("day").collect()] == [None, 5.0, 5.0, 5.0, 5.0]


def test_header_dialect_edge_cases(spark):
    landed = builders.landed_files(
        spark,
        [
            (1, "trends/r/a.csv", 1, dt.datetime(2022, 1, 1), None),
            (2, "trends/r/b.csv", 1, dt.datetime(2022, 1, 1), '"time","bansos"'),
            (3, "trends/r/c.csv", 1, dt.datetime(2022, 1, 1), ' "Time" , "bansos" '),
            (4, "trends/r/d.csv", 1, dt.datetime(2022, 1, 1), '"Time,""bansos"",x"'),
            (5, "pihps/r/e.xlsx", 1, dt.datetime(2022, 1, 1), None),
        ],
    )
    got = {r["file_path"]: r for r in files.csv_header_dialects(landed).collect()}
    assert set(got) == {"trends/r/a.csv", "trends/r/b.csv", "trends/r/c.csv", "trends/r/d.csv"}
    assert (got["trends/r/a.csv"]["dialect"], got["trends/r/a.csv"]["fields"], got["trends/r/a.csv"]["valid"]) == ("other", None, False)
    assert got["trends/r/b.csv"]["valid"] is False
    assert (got["trends/r/c.csv"]["dialect"], got["trends/r/c.csv"]["names"]) == ("plain", ["Time", "bansos"])
    assert (got["trends/r/d.csv"]["dialect"], got["trends/r/d.csv"]["names"]) == ("wrapped", ["Time", "bansos", "x"])
    assert got["trends/r/d.csv"]["valid"] is False


def test_very_long_header_lines_give_a_row(spark):
    lines = {"a": '"' + "x" * 1_000_000 + '"', "b": '"' + '""' * 500_000 + '",b', "c": "y" * 1_000_000 + ",b"}
    landed = builders.landed_files(spark, [(i, f"trends/a/{name}.csv", 1, dt.datetime(2022, 1, 1), line) for i, (name, line) in enumerate(lines.items())])
    found = {r["file_path"][-5]: (r["fields"], r["dialect"], r["valid"]) for r in files.csv_header_dialects(landed).collect()}
    assert found == {"a": (1, "wrapped", False), "b": (2, "plain", False), "c": (2, "plain", False)}


def test_unreadable_anchor_dates_fail(spark):
    daily = {"trends/a/a.csv": [("2021-12-01", "10")]}
    empty = builders.trend_rows(spark, daily | {"trends/a/anchor_a.csv": [("2021-12-01", "50"), (None, "1"), ("", "2")]})
    assert silver.signal_silver(empty).count() == 1 and silver.anchor_csv_scan(empty).count() == 1
    bad = builders.trend_rows(spark, daily | {"trends/a/anchor_a.csv": [("2021-12-01", "50"), ("2022-13-01", "1")]})
    for job in (silver.signal_silver, silver.anchor_csv_scan):
        with pytest.raises(Exception, match="unreadable .*2022-13-01"):
            job(bad).collect()


def test_late_files_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(4)
    books, landed = {}, []
    for i in range(60):
        path = f"pihps/{chance.choice('ab')}/{i}.xlsx"
        first = dt.date(2021, 1, 1) + dt.timedelta(days=chance.randrange(25))
        books[path] = {"Beras": {first.strftime("%d/%m/%Y"): "1"}}
        landed.append((i, path, 1, dt.datetime(2022, 1, 1 + chance.randrange(20)), None))
    found = files.late_file_report(builders.landed_files(spark, landed), builders.price_cells(spark, books), builders.trend_rows(spark, {}))
    days = {path: dt.datetime.strptime(next(iter(items["Beras"])), "%d/%m/%Y") for path, items in books.items()}
    times = {path: time for _, path, _, time, _ in landed}
    expected = {p: sum(q.split("/")[1] == p.split("/")[1] and days[q] > days[p] and times[q] < times[p] for q in books) for p in books}
    assert {r["file_path"]: r["overtaken_by"] for r in found.collect()} == {p: n for p, n in expected.items() if n}
