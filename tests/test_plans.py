"""Plan shapes: the core jobs stay in the JVM, never gather all rows into one
partition, and keep their shuffle counts fixed whatever the data."""

import re

import pytest

from panelshock import jobs, session
from panelshock.plans import silver
from panelshock.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["price_silver", "signal_silver", "shock_panel", "region_daily", "lag_profile", "best_lag",
        "item_correlation", "item_lag_profile", "yearly_best_lag"]


@pytest.mark.parametrize("name", CORE)
def test_core_plans_stay_in_the_jvm_and_partitioned(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan, f"{name} evaluates Python: {python_node}"
    assert "SinglePartition" not in plan, f"{name} gathers rows into one partition"


def test_price_panel_is_one_shuffle(spark, data_root):
    plan = _plan(jobs.price_silver(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1


def test_tasks_follow_the_number_of_cells(spark, data_root, monkeypatch):
    def tasks():
        return int(re.search(r"hashpartitioning\(region#\d+, (\d+)\)", _plan(jobs.price_silver(spark, f"{data_root}/sf0.01")))[1])

    few = tasks()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1_000)
    assert tasks() > 10 * few


def test_reading_tasks_are_kept_small(spark, data_root):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        for given, used in (("128m", str(session.SPLIT_BYTES)), ("1m", "1m")):
            spark.conf.set(setting, given)
            jobs.price_silver(spark, f"{data_root}/sf0.01")
            assert spark.conf.get(setting) == used
    finally:
        spark.conf.set(setting, before)


def test_duplicate_audit_does_not_copy_its_cells(spark, data_root):
    plan = _plan(jobs.duplicate_price_keys(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange hashpartitioning") == 1 and "Expand" not in plan


def test_panel_is_not_shuffled_again_for_its_signal(spark, data_root):
    plan = _plan(jobs.item_lag_profile(spark, f"{data_root}/sf0.01"))
    assert not re.search(r"hashpartitioning\(region#\d+, (day|item)#", plan)


@pytest.fixture
def many_signals(spark):
    """Settings as with signals too many to broadcast, and more partitions than the panel has."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "999"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("name", ["item_lag_profile", "shock_panel", "shock_threshold", "approx_shock_quantiles", "signal_forecast", "region_volatility", "best_lag", "lag_profile_pairwise", "lag_regression", "lag_significance"])
def test_prices_stay_in_place_for_their_signal(spark, data_root, many_signals, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not re.search(r"hashpartitioning\(region#\d+, (999\), ENSURE|day#)", plan)


def test_lag_sweep_adds_one_shuffle(spark, data_root):
    daily = _plan(jobs.region_daily(spark, f"{data_root}/sf0.01"))
    profile = _plan(jobs.lag_profile(spark, f"{data_root}/sf0.01"))
    # The region-days stay where they are. Dealt anew, they'd come in partitions sized by bytes, of millions of rows each.
    assert profile.count("Exchange hashpartitioning") == daily.count("Exchange hashpartitioning")


def test_search_rows_come_in_smaller_tasks(spark, data_root, monkeypatch):
    monkeypatch.setattr(silver, "SEARCH_ROWS_PER_TASK", 100)
    rows = tables.trend_rows(spark, f"{data_root}/sf0.01")
    plan = _plan(silver.signal_silver(rows))
    assert int(re.search(r"hashpartitioning\(region#\d+, (\d+)\)", plan)[1]) == -(-rows.count() // 100)


def test_rows_of_given_files_stay_in_place(spark, data_root, many_signals):
    files = spark.createDataFrame([("a", "a.xlsx")], "region string, file_name string")
    plan = _plan(silver.price_silver(tables.price_cells(spark, f"{data_root}/sf0.01"), files=files))
    assert "hashpartitioning(file" not in plan and plan.count("hashpartitioning(region") <= 3


def test_top_k_reports_keep_only_k_rows_per_task(spark, data_root):
    plan = _plan(jobs.top_shock_days(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", ["shock_summary", "monthly_panel", "shock_event_response"])
def test_threshold_reads_the_stored_region_days(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert "Subquery" in plan and "price_cells" not in plan
    # The only single-partition exchange gathers one partial mean per task.
    assert plan.count("SinglePartition") == 1
    assert "partial_avg(shock_index" in plan
