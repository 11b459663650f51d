"""Releases on small stored tables: switched at once, bounded in number, taken back."""

import os

import pytest
from panelshock.sources import layers, releases


def store(spark, root, value, keep=2):
    def write(folder):
        for name in ("one", "two"):
            spark.createDataFrame([(name, value)], "name string, value int").write.mode("overwrite").parquet(f"{folder}/{name}")

    return releases.add_release(spark, root, write, keep)


def current(spark, root):
    folder = releases.release_root(spark, root)
    return {row.value for name in ("one", "two") for row in spark.read.parquet(f"{folder}/{name}").collect()}


@pytest.fixture
def root(spark, tmp_path):
    releases.start_releases(spark, str(tmp_path))
    return str(tmp_path)


def test_releases_switch_at_once_and_take_few_folders(spark, root):
    for number in range(1, 12):
        assert store(spark, root, number * 10) == number
        assert current(spark, root) == {number * 10}
        assert [kept.release for kept in releases.list_releases(spark, root)] == [number - 1, number][-min(number, 2) :]
    assert len([name for name in os.listdir(root) if name.startswith("slot=")]) == 3
    assert len(os.listdir(f"{root}/_releases")) <= releases.LOG_ENTRIES + 1


def test_roll_back_changes_no_table(spark, root):
    for value in (1, 2, 3):
        store(spark, root, value, keep=3)
    releases.roll_back(spark, root, 1)
    assert current(spark, root) == {1} and [kept.is_current for kept in releases.list_releases(spark, root)] == [True, False, False]
    values = releases.across_releases(spark, root, lambda folder: spark.read.parquet(f"{folder}/two")).collect()
    assert {(row.release, row.value, row.is_current) for row in values} == {(1, 1, True), (2, 2, False), (3, 3, False)}
    with pytest.raises(ValueError, match="not kept"):
        releases.roll_back(spark, root, 4)


def test_a_release_that_stops_part_way_changes_nothing(spark, root):
    store(spark, root, 1)

    def stop(folder):
        spark.createDataFrame([("one", 2)], "name string, value int").write.mode("overwrite").parquet(f"{folder}/one")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        releases.add_release(spark, root, stop)
    assert current(spark, root) == {1}
    assert store(spark, root, 3) == 2 and current(spark, root) == {3}


def test_no_release_yet(spark, root):
    with pytest.raises(ValueError, match="no such release"):
        releases.release_root(spark, root)
