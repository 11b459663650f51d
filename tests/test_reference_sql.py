"""Each job against its DuckDB statement over the same raw tables."""

import os

import pytest

from panelshock import jobs
from panelshock.plans import sql as reference
from tests.frames import assert_same, duck, duck_rows, spark_rows

SCALE = os.environ.get("PANELSHOCK_TEST_SCALE", "sf0.01")

CHECKED = [name for name in reference.available() if hasattr(jobs, name)]


@pytest.fixture(scope="module")
def con(data_root):
    return duck(f"{data_root}/{SCALE}")


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql(spark, data_root, con, name):
    df = getattr(jobs, name)(spark, f"{data_root}/{SCALE}")
    cols, expected = duck_rows(con, reference.reference_sql(name))
    assert df.columns == cols
    assert_same(spark_rows(df), expected, cols)
