"""Parquet layer store: the silver, gold and analytics tables under one root folder.

A full write replaces a table's folder. Tables whose rows each belong to one region
can also be refreshed in part: a refresh writes the new rows of its regions to one
folder of its own, ``run=<n>``, sorted by region, and then names those regions in the
table's index, ``_regions``. A region's current rows are those of the last run that
names it, or of the last full write. So the number of folders follows the refreshes,
not the regions, and a refresh that stopped before its index was written changes
nothing. The next full write folds all runs into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column order and types of every stored table.
SCHEMAS: dict[str, str] = {
    "price_silver": "day date, item string, price double, region string",
    "signal_silver": "day date, month date, region string, signal_raw double, anchor double, signal double",
    "shock_panel": "day date, region string, item string, price double, shock double, signal double",
    "region_daily": "day date, region string, shock_index double, signal double",
    "lag_profile": "region string, lag_days int, correlation double",
    "best_lag": "region string, lag_days int, correlation double",
    "item_correlation": "region string, item string, correlation double",
    "shock_summary": "region string, mean_abs_shock double, max_shock double, shock_days bigint",
    "price_quarantine": "region string, file_name string, item string, day date, cell_text string",
}

# Key columns of each table; files are sorted by them, so Parquet min/max statistics
# let a reader skip row groups outside a day range.
KEYS: dict[str, tuple[str, ...]] = {
    "price_silver": ("region", "item", "day"),
    "signal_silver": ("region", "day"),
    "shock_panel": ("region", "item", "day"),
    "region_daily": ("region", "day"),
    "lag_profile": ("region", "lag_days"),
    "best_lag": ("region",),
    "item_correlation": ("region", "item"),
    "shock_summary": ("region",),
}

# Tables whose rows each belong to one region, so that a refresh can replace some regions.
BY_REGION = (
    "price_silver",
    "signal_silver",
    "shock_panel",
    "region_daily",
    "lag_profile",
    "best_lag",
    "item_correlation",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def schema_of(name: str) -> str:
    """The table's schema as a DDL string."""
    return SCHEMAS[name]


def columns_of(name: str) -> list[str]:
    return [field.strip().split(" ")[0] for field in SCHEMAS[name].split(",")]


INDEX_SCHEMA = "region string, run bigint"


#: Tables whose jobs leave all rows of a region in one partition.
LIE_BY_REGION = ("price_silver", "signal_silver", "shock_panel", "region_daily")


def _sorted_rows(df: DataFrame, name: str) -> DataFrame:
    """A region's rows lie together in one file, in key order. The largest tables come that
    way from their jobs and aren't shuffled again. Every stored layer holds at
    most (items x calendar days) rows per region, so a region is bounded whatever the
    raw volume."""
    rows = df.select(*columns_of(name))
    return (rows if name in LIE_BY_REGION else rows.repartition("region")).sortWithinPartitions(*KEYS[name])


def _index_path(root: str, name: str) -> str:
    return f"{table_path(root, name)}/_regions"


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Replaces a stored table in full."""
    path = table_path(root, name)
    if name not in BY_REGION:
        df.select(*columns_of(name)).write.mode("overwrite").parquet(path)
        return
    rows = _sorted_rows(df, name).withColumn("run", F.lit(0).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("run").parquet(path)
    commit_run(df.sparkSession.createDataFrame([], "region string"), root, name, 0)


def write_run(df: DataFrame, root: str, name: str, run: int) -> DataFrame:
    """Writes the new rows of some regions as run ``run`` and returns them as stored. They
    count only once ``commit_run`` has named their regions."""
    path = f"{table_path(root, name)}/run={run}"
    _sorted_rows(df, name).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema_of(name)).parquet(path)


def commit_run(regions: DataFrame, root: str, name: str, run: int) -> None:
    """Makes run ``run`` the current one of ``regions``, including regions it holds no rows of."""
    index = regions.select("region", F.lit(run).cast("bigint").alias("run"))
    index.coalesce(1).write.mode("overwrite").parquet(f"{_index_path(root, name)}/{run}")


def _read_index(spark: SparkSession, root: str, names: Sequence[str]) -> DataFrame:
    reader = spark.read.schema(INDEX_SCHEMA).option("recursiveFileLookup", "true")
    return reader.parquet(*[_index_path(root, name) for name in names])


def next_run(spark: SparkSession, root: str) -> int:
    """A number above those of all runs that any table under ``root`` has committed."""
    return (_read_index(spark, root, BY_REGION).agg(F.max("run")).first()[0] or 0) + 1


def read_table(spark: SparkSession, root: str, name: str, before_run: int | None = None) -> DataFrame:
    """Current rows of a stored table, with its declared schema and column order. A job that
    writes run ``before_run`` of the same table reads only the files of earlier runs."""
    path = table_path(root, name)
    if name not in BY_REGION:
        return spark.read.schema(schema_of(name)).parquet(path).select(*columns_of(name))
    rows = spark.read.schema(f"{schema_of(name)}, run bigint").parquet(path)
    if before_run is not None:
        rows = rows.where(F.col("run") < before_run)
    current = _read_index(spark, root, [name]).groupBy("region").agg(F.max("run").alias("_current"))
    joined = rows.join(current, "region", "left")
    return joined.where(F.col("run") == F.coalesce("_current", F.lit(0))).select(*columns_of(name))
