"""Publishing tables to a relational database over JDBC, for the dashboard.

The caller gives the JDBC URL, the target table names and the connection
properties (user, password, driver). Each write replaces the target table
and inserts in batches; the executors write their partitions in parallel,
capped at ``max_connections`` concurrent connections so the database is not
flooded. Results are read back from the database, so a caller sees what was
actually stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelshock.config import JDBC_BATCH_SIZE


def replace_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    batch_size: int = JDBC_BATCH_SIZE,
    max_connections: int = 8,
) -> None:
    """Drops and recreates ``table`` with the rows of ``df``, ``batch_size`` rows per insert batch.

    Writing a second time leaves the same table. Doubles are written as they
    are; the tables published here hold NULLs, never NaN.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "false")
        .option("batchsize", str(batch_size))
        .option("numPartitions", str(max_connections))
        .jdbc(url, table, properties=properties)
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def gold_publish(
    panel: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = JDBC_BATCH_SIZE
) -> DataFrame:
    """Replaces ``table`` with the shock panel and returns the table as read back."""
    replace_table(panel, url, table, properties, batch_size)
    return read_table(panel.sparkSession, url, table, properties).select(*panel.columns)


def analytics_publish(
    tables: dict[str, DataFrame],
    url: str,
    properties: dict[str, str],
    target_names: dict[str, str] | None = None,
    batch_size: int = JDBC_BATCH_SIZE,
) -> DataFrame:
    """Publishes each named table (e.g. shock_summary, best_lag, item_correlation) to
    its own database table and returns ``table_name, row_count`` as read back."""
    target_names = target_names or {}
    counts = []
    for name, df in tables.items():
        target = target_names.get(name, name)
        replace_table(df, url, target, properties, batch_size)
        stored = read_table(df.sparkSession, url, target, properties)
        counts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
