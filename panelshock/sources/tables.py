"""Readers for the three raw tables, with declared schemas.

``price_cells`` holds one row per decoded workbook cell below the header,
``trend_rows`` one row per data line of a search-index CSV export, and
``landed_files`` one row per file that arrived in the raw area. Declaring the
schema keeps the scan from inferring types and lets Catalyst prune columns
and push filters straight into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE_CELLS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("col_no", T.IntegerType()),
        T.StructField("item_label", T.StringType()),
        T.StructField("day_label", T.StringType()),
        T.StructField("cell_text", T.StringType()),
    ]
)

TREND_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("time_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("header_line", T.StringType()),
    ]
)

SCHEMAS = {
    "price_cells": PRICE_CELLS_SCHEMA,
    "trend_rows": TREND_ROWS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def price_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price cells. The price jobs repartition them by series after a cheap filter,
    which spreads the parsing without a shuffle of its own."""
    return read_table(spark, data_dir, "price_cells")


def trend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search-export rows."""
    return read_table(spark, data_dir, "trend_rows")


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")
