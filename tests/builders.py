"""Small raw tables built row by row for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelshock.sources.tables import LANDED_FILES_SCHEMA, PRICE_CELLS_SCHEMA, TREND_ROWS_SCHEMA


def price_cells(spark: SparkSession, workbooks: dict[str, dict[str, dict[str, str | None]]]) -> DataFrame:
    """``{file_path: {item_label: {day_label: cell_text}}}`` to price cells."""
    rows = []
    for path, items in workbooks.items():
        for row_no, (item, cells) in enumerate(items.items(), start=1):
            for col_no, (day_label, text) in enumerate(cells.items(), start=3):
                rows.append((path, row_no, col_no, item, day_label, text))
    return spark.createDataFrame(rows, PRICE_CELLS_SCHEMA)


def trend_rows(spark: SparkSession, files: dict[str, list[tuple[str | None, str | None]]]) -> DataFrame:
    """``{file_path: [(time_text, value_text), ...]}`` to trend rows."""
    rows = [(path, t, v) for path, lines in files.items() for t, v in lines]
    return spark.createDataFrame(rows, TREND_ROWS_SCHEMA)


def landed_files(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LANDED_FILES_SCHEMA)
