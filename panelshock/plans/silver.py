"""Silver layer: raw cells and rows to typed, cleaned tables.

``price_silver`` turns workbook cells into a gap-free daily price panel per
(region, item); ``signal_silver`` merges overlapping daily search exports per
(region, day) and rescales them by the region's monthly anchor index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelshock.config import ALLOWED_ITEMS, PRICE_ROOT, SIGNAL_ROOT
from panelshock.functions import paths
from panelshock.functions.parsing import (
    decimal_number,
    month_start,
    strict_iso_date,
    with_day,
    with_price,
)
from panelshock.operators.series import FILL_BOTH, densify
from panelshock.session import by_region

SERIES_KEYS = ("region", "item")

#: Search rows that one task gets, on average. It merges them and then sorts them for three
#: windows, so that each takes several times the memory of a price cell.
SEARCH_ROWS_PER_TASK = 250_000


# ---------------------------------------------------------------- prices


def workbook_cells(cells: DataFrame) -> DataFrame:
    """Cells of kept workbooks (``pihps/<region>/<name>.xlsx``, no ``~$`` lock files,
    nothing in the root), tagged with region and file name; texts unchanged."""
    return cells.where(F.col("file_path").startswith(PRICE_ROOT + "/") & paths.is_workbook("file_path")).select(
        paths.region_of("file_path").alias("region"),
        paths.file_name_of("file_path").alias("file_name"),
        "row_no",
        "col_no",
        F.col("item_label").alias("item"),
        F.col("day_label").alias("day_text"),
        F.col("cell_text").alias("price_text"),
    )


def _of_files(df: DataFrame, files: DataFrame | None) -> DataFrame:
    """Rows of ``files`` (region, file_name), or all of them if that is None. A region's file
    names are joined as one list, so that rows which lie by region stay where they are."""
    if files is None:
        return df
    names = files.groupBy("region").agg(F.collect_set("file_name").alias("_names"))
    return df.join(names, "region").where(F.array_contains("_names", F.col("file_name"))).drop("_names")


def kept_price_cells(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Cells the price job uses: kept workbooks, allowed item labels matched exactly,
    and day labels that parse to a date.

    Columns: region, file_name, item, day, cell_text, price (parsed, NULL when not a number).
    The label and root tests are pushed into the Parquet scan. The cells are then
    hash-partitioned by region, which serves the series windows and the region-day means
    alike, so the text parsing runs spread over the shuffle partitions instead of the input
    splits.
    """
    return parsed_price_cells(cells, items).where(F.col("day").isNotNull())


def parsed_price_cells(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS, files: DataFrame | None = None) -> DataFrame:
    """As :func:`kept_price_cells`, but cells whose day label does not parse are kept
    with a NULL day, for operators that skip them themselves."""
    kept = cells.where(F.col("item_label").isin(list(items)))
    spread = _of_files(by_region(workbook_cells(kept), cells), files)
    parsed = with_price(with_day(spread, "day_text", "day"), "price_text", "price")
    return parsed.select("region", "file_name", "item", "day", F.col("price_text").alias("cell_text"), "price")


def price_silver(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS, files: DataFrame | None = None) -> DataFrame:
    """Gap-free daily price panel: one row per (region, item) and every day from the
    series' first to last parsed day. A day's price is its own, else the latest
    earlier one, else the earliest later one; NULL when the series has none.
    A repeated (region, item, day) fails the job. ``files`` (region, file_name) limits it to
    the cells of these workbooks."""
    kept = parsed_price_cells(cells, items, files).select("region", "item", "day", "price")
    return densify(kept, SERIES_KEYS, "price", fill=FILL_BOTH).select("day", "item", "price", "region")


# ---------------------------------------------------------------- search signal


def _trend_files(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("file_path").startswith(SIGNAL_ROOT + "/"))


def daily_rows(rows: DataFrame) -> DataFrame:
    """Rows of daily exports: region, file_name, day (strict ISO date), signal_raw.

    Both CSV header dialects decode to the same rows upstream. Repeated days are
    kept. Non-empty time text that is no date fails the job.
    """
    return (
        _trend_files(rows)
        .where(paths.is_daily_export("file_path"))
        .select(
            paths.region_of("file_path").alias("region"),
            paths.file_name_of("file_path").alias("file_name"),
            strict_iso_date("time_text", "search export day").alias("day"),
            decimal_number("value_text").alias("signal_raw"),
        )
    )


def anchor_rows(rows: DataFrame) -> DataFrame:
    """Rows of the monthly anchor files ``trends/<region>/anchor_<region>.csv``:
    region, month (first of the month) and anchor. Non-empty time text that is no date
    fails the job."""
    return (
        _trend_files(rows)
        .where(paths.is_anchor_file("file_path"))
        .select(
            paths.region_of("file_path").alias("region"),
            month_start(strict_iso_date("time_text", "anchor month")).alias("month"),
            decimal_number("value_text").alias("anchor"),
        )
    )


def anchor_table(rows: DataFrame) -> DataFrame:
    """One anchor per (region, month); a month given twice for a region fails the job."""
    grouped = (
        anchor_rows(rows)
        .where(F.col("month").isNotNull())
        .groupBy("region", "month")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("anchor").alias("_anchor"))
    )
    repeated = F.raise_error(
        F.concat(F.lit("repeated anchor month: "), F.col("region"), F.lit(" "), F.col("month").cast("string"))
    )
    return grouped.select("region", "month", F.when(F.col("_n") > 1, repeated).otherwise(F.col("_anchor")).alias("anchor"))


def anchor_csv_scan(rows: DataFrame) -> DataFrame:
    """``anchor_table`` for building a panel: a region that has daily exports but no
    anchor file fails the job, since its signal could not be scaled."""
    kinds = _trend_files(rows).select(
        paths.region_of("file_path").alias("region"),
        paths.is_anchor_file("file_path").alias("_anchor_file"),
        paths.is_daily_export("file_path").alias("_daily"),
    )
    regions = kinds.where(F.col("_anchor_file") | F.col("_daily")).groupBy("region").agg(F.max("_anchor_file").alias("_has_file"))
    missing = F.raise_error(F.concat(F.lit("region has daily exports but no anchor file: "), F.col("region"))).cast("date")
    month = F.when(~F.col("_has_file"), missing).otherwise(F.col("month"))
    joined = regions.join(anchor_table(rows), "region", "left")
    return joined.select("region", month.alias("month"), "anchor").where(F.col("month").isNotNull())


# What the daily rows of a day, or the anchor rows of a month, add up to.
SIGNAL_PARTS = "region string, is_anchor boolean, date date, total double, given bigint, high double, rows bigint, dated boolean"


def _merged(parts: DataFrame, total: Column, given: Column, high: Column, rows: Column, is_anchor: Column, dated: Column, by: str) -> DataFrame:
    """One row per region, kind and date. The kind and a flag for rows with a date are
    carried as aggregate outputs, so that selecting one kind afterwards filters the merged
    rows instead of being pushed back into the scan. Both are booleans, which keeps the
    aggregate a hash aggregate."""
    merged = parts.groupBy("region", by, "date").agg(
        F.sum(total).alias("total"),
        F.sum(given).cast("bigint").alias("given"),
        F.max(high).alias("high"),
        F.sum(rows).cast("bigint").alias("rows"),
        F.max(is_anchor).alias("is_anchor"),
        F.max(dated).alias("dated"),
    )
    return merged.select("region", "is_anchor", "date", "total", "given", "high", "rows", "dated")


def signal_parts(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Daily values and anchors summed up in one scan and one shuffle, as ``SIGNAL_PARTS``;
    ``is_anchor`` tells anchor rows (date is the month) from daily rows (date is the day).
    Parts of different files can be merged later, by :func:`merge_signal_parts`. A region's
    parts lie in one partition, which later windows and joins by region build on. ``files``
    (region, file_name) limits them to the rows of these files."""
    kind = F.when(paths.is_daily_export("file_path"), F.lit("daily")).when(
        paths.is_anchor_file("file_path"), F.lit("anchor")
    )
    classified = _trend_files(rows).select(
        paths.region_of("file_path").alias("region"), paths.file_name_of("file_path").alias("file_name"), kind.alias("_kind"), "time_text", "value_text"
    ).where(F.col("_kind").isNotNull())
    day = strict_iso_date("time_text", "day of a search file")
    date = F.when(F.col("_kind") == "daily", day).otherwise(month_start(day))
    spread = _of_files(by_region(classified, rows, SEARCH_ROWS_PER_TASK), files)
    parsed = spread.select("region", "_kind", date.alias("date"), decimal_number("value_text").alias("value"))
    value = F.col("value")
    given = F.when(value.isNotNull(), 1).otherwise(0)
    return _merged(parsed, value, given, value, F.lit(1), F.col("_kind") == "anchor", F.col("date").isNotNull(), "_kind")


def merge_signal_parts(parts: DataFrame) -> DataFrame:
    """Parts of several sets of files as those of all of them."""
    return _merged(by_region(parts, rows_per_task=SEARCH_ROWS_PER_TASK).withColumn("_kind", F.col("is_anchor")), *map(F.col, ("total", "given", "high", "rows", "is_anchor", "dated")), "_kind")


def signal_silver(rows: DataFrame, require_anchor_file: bool = True, files: DataFrame | None = None) -> DataFrame:
    """One row per (region, day) present in the daily exports; missing days stay missing.

    signal_raw is the mean of the day's non-NULL values across all files, each
    repeated row counting; anchor is the region-month's anchor (NULL if none);
    signal = signal_raw * anchor / 100, not clipped. A region with daily rows but
    no anchor file fails the job (unless ``require_anchor_file`` is off, as while
    files are still arriving), as does a repeated anchor month. ``files`` (region,
    file_name) limits it to the rows of these files.
    """
    return signal_from_parts(signal_parts(rows, files), require_anchor_file)


def signal_from_parts(parts: DataFrame, require_anchor_file: bool = True) -> DataFrame:
    """:func:`signal_silver` from merged parts. The anchors reach the days through windows
    (by region-month, then by region on the same partitioning), so there is no join."""
    merged = parts.withColumn("month", month_start("date")).withColumn("mean", F.try_divide("total", "given"))
    is_anchor = F.col("is_anchor")
    dated_anchor = is_anchor & F.col("dated")
    of_month = Window.partitionBy("region", "month")
    of_region = Window.partitionBy("region")
    repeated = F.raise_error(
        F.concat(F.lit("repeated anchor month: "), F.col("region"), F.lit(" "), F.col("month").cast("string"))
    )
    # The repeat check runs inside a window aggregate over all of the region's merged
    # rows, anchors included, and feeds the anchor column, so it is neither pruned
    # nor skipped for months that have no daily rows.
    region_checked = F.max(F.when(dated_anchor & (F.col("rows") > 1), repeated).otherwise(F.lit(False))).over(of_region)
    anchored = merged.select(
        "*",
        F.max(F.when(dated_anchor, F.col("high"))).over(of_month).alias("_anchor"),
        F.max(is_anchor).over(of_region).alias("_has_anchor"),
        region_checked.alias("_repeated"),
    ).withColumn("anchor", F.when(F.col("_repeated"), F.lit(None)).otherwise(F.col("_anchor")))
    days = anchored.where(~F.col("is_anchor") & F.col("dated"))
    no_anchor_file = F.raise_error(F.concat(F.lit("region has daily exports but no anchor file: "), F.col("region")))
    missing = ~F.col("_has_anchor") & F.lit(require_anchor_file)
    signal = F.when(missing, no_anchor_file).otherwise(F.col("mean") * F.col("anchor") / F.lit(100.0))
    return days.select(
        F.col("date").alias("day"),
        "month",
        "region",
        F.col("mean").alias("signal_raw"),
        "anchor",
        signal.cast("double").alias("signal"),
    )
