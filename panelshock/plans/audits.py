"""Audits of the raw price cells and search rows, and of the silver tables.

These explain what the silver jobs keep, drop, fill or fail on: which labels
and texts parse, which cells are quarantined, which keys repeat, how complete
each series is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelshock.config import ALLOWED_ITEMS
from panelshock.functions.parsing import day_label_date, price_number, strip_outer_space
from panelshock.operators.series import FILL_BOTH, FILL_FORWARD, FILL_NONE, densify
from panelshock.plans.silver import (
    SERIES_KEYS,
    anchor_table,
    daily_rows,
    kept_price_cells,
    parsed_price_cells,
    workbook_cells,
)

# ---------------------------------------------------------------- price cells


def _normalized_label(c):
    """Lower case, outer white space trimmed, inner runs of white space collapsed to one space."""
    return F.lower(F.regexp_replace(strip_outer_space(c), r"\s+", " "))


def item_label_audit(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Every item label of the kept workbooks (NULL is its own row): its cells, its
    regions, whether the price job keeps it, and the allowed label it nearly matches."""
    near = F.create_map(*[v for item in items for v in (F.lit(" ".join(item.lower().split())), F.lit(item))])
    kept = F.coalesce(F.col("item").isin(list(items)), F.lit(False))
    return (
        workbook_cells(cells)
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("cells"), F.countDistinct("region").alias("regions"))
        .select(
            F.col("item").alias("item_label"),
            "cells",
            "regions",
            kept.alias("kept"),
            F.when(~kept, F.try_element_at(near, _normalized_label("item"))).alias("near_label"),
        )
    )


def day_label_parse(cells: DataFrame) -> DataFrame:
    """Each distinct non-NULL day header and the date it reads as (NULL if none)."""
    labels = cells.select("day_label").where(F.col("day_label").isNotNull()).distinct()
    return labels.select("day_label", day_label_date("day_label").alias("day"))


def price_text_parse(cells: DataFrame) -> DataFrame:
    """Each distinct non-NULL cell text and the price it reads as (NULL if not a price)."""
    texts = cells.select("cell_text").where(F.col("cell_text").isNotNull()).distinct()
    return texts.select("cell_text", price_number("cell_text").alias("price"))


def unparsed_price_cells(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Cells of kept series whose text is present (not only white space) but not a number."""
    return kept_price_cells(cells, items).where(
        F.col("cell_text").isNotNull() & (strip_outer_space("cell_text") != "") & F.col("price").isNull()
    ).select("region", "file_name", "item", "day", "cell_text")


def duplicate_price_keys(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """(region, item, day) keys given by two or more kept cells; empty exactly when the
    price job can run. prices_differ treats NULL as a value of its own."""
    # One distinct count needs no copies of the rows, which two would.
    grouped = kept_price_cells(cells, items).groupBy("region", "item", "day").agg(
        F.count(F.lit(1)).alias("cells"),
        F.countDistinct("file_name").alias("files"),
        F.min("price").alias("_lowest"),
        F.max("price").alias("_highest"),
        F.count("price").alias("_priced"),
    )
    some_priced = (F.col("_priced") > 0) & (F.col("_priced") < F.col("cells"))
    differ = some_priced | F.coalesce(F.col("_lowest") < F.col("_highest"), F.lit(False))
    return grouped.where(F.col("cells") > 1).select(
        "region", "item", "day", "cells", "files", differ.alias("prices_differ")
    )


def series_bounds(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """First and last parsed day of each kept series (priced or not), its days with a
    cell and its days with a parsed price."""
    return kept_price_cells(cells, items).groupBy(*SERIES_KEYS).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").alias("cell_days"),
        F.countDistinct(F.when(F.col("price").isNotNull(), F.col("day"))).alias("price_days"),
    )


def _series_cells(cells: DataFrame, items: Sequence[str]) -> DataFrame:
    return parsed_price_cells(cells, items).select("region", "item", "day", "price")


def calendar_densify(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Every calendar day of each kept series with its own parsed price; nothing filled."""
    return densify(_series_cells(cells, items), SERIES_KEYS, "price", fill=FILL_NONE).select(
        "day", "region", "item", "price"
    )


def forward_fill(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """The calendar of :func:`calendar_densify`, prices carried forward; leading gaps stay NULL."""
    return densify(_series_cells(cells, items), SERIES_KEYS, "price", fill=FILL_FORWARD).select(
        "day", "region", "item", "price"
    )


def _own_and_filled(cells: DataFrame, items: Sequence[str]) -> DataFrame:
    """The price panel with each day's own price beside the filled one, from one pass."""
    own = _series_cells(cells, items).withColumnRenamed("price", "own")
    return densify(own, SERIES_KEYS, "own", fill=FILL_NONE, also={"price": FILL_BOTH})


def series_coverage(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Per series: panel days, days with their own price, days filled from neighbours,
    days empty in both, and the filled share."""
    own, price = F.col("own"), F.col("price")
    return (
        _own_and_filled(cells, items)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count(own).alias("own_days"),
            F.count_if(own.isNull() & price.isNotNull()).alias("filled_days"),
            F.count_if(own.isNull() & price.isNull()).alias("empty_days"),
        )
        .withColumn("filled_share", F.col("filled_days") / F.col("days"))
    )


def yearly_price_summary(cells: DataFrame, items: Sequence[str] = ALLOWED_ITEMS) -> DataFrame:
    """Per series and calendar year: panel days, days with their own price, and the mean,
    lowest and highest filled price."""
    return (
        _own_and_filled(cells, items)
        .groupBy(*SERIES_KEYS, F.year("day").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.count("own").alias("own_days"),
            F.avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


# ---------------------------------------------------------------- search rows


def signal_overlap_audit(rows: DataFrame) -> DataFrame:
    """Region-days the daily exports give more than once, and how far the copies disagree."""
    return (
        daily_rows(rows)
        .where(F.col("day").isNotNull())
        .groupBy("region", "day")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_name").alias("files"),
            F.countDistinct("signal_raw").alias("distinct_values"),
            F.min("signal_raw").alias("low"),
            F.max("signal_raw").alias("high"),
            F.avg("signal_raw").alias("mean"),
        )
        .where(F.col("copies") > 1)
    )


def anchor_gaps(rows: DataFrame) -> DataFrame:
    """Region-months with daily rows but no anchor ('no_anchor'), or an anchor but no
    daily rows ('no_days')."""
    days = (
        daily_rows(rows)
        .where(F.col("day").isNotNull())
        .groupBy("region", F.trunc("day", "month").alias("month"))
        .agg(F.countDistinct("day").alias("days"))
    )
    anchors = anchor_table(rows).withColumn("_anchored", F.lit(True))
    joined = days.join(anchors, ["region", "month"], "full")
    issue = F.when(F.col("_anchored").isNull(), F.lit("no_anchor")).when(F.col("days").isNull(), F.lit("no_days"))
    return joined.where(F.col("_anchored").isNull() | F.col("days").isNull()).select(
        "region",
        "month",
        issue.alias("issue"),
        F.coalesce("days", F.lit(0)).cast("bigint").alias("days"),
        "anchor",
    )


def signal_gaps(signals: DataFrame) -> DataFrame:
    """Per region: first and last day of the signal series, days present and missing in
    between, days with a NULL signal and days whose anchor is 0."""
    return (
        signals.groupBy("region")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).alias("days_present"),
            F.count_if(F.col("signal").isNull()).alias("null_signal_days"),
            F.count_if(F.col("anchor") == 0).alias("zero_anchor_days"),
        )
        .withColumn(
            "days_missing",
            (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("bigint"),
        )
        .select("region", "first_day", "last_day", "days_present", "days_missing", "null_signal_days", "zero_anchor_days")
    )


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count for every column of each named table, one aggregate per table."""
    parts = []
    for table_name, df in tables.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_nulls_{i}") for i, c in enumerate(df.columns)],
        )
        entries = F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"_nulls_{i}").alias("nulls"))
                for i, c in enumerate(df.columns)
            ]
        )
        parts.append(
            counts.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(entries))
            .select("table_name", "column_name", "row_count", "nulls")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
