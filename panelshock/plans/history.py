"""Past states of the search signal, so that an earlier report can be reproduced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelshock.functions import paths
from panelshock.functions.parsing import decimal_number, month_start, strict_iso_date


def signal_history(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per version of each region-day's signal, valid from ``valid_from`` until
    ``valid_to`` (NULL for the current one).

    A version starts when a daily export with the day lands, and when the anchor file with its
    month lands later than the first of them. Its values are those of the files landed by
    then; without the anchor file, ``anchor`` and ``signal`` are NULL. Files that never landed
    are left out. A repeated anchor month fails the job, as does text that is no date.

    Rows are summed per file and date before anything is joined. The versions of a day are
    running sums over its landings, so no earlier state is computed anew.
    """
    is_anchor = paths.is_anchor_file("file_path")
    date = strict_iso_date("time_text", "day of a search file")
    parts = (
        rows.where(is_anchor | paths.is_daily_export("file_path"))
        .select("file_path", F.when(is_anchor, month_start(date)).otherwise(date).alias("date"), decimal_number("value_text").alias("value"))
        .groupBy("file_path", "date")
        .agg(F.sum("value").alias("total"), F.count("value").alias("given"), F.count(F.lit(1)).alias("rows"))
    )
    arrivals = landed.groupBy("file_path").agg(F.min("landed_at").cast("timestamp_ntz").alias("landed_at"))
    dated = parts.join(arrivals, "file_path").where(F.col("date").isNotNull()).withColumn("region", paths.region_of("file_path"))

    repeated = F.raise_error(F.concat(F.lit("repeated anchor month: "), F.col("region"), F.lit(" "), F.col("date").cast("string")))
    anchors = dated.where(is_anchor).select(
        "region",
        F.col("date").alias("month"),
        F.when(F.col("rows") > 1, repeated).otherwise(F.col("total")).alias("month_anchor"),
        F.col("landed_at").alias("anchored_at"),
    )
    landings = (
        dated.where(~is_anchor)
        .groupBy("region", F.col("date").alias("day"), "landed_at")
        .agg(F.sum("total").alias("total"), F.sum("given").alias("given"))
        .withColumn("month", month_start("day"))
        .join(anchors, ["region", "month"], "left")
    )
    in_order = Window.partitionBy("region", "day").orderBy("landed_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = landings.select(
        "*",
        F.try_divide(F.sum("total").over(so_far), F.sum("given").over(so_far)).alias("signal_raw"),
        F.lead("landed_at").over(in_order).alias("next_at"),
    )
    # An anchor that lands between two exports of the day splits the version between them.
    splits = (F.col("anchored_at") > F.col("landed_at")) & (F.col("next_at").isNull() | (F.col("anchored_at") < F.col("next_at")))
    spans = F.when(
        splits,
        F.array(
            F.struct(F.col("landed_at").alias("valid_from"), F.col("anchored_at").alias("valid_to")),
            F.struct(F.col("anchored_at").alias("valid_from"), F.col("next_at").alias("valid_to")),
        ),
    ).otherwise(F.array(F.struct(F.col("landed_at").alias("valid_from"), F.col("next_at").alias("valid_to"))))
    versions = states.select("region", "day", "signal_raw", "month_anchor", "anchored_at", F.explode(spans).alias("span")).select("*", "span.*")
    anchor = F.when(F.col("anchored_at") <= F.col("valid_from"), F.col("month_anchor"))
    return versions.withColumn("anchor", anchor).select(
        "region", "day", "valid_from", "valid_to", "signal_raw", "anchor", (F.col("signal_raw") * F.col("anchor") / 100).alias("signal")
    )
