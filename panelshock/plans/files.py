"""Jobs over the landing log: which files arrived, what they are, how fresh each
region is, and which files arrived out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelshock.config import PRICE_ROOT, SIGNAL_ROOT
from panelshock.functions import paths
from panelshock.functions.parsing import day_label_date, iso_date, strip_outer_space
from panelshock.plans.silver import daily_rows, kept_price_cells

EXPECTED_HEADER = ("Time", "bansos")

# One CSV field with the comma before it: quoted (a doubled quote inside stands for
# one quote) or bare. The comma keeps the match of an empty field from being empty.
# Its runs never give characters back, so a field of any length needs no deep stack.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def region_folder_scan(landed: DataFrame) -> DataFrame:
    """Landed files exactly one folder below the ``pihps`` or ``trends`` root, with the
    folder as region; root, region and file name are kept as written."""
    return landed.where(paths.is_two_level("file_path") & paths.root_of("file_path").isin(PRICE_ROOT, SIGNAL_ROOT)).select(
        "file_path",
        paths.root_of("file_path").alias("root"),
        paths.region_of("file_path").alias("region"),
        paths.file_name_of("file_path").alias("file_name"),
    )


def file_roles(landed: DataFrame) -> DataFrame:
    """Each landed file as a 'workbook', 'daily' export, 'anchor' file or 'ignored';
    region is the folder for the first three roles."""
    role = paths.file_role("file_path")
    return landed.select(
        "file_path",
        role.alias("role"),
        F.when(role != paths.ROLE_IGNORED, paths.region_of("file_path")).alias("region"),
    )


def csv_header_dialects(landed: DataFrame) -> DataFrame:
    """The header line of every landed CSV read as one CSV record: field count, dialect
    ('wrapped' for one field, 'plain' for two, else 'other'), the column names and
    whether they are exactly Time and bansos."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), F.col("header_line")), F.lit(_CSV_FIELD), 1)
    unquoted = F.transform(fields, lambda f: F.coalesce(
        F.regexp_replace(F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2), f.substr(F.lit(2), F.length(f) - 2)), '""', '"'),
        f,
    ))
    n = F.size(fields)
    dialect = (
        F.when(F.col("header_line").isNull(), F.lit("other"))
        .when(n == 1, F.lit("wrapped"))
        .when(n == 2, F.lit("plain"))
        .otherwise(F.lit("other"))
    )
    raw_names = F.when(dialect == "wrapped", F.split(unquoted.getItem(0), ",")).otherwise(unquoted)
    names = F.transform(raw_names, lambda s: F.regexp_replace(strip_outer_space(s), '"', ""))
    return (
        landed.where(F.col("file_path").endswith(".csv"))
        .select("file_path", "header_line")
        .select(
            "file_path",
            F.when(F.col("header_line").isNotNull(), n).cast("int").alias("fields"),
            dialect.alias("dialect"),
            F.when(F.col("header_line").isNotNull(), names).alias("names"),
            F.coalesce(names == F.array(*[F.lit(x) for x in EXPECTED_HEADER]), F.lit(False)).alias("valid"),
        )
    )


def _file_periods(cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Earliest and latest parsed day of each workbook and each trend file."""
    workbook_days = cells.where(F.col("file_path").startswith(PRICE_ROOT + "/")).groupBy("file_path").agg(
        F.min(day_label_date("day_label")).alias("first_day"), F.max(day_label_date("day_label")).alias("last_day")
    )
    trend_days = rows.where(F.col("file_path").startswith(SIGNAL_ROOT + "/")).groupBy("file_path").agg(
        F.min(iso_date("time_text")).alias("first_day"), F.max(iso_date("time_text")).alias("last_day")
    )
    return workbook_days.unionByName(trend_days).where(F.col("first_day").isNotNull())


def late_file_report(landed: DataFrame, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Workbooks and daily exports that landed after another file of the same region and
    kind covering a later period; overtaken_by counts those files.

    The files of a region and kind are numbered by their first day, and the numbers halved
    again and again. Any two of them part in exactly one halving, the later period in the
    upper half. So each file in a lower half counts the earlier landings of the upper one,
    by a running count in landing order. A file takes part once per halving, which is
    the logarithm of the number of periods.
    """
    roles = file_roles(landed).where(F.col("role").isin(paths.ROLE_WORKBOOK, paths.ROLE_DAILY))
    files = roles.join(landed.select("file_path", "landed_at"), "file_path").join(
        _file_periods(cells, rows), "file_path"
    )
    by_period = Window.partitionBy("region", "role").orderBy("first_day")
    numbered = files.withColumn("number", F.dense_rank().over(by_period) - 1)
    last = F.max("number").over(Window.partitionBy("region", "role"))
    halved = (
        numbered.withColumn("last", last)
        .withColumn("bit", F.explode(F.expr("sequence(0, length(bin(last)) - 1)")))
        .withColumn("half", F.expr("shiftright(number, bit + 1)"))
        .withColumn("is_later", F.expr("shiftright(number, bit) % 2 = 1"))
    )
    # Of files that landed at the same time, the lower half comes first and counts no other.
    landed_before = Window.partitionBy("region", "role", "bit", "half").orderBy("landed_at", "is_later").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = halved.withColumn("overtaken", F.count_if("is_later").over(landed_before)).where(~F.col("is_later"))
    return (
        counted.groupBy("file_path", "region", "role", "first_day", "last_day", "landed_at")
        .agg(F.sum("overtaken").alias("overtaken_by"))
        .where(F.col("overtaken_by") > 0)
    )


def region_freshness(landed: DataFrame, cells: DataFrame, rows: DataFrame) -> DataFrame:
    """Per region with a workbook, daily export or anchor file: its last price day, last
    search day and last file arrival."""
    roles = file_roles(landed).where(F.col("role") != paths.ROLE_IGNORED)
    arrivals = roles.join(landed.select("file_path", "landed_at"), "file_path").groupBy("region").agg(
        F.max("landed_at").alias("last_landed_at")
    )
    price_days = kept_price_cells(cells).groupBy("region").agg(F.max("day").alias("last_price_day"))
    signal_days = daily_rows(rows).groupBy("region").agg(F.max("day").alias("last_signal_day"))
    return (
        arrivals.join(price_days, "region", "left")
        .join(signal_days, "region", "left")
        .select("region", "last_price_day", "last_signal_day", "last_landed_at")
    )


def landing_volume(landed: DataFrame) -> DataFrame:
    """Files and bytes per landing day (date part of landed_at, no time zone shift) and root."""
    return landed.groupBy(
        F.to_date("landed_at").alias("landed_day"), paths.root_of("file_path").alias("root")
    ).agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
