"""Expressions over raw file paths of the form ``<root>/<region>/<file_name>``.

The region is the name of the folder one level below a root, exactly as
written: spaces, ``+`` signs and letter case are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelshock.config import PRICE_ROOT, SIGNAL_ROOT
from panelshock.functions.columns import as_column

ROLE_WORKBOOK = "workbook"
ROLE_DAILY = "daily"
ROLE_ANCHOR = "anchor"
ROLE_IGNORED = "ignored"


def is_two_level(path) -> Column:
    """True when the path has exactly two slashes: cutting at the second slash
    shortens it, cutting at a third does not."""
    p = as_column(path)
    return (F.substring_index(p, "/", 2) != p) & (F.substring_index(p, "/", 3) == p)


def root_of(path) -> Column:
    """Text before the first slash."""
    return F.substring_index(as_column(path), "/", 1)


def region_of(path) -> Column:
    """The folder name, or NULL when the path is not exactly ``root/region/file``."""
    return F.when(is_two_level(path), F.substring_index(F.substring_index(as_column(path), "/", 2), "/", -1))


def file_name_of(path) -> Column:
    """The last path segment."""
    return F.substring_index(as_column(path), "/", -1)


def is_workbook(path) -> Column:
    """A price workbook: ``pihps/<region>/<name>.xlsx`` whose name does not start with ``~$`` (lock files)."""
    name = file_name_of(path)
    return (
        is_two_level(path)
        & (root_of(path) == PRICE_ROOT)
        & name.endswith(".xlsx")
        & ~name.startswith("~$")
    )


def is_anchor_file(path) -> Column:
    """The monthly anchor file ``trends/<region>/anchor_<region>.csv``, both region texts equal."""
    return (
        is_two_level(path)
        & (root_of(path) == SIGNAL_ROOT)
        & (file_name_of(path) == F.concat(F.lit("anchor_"), region_of(path), F.lit(".csv")))
    )


def is_daily_export(path) -> Column:
    """A daily search export: a ``.csv`` one folder below ``trends/`` without 'anchor' in its name, in any case."""
    name = file_name_of(path)
    return (
        is_two_level(path)
        & (root_of(path) == SIGNAL_ROOT)
        & name.endswith(".csv")
        & ~F.lower(name).contains("anchor")
    )


def file_role(path) -> Column:
    """One of 'workbook', 'anchor', 'daily' or 'ignored'."""
    return (
        F.when(is_workbook(path), F.lit(ROLE_WORKBOOK))
        .when(is_anchor_file(path), F.lit(ROLE_ANCHOR))
        .when(is_daily_export(path), F.lit(ROLE_DAILY))
        .otherwise(F.lit(ROLE_IGNORED))
    )
