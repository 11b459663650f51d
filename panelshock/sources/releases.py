"""Releases: complete sets of stored tables under one root, switched all at once.

Every release is written to a slot, a folder that no kept release uses. A single small
file, the log's latest entry, then names the kept releases, their slots and the current
one. So readers see the tables of one release only, a run that stops part way changes
nothing, and going back to an earlier release rewrites no table. There are only a few
slots: the next release takes the folder of one that is no longer kept.

One job at a time may write releases under a root.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries of the log; each replaces the one so many before it.
LOG_ENTRIES = 8
LOG_SCHEMA = "entry bigint, release int, slot int, is_current boolean"


class Release(NamedTuple):
    release: int
    slot: int
    is_current: bool


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/_releases"


def _read_log(spark: SparkSession, root: str) -> tuple[int, list[Release]]:
    """The latest entry's number and what it names: a few rows, whatever the tables' size."""
    log = spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", "true").parquet(_log_path(root)).collect()
    latest = max((row.entry for row in log), default=0)
    return latest, sorted(Release(row.release, row.slot, row.is_current) for row in log if row.entry == latest)


def _write_log(spark: SparkSession, root: str, entry: int, kept: list[Release]) -> None:
    rows = spark.createDataFrame([(entry, *release) for release in kept], LOG_SCHEMA)
    rows.coalesce(1).write.mode("overwrite").parquet(f"{_log_path(root)}/{entry % LOG_ENTRIES}")


def start_releases(spark: SparkSession, root: str) -> None:
    """Makes ``root`` a place for releases, without any. Fails if it is one already."""
    spark.createDataFrame([], LOG_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{_log_path(root)}/start")


def list_releases(spark: SparkSession, root: str) -> list[Release]:
    """The kept releases, oldest first."""
    return _read_log(spark, root)[1]


def release_root(spark: SparkSession, root: str, release: int | None = None) -> str:
    """The folder that holds all tables of a kept release, or of the current one."""
    for kept in list_releases(spark, root):
        if kept.release == release or (release is None and kept.is_current):
            return f"{root.rstrip('/')}/slot={kept.slot}"
    raise ValueError(f"no such release under {root}: {release or 'current'}")


def add_release(spark: SparkSession, root: str, write_tables: Callable[[str], object], keep: int = 2) -> int:
    """Stores a new release and makes it current once all of it is written. Returns its number.

    ``write_tables`` gets the folder for the release's tables. Afterwards the ``keep`` newest
    releases are kept, and so is the one that was current if it is among them.
    """
    if keep < 1:
        raise ValueError("at least the current release is kept")
    entry, kept = _read_log(spark, root)
    slot = min(set(range(len(kept) + 1)) - {release.slot for release in kept})
    write_tables(f"{root.rstrip('/')}/slot={slot}")
    number = max((release.release for release in kept), default=0) + 1
    older = [release._replace(is_current=False) for release in kept]
    _write_log(spark, root, entry + 1, [*older, Release(number, slot, True)][-keep:])
    return number


def roll_back(spark: SparkSession, root: str, release: int) -> None:
    """Makes an earlier kept release current again, for all tables at once."""
    entry, kept = _read_log(spark, root)
    if release not in {one.release for one in kept}:
        raise ValueError(f"release {release} is not kept under {root}")
    _write_log(spark, root, entry + 1, [one._replace(is_current=one.release == release) for one in kept])


def across_releases(spark: SparkSession, root: str, read: Callable[[str], DataFrame]) -> DataFrame:
    """A table of every kept release, with ``release`` and ``is_current`` added."""
    parts = [read(f"{root.rstrip('/')}/slot={one.slot}").withColumns({"release": F.lit(one.release), "is_current": F.lit(one.is_current)}) for one in list_releases(spark, root)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found
