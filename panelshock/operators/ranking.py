"""Top-k and best-per-group selections with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelshock.config import RANK_DECIMALS


def best_per_group(
    df: DataFrame,
    keys: Sequence[str],
    score: str = "correlation",
    tie: str = "lag_days",
    decimals: int = RANK_DECIMALS,
) -> DataFrame:
    """Keeps each group's row with the highest ``score`` rounded to ``decimals``;
    ties go to the smallest ``tie``. The returned score is unrounded.

    ``row_number() == 1`` is planned as a per-partition group limit, so only
    one row per group survives before the final window.
    """
    w = Window.partitionBy(*keys).orderBy(F.round(F.col(score), decimals).desc(), F.col(tie).asc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_n(df: DataFrame, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows under ``order``, with ``rank`` from 1.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task keeps
    its own top ``n`` and only those reach the final merge, so nothing but ``n``
    rows per task moves. The rank is added over those ``n`` rows only.
    """
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *columns)
