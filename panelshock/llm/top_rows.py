"""The best rows of each query, exactly, with ties in a fixed order.

Tasks keep the best rows of what they have seen. What all tasks found is then ranked
in two steps, so that no task ranks the rows that very many others found for one query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts that the rows of one query are dealt over in the first step.
PARTS = 64


def keep_best(rows: pa.Table, count: int) -> pa.Table:
    """Of the rows (query, id, score, ...), the ``count`` best per query: highest scores
    first, then the smallest ids."""
    rows = rows.take(pc.sort_indices(rows, [("query", "ascending"), ("score", "descending"), ("id", "ascending")]))
    query = rows.column("query").to_numpy()
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else np.empty(0, dtype=int)
    place = np.arange(len(query)) - np.repeat(first, np.diff(first, append=len(query)))
    return rows.filter(pa.array(place < count))


def rank_rows(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The ``count`` best rows (score, id) per key over all tasks, with their rank from 1."""
    best_first = (F.desc("score"), F.asc_nulls_last("id"))
    part = F.pmod(F.xxhash64("id", "score"), F.lit(PARTS))
    parts = Window.partitionBy(*keys, "part").orderBy(*best_first)
    kept = found.withColumn("part", part).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= count)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best_first)))
    return ranked.where(F.col("rank") <= count).drop("part")
