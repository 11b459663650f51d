"""Exact token budgets for every context limit, from one histogram of lengths.

Documents are first reduced to counts per encoded length, on the executors that
read them. Suffix sums over that histogram then answer, for any context limit,
how many documents fit, how many tokens they hold, and how many tokens remain
when longer documents are cut.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelshock.llm.byte_pairs import load_codec
from panelshock.llm.texts import id_and_text, map_columns
from panelshock.session import computed_once

#: Lengths per block of the histogram. Sums run inside a block, and over blocks.
BLOCK_LENGTHS = 1024


def length_histogram(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Documents per encoded length: (n_tokens, n_docs). NULL and empty texts count
    with length 0, and each repeated row counts."""

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        codec = load_codec(vocabulary)
        encoded = codec.encode([text or "" for text in batch.column("text").to_pylist()])
        lengths, counts = np.unique([len(ids) // 4 for ids in encoded], return_counts=True)
        return {"n_tokens": lengths.astype(np.int64), "n_docs": counts.astype(np.int64)}

    counted = map_columns(id_and_text(docs, text_col, text_col).select("text"), "n_tokens bigint, n_docs bigint", count)
    # Stored, as every answer is drawn from it: one row per length that occurs.
    return computed_once(counted.groupBy("n_tokens").agg(F.sum("n_docs").alias("n_docs")), "token-lengths")


def context_limits(histogram: DataFrame) -> DataFrame:
    """Answers for every context limit at which any of them changes.

    One row per length that occurs, as ``context_limit``: ``n_docs`` of exactly
    that length, ``docs_within`` and ``tokens_within`` of the documents that fit,
    ``docs_longer``, ``truncated_total`` (tokens left when longer documents are cut
    at the limit) and ``quantile`` (the share of documents that fit). An empty
    histogram gives no rows. Between two neighbouring rows, the answers for a limit
    are those of the lower row, with ``docs_longer`` more tokens per unit of limit.
    """
    blocks = histogram.withColumn("block", F.floor(F.col("n_tokens") / BLOCK_LENGTHS))
    after = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = (
        blocks.groupBy("block")
        .agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
        .select(
            "block",
            F.coalesce(F.sum("docs").over(after), F.lit(0)).alias("later_docs"),
            F.coalesce(F.sum("tokens").over(after), F.lit(0)).alias("later_tokens"),
            F.sum("docs").over(everything).alias("all_docs"),
            F.sum("tokens").over(everything).alias("all_tokens"),
        )
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    suffix = blocks.join(offsets, "block").select(
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        (F.col("later_docs") + F.coalesce(F.sum("n_docs").over(longer), F.lit(0))).alias("docs_longer"),
        (F.col("later_tokens") + F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")).over(longer), F.lit(0))).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return suffix.select(
        "context_limit",
        "n_docs",
        (F.col("all_docs") - F.col("docs_longer")).alias("docs_within"),
        (F.col("all_tokens") - F.col("tokens_longer")).alias("tokens_within"),
        "docs_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("docs_longer") * F.col("context_limit")).alias("truncated_total"),
        ((F.col("all_docs") - F.col("docs_longer")) / F.col("all_docs")).alias("quantile"),
    )
