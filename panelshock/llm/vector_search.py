"""Exact nearest vectors by inner product, from an impact-ordered index.

Vectors are indexed in blocks. A component's impact is its size, rounded down to a
level. A posting segment lists which components of a block have one level and sign,
and segments are stored by descending level. A tile of queries is scored against a
block segment by segment, so the components that matter most count first.

What is not counted of a vector can add at most the product of its length and the query's.
This bounds all scores from both sides. A query stops once few
vectors can still be among its best, which proves that all others can't. Those few are
scored exactly.

Every tile meets every block. Tiles are copied once per part of the index, and both
sides are joined on the part, so that a task holds one tile and one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelshock.llm.top_rows import keep_best, rank_rows
from panelshock.session import computed_once

#: Vectors of a block, queries of a tile, and parts that the index is dealt over.
BLOCK_VECTORS = 4096
TILE_QUERIES = 512
INDEX_PARTS = 96

#: Width of an impact level, and shares of a block's postings after which proof is sought.
LEVEL_WIDTH = 4
SHARES = (0.5, 0.75, 1.0)

#: A query stops when at most this share of a block could still be among its best.
FEW = 0.02

#: Pairs of vectors that are multiplied at a time, and best rows kept before a merge.
PAIRS_AT_ONCE = 1 << 15
ROWS_AT_ONCE = 1 << 18

#: Components are whole numbers up to this size, so that all sums stay exact.
LARGEST = 1 << 20

BLOCK = "length int, ids binary, vectors binary, members binary, levels binary, ends binary"


def whole_numbers(values: pa.ListArray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows that can be compared, and their components as whole numbers: floor(256 * x).
    NULL and empty vectors, and those with NULL or non-finite components, are left out."""
    rows, vectors = [], []
    offsets, flat = values.offsets.to_numpy(), values.values
    numbers = flat.cast(pa.float64()).to_numpy(zero_copy_only=False)
    valid = np.isfinite(numbers)  # NULL reads as not a number
    present = values.is_valid().to_numpy(zero_copy_only=False)
    for row in np.flatnonzero(present):
        part = slice(offsets[row], offsets[row + 1])
        if offsets[row + 1] > offsets[row] and valid[part].all():
            rows.append(row)
            vectors.append(np.floor(256 * numbers[part]))
            if np.abs(vectors[-1]).max() > LARGEST:
                raise ValueError(f"a component is beyond {LARGEST // 256}, so inner products would not be exact")
    return np.array(rows, dtype=np.int64), vectors


def blocks_of(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and vectors of a batch, in blocks of one length and at most ``size`` vectors."""
    rows, vectors = whole_numbers(batch.column("vector"))
    lengths = np.array([len(vector) for vector in vectors])
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for start in range(0, len(same), size):
            chosen = same[start : start + size]
            yield batch.column("id").take(pa.array(rows[chosen])), np.stack([vectors[i] for i in chosen])


def segments(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Posting segments by descending impact: the members of all, as places in the block's
    matrix, the signed level of each segment, and where each ends."""
    values = vectors.ravel()
    levels = (np.sign(values) * (np.abs(values) // LEVEL_WIDTH)).astype(np.int32)
    order = np.lexsort((levels, -np.abs(levels)))
    order = order[: np.count_nonzero(levels)]  # level 0 adds nothing
    sorted_levels = levels[order]
    ends = np.flatnonzero(np.append(sorted_levels[1:] != sorted_levels[:-1], True)) + 1 if len(order) else np.empty(0, dtype=int)
    return order.astype(np.int32), sorted_levels[ends - 1], ends.astype(np.int32)


def build_index(vectors: DataFrame) -> DataFrame:
    """The index of (id, vector) rows: one row per block, made where the vectors are read."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, matrix in blocks_of(batch, BLOCK_VECTORS):
                members, levels, ends = segments(matrix)
                parts = [[matrix.shape[1]], [ids.to_numpy().astype(np.int64).tobytes()], [matrix.astype(np.int32).tobytes()], *([part.tobytes()] for part in (members, levels, ends))]
                yield pa.RecordBatch.from_arrays([pa.array(parts[0], pa.int32()), *(pa.array(part, pa.binary()) for part in parts[1:])], names=[field.split(" ")[0] for field in BLOCK.split(", ")])

    return vectors.mapInArrow(build, BLOCK)


def query_tiles(queries: DataFrame, tiles: int) -> DataFrame:
    """Queries in tiles of bounded size: (tile, length, query_ids, queries)."""

    def gather(table: pa.Table) -> pa.Table:
        rows = []
        for ids, matrix in blocks_of(table.combine_chunks().to_batches()[0], TILE_QUERIES):
            rows.append((matrix.shape[1], ids.to_numpy().astype(np.int64).tobytes(), matrix.astype(np.int32).tobytes()))
        lengths, ids, matrices = zip(*rows) if rows else ((), (), ())
        return pa.table({"length": pa.array(lengths, pa.int32()), "query_ids": pa.array(ids, pa.binary()), "queries": pa.array(matrices, pa.binary())})

    dealt = queries.withColumn("tile", F.pmod(F.xxhash64("id"), F.lit(tiles)))
    gathered = dealt.groupBy("tile").applyInArrow(gather, "length int, query_ids binary, queries binary")
    return gathered.withColumn("tile", F.monotonically_increasing_id())


def possible_members(tile: dict[str, np.ndarray], block: dict[str, np.ndarray], count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, vector) that may be among the ``count`` best of the block. Every other
    vector is proven to have ``count`` better ones, or is the query itself."""
    queries, vectors = tile["queries"], block["vectors"]
    count = min(count, len(vectors))
    seen, ends = np.zeros(vectors.shape), np.append(0, block["ends"])
    scores = np.where(tile["query_ids"][:, None] == block["ids"], -np.inf, 0.0)
    lengths = np.sqrt((queries**2).sum(axis=1))
    active, done_segments = np.arange(len(queries)), 0
    for share in SHARES:
        stop = int(np.searchsorted(ends, share * ends[-1]))  # the first segments that hold this share
        added = np.zeros(vectors.size)
        for number in range(done_segments, stop):
            level = block["levels"][number]
            added[block["members"][ends[number] : ends[number + 1]]] = (level + np.sign(level) / 2) * LEVEL_WIDTH
        added = added.reshape(vectors.shape)
        seen += added
        scores[active] += queries[active] @ added.T
        done_segments = max(stop, done_segments)

        # What is not counted yet, by the inequality of Cauchy and Schwarz; 1 for rounding.
        unseen = np.sqrt(((vectors - seen) ** 2).sum(axis=1)) * lengths[active][:, None] + 1
        known = scores[active]
        least = np.partition(known - unseen, -count, axis=1)[:, -count]
        possible = (known + unseen >= least[:, None]) & (known > -np.inf)
        proven = (possible.sum(axis=1) <= max(count, FEW * len(vectors))) | (share == SHARES[-1])
        query, member = np.nonzero(possible[proven])
        yield active[proven][query], member
        active = active[~proven]


def best_in_block(tile: dict[str, np.ndarray], block: dict[str, np.ndarray], count: int) -> pa.Table:
    """The ``count`` best vectors of a block for each query of a tile, scored exactly."""
    nothing = np.empty(0, np.int64)
    found = [pa.table({"query": nothing, "id": nothing, "score": nothing})]
    for query, member in possible_members(tile, block, count):
        for start in range(0, len(query), PAIRS_AT_ONCE):
            one, two = query[start : start + PAIRS_AT_ONCE], member[start : start + PAIRS_AT_ONCE]
            score = np.einsum("ij,ij->i", tile["queries"][one], block["vectors"][two]).astype(np.int64)
            found.append(keep_best(pa.table({"query": one, "id": block["ids"][two], "score": score}), count))
    return keep_best(pa.concat_tables(found), count)


def nearest_vectors(vectors: DataFrame, is_query: Column, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``count`` vectors with the highest inner product for each query row, among all
    rows but those with the query's own id: (query_id, rank, id, score).

    Components count as floor(256 * x), so scores are whole numbers. Ties go to the
    smaller id. Ids are whole numbers. Rows with a NULL id, a NULL or empty vector, or a
    NULL or non-finite component take no part. Vectors are compared with those of their own
    length only. A repeated row is listed as often as it occurs, and a repeated query has
    its ranks once per row. A component beyond 4,096 in size fails the job.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("is_query")).where(F.col("id").isNotNull())
    index = computed_once(build_index(rows.select("id", "vector")), "vector-index")
    queries = rows.where("is_query").select("id", "vector")
    tiles = computed_once(query_tiles(queries, queries.count() // TILE_QUERIES + 1), "query-tiles")

    parts = index.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(INDEX_PARTS)))
    copies = tiles.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(INDEX_PARTS - 1).cast("bigint"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for row in range(batch.num_rows):
                values = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                block = {name: np.frombuffer(values[name], np.int32) for name in ("members", "levels", "ends")}
                block |= {"ids": np.frombuffer(values["ids"], np.int64), "vectors": np.frombuffer(values["vectors"], np.int32).reshape(-1, values["length"]).astype(float)}
                tile = {"query_ids": np.frombuffer(values["query_ids"], np.int64), "queries": np.frombuffer(values["queries"], np.int32).reshape(-1, values["length"]).astype(float)}
                best = best_in_block(tile, block, count)
                number = best.column("query").to_numpy()
                # Repeated queries differ by their tile and their place in it.
                held.append(best.set_column(0, "query", pa.array(values["tile"] * TILE_QUERIES + number)).append_column("query_id", pa.array(tile["query_ids"][number])))
                if sum(map(len, held)) > ROWS_AT_ONCE:
                    held = [keep_best(pa.concat_tables(held), count)]
                    if len(held[0]) > ROWS_AT_ONCE // 2:
                        yield from held.pop().combine_chunks().to_batches()
        if held:
            yield from keep_best(pa.concat_tables(held), count).combine_chunks().to_batches()

    met = parts.join(copies, ["part", "length"]).drop("part")
    found = met.mapInArrow(search, "query bigint, id bigint, score bigint, query_id bigint")
    return rank_rows(found, ["query", "query_id"], count).select("query_id", "rank", F.col("id").alias(id_col), "score")
