import math
import random

import pytest
from pyspark.sql import functions as F

from panelshock.llm import vector_search
from panelshock.llm.vector_search import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, part string, length string"


def brute_force(rows, every, count):
    def whole(vector):
        if not vector or any(x is None or not math.isfinite(x) for x in vector):
            return None
        return [math.floor(256 * x) for x in vector]

    usable = [(i, whole(vector)) for i, vector in rows if i is not None and whole(vector)]
    expected = []
    for query, one in usable:
        if query % every == 0:
            scored = [(-sum(a * b for a, b in zip(one, two, strict=True)), i) for i, two in usable if i != query and len(one) == len(two)]
            expected += [(query, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:count], start=1)]
    return sorted(expected)


def search(spark, rows, every, count):
    table = spark.createDataFrame([(i, vector, 0, "x", "y") for i, vector in rows], SCHEMA)
    return sorted(tuple(row) for row in nearest_vectors(table, F.col("vec_id") % every == 0, count).collect())


def made_up_vectors(seed, size, length, copies):
    """Random directions (as 32-bit numbers), some of them copied, and odd rows."""
    chance = random.Random(seed)
    vectors = [[round(chance.gauss(0, 0.2) * 1024) / 1024 for _ in range(length)] for _ in range(size)]
    vectors += [vectors[0]] * copies + [[x / 2 for x in vectors[1]]] * copies
    odd = [None, [], [None] * length, [float("nan")] + vectors[2][1:], [0.0] * length, vectors[3][1:], vectors[4][1:], [float("inf")] * length]
    rows = list(enumerate(vectors + odd))
    return rows + [(None, vectors[0])]


@pytest.mark.parametrize("block, tile, few", [(4096, 512, 0.02), (50, 7, 0.1), (1, 1, 0.0)])
def test_ranks_equal_those_of_all_pairs(spark, monkeypatch, block, tile, few):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", block)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", tile)
    monkeypatch.setattr(vector_search, "FEW", few)
    monkeypatch.setattr(vector_search, "INDEX_PARTS", 5)
    rows = made_up_vectors(tile, 30 if block == 1 else 400, 16, 12)
    assert search(spark, rows, 10, 5) == brute_force(rows, 10, 5)


def test_repeated_ids(spark):
    rows = [(0, [1.0, 0.0])] * 2 + [(1, [0.5, 0.5])] * 2 + [(2, [0.25, 9.0])]
    assert search(spark, rows, 5, 3) == sorted(2 * [(0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 2, 16384)])


def test_few_rows(spark):
    assert search(spark, [(0, [1.0])], 1, 5) == []
    assert search(spark, [], 1, 5) == []
