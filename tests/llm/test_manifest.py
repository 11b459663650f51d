import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from panelshock.llm import manifest, queries
from tests.llm.rows import ODD_TEXTS

SCHEMA = "text string, doc_id bigint, lang string, source string, n_chars int, digest string, rank int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The root over a list of digests, and per node the digests beside its path."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        joined, below = [], []
        for start in range(0, len(nodes), 8):
            run = nodes[start : start + 8]
            for place, members in enumerate(owners[start : start + 8]):
                for i in members:
                    paths[i].append(("".join(run[:place]), "".join(run[place + 1 :])))
            joined.append(digest(*run))
            below.append([i for members in owners[start : start + 8] for i in members])
        nodes, owners = joined, below
    return nodes[0], paths


def brute_force(rows):
    groups = {}
    for row in sorted(rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"], leaf(row, row["text"]))):
        groups.setdefault(row["lang"], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    inner = {name: tree([leaf(row, row["text"]) for row in groups[name]]) for name in names}
    root, outer = tree([inner[name][0] for name in names])
    expected = []
    for name, above in zip(names, outer, strict=True):
        subroot, paths = inner[name]
        for row, path in zip(groups[name], paths, strict=True):
            tampered = row["text"]
            if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0 and tampered is not None:
                tampered = "".join(c.lower() if "A" <= c <= "Z" else c for c in tampered)
            folded = leaf(row, tampered)
            for before, after in path + above:
                folded = digest(before, folded, after)
            proof = digest(*(before + after for before, after in path + above))
            expected.append((row["doc_id"], leaf(row, row["text"]), subroot, root, proof, folded, folded == root))
    return expected


def made_up_rows(sizes, seed):
    chance = random.Random(seed)
    ids = chance.sample(range(10**9), sum(sizes.values()))
    texts = ODD_TEXTS + ["Some Text", "no capital"]
    rows = []
    for lang, size in sizes.items():
        for _ in range(size):
            rows.append({"text": chance.choice(texts), "doc_id": ids.pop(), "lang": lang, "source": chance.choice([None, "s", "ü"]), "n_chars": chance.choice([None, 7]), "digest": "x", "rank": 5})
    chance.shuffle(rows)
    return rows


def entries(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    return [tuple(row) for row in queries.manifest_entries(docs).collect()]


@pytest.mark.parametrize("sizes, levels", [({"en": 1}, 4), ({"en": 9, None: 1, "de": 64, "": 65}, 1), ({f"l{i}": 1 + i % 3 for i in range(70)} | {"en": 600}, 2)])
def test_entries_equal_a_tree_built_in_memory(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_LEAVES", 8**levels)
    rows = made_up_rows(sizes, levels)
    assert sorted(entries(spark, rows)) == sorted(brute_force(rows))


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    row = {"text": "Same", "doc_id": 4, "lang": "en", "source": "s", "n_chars": 4, "digest": None, "rank": None}
    rows = [row] * 20 + [row | {"doc_id": None}] * 2 + [row | {"text": "other"}]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = manifest.build_manifest(docs)
    assert found.count() == 23 and found.select("root").distinct().count() == 1
    assert found.where(manifest.fold_proof(F.col("leaf"), F.col("proof")) != F.col("root")).isEmpty()


def test_empty_table(spark):
    assert manifest.build_manifest(spark.createDataFrame([], SCHEMA)).count() == 0
