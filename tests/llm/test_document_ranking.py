import math
import re
from collections import Counter

import duckdb
import pytest

from panelshock.llm import document_ranking, queries
from panelshock.llm.document_ranking import rank_documents
from tests.llm.rows import ODD_TEXTS, documents, random_texts


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def brute_force(texts, items, count):
    counts = [Counter(terms(text)) for text in texts]
    lengths = [sum(one.values()) for one in counts]
    docs, total = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(term for one in counts for term in one)
    expected = []
    for item, text in enumerate(items):
        scored = []
        for doc, one in enumerate(counts):
            score = 0
            for term in set(terms(text)) & set(one):
                weight = math.floor(1000 * math.log((2 * docs + 2) / (2 * holders[term] + 1)))
                score += weight * (10**9 * one[term] // (1000 * one[term] + 8 * (10 + 90 * lengths[doc] * docs // total)))
            if score > 0:
                scored.append((-score, doc))
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:count], start=1)]
    return expected


@pytest.mark.parametrize("settings", [{}, {"TILE_TERMS": 3, "TILE_DOCUMENTS": 5, "PASS_BYTES": 40000}])
def test_ranks_equal_scores_of_all_documents(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(document_ranking, name, value)
    pieces = ["ab", "Ab", " ", "-", "é", "7", "word ", "x_y ", "\n", "中 "]
    texts = random_texts(pieces, 150, 30, 3) + ODD_TEXTS + ["same words here"] * 20 + [None]
    items = ["word same here", "ab 7 é", "", None, "z" * 70000, "words words x y", "中 ab7 ABAB"]
    benchmark = spark.createDataFrame([(i, text, "score") for i, text in enumerate(items)], "item_id bigint, text string, score string")
    found = rank_documents(documents(spark, texts), benchmark, 7).collect()
    assert sorted(tuple(row) for row in found) == brute_force(texts, items, 7)


def test_long_text_is_counted_in_parts(monkeypatch):
    text = " ".join(["abc", "É-f", "g"] * 50).encode()
    whole = [term for part in document_ranking.terms_of(text) for term in part]
    monkeypatch.setattr(document_ranking, "BLOCK_BYTES", 7)
    assert [term for part in document_ranking.terms_of(text) for term in part] == whole


def test_repeated_items_and_empty_tables(spark):
    docs = documents(spark, ["one two", "two three", None])
    items = spark.createDataFrame([(1, "two"), (1, "two"), (None, "one")], "item_id bigint, text string")
    found = [(row.item_id, row["rank"], row.doc_id) for row in rank_documents(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 1, 0), (1, 1, 0), (1, 2, 1), (1, 2, 1), (None, 1, 0)]
    assert rank_documents(docs.where("false"), items).count() == 0
    assert rank_documents(docs, items.where("false")).count() == 0


@pytest.mark.parametrize("name, query", [("ranked_documents", queries.benchmark_search), ("nearest_vectors", queries.nearest_vectors)])
def test_query_equals_its_sql(spark, data_root, name, query):
    folder = f"{data_root}/sf0.001"
    base = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        base.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    expected = base.execute(queries.reference_sql(name)).fetchall()
    assert expected and sorted(tuple(row) for row in query(spark, folder).collect()) == sorted(expected)
