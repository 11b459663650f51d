from panelshock.llm.byte_pairs import load_codec, vocabulary_path
from panelshock.llm.token_counts import context_limits, length_histogram
from tests.llm.rows import ODD_TEXTS, documents


def test_limits_equal_sums_over_all_documents(spark):
    texts = ODD_TEXTS + ["some words"] * 5 + ["word " * n for n in range(0, 60, 7)]
    lengths = [len(ids) // 4 for ids in load_codec(vocabulary_path()).encode([text or "" for text in texts])]
    found = {row.context_limit: row for row in context_limits(length_histogram(documents(spark, texts), vocabulary_path())).collect()}
    assert set(found) == set(lengths)
    for limit, row in found.items():
        within = [n for n in lengths if n <= limit]
        assert (row.n_docs, row.docs_within, row.tokens_within) == (lengths.count(limit), len(within), sum(within))
        assert (row.docs_longer, row.truncated_total) == (len(lengths) - len(within), sum(min(n, limit) for n in lengths))
        assert row.quantile == len(within) / len(lengths)


def test_empty_table(spark):
    assert context_limits(length_histogram(documents(spark, ["a"]).where("false"), vocabulary_path())).count() == 0
