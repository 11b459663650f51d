import re
from collections import Counter

import numpy as np

from panelshock.llm.quality import COMMON_WORDS, common_words, divergence, judge_quality
from panelshock.llm.texts import word_hashes
from tests.llm.rows import ODD_TEXTS, documents, random_texts, results

PIECES = ["a ", "bb ", "a b a b ", "\n", "# ", "$%", "one two three four five six seven eight ", "éè ", "\x0b", "x"]


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_counts_equal_a_plain_count(spark):
    texts = ODD_TEXTS + random_texts(PIECES, 1500, 25, seed=4)
    found = results(judge_quality(documents(spark, texts)))
    for i, text in enumerate(texts):
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed) == expected(text or ""), text
        assert row.kept == (not row.base_failed)  # no language is known, so nothing else rejects


def test_divergence_is_symmetric_and_bounded():
    one, two = np.array([[1.0, 0.0], [0.5, 0.5]]), np.array([0.0, 1.0])
    assert np.allclose(divergence(one, two), [1.0, 0.3112781244591328])
    assert np.allclose(divergence(two[None], one[1]), 0.3112781244591328)


def test_prose_is_kept_and_junk_is_not(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    prose = docs.where("length(text) > 600").select("text").first()[0]
    # Made-up junk: the words of a document with marks behind each.
    junk = spark.createDataFrame([(-1, " ".join(f"{w}#$%*" for w in prose.split()), "en")], "doc_id bigint, text string, lang string")
    found = results(judge_quality(docs.select("doc_id", "text", "lang").unionByName(junk)))
    assert not found[-1].kept and not found[-1].base_failed
    assert sum(row.kept for row in found.values()) > 0.7 * len(found)


def test_short_tables_are_dropped(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    counts = Counter(word for row in docs.where("lang = 'en'").collect() for word in re.findall("[a-z]+", (row.text or "").lower()))
    common = {word for word, _ in counts.most_common(COMMON_WORDS)}
    prose = docs.where("lang = 'en' and length(text) > 3000 and text not rlike '[#$%&*|]'").orderBy("doc_id").limit(20).collect()
    # Made-up tables: the rarer words of a document as cells.
    cells = [[word for word in re.findall("[A-Za-z]+", row.text) if word.lower() not in common] for row in prose]
    tables = [(-1 - i, " | ".join(words[: 25 + 2 * i]), "en") for i, words in enumerate(cells)]
    cuts = [(-101 - i, " ".join(row.text.split()[: 50 + 5 * i]), "en") for i, row in enumerate(prose)]
    found = results(judge_quality(docs.unionByName(spark.createDataFrame(tables + cuts, docs.schema))))
    assert all(50 > found[i].n_words or not found[i].kept for i, _, _ in tables)
    assert sum(found[i].n_words >= 50 for i, _, _ in tables) > 15
    assert all(found[i].kept or found[i].base_failed for i, _, _ in cuts)


def test_common_words_equal_a_plain_count(spark):
    texts = ["The cat | the dog", "the | | | | end", "der Hund der", None, "", "é é é 9 9 9 9"]
    docs = spark.createDataFrame(list(zip(texts, ["en", "en", "de", "en", None, "xx"])), "text string, lang string")
    found = set(common_words(docs, "text", "lang").tolist())
    assert found == {int(word_hashes(word.encode())[0]) for word in ("the", "cat", "dog", "end", "der", "hund", "é")}


def test_tables_are_dropped_beside_a_further_language(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "text", "lang")
    english = docs.where("lang = 'en' and length(text) > 1500 and text not rlike '[#$%&*|]'").orderBy("doc_id").limit(60).collect()
    # A made-up fifth language: English with every letter moved on by nine.
    moved = str.maketrans("abcdefghijklmnopqrstuvwxyz", "jklmnopqrstuvwxyzabcdefghi")
    fifth = [(-1 - i, row.text.lower().translate(moved), "zz") for i, row in enumerate(english)]
    counts = Counter(word for row in english for word in re.findall("[a-z]+", row.text.lower()))
    common = {word for word, _ in counts.most_common(COMMON_WORDS)}
    cells = [[word for word in re.findall("[A-Za-z]+", row.text) if word.lower() not in common] for row in english]
    # Made-up tables: the rarer words of a document as cells.
    tables = [(-1001 - i, " | ".join(words[:120]), "en") for i, words in enumerate(cells)]
    found = results(judge_quality(docs.unionByName(spark.createDataFrame(fifth + tables, docs.schema))))
    assert not any(found[i].kept for i, _, _ in tables if not found[i].base_failed)
    assert sum(found[i].kept or found[i].base_failed for i, _, _ in fifth) >= 0.95 * len(fifth)


def test_empty_table(spark):
    assert judge_quality(documents(spark, ["a"]).where("false")).count() == 0
