import random
import re

import pytest

from panelshock.llm import similarity_join
from panelshock.llm.similarity_join import Similarity, keep_one_of_each_group, similar_groups
from tests.llm.rows import ODD_TEXTS, documents, results


def shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(texts, like):
    sets = [shingles(text, like.words) for text in texts]
    group = list(range(len(texts)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            common = len(one & sets[j])
            if common and 100 * common >= like.percent * (len(one) + len(sets[j]) - common):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: (len(sets[i]), root(i)) for i in range(len(texts))}


def near_copies(seed, groups, copies, most_edits, length):
    """Texts with a few words changed, dropped or added, and unrelated ones that share a passage."""
    chance = random.Random(seed)
    word = lambda: "".join(chance.choice("abcdefgh") for _ in range(4))
    passage = [word() for _ in range(12)]
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            copy = list(base)
            for _ in range(chance.randint(0, most_edits)):
                at = chance.randrange(len(copy))
                copy[at : at + chance.randint(0, 1)] = [word()] * chance.randint(0, 1)
            texts.append(" ".join(copy))
        texts += [" ".join([word(), *passage, word()]) for _ in range(4)]
    chance.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "like, shape",
    [(Similarity(3, 90), (6, 40, 5, 80)), (Similarity(5, 80), (5, 40, 6, 90)), (Similarity(1, 60), (10, 12, 6, 12)), (Similarity(3, 90), (1, 200, 4, 150))],
)
def test_groups_equal_a_comparison_of_all_pairs(spark, like, shape):
    texts = near_copies(11, *shape) + ODD_TEXTS + ["A b", "a B", "a b c", "A b c"]
    found = results(similar_groups(documents(spark, texts), like))
    assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == brute_force(texts, like)


def test_blocks_and_single_pairs_find_the_same_groups(spark, monkeypatch):
    like, texts = Similarity(3, 90), near_copies(5, 3, 60, 6, 70)
    expected = brute_force(texts, like)
    for length, texts_at_once in ((1, 7), (1, 1000), (1000, 7)):
        monkeypatch.setattr(similarity_join, "SHORT_LIST", length)
        monkeypatch.setattr(similarity_join, "BLOCK_TEXTS", texts_at_once)
        monkeypatch.setattr(similarity_join, "MATRIX_COLUMNS", 50)
        found = results(similar_groups(documents(spark, texts), like))
        assert {i: (row.n_shingles, row.component_id) for i, row in found.items()} == expected


def test_chain_of_links_is_one_group(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[i : i + 100]) for i in range(0, 300, 4)]
    found = results(similar_groups(documents(spark, texts), Similarity(3, 90)))
    assert {row.component_id for row in found.values()} == {0}


def test_copies_with_repeated_and_null_ids_form_one_group(spark):
    copy, other = "one two three four five six", "quite another text of some words"
    ids = [None, None, 7, 7, 3, 4, 5, None]
    texts = [copy, copy, copy, copy.upper(), copy, other, other, "a text without any id"]
    docs = spark.createDataFrame(list(zip(ids, texts, range(8), strict=True)), "doc_id bigint, text string, kept_row int")
    found = similar_groups(docs).collect()
    assert len(found) == 8
    assert {(row.doc_id, row.component_id) for row in found} == {(None, 3), (7, 3), (3, 3), (4, 4), (5, 4), (None, None)}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.kept_row for row in kept.collect()) == [4, 5, 7]


def test_repeated_rows_leave_one(spark):
    docs = spark.createDataFrame([(1, "same row here")] * 9 + [(None, "")] * 2, "doc_id bigint, text string")
    assert sorted(map(str, keep_one_of_each_group(docs).collect())) == ["Row(doc_id=1, text='same row here')"] + ["Row(doc_id=None, text='')"] * 2


def test_empty_table(spark):
    assert similar_groups(documents(spark, ["a"]).where("false")).count() == 0
