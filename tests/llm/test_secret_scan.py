import hashlib
import random
import re

from panelshock.llm.secret_scan import scan_secrets
from tests.llm.rows import ODD_TEXTS, documents, random_texts, results

# Made up for the test: no real credentials.
PIECES = ["token", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "'", "abcdef", "0123456789", "AKIA", "ABCDEFGH12345678", "x.y-z/", "deadbeefdeadbeef", "é", "\n", "passwd"]
ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def expected(text):
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.IGNORECASE | re.ASCII) if len(m.group(2)) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m.group()) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m.group()) >= 16]
    return sorted(found)


def test_base_spans_equal_a_plain_search(spark):
    texts = ODD_TEXTS + random_texts(PIECES, 1500, 12, seed=5)
    found = results(scan_secrets(documents(spark, texts)))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        spans, row = expected(text or ""), found[i]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s[1] == k for s in spans) for k in range(3)], text
        base = ",".join(f"{k}:{a}:{b}" for a, _, k, b in spans)
        assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest(), text
        assert [s for s in row.spans.split(",") if s and not s.startswith("token:")] == [s for s in base.split(",") if s]


def test_copied_examples_are_told_from_keys_of_one_owner(spark):
    shared, own = "aB3dE5fG7hJ9kL1mN3pQ5rS7", "zY9xW7vU5tS3rQ1pO9nM7lK5"  # made up
    texts = [f"use {shared} here", f"use {shared} there", f"mine is {own}", f"again {own} and {own}"]
    rows = [(i, text, owner) for i, (text, owner) in enumerate(zip(texts, ["one", "two", "one", "one"]))]
    found = results(scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert [found[i].spans for i in range(3)] == ["", "", "token:8:32"]
    assert [found[i].n_live for i in range(4)] == [0, 0, 1, 2]


def test_ownership_equals_a_plain_count(spark):
    chance = random.Random(2)
    keys = [f"aB{i}" + "xY7" * 7 for i in range(6)]  # made up
    rows = [(i, f"key {chance.choice(keys[: 1 + i % 6])} end", f"owner{chance.randrange(1 + i % 3)}", f"repo{chance.randrange(9)}") for i in range(60)]
    holders = {key: {(owner, repository) for _, text, owner, repository in rows if key in text} for key in keys}
    live = {key for key, found in holders.items() if len({owner for owner, _ in found}) <= 2 and len(found) <= 7}
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, repository string")
    found = results(scan_secrets(docs, repository_col="repository", max_owners=2, max_repositories=7))
    assert live and live != {key for key in keys if holders[key]}
    assert {i: (row.n_live, row.spans != "") for i, row in found.items()} == {i: (int(text[4:-4] in live), text[4:-4] in live) for i, text, _, _ in rows}


def test_ids_may_repeat_or_be_null(spark):
    one, two = "token = abcdef123456789 and deadbeefdeadbeef, 0123456789abcdef", "see deadbeefdeadbeef"  # made up
    rows = [(1, one, "a"), (1, one, "a"), (1, one, "b"), (1, two, "a"), (None, one, "a"), (None, two, "a"), (None, two, "a"), (None, None, "a")]
    found = scan_secrets(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    spans = {text: ",".join(f"{k}:{a}:{b}" for a, _, k, b in expected(text or "")) for text in (one, two, None)}
    assert sorted((str(row.doc_id), row.spans) for row in found) == sorted((str(i), spans[text]) for i, text, _ in rows)
    assert sorted(row.n_hex for row in found) == [0, 1, 1, 1, 2, 2, 2, 2]


def test_empty_table(spark):
    assert scan_secrets(documents(spark, ["a"]).where("false")).count() == 0
