"""Small made-up texts for the corpus operators, odd ones included."""

from __future__ import annotations

import random

ODD_TEXTS = [None, "", " ", "\n\n", "a", "A b", "x " * 3000, "z" * 70000, "12 " * 400, "é中\U0001f642     !", "a\tb\x0bc\x0cd\re", "\x1c\x85 q"]


def random_texts(pieces: list[str], count: int, longest: int, seed: int) -> list[str]:
    """Texts put together from pieces, by chance but the same each time."""
    chance = random.Random(seed)
    return ["".join(chance.choice(pieces) for _ in range(chance.randint(0, longest))) for _ in range(count)]


def documents(spark, texts, **columns):
    """A table of documents with extra columns whose names operators also use inside."""
    rows = [(i, text, "s%d" % (i % 3), i, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id bigint, window string")


def results(df):
    return {row[0]: row for row in df.collect()}
