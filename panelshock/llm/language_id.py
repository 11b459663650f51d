"""Language identification by compression.

Each language gets a zstandard dictionary of raw content: the words of sample texts. A
text compresses best with the dictionary that shares most of its words and endings, so
the smallest result names the language. When the sizes lie close together, the text
says too little, and the answer is marked as not confident.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelshock.llm.texts import map_columns

NOT_LETTERS = re.compile(r"[\W\d_]+")
UNKNOWN = "und"

#: Labelled documents that one language's dictionary is made of, about.
SAMPLE_DOCUMENTS = 100

#: How hard zstandard looks for matches, at any length.
LEVEL = 5


def letters_only(text: str) -> bytes:
    """Lower-cased words with one space between: marks, digits and case don't tell languages apart."""
    return NOT_LETTERS.sub(" ", text).strip().lower().encode("utf-8", "replace")


def learn_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """A dictionary per language, most frequent language first.

    About SAMPLE_DOCUMENTS documents per language are taken, or all if it has fewer. A hash
    of the id decides, with a limit that follows from the language's number of documents, so
    no ranking is needed. Each gives all words of its whole text. A dictionary holds every
    word once, the more documents have it the nearer to the end, where matches cost least.
    It grows with a language's vocabulary, not with the corpus. NULL labels teach nothing,
    and repeated rows teach no more than one.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    sizes = {row[0]: row[1] for row in rows.where(F.col("lang").isNotNull()).groupBy("lang").count().collect()}
    if not sizes:
        return {}
    limits = F.create_map(*(F.lit(value) for lang, size in sizes.items() for value in (lang, SAMPLE_DOCUMENTS / size)))
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    chosen = rows.where(F.col("lang").isNotNull()).where(place < limits[F.col("lang")])

    def words(batch: pa.RecordBatch) -> dict[str, object]:
        found = [sorted(set(letters_only(text or "").split())) for text in batch.column("text").to_pylist()]
        counts = pa.array(np.repeat(np.arange(len(found)), [len(one) for one in found]))
        return {"id": batch.column("id").take(counts), "lang": batch.column("lang").take(counts), "word": pa.array([word for one in found for word in one], pa.binary())}

    kind = rows.schema["id"].dataType.simpleString()
    known = map_columns(chosen, f"id {kind}, lang string, word binary", words).distinct().groupBy("lang", "word").count()
    vocabulary: dict[str, list[tuple[int, bytes]]] = {lang: [] for lang in sorted(sizes, key=lambda lang: (-sizes[lang], lang))}
    for lang, word, count in known.collect():
        vocabulary[lang].append((count, bytes(word)))
    return {lang: b" ".join(word for _, word in sorted(found)) for lang, found in vocabulary.items()}


@lru_cache(maxsize=4)
def compressors(dictionaries: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    """One compressor per dictionary, prepared once per Python process."""
    made = []
    for content in dictionaries:
        prepared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        prepared.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared, write_content_size=False))
    return made


def predict_languages(
    docs: DataFrame,
    dictionaries: dict[str, bytes],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_margin: float = 0.02,
    keep: dict[str, Column] | None = None,
) -> DataFrame:
    """The language of every whole text: (id, [kept columns], lang_pred, score, confident).

    ``score`` is the margin between the two smallest sizes, as a share of the
    second; ``confident`` is false when it is below ``min_margin``. On a tie the more
    frequent language is named. Texts that are NULL or have no letter are ``und``
    with score 0, and so are all texts if no language was learned.
    """
    names, contents = list(dictionaries), tuple(content.ljust(8) for content in dictionaries.values())

    def predict(batch: pa.RecordBatch) -> dict[str, object]:
        found, scores = [], []
        for text in batch.column("text").to_pylist():
            letters = letters_only(text or "")
            if not names or not any(map(str.isalpha, text or "")):  # some signs count as words, such as fractions
                found.append(UNKNOWN)
                scores.append(0.0)
                continue
            sizes = [len(c.compress(letters)) for c in compressors(contents)]
            best = int(np.argmin(sizes))
            second = min(sizes[:best] + sizes[best + 1 :], default=2 * sizes[best])
            found.append(names[best])
            scores.append((second - sizes[best]) / second)
        kept = {name: batch.column(name) for name in batch.schema.names if name != "text"}
        return kept | {"lang_pred": pa.array(found, pa.string()), "score": scores, "confident": np.array(scores) >= min_margin}

    source = docs.select(F.col(id_col).alias("id"), *(c.alias(name) for name, c in (keep or {}).items()), F.col(text_col).cast("string").alias("text"))
    kinds = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in source.schema if field.name != "text")
    return map_columns(source, f"{kinds}, lang_pred string, score double, confident boolean", predict).withColumnRenamed("id", id_col)
