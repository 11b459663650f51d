"""Quality rules for documents: repetition counts and distribution divergence.

A document's letters, digits, marks and common words form two histograms. They
are compared, by Jensen-Shannon divergence, with the mean histograms of every
language in the corpus. A document far from all languages is no running text.
The common words of each language are learned from the corpus itself.
Both histograms count together, since a table or a list may be only a little odd
in each. The fewer words a document has, the further it may lie from its language
by chance. The shortest say too little and are never rejected by it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelshock.llm.texts import SPACE, map_columns, slices, text_bytes, window_hashes, word_hashes, word_starts
from panelshock.session import new_work_dir

WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

#: How many of each language's most frequent words count as common.
COMMON_WORDS = 24
#: Words rarer than one in this many of a slice aren't counted there, so a count is low by at
#: most this share of all words. Common words are ten times as frequent.
RARE_WORD = 5000


class QualityLimits(NamedTuple):
    """When a document is rejected. ``min_words`` and ``max_repeat_percent`` are the
    base rules. The rest bounds the divergences, in bits from 0 to 1, for documents of
    enough words. The sum of both may reach ``short_divergence`` over the square root
    of the number of words, as the spread of running text falls with its length, and
    ``max_divergence`` at any length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    min_divergence_words: int = 50
    max_character_divergence: float = 0.08
    max_divergence: float = 0.05
    short_divergence: float = 1.06


def _character_classes() -> np.ndarray:
    classes = np.full(256, 7, dtype=np.uint8)  # control characters
    classes[97:123] = 0
    classes[65:91] = 1
    classes[48:58] = 2
    classes[SPACE] = 3
    classes[list(b".,;:!?'\"()-")] = 4
    classes[list(b"#*$%&|<>@/\\^_`{}~[]+=")] = 5
    classes[192:] = 6  # first bytes of characters beyond ASCII
    classes[128:192] = 8  # their other bytes, which are not counted
    return classes


CLASSES = _character_classes()
CLASS_COUNT = 8
LETTER_CLASSES = (0, 1, 6)


def common_words(docs: DataFrame, text_col: str, lang_col: str) -> np.ndarray:
    """Sorted hashes of the most frequent words of each language, over all its documents.
    Only words that begin with a letter count, so that the marks of tables don't.

    A slice of a batch gives each of its words that isn't rare once, with a count. Spark adds
    them up before the shuffle, and a few words per language reach the driver.
    """
    if lang_col not in docs.columns:
        return np.empty(0, dtype=np.uint64)

    def counted(batch: pa.RecordBatch) -> dict[str, object]:
        found: dict[str, list[np.ndarray]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch), strict=True):
            data = np.frombuffer(text, dtype=np.uint8)
            first = CLASSES[data[word_starts(data)]] if len(data) else data
            found.setdefault(lang, []).append(word_hashes(text, lower=True)[np.isin(first, LETTER_CLASSES)])
        words = {}
        for lang, hashes in found.items():
            keys, times = np.unique(np.concatenate(hashes), return_counts=True)
            frequent = times * RARE_WORD >= times.sum()
            words[lang] = keys[frequent], times[frequent]
        return {
            "lang": pa.array(np.repeat(np.array(list(words), dtype=object), [len(keys) for keys, _ in words.values()]), pa.string()),
            "word": np.concatenate([keys for keys, _ in words.values()]).view(np.int64),
            "times": np.concatenate([times for _, times in words.values()]),
        }

    source = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    counts = map_columns(source.where("lang is not null and text is not null"), "lang string, word bigint, times bigint", counted, sliced=True)
    by_count = Window.partitionBy("lang").orderBy(F.desc("times"), "word")
    top = counts.groupBy("lang", "word").agg(F.sum("times").alias("times")).withColumn("place", F.row_number().over(by_count))
    keys = [row.word for row in top.where(F.col("place") <= COMMON_WORDS).select("word").distinct().collect()]
    return np.unique(np.array(keys, dtype=np.int64).view(np.uint64))


def measure(text: bytes, common: np.ndarray) -> tuple[int, int, int, int, int, np.ndarray, np.ndarray]:
    """Words, characters in words, symbols, repeated lines, words in repeated
    windows, and the histograms of character classes and of the ``common`` words."""
    data = np.frombuffer(text, dtype=np.uint8)
    words = word_hashes(text)
    classes = np.bincount(CLASSES[data], minlength=CLASS_COUNT + 1)[:CLASS_COUNT]
    by_byte = np.bincount(data, minlength=256)
    word_chars = len(data) - int(by_byte[128:192].sum()) - int(by_byte[SPACE].sum())
    symbols = int(by_byte[list(SYMBOLS)].sum())

    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    repeated_lines = len(lines) - len(set(lines))

    repeated_words = 0
    windows = window_hashes(words, WINDOW_WORDS)
    if len(windows) > 1:
        order = np.argsort(windows, kind="stable")
        equal = windows[order[1:]] == windows[order[:-1]]
        if equal.any():
            found = np.zeros(len(windows) + 1, dtype=bool)
            found[order[1:][equal]] = True
            found[order[:-1][equal]] = True
            edges = np.zeros(len(words) + 1, dtype=np.int64)
            edges[: len(windows)] += found[:-1]
            edges[WINDOW_WORDS : WINDOW_WORDS + len(windows)] -= found[:-1]
            repeated_words = int((np.cumsum(edges)[:-1] > 0).sum())

    lowered = word_hashes(text, lower=True)
    place = np.searchsorted(common, lowered)
    is_common = np.append(common, np.uint64(0))[place] == lowered
    counts = np.bincount(np.where(is_common, place, len(common)), minlength=len(common) + 1)
    return len(words), word_chars, symbols, repeated_lines, repeated_words, classes, counts


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure_all(texts: Iterable[bytes], common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The counts of many texts, and their two histograms as shares."""
    rows = [measure(text, common) for text in texts]
    counts = np.array([row[:5] for row in rows], dtype=np.int64)
    characters = np.array([row[5] for row in rows], dtype=float)
    words = np.array([row[6] for row in rows], dtype=float)
    return counts, characters / np.maximum(characters.sum(axis=1, keepdims=True), 1), words / np.maximum(words.sum(axis=1, keepdims=True), 1)


References = dict[str, tuple[np.ndarray, np.ndarray]]


def measure_documents(docs: DataFrame, common: np.ndarray, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """One narrow row per document: id, language, counts and the two histograms. A
    NULL or empty text has zero everywhere."""

    def measured(batch: pa.RecordBatch) -> dict[str, object]:
        counts, characters, words = measure_all(text_bytes(batch), common)
        return dict(zip(COUNTS, counts.T, strict=True)) | {
            "id": batch.column("id"),
            "lang": batch.column("lang"),
            "characters": list(characters.astype(np.float32)),
            "words": list(words.astype(np.float32)),
        }

    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), lang.cast("string").alias("lang"))
    kind = source.schema["id"].dataType.simpleString()
    counted = ", ".join(f"{name} bigint" for name in COUNTS)
    return map_columns(source, f"id {kind}, lang string, {counted}, characters array<float>, words array<float>", measured, sliced=True)


def language_references(measured: DataFrame, min_words: int) -> References:
    """Mean histograms per language over all its documents of enough words. A batch gives
    its sums per language, and only the means reach the driver: a few hundred numbers per language."""

    def summed(batch: pa.RecordBatch) -> dict[str, object]:
        langs, owner = np.unique(batch.column("lang").to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
        rows = np.hstack([batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1) for name in ("characters", "words")]).astype(float)
        sums = np.zeros((len(langs), rows.shape[1]))
        np.add.at(sums, owner, rows)
        return {"lang": pa.array(langs, pa.string()), "documents": np.bincount(owner), "sums": list(sums)}

    usable = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= min_words)).select("lang", "characters", "words")
    parts = map_columns(usable, "lang string, documents bigint, sums array<double>", summed)
    means = (
        parts.select("lang", "documents", F.posexplode("sums").alias("place", "total"))
        .groupBy("lang", "place")
        .agg((F.sum("total") / F.sum("documents")).alias("mean"))
        .groupBy("lang")
        .agg(F.array_sort(F.collect_list(F.struct("place", "mean"))).alias("means"))
        .select("lang", "means.mean")
    )
    return {row.lang: (np.array(row.mean[:CLASS_COUNT]), np.array(row.mean[CLASS_COUNT:])) for row in means.collect()}


def divergence(rows: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon divergence in bits of each row from one distribution."""
    middle = (rows + reference) / 2

    def relative(values: np.ndarray) -> np.ndarray:
        ratio = np.divide(values, middle, out=np.ones_like(middle), where=(values > 0) & (middle > 0))
        return (values * np.log2(ratio)).sum(axis=-1)

    return (relative(rows) + relative(np.broadcast_to(reference, rows.shape))) / 2


def verdicts(
    counts: np.ndarray, characters: np.ndarray, words: np.ndarray, references: References, limits: QualityLimits
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: whether the base rules reject it, whether it is kept, whether its
    distribution counts, and the divergences of its two histograms from the language
    that is nearest by their sum."""
    n_words, repeated = counts[:, 0], counts[:, 4]
    failed = (n_words < limits.min_words) | (100 * repeated > limits.max_repeat_percent * n_words)
    judged = (n_words >= limits.min_divergence_words) & bool(references)
    apart = np.zeros((1, 2, len(counts)))
    if references:
        apart = np.array([[divergence(characters, means[0]), divergence(words, means[1])] for means in references.values()])
    nearest = apart[apart.sum(axis=1).argmin(axis=0), :, np.arange(len(counts))].T
    limit = np.maximum(limits.max_divergence, limits.short_divergence / np.sqrt(np.maximum(n_words, 1)))
    far = (nearest[0] > limits.max_character_divergence) | (nearest.sum(axis=0) > limit)
    return failed, ~failed & ~(judged & far), judged, nearest[0], nearest[1]


def judge_quality(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """One verdict per document: (id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, character_divergence, word_divergence).

    ``base_failed`` marks documents with too few words or too many of them in
    repeated windows. ``kept`` also needs a character histogram and a common-word
    histogram that are together close to some language of the corpus.
    Documents under ``min_divergence_words`` words, and corpora without any
    language, have no divergence (NULL) and only the base rules apply. Texts are read
    twice, to learn the common words and to measure; the measures are written to the
    shared working folder.
    """
    path = new_work_dir(docs.sparkSession, "quality")
    measured = measure_documents(docs, common_words(docs, text_col, lang_col), id_col, text_col, lang_col)
    measured.write.parquet(path)
    measured = docs.sparkSession.read.schema(measured.schema).parquet(path)
    references = language_references(measured, limits.min_divergence_words)

    def judge(batch: pa.RecordBatch) -> dict[str, object]:
        counts = np.stack([batch.column(name).to_numpy() for name in COUNTS], axis=1)
        shares = [batch.column(name).flatten().to_numpy().reshape(len(counts), -1).astype(float) for name in ("characters", "words")]
        failed, kept, judged, characters, words = verdicts(counts, *shares, references, limits)
        return {name: batch.column(name) for name in ("id", *COUNTS)} | {
            "base_failed": failed,
            "kept": kept,
            "character_divergence": pa.array(characters, mask=~judged),
            "word_divergence": pa.array(words, mask=~judged),
        }

    kind = measured.schema["id"].dataType.simpleString()
    counted = ", ".join(f"{name} bigint" for name in COUNTS)
    schema = f"id {kind}, {counted}, base_failed boolean, kept boolean, character_divergence double, word_divergence double"
    return map_columns(measured.drop("lang"), schema, judge).withColumnRenamed("id", id_col)


def keep_good_documents(
    docs: DataFrame,
    limits: QualityLimits = QualityLimits(),
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns. Texts are
    read three times, but none of them is moved between machines."""
    common = common_words(docs, text_col, lang_col)
    references = language_references(measure_documents(docs, common, id_col, text_col, lang_col), limits.min_divergence_words)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(verdicts(*measure_all(text_bytes(part, text_col), common), references, limits)[1]))

    return docs.mapInArrow(keep, docs.schema)
