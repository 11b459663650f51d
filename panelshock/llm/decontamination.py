"""Benchmark decontamination by templates.

A leaked question may come back with other numbers, names or units. Both sides
are therefore written as templates: such words become typed placeholders. Equal
windows of template words are found by a hash join, and a match counts only if
the replaced values are consistent: what was one value in the benchmark item
must be one value in the document.

Short items, items full of values, and copies in another case have few or no
equal templates. Windows of the words themselves, whatever their case, are
therefore joined as well. An item of fewer words than a window is one window, and only
counts as a sentence or line of its own: "Why?" is a question, but "why" is a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelshock.llm.texts import SPACE, id_and_text, map_columns, mix, number_rows, text_bytes, window_hashes, word_hashes

WINDOW_WORDS = 8
#: Words of a window that must not be placeholders.
MIN_LITERAL_WORDS = 5
#: An item leaks when so many percent of its words, or so many words, are found.
MIN_COVERED_PERCENT = 50
MIN_COVERED_WORDS = 20

#: Units that a number may carry.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml cl l gal s sec min h hr hrs ms kb mb gb tb w kw kwh v hz k c f "
    "inch inches foot feet yard yards mile miles metre metres meter meters kilometre kilometres kilometer kilometers gram grams "
    "kilogram kilograms pound pounds ounce ounces litre litres liter liters second seconds minute minutes hour hours day days week "
    "weeks month months year years degree degrees percent dollar dollars euro euros cent cents usd eur gbp"
)
UNIT_KEYS = np.unique([word_hashes(unit.encode())[0] for unit in UNITS.split()])
NUMBER, NAME, UNIT = (np.uint64(k) for k in mix(np.arange(1, 4, dtype=np.uint64)))
#: Tells windows of plain words of each size from each other and from templates.
LITERAL = mix(np.arange(4, 5 + WINDOW_WORDS, dtype=np.uint64))

#: Bits of the table that tells, before the join, which windows a benchmark can hold.
#: Its size is fixed. A very large benchmark only lets more windows pass to the join.
TABLE_BITS = 1 << 23

_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, dtype=bool)
_LOWER[97:123] = True
_LOWER[128:] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[[b for b in range(33, 128) if not chr(b).isalnum()]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[list(b".!?:\n|")] = True


def template(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word: its template hash, the hash of its own value, whether it is a placeholder,
    and whether a sentence or line ends behind it. Case and marks don't matter. A word with a digit is a number, a
    unit behind a number is a unit, and a capitalised word inside a sentence a name."""
    raw = np.frombuffer(text, dtype=np.uint8)
    kept = ~_MARK[raw]
    data = raw[kept]
    values = word_hashes(data.tobytes(), lower=True)
    if not len(values):
        return values, values, np.zeros(0, dtype=bool), np.zeros(0, dtype=bool)
    inside = ~SPACE[data]
    inside[1:] &= SPACE[data[:-1]]
    starts = np.flatnonzero(inside)
    numbers = np.logical_or.reduceat(_DIGIT[data], starts)
    following = data[np.minimum(starts + 1, len(data) - 1)]
    # A sentence may start behind any stop since the word before.
    stops = np.add.reduceat(_STOP[raw], np.flatnonzero(kept)[starts])
    names = _UPPER[data[starts]] & _LOWER[following] & np.append(False, stops[:-1] == 0) & ~numbers
    units = np.isin(values, UNIT_KEYS) & np.append(False, numbers[:-1])
    hashes = np.where(numbers, NUMBER, np.where(units, UNIT, np.where(names, NAME, values)))
    return hashes, values, numbers | units | names, np.append(stops[:-1] > 0, True)


def template_windows(texts: DataFrame, table: np.ndarray | None = None, sizes: tuple[int, ...] = ()) -> DataFrame:
    """Windows of (id, text) rows, as templates and as plain words: (id, window, place,
    n_words, slots), where slots are the values behind a template's placeholders. With
    a table, only windows it may hold. Plain words are taken in windows of the given
    sizes, or else of the full size or the whole text if that is shorter."""

    def windows(batch: pa.RecordBatch) -> dict[str, object]:
        ids, hashes, places, words, slots = [], [], [], [], []
        for i, text in enumerate(text_bytes(batch)):
            names, values, replaced, ends = template(text)
            if not len(names):
                continue
            sums = np.cumsum(np.append(0, replaced))
            few = sums[WINDOW_WORDS:] - sums[:-WINDOW_WORDS] <= WINDOW_WORDS - MIN_LITERAL_WORDS
            kinds = [(window_hashes(names, WINDOW_WORDS), few, replaced)]
            for size in sizes or (min(WINDOW_WORDS, len(names)),):
                found = window_hashes(values, size) ^ LITERAL[size]
                whole = np.append(True, ends[:-1])[: len(found)] & ends[size - 1 :] if len(found) else np.empty(0, dtype=bool)
                kinds.append((found, whole | (size == WINDOW_WORDS), np.zeros_like(replaced)))
            for found, usable, slotted in kinds:
                if table is not None:
                    bits = found % np.uint64(TABLE_BITS)
                    usable = usable & ((table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 == 1)
                for place in np.flatnonzero(usable).tolist():
                    part = slice(place, place + WINDOW_WORDS)
                    ids.append(i)
                    hashes.append(found[place])
                    places.append(place)
                    words.append(len(names))
                    slots.append(values[part][slotted[part]].view(np.int64))
        return {
            "id": batch.column("id").take(pa.array(ids, pa.int64())),
            "window": np.array(hashes, dtype=np.uint64).view(np.int64),
            "place": pa.array(places, pa.int32()),
            "n_words": pa.array(words, pa.int32()),
            "slots": pa.array(slots, pa.list_(pa.int64())),
        }

    kind = texts.schema["id"].dataType.simpleString()
    return map_columns(texts, f"id {kind}, window bigint, place int, n_words int, slots array<bigint>", windows)


def window_table(windows: DataFrame) -> np.ndarray:
    """One bit per possible window hash, as bytes; 1 MB whatever the benchmark's size."""
    bit = F.pmod(F.col("window"), F.lit(TABLE_BITS)) + 1
    parts = windows.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Benchmark items found in documents, one row per pair: (id, item, covered_words,
    item_words, changed_slots).

    An item is found when half of its words, or twenty, lie in equal
    windows whose replaced values are consistent. ``changed_slots`` counts values
    that differ from the benchmark's: 0 for a plain copy. Items of fewer than eight
    words are found as plain copies only, and only as whole sentences or lines. NULL texts and texts without words match
    nothing. Repeated items each get a row.
    """
    items = template_windows(id_and_text(benchmark, item_col, item_text_col))
    short = items.where(F.col("n_words") < WINDOW_WORDS).select("n_words").distinct().collect()
    found = template_windows(id_and_text(docs, id_col, text_col), window_table(items), (WINDOW_WORDS, *(row.n_words for row in short)))
    items = items.select("window", F.col("id").alias("item"), F.col("place").alias("item_place"), F.col("n_words").alias("item_words"), F.col("slots").alias("item_slots"))
    pairs = F.array_distinct(F.flatten(F.collect_set(F.arrays_zip(F.col("item_slots").alias("was"), F.col("slots").alias("is")))))
    # One occurrence of an item keeps its distance to the item's own word numbers.
    occurrences = (
        found.join(items, "window")
        .groupBy("id", "item", "item_words", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(pairs.alias("pairs"), F.collect_set("item_place").alias("places"))
        .where(F.size(F.array_distinct(F.col("pairs")["was"])) == F.size("pairs"))
    )
    everywhere = F.flatten(F.collect_list(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.least(F.lit(WINDOW_WORDS), "item_words") - 1)))))
    return (
        occurrences.groupBy("id", "item", "item_words")
        .agg(
            F.size(F.array_distinct(everywhere)).alias("covered_words"),
            F.min(F.size(F.filter("pairs", lambda pair: pair["was"] != pair["is"]))).alias("changed_slots"),
        )
        .where((100 * F.col("covered_words") >= MIN_COVERED_PERCENT * F.col("item_words")) | (F.col("covered_words") >= MIN_COVERED_WORDS))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "covered_words", "item_words", "changed_slots")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, whatever their ids. ``docs``
    must give its rows in the same order each time it is read, as a stored table does."""
    rows, number = number_rows(docs)
    leaks = find_leaks(rows, benchmark, number, text_col).select(number).distinct()
    return rows.join(leaks, number, "left_anti").select(*docs.columns)
