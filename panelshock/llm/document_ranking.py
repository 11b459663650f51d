"""Ranked search of documents for the terms of some items, by dense matrix products.

Only terms that an item has can score. They form a compact vocabulary, so a document
is a short row of term counts. Each text is read once to count them. Scoring then
multiplies tiles: an item's term weights times the impacts of those terms in documents.

Weights and impacts are whole numbers in float64. A tile has so few terms that no sum can
reach 2^53, so the products are exact; tiles are added up as 64-bit integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelshock.llm.texts import BLOCK_BYTES, id_and_text, map_columns, text_bytes
from panelshock.llm.top_rows import keep_best, rank_rows
from panelshock.session import computed_once

#: Terms and documents of a tile.
TILE_TERMS = 4096
TILE_DOCUMENTS = 512

#: Bytes of item texts whose terms are searched in one pass over the documents. The
#: vocabulary of one pass is sent to every task, so this bounds its size.
PASS_BYTES = 16 << 20

#: A term's impact in a document is below this, whatever its count.
IMPACT_SCALE = 1_000_000

#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded part of it at a time. Only a single term
    longer than a part makes a part longer."""
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and TERM_BYTES[text[end]] != 32:
            end += 1
        yield text[start:end].translate(TERM_BYTES).split()
        start = end


def item_vocabulary(items: list[Row]) -> tuple[dict[bytes, int], list[np.ndarray]]:
    """The terms of all items, numbered, and the numbers of each item's terms."""
    vocabulary: dict[bytes, int] = {}
    numbers = []
    for item in items:
        terms = {term for part in terms_of((item.text or "").encode("utf-8", "replace")) for term in part}
        numbers.append(np.array([vocabulary.setdefault(term, len(vocabulary)) for term in sorted(terms)], dtype=np.int64))
    return vocabulary, numbers


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and which of the vocabulary it has how often."""

    def count(batch: pa.RecordBatch) -> dict[str, object]:
        lengths, terms, counts = [], [], []
        for text in text_bytes(batch):
            found: Counter[bytes] = Counter()
            lengths.append(0)
            for part in terms_of(text):
                lengths[-1] += len(part)
                found.update(filter(vocabulary.__contains__, part))
            terms.append([vocabulary[term] for term in found])
            counts.append(list(found.values()))
        return {"id": batch.column("id"), "n_terms": pa.array(lengths, pa.int64()), "terms": pa.array(terms, pa.list_(pa.int32())), "counts": pa.array(counts, pa.list_(pa.int64()))}

    kind = documents.schema["id"].dataType.simpleString()
    return map_columns(documents, f"id {kind}, n_terms bigint, terms array<int>, counts array<bigint>", count)


def term_weights(counted: DataFrame, size: int) -> tuple[np.ndarray, int, int]:
    """The weight of each term of the vocabulary, the number of documents with a term,
    and the number of all their terms. One row per term of the vocabulary is collected."""
    documents, total = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(size, dtype=np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    return weights, documents, total


def tile_scores(weights: np.ndarray, item_terms: list[np.ndarray], rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, documents: int) -> np.ndarray:
    """Scores of all items (rows) for some documents (columns), given as impacts of terms."""
    scores = np.zeros((len(item_terms), documents), dtype=np.int64)
    width = min(TILE_TERMS, (2**53 - 1) // (IMPACT_SCALE * max(1, int(weights.max(initial=0)))))
    for start in range(0, len(weights), width):
        stop = min(start + width, len(weights))
        tile = np.zeros((len(item_terms), stop - start))
        for item, numbers in enumerate(item_terms):
            inside = numbers[(numbers >= start) & (numbers < stop)]
            tile[item, inside - start] = weights[inside]
        inside = (terms >= start) & (terms < stop)
        impact = np.zeros((stop - start, documents))
        impact[terms[inside] - start, rows[inside]] = impacts[inside]
        scores += (tile @ impact).astype(np.int64)
    return scores


def best_of_tile(scores: np.ndarray, ids: pa.Array, count: int) -> pa.Table:
    """The ``count`` best documents with a score for each item. Documents come in the order
    of their ids, so of those that tie for the last places, the first ones are taken."""
    count = min(count, scores.shape[1])
    last = np.partition(scores, -count, axis=1)[:, -count][:, None]
    ties = scores == last
    free = count - (scores > last).sum(axis=1)[:, None]
    item, place = np.nonzero(((scores > last) | (ties & (np.cumsum(ties, axis=1) <= free))) & (scores > 0))
    return pa.table({"query": item, "id": ids.take(pa.array(place)), "score": scores[item, place]})


def search_pass(documents: DataFrame, items: list[Row], count: int) -> DataFrame:
    """The best documents of some items: (item, score, id)."""
    vocabulary, item_terms = item_vocabulary(items)
    counted = computed_once(count_terms(documents, vocabulary), "term-counts")
    weights, holders, total = term_weights(counted, len(vocabulary))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch.column("id")))
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                tile = batch.slice(start, TILE_DOCUMENTS)
                # A document's length beside the mean, in percent, at a tenth of its full effect or more.
                lengths = np.array([10 + 90 * n * holders // total if n else 1 for n in tile.column("n_terms").to_pylist()], dtype=np.int64)
                rows = np.repeat(np.arange(tile.num_rows), pc.list_value_length(tile.column("terms")).to_numpy())
                terms, counts = tile.column("terms").flatten().to_numpy(), tile.column("counts").flatten().to_numpy()
                impacts = (1000 * IMPACT_SCALE * counts) // (1000 * counts + 8 * lengths[rows])
                found = best_of_tile(tile_scores(weights, item_terms, rows, terms, impacts, tile.num_rows), tile.column("id"), count)
                best = keep_best(found if best is None else pa.concat_tables([best, found]), count)
        if best is not None:
            yield from best.rename_columns(["item", "id", "score"]).combine_chunks().to_batches()

    kind = documents.schema["id"].dataType.simpleString()
    return counted.where(F.size("terms") > 0).mapInArrow(search, f"item bigint, id {kind}, score bigint")


def rank_documents(
    docs: DataFrame, items: DataFrame, count: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The ``count`` highest-scoring documents of every item: (item, rank, id, score).

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z
    is lower-cased. A document scores for each distinct term it shares with the item: more,
    the fewer documents have the term, the more often it occurs, and the shorter the
    document is. Ties go to the smaller id, NULL last.

    NULL texts and texts without terms are never found and don't count as documents. Items
    without terms have no rows. Repeated documents are ranked one by one, and a repeated
    item has its ranks once per row. Texts are read once for every 16 MB of item texts.
    """
    documents = id_and_text(docs, id_col, text_col)
    wanted = id_and_text(items, item_col, item_text_col).withColumn("row", F.monotonically_increasing_id())
    wanted = computed_once(wanted, "ranked-items")
    passes = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    found = []
    for number in range(passes):
        part = wanted.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == number).orderBy("row").collect()
        names = wanted.sparkSession.createDataFrame([(i, row.id) for i, row in enumerate(part)], f"item bigint, name {wanted.schema['id'].dataType.simpleString()}")
        found.append(rank_rows(search_pass(documents, part, count), ["item"], count).join(names, "item"))
    ranked = found[0]
    for more in found[1:]:
        ranked = ranked.unionByName(more)
    return ranked.select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
