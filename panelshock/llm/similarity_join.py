"""Exact Jaccard self-join of texts over word n-grams, and the groups it forms.

Two texts that share enough n-grams share one among the first few, if both list
theirs in the same order. With rare n-grams first, few texts meet there by chance.
Texts therefore meet by the n-grams of their prefix, and each pair that passes the
filters on length, position and suffix is compared once. An n-gram counts as rare as its
rarest word, since no more texts can have it. Words are few enough to be counted in a
table of fixed size, whatever the corpus.

Groups of near copies need more care: thousands of texts may share every n-gram of
a prefix, and their pairs would be the square of the group's size. Members of such
long lists are gathered once under a common leader and compared with it. Those that are
linked to it belong together, and their pairs need no comparison. Only the others are
compared with all members, in blocks of bounded size: a product of two blocks' 0/1
matrices takes a thousandth of the time of single comparisons. No link is lost, no pair
leaves the task, and no task holds a whole group.
"""

from __future__ import annotations

import hashlib
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelshock.llm.texts import map_columns, number_rows, shingle_set, slices, text_bytes, window_hashes, word_hashes
from panelshock.session import WorkingTables

#: Counters for the frequency of words. Those that share a counter only look more
#: frequent than they are, which changes the order but no result.
COUNTERS = 1 << 17

#: Members of a list up to which pairs are compared one by one; longer lists go to blocks.
SHORT_LIST = 16

#: Texts and n-grams in a block, and columns of the matrices at a time.
BLOCK_TEXTS = 512
BLOCK_GRAMS = 1 << 19
MATRIX_COLUMNS = 2048

#: N-grams per range of hashes that the suffix filter counts.
RANGE_GRAMS = 16

#: Bits of the table of texts that meet any other. Its size is fixed; with very many
#: texts more of them are read again in vain.
TABLE_BITS = 1 << 23


class Similarity(NamedTuple):
    """Words of an n-gram, and the least Jaccard similarity of a link in percent."""

    words: int = 5
    percent: int = 80


def word_frequency(texts: DataFrame) -> np.ndarray:
    """How many texts have a word, per counter. Summed up on the executors."""

    def count(batches):
        total = np.zeros(COUNTERS, dtype=np.int64)
        for text in (text for batch in batches for part in slices(batch) for text in text_bytes(part)):
            total[np.unique(word_hashes(text, lower=True) % np.uint64(COUNTERS))] += 1
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), pa.array(total[places])], names=["counter", "texts"])

    sums = texts.select("text").mapInArrow(count, "counter int, texts bigint").groupBy("counter").agg(F.sum("texts"))
    frequency = np.zeros(COUNTERS, dtype=np.int64)
    for counter, total in sums.collect():
        frequency[counter] = total
    return frequency


def grams_by_rarity(text: bytes, size: int, frequency: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The set of a text's n-grams, sorted; the same with rare ones first; and how many of
    these have a word that no other text has, so that they can't be shared."""
    words = word_hashes(text, lower=True)
    if not len(words):
        return words, words, 0
    size = min(size, len(words))
    grams, place = np.unique(window_hashes(words, size), return_index=True)
    rarity = np.lib.stride_tricks.sliding_window_view(frequency[words % np.uint64(COUNTERS)], size).min(axis=1)[place]
    order = np.lexsort((grams, rarity))
    return grams, grams[order], int((rarity == 1).sum())


def range_counts(grams: np.ndarray) -> np.ndarray:
    """How many hashes of a set lie in each of equal ranges, a power of two of them."""
    bits = max(1, len(grams) // RANGE_GRAMS).bit_length()
    return np.bincount((grams >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits).astype(np.uint16)


def most_in_common(one: np.ndarray, two: np.ndarray) -> int:
    """What two sets can share at most, by their counts per range."""
    while len(one) != len(two):
        if len(one) > len(two):
            one = one.reshape(-1, 2).sum(axis=1)
        else:
            two = two.reshape(-1, 2).sum(axis=1)
    return int(np.minimum(one, two).sum())


def signatures(texts: DataFrame, like: Similarity, frequency: np.ndarray) -> DataFrame:
    """Per text: the size of its set, a digest that equal sets share, its prefix without
    n-grams that no other text has, how many of these there were, and counts per range of
    hashes for the suffix filter."""

    def sign(batch: pa.RecordBatch) -> dict[str, object]:
        sizes, digests, prefixes, alone, ranges = [], [], [], [], []
        for text in text_bytes(batch):
            grams, rare_first, single = grams_by_rarity(text, like.words, frequency)
            least = -(-like.percent * len(grams) // 100)  # what a similar set must share
            sizes.append(len(grams))
            digests.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
            prefixes.append(rare_first[single : len(grams) - least + 1].tobytes() if len(grams) else b"")
            alone.append(single)
            ranges.append(range_counts(grams).tobytes())
        return {
            "id": batch.column("id"),
            "name": batch.column("name"),
            "size": pa.array(sizes, pa.int32()),
            "digest": digests,
            "prefix": prefixes,
            "alone": pa.array(alone, pa.int32()),
            "ranges": ranges,
        }

    kind = texts.schema["name"].dataType.simpleString()
    return map_columns(texts, f"id bigint, name {kind}, size int, digest binary, prefix binary, alone int, ranges binary", sign, sliced=True)


def prefix_lists(sets: DataFrame) -> DataFrame:
    """Members of the lists of prefix n-grams: (key, id, size, place)."""

    def spread(batch: pa.RecordBatch) -> dict[str, object]:
        prefixes = [np.frombuffer(value.as_py(), dtype=np.int64) for value in batch.column("prefix")]
        counts = [len(prefix) for prefix in prefixes]
        rows = pa.array(np.repeat(np.arange(len(counts)), counts))
        return {
            "key": np.concatenate(prefixes),
            "id": batch.column("id").take(rows),
            "size": batch.column("size").take(rows),
            "place": pa.array(np.concatenate([np.arange(n) + start for n, start in zip(counts, batch.column("alone").to_pylist(), strict=True)]), pa.int32()),
        }

    return map_columns(sets, "key bigint, id bigint, size int, place int", spread, sliced=True)


def shared_lists(members: DataFrame) -> DataFrame:
    """Members of lists that hold more than one, with the list's length and leader. The
    leader is who has the fewest rarer n-grams: the text that others are copies of, and
    so the same in most lists of a group."""
    lists = members.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct("place", "id")).alias("first"))
    return members.join(lists.where("members > 1").select("key", "members", F.col("first.id").alias("leader")), "key")


def by_length(shared: DataFrame, like: Similarity) -> DataFrame:
    """Splits long lists by the length of their members. Sets that are similar in size
    lie in the same or in neighbouring classes, so each member joins two. Adds to each
    member in how many lists it may meet others unseen (``elsewhere``)."""
    step = 1.0001 * math.log(100 / like.percent) if like.percent < 100 else 1e-9
    size_class = F.floor(F.log(F.col("size").cast("double")) / step)
    longer = shared.where(F.col("members") > SHORT_LIST).withColumn("class", F.explode(F.array(size_class, size_class + 1)))
    split = shared_lists(longer.withColumn("key", F.xxhash64("key", "class")).drop("class", "members", "leader"))
    elsewhere = longer.groupBy("id").agg(F.count(F.lit(1)).alias("elsewhere"))
    return shared.where(F.col("members") <= SHORT_LIST).unionByName(split).join(elsewhere, "id", "left").fillna(0, ["elsewhere"])


def candidate_pairs(shared: DataFrame, like: Similarity) -> DataFrame:
    """Distinct pairs (id, other) of short lists that pass the filters on length and
    position: two sets have in common at most the n-grams of their prefixes, which are
    the lists they meet in, and those behind the shorter of the two."""

    def near_in_size(one: Column, two: Column) -> Column:
        return F.least(one["size"], two["size"]) * 100 >= F.greatest(one["size"], two["size"]) * like.percent

    def unseen(one: Column, two: Column) -> Column:
        """How many lists two similar sets must meet in, besides those they meet in unseen."""
        least = F.ceil((one["size"] + two["size"]) * like.percent / (100 + like.percent))
        behind = F.ceil(F.greatest(one["size"], two["size"]) * like.percent / 100) - 1
        return least - behind - F.least(one["elsewhere"], two["elsewhere"])

    rows = F.sort_array(F.collect_list(F.struct("id", "size", "elsewhere"))).alias("rows")
    short = shared.where(F.col("members") <= SHORT_LIST).groupBy("key").agg(rows).select(F.posexplode("rows").alias("number", "one"), "rows")
    later = F.filter(F.slice("rows", F.col("number") + 2, F.lit(SHORT_LIST)), lambda two: near_in_size(F.col("one"), two))
    found = F.transform(later, lambda two: F.struct(two["id"].alias("other"), unseen(F.col("one"), two).alias("needed")))
    met = short.select(F.col("one.id").alias("id"), F.explode(found).alias("two")).select("id", "two.other", "two.needed")
    return met.groupBy("id", "other").agg(F.count(F.lit(1)).alias("met"), F.max("needed").alias("needed")).where("met >= needed").select("id", "other")


def suffix_filter(pairs: DataFrame, classes: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose counts per range of hashes allow enough n-grams in common. Counts
    take a sixtieth of the sets' room, so most chance pairs end here."""

    def check(batch: pa.RecordBatch) -> dict[str, object]:
        values = zip(batch.column("ranges"), batch.column("other_ranges"), strict=True)
        passes = []
        for one, two in values:
            first, second = np.frombuffer(one.as_py(), np.uint16).astype(np.int64), np.frombuffer(two.as_py(), np.uint16).astype(np.int64)
            passes.append(most_in_common(first, second) * (100 + like.percent) >= like.percent * int(first.sum() + second.sum()))
        return {"id": batch.column("id"), "other": batch.column("other"), "passes": passes}

    one = classes.select("id", "ranges")
    two = classes.select(F.col("id").alias("other"), F.col("ranges").alias("other_ranges"))
    kind = classes.schema["id"].dataType.simpleString()
    return map_columns(pairs.join(one, "id").join(two, "other"), f"id {kind}, other {kind}, passes boolean", check, sliced=True).where("passes").select("id", "other")


def long_list_members(shared: DataFrame) -> DataFrame:
    """Members of long lists under their leaders: (id, other, size), other being the leader."""
    return shared.where(F.col("members") > SHORT_LIST).groupBy("id", F.col("leader").alias("other")).agg(F.first("size").alias("size"))


def block_members(led: DataFrame, linked: DataFrame) -> DataFrame:
    """Who is left to compare under each leader: (leader, one, two, id), a row for each two
    blocks that the member's own is compared in. Members that are linked to the leader
    meet only those that aren't."""
    met = linked.select("id", "other", F.lit(True).alias("linked"))
    members = led.join(met, ["id", "other"], "left").select("id", F.col("other").alias("leader"), "size", (F.col("linked").isNotNull() | (F.col("id") == F.col("other"))).alias("linked"))
    needed = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("size") / BLOCK_GRAMS)).cast("int")
    blocks = members.groupBy("leader", "linked").agg(needed.alias("blocks"))
    counts = blocks.groupBy("leader").agg(*(F.coalesce(F.max(F.when(F.col("linked") == side, F.col("blocks"))), F.lit(0)).alias(name) for name, side in (("near", True), ("far", False))))
    dealt = members.join(counts.where("far > 0"), "leader")
    # Blocks of members that are not linked come first, and meet each other and all the rest.
    own = F.pmod(F.xxhash64("id"), F.when(F.col("linked"), F.col("near")).otherwise(F.col("far"))) + F.when(F.col("linked"), F.col("far")).otherwise(0)
    against = F.sequence(F.lit(0), F.when(F.col("linked"), F.col("far")).otherwise(F.col("near") + F.col("far")) - 1)
    rows = dealt.withColumn("block", own.cast("int")).withColumn("against", F.explode(against))
    return rows.where("block != against").select("leader", F.least("block", "against").alias("one"), F.greatest("block", "against").alias("two"), "id")


def gram_sets(texts: DataFrame, wanted: DataFrame, like: Similarity) -> DataFrame:
    """The full sets of all texts in ``wanted``, and of the few that share their bits."""
    bit = F.pmod(F.xxhash64("id"), F.lit(TABLE_BITS))
    parts = wanted.select((bit + 1).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros(TABLE_BITS // 8, dtype=np.uint8)
    for part, bits in parts.collect():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, dtype=np.uint8)

    def build(batch: pa.RecordBatch) -> dict[str, object]:
        bits = batch.column("bit").to_numpy()
        found = pa.array(np.flatnonzero(table[bits >> 3] >> (bits & 7) & 1))
        batch = batch.take(found)
        return {"id": batch.column("id"), "grams": pa.array([shingle_set(text, like.words).tobytes() for text in text_bytes(batch)], pa.binary())}

    kind = texts.schema["id"].dataType.simpleString()
    return map_columns(texts.withColumn("bit", bit), f"id {kind}, grams binary", build, sliced=True)


def similar(one: np.ndarray, two: np.ndarray, like: Similarity) -> bool:
    """Whether two sorted sets are similar enough for a link."""
    least = -(-like.percent * (len(one) + len(two)) // (100 + like.percent))
    place = np.minimum(np.searchsorted(two, one), len(two) - 1)
    return int((two[place] == one).sum()) >= least


def compare_pairs(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs (id, other) that are linked; each is compared once."""

    def verify(batch: pa.RecordBatch) -> dict[str, object]:
        values = zip(batch.column("grams"), batch.column("other_grams"), strict=True)
        linked = [similar(np.frombuffer(one.as_py(), np.uint64), np.frombuffer(two.as_py(), np.uint64), like) for one, two in values]
        return {"id": batch.column("id"), "other": batch.column("other"), "linked": linked}

    others = sets.select(F.col("id").alias("other"), F.col("grams").alias("other_grams"))
    kind = sets.schema["id"].dataType.simpleString()
    compared = map_columns(pairs.join(sets, "id").join(others, "other"), f"id {kind}, other {kind}, linked boolean", verify, sliced=True)
    return compared.where("linked").select("id", "other")


def similar_in_block(sets: list[np.ndarray], like: Similarity) -> np.ndarray:
    """For each set, the number of the first set of its group. Common n-grams of all
    pairs are counted by matrix products, a bounded number of columns at a time."""
    sizes = np.array([len(one) for one in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    shared = np.bincount(column)[column] > 1  # what one set alone has is common to none
    names, column = np.unique(column[shared], return_inverse=True)
    owner = owner[shared]
    for start in range(0, len(names), MATRIX_COLUMNS):
        low, high = np.searchsorted(column, [start, start + MATRIX_COLUMNS])
        matrix = np.zeros((len(sets), MATRIX_COLUMNS), dtype=np.float32)
        matrix[owner[low:high], column[low:high] - start] = 1
        common += matrix @ matrix.T
    linked = common.astype(np.int64) * (100 + like.percent) >= like.percent * (sizes[:, None] + sizes)
    group = np.full(len(sets), -1)
    for first in range(len(sets)):
        reached = np.array([first]) if group[first] < 0 else np.empty(0, dtype=int)
        while len(reached):
            group[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (group < 0))
    return group


def compare_blocks(members: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Links (id, other) that hold the groups within each two blocks together."""
    kind = sets.schema["id"].dataType.simpleString()

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").combine_chunks()
        group = similar_in_block([np.frombuffer(value.as_py(), np.uint64) for value in table.column("grams")], like)
        found = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"id": ids.take(pa.array(found)), "other": ids.take(pa.array(group[found]))})

    return members.join(sets, "id").groupBy("leader", "one", "two").applyInArrow(compare, f"id {kind}, other {kind}")


def linked_groups(edges: DataFrame, work: WorkingTables) -> DataFrame:
    """Connected components of (id, other) links: (id, root), root being the smallest id.

    Every round links each node's neighbours to the smallest of them, first upwards
    and then downwards, until all nodes of a component hang on one root. Only links
    move, and a node with very many of them is summed up before the shuffle.
    """

    def ordered(a: Column, b: Column) -> tuple[Column, Column]:
        return F.greatest(a, b).alias("id"), F.least(a, b).alias("root")

    links = work.keep(edges.where(F.col("id") != F.col("other")).select(*ordered(F.col("id"), F.col("other"))).distinct())
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links
        seen = state
        both = links.unionByName(links.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least")).select("id", F.least("id", "least").alias("least"))
        upward = both.where(F.col("root") > F.col("id")).join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root")).distinct()
        upward = work.keep(upward)
        least = upward.groupBy("id").agg(F.min("root").alias("least"))
        downward = upward.join(least, "id").select(*ordered(F.col("root"), F.col("least"))).where(F.col("id") != F.col("root"))
        links = work.keep(downward.unionByName(least.select("id", F.col("least").alias("root"))).distinct())


def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows under numbers of their own, since ids may repeat or be NULL."""
    return docs.select(F.monotonically_increasing_id().alias("id"), F.col(id_col).alias("name"), F.col(text_col).cast("string").alias("text"))


def similar_rows(docs: DataFrame, like: Similarity, id_col: str, text_col: str) -> DataFrame:
    """The group of every row: (id, name, size, root). Rows go by their number in ``docs``
    and groups by that of one of their rows."""
    work = WorkingTables(docs.sparkSession, "similar")
    texts = numbered_texts(docs, id_col, text_col)
    signed = work.keep(signatures(texts, like, word_frequency(texts)))

    # Texts with equal sets are one from here on: the one with the smallest id.
    classes = signed.where("size > 0").groupBy("digest").agg(F.min(F.struct("id", "size", "prefix", "alone", "ranges")).alias("of"))
    classes = work.keep(classes.select("digest", "of.*"))
    shared = work.keep(by_length(work.keep(shared_lists(prefix_lists(classes.select("id", "size", "prefix", "alone")))), like))
    pairs = work.keep(suffix_filter(candidate_pairs(shared, like), classes, like))
    led = work.keep(long_list_members(shared))
    met = pairs.select("id").unionByName(pairs.select(F.col("other").alias("id"))).unionByName(led.select("id")).distinct()
    sets = work.keep(gram_sets(texts, met, like))
    near = work.keep(compare_pairs(led.where("id != other").select("id", "other"), sets, like))
    blocks = work.keep(block_members(led, near))
    links = near.unionByName(compare_pairs(pairs, sets, like)).unionByName(compare_blocks(blocks, sets, like))
    roots = linked_groups(links, work).select(F.col("id").alias("least"), "root")

    members = classes.select("digest", F.col("id").alias("least"))
    found = signed.select("id", "name", "size", "digest").join(members, "digest", "left").join(roots, "least", "left")
    return work.result(found.select("id", "name", "size", F.coalesce("root", "least", "id").alias("root")))


def similar_groups(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of every text: (id, n_shingles, component_id).

    Texts are linked when their sets of lower-cased word n-grams (A-Z only) are at
    least ``like.percent`` similar, and ``component_id`` is the smallest id that links
    reach. A text with fewer words than an n-gram counts as one n-gram. NULL texts and
    texts without words have none and stay alone.

    Ids may repeat or be NULL: each row has its own text's group, and a group without any
    id has a NULL ``component_id``. ``docs`` is read several times and must give its rows in
    the same order each time, as a stored table does.
    """
    found = similar_rows(docs, like, id_col, text_col)
    names = found.groupBy("root").agg(F.min("name").alias("component_id"))
    return found.join(names, "root").select(F.col("name").alias(id_col), F.col("size").cast("bigint").alias("n_shingles"), "component_id")


def keep_one_of_each_group(docs: DataFrame, like: Similarity = Similarity(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near copies: of each group, the row with the smallest id
    stays, NULL last. See ``similar_groups`` for what makes a group and for ``docs``."""
    found = similar_rows(docs, like, id_col, text_col)
    kept = found.groupBy("root").agg(F.min(F.struct(F.col("name").isNull(), "name", "id"))["id"].alias("id"))
    rows, number = number_rows(docs)
    return rows.join(kept.select(F.col("id").alias(number)), number, "left_semi").select(*docs.columns)
