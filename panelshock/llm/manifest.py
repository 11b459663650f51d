"""Merkle manifest of a dataset: one root digest, and a proof for every document.

Documents are the leaves of one tree per group (a language, say), and the groups'
roots are the leaves of a last tree. A proof lists the digests beside a document's
path to the root, so whoever knows the root can check a single document.

A leaf's rank in its group, written in base eight, is its address in the tree. The
digits are columns. Grouping them away one after the other nests eight nodes at a
time into their parent, which takes one shuffle for all digits. A row never holds
more than a block of 4,096 leaves. The blocks' top digests are the leaves of the next
tier, and so on. On the way back, each tier's nested blocks are opened once and emit
the finished paths. A path meets its block by grouping on their common key, so there
is no join, and NULL is a group like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelshock.session import computed_once

FANOUT = 8
#: Tree levels within a block.
BLOCK_LEVELS = 4
BLOCK_LEAVES = FANOUT**BLOCK_LEVELS

STEPS = "array<struct<before:string,after:string>>"
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of some values in hexadecimal. Each counts as its length in bytes, a colon
    and its text; NULL counts as a dash."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's rank in its ``group``, from 0, and the height of the group's tree.

    Nodes are sorted into ranges of bounded size, which are ranked on their own. A
    marker before each range carries the number of nodes in the ranges before it.
    """
    ranges = nodes.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id())
    ranges = computed_once(ranges, "manifest-ranges")
    before = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("group", "range").agg(F.count(F.lit(1)).alias("size"))
    markers = sizes.select(
        "group", "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("step"), F.sum("size").over(Window.partitionBy("group")).alias("total")
    )
    rows = ranges.withColumn("step", F.lit(1).cast("bigint")).unionByName(markers, allowMissingColumns=True)
    place = Window.partitionBy("group", "range").orderBy(F.col("total").isNull(), *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    height = F.when(F.col("all") == 1, 0).otherwise(F.length(F.conv((F.col("all") - 1).cast("string"), 10, FANOUT)))
    ranked = rows.select("*", (F.sum("step").over(place) - 1).alias("rank"), F.max("total").over(place).alias("all"))
    return ranked.where(F.col("total").isNull()).select("group", "rank", height.alias("height"), "digest", "of")


def nest_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of nodes (group, rank, height, digest, of) as (group, height, block, node):
    ``node`` holds the block's top digest and, nested, all below it."""
    digits = [f"digit_{level}" for level in range(BLOCK_LEVELS, 0, -1)]
    places = [F.expr(f"rank div {FANOUT ** (level - 1)} % {FANOUT}").cast("tinyint") for level in range(BLOCK_LEVELS, 0, -1)]
    table = nodes.select(
        "group",
        "height",
        F.expr(f"rank div {BLOCK_LEAVES}").alias("block"),
        *(place.alias(digit) for digit, place in zip(digits, places, strict=True)),
        F.struct("digest", "of").alias("node"),
    ).repartition("group", "block")
    for level in range(1, BLOCK_LEVELS + 1):
        digit = digits.pop()
        children = F.sort_array(F.collect_list(F.struct(digit, "node"))).alias("children")
        table = table.groupBy("group", "height", "block", *digits).agg(children)
        joined = F.sha2(F.array_join(F.col("children.node.digest"), ""), 256)
        # A tree of fewer levels ends below: its only node is passed on as it is.
        digest = F.when(F.col("height") >= level, joined).otherwise(F.col("children")[0]["node"]["digest"])
        table = table.select("group", "height", "block", *digits, F.struct(digest.alias("digest"), "children").alias("node"))
    return table


def _paths(node: Column, level: int, height: Column, above: Column) -> Column:
    """The leaves nested in a node, each with the digests beside its path, lowest first."""
    if not level:
        return F.array(F.struct(node["of"].alias("of"), node["digest"].alias("digest"), above.alias("steps")))
    digests = F.transform(node["children"], lambda child: child["node"]["digest"])

    def below(child: Column, place: Column) -> Column:
        before, after = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.lit(FANOUT))
        step = F.array(F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after")))
        return _paths(child["node"], level - 1, height, F.when(height >= level, F.concat(step, above)).otherwise(above))

    return F.flatten(F.transform(node["children"], below))


def open_blocks(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    """Every node of the blocks with its path to the root: (group, of, digest, steps,
    subroot, root). ``paths`` holds those of the blocks themselves."""
    rows = blocks.unionByName(paths, allowMissingColumns=True)
    found = rows.groupBy("group", "block").agg(*(F.first(name, ignorenulls=True).alias(name) for name in ("node", "height", "steps", "subroot", "root")))
    nodes = found.select("group", "subroot", "root", F.explode(_paths(F.col("node"), BLOCK_LEVELS, F.col("height"), F.col("steps"))).alias("leaf"))
    return nodes.select("group", "leaf.*", "subroot", "root")


def grow(nodes: DataFrame) -> list[DataFrame]:
    """The tiers of nested blocks over some numbered nodes. Each group has one block in the last."""
    tiers = []
    while True:
        tiers.append(computed_once(nest_blocks(nodes), "manifest-blocks"))
        if (tiers[-1].agg(F.max("height")).first()[0] or 0) <= BLOCK_LEVELS:
            return tiers
        left = F.greatest(F.col("height") - BLOCK_LEVELS, F.lit(0)).alias("height")
        nodes = tiers[-1].select("group", F.col("block").alias("rank"), left, "node.digest", F.struct("block").alias("of"))


def emit(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """The paths of all leaves of a tree, given those of the groups' roots."""
    for blocks in reversed(tiers[1:]):
        paths = open_blocks(blocks, paths).select("group", "of.block", "steps", "subroot", "root")
    return open_blocks(tiers[0], paths)


def build_manifest(
    docs: DataFrame, columns: Sequence[str] = DOCUMENT_COLUMNS, id_col: str = "doc_id", group_col: str = "lang", keep: dict[str, Column] | None = None
) -> DataFrame:
    """The manifest entry of every row: (id, [kept columns], leaf, subroot, root, proof).

    ``leaf`` digests the given ``columns`` in their order. Leaves of a group ascend by id.
    Eight consecutive nodes, or what is left at the end, give the next level's node,
    until one is left: the ``subroot``. The subroots, ordered by group with NULL first,
    give the ``root`` in the same way. ``proof`` lists per level the digests before and
    after the path, for ``fold_proof``.

    Repeated rows are leaves of their own. Rows that share an id are ordered by their
    digest, and NULL ids come first. An empty table has no rows and no root.
    """
    kept = [F.col(id_col).alias("id"), *(column.alias(name) for name, column in (keep or {}).items())]
    leaves = docs.select(
        F.col(group_col).cast("string").alias("group"), F.col(id_col).alias("order"), row_digest([F.col(name) for name in columns]).alias("digest"), F.struct(*kept).alias("of")
    )
    leaves = computed_once(leaves.withColumn("tie", F.monotonically_increasing_id()), "manifest-leaves")
    trees = grow(numbered(leaves, ["order", "digest", "tie"]))

    roots = trees[-1].select(F.lit("").alias("group"), "node.digest", F.col("group").alias("order"), F.struct(F.col("group").alias("of_group")).alias("of"))
    last = grow(numbered(roots, ["order"]))
    top = last[-1].select("group", "block", F.array().cast(STEPS).alias("steps"), F.lit(None).cast("string").alias("subroot"), F.col("node.digest").alias("root"))
    subroots = emit(last, top).select(F.col("of.of_group").alias("group"), F.lit(0).cast("bigint").alias("block"), "steps", F.col("digest").alias("subroot"), "root")

    found = emit(trees, subroots)
    return found.select("of.*", F.col("digest").alias("leaf"), "subroot", "root", F.col("steps").alias("proof")).withColumnRenamed("id", id_col)
