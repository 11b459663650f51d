"""Secret scan with corpus-wide ownership frequency, in Spark expressions only.

Strings that look like credentials are found by pattern. Whether one is worth an
alarm shows in who else has it: a key that many owners publish, or one owner in very many
repositories, is an example out of some manual. A key that one owner alone has in a few
places may be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelshock.session import computed_once

#: Per kind: the pattern, and the group that holds the credential itself. Runs of
#: hexadecimal digits and access keys need their full length to count. A value that
#: is assigned to a telling name needs 12 characters, which is checked afterwards,
#: since a short value still ends the search for its name.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
    "token": (r"[A-Za-z0-9_+/=-]{20,}", 0),
}
BASE_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED = 12


def matches(text: Column, kind: str) -> Column:
    """All matches of a kind with the length of the text before each. The text
    between matches is what a split by the same pattern leaves."""
    pattern, _ = PATTERNS[kind]
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("value"))
    return F.when(text.rlike(pattern), F.struct(F.lit(kind).alias("kind"), pairs.alias("pairs")))


def find_candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str, repository_col: str) -> DataFrame:
    """One row per credential-like string: (id, digest, owner, repository, kind, start,
    end, credential, repeated), with positions in characters and the end exclusive.
    The digest tells texts of one id apart. Rows that repeat id and text give the same
    strings again, all but one of them marked as repeated."""
    text = F.col(text_col).cast("string")
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("digest"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(repository_col).cast("string").alias("repository"),
        F.explode(F.array_compact(F.array(*(matches(text, kind) for kind in PATTERNS)))).alias("of"),
    ).select("id", "digest", "owner", "repository", "of.kind", F.posexplode("of.pairs").alias("place", "pair"))
    earlier = Window.partitionBy("id", "digest", "kind").orderBy("place")
    copies = F.count(F.when(F.col("place") == 0, 1)).over(earlier)  # each place comes once per copy
    value = F.col("pair.value")
    total = F.sum(F.col("pair.gap") + F.coalesce(F.length(value), F.lit(0))).over(earlier)
    credential = F.when(F.col("kind") == "assign", F.regexp_extract(value, *PATTERNS["assign"])).otherwise(value)
    placed = rows.select("id", "digest", "owner", "repository", "kind", value.alias("value"), credential.alias("credential"), total.alias("total"), copies.alias("copies"), F.row_number().over(earlier).alias("number"))
    found = placed.withColumn("start", F.expr("total div copies") - F.length("value")).withColumn("repeated", (F.col("number") - 1) % F.col("copies") != 0)
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[a-z]") & F.col("value").rlike("[A-Z]")
    return found.where(
        F.col("value").isNotNull()
        & ((F.col("kind") != "assign") | (F.length("credential") >= MIN_ASSIGNED))
        & ((F.col("kind") != "token") | mixed)
    ).select(
        "id", "digest", "owner", "repository", "kind", "start", (F.col("start") + F.length("value")).alias("end"), F.sha2("credential", 256).alias("credential"), "repeated"
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Distinct repositories and owners per credential hash. Copies are merged where
    they are read, then per owner, so that a credential that a third of all
    documents holds still reaches the last step as one row per owner."""
    return (
        candidates.groupBy("credential", "owner", "repository")
        .agg(F.count(F.lit(1)).alias("uses"))
        .groupBy("credential", "owner")
        .agg(F.count(F.lit(1)).alias("repositories"))
        .groupBy("credential")
        .agg(F.sum("repositories").alias("n_repositories"), F.count(F.lit(1)).alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    owner_col: str = "source",
    repository_col: str = "doc_id",
    max_owners: int = 1,
    max_repositories: int = 20,
) -> DataFrame:
    """Secrets of every whole text, one row per document: (id, n_assign, n_access,
    n_hex, base_sha256, spans, n_live, n_shared).

    ``spans`` lists kind:start:end by start. Assigned values, access keys and long
    hexadecimal runs are always listed; other long mixed strings (``token``) only
    when at most ``max_owners`` owners have them, in at most ``max_repositories`` repositories.
    ``n_live`` counts the listed strings that so few have, ``n_shared`` the widely copied ones. A NULL owner
    counts as one owner. NULL and empty texts have no spans and zero counts.
    ``base_sha256`` digests the spans of the first three kinds. Ids may repeat or be
    NULL: each row gets the spans of its own text.
    """
    candidates = computed_once(find_candidates(docs, id_col, text_col, owner_col, repository_col), "secret-candidates")
    live = (F.col("n_owners") <= max_owners) & (F.col("n_repositories") <= max_repositories)
    order = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    base = F.col("kind").isin(*BASE_KINDS)
    found = (
        candidates.join(ownership(candidates), "credential")
        .where((base | live) & ~F.col("repeated"))
        .groupBy("id", "digest")
        .agg(
            *(F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in BASE_KINDS),
            F.sort_array(F.collect_list(F.when(base, span))).alias("base"),
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.count(F.when(live, 1)).alias("n_live"),
            F.count(F.when(~live, 1)).alias("n_shared"),
        )
    )
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("digest"))
    found = found.withColumnsRenamed({"id": "found_id", "digest": "found_digest"})
    joined = rows.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest")), "left")

    def zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name)

    def text(name: str) -> Column:
        return F.coalesce(F.array_join(F.col(name)["span"], ","), F.lit(""))

    return joined.select(
        F.col("id").alias(id_col),
        *(zero(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(text("base"), 256).alias("base_sha256"),
        text("spans").alias("spans"),
        zero("n_live"),
        zero("n_shared"),
    )
