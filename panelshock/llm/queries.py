"""Each corpus operator applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and returns its full result for the
whole table. Tokenizer files come from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import string
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelshock.llm import (
    byte_pairs,
    decontamination,
    document_ranking,
    html_text,
    language_id,
    manifest,
    personal_data,
    quality,
    secret_scan,
    similarity_join,
    token_counts,
    url_rules,
    vector_search,
)
from panelshock.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def reference_sql(name: str) -> str:
    """SQL that states what a query returns, from the file of that name beside this one."""
    return Path(__file__).with_name(f"{name}.sql").read_text()


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data.detect_personal_data(read(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, also with other numbers, names or units."""
    return decontamination.find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def token_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens that fit each context limit."""
    histogram = token_counts.length_histogram(read(spark, data_dir, "documents"), byte_pairs.vocabulary_path())
    return token_counts.context_limits(histogram)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, and how many of them only one source has.
    Documents name no repository, so each counts as one."""
    return secret_scan.scan_secrets(read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similarity_join.similar_groups(read(spark, data_dir, "documents"), similarity_join.Similarity(words=3, percent=90))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return byte_pairs.round_trip_digests(read(spark, data_dir, "documents"), byte_pairs.vocabulary_path())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are running text worth keeping."""
    return quality.judge_quality(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones.
    The rest is marked as held out, to measure accuracy on."""
    documents = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    dictionaries = language_id.learn_dictionaries(documents.where(~held_out))
    return language_id.predict_languages(documents, dictionaries, keep={"held_out": held_out})


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of each web page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages may be used, judged by their address."""
    return url_rules.judge_urls(read(spark, data_dir, "pages"))


def manifest_entries(documents: DataFrame) -> DataFrame:
    """Manifest entry of each document, and whether its proof tells a changed text. A third
    of the texts, chosen by a checksum of the id, is lower-cased before it is verified."""
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.col("text"))
    offered = manifest.row_digest([text if name == "text" else F.col(name) for name in manifest.DOCUMENT_COLUMNS])
    entries = manifest.build_manifest(documents, keep={"offered": offered})
    beside = F.transform("proof", lambda step: F.concat(step["before"], step["after"]))
    return entries.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(beside, ""), 256).alias("proof_sha256"), manifest.fold_proof(F.col("offered"), F.col("proof")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest entry of each document; see ``manifest_entries``."""
    return manifest_entries(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return vector_search.nearest_vectors(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return document_ranking.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
