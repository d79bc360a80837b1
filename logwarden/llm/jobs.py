"""Ready-made corpus jobs: each reads whole tables from a folder and runs one operator on them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import bpe, exact, filter_audit, fingerprints, html_text, lines, mixing, quality, ranked_search, simhash, substrings, toxicity, url_filter

TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_COPIES = 2
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def tokenizer_path() -> str:
    """The tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted-sampling fingerprint of every document, beside that of an edited copy and of the next document."""
    return fingerprints.edit_stability(_table(spark, tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's tokens and of the text they decode to."""
    return bpe.token_digests(_table(spark, tables_dir, "documents"), tokenizer_path())


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rule applies to every page's URL and whether the page may be used."""
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 13 or more words that an earlier document holds, as a digest."""
    return substrings.dedup_substrings(_table(spark, tables_dir, "documents"), digest=True)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def toxicity_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity (0 to 2) of every document, and whether it counts as toxic."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", "severity", (F.col("severity") >= toxicity.TOXIC_FROM).alias("toxic"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have equal texts and which one of each group stays."""
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")
    )
    found = exact.exact_duplicates(docs, carry=["text_sha256"])
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix takes that brings sources to their target weights."""
    mixed = mixing.mix(_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_COPIES)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of lines that occurred earlier."""
    return lines.dedup_lines(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five simple filters remove from each source at every step of every order, good and toxic documents apart."""
    failed = filter_audit.failed_filters(_table(spark, tables_dir, "documents"))
    labels = _table(spark, tables_dir, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    return filter_audit.audit_orders(failed.join(labels, "doc_id", "left"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simple measures of every text and whether it resembles documents labelled as good and not toxic."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    weights = quality.gram_weights(docs, _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0"))
    scored = quality.score_quality(quality.text_measures(docs), weights)
    kept = ~F.col("base_failed") & (F.col("quality_score") >= quality.LEAST_SCORE)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return scored.select("doc_id", *measures, kept.alias("kept"), "quality_score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
