"""From raw documents to training tokens.

Toxic documents go, then all but one of each group of equal and of nearly equal texts;
what is left is mixed to the target weights of its sources and encoded. Each stage reads what
the one before it wrote, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm import bpe, exact, jobs, mixing, simhash, toxicity
from logwarden.sources.outputs import output_location


def _free_name(docs: DataFrame, name: str) -> str:
    """``name``, longer if ``docs`` has such a column."""
    while name in docs.columns:
        name += "_"
    return name


def _kept_rows(docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``docs`` whose number is in the column ``row`` that ``judge`` returns.

    Rows may share an id, or be equal in all columns, so each is judged by a number of its own.
    ``docs`` is read from files, which gives a row the same number every time.
    """
    row = _free_name(docs, "_row")
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    kept = judge(numbered, row).withColumnRenamed("row", row)
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the limit; the model learns from the ``labels`` table."""
    model = toxicity.train(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    severity = _free_name(docs, "_severity")
    return toxicity.score(docs, model, severity_col=severity).where(F.col(severity) < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id, once if it is repeated."""

    def judge(rows: DataFrame, row: str) -> DataFrame:
        key = _free_name(rows, "_key")
        found = exact.exact_duplicates(rows.withColumn(key, F.struct(F.col("doc_id").alias("id"), F.col(row).alias("row"))), id_col=key)
        return found.where("kept").select(F.col(key)["row"].alias("row"))

    return _kept_rows(docs, judge)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one that comes first in the files."""

    def judge(rows: DataFrame, row: str) -> DataFrame:
        return simhash.near_duplicates(rows, id_col=row).where(F.col(row) == F.col("component_id")).select(F.col(row).alias("row"))

    return _kept_rows(docs, judge)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.apply_mix(docs, mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE, jobs.MOST_COPIES))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and the text that they decode to."""
    return bpe.encode(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the ``documents`` table. Every run writes to a folder of its own."""
    folder = output_location(spark, "corpus", uuid.uuid4().hex)
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
