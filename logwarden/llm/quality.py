"""Quality rules: how much likelier a text's n-grams are in trusted text than in the whole corpus.

Words and runs of marks are the tokens; single tokens and pairs of neighbours are hashed into
``BUCKETS`` buckets. Their counts over all documents give one multinomial, those over trusted
documents another. A document's score is the mean, over its n-grams, of the logarithm of the
ratio of both probabilities, so that long texts compare with short ones. Every document from
``LEAST_SCORE`` on is kept: no draw is involved, and equal texts share their verdict.

``text_measures`` adds counts that need no model: symbols, repeated lines and repeated words.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.mixing import WORD

BUCKETS = 1 << 14
LEAST_SCORE = -0.2
TRUSTED_ROWS = 100_000  # trusted documents that the model learns from, at most
TOKEN = r"[\p{L}\p{N}]++|[^\p{L}\p{N}\s]++"
WINDOW = 3
SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words


def _bucket(*tokens: Column) -> Column:
    return F.pmod(F.xxhash64(*tokens), F.lit(BUCKETS)).cast("int")


def _with_grams(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with ``_grams``: the bucket of every token of ``text`` and of every two neighbours."""
    tokens = docs.withColumn("_tokens", F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)))
    pairs = F.zip_with("_tokens", F.slice("_tokens", 2, F.size("_tokens")), lambda token, after: F.when(after.isNotNull(), _bucket(token, after)))
    grams = F.concat(F.transform("_tokens", lambda token: _bucket(token)), F.array_compact(pairs))
    return tokens.withColumn("_grams", grams).drop("_tokens")


def gram_weights(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_rows: int = TRUSTED_ROWS) -> list[float]:
    """Per bucket, the logarithm of its probability in trusted text over that in all text.

    ``trusted`` holds ids of trusted documents; beyond ``most_rows`` of them, those with the
    smallest hashes are used. Every row of ``docs`` counts for the whole corpus. Without any
    trusted text all weights are 0.
    """
    chosen = trusted.select(F.col(id_col).alias("_id")).dropna().distinct().orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
    marked = docs.select(F.col(id_col).alias("_doc"), F.col(text_col).alias("_text")).join(
        F.broadcast(chosen), F.col("_doc") == F.col("_id"), "left"
    )
    grams = _with_grams(marked, F.col("_text")).select(F.col("_id").isNotNull().cast("bigint").alias("_trusted"), F.explode_outer("_grams").alias("_gram"))
    # Unlike explode, explode_outer adds no filter below itself that would work out all n-grams once more.
    counts = grams.where("_gram IS NOT NULL").groupBy("_gram").agg(F.count(F.lit(1)).alias("_all"), F.sum("_trusted").alias("_trusted"))
    found = {r["_gram"]: (r["_trusted"], r["_all"]) for r in counts.collect()}  # one row per bucket, whatever the corpus
    in_trusted, in_all = (sum(column) + BUCKETS for column in zip((0, 0), *found.values()))
    if in_trusted == BUCKETS:
        return [0.0] * BUCKETS
    cells = (found.get(bucket, (0, 0)) for bucket in range(BUCKETS))
    return [math.log((t + 1) / in_trusted) - math.log((a + 1) / in_all) for t, a in cells]


def score_quality(docs: DataFrame, weights: Sequence[float], text_col: str = "text", score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the mean weight of each text's n-grams; a text without any (or NULL) gets 0."""
    table = F.lit(np.array(weights))
    total = F.aggregate("_grams", F.lit(0.0), lambda sum_, gram: sum_ + F.get(table, gram))
    mean = F.try_divide(total, F.size("_grams"))
    return _with_grams(docs, F.col(text_col)).withColumn(score_col, F.when(F.size("_grams") > 0, mean).otherwise(0.0)).drop("_grams")


def _with_repeated_words(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_repeat_words``: how many of ``_words`` lie in windows that occur twice or more."""
    last = F.slice("_words", WINDOW, F.size("_words"))
    hashed = docs.withColumn("_windows", F.transform(last, lambda word, i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW - 1)), word)))
    placed = F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("place"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # In the order of the hashes, a repeated window equals a neighbour.
    ordered = hashed.withColumn("_places", F.when(repeats, placed)).drop("_windows")
    equal = F.zip_with("_places", F.slice("_places", 2, F.size("_places")), lambda a, b: F.when(a["window"] == b["window"], F.array(a["place"], b["place"])))
    starts = ordered.withColumn("_starts", F.array_distinct(F.flatten(F.array_compact(equal)))).drop("_places")
    covered = F.flatten(F.transform("_starts", lambda i: F.array(*(i + k for k in range(WINDOW)))))
    return starts.withColumn("n_repeat_words", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("bigint")).drop("_starts")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with counts of each whole text and ``base_failed``; a NULL text counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines with
    a word that equal an earlier one), ``n_repeat_words`` (words in windows of three words that
    the text holds twice or more). A text fails with fewer than ``FEWEST_WORDS`` words or if over
    ``MOST_REPEATED`` per cent of its words are repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    filled = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    split = docs.withColumns({"_words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), "_lines": filled})
    counted = _with_repeated_words(
        split.withColumns(
            {
                "n_words": F.size("_words").cast("bigint"),
                "word_chars": F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("bigint"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            }
        ).drop("_lines")
    )
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return counted.withColumn("base_failed", failed).drop("_words")
