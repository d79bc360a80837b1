"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur. For each of ``SAMPLES``
samples, every (word, weight) gets a value built from two gamma variables and a uniform one
that depend on the word and the sample alone; the smallest value wins. Two documents
then have the same winner with exactly the probability of their generalised Jaccard
similarity, sum of the smaller weights over sum of the larger ones, so the share of equal
samples estimates it. The winning value itself names the sample: it is a function of the word
and its quantised weight, and other winners do not reproduce it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.operators.sequence import assign_consecutive_ids

SAMPLES = 32
SPACE = r"[\x20\x09-\x0D]+"
_LOW = (1 << 32) - 1
_BITS = 21


def _uniform(bits: Column, width: int) -> Column:
    """An integer of ``width`` random bits as a number strictly between 0 and 1."""
    return (bits + F.lit(0.5)) * F.lit(1.0 / (1 << width))


def _race(word: Column, log_weight: Column, sample: int) -> Column:
    """Logarithm of the value with which a weighted word competes for a sample."""
    one = F.xxhash64(word, F.lit(sample))
    two = F.xxhash64(word, F.lit(sample + SAMPLES))
    part = lambda i: _uniform(one.bitwiseAND(F.lit(((1 << _BITS) - 1) << (i * _BITS))) / F.lit(float(1 << (i * _BITS))), _BITS)
    r = -F.ln(part(0) * part(1))
    c = -F.ln(_uniform(two.bitwiseAND(F.lit(_LOW)), 32) * _uniform(F.shiftrightunsigned(two, 32), 32))
    beta = part(2)
    y = r * (F.floor(log_weight / r + beta) - beta)
    return F.ln(c) - y - r


def signatures(texts: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """The keys and ``_samples``, an array with one number per sample; texts without words have no row.

    Rows that share all keys are fingerprinted together, as one document.
    """
    words = texts.select(*keys, F.explode(F.split(F.col(text_col), SPACE)).alias("_word")).where(F.col("_word") != "")
    weighted = words.groupBy(*keys, F.xxhash64("_word").alias("_word")).agg(F.ln(F.count(F.lit(1))).alias("_weight"))
    won = weighted.groupBy(*keys).agg(*(F.min(_race(F.col("_word"), F.col("_weight"), i)).alias(f"_s{i}") for i in range(SAMPLES)))
    return won.select(*keys, F.array(*(F.hash(f"_s{i}") for i in range(SAMPLES))).alias("_samples"))


def fingerprint_text(samples: str) -> Column:
    """The samples as hexadecimal text, 8 digits each; all zeros without words."""
    digits = F.transform(samples, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint").bitwiseAND(F.lit(_LOW)))), 8, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit("0" * 8 * SAMPLES))


def likeness(a: str, b: str) -> Column:
    """Share of equal samples: 1 for two texts without words, 0 if only one has words."""
    same = sum(((F.get(a, F.lit(i)) == F.get(b, F.lit(i))).cast("int") for i in range(SAMPLES)), F.lit(0))
    both_empty = (F.col(a).isNull() & F.col(b).isNull()).cast("double")
    return F.coalesce(same / F.lit(float(SAMPLES)), both_empty)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and ``fingerprint``, one row per id; a NULL text counts as empty."""
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    found = signatures(texts, ["_id"], "_text").withColumnRenamed("_id", "_key")
    return (
        texts.select("_id")
        .distinct()
        .join(found, F.col("_id").eqNullSafe(F.col("_key")), "left")
        .select(F.col("_id").alias(id_col), fingerprint_text("_samples").alias("fingerprint"))
    )


def edit_stability(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the fingerprint of every text reacts to an edit and how it differs from another text.

    The edited text has its last quarter replaced by the beginning of the next document in id
    order (after the last: the first). Returns id, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``. Rows without an
    id are left out; ids are expected to be unique.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")
    )
    placed = assign_consecutive_ids(texts.select("_id", F.length("_text").alias("_chars")), "_place", [F.col("_id")], start=0)
    placed = placed.checkpoint()
    follower = placed.select(F.col("_id").alias("_next"), F.col("_place").alias("_follows"))
    count = placed.agg(F.count(F.lit(1)).alias("_count"))
    # One row with one number, so it may go to every task.
    order = placed.crossJoin(F.broadcast(count)).withColumn("_follows", F.pmod(F.col("_place") + 1, F.col("_count")))
    pairs = order.join(follower, "_follows").select(F.col("_id").alias("_doc"), "_next", F.floor(F.col("_chars") / 4).cast("int").alias("_quarter"))
    ends = texts.join(pairs, F.col("_id") == F.col("_next")).select("_doc", "_next", "_quarter", F.left("_text", F.col("_quarter")).alias("_end"))
    both = texts.join(ends, F.col("_id") == F.col("_doc")).select(
        "_id",
        "_next",
        F.length("_text").cast("bigint").alias("n_chars"),
        "_text",
        F.concat(F.left("_text", F.length("_text") - F.col("_quarter")), F.col("_end")).alias("_edited"),
    )
    # All that follows keeps the partitioning by id, so the texts move once and their words never.
    facts = both.select("_id", "_next", "n_chars", F.sha2("_edited", 256).alias("edited_sha256"))
    sides = both.select("_id", F.posexplode(F.array("_text", "_edited")).alias("_side", "_version"))
    signed = signatures(sides, ["_id", "_side"], "_version")
    pair = signed.groupBy("_id").agg(*(F.max(F.when(F.col("_side") == i, F.col("_samples"))).alias(name) for i, name in enumerate(("_own", "_other"))))
    found = facts.join(pair, "_id", "left").checkpoint()
    after = found.select(F.col("_id").alias("_next"), F.col("_own").alias("_after"))
    return found.join(after, "_next").select(
        F.col("_id").alias(id_col),
        "n_chars",
        "edited_sha256",
        fingerprint_text("_own").alias("fingerprint"),
        fingerprint_text("_other").alias("edited_fingerprint"),
        likeness("_own", "_other").alias("near_edited"),
        likeness("_own", "_after").alias("near_next"),
    )
