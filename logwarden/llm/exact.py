"""Exact duplicates by progressive refinement: length, then a prefix hash, then the full hash.

Texts can only be equal if they agree in length and in the hash of their first characters.
These two are counted together, in a shuffle that holds no texts, and the full text is hashed
only where they repeat. The repeated pairs grow with the corpus, so Spark chooses how to bring
them to the texts: they are broadcast while they are few, and joined in a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.spread import join_group, over_group
from logwarden.session import checkpoint_dir

PREFIX_CHARS = 256


def possible_copies(rows: DataFrame) -> DataFrame:
    """``rows`` (``_id``, ``_text`` and others) with ``_open``: true where another row agrees in length and prefix, else NULL."""
    key = ["_length", "_prefix"]
    keyed = rows.withColumns({"_length": F.octet_length("_text"), "_prefix": F.xxhash64(F.left(F.col("_text"), F.lit(PREFIX_CHARS)))})
    repeated = keyed.groupBy(*key).count().where("count > 1").select(*key, F.lit(True).alias("_open"))
    return join_group(keyed, repeated, key, ["_id"]).drop(*key)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs``: id, the ``carry`` columns, ``keep_id``, ``group_size``, ``kept``.

    The row with the largest id of each group of equal texts is kept. A NULL text equals the
    empty text. A NULL id loses against any other; rows that share both text and the largest
    id are all marked kept. An empty table gives an empty result.
    """
    columns = [F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text")]
    rows = docs.select(*columns, *(F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)))
    hashed = possible_copies(rows).withColumn("_hash", F.when(F.col("_open"), F.sha2("_text", 256))).drop("_text", "_open")
    # Read twice below; written once without texts, so that these are moved once at most.
    checkpoint_dir(docs.sparkSession)
    hashed = hashed.checkpoint()
    found = over_group(hashed, ["_hash"], ["_id"], {"_keep": (F.max, F.col("_id")), "_size": (F.sum, F.lit(1))})
    keep = F.when(F.col("_size").isNull(), F.col("_id")).otherwise(F.col("_keep"))
    return found.select(
        F.col("_id").alias(id_col),
        *(F.col(f"_carry_{i}").alias(c) for i, c in enumerate(carry)),
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("_id").eqNullSafe(keep).alias("kept"),
    )
