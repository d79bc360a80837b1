"""Repeated runs of lines, found by winnowing.

A run counts if it has ``run`` lines or, with fewer lines, ``words`` words: one long line is
enough. Every such window of up to ``run`` consecutive lines names its smallest line hash as
fingerprint. Two documents that share a window share its fingerprint, so only windows whose
fingerprint occurs at two places can repeat. Around each such place the match is extended both
ways: all windows that hold the fingerprint are compared as a whole, and the lines of every
window that occurred earlier (in a document with a smaller id, or higher up in the same one) go.
A longer run is made up of windows of ``run`` lines, so repeated runs that count are always
found as a whole; others stay. A line that repeats right below itself keeps its first copy only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logwarden.llm.mixing import WORD
from logwarden.llm.spread import join_group, over_group
from logwarden.session import checkpoint_dir

RUN_LINES = 3
RUN_WORDS = 13


def repeated_lines(docs: DataFrame, id_col: str, text_col: str, run: int = RUN_LINES, words: int = RUN_WORDS) -> DataFrame:
    """(``_id``, ``_text_hash``, ``_line``) of every line to delete, each once."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = (
        docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text_hash"), F.posexplode(F.split(text, "\n")).alias("_line", "_content"))
        # Two hashes: one names the line, both together tell runs apart.
        .select(
            "_id",
            "_text_hash",
            "_line",
            F.xxhash64("_content").alias("_a"),
            F.xxhash64("_content", F.lit(1)).alias("_b"),
            F.regexp_count("_content", F.lit(WORD)).alias("_words"),
        )
        # Dealt out once, for the distinct rows and for the order within a document.
        .repartition("_id", "_text_hash")
        .distinct()
    )
    order = Window.partitionBy("_id", "_text_hash").orderBy("_line")
    ahead = {f"{name}{i}": F.lead(name, i).over(order) for i in range(1, run) for name in ("_a", "_b", "_words")}
    named = lines.withColumns(ahead).withColumnsRenamed({"_a": "_a0", "_b": "_b0", "_words": "_words0"})

    def window(size: int) -> Column:
        """The window of ``size`` lines that begins here, NULL if it does not count."""
        hashes = [F.struct(F.col(f"_a{i}").alias("hash"), (F.col("_line") + i).alias("line")) for i in range(size)]
        smallest = F.least(*hashes) if size > 1 else hashes[0]
        counts = F.col(f"_a{size - 1}").isNotNull()
        if size < run:
            counts &= sum((F.col(f"_words{i}") for i in range(size)), F.lit(0)) >= words
        return F.when(
            counts,
            F.struct(
                F.lit(size).alias("_length"),
                smallest["hash"].alias("_print"),
                smallest["line"].alias("_at"),
                F.xxhash64(*(f"_a{i}" for i in range(size))).alias("_run_a"),
                F.xxhash64(*(f"_b{i}" for i in range(size))).alias("_run_b"),
            ),
        )

    found = F.explode(F.array_compact(F.array(*(window(size) for size in range(1, run + 1)))))
    windows = named.select("_id", "_text_hash", "_line", found.alias("_window")).select("_id", "_text_hash", "_line", "_window.*")
    places = windows.select("_print", "_id", "_text_hash", "_at").distinct()
    shared = places.groupBy("_print").count().where("count > 1").select("_print")
    place = ["_id", "_text_hash", "_line"]
    # Read twice below; written once, so that the windows of all documents are not made again.
    checkpoint_dir(docs.sparkSession)
    candidates = join_group(windows, shared, ["_print"], place, "inner").checkpoint()
    where = F.struct("_id", "_text_hash", "_line")
    compared = over_group(candidates, ["_print", "_run_a", "_run_b"], place, {"_first": (F.min, where)})
    return (
        compared.where(where > F.col("_first"))
        .select("_id", "_text_hash", F.explode(F.sequence(F.col("_line"), F.col("_line") + F.col("_length") - 1)).alias("_line"))
        .distinct()
    )


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN_LINES, words: int = RUN_WORDS
) -> DataFrame:
    """One row per row of ``docs``: id, ``text`` without later repeats, ``n_lines``, ``n_removed``.

    A NULL text counts as empty, and an empty text is one empty line. Rows that repeat both id
    and text count once and get the same result; rows that share only the id are different
    documents. An empty table gives an empty result.
    """
    gone = repeated_lines(docs, id_col, text_col, run, words).groupBy("_id", "_text_hash").agg(F.collect_list("_line").alias("_gone"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = docs.select(F.col(id_col).alias("_doc"), F.xxhash64(text).alias("_hash"), text.alias("_whole"))
    joined = whole.join(gone, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text_hash")), "left")
    joined = joined.withColumn("_lines", F.split("_whole", "\n"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    kept = F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(F.transform(stay, lambda i: F.get(F.col("_lines"), i)))
    return joined.select(
        F.col("_doc").alias(id_col),
        F.array_join(kept, "\n").alias("text"),
        F.size("_lines").cast("bigint").alias("n_lines"),
        F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("bigint").alias("n_removed"),
    )
