"""How quality filters interact: what each one removes, in every order in which they may run.

Each document gets a mask with one bit per filter that it fails. All counts then come from mask
cells (part, mask, documents), whose number does not depend on the corpus. A recursive query
extends every order by one unused filter at a time, carries the bits applied so far and joins
the documents that survive them, so that each level of the recursion adds one step's metrics.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.llm.spread import over_group
from logwarden.session import checkpoint_dir

FILTERS = "ABCDE"  # few words, few different words, capitals, marks, copy of an earlier text
FEWEST_WORDS = 50
FEWEST_DIFFERENT = 65  # per cent of the words
MOST_CAPITALS = 5  # per cent of the characters
MARKS = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The documents that survive a set of filters (``survivors``: one row per part and set) and those
# that a filter fails (``filters``: one row per part and filter) are all that the orders need.
AUDIT = """
WITH RECURSIVE orders (part, filter_order, applied, kept, good, toxic, steps) AS (
  SELECT part, '', 0, kept, good, toxic,
         CAST(array() AS ARRAY<STRUCT<letter: STRING, kept: BIGINT, removed: BIGINT, redundant: BIGINT, unique_fails: BIGINT, good_lost: BIGINT, toxic_lost: BIGINT>>)
  FROM {survivors} WHERE applied = 0
  UNION ALL
  SELECT o.part, concat(o.filter_order, f.letter), o.applied | f.bit, s.kept, s.good, s.toxic,
         concat(o.steps, array(named_struct(
           'letter', f.letter, 'kept', s.kept, 'removed', o.kept - s.kept, 'redundant', f.fails - (o.kept - s.kept),
           'unique_fails', f.unique_fails, 'good_lost', o.good - s.good, 'toxic_lost', o.toxic - s.toxic)))
  FROM orders o
  JOIN {filters} f ON f.part = o.part AND (o.applied & f.bit) = 0
  JOIN {survivors} s ON s.part = o.part AND s.applied = (o.applied | f.bit)
)
SELECT part, filter_order, steps FROM orders WHERE applied = {all} LIMIT ALL
"""


def failed_filters(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """One row per row of ``docs``: id, ``part`` and ``failed``, the bits of the filters that its text fails.

    A NULL text counts as empty and a NULL part as ''. A document is a copy if any document with a
    smaller id has the same text; one without an id never is.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.sha2(text, 256).alias("_hash"),
        F.length(text).alias("_chars"),
        F.length(F.translate(text, CAPITALS, "")).alias("_others"),
        F.length(F.translate(text, MARKS, "")).alias("_unmarked"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("_words"),
    )
    failures = [
        F.size("_words") < FEWEST_WORDS,
        100 * F.size(F.array_distinct("_words")) < FEWEST_DIFFERENT * F.size("_words"),
        100 * (F.col("_chars") - F.col("_others")) > MOST_CAPITALS * F.col("_chars"),
        F.col("_unmarked") < F.col("_chars"),
    ]
    by_text = reduce(Column.__add__, (F.when(failed, 1 << place).otherwise(0) for place, failed in enumerate(failures)))
    # Read twice below; written once without texts.
    checkpoint_dir(docs.sparkSession)
    marked = words.select("_id", "part", "_hash", by_text.alias("_by_text")).checkpoint()
    first = over_group(marked, ["_hash"], ["_id"], {"_first": (F.min, F.col("_id"))})
    copy = F.when(F.col("_first") < F.col("_id"), 1 << len(failures)).otherwise(0)
    return first.select(F.col("_id").alias(id_col), "part", (F.col("_by_text") + copy).alias("failed"))


def audit_orders(failed: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Metrics of every step of every order of ``filters``, per part.

    ``failed`` has one row per document: ``part``, ``failed`` (bit i: fails the i-th filter) and
    the booleans ``good`` and ``toxic``. Returns part, filter_order, step and the number of
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter, but
    went earlier), ``unique_fails`` (fail no other filter), ``good_lost``, ``toxic_lost`` (of those
    removed) and ``shapley`` (removed by this filter, summed over all orders). Steps that remove
    nothing have zeros; an empty table gives an empty result.
    """
    spark = failed.sparkSession
    everything = (1 << len(filters)) - 1
    one = F.lit(1).cast("bigint")
    cells = failed.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("docs"), F.sum(F.when(F.col("good"), one).otherwise(0)).alias("good"), F.sum(F.when(F.col("toxic"), one).otherwise(0)).alias("toxic")
    )
    stays = F.col("failed").bitwiseAND(F.col("applied")) == 0
    survivors = (
        cells.withColumn("applied", F.explode(F.sequence(F.lit(0), F.lit(everything))))
        .groupBy("part", "applied")
        .agg(*(F.sum(F.when(stays, F.col(name)).otherwise(0)).alias(alias) for name, alias in (("docs", "kept"), ("good", "good"), ("toxic", "toxic"))))
    )
    letters = F.explode(F.array(*(F.struct(F.lit(letter).alias("letter"), F.lit(1 << place).alias("bit")) for place, letter in enumerate(filters))))
    fails = F.col("failed").bitwiseAND(F.col("bit")) != 0
    by_filter = (
        cells.withColumn("_filter", letters)
        .select("part", "failed", "docs", "_filter.*")
        .groupBy("part", "letter", "bit")
        .agg(F.sum(F.when(fails, F.col("docs")).otherwise(0)).alias("fails"), F.sum(F.when(F.col("failed") == F.col("bit"), F.col("docs")).otherwise(0)).alias("unique_fails"))
    )
    # The recursion reads both small tables once per level.
    checkpoint_dir(spark)
    orders = spark.sql(AUDIT, survivors=survivors.checkpoint(), filters=by_filter.checkpoint(), all=everything).checkpoint()
    steps = orders.select("part", "filter_order", F.posexplode("steps").alias("_place", "_step")).select(
        "part", "filter_order", (F.col("_place") + 1).alias("step"), "_step.*"
    )
    shapley = steps.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return steps.join(shapley, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
