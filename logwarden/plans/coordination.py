"""Addresses that attack much the same accounts: one attacker working through many machines.

Comparing every two addresses does not scale, so each address gets a MinHash signature of the
accounts it attacks: a fixed number of minima, however many accounts there are. Addresses that
agree in a whole band of minima are compared, and only they. Two addresses with a similarity of
0.5 meet in this way with a probability of 98.6 %, more similar ones almost surely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_failed_login

BANDS = 32
BAND_ROWS = 3


def coordinated_attackers(auth: DataFrame, *, min_targets: int = 10, min_similarity: float = 0.5) -> DataFrame:
    """Pairs of addresses whose failed logins hit similar sets of accounts.

    Both have at least ``min_targets`` accounts; ``similarity`` is the number of accounts that both
    attacked, ``common_targets``, over that of accounts that either did. Both figures are exact.
    """
    targets = (
        auth.where(is_failed_login() & F.col("user_id").isNotNull() & F.col("ip_address").isNotNull())
        .select("ip_address", "user_id")
        .distinct()
    )
    minima = [F.min(F.xxhash64("user_id", F.lit(k))).alias(f"_min{k}") for k in range(BANDS * BAND_ROWS)]
    sized = targets.groupBy("ip_address").agg(F.count(F.lit(1)).alias("targets"), *minima).where(F.col("targets") >= min_targets)
    bands = F.array(*(F.xxhash64(*(f"_min{band * BAND_ROWS + row}" for row in range(BAND_ROWS))) for band in range(BANDS)))
    signed = sized.select("ip_address", "targets", bands.alias("bands")).select("*", F.posexplode("bands").alias("band", "value"))

    a, b = signed.alias("a"), signed.alias("b")
    # A pair may agree in many bands; it counts in the first of them.
    first = F.array_position(F.zip_with("a.bands", "b.bands", lambda x, y: x == y), True) == F.col("a.band") + 1
    # Sets of very different sizes can't be similar enough.
    alike_size = F.least("a.targets", "b.targets") >= min_similarity * F.greatest("a.targets", "b.targets")
    met = (F.col("a.band") == F.col("b.band")) & (F.col("a.value") == F.col("b.value")) & (F.col("a.ip_address") < F.col("b.ip_address"))
    pairs = a.join(b, met & alike_size & first).select(
        F.col("a.ip_address").alias("address_a"), F.col("b.ip_address").alias("address_b"), (F.col("a.targets") + F.col("b.targets")).alias("both")
    )
    common = (
        pairs.join(targets.withColumnRenamed("ip_address", "address_a"), "address_a")
        .join(targets.withColumnRenamed("ip_address", "address_b"), ["address_b", "user_id"], "left_semi")
        .groupBy("address_a", "address_b", "both")
        .agg(F.count(F.lit(1)).alias("common_targets"))
    )
    similarity = F.col("common_targets") / (F.col("both") - F.col("common_targets"))
    return common.select("address_a", "address_b", "common_targets", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)
