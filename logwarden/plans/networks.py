"""Networks behind failed logins: address ranges that matter beyond their worst addresses.

Ranges are weighed from single addresses to wide networks. A range counts only the failures that
no heavy range within it explains, so one busy address does not make its whole network look bad,
while an attacker spread thinly over a network adds up there.
"""

from __future__ import annotations

import ipaddress
from decimal import Decimal
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.functions.predicates import is_failed_login
from logwarden.session import checkpoint_dir, ship_package

# Bits of IPv4 and IPv6 ranges, from long to short.
PREFIXES = ((32, 128), (24, 64), (16, 48), (8, 32))


def _digits(text: str | None) -> str | None:
    """The address in hexadecimal digits, 8 for IPv4 and 32 for IPv6; None for any other text."""
    try:
        return None if text is None or "%" in text else ipaddress.ip_address(text).packed.hex()
    except ValueError:
        return None


def _range(digits: str, bits: int, version: int) -> str:
    width = 8 if version == 4 else 32
    kind = ipaddress.IPv4Address if version == 4 else ipaddress.IPv6Address
    return f"{kind(int(digits.ljust(width, '0'), 16))}/{bits}"


def heavy_address_ranges(auth: DataFrame, *, min_share: float = 0.01) -> DataFrame:
    """Ranges with at least ``min_share`` of all failed logins outside the heavy ranges within them.

    Returns ``ip_range``, ``own_failures`` (those) and ``failed_logins`` (all within the range).
    Different spellings of an IPv6 address are one address; other text counts nowhere.
    """
    spark = auth.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)

    @F.pandas_udf("string")
    def digits(addresses: pd.Series) -> pd.Series:
        return addresses.map(_digits)

    @F.pandas_udf("string")
    def named(prefix: pd.Series, bits: pd.Series, version: pd.Series) -> pd.Series:
        return pd.Series([_range(*row) for row in zip(prefix, bits, version)], dtype=object)

    once = auth.where(is_failed_login() & F.col("ip_address").isNotNull()).select("event_id", "ip_address").dropDuplicates(["event_id"])
    spellings = once.groupBy("ip_address").agg(F.count(F.lit(1)).alias("_failures"))
    left = (
        spellings.withColumn("_prefix", digits("ip_address"))
        .where(F.col("_prefix").isNotNull())
        .select("_prefix", F.when(F.length("_prefix") == 8, 4).otherwise(6).alias("_version"), F.col("_failures").alias("_own"), F.col("_failures").alias("_all"))
        .checkpoint()
    )
    least = F.lit(Decimal(str(min_share))) * left.agg(F.sum("_all")).scalar()
    found = []
    for short, long in PREFIXES:
        bits = F.when(F.col("_version") == 4, short).otherwise(long)
        ranges = left.groupBy(F.left("_prefix", F.floor(bits / 4).cast("int")).alias("_prefix"), "_version").agg(
            F.sum("_own").alias("_own"), F.sum("_all").alias("_all")
        )
        left = ranges.withColumns({"_bits": bits, "_heavy": F.col("_own") >= least}).checkpoint()
        found.append(left.where("_heavy"))
        left = left.select("_prefix", "_version", F.when(F.col("_heavy"), 0).otherwise(F.col("_own")).alias("_own"), "_all")
    return reduce(DataFrame.unionByName, found).select(
        named("_prefix", "_bits", "_version").alias("ip_range"), F.col("_own").alias("own_failures"), F.col("_all").alias("failed_logins")
    )
