"""URL rules by host and path, looked up in a cascade of Bloom filters.

A rule such as ``example.org/news/`` fits its host, all subdomains and every path that starts
with its own. The keys a URL could match are its host suffixes joined with path beginnings of
the lengths that rules have. Which of them are rules is asked of a cascade: the first
filter holds the rules; the second, all keys of the corpus that the first lets pass by
mistake; the third, the rules that the second lets pass, and so on until nothing passes by
mistake. Since every key of the corpus was tried, the answers are exact for the corpus and
no join with the list is needed.

The first filter's false-positive rate is set so that about as many keys pass by mistake as there
are rules. The cascade therefore grows with the list and only with the logarithm of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logwarden.session import ship_package

LN2 = log(2)


@dataclass
class BloomFilter:
    """A set of 64-bit keys that never misses a member and passes others at a chosen rate."""

    bits: np.ndarray
    hashes: int
    level: int  # so that each filter of a cascade errs on other keys

    @classmethod
    def of(cls, keys: np.ndarray, rate: float, level: int) -> BloomFilter:
        size = max(64, ceil(-len(keys) * log(rate) / LN2**2))
        made = cls(np.zeros(size, dtype=bool), max(1, round(-log(rate) / LN2)), level)
        made.bits[made._places(keys)] = True
        return made

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """One row of bit positions per hash function (double hashing of the two halves of a mixed key)."""
        odd = np.uint64(0x9E3779B97F4A7C15)
        mixed = (keys.astype(np.uint64) + np.uint64(self.level)) * odd
        mixed = (mixed ^ (mixed >> np.uint64(32))) * odd
        low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
        return (low[None, :] + np.arange(self.hashes, dtype=np.uint64)[:, None] * high[None, :]) % np.uint64(len(self.bits))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        return self.bits[self._places(keys)].all(axis=0)


def in_cascade(filters: list[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """Whether each key is listed: it is if the first filter that stops it has an odd number (from 0)."""
    level = np.zeros(len(keys), dtype=np.int64)
    going = np.arange(len(keys))
    for number, one in enumerate(filters):
        going = going[one.passes(keys[going])]
        level[going] = number + 1
    return level % 2 == 1


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for NULL."""
    text = F.coalesce(url, F.lit(""))
    rest = F.when(F.locate("://", text) > 0, F.substring(text, F.locate("://", text) + 3, F.length(text))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lower, F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def _candidates(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """All keys under which a rule could fit, longest first. A URL has one per kind of rule:
    how many labels its host has and how long its path is."""
    kinds = {(rule.partition("/")[0].count(".") + 1, len(rule) - rule.index("/")) for rule in rules}
    keys = []
    for labels, size in kinds:
        enough = (F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1 >= labels) & (F.length(path) >= size)
        keys.append(F.when(enough, F.concat(F.substring_index(host, ".", -labels), F.left(path, F.lit(size)))))
    found = F.array_compact(F.array(*keys))
    longer = lambda a, b: F.when(F.length(a) != F.length(b), F.length(b) - F.length(a)).when(a < b, -1).when(a > b, 1).otherwise(0)
    return F.array_sort(found, longer)


def build_cascade(candidates: DataFrame, rules: Mapping[str, str]) -> list[BloomFilter]:
    """The filters that tell ``rules`` from all other values of ``key`` in ``candidates``."""
    spark = candidates.sparkSession
    listed = np.array([r[0] for r in spark.createDataFrame([(r,) for r in rules], "key string").select(F.xxhash64("key")).collect()], dtype=np.int64)
    others = candidates.select(F.xxhash64("key").alias("hash")).where(~F.col("hash").isin(listed.tolist()) if len(listed) <= 100 else F.lit(True))
    universe = others.agg(F.approx_count_distinct("hash")).first()[0]
    first = BloomFilter.of(listed, min(0.5, len(listed) / max(universe, 1)), 0)
    shared = spark.sparkContext.broadcast(first)

    def mistaken(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[shared.value.passes(part["hash"].to_numpy())]

    # By the rate chosen above, about one key per rule passes.
    passed = others.mapInPandas(mistaken, "hash bigint").distinct().toPandas()["hash"].to_numpy(dtype=np.int64)
    filters, inside, outside = [first], listed, np.setdiff1d(passed, listed)
    while len(outside):
        filters.append(BloomFilter.of(outside, 0.5, len(filters)))
        inside, outside = outside, inside[filters[-1].passes(inside)]
    return filters


def judge_urls(pages: DataFrame, rules: Mapping[str, str], id_col: str = "page_id", url_col: str = "url", default: str = "allow") -> DataFrame:
    """id, ``host``, ``path``, ``rule`` and ``verdict`` of every row.

    ``rules`` maps a host and path (with its slash) to a verdict; the longest that fits decides.
    URLs under no rule are not in the list, so they get ``default``. Rows are judged each on
    its own; NULL and malformed URLs have an empty host and path and fit no rule.
    """
    spark = pages.sparkSession
    ship_package(spark)
    host, path = split_url(F.col(url_col))
    parts = pages.select(F.col(id_col).alias("_id"), host.alias("host"), path.alias("path"))
    if not rules:
        return parts.select(F.col("_id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    keyed = parts.withColumn("_keys", _candidates(F.col("host"), F.col("path"), rules))
    filters = spark.sparkContext.broadcast(build_cascade(keyed.select(F.explode("_keys").alias("key")), rules))

    @F.pandas_udf("int")
    def first_listed(hashes: pd.Series) -> pd.Series:
        """Position (from 1) of the first listed key; 0 if there is none."""
        sizes = hashes.map(len).to_numpy()
        if not sizes.sum():
            return pd.Series(np.zeros(len(sizes), dtype=np.int32))
        listed = in_cascade(filters.value, np.concatenate(hashes.to_list()).astype(np.int64))
        row = np.repeat(np.arange(len(sizes)), sizes)[listed]
        place = (np.arange(len(listed)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + 1)[listed]
        out = np.zeros(len(sizes), dtype=np.int32)
        out[row[::-1]] = place[::-1]
        return pd.Series(out)

    judged = keyed.withColumn("_place", first_listed(F.transform("_keys", lambda key: F.xxhash64(key))))
    rule = F.when(F.col("_place") > 0, F.get(F.col("_keys"), F.col("_place") - 1))
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))
    return judged.withColumn("rule", rule).select(
        F.col("_id").alias(id_col), "host", "path", "rule", F.when(F.col("rule").isNull(), default).otherwise(verdicts[F.col("rule")]).alias("verdict")
    )
