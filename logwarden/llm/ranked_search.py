"""Ranked search with the roles reversed: the queries are indexed and the documents stream past them.

The terms of all items (the queries) form an inverted index, term to items, that every task
holds. One pass reduces each document to its counts of indexed terms and gives the corpus
statistics; a second one looks these counts up in the index, adds up scores and keeps the best
documents of each item in a heap. The heaps of all tasks are merged at the end. The index is
built in blocks of bounded size, each of which meets all documents.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.operators.ranking import top_k_per_group
from logwarden.session import checkpoint_dir, ship_package

BEST = 20
INDEX_ENTRIES = 1_000_000  # (term, item) pairs in one block of the index
INDEX_ITEMS = 4096
CELLS = 1 << 20  # scores and index entries worked on at once
MERGED = 64
LAST_ID = (1 << 63) - 1

# Letters, digits and everything beyond ASCII make up terms; A-Z count as a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8."""
    return text.translate(_TERM_BYTES).split()


@dataclass
class Index:
    """Inverted index of some items: which of them hold a term, and how often."""

    items: list = field(default_factory=list)
    places: dict[bytes, int] = field(default_factory=dict)
    entries: list[list[tuple[int, int]]] = field(default_factory=list)
    size: int = 0

    def add(self, item, text: bytes) -> None:
        for term, times in Counter(terms(text)).items():
            place = self.places.setdefault(term, len(self.entries))
            if place == len(self.entries):
                self.entries.append([])
            self.entries[place].append((len(self.items), times))
            self.size += 1
        self.items.append(item)


def index_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Index]:
    """The distinct rows of ``items`` as indexes of at most ``INDEX_ENTRIES`` entries (one longer item: an index of its own)."""
    rows = items.select(F.col(id_col).alias("_item"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text")).distinct()
    block = Index()
    for row in rows.toLocalIterator():
        block.add(row["_item"], bytes(row["_text"]))
        if block.size >= INDEX_ENTRIES or len(block.items) >= INDEX_ITEMS:
            yield block
            block = Index()
    if block.items:
        yield block


def _indexed_counts(docs: DataFrame, index: Index, id_col: str, text_col: str) -> DataFrame:
    """``_id``, ``_length`` (terms), ``_places`` and ``_times`` of the indexed terms of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(index.places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, places, times = [], [], []
            for text in batch.column(1):
                found = terms(text.as_py())
                own = [(known[term], n) for term, n in Counter(found).items() if term in known]
                lengths.append(len(found))
                places.append([place for place, _ in own])
                times.append([n for _, n in own])
            columns = [batch.column(0), pa.array(lengths, pa.int64()), pa.array(places, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["_id", "_length", "_places", "_times"])

    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))
    return texts.mapInArrow(count, "_id bigint, _length bigint, _places array<int>, _times array<bigint>")


class _Scorer:
    """Adds up the scores of documents for every item and keeps the ``best`` of each."""

    def __init__(self, index_entries: list[list[tuple[int, int]]], weights: np.ndarray, n_items: int, filled: int, total: int, best: int) -> None:
        self.weights, self.n_items, self.filled, self.total, self.best = weights, n_items, filled, total, best
        self.counts = np.array([len(e) for e in index_entries], dtype=np.int64)
        self.starts = np.cumsum(self.counts) - self.counts
        flat = np.array([pair for e in index_entries for pair in e], dtype=np.int64).reshape(-1, 2)
        self.entry_item, self.entry_times = flat[:, 0], flat[:, 1]
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in range(n_items)]
        self.least = np.ones(n_items, dtype=np.int64)  # a score below it cannot enter the heap

    def add(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, places: np.ndarray, times: np.ndarray) -> None:
        """Documents with ``sizes[i]`` of the flat ``places`` and ``times`` each."""
        ends = np.cumsum(sizes)
        work = np.cumsum(np.concatenate([[0], self.counts[places]]))[ends] + self.n_items * np.arange(1, len(ids) + 1)
        first = 0
        while first < len(ids):
            done = work[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(work, done + CELLS)))
            own = slice(ends[first] - sizes[first], ends[last - 1])
            self._add_some(ids[first:last], lengths[first:last], sizes[first:last], places[own], times[own])
            first = last

    def _add_some(self, ids, lengths, sizes, places, times) -> None:
        damping = 100 - 25 + (25 * lengths * self.filled) // max(self.total, 1)
        owner = np.repeat(np.arange(len(ids)), sizes)
        value = self.weights[places] * ((1_000_000_000 * times) // (1000 * times + 12 * damping[owner]))
        reach = self.counts[places]
        entry = np.repeat(self.starts[places] - (np.cumsum(reach) - reach), reach) + np.arange(reach.sum())
        scores = np.zeros((len(ids), self.n_items), dtype=np.int64)
        np.add.at(scores, (np.repeat(owner, reach), self.entry_item[entry]), np.repeat(value, reach) * self.entry_times[entry])
        least = self.least
        if len(ids) > self.best:
            least = np.maximum(least, np.partition(scores, -self.best, axis=0)[-self.best])
        for row, item in zip(*(x.tolist() for x in np.nonzero(scores >= least))):
            entry_, heap = (int(scores[row, item]), -int(ids[row])), self.heaps[item]
            if len(heap) < self.best:
                heapq.heappush(heap, entry_)
            else:
                heapq.heappushpop(heap, entry_)
            if len(heap) == self.best:
                self.least[item] = heap[0][0]


def _search_block(docs: DataFrame, index: Index, best: int, id_col: str, text_col: str) -> DataFrame:
    """``_place`` (of the item in the index), ``_id`` and ``_score`` of the best documents of every task."""
    counts = _indexed_counts(docs, index, id_col, text_col).checkpoint()
    filled, total = counts.agg(F.count_if(F.col("_length") > 0), F.coalesce(F.sum("_length"), F.lit(0))).first()
    weights = np.zeros(len(index.entries), dtype=np.int64)
    held = counts.select(F.explode("_places").alias("_place")).groupBy("_place").count()
    for place, documents in held.toLocalIterator():  # at most one row per indexed term
        weights[place] = math.floor(1000 * math.log((2 * filled + 2) / (2 * documents + 1)))
    shared = docs.sparkSession.sparkContext.broadcast((index.entries, weights, len(index.items), filled, total, best))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(*shared.value)
        for batch in batches:
            ids, lengths, places, times = batch.columns
            sizes = np.diff(places.offsets.to_numpy())
            scorer.add(ids.to_numpy(), lengths.to_numpy(), sizes, places.flatten().to_numpy(), times.flatten().to_numpy())
        found = [(item, -least_id, value) for item, heap in enumerate(scorer.heaps) for value, least_id in heap]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(list(c), pa.int64()) for c in columns], names=["_place", "_id", "_score"])

    return counts.mapInArrow(score, "_place bigint, _id bigint, _score bigint")


def search(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``best`` documents of each item: item, ``rank``, document id and ``score``.

    A term is rare or common by the number of documents that hold it; its weight times a measure
    of its frequency in the document, damped for long documents, is summed over the item's terms.
    Only scores above 0 count; equal ones are ranked by id, NULL ids last. NULL texts have no
    terms. Repeated rows of ``docs`` are ranked each on its own. Equal rows of ``items`` count
    once, and items that share an id but not a text are ranked apart. Empty tables give an empty result.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    kind = items.schema[item_col].dataType
    order = [F.desc("_score"), F.col("_id")]
    parts = []
    for index in index_blocks(items, item_col, item_text_col):
        found = _search_block(docs, index, best, id_col, text_col).withColumn("_part", F.pmod(F.xxhash64("_id"), F.lit(MERGED)))
        merged = top_k_per_group(found, ["_place", "_part"], order, best)
        names = spark.createDataFrame(list(enumerate(index.items)), f"_place bigint, _item {kind.simpleString()}")
        parts.append(top_k_per_group(merged, ["_place"], order, best).join(F.broadcast(names), "_place"))  # INDEX_ITEMS rows at most
    if not parts:
        return spark.createDataFrame([], f"{item_col} {kind.simpleString()}, rank int, {id_col} bigint, score bigint")
    return reduce(DataFrame.unionByName, parts).select(
        F.col("_item").alias(item_col), "rank", F.nullif(F.col("_id"), F.lit(LAST_ID)).alias(id_col), F.col("_score").alias("score")
    )
