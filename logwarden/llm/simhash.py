"""Near duplicates by SimHash, compared at the anchors of a covering code.

Comparing every pair of fingerprints is out of the question, so each fingerprint is sent to
the anchors near it, and only those that meet at an anchor are compared. The 64 bits are cut
into ``blocks``. If two fingerprints differ in at most ``distance`` bits, then some choice of
``joined`` blocks differs in at most ``distance * joined // blocks`` of them. The anchors of
such a choice are the words of a covering code: 15 of its bits form a Hamming code, of which
every pattern is at most one bit away, and the others are free. A fingerprint goes to all
anchors within that covering radius plus the threshold of the choice, so any two close ones
share an anchor. No link is missed.

Equal fingerprints are compared once. An anchor yields only the links that join
fingerprints not yet connected there, never all pairs of a large group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.spread import join_group
from logwarden.operators.graph import link_components
from logwarden.session import checkpoint_dir, ship_package

BITS = 64
SHINGLE_WORDS = 4
DISTANCE = 4
HAMMING_BITS = 15
COVERING_RADIUS = 1


def simhash(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text: each bit is set if more than half of the shingles' hashes set it.

    Words are separated by ASCII white space and A-Z count as lower case. A text of fewer
    words is one shingle; a text without words has the fingerprint 0.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    last = ends[words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """id and ``print`` (the 64 bits as a BIGINT) of every row; a NULL text has the fingerprint 0."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(text, words) for text in batch.column(1).cast(pa.binary()).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=[id_col, "print"])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, print bigint")


def _syndrome(pattern: np.ndarray) -> np.ndarray:
    """0 for the words of the Hamming code; for others, the position (from 1) of the bit to flip."""
    out = np.zeros(pattern.shape, dtype=np.int64)
    for bit in range(HAMMING_BITS):
        out ^= np.where((pattern >> np.uint64(bit)) & np.uint64(1), bit + 1, 0)
    return out


def _flips(width: int, most: int) -> dict[int, np.ndarray]:
    """By syndrome: what to change in a pattern of that syndrome to reach each anchor at most ``most`` bits away."""
    masks = [sum(1 << bit for bit in bits) for n in range(most + 1) for bits in combinations(range(width), n)]
    masks = np.array(masks, dtype=np.uint64)
    of = _syndrome(masks & np.uint64((1 << HAMMING_BITS) - 1))
    return {s: masks[of == s] for s in range(HAMMING_BITS + 1)}


class Anchors:
    """The anchors of 64-bit fingerprints for links of at most ``distance`` differing bits.

    More ``blocks`` and more of them ``joined`` give finer anchors for larger corpora, at more
    copies of each fingerprint.
    """

    def __init__(self, distance: int, blocks: int, joined: int):
        cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
        spans = [range(a, b) for a, b in zip(cuts, cuts[1:])]
        self.choices = [[bit for span in chosen for bit in span] for chosen in combinations(spans, joined)]
        if min(map(len, self.choices)) < HAMMING_BITS:
            raise ValueError("too many blocks: an anchor needs at least 15 bits")
        reach = COVERING_RADIUS + distance * joined // blocks
        self.flips = {width: _flips(width, reach) for width in {len(bits) for bits in self.choices}}

    def of(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(anchor, position in ``prints``) of every anchor in reach; anchors of different choices differ."""
        anchors, positions = [], []
        for number, bits in enumerate(self.choices):
            part = np.zeros(len(prints), dtype=np.uint64)
            for to, bit in enumerate(bits):
                part |= ((prints >> np.uint64(bit)) & np.uint64(1)) << np.uint64(to)
            syndrome = _syndrome(part & np.uint64((1 << HAMMING_BITS) - 1))
            for s, flips in self.flips[len(bits)].items():
                rows = np.flatnonzero(syndrome == s)
                near = part[rows, None] ^ flips[None, :]
                anchors.append((near * np.uint64(len(self.choices)) + np.uint64(number)).ravel())
                positions.append(np.repeat(rows, len(flips)))
        return np.concatenate(anchors), np.concatenate(positions)


def links_at_anchors(anchors: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, at each anchor, all prints that a chain of close pairs connects.

    Rows of an anchor must be adjacent. Row i is compared with row i + 1, i + 2 and so on,
    for all anchors at once.
    """
    root = np.arange(len(prints))
    left, right = [], []
    rows, step = np.arange(len(prints)), 1
    while True:
        rows = rows[rows + step < len(prints)]
        rows = rows[anchors[rows] == anchors[rows + step]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= distance]
        near = near[root[near] != root[near + step]]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + step)
        if len(near):
            while not np.array_equal(flat := root[root], root):
                root = flat
        step += 1
    return prints[left], prints[right]


def near_links(prints: DataFrame, distance: int = DISTANCE, blocks: int = 3, joined: int = 1) -> DataFrame:
    """(``a``, ``b``): links between the distinct values of ``print`` that connect all within ``distance`` bits."""
    ship_package(prints.sparkSession)
    code = Anchors(distance, blocks, joined)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            anchors, positions = code.of(own)
            yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(own[positions].view(np.int64))], names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, own = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            anchors = np.concatenate([anchors, batch.column(0).to_numpy()])
            own = np.concatenate([own, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
            if whole:  # the last anchor may go on in the next batch
                yield _links(anchors[:whole], own[:whole])
                anchors, own = anchors[whole:], own[whole:]
        yield _links(anchors, own)

    def _links(anchors: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
        a, b = links_at_anchors(anchors, own, distance)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    sent = prints.select("print").distinct().mapInArrow(send, "anchor bigint, print bigint")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = sent.repartition(parts, "anchor").sortWithinPartitions("anchor")
    return met.mapInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """id, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every row.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; a component
    is all that links connect, named by its smallest id. NULL and empty texts share the
    fingerprint 0. A NULL id is never the name of a component that has another id. An empty
    table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, words).select(F.col(id_col).alias("_id"), "print").checkpoint()
    groups = link_components(near_links(rows, distance), "a", "b").select(F.col("node").alias("print"), "component")
    first = rows.groupBy("print").agg(F.min("_id").alias("_first")).join(groups, "print", "left")
    first = first.withColumn("component", F.coalesce("component", "print"))
    names = first.groupBy("component").agg(F.min("_first").alias("_name"))
    named = join_group(first, names, ["component"], ["print"]).select("print", "_name")
    return join_group(rows, named, ["print"], ["_id"]).select(
        F.col("_id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("_name").alias("component_id")
    )
