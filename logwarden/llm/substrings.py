"""Passages that repeat an earlier document, found with suffix automata of reference shards.

A window is ``window`` consecutive words. Every word goes that lies in a window which also
starts in a document with a smaller id. Documents cannot all be streamed past an automaton of
the whole corpus, so the corpus is cut into reference shards by content:

1. Among the short word groups inside a window, the one with the smallest hash is its anchor.
   Equal windows have equal anchors. Anchors met in one document only are dropped, and with
   them most of the text.
2. For each remaining anchor, the stretch of text whose windows it anchors is sent to the
   anchor's shard. There, in id order, every stretch is streamed through the suffix automaton
   of those before it; the matching statistics give the maximal repeated spans.

A passage may occur in a third of all documents. Each task therefore settles repeats among
its own documents and sends one copy on, so that a shard gets at most one copy of a
stretch from each task. Automata hold at most ``SHARD_WORDS`` words; further text starts
another one, past which later stretches are streamed as well.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logwarden.session import ship_package

WINDOW = 13
GROUP = 4
SHARD_WORDS = 200_000
CHUNK_CHARS = 4_000_000


class SuffixAutomaton:
    """All word sequences inside the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.words = 0

    def _state(self, length: int, arcs: dict[bytes, int], link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the sequences that end at ``state`` followed by ``word``."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes]) -> None:
        last = 0
        self.words += len(words)
        for word in words:
            target = self.next[last].get(word)
            if target is not None:  # known from an earlier text
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            if state >= 0:
                target = self.next[state][word]
                self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """Matching statistics: for each word, how many words up to it occur together in the texts."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            else:
                size = 0
            yield size


class Words:
    """The words of several texts as arrays: where each begins and ends, and a hash of each.

    The hash is a polynomial in the bytes, read off one running sum over all texts. Equal words
    have equal hashes; unequal words that share one only cost a comparison later on.
    """

    BASE = 0x9E3779B97F4A7C15
    _up = _down = np.ones(1, dtype=np.uint64)

    def __init__(self, texts: list[bytes | None]):
        joined = b"\n".join(text or b"" for text in texts)
        data = np.frombuffer(joined, dtype=np.uint8)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        edges = np.flatnonzero(np.diff(space.astype(np.int8), prepend=1, append=1))
        self.data, self.begin, self.end = joined, edges[::2], edges[1::2]
        up, down = self._powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
        self.hashes = (sums[self.end] - sums[self.begin]) * down[self.begin]
        offsets = np.cumsum([0, *(len(text or b"") + 1 for text in texts)])
        self.first = np.searchsorted(self.begin, offsets)  # first word of each text, and the end
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.first))

    @classmethod
    def _powers(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls._up) < size:
            for name, base in (("_up", cls.BASE), ("_down", pow(cls.BASE, -1, 1 << 64))):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))
        return cls._up, cls._down

    def anchors(self, window: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches of consecutive windows with one anchor: anchor position, first and last window."""
        groups = np.zeros(max(0, len(self.hashes) - group + 1), dtype=np.uint64)
        for i in range(group):
            groups = groups * np.uint64(self.BASE) + self.hashes[i : i + len(groups)]
        groups = (groups ^ (groups >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        self.groups = groups ^ (groups >> np.uint64(32))
        inside = window - group + 1
        if len(groups) < inside:
            return (np.empty(0, dtype=np.int64),) * 3
        smallest = sliding_window_view(self.groups, inside).argmin(axis=1) + np.arange(len(groups) - inside + 1)
        whole = np.flatnonzero(self.text[: len(smallest)] == self.text[window - 1 :])  # windows within one text
        begin = np.flatnonzero(np.diff(smallest[whole], prepend=-1))
        return smallest[whole[begin]], whole[begin], whole[np.append(begin[1:], len(whole)) - 1] if len(whole) else whole


def _chunks(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[list[list]]:
    """Columns as lists, a few million characters at a time (one text at least)."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(text).cast(pa.binary())).fill_null(0).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_CHARS)))
            part = batch.slice(start, stop - start)
            yield [c.cast(pa.binary()).to_pylist() if pa.types.is_string(c.type) else c.to_pylist() for c in part.columns]
            start = stop


def _shared_anchors(texts: DataFrame, window: int, group: int) -> DataFrame:
    """(``_id``, ``_at``): word positions, as a list, of the anchors that occur in several documents."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches, 1):
            words = Words(texts)
            place, _, _ = words.anchors(window, group)
            text = words.text[place]
            anchor, doc, at = words.groups[place], np.array(ids, dtype=np.int64)[text], (place - words.first[text]).astype(np.int32)
            order = np.argsort(anchor, kind="stable")
            anchor, at, doc = anchor[order], at[order], doc[order]
            first = np.flatnonzero(np.diff(anchor, prepend=~anchor[:1]))
            size = np.diff(np.append(first, len(anchor)))
            low, high = (np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)) if len(first) else (doc, doc)
            several = low != high
            settled = np.repeat(several, size)
            # An anchor of several documents here is settled: its places go straight on, spread
            # by position, and one row tells the other tasks.
            route = np.where(settled, anchor ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), anchor)
            told = anchor[first][several]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([route, told]).view(np.int64)),
                    pa.array(np.concatenate([doc, low[several]])),
                    pa.array(np.concatenate([at, np.full(len(told), -1, np.int32)])),
                    pa.array(np.concatenate([settled, np.ones(len(told), bool)])),
                ],
                names=["_anchor", "_id", "_at", "_settled"],
            )

    rows = texts.mapInArrow(find, "_anchor bigint, _id bigint, _at int, _settled boolean")
    same = Window.partitionBy("_anchor")
    shared = F.max("_settled").over(same) | (F.min("_id").over(same) != F.max("_id").over(same))
    places = rows.withColumn("_shared", shared).where(F.col("_shared") & (F.col("_at") >= 0))
    return places.groupBy("_id").agg(F.collect_list("_at").alias("_at"))


def _spans(covered: np.ndarray, start: int) -> Iterator[tuple[int, int]]:
    """(first, end) of each run of True, moved by ``start``."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))
    return zip((edges[::2] + start).tolist(), (edges[1::2] + start).tolist())


def _repeats(rows: Iterator[tuple[int, int, bytes]], window: int) -> Iterator[tuple[int, int, int]]:
    """(id, first, end) of repeated spans among the (id, start, text) of one anchor, in id order."""
    shards: list[SuffixAutomaton] = []
    seen: dict[bytes, int] = {}
    waiting: deque[tuple[int, list[bytes]]] = deque()  # not yet in an automaton: of the current id, or never needed
    for doc, start, text in rows:
        words = text.split()
        if seen.setdefault(text, doc) < doc:
            yield doc, start, start + len(words)
            continue
        while waiting and waiting[0][0] < doc:
            if not shards or shards[-1].words >= SHARD_WORDS:
                shards.append(SuffixAutomaton())
            shards[-1].add(waiting.popleft()[1])
        covered = np.zeros(len(words), dtype=bool)
        for shard in shards:
            for end, size in enumerate(shard.matches(words), 1):
                if size >= window:
                    covered[end - window : end] = True
        for first, end in _spans(covered, start):
            yield doc, first, end
        if seen[text] == doc:
            waiting.append((doc, words))


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """(``_id``, ``_spans``): per document, the (first, end) word positions to remove. Spans may overlap."""
    ship_package(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    # A left join, like the one that applies the result: both read the same shuffled texts.
    marked = texts.join(_shared_anchors(texts.where(F.col("_id").isNotNull()), window, group), "_id", "left")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, 1):
            rows = sorted((row for row in zip(*chunk) if row[0] is not None and row[2]), key=lambda row: row[0])
            if not rows:
                continue
            ids, texts, places = [list(column) for column in zip(*rows)]
            words = Words(texts)
            place, begin, last = words.anchors(window, group)
            shared = np.concatenate([np.array(at) + first for at, first in zip(places, words.first)])
            wanted = np.isin(place, shared)
            place, begin, end = place[wanted], begin[wanted], last[wanted] + window
            text = words.text[place]
            first: dict[bytes, int] = {}
            out: list[tuple[int, int, int, int, bytes | None]] = []
            stretches = zip(words.begin[begin].tolist(), words.end[end - 1].tolist())
            starts = words.first[text]
            rows = zip(words.groups[place].view(np.int64).tolist(), text.tolist(), (begin - starts).tolist(), (end - starts).tolist(), stretches)
            for key, number, a, b, (start, stop) in rows:
                doc, stretch = ids[number], words.data[start:stop]
                settled = first.setdefault(stretch, doc) < doc
                out.append((doc if settled else key, doc, a, b, None if settled else stretch))
            columns = list(zip(*out)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["_anchor", "_id", "_first", "_end", "_stretch"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found: list[tuple[int, int, int]] = []
        for _, group_rows in _by_anchor(rows(), found):
            found.extend(_repeats(group_rows, window))
            if len(found) >= 50_000:
                yield _batch(found)
                found.clear()
        yield _batch(found)

    def _batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=["_id", "_first", "_end"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = marked.select("_id", "_text", "_at").mapInArrow(send, "_anchor bigint, _id bigint, _first int, _end int, _stretch binary")
    met = sent.repartition(parts, "_anchor").sortWithinPartitions("_anchor", "_id")
    spans = met.mapInArrow(match, "_id bigint, _first int, _end int")
    return spans.groupBy("_id").agg(F.collect_list(F.struct("_first", "_end")).alias("_spans"))


def _by_anchor(rows: Iterator[tuple], settled: list[tuple[int, int, int]]) -> Iterator[tuple[int, Iterator[tuple[int, int, bytes]]]]:
    """Rows in groups of one anchor; those without text are settled and go to ``settled``."""
    row = next(rows, None)
    while row is not None:
        anchor = row[0]

        def group() -> Iterator[tuple[int, int, bytes]]:
            nonlocal row
            while row is not None and row[0] == anchor:
                _, doc, first, end, stretch = row
                if stretch is None:
                    settled.append((doc, first, end))
                else:
                    yield doc, first, stretch
                row = next(rows, None)

        yield anchor, group()


def _kept(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, bytes]:
    words = (text or b"").split()
    if not spans:
        return len(words), 0, b" ".join(words)
    edge = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edge, [s["_first"] for s in spans], 1)
    np.add.at(edge, [s["_end"] for s in spans], -1)
    keep = np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()
    return len(words), len(words) - len(keep), b" ".join([words[i] for i in keep])


def dedup_substrings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, group: int = GROUP, digest: bool = False
) -> DataFrame:
    """id, ``n_words``, ``n_removed`` and ``text`` (kept words joined by one space) of every row.

    With ``digest``, ``kept_sha256`` takes the place of ``text``. Windows are judged on the input, not
    on what is left. A NULL text has no words. Ids are integers; rows without an id, and
    rows that share both id and text, never count as repeats of each other. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).cast("string").alias("_text"))
    joined = texts.join(repeated_spans(docs, id_col, text_col, window, group), "_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts, spans in _chunks(batches, 1):
            total, removed, kept = zip(*map(_kept, texts, spans))
            last = pa.array([hashlib.sha256(k).hexdigest() if digest else k.decode() for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), last], names=["a", "b", "c", "d"])

    name = "kept_sha256" if digest else "text"
    return joined.select("_id", "_text", "_spans").mapInArrow(cut, f"`{id_col}` bigint, n_words bigint, n_removed bigint, {name} string")
