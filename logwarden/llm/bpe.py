"""Byte-pair encoding and decoding with a token automaton.

The merges are compiled into a deterministic automaton whose labels are tokens and whose
paths are exactly the tokenizations that merging in order would give. It starts with one state
and an arc per single symbol. Each merge (u, v) -> w is a gadget: where an arc u is followed by
an arc v, an arc w takes its place, and v may no longer follow that u. A state then
depends only on the token before it, so the automaton is the table of tokens that may follow each
other. Written out for 49,000 tokens the table would have over two thousand million
entries; ``follows`` therefore replays the gadgets for one entry, and entries are kept once known.

A word has one path through the automaton. Encoding walks it from left to right by table
look-ups; decoding emits the labels of its arcs.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import ship_package

WORDS_KEPT = 100_000  # a worker remembers so many new words, and as many from before them
PAIRS_KEPT = 200_000
LONGEST_KEPT = 64
NEVER = 1 << 60


class Recent(dict):
    """Remembers what was last put in or asked for: ``size`` entries and up to ``size`` older ones.

    Frequent words thus stay known, however many rare ones a corpus has. ``get`` sees only the newer entries.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def put(self, key, value):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value

    def again(self, key):
        """The value of an older entry, which becomes a new one, or None."""
        found = self.older.get(key)
        return None if found is None else self.put(key, found)


def _byte_letters() -> list[str]:
    """One visible character per byte: printable Latin-1 stands for itself, the rest follow from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenAutomaton:
    """Tokens as arcs; ``follows`` tells whether one may come after another."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.ids = vocabulary
        self.rank = {(vocabulary[u], vocabulary[v]): n for n, (u, v) in enumerate(merges)}
        self.parts = {vocabulary[u + v]: (vocabulary[u], vocabulary[v], n) for n, (u, v) in enumerate(merges)}
        self.table: dict[tuple[int, int], bool] = {}
        made = (w for w, (u, v, n) in self.parts.items() if not self._arc(u, v, n))
        unreachable = set(made)
        self.labels = {text: token for text, token in vocabulary.items() if token not in unreachable}
        #: Every beginning of a label, with the label that it is itself, or -1.
        self.longest = max(map(len, self.labels), default=0)
        self.prefixes = {text[:n]: -1 for text in self.labels for n in range(1, len(text))} | self.labels

    def _arc(self, x: int, y: int, merges: int) -> bool:
        """Whether y may follow x once the first ``merges`` merges are built in."""
        single = (0, 0, -1)
        while True:
            if self.rank.get((x, y), NEVER) < merges:
                return False
            u, v, made_x = self.parts.get(x, single)
            first, second, made_y = self.parts.get(y, single)
            if made_x < 0 and made_y < 0:
                return True
            if made_x > made_y:  # x took over the arcs that its second half had then
                x, merges = v, made_x
            elif made_x == made_y:  # a token after itself: its first half had to follow its second
                x, y, merges = v, first, made_y
            elif first == second == x:  # in a row of equal tokens the left pair merges
                return False
            else:  # y was added where its first half could follow
                y, merges = first, made_y

    def follows(self, x: int, y: int) -> bool:
        known = self.table.get((x, y))
        if known is None:
            if len(self.table) >= PAIRS_KEPT:
                self.table.clear()
            known = self.table[x, y] = self._arc(x, y, NEVER)
        return known

    def path(self, word: str, end: str) -> list[int]:
        """The labels of the path that spells ``word``, whose last symbol carries the suffix ``end``.

        Longer arcs are tried first. Only one path reaches the end, so an arc that led nowhere
        is never tried twice.
        """
        size = len(word)
        out: list[int] = []
        ahead, dead = [self._arcs(word, end, 0, -1)], set()
        while ahead:
            if not ahead[-1]:
                ahead.pop()
                del out[-1:]
                continue
            stop, label = ahead[-1].pop()
            if stop == size:
                return [*out, label]
            if (stop, label) not in dead:
                dead.add((stop, label))
                out.append(label)
                ahead.append(self._arcs(word, end, stop, label))
        return []

    def _arcs(self, word: str, end: str, start: int, before: int) -> list[tuple[int, int]]:
        """(end, label) of the arcs that continue the path at ``start``, shortest first."""
        found = []
        size, prefixes, follows = len(word), self.prefixes, self.follows
        for stop in range(start + 1, size):
            label = prefixes.get(word[start:stop])
            if label is None:
                break
            if label >= 0 and (before < 0 or follows(before, label)):
                found.append((stop, label))
        # No label spells more than the longest, so most places of a very long word need no look at its end.
        label = self.labels.get(word[start:] + end) if size - start + len(end) <= self.longest else None
        if label is not None and (before < 0 or follows(before, label)):
            found.append((size, label))
        return found


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Encodes and decodes text as the tokenizer file (JSON) describes: BPE with word ends.

    Text is brought to NFC and lower case and cut by the file's pattern, white space goes,
    and strings of special tokens stand for those tokens.
    """

    def __init__(self, file: bytes):
        spec = json.loads(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = TokenAutomaton(model["vocab"], merges)
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text = {i: t for t, i in [*model["vocab"].items(), *self.special.items()]}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.specials = regex.compile(f"({'|'.join(names)})") if names else None
        self.letters = _byte_letters()
        # Both hold ids as bytes, the most compact form, which a piece of one word shares with the word.
        self.known = Recent(WORDS_KEPT)
        self.paths = Recent(WORDS_KEPT)

    def _tokens(self, piece: str) -> Iterator[bytes]:
        for part in self.specials.split(piece) if self.specials else [piece]:
            if part in self.special:
                yield _as_bytes([self.special[part]])
                continue
            # Character by character: a final capital sigma becomes an ordinary small one.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            for word in self.words.findall(plain.lower()):
                yield self._word(word)

    def _word(self, word: str) -> bytes:
        found = self.paths.get(word)
        if found is None:
            found = self.paths.again(word)
        if found is None:
            symbols = "".join(map(self.letters.__getitem__, word.encode()))
            found = _as_bytes(self.automaton.path(symbols, self.end))
            if len(word) <= LONGEST_KEPT:
                self.paths.put(word, found)
        return found

    def _piece(self, piece: bytes) -> bytes:
        """Ids of a text without ASCII white space."""
        found = self.known.again(piece)
        if found is None:
            found = b"".join(self._tokens(piece.decode()))
            if len(piece) <= LONGEST_KEPT:
                self.known.put(piece, found)
        return found

    def encode(self, text: bytes | None) -> tuple[bytes, bytes]:
        """The ids as little-endian unsigned 32-bit integers, and the decoded text in UTF-8."""
        known, new = self.known.get, self._piece
        ids = b"".join([known(piece) or new(piece) for piece in (text or b"").split()])
        return ids, " ".join(map(self.text.__getitem__, np.frombuffer(ids, dtype="<u4").tolist())).encode()

    def decode(self, ids: list[int]) -> str:
        return " ".join(self.text[i] for i in ids if i in self.text)


@lru_cache(maxsize=2)
def _tokenizer(file: bytes) -> WordTokenizer:
    return WordTokenizer(file)


def _map_encoded(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, schema: str, columns: Callable[[list[tuple[bytes, bytes]]], list[pa.Array]]) -> DataFrame:
    """id and the columns that ``columns`` makes of each batch's (ids, decoded text)."""
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())  # a vocabulary file, the same for any corpus

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(shared.value).encode
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                rows = batch.slice(part, 1000)
                found = [encode(text) for text in rows.column(1).cast(pa.binary()).to_pylist()]
                arrays = [rows.column(0), *columns(found)]
                yield pa.RecordBatch.from_arrays(arrays, names=[str(i) for i in range(len(arrays))])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    return rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, {schema}")


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``ids`` (the tokens) and ``decoded`` of every row; a NULL text counts as empty.

    Rows are independent of each other, so repeated rows and ids are simply encoded again.
    """

    def columns(found: list[tuple[bytes, bytes]]) -> list[pa.Array]:
        sizes = np.cumsum([0, *(len(ids) // 4 for ids, _ in found)])
        values = np.frombuffer(b"".join(ids for ids, _ in found), dtype="<u4").astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(values)), pa.array([text.decode() for _, text in found])]

    return _map_encoded(docs, tokenizer, id_col, text_col, "ids array<int>, decoded string", columns)


def token_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``: what ``encode`` returns, without its bulk."""
    digest: Callable[[bytes], str] = lambda data: hashlib.sha256(data).hexdigest()

    def columns(found: list[tuple[bytes, bytes]]) -> list[pa.Array]:
        return [pa.array([len(ids) // 4 for ids, _ in found], pa.int64()), pa.array([digest(ids) for ids, _ in found]), pa.array([digest(text) for _, text in found])]

    return _map_encoded(docs, tokenizer, id_col, text_col, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", columns)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` with ``text_col``: the labels of ``ids_col``, joined by spaces. Unknown and NULL ids are skipped."""
    spark = encoded.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("string")
    def labels(ids):
        known = _tokenizer(shared.value)
        return ids.map(lambda row: known.decode([] if row is None else list(row)))

    return encoded.withColumn(text_col, labels(F.col(ids_col)))
