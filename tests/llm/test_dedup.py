"""Duplicate finders against brute-force versions on small, made-up documents."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from logwarden.llm import exact, lines, simhash, substrings

SCHEMA = "doc_id bigint, text string, _id string, _text int"  # the last two clash with working names


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    made = [(i * 7 % 61, " ".join(draw.choice("ab" if i % 3 else "abcde") for _ in range(draw.randint(0, 50)))) for i in range(61)]
    passage = " ".join(f"w{n}" for n in range(40))
    return [*made, (100, None), (101, ""), (102, f"x {passage} y"), (103, f"{passage}\n{passage}"), (104, passage), (105, passage)]


def test_exact_groups(spark, texts):
    groups = {}
    for i, text in texts:
        groups.setdefault(text or "", []).append(i)
    want = {i: (max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""])) for i, t in texts}
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact.exact_duplicates(_docs(spark, texts)).collect()}
    assert got == want


def test_only_possible_copies_are_hashed_in_full(spark):
    rows = spark.range(300_000).selectExpr("id AS _id", "concat('t', lpad(id, 9, '0')) AS _text")
    rows = rows.union(spark.createDataFrame([(300_000, "t000000007")], rows.schema))
    assert sorted(r["_id"] for r in exact.possible_copies(rows).where("_open").collect()) == [7, 300_000]


def test_repeated_windows_are_removed(spark, texts):
    words = {i: (t or "").split() for i, t in texts}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    want = {}
    for i, own in words.items():
        gone = {k + n for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for n in range(13)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in substrings.dedup_substrings(_docs(spark, texts)).collect()}
    assert got == want


def test_automata_are_cut_into_shards(monkeypatch):
    monkeypatch.setattr(substrings, "SHARD_WORDS", 5)
    rows = [(1, 0, b"a b c d e"), (2, 0, b"x y z u v"), (3, 4, b"q a b c r"), (4, 0, b"y z u q q")]
    assert list(substrings._repeats(iter(rows), 3)) == [(3, 5, 8), (4, 0, 3)]


def test_simhash_components(spark, texts):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t in texts}
    name = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and name[a] < name[b]:
                    name[b], changed = name[a], True
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (f"{prints[i]:016x}", name[i]) for i in prints}


@pytest.mark.parametrize("blocks, joined", [(3, 1), (5, 2)])
def test_close_fingerprints_share_an_anchor(blocks, joined):
    draw = random.Random(5)
    code = simhash.Anchors(4, blocks, joined)
    for _ in range(40):
        a = draw.getrandbits(64)
        b = a
        for bit in draw.sample(range(64), 4):
            b ^= 1 << bit
        anchors, owner = code.of(simhash.np.array([a, b], dtype="uint64"))
        assert set(anchors[owner == 0].tolist()) & set(anchors[owner == 1].tolist())


def test_later_line_runs_go(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "b\nc"), (4, None), (5, "a\nb\nc\nz")]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in lines.dedup_lines(_docs(spark, docs)).collect()}
    assert got == {1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 5, 3), 3: ("b\nc", 2, 0), 4: ("", 1, 0), 5: ("z", 4, 3)}


def test_long_repeated_lines_go_alone(spark):
    long = " ".join(f"w{n}" for n in range(60))
    half = [" ".join(f"{side}{n}" for n in range(7)) for side in "lr"]
    docs = [(1, f"a\n{long}\nb"), (2, f"c\n{long}\nd"), (3, "\n".join(["e", *half, "f"])), (4, "\n".join(["g", *half, "h"])), (5, f"{half[0]}\na"), (6, f"{long}\nb\ni")]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in lines.dedup_lines(_docs(spark, docs)).collect()}
    assert got == {1: (docs[0][1], 0), 2: ("c\nd", 1), 3: (docs[2][1], 0), 4: ("g\nh", 2), 5: (docs[4][1], 0), 6: ("i", 2)}


def test_line_runs_equal_brute_force(spark):
    draw = random.Random(8)
    pool = [" ".join(f"{n}w{k}" for k in range(size)) for n, size in enumerate([0, 1, 2, 6, 7, 12, 13, 30])]
    rows = {i: [draw.choice(pool) for _ in range(draw.randint(1, 5))] for i in range(40)}
    first, want = set(), {}
    for i, own in rows.items():
        gone = set()
        for k in range(len(own)):
            for size in (1, 2, 3):
                part = tuple(own[k : k + size])
                if len(part) == size and (size == 3 or len(" ".join(part).split()) >= 13):
                    gone |= set(range(k, k + size)) if part in first else set()
                    first.add(part)
        want[i] = "\n".join(line for k, line in enumerate(own) if k not in gone)
    docs = _docs(spark, [(i, "\n".join(own)) for i, own in rows.items()])
    assert {r["doc_id"]: r["text"] for r in lines.dedup_lines(docs).collect()} == want


@pytest.mark.parametrize("operator", [exact.exact_duplicates, substrings.dedup_substrings, simhash.near_duplicates, lines.dedup_lines])
def test_empty_tables(spark, operator):
    assert operator(_docs(spark, [])).count() == 0
