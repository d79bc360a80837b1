"""Filter audit, quality rules and ranked search against brute-force versions on small, made-up rows."""

from __future__ import annotations

import itertools
import math
import random
import re
from collections import Counter

import pytest

from logwarden.llm import filter_audit, quality, ranked_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, _id string, part int"  # the last two clash with working names


def _docs(spark, rows):
    return spark.createDataFrame([(i, text, source, "x", 0) for i, text, source in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(11)
    words = ["a", "B", "cc", "D#", "é", "Z9", "the", "of", "中文", "x\x0b"]
    made = []
    for i in range(120):
        pool = words if i % 3 else [f"w{n}" for n in range(90)]
        text = "".join(draw.choice(pool) + draw.choice("   \n\t") for _ in range(draw.choice([0, 1, 3, 60, 80])))
        made.append((i * 7 % 120, text, draw.choice(["s", "t", None, ""])))
    return [*made, (200, None, "s"), (201, "", None), (202, made[5][1], "t"), (203, made[5][1], "u"), (203, made[5][1], "u")]


def test_audit_equals_a_replay_of_every_order(spark, rows):
    first = {}
    for i, text, _ in rows:
        first[text or ""] = min(i, first.get(text or "", i))
    masks = []
    for i, text, source in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)}
        fails |= {"D": bool(re.search(r"[#$%&*|]", text)), "E": first[text] < i}
        masks.append((source or "", {name for name, failed in fails.items() if failed}, i % 2 == 0, i % 5 == 0))
    want = {}
    for part in {m[0] for m in masks}:
        own = [m for m in masks if m[0] == part]
        shapley = Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                shapley[name] += len(gone)
                redundant = sum(name in m[1] for m in own) - len(gone)
                alone = sum(m[1] == {name} for m in own)
                want[part, order, step] = [len(left), len(gone), redundant, alone, sum(m[2] for m in gone), sum(m[3] for m in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    failed = filter_audit.failed_filters(_docs(spark, rows)).selectExpr("part", "failed", "doc_id % 2 = 0 AS good", "doc_id % 5 = 0 AS toxic")
    found = filter_audit.audit_orders(failed).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == want and len(found) == len(want)


def test_text_measures_equal_brute_force(spark, rows):
    repeats = [(300, "a b c " * 40, None), (301, "a b c d a b c " + " ".join(f"w{n}" for n in range(60)), None), (302, "x x x x", None), (303, "l 1\n\nl 1\n \nl 1", None)]
    got = {}
    for r in quality.text_measures(_docs(spark, rows + repeats)).collect():
        got[r["doc_id"]] = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
    for i, text, _ in rows + repeats:
        text = text or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(windows)
        repeated = len({k + n for k, window in enumerate(windows) if times[window] > 1 for n in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)


def test_quality_tells_held_out_texts_apart(spark):
    draw = random.Random(5)
    prose, junk = "the of and river stone light walks".split(), "win!!! cash$$$ click>> the now!!".split()
    rows = [(i, " ".join(draw.choice(junk if i % 4 == 0 else prose) for _ in range(80)), None) for i in range(400)] + [(999, None, None)]
    docs = _docs(spark, rows)
    trusted = spark.createDataFrame([(i,) for i in range(200) if i % 4], "doc_id bigint")
    weights = quality.gram_weights(docs, trusted)
    scores = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(docs, weights).collect()}
    assert all((scores[i] < quality.LEAST_SCORE) == (i % 4 == 0) for i in range(400)) and scores[999] == 0
    assert set(quality.gram_weights(docs, trusted.where("false"))) == {0.0}


def test_quality_score_is_the_mean_log_ratio(spark):
    docs = _docs(spark, [(1, "Aa bb!", None), (2, "bb cc cc", None)])
    weights = quality.gram_weights(docs, spark.createDataFrame([(1,)], "doc_id bigint"))
    # Trusted: aa, bb, ! and two pairs; all: five more n-grams. No two of them share a bucket.
    seen = lambda trusted, every: math.log((trusted + 1) / (5 + quality.BUCKETS)) - math.log((every + 1) / (10 + quality.BUCKETS))
    want = {1: (4 * seen(1, 1) + seen(1, 2)) / 5, 2: (seen(1, 2) + 2 * seen(0, 2) + 2 * seen(0, 1)) / 5}
    got = {r["doc_id"]: r["quality_score"] for r in quality.score_quality(docs, weights).collect()}
    assert got == pytest.approx(want)


def _ranked(docs, items, best):
    counts = {}
    for i, text in docs:
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        counts.setdefault(i, []).append(Counter(found))
    every = [(i, c) for i, own in counts.items() for c in own]
    n_docs, total = sum(bool(c) for _, c in every), sum(c.total() for _, c in every)
    held = Counter(term for _, c in every for term in c)
    out = []
    for item, text in items:
        wanted = re.findall(r"[a-z0-9\x80-\U0010ffff]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        scored = []
        for i, c in every:
            m = 75 + 25 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in wanted if c[t])
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("entries, cells", [(ranked_search.INDEX_ENTRIES, ranked_search.CELLS), (5, 50)])
def test_search_equals_brute_force(spark, rows, monkeypatch, entries, cells):
    monkeypatch.setattr(ranked_search, "INDEX_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    docs = [(i, text) for i, text, _ in rows]
    items = [(1, "The w1 w2 w2 É é"), (2, None), (3, "absent"), (4, "中文 cc-CC z9"), (5, " ".join(f"w{n}" for n in range(90)))]
    frame = spark.createDataFrame(items + items[:1], "item_id int, text string")
    got = ranked_search.search(_docs(spark, rows), frame, best=7)
    assert sorted(tuple(r) for r in got.collect()) == _ranked(docs, items, 7)


def test_empty_tables(spark):
    none, items = _docs(spark, []), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.search(none, items).count() == 0
    assert ranked_search.search(_docs(spark, [(None, "a b", None), (4, "c", None)]), items).collect()[0]["doc_id"] is None
    assert ranked_search.search(none, items.where("false")).count() == 0
    assert quality.score_quality(quality.text_measures(none), quality.gram_weights(none, none)).count() == 0
    assert filter_audit.audit_orders(filter_audit.failed_filters(none).selectExpr("part", "failed", "true AS good", "true AS toxic")).count() == 0
