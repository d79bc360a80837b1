"""Tokens, fingerprints, mixing, URL rules, page text and toxicity on small, made-up rows."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from logwarden.llm import bpe, fingerprints, html_text, jobs, mixing, toxicity, url_filter


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    library = Tokenizer.from_file(path)
    draw = random.Random(2)
    # Deliberately odd text: marks, special tokens, control characters and several scripts.
    parts = ["the", "ing", "aaaa", "h", "e", "n", " ", "'s", "12", "...", "É", "é", "ΑΣ", "İ", "<|endoftext|>", "\x1c", "\x85", "中", "🙂", "\n"]
    texts = [None, "", *("".join(draw.choice(parts) for _ in range(draw.randint(1, 30))) for _ in range(300))]
    got = bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path)
    again = bpe.decode(got, path, text_col="again").collect()
    for row in again:
        want = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == want
        assert row["decoded"] == row["again"] == library.decode(want, skip_special_tokens=False)


def test_remembered_words_stay_few_while_frequent_ones_stay_known(monkeypatch):
    monkeypatch.setattr(bpe, "WORDS_KEPT", 50)
    monkeypatch.setattr(bpe, "PAIRS_KEPT", 50)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), "rb") as file:
        small = bpe.WordTokenizer(file.read())
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    for n in range(400):
        text = f"often word{n}, x{n * n}"
        ids, decoded = small.encode(text.encode())
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want and decoded.decode() == library.decode(want, skip_special_tokens=False)
        assert b"often" in small.known or b"often" in small.known.older
        assert all(len(kept) + len(kept.older) <= 100 for kept in (small.known, small.paths)) and len(small.automaton.table) <= 50


def test_likeness_estimates_weighted_jaccard(spark):
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(0, " ".join(words)), (1, " ".join(words)), (2, None)], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in fingerprints.edit_stability(docs).collect()}
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"] != rows[2]["fingerprint"]
    assert rows[0]["near_next"] == 1 and rows[1]["near_next"] == 0 and rows[2]["near_edited"] == 1
    assert 0.35 < rows[0]["near_edited"] < 0.85  # 300 of 400 words stay, about 0.6


def test_mix_reaches_its_targets(spark):
    draw = random.Random(4)
    rows = [(i, "w " * draw.randint(0, 40), draw.choice(["a", "b", "c", None])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix(docs, (3, 1, 2), 1.5)
    found = mixed.join(docs, "doc_id").collect()
    assert len(found) == 600 and sorted(found) == sorted(mixed.join(docs, "doc_id").collect())
    taken, target = {}, {}
    for r in found:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
        assert r["copies"] <= 2 and r["target"] <= 2 * r["source_size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in found))
    assert all(abs(taken[s] - target[s]) < 40 for s in target)
    assert mixing.apply_mix(docs, mixed).count() == sum(r["copies"] for r in found)


def test_mix_goes_on_after_a_document_that_does_not_fit(spark):
    draw = random.Random(6)
    sizes = [draw.randint(5, 60) for _ in range(200)] + [5000]
    docs = spark.createDataFrame([(i, "w " * size, "a") for i, size in enumerate(sizes)], "doc_id bigint, text string, source string")
    for seed in range(4):
        rows = mixing.mix(docs, (1,), 0.5, seed=seed).collect()
        assert abs(sum(r["size"] * r["copies"] for r in rows) - rows[0]["target"]) < 60


def test_url_rules(spark):
    urls = {
        "https://News.Example.org/es/1?x": "block",
        "http://example.org/en/12": "block",
        "http://example.org/en/2": "allow",
        "http://notexample.org/es/1": "allow",
        "http://a.com/de/": "block",
        "http://a.com": "allow",
        "no url /de/": "allow",
    }
    pages = spark.createDataFrame([*enumerate(urls), (99, None)], "page_id int, url string")
    rows = {r["page_id"]: r for r in url_filter.judge_urls(pages, jobs.URL_RULES).collect()}
    assert [rows[i]["verdict"] for i in range(len(urls))] == list(urls.values())
    assert (rows[0]["host"], rows[0]["path"], rows[0]["rule"]) == ("news.example.org", "/es/1", "example.org/es/")
    assert (rows[99]["host"], rows[99]["path"], rows[99]["rule"], rows[99]["verdict"]) == ("", "", None, "allow")


def test_page_text(spark):
    field = html_text.train(html_text.labelled_features(html_text.PAGES, seed=1))
    held_out = html_text.labelled_features(50, seed=9)
    assert np.mean([a == b for features, labels in held_out for a, b in zip(field.decode(features), labels)]) > 0.98
    page = "<title>T</title><nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two.<p>Three <b>four</b>.</article><footer>&copy; X</footer>"
    assert html_text.main_text(page, field) == "A & B\nOne two.\nThree four."
    assert html_text.main_text(None, field) == ""
    icon = page.replace("<p>Three", "<svg class='i'/><p>Three")
    assert html_text.main_text(icon, field) == html_text.main_text(page, field)
    assert html_text.main_text(icon.replace("/><p>Three", "><text>no</text></svg><p>Three"), field) == html_text.main_text(page, field)


def test_pages_of_other_layouts(spark):
    """None of these pages shares a fragment or a name with the training pages."""
    field = html_text.train(html_text.labelled_features(html_text.PAGES, seed=1))
    story = ["Rain fell on the harbour for nine days before the first boat could leave.", "Nobody complained about it.", "Storm delays fishing fleet"]
    bare = f"<html><body><p>{story[0]}</p>\n<p>{story[1]}</p></body></html>"
    assert html_text.main_text(bare, field) == "\n".join(story[:2])
    topbar = "<div class='topbar'><a href=/>Start</a> <a href=/n>Harbour</a> <a href=/s>Boats</a></div>"
    framed = f"<div id=wrap>{topbar}<div class='txt'><h1>{story[2]}</h1><p>{story[0]}<p>{story[1]}</div><div class=bottom>Copyright 2020 <a href=/i>Imprint</a></div></div>"
    assert html_text.main_text(framed, field) == "\n".join([story[2], *story[:2]])
    divisions = f"<div class=pg>{topbar}<div class=txt>{story[0]}<br>{story[1]}</div></div>"
    assert html_text.main_text(divisions, field) == " ".join(story[:2])
    extracted = html_text.extract_text(spark.createDataFrame([(1, bare, "x"), (1, bare, "x"), (2, None, "y")], "page_id int, html string, kind string"), model=field)
    assert [tuple(r)[2:] for r in extracted.orderBy("page_id").collect()] == [("x", "\n".join(story[:2]))] * 2 + [("y", "")]


@pytest.mark.parametrize("broken", ["<a ", "<b>x", "<a =\">\"", "<p><div><b><b>", "<hr>", "<a title=\"", "</p>"])
def test_broken_markup_takes_linear_time(broken):
    """Deliberately broken pages of 1 MB."""
    began = time.process_time()
    html_text.leaf_blocks(broken * (1_000_000 // len(broken)))
    assert time.process_time() - began < 20


def test_very_long_words_take_linear_time():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), "rb") as file:
        tokenizer = bpe.WordTokenizer(file.read())
    draw = random.Random(7)
    word = "".join(draw.choice("abcdehinorst") for _ in range(1_000_000))
    began = time.process_time()
    ids, text = tokenizer.encode(word.encode())
    assert time.process_time() - began < 60 and text.decode().replace(" ", "") == word + tokenizer.end and len(ids) % 4 == 0


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(6)
    # Invented insults: one stem with changing endings.
    rows = [(i, " ".join([*(draw.choice("lorem ipsum dolor sit amet".split()) for _ in range(30)), *([f"grumbl{draw.choice('aeiou')}", "snark"] if i % 5 == 0 else [])])) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(200)], "doc_id int, quality int, toxic int")
    scored = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert all((r["severity"] >= toxicity.TOXIC_FROM) == (r["doc_id"] % 5 == 0 and r["doc_id"] != 999) for r in scored)
    assert toxicity.train(docs, labels.where("toxic = 0")).weights == {}
