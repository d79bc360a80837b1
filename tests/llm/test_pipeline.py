"""All stages of the corpus pipeline on hand-made documents; the insults are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, source string, _severity double, _row int"  # the last two clash with working names


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw = random.Random(1)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "or", "ik", "um")]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n))
    clean = [(i, prose(80)) for i in range(150)]
    toxic = [(i, f"{prose(40)} grumblo snarkish {prose(40)}") for i in range(150, 200)]
    near = prose(400)
    extra = [(300, clean[0][1]), (301, near), (302, near + " tail"), (303, prose(90)), (303, prose(90)), (304, prose(70)), (304, None), (305, ""), (None, prose(60))]
    rows = [(i, text, "ab"[(i or 0) % 2], 9.0, 1) for i, text in [*clean, *toxic, *extra]]
    rows.append(rows[3])  # a row that is repeated in full
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(path / "documents.parquet"))
    labels = [(i, int(i >= 150), 1) for i in [*range(0, 150, 2), *range(150, 200, 2)]]
    spark.createDataFrame(labels, "doc_id bigint, toxic int, quality int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_every_stage_keeps_what_it_should(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns and docs.where("_severity <> 9 OR _row <> 1").count() == 0
        ids[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.collect())
    clean = [-1, *range(150), 3, 300, 301, 302, 303, 303, 304, 304, 305]
    assert ids["toxicity"] == sorted(clean)
    # 0 and 300 are equal and so are both rows 3; NULL and '' too. Rows that only share an id stay.
    assert ids["exact dedup"] == sorted([-1, *range(1, 150), 300, 301, 302, 303, 303, 304, 305])
    assert len(ids["near dedup"]) == len(ids["exact dedup"]) - 1 and (301 in ids["near dedup"]) != (302 in ids["near dedup"])


def test_run_encodes_the_mix(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.count() > 150 and found.where(F.col("doc_id").between(150, 199)).count() == 0
    assert found.select("doc_id").distinct().count() > 100


def test_empty_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
