"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

Labelled documents have a grade: 0 not toxic, 1 toxic but of poor quality (the text itself is
in doubt), 2 toxic in sound prose. One weight per feature serves all grades; ordered thresholds
on the weighted sum separate them: P(grade >= k) = sigmoid(score - threshold k). The expected
grade is the severity, and a document is toxic from ``TOXIC_FROM`` on.

Features are a document's distinct words and their beginnings of 4 to 6 letters, which
cover inflected forms. Corpus counts choose those that tell toxic from clean documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.session import ship_package

LABELLED_ROWS = 20_000  # the model is fitted on at most so many labelled documents
FEATURES = 4096
LEAST_DOCUMENTS = 3
LEAST_Z = 4.0
TOXIC_FROM = 0.5  # half way between not toxic and the first toxic grade
WORDS_KEPT = 400_000
_EDGES = regex.compile(r"^[^\p{L}]+|[^\p{L}]+$")


def word_features(word: str) -> list[str]:
    """The word in lower case without marks around it, and its beginnings, which end in ``*``."""
    plain = _EDGES.sub("", word).lower()
    return [plain, *(plain[:n] + "*" for n in (4, 5, 6) if len(plain) >= n)] if plain else []


def text_features(text: str | None) -> list[str]:
    return sorted({f for word in set((text or "").split()) for f in word_features(word)})


@dataclass
class OrdinalModel:
    weights: dict[str, float]
    thresholds: tuple[float, float]

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade."""
        return sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds)


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, size: int, penalty: float = 0.01, steps: int = 400) -> tuple[np.ndarray, tuple[float, float]]:
    """Weights and the two thresholds that maximise the penalised likelihood (Adam)."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.array([f for r in rows for f in r], dtype=np.int64)
    # The second threshold is the first plus the exponential of the last parameter.
    value = np.concatenate([np.zeros(size), [1.0, -1.0]])
    mean, square = np.zeros_like(value), np.zeros_like(value)
    sigmoid = lambda x: 1 / (1 + np.exp(-np.clip(x, -50, 50)))
    for step in range(1, steps + 1):
        low, high = value[-2], value[-2] + np.exp(value[-1])
        score = np.bincount(row, value[column], minlength=len(rows))
        first, second = sigmoid(score - low), sigmoid(score - high)
        chance = np.select([grades == 0, grades == 1], [1 - first, first - second], second) + 1e-12
        by_first = np.select([grades == 0, grades == 1], [-1.0, 1.0], 0.0) * first * (1 - first) / chance
        by_second = np.select([grades == 1, grades == 2], [-1.0, 1.0], 0.0) * second * (1 - second) / chance
        slope = np.bincount(column, (by_first + by_second)[row], minlength=size)
        gradient = np.concatenate([slope, [-(by_first + by_second).sum(), -by_second.sum() * np.exp(value[-1])]]) / len(rows)
        gradient[:size] -= penalty / len(rows) * value[:size]
        gradient[-1] -= 0.001 * value[-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        value = value + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return value[:size], (float(value[-2]), float(value[-2] + np.exp(value[-1])))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_rows: int = LABELLED_ROWS) -> OrdinalModel:
    """The model fitted to ``labels`` (id, ``toxic``, ``quality``), at most ``most_rows`` of them, chosen by a hash of the id.

    Rows whose ``toxic`` is NULL are ignored; documents and labels that share an id count once per
    pair. Without both toxic and clean rows, as in empty tables, every severity is 0.
    """
    ship_package(docs.sparkSession)
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 1).otherwise(2)
    chosen = (
        labels.where(F.col("toxic").isNotNull())
        .select(F.col(id_col).alias("_id"), grade.alias("_grade"))
        .orderBy(F.xxhash64("_id"), "_id", "_grade")
        .limit(most_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_features(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["_grade", "_features"])

    texts = docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    known = texts.join(F.broadcast(chosen), "_id").select("_grade", "_text")  # at most most_rows rows
    sample = known.mapInArrow(features, "_grade int, _features array<string>").checkpoint()
    totals = {bool(r["toxic"]): r["count"] for r in sample.groupBy((F.col("_grade") > 0).alias("toxic")).count().collect()}
    toxic, clean = totals.get(True, 0), totals.get(False, 0)
    if not toxic or not clean:
        return OrdinalModel({}, (50.0, 50.0))
    share = (F.col("_toxic") + F.col("_clean")) / float(toxic + clean)
    z = (F.col("_toxic") / float(toxic) - F.col("_clean") / float(clean)) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))
    telling = (
        sample.select((F.col("_grade") > 0).cast("int").alias("_is"), F.explode("_features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("_is").alias("_toxic"), F.sum(1 - F.col("_is")).alias("_clean"))
        .where((F.col("_toxic") >= LEAST_DOCUMENTS) & (share < 1))
        .withColumn("z", z)
        .where(F.col("z") >= LEAST_Z)
        .orderBy(F.desc("z"), "feature")
        .limit(FEATURES)
    )
    names = [r["feature"] for r in telling.select("feature").collect()]
    place = {name: i for i, name in enumerate(names)}
    wanted = F.array_intersect("_features", F.array(*map(F.lit, names))) if names else F.array().cast("array<string>")
    fitted = sample.select("_grade", wanted.alias("_features")).collect()  # at most most_rows rows
    weights, thresholds = fit_ordinal([[place[f] for f in r["_features"]] for r in fitted], np.array([r["_grade"] for r in fitted]), len(names))
    return OrdinalModel(dict(zip(names, weights.tolist())), thresholds)


def score(docs: DataFrame, model: OrdinalModel, text_col: str = "text", severity_col: str = "severity") -> DataFrame:
    """``docs`` with the severity of each row from 0 to 2; a NULL text is scored as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)  # at most FEATURES weights

    @F.pandas_udf("double")
    def severity(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = shared.value.weights
        known: dict[str, tuple[str, ...]] = {}
        for part in texts:
            scores = []
            for text in part:
                found: set[str] = set()
                for word in set((text or "").split()):
                    names = known.get(word)
                    if names is None:
                        if len(known) >= WORDS_KEPT:
                            known.clear()
                        names = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if names:
                        found.update(names)
                scores.append(sum(weights[f] for f in sorted(found)))
            yield pd.Series(shared.value.severity(np.array(scores, dtype=float)))

    return docs.withColumn(severity_col, severity(F.col(text_col).cast("string")))
