"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained by FTRL-proximal: every weight has its own learning rate,
and an L1 penalty leaves most weights at exactly zero, so the rest are few
enough to send to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.sampling import hashed_sample
from ledgerflow.sources.tables import read_table

BITS = 20
BIAS = 1 << BITS
# The model is fitted on about this many labelled documents at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 12_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 1.0, 1.0, 4.0, 0.0
MAX_WORDS = 300_000
_WORD = re.compile(r"\w+")


class Features:
    """The distinct hashed words, pairs of neighbours and pairs around a skipped word of a text."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def of(self, text: str | None) -> np.ndarray:
        words = _WORD.findall((text or "").lower())
        codes = list(map(self.known.get, words))
        if None in codes:
            for i, code in enumerate(codes):
                if code is None:
                    codes[i] = xxhash.xxh32_intdigest(words[i])
                    if len(self.known) < MAX_WORDS:
                        self.known[words[i]] = codes[i]
        one = np.array(codes, np.uint64)
        pairs = one[:-1] * np.uint64(0x9E3779B1) + one[1:]
        skips = one[:-2] * np.uint64(0x85EBCA77) + one[2:] * np.uint64(0xC2B2AE3D)
        mixed = np.concatenate([one, pairs, skips]) * np.uint64(0x9E3779B97F4A7C15)
        return np.append(np.unique(mixed >> np.uint64(64 - BITS)).astype(np.int64), BIAS)


def fit(rows: list[tuple[np.ndarray, int]], epochs: int = EPOCHS) -> np.ndarray:
    """FTRL-proximal weights for ``(features, label)`` rows, seen ``epochs`` times in order."""
    z, n = np.zeros(BIAS + 1), np.zeros(BIAS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.where(np.abs(z[at]) > L1, z[at] - np.sign(z[at]) * L1, 0.0)
        return -pull / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(epochs):
        for at, label in rows:
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            rate = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / ALPHA
            z[at] += error - rate * w
            n[at] += error * error
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray:
    """Weights learnt from ``docs`` whose ``doc_id`` has a 0 or 1 in ``labels.label``.

    Only a bounded sample of the labels picks the texts to learn from, so one
    task can learn from them in order.  Without labelled documents all weights
    are zero and every score is 0.5.
    """
    usable = labels.where("label in (0, 1)").groupBy("doc_id").agg(F.max("label").alias("label"))
    # About ``limit`` rows of two numbers.
    chosen = hashed_sample(usable, "doc_id", limit)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        weights = fit([(features.of(text.as_py()), label.as_py())
                       for batch in batches for text, label in zip(batch.column("text"), batch.column("label"))])
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["feature", "weight"])

    ordered = texts.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    found = ordered.mapInArrow(learn, "feature bigint, weight double").toPandas()
    weights = np.zeros(BIAS + 1)
    weights[found["feature"].to_numpy(np.int64)] = found["weight"]
    return weights


def toxicity_score(weights: np.ndarray) -> Column:
    """The chance that the column ``text`` is toxic; null and empty texts get that of a text without words."""
    at = np.flatnonzero(weights)
    values = weights[at]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features, dense = Features(), np.zeros(BIAS + 1)
        dense[at] = values
        for texts in batches:
            sums = np.array([dense[features.of(text)].sum() for text in texts], np.float64)
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))))

    return score("text")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labels of four fifths of the ids.

    ``held_out`` marks the remaining fifth, whose labels the model never sees.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    scored = docs.withColumn("score", toxicity_score(train(docs, labels.where(~held_out))))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
