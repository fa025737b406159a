"""Toxicity scores from logistic regression trained with FTRL-proximal.

Features are hashed words, word pairs and pairs with one word between them, each
counted once per text. The first four and six letters of a word stand beside it,
so that a stem seen in training is known with endings that were not. FTRL-proximal gives every coordinate its own learning
rate, and its L1 term leaves all but the telling features at exactly zero, so
the trained weights are a short list that every task can hold.

Features are computed in parallel; one task then learns from a bounded sample
of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import read_table

BITS = 20
_ASCII_WORDS = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def text_features(text: str | None) -> np.ndarray:
    """Distinct hashed features of a text; feature 0 is the bias and always there."""
    words = (text or "").encode().translate(_ASCII_WORDS).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = h[:-1] * np.uint64(0x9E3779B1) + h[1:]
    skips = h[:-2] * np.uint64(0x85EBCA6B) + h[2:] * np.uint64(3)
    stems = np.fromiter([crc32(w[:k], k) for w in set(words) for k in (4, 6) if len(w) > k], np.uint64)
    mixed = np.concatenate([h, pairs, skips, stems]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - BITS)
    return np.unique(np.r_[np.uint64(0), mixed]).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    """The features with a weight, and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << BITS)
        out[self.features] = self.weights
        return out


def ftrl(rows: list[tuple[np.ndarray, int]], epochs: int = 5, alpha: float = 0.5, beta: float = 1.0,
         l1: float = 6.0, l2: float = 1.0, weight: float = 5.0) -> ToxicityModel:
    """Fit weights to ``(features, label)`` rows, in the given order, ``epochs`` times; toxic rows count ``weight`` times."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at) -> np.ndarray:
        w = -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2)
        return np.where(np.abs(z[at]) > l1, w, 0.0)

    for _ in range(epochs):
        for at, label in rows:
            w = weights(at)
            g = (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label) * (weight if label else 1.0)
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(slice(None))
    used = np.flatnonzero(w)
    return ToxicityModel(used.astype(np.int32), w[used])


def fit_toxicity(labelled: DataFrame, sample: int = 15_000) -> ToxicityModel:
    """Train on ``labelled`` rows ``(doc_id, text, toxic)``.

    At most about ``sample`` rows are used, chosen by a hash of ``doc_id``. Rows
    without a label are ignored; without any labelled row every score is 0.5.
    """
    labelled = labelled.where("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, sample / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "toxic": frame["toxic"], "at": [text_features(t) for t in frame["text"]]})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat([pd.DataFrame({"doc_id": [], "toxic": [], "at": []}), *batches])
        frame = frame.iloc[np.argsort([crc32(str(d).encode()) for d in frame["doc_id"]], kind="stable")]
        model = ftrl(list(zip(frame["at"], frame["toxic"], strict=True)))
        yield pd.DataFrame({"feature": model.features, "weight": model.weights})

    learned = (chosen.mapInPandas(features, "doc_id bigint, toxic int, at array<int>").repartition(1)
               .mapInPandas(train, "feature int, weight double").toPandas())
    return ToxicityModel(learned["feature"].to_numpy("int32"), learned["weight"].to_numpy("float64"))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability between 0 and 1 that a text is toxic; empty and null texts get the bias alone."""
    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()
        for texts in batches:
            odds = np.array([weights[text_features(t)].sum() for t in texts], dtype=float)
            yield pd.Series(1 / (1 + np.exp(-odds)))

    return scores(text)


def training_fold(doc_id: Column) -> Column:
    """Two thirds of the documents, by a checksum of their id; the others are held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 != 1


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, all columns unchanged."""
    known = labels.select(F.col("doc_id"), F.col("toxic")).where(training_fold(F.col("doc_id")))
    model = fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))
    return docs.where(toxicity(F.col("text"), model) < threshold)


def document_toxicity(spark: SparkSession, base_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and verdict of every document, learned from the labels of the training fold."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    known = labels.select("doc_id", "toxic").where(training_fold(F.col("doc_id")))
    model = fit_toxicity(docs.select("doc_id", "text").join(known, "doc_id"))
    return (docs.select("doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
