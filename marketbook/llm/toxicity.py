"""Toxicity scores from a sparse logistic regression over hashed word features.

A text's features are its words, pairs of neighbours and pairs with one word between,
hashed to ``2**bits`` places.  FTRL-proximal learning gives every feature its own
learning rate, and its L1 term leaves most weights at zero, so the model is small
enough to send to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbook.llm.tokens import plain_words, texts_of


@dataclass(frozen=True)
class Model:
    """Weights that are not zero, by feature; the feature ``2**bits`` is the constant."""

    bits: int
    features: np.ndarray
    weights: np.ndarray


def hashed_features(text: bytes | None, bits: int) -> np.ndarray:
    """Places of all words, neighbour pairs and skip pairs of a text, repeats included."""
    words = np.fromiter(map(zlib.crc32, plain_words(text)), np.uint64)
    mixed = np.concatenate(
        [
            words * np.uint64(0x9E3779B97F4A7C15),
            (words[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (words[1:] * np.uint64(0x165667B19E3779F9)),
            (words[:-2] * np.uint64(0x27D4EB2F165667C5)) ^ (words[2:] * np.uint64(0x85EBCA77C2B2AE63)),
        ]
    )
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(64 - bits)).astype(np.int64)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


class _Learner:
    """FTRL-proximal state: per feature a gradient sum ``z`` and squared sum ``n``."""

    def __init__(self, bits: int, alpha: float, beta: float, l1: float, l2: float):
        self.bits, self.alpha, self.beta, self.l1, self.l2 = bits, alpha, beta, l1, l2
        self.z, self.n = np.zeros((1 << bits) + 1), np.zeros((1 << bits) + 1)

    def weights(self, at) -> np.ndarray:
        z = self.z[at]
        rate = (self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / rate)

    def learn(self, text: bytes | None, label: float) -> None:
        at = np.append(np.unique(hashed_features(text, self.bits)), 1 << self.bits)
        w = self.weights(at)
        slope = _probability(w.sum()) - label
        grown = self.n[at] + slope * slope
        self.z[at] += slope - (np.sqrt(grown) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] = grown


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    epochs: int = 2,
    bits: int = 20,
    alpha: float = 5.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.0,
) -> Model:
    """Fit a model to ``labelled`` rows, read one after another by a single task.

    Meant for a bounded sample (see ``sample_labels``); memory does not grow with
    it.  Rows are read in an order fixed by their id, once per epoch, so a repeated
    run gives the same model.  Rows without a label are left out.
    """
    rows = (
        labelled.where(F.col(label_col).isNotNull())
        .select(
            F.col(text_col).cast("binary").alias("text"),
            F.col(label_col).cast("double").alias("label"),
            F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"),
            F.col(id_col).alias("id"),
        )
        .withColumn("turn", F.xxhash64("id", "epoch"))
        .repartition(1)
        .sortWithinPartitions("epoch", "turn", "id", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = _Learner(bits, alpha, beta, l1, l2)
        for batch in batches:
            for text, label in zip(texts_of(batch.column(0)), batch.column(1).to_pylist()):
                learner.learn(text, label)
        weights = learner.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])

    found = rows.mapInArrow(run, "feature long, weight double").toPandas()  # at most 2**bits + 1 rows
    return Model(bits, found["feature"].to_numpy(np.int64), found["weight"].to_numpy(np.float64))


def sample_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", max_rows: int = 20000
) -> DataFrame:
    """At most ``max_rows`` labelled documents, chosen by a hash of their id.

    Only ids and labels are ranked; the chosen ones are few enough to be broadcast,
    so the documents are read once and not shuffled.  Of several labels for one id
    the largest counts.
    """
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.max(label_col).alias("_label"))
        .orderBy(F.xxhash64(id_col), id_col)
        .limit(max_rows)
    )
    return docs.drop(label_col).join(F.broadcast(chosen), id_col).withColumnRenamed("_label", label_col)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score``, the probability that the text is toxic, for every row.

    Only the text counts.  Each feature counts once, however often it occurs; a null
    or empty text gets the score of the constant alone.
    """
    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)  # sparse weights, at most 2**bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        weights = np.zeros((1 << m.bits) + 1)
        weights[m.features] = m.weights

        def one(text: bytes | None) -> float:
            at = hashed_features(text, m.bits)
            return _probability(weights[-1] + weights[np.unique(at[weights[at] != 0])].sum())

        for batch in batches:
            scores = pa.array((one(t) for t in texts_of(batch.column(1))), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], names=["id", "score"])

    kind = picked.schema["id"].dataType.simpleString()
    return picked.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
