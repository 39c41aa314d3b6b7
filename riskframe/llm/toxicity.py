"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskframe.llm.text import filled, small_batches
from riskframe.session import materialize

#: Labelled documents, at most, that a fit uses: those first in the order of a hash of their doc_id.
SAMPLE_ROWS = 8_000
BITS = 20
WORD = re.compile(r"\w+")
#: Words whose hashes a worker remembers, and documents whose texts it holds at once.
REMEMBERED, ROWS_AT_ONCE = 200_000, 500
#: Insults are inflected: words that share their first letters share a feature.
STEM_LETTERS = 4
#: Offsets of the second word of a pair: neighbours, then skip-grams over one and two words.
GAPS = (1, 2, 3)
#: A feature must occur in this many sampled documents.
LEAST_DOCUMENTS = 3
PASSES = 10
#: Chosen by cross-validation within the labels that are not held out.
ALPHA, BETA, L1, L2 = 0.7, 1.0, 12.0, 0.1
REJECT_FROM = 0.3


class Features:
    """Hashed feature numbers of texts: words, their stems, word pairs and skip-grams."""

    def __init__(self):
        self.hashes: dict[str, int] = {}

    def __call__(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        known = self.hashes
        if len(known) > REMEMBERED:
            known.clear()
        for w in set(words).difference(known):
            known[w] = crc32(w.encode()) | crc32(w[:STEM_LETTERS].encode(), 1) << 32
        both = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        h = both & np.uint64(0xFFFFFFFF)
        found = [h * np.uint64(0x9E3779B97F4A7C15), (both >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)]
        for gap in GAPS:
            found.append((h[:-gap] * np.uint64(0xC2B2AE3D27D4EB4F) + h[gap:] + np.uint64(gap)) * np.uint64(0x9E3779B97F4A7C15))
        return (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int32)


class Ftrl:
    """FTRL-proximal logistic regression: learning rates per coordinate, and weights that L1 keeps at zero."""

    def __init__(self, size: int):
        self.z, self.n = np.zeros(size), np.zeros(size)
        self.bias_z = self.bias_n = 0.0

    def _weight(self, z, n):
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0.0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def weights(self) -> np.ndarray:
        return self._weight(self.z, self.n)

    def bias(self) -> float:
        return -self.bias_z / ((BETA + self.bias_n**0.5) / ALPHA)

    def learn(self, at: np.ndarray, label: float) -> None:
        z, n = self.z[at], self.n[at]
        w = self._weight(z, n)
        bias = self.bias()
        error = _chance(bias + w.sum()) - label
        square = error * error
        self.z[at] = z + error - (np.sqrt(n + square) - np.sqrt(n)) / ALPHA * w
        self.n[at] = n + square
        self.bias_z += error - ((self.bias_n + square) ** 0.5 - self.bias_n**0.5) / ALPHA * bias
        self.bias_n += square


def _chance(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _frequent(sets: list[np.ndarray]) -> list[np.ndarray]:
    """The feature sets without rare features, side by side in one array, which a worker can give back as a whole."""
    seen = np.zeros(1 << BITS, np.int32)
    for s in sets:
        seen[s] += 1
    known = seen >= LEAST_DOCUMENTS
    ends = np.cumsum([np.count_nonzero(known[s]) for s in sets])
    kept = np.empty(ends[-1], np.int32)
    parts = np.split(kept, ends[:-1])
    for part, s in zip(parts, sets, strict=True):
        part[:] = s[known[s]]
    return parts


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Weights (feature, weight) of a model of ``toxic`` in labels (doc_id, toxic); feature -1 is the bias.

    At most ``sample_rows`` labelled documents are used, chosen by a hash of
    doc_id, so the choice is stable.  Their features are computed where the
    documents are; one task then learns from the bounded sample.  Without
    labels the bias alone is returned, standing for a chance near zero.
    """
    chosen = materialize(
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn", "doc_id")
        .limit(sample_rows)
    )
    rows = docs.select("doc_id", filled("text").alias("text")).join(F.broadcast(chosen), "doc_id").select("turn", "toxic", "text")

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features()
        for batch in small_batches(batches, ROWS_AT_ONCE):
            found = [np.unique(features(t)).tobytes() for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["turn"], batch["toxic"], pa.array(found, pa.binary())], ["turn", "toxic", "features"])

    def learned(sample: pa.Table) -> pa.Table:
        order = pc.sort_indices(sample, [("turn", "ascending"), ("features", "ascending")]).to_numpy()
        labels = sample["toxic"].to_numpy()[order]
        sets = _frequent([np.frombuffer(sample["features"][int(i)].as_buffer(), np.int32) for i in order])
        model = Ftrl(1 << BITS)
        for _ in range(PASSES):
            for at, label in zip(sets, labels, strict=True):
                model.learn(at, label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        return pa.table({"feature": np.r_[-1, used], "weight": np.r_[model.bias(), weights[used]]})

    found = (
        rows.mapInArrow(featured, "turn long, toxic double, features binary")
        .withColumn("model", F.lit("toxic"))
        .groupBy("model")
        .applyInArrow(learned, "feature long, weight double")
        .toPandas()
    )
    return found if len(found) else pd.DataFrame({"feature": [-1], "weight": [-5.0]})


def score(docs: DataFrame, model: pd.DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the score, from 0 to 1, of the whole text of every document.

    A text without known features, as the empty one or null, gets the score of
    the bias.  Repeated rows score alike; other columns are ignored.
    """
    known = model[model["feature"] >= 0]
    bias = float(model.loc[model["feature"] < 0, "weight"].sum())
    shared = docs.sparkSession.sparkContext.broadcast((known["feature"].to_numpy(), known["weight"].to_numpy()))
    table = docs.select(*dict.fromkeys([*keep, text]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << BITS)
        weights[shared.value[0]] = shared.value[1]
        active = weights != 0
        features = Features()
        for batch in small_batches(batches, ROWS_AT_ONCE):
            scores = []
            for content in batch[text].to_pylist():
                found = features(content or "")
                scores.append(_chance(bias + weights[np.unique(found[active[found]])].sum()))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], pa.array(scores, pa.float64())], [*keep, "score"])

    return table.mapInArrow(run, StructType([*[table.schema[c] for c in keep], StructField("score", DoubleType())]))


def learnt(docs: DataFrame, labels: DataFrame) -> pd.DataFrame:
    """The model of the labels that are not held out."""
    return fit(docs, labels.select("doc_id", "toxic").where(~held_out()))


def fold(doc_id: str = "doc_id", folds: int = 4):
    """A stable fold number from the text of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def held_out(doc_id: str = "doc_id"):
    """Whether the document's label is kept from fitting."""
    return F.coalesce(fold(doc_id) == 2, F.lit(False))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every document, learnt from the labels that are not held out."""
    scored = score(docs, learnt(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"))
