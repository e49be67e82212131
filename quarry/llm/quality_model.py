"""Text quality by logistic regression on hashed word n-grams, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import WordHashes, mix, tidy

#: Words and runs of symbols are separate parts of a text, since symbols tell of quality wherever they stand.
_PART = re.compile(r"\w+|[^\w\s]+")
_REPEAT = np.uint64(1)


@dataclass(frozen=True)
class Training:
    """``bits``: of the feature table; ``alpha, beta, l1, l2``: of the updates.
    The sample is gone over again and again until ``updates`` examples are learned.

    ``sample`` bounds the labelled rows used: of more, a random share of about
    this number is taken, so that the model is fitted within one task.
    """

    bits: int = 18
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1
    updates: int = 60_000
    sample: int = 20_000


def features(text: str | None, seen: WordHashes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Table places and values of a text's n-grams of one and two parts; the squares of the values sum to 1.

    A part that equals one of the two before it counts as the part "repeat".
    """
    parts = seen.of([x.encode() for x in _PART.findall(text or "")])
    if not len(parts):
        return np.empty(0, np.uint32), np.empty(0, np.float32)
    again = np.zeros(len(parts), bool)
    again[1:] = parts[1:] == parts[:-1]
    again[2:] |= parts[2:] == parts[:-2]
    parts = np.where(again, _REPEAT, parts)
    grams = np.concatenate([mix(parts), mix(parts[:-1] * np.uint64(3) + parts[1:])]) >> np.uint64(64 - bits)
    grams.sort()
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    counts = np.diff(np.r_[starts, len(grams)])
    return grams[starts].astype(np.uint32), np.sqrt(counts / len(grams)).astype(np.float32)


def _probability(margin: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(margin, -35, 35))))


class Model:
    """Weights by FTRL-proximal: each place keeps a gradient sum ``z`` and a sum of squares ``n``. The last place is the constant."""

    def __init__(self, how: Training):
        self.how = how
        self.z = np.zeros((1 << how.bits) + 1)
        self.n = np.zeros((1 << how.bits) + 1)

    def weights(self, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, h = self.z[places], self.how
        return np.where(np.abs(z) > h.l1, (np.sign(z) * h.l1 - z) / ((h.beta + np.sqrt(self.n[places])) / h.alpha + h.l2), 0)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        places, values = np.r_[places, len(self.z) - 1], np.r_[values, 1]
        w = self.weights(places)
        gradient = (_probability(w @ values) - label) * values
        squares = self.n[places] + gradient ** 2
        self.z[places] += gradient - (np.sqrt(squares) - np.sqrt(self.n[places])) / self.how.alpha * w
        self.n[places] = squares


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> np.ndarray:
    """Weights of a model of ``labels`` (``doc_id, label`` 0 or 1; others are ignored) for the texts of ``docs``."""
    labels = labels.where("label IN (0, 1)").select(F.col("doc_id").cast("long"), F.col("label").cast("int"))
    order = F.xxhash64(F.lit(11), "doc_id")
    sample = labels.where(F.pmod(order, F.lit(max(1, labels.count()))) < how.sample)
    rows = docs.select(F.col("doc_id").cast("long"), "text").join(F.broadcast(sample), "doc_id")

    @tidy
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = WordHashes()
        for batch in batches:
            found = [features(x, seen, how.bits) for x in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *(pa.array([x[i].tobytes() for x in found], pa.binary()) for i in (0, 1))],
                                             ["doc_id", "label", "places", "values"])

    @tidy
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(how)
        rows = [(np.frombuffer(p, np.uint32), np.frombuffer(v, np.float32), y)
                for b in batches for y, p, v in zip(*(c.to_pylist() for c in b.columns[1:]))]
        for i in range(how.updates if rows else 0):
            model.learn(*rows[i % len(rows)])
        yield pa.RecordBatch.from_pydict({"weights": [model.weights().astype(np.float32).tobytes()]})

    described = rows.select("doc_id", "text", "label").mapInArrow(describe, "doc_id long, label int, places binary, values binary")
    one = described.repartition(1).sortWithinPartitions(order, "doc_id")
    fitted = one.mapInArrow(fit, "weights binary").first()
    return np.frombuffer(fitted.weights, np.float32) if fitted else Model(how).weights().astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` of every whole text: the probability of label 1. A text without words, or a null, gets that of the constant alone."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)
    bits = (len(weights) - 1).bit_length() - 1

    @tidy
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, w = WordHashes(), sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                ids, texts = batch.slice(at, 2000).columns
                margins = [w[places] @ values + w[-1] for places, values in (features(x, seen, bits) for x in texts.to_pylist())]
                yield pa.RecordBatch.from_arrays([ids, pa.array(map(_probability, margins), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rate, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a fifth of them, by checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, how: Training = Training()) -> DataFrame:
    """Score every text by a model of ``labels`` (``doc_id, quality``), trained without the held-out fifth.

    Returns ``doc_id, held_out, score, predicted`` for each row of ``docs``;
    ``predicted`` is 1 from ``threshold`` on.  Only the text enters a score.  A row
    without an id has no label and counts as held out.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    return (score(docs, train(docs, known, how))
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(True)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))
