"""Document quality by a vote of the nearest labelled documents.

Each text becomes a vector of term shares: three-character patterns of character
classes (letter, capital, digit, space, line end, sentence mark, other mark), hashed
three-byte strings, and how often a word repeats the one before it. A singular value decomposition
of a labelled sample turns these into a few latent dimensions. The labelled latent
vectors are broadcast; every document is compared with all of them in blocks of
cosine products, and its nearest neighbours vote with their similarity as weight.

The whole text counts. A null or blank text has no terms: it scores the share of good
labels in the sample. Without any labels every score is 0.5. Equal texts score alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import per_class

#: Labelled documents of each label that the model is fitted on, about.
SAMPLE_PER_LABEL = 1500
LATENT_DIMENSIONS = 48
NEIGHBOURS = 15
GOOD = 0.7

_SHAPES = 8**3
_GRAMS = 512
_BLOCK = 256


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 6, np.uint8)  # other marks
    kinds[128:] = 1  # bytes of letters beyond ASCII
    for chars, kind in (
        (b"abcdefghijklmnopqrstuvwxyz", 1),
        (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2),
        (b"0123456789", 3),
        (b" \t", 0),
        (b"\r\n", 4),
        (b".,;:?'\"-()", 5),
    ):
        kinds[list(chars)] = kind
    return kinds


_CLASSES = _character_classes()


def term_shares(text: str | None) -> np.ndarray:
    """One row of the term matrix: square roots of term shares, so squares sum to 1 a block."""
    row = np.zeros(_SHAPES + _GRAMS + 1, np.float32)
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return row
    padded = np.frombuffer(b" " + raw + b" ", np.uint8)
    kinds = _CLASSES[padded].astype(np.uint16)
    shapes = np.bincount(kinds[:-2] * 64 + kinds[1:-1] * 8 + kinds[2:], minlength=_SHAPES)
    row[:_SHAPES] = np.sqrt(shapes / shapes.sum())
    codes = padded.astype(np.uint32)
    grams = (codes[:-2] * 40503 + codes[1:-1] * 2731 + codes[2:] * 197) % _GRAMS
    hashed = np.bincount(grams, minlength=_GRAMS)
    row[_SHAPES:-1] = 0.5 * np.sqrt(hashed / hashed.sum())
    row[-1] = np.sqrt(sum(map(eq, words, words[1:])) / len(words))
    return row


@dataclass
class NeighbourModel:
    """Latent vectors of the labelled sample and what maps a text to them."""

    centre: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    prior: float

    def latent(self, terms: np.ndarray) -> np.ndarray:
        z = (terms - self.centre) @ self.axes
        return z / np.maximum(np.linalg.norm(z, axis=1, keepdims=True), 1e-9)

    def score(self, terms: np.ndarray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(terms), 0.5)
        near = self.latent(terms) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        vote = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) * self.weights[best]
        score = (vote * self.labels[best]).sum(axis=1) / vote.sum(axis=1)
        return np.where(terms.any(axis=1), np.clip(score, 0, 1), self.prior)


def fit(terms: np.ndarray, labels: np.ndarray, prior: float = 0.5) -> NeighbourModel:
    """Decompose the sample's term matrix. Both labels weigh alike, however many each has."""
    if not len(labels):
        return NeighbourModel(np.zeros(0), np.zeros((0, 0)), np.zeros((0, 0)), labels, labels, prior)
    centre = terms.mean(axis=0)
    values, axes = np.linalg.eigh((terms - centre).T @ (terms - centre))
    axes = axes[:, np.argsort(-values)[:LATENT_DIMENSIONS]].astype(np.float32)
    share = labels.mean()
    weights = np.where(labels == 1, 1 / max(share, 1e-9), 1 / max(1 - share, 1e-9)).astype(np.float32)
    model = NeighbourModel(centre, axes, np.zeros((0, 0)), labels.astype(np.float32), weights, prior)
    model.vectors = model.latent(terms).astype(np.float32)
    return model


def train(docs: DataFrame, labels: DataFrame) -> NeighbourModel:
    """Fit on a bounded sample of ``labels`` (doc_id, quality) that ``docs`` has texts for."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    chosen = per_class(known, "quality", F.col("doc_id"), SAMPLE_PER_LABEL)
    good = known.agg(F.avg("quality")).first()[0]

    @F.pandas_udf("binary")
    def terms_of(text: pd.Series) -> pd.Series:
        return text.map(lambda t: term_shares(t).tobytes(), na_action=None)

    # The sample is bounded by SAMPLE_PER_LABEL, so its ids can go to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    got = rows.select("quality", terms_of("text").alias("terms")).toArrow().to_pylist()
    width = _SHAPES + _GRAMS + 1
    matrix = np.frombuffer(b"".join(r["terms"] for r in got), np.float32).reshape(-1, width)
    return fit(matrix, np.array([r["quality"] for r in got], np.float32), 0.5 if good is None else float(good))


def quality_score(model: NeighbourModel, spark, text: Column) -> Column:
    """A column with the score of each text, 0 to 1; higher means more likely good."""
    shared = spark.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = NeighbourModel(**shared.value)
        for texts in batches:
            out = np.empty(len(texts))
            for at in range(0, len(texts), _BLOCK):
                block = np.stack([term_shares(t) for t in texts.iloc[at : at + _BLOCK]])
                out[at : at + _BLOCK] = fitted.score(block)
            yield pd.Series(out)

    return score(text)
