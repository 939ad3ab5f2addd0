"""Language identification with a string kernel.

Two texts are alike by the number of character n-grams, one to four bytes long, that
occur in both (a blended spectrum of presences), divided by the root of both counts.
A Nyström map built from landmark texts turns that kernel into a few hundred features,
on which one ridge regression per language is fitted, one language against the rest.

Because the kernel is an inner product of presence vectors, landmarks and regression
weights multiply out to one matrix of n-grams by languages; documents are scored in
batches by one product with it. The whole text counts. A text that is null or holds no
letter is ``und`` with score 0. Equal texts get equal answers; ties go to the language
that sorts first. Without any labelled text every document is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.sampling import per_class

#: Labelled texts of each language that the regressions are fitted on, about.
SAMPLE_PER_LANGUAGE = 600
LANDMARKS = 300
RIDGE = 0.01
UNKNOWN = "und"

_BITS = 13
_LONGEST = 4
_BLOCK = 256


def presences(text: str | None) -> np.ndarray:
    """Which hashed n-grams occur in the text, as 0 and 1."""
    seen = np.zeros(1 << _BITS, bool)
    raw = np.frombuffer(f" {text or ''} ".lower().encode("utf-8", "replace"), np.uint8)
    value = np.zeros(len(raw), np.uint32)
    for n in range(1, min(_LONGEST, len(raw)) + 1):
        value = (value[: len(raw) - n + 1] * np.uint32(257)) + raw[n - 1 :] + np.uint32(n)
        seen[(value * np.uint32(2654435761)) >> np.uint32(32 - _BITS)] = True
    return seen


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float32)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


@dataclass
class KernelModel:
    """Languages in order, and the weight of each n-gram for each language."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        margins = _unit(rows) @ self.weights
        best = margins.argmax(axis=1)
        top = margins[np.arange(len(best)), best]
        return np.array(self.languages, object)[best], np.clip((top + 1) / 2, 0, 1)


def fit(rows: np.ndarray, languages: list[str]) -> KernelModel:
    """Kernel ridge regression of +1 and -1 targets on the Nyström features of ``rows``."""
    names = sorted(set(languages))
    x = _unit(rows)
    landmarks = x[np.random.default_rng(7).permutation(len(x))[:LANDMARKS]]
    values, axes = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = axes[:, kept] / np.sqrt(values[kept])
    z = (x @ landmarks.T) @ whiten
    targets = np.where(np.array(languages)[:, None] == np.array(names)[None, :], 1.0, -1.0)
    balance = 1 / (targets > 0).sum(axis=0)[[names.index(v) for v in languages]]
    weighted = z * balance[:, None]
    solved = np.linalg.solve(z.T @ weighted + RIDGE * np.eye(z.shape[1]), weighted.T @ targets)
    return KernelModel(names, (landmarks.T @ (whiten @ solved)).astype(np.float32))


def train(docs: DataFrame) -> KernelModel | None:
    """Fit on a bounded sample of each language among ``docs`` (doc_id, text, lang)."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    @F.pandas_udf("binary")
    def packed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: np.packbits(presences(t)).tobytes())

    chosen = per_class(known.select("doc_id", "text", "lang"), "lang", F.col("doc_id"), SAMPLE_PER_LANGUAGE)
    got = chosen.select("doc_id", "lang", packed("text").alias("grams")).toArrow().to_pylist()
    if not got:
        return None
    got.sort(key=lambda r: (r["lang"], r["grams"]))
    bits = np.frombuffer(b"".join(r["grams"] for r in got), np.uint8).reshape(len(got), -1)
    return fit(np.unpackbits(bits, axis=1), [r["lang"] for r in got])


def with_language(docs: DataFrame, model: KernelModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to rows that have a ``text``."""
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = KernelModel(**shared.value)
        for texts in batches:
            parts = []
            for at in range(0, len(texts), _BLOCK):
                block = np.stack([presences(t) for t in texts.iloc[at : at + _BLOCK]])
                parts.append(pd.DataFrame(dict(zip(("lang", "score"), fitted.predict(block)))))
            yield pd.concat(parts, ignore_index=True)

    found = docs.withColumn("_found", predict("text"))
    written = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(written, F.col("_found.lang")).otherwise(UNKNOWN),
        "score": F.when(written, F.col("_found.score")).otherwise(0.0),
    }).drop("_found")
