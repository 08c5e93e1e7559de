"""Language identification with a blended n-gram presence kernel.

Two texts are alike as far as they hold the same byte n-grams, however often:
the kernel is the mean, over n, of the cosine between their n-gram presence
vectors.  A bounded training sample is projected on landmark texts (Nystrom),
and kernel ridge regression separates each language from the rest.

The kernel is linear in the presence vectors, so the landmarks and regression
weights fold into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.sample import fold, per_class_sample
from revlens.llm.words import BLOCK_BYTES, SPACE, mix, text_bytes
from revlens.sources.tables import read_table

ORDERS = (2, 3, 4)
BUCKETS = 1 << 13
SAMPLE_PER_LANGUAGE = 500
LANDMARKS = 192
RIDGE = 1e-2
UNKNOWN = "und"

_SYMBOLS = np.arange(256, dtype=np.uint64)
_SYMBOLS[65:91] += np.uint64(32)
_SYMBOLS[SPACE] = 32
_SYMBOLS[48:58] = 48  # all digits alike


def presence(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Normalised n-gram presence of each text: one block of ``BUCKETS`` columns per n, so that a dot product is the kernel."""
    n = len(bounds) - 1
    out = np.zeros((len(ORDERS), n, BUCKETS), np.float32)
    symbols = _SYMBOLS[data]
    text = np.repeat(np.arange(n), np.diff(bounds))
    for k, order in enumerate(ORDERS):
        if len(data) < order:
            continue
        grams = np.zeros(len(data) - order + 1, np.uint64)
        for i in range(order):
            grams = grams * np.uint64(257) + symbols[i:len(data) - order + 1 + i]
        inside = text[:len(grams)] == text[order - 1:]
        out[k][text[:len(grams)][inside], (mix(grams) & np.uint64(BUCKETS - 1)).astype(np.int64)[inside]] = 1
    out /= np.sqrt(np.maximum(out.sum(axis=2, keepdims=True), 1) * len(ORDERS))
    return np.concatenate(list(out), axis=1)


def _batches(column: pa.Array) -> Iterator[np.ndarray]:
    data, bounds = text_bytes(column)
    row, n = 0, len(bounds) - 1
    while row < n:
        to = max(row + 1, min(row + 64, int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1))
        yield presence(data[bounds[row]:bounds[to]], bounds[row:to + 1] - bounds[row])
        row = to


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram columns x languages

    def score(self, column: pa.Array) -> np.ndarray:
        """Regression output of each text and language, near 1 for its language and -1 for others."""
        return np.concatenate([p @ self.weights for p in _batches(column)] or [np.zeros((0, len(self.languages)), np.float32)])


def fit(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit on labelled texts held in memory."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((len(ORDERS) * BUCKETS, 0), np.float32))
    labels = np.array([names.index(x) for x in languages])
    # Landmarks: every k-th text of each language in turn, in the order given.
    turn = np.zeros(len(labels), np.int64)
    for c in range(len(names)):
        turn[labels == c] = np.arange((labels == c).sum())
    chosen = np.argsort(turn, kind="stable")[:LANDMARKS]
    column = pa.array(texts, pa.string())
    landmarks = np.concatenate(list(_batches(column.take(pa.array(chosen)))))
    kernel = np.concatenate([p @ landmarks.T for p in _batches(column)]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[chosen])
    keep = values > 1e-6 * max(values.max(), 1e-12)
    project = vectors[:, keep] / np.sqrt(values[keep])
    z = np.hstack([kernel @ project, np.ones((len(labels), 1))])
    share = np.bincount(labels, minlength=len(names))[labels]  # every language weighs the same
    wanted = np.where(labels[:, None] == np.arange(len(names)), 1.0, -1.0)
    left = z.T @ (z / share[:, None])
    right = z.T @ (wanted / share[:, None])
    solved = np.linalg.solve(left + RIDGE * np.trace(left) / len(left) * np.eye(len(left)), right)
    # The constant is spread over the presence vectors, whose squared length is 1 for any text of four bytes or more.
    weights = landmarks.T.astype(np.float64) @ (project @ solved[:-1])
    return LanguageModel(names, weights.astype(np.float32))


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``per_language`` texts of each ``lang`` of ``docs``; rows without text or language are left out."""
    rows = per_class_sample(docs.where("lang IS NOT NULL AND text IS NOT NULL"), "lang", "doc_id", per_language)
    sample = sorted(rows.select("text", "lang").collect())
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def predict(docs: DataFrame, model: LanguageModel, keep: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the columns of ``keep``, the likeliest language and its score from 0 to 1.

    Texts that are null or hold no letter get ``und`` and score 0, as does
    every text when the model knows no language.
    """
    keep = keep or {}
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["doc_id", *keep]

    def languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            known = batch["letters"].to_numpy(zero_copy_only=False) & bool(m.languages)
            scores = m.score(batch["text"]) if m.languages else np.full((len(batch), 1), -1.0)
            best = scores.argmax(axis=1)
            labels = np.array([*m.languages, UNKNOWN], dtype=object)[np.where(known, best, -1)]
            top = np.clip((scores[np.arange(len(best)), best] + 1) / 2, 0, 1)
            yield pa.record_batch([*(batch[n] for n in names), pa.array(labels, pa.string()), pa.array(np.where(known, top, 0.0), pa.float64())],
                                  names=[*names, "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    rows = docs.select("doc_id", *[c.alias(n) for n, c in keep.items()], "text", letters)
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name in names)
    return rows.mapInArrow(languages, f"{kept}, lang_pred string, score double")


def identify_languages(spark, root: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them and marked where a document was held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    return predict(docs, train(docs.where(~held_out)), {"held_out": held_out})
