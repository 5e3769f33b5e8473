"""Language identification from averaged embeddings of hashed subwords.

A text's subwords are all runs of three and four bytes of its letters, with a
blank for everything else. Each has an embedding, found by its hash; their mean
goes into a linear softmax over the languages. Embeddings and weights are
trained together by stochastic gradient descent on a bounded sample. Part of
the sample sets a temperature, so that scores are probabilities, and the score
from which a prediction is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.samples import labelled_sample
from shelfwise.llm.words import FOLD, NOT_LETTERS, Slice, slices

BITS = 14
DIMENSIONS = 16
SAMPLE_ROWS = 2_000
UNKNOWN = "und"

LETTERS = np.where(NOT_LETTERS, 32, FOLD).astype(np.uint32)
TABLE = 1 << BITS


def subwords(part: Slice) -> tuple[list[np.ndarray], np.ndarray]:
    """At every byte of a slice the buckets of the subwords of three and four bytes
    that begin there, and whether they hold a letter. Spaces follow each text."""
    padded = np.concatenate([LETTERS[part.data], np.full(3, 32, np.uint32)])
    n, stops = len(part.data), part.offsets[1:]
    after = [padded[k:n + k].copy() for k in (1, 2, 3)]
    for k, letters in enumerate(after, 1):
        for back in range(1, k + 1):
            letters[stops[stops >= back] - back] = 32
    three = padded[:n] | after[0] << 8 | after[1] << 16
    four = three | after[2] << 24
    return [(grams * np.uint32(factor)) >> np.uint32(32 - BITS)
            for grams, factor in ((three, 0x9E3779B1), (four, 0x85EBCA77))], three != 0x202020


def subword_shares(part: Slice) -> np.ndarray:
    """For each text of a slice, the share of its subwords in each bucket."""
    out = np.zeros((part.rows, TABLE), np.float32)
    buckets, known = subwords(part)
    for row, (a, b) in enumerate(zip(part.offsets[:-1], part.offsets[1:])):
        if b > a:
            own = known[a:b]
            counts = sum(np.bincount(x[a:b][own], minlength=TABLE) for x in buckets)
            out[row] = counts / max(1, counts.sum())
    return out


@dataclass
class LanguageModel:
    """Trained weights; ``accept`` is the least score of an accepted prediction."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    accept: float = 0.0

    def logits(self, shares: np.ndarray) -> np.ndarray:
        return (shares @ self.embeddings) @ self.weights + self.bias

    def probabilities(self, part: Slice) -> np.ndarray:
        """The odds of each language for the texts of a slice. Their subwords'
        embeddings are summed as they come, so many short texts take no more
        memory than a long one."""
        buckets, known = subwords(part)
        found = np.zeros((len(part.data) + 1, DIMENSIONS))
        np.cumsum((self.embeddings[buckets[0]] + self.embeddings[buckets[1]]) * known[:, None], axis=0, out=found[1:])
        counts = 2 * part.per_text(known)
        hidden = (found[part.offsets[1:]] - found[part.offsets[:-1]]) / np.maximum(counts, 1)[:, None]
        return softmax((hidden @ self.weights + self.bias) / self.temperature)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: pa.Array, langs: list[str], epochs: int = 30, rate: float = 20.0, batch: int = 32,
        max_error: float = 0.01, seed: int = 3) -> LanguageModel:
    """Train on labelled texts; every fifth is kept for calibration."""
    names = sorted(set(langs))
    target = np.searchsorted(names, langs)
    shares = np.concatenate([subword_shares(part) for part in slices(texts)])
    rng = np.random.RandomState(seed)
    model = LanguageModel(names, rng.normal(0, 0.1, (TABLE, DIMENSIONS)).astype(np.float32),
                          np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32))
    held = np.arange(len(target)) % 5 == 4
    rows = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for chosen in np.array_split(rng.permutation(rows), max(1, len(rows) // batch)):
            x = shares[chosen]
            hidden = x @ model.embeddings
            error = softmax(hidden @ model.weights + model.bias)
            error[np.arange(len(chosen)), target[chosen]] -= 1
            error /= len(chosen)
            back = error @ model.weights.T
            model.weights -= step * hidden.T @ error
            model.bias -= 0.05 * step * error.sum(axis=0)
            used = np.flatnonzero(x.any(axis=0))
            model.embeddings[used] -= step * 10 * (x[:, used].T @ back)
    if held.any():
        logits, right = model.logits(shares[held]), target[held]
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(right)), right] + 1e-12).mean()
                for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0, 5.0)}
        model.temperature = min(loss, key=loss.get)
        odds = softmax(logits / model.temperature)
        order = np.argsort(-odds.max(axis=1))
        wrong = np.cumsum(odds.argmax(axis=1)[order] != right[order]) / np.arange(1, len(order) + 1)
        fine = np.flatnonzero(wrong <= max_error)
        model.accept = float(odds.max(axis=1)[order[fine[-1]]]) if len(fine) else 1.0
    return model


def train_language_model(labelled: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Fit on a sample of at most about ``rows`` documents with text and lang, in
    equal numbers for every language that has so many; None if there are none."""
    sample = labelled_sample(labelled.select("doc_id", "text", "lang").filter("lang is not null"), rows, stratum="lang")
    return fit(sample["text"], sample["lang"].to_pylist()) if sample.num_rows else None


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``language``: a struct of lang, score (0 to 1) and accepted.

    A NULL text or one without letters is ``und`` with score 0, as is every
    text without a model. A column ``language`` in ``docs`` is replaced.
    """
    kind = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                         T.StructField("accepted", T.BooleanType())])
    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if model is None:
        return docs.withColumn("language", nothing)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(kind)
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = sent.value
        for batch in texts:
            odds = [own.probabilities(part) for part in slices(batch, 1 << 17)]
            odds = np.concatenate(odds or [np.zeros((0, len(own.languages)))])
            score = odds.max(axis=1).astype(np.float64)
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(own.languages, object)[odds.argmax(axis=1)], pa.string()), pa.array(score),
                 pa.array(score >= own.accept)], [f.name for f in kind])

    return docs.withColumn("language", F.when(F.col("text").rlike(r"\p{L}"), predict("text")).otherwise(nothing))
