"""The language of a text, from the averaged embeddings of its subwords.

Subwords are runs of three and four bytes of the lower-cased text in which words
stand between single spaces. Each has an embedding, found by its hash. Their mean
goes through a linear softmax layer. Both are trained together by stochastic
gradient descent in numpy, on a bounded sample of documents. Part of the sample
is held back to calibrate the scores and the score from which they are trusted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_LANGUAGE = "und"
BUCKETS, DIMENSIONS = 1 << 16, 12
#: Documents per language that training reads on average, and subwords of each.
SAMPLE_DOCS, SAMPLE_SUBWORDS = 2000, 256
#: Known texts that may fall below the score from which predictions are trusted.
REJECTED_SHARE = 0.005
_SLICE = 1 << 20
_OTHER = re.compile(rb"[\x00-\x60\x7b-\x7f]+")


def subwords(text: str) -> Iterator[np.ndarray]:
    """Embedding rows of a text's subwords, about a megabyte of it at a time. ASCII
    characters other than letters only part words."""
    data = b" " + _OTHER.sub(b" ", text.lower().encode()) + b"  "
    for at in range(0, len(data) - 3, _SLICE):
        x = np.frombuffer(data, np.uint8, min(_SLICE + 3, len(data) - at), at).astype(np.uint32)
        three = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16)
        inside = x[1:-2] != 32
        four = (three | x[3:] << np.uint32(24))[inside & (x[2:-1] != 32)]
        rows = [(run * np.uint32(0x9E3779B1)) >> np.uint32(16) for run in (three[inside], four ^ np.uint32(0x5BD1E995))]
        yield np.concatenate([rows[0], rows[1] + np.uint32(BUCKETS)]).astype(np.int32)


def _spread(rows: np.ndarray) -> np.ndarray:
    return rows[np.linspace(0, len(rows) - 1, SAMPLE_SUBWORDS).astype(int)]


def sampled_subwords(text: str) -> np.ndarray:
    """A fixed number of subwords from all over a text that has a letter."""
    return _spread(np.concatenate([_spread(part) for part in subwords(text) if len(part)]))


@dataclass
class LanguageModel:
    """The languages, each subword's part in their scores, and the calibration."""

    languages: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((2 * BUCKETS, 0), np.float32))
    offset: np.ndarray = field(default_factory=lambda: np.zeros(0))
    sharpness: float = 1.0
    trusted: float = 0.0

    def chances(self, logits: np.ndarray) -> np.ndarray:
        x = np.exp(self.sharpness * (logits - logits.max(axis=-1, keepdims=True)))
        return x / x.sum(axis=-1, keepdims=True)

    def predict(self, text: str) -> tuple[str, float]:
        total, n = np.zeros(len(self.languages)), 0
        for rows in subwords(text):
            total += self.weights.take(rows, axis=0).sum(axis=0, dtype=np.float64)
            n += len(rows)
        if not len(total):
            return NO_LANGUAGE, 0.0
        chances = self.chances(total / max(n, 1) + self.offset)
        return self.languages[int(chances.argmax())], float(chances.max())


def train(rows: np.ndarray, languages: np.ndarray, epochs: int = 12, rate: float = 0.5) -> LanguageModel:
    """Fit embeddings and the softmax layer to ``rows`` (subwords of one text each).

    A quarter of the texts is held back for the calibration. One language or none
    leaves nothing to learn: it gets every text, with a score of 1.
    """
    names = sorted(set(languages.tolist()))
    truth = np.searchsorted(names, languages) if len(names) else np.zeros(0, int)
    rng = np.random.default_rng(13)
    order = rng.permutation(len(rows))
    fit, held = order[len(rows) // 4:], order[:len(rows) // 4]
    embedding = rng.normal(0, 0.1, (2 * BUCKETS, DIMENSIONS)).astype(np.float32)
    layer, offset = rng.normal(0, 0.3, (DIMENSIONS, len(names))).astype(np.float32), np.zeros(len(names))
    epochs = max(epochs, min(200, 20_000 // max(1, len(fit)))) if len(names) > 1 else 0  # a small sample needs more passes
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(fit), 16):
            some = fit[at:at + 16]
            mean = embedding[rows[some]].mean(axis=1)
            logits = mean @ layer + offset
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), truth[some]] -= 1
            back = (error @ layer.T).astype(np.float32)
            layer -= (step / len(some) * mean.T @ error).astype(np.float32)
            offset -= step / len(some) * error.sum(axis=0)
            # Each subword moves by its share of the mean, sped up as its text's other subwords move along.
            np.subtract.at(embedding, rows[some].ravel(), np.repeat(step / 16 * back, rows.shape[1], axis=0))
        fit = rng.permutation(fit)
    model = LanguageModel(names, embedding @ layer, offset)
    if epochs and len(held):
        logits = model.weights[rows[held]].mean(axis=1) + offset

        def loss(sharpness: float) -> float:
            model.sharpness = sharpness
            return -np.log(np.maximum(model.chances(logits)[np.arange(len(held)), truth[held]], 1e-12)).mean()

        model.sharpness = min(2.0 ** np.arange(-3, 4), key=loss)
        right = logits.argmax(axis=1) == truth[held]
        model.trusted = float(np.quantile(model.chances(logits).max(axis=1)[right], REJECTED_SHARE)) if right.any() else 1.0
    return model


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", train_rows: Column | None = None, per_language: int = SAMPLE_DOCS,
) -> LanguageModel:
    """Train on about ``per_language`` documents of each language, drawn at random
    where ``train_rows`` holds. Rows without a language or a letter are left out.
    Texts stay in their tasks; the driver gets a kilobyte of each."""
    known = docs.where(train_rows if train_rows is not None else F.lit(True)) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null")
    sizes = known.groupBy("lang").count().collect()  # one row per language
    if not sizes:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    drawn = known.where(F.rand(17) < share[F.col("lang")]).where(has_letter(F.col("text")))

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pd.DataFrame({"lang": pdf["lang"], "rows": [sampled_subwords(t).tobytes() for t in pdf["text"]]})

    found = drawn.mapInPandas(sample, "lang string, rows binary").toPandas().sort_values(["lang", "rows"])
    rows = np.stack([np.frombuffer(r, np.int32) for r in found["rows"]]) if len(found) else np.empty((0, SAMPLE_SUBWORDS), np.int32)
    return train(rows, found["lang"].to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``trusted`` to every row.

    ``trusted`` is false where the score is lower than nearly all texts of known
    languages have, so that another language, or none, is likely. A text that is
    null or has no letter is ``und`` with score 0 and is not trusted. Whole texts
    are read. Columns of these names are replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [shared.value.predict(t) if t is not None else (NO_LANGUAGE, 0.0) for t in texts]
            yield pd.DataFrame(found, columns=["lang", "score"])

    text = F.when(has_letter(F.col(text_col)), F.col(text_col))
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "trusted")]
    return docs.withColumn("_found", F.pandas_udf(predict, "lang string, score double")(text)).select(
        *own, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
        ((F.col("_found.lang") != NO_LANGUAGE) & (F.col("_found.score") >= model.trusted)).alias("trusted"))
