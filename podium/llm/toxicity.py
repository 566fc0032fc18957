"""Toxicity scores from a small convolutional text classifier.

Words are embedded by hashing, filters of several widths slide over the text,
and each filter keeps its largest answer anywhere in it, so one insult in a long
document counts as much as in a short one. A first network is trained in numpy on
some labelled documents. If there are more, Spark tasks carry its training on over
all of them, each over its own part, and the mean of what they learned is the
network. Languages differ in how strongly they answer, so each gets its own
threshold; a text's language is judged from its words, never from a column.
"""

from __future__ import annotations

import copy
import string
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.text import word_hashes

BUCKETS = 1 << 17
DIMENSIONS, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: Labelled documents of each class that the first network is trained on at most.
FIRST_PER_CLASS = 3000
#: Embedding rows, or word counts of a language, that are summed over tasks together.
BLOCK = 1024
_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def word_buckets(text: str | None) -> np.ndarray:
    """Three embedding rows per word: two of the word, so that few words share
    both, and one of its first five bytes, for words not seen in training. Two
    padding rows (number 0) follow; a text without words is one padding word."""
    word, start = (word_hashes(text, prefix=5, skip=_PUNCTUATION) * _SPREAD).T
    rows = np.stack([word >> np.uint64(47), (word >> np.uint64(30)) % np.uint64(BUCKETS), start >> np.uint64(47)], axis=1)
    rows = rows.astype(np.int32) + np.arange(3, dtype=np.int32) * BUCKETS + 1
    return np.concatenate([rows, np.zeros((2 if len(rows) else 3, 3), np.int32)])


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class ToxicityModel:
    """Weights of the network, the language profiles and their thresholds."""

    embedding: np.ndarray
    filters: list[np.ndarray]  # per width: width x DIMENSIONS x FILTERS
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    profiles: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS + 1, 1), np.float32))  # by a word's first embedding row
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> ToxicityModel:
        embedding = rng.normal(0, 0.1, (3 * BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        embedding[0] = 0
        filters = [rng.normal(0, 0.5, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        n = FILTERS * len(WIDTHS)
        return cls(embedding, filters, np.zeros(n, np.float32), np.full(n, 0.5, np.float32), -1.0)

    def answers(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word vectors, and every filter's answer at every start position."""
        words = sum(self.embedding.take(rows[:, i], axis=0) for i in range(3))
        parts = iter(np.split(words @ np.concatenate([w for f in self.filters for w in f], axis=1), sum(WIDTHS), axis=1))
        n = len(rows) - 2
        maps = [sum(next(parts)[o:o + n] for o in range(width)) for width in WIDTHS]
        return words, np.concatenate(maps, axis=1) + self.bias

    def logit(self, rows: np.ndarray) -> float:
        best = np.full(len(self.bias), -np.inf, np.float32)
        for at in range(0, len(rows) - 2, 16_384):
            best = np.maximum(best, self.answers(rows[at:at + 16_386])[1].max(axis=0))
        return float(np.maximum(best, 0) @ self.output + self.offset)

    def language(self, rows: np.ndarray) -> int:
        return int(self.profiles[rows[:-2, 0]].sum(axis=0).argmax())

    def learn_languages(self, counts: np.ndarray) -> None:
        """Set the profiles from how often each word occurs (rows) in each language."""
        self.profiles = np.log(counts[:BUCKETS + 1] / counts.sum(axis=0)).astype(np.float32)

    def score(self, text: str | None) -> float:
        """Chance of toxicity; 0.5 is the threshold of the text's language."""
        rows = word_buckets(text)
        return float(_sigmoid(self.logit(rows) - self.thresholds[self.language(rows)]))


def train(texts: list[np.ndarray], toxic: np.ndarray, languages: np.ndarray, epochs: int = 8, squares: dict | None = None) -> ToxicityModel:
    """Fit the network to ``texts`` (word buckets) with labels ``toxic``.

    A quarter of the texts are held back to set the thresholds. ``languages``
    serve only to learn what each language's words look like. With one class or
    no text at all the network stays as it began and scores below 0.5. ``squares``
    takes the state of the training, with which it can be carried on.
    """
    squares = {} if squares is None else squares
    rng = np.random.default_rng(11)
    model = ToxicityModel.fresh(rng)
    order = rng.permutation(len(texts))
    fit, held = order[len(texts) // 4:], order[:len(texts) // 4]
    if len(np.unique(toxic[fit])) == 2:
        weight = np.where(toxic == 1, 0.5 / max(toxic[fit].mean(), 1e-6), 0.5 / max(1 - toxic[fit].mean(), 1e-6))
        epochs = max(epochs, min(60, 30_000 // len(fit)))  # a small sample needs more passes
        for _ in range(epochs):
            for at in range(0, len(fit), 32):
                _step(model, [texts[i] for i in fit[at:at + 32]], toxic[fit[at:at + 32]], weight[fit[at:at + 32]], squares)
                fit = fit if at + 32 < len(fit) else rng.permutation(fit)
    names = [x for x in pd.unique(pd.Series(languages, dtype=object)) if x is not None and x == x]
    if len(names) > 1:
        counts = np.full((3 * BUCKETS + 1, len(names)), 0.1, np.float32)
        for rows, name in zip(texts, languages, strict=True):
            if name in names:
                np.add.at(counts[:, names.index(name)], rows[:-2, 0], 1)
        model.learn_languages(counts)
    logits = np.array([model.logit(texts[i]) for i in held])
    spoken = np.array([model.language(texts[i]) for i in held], int)
    common = _threshold(logits, toxic[held], 0.0)
    model.thresholds = np.array([
        _threshold(logits[spoken == k], toxic[held][spoken == k], common) for k in range(model.profiles.shape[1])
    ])
    return model


def _threshold(logits: np.ndarray, toxic: np.ndarray, otherwise: float, texts: np.ndarray | int = 1) -> float:
    """The middle of the widest gap among the cuts with fewest errors. Each logit
    stands for as many ``texts``."""
    if len(np.unique(toxic)) < 2:
        return otherwise
    order = np.argsort(logits)
    x, y, n = logits[order], toxic[order], np.broadcast_to(texts, len(order))[order]
    errors = np.cumsum(n * y)[:-1] + (n * (1 - y))[::-1].cumsum()[::-1][1:]
    gaps = np.where(errors == errors.min(), np.diff(x), -1)
    at = int(gaps.argmax())
    return float((x[at] + x[at + 1]) / 2)


def _step(model: ToxicityModel, texts: list, toxic: np.ndarray, weight: np.ndarray, squares: dict) -> None:
    """One Adagrad step; only each filter's best position passes a gradient on."""
    rows = np.concatenate(texts)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    words, answers = model.answers(rows)
    best = np.stack([s + answers[s:s + n - 2].argmax(axis=0) for s, n in zip(starts, sizes, strict=True)])
    pooled = np.take_along_axis(answers, best, axis=0)
    active = np.maximum(pooled, 0)
    error = ((_sigmoid(active @ model.output + model.offset) - toxic) * weight / len(texts)).astype(np.float32)
    back = error[:, None] * model.output * (pooled > 0)

    def update(name, values, gradient, at=slice(None)):
        seen = squares.setdefault(name, np.full(values.shape, 1e-6, np.float32))
        seen[at] += gradient**2
        values[at] -= 0.1 * gradient / np.sqrt(seen[at])

    touched, gradients = [], []
    for k, f in enumerate(model.filters):
        own, down = best[:, k * FILTERS:(k + 1) * FILTERS], back[:, k * FILTERS:(k + 1) * FILTERS]
        change = np.stack([np.einsum("nf,nfd->df", down, words[own + o]) for o in range(len(f))])
        for o in range(len(f)):
            touched.append(rows[own + o].reshape(-1, 3))
            gradients.append((down[:, :, None] * f[o].T[None]).reshape(-1, DIMENSIONS))
        update(k, f, change)
    update("bias", model.bias, back.sum(axis=0))
    update("output", model.output, error @ active)
    model.offset -= 0.3 * float(error.sum())
    touched, gradients = np.concatenate(touched), np.concatenate(gradients)
    ids, place = np.unique(touched, return_inverse=True)
    total = np.zeros((len(ids), DIMENSIONS), np.float32)
    np.add.at(total, place.reshape(-1), np.repeat(gradients, 3, axis=0))
    total[ids == 0] = 0
    update("embedding", model.embedding, total, ids)


def _small_weights(model: ToxicityModel) -> np.ndarray:
    """All weights but the embedding, in one row."""
    return np.concatenate([*[f.ravel() for f in model.filters], model.bias, model.output, [model.offset]]).astype(np.float32)


def _add_changes(model: ToxicityModel, small: np.ndarray) -> None:
    """Add changes in the order of ``_small_weights``."""
    ends = np.cumsum([f.size for f in model.filters] + [len(model.bias), len(model.output)])
    *filters, bias, output, offset = np.split(small, ends)
    model.filters = [f + x.reshape(f.shape) for f, x in zip(model.filters, filters, strict=True)]
    model.bias, model.output, model.offset = model.bias + bias, model.output + output, model.offset + float(offset[0])


def _add_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.float32).astype(np.float64) for x in blocks["amounts"])
    return blocks.head(1).assign(amounts=[total.astype(np.float32).tobytes()])


def carry_on(model: ToxicityModel, squares: dict, labelled: DataFrame) -> ToxicityModel:
    """Train further on every row of ``labelled`` (text, toxic, lang, held).

    Each task trains a copy of the network on its rows that are not ``held``. A
    weight moves by the mean of its changes over the tasks that changed it, by
    their numbers of texts. The words of each language are counted over all rows.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.select("toxic", "held").where("not held").groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return model
    weights = np.array([0.5 * sum(sizes.values()) / sizes[k] for k in (0, 1)])
    shared = labelled.sparkSession.sparkContext.broadcast((model, squares))

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = shared.value[0]
        own, state = copy.deepcopy(shared.value)
        words: dict = defaultdict(lambda: np.zeros(BUCKETS + 1, np.float32))
        n = 0
        for pdf in batches:
            pdf = pdf.sample(frac=1, random_state=11)
            for at in range(0, len(pdf), 32):
                some = pdf.iloc[at:at + 32]
                texts = [word_buckets(t) for t in some["text"]]
                for rows, name in zip(texts, some["lang"], strict=True):
                    if pd.notna(name):
                        np.add.at(words[name], rows[:-2, 0], 1)
                fit = np.flatnonzero(~some["held"].to_numpy(bool))
                if len(fit):
                    toxic = some["toxic"].to_numpy(int)[fit]
                    _step(own, [texts[i] for i in fit], toxic, weights[toxic], state)
                    n += len(fit)
        if n:
            change = own.embedding[1:] - before.embedding[1:]
            share = n * change.any(axis=1, keepdims=True)
            yield _blocks("embedding", None, np.concatenate([change * share, share], axis=1))
            yield _blocks("small", None, np.append(_small_weights(own) - _small_weights(before), 1)[None] * n)
        for name, counts in words.items():
            yield _blocks("words", name, counts[1:])

    found = labelled.mapInPandas(learn, "part string, lang string, block int, amounts binary") \
        .groupBy("part", "lang", "block").applyInPandas(_add_blocks, "part string, lang string, block int, amounts binary") \
        .toPandas().sort_values(["part", "lang", "block"])  # one network, and one profile per language
    shared.destroy()  # every executor and the driver keep it on disk until then
    total = {key: np.frombuffer(b"".join(x["amounts"]), np.float32) for key, x in found.groupby(["part", found["lang"].fillna("")])}
    model = copy.deepcopy(model)
    changes = total["embedding", ""].reshape(-1, DIMENSIONS + 1)
    model.embedding[1:] += changes[:, :-1] / np.maximum(changes[:, -1:], 1)
    _add_changes(model, total["small", ""][:-1] / total["small", ""][-1])
    profiles = [x for (part, _), x in total.items() if part == "words"]
    if len(profiles) > 1:
        counts = np.full((3 * BUCKETS + 1, len(profiles)), 0.1, np.float32)
        counts[1:BUCKETS + 1] += np.stack(profiles, axis=1)
        model.learn_languages(counts)
    return model


def _blocks(part: str, lang: str | None, amounts: np.ndarray) -> pd.DataFrame:
    cut = [amounts[at:at + BLOCK].astype(np.float32).tobytes() for at in range(0, len(amounts), BLOCK)]
    return pd.DataFrame({"part": part, "lang": lang, "block": range(len(cut)), "amounts": cut})


def set_thresholds(model: ToxicityModel, texts: DataFrame, labels: DataFrame) -> None:
    """Set each language's threshold from all ``texts`` (id, text) that have
    ``labels`` (id, toxic). Logits are counted by hundredths."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [(shared.value.language(rows), shared.value.logit(rows)) for rows in map(word_buckets, pdf["text"])]
            yield pd.DataFrame({"id": pdf["id"], "language": [x[0] for x in found], "logit": [x[1] for x in found]})

    counts = texts.select("id", "text").mapInPandas(judge, "id long, language int, logit double").join(labels, "id") \
        .groupBy("language", "toxic", F.round("logit", 2).alias("logit")).count().toPandas().sort_values(["logit", "toxic"])
    shared.destroy()
    language, toxic, logits, n = (counts[c].to_numpy() for c in ("language", "toxic", "logit", "count"))
    common = _threshold(logits, toxic, 0.0, n)
    model.thresholds = np.array([
        _threshold(logits[language == k], toxic[language == k], common, n[language == k]) for k in range(model.profiles.shape[1])
    ])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    train_rows: Column | None = None, per_class: int = FIRST_PER_CLASS,
) -> ToxicityModel:
    """Train on all labelled documents whose ``id`` meets ``train_rows``.

    The first network learns from up to ``per_class`` of each class, chosen
    by a hash of their id. If there are more, training goes on over all, but for a
    quarter that is held back to set the thresholds. Labels that are null or
    belong to no document are left out."""
    wanted = train_rows if train_rows is not None else F.lit(True)
    own = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    own = own.where(F.col("toxic").isin(0, 1) & F.col("id").isNotNull()).where(wanted)
    chosen = [own.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(per_class) for k in (0, 1)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_class rows
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))

    def buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield pdf.assign(rows=[word_buckets(t).tobytes() for t in pdf.pop("text")])

    found = texts.join(sample, "id").select("id", "toxic", "lang", "text") \
        .mapInPandas(buckets, "id long, toxic int, lang string, rows binary").toPandas()
    found = found.sort_values("id", kind="stable")
    squares: dict = {}
    model = train(
        [np.frombuffer(r, np.int32).reshape(-1, 3) for r in found["rows"]], found["toxic"].to_numpy(int), found["lang"].to_numpy(), squares=squares,
    )
    if not own.groupBy("toxic").count().where(F.col("count") > per_class).isEmpty():
        texts = texts.where(wanted).withColumn("held", F.xxhash64("id") >= 1 << 62)  # the highest quarter; the first network took the lowest
        labelled = texts.join(own.hint("merge"), "id")  # in order of id, however small the labels: training depends on the order
        model = carry_on(model, squares, labelled)
        set_thresholds(model, texts.where("held"), own)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) to every row.
    A null or blank text is scored as a text without words. Columns of these
    names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score, na_action=None).astype("float64")

    scored = docs.withColumn("score", F.pandas_udf(score, "double")(F.col(text_col)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
