"""Collocations, hard negatives and language identification against plain Python.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium.llm import hard_negatives, language_id, phrases

DOCS = "doc_id long, text string, lang string"
VECTORS = "vec_id long, embedding array<float>, label int"


def texts() -> list[tuple]:
    rng = random.Random(4)
    words = ["New", "york", "city", "hall", "the", "of", "Ünder", "x y", "a\x00b", "co-op"] + [f"w{i}" for i in range(12)]
    rows = []
    for i in range(260):
        said = rng.choices(words, weights=[9] * 6 + [3] * 16, k=rng.randrange(1, 40))
        if i % 3 == 0:
            said[len(said) // 2:len(said) // 2] = ["new", "York", "city", "hall"]
        joins = rng.choices([" ", "  ", "\t", ". ", ",", "\n", "\r\n", ";\x0b"], weights=[30, 3, 3, 2, 1, 1, 1, 1], k=len(said))
        rows.append((i, "".join(w + j for w, j in zip(said, joins, strict=True)), [None, "en", "en", "und", "fr"][i % 5]))
    return rows + rows[:40] + [(1000, None, "en"), (1001, "", "en"), (1002, " \n\t.", None), (None, "new york", "en"), (1003, "one", "xx")]


def expected_collocations(rows: list[tuple], least: int, top: int) -> set:
    counts, sizes = {}, Counter()
    for _, text, lang in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            for n in range(1, 5):
                found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    result = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result |= {(lang, rank, p.decode(), -a, left, right, sizes[lang], -s)
                   for rank, (s, a, p, left, right) in enumerate(sorted(scored)[:top], start=1)}
    return result


@pytest.mark.parametrize("window, share", [(1_500_000, 0.25), (50, 0.25), (400, 1e-9)])
def test_collocations_match_plain_counts(spark, monkeypatch, window, share):
    """Also with windows shorter than a text, and when the sample proposes nothing,
    so that every phrase has to come from a border that failed."""
    rows = texts()
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit(1), "phrase": F.lit("x"), "hash": F.lit(0)}).repartition(3)
    monkeypatch.setattr(phrases, "WINDOW_WORDS", window)
    found = {tuple(r) for r in phrases.collocations(docs, least=8, top=25, share=share).collect()}
    assert found == expected_collocations(rows, 8, 25)
    assert len(found) > 50


def test_long_texts_are_counted_in_slices(spark, monkeypatch):
    text = "the old town hall " * 60_000
    docs = spark.createDataFrame([(1, text, "en"), (2, "x" * 3_000_000, "en")], DOCS)
    monkeypatch.setattr(phrases, "WINDOW_WORDS", 100_000)
    found = {r["phrase"]: r["n"] for r in phrases.frequent_phrases(docs).collect()}
    assert found[""] == 240_001 and found["the old town hall"] == 60_000 and found["hall the old town"] == 59_999


def test_no_documents_have_no_collocations(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCS)).collect() == []


def vectors() -> list[tuple]:
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=10), i % 4) for i in range(500)]
    rows += [(500 + i, rows[i % 9][1] * rng.uniform(0.8, 1.1) + rng.normal(0, 0.1, 10), i % 4) for i in range(300)]
    rows += [(900 + i, rows[100][1], i % 2) for i in range(60)]
    rows = [(i, [float(x) for x in v], label) for i, v, label in rows]
    nan = float("nan")
    return rows + rows[100:101] + [(1000, None, 1), (1100, [nan] * 10, 1), (1001, [None] * 10, 1), (1200, rows[0][1], None),
                                   (None, rows[0][1], 1), (1300, [1.0, 2.0], 1), (1301, [1.0, 1.0], 1), (1302, [1.0, 0.9], 2), (1400, [0.0] * 10, 2)]


def test_hard_negatives_match_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 7)
    docs = spark.createDataFrame(vectors(), VECTORS).withColumns({"score": F.lit("x"), "slot": F.lit(1), "least": F.lit(5)})
    stored = {r["vec_id"]: r for r in docs.collect()}
    whole = {i: (np.array([math.floor(256 * x) for x in r["embedding"]]), r["label"]) for i, r in stored.items()
             if i is not None and r["label"] is not None and r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])}
    expected = set()
    for a in (i for i in whole if i % 100 == 0):
        scores = sorted((-int(whole[a][0] @ v), i, label) for i, (v, label) in whole.items() if i != a and len(v) == len(whole[a][0]))
        for p, positive, _ in [s for s in scores if s[2] == whole[a][1]][:5]:
            hard = [(i, -s) for s, i, label in scores if label != whole[a][1] and 80 * -p <= 100 * -s <= 100 * -p][:5]
            expected |= {(a, positive, rank, i, -p, s) for rank, (i, s) in enumerate(hard, start=1)}
    found = hard_negatives.hard_negatives(docs, F.col("vec_id") % 100 == 0).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len(expected) > 50
    assert hard_negatives.hard_negatives(docs.limit(0), F.col("vec_id") % 100 == 0).collect() == []


def test_summaries_bound_every_score():
    rng = np.random.default_rng(3)
    x, y = rng.normal(0, 300, (40, 13)).round(), rng.normal(50, 300, (50, 13)).round()
    widths = []
    for segments in hard_negatives.SEGMENTS:
        low, high = hard_negatives.bounds(hard_negatives.summary(x, segments), hard_negatives.summary(y, segments))
        assert (low <= x @ y.T).all() and (x @ y.T <= high).all()
        widths.append((high - low).mean())
    assert widths == sorted(widths, reverse=True)


SYLLABLES = {"aa": ["ka", "mo", "ri", "tu"], "bb": ["schn", "ör", "gl", "üb"], "cc": ["že", "ško", "vý", "ře"]}


def spoken(lang: str, seed: int, n: int = 40) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_languages_are_told_apart_on_unseen_texts(spark):
    rows = [(i, spoken(lang, 3 * i + k, 5 + i % 40), lang) for k, lang in enumerate(SYLLABLES) for i in range(120)]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 :-) \n €", "bb"), (903, spoken("aa", 7, 300_000), None), (904, "a", None)]
    docs = spark.createDataFrame(rows + odd, DOCS).withColumns({"score": F.lit("own"), "count": F.lit(1)})
    model = language_id.fit_languages(docs, train_rows=F.col("doc_id") % 4 != 2)
    found = {(r["doc_id"], r["lang"]): r for r in language_id.identify_languages(docs, model).collect()}
    assert len(found) == len(rows + odd)
    unseen = [(i, lang) for i, _, lang in rows if i % 4 == 2]
    assert np.mean([found[key]["lang_pred"] == key[1] for key in unseen]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in found.values())
    for i, lang in ((900, "aa"), (901, "aa"), (902, "bb")):
        assert (found[i, lang]["lang_pred"], found[i, lang]["score"], found[i, lang]["trusted"]) == ("und", 0.0, False)
    assert found[903, None]["lang_pred"] == "aa" and found[904, None]["lang_pred"] in SYLLABLES


def test_without_known_languages_nothing_is_predicted(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], DOCS)
    model = language_id.fit_languages(docs)
    assert {tuple(r)[3:] for r in language_id.identify_languages(docs, model).collect()} == {("und", 0.0, False)}
    alone = language_id.fit_languages(docs.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in language_id.identify_languages(docs, alone).collect()} == {"en", "und"}
