"""Packing and toxicity scores against plain loops.

All texts and lengths here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from podium.llm import packing, toxicity


@pytest.mark.parametrize("seed", range(20))
def test_each_piece_goes_where_it_fits_best(seed):
    """Tries every open sequence for every piece; ties go to the older one."""
    rng, capacities = random.Random(seed), (16, 64, 256)
    lengths = sorted((rng.randint(1, 256 if rng.random() < 0.3 else 40) for _ in range(150)), reverse=True)
    open_now, expected = [], []  # [capacity, used]
    for i, length in enumerate(lengths):
        fitting = [(size - used - length, size - used, n) for n, (size, used) in enumerate(open_now) if size - used >= length]
        if fitting:
            number = min(fitting)[2]
        else:
            left = sum(lengths[i:])
            costs = [(packing.sequence_cost(c) / min(c, left), c) for c in capacities if c >= length]
            open_now.append([min(costs)[1], 0])
            number = len(open_now) - 1
        expected.append((number, open_now[number][1]))
        open_now[number][1] += length
    sequence, offset, sizes = packing.best_fit(lengths, capacities, packing.sequence_cost)
    assert list(zip(sequence, offset, strict=True)) == expected
    assert sizes == [min(c for c in capacities if c >= used) for _, used in open_now]


def plain_score(model: toxicity.ToxicityModel, text: str | None) -> float:
    """The network one word, filter and dimension at a time."""
    rows = toxicity.word_buckets(text)
    words = [[math.fsum(float(model.embedding[r][d]) for r in row) for d in range(toxicity.DIMENSIONS)] for row in rows]
    logit, number = float(model.offset), 0
    for width, weights in zip(toxicity.WIDTHS, model.filters, strict=True):
        for f in range(toxicity.FILTERS):
            answers = [math.fsum(float(weights[o][d][f]) * words[at + o][d] for o in range(width) for d in range(toxicity.DIMENSIONS))
                       for at in range(len(rows) - 2)]
            logit += max(0.0, max(answers) + float(model.bias[number])) * float(model.output[number])
            number += 1
    known = [math.fsum(float(model.profiles[row[0]][k]) for row in rows[:-2]) for k in range(model.profiles.shape[1])]
    return 1 / (1 + math.exp(-(logit - float(model.thresholds[known.index(max(known))]))))


def test_scores_equal_plain_loops_over_words_and_filters():
    rng = np.random.default_rng(5)
    model = toxicity.ToxicityModel.fresh(rng)
    model.embedding[1:] *= 20
    model.bias[:] = rng.normal(size=len(model.bias))
    model.output[:] = rng.normal(size=len(model.output)) / 4
    model.profiles, model.thresholds = rng.normal(size=(len(model.embedding), 3)), np.array([-1.0, 0.2, 1.0])
    for text in (None, "", " \t", "one", "two words", "Some words, and MORE words; 语言 é!", " ".join(f"w{i % 50}" for i in range(300))):
        assert model.score(text) == pytest.approx(plain_score(model, text), abs=1e-4)


def test_one_word_counts_anywhere_in_a_very_long_text():
    model = toxicity.ToxicityModel.fresh(np.random.default_rng(6))
    model.embedding[toxicity.word_buckets("grumblok")[0]] = 5  # an invented insult
    words = ["w"] * 40_000
    scores = set()
    for at in (0, 16_383, 16_384, 39_999):  # also where the text is read in parts
        scores.add(round(model.score(" ".join([*words[:at], "grumblok", *words[at + 1:]])), 3))
    assert round(model.score(" ".join(words)), 3) not in scores
