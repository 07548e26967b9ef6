"""The hidden Markov model against sums over every path of states."""

from __future__ import annotations

import itertools
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tellerflow.llm import likelihood
from tellerflow.llm.textcols import Words


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(11)
    own = [[f"{a}{i}" for i in range(1500)] for a in ("um", "ka")]
    texts = [" ".join(rng.choices(own[i % 2], k=60)) for i in range(400)] + ["", None]
    return spark.createDataFrame([(t,) for t in texts], "text string")


TEXTS = ["um1 um2 um3", "ka7 KA7 um9 never", "", None, "ka1 ka2", "ka1 ka2", " ".join(["um5 ka5"] * 3000)]


def scored(spark, model):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], "doc_id int, text string, score string, n_known string")
    return likelihood.score_likelihood(docs, model).orderBy("doc_id").collect()


def by_all_paths(model, text):
    """log10 of the summed probability of all ways through the states."""
    leanings = {r["word"]: (r["n"], r["leaning"]) for r in model.words.collect()}
    words = Words(pa.array([text]))
    tokens = [*zip(words.hashes.view(np.int64).tolist(), likelihood._endings(words).tolist(), strict=True), (likelihood.END, 0)]
    emits = []
    for word, kind in tokens:
        n, leaning = leanings.get(word, (0, int(model.vocabulary.unseen[kind])))
        emits.append([(n + 0.1) * 2 ** (-(leaning >> 6 * k & 63) / 3) / model.vocabulary.totals[k] for k in range(likelihood.STATES)])
    total = 0
    for path in itertools.product(range(likelihood.STATES), repeat=len(tokens)):
        p = model.states.start[path[0]]
        for a, b in itertools.pairwise(path):
            p *= model.states.moves[a, b]
        total += p * math.prod(e[k] for e, k in zip(emits, path, strict=True))
    return math.log10(total)


def test_scores_add_up_all_paths_and_rare_words_are_joined(spark, training):
    model = likelihood.learn_likelihood(training)
    out = scored(spark, model)
    assert [r.n_tokens for r in out] == [4, 5, 1, 1, 3, 3, 6001]
    assert [r.n_known for r in out] == [4, 4, 1, 1, 3, 3, 6001]
    assert np.allclose([r.score for r in out[:6]], [by_all_paths(model, t or "") for t in TEXTS[:6]])

    known, end = model.vocabulary, model.vocabulary.words == likelihood.END
    few = known._replace(words=known.words[end], counts=known.counts[end], leanings=known.leanings[end])
    joined = scored(spark, model._replace(vocabulary=few))
    for name in ("n_tokens", "n_known", "base_score", "score"):
        assert np.allclose([r[name] for r in joined], [r[name] for r in out])


def test_every_word_has_its_own_probabilities(spark, training):
    model = likelihood.learn_likelihood(training)
    words = model.words.collect()
    assert len(words) > likelihood.OWN
    weights = likelihood._weights(np.array([r["leaning"] for r in words])) * (np.array([r["n"] for r in words]) + 0.1)[:, None]
    unseen = 0.1 * likelihood._weights(model.vocabulary.unseen)
    assert np.allclose((weights.sum(axis=0) + unseen.sum(axis=0)) / model.vocabulary.totals, 1)


def test_expected_states_take_few_arrays_and_match_all_paths():
    rng = np.random.default_rng(5)
    start, moves = rng.dirichlet(np.ones(likelihood.STATES)), rng.dirichlet(np.ones(likelihood.STATES), likelihood.STATES)
    states, counts = likelihood.States(start, moves, np.ones((1, 1))), np.array([2, 4, 1])
    places, bounds = likelihood.walk_of(np.array([0, 2, 6]), counts)
    emits = rng.uniform(0.1, 1, (likelihood.STATES, 7))
    moved, belongs = np.zeros(moves.shape), np.zeros(emits.shape)
    for a, n in zip([0, 2, 6], counts, strict=True):
        paths = np.array([*itertools.product(range(likelihood.STATES), repeat=int(n))])
        chance = start[paths[:, 0]] * np.prod([emits[paths[:, t], a + t] for t in range(n)], axis=0)
        chance = chance * np.prod([moves[paths[:, t], paths[:, t + 1]] for t in range(n - 1)], axis=0)
        chance /= chance.sum()
        for t in range(n):
            np.add.at(belongs[:, a + t], paths[:, t], chance)
            if t:
                np.add.at(moved, (paths[:, t - 1], paths[:, t]), chance)
    found = likelihood.expected_states(emits[:, places], bounds, states)
    assert np.allclose(found[0], moved) and np.allclose(found[1], belongs[:, places])

    many = np.full(1000, 100)
    places, bounds = likelihood.walk_of(np.cumsum(many) - 100, many)
    emits = np.ones((likelihood.STATES, len(places)), np.float32)
    tracemalloc.start()
    likelihood.expected_states(emits, bounds, states)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * emits.nbytes
