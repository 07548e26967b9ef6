"""Spelling variants against comparing all words with each other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tellerflow.llm import spelling
from tellerflow.llm.spelling import group_spellings, words_of


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[i + (len(a) == len(b)):] == long[i + 1:]


def grouped(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    around = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n, len(around[w]), counts.get(form[w])) for w, n in counts.items())


def made_up_words(pick):
    letters = "abcÀÿ×z𝒳é"
    stems = ["".join(pick.choices(letters, k=pick.choice([6, 7, 8, 12]))) for _ in range(40)] + ["aaaaaaa", "aaaaaaaa", "aaaaaaaaa"]
    words = []
    for stem in stems:
        words += [stem] * pick.choice([1, 3, 30, 400])
        for _ in range(12):
            i, kind = pick.randrange(len(stem)), pick.choice("dri")
            edited = stem[:i] + ("" if kind == "d" else pick.choice(letters)) + stem[i + (kind != "i"):]
            words += [edited] * pick.choice([1, 2, 3, 35])
    return words


@pytest.mark.parametrize("sent", [spelling.SENT, 30_000])
def test_against_all_pairs(spark, monkeypatch, sent):
    monkeypatch.setattr(spelling, "SENT", sent)
    monkeypatch.setattr(spelling, "PART", 512)
    words = [*made_up_words(random.Random(2)), None, None, "", "", "abcdefgh" * 4000, "abcdefgh" * 4000, "abcdefgh" * 3999 + "abcdefg", "abcdefgh" * 3999 + "abcdefg",
             *["mnopqrsa"] * 2, *["mnopqrsb"] * 25, *["mnopqrzb"] * 300]
    table = spark.createDataFrame([(w,) for w in words], "word string").selectExpr("word", "1 as n", "'x' as form", "'y' as near")
    want = grouped(words)
    assert any(r[1] != r[2] and r[1] for r in want) and sum(r[4] for r in want) > 100
    assert sorted(tuple(r) for r in group_spellings(table).collect()) == want


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Abcdefg1ABCDEFÀ-abcdef école×çà12"), (2, None), (3, ""), (4, "日本 " * 9)], "doc_id long, text string")
    assert sorted(tuple(r) for r in words_of(docs).collect()) == [(1, "abcdefg"), (1, "abcdefÀ"), (1, "école×çà")]


def test_empty_table(spark):
    found = group_spellings(spark.createDataFrame([], "word string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"] and found.isEmpty()
