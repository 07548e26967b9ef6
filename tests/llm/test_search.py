"""Ranked search against scores worked out document by document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tellerflow.llm import search
from tellerflow.llm.search import Grid, document_search, search_documents

TERM = re.compile(search.TERM)
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ranked(docs, items, k=10):
    """Every document scored for every item."""
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    n, words = sum(bool(t) for _, t in terms), sum(t.total() for _, t in terms)
    df = Counter(term for _, t in terms for term in t)
    out = []
    for item, text in dict.fromkeys(items):
        asked = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in TERM.findall((text or "").translate(LOWER))}
        found = []
        for doc, own in terms:
            m = 10 + 90 * own.total() * n // max(words, 1)
            score = sum(w * (1_000_000_000 * own[term] // (1000 * own[term] + 8 * m)) for term, w in asked.items())
            if score:
                found.append((-score, doc is None, doc, score))
        found.sort(key=lambda r: r[:2] + (r[2] or 0,))
        out += [(item, rank + 1, doc, score) for rank, (_, _, doc, score) in enumerate(found[:k])]
    return out


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_grid_against_adding_up():
    pick = np.random.default_rng(4)
    for size, cells in [(1, 1), (2, 3), (37, 300), (700, 3000)]:
        places = np.unique(pick.integers(0, size * size, cells))
        r, c, v = places // size, places % size, pick.integers(1, 9, len(places))
        table = np.zeros((size, size), np.int64)
        table[r, c] = v
        grid = Grid(r, c, v)
        for _ in range(20):
            asked = np.unique(pick.integers(0, size, 6))
            sums = table[asked].sum(axis=0)
            want = [(int(-s), int(col)) for s, col in sorted(zip(-sums, range(size))) if s][:5]
            found, scores = grid.top(asked, 5)
            assert [(int(s), int(col)) for col, s in zip(found, scores)] == want


@pytest.mark.parametrize("grid", [1 << 14, 7])
def test_against_scoring_every_document(spark, monkeypatch, grid):
    monkeypatch.setattr(search, "GRID_DOCUMENTS", grid)
    pick = random.Random(1)
    vocabulary = [f"w{i}" for i in range(40)] + ["Äpfel", "äpfel", "naïve", "UPPER", "日本"]
    docs = [(i, " ".join(pick.choices(vocabulary, k=pick.choice([1, 3, 30, 200])))) for i in range(0, 400, 2)]
    docs += [(900 + i, docs[3][1]) for i in range(30)] + [(7, None), (8, ""), (9, ".,-"), (10, "w1-W1_w2\tw3"), (None, "w1 w2"), (11, "x " * 50_000 + "w5")]
    items = [("a", "W1 w2, w3!"), ("b", docs[3][1]), ("c", "nothing here"), ("d", None), ("e", " "), ("f", "äPFEL w5"), ("a", "W1 w2, w3!"), (None, "upper")]
    got = search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3).selectExpr("*", "1 as score", "2 as rank", "3 as item"),
                           spark.createDataFrame(items, "item_id string, text string").selectExpr("*", "4 as doc_id"))
    assert rows(got) == sorted(ranked(docs, items), key=str)


def test_items_in_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"w{i % 7} w{i % 5} w") for i in range(50)], "doc_id long, text string")
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(9)], "item_id long, text string")
    whole = rows(search_documents(docs, items, k=3))
    monkeypatch.setattr(search, "QUERY_WORDS", 4)
    assert whole and rows(search_documents(docs, items, k=3)) == whole


def test_empty_tables(spark, small_dir):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).columns == ["item_id", "rank", "doc_id", "score"]
    assert search_documents(docs.limit(0), items).isEmpty() and search_documents(docs, items.limit(0)).isEmpty()
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    want = ranked([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.select("item_id", "text").collect()])
    assert rows(document_search(spark, small_dir)) == sorted(want, key=str)
