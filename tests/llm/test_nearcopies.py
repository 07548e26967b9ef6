"""Near copies against comparing all documents with each other."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tellerflow.llm import nearcopies
from tellerflow.llm.nearcopies import document_near_copies, group_near_copies

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def groups(docs):
    """Sizes of the sets and the smallest id that links lead to."""
    sets = {}
    for doc, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    root = {doc: doc for doc in sets}

    def find(doc):
        while root[doc] != doc:
            doc = root[doc]
        return doc

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 85 * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((doc, len(sets[doc]), find(doc), find(doc) == doc) for doc in ids)


def test_against_all_pairs(spark):
    pick, docs = random.Random(6), []
    for group in range(25):
        text = [pick.choice("abcdefghij") + str(pick.randrange(300)) for _ in range(pick.choice([4, 60, 200]))]
        for _ in range(pick.choice([1, 2, 12])):
            docs.append((len(docs), " ".join(text)))
            text = list(text)
            for _ in range(len(text) // pick.choice([20, 60, 100])):
                text[pick.randrange(len(text))] = "changed" + str(pick.randrange(99))
    docs += [(len(docs) + i, t) for i, t in enumerate(
        [None, "", " \t\n", "one", "ONE", "one two", "one two", "é É", "É é", "a a a a a", "a a a", "x " * 60_000, "X\n" * 60_000, docs[5][1].upper()])]
    pick.shuffle(docs)
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4).selectExpr("*", "1 as kept", "2 as n_shingles", "3 as text_hash", "4 as class", "5 as root")
    found = group_near_copies(table)
    assert found.columns == ["doc_id", "text", "class", "root", "n_shingles", "component_id", "kept"]
    assert sorted(tuple(r) for r in found.select("doc_id", "n_shingles", "component_id", "kept").collect()) == groups(docs)


def test_pairs_of_tuples_bring_near_copies_together():
    """At the least similarity that links, hardly a pair misses in all tables."""
    pick, missed = np.random.default_rng(8), 0
    for _ in range(1500):
        runs = pick.integers(0, 2**63, 200).astype(np.uint64)
        both = [np.sort(runs[:185]), np.sort(runs[15:])]
        a, b = (nearcopies._tuples(r, np.zeros(1, np.int64))[0] for r in both)
        same = a == b
        missed += not (same[:nearcopies.TUPLES].any() and same[nearcopies.TUPLES:].any())
    assert missed <= 5


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "alone here"), (None, None), (4, "A B C D")]
    found = group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).drop("text")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (3, 2, 3, True), (3, 2, 3, True), (None, 2, 3, False), (None, 1, None, False), (None, 0, None, False), (4, 2, 3, False)]))


def test_empty_table_and_whole_query(spark, small_dir):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
    docs = [tuple(r) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    found = document_near_copies(spark, small_dir)
    assert sorted(tuple(r) for r in found.collect()) == groups(docs)


def test_sets_of_no_texts():
    assert len(nearcopies.word_runs(pa.array([], pa.string()))[0]) == 0
