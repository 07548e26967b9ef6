"""Ranked search: the documents that fit each item best by the words they share.

Items and documents meet in a grid with a row for each word of the items and a
column for each document.  A cell holds the word's impact, its share of the
document's score.  A block of documents makes one grid, kept as a quadtree whose
cells hold the greatest impact beneath them; empty quarters take no room.  An
item goes down the paths of all its words' rows at once, halving the range of
documents at each step, and takes the range first whose impacts add up to the most.
It ends when no range left can beat the documents found.

Each block answers every item with its best documents, so only these are sorted
in the end.  Items are taken in blocks too: what every task gets has a fixed size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow.llm.common import documents, text_of
from tellerflow.llm.textcols import Words, slices

TOP = 10
#: A word: anything between ASCII signs other than letters and digits.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Documents and words in them that make a grid; a longer document has a grid of its own.
GRID_DOCUMENTS, GRID_CELLS = 1 << 14, 1 << 21
#: Distinct words of the items that are searched for at once.
QUERY_WORDS = 1_000_000
#: Ranges of documents that an item halves in one step.
STEP = 512

# For the quarters that a cell has, as bits, the place of each among them; -1 if it isn't there.
_PLACE = np.array([[(m & ((1 << q) - 1)).bit_count() if m >> q & 1 else -1 for q in range(4)] for m in range(16)])


def _spread(values: np.ndarray) -> np.ndarray:
    """The bits of each value with a zero before each."""
    values = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        values = (values | values << np.uint64(shift)) & np.uint64(mask)
    return values


class Grid:
    """A quadtree over cells ``row``, ``column`` with the greatest impact of each quarter."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        self.depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, best = codes[order], impacts[order]
        levels = [(np.zeros(len(best), np.int64), np.zeros(len(best), np.uint8), best)]
        for _ in range(self.depth):
            starts = np.flatnonzero(np.diff(codes >> np.uint64(2), prepend=np.uint64(2**63)))
            quarters = np.bitwise_or.reduceat(np.uint8(1) << (codes & np.uint64(3)).astype(np.uint8), starts)
            levels.append((starts, quarters, np.maximum.reduceat(levels[-1][2], starts)))
            codes = codes[starts] >> np.uint64(2)
        levels.reverse()
        below = np.cumsum([len(level[0]) for level in levels])
        none = (np.zeros(1, np.int64), np.zeros(1, np.uint8), np.zeros(1, np.int64))
        # All levels in one row, the root first; the last cell stands for every quarter that isn't there.
        self.child = np.concatenate([starts + at for (starts, _, _), at in zip(levels, below, strict=True)] + [none[0]])
        self.quarters = np.concatenate([level[1] for level in levels] + [none[1]])
        self.best = np.concatenate([level[2] for level in levels] + [none[2]])

    def top(self, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the greatest sums over ``rows``, and the sums; of equal sums the first columns."""
        none = len(self.best) - 1
        cells = np.zeros((1, len(rows)), np.int64)
        level, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.best[:1] * len(rows)
        found, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        while len(bound):
            if len(found) == k:
                # A range is of use if it can beat the last one found, or equal it from further left.
                useful = (bound > sums[-1]) | (bound == sums[-1]) & (column << self.depth - level < found[-1])
                cells, level, column, bound = cells[useful], level[useful], column[useful], bound[useful]
            first = np.argpartition(-bound, STEP)[:STEP] if len(bound) > STEP else np.arange(len(bound))
            side = (rows >> (self.depth - 1 - level[first])[:, None]) & 1
            parent, halves = cells[first], []
            for half in (0, 1):
                place = _PLACE[self.quarters[parent], 2 * side + half]
                inner = np.where(place >= 0, self.child[parent] + place, none)
                halves.append((inner, level[first] + 1, 2 * column[first] + half, self.best[inner].sum(axis=1)))
            inner, deeper, columns, sum_ = (np.concatenate(part) for part in zip(*halves, strict=True))
            leaf, some = deeper == self.depth, sum_ > 0
            found, sums = np.append(found, columns[leaf & some]), np.append(sums, sum_[leaf & some])
            order = np.lexsort((found, -sums))[:k]
            found, sums = found[order], sums[order]
            rest, go = np.delete(np.arange(len(bound)), first), ~leaf & some
            cells, level = np.concatenate([cells[rest], inner[go]]), np.append(level[rest], deeper[go])
            column, bound = np.append(column[rest], columns[go]), np.append(bound[rest], sum_[go])
        return found, sums


class Corpus(NamedTuple):
    """Documents with words, all words in them, and the weight of each word that is searched for."""

    documents: int
    words: int
    weights: np.ndarray


def _cells(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word of the vocabulary and occurrences for all that meet, and each text's number of words."""
    words = Words(texts, marks=True)
    place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[place] == words.hashes
    pairs, times = np.unique(words.owner()[known] * len(vocabulary) + place[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times, words.counts


def _corpus(texts: DataFrame, vocabulary: np.ndarray) -> Corpus:
    """Counts over all documents; what reaches the driver is one number for each word searched for."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, terms, _, sizes = _cells(part, shared.value)
                total[:-2] += np.bincount(terms, minlength=len(shared.value))
                total[-2:] += np.count_nonzero(sizes), sizes.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    total = np.zeros(len(vocabulary) + 2, np.int64)
    for row in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row["term"]] = row["n"]
    n = int(total[-2])
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in total[:-2].tolist()]
    return Corpus(n, int(total[-1]), np.array(weights, np.int64))


def _search(docs: DataFrame, items: list[tuple[int, list[str]]], k: int) -> DataFrame:
    """For each block of documents and each item its best documents: ``item``, ``doc``, ``score``."""
    spark, id_type = docs.sparkSession, docs.schema["doc"].dataType
    hashes = Words(pa.array([" ".join(terms) for _, terms in items]), marks=True)
    vocabulary = np.unique(hashes.hashes)
    corpus = _corpus(docs.select("text"), vocabulary)
    # Words of like weight lie side by side, so that the greatest impact of a quarter fits all in it.
    rows = np.empty(len(vocabulary), np.int64)
    rows[np.argsort(-corpus.weights, kind="stable")] = np.arange(len(vocabulary))
    paths = np.split(rows[np.searchsorted(vocabulary, hashes.hashes)], np.cumsum(hashes.counts)[:-1])
    shared = spark.sparkContext.broadcast((vocabulary, corpus, rows, [np.unique(p) for p in paths], [n for n, _ in items]))

    def answer(block: list[tuple]) -> pa.RecordBatch:
        _, _, _, paths, numbers = shared.value
        ids = pa.concat_arrays([b[0] for b in block])
        order = pc.array_sort_indices(ids).to_numpy()
        column = np.empty(len(order), np.int64)
        column[order] = np.arange(len(order))
        at = np.cumsum([0] + [len(b[0]) for b in block[:-1]])
        grid = Grid(np.concatenate([b[2] for b in block]), column[np.concatenate([b[1] + a for b, a in zip(block, at, strict=True)])],
                    np.concatenate([b[3] for b in block]))
        best = [grid.top(path, k) for path in paths]
        found = np.concatenate([columns for columns, _ in best])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(numbers, [len(c) for c, _ in best]), pa.int64()), ids.take(pa.array(order[found])),
             pa.array(np.concatenate([s for _, s in best]), pa.int64())], ["item", "doc", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, corpus, rows, _, _ = shared.value
        block, size, cells = [], 0, 0
        for batch in batches:
            start = 0
            for part in slices(batch.column(1)):
                texts, terms, times, sizes = _cells(part, vocabulary)
                length = 10 + 90 * sizes * corpus.documents // max(corpus.words, 1)
                impacts = corpus.weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * length[texts]))
                if block and (size + len(part) > GRID_DOCUMENTS or cells + len(terms) > GRID_CELLS):
                    yield answer(block)
                    block, size, cells = [], 0, 0
                block.append((batch.column(0).slice(start, len(part)), texts, rows[terms], impacts))
                start, size, cells = start + len(part), size + len(part), cells + len(terms)
        if cells:
            yield answer(block)

    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("doc", id_type), T.StructField("score", T.LongType())])
    return docs.select("doc", "text").mapInArrow(search, schema)


def search_documents(docs: DataFrame, items: DataFrame, k: int = TOP, doc_id: str = "doc_id", text: str = "text",
                     item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` documents that fit each item best: item id, ``rank`` from 1, document id, ``score``.

    Words are runs without ASCII punctuation or white space, A-Z in lower case.  A word adds more to
    the score the fewer documents have it, the more often it occurs and the shorter the document is.
    Documents that share no word with an item are left out, equal scores go by document id, one without
    id last.  Items without words have no rows; of repeated items one counts; a null text has no words.
    Other columns of either table are ignored.
    """
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.array_distinct(F.regexp_extract_all(F.translate(text_of(item_text), upper, upper.lower()), F.lit(TERM), F.lit(0)))
    asked = (items.select(F.col(item_id).alias("id"), terms.alias("terms")).where(F.size("terms") > 0).distinct()
             .withColumn("item", F.xxhash64("id", "terms")))
    parts = 1 + int(asked.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]) // QUERY_WORDS
    docs = docs.select(F.col(doc_id).alias("doc"), text_of(text).alias("text"))
    answers = []
    for part in range(parts):
        block = asked.where(F.pmod("item", F.lit(parts)) == part).select("item", "terms").collect()
        if block:
            answers.append(_search(docs, [(r["item"], r["terms"]) for r in block], k))
    best = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    if not answers:
        answers = [docs.limit(0).select(F.lit(0).cast("long").alias("item"), "doc", F.lit(0).cast("long").alias("score"))]
    ranked = reduce(DataFrame.union, answers).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "id"), "item").select(
        F.col("id").alias(item_id), "rank", F.col("doc").alias(doc_id), "score")


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return search_documents(documents(spark, data_dir), items)
