"""Finding benchmark items in documents, also where some words differ.

Comparing every passage with every item by edit distance is out of the
question.  But an item cut into one more piece than it may have edits keeps at
least one piece whole, wherever it stands.  So the pieces are looked up at every
word of a text, and only the passages around those found are compared, by exact
edit distance.  No item within the edits is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tellerflow.llm.common import documents, text_of
from tellerflow.llm.textcols import Words, by_slices

#: Words of a piece that are looked up; of a longer one, the first.
PIECE_WORDS = 8
#: Words of all items that are searched for at once; more are handled in further passes.
BLOCK_WORDS = 500_000
#: Word edits allowed, as a share of the item's words.
MAX_EDITS = 0.2

_FOUND = "array<struct<item: int, first_word: int, n_edits: int>>"
_FOUND_TYPE = pa.list_(pa.struct([("item", pa.int32()), ("first_word", pa.int32()), ("n_edits", pa.int32())]))


class Items(NamedTuple):
    words: list[np.ndarray]
    #: Word edits that each item may have.
    edits: np.ndarray
    #: Sorted keys of the pieces of all items, with the item of each and the piece's first word.
    keys: np.ndarray
    item: np.ndarray
    start: np.ndarray
    #: Whether any key begins with these 20 bits.
    known: np.ndarray
    #: How many words the pieces have.
    lengths: list[int]


def run_keys(hashes: np.ndarray, room: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, the places where runs of so many words begin, and their keys.

    ``room`` has the words from each place to the end of its text.
    """
    keys = np.zeros(len(hashes), np.uint64)
    for n in range(1, max(lengths, default=0) + 1):
        keys = (keys[: len(hashes) - n + 1] + hashes[n - 1:]) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
        if n in lengths:
            places = np.flatnonzero(room[: len(keys)] >= n)
            yield n, places, keys[places]


def index_items(texts: list[str], max_edits: float = MAX_EDITS) -> Items:
    words = Words(pa.array(texts, pa.string()), plain=True)
    split = [words.hashes[a:a + n] for a, n in zip(words.first, words.counts, strict=True)]
    edits = np.floor(max_edits * words.counts).astype(np.int64)
    pieces: dict[int, list[tuple[int, int]]] = {}
    for item, (n, parts) in enumerate(zip(words.counts.tolist(), (edits + 1).tolist(), strict=True)):
        cuts = [n * i // parts for i in range(parts + 1)]
        for begin, end in zip(cuts[:-1], cuts[1:], strict=True) if n else ():
            pieces.setdefault(min(end - begin, PIECE_WORDS), []).append((item, begin))
    owner = words.owner()
    room = (words.first + words.counts)[owner] - np.arange(len(owner)) if len(owner) else owner
    keys, places = [np.zeros(0, np.uint64)], [np.zeros((0, 2), np.int64)]
    for n, runs, found in run_keys(words.hashes, room, sorted(pieces)):
        places.append(np.array(pieces[n]))
        keys.append(found[np.searchsorted(runs, words.first[places[-1][:, 0]] + places[-1][:, 1])])
    keys, places = np.concatenate(keys), np.concatenate(places)
    order = np.argsort(keys, kind="stable")
    known = np.zeros(1 << 20, bool)
    known[keys >> np.uint64(44)] = True
    return Items(split, edits, keys[order], places[order, 0], places[order, 1], known, sorted(pieces))


def edits_within(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """The fewest word edits that turn the item into some part of the passage, and where that part ends.

    Works on a whole column of the distance table at once, as the bits of two integers.
    """
    masks: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        masks[word] = masks.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    plus, minus, edits, best = full, 0, len(item), (len(item), 0)
    for j, word in enumerate(passage.tolist()):
        same = masks.get(word, 0)
        across = ((same & plus) + plus ^ plus) | same | minus
        up, down = minus | ~(across | plus) & full, plus & across
        edits += bool(up & top) - bool(down & top)
        best = min(best, (edits, j + 1))
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(across | up) & full, up & across
    return best


def _candidates(words: Words, items: Items) -> np.ndarray:
    """Text, item and first word of each passage that holds a piece, in order; it may begin before its text."""
    owner = words.owner()
    room = (words.first + words.counts)[owner] - np.arange(len(owner)) if len(owner) else owner
    found = [np.zeros((0, 3), np.int64)]
    for _, places, keys in run_keys(words.hashes, room, items.lengths):
        likely = items.known[keys >> np.uint64(44)]
        places, keys = places[likely], keys[likely]
        low, high = (np.searchsorted(items.keys, keys, side) for side in ("left", "right"))
        many = high - low
        hit = np.repeat(places, many)
        entry = np.repeat(low, many) + np.arange(len(hit)) - np.repeat(np.cumsum(many) - many, many)
        found.append(np.stack([owner[hit], items.item[entry], hit - items.start[entry] - words.first[owner[hit]]], axis=1))
    found = np.concatenate(found)
    return found[np.lexsort(found.T[::-1])]


def _search(texts: pa.Array, items: Items) -> pa.Array:
    words = Words(texts, plain=True)
    rows: list[list[dict]] = [[] for _ in range(len(texts))]
    found = _candidates(words, items)
    text, item, begin = found.T
    size, slack = np.array([len(w) for w in items.words], np.int64)[item], items.edits[item]
    first, last = np.maximum(begin - slack, 0), np.minimum(begin + size + slack, words.counts[text])
    # Passages that overlap are compared as one.
    new = np.append(True, (np.diff(text) != 0) | (np.diff(item) != 0) | (first[1:] > last[:-1]))[: len(found)]
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(found)) - 1 if len(starts) else starts
    best: dict[tuple[int, int], tuple[int, int]] = {}
    for t, i, a, b in zip(text[starts].tolist(), item[starts].tolist(), first[starts].tolist(), last[ends].tolist(), strict=True):
        origin = int(words.first[t])
        edits, end = edits_within(items.words[i], words.hashes[origin + a:origin + b])
        if edits <= items.edits[i]:
            here = edits, max(0, a + end - len(items.words[i]))
            best[t, i] = min(best.get((t, i), here), here)
    for (t, i), (edits, place) in best.items():
        rows[t].append({"item": i, "first_word": place, "n_edits": edits})
    return pa.array(rows, _FOUND_TYPE)


def _searcher(spark: SparkSession, ids: list, texts: list[str], id_type: DataType, max_edits: float) -> Callable:
    """A function of a column of texts that finds these items in them."""
    shared = spark.sparkContext.broadcast((ids, index_items(texts, max_edits)))
    ids_as = to_arrow_type(id_type)

    @F.arrow_udf(f"array<struct<item_id: {id_type.simpleString()}, first_word: int, n_edits: int, similarity: double>>")
    def search(column: pa.Array) -> pa.Array:
        ids, items = shared.value
        found = by_slices(column, lambda part: _search(part, items), _FOUND_TYPE)
        entries = found.flatten()
        which = entries.field("item").to_numpy()
        edits = entries.field("n_edits")
        columns = {"item_id": pa.array([ids[i] for i in which], ids_as), "first_word": entries.field("first_word"),
                   "n_edits": edits, "similarity": pa.array(1 - edits.to_numpy() / np.array([len(items.words[i]) for i in which]))}
        return pa.ListArray.from_arrays(found.offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns)))

    return search


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", max_edits: float = MAX_EDITS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """All documents, with ``found_items``: the benchmark items that stand in each.

    An item is found if at most ``max_edits`` of its words have to be added, dropped or changed
    to make a passage of the text.  Each entry has ``item_id``, ``n_edits``, ``similarity`` and
    about where the passage begins, ``first_word``.  Case and punctuation don't count.  The items
    are searched for in blocks of ``block_words`` words, each of which is sent to every executor.
    Items and documents without words are never found; an item with a null id is reported as null.
    ``max_edits`` is below 1, or any text would hold every item.
    """
    if not 0 <= max_edits < 1:
        raise ValueError(f"max_edits must be at least 0 and below 1, not {max_edits}")
    rows = items.select(F.col(item_id).alias("id"), text_of(item_text).alias("words"))
    blocks, size = [([], [])], block_words
    for row in rows.distinct().orderBy("id", "words").toLocalIterator():
        size -= len(row["words"].split()) + 1
        if size < 0:
            blocks.append(([], []))
            size = block_words
        blocks[-1][0].append(row["id"])
        blocks[-1][1].append(row["words"])
    type_ = rows.schema["id"].dataType
    found = [_searcher(docs.sparkSession, ids, texts, type_, max_edits)(text_of(text)) for ids, texts in blocks]
    return docs.withColumn("found_items", F.concat(*found))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item found in each document."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return (find_items(documents(spark, data_dir).select("doc_id", "text"), items)
            .select("doc_id", F.inline("found_items")))
