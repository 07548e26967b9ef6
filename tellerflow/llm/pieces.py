"""Counting the word pieces of texts without building them.

Greedy longest-match tokenization takes the longest piece of the vocabulary at
the front of a word, then goes on behind it.  The pieces form a trie whose
nodes have failure links: where no piece continues, the link leads to the state
after the pieces that are then certain, and the node knows how many those are.
A word is so counted in one pass over its characters.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents

#: Stands for the start of a word in pieces.
MARK = "▁"
#: Words whose counts a task remembers; beyond that it starts afresh.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Pieces in a word, by word; -1 if some character starts no piece.  Remembers what it was asked."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        self.next: list[dict[str, int]] = [{}]
        ends = set()
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                node = self.next[node][char]
            if node:
                ends.add(node)
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for char, child in self.next[node].items():
                queue.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = 0, 1
                    continue
                state, count = self.link[node], self.popped[node]
                while state >= 0 and char not in self.next[state]:
                    count += self.popped[state]
                    state = self.link[state]
                if state >= 0:
                    self.link[child], self.popped[child] = self.next[state][char], count

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        state, count = 0, 0
        for char in MARK + word:
            while char not in self.next[state]:
                if self.link[state] < 0:
                    self[word] = -1
                    return -1
                count += self.popped[state]
                state = self.link[state]
            state = self.next[state][char]
        while state > 0:
            if self.link[state] < 0:
                self[word] = -1
                return -1
            count += self.popped[state]
            state = self.link[state]
        self[word] = count
        return count


def read_pieces(path: str) -> list[str]:
    """The text pieces of a SentencePiece model, without its control and byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    odd = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not any(f(i) for f in odd)]


_counters: dict[int, PieceCounter] = {}


def count_pieces(docs: DataFrame, pieces: list[str], text: str = "text") -> DataFrame:
    """All documents, with ``n_words``, ``n_pieces`` and ``n_unknown`` of their texts.

    Words are separated by white space.  A word with a character that starts no piece is one
    unknown piece.  An empty or null text has none of either.  The three replace input columns
    of the same names.  The vocabulary is sent to every executor; it doesn't depend on the data.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    key = shared._jbroadcast.id() if shared._jbroadcast is not None else id(shared)

    @F.arrow_udf("n_words long, n_pieces long, n_unknown long")
    def count(texts: pa.Array) -> pa.Array:
        if key not in _counters:
            _counters.clear()
            _counters[key] = PieceCounter(shared.value)
        counter, rows = _counters[key], []
        for text in texts:
            found = [counter[word] for word in (text.as_py() or "").split()]
            unknown = found.count(-1)
            rows.append((len(found), sum(found) + 2 * unknown, unknown))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["n_words", "n_pieces", "n_unknown"])

    names = ("n_words", "n_pieces", "n_unknown")
    return (docs.drop(*names).withColumn("__pieces", count(F.col(text).cast("string")))
            .withColumns({n: F.col(f"__pieces.{n}") for n in names}).drop("__pieces"))


def document_pieces(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length of every document in word pieces.

    ``vocabulary`` is a SentencePiece model; unless given, the one in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return (count_pieces(documents(spark, data_dir), read_pieces(path))
            .select("doc_id", "n_words", "n_pieces", "n_unknown"))
