"""Grouping spelling variants: words that one letter sets apart from a much more frequent one.

Nearly all words that a slip of the pen could make of another don't exist, so every
edit of each word is tried against Bloom filters first.  Filters are kept by
word length, since a dropped letter only leads to the next shorter words and a
wrong one to words of the same length, and each lies in 64-bit blocks, so that a
test reads one number.  Edits are tried by their hashes, without making the words.
Only those that pass are joined with the vocabulary, and each pair is then checked
letter by letter.

Filters are sent to the executors in parts of a fixed size, whatever the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.llm.common import materialized, text_of, written
from tellerflow.llm.textcols import mix

MIN_LETTERS, MIN_OCCURRENCES = 7, 2
#: How many times as frequent the form of a word is.
DOMINANCE = 10
#: Bits of a filter for each word; blocks of 64 bits in a part of the filter, and in all that is sent at once (32 MB).
BITS, PART, SENT = 24, 1 << 12, 1 << 22
#: Words that a task tries edits of, and letters of them at once.
TASK_WORDS, CHUNK_LETTERS = 20_000, 20_000

_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 2**64))


class Letters:
    """The letters of some words in a row, with what it takes to hash a word after an edit of each."""

    def __init__(self, words: pa.Array):
        texts = words.to_pylist()
        self.codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(t) for t in texts], np.int64)
        self.word = np.repeat(np.arange(len(texts)), lengths)
        begin = np.cumsum(lengths) - lengths
        self.place = np.arange(len(self.codes)) - begin[self.word]
        self.length = lengths[self.word]
        powers = np.full(int(lengths.max(initial=0)) + 1, _BASE, np.uint64)
        powers[:1] = 1
        self.power = np.cumprod(powers, dtype=np.uint64)[self.place]
        sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(self.codes.astype(np.uint64) + np.uint64(1)) * self.power, dtype=np.uint64))
        self.before = sums[:-1] - sums[begin][self.word]
        self.after = sums[begin + lengths][self.word] - sums[1:]
        self.keys = _key(sums[begin + lengths] - sums[begin], lengths)


def _key(sums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return mix(sums ^ mix(lengths.astype(np.uint64)))


def _bits(keys: np.ndarray) -> np.ndarray:
    """Four bits of a block for each key."""
    one, six = np.uint64(1), np.uint64(63)
    return one << (keys & six) | one << (keys >> np.uint64(6) & six) | one << (keys >> np.uint64(12) & six) | one << (keys >> np.uint64(18) & six)


class Shards(NamedTuple):
    """For each word length its number of blocks, and where these begin among those of all lengths."""

    lengths: np.ndarray
    blocks: np.ndarray
    begin: np.ndarray

    def block(self, keys: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The block of each key; -1 if there are no words of that length."""
        shard = np.minimum(np.searchsorted(self.lengths, lengths), len(self.lengths) - 1)
        inside = (keys >> np.uint64(32)) * self.blocks[shard].astype(np.uint64) >> np.uint64(32)
        return np.where(self.lengths[shard] == lengths, self.begin[shard] + inside.astype(np.int64), -1)


def shards_of(vocabulary: DataFrame) -> Shards:
    """Long words have many edits, so their filters are wider."""
    rows = vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).orderBy("length").collect()
    lengths, words = (np.array([r[c] for r in rows], np.int64) for c in ("length", "n"))
    blocks = np.maximum(-(-BITS * words // 64), lengths)
    return Shards(lengths, blocks, np.cumsum(blocks) - blocks)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = Letters(batch.column(0)).keys.view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["word", "n", "key"])


def _filter(vocabulary: DataFrame, shards: Shards, first: int, last: int) -> np.ndarray:
    """The blocks from ``first`` to ``last``.  Each part of them is made whole in one task, from its own words only."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            block, bits = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            for part in np.unique(block // PART).tolist():
                own = block // PART == part
                np.bitwise_or.at(made.setdefault(part, np.zeros(PART, np.uint64)), block[own] % PART, bits[own])
        for part, blocks in made.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([blocks.tobytes()])], ["part", "blocks"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().view(np.uint64)
            block = shards.block(keys, batch.column(1).to_numpy().astype(np.int64))
            own = (block >= first) & (block < last)
            yield pa.RecordBatch.from_arrays([pa.array(block[own]), pa.array(_bits(keys[own]).view(np.int64))], ["block", "bits"])

    rows = (vocabulary.select("key", F.char_length("word")).mapInArrow(placed, "block long, bits long")
            .repartition(F.expr(f"block div {PART}")).mapInArrow(parts, "part long, blocks binary"))
    blocks = np.zeros((-(-last // PART) - first // PART) * PART, np.uint64)
    for row in rows.toLocalIterator():
        at = (row["part"] - first // PART) * PART
        blocks[at:at + PART] = np.frombuffer(row["blocks"], np.uint64)
    return blocks[first % PART:][:last - first]


def _edits(letters: Letters, alphabet: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Word, key and length of each word without one letter and with a greater letter in place of one."""
    twin = np.append((letters.word[1:] == letters.word[:-1]) & (letters.codes[1:] == letters.codes[:-1]), False)
    at = np.flatnonzero(~twin)
    yield letters.word[at], _key(letters.before[at] + letters.after[at] * _UNBASE, letters.length[at] - 1), letters.length[at] - 1
    hashed = mix(alphabet.astype(np.uint64) + np.uint64(1))
    for start in range(0, len(letters.codes), CHUNK_LETTERS):
        part = slice(start, start + CHUNK_LETTERS)
        at, letter = np.nonzero(letters.codes[part, None] < alphabet)
        at += start
        keys = _key(letters.before[at] + letters.after[at] + hashed[letter] * letters.power[at], letters.length[at])
        yield letters.word[at], keys, letters.length[at]


def _near_keys(vocabulary: DataFrame, shards: Shards, alphabet: np.ndarray, first: int, last: int) -> DataFrame:
    """Words with the keys of edits that the filter's blocks from ``first`` to ``last`` let pass, written down."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(_filter(vocabulary, shards, first, last))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = shared.value
        for batch in batches:
            for word, keys, lengths in _edits(Letters(batch.column(0)), alphabet):
                block = shards.block(keys, lengths) - first
                own = np.flatnonzero((block >= 0) & (block < len(blocks)))
                bits = _bits(keys[own])
                own = own[blocks[block[own]] & bits == bits]
                found = batch.take(pa.array(word[own]))
                yield pa.RecordBatch.from_arrays([found.column(0), found.column(1), pa.array(keys[own].view(np.int64))], ["word", "n", "key"])

    tasks = 1 + vocabulary.count() // TASK_WORDS
    passed = written(vocabulary.select("word", "n").repartition(tasks).mapInArrow(probe, "word string, n long, key long"), "edits")
    shared.destroy()
    return passed


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by one letter inserted, dropped or replaced: ``word``, ``near``, ``near_n``; both ways.

    ``vocabulary`` has each ``word`` once with its occurrences ``n``.
    """
    vocabulary = written(vocabulary.select("word", F.col("n").cast("long")).mapInArrow(_with_keys, "word string, n long, key long"), "vocabulary")
    shards = shards_of(vocabulary)
    letters = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r["letter"]) for r in letters if r["letter"]), np.uint32)
    end = int(shards.blocks.sum())
    passed = [_near_keys(vocabulary, shards, alphabet, first, min(first + SENT, end)) for first in range(0, max(end, 1), SENT)]
    other = vocabulary.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = reduce(DataFrame.union, passed).join(other, "key").where("levenshtein(word, near, 1) = 1")
    there, back = F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.inline(F.array(there, back)))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that forms lead to; each step doubles the way, which is short, as every form is far more frequent."""
    roots = materialized(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = materialized(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def words_of(docs: DataFrame, text: str = "text", letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """All columns with a row for each ``word`` in the text, a whole run of ``letters``, A-Z in lower case; short ones left out."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    runs = F.regexp_extract_all(F.translate(text_of(text), upper, upper.lower()), F.lit(f"[{letters}]{{{MIN_LETTERS},}}"), F.lit(0))
    return docs.select(*[c for c in docs.columns if c not in (text, "word")], F.explode(runs).alias("word"))


def group_spellings(words: DataFrame, word: str = "word") -> DataFrame:
    """Each word with its more frequent form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``words`` has a row for each occurrence.  Words count from seven letters and two occurrences
    (``n``) on.  ``n_near`` other words are one letter away; the most frequent of them, or the first in
    code-point order among equals, is the word's ``form`` if it occurs ten times as often.  ``root`` is where the
    forms of forms end, the word itself if it has none.  Null words and other columns are ignored.
    """
    counts = words.select(F.col(word).cast("string").alias("word")).where(F.char_length("word") >= MIN_LETTERS).groupBy("word") \
        .agg(F.count("*").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)
    vocabulary = written(counts, "words")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("top"))
    form = F.when(-F.col("top.col1") >= DOMINANCE * F.col("n"), F.col("top.near"))
    known = materialized(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("form"), F.when(form.isNotNull(), -F.col("top.col1")).alias("form_n")))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
