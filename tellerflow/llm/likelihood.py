"""Scoring texts by how likely a hidden Markov model finds them.

The model has a few latent states that each prefer some words, so a text in one
language or manner stays in one state.  Baum-Welch counts are summed over
partitions to train the states.  The first rounds share what they learn between
rare words with the same ending; the last one counts every word by state, so each
word of the training texts has a probability of its own in each state, however many
there are.  Only words that were never seen go by their ending.  The forward recursion,
scaled at each word, gives the likelihood of a whole text.

That table of words stays distributed: frequent words, of which there can only be
so many, go to every executor, and the rest are joined to the texts that hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, fold, materialized, text_of
from tellerflow.llm.textcols import WALK_BYTES, Words, slices, steps, sums_by

#: Rounds of training; the last one counts each word by state.
STATES, ROUNDS = 6, 8
#: Symbols of the first rounds: frequent words and the end of a text, then classes of word endings.
OWN, CLASSES = 2048, 512
SYMBOLS = OWN + CLASSES
#: A word this frequent, as a share of all tokens, is looked up in the task: at most 2**21 words are.
LOOKUP_SHARE = 2.0**-21
#: The first rounds read texts in pieces of this many tokens, the last one reads them whole.
PIECE = 256
#: The token after the last word, and what is added to every count.
END, ADDED = 0, 0.1
#: A word's leaning has six bits for each state: its share of the word, as a power of the cube root of a half.
BITS, LEVELS = 6, 2.0 ** (-np.arange(64) / 3)
_SHIFTS = BITS * np.arange(STATES)
_BY_STATE = [f"s{k}" for k in range(STATES)]

_SCORES = "n_tokens long, n_known long, n_joined long, logs double, path double"
_SCORE_TYPE = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("n_joined", pa.int64()),
                         ("logs", pa.float64()), ("path", pa.float64())])
_RARE_TYPE = pa.list_(pa.struct([("word", pa.int64()), ("times", pa.int32())]))


class States(NamedTuple):
    start: np.ndarray
    moves: np.ndarray
    #: Probability of each symbol, a row for each.
    emits: np.ndarray


class Vocabulary(NamedTuple):
    """Frequent words in order of their hash, with count and leaning."""

    words: np.ndarray
    counts: np.ndarray
    leanings: np.ndarray
    #: The leaning of unseen words, by the class of their ending.
    unseen: np.ndarray
    #: What each state's weights add up to.
    totals: np.ndarray
    n_tokens: int
    n_words: int


class LanguageModel(NamedTuple):
    #: ``word``, ``n`` and ``leaning`` of every word of the training texts.
    words: DataFrame
    vocabulary: Vocabulary
    states: States


def _endings(words: Words) -> np.ndarray:
    """The class of each word, by its last three bytes."""
    last = [words.flat[np.maximum(words.end - k, words.begin)].astype(np.int64) for k in (1, 2, 3)]
    return (last[0] * 31 + last[1] * 1009 + last[2] * 7919) % CLASSES


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of each token, the first token of each text and the number of its tokens."""
    last = words.first + words.counts
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes.view(np.int64), last, END), np.insert(_endings(words), last, 0), first, words.counts + 1


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch.column(0), WALK_BYTES):
            tokens, kinds, _, _ = _tokens(Words(part))
            found, at, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(kinds[at].astype(np.int32)), pa.array(n)],
                                             ["word", "kind", "n"])


def _symbols(tokens: np.ndarray, kinds: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The place of each token among the sorted ``own`` words, or the class of its ending."""
    at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
    return np.where(own[at] == tokens, at, OWN + kinds)


def walk_of(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The places of the tokens in the order of a walk, all first tokens, all second ones, and the bounds of its steps."""
    walk = [places for places, _ in steps(first, counts)]
    return np.concatenate([*walk, np.zeros(0, np.int64)]), np.cumsum([0, *map(len, walk)]).tolist()


def forward(emits: np.ndarray, bounds: list[int], states: States, inner: np.ndarray | None = None) -> np.ndarray:
    """The forward recursion over some texts: the factor by which each token scales its text's likelihood.

    ``emits`` has a row for each state, its probability of each token in the order of the walk, so
    that a step works on long rows.  ``inner``, or else ``emits`` itself, takes the state
    probabilities after each token.
    """
    scales, now = np.empty(emits.shape[1], emits.dtype), states.start.astype(emits.dtype)[:, None]
    moves, every = np.ascontiguousarray(states.moves.T, emits.dtype), np.ones(len(emits), emits.dtype)
    inner = emits if inner is None else inner
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        ahead, now = (moves @ now[:, : b - a] if a else now), inner[:, a:b]
        np.multiply(ahead, emits[:, a:b], out=now)
        scale = np.matmul(every, now, out=scales[a:b])
        now /= scale
    return scales


def expected_states(emits: np.ndarray, bounds: list[int], states: States) -> tuple[np.ndarray, np.ndarray]:
    """Baum-Welch counts: moves between the states, and how far each token belongs to each state.

    ``emits`` is as in ``forward`` and is overwritten.
    """
    belongs = np.empty_like(emits)
    emits /= forward(emits, bounds, states, belongs)
    chances = states.moves.astype(emits.dtype)
    moves, after, ahead = np.zeros(states.moves.shape), np.ones((len(emits), bounds[:2][-1]), emits.dtype), None
    for a, b in zip(bounds[-2::-1], bounds[:0:-1], strict=True):
        if ahead is not None:
            n = ahead.shape[1]
            moves += belongs[:, a:a + n] @ ahead.T
            np.matmul(chances, ahead, out=after[:, :n])
        here = after[:, : b - a]
        ahead = here * emits[:, a:b]
        belongs[:, a:b] *= here
    return moves * states.moves, belongs


def expected_counts(symbols: np.ndarray, first: np.ndarray, counts: np.ndarray, states: States, emits: np.ndarray) -> np.ndarray:
    """A row for each state: moves to the states, starts, then emitted symbols; ``emits`` has a row for each state, too."""
    places, bounds = walk_of(first, counts)
    symbols = symbols[places].astype(np.int64)
    moves, belongs = expected_states(emits.take(symbols, axis=1), bounds, states)
    emitted = np.stack([np.bincount(symbols, weights, SYMBOLS) for weights in belongs])
    return np.hstack([moves, belongs[:, : bounds[:2][-1]].sum(axis=1)[:, None], emitted])


def _by_state(states: States) -> np.ndarray:
    """The probabilities of the symbols as training reads them, a row for each state."""
    return np.ascontiguousarray(states.emits.T, np.float32)


def _first_guess(frequencies: np.ndarray) -> States:
    """States that stay put and whose words differ a little at random."""
    random = np.random.default_rng(3)
    emits = frequencies[:, None] * random.uniform(0.2, 1.8, (SYMBOLS, STATES))
    moves = np.full((STATES, STATES), 0.05 / (STATES - 1))
    np.fill_diagonal(moves, 0.95)
    return States(np.full(STATES, 1 / STATES), moves, emits / emits.sum(axis=0))


def train_states(pieces: DataFrame, frequencies: np.ndarray, rounds: int = ROUNDS - 1) -> States:
    """Fits the states to all ``pieces`` (arrays of symbols).  Each round, a task sends on one count
    for each state and symbol, and the driver gets their sums."""
    states = _first_guess((frequencies + ADDED) / (frequencies + ADDED).sum())
    for _ in range(rounds):
        shared = pieces.sparkSession.sparkContext.broadcast(states)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total, emits = np.zeros((STATES, STATES + 1 + SYMBOLS)), _by_state(shared.value)
            for batch in batches:
                for start in range(0, len(batch), 2000):
                    rows = batch.column(0).slice(start, 2000)
                    offsets = rows.offsets.to_numpy().astype(np.int64)
                    symbols = rows.values.to_numpy()[offsets[0]:offsets[-1]]
                    total += expected_counts(symbols, offsets[:-1] - offsets[0], np.diff(offsets), shared.value, emits)
            used = np.flatnonzero(total > 1e-6)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total.ravel()[used])], ["at", "n"])

        found = pieces.mapInArrow(count, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        total = np.full(STATES * (STATES + 1 + SYMBOLS), 0.01)
        total[found["at"]] += found["n"]
        total = total.reshape(STATES, -1)
        moves, start, emits = total[:, :STATES], total[:, STATES], total[:, STATES + 1:].T
        states = States(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return states


def _level(k: int) -> Column:
    """How the ``leaning`` weighs a word in state ``k``."""
    return F.pow(F.lit(2.0), F.shiftright("leaning", BITS * k).bitwiseAND(F.lit(63)) / -3)


def _leaning(shares: np.ndarray) -> np.ndarray:
    """The leaning that stands for each row's shares."""
    return (np.clip(np.rint(-3 * np.log2(shares)), 0, 63).astype(np.int64) << _SHIFTS).sum(axis=1)


def _weights(leanings: np.ndarray) -> np.ndarray:
    """A row for each word; the values of a state lie side by side."""
    return LEVELS[leanings >> _SHIFTS[:, None] & 63].T


def count_by_state(texts: DataFrame, own: np.ndarray, states: States) -> DataFrame:
    """Baum-Welch counts of every word over whole texts: ``word``, ``kind``, ``n`` and a sum for each state.

    Rows of kind -1 count moves from the state in ``word``, and starts where it is ``STATES``.
    """
    shared = texts.sparkSession.sparkContext.broadcast((own, states))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, states = shared.value
        emits = _by_state(states)
        for batch in batches:
            for part in slices(batch.column(0), WALK_BYTES):
                tokens, kinds, first, n = _tokens(Words(part))
                places, bounds = walk_of(first, n)
                moves, belongs = expected_states(emits.take(_symbols(tokens, kinds, own)[places], axis=1), bounds, states)
                found, at, which, times = np.unique(tokens, return_index=True, return_inverse=True, return_counts=True)
                which = which[places]
                by_state = np.stack([np.bincount(which, weights, len(found)) for weights in belongs], axis=1)
                by_state = np.vstack([by_state, moves, belongs[:, : bounds[:2][-1]].sum(axis=1)]).astype(np.float32)
                columns = [np.append(found, np.arange(STATES + 1)), np.append(kinds[at], [-1] * (STATES + 1)).astype(np.int32),
                           np.append(times, [0] * (STATES + 1)), *by_state.T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["word", "kind", "n", *_BY_STATE])

    schema = ", ".join(["word long, kind int, n long", *(f"{s} float" for s in _BY_STATE)])
    return texts.mapInArrow(count, schema).groupBy("word", "kind").agg(F.sum("n").alias("n"), *(F.sum(s).alias(s) for s in _BY_STATE))


def learn_likelihood(training: DataFrame, text: str = "text") -> LanguageModel:
    """Counts the words of all training texts and trains the states on all of them.

    Without any training text every token is equally likely in each state.
    """
    texts = training.select(text_of(text).alias("text"))
    counts = materialized(texts.mapInArrow(_count_tokens, "word long, kind int, n long")
                          .groupBy("word", "kind").agg(F.sum("n").alias("n")))
    top = (counts.orderBy(F.col("word") != END, F.desc("n"), "word").limit(OWN).toPandas().sort_values("word"))
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.zeros(SYMBOLS)
    frequencies[OWN + kinds["kind"]] = kinds["n"]
    np.subtract.at(frequencies, OWN + top["kind"].to_numpy(int), top["n"].to_numpy(float))
    frequencies[: len(top)] = top["n"]
    own = top["word"].to_numpy(np.int64) if len(top) else np.array([END])
    shared = texts.sparkSession.sparkContext.broadcast(own)

    def to_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                tokens, kinds, first, n = _tokens(Words(part))
                symbols = _symbols(tokens, kinds, shared.value).astype(np.int16)
                cuts = np.concatenate([[0], *(np.arange(a, a + m, PIECE) for a, m in zip(first, n, strict=True)), [len(tokens)]])
                offsets = pa.array(np.unique(cuts).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(symbols))], ["symbols"])

    states = train_states(materialized(texts.mapInArrow(to_pieces, "symbols array<smallint>")), frequencies)
    return _with_words(materialized(count_by_state(texts, own, states)), states)


def _with_words(found: DataFrame, states: States) -> LanguageModel:
    """The model after the last round, whose counts are ``found``.

    A word's count is shared out to the states as its occurrences were, plus one that goes
    by its ending.
    """
    moved = np.full((STATES + 1, STATES), 0.01)
    for row in found.where("kind < 0").collect():
        moved[row["word"]] += [row[s] for s in _BY_STATE]
    states = States(moved[-1] / moved[-1].sum(), moved[:-1] / moved[:-1].sum(axis=1, keepdims=True), states.emits)

    words, by_kind = found.where("kind >= 0"), np.zeros((CLASSES, STATES))
    for row in words.where(F.col("word") != END).groupBy("kind").agg(*(F.sum(s).alias(s) for s in _BY_STATE)).collect():
        by_kind[row["kind"]] = [row[s] for s in _BY_STATE]
    overall = (by_kind.sum(axis=0) + ADDED) / (by_kind + ADDED / CLASSES).sum()
    by_kind = (by_kind + overall) / (by_kind.sum(axis=1, keepdims=True) + 1)
    usual = found.sparkSession.createDataFrame([(k, row.tolist()) for k, row in enumerate(by_kind)], "kind int, usual array<double>")
    level = lambda k: F.least(F.lit(63), F.greatest(F.lit(0), F.round(
        -3 * F.log2((F.col(_BY_STATE[k]) + F.col("usual")[k]) / (F.col("n") + 1))))).cast("long")
    leaning = F.shiftleft(level(0), 0)
    for k in range(1, STATES):
        leaning = leaning + F.shiftleft(level(k), BITS * k)
    words = materialized(words.join(F.broadcast(usual), "kind").select("word", "n", leaning.alias("leaning")))

    unseen = _leaning(by_kind)
    n_tokens, n_words, *totals = (x or 0 for x in words.agg(
        F.sum("n"), F.count("*"), *(F.sum((F.col("n") + ADDED) * _level(k)) for k in range(STATES))).first())
    lookup = words.where(F.col("n") >= n_tokens * LOOKUP_SHARE).toArrow().sort_by("word")
    lookup = [lookup[c].to_numpy() for c in ("word", "n", "leaning")]
    return LanguageModel(words, Vocabulary(*lookup, unseen, np.array(totals) + ADDED * _weights(unseen).sum(axis=0), n_tokens, n_words), states)


def _find(tokens: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Where each token stands among the frequent words, and whether it does."""
    at = np.searchsorted(vocabulary.words, tokens)
    found = at < len(vocabulary.words)
    found[found] = vocabulary.words[at[found]] == tokens[found]
    return at, found


def _distinct(owner: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One token for each word of each text, in order of text and word, and for each token the place of its word there."""
    order = np.lexsort((tokens, owner))
    new = np.diff(owner[order], prepend=-1) != 0
    new[1:] |= tokens[order][1:] != tokens[order][:-1]
    place = np.empty(len(tokens), np.int64)
    place[order] = np.cumsum(new) - 1
    return order[new], place


def _rare_words(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """For each text the words that aren't frequent, in order of their hash, and how often they stand in it."""
    tokens, _, _, n = _tokens(Words(texts))
    rare = ~_find(tokens, vocabulary)[1]
    owner, tokens = np.repeat(np.arange(len(n)), n)[rare], tokens[rare]
    one, place = _distinct(owner, tokens)
    times = np.bincount(place, minlength=len(one)).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(tokens[one]), pa.array(times)], fields=list(_RARE_TYPE.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[one], np.arange(len(n) + 1)).astype(np.int32)), rows, type=_RARE_TYPE)


def _score(texts: pa.Array, joined: pa.Array, vocabulary: Vocabulary, states: States) -> pa.Array:
    """Scores texts; ``joined`` has the place and leaning of their rare words that the training texts hold."""
    tokens, kinds, first, n = _tokens(Words(texts))
    owner, (at, common) = np.repeat(np.arange(len(n)), n), _find(tokens, vocabulary)
    leanings, logs = vocabulary.unseen[kinds], np.zeros(len(tokens))
    leanings[common] = vocabulary.leanings[at[common]]
    logs[common] = np.log10(vocabulary.counts[at[common]] + ADDED)

    one, place = _distinct(owner[~common], tokens[~common])
    of_word = leanings[~common][one]
    codes = joined.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    text_of_code = np.repeat(np.arange(len(n)), np.array([len(x) if x.is_valid else 0 for x in joined], np.int64))
    of_word[np.searchsorted(owner[~common][one], text_of_code) + (codes >> BITS * STATES)] = codes & (1 << BITS * STATES) - 1
    leanings[~common] = of_word[place]

    places, bounds = walk_of(first, n)
    emits = _weights(leanings[places]).T
    emits /= vocabulary.totals[:, None]
    path = np.log10(forward(emits, bounds, states))
    known = sums_by(owner, common, len(n)).astype(np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(n.astype(np.int64)), pa.array(known), pa.array(n - known), pa.array(sums_by(owner, logs, len(n))),
         pa.array(sums_by(owner[places], path, len(n)))], fields=list(_SCORE_TYPE))


def score_likelihood(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The documents without their texts, with the log10 probability of each text.

    Tokens are the words between white space, A-Z in lower case, and one end; an empty or null
    text has the end alone.  Adds ``n_tokens``, ``n_known`` (tokens that stand in the training
    texts), ``base_score`` (each token by its smoothed count) and ``score`` (of the hidden Markov
    model).  These replace input columns of the same names.

    Texts meet their rare words by digest and length, so copies of a text do so once.
    """
    names, key = ("n_tokens", "n_known", "base_score", "score"), ["__digest", "__bytes"]
    shared = docs.sparkSession.sparkContext.broadcast((model.vocabulary, model.states))

    @F.arrow_udf("array<struct<word: long, times: int>>")
    def rare_words(texts: pa.Array) -> pa.Array:
        parts = [_rare_words(part, shared.value[0]) for part in slices(texts, WALK_BYTES)]
        return pa.concat_arrays(parts) if parts else pa.array([], _RARE_TYPE)

    @F.arrow_udf(_SCORES)
    def scores(texts: pa.Array, joined: pa.Array) -> pa.Array:
        parts, row = [], 0
        for part in slices(texts, WALK_BYTES):
            parts.append(_score(part, joined.slice(row, len(part)), *shared.value))
            row += len(part)
        return pa.concat_arrays(parts) if parts else pa.array([], _SCORE_TYPE)

    keyed = (docs.drop(*(n for n in names if n != text)).withColumn(text, text_of(text))
             .withColumns({"__digest": F.xxhash64(text), "__bytes": F.octet_length(text)}))
    rare = (keyed.select(*key, F.posexplode(rare_words(text)).alias("place", "word"))
            .select(*key, "place", "word.*").repartition("word").distinct()
            .join(model.words, "word").groupBy(*key)
            .agg(F.collect_list(F.shiftleft(F.col("place").cast("long"), BITS * STATES) + F.col("leaning")).alias("__joined"),
                 F.sum(F.col("times") * F.log10(F.col("n") + ADDED)).alias("__logs"), F.sum("times").alias("__found")))
    scored = (keyed.join(rare, key, "left")
              .withColumn("__scores", scores(text, F.coalesce("__joined", F.array().cast("array<long>")))))
    found = F.coalesce("__found", F.lit(0))
    logs = (F.col("__scores.logs") + F.coalesce("__logs", F.lit(0.0))
            + (F.col("__scores.n_joined") - found) * float(np.log10(ADDED)))
    every = float(np.log10(model.vocabulary.n_tokens + ADDED * (model.vocabulary.n_words + 1)))
    return (scored.withColumns({"n_tokens": F.col("__scores.n_tokens"), "n_known": F.col("__scores.n_known") + found,
                                "base_score": logs - F.col("__scores.n_tokens") * every, "score": logs + F.col("__scores.path")})
            .drop(text, *key, "__joined", "__logs", "__found", "__scores"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The likelihood of every document, by a model of nine tenths of them."""
    docs = documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", fold("doc_id", 10) == 0)
    model = learn_likelihood(docs.where(~F.col("held_out")))
    return (score_likelihood(docs, model)
            .select("doc_id", "held_out", "n_tokens", "n_known",
                    F.lit(model.vocabulary.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"))
