"""Naming the language of texts, span by span.

A word's script leaves few languages to choose from; letter trigrams then score
the word in each of them.  The Viterbi algorithm labels the words of a text so
that the summed score is best when each change of language costs a penalty,
so one odd word doesn't break a span but a passage in another language does.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, fold, text_of
from tellerflow.llm.textcols import WALK_BYTES, by_slices, slices, steps

GRAMS = 1 << 16
#: With more languages than this, fewer texts are labelled at once, as each word is scored in every language.
MANY_LANGUAGES = 10
#: Words whose trigrams are looked up together: a row for each letter takes far more memory than one for each word.
WORDS_AT_ONCE = 20_000
#: Cost of a change of language, in natural-log units of evidence.
SWITCH_PENALTY = 8.0
#: A script is a candidate for a language that writes at least this share of its words in it.
MIN_SCRIPT_SHARE = 0.001
#: First code point of each range of letters: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic,
#: scripts of India and Sri Lanka, Thai and Lao, Tibetan and Burmese, Georgian, Hangul, Ethiopic
#: and others, Latin and Greek again, Kana, Han, Hangul, Han.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0xF00, 0x10A0, 0x1100, 0x1200,
                          0x1E00, 0x1F00, 0x3040, 0x3400, 0xAC00, 0xF900])
SCRIPTS = np.array(["latin", "greek", "cyrillic", "armenian", "hebrew", "arabic", "indic", "thai", "tibetan", "georgian",
                    "hangul", "other", "latin", "greek", "kana", "han", "hangul", "han"])
SCRIPT_NAMES = sorted(set(SCRIPTS))
_SCRIPT_IDS = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS])

SPANS = "lang string, score double, fit double, spans array<struct<first_word: int, n_words: int, lang: string>>"
_SPAN_TYPE = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("lang", pa.string())]))
_RESULT_TYPE = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("fit", pa.float64()), ("spans", _SPAN_TYPE)])


class Model(NamedTuple):
    langs: list[str]
    #: Log probability of each trigram, by language; the last row is for places between words.
    grams: np.ndarray
    #: What a script takes off the score of each language.
    scripts: np.ndarray
    #: For each language the log probability of a trigram never seen in it, and how far its own texts are above that on average.
    unseen: np.ndarray
    above: np.ndarray


def letters_of(text: str) -> Column:
    """The words of a text in lower case, one space apart: letters with the marks that follow them."""
    return F.btrim(F.regexp_replace(F.lower(text_of(text)), r"(^|[^\p{L}\p{M}])[^\p{L}]*", " "))


class _Letters:
    """Trigrams, scripts and places of the words in some texts made by ``letters_of``."""

    def __init__(self, texts: pa.Array):
        strings = [t or "" for t in texts.to_pylist()]
        codes = np.frombuffer((" " + " ".join(strings) + "  ").encode("utf-32-le"), np.uint32)
        left, here, right = codes[:-2], codes[1:-1], codes[2:]
        word = here != 32
        grams = (left * np.uint32(0x9E3779B1)) ^ (here * np.uint32(0x85EBCA77)) ^ (right * np.uint32(0xC2B2AE3D))
        grams *= np.uint32(0x27D4EB2F)
        grams >>= np.uint32(16)
        grams[~word] = GRAMS
        self.grams = grams.view(np.int32)
        self.begin = np.flatnonzero(word & (left == 32))
        self.scripts = _SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, here[self.begin], side="right") - 1]
        self.bounds = np.cumsum([0] + [len(s) + 1 for s in strings])
        places = np.searchsorted(self.begin, self.bounds)
        self.first, self.counts = places[:-1], np.diff(places)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each trigram and script stands in each language, over all rows of a task."""
    seen: dict[str, np.ndarray] = {}
    size = GRAMS + 1 + len(SCRIPT_NAMES)
    for batch in batches:
        langs, row = batch.column(0).to_pylist(), 0
        for part in slices(batch.column(1)):
            letters = _Letters(part)
            names, which = np.unique(np.array(langs[row:row + len(part)], object).astype(str), return_inverse=True)
            row += len(part)
            of_gram = np.repeat(which, np.diff(letters.bounds))
            counts = np.bincount(of_gram * size + letters.grams, minlength=len(names) * size)
            counts += np.bincount(np.repeat(which, letters.counts) * size + GRAMS + 1 + letters.scripts,
                                  minlength=len(names) * size)
            for name, found in zip(names, counts.reshape(len(names), size), strict=True):
                seen[name] = seen.get(name, 0) + found
    for lang, counts in seen.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([str(lang)] * len(used)), pa.array(used.astype(np.int32)), pa.array(counts[used])], ["lang", "gram", "n"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Model:
    """Counts trigrams over all rows that have a language; what reaches the driver is bounded by
    the number of languages times 65,555 counts."""
    rows = labelled.where(F.col(lang).isNotNull()).select(F.col(lang).cast("string").alias("lang"), letters_of(text))
    counts = (rows.mapInArrow(_count_grams, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.zeros((GRAMS + 1 + len(SCRIPT_NAMES), max(1, len(langs))))
    table[counts["gram"], [langs.index(x) for x in counts["lang"]]] = counts["n"]
    grams = table[:GRAMS] + 0.2
    unseen = np.log(0.2 / grams.sum(axis=0))
    grams = np.vstack([np.log(grams / grams.sum(axis=0)), np.zeros(grams.shape[1])]).astype(np.float32)
    usual = (table[:GRAMS] * grams[:GRAMS]).sum(axis=0) / np.maximum(1, table[:GRAMS].sum(axis=0))
    share = table[GRAMS + 1:] / np.maximum(1, table[GRAMS + 1:].sum(axis=0))
    known = share >= MIN_SCRIPT_SHARE
    return Model(langs, grams, np.where(known | ~known.any(axis=1, keepdims=True), 0, -1e3).astype(np.float32),
                 unseen, np.maximum(usual - unseen, 1e-9))


def best_labels(scores: np.ndarray, first: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """For each word the label on the best path through its text; ``scores`` has a row per word."""
    walk = [places for places, _ in steps(first, counts)]
    reached, best = np.zeros(scores.shape), None
    for places in walk:
        if best is not None:
            best = best[: len(places)]
            best = np.maximum(best, best.max(axis=1, keepdims=True) - penalty)
        best = scores[places].astype(np.float64) if best is None else best + scores[places]
        reached[places] = best

    top = reached.argmax(axis=1)
    stays = reached >= reached.max(axis=1, keepdims=True) - penalty
    del reached
    path, label = top.copy(), top[:0]
    for places in reversed(walk):
        # Texts that end here start from their best label, the others come from the word after.
        before = places[: len(label)]
        path[before] = np.where(stays[before, label], label, top[before])
        label = path[places]
    return path


def word_scores(grams: np.ndarray, begin: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The summed rows of ``table`` for the trigrams of each word, looked up for some of the words at a time."""
    scores, ends = np.empty((len(begin), table.shape[1]), table.dtype), np.append(begin, len(grams))
    for a in range(0, len(begin), WORDS_AT_ONCE):
        b = min(a + WORDS_AT_ONCE, len(begin))
        np.add.reduceat(table[grams[ends[a]:ends[b]]], begin[a:b] - begin[a], axis=0, out=scores[a:b])
    return scores


def _label(texts: pa.Array, model: Model, penalty: float) -> pa.Array:
    letters, n = _Letters(texts), len(texts)
    if not len(letters.begin) or not model.langs:
        spans = pa.array([[]] * n, _SPAN_TYPE)
        return pa.StructArray.from_arrays([pa.array(["und"] * n), pa.array([0.0] * n), pa.array([0.0] * n), spans], fields=list(_RESULT_TYPE))
    fits = word_scores(letters.grams, letters.begin, model.grams)
    path = best_labels(fits + model.scripts[letters.scripts], letters.first, letters.counts, penalty)

    owner = np.repeat(np.arange(n), letters.counts)
    width = np.diff(np.append(letters.begin, len(letters.grams)))
    share = np.bincount(owner * len(model.langs) + path, width, n * len(model.langs)).reshape(n, -1)
    some = letters.counts > 0
    names = np.array([*model.langs, "und"], object)
    lang = names[np.where(some, share.argmax(axis=1), -1)]
    score = np.where(some, share.max(axis=1) / np.maximum(1, share.sum(axis=1)), 0.0)

    n_letters = np.add.reduceat(letters.grams < GRAMS, letters.begin, dtype=np.int64)
    above = fits[np.arange(len(path)), path] - n_letters * model.unseen[path]
    fit = np.where(some, np.bincount(owner, above, n) / np.maximum(1e-9, np.bincount(owner, n_letters * model.above[path], n)), 0.0)

    starts = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    spans = pa.StructArray.from_arrays(
        [pa.array((starts - letters.first[owner[starts]]).astype(np.int32)),
         pa.array(np.diff(np.append(starts, len(path))).astype(np.int32)), pa.array(names[path[starts]], pa.string())],
        fields=list(_SPAN_TYPE.value_type))
    offsets = np.searchsorted(owner[starts], np.arange(n + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(lang, pa.string()), pa.array(score), pa.array(fit), pa.ListArray.from_arrays(pa.array(offsets), spans, type=_SPAN_TYPE)],
        fields=list(_RESULT_TYPE))


def identify_languages(docs: DataFrame, model: Model, text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """All documents, with ``language``: the language of most letters as ``lang``, their share as
    ``score``, how well the words ``fit`` the languages of their spans, and the ``spans`` of words
    in one language.

    ``fit`` is the mean score of a letter, on a scale from 0, where no trigram was ever seen in the
    language, to 1 for the texts that it was learnt from.

    Words are runs of letters.  A text without letters (marks alone are none), an empty or a null text is ``und`` with
    score and fit 0 and no spans.  An input column named ``language`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    size = WALK_BYTES * MANY_LANGUAGES // max(MANY_LANGUAGES, len(model.langs))

    @F.arrow_udf(SPANS)
    def label(texts: pa.Array) -> pa.Array:
        return by_slices(texts, lambda part: _label(part, shared.value, penalty), _RESULT_TYPE, size)

    return docs.withColumn("language", label(letters_of(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of those that name one."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 5) == 0)
    model = learn_languages(docs.where(~F.col("held_out")))
    return (identify_languages(docs, model)
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), F.col("language.score"),
                    F.col("language.spans")))
