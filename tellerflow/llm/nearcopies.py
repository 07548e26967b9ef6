"""Near copies by min-hashes in tensored bands.

Two documents are likely to agree on a min-hash in so far as their sets of word runs
agree.  Tables that bring near copies together need keys of several min-hashes, and
many such keys.  Here a key is a pair: one tuple from each of two small
collections.  Seven tuples in each give 49 tables for the price of 28 min-hashes,
instead of 196.  Documents at the least similarity miss each other in all tables once in
4,000 times, closer ones far less often.

Documents with equal sets are one class.  Classes that share a table's key are first
compared with the most typical of them, which is enough to join a large group of near copies.
Where that leaves a key's classes apart, those are compared that share one of their
rarest runs, which no linked pair lacks.  Every link is confirmed on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, text_of, written
from tellerflow.llm.overlap import BROADCAST_IDS, TEXT_KEY, components, keyed
from tellerflow.llm.textcols import Words, by_slices, mix, slices

WIDTH = 3
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 85
#: Tuples in each of the two collections, and min-hashes in a tuple.
TUPLES, DEPTH = 7, 2

_SALTS = mix(np.arange(1, WIDTH + 1, dtype=np.uint64))
_HASHES = mix(np.arange(1, 4 * TUPLES * DEPTH + 1, dtype=np.uint64) * np.uint64(0xA24BAED4963EE407)).reshape(2, -1)
_FACTORS, _MASKS = _HASHES[0] | np.uint64(1), _HASHES[1]


def word_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each text's distinct runs of words, where its first one is, and how many it has.

    A text with fewer words than a run has them all as one.
    """
    words = Words(texts)
    owner = words.owner()
    left = (words.first + words.counts)[owner] - np.arange(len(owner))
    ahead = np.append(words.hashes, np.zeros(WIDTH, np.uint64))
    runs = sum((np.where(left > k, mix(ahead[k:k + len(owner)] ^ _SALTS[k]), np.uint64(0)) for k in range(WIDTH)), np.zeros(len(owner), np.uint64))
    whole = (left >= WIDTH) | (np.arange(len(owner)) == words.first[owner])
    runs, owner = mix(runs[whole]), owner[whole]
    order = np.lexsort((runs, owner))
    runs, owner = runs[order], owner[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
    sizes = np.bincount(owner[new], minlength=len(texts))
    return runs[new], np.cumsum(sizes) - sizes, sizes


def _tuples(runs: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, which is not empty, the tuples of both collections as one number each."""
    least = np.stack([np.minimum.reduceat((runs ^ mask) * factor, first) for factor, mask in zip(_FACTORS, _MASKS, strict=True)], axis=1) \
        if len(first) else np.zeros((0, len(_MASKS)), np.uint64)
    least = mix(least).reshape(len(first), 2 * TUPLES, DEPTH)
    return mix(sum((least[:, :, k] * _FACTORS[k] for k in range(1, DEPTH)), least[:, :, 0]))


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        start = 0
        for part in slices(batch.column(2)):
            runs, first, sizes = word_runs(part)
            sums = np.append(np.zeros(1, np.uint64), np.cumsum(mix(runs), dtype=np.uint64))
            classes = mix(sums[first + sizes] - sums[first] + sizes.astype(np.uint64))
            some = sizes > 0
            ends = np.append(0, np.cumsum(np.where(some, 2 * TUPLES, 0))).astype(np.int32)
            tuples = pa.ListArray.from_arrays(pa.array(ends), pa.array(_tuples(runs, first[some]).ravel().view(np.int64)))
            own = batch.slice(start, len(part))
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(classes.view(np.int64)), pa.array(sizes.astype(np.int64)), tuples],
                                             [*TEXT_KEY, "class", "n", "tuples"])
            start += len(part)


def _set(texts: pa.Array) -> pa.Array:
    runs, first, _ = word_runs(texts)
    return pa.ListArray.from_arrays(pa.array(np.append(first, len(runs)).astype(np.int32)), pa.array(runs.view(np.int64)))


def _sets(texts: pa.Array) -> pa.Array:
    return by_slices(texts, _set, pa.list_(pa.int64()))


def _possible(n: str, common: str, other_n: str, other_common: str) -> Column:
    """Whether two sets can be linked: no more runs are in both than either shares with any other set."""
    most = F.least(common, other_common)
    return 100 * most >= PERCENT * (F.col(n) + F.col(other_n) - most)


def _whole_sets(texts: DataFrame, sketches: DataFrame, ids: DataFrame) -> DataFrame:
    """``class`` and ``runs``, the whole set, of the classes in ``ids``, each from one of its texts, written down."""
    ids = written(sketches.join(ids, "class").groupBy("class").agg(F.min(F.struct(*TEXT_KEY)).alias("of")).select("class", "of.*"), "near-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return written(keyed(texts).join(ids, list(TEXT_KEY)).dropDuplicates(["class"])
                   .select("class", F.arrow_udf(_sets, "array<long>")("text").alias("runs")), "near-sets")


def _own_runs(sets: DataFrame) -> DataFrame:
    """``class`` and ``own``, how many runs it has to itself, where it has any."""
    return (sets.select("class", F.explode("runs").alias("run")).groupBy("run").agg(F.count("*").alias("n"), F.min("class").alias("class"))
            .where("n = 1").groupBy("class").agg(F.count("*").alias("own")))


def _pairs_by_rare_runs(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of classes with different roots that can be linked.

    Linked sets are so alike that one of the rarest few runs of each is in both, and that there is
    room for enough other runs in common behind the first.
    """
    runs = sets.join(apart, "class").select("class", "n", "root", F.explode("runs").alias("run"))
    times = runs.groupBy("run").agg(F.count("*").alias("times")).where("times > 1")
    rarest = F.expr(f"slice(sort_array(collect_list(struct(coalesce(times, 1) as times, run))), 1, cast(any_value(n) - ceil({PERCENT} * any_value(n) / 100) + 1 as int))")
    first = runs.join(times, "run", "left").groupBy("class", "n", "root").agg(rarest.alias("rarest"))
    placed = written(first.select("class", "n", "root", F.posexplode("rarest").alias("place", "one")).where("one.times > 1")
                     .select("one.run", "class", "n", "root", "place"), "near-rare")
    other = placed.select("run", *[F.col(c).alias(f"{c}_b") for c in ("class", "n", "root", "place")])
    room = f"least(n - place, n_b - place_b) >= ceil({PERCENT} * (n + n_b) / {100 + PERCENT})"
    return (placed.join(other, "run").where(f"class < class_b and root <> root_b and {room}")
            .select(F.col("class").alias("a"), F.col("class_b").alias("b")).distinct())


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of classes that are linked by their whole sets, written down."""
    both = (pairs.join(sets.withColumnsRenamed({"class": "a", "runs": "of_a"}), "a").join(sets.withColumnsRenamed({"class": "b", "runs": "of_b"}), "b")
            .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"), F.size(F.array_intersect("of_a", "of_b")).alias("common")))
    return written(both.where(f"100 * common >= {PERCENT} * (sizes - common)").select("a", "b"), "near-links")


def _linked_classes(texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each class that is linked with another."""
    pairs = f"flatten(transform(sequence(0, {TUPLES - 1}), i -> transform(sequence({TUPLES}, {2 * TUPLES - 1}), j -> xxhash64(i, j, tuples[i], tuples[j]))))"
    keys = sketches.where("n > 0").dropDuplicates(["class"]).select("class", "n", F.explode(F.expr(pairs)).alias("key"))
    # Least and greatest are found before rows of a key meet, and a join can split those of a frequent one.
    shared = keys.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("members")).where("low <> high")
    met = written(keys.join(shared.select("key", "members"), "key"), "near-keys")
    sets = _whole_sets(texts, sketches, met.select("class").distinct())
    # Copies with many changes of their own can't be linked; without them a large group has few pairs left to compare.
    met = met.join(_own_runs(sets), "class", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
    met = written(met.where(_possible("n", "common", "common", "common")).drop("own"), "near-met")

    # The text that copies were made of has the fewest runs to itself and meets most of them: it is the one to compare with.
    typical = met.groupBy("class").agg(F.sum("members").alias("weight"))
    centre = (met.join(typical, "class").groupBy("key").agg(F.max(F.struct((F.col("common") / F.col("n")).alias("share"), "weight", "class", "n", "common")).alias("top"))
              .select("key", *[F.col(f"top.{c}").alias(f"{c}_b") for c in ("class", "n", "common")]))
    stars = (met.join(centre, "key").where("class <> class_b").where(_possible("n", "common", "n_b", "common_b"))
             .select(F.least("class", "class_b").alias("a"), F.greatest("class", "class_b").alias("b")).distinct())
    stars = written(stars, "near-stars")
    links = _confirmed(stars, sets)
    joined = components(links).withColumnRenamed("node", "class")

    rooted = met.join(joined, "class", "left").select("key", "class", "n", F.coalesce("root", "class").alias("root"))
    split = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("key")
    apart = written(rooted.join(split, "key").select("class", "n", "root").distinct(), "near-apart")
    rest = _pairs_by_rare_runs(apart, sets).join(stars, ["a", "b"], "left_anti")
    return components(links.union(_confirmed(written(rest, "near-rest"), sets)))


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with ``n_shingles``, ``component_id``, the smallest id that links lead to, and ``kept``.

    A document's set holds its distinct runs of three words, A-Z in lower case; fewer words are one
    run.  Two documents are linked if 100 times their common runs are at least 85 times all runs of
    either.  One without words (null, empty or white space) is linked with none and has its own id.
    ``kept`` marks the document whose id is the smallest; repeated rows are all marked alike, and one
    without an id is never marked.  The new columns replace input columns of the same names, and
    columns named as in ``TEXT_KEY`` are dropped.
    """
    docs = docs.drop("n_shingles", "component_id", "kept", *TEXT_KEY)
    texts = docs.select(text_of(text).alias("text"))
    sketches = written(keyed(texts).select(*TEXT_KEY, "text").mapInArrow(
        _sketches, "text_hash long, text_bytes int, class long, n long, tuples array<long>"), "near-sketches")
    roots = _linked_classes(texts, sketches)

    members = docs.withColumns({"text_hash": F.xxhash64(text_of(text)), "text_bytes": F.octet_length(text_of(text))})
    rooted = (sketches.groupBy(*TEXT_KEY).agg(F.any_value("class").alias("node"), F.any_value("n").alias("n_shingles"))
              .join(roots, "node", "left").select(*TEXT_KEY, "n_shingles", F.coalesce("root", "node").alias("_root")))
    lowest = (members.groupBy(*TEXT_KEY).agg(F.min(doc_id).alias("_id")).join(rooted, list(TEXT_KEY))
              .groupBy("_root").agg(F.min("_id").alias("_lowest")))
    found = members.join(rooted.join(lowest, "_root"), list(TEXT_KEY))
    own = F.when(F.col("n_shingles") > 0, F.col("_lowest")).otherwise(F.col(doc_id))
    return (found.withColumn("component_id", own).withColumn("kept", F.coalesce(F.col(doc_id) == F.col("component_id"), F.lit(False)))
            .select(*docs.columns, "n_shingles", "component_id", "kept"))


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of each document, and whether it is the one to keep."""
    return group_near_copies(documents(spark, data_dir).select("doc_id", "text")).drop("text")
