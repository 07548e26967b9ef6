"""Linking documents that share most of their word shingles.

The overlaps of all documents are the product of the document by shingle matrix
with itself, which would be far too large to write out.  Sizes bound it: two
sets with a Jaccard similarity of 0.75 agree on so many shingles that, in any
fixed order of shingles, one of the first few of each is common to both.  Only
those columns are multiplied.  Frequent shingles come last in the order, so that
passages which many texts quote bring no pairs; a count of fixed size over all
texts tells which they are, and an error in it costs time, never a link.

Documents with the same set are one class.  In each column the classes meet the
most typical one first.  What that joins need not be compared again, so a large
group of near copies doesn't lead to all its pairs.  Then the pairs that are
still apart are compared, all of them, by their whole sets.  In a column of many
classes that leaves out pairs that can't be linked: shingles which one class has to
itself are in no other, so copies with many changes of their own are too far from all.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, materialized, text_of, written
from tellerflow.llm.textcols import Words, by_slices, mix, slices

WIDTH = 5
#: Links need 100 * intersection >= PERCENT * union.
PERCENT = 75
#: Counters for shingle frequencies, and how many of them make a row.
COUNTERS, BLOCK = 1 << 22, 1 << 16
#: Ids that may be sent to every executor to pick rows (8 MB); above that, the join shuffles.
BROADCAST_IDS = 1_000_000
#: Classes in a column that are paired directly; for those of a larger one, their own shingles are counted first.
CROWD = 256
CLASS = "class long, n long"
TEXT_KEY = ("text_hash", "text_bytes")


class Shingles(NamedTuple):
    """Distinct shingles of some texts, text by text in the order of ``ranks``."""

    hashes: np.ndarray
    first: np.ndarray
    sizes: np.ndarray


def _shingle_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All shingles with the text of each; a text with fewer words than one has them all as one."""
    salts = mix(np.arange(1, WIDTH + 1, dtype=np.uint64))
    padded = np.append(words.hashes, np.zeros(WIDTH, np.uint64))
    owner = words.owner()
    left = (words.first + words.counts)[owner] - np.arange(len(owner)) if len(owner) else owner
    total = np.zeros(len(owner), np.uint64)
    for k in range(WIDTH):
        total += np.where(left > k, mix(padded[k:k + len(owner)] ^ salts[k]), np.uint64(0))
    whole = (left >= WIDTH) | (np.arange(len(owner)) == words.first[owner])
    return mix(total[whole]), owner[whole]


def shingles_of(texts: pa.Array, levels: np.ndarray | None = None) -> Shingles:
    hashes, owner = _shingle_hashes(Words(texts))
    ranks = hashes >> np.uint64(6)
    if levels is not None:
        ranks |= levels[hashes & np.uint64(COUNTERS - 1)].astype(np.uint64) << np.uint64(58)
    order = np.lexsort((ranks, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
    sizes = np.bincount(owner[new], minlength=len(texts))
    return Shingles(hashes[new], np.cumsum(sizes) - sizes, sizes)


def _classes(found: Shingles) -> np.ndarray:
    """A number for each set that doesn't depend on the order; null texts and empty ones share one."""
    sums = np.zeros(len(found.hashes) + 1, np.uint64)
    np.cumsum(mix(found.hashes), out=sums[1:])
    total = sums[found.first + found.sizes] - sums[found.first]
    return mix(total + found.sizes.astype(np.uint64)).view(np.int64)


def _count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.int32)
    for batch in batches:
        for part in slices(batch.column(0)):
            np.add.at(counts, (_shingle_hashes(Words(part))[0] & np.uint64(COUNTERS - 1)).astype(np.intp), 1)
    blocks = np.minimum(counts, 255).astype(np.uint8).reshape(-1, BLOCK)
    if counts.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(blocks), dtype=np.int32)), pa.array([b.tobytes() for b in blocks])],
                                         ["block", "counts"])


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint8).astype(np.int64)
    for block, counts in total.items():
        yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()]), pa.array([int(counts.sum())])],
                                         ["block", "counts", "n"])


def _levels(counts: np.ndarray, mean: float) -> np.ndarray:
    above = (counts - mean) / np.sqrt(mean + 1)
    near = 5 * (np.minimum(above, 5) + 3)
    return np.clip(near + 2 * np.log2(np.maximum(above, 5) / 5), 0, 63).astype(np.uint8)


def frequency_levels(texts: DataFrame) -> np.ndarray:
    """For each counter how far its count is above the mean, from 0 to 63.

    Steps are a fifth of the deviation that chance alone brings, wider beyond five of those.  A
    counter is shared by shingles, so one that stands in a few texts already tends to come late.
    Tasks turn the counts into levels, so the driver gets one byte for each counter.
    """
    blocks = written(texts.mapInArrow(_count_blocks, "block int, counts binary").repartition("block")
                     .mapInArrow(_add_blocks, "block int, counts binary, n long"), "overlap-counts")
    mean = (blocks.agg(F.sum("n")).first()[0] or 0) / COUNTERS

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_levels(np.frombuffer(counts, np.int64), mean).tobytes() for counts in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["block", "levels"])

    levels = np.zeros((COUNTERS // BLOCK, BLOCK), np.uint8)
    for row in blocks.select("block", "counts").mapInArrow(rate, "block int, levels binary").collect():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _least_common(n: np.ndarray) -> np.ndarray:
    return -(-PERCENT * n // 100)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that ``links`` (``a``, ``b``) lead to.

    Nodes take the smallest label around them, then the label of their label, until none changes.
    """
    edges = materialized(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = materialized(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("root")))
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), F.col("root").alias("near")), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("root").alias("was"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = materialized(lower.join(jump, "root", "left")
                             .select("node", "was", F.least("root", "further").alias("root")))
        labels = moved.select("node", "root")
        if moved.where("root <> was").isEmpty():
            return labels


def _classify(texts: pa.Array) -> pa.Array:
    parts = [(_classes(found), found.sizes) for found in map(shingles_of, slices(texts))]
    columns = [np.concatenate([p[i] for p in parts] or [np.zeros(0, np.int64)]).astype(np.int64) for i in (0, 1)]
    return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["class", "n"])


def _whole_set(texts: pa.Array) -> pa.Array:
    found = shingles_of(texts)
    offsets = pa.array(np.append(found.first, len(found.hashes)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(found.hashes.view(np.int64)))


def _whole_sets(texts: pa.Array) -> pa.Array:
    return by_slices(texts, _whole_set, pa.list_(pa.int64()))


def keyed(texts: DataFrame) -> DataFrame:
    """With the hash and the length of each text, by which equal texts find each other."""
    return texts.withColumns({"text_hash": F.xxhash64("text"), "text_bytes": F.octet_length("text")})


def _sets_of(ids: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``class`` and ``shingles``, the whole set, of the classes in ``ids``, each from one of its texts."""
    ids = written(classes.join(ids, "class").groupBy("class").agg(F.min(F.struct(*TEXT_KEY)).alias("of")).select("class", "of.*"), "overlap-ids")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    return written(keyed(texts).join(ids, list(TEXT_KEY)).dropDuplicates(["class"])
                   .select("class", F.arrow_udf(_whole_sets, "array<long>")("text").alias("shingles")), "overlap-sets")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of classes whose whole sets are similar enough."""
    both = (pairs.join(sets.withColumnsRenamed({"class": "a", "shingles": "of_a"}), "a")
            .join(sets.withColumnsRenamed({"class": "b", "shingles": "of_b"}), "b")
            .select("a", "b", (F.size("of_a") + F.size("of_b")).alias("sizes"),
                    F.size(F.array_intersect("of_a", "of_b")).alias("common")))
    return written(both.where(f"100 * common >= {PERCENT} * (sizes - common)").select("a", "b"), "overlap-links")


def _verified(pairs: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    return _linked(pairs, _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), texts, classes))


def _with_roots(keys: DataFrame, links: DataFrame) -> DataFrame:
    """With the ``root`` that links lead each class to, or the class itself."""
    return (keys.join(components(links).withColumnRenamed("node", "class"), "class", "left")
            .withColumn("root", F.coalesce("root", "class")))


def _links_in_crowds(crowds: DataFrame, links: DataFrame, sets: DataFrame) -> DataFrame:
    """Links that join what ``links`` leave apart in columns of many classes.

    Neither shingles before the first common one nor those that a class has to itself are in
    both sets.  That tells which sizes of other sets a class can be linked with.  The text that
    copies were made of has the fewest shingles to itself, so all meet that one first.  Then
    classes of sizes that suit each other meet, but only those whose roots still differ.
    """
    own = (sets.select("class", F.explode("shingles").alias("one")).groupBy("one").agg(F.count("*").alias("times"), F.min("class").alias("class"))
           .where("times = 1").groupBy("class").agg(F.count("*").alias("own")))
    left = crowds.join(own, "class", "left").withColumn("own", F.coalesce("own", F.lit(0)))
    left = written(left.withColumn("most", F.expr("n - greatest(place, own)")).where(f"100 * most >= {PERCENT} * n")
                   .select("shingle", "class", "n", "own", "most"), "overlap-own")
    source = left.groupBy("shingle").agg(F.min(F.struct(F.expr("own / n"), "class")).alias("least")).select("shingle", F.col("least.class").alias("b"))
    stars = left.join(source, "shingle").where("class <> b").select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")).distinct()
    links = links.union(_linked(stars, sets))

    left = _with_roots(left, links)
    sizes = left.select("shingle", F.col("n").alias("n_b")).distinct()
    fits = written(left.join(sizes, "shingle").where(f"{100 + PERCENT} * most >= {PERCENT} * (n + n_b) and 100 * n_b >= {PERCENT} * n")
                   .select("shingle", "n", "n_b", "root", "class"), "overlap-fits")
    other = fits.select("shingle", F.col("n_b").alias("n"), F.col("n").alias("n_b"), F.col("root").alias("root_b"), F.col("class").alias("class_b"))
    pairs = (fits.join(other.drop("class_b").distinct(), ["shingle", "n", "n_b"]).where("root < root_b")
             .join(other, ["shingle", "n", "n_b", "root_b"])
             .select(F.least("class", "class_b").alias("a"), F.greatest("class", "class_b").alias("b")).distinct())
    return links.union(_linked(written(pairs, "overlap-rest"), sets))


def similar_classes(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each class of equal sets that is linked with another.

    ``classes`` has the class of each distinct text, by its ``TEXT_KEY``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(frequency_levels(texts))

    def columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for part in slices(batch.column(0)):
                found = shingles_of(part, shared.value)
                classes = _classes(found)
                fresh = np.array([n > 0 and c not in seen and not seen.add(c)
                                  for c, n in zip(classes.tolist(), found.sizes.tolist(), strict=True)], bool)
                take = np.where(fresh, found.sizes - _least_common(found.sizes) + 1, 0)
                row = np.repeat(np.arange(len(take)), take)
                place = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.hashes[found.first[row] + place].view(np.int64)), pa.array(classes[row]),
                     pa.array(found.sizes[row].astype(np.int32)), pa.array(place.astype(np.int32))],
                    ["shingle", "class", "n", "place"])

    keys = written(texts.mapInArrow(columns, "shingle long, class long, n int, place int"), "overlap-columns")
    # Sums are made before rows of a shingle meet, and a join can split those of a frequent one.
    size_and_place = F.shiftleft(F.col("n").cast("long"), 32).bitwiseOR(F.col("place"))
    shared_by = (keys.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("rows"),
                                             F.bit_xor(size_and_place).alias("both")).where("low <> high"))
    # Of two rows, what the sum without carry holds besides one is the other.
    keys = keys.join(shared_by, "shingle").withColumn("other_b", F.col("both").bitwiseXOR(size_and_place)).withColumns(
        {"n_b": F.shiftright("other_b", 32), "place_b": F.col("other_b").bitwiseAND(F.lit(2**32 - 1))})
    # The first common shingle leaves room for enough others behind it in both sets.
    room = f"least(n - place, n_b - place_b) >= ceil({PERCENT} * (n + n_b) / {100 + PERCENT})"
    # Where only two rows meet, that is a pair, and one of them is enough.
    met = written(keys.where(f"rows > 2 or class = low and {room}")
                  .select("shingle", "class", "n", "place", F.expr("if(rows = 2, high, null)").alias("other")).distinct(), "overlap-met")
    keys = met.where("other is null").drop("other")

    typical = keys.groupBy("class").agg(F.count("*").alias("weight"))
    centre = (keys.join(typical, "class").groupBy("shingle")
              .agg(F.max(F.struct("weight", "class", "n", "place")).alias("top"))
              .select("shingle", F.col("top.class").alias("b"), F.col("top.n").alias("n_b"), F.col("top.place").alias("place_b")))
    stars = (keys.join(centre, "shingle").where(f"class <> b and {room}")
             .select(F.least("class", "b").alias("a"), F.greatest("class", "b").alias("b")))
    stars = written(stars.union(met.where("other is not null").select("class", "other")).distinct(), "overlap-stars")

    links = _verified(stars, texts, classes)
    rooted = _with_roots(keys, links)
    split = rooted.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("members")).where("low <> high")
    apart = rooted.join(split.select("shingle", "members"), "shingle")
    crowds = written(apart.where(f"members > {CROWD}").select("shingle", "class", "n", "place"), "overlap-crowds")
    if not crowds.isEmpty():
        links = _links_in_crowds(crowds, links, _sets_of(crowds.select("class").distinct(), texts, classes))

    apart = apart.where(f"members <= {CROWD}")
    other = apart.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("class", "n", "place", "root")])
    rest = (apart.join(other, "shingle").where(f"class < class_b and root <> root_b and {room}")
            .select(F.col("class").alias("a"), F.col("class_b").alias("b")).distinct()
            .join(stars, ["a", "b"], "left_anti"))
    return components(links.union(_verified(written(rest, "overlap-rest"), texts, classes)))


def group_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with ``n_shingles``, ``set_id`` and ``component_id``, the smallest id that links lead to.

    A document's set holds its distinct runs of five words, A-Z in lower case; fewer words are
    one run.  Two documents are linked if 100 times their common runs are at least 75 times
    all runs of either.  A document without words is linked with none, nor is one without an
    id by its id: it gets the smallest id of its group, or null.  Documents with the same set
    have the same ``set_id``.  The three columns replace input columns of the same
    names, and columns named as in ``TEXT_KEY`` are dropped.
    """
    docs = docs.drop("n_shingles", "set_id", "component_id", *TEXT_KEY)
    texts = docs.select(text_of(text).alias("text"))
    classes = written(keyed(texts).select(*TEXT_KEY, F.arrow_udf(_classify, CLASS)("text").alias("set"))
                      .select(*TEXT_KEY, "set.class", "set.n").distinct(), "overlap-classes")
    roots = similar_classes(texts, classes)

    members = docs.withColumns({"text_hash": F.xxhash64(text_of(text)), "text_bytes": F.octet_length(text_of(text))})
    lowest = (members.groupBy(*TEXT_KEY).agg(F.min(doc_id).alias("id")).join(classes, list(TEXT_KEY))
              .join(roots, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class")))
    lowest = (lowest.join(lowest.groupBy("root").agg(F.min("id").alias("component_id")), "root")
              .select(*TEXT_KEY, F.col("n").alias("n_shingles"), F.col("class").alias("set_id"), "component_id"))
    return (members.join(lowest, list(TEXT_KEY))
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col(doc_id)))
            .select(*docs.columns, "n_shingles", "set_id", "component_id"))


def drop_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Of repeated rows one stays.  Documents without an id stay where their group has no other.
    """
    grouped = group_similar(docs, doc_id, text)
    return (grouped.where(F.col(doc_id).eqNullSafe(F.col("component_id")))
            .dropDuplicates([doc_id, "set_id"]).select(*docs.columns))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return group_similar(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "n_shingles", "component_id")
