"""Mixing sources to target weights.

Each source is to give a set share of the training words.  Its documents are
put in an order of random keys, and the mix takes them from the front until
the source's budget is spent, going round again where the budget exceeds the
source.  The order is cut into equal ranges of keys, so that running totals
are summed range by range and no source, however large, meets in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerflow.llm.common import count_words, documents, key_of, text_of

#: Leading bits of a random key that name its range: 4096 ranges in each source.
RANGE_BITS = 12
RESULTS = ("size", "source_size", "target", "taken", "epochs", "last_words")


def rotating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), source: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights in turn to the sources in order, the missing source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights) + 1)
    return docs.select(F.col(source).alias("source")).distinct().select("source", choice.alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: float = 3) -> DataFrame:
    """``key``, ``source_size`` and ``target`` of each source; there is one row for each.

    The words of all sources are shared out by weight.  No target exceeds ``max_epochs`` times
    its source; what is cut off goes to the others by weight.  The sources that reach their cap
    are those with the least words for their weight, so one pass in that order finds the common
    level of the rest.  A source without a weight gets nothing.
    """
    weights = weights.groupBy(key_of("source").alias("key")).agg(F.max("weight").cast("double").alias("weight"))
    rows = (sizes.join(weights, "key", "left")
            .withColumns({"weight": F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)),
                          "cap": max_epochs * F.col("source_size").cast("double")}))
    by_need = Window.orderBy(F.expr("cap / nullif(weight, 0)").asc_nulls_last(), "key")
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    rows = rows.withColumns({"__left": left, "__weight": F.sum("weight").over(after)})
    level = F.max(F.expr("__left / nullif(__weight, 0)")).over(everything)
    target = F.least("cap", F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return rows.withColumn("target", target).select("key", "source_size", "target")


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", max_epochs: float = 3) -> DataFrame:
    """All documents, with the words that the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (of its source), ``taken`` (words, repeats
    counted), ``epochs`` (how often the mix holds the whole text) and ``last_words`` (how many
    words of it the last, partial round takes).  These replace input columns of the same names.
    The words taken of a source add up to its target, rounded down.  A null text has no words;
    documents without a source are one source.  The order depends only on ids and texts, so
    reruns agree.
    """
    docs = docs.drop(*RESULTS)
    order = F.xxhash64(F.col(doc_id).cast("string"), text_of(text))
    rows = docs.withColumns({"__key": key_of(source), "__order": order, "size": count_words(text)})
    rows = rows.withColumn("__range", F.shiftrightunsigned("__order", 64 - RANGE_BITS))

    ranges = rows.groupBy("__key", "__range").agg(F.sum("size").alias("range_size"))
    sizes = ranges.groupBy(F.col("__key").alias("key")).agg(F.sum("range_size").alias("source_size"))
    earlier = Window.partitionBy("__key").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.withColumn("__start", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)))
              .join(source_targets(sizes, weights, max_epochs).withColumnRenamed("key", "__key"), "__key")
              .drop("range_size"))

    within = (Window.partitionBy("__key", "__range").orderBy("__order", doc_id)
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.col("__start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.floor("target").cast("long")
    return (rows.join(starts, ["__key", "__range"])
            .withColumns({"__before": before,
                          "epochs": F.coalesce(F.expr("cast(floor(target) as bigint) div nullif(source_size, 0)"), F.lit(0))})
            .withColumn("last_words", F.greatest(F.lit(0), F.least(
                F.col("size"), budget - F.col("epochs") * F.col("source_size") - F.col("__before"))))
            .withColumn("taken", F.col("size") * F.col("epochs") + F.col("last_words"))
            .select(*docs.columns, *RESULTS))


def mixed_documents(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", max_epochs: float = 3) -> DataFrame:
    """The mix itself: a row for each time that it holds a document, numbered by ``epoch`` from 1.

    The text where a source's budget ends is cut after the last word that fits.
    """
    mixed = mix_sources(docs.drop("epoch"), weights, doc_id, text, source, max_epochs)
    rounds = F.sequence(F.lit(1), (F.col("epochs") + F.when(F.col("last_words") > 0, 1).otherwise(0)).cast("int"))
    partial = (F.col("epoch") > F.col("epochs")) & (F.col("last_words") < F.col("size"))
    words = F.split(text_of(text), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    indent = F.when(text_of(text).rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    front = F.array_join(F.slice(words, F.lit(1), (F.col("last_words") + indent).cast("int")), "")
    return (mixed.where("taken > 0").withColumn("epoch", F.explode(rounds))
            .withColumn(text, F.when(partial, front).otherwise(F.col(text)))
            .select(*[c for c in docs.columns if c != "epoch"], "epoch"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of each document in a mix that weighs the sources 5, 2 and 1 in turn."""
    docs = documents(spark, data_dir)
    return (mix_sources(docs, rotating_weights(docs))
            .select("doc_id", "size", "source_size", "target", "taken", "source", "epochs"))
