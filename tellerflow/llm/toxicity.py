"""Scoring texts for toxicity with a sparse linear model.

Words, pairs of neighbours and pairs with one word between are hashed into a
fixed number of buckets.  FTRL-proximal learning gives each bucket its own
learning rate and keeps weights at zero until the evidence for them outweighs
the L1 term, so the model is a short list of buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.common import documents, fold, materialized, text_of
from tellerflow.llm.textcols import Words, by_slices, mix, slices, sums_by

BUCKETS = 1 << 20
#: Rows that a model is fitted on at most, on average; they meet in one task.
TRAINING_ROWS = 30_000
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 2.0, 0.1, 3


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
    """The buckets of all features of some texts, and the text that each belongs to."""
    words = Words(texts, plain=True)
    owner, h = words.owner(), words.hashes
    parts, owners = [h], [owner]
    for gap, salt in ((1, 0x51ED2701), (2, 0x2545F491)):
        same = owner[gap:] == owner[:-gap]
        parts.append(mix(h[:-gap] * np.uint64(3) + h[gap:] + np.uint64(salt))[same])
        owners.append(owner[gap:][same])
    return (np.concatenate(parts) >> np.uint64(44)).astype(np.int32), np.concatenate(owners), len(texts)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row = 0
        for part in slices(batch.column("words")):
            buckets, owner, n = _features(part)
            both = np.unique(owner.astype(np.int64) << 20 | buckets)
            offsets = np.searchsorted(both >> 20, np.arange(n + 1)).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(offsets), pa.array((both & (BUCKETS - 1)).astype(np.int32)))
            labels = batch.column("label").slice(row, n)
            row += n
            yield pa.RecordBatch.from_arrays([labels, batch.column("place").slice(row - n, n), found], ["label", "place", "buckets"])


def fit_ftrl(rows: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of all buckets, and the bias, after ``EPOCHS`` rounds over the rows in order."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == BUCKETS, 0.0, L1)
        return np.where(np.abs(z[at]) <= pull, 0.0,
                        -(z[at] - np.sign(z[at]) * pull) / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(EPOCHS):
        for buckets, label in zip(rows, labels, strict=True):
            at = np.append(buckets, BUCKETS)
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / ALPHA * w
            n[at] = grown
    w = weights(np.arange(BUCKETS + 1))
    return w[:-1], float(w[-1])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    places, labels, rows = [], [], []
    for batch in batches:
        places += batch.column("place").to_pylist()
        labels += batch.column("label").to_pylist()
        rows += [x.values.to_numpy() for x in batch.column("buckets")]
    order = sorted(range(len(rows)), key=lambda i: (places[i], len(rows[i]), labels[i]))
    w, bias = fit_ftrl([rows[i] for i in order], np.array([labels[i] for i in order], float))
    used = np.flatnonzero(w)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1).astype(np.int32)), pa.array(np.append(w[used], bias))],
                                     ["bucket", "weight"])


def learn_toxicity(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
                   max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``bucket`` and ``weight`` of the model, the bias under bucket -1.

    Learns from rows with a 0 or 1 in ``label``.  Of more than ``max_rows`` a sample of about that
    many is drawn by the hash of the id.  Without any such row the model is empty.
    """
    labelled = labelled.where(F.col(label).isin(0, 1))
    n = labelled.count()
    place = F.xxhash64(F.col(doc_id).cast("string"), F.lit(7))
    share = min(1.0, max_rows / max(1, n))
    sample = labelled.where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20))
    rows = sample.select(F.col(label).cast("int").alias("label"), place.alias("place"), text_of(text).alias("words"))
    return (rows.mapInArrow(_feature_rows, "label int, place long, buckets array<int>")
            .repartition(1).mapInArrow(_fit, "bucket int, weight double")) if n else (
        labelled.sparkSession.createDataFrame([], "bucket int, weight double"))


def score_toxicity(docs: DataFrame, model: DataFrame, text: str = "text") -> DataFrame:
    """All documents, with ``toxicity``: the chance, from 0 to 1, that a text is toxic.

    Each feature counts once for a text, however often it stands there.  An empty or null text
    has the score of the bias alone; without a model all scores are 0.5.  The model has at most
    a row for each bucket (12 MB), which is sent to every executor.
    """
    rows = model.toPandas()
    weights, bias = np.zeros(BUCKETS, np.float32), float(rows["weight"][rows["bucket"] < 0].sum())
    rows = rows[rows["bucket"] >= 0]
    weights[rows["bucket"]] = rows["weight"]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(texts: pa.Array) -> pa.Array:
        buckets, owner, n = _features(texts)
        used = shared.value[buckets] != 0
        both = np.unique(owner[used].astype(np.int64) << 20 | buckets[used])
        total = bias + sums_by(both >> 20, shared.value[both & (BUCKETS - 1)], n)
        return pa.array(1 / (1 + np.exp(-np.clip(total, -500, 500))))

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return by_slices(texts, score, pa.float64())

    return docs.withColumn("toxicity", scores(text_of(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text").withColumn("held_out", fold("doc_id", 3) == 1)
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic")
    model = materialized(learn_toxicity(docs.where(~F.col("held_out")).join(labels, "doc_id")))
    return (score_toxicity(docs, model)
            .select("doc_id", "held_out", F.col("toxicity").alias("score"),
                    F.when(F.col("toxicity") >= 0.7, 1).otherwise(0).alias("predicted")))
