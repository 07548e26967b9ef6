"""Finding documents whose texts are the same but for white space.

A text that a third of all documents share must not meet in one task.  Copies
are therefore combined in three steps: within each input partition, then
within each salted share of a digest, then between the few winners that the
shares leave.  Every step groups by the whole squeezed text, not by its digest
alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerflow.llm.common import WHITESPACE, documents, text_of

RESULTS = ("text_sha256", "keep_id", "group_size", "kept")


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", salts: int = 32) -> DataFrame:
    """All documents, with the group of equal texts that each belongs to.

    Texts are equal if they are identical without white space; null counts as empty.  Adds
    ``text_sha256`` (of the text without white space), ``keep_id`` (the longest original text
    stays, then the smallest id), ``group_size`` and ``kept``, which is true for one row of each
    group, also where rows repeat.  These replace input columns of the same names.  A row
    without an id stays only if all rows of its group lack one.
    """
    docs = docs.drop(*RESULTS)
    squeezed = reduce(lambda c, space: F.replace(c, F.lit(space)), WHITESPACE, text_of(text))
    rows = docs.withColumns({"__text": squeezed, "__size": -F.char_length(text_of(text)),
                             "__salt": F.pmod(F.xxhash64(doc_id), F.lit(salts))})
    rows = rows.withColumns({"text_sha256": F.sha2(F.col("__text"), 256), "__tail": F.xxhash64("__text")})

    best = F.struct("__size", F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"))
    shares = (rows.groupBy("text_sha256", "__tail", "__salt", "__text")
              .agg(F.min(best).alias("best"), F.count("*").alias("n")))
    group = Window.partitionBy("text_sha256", "__tail", "__text")
    winners = shares.select("text_sha256", "__tail", "__salt", F.min("best").over(group).alias("__best"),
                            F.sum("n").over(group).alias("group_size"))

    keys = ["text_sha256", "__tail", "__salt"]
    repeats = Window.partitionBy(*keys, doc_id).orderBy("__size")
    return (rows.drop("__text").join(winners, keys)
            .withColumns({"keep_id": F.col("__best.id"), "__repeat": F.row_number().over(repeats)})
            .withColumn("kept", F.col(doc_id).eqNullSafe(F.col("keep_id")) & (F.col("__repeat") == 1))
            .select(*docs.columns, *RESULTS))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of its exact copies stays."""
    return (mark_copies(documents(spark, data_dir))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))
