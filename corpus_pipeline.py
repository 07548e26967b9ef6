"""Turning raw documents into a training mix, stage by stage.

Each stage works on all that the one before kept.  Its result is written as
Parquet before the next one reads it, so lost executors cost one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.llm.benchmarks import find_items
from tellerflow.llm.common import documents
from tellerflow.llm.languages import identify_languages, learn_languages
from tellerflow.llm.lines import drop_boilerplate
from tellerflow.llm.mixing import mixed_documents, rotating_weights
from tellerflow.llm.overlap import drop_similar
from tellerflow.session import scratch_path


def _recounted(docs: DataFrame) -> DataFrame:
    """With ``n_chars``, where there is one, as long as the text now is."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with letters whose words fit the languages they are in, be it one or several."""
    found = identify_languages(docs, learn_languages(docs))
    return found.where("language.lang <> 'und' and language.fit >= 0.5").select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that their source repeats."""
    return _recounted(drop_boilerplate(docs).select(*docs.columns))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_similar(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return find_items(docs, items).where(F.size("found_items") == 0).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: a row for each time that it holds a document, with its ``epoch``."""
    return _recounted(mixed_documents(docs, rotating_weights(docs)))


STAGES = [
    ("language identification", keep_languages),
    ("line deduplication", clean_lines),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("source mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix that all stages make of a folder's documents."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
