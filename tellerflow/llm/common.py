"""Small helpers that the document operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.session import checkpoint_root, scratch_path

#: A run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\x0b\f\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def text_of(column: str) -> Column:
    """The text as a string; null counts as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def count_words(column: str) -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def key_of(column: str) -> Column:
    """A value as a key that is never null, so that rows without a value form a group of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def fold(column: str, parts: int) -> Column:
    """Deals rows out by their id, the same way in every run: 0 to ``parts - 1``; 0 without an id."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % parts


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder; lost executors don't take them along."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame, label: str) -> DataFrame:
    """As ``materialized``, but as a Parquet table, which takes much less room."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
