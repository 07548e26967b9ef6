"""Numbering rows in a global order without putting them all in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.session import checkpoint_root


def number_rows(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """All rows, with their place from 1 in ``order`` as the column ``name``.

    The numbering is a global sort into ranges, a count per range (one small row
    per partition), running offsets over those counts, and a position inside each
    range.  The sorted rows are checkpointed so both passes see one order.
    """
    checkpoint_root(rows.sparkSession)
    tagged = (rows.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                          F.monotonically_increasing_id().alias("_pos")).checkpoint(eager=True))
    per_part = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_pos") - F.col("_first") + 1
    return tagged.join(F.broadcast(offsets), "_part").select(*rows.columns, place.alias(name))
