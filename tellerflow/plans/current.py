"""The current layer: one table per entity with one row per business key.

Staging never changes a staged row, so it keeps a key's first version.  The
current tables ``cur<Entity>`` hold its latest one instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.versions import IMPORTED, current_rows
from tellerflow.schemas import entity
from tellerflow.session import checkpoint_root
from tellerflow.warehouse import Warehouse


def merge_current(wh: Warehouse, name: str, raw: DataFrame) -> DataFrame:
    """Merge raw rows of an entity into its current table; merging them again changes nothing.

    The table keeps each row's import time and drop day, by which later rows are judged.
    """
    e = entity(name)
    table = "cur" + e.pascal
    if wh.exists(table):
        checkpoint_root(wh.spark)
        kept = wh.table(table).withColumn("_file_date", F.date_format("_drop_day", "yyyyMMdd"))
        raw = raw.select(*e.data_columns, IMPORTED, "_file_date").unionByName(kept.drop("_drop_day"))
        wh.overwrite(table, current_rows(raw, e.keys[0], e.data_columns).checkpoint())
    else:
        wh.overwrite(table, current_rows(raw, e.keys[0], e.data_columns))
    return wh.table(table)
