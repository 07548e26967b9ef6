"""Filling a warehouse's raw layer from extract tables that are already parsed.

An extract folder holds the raw layer of each entity as Parquet (data
columns and lineage).  ``raw<Entity>`` is attached to those files and reads them
where they are.  Only a part of an extract, or one that a stream is to read, is
copied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import types as T

from tellerflow.schemas import DATA_ENTITY_NAMES, RAW_LINEAGE, entity
from tellerflow.tables import extract_path, raw_rows
from tellerflow.warehouse import Warehouse

RAW_LINEAGE_TYPES = {"_imported_at": T.TimestampNTZType(), "_source_file": T.StringType(),
                     "_file_date": T.StringType()}


def raw_schema(name: str) -> T.StructType:
    e = entity(name)
    return T.StructType(list(e.struct().fields) + [T.StructField(c, RAW_LINEAGE_TYPES[c], True) for c in RAW_LINEAGE])


def seed_raw(spark: SparkSession, wh: Warehouse, data_dir: str, names: Iterable[str] = DATA_ENTITY_NAMES,
             where: Column | None = None, copy: bool = False) -> None:
    """Give the warehouse each entity's extract as its raw table; with ``where`` or ``copy`` as an append."""
    for name in names:
        table = entity(name).raw_table
        if where is None and not copy:
            wh.attach(table, extract_path(data_dir, name), raw_schema(name))
            continue
        df = raw_rows(spark, data_dir, name)
        wh.create(table, raw_schema(name))
        wh.append(table, df if where is None else df.where(where))
