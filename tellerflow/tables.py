"""Reading entity tables and the staged view of them.

A folder of extracts holds one ``<entity>.parquet`` per table, in the raw
layout: the data columns in file order, then the three lineage columns.
"Staged" here means what one staging load into an empty staging layer
gives: the distinct rows over the data columns, lineage ignored.  Rows that
share a key but differ elsewhere all stay (the load never picks a winner).
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerflow.schemas import ENTITIES, RAW_LINEAGE, Entity, entity


def few_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType) -> DataFrame:
    """Some log or status rows as one partition, handed over as a table so that no Python worker has to start for them."""
    columns = [[row[i] for row in rows] for i in range(len(schema))]
    arrow = to_arrow_schema(schema)
    table = pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)
    return spark.createDataFrame(table, schema).coalesce(1)


def extract_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of an extract folder, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(extract_path(data_dir, name))


def raw_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw-layer rows of an entity: data columns typed as registered, then lineage."""
    e = entity(name)
    df = read_extract(spark, data_dir, name)
    cols = [F.col(c).cast(t).alias(c) for c, t in e.columns]
    cols += [F.col(c) for c in RAW_LINEAGE if c in df.columns]
    return df.select(cols)


def staged(df: DataFrame, e: Entity | str) -> DataFrame:
    """Distinct rows over the entity's data columns (one load into empty staging)."""
    e = ENTITIES[e] if isinstance(e, str) else e
    return df.select(*e.data_columns).distinct()


def staged_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staged(raw_rows(spark, data_dir, name), name)
