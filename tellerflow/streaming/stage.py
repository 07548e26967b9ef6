"""Streaming staging: stage raw rows continuously as import batches arrive.

The staging table itself is the state: each micro-batch is staged against
it by the batch rule (a key is staged from its first import batch only), so
staged keys never expire and no streaming state grows.  Staged rows keep the
import batch that brought them.  An import batch may therefore be spread over
micro-batches, and a micro-batch may hold several.  Writes carry the micro-batch id as their load id and the insert
is computed against staging without that load, so a replay inserts nothing
twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tellerflow.operators.staging import BATCH, resumed_insert, stg_project
from tellerflow.schemas import entity
from tellerflow.streaming.tokens import ANY_AGE, write_token
from tellerflow.warehouse import Warehouse


def start_staging_stream(spark: SparkSession, wh: Warehouse, source: DataFrame, entity_name: str,
                         checkpoint: str, name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Stage the streaming DataFrame ``source`` (raw rows of one entity) into ``stg<Entity>``."""
    e = entity(entity_name)
    keys, cols = list(e.keys), e.data_columns
    name = name or f"stage-{e.name}"
    lineage = [T.StructField(c, t) for c, t in ((BATCH, T.TimestampNTZType()), ("_stg_loaded_at", T.TimestampNTZType()),
                                                ("_stg_source_table", T.StringType()))]
    wh.create(e.stg_table, T.StructType(e.struct().fields + lineage))
    wh.add_columns(e.stg_table, lineage)

    def stage(batch: DataFrame, batch_id: int) -> None:
        token = write_token(spark, name, batch_id)
        ins = resumed_insert(batch, wh.table(e.stg_table, exclude_load=token), keys, cols)
        run_ts = datetime.now().replace(microsecond=0)
        wh.append(e.stg_table, stg_project(ins, [*cols, BATCH], run_ts, e.raw_table), load_id=token)

    writer = source.writeStream.foreachBatch(stage).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def raw_table_stream(spark: SparkSession, wh: Warehouse, raw_table: str, max_files_per_trigger: int | None = None):
    """A raw warehouse table read as a stream of its appended files."""
    reader = spark.readStream.schema(wh.schema(raw_table)).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(wh.path(raw_table)).select(*wh.schema(raw_table).names)


def _staged_rows_sql(name: str) -> str:
    from tellerflow.plans.staging_load import _inserted_sql
    cols = ", ".join(entity(name).data_columns)
    return f"SELECT {cols} FROM {_inserted_sql(name)} AS i"


STREAM_STAGING_SQL = _staged_rows_sql("pending_transactions")
