"""Streaming import metrics: rows imported per raw table per import day, kept current.

The raw tables are read as file streams and unioned; a streaming
aggregation keeps one count per (import date, table) in its state store,
so a restart from the checkpoint continues the counts without double
counting.  No watermark is set: a late file counts on the day it was
imported, and the state holds only days x tables rows.  Each trigger
rewrites the (small) metrics table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerflow.schemas import DATA_ENTITY_NAMES, entity
from tellerflow.streaming.tokens import ANY_AGE
from tellerflow.warehouse import Warehouse

STREAM_METRICS = "rptDailyMetricsLive"


def start_daily_metrics_stream(spark: SparkSession, wh: Warehouse, checkpoint: str,
                               entities=DATA_ENTITY_NAMES, name: str = "daily-metrics",
                               available_now: bool = True) -> StreamingQuery:
    parts = []
    for n in entities:
        raw = entity(n).raw_table
        if not wh.exists(raw):
            continue
        s = spark.readStream.schema(wh.schema(raw)).option("maxFileAge", ANY_AGE).parquet(wh.path(raw))
        parts.append(s.select(F.lit("imported_" + raw).alias("metric_name"), "_imported_at"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = (rows.where(F.col("_imported_at").isNotNull())
              .groupBy(F.to_date("_imported_at").alias("metric_date"), "metric_name")
              .agg(F.count(F.lit(1)).cast("double").alias("metric_value")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        wh.overwrite(STREAM_METRICS, batch)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint).queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def daily_metrics(wh: Warehouse) -> DataFrame:
    return wh.table(STREAM_METRICS)


STREAM_DAILY_METRICS_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST(_imported_at AS DATE) AS metric_date, 'imported_{entity(t).raw_table}' AS metric_name, "
    f"CAST(COUNT(*) AS DOUBLE) AS metric_value FROM {t} WHERE _imported_at IS NOT NULL GROUP BY 1"
    for t in DATA_ENTITY_NAMES)
