"""The run log, the metadata table and the warehouse inventory.

``_etl_log`` gets one row per successful load (operation, table, rows,
status, message, start, end).  ``_etl_metadata`` is append-only and read as
the latest row per key, which gives last-write-wins without updates.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.schemas import ETL_LOG, ETL_LOG_SCHEMA, ETL_METADATA, ETL_METADATA_SCHEMA
from tellerflow.tables import few_rows


# -- run log -------------------------------------------------------------------
def run_log_append(wh, entries: Sequence[tuple], load_id: str | None = None) -> int:
    """Append log rows ``(operation, table_name, rows, status, message, started_at, completed_at)``.

    Ids continue after the largest id already logged.  Entries are status rows
    of one load (one per file or table), so they are small by construction.
    A ``load_id`` makes a replayed load replace its own log rows.  Returns the
    number of rows appended.
    """
    if not entries:
        return 0
    spark: SparkSession = wh.spark
    wh.create(ETL_LOG, ETL_LOG_SCHEMA)
    start = wh.greatest(ETL_LOG, "id", exclude_load=load_id) or 0
    rows = [(start + i + 1, *e) for i, e in enumerate(entries)]
    wh.append(ETL_LOG, few_rows(spark, rows, ETL_LOG_SCHEMA), load_id=load_id)
    return len(rows)


def run_log_daily(log: DataFrame) -> DataFrame:
    """Loads and rows per start date and operation, newest first."""
    return log.groupBy(F.to_date("started_at").alias("date"), "operation").agg(
        F.count(F.lit(1)).alias("operation_count"), F.sum("rows_affected").cast("bigint").alias("total_rows")) \
        .orderBy(F.col("date").desc_nulls_last(), "operation")


RUN_LOG_DAILY_SQL = """
SELECT CAST(started_at AS DATE) AS date, operation, CAST(COUNT(*) AS BIGINT) AS operation_count,
       CAST(SUM(rows_affected) AS BIGINT) AS total_rows
FROM etl_log GROUP BY 1, 2
"""


def latest_imports(log: DataFrame) -> DataFrame:
    """Per table, the latest CSV import completion and the rows it imported in total."""
    return log.where(F.col("operation") == "csv_import").groupBy("table_name").agg(
        F.max("completed_at").alias("last_import"),
        F.sum("rows_affected").cast("bigint").alias("total_rows_imported")) \
        .orderBy(F.col("last_import").desc_nulls_last(), "table_name")


LATEST_IMPORTS_SQL = """
SELECT table_name, MAX(completed_at) AS last_import, CAST(SUM(rows_affected) AS BIGINT) AS total_rows_imported
FROM etl_log WHERE operation = 'csv_import' GROUP BY table_name
"""


def run_log_tail(log: DataFrame, k: int = 20) -> DataFrame:
    return log.orderBy(F.desc("id")).limit(k)


RUN_LOG_TAIL_SQL = "SELECT * FROM etl_log ORDER BY id DESC LIMIT 20"


# -- metadata ------------------------------------------------------------------
def metadata_upsert(wh, key: str, value: str, ts: datetime) -> None:
    """Set ``key`` to ``value``; the latest write per key wins when read."""
    metadata_upsert_many(wh, [(key, value)], ts)


def metadata_upsert_many(wh, pairs: Sequence[tuple[str, str]], ts: datetime) -> None:
    """Set several keys in one append."""
    if not pairs:
        return
    spark: SparkSession = wh.spark
    wh.create(ETL_METADATA, ETL_METADATA_SCHEMA)
    start = wh.table(ETL_METADATA).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows = [(start + i + 1, k, v, ts, ts) for i, (k, v) in enumerate(pairs)]
    wh.append(ETL_METADATA, spark.createDataFrame(rows, ETL_METADATA_SCHEMA))


def metadata_latest(upserts: DataFrame) -> DataFrame:
    """The row that the last upsert of each key left, by ``id``; its NULLs stay NULL."""
    latest = upserts.groupBy("key").agg(F.max_by(F.struct("value", "created_at", "updated_at"), "id").alias("_r"))
    return latest.select("key", "_r.*")


METADATA_LATEST_SQL = """
SELECT key, value, created_at, updated_at FROM metadata_upserts
WHERE id IN (SELECT MAX(id) FROM metadata_upserts GROUP BY key)
"""


# -- inventory -----------------------------------------------------------------
def layer_of(name: F.Column) -> F.Column:
    n = F.lower(name)
    return (F.when(n.startswith("raw"), "Raw").when(n.startswith("stg"), "Staging")
            .when(n.startswith("rpt"), "Report").when(n.startswith("_"), "System").otherwise("Other"))


def table_inventory(wh) -> DataFrame:
    """Every warehouse table with its row count and layer (by name prefix, ignoring case)."""
    parts = [wh.table(n).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(n.lower()).alias("table_name"), "row_count") for n in wh.table_names()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", layer_of(F.col("table_name")).alias("layer"), "row_count")


def layer_totals(inventory: DataFrame) -> DataFrame:
    return inventory.groupBy("layer").agg(F.count(F.lit(1)).cast("bigint").alias("table_count"),
                                          F.sum("row_count").cast("bigint").alias("total_rows"))


def load_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two snapshots (``metric``, ``value``) into before, after and the change."""
    b = before.select("metric", F.col("value").cast("decimal(38,2)").alias("before"))
    a = after.select("metric", F.col("value").cast("decimal(38,2)").alias("after"))
    j = b.join(a, "metric", "full")
    return j.select("metric", F.coalesce("before", F.lit(0).cast("decimal(38,2)")).alias("before"),
                    F.coalesce("after", F.lit(0).cast("decimal(38,2)")).alias("after"),
                    (F.coalesce("after", F.lit(0)) - F.coalesce("before", F.lit(0))).cast("decimal(38,2)")
                    .alias("delta"))
