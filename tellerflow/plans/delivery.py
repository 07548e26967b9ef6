"""A delivery: import a folder of CSV drops, stage what it brought, and tell what happened to each file and table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators.staging import keyed_insert
from tellerflow.plans.staging_load import DEFAULT_KEYS, ERROR, LOADED, MISSING_KEY, InsertRule, KeyRegistry, load_staging
from tellerflow.schemas import ETL_LOG, ETL_METADATA
from tellerflow.sources.csv_drop import import_drop_folder
from tellerflow.warehouse import Warehouse


def take_delivery(wh: Warehouse, folder: str, run_ts: datetime, registry: KeyRegistry = DEFAULT_KEYS,
                  insert: InsertRule = keyed_insert, typed: bool = False) -> tuple[DataFrame, DataFrame]:
    """Import and stage one drop folder; the status rows of its files and of all raw and system tables.

    Files are checked against the columns that earlier deliveries fixed.  Rejected files and failed
    tables are logged in the run log and stop nothing else.
    """
    files = import_drop_folder(wh.spark, wh, folder, run_ts)
    tables = [t for t in wh.table_names() if t.startswith("raw")] + [ETL_LOG, ETL_METADATA]
    return files, load_staging(wh, run_ts, tables=tables, registry=registry, insert=insert, typed=typed)


def delivery_log(files: DataFrame, tables: DataFrame) -> DataFrame:
    """One row per file, and per raw table that was staged or failed, with its rows or its error message."""
    name = F.regexp_extract("file_path", r"[^/]+$", 0)
    imports = files.select(
        F.lit("csv_import").alias("operation"), F.col("file_path").alias("source"), "table_name",
        F.when(F.col("success"), "success").otherwise("error").alias("status"), F.col("rows_loaded").alias("rows_affected"),
        F.when(F.col("success"), F.concat(F.lit("Imported from "), name)).otherwise(F.col("message")).alias("message"))
    loaded = F.col("status") == LOADED
    loads = tables.where(F.col("status").isin(LOADED, MISSING_KEY, ERROR)).select(
        F.lit("raw_to_stg").alias("operation"), F.col("raw_table").alias("source"), F.col("stg_table").alias("table_name"),
        F.when(loaded, "success").otherwise("error").alias("status"), F.col("inserted").alias("rows_affected"),
        F.when(loaded, F.concat(F.lit("From "), F.col("raw_table"))).otherwise(F.col("message")).alias("message"))
    return imports.unionByName(loads)
