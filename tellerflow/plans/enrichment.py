"""Appending caller-supplied rows straight into staging (bypassing raw).

New rows get fresh consecutive IDs after the table's highest one, their
derived columns recomputed by the loader's rules (loan terms, holding value,
available credit), and land in staging tagged ``enrichment``.  Sizes before
and after are snapshotted around the load; the before snapshot is collected
first, since DataFrames are lazy.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.operators import derive as E
from tellerflow.operators.monitoring import load_delta
from tellerflow.operators.staging import stg_project
from tellerflow.schemas import DATA_ENTITY_NAMES, ID_DIGITS, entity
from tellerflow.warehouse import Warehouse

ENRICHMENT_SOURCE = "enrichment"


def staging_snapshot(wh: Warehouse) -> DataFrame:
    """Staged rows per entity and total staged account balance, evaluated now."""
    rows = []
    for n in DATA_ENTITY_NAMES:
        e = entity(n)
        rows.append((e.pascal, float(wh.table(e.stg_table).count()) if wh.exists(e.stg_table) else 0.0))
    bal = 0.0
    if wh.exists("stgAccountProducts"):
        bal = wh.table("stgAccountProducts").agg(F.coalesce(F.sum("balance"), F.lit(0))).first()[0]
    rows.append(("total_balance", bal))
    return wh.spark.createDataFrame([(m, str(v)) for m, v in rows], "metric string, value string") \
        .select("metric", F.col("value").cast("decimal(38,2)").alias("value"))


def with_derived(name: str, rows: DataFrame) -> DataFrame:
    """The same rows, with the columns that a loader computes filled in where they are missing."""
    derived = {
        "loans": E.loan_term_columns(months_paid=F.lit(0)),
        "credit_cards": {"available_credit": (F.col("credit_limit") - E.credit_used()).cast("decimal(18,2)")},
        "investments": {"current_value": F.round(F.col("quantity") * F.col("current_price"), 2).cast("decimal(18,2)")},
    }.get(name, {})
    return rows.select(*[F.coalesce(F.col(c), derived[c]).alias(c) if c in derived else F.col(c)
                         for c in entity(name).data_columns])


def enrich_staging(wh: Warehouse, new_rows: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Append new rows per entity to staging with allocated IDs; returns sizes before, after and delta."""
    before = staging_snapshot(wh).collect()
    for name, rows in new_rows.items():
        e = entity(name)
        key = e.keys[0]
        staged = wh.table(e.stg_table).select(*e.data_columns) if wh.exists(e.stg_table) else None
        hw = E.id_high_water_mark({name: staged.unionByName(rows.select(*e.data_columns))
                                   if staged is not None else rows.select(*e.data_columns)})
        allocated = E.id_allocate(rows.select(*e.data_columns), key, e.id_prefix, hw, width=ID_DIGITS[e.id_prefix])
        with_ids = allocated.unionByName(rows.select(*e.data_columns).where(F.col(key).isNotNull()))
        wh.append(e.stg_table, stg_project(with_derived(name, with_ids), e.data_columns, run_ts, ENRICHMENT_SOURCE))
    after = staging_snapshot(wh)
    return load_delta(wh.spark.createDataFrame(before, "metric string, value decimal(38,2)"), after)
