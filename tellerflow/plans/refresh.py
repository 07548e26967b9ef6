"""Rebuild the seven report tables from staging (the daily report step).

Each report replaces its previous version entirely.  The customer, account,
loan and branch summaries need their staging table; without it the old
report stays (its row count is reported as NULL).  The KPI, transaction and
daily-metrics reports are always rebuilt.  The refresh time is stored under
the metadata key ``last_report_refresh``.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tellerflow.operators import reports as R
from tellerflow.operators.monitoring import metadata_upsert
from tellerflow.plans.seed import raw_schema
from tellerflow.plans.staging_load import _inserted_sql
from tellerflow.schemas import DATA_ENTITY_NAMES, REPORT_TABLES, entity
from tellerflow.warehouse import Warehouse


def _layer(wh: Warehouse, prefix: str) -> dict[str, DataFrame]:
    out = {}
    for name in DATA_ENTITY_NAMES:
        t = prefix + entity(name).pascal
        if wh.exists(t):
            out[name] = wh.table(t)
    return out


def build_reports(staged: dict[str, DataFrame], raw: dict[str, DataFrame], run_ts: datetime) -> dict[str, DataFrame]:
    """The report DataFrames that can be built from the tables present."""
    out: dict[str, DataFrame] = {}
    if staged:
        out["rpt_kpis"] = R.rpt_kpis(staged, run_ts)
    if "customer_profiles" in staged:
        out["rpt_customer_summary"] = R.rpt_customer_summary(staged["customer_profiles"], run_ts)
    if "account_products" in staged:
        out["rpt_account_summary"] = R.rpt_account_summary(staged["account_products"], run_ts)
    if "pending_transactions" in staged or "failed_transactions" in staged:
        out["rpt_transaction_summary"] = R.rpt_transaction_summary(
            staged.get("pending_transactions"), staged.get("failed_transactions"), run_ts)
    if "loans" in staged:
        out["rpt_loan_summary"] = R.rpt_loan_summary(staged["loans"], run_ts)
    if "branches" in staged:
        out["rpt_branch_summary"] = R.rpt_branch_summary(staged["branches"], staged.get("account_products"),
                                                         staged.get("employees"), run_ts)
    if raw:
        out["rpt_daily_metrics"] = R.rpt_daily_metrics(raw, run_ts)
    return out


def _without_tables(wh: Warehouse, run_ts: datetime) -> dict[str, DataFrame]:
    """The KPI, transaction and daily-metrics reports as they are when none of their tables exist: empty."""
    branches, pending = (wh.spark.createDataFrame([], raw_schema(n)) for n in ("branches", "pending_transactions"))
    return {"rpt_kpis": R.rpt_kpis({"branches": branches}, run_ts).where("false"),
            "rpt_transaction_summary": R.rpt_transaction_summary(pending, None, run_ts),
            "rpt_daily_metrics": R.rpt_daily_metrics({"branches": branches}, run_ts)}


def refresh_reports(wh: Warehouse, run_ts: datetime, stamp: bool = True) -> DataFrame:
    """Rebuild the reports; one row per report with its new row count, NULL if it kept its old version.

    ``stamp`` records the refresh time under ``last_report_refresh``.
    """
    built = _without_tables(wh, run_ts) | build_reports(_layer(wh, "stg"), _layer(wh, "raw"), run_ts)
    counts = []
    for key, table in REPORT_TABLES.items():
        df = built.get(key)
        if df is None:
            counts.append((key, None))
            continue
        obs = Observation(f"refresh-{key}-{uuid.uuid4().hex[:10]}")
        wh.overwrite(table, df.observe(obs, F.count(F.lit(1)).alias("n")))
        counts.append((key, obs.get["n"]))
    if stamp:
        metadata_upsert(wh, "last_report_refresh", run_ts.isoformat(sep=" "), run_ts)
    return wh.spark.createDataFrame(counts, "report_name string, row_count bigint")


REPORT_REFRESH_SQL = "\nUNION ALL\n".join(
    f"SELECT '{key}' AS report_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({getattr(R, key.upper() + '_SQL')}) AS r"
    for key in REPORT_TABLES)


def _inventory_sql() -> str:
    parts = [f"SELECT '{entity(n).raw_table.lower()}' AS table_name, 'Raw' AS layer, "
             f"CAST(COUNT(*) AS BIGINT) AS row_count FROM {n}" for n in DATA_ENTITY_NAMES]
    parts += [f"SELECT '{entity(n).stg_table.lower()}', 'Staging', CAST(COUNT(*) AS BIGINT) FROM {_inserted_sql(n)} AS s"
              for n in DATA_ENTITY_NAMES]
    parts += [f"SELECT '{table.lower()}', 'Report', CAST(COUNT(*) AS BIGINT) FROM ({getattr(R, key.upper() + '_SQL')}) AS r"
              for key, table in REPORT_TABLES.items()]
    parts.append("SELECT '_etl_log', 'System', CAST(COUNT(*) AS BIGINT) FROM etl_log")
    return "\nUNION ALL\n".join(parts)


TABLE_INVENTORY_SQL = _inventory_sql()
LAYER_TOTALS_SQL = f"""
SELECT layer, CAST(COUNT(*) AS BIGINT) AS table_count, CAST(SUM(row_count) AS BIGINT) AS total_rows
FROM ({TABLE_INVENTORY_SQL}) AS t GROUP BY layer
"""
