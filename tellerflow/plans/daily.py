"""The daily cycle: import the day's drop, stage it, refresh the reports.

``run_day`` is what runs once a day: it appends the day's raw rows (one load
per table), stages the new import batches of every table that received rows
(the batch rule, against staging as earlier days left it), logs both loads,
then rebuilds the reports.  A failing step stops that day's later steps.

``replay_days`` runs the cycle over a history of drops, day by day in
ascending order, and reports cumulative raw and staged sizes after each day.
Sizes come from counts observed while writing, so no step rescans a table
just to count it.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from tellerflow.operators.monitoring import run_log_append
from tellerflow.operators.staging import BATCH, batched_keyed_insert
from tellerflow.plans.refresh import refresh_reports
from tellerflow.plans.seed import raw_schema
from tellerflow.plans.staging_load import LOADED, NO_NEW_BATCH, load_staging
from tellerflow.schemas import entity
from tellerflow.warehouse import Warehouse

DAY_SCHEMA = "run_date date, table_name string, raw_rows bigint, staged_rows bigint"


class DayFailed(RuntimeError):
    pass


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _observation(label: str) -> Observation:
    return Observation(f"{label}-{uuid.uuid4().hex[:10]}")


def run_day(wh: Warehouse, drops: Mapping[str, DataFrame], run_ts: datetime,
            sizes: dict[str, list[int]] | None = None) -> dict[str, list[int]]:
    """Import, stage and refresh one day's drops (entity name -> raw rows).

    ``sizes`` carries cumulative ``[raw_rows, staged_rows]`` per entity from
    earlier days and is updated in place.
    """
    sizes = sizes if sizes is not None else {}
    log, imported = [], []
    try:
        for name, rows in drops.items():
            e = entity(name)
            wh.create(e.raw_table, raw_schema(name))
            obs = _observation(f"import-{name}")
            started = _now()
            wh.append(e.raw_table, rows.observe(obs, F.count(F.lit(1)).alias("n")))
            n = obs.get["n"]
            if n:
                imported.append(name)
                sizes.setdefault(name, [0, 0])[0] += n
                log.append(("csv_import", e.raw_table, n, "success", f"Imported {name} drop", started, _now()))
    except Exception as exc:
        raise DayFailed(f"import failed: {exc}") from exc
    run_log_append(wh, log)
    status = load_staging(wh, run_ts, tables=[entity(name).raw_table for name in imported]).collect() if imported else []
    failed = [r for r in status if r["status"] not in (LOADED, NO_NEW_BATCH)]
    if failed:
        raise DayFailed(f"staging failed: {failed[0]['raw_table']}: {failed[0]['message']}")
    for r in status:
        sizes[r["table_name"]][1] += r["inserted"]
    refresh_reports(wh, run_ts)
    return sizes


def replay_days(spark, wh: Warehouse, history: Mapping[str, DataFrame], days: list[date] | None = None) -> DataFrame:
    """Run the daily cycle for every import day of ``history`` (entity -> raw rows), oldest first."""
    if days is None:
        cal = None
        for name, rows in history.items():
            d = rows.select(F.to_date(BATCH).alias("d")).where(F.col("d").isNotNull()).distinct()
            cal = d if cal is None else cal.unionByName(d)
        days = sorted(r["d"] for r in cal.distinct().collect())
    sizes: dict[str, list[int]] = {}
    out = []
    for day in days:
        drops = {name: rows.where(F.to_date(BATCH) == F.lit(day)) for name, rows in history.items()}
        run_ts = datetime.combine(day, datetime.min.time()).replace(hour=23, minute=59, second=59)
        run_day(wh, drops, run_ts, sizes)
        out += [(day, name, s[0], s[1]) for name, s in sizes.items()]
    return spark.createDataFrame(out, DAY_SCHEMA)


def replay_sizes(history: Mapping[str, DataFrame]) -> DataFrame:
    """Cumulative raw and staged sizes after each import day, computed in one pass per table.

    Equal to ``replay_days`` output: the batch rule attributes every staged row
    to the import batch that inserted it, so staged rows after day D are the
    inserted rows of batches on or before D.  Day counts are tiny (days x
    tables), so the running sums are a window over them.
    """
    parts, days = [], None
    for name, rows in history.items():
        e = entity(name)
        day = F.to_date(BATCH).alias("run_date")
        raw_n = rows.where(F.col(BATCH).isNotNull()).groupBy(day).agg(F.count(F.lit(1)).alias("raw_n"))
        ins = batched_keyed_insert(rows.where(F.col(BATCH).isNotNull()), None, list(e.keys), e.data_columns)
        stg_n = ins.groupBy(day).agg(F.count(F.lit(1)).alias("stg_n"))
        parts.append(raw_n.join(stg_n, "run_date", "full").select("run_date", F.lit(name).alias("table_name"),
                                                                     "raw_n", "stg_n"))
        d = raw_n.select("run_date")
        days = d if days is None else days.unionByName(d)
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    # One row per import day and table, so days a table skipped still carry its running size.
    grid = days.distinct().select("run_date", F.explode(F.array(*[F.lit(n) for n in history])).alias("table_name"))
    w = Window.partitionBy("table_name").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    cum = (grid.join(counts, ["run_date", "table_name"], "left")
           .select("run_date", "table_name",
                   F.sum(F.coalesce("raw_n", F.lit(0))).over(w).cast("bigint").alias("raw_rows"),
                   F.sum(F.coalesce("stg_n", F.lit(0))).over(w).cast("bigint").alias("staged_rows")))
    return cum.where(F.col("raw_rows") > 0)


def replay_history(spark, wh: Warehouse, history: Mapping[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Load a whole history at once and report per-day sizes as the daily cycle would.

    Raw gets every row that it doesn't have yet, staging gets the batch rule's inserts (one load that
    processes the batches in order), the reports are rebuilt once, reflecting
    the last day, and the per-day sizes come from ``replay_sizes``.
    """
    for name, rows in history.items():
        e = entity(name)
        if not wh.exists(e.raw_table):
            wh.create(e.raw_table, raw_schema(name))
            wh.append(e.raw_table, rows)
    load_staging(wh, run_ts)
    refresh_reports(wh, run_ts)
    return replay_sizes(history)
