"""Load every raw table into staging (the daily staging step).

Keys come from a registry that the caller may pass as data (entity to key
columns), so a new feed needs no code.  Each raw table is judged before its rows
are read: system tables, tables without rows, tables that lack a key column and
tables without a new load are left as they are, with the reason in their status.
A table that fails leaves an error and doesn't stop the others.

Which raw loads a staging run takes is written down before it stages them, and
its rows become part of staging by the one commit of their own load.  A run that
breaks off is finished by the next one under the same load id: nothing is lost
and nothing staged twice, rows without a key included.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow.functions.text import plain_value
from tellerflow.operators.monitoring import run_log_append
from tellerflow.operators.staging import batched_keyed_insert, key_conflicts, keyless_insert, stg_project
from tellerflow.schemas import DATA_ENTITY_NAMES, ENTITIES, RAW_LINEAGE, pascal_case
from tellerflow.warehouse import Warehouse

STATUS_SCHEMA = ("table_name string, raw_table string, stg_table string, status string, message string, "
                 "raw_rows bigint, inserted bigint, staged_rows bigint, key_conflicts bigint")
STAGED_LOADS = "_staged_loads"
TABLES_AT_ONCE = 4
KeyRegistry = Mapping[str, Sequence[str]]
#: Rows to insert, from new raw rows, staged rows or None, key columns and data columns.
InsertRule = Callable[[DataFrame, "DataFrame | None", Sequence[str], Sequence[str]], DataFrame]

LOADED, SYSTEM, EMPTY, MISSING_KEY, NO_NEW_BATCH, ERROR = "loaded", "system", "empty", "missing_key", "no_new_batch", "error"

DEFAULT_KEYS: KeyRegistry = {e.name: e.keys for e in ENTITIES.values()}


def read_registry(spark: SparkSession, path: str) -> KeyRegistry:
    """Key columns by entity from a JSON file such as ``{"Loans": ["loan_id"]}``; other values are ignored."""
    text = "\n".join(r[0] for r in spark.read.text(path, wholetext=True).collect())
    return {name: keys for name, keys in json.loads(text).items() if isinstance(keys, list)}


def _by_raw_table(registry: KeyRegistry) -> dict[str, tuple[str, ...]]:
    """Keys by raw table in lower case; entities may be named ``loans``, ``account_products`` or ``AccountProducts``."""
    return {("raw" + (pascal_case(n) if "_" in n else n)).lower(): tuple(k) for n, k in registry.items()}


def _entity_for_raw(name: str):
    return next((e for e in ENTITIES.values() if e.raw_table.lower() == name.lower()), None)


def _typed(rows: DataFrame, data_cols: Sequence[str], types: Mapping[str, T.DataType]) -> DataFrame:
    """Registered columns in their types; text that is no plain value of its type becomes NULL."""
    have = {f.name: f.dataType for f in rows.schema}

    def value(c: str) -> Column:
        want = types[c.lower()]
        return plain_value(F.col(c), want) if have[c] == T.StringType() else F.col(c).try_cast(want)

    return rows.withColumns({c: value(c) for c in data_cols if c.lower() in types})


class Ledger:
    """Which raw loads were taken under which staging load, by raw table."""

    def __init__(self, wh: Warehouse):
        self.wh, self.taken, self.fresh = wh, {}, []
        for r in wh.table(STAGED_LOADS).collect() if wh.exists(STAGED_LOADS) else []:
            self.taken.setdefault(r["raw_table"], {}).setdefault(r["staging_load"], set()).add(r["load_id"])

    def due(self, raw_table: str, stg_table: str) -> dict[str, set[str]]:
        """Raw loads still to be staged, by staging load: those of runs that broke off first, then new ones."""
        taken = self.taken.get(raw_table, {})
        done = self.wh.complete_loads(stg_table)
        due = {token: loads for token, loads in taken.items() if token not in done}
        new = self.wh.loads(raw_table) - set().union(*taken.values())
        if new:
            token = "s" + uuid.uuid4().hex
            due[token] = new
            self.fresh += [(raw_table, load, token) for load in sorted(new)]
        return due

    def write(self) -> None:
        """Write down all new loads at once."""
        if self.fresh:
            rows = self.wh.spark.createDataFrame(self.fresh, "raw_table string, load_id string, staging_load string")
            self.wh.append(STAGED_LOADS, rows.coalesce(1))
            self.fresh = []


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _data_columns(wh: Warehouse, table: str) -> list[str]:
    return [c for c in wh.schema(table).names if c not in RAW_LINEAGE and not c.startswith("_")]


def judge(wh: Warehouse, table: str, keys: Sequence[str], ledger: Ledger | None) -> tuple[dict, dict[str, set[str]]]:
    """The status of a table before its load, and the raw loads to stage by staging load."""
    e = _entity_for_raw(table)
    status = {"table_name": e.name if e else table, "raw_table": table, "stg_table": "stg" + table[3:], "status": LOADED,
              "message": None, "raw_rows": None, "inserted": 0, "staged_rows": None, "key_conflicts": None,
              "started_at": _now(), "completed_at": None}
    if table.startswith("_"):
        return status | {"status": SYSTEM, "stg_table": None, "message": "system table"}, {}
    status["raw_rows"] = wh.table(table).count()
    if not status["raw_rows"]:
        return status | {"status": EMPTY, "message": "raw table is empty"}, {}
    have = {c.lower() for c in _data_columns(wh, table)}
    missing = [k for k in keys if k.lower() not in have]
    if missing:
        return status | {"status": MISSING_KEY, "message": f"Key columns not found: {missing}"}, {}
    if ledger is None:
        return status, {"s" + uuid.uuid4().hex: wh.loads(table)}
    due = ledger.due(table, status["stg_table"])
    if not due or wh.of_loads(table, set().union(*due.values())).isEmpty():
        return status | {"status": NO_NEW_BATCH, "message": "nothing imported since the last load"}, {}
    return status, due


def stage_table(wh: Warehouse, status: dict, due: Mapping[str, set[str]], keys: Sequence[str], run_ts: datetime,
                insert: InsertRule, typed: bool) -> dict:
    """Stage the due loads of one raw table; returns its status with the numbers of rows."""
    table, stg_table = status["raw_table"], status["stg_table"]
    data_cols = _data_columns(wh, table)
    by_lower = {c.lower(): c for c in data_cols}
    keys = [by_lower[k.lower()] for k in keys]
    e = _entity_for_raw(table)
    for token, loads in due.items():
        new = wh.of_loads(table, loads)
        if typed and e:
            new = _typed(new, data_cols, {c.lower(): t for c, t in e.columns})
        staged = wh.table(stg_table, exclude_load=token).select(*data_cols) if wh.exists(stg_table) else None
        rows = insert(new, staged, keys, data_cols) if keys else keyless_insert(new.select(*data_cols), staged)
        seen = Observation(f"stage-{table}-{token}")
        wh.append(stg_table, stg_project(rows, data_cols, run_ts, table).observe(seen, F.count(F.lit(1)).alias("n")), load_id=token)
        status["inserted"] += seen.get["n"]
    staged = wh.table(stg_table)
    sizes = staged.agg(F.count(F.lit(1)).alias("n"),
                       (key_conflicts(staged, keys) if keys else F.lit(0).cast("bigint")).alias("c")).first()
    return status | {"staged_rows": sizes["n"], "key_conflicts": sizes["c"], "completed_at": _now()}


def load_staging(wh: Warehouse, run_ts: datetime, tables: Sequence[str] | None = None, log: bool = True,
                 track: bool = True, registry: KeyRegistry = DEFAULT_KEYS, insert: InsertRule = batched_keyed_insert,
                 typed: bool = True) -> DataFrame:
    """Stage every raw table (or the given ones); one status row per table.

    ``registry`` has the key columns by entity; an entity that it lacks is staged without a key,
    each distinct row once.  ``insert`` decides which rows of a keyed entity are new.  ``typed``
    gives registered entities their column types; without it values stay as they are in raw.
    ``track`` remembers which loads were taken, so that later runs take only new ones.  ``log``
    appends a run-log row for each table that was loaded or failed.
    """
    keys = _by_raw_table(registry)
    ledger = Ledger(wh) if track else None

    def load(verdict: tuple[dict, dict[str, set[str]]]) -> dict:
        status, due = verdict
        if status["status"] != LOADED:
            return status
        try:
            return stage_table(wh, status, due, keys.get(status["raw_table"].lower(), ()), run_ts, insert, typed)
        except Exception as failure:
            return status | {"status": ERROR, "inserted": 0, "message": str(failure).split("\n")[0]}

    # Several tables at a time, so that small ones don't leave the executors idle.
    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        judged = list(pool.map(lambda t: judge(wh, t, keys.get(t.lower(), ()), ledger),
                               tables or [n for n in wh.table_names() if n.startswith("raw")]))
        if ledger:
            ledger.write()
        rows = list(pool.map(load, judged))
    if log:
        run_log_append(wh, [("raw_to_stg", r["stg_table"], r["inserted"], "success", f"From {r['raw_table']}", r["started_at"],
                             r["completed_at"]) if r["status"] == LOADED else
                            ("raw_to_stg", r["stg_table"], 0, "error", r["message"], r["started_at"], None)
                            for r in rows if r["status"] in (LOADED, MISSING_KEY, ERROR)])
    cols = [c.split()[0] for c in STATUS_SCHEMA.split(", ")]
    return wh.spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], STATUS_SCHEMA)


def staged_values(wh: Warehouse, registry: KeyRegistry = DEFAULT_KEYS) -> DataFrame | None:
    """All staged rows of any shape: ``table_name``, ``key_values`` and ``data_values`` as text.

    Keys are in the registry's order, data columns in the order of their lower-case names.
    """
    keys, out = _by_raw_table(registry), None
    for table in (t for t in wh.table_names() if t.startswith("stg")):
        by_lower = {c.lower(): c for c in _data_columns(wh, table)}
        key_cols = [by_lower[k.lower()] for k in keys.get("raw" + table[3:].lower(), ())]
        part = wh.table(table).select(
            F.lit(table).alias("table_name"),
            F.array(*[F.col(c).cast("string") for c in key_cols]).cast("array<string>").alias("key_values"),
            F.array(*[F.col(by_lower[c]).cast("string") for c in sorted(by_lower)]).alias("data_values"))
        out = part if out is None else out.unionByName(part)
    return out


def _inserted_sql(name: str) -> str:
    """Rows the batch-by-batch load of one extract table inserts, as DuckDB text."""
    e = ENTITIES[name]
    cols = ", ".join(e.data_columns)
    k = e.keys[0]
    return f"""(
  WITH r AS (SELECT DISTINCT {cols}, _imported_at FROM {name}),
       f AS (SELECT {k}, MIN(_imported_at) AS b FROM {name} WHERE {k} IS NOT NULL GROUP BY {k})
  SELECT DISTINCT {", ".join("r." + c for c in e.data_columns)}, 1 AS keyed
  FROM r JOIN f ON r.{k} = f.{k} AND r._imported_at = f.b
  UNION ALL
  SELECT {cols}, 0 AS keyed FROM r WHERE {k} IS NULL)"""


def _load_status_sql(name: str) -> str:
    k = ENTITIES[name].keys[0]
    return (f"SELECT '{name}' AS table_name, (SELECT CAST(COUNT(*) AS BIGINT) FROM {name}) AS raw_rows, "
            f"CAST(COUNT(*) AS BIGINT) AS staged_rows, "
            f"CAST(COUNT(*) FILTER (WHERE keyed = 1) - COUNT(DISTINCT {k}) AS BIGINT) AS key_conflicts "
            f"FROM {_inserted_sql(name)} AS i")


RAW_TO_STAGING_LOAD_SQL = "\nUNION ALL\n".join(_load_status_sql(n) for n in DATA_ENTITY_NAMES)

DQ_LAYER_RECONCILIATION_SQL = f"""
SELECT {"CASE table_name " + " ".join(f"WHEN '{n}' THEN '{ENTITIES[n].pascal}'" for n in DATA_ENTITY_NAMES) + " END"}
       AS table_name, raw_rows AS raw_count, staged_rows AS stg_count,
       CAST(raw_rows - staged_rows AS BIGINT) AS duplicates_removed
FROM ({RAW_TO_STAGING_LOAD_SQL}) AS s
"""
