"""Staging: move raw rows into staging by business key, never updating staged rows.

The staging rule, applied to import batches (rows sharing ``_imported_at``)
in ascending order: a batch inserts its distinct rows whose key is non-NULL
and equals no staged key, plus its distinct rows whose key is NULL (a NULL
never matches, so those always insert).  Different rows sharing a new key
in one batch all insert; later versions of a staged key are ignored.

Replaying that loop batch by batch would rescan staging once per batch.
Instead the rule is computed in one pass: a non-NULL key is staged from the
first batch that carries it and from no other, so the inserts are the
distinct rows of each key's first batch (a grouped minimum, aggregated
map-side, then a semi-join on key and batch), minus keys staged earlier (an
anti-join on deduplicated keys).  A key held by a third of all rows is
reduced to one row per task before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH = "_imported_at"


def _any_null(keys: Sequence[str]) -> F.Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def stg_project(rows: DataFrame, data_cols: Sequence[str], run_ts: datetime, source_table: str) -> DataFrame:
    """Data columns plus ``_stg_loaded_at`` and ``_stg_source_table``; system columns dropped."""
    return rows.select(*data_cols, F.lit(run_ts).cast("timestamp_ntz").alias("_stg_loaded_at"),
                       F.lit(source_table).alias("_stg_source_table"))


def keyed_insert(batch: DataFrame, staged: DataFrame | None, keys: Sequence[str],
                 data_cols: Sequence[str]) -> DataFrame:
    """Rows one batch inserts: distinct new-key rows plus distinct NULL-key rows.

    With several key columns a row matches only if all of them are equal and
    non-NULL, so a NULL in any key column always inserts.
    """
    rows = batch.select(*data_cols).distinct()
    if staged is None:
        return rows
    known = staged.select(*keys).where(~_any_null(keys)).distinct()
    fresh = rows.where(~_any_null(keys)).join(known, list(keys), "left_anti")
    return fresh.unionByName(rows.where(_any_null(keys)))


def batched_keyed_insert(raw: DataFrame, staged: DataFrame | None, keys: Sequence[str],
                         data_cols: Sequence[str], batch_col: str = BATCH) -> DataFrame:
    """Rows that loading every batch of ``raw`` in ascending ``batch_col`` order inserts.

    Returns the data columns plus ``batch_col``: the batch each row was
    inserted by.  Equal to running ``keyed_insert`` batch by batch, each batch
    seeing staging as the earlier ones left it.
    """
    rows = raw.select(*data_cols, batch_col)
    keyed = rows.where(~_any_null(keys))
    if staged is not None:
        known = staged.select(*keys).where(~_any_null(keys)).distinct()
        keyed = keyed.join(known, list(keys), "left_anti")
    first = keyed.groupBy(*keys).agg(F.min(batch_col).alias(batch_col))
    new_rows = keyed.join(first, list(keys) + [batch_col], "left_semi").distinct()
    null_rows = rows.where(_any_null(keys)).distinct()
    return new_rows.unionByName(null_rows).select(*data_cols, batch_col)


def resumed_insert(raw: DataFrame, staged: DataFrame, keys: Sequence[str], data_cols: Sequence[str]) -> DataFrame:
    """As ``batched_keyed_insert``, where ``staged`` may already hold a part of the batches in ``raw``.

    ``staged`` has the batch of each row, NULL for one that is over.  A key that a batch staged
    takes that batch's other rows too, and rows it has are not staged again: however a batch
    is cut up, it ends as if it had come whole.
    """
    rows = raw.select(*data_cols, BATCH)
    over = F.lit("0001-01-01").cast("timestamp_ntz")
    known = staged.where(~_any_null(keys)).groupBy(*keys).agg(F.min(F.coalesce(BATCH, over)).alias("_staged"))
    first = (rows.where(~_any_null(keys)).groupBy(*keys).agg(F.min(BATCH).alias("_first")).join(known, list(keys), "left")
             .select(*keys, F.coalesce("_staged", "_first").alias(BATCH)))
    fresh = rows.join(first, list(keys) + [BATCH], "left_semi").unionByName(rows.where(_any_null(keys)))
    here = staged.join(rows.select(BATCH).distinct(), BATCH, "left_semi").select(*data_cols, BATCH)
    return fresh.select(*data_cols, BATCH).subtract(here)


def keyless_insert(batch: DataFrame, staged: DataFrame | None) -> DataFrame:
    """Distinct rows not yet staged, comparing every column with NULL equal to NULL."""
    rows = batch.distinct()
    if staged is None:
        return rows
    return rows.subtract(staged.select(*batch.columns))


def one_per_key(raw: DataFrame, keys: Sequence[str], data_cols: Sequence[str],
                order_cols: Sequence[str] = (BATCH, "_source_file")) -> DataFrame:
    """One row per non-NULL key: the first by ``order_cols`` then the data columns (NULLs first).

    Taken as a grouped minimum over a struct, which Spark aggregates
    map-side, so a hot key never lands whole in one task.  NULL-key rows are
    kept as their distinct rows.
    """
    rest = [c for c in data_cols if c not in keys]
    order = [c for c in order_cols if c in raw.columns]
    pick = F.min(F.struct(*[F.col(c) for c in order + list(data_cols)])).alias("_first")
    firsts = raw.where(~_any_null(keys)).groupBy(*keys).agg(pick) \
        .select(*keys, *[F.col("_first." + c).alias(c) for c in rest])
    nulls = raw.where(_any_null(keys)).select(*data_cols).distinct()
    return firsts.select(*data_cols).unionByName(nulls)


def first_per_key(raw: DataFrame, staged: DataFrame | None, keys: Sequence[str], data_cols: Sequence[str]) -> DataFrame:
    """One row for each key that isn't staged, the first to arrive; rows with a NULL in the key once each.

    Rows that arrive together go by file name, then by their data in the order of the lower-case column names.
    """
    rows = one_per_key(raw, keys, sorted(data_cols, key=str.lower)).select(*data_cols)
    if staged is None:
        return rows
    known = staged.select(*keys).where(~_any_null(keys)).distinct()
    fresh = rows.where(~_any_null(keys)).join(known, list(keys), "left_anti").select(*data_cols)
    return fresh.unionByName(keyless_insert(rows.where(_any_null(keys)), staged.where(_any_null(keys))))


def key_conflicts(staged: DataFrame, keys: Sequence[str]) -> F.Column:
    """Aggregate: staged rows with a non-NULL key minus distinct non-NULL keys."""
    nn = ~_any_null(keys)
    k = F.struct(*[F.col(c) for c in keys])
    return (F.count_if(nn) - F.count_distinct(F.when(nn, k))).cast("bigint")


# -- statements stating what the staging operators return ---------------------
def _loan_cols() -> str:
    from tellerflow.schemas import entity
    return ", ".join(entity("loans").data_columns)


STG_KEYED_INSERT_SQL = f"""
WITH e AS (SELECT DISTINCT loan_id FROM loans WHERE _imported_at < TIMESTAMP '2026-02-01' AND loan_id IS NOT NULL),
     b AS (SELECT DISTINCT {_loan_cols()} FROM loans WHERE _imported_at >= TIMESTAMP '2026-02-01')
SELECT * FROM b WHERE loan_id IS NULL OR loan_id NOT IN (SELECT loan_id FROM e)
"""

STG_ONE_PER_KEY_SQL = f"""
WITH ranked AS (
  SELECT {_loan_cols()}, ROW_NUMBER() OVER (PARTITION BY loan_id ORDER BY _imported_at ASC NULLS FIRST,
         _source_file ASC NULLS FIRST, {", ".join(c + " ASC NULLS FIRST" for c in _loan_cols().split(", "))}) AS rn
  FROM loans WHERE loan_id IS NOT NULL)
SELECT {_loan_cols()} FROM ranked WHERE rn = 1
UNION ALL
SELECT DISTINCT {_loan_cols()} FROM loans WHERE loan_id IS NULL
"""
