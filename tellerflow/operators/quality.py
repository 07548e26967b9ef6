"""Data-quality checks on the raw and staging layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.sqltext import with_staged
from tellerflow.schemas import DATA_ENTITIES, pascal_case


def dq_duplicates(raw: DataFrame, cols=("customer_id", "name", "email")) -> DataFrame:
    """Groups of raw rows equal on ``cols`` (NULL equal to NULL) that occur more than once."""
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("duplicate_count")) \
        .where(F.col("duplicate_count") > 1)


DQ_DUPLICATES_SQL = """
SELECT customer_id, name, email, CAST(COUNT(*) AS BIGINT) AS duplicate_count
FROM customer_profiles GROUP BY customer_id, name, email HAVING COUNT(*) > 1
"""


def dq_duplicate_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Per table, non-NULL keys held by more than one raw row, with their distinct versions.

    Distinct versions are counted by a two-level aggregation (key and row,
    then key), both partial, so a key repeated across a third of the table
    is combined inside each task first.
    """
    parts = []
    for e in DATA_ENTITIES:
        df = raw.get(e.name)
        if df is None:
            continue
        key = e.keys[0]
        versions = df.where(F.col(key).isNotNull()).groupBy(*e.data_columns).agg(F.count(F.lit(1)).alias("_rows"))
        per_key = versions.groupBy(key).agg(F.sum("_rows").cast("bigint").alias("duplicate_count"),
                                            F.count(F.lit(1)).cast("bigint").alias("distinct_versions"))
        parts.append(per_key.where(F.col("duplicate_count") > 1).select(
            F.lit(e.pascal).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            "duplicate_count", "distinct_versions"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DQ_DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.pascal}' AS table_name, CAST({e.keys[0]} AS VARCHAR) AS key_value, "
    f"CAST(COUNT(*) AS BIGINT) AS duplicate_count, "
    f"CAST(COUNT(DISTINCT ({', '.join(e.data_columns)})) AS BIGINT) AS distinct_versions "
    f"FROM {e.name} WHERE {e.keys[0]} IS NOT NULL GROUP BY {e.keys[0]} HAVING COUNT(*) > 1"
    for e in DATA_ENTITIES)


def dq_layer_reconciliation(raw_counts: DataFrame, stg_counts: DataFrame) -> DataFrame:
    """Raw and staging row counts per table; the difference is what staging removed.

    Inputs have columns ``table_name`` and ``row_count``; absent tables count 0.
    """
    r = raw_counts.select("table_name", F.col("row_count").alias("raw_count"))
    s = stg_counts.select("table_name", F.col("row_count").alias("stg_count"))
    j = r.join(s, "table_name", "full")
    return j.select("table_name", F.coalesce("raw_count", F.lit(0)).cast("bigint").alias("raw_count"),
                    F.coalesce("stg_count", F.lit(0)).cast("bigint").alias("stg_count"),
                    (F.coalesce("raw_count", F.lit(0)) - F.coalesce("stg_count", F.lit(0))).cast("bigint")
                    .alias("duplicates_removed"))


def table_counts(tables: dict[str, DataFrame], label=pascal_case) -> DataFrame:
    """One row per table: ``table_name`` (labelled) and ``row_count``, from one union of counts."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(label(name)).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


#: Column, table that refers by it, table that it refers to.
FOREIGN_KEYS = (
    ("customer_id", "account_products", "customer_profiles"),
    *[("account_id", child, "account_products")
      for child in ("loans", "credit_cards", "investments", "pending_transactions", "failed_transactions")],
    *[("branch_id", child, "branches") for child in ("account_products", "employees", "atm_locations")],
)


def dq_foreign_keys(staged: dict[str, DataFrame]) -> DataFrame:
    """For each foreign key, the staged rows that lack it or refer to nothing.

    Rows are counted per key before the join, so a key that many rows share meets its parent once.
    """
    parts = []
    for column, child, parent in FOREIGN_KEYS:
        keys = staged[child].groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        known = staged[parent].select(column).distinct().withColumn("known", F.lit(True))
        orphan = F.col(column).isNotNull() & F.col("known").isNull()
        counts = {"child_rows": F.sum("n"), "null_refs": F.sum(F.when(F.col(column).isNull(), F.col("n"))),
                  "orphan_rows": F.sum(F.when(orphan, F.col("n"))), "orphan_keys": F.count_if(orphan)}
        parts.append(keys.join(known, column, "left").agg(*[F.coalesce(c, F.lit(0)).alias(n) for n, c in counts.items()])
                     .select(F.lit(child).alias("child_table"), F.lit(column).alias("column_name"),
                             F.lit(parent).alias("parent_table"), *counts))
    return reduce(DataFrame.unionByName, parts)


DQ_FOREIGN_KEYS_SQL = with_staged(*dict.fromkeys(t for key in FOREIGN_KEYS for t in key[1:])) + "\nUNION ALL\n".join(f"""
SELECT '{child}' AS child_table, '{column}' AS column_name, '{parent}' AS parent_table, COUNT(*) AS child_rows,
       COUNT(*) - COUNT({column}) AS null_refs, COUNT({column}) FILTER (lost) AS orphan_rows,
       COUNT(DISTINCT {column}) FILTER (lost) AS orphan_keys
FROM (SELECT c.{column}, NOT EXISTS (SELECT 1 FROM s_{parent} AS p WHERE p.{column} = c.{column}) AS lost
      FROM s_{child} AS c)""" for column, child, parent in FOREIGN_KEYS)
