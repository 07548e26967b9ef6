"""Exporting a table as a headed, dated UTF-8 CSV that the drop import reads back unchanged.

The export is a folder named ``<base>_<YYYYMMDD>.csv`` holding Spark's part
files (written in parallel, one per task); the import routes parts by that
folder name.  Fields holding commas, quotes or line breaks are quoted with
quotes doubled inside, NULL is an empty field, dates are ``yyyy-MM-dd`` and
decimals keep their two places.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame


def export_dated_csv(df: DataFrame, folder: str, base: str, day: date) -> str:
    """Write ``df`` under ``folder`` as ``<base>_<YYYYMMDD>.csv``; returns the export's path."""
    path = f"{folder.rstrip('/')}/{base}_{day:%Y%m%d}.csv"
    (df.write.mode("errorifexists").option("header", "true").option("sep", ",").option("quote", '"')
     .option("escape", '"').option("escapeQuotes", "true").option("nullValue", "").option("emptyValue", "")
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8").option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def _readback_sql() -> str:
    from tellerflow.schemas import entity
    e = entity("loans")
    cols = []
    for c, t in e.columns:
        if t.typeName() == "string":
            cols.append(f"CASE WHEN {c} IN ('', 'NA', 'NULL', 'nan') THEN NULL ELSE {c} END AS {c}")
        else:
            cols.append(c)
    distinct = ", ".join(e.data_columns)
    return f"SELECT {', '.join(cols)}, '20260401' AS _file_date FROM (SELECT DISTINCT {distinct} FROM loans) AS s"


# Staged loans as the dated export (run date 2026-04-01) reads back.
DATED_CSV_EXPORT_SQL = _readback_sql()
