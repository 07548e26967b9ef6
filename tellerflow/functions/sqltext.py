"""Text snippets for the DuckDB statements that state what a query returns.

The library's queries are DataFrame code; each also carries a plain SQL
statement (run by the tests in DuckDB over the same Parquet tables,
registered as views under their entity names) that computes the same
result the obvious way.  These helpers keep those statements short.
"""

from __future__ import annotations

from tellerflow.schemas import ENTITIES


def staged_sql(name: str) -> str:
    """Distinct rows over an entity's data columns."""
    cols = ", ".join(f'"{c}"' for c in ENTITIES[name].data_columns)
    return f"SELECT DISTINCT {cols} FROM {name}"


def with_staged(*names: str) -> str:
    """``WITH s_<name> AS (distinct data rows), ...`` for the given entities."""
    return "WITH " + ",\n".join(f"s_{n} AS ({staged_sql(n)})" for n in names)


def r2_mean_sql(x: str) -> str:
    """Mean of a cents-valued decimal rounded half away from zero, in exact integer arithmetic."""
    s = f"CAST(SUM({x}) * 100 AS HUGEINT)"
    n = f"COUNT({x})"
    return (f"CAST(CAST(SIGN({s}) * ((2 * ABS({s}) + {n}) // NULLIF(2 * {n}, 0)) AS DECIMAL(36,0)) "
            f"* CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(38,2))")


def r2_ratio_sql(num: str, den: str, scale: int = 2) -> str:
    """``num / den`` for non-negative integers, rounded half away from zero to ``scale`` places."""
    f = 10 ** scale
    q = f"((2 * {f} * CAST({num} AS HUGEINT) + {den}) // NULLIF(2 * CAST({den} AS HUGEINT), 0))"
    return f"CAST(CAST({q} AS DECIMAL(36,0)) * CAST({1 / f} AS DECIMAL({scale},{scale})) AS DECIMAL(38,{scale}))"
