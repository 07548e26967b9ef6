"""Analytical queries against their DuckDB statements over the sf0.01 extracts."""

from __future__ import annotations

import pytest

from tellerflow.operators.serving import adhoc_sql
from tellerflow.session import scratch_path
from tellerflow.warehouse import Warehouse

from compare import assert_same_rows, rows_of


# -- rows worked out by hand ---------------------------------------------------
@pytest.fixture(scope="module")
def bank(spark):
    """Three made-up customers (one with two versions), five accounts and three loans."""
    customers = spark.sql("""SELECT * FROM VALUES ('C1', 'Ann', 'premium', 'high', DATE'2020-01-01'),
        ('C1', 'Ann', 'premium', 'low', DATE'2020-01-01'), ('C2', 'Bo', 'retail', 'low', DATE'2021-01-01'),
        ('C3', 'Cy', 'premium', NULL, DATE'2022-01-01') AS t(customer_id, name, segment, risk_rating, created_date)""")
    accounts = spark.sql("""SELECT account_id, customer_id, account_type, CAST(b AS DECIMAL(18,2)) AS balance FROM VALUES
        ('A1', 'C1', 'checking', 100), ('A2', 'C1', 'savings', 50), ('A3', 'C2', 'checking', 300),
        ('A4', 'C2', 'credit', -40), ('A5', NULL, 'checking', 200) AS t(account_id, customer_id, account_type, b)""")
    loans = spark.sql("""SELECT loan_id, account_id, loan_type, CAST(p AS DECIMAL(18,2)) AS principal,
        CAST(o AS DECIMAL(18,2)) AS outstanding, CAST(r AS DECIMAL(18,2)) AS interest_rate FROM VALUES
        ('L1', 'A1', 'personal', 500, 400, 5), ('L2', 'A1', 'auto', 300, 200, 7), ('L3', 'A3', 'auto', 100, 90, 4)
        AS t(loan_id, account_id, loan_type, p, o, r)""")
    return customers, accounts, loans


def test_callers_sql_sees_every_table(spark, bank):
    wh = Warehouse(spark, scratch_path(spark, "sql"))
    wh.create_as("rawLoans", bank[2])
    wh.create_as("stgAccountProducts", bank[1])
    found = adhoc_sql(spark, wh, """SELECT a.customer_id, SUM(l.principal) FROM rawLoans l JOIN stgAccountProducts a
        USING (account_id) WHERE l.loan_type = :kind GROUP BY a.customer_id""", {"kind": "auto"})
    assert_same_rows(rows_of(found), [("C1", 300), ("C2", 100)])
