"""Datasets behind the dashboard pages, as functions returning DataFrames.

Some read report tables (and re-sum their rows, never re-average them),
others read staged tables directly.  Filters are column expressions, never
pasted SQL text.  Every top-k finishes its sort with the remaining output
columns, so ties cannot make the result depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerflow.functions.money import mean_double
from tellerflow.functions.sqltext import with_staged
from tellerflow.operators import reports as R
from tellerflow.operators.reports import KPI_NAMES
from tellerflow.operators.numbering import number_rows


def _asc(*cols: str):
    return [F.col(c).asc_nulls_first() for c in cols]


# Names the KPI cards ask for: the eighteen KPIs plus two the report lacks.
KPI_REQUESTS: tuple[str, ...] = KPI_NAMES + ("total_atm_fees", "Total_Customers")


def kpi_lookup(spark: SparkSession, kpis: DataFrame | None, names: Sequence[str] = KPI_REQUESTS,
               default: float = 0.0) -> DataFrame:
    """Each requested KPI's value (exact name), or ``default`` when the report lacks it."""
    req = spark.createDataFrame([(n,) for n in names], "kpi_name string")
    if kpis is None:
        return req.select("kpi_name", F.lit(default).cast("double").alias("kpi_value"))
    vals = kpis.groupBy("kpi_name").agg(F.max("kpi_value").alias("_v"))
    return req.join(vals, "kpi_name", "left").select(
        "kpi_name", F.coalesce("_v", F.lit(default)).cast("double").alias("kpi_value"))


def report_freshness(kpis: DataFrame) -> DataFrame:
    """Time of the latest KPI refresh."""
    return kpis.agg(F.max("updated_at").alias("last_update"))


def accounts_by_type(account_summary: DataFrame) -> DataFrame:
    return account_summary.groupBy("account_type").agg(
        F.sum("account_count").cast("bigint").alias("count"),
        F.sum("total_balance").cast("decimal(38,2)").alias("balance"))


def positive_balance_by_type(account_summary: DataFrame) -> DataFrame:
    """Balance per type over summary rows (not accounts) whose total balance is positive."""
    return account_summary.where(F.col("total_balance") > 0).groupBy("account_type").agg(
        F.sum("total_balance").cast("decimal(38,2)").alias("balance"))


def customers_by_segment(customer_summary: DataFrame) -> DataFrame:
    return customer_summary.groupBy("segment").agg(F.sum("customer_count").cast("bigint").alias("count")) \
        .orderBy(F.desc("count"), F.col("segment").asc_nulls_first())


def customers_by_risk(customer_summary: DataFrame) -> DataFrame:
    return customer_summary.groupBy("risk_rating").agg(F.sum("customer_count").cast("bigint").alias("count"))


def high_risk_customers(customer_summary: DataFrame) -> DataFrame:
    return customer_summary.where(F.col("risk_rating") == "high").agg(
        F.coalesce(F.sum("customer_count"), F.lit(0)).cast("bigint").alias("count"))


def loans_by_type(loan_summary: DataFrame) -> DataFrame:
    return loan_summary.groupBy("loan_type").agg(
        F.sum("loan_count").cast("bigint").alias("count"),
        F.sum("total_principal").cast("decimal(38,2)").alias("principal"))


# -- over staged tables -----------------------------------------------------
def segment_cardinality(customers: DataFrame) -> DataFrame:
    return customers.agg(F.count_distinct("segment").cast("bigint").alias("segments"))


SEGMENT_CARDINALITY_SQL = with_staged("customer_profiles") + """
SELECT CAST(COUNT(DISTINCT segment) AS BIGINT) AS segments FROM s_customer_profiles
"""


def filter_options(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct stored values, NULL included, of the four dashboard filter fields."""
    parts = [customers.select(F.lit("segment").alias("field"), F.col("segment").alias("value")),
             customers.select(F.lit("risk_rating").alias("field"), F.col("risk_rating").alias("value")),
             accounts.select(F.lit("account_type").alias("field"), F.col("account_type").alias("value")),
             accounts.select(F.lit("status").alias("field"), F.col("status").alias("value"))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


FILTER_OPTIONS_SQL = with_staged("customer_profiles", "account_products") + """
SELECT DISTINCT 'segment' AS field, segment AS value FROM s_customer_profiles
UNION SELECT DISTINCT 'risk_rating', risk_rating FROM s_customer_profiles
UNION SELECT DISTINCT 'account_type', account_type FROM s_account_products
UNION SELECT DISTINCT 'status', status FROM s_account_products
"""

SEARCH_COLS = ("customer_id", "name", "email", "city", "segment", "risk_rating", "status")


def matching_customers(customers: DataFrame, segments: Sequence[str] = (), ratings: Sequence[str] = (),
                       text: str = "") -> DataFrame:
    """Customers matching every given filter; empty filters are skipped.

    ``text`` matches anywhere in the name, ignoring case; ``%`` and ``_`` in it
    are wildcards.  It is passed as a value, never spliced into SQL.
    """
    cond = F.lit(True)
    if segments:
        cond = cond & F.col("segment").isin(list(segments))
    if ratings:
        cond = cond & F.col("risk_rating").isin(list(ratings))
    if text:
        cond = cond & F.col("name").ilike("%" + text + "%")
    return customers.where(F.coalesce(cond, F.lit(False))).select(*SEARCH_COLS)


def customer_search(customers: DataFrame, segments: Sequence[str] = (), ratings: Sequence[str] = (),
                    text: str = "", k: int = 100) -> DataFrame:
    """The first ``k`` of the ``matching_customers``."""
    return matching_customers(customers, segments, ratings, text).orderBy(*_asc(*SEARCH_COLS)).limit(k)


def customer_search_paged(customers: DataFrame, segments: Sequence[str] = (), ratings: Sequence[str] = (),
                          text: str = "", page_size: int = 100) -> DataFrame:
    """All ``matching_customers`` with their ``position`` from 1 in the order of the search, and ``page_number``."""
    found = number_rows(matching_customers(customers, segments, ratings, text), _asc(*SEARCH_COLS), "position")
    page = F.expr(f"(position - 1) div {int(page_size)} + 1")
    return found.select(page.alias("page_number"), "position", *SEARCH_COLS)


CUSTOMER_SEARCH_PAGED_SQL = with_staged("customer_profiles") + """
SELECT (position - 1) // 100 + 1 AS page_number, * FROM (
    SELECT ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, name NULLS FIRST, email NULLS FIRST, city NULLS FIRST,
                              segment NULLS FIRST, risk_rating NULLS FIRST, status NULLS FIRST) AS position,
           customer_id, name, email, city, segment, risk_rating, status
    FROM s_customer_profiles
    WHERE segment IN ('premium', 'business') AND risk_rating IN ('high', 'medium') AND name ILIKE '%an%')
"""

CUSTOMER_SEARCH_SQL = with_staged("customer_profiles") + """
SELECT customer_id, name, email, city, segment, risk_rating, status FROM s_customer_profiles
WHERE segment IN ('premium', 'business') AND risk_rating IN ('high', 'medium') AND lower(name) LIKE lower('%an%')
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST, 3 ASC NULLS FIRST, 4 ASC NULLS FIRST, 5 ASC NULLS FIRST,
         6 ASC NULLS FIRST, 7 ASC NULLS FIRST
LIMIT 100
"""

ACCOUNT_LIST_COLS = ("account_id", "customer_id", "account_type", "balance", "currency", "status")


def account_list(accounts: DataFrame, types: Sequence[str] = (), statuses: Sequence[str] = (),
                 k: int = 100) -> DataFrame:
    """Accounts matching the type and status lists; the ``k`` largest balances."""
    cond = F.lit(True)
    if types:
        cond = cond & F.col("account_type").isin(list(types))
    if statuses:
        cond = cond & F.col("status").isin(list(statuses))
    return accounts.where(F.coalesce(cond, F.lit(False))).select(*ACCOUNT_LIST_COLS) \
        .orderBy(F.col("balance").desc_nulls_last(), *_asc("account_id", "customer_id", "account_type", "currency",
                                                            "status")).limit(k)


ACCOUNT_LIST_SQL = with_staged("account_products") + """
SELECT account_id, customer_id, account_type, balance, currency, status FROM s_account_products
WHERE account_type IN ('checking', 'savings') AND status IN ('active', 'dormant')
ORDER BY balance DESC NULLS LAST, account_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         account_type ASC NULLS FIRST, currency ASC NULLS FIRST, status ASC NULLS FIRST
LIMIT 100
"""


def recent_pending_transactions(pending: DataFrame, k: int = 10) -> DataFrame:
    return pending.select("transaction_id", "amount", "status", "created_date") \
        .orderBy(F.col("created_date").desc_nulls_last(), *_asc("transaction_id", "amount", "status")).limit(k)


RECENT_PENDING_TRANSACTIONS_SQL = with_staged("pending_transactions") + """
SELECT transaction_id, amount, status, created_date FROM s_pending_transactions
ORDER BY created_date DESC NULLS LAST, transaction_id ASC NULLS FIRST, amount ASC NULLS FIRST, status ASC NULLS FIRST
LIMIT 10
"""


def recent_failed_transactions(failed: DataFrame, k: int = 10) -> DataFrame:
    cols = ("transaction_id", "amount", "error_code", "error_message")
    return failed.select(*cols, "attempted_date") \
        .orderBy(F.col("attempted_date").desc_nulls_last(), *_asc(*cols)).limit(k).select(*cols)


RECENT_FAILED_TRANSACTIONS_SQL = with_staged("failed_transactions") + """
SELECT transaction_id, amount, error_code, error_message FROM (
  SELECT * FROM s_failed_transactions
  ORDER BY attempted_date DESC NULLS LAST, transaction_id ASC NULLS FIRST, amount ASC NULLS FIRST,
           error_code ASC NULLS FIRST, error_message ASC NULLS FIRST
  LIMIT 10)
"""


def avg_interest_rate(loans: DataFrame) -> DataFrame:
    return loans.agg(F.coalesce(mean_double(F.col("interest_rate")), F.lit(0.0)).alias("avg_rate"))


AVG_INTEREST_RATE_SQL = with_staged("loans") + """
SELECT COALESCE(CAST(SUM(interest_rate) AS DOUBLE) / COUNT(interest_rate), 0) AS avg_rate FROM s_loans
"""

LARGEST_LOAN_COLS = ("loan_id", "loan_type", "principal", "interest_rate", "term_months", "outstanding", "status")


def largest_loans(loans: DataFrame, k: int = 100) -> DataFrame:
    rest = [c for c in LARGEST_LOAN_COLS if c != "principal"]
    return loans.select(*LARGEST_LOAN_COLS).orderBy(F.col("principal").desc_nulls_last(), *_asc(*rest)).limit(k)


LARGEST_LOANS_SQL = with_staged("loans") + """
SELECT loan_id, loan_type, principal, interest_rate, term_months, outstanding, status FROM s_loans
ORDER BY principal DESC NULLS LAST, loan_id ASC NULLS FIRST, loan_type ASC NULLS FIRST,
         interest_rate ASC NULLS FIRST, term_months ASC NULLS FIRST, outstanding ASC NULLS FIRST,
         status ASC NULLS FIRST
LIMIT 100
"""


def atms_online(atms: DataFrame) -> DataFrame:
    return atms.agg(F.count_if(F.col("status") == "operational").cast("bigint").alias("count"))


ATMS_ONLINE_SQL = with_staged("atm_locations") + """
SELECT CAST(COUNT(*) FILTER (WHERE status = 'operational') AS BIGINT) AS count FROM s_atm_locations
"""

DIRECTORY_COLS = ("branch_id", "branch_name", "city", "state", "phone")


def branch_directory(branches: DataFrame, k: int = 50) -> DataFrame:
    return branches.select(*DIRECTORY_COLS).orderBy(*_asc("branch_name", "branch_id", "city", "state", "phone")) \
        .limit(k)


BRANCH_DIRECTORY_SQL = with_staged("branches") + """
SELECT branch_id, branch_name, city, state, phone FROM s_branches
ORDER BY branch_name ASC NULLS FIRST, branch_id ASC NULLS FIRST, city ASC NULLS FIRST, state ASC NULLS FIRST,
         phone ASC NULLS FIRST
LIMIT 50
"""


def _count_by(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")) \
        .orderBy(F.desc("count"), F.col(col).asc_nulls_first())


def employees_by_role(employees: DataFrame) -> DataFrame:
    return _count_by(employees, "role")


def failures_by_error_code(failed: DataFrame) -> DataFrame:
    return _count_by(failed, "error_code")


def preset_customer_segments(customers: DataFrame) -> DataFrame:
    return _count_by(customers, "segment")


EMPLOYEES_BY_ROLE_SQL = with_staged("employees") + """
SELECT role, CAST(COUNT(*) AS BIGINT) AS count FROM s_employees GROUP BY role
"""
FAILURES_BY_ERROR_CODE_SQL = with_staged("failed_transactions") + """
SELECT error_code, CAST(COUNT(*) AS BIGINT) AS count FROM s_failed_transactions GROUP BY error_code
"""
PRESET_CUSTOMER_SEGMENTS_SQL = with_staged("customer_profiles") + """
SELECT segment, CAST(COUNT(*) AS BIGINT) AS count FROM s_customer_profiles GROUP BY segment
"""


def preset_account_balances(accounts: DataFrame) -> DataFrame:
    return accounts.groupBy("account_type").agg(F.sum("balance").cast("decimal(28,2)").alias("total"),
                                                mean_double(F.col("balance")).alias("avg"))


PRESET_ACCOUNT_BALANCES_SQL = with_staged("account_products") + """
SELECT account_type, CAST(SUM(balance) AS DECIMAL(28,2)) AS total, CAST(SUM(balance) AS DOUBLE) / COUNT(balance) AS avg
FROM s_account_products GROUP BY account_type
"""


def preset_loan_totals(loans: DataFrame) -> DataFrame:
    return loans.groupBy("loan_type").agg(F.count(F.lit(1)).alias("loans"),
                                         F.sum("principal").cast("decimal(28,2)").alias("total"))


PRESET_LOAN_TOTALS_SQL = with_staged("loans") + """
SELECT loan_type, CAST(COUNT(*) AS BIGINT) AS loans, CAST(SUM(principal) AS DECIMAL(28,2)) AS total
FROM s_loans GROUP BY loan_type
"""


def adhoc_sql(spark: SparkSession, warehouse, query: str, args: dict | None = None) -> DataFrame:
    """Run caller SQL (Spark's dialect) over every warehouse table under its warehouse name.

    Parameters go through ``args`` as bound values.  ``spark.sql`` also runs
    DDL, so this is for trusted callers.
    """
    warehouse.register_views()
    return spark.sql(query, args=args or None)


# -- statements for the report-based datasets --------------------------------
def _over(report_sql: str) -> str:
    return f"({report_sql}) AS r"


KPI_LOOKUP_SQL = f"""
SELECT q.kpi_name, CAST(COALESCE(v.kpi_value, 0) AS DOUBLE) AS kpi_value
FROM (VALUES {", ".join(f"('{n}')" for n in KPI_REQUESTS)}) AS q(kpi_name)
LEFT JOIN (SELECT kpi_name, MAX(kpi_value) AS kpi_value FROM {_over(R.RPT_KPIS_SQL)} GROUP BY kpi_name) AS v
  ON q.kpi_name = v.kpi_name
"""
REPORT_FRESHNESS_SQL = f"SELECT MAX(updated_at) AS last_update FROM {_over(R.RPT_KPIS_SQL)}"
ACCOUNTS_BY_TYPE_SQL = f"""
SELECT account_type, CAST(SUM(account_count) AS BIGINT) AS count, CAST(SUM(total_balance) AS DECIMAL(38,2)) AS balance
FROM {_over(R.RPT_ACCOUNT_SUMMARY_SQL)} GROUP BY account_type
"""
POSITIVE_BALANCE_BY_TYPE_SQL = f"""
SELECT account_type, CAST(SUM(total_balance) AS DECIMAL(38,2)) AS balance
FROM {_over(R.RPT_ACCOUNT_SUMMARY_SQL)} WHERE total_balance > 0 GROUP BY account_type
"""
CUSTOMERS_BY_SEGMENT_SQL = f"""
SELECT segment, CAST(SUM(customer_count) AS BIGINT) AS count FROM {_over(R.RPT_CUSTOMER_SUMMARY_SQL)} GROUP BY segment
"""
CUSTOMERS_BY_RISK_SQL = f"""
SELECT risk_rating, CAST(SUM(customer_count) AS BIGINT) AS count
FROM {_over(R.RPT_CUSTOMER_SUMMARY_SQL)} GROUP BY risk_rating
"""
HIGH_RISK_CUSTOMERS_SQL = f"""
SELECT CAST(COALESCE(SUM(customer_count), 0) AS BIGINT) AS count
FROM {_over(R.RPT_CUSTOMER_SUMMARY_SQL)} WHERE risk_rating = 'high'
"""
LOANS_BY_TYPE_SQL = f"""
SELECT loan_type, CAST(SUM(loan_count) AS BIGINT) AS count, CAST(SUM(total_principal) AS DECIMAL(38,2)) AS principal
FROM {_over(R.RPT_LOAN_SUMMARY_SQL)} GROUP BY loan_type
"""
