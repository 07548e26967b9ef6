"""The seven report tables the dashboard reads.

Reports group on the stored values and relabel NULL groups *after*
grouping, so a NULL status and an ``'active'`` status give two rows that
carry the same label.  Sums, means, minima and maxima default to 0 and are
not rounded.  Every row carries ``updated_at``, the run time of the refresh.
All aggregation is partial (map-side) before the shuffle, so a label that
holds most rows costs no more than any other.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.money import mean_double
from tellerflow.functions.sqltext import with_staged
from tellerflow.schemas import DATA_ENTITY_NAMES, DEFAULT_RUN_TS, pascal_case


def _ts(run_ts: datetime) -> F.Column:
    return F.lit(run_ts).cast("timestamp_ntz").alias("updated_at")


def _zero(c: F.Column, dtype: str) -> F.Column:
    return F.coalesce(c.cast(dtype), F.lit(0).cast(dtype))


def _active(status: F.Column) -> F.Column:
    return (status == "active") | status.isNull()


def _sql_ts(run_ts: datetime) -> str:
    return f"TIMESTAMP '{run_ts:%Y-%m-%d %H:%M:%S}'"


# (kpi_name, format, category) in report order, with the table each comes from.
KPI_LAYOUT: tuple[tuple[str, str, str, str], ...] = (
    ("customer_profiles", "total_customers", "number", "customer"),
    ("customer_profiles", "active_customers", "number", "customer"),
    ("account_products", "total_accounts", "number", "account"),
    ("account_products", "total_balance", "currency", "account"),
    ("account_products", "avg_account_balance", "currency", "account"),
    ("loans", "total_loans", "number", "loan"),
    ("loans", "total_loan_amount", "currency", "loan"),
    ("loans", "active_loans", "number", "loan"),
    ("pending_transactions", "pending_transactions", "number", "transaction"),
    ("pending_transactions", "pending_amount", "currency", "transaction"),
    ("failed_transactions", "failed_transactions", "number", "transaction"),
    ("branches", "total_branches", "number", "operations"),
    ("employees", "total_employees", "number", "operations"),
    ("atm_locations", "total_atms", "number", "operations"),
    ("credit_cards", "total_credit_cards", "number", "products"),
    ("credit_cards", "total_credit_limit", "currency", "products"),
    ("investments", "total_investments", "number", "products"),
    ("investments", "total_investment_value", "currency", "products"),
)
KPI_NAMES: tuple[str, ...] = tuple(k[1] for k in KPI_LAYOUT)


def _kpi_values(table: str) -> dict[str, F.Column]:
    n = F.count(F.lit(1))
    dec0 = "decimal(28,2)"
    return {
        "customer_profiles": {"total_customers": n,
                              "active_customers": F.count_if(_active(F.col("status")))},
        "account_products": {"total_accounts": n, "total_balance": _zero(F.sum("balance"), dec0),
                             "avg_account_balance": F.coalesce(mean_double(F.col("balance")), F.lit(0.0))},
        "loans": {"total_loans": n, "total_loan_amount": _zero(F.sum("principal"), dec0),
                  "active_loans": F.count_if(_active(F.col("status")))},
        "pending_transactions": {"pending_transactions": n, "pending_amount": _zero(F.sum("amount"), dec0)},
        "failed_transactions": {"failed_transactions": n},
        "branches": {"total_branches": n},
        "employees": {"total_employees": n},
        "atm_locations": {"total_atms": n},
        "credit_cards": {"total_credit_cards": n, "total_credit_limit": _zero(F.sum("credit_limit"), dec0)},
        "investments": {"total_investments": n, "total_investment_value": _zero(F.sum("current_value"), dec0)},
    }[table]


def rpt_kpis(staged: dict[str, DataFrame | None], run_ts: datetime) -> DataFrame:
    """The eighteen dashboard KPIs, one row each; an absent table's KPIs are left out.

    One aggregation per table computes all of its KPIs in a single scan; the
    one-row results are turned into rows and unioned.
    """
    parts = []
    for table in DATA_ENTITY_NAMES:
        df = staged.get(table)
        if df is None:
            continue
        vals = _kpi_values(table)
        row = df.agg(*[c.cast("double").alias(k) for k, c in vals.items()])
        layout = [k for k in KPI_LAYOUT if k[0] == table]
        rows = F.array(*[F.struct(F.lit(name).alias("kpi_name"), F.col(name).alias("kpi_value"),
                                  F.lit(fmt).alias("kpi_format"), F.lit(cat).alias("kpi_category"))
                         for _, name, fmt, cat in layout])
        parts.append(row.select(F.inline(rows)))
    if not parts:
        raise ValueError("no staged table is present")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("kpi_name", "kpi_value", "kpi_format", "kpi_category", _ts(run_ts))


# The one money column that a table's KPIs add up.
_KPI_MONEY = {"account_products": "balance", "loans": "principal", "pending_transactions": "amount",
              "credit_cards": "credit_limit", "investments": "current_value"}


def kpi_history(inserted: dict[str, DataFrame], batch_col: str = "_imported_at") -> DataFrame:
    """The KPIs after each import day, from staged rows with the import batch that brought them.

    Every KPI is made of sums and counts that only grow by the day's rows, so one aggregation
    per table and a running sum over its days give the whole history; staging is never rebuilt.
    A table's KPIs start on the day of its first row.
    """
    daily = []
    for table, rows in inserted.items():
        money = F.col(_KPI_MONEY[table]) if table in _KPI_MONEY else F.lit(None).cast("decimal(18,2)")
        active = _active(F.col("status")) if "status" in rows.columns else F.lit(False)
        daily.append(rows.where(F.col(batch_col).isNotNull()).groupBy(F.to_date(batch_col).alias("run_date"))
                     .agg(F.count(F.lit(1)).alias("n"), F.count_if(active).alias("active"),
                          _zero(F.sum(money), "decimal(28,2)").alias("total"), F.count(money).alias("known"))
                     .select(F.lit(table).alias("table"), "*"))
    # From here on there is one row per day: the window's one task sees no more rows than that.
    sums = ("n", "active", "total", "known")
    days = reduce(DataFrame.unionByName, daily).groupBy("run_date").agg(
        *[F.sum(F.when(F.col("table") == t, F.col(c))).alias(f"{t}_{c}") for t in inserted for c in sums])
    so_far = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    running = days.select("run_date", *[F.sum(c).over(so_far).alias(c) for c in days.columns if c != "run_date"])
    kpis = []
    for table, name, fmt, category in KPI_LAYOUT:
        if table in inserted:
            n, active, total, known = (F.col(f"{table}_{c}") for c in sums)
            mean = F.coalesce(F.try_divide(total.cast("decimal(28,2)"), known).cast("double"), F.lit(0.0))
            value = active if name.startswith("active") else mean if name.startswith("avg") else total if fmt == "currency" else n
            kpis.append(F.when(n > 0, F.struct(F.lit(name).alias("kpi_name"), value.cast("double").alias("kpi_value"),
                                               F.lit(fmt).alias("kpi_format"), F.lit(category).alias("kpi_category"))))
    return running.select("run_date", F.inline(F.array_compact(F.array(*kpis))))


def rpt_kpis_sql(run_ts: datetime) -> str:
    act = "COUNT(*) FILTER (WHERE status = 'active' OR status IS NULL)"
    q = {
        "total_customers": ("customer_profiles", "COUNT(*)"),
        "active_customers": ("customer_profiles", act),
        "total_accounts": ("account_products", "COUNT(*)"),
        "total_balance": ("account_products", "COALESCE(SUM(balance), 0)"),
        "avg_account_balance": ("account_products", "COALESCE(CAST(SUM(balance) AS DOUBLE) / COUNT(balance), 0)"),
        "total_loans": ("loans", "COUNT(*)"),
        "total_loan_amount": ("loans", "COALESCE(SUM(principal), 0)"),
        "active_loans": ("loans", act),
        "pending_transactions": ("pending_transactions", "COUNT(*)"),
        "pending_amount": ("pending_transactions", "COALESCE(SUM(amount), 0)"),
        "failed_transactions": ("failed_transactions", "COUNT(*)"),
        "total_branches": ("branches", "COUNT(*)"),
        "total_employees": ("employees", "COUNT(*)"),
        "total_atms": ("atm_locations", "COUNT(*)"),
        "total_credit_cards": ("credit_cards", "COUNT(*)"),
        "total_credit_limit": ("credit_cards", "COALESCE(SUM(credit_limit), 0)"),
        "total_investments": ("investments", "COUNT(*)"),
        "total_investment_value": ("investments", "COALESCE(SUM(current_value), 0)"),
    }
    parts = [f"SELECT '{name}' AS kpi_name, CAST((SELECT {expr} FROM s_{t}) AS DOUBLE) AS kpi_value, "
             f"'{fmt}' AS kpi_format, '{cat}' AS kpi_category, {_sql_ts(run_ts)} AS updated_at"
             for t, name, fmt, cat in KPI_LAYOUT for expr in [q[name][1]]]
    return with_staged(*DATA_ENTITY_NAMES) + "\n" + "\nUNION ALL\n".join(parts)


# --------------------------------------------------------------------------
def rpt_customer_summary(customers: DataFrame, run_ts: datetime) -> DataFrame:
    """Staged customers counted by stored segment, risk rating and status, then relabelled."""
    g = customers.groupBy("segment", "risk_rating", "status").agg(F.count(F.lit(1)).alias("customer_count"))
    return g.select(F.coalesce("segment", F.lit("Unknown")).alias("segment"),
                    F.coalesce("risk_rating", F.lit("Unknown")).alias("risk_rating"),
                    F.coalesce("status", F.lit("active")).alias("status"),
                    "customer_count", _ts(run_ts))


def rpt_customer_summary_sql(run_ts: datetime) -> str:
    return with_staged("customer_profiles") + f"""
SELECT COALESCE(segment, 'Unknown') AS segment, COALESCE(risk_rating, 'Unknown') AS risk_rating,
       COALESCE(status, 'active') AS status, CAST(COUNT(*) AS BIGINT) AS customer_count,
       {_sql_ts(run_ts)} AS updated_at
FROM s_customer_profiles GROUP BY segment, risk_rating, status
"""


# --------------------------------------------------------------------------
def rpt_account_summary(accounts: DataFrame, run_ts: datetime) -> DataFrame:
    """Staged accounts by type, currency and status: count and balance total, mean, min, max."""
    g = accounts.groupBy("account_type", "currency", "status").agg(
        F.count(F.lit(1)).alias("account_count"),
        _zero(F.sum("balance"), "decimal(28,2)").alias("total_balance"),
        F.coalesce(mean_double(F.col("balance")), F.lit(0.0)).alias("avg_balance"),
        _zero(F.min("balance"), "decimal(18,2)").alias("min_balance"),
        _zero(F.max("balance"), "decimal(18,2)").alias("max_balance"))
    return g.select(F.coalesce("account_type", F.lit("Unknown")).alias("account_type"),
                    F.coalesce("currency", F.lit("USD")).alias("currency"),
                    F.coalesce("status", F.lit("active")).alias("status"),
                    "account_count", "total_balance", "avg_balance", "min_balance", "max_balance", _ts(run_ts))


def rpt_account_summary_sql(run_ts: datetime) -> str:
    return with_staged("account_products") + f"""
SELECT COALESCE(account_type, 'Unknown') AS account_type, COALESCE(currency, 'USD') AS currency,
       COALESCE(status, 'active') AS status, CAST(COUNT(*) AS BIGINT) AS account_count,
       CAST(COALESCE(SUM(balance), 0) AS DECIMAL(28,2)) AS total_balance,
       COALESCE(CAST(SUM(balance) AS DOUBLE) / COUNT(balance), 0) AS avg_balance,
       CAST(COALESCE(MIN(balance), 0) AS DECIMAL(18,2)) AS min_balance,
       CAST(COALESCE(MAX(balance), 0) AS DECIMAL(18,2)) AS max_balance,
       {_sql_ts(run_ts)} AS updated_at
FROM s_account_products GROUP BY account_type, currency, status
"""


# --------------------------------------------------------------------------
def _txn_aggs():
    return (F.count(F.lit(1)).alias("transaction_count"),
            _zero(F.sum("amount"), "decimal(28,2)").alias("total_amount"),
            F.coalesce(mean_double(F.col("amount")), F.lit(0.0)).alias("avg_amount"))


def rpt_transaction_summary(pending: DataFrame | None, failed: DataFrame | None, run_ts: datetime) -> DataFrame:
    """Pending transactions by type and status, failed ones by type, tagged by source table."""
    parts = []
    if pending is not None:
        p = pending.groupBy("transaction_type", "status").agg(*_txn_aggs())
        parts.append(p.select(F.coalesce("transaction_type", F.lit("Unknown")).alias("transaction_type"),
                              F.coalesce("status", F.lit("pending")).alias("status"),
                              "transaction_count", "total_amount", "avg_amount",
                              F.lit("stgPendingTransactions").alias("source_table")))
    if failed is not None:
        f = failed.groupBy("transaction_type").agg(*_txn_aggs())
        parts.append(f.select(F.coalesce("transaction_type", F.lit("Unknown")).alias("transaction_type"),
                              F.lit("failed").alias("status"),
                              "transaction_count", "total_amount", "avg_amount",
                              F.lit("stgFailedTransactions").alias("source_table")))
    if not parts:
        raise ValueError("neither transaction table is present")
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return out.select("*", _ts(run_ts))


def rpt_transaction_summary_sql(run_ts: datetime) -> str:
    aggs = ("CAST(COUNT(*) AS BIGINT) AS transaction_count, "
            "CAST(COALESCE(SUM(amount), 0) AS DECIMAL(28,2)) AS total_amount, "
            "COALESCE(CAST(SUM(amount) AS DOUBLE) / COUNT(amount), 0) AS avg_amount")
    return with_staged("pending_transactions", "failed_transactions") + f"""
SELECT COALESCE(transaction_type, 'Unknown') AS transaction_type, COALESCE(status, 'pending') AS status, {aggs},
       'stgPendingTransactions' AS source_table, {_sql_ts(run_ts)} AS updated_at
FROM s_pending_transactions GROUP BY transaction_type, status
UNION ALL
SELECT COALESCE(transaction_type, 'Unknown') AS transaction_type, 'failed' AS status, {aggs},
       'stgFailedTransactions' AS source_table, {_sql_ts(run_ts)} AS updated_at
FROM s_failed_transactions GROUP BY transaction_type
"""


# --------------------------------------------------------------------------
def rpt_loan_summary(loans: DataFrame, run_ts: datetime) -> DataFrame:
    """Staged loans by type and status: count, principal total and mean, plain mean rate, outstanding."""
    g = loans.groupBy("loan_type", "status").agg(
        F.count(F.lit(1)).alias("loan_count"),
        _zero(F.sum("principal"), "decimal(28,2)").alias("total_principal"),
        F.coalesce(mean_double(F.col("principal")), F.lit(0.0)).alias("avg_principal"),
        F.coalesce(mean_double(F.col("interest_rate")), F.lit(0.0)).alias("avg_interest_rate"),
        _zero(F.sum("outstanding"), "decimal(28,2)").alias("total_outstanding"))
    return g.select(F.coalesce("loan_type", F.lit("Unknown")).alias("loan_type"),
                    F.coalesce("status", F.lit("active")).alias("status"),
                    "loan_count", "total_principal", "avg_principal", "avg_interest_rate", "total_outstanding",
                    _ts(run_ts))


def rpt_loan_summary_sql(run_ts: datetime) -> str:
    return with_staged("loans") + f"""
SELECT COALESCE(loan_type, 'Unknown') AS loan_type, COALESCE(status, 'active') AS status,
       CAST(COUNT(*) AS BIGINT) AS loan_count,
       CAST(COALESCE(SUM(principal), 0) AS DECIMAL(28,2)) AS total_principal,
       COALESCE(CAST(SUM(principal) AS DOUBLE) / COUNT(principal), 0) AS avg_principal,
       COALESCE(CAST(SUM(interest_rate) AS DOUBLE) / COUNT(interest_rate), 0) AS avg_interest_rate,
       CAST(COALESCE(SUM(outstanding), 0) AS DECIMAL(28,2)) AS total_outstanding,
       {_sql_ts(run_ts)} AS updated_at
FROM s_loans GROUP BY loan_type, status
"""


# --------------------------------------------------------------------------
def rpt_branch_summary(branches: DataFrame, accounts: DataFrame | None, employees: DataFrame | None,
                       run_ts: datetime, count_customers: bool = False) -> DataFrame:
    """Every staged branch row with its account and employee row counts.

    ``customer_count`` is 0, as the original report leaves it; with
    ``count_customers=True`` it counts distinct account holders of the branch.
    Each side is counted per branch_id before the join.
    """
    b = branches.select("branch_id", "branch_name", "city", "state")
    out = b
    if accounts is not None and "branch_id" in accounts.columns:
        a = accounts.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
            F.count(F.lit(1)).alias("account_count"), F.count_distinct("customer_id").alias("_holders"))
        out = out.join(a, "branch_id", "left")
    else:
        out = out.select("*", F.lit(0).alias("account_count"), F.lit(0).alias("_holders"))
    if employees is not None and "branch_id" in employees.columns:
        e = employees.where(F.col("branch_id").isNotNull()).groupBy("branch_id").agg(
            F.count(F.lit(1)).alias("employee_count"))
        out = out.join(e, "branch_id", "left")
    else:
        out = out.select("*", F.lit(0).alias("employee_count"))
    customers = F.coalesce("_holders", F.lit(0)) if count_customers else F.lit(0)
    return out.select("branch_id", "branch_name", "city", F.coalesce("state", F.lit("")).alias("state"),
                      customers.cast("bigint").alias("customer_count"),
                      F.coalesce("account_count", F.lit(0)).cast("bigint").alias("account_count"),
                      F.coalesce("employee_count", F.lit(0)).cast("bigint").alias("employee_count"),
                      _ts(run_ts))


def rpt_branch_summary_sql(run_ts: datetime) -> str:
    return with_staged("branches", "account_products", "employees") + f"""
SELECT b.branch_id, b.branch_name, b.city, COALESCE(b.state, '') AS state, CAST(0 AS BIGINT) AS customer_count,
       CAST((SELECT COUNT(*) FROM s_account_products a WHERE a.branch_id = b.branch_id) AS BIGINT) AS account_count,
       CAST((SELECT COUNT(*) FROM s_employees e WHERE e.branch_id = b.branch_id) AS BIGINT) AS employee_count,
       {_sql_ts(run_ts)} AS updated_at
FROM s_branches b
"""


# --------------------------------------------------------------------------
def daily_import_counts(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows imported per raw table per import day (the date of ``_imported_at``)."""
    parts = []
    for table in DATA_ENTITY_NAMES:
        df = raw.get(table)
        if df is None:
            continue
        parts.append(df.where(F.col("_imported_at").isNotNull())
                     .groupBy(F.to_date("_imported_at").alias("metric_date"))
                     .agg(F.count(F.lit(1)).cast("double").alias("metric_value"))
                     .select("metric_date", F.lit("imported_raw" + pascal_case(table)).alias("metric_name"),
                             "metric_value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rpt_daily_metrics(raw: dict[str, DataFrame], run_ts: datetime) -> DataFrame:
    """Rows per raw table per import day; late files count on the day they were loaded."""
    return daily_import_counts(raw).select("metric_date", "metric_name", "metric_value", _ts(run_ts))


def rpt_daily_metrics_sql(run_ts: datetime) -> str:
    parts = [f"SELECT CAST(_imported_at AS DATE) AS metric_date, 'imported_raw{pascal_case(t)}' AS metric_name, "
             f"CAST(COUNT(*) AS DOUBLE) AS metric_value, {_sql_ts(run_ts)} AS updated_at FROM {t} "
             f"WHERE _imported_at IS NOT NULL GROUP BY 1" for t in DATA_ENTITY_NAMES]
    return "\nUNION ALL\n".join(parts)



RPT_KPIS_SQL = rpt_kpis_sql(DEFAULT_RUN_TS)
RPT_CUSTOMER_SUMMARY_SQL = rpt_customer_summary_sql(DEFAULT_RUN_TS)
RPT_ACCOUNT_SUMMARY_SQL = rpt_account_summary_sql(DEFAULT_RUN_TS)
RPT_TRANSACTION_SUMMARY_SQL = rpt_transaction_summary_sql(DEFAULT_RUN_TS)
RPT_LOAN_SUMMARY_SQL = rpt_loan_summary_sql(DEFAULT_RUN_TS)
RPT_BRANCH_SUMMARY_SQL = rpt_branch_summary_sql(DEFAULT_RUN_TS)
RPT_DAILY_METRICS_SQL = rpt_daily_metrics_sql(DEFAULT_RUN_TS)
