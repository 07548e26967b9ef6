"""Ready-to-run jobs over a folder of raw extracts.

Each job takes a Spark session and a folder holding one ``<table>.parquet``
per entity (the raw layer as loaded: data columns, then ``_imported_at``,
``_source_file``, ``_file_date``) and returns a lazy DataFrame.  Read-only
jobs work on the staged view of the extracts (distinct data rows); jobs that
load or rebuild tables write into a fresh warehouse under the session's
checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow.operators import analytics as A
from tellerflow.operators import identity
from tellerflow.operators import derive as E
from tellerflow.operators import monitoring as M
from tellerflow.operators import purchases as P
from tellerflow.operators import quality as Q
from tellerflow.operators import reports as R
from tellerflow.operators import serving as D
from tellerflow.operators import staging as S
from tellerflow.operators import versions as V
from tellerflow.plans.current import merge_current
from tellerflow.plans.daily import replay_history
from tellerflow.plans.enrichment import staging_snapshot
from tellerflow.plans.refresh import build_reports, refresh_reports
from tellerflow.plans.seed import seed_raw
from tellerflow.plans.staging_load import load_staging
from tellerflow.schemas import DATA_ENTITY_NAMES, DEFAULT_RUN_TS, ETL_LOG, REPORT_TABLES, entity
from tellerflow.session import scratch_path
from tellerflow.sources.csv_drop import import_drop_folder
from tellerflow.sources.export import export_dated_csv
from tellerflow.streaming.bursts import bursts, start_burst_stream
from tellerflow.streaming.metrics import daily_metrics, start_daily_metrics_stream
from tellerflow.streaming.stage import raw_table_stream, start_staging_stream
from tellerflow.tables import raw_rows, read_extract, staged_extract
from tellerflow.warehouse import Warehouse

RUN_TS = DEFAULT_RUN_TS


def _s(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return staged_extract(spark, data_dir, name)


# -- analytics ---------------------------------------------------------------
def segment_share(spark, data_dir):
    return A.segment_share(_s(spark, data_dir, "customer_profiles"))


def top_customers_by_balance(spark, data_dir):
    return A.top_customers_by_balance(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"))


def account_type_stats(spark, data_dir):
    return A.account_type_stats(_s(spark, data_dir, "account_products"))


def loan_portfolio(spark, data_dir):
    return A.loan_portfolio(_s(spark, data_dir, "loans"))


def segment_holdings(spark, data_dir):
    return A.segment_holdings(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"),
                              _s(spark, data_dir, "loans"))


def branch_performance(spark, data_dir):
    return A.branch_performance(_s(spark, data_dir, "branches"), _s(spark, data_dir, "employees"),
                                _s(spark, data_dir, "account_products"))


def customers_above_avg_balance(spark, data_dir):
    return A.customers_above_avg_balance(_s(spark, data_dir, "customer_profiles"),
                                         _s(spark, data_dir, "account_products"))


def accounts_above_type_avg(spark, data_dir):
    return A.accounts_above_type_avg(_s(spark, data_dir, "account_products"))


def segment_balance_rank(spark, data_dir):
    return A.segment_balance_rank(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"))


def loan_running_total(spark, data_dir):
    return A.loan_running_total(_s(spark, data_dir, "loans"))


def segment_balance_stats(spark, data_dir):
    return A.segment_balance_stats(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"))


def customer_lifetime_value(spark, data_dir):
    return A.customer_lifetime_value(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"),
                                     _s(spark, data_dir, "loans"))


def risk_exposure(spark, data_dir):
    return A.risk_exposure(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"),
                           _s(spark, data_dir, "loans"))


# -- shared ------------------------------------------------------------------
def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def _staged_all(spark, data_dir) -> dict[str, DataFrame]:
    return {n: _s(spark, data_dir, n) for n in DATA_ENTITY_NAMES}


def _raw_all(spark, data_dir) -> dict[str, DataFrame]:
    return {n: raw_rows(spark, data_dir, n) for n in DATA_ENTITY_NAMES}


def _report(spark, key: str, df: DataFrame) -> DataFrame:
    """Write a report into a fresh warehouse (replacing any earlier version) and read it back."""
    wh = _fresh_warehouse(spark, "report")
    wh.overwrite(REPORT_TABLES[key], df)
    return wh.table(REPORT_TABLES[key])


# -- report tables -----------------------------------------------------------
def rpt_kpis(spark, data_dir):
    return _report(spark, "rpt_kpis", R.rpt_kpis(_staged_all(spark, data_dir), RUN_TS))


def rpt_customer_summary(spark, data_dir):
    return _report(spark, "rpt_customer_summary",
                   R.rpt_customer_summary(_s(spark, data_dir, "customer_profiles"), RUN_TS))


def rpt_account_summary(spark, data_dir):
    return _report(spark, "rpt_account_summary",
                   R.rpt_account_summary(_s(spark, data_dir, "account_products"), RUN_TS))


def rpt_transaction_summary(spark, data_dir):
    return _report(spark, "rpt_transaction_summary",
                   R.rpt_transaction_summary(_s(spark, data_dir, "pending_transactions"),
                                             _s(spark, data_dir, "failed_transactions"), RUN_TS))


def rpt_loan_summary(spark, data_dir):
    return _report(spark, "rpt_loan_summary", R.rpt_loan_summary(_s(spark, data_dir, "loans"), RUN_TS))


def rpt_branch_summary(spark, data_dir):
    return _report(spark, "rpt_branch_summary",
                   R.rpt_branch_summary(_s(spark, data_dir, "branches"), _s(spark, data_dir, "account_products"),
                                        _s(spark, data_dir, "employees"), RUN_TS))


def rpt_daily_metrics(spark, data_dir):
    return _report(spark, "rpt_daily_metrics", R.rpt_daily_metrics(_raw_all(spark, data_dir), RUN_TS))


# -- dashboard datasets ------------------------------------------------------
def kpi_lookup(spark, data_dir):
    return D.kpi_lookup(spark, R.rpt_kpis(_staged_all(spark, data_dir), RUN_TS))


def report_freshness(spark, data_dir):
    return D.report_freshness(R.rpt_kpis(_staged_all(spark, data_dir), RUN_TS))


def accounts_by_type(spark, data_dir):
    return D.accounts_by_type(R.rpt_account_summary(_s(spark, data_dir, "account_products"), RUN_TS))


def positive_balance_by_type(spark, data_dir):
    return D.positive_balance_by_type(R.rpt_account_summary(_s(spark, data_dir, "account_products"), RUN_TS))


def customers_by_segment(spark, data_dir):
    return D.customers_by_segment(R.rpt_customer_summary(_s(spark, data_dir, "customer_profiles"), RUN_TS))


def customers_by_risk(spark, data_dir):
    return D.customers_by_risk(R.rpt_customer_summary(_s(spark, data_dir, "customer_profiles"), RUN_TS))


def high_risk_customers(spark, data_dir):
    return D.high_risk_customers(R.rpt_customer_summary(_s(spark, data_dir, "customer_profiles"), RUN_TS))


def loans_by_type(spark, data_dir):
    return D.loans_by_type(R.rpt_loan_summary(_s(spark, data_dir, "loans"), RUN_TS))


def segment_cardinality(spark, data_dir):
    return D.segment_cardinality(_s(spark, data_dir, "customer_profiles"))


def filter_options(spark, data_dir):
    return D.filter_options(_s(spark, data_dir, "customer_profiles"), _s(spark, data_dir, "account_products"))


def customer_search(spark, data_dir):
    return D.customer_search(_s(spark, data_dir, "customer_profiles"), ["premium", "business"], ["high", "medium"],
                             "an")


def customer_search_paged(spark, data_dir):
    return D.customer_search_paged(_s(spark, data_dir, "customer_profiles"), ["premium", "business"],
                                   ["high", "medium"], "an")


def account_list(spark, data_dir):
    return D.account_list(_s(spark, data_dir, "account_products"), ["checking", "savings"], ["active", "dormant"])


def recent_pending_transactions(spark, data_dir):
    return D.recent_pending_transactions(_s(spark, data_dir, "pending_transactions"))


def recent_failed_transactions(spark, data_dir):
    return D.recent_failed_transactions(_s(spark, data_dir, "failed_transactions"))


def avg_interest_rate(spark, data_dir):
    return D.avg_interest_rate(_s(spark, data_dir, "loans"))


def largest_loans(spark, data_dir):
    return D.largest_loans(_s(spark, data_dir, "loans"))


def atms_online(spark, data_dir):
    return D.atms_online(_s(spark, data_dir, "atm_locations"))


def branch_directory(spark, data_dir):
    return D.branch_directory(_s(spark, data_dir, "branches"))


def employees_by_role(spark, data_dir):
    return D.employees_by_role(_s(spark, data_dir, "employees"))


def failures_by_error_code(spark, data_dir):
    return D.failures_by_error_code(_s(spark, data_dir, "failed_transactions"))


def preset_customer_segments(spark, data_dir):
    return D.preset_customer_segments(_s(spark, data_dir, "customer_profiles"))


def preset_account_balances(spark, data_dir):
    return D.preset_account_balances(_s(spark, data_dir, "account_products"))


def preset_loan_totals(spark, data_dir):
    return D.preset_loan_totals(_s(spark, data_dir, "loans"))


# -- keys and derived columns ------------------------------------------------
def id_high_water_mark(spark, data_dir):
    return E.id_high_water_mark(_raw_all(spark, data_dir))


def _allocated_accounts(spark, data_dir):
    acc = _s(spark, data_dir, "account_products")
    hw = E.id_high_water_mark({"account_products": acc})
    return E.id_allocate(acc, "account_id", "ACC", hw, width=8)


def id_allocate(spark, data_dir):
    return _allocated_accounts(spark, data_dir)


def eligible_keys(spark, data_dir):
    return E.eligible_keys(_s(spark, data_dir, "account_products"), _allocated_accounts(spark, data_dir),
                           _s(spark, data_dir, "branches"))


def loan_terms(spark, data_dir):
    return E.loan_terms(_s(spark, data_dir, "loans"))


def card_available_credit(spark, data_dir):
    return E.card_available_credit(_s(spark, data_dir, "credit_cards"))


def holding_value(spark, data_dir):
    return E.holding_value(_s(spark, data_dir, "investments"))


def transaction_posting(spark, data_dir):
    return E.transaction_posting(_s(spark, data_dir, "pending_transactions"))


def error_code_lookup(spark, data_dir):
    return E.error_code_lookup(_s(spark, data_dir, "failed_transactions"))


def clean_value_list(spark, data_dir):
    return E.clean_value_list(raw_rows(spark, data_dir, "customer_profiles"), "name")


# -- data quality and the run log -------------------------------------------
def dq_duplicates(spark, data_dir):
    return Q.dq_duplicates(raw_rows(spark, data_dir, "customer_profiles"))


def dq_duplicate_keys(spark, data_dir):
    return Q.dq_duplicate_keys(_raw_all(spark, data_dir))


def dq_foreign_keys(spark, data_dir):
    return Q.dq_foreign_keys(_staged_all(spark, data_dir))


def metadata_latest(spark, data_dir):
    return M.metadata_latest(read_extract(spark, data_dir, "metadata_upserts"))


def _etl_log(spark, data_dir):
    return read_extract(spark, data_dir, "etl_log")


def run_log_daily(spark, data_dir):
    return M.run_log_daily(_etl_log(spark, data_dir))


def latest_imports(spark, data_dir):
    return M.latest_imports(_etl_log(spark, data_dir))


def run_log_tail(spark, data_dir):
    return M.run_log_tail(_etl_log(spark, data_dir))


# -- histories ---------------------------------------------------------------
def monthly_account_balances(spark, data_dir):
    return V.monthly_account_balances(raw_rows(spark, data_dir, "account_products"))


def customer_history(spark, data_dir):
    return V.version_history(raw_rows(spark, data_dir, "customer_profiles"), "customer_id",
                             entity("customer_profiles").data_columns)


def kpi_history(spark, data_dir):
    staged = {}
    for name, rows in _raw_all(spark, data_dir).items():
        e = entity(name)
        staged[name] = S.batched_keyed_insert(rows, None, list(e.keys), e.data_columns)
    return R.kpi_history(staged)


def current_layer_merge(spark, data_dir):
    """Write one current table per entity; return what each import day added and changed."""
    wh = _fresh_warehouse(spark, "current")
    parts = []
    for name, raw in _raw_all(spark, data_dir).items():
        e = entity(name)
        merge_current(wh, name, raw)
        parts.append(V.current_changes(raw, e.keys[0], e.data_columns).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def raw_reload_cleanup(spark, data_dir):
    """Write the raw tables without the earlier loads of files that were loaded again; report them per file."""
    wh = _fresh_warehouse(spark, "reloads")
    parts = []
    for name, raw in _raw_all(spark, data_dir).items():
        e = entity(name)
        wh.create_as(e.raw_table, V.without_reloads(raw))
        parts.append(V.reload_losses(raw, e.data_columns).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


# -- transactions and customers ----------------------------------------------
def monthly_account_statements(spark, data_dir):
    return P.monthly_account_statements(monthly_account_balances(spark, data_dir),
                                        raw_rows(spark, data_dir, "pending_transactions"))


def merchant_visits(spark, data_dir):
    return P.merchant_visits(raw_rows(spark, data_dir, "pending_transactions"))


def failed_purchase_retries(spark, data_dir):
    return P.failed_purchase_retries(raw_rows(spark, data_dir, "failed_transactions"),
                                     raw_rows(spark, data_dir, "pending_transactions"))


def customer_identities(spark, data_dir):
    return identity.customer_identities(raw_rows(spark, data_dir, "customer_profiles"))


# -- staging -----------------------------------------------------------------
def stg_keyed_insert(spark, data_dir, cutoff: str = "2026-02-01"):
    """Stage the loans imported on or after ``cutoff`` on top of the earlier ones; returns the rows added."""
    loans = raw_rows(spark, data_dir, "loans")
    cols = entity("loans").data_columns
    t = F.to_timestamp(F.lit(cutoff)).cast("timestamp_ntz")
    existing = loans.where(F.col("_imported_at") < t).select(*cols).distinct()
    batch = loans.where(F.col("_imported_at") >= t)
    inserted = S.keyed_insert(batch, existing, ["loan_id"], cols)
    wh = _fresh_warehouse(spark, "keyed")
    wh.create_as("stgLoans", S.stg_project(existing, cols, RUN_TS, "rawLoans"))
    wh.append("stgLoans", S.stg_project(inserted, cols, RUN_TS, "rawLoans"), load_id="inserted")
    return wh.table("stgLoans", only_load="inserted").select(*cols)


def stg_one_per_key(spark, data_dir):
    return S.one_per_key(raw_rows(spark, data_dir, "loans"), ["loan_id"], entity("loans").data_columns)


def _loaded_warehouse(spark, data_dir, label: str, insert=S.batched_keyed_insert, track: bool = True) -> tuple[Warehouse, DataFrame]:
    wh = _fresh_warehouse(spark, label)
    seed_raw(spark, wh, data_dir)
    status = load_staging(wh, RUN_TS, insert=insert, log=track, track=track)
    return wh, status


def raw_to_staging_load(spark, data_dir):
    _, status = _loaded_warehouse(spark, data_dir, "staging")
    return status.select("table_name", "raw_rows", "staged_rows", "key_conflicts")


def dq_layer_reconciliation(spark, data_dir):
    raw = _raw_all(spark, data_dir)
    staged = {n: S.batched_keyed_insert(rows, None, list(entity(n).keys), entity(n).data_columns) for n, rows in raw.items()}
    return Q.dq_layer_reconciliation(Q.table_counts(raw), Q.table_counts(staged))


def report_refresh(spark, data_dir):
    wh, _ = _loaded_warehouse(spark, data_dir, "refresh", insert=S.keyed_insert)
    return refresh_reports(wh, RUN_TS)


def _inventory_warehouse(spark, data_dir) -> Warehouse:
    """Raw and staging layers, the seven reports and the run log, without load bookkeeping."""
    wh, _ = _loaded_warehouse(spark, data_dir, "inventory", track=False)
    built = build_reports(_staged_all(spark, data_dir), _raw_all(spark, data_dir), RUN_TS)
    for key, report in built.items():
        wh.overwrite(REPORT_TABLES[key], report)
    wh.create_as(ETL_LOG, _etl_log(spark, data_dir))
    return wh


def table_inventory(spark, data_dir):
    return M.table_inventory(_inventory_warehouse(spark, data_dir))


def layer_totals(spark, data_dir):
    return M.layer_totals(M.table_inventory(_inventory_warehouse(spark, data_dir)))


def adhoc_sql(spark, data_dir):
    """Example ad-hoc statement: staged loans per type next to the loan summary report."""
    wh = _inventory_warehouse(spark, data_dir)
    return D.adhoc_sql(spark, wh, """
        SELECT s.loan_type, s.staged_loans, s.principal, r.report_loans
        FROM (SELECT loan_type, COUNT(*) AS staged_loans, SUM(principal) AS principal
              FROM stgLoans GROUP BY loan_type) s
        LEFT JOIN (SELECT loan_type, SUM(loan_count) AS report_loans FROM rptLoanSummary GROUP BY loan_type) r
          ON r.loan_type = s.loan_type
        ORDER BY s.loan_type""")


# -- streaming ---------------------------------------------------------------
def stream_daily_metrics(spark, data_dir):
    """Import counts kept by a streaming aggregation over the raw tables read as file streams."""
    wh = _fresh_warehouse(spark, "stream-metrics")
    seed_raw(spark, wh, data_dir, copy=True)
    q = start_daily_metrics_stream(spark, wh, scratch_path(spark, "stream-metrics-ckpt"))
    q.awaitTermination()
    return daily_metrics(wh)


def stream_staging(spark, data_dir):
    """Raw pending transactions staged by a stream whose state is the staging table."""
    wh = _fresh_warehouse(spark, "stream-staging")
    seed_raw(spark, wh, data_dir, names=["pending_transactions"], copy=True)
    e = entity("pending_transactions")
    source = raw_table_stream(spark, wh, e.raw_table)
    q = start_staging_stream(spark, wh, source, e.name, scratch_path(spark, "stream-staging-ckpt"))
    q.awaitTermination()
    return wh.table(e.stg_table).select(*e.data_columns)


def stream_transaction_bursts(spark, data_dir, files_per_trigger: int = 2):
    """Bursts of account activity, found by a stream that reads the transactions in the order of their import."""
    wh = _fresh_warehouse(spark, "stream-bursts")
    table = entity("pending_transactions").raw_table
    wh.append(table, raw_rows(spark, data_dir, "pending_transactions").repartitionByRange("_imported_at"))
    source = raw_table_stream(spark, wh, table, max_files_per_trigger=files_per_trigger)
    q = start_burst_stream(spark, wh, source, scratch_path(spark, "stream-bursts-ckpt"))
    q.awaitTermination()
    return bursts(wh)


# -- daily cycle -------------------------------------------------------------
def daily_etl_run(spark, data_dir):
    """Raw and staged sizes after each import day of the extracts, with reports as of the last day.

    ``plans.daily.replay_days`` runs the cycle literally, one day after the
    other; this job computes the same sizes in one pass per table
    (``replay_sizes``) and loads and refreshes once.
    """
    wh = _fresh_warehouse(spark, "daily")
    seed_raw(spark, wh, data_dir)
    return replay_history(spark, wh, _raw_all(spark, data_dir), RUN_TS)


# -- loads, exports and schema changes ---------------------------------------
def load_delta(spark, data_dir, cutoff: str = "2026-03-01"):
    """Staging sizes and total balance before and after loading the batches imported from ``cutoff`` on."""
    wh = _fresh_warehouse(spark, "delta")
    t = F.to_timestamp(F.lit(cutoff)).cast("timestamp_ntz")
    seed_raw(spark, wh, data_dir, where=F.col("_imported_at") < t)
    load_staging(wh, RUN_TS)
    before = staging_snapshot(wh).collect()
    seed_raw(spark, wh, data_dir, where=~(F.col("_imported_at") < t))
    load_staging(wh, RUN_TS)
    return M.load_delta(spark.createDataFrame(before, "metric string, value decimal(38,2)"), staging_snapshot(wh))


def dated_csv_export(spark, data_dir, day=None):
    """Export staged loans as a dated CSV and read it back through the drop import."""
    day = day or RUN_TS.date()
    folder = scratch_path(spark, "export")
    export_dated_csv(_s(spark, data_dir, "loans"), folder, "loans", day)
    wh = _fresh_warehouse(spark, "export-readback")
    import_drop_folder(spark, wh, folder, RUN_TS)
    back = wh.table("rawLoans")
    e = entity("loans")
    return back.select(*[F.col(c).cast(t).alias(c) for c, t in e.columns], "_file_date")


def raw_add_column(spark, data_dir, column: str = "manager_id"):
    """Widen raw and staging branches by a text column; old rows read it as NULL."""
    wh = _fresh_warehouse(spark, "widen")
    seed_raw(spark, wh, data_dir, names=["branches"])
    load_staging(wh, RUN_TS, log=False)
    field = T.StructField(column, T.StringType(), True)
    for t in ("rawBranches", "stgBranches"):
        wh.add_columns(t, [field])
    return wh.table("rawBranches")


RAW_ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS manager_id FROM branches"
