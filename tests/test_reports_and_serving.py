"""Reports, dashboard datasets, derived columns, checks and loads against their DuckDB statements."""

from __future__ import annotations

import pytest

from tellerflow import jobs
from tellerflow.operators import derive as E
from tellerflow.operators import monitoring as M
from tellerflow.operators import quality as Q
from tellerflow.operators import reports as R
from tellerflow.operators import serving as D
from tellerflow.operators import staging as S
from tellerflow.plans import refresh as RF
from tellerflow.plans import staging_load as SL

from compare import duck_for, assert_same_rows, rows_of

CASES = [
    ("rpt_kpis", R.RPT_KPIS_SQL),
    ("rpt_customer_summary", R.RPT_CUSTOMER_SUMMARY_SQL),
    ("rpt_account_summary", R.RPT_ACCOUNT_SUMMARY_SQL),
    ("rpt_transaction_summary", R.RPT_TRANSACTION_SUMMARY_SQL),
    ("rpt_loan_summary", R.RPT_LOAN_SUMMARY_SQL),
    ("rpt_branch_summary", R.RPT_BRANCH_SUMMARY_SQL),
    ("rpt_daily_metrics", R.RPT_DAILY_METRICS_SQL),
    ("kpi_lookup", D.KPI_LOOKUP_SQL),
    ("report_freshness", D.REPORT_FRESHNESS_SQL),
    ("accounts_by_type", D.ACCOUNTS_BY_TYPE_SQL),
    ("positive_balance_by_type", D.POSITIVE_BALANCE_BY_TYPE_SQL),
    ("customers_by_segment", D.CUSTOMERS_BY_SEGMENT_SQL),
    ("customers_by_risk", D.CUSTOMERS_BY_RISK_SQL),
    ("high_risk_customers", D.HIGH_RISK_CUSTOMERS_SQL),
    ("loans_by_type", D.LOANS_BY_TYPE_SQL),
    ("segment_cardinality", D.SEGMENT_CARDINALITY_SQL),
    ("filter_options", D.FILTER_OPTIONS_SQL),
    ("customer_search", D.CUSTOMER_SEARCH_SQL),
    ("account_list", D.ACCOUNT_LIST_SQL),
    ("recent_pending_transactions", D.RECENT_PENDING_TRANSACTIONS_SQL),
    ("recent_failed_transactions", D.RECENT_FAILED_TRANSACTIONS_SQL),
    ("avg_interest_rate", D.AVG_INTEREST_RATE_SQL),
    ("largest_loans", D.LARGEST_LOANS_SQL),
    ("atms_online", D.ATMS_ONLINE_SQL),
    ("branch_directory", D.BRANCH_DIRECTORY_SQL),
    ("employees_by_role", D.EMPLOYEES_BY_ROLE_SQL),
    ("failures_by_error_code", D.FAILURES_BY_ERROR_CODE_SQL),
    ("preset_customer_segments", D.PRESET_CUSTOMER_SEGMENTS_SQL),
    ("preset_account_balances", D.PRESET_ACCOUNT_BALANCES_SQL),
    ("preset_loan_totals", D.PRESET_LOAN_TOTALS_SQL),
    ("id_high_water_mark", E.ID_HIGH_WATER_MARK_SQL),
    ("id_allocate", E.ID_ALLOCATE_SQL),
    ("eligible_keys", E.ELIGIBLE_KEYS_SQL),
    ("loan_terms", E.LOAN_TERMS_SQL),
    ("card_available_credit", E.CARD_AVAILABLE_CREDIT_SQL),
    ("holding_value", E.HOLDING_VALUE_SQL),
    ("transaction_posting", E.TRANSACTION_POSTING_SQL),
    ("error_code_lookup", E.ERROR_CODE_LOOKUP_SQL),
    ("clean_value_list", E.CLEAN_VALUE_LIST_SQL),
    ("dq_duplicates", Q.DQ_DUPLICATES_SQL),
    ("dq_duplicate_keys", Q.DQ_DUPLICATE_KEYS_SQL),
    ("dq_foreign_keys", Q.DQ_FOREIGN_KEYS_SQL),
    ("metadata_latest", M.METADATA_LATEST_SQL),
    ("customer_search_paged", D.CUSTOMER_SEARCH_PAGED_SQL),
    ("run_log_daily", M.RUN_LOG_DAILY_SQL),
    ("latest_imports", M.LATEST_IMPORTS_SQL),
    ("run_log_tail", M.RUN_LOG_TAIL_SQL),
    ("stg_keyed_insert", S.STG_KEYED_INSERT_SQL),
    ("stg_one_per_key", S.STG_ONE_PER_KEY_SQL),
    ("raw_to_staging_load", SL.RAW_TO_STAGING_LOAD_SQL),
    ("dq_layer_reconciliation", SL.DQ_LAYER_RECONCILIATION_SQL),
    ("report_refresh", RF.REPORT_REFRESH_SQL),
    ("table_inventory", RF.TABLE_INVENTORY_SQL),
    ("layer_totals", RF.LAYER_TOTALS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, d))
    want = duck_for(d).execute(sql).fetchall()
    assert_same_rows(got, want)
