"""Entity registry: columns, types, business keys and ID prefixes.

Every entity the warehouse knows is listed here once.  Ten entities carry
data end to end (raw -> staging -> reports); the others are documented
feeds that pass through generic ingestion and staging.  Raw tables of the
ten data entities hold the typed columns below; entities that arrive only
as CSV drops are kept as text in raw, exactly as sent.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# Run time stamped on rebuilt tables by the packaged jobs unless a caller
# passes its own, fixed so that reruns give identical tables.
DEFAULT_RUN_TS = datetime(2026, 4, 1, 6, 0, 0)

# Lineage columns appended by the CSV import, in this order.
RAW_LINEAGE = ("_imported_at", "_source_file", "_file_date")
# Lineage columns appended by the staging load, in this order.
STG_LINEAGE = ("_stg_loaded_at", "_stg_source_table")


@dataclass(frozen=True)
class Entity:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    keys: tuple[str, ...] = ()
    id_prefix: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def data_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def pascal(self) -> str:
        return pascal_case(self.name)

    @property
    def raw_table(self) -> str:
        return "raw" + self.pascal

    @property
    def stg_table(self) -> str:
        return "stg" + self.pascal

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])


def pascal_case(base: str) -> str:
    """``account_products`` -> ``AccountProducts`` (split on underscores)."""
    return "".join(p[:1].upper() + p[1:].lower() for p in base.split("_") if p)


S, L, D, TS, DBL = T.StringType(), T.LongType(), T.DateType(), T.TimestampNTZType(), T.DoubleType()


def _cols(spec: str, types: dict[str, T.DataType] | None = None):
    types = types or {}
    return tuple((c.strip(), types.get(c.strip(), S)) for c in spec.split(","))


# Digits of an ID after its prefix, padded with zeros.
ID_DIGITS = {"CUST": 6, "ACC": 8, "LOAN": 6, "CARD": 6, "INV": 6, "TXN": 8, "FTXN": 7, "EMP": 5, "BR": 3, "ATM": 4}

# The ten entities with data, in report order, with their ID prefixes.
DATA_ENTITIES: tuple[Entity, ...] = (
    Entity("customer_profiles",
           _cols("customer_id,name,email,phone,address,city,state,segment,risk_rating,created_date,status",
                 {"created_date": D}), ("customer_id",), "CUST"),
    Entity("account_products",
           _cols("account_id,customer_id,branch_id,account_type,account_number,balance,currency,opened_date,status",
                 {"balance": MONEY, "opened_date": D}), ("account_id",), "ACC"),
    Entity("loans",
           _cols("loan_id,account_id,loan_type,principal,interest_rate,term_months,monthly_payment,outstanding,"
                 "start_date,end_date,status",
                 {"principal": MONEY, "interest_rate": MONEY, "term_months": L, "monthly_payment": MONEY,
                  "outstanding": MONEY, "start_date": D, "end_date": D}), ("loan_id",), "LOAN"),
    Entity("credit_cards",
           _cols("card_id,account_id,card_number,card_type,credit_limit,available_credit,apr,expiry_date,status",
                 {"credit_limit": MONEY, "available_credit": MONEY, "apr": MONEY}), ("card_id",), "CARD"),
    Entity("investments",
           _cols("investment_id,account_id,asset_type,symbol,quantity,purchase_price,current_price,current_value,"
                 "purchase_date",
                 {"quantity": MONEY, "purchase_price": MONEY, "current_price": MONEY, "current_value": MONEY,
                  "purchase_date": D}), ("investment_id",), "INV"),
    Entity("pending_transactions",
           _cols("transaction_id,account_id,amount,currency,transaction_type,description,status,created_date,"
                 "expected_clear", {"amount": MONEY, "created_date": TS, "expected_clear": D}),
           ("transaction_id",), "TXN"),
    Entity("failed_transactions",
           _cols("transaction_id,account_id,amount,currency,transaction_type,error_code,error_message,"
                 "attempted_date,merchant", {"amount": MONEY, "attempted_date": D}),
           ("transaction_id",), "FTXN"),
    Entity("employees",
           _cols("employee_id,branch_id,name,role,email,phone,hire_date,status", {"hire_date": D}),
           ("employee_id",), "EMP"),
    Entity("branches",
           _cols("branch_id,branch_name,address,city,state,postal_code,phone,hours,services"),
           ("branch_id",), "BR"),
    Entity("atm_locations",
           _cols("atm_id,branch_id,address,city,latitude,longitude,available_24h,withdrawal_fee,deposit_enabled,"
                 "status", {"latitude": DBL, "longitude": DBL, "available_24h": L, "withdrawal_fee": MONEY,
                            "deposit_enabled": L}), ("atm_id",), "ATM"),
)

# Entities that arrive only as CSV drops.  Raw keeps them as text.
FEED_ENTITIES: tuple[Entity, ...] = (
    Entity("customer_documents",
           _cols("document_id,customer_id,document_type,file_path,upload_date,verified,expiry_date"),
           ("document_id",)),
    Entity("customer_preferences",
           _cols("preference_id,customer_id,language,comm_channel,marketing_opt_in,accessibility"),
           ("preference_id",)),
    Entity("account_statements",
           _cols("statement_id,account_id,statement_date,opening_balance,closing_balance,total_credits,"
                 "total_debits,transaction_count"), ("account_id", "statement_date")),
    Entity("account_limits",
           _cols("limit_id,account_id,daily_withdrawal,daily_transfer,overdraft_limit,effective_date"),
           ("account_id", "effective_date")),
    Entity("account_beneficiaries",
           _cols("beneficiary_id,account_id,beneficiary_name,beneficiary_acc,bank_code,nickname,added_date,status"),
           ("beneficiary_id",)),
    Entity("recurring_payments",
           _cols("payment_id,account_id,amount,currency,frequency,next_execution,beneficiary_id,description,"
                 "status,created_date"), ("payment_id",)),
    Entity("transaction_disputes",
           _cols("dispute_id,transaction_id,account_id,reason,description,status,filed_date,resolution_date,"
                 "refund_amount"), ("dispute_id",)),
    Entity("savings_goals",
           _cols("goal_id,account_id,goal_name,target_amount,current_amount,target_date,status,created_date"),
           ("goal_id",)),
    Entity("audit_log",
           _cols("log_id,employee_id,customer_id,action_type,table_affected,record_id,old_value,new_value,"
                 "timestamp,ip_address"), ("log_id",)),
    Entity("monthly_balances",
           _cols("account_id,month,avg_balance,min_balance,max_balance,end_balance"), ("account_id", "month")),
    Entity("category_spending",
           _cols("account_id,category,month,total_amount,transaction_count,avg_transaction"),
           ("account_id", "category", "month")),
    Entity("merchant_frequency",
           _cols("account_id,merchant_name,visit_count,total_spent,avg_transaction,first_visit,last_visit"),
           ("account_id", "merchant_name")),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in DATA_ENTITIES + FEED_ENTITIES}
DATA_ENTITY_NAMES: tuple[str, ...] = tuple(e.name for e in DATA_ENTITIES)

# Report tables and their warehouse names.
REPORT_TABLES: dict[str, str] = {
    "rpt_kpis": "rptDashboardKPIs",
    "rpt_customer_summary": "rptCustomerSummary",
    "rpt_account_summary": "rptAccountSummary",
    "rpt_transaction_summary": "rptTransactionSummary",
    "rpt_loan_summary": "rptLoanSummary",
    "rpt_branch_summary": "rptBranchSummary",
    "rpt_daily_metrics": "rptDailyMetrics",
}

ETL_LOG = "_etl_log"
ETL_METADATA = "_etl_metadata"

ETL_LOG_SCHEMA = T.StructType([
    T.StructField("id", L, False),
    T.StructField("operation", S),
    T.StructField("table_name", S),
    T.StructField("rows_affected", L),
    T.StructField("status", S),
    T.StructField("message", S),
    T.StructField("started_at", TS),
    T.StructField("completed_at", TS),
])

ETL_METADATA_SCHEMA = T.StructType([
    T.StructField("id", L, False),
    T.StructField("key", S),
    T.StructField("value", S),
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
])


def entity(name: str) -> Entity:
    return ENTITIES[name]
