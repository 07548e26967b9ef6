"""Keys and derived columns: ID high-water marks, ID allocation and the money formulas.

These are the deterministic rules a loader applies to new rows: the next
free ID, loan payment terms, available credit, holding value, signed
postings and error messages.  All are column expressions except the ID
allocation, which numbers rows in a global order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerflow.functions.ids import format_id, id_suffix
from tellerflow.functions.sqltext import with_staged
from tellerflow.operators.numbering import number_rows
from tellerflow.schemas import DATA_ENTITIES


# --------------------------------------------------------------------------
def id_high_water_mark(tables: dict[str, DataFrame | None]) -> DataFrame:
    """Per entity table: the largest numeric suffix of its prefixed IDs, 0 if none.

    ``tables`` maps entity names to their rows (raw or staged gives the same
    maximum); an absent table reports 0.
    """
    parts = []
    for e in DATA_ENTITIES:
        df = tables.get(e.name)
        # A table that isn't there has no IDs: one row without any stands for it.
        ids = id_suffix(F.col(e.keys[0]), e.id_prefix) if df is not None else F.lit(None).cast("bigint")
        rows = df if df is not None else next(t for t in tables.values() if t is not None).limit(0)
        parts.append(rows.agg(F.coalesce(F.max(ids), F.lit(0)).cast("bigint").alias("max_id"))
                     .select(F.lit(e.pascal).alias("table_name"), F.lit(e.id_prefix).alias("prefix"), "max_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


ID_HIGH_WATER_MARK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{e.pascal}' AS table_name, '{e.id_prefix}' AS prefix, "
    f"CAST(COALESCE(MAX(TRY_CAST(regexp_extract({e.keys[0]}, '^{e.id_prefix}([0-9]+)$', 1) AS BIGINT)), 0) "
    f"AS BIGINT) AS max_id FROM {e.name}"
    for e in DATA_ENTITIES)


# --------------------------------------------------------------------------
def id_allocate(rows: DataFrame, key: str, prefix: str, high_water: int | DataFrame, width: int = 8,
                order_cols: list[str] | None = None) -> DataFrame:
    """Give rows whose ``key`` is NULL consecutive IDs after ``high_water``.

    Rows are numbered in ``order_cols`` order (ascending, NULLs first; default:
    all other columns).
    """
    order_cols = order_cols or [c for c in rows.columns if c != key]
    if isinstance(high_water, DataFrame):
        high_water = high_water.agg(F.coalesce(F.max("max_id"), F.lit(0))).first()[0]
    numbered = number_rows(rows.where(F.col(key).isNull()), [F.col(c).asc_nulls_first() for c in order_cols], "_place")
    new_id = format_id(prefix, F.lit(int(high_water)) + F.col("_place"), width)
    return numbered.select(*[new_id.alias(key) if c == key else F.col(c) for c in rows.columns])


# Staged accounts without an ID, numbered after the highest ACC suffix in their
# other columns' order (ascending, NULLs first); the CTEs ``h``, ``t`` and ``n``.
_ALLOCATE_CTES = """
, h AS (SELECT CAST(COALESCE(MAX(TRY_CAST(regexp_extract(account_id, '^ACC([0-9]+)$', 1) AS BIGINT)), 0) AS BIGINT)
               AS hw FROM s_account_products),
t AS (SELECT *, ROW_NUMBER() OVER (ORDER BY customer_id NULLS FIRST, branch_id NULLS FIRST,
             account_type NULLS FIRST, account_number NULLS FIRST, balance NULLS FIRST, currency NULLS FIRST,
             opened_date NULLS FIRST, status NULLS FIRST) AS i
      FROM s_account_products WHERE account_id IS NULL),
n AS (SELECT 'ACC' || lpad(CAST(h.hw + t.i AS VARCHAR), CAST(GREATEST(8, length(CAST(h.hw + t.i AS VARCHAR))) AS INTEGER), '0')
             AS account_id, customer_id, branch_id, account_type, account_number, balance, currency, opened_date,
             status
      FROM t, h)
"""

ID_ALLOCATE_SQL = with_staged("account_products") + _ALLOCATE_CTES + "SELECT * FROM n"


# --------------------------------------------------------------------------
def eligible_keys(accounts: DataFrame, new_accounts: DataFrame | None, branches: DataFrame) -> DataFrame:
    """Keys new transactions and products may use: strictly active accounts and every branch."""
    acc = accounts.where(F.col("status") == "active").select(F.col("account_id").alias("key_value"))
    if new_accounts is not None:
        acc = acc.unionByName(new_accounts.where(F.col("status") == "active")
                              .select(F.col("account_id").alias("key_value")))
    br = branches.select(F.col("branch_id").alias("key_value"))
    return (acc.select(F.lit("account").alias("kind"), "key_value")
            .unionByName(br.select(F.lit("branch").alias("kind"), "key_value"))
            .where(F.col("key_value").isNotNull()).distinct())


ELIGIBLE_KEYS_SQL = with_staged("account_products", "branches") + _ALLOCATE_CTES + """
SELECT DISTINCT kind, key_value FROM (
    SELECT 'account' AS kind, account_id AS key_value FROM s_account_products WHERE status = 'active'
    UNION ALL SELECT 'account', account_id FROM n WHERE status = 'active'
    UNION ALL SELECT 'branch', branch_id FROM s_branches) AS k
WHERE key_value IS NOT NULL
"""


# --------------------------------------------------------------------------
def loan_term_columns(months_paid: Column | None = None) -> dict[str, Column]:
    """The columns that follow from a loan's principal, rate, term and start; see ``loan_terms``."""
    n = F.col("term_months")
    valid_n = F.when(n > 0, n)
    m = months_paid if months_paid is not None else F.pmod(id_suffix(F.col("loan_id"), "LOAN"), valid_n)
    p = F.col("principal")
    r = F.col("interest_rate").cast("double") / 1200.0
    annuity = p.cast("double") * r / (1 - F.pow(1 + r, -valid_n.cast("double")))
    payment = F.when(F.col("interest_rate") == 0, F.try_divide(p, valid_n)).otherwise(annuity)
    outstanding = F.try_divide(p * (valid_n - m).cast("decimal(20,0)"), valid_n.cast("decimal(20,0)"))
    return {"months_paid": m.cast("bigint"),
            "monthly_payment": F.round(payment, 2).cast("decimal(18,2)"),
            "outstanding": F.round(outstanding, 2).cast("decimal(18,2)"),
            "end_date": F.date_add(F.col("start_date"), (valid_n * 30).cast("int"))}


def loan_terms(loans: DataFrame, months_paid: Column | None = None) -> DataFrame:
    """Monthly payment, straight-line outstanding principal and end date of each loan.

    With r = rate / 1200: payment = P r / (1 - (1 + r)^-n), or P / n when
    r = 0; outstanding = P (1 - m / n); end = start + 30 n days.  ``months_paid``
    defaults to the loan number modulo the term.
    """
    return loans.where(F.col("loan_id").isNotNull()).select(
        "loan_id", *[c.alias(name) for name, c in loan_term_columns(months_paid).items()])


LOAN_TERMS_SQL = with_staged("loans") + """
, t AS (SELECT loan_id, principal AS p, interest_rate, CASE WHEN term_months > 0 THEN term_months END AS n,
               start_date, TRY_CAST(regexp_extract(loan_id, '^LOAN([0-9]+)$', 1) AS BIGINT) AS sfx
        FROM s_loans WHERE loan_id IS NOT NULL)
SELECT loan_id, CAST(sfx % n AS BIGINT) AS months_paid,
       CAST(ROUND(CASE WHEN interest_rate = 0 THEN CAST(p AS DOUBLE) / n
                  ELSE CAST(p AS DOUBLE) * (CAST(interest_rate AS DOUBLE) / 1200)
                       / (1 - POW(1 + CAST(interest_rate AS DOUBLE) / 1200, -CAST(n AS DOUBLE))) END, 2)
            AS DECIMAL(18,2)) AS monthly_payment,
       CAST(CAST(SIGN(p) * ((2 * ABS(CAST(p * 100 AS HUGEINT)) * (n - sfx % n) + n) // (2 * n)) AS DECIMAL(36,0))
            * CAST(0.01 AS DECIMAL(2,2)) AS DECIMAL(18,2)) AS outstanding,
       CAST(start_date + CAST(30 * n AS INTEGER) AS DATE) AS end_date
FROM t
"""


# --------------------------------------------------------------------------
def credit_used() -> Column:
    """What counts as used on a card unless a caller knows better: its number modulo 800."""
    return F.pmod(id_suffix(F.col("card_id"), "CARD"), F.lit(800)).cast("decimal(18,2)")


def card_available_credit(cards: DataFrame, used: Column | None = None) -> DataFrame:
    """Available credit = limit - used, kept when negative."""
    u = used if used is not None else credit_used()
    return cards.where(F.col("card_id").isNotNull()).select(
        "card_id", "credit_limit", u.cast("decimal(18,2)").alias("used"),
        (F.col("credit_limit") - u).cast("decimal(18,2)").alias("available_credit"))


CARD_AVAILABLE_CREDIT_SQL = with_staged("credit_cards") + """
, t AS (SELECT card_id, credit_limit,
               CAST(TRY_CAST(regexp_extract(card_id, '^CARD([0-9]+)$', 1) AS BIGINT) % 800 AS DECIMAL(18,2)) AS u
        FROM s_credit_cards WHERE card_id IS NOT NULL)
SELECT card_id, credit_limit, u AS used, CAST(credit_limit - u AS DECIMAL(18,2)) AS available_credit FROM t
"""


# --------------------------------------------------------------------------
def holding_value(investments: DataFrame) -> DataFrame:
    """Current value recomputed as quantity times current price, in cents (the stored one may be stale)."""
    return investments.select("investment_id", "quantity", "current_price",
                              F.round(F.col("quantity") * F.col("current_price"), 2).cast("decimal(18,2)")
                              .alias("current_value"))


HOLDING_VALUE_SQL = with_staged("investments") + """
SELECT investment_id, quantity, current_price, CAST(ROUND(quantity * current_price, 2) AS DECIMAL(18,2)) AS current_value
FROM s_investments
"""


# --------------------------------------------------------------------------
def transaction_posting(pending: DataFrame, delay_days: F.Column | None = None) -> DataFrame:
    """Credits positive, everything else negative; clearing date = created date + delay days.

    ``delay_days`` defaults to 1 + the transaction number modulo 5.
    """
    d = delay_days if delay_days is not None else 1 + F.pmod(id_suffix(F.col("transaction_id"), "TXN"), F.lit(5))
    amount = F.abs(F.col("amount"))
    posted = F.when(F.col("transaction_type") == "credit", amount).otherwise(-amount)
    return pending.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "transaction_type", posted.cast("decimal(18,2)").alias("posted_amount"),
        F.date_add(F.to_date("created_date"), d.cast("int")).alias("expected_clear"))


TRANSACTION_POSTING_SQL = with_staged("pending_transactions") + """
SELECT transaction_id, transaction_type,
       CAST(CASE WHEN transaction_type = 'credit' THEN ABS(amount) ELSE -ABS(amount) END AS DECIMAL(18,2)) AS posted_amount,
       CAST(CAST(created_date AS DATE)
            + CAST(1 + TRY_CAST(regexp_extract(transaction_id, '^TXN([0-9]+)$', 1) AS BIGINT) % 5 AS INTEGER) AS DATE)
            AS expected_clear
FROM s_pending_transactions WHERE transaction_id IS NOT NULL
"""


# --------------------------------------------------------------------------
# Standard messages of the failed-transaction error codes.
ERROR_MESSAGES: dict[str, str] = {
    "E001": "Insufficient funds",
    "E002": "Card declined",
    "E003": "Invalid PIN",
    "E004": "Expired card",
    "E005": "Fraud suspected",
}


def error_code_lookup(failed: DataFrame) -> DataFrame:
    """The standard message of each row's exact error code; NULL for NULL or unknown codes."""
    lookup = F.create_map(*[F.lit(x) for kv in ERROR_MESSAGES.items() for x in kv])
    return failed.select("transaction_id", "error_code",
                         F.when(F.col("error_code").isNotNull(), F.try_element_at(lookup, F.col("error_code")))
                         .alias("standard_message"))


ERROR_CODE_LOOKUP_SQL = with_staged("failed_transactions") + """
SELECT transaction_id, error_code,
       CASE error_code WHEN 'E001' THEN 'Insufficient funds' WHEN 'E002' THEN 'Card declined'
                       WHEN 'E003' THEN 'Invalid PIN' WHEN 'E004' THEN 'Expired card'
                       WHEN 'E005' THEN 'Fraud suspected' END AS standard_message
FROM s_failed_transactions
"""


# --------------------------------------------------------------------------
_OUTER_WS = r"^\s+|\s+$"


def clean_value_list(df: DataFrame, column: str) -> DataFrame:
    """Distinct trimmed values of ``column`` at least two characters long, sorted by code point."""
    v = F.regexp_replace(F.col(column), _OUTER_WS, "")
    return df.select(v.alias("value")).where(F.col("value").isNotNull() & (F.length("value") >= 2)) \
        .distinct().orderBy("value")


CLEAN_VALUE_LIST_SQL = r"""
SELECT DISTINCT value FROM (
  SELECT regexp_replace(name, '^\s+|\s+$', '', 'g') AS value FROM customer_profiles WHERE name IS NOT NULL)
WHERE length(value) >= 2
"""
