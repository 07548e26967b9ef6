"""What customers do with their accounts: card purchases, retries, statements and bursts of activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.operators.versions import latest_rows
from tellerflow.schemas import entity

#: ``POS``, the merchant's name, then ``#`` and a digit.
PURCHASE = r"(?is)^\s*POS\s+(\S.*?)\s+#[0-9]"
RETRY_DAYS = 7


def merchant_form(name: Column) -> Column:
    """A merchant's name in lower case, trimmed, inner white space as one space; accents stay."""
    return F.regexp_replace(F.regexp_replace(F.lower(name), r"^\s+|\s+\z", ""), r"\s+", " ")


def latest_transactions(raw: DataFrame, name: str = "pending_transactions") -> DataFrame:
    """The latest row of each transaction."""
    return latest_rows(raw, "transaction_id", entity(name).data_columns)


def card_purchases(raw: DataFrame) -> DataFrame:
    """The latest row of each transaction that is a card purchase, with its ``merchant_name``."""
    name = F.regexp_extract("description", PURCHASE, 1)
    return latest_transactions(raw).withColumn("merchant_name", merchant_form(name)).where("merchant_name <> ''")


def merchant_visits(raw: DataFrame) -> DataFrame:
    """Visits, money spent, first and last visit per account and merchant."""
    spent = F.coalesce(-F.sum("amount"), F.lit(0)).cast("decimal(38,2)")
    mean = F.try_divide(-F.sum("amount").cast("decimal(28,2)"), F.count("amount")).cast("double")
    return (card_purchases(raw).where(F.col("account_id").isNotNull()).groupBy("account_id", "merchant_name")
            .agg(F.count(F.lit(1)).alias("visit_count"), spent.alias("total_spent"), mean.alias("avg_transaction"),
                 F.to_date(F.min("created_date")).alias("first_visit"), F.to_date(F.max("created_date")).alias("last_visit")))


_LATEST_PENDING = """
latest AS (SELECT * FROM pending_transactions WHERE transaction_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY _imported_at DESC, account_id DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST, transaction_type DESC NULLS LAST,
             description DESC NULLS LAST, status DESC NULLS LAST, created_date DESC NULLS LAST,
             expected_clear DESC NULLS LAST) = 1),
purchases AS (SELECT *, REGEXP_REPLACE(TRIM(LOWER(REGEXP_EXTRACT(description, '(?is)^\\s*POS\\s+(\\S.*?)\\s+#[0-9]', 1)),
                                            E' \\t\\n\\r'), '\\s+', ' ', 'g') AS merchant_name FROM latest
              WHERE REGEXP_MATCHES(description, '(?is)^\\s*POS\\s+(\\S.*?)\\s+#[0-9]'))
"""

MERCHANT_VISITS_SQL = f"""
WITH {_LATEST_PENDING}
SELECT account_id, merchant_name, COUNT(*) AS visit_count, COALESCE(-SUM(amount), 0) AS total_spent,
       -CAST(SUM(amount) AS DOUBLE) / COUNT(amount) AS avg_transaction,
       CAST(MIN(created_date) AS DATE) AS first_visit, CAST(MAX(created_date) AS DATE) AS last_visit
FROM purchases WHERE account_id IS NOT NULL GROUP BY account_id, merchant_name
"""


def failed_purchase_retries(failed: DataFrame, pending: DataFrame) -> DataFrame:
    """Each failed transaction with the first purchase at the same merchant within seven days, if any.

    Purchases are reduced to the first of each account, merchant and day before they meet the
    failures, so a failure is joined with eight rows at most, also on a busy account.
    """
    first = (card_purchases(pending).where(F.col("account_id").isNotNull() & F.col("created_date").isNotNull())
             .groupBy("account_id", F.col("merchant_name").alias("_merchant"), F.to_date("created_date").alias("_day"))
             .agg(F.min(F.struct("created_date", "transaction_id")).alias("_first")))
    days = F.sequence("attempted_date", F.date_add("attempted_date", RETRY_DAYS))
    failures = (latest_transactions(failed, "failed_transactions")
                .select("transaction_id", "account_id", "error_code", "amount", "attempted_date",
                        merchant_form(F.col("merchant")).alias("_merchant"), F.explode_outer(days).alias("_day")))
    stored = ("account_id", "error_code", "amount", "attempted_date")
    return (failures.join(first, ["account_id", "_merchant", "_day"], "left").groupBy("transaction_id")
            .agg(*[F.any_value(c).alias(c) for c in stored], F.min("_first").alias("_first"))
            .select("transaction_id", *stored, F.col("_first.transaction_id").alias("retried_by"),
                    F.col("_first.created_date").alias("retried_at")))


FAILED_PURCHASE_RETRIES_SQL = f"""
WITH {_LATEST_PENDING},
failed AS (SELECT *, REGEXP_REPLACE(TRIM(LOWER(merchant), E' \\t\\n\\r'), '\\s+', ' ', 'g') AS merchant_name
           FROM failed_transactions WHERE transaction_id IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY _imported_at DESC, account_id DESC NULLS LAST,
             amount DESC NULLS LAST, currency DESC NULLS LAST, transaction_type DESC NULLS LAST,
             error_code DESC NULLS LAST, error_message DESC NULLS LAST, attempted_date DESC NULLS LAST,
             merchant DESC NULLS LAST) = 1)
SELECT f.transaction_id, f.account_id, f.error_code, f.amount, f.attempted_date,
       p.transaction_id AS retried_by, p.created_date AS retried_at
FROM failed f LEFT JOIN purchases p ON p.account_id = f.account_id AND p.merchant_name = f.merchant_name
  AND CAST(p.created_date AS DATE) BETWEEN f.attempted_date AND f.attempted_date + 7
QUALIFY ROW_NUMBER() OVER (PARTITION BY f.transaction_id ORDER BY p.created_date NULLS LAST, p.transaction_id) = 1
"""


def monthly_account_statements(balances: DataFrame, pending: DataFrame) -> DataFrame:
    """Opening and closing balance, credits, debits and number of transactions per account and month.

    ``balances`` are the monthly account balances.  Each closes its own month and opens the next
    one, so both balances and the transactions meet in one aggregation.  Months that only have an
    opening balance are left out.
    """
    month_end = F.last_day(F.to_date(F.concat("month", F.lit("-01"))))
    closing = balances.select("account_id", month_end.alias("statement_date"), F.col("end_balance").alias("closing_balance"))
    opening = closing.select("account_id", F.last_day(F.add_months("statement_date", 1)).alias("statement_date"),
                             F.col("closing_balance").alias("opening_balance"))
    amount = F.col("amount")
    posted = (latest_transactions(pending).where(F.col("account_id").isNotNull() & F.col("created_date").isNotNull())
              .select("account_id", F.last_day("created_date").alias("statement_date"), F.lit(1).alias("transaction"),
                      F.when(amount > 0, amount).alias("credit"), F.when(amount < 0, -amount).alias("debit")))
    rows = (closing.unionByName(opening, allowMissingColumns=True).unionByName(posted, allowMissingColumns=True)
            .groupBy("account_id", "statement_date")
            .agg(F.max("opening_balance").alias("opening_balance"), F.max("closing_balance").alias("closing_balance"),
                 F.coalesce(F.sum("credit"), F.lit(0)).cast("decimal(38,2)").alias("total_credits"),
                 F.coalesce(F.sum("debit"), F.lit(0)).cast("decimal(38,2)").alias("total_debits"),
                 F.count("transaction").alias("transaction_count")))
    return rows.where("closing_balance is not null or transaction_count > 0")


# -- bursts ---------------------------------------------------------------------
#: Seconds without a transaction that end a burst, and the fewest transactions that make one.
BURST_GAP, BURST_SIZE = 600, 3


def activity_runs(times: DataFrame) -> DataFrame:
    """Runs of transactions within each hour of an account: ``account_id``, ``hour``, ``started_at``, ``ended_at``, ``n``.

    ``times`` has one row per transaction.  An hour holds seven runs at most, so joining runs across
    hours later never needs the transactions of a busy account in one task.
    """
    hour = F.date_trunc("hour", "created_date").cast("timestamp_ntz")
    by_time = Window.partitionBy("account_id", "hour").orderBy("created_date")
    gap = F.unix_timestamp(F.col("created_date").cast("timestamp")) - F.unix_timestamp(
        F.lag("created_date").over(by_time).cast("timestamp"))
    marked = times.withColumn("hour", hour).groupBy("account_id", "hour", "created_date").agg(F.count(F.lit(1)).alias("n"))
    marked = marked.withColumn("fresh", F.when(gap < BURST_GAP, 0).otherwise(1))
    run = F.sum("fresh").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("run", run).groupBy("account_id", "hour", "run")
            .agg(F.min("created_date").alias("started_at"), F.max("created_date").alias("ended_at"), F.sum("n").alias("n"))
            .drop("run"))


def joined_bursts(runs: DataFrame) -> DataFrame:
    """Bursts of an account: runs less than ten minutes apart joined, those of three transactions or more."""
    by_time = Window.partitionBy("account_id").orderBy("started_at")
    gap = F.unix_timestamp(F.col("started_at").cast("timestamp")) - F.unix_timestamp(
        F.lag("ended_at").over(by_time).cast("timestamp"))
    marked = runs.withColumn("fresh", F.when(gap < BURST_GAP, 0).otherwise(1))
    run = F.sum("fresh").over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    return (marked.withColumn("run", run).groupBy("account_id", "run")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("n").alias("transaction_count"))
            .where(F.col("transaction_count") >= BURST_SIZE).drop("run"))


TRANSACTION_BURSTS_SQL = """
WITH t AS (SELECT DISTINCT account_id, transaction_id, created_date FROM pending_transactions
           WHERE account_id IS NOT NULL AND transaction_id IS NOT NULL AND created_date IS NOT NULL),
     g AS (SELECT *, CASE WHEN created_date - LAG(created_date) OVER w < INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM t WINDOW w AS (PARTITION BY account_id ORDER BY created_date, transaction_id)),
     r AS (SELECT *, SUM(fresh) OVER (PARTITION BY account_id ORDER BY created_date, transaction_id) AS run FROM g)
SELECT account_id, MIN(created_date) AS started_at, MAX(created_date) AS ended_at, COUNT(*) AS transaction_count
FROM r GROUP BY account_id, run HAVING COUNT(*) >= 3
"""
