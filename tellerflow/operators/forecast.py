"""Looking ahead: which accounts run short of money for their recurring payments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tellerflow.functions.text import plain_value
from tellerflow.schemas import MONEY

#: Days or months from one payment to the next.
PERIOD_DAYS = {"daily": 1, "weekly": 7}
PERIOD_MONTHS = {"monthly": 1, "quarterly": 3, "yearly": 12}


def due_dates(payments: DataFrame, first: date, last: date) -> DataFrame:
    """A row for each day from ``first`` to ``last`` on which a payment falls due: ``account_id``, ``due``, ``amount``.

    ``payments`` has one row per payment with ``next_execution`` and ``frequency``.  Months that lack
    the day use their last one; an unknown frequency pays once.
    """
    start, frequency = F.col("next_execution"), F.col("frequency")
    days = F.coalesce(*[F.when(frequency == f, n) for f, n in PERIOD_DAYS.items()])
    months = F.coalesce(*[F.when(frequency == f, n) for f, n in PERIOD_MONTHS.items()])
    # Only the periods that can reach the horizon are counted out, however old the payment is.
    skipped_days = F.greatest(F.ceil(F.datediff(F.lit(first), start) / days), F.lit(0)).cast("int")
    by_day = F.when(F.date_add(start, skipped_days * days) <= F.lit(last),
                    F.transform(F.sequence(skipped_days, F.floor(F.datediff(F.lit(last), start) / days).cast("int")),
                                lambda k: F.date_add(start, (k * days).cast("int"))))

    def months_to(day: date) -> F.Column:
        return (F.lit(12 * day.year + day.month) - 12 * F.year(start) - F.month(start)).cast("int")

    skipped_months = F.greatest(F.floor(months_to(first) / months), F.lit(0)).cast("int")
    by_month = F.when(months_to(last) >= 0, F.transform(
        F.sequence(skipped_months, F.greatest(skipped_months, F.floor(months_to(last) / months).cast("int"))),
        lambda k: F.add_months(start, (k * months).cast("int"))))
    dates = F.when(days.isNotNull(), by_day).when(months.isNotNull(), by_month).otherwise(F.array(start))
    return payments.select("account_id", "amount", F.explode(dates).alias("due")).where(F.col("due").between(first, last))


def overdraft_forecast(balances: DataFrame, payments: DataFrame, limits: DataFrame, first: date, last: date) -> DataFrame:
    """Accounts with payments due from ``first`` to ``last``, and the day on which they run short, if any.

    ``balances`` are monthly account balances; ``payments`` and ``limits`` are staged recurring
    payments and account limits, typed or as text.  An account is short once its latest balance less all
    payments so far is below its overdraft limit.
    """
    def typed(rows: DataFrame, **types: T.DataType) -> DataFrame:
        have = dict(rows.dtypes)
        return rows.withColumns({c: plain_value(F.col(c), t) for c, t in types.items() if have[c] == "string"})

    active = typed(payments, amount=MONEY, next_execution=T.DateType()).where(
        "status = 'active' and account_id is not null and amount is not null and next_execution is not null")
    daily = due_dates(active, first, last).groupBy("account_id", "due").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount"))
    start = balances.groupBy("account_id").agg(F.max_by("end_balance", "month").alias("start_balance"))
    known = typed(limits, overdraft_limit=MONEY, effective_date=T.DateType()).where(F.col("effective_date") <= F.lit(first))
    limit = known.groupBy("account_id").agg(F.max(F.struct("effective_date", "overdraft_limit")).alias("latest")) \
        .select("account_id", F.col("latest.overdraft_limit").alias("overdraft_limit"))
    # A horizon has few days, so an account has few rows here, whatever its number of payments.
    so_far = Window.partitionBy("account_id").orderBy("due").rowsBetween(Window.unboundedPreceding, 0)
    rows = (daily.withColumn("spent", F.sum("amount").over(so_far).cast("decimal(38,2)"))
            .join(start, "account_id", "left").join(limit, "account_id", "left")
            .withColumn("overdraft_limit", F.coalesce("overdraft_limit", F.lit(0).cast(MONEY))))
    short = F.col("start_balance") - F.col("spent") < -F.col("overdraft_limit")
    return rows.groupBy("account_id").agg(
        F.any_value("start_balance").alias("start_balance"), F.any_value("overdraft_limit").alias("overdraft_limit"),
        F.sum("n").alias("payments_due"), F.sum("amount").cast("decimal(38,2)").alias("total_due"),
        F.min(F.when(short, F.col("due"))).alias("short_on"))
