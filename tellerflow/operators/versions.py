"""Histories built from the raw layer: what held when, per business key.

Raw rows arrive as daily drops, and a key is sent again whenever its data may
have changed.  A row's *drop day* is the date in its file's name, or the day it
was imported where the file has none.  Several rows of a key on one day are
first reduced to the one that holds, by a grouped maximum that Spark combines
before the shuffle; what a window then sees of a key is one row a day at most,
however often the key was sent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.functions.money import exact_mean_over

IMPORTED = "_imported_at"


def drop_day() -> Column:
    """Date of ``_file_date`` (``YYYYMMDD``), or of ``_imported_at`` where that is NULL or no date."""
    parts = [F.substring("_file_date", start, length) for start, length in ((1, 4), (5, 2), (7, 2))]
    named = F.when(F.col("_file_date").rlike(r"^[0-9]{8}\z"), F.concat_ws("-", *parts)).try_cast("date")
    return F.coalesce(named, F.to_date(IMPORTED))


def dealt(rows: DataFrame, key: str) -> DataFrame:
    """The rows dealt out by key, into as many parts as the session shuffles to.

    What is sorted next is then sorted in small parts: Spark joins the parts of its own shuffles into
    large ones by their packed size, which says little about the memory that narrow rows take.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def latest_rows(raw: DataFrame, key: str, data_cols: Sequence[str]) -> DataFrame:
    """One row per non-NULL key: the latest imported, ties by the greatest data columns in their order.

    A maximum of whole rows is found by sorting, so rows are dealt out first and sorted once, not also
    in the large parts in which files are read.
    """
    top = F.max(F.struct(IMPORTED, *data_cols)).alias("_top")
    rows = dealt(raw.where(F.col(key).isNotNull()).select(IMPORTED, *data_cols), key)
    return rows.groupBy(key).agg(top).select(*[F.col(f"_top.{c}").alias(c) for c in data_cols])


# -- monthly balances --------------------------------------------------------
def monthly_account_balances(accounts: DataFrame) -> DataFrame:
    """Average daily, lowest, highest and month-end balance per account and month.

    A balance holds from its drop day to the day before the account's next one, the last one
    to the last drop day of all rows.  These spans are cut at month ends and weighted by
    their days; no row per account and day is made.
    """
    rows = accounts.where(F.col("account_id").isNotNull() & F.col("balance").isNotNull()) \
        .select("account_id", "balance", IMPORTED, drop_day().alias("day"))
    last_day = rows.agg(F.max("day")).scalar()
    daily = rows.groupBy("account_id", "day").agg(F.max(F.struct(IMPORTED, "balance")).getField("balance").alias("balance"))
    daily = dealt(daily, "account_id")
    until = F.coalesce(F.date_sub(F.lead("day").over(Window.partitionBy("account_id").orderBy("day")), 1), last_day)
    spans = daily.withColumn("until", until)
    months = F.sequence(F.trunc("day", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))
    parts = (spans.select("account_id", "balance", "day", "until", F.explode(months).alias("month"))
             .select("account_id", "balance", "month", F.least("until", F.last_day("month")).alias("until"),
                     (F.datediff(F.least("until", F.last_day("month")), F.greatest("day", "month")) + 1).alias("days")))
    return (parts.groupBy("account_id", F.date_format("month", "yyyy-MM").alias("month"))
            .agg(exact_mean_over(F.col("balance"), F.col("days")).cast("double").alias("avg_balance"),
                 F.min("balance").alias("min_balance"), F.max("balance").alias("max_balance"),
                 F.max_by("balance", "until").alias("end_balance")))


MONTHLY_ACCOUNT_BALANCES_SQL = """
WITH r AS (SELECT account_id, balance, _imported_at,
                  COALESCE(CAST(TRY_STRPTIME(_file_date, '%Y%m%d') AS DATE), CAST(_imported_at AS DATE)) AS day
           FROM account_products WHERE account_id IS NOT NULL AND balance IS NOT NULL),
     held AS (SELECT account_id, day, balance FROM r
              QUALIFY ROW_NUMBER() OVER (PARTITION BY account_id, day ORDER BY _imported_at DESC, balance DESC) = 1),
     days AS (SELECT CAST(UNNEST(GENERATE_SERIES((SELECT MIN(day) FROM r), (SELECT MAX(day) FROM r), INTERVAL 1 DAY))
                          AS DATE) AS d),
     daily AS (SELECT a.account_id, days.d, h.balance
               FROM (SELECT DISTINCT account_id FROM held) a CROSS JOIN days
               ASOF JOIN held h ON h.account_id = a.account_id AND h.day <= days.d)
SELECT account_id, STRFTIME(d, '%Y-%m') AS month, CAST(SUM(balance) AS DOUBLE) / COUNT(*) AS avg_balance,
       MIN(balance) AS min_balance, MAX(balance) AS max_balance, ARG_MAX(balance, d) AS end_balance
FROM daily GROUP BY 1, 2
"""


# -- versions with the days they were valid ------------------------------------
def version_history(raw: DataFrame, key: str, data_cols: Sequence[str]) -> DataFrame:
    """Every version of each key's data with ``valid_from`` and ``valid_to`` (NULL for the current one).

    Of a key's rows of one drop day the latest holds, ties by the greatest data columns.
    Neighbouring days with equal data, NULL equal to NULL, are one version; a value that
    comes back after a change starts a new one.
    """
    data = F.struct(*data_cols)
    daily = (raw.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), drop_day().alias("valid_from"))
             .agg(F.max(F.struct(F.col(IMPORTED), data.alias("data"))).getField("data").alias("data")))
    by_day = Window.partitionBy("_key").orderBy("valid_from")
    starts = (daily.withColumns({"_before": F.lag("data").over(by_day), "_n": F.row_number().over(by_day)})
              .where((F.col("_n") == 1) | ~F.col("data").eqNullSafe(F.col("_before"))))
    return starts.select("data.*", "valid_from", F.date_sub(F.lead("valid_from").over(by_day), 1).alias("valid_to"))


# -- one current row per key -----------------------------------------------------
def _standing(data_cols: Sequence[str]) -> Column:
    """Orders a key's rows: the greatest one is current."""
    return F.struct(drop_day().alias("_drop_day"), F.col(IMPORTED), *data_cols)


def current_rows(raw: DataFrame, key: str, data_cols: Sequence[str]) -> DataFrame:
    """The current row of each non-NULL key with its lineage: latest drop day, then latest import.

    A file imported late therefore never undoes newer data, and merging rows again changes nothing.
    """
    return (raw.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.max(_standing(data_cols)).alias("_top"))
            .select(*[F.col(f"_top.{c}").alias(c) for c in [*data_cols, "_drop_day", IMPORTED]]))


def current_changes(raw: DataFrame, key: str, data_cols: Sequence[str]) -> DataFrame:
    """Per import day: ``new_keys``, ``changed_keys`` and ``current_rows`` of the current layer after it."""
    run_date = F.to_date(IMPORTED).alias("run_date")
    daily = (raw.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"), run_date)
             .agg(F.max(_standing(data_cols)).alias("_top")))
    so_far = Window.partitionBy("_key").orderBy("run_date")
    tops = daily.select("_key", "run_date", F.max("_top").over(so_far).alias("_now"))
    data_now = F.struct(*[F.col(f"_now.{c}").alias(c) for c in data_cols])
    steps = tops.select("run_date", F.row_number().over(so_far).alias("_n"), data_now.alias("_now"),
                        F.lag(data_now).over(so_far).alias("_before"))
    counts = steps.groupBy("run_date").agg(
        F.count_if(F.col("_n") == 1).alias("new_keys"),
        F.count_if((F.col("_n") > 1) & ~F.col("_now").eqNullSafe(F.col("_before"))).alias("changed_keys"))
    days = raw.select(run_date).where("run_date is not null").distinct()
    # One row per import day: the running sum sees as many rows as there are days.
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0)
    filled = days.join(counts, "run_date", "left").na.fill(0, ["new_keys", "changed_keys"])
    return filled.withColumn("current_rows", F.sum("new_keys").over(running))


# -- files that were loaded more than once ------------------------------------------
def _latest_loads(raw: DataFrame) -> DataFrame:
    """Per dated source file that was loaded more than once: its number of loads and the latest one."""
    loads = raw.where(F.col("_file_date").isNotNull()).groupBy("_source_file", IMPORTED).agg(F.lit(1).alias("one"))
    return loads.groupBy("_source_file").agg(F.count("one").alias("loads"), F.max(IMPORTED).alias("_latest")).where("loads > 1")


def without_reloads(raw: DataFrame) -> DataFrame:
    """The raw rows without the earlier loads of files that were loaded again; undated files stay whole."""
    old = (F.col(IMPORTED) < F.col("_latest")) & F.col("_file_date").isNotNull()
    return (raw.join(_latest_loads(raw).select("_source_file", "_latest"), "_source_file", "left")
            .where(~F.coalesce(old, F.lit(False))).select(*raw.columns))


def reload_losses(raw: DataFrame, data_cols: Sequence[str]) -> DataFrame:
    """Per file loaded more than once: ``loads``, ``rows_removed`` and ``rows_lost``.

    Lost are the distinct data rows of removed loads that the load which stays doesn't have.
    """
    rows = raw.where(F.col("_file_date").isNotNull()).join(_latest_loads(raw), "_source_file")
    kept = F.count_if(F.col(IMPORTED) == F.col("_latest"))
    versions = rows.groupBy("_source_file", "loads", *data_cols).agg(F.count(F.lit(1)).alias("rows"), kept.alias("kept"))
    return versions.groupBy(F.col("_source_file").alias("source_file"), "loads").agg(
        F.sum(F.col("rows") - F.col("kept")).alias("rows_removed"), F.count_if(F.col("kept") == 0).alias("rows_lost"))
