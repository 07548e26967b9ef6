"""Deliveries, key registries, loads that break off, forecasts and streams, on small made-up tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tellerflow.operators.forecast import due_dates, overdraft_forecast
from tellerflow.operators.purchases import TRANSACTION_BURSTS_SQL
from tellerflow.plans.delivery import delivery_log, take_delivery
from tellerflow.plans.refresh import refresh_reports
from tellerflow.plans.staging_load import load_staging
from tellerflow.schemas import entity
from tellerflow.session import scratch_path
from tellerflow.streaming.bursts import bursts, start_burst_stream
from tellerflow.streaming.stage import raw_table_stream, start_staging_stream
from tellerflow.warehouse import Warehouse

from compare import assert_same_rows, duck_for, rows_of

RUN = datetime(2026, 4, 1, 6)


def warehouse(spark) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, "test"))


def test_failures_are_logged_and_stop_nothing(spark, tmp_path):
    (tmp_path / "vaults_20260101.csv").write_text("vault_id,name\nV1,main\n")
    (tmp_path / "vaults_20260102.csv").write_text("vault_id,town\nV2,side\n")
    wh = warehouse(spark)
    log = {tuple(r) for r in delivery_log(*take_delivery(wh, str(tmp_path), RUN, {"vaults": ["vault_no"]})).collect()}
    want = {("csv_import", "vaults_20260101.csv", "rawVaults", "success", 1, "Imported from vaults_20260101.csv"),
            ("csv_import", "vaults_20260102.csv", "rawVaults", "error", 0, "Column mismatch - Missing: ['name'], Extra: ['town']"),
            ("raw_to_stg", "rawVaults", "stgVaults", "error", 0, "Key columns not found: ['vault_no']")}
    assert log == want
    logged = wh.table("_etl_log").select("operation", "table_name", "status", "rows_affected", "message")
    assert {tuple(r) for r in logged.collect()} == {(o, t, s, n, m) for o, _, t, s, n, m in want}


@pytest.mark.parametrize("written", [False, True], ids=["before its commit", "after its commit"])
def test_load_that_breaks_off_is_finished_by_the_next(spark, monkeypatch, written):
    wh = warehouse(spark)
    rows = spark.createDataFrame([("A", "1"), (None, "2"), (None, "2")], "k string, v string") \
        .selectExpr("*", "timestamp_ntz'2026-01-01 00:00:00' as _imported_at")
    wh.append("rawVaults", rows)
    append = wh.append

    def stop(name, df, load_id=None):
        if name.startswith("stg"):
            if written:
                append(name, df, load_id=load_id)
            raise KeyboardInterrupt
        append(name, df, load_id=load_id)

    monkeypatch.setattr(wh, "append", stop)
    with pytest.raises(KeyboardInterrupt):
        load_staging(wh, RUN, registry={"vaults": ["k"]})
    monkeypatch.undo()
    append("rawVaults", rows.where("k is null").selectExpr("k", "'3' as v", "_imported_at"))
    for _ in range(2):
        load_staging(wh, RUN, registry={"vaults": ["k"]})
        assert_same_rows(rows_of(wh.table("stgVaults").select("k", "v")), [("A", "1"), (None, "2"), (None, "3")])


def test_reports_without_tables_are_rebuilt_empty(spark):
    counts = {r["report_name"]: r["row_count"] for r in refresh_reports(warehouse(spark), RUN).collect()}
    assert counts == {"rpt_kpis": 0, "rpt_transaction_summary": 0, "rpt_daily_metrics": 0, "rpt_customer_summary": None,
                      "rpt_account_summary": None, "rpt_loan_summary": None, "rpt_branch_summary": None}


# -- forecasts -----------------------------------------------------------------------
def test_due_dates_against_counting_days(spark):
    import calendar
    first, last = date(2026, 4, 1), date(2026, 6, 30)
    starts = [date(2020, 2, 29), date(2026, 1, 31), date(2026, 3, 31), date(2026, 4, 1), date(2026, 6, 30), date(2026, 7, 1),
              date(2025, 12, 30)]
    kinds = {"daily": 1, "weekly": 7, "monthly": 1, "quarterly": 3, "yearly": 12, "once": None, None: None}
    want = []
    for s in starts:
        for kind, n in kinds.items():
            found, k = s, 0
            while found <= last:
                if found >= first:
                    want.append((f"{s} {kind}", found))
                k += 1
                if n is None:
                    break
                if kind in ("daily", "weekly"):
                    found = s + timedelta(days=n * k)
                else:
                    year, month = divmod(s.year * 12 + s.month - 1 + n * k, 12)
                    found = date(year, month + 1, min(s.day, calendar.monthrange(year, month + 1)[1]))
    payments = spark.createDataFrame([(f"{s} {k}", Decimal(1), s, k) for s in starts for k in kinds],
                                     "account_id string, amount decimal(18,2), next_execution date, frequency string")
    assert_same_rows([(r["account_id"], r["due"]) for r in due_dates(payments, first, last).collect()], want)


def test_short_on_the_first_day_below_the_limit(spark):
    balances = spark.createDataFrame([("A", "2026-02", Decimal(900)), ("A", "2026-03", Decimal(100))],
                                     "account_id string, month string, end_balance decimal(18,2)")
    payments = spark.createDataFrame([
        ("A", "60.00", "monthly", "2026-04-10", "active"), ("A", "5", "once", "2026-05-10", "active"),
        ("A", "999", "daily", "2026-04-01", "Active"), ("B", "1", "x", "2026-04-02", "active"), ("B", "1,0", "x", "2026-04-02", "active")],
        "account_id string, amount string, frequency string, next_execution string, status string")
    limits = spark.createDataFrame([("A", "25", "2026-03-01"), ("A", "0", "2026-01-01"), ("A", "500", "2026-04-02"), ("B", None, "2026-01-01")],
                                   "account_id string, overdraft_limit string, effective_date string")
    assert_same_rows(rows_of(overdraft_forecast(balances, payments, limits, date(2026, 4, 1), date(2026, 6, 30))),
                     [("A", 100, 25, 4, 185, date(2026, 6, 10)), ("B", None, 0, 1, 1, None)])
    assert_same_rows(rows_of(overdraft_forecast(balances, payments, limits.limit(0), date(2026, 4, 1), date(2026, 6, 30))),
                     [("A", 100, 0, 4, 185, date(2026, 5, 10)), ("B", None, 0, 1, 1, None)])


# -- streams ---------------------------------------------------------------------------
def test_import_batch_spread_over_triggers_stages_like_one(spark):
    wh, e = warehouse(spark), entity("loans")
    columns = e.struct().add("_imported_at", "timestamp_ntz")

    def loans(when, *rows):
        full = [(k, a, *[None] * 9, when) for k, a in rows]
        return spark.createDataFrame(full, columns)

    checkpoint = scratch_path(spark, "test-ckpt")
    for part in [loans(RUN, ("L1", "a"), (None, "n")), loans(RUN, ("L1", "b"), ("L1", "a"), (None, "n"), ("L2", "a")),
                 loans(RUN + timedelta(days=1), ("L1", "c"), ("L3", "a"), (None, "n"))]:
        wh.append(e.raw_table, part)
        start_staging_stream(spark, wh, raw_table_stream(spark, wh, e.raw_table), "loans", checkpoint).awaitTermination()
    assert_same_rows(rows_of(wh.table(e.stg_table).select("loan_id", "account_id")),
                     [("L1", "a"), ("L1", "b"), ("L2", "a"), ("L3", "a"), (None, "n"), (None, "n")])


def test_late_transaction_joins_two_bursts(spark, tmp_path):
    wh, start = warehouse(spark), datetime(2026, 1, 1, 9, 45)
    checkpoint, seen = scratch_path(spark, "test-ckpt"), []

    def arrive(*rows):
        times = [("A", t, start + timedelta(minutes=m), RUN) for t, m in rows] + [(None, "x", start, RUN), ("A", "y", None, RUN)]
        frame = spark.createDataFrame(times, "account_id string, transaction_id string, created_date timestamp_ntz, _imported_at timestamp_ntz")
        wh.append("rawTimes", frame)
        seen.append(frame)
        start_burst_stream(spark, wh, raw_table_stream(spark, wh, "rawTimes"), checkpoint).awaitTermination()
        found = rows_of(bursts(wh))
        every = tmp_path / str(len(seen)) / "pending_transactions.parquet"
        every.parent.mkdir()
        spark.createDataFrame([r for f in seen for r in f.collect()], frame.schema).toPandas().to_parquet(every)
        assert_same_rows(found, duck_for(str(every.parent)).execute(TRANSACTION_BURSTS_SQL).fetchall())
        return sorted(r[3] for r in found)

    assert arrive(("1", 0), ("2", 5), ("3", 14), ("4", 29), ("5", 30), ("6", 31)) == [3, 3]
    assert arrive(("1", 0), ("1", 0), ("7", 41)) == [3, 3]
    assert arrive(("8", 20)) == [7]
