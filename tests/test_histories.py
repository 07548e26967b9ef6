"""Histories, current rows, reloads, purchases and identities against statements and rows worked out by hand."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tellerflow import jobs
from tellerflow.operators import purchases as P
from tellerflow.operators import versions as V
from tellerflow.operators.identity import customer_identities
from tellerflow.plans.current import merge_current
from tellerflow.schemas import entity
from tellerflow.session import scratch_path
from tellerflow.warehouse import Warehouse

from compare import assert_same_rows, duck_for, rows_of

STATEMENTS = [("monthly_account_balances", V.MONTHLY_ACCOUNT_BALANCES_SQL), ("merchant_visits", P.MERCHANT_VISITS_SQL),
              ("failed_purchase_retries", P.FAILED_PURCHASE_RETRIES_SQL)]
RAW = "k string, v string, _imported_at timestamp_ntz, _source_file string, _file_date string"


def day(n: int, hour: int = 6) -> datetime:
    return datetime(2026, 1, 1, hour) + timedelta(days=n - 1)


def raw(spark, *rows):
    """Made-up raw rows: key, value, day of import and, if not the same, day of the file."""
    full = [(k, v, day(i), f"f_{f[0] if f else i}.csv", f"202601{f[0] if f else i:02d}") for k, v, i, *f in rows]
    return spark.createDataFrame(full, RAW)


@pytest.mark.parametrize("name,sql", STATEMENTS, ids=[n for n, _ in STATEMENTS])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_against_statement(spark, request, folder, name, sql):
    folder = request.getfixturevalue(folder)
    assert_same_rows(rows_of(getattr(jobs, name)(spark, folder)), duck_for(folder).execute(sql).fetchall())


def test_balance_is_carried_over_months_and_weighted_by_days(spark):
    rows = [("A", Decimal(100), datetime(2026, 1, 30, 6), "20260130"), ("A", Decimal(999), datetime(2026, 2, 2, 5), "20260202"),
            ("A", Decimal(200), datetime(2026, 2, 2, 6), "20260202"), ("B", Decimal(5), datetime(2026, 3, 2, 6), "no date"),
            ("A", None, datetime(2026, 3, 1, 6), "20260301"), (None, Decimal(7), datetime(2026, 3, 9, 6), "20260309")]
    found = V.monthly_account_balances(spark.createDataFrame(
        rows, "account_id string, balance decimal(18,2), _imported_at timestamp_ntz, _file_date string"))
    assert {(r.account_id, r.month): (round(r.avg_balance, 6), float(r.min_balance), float(r.max_balance), float(r.end_balance))
            for r in found.collect()} == {
        ("A", "2026-01"): (100, 100, 100, 100), ("A", "2026-02"): (round((100 + 27 * 200) / 28, 6), 100, 200, 200),
        ("A", "2026-03"): (200, 200, 200, 200), ("B", "2026-03"): (5, 5, 5, 5)}


def test_versions_merge_neighbours_and_split_on_return(spark):
    rows = raw(spark, ("a", "x", 1), ("a", "x", 3), ("a", "y", 4), ("a", "x", 6), ("b", None, 2), ("b", None, 5), (None, "z", 1))
    found = V.version_history(rows, "k", ["k", "v"]).orderBy("k", "valid_from").collect()
    assert [tuple(r) for r in found] == [
        ("a", "x", date(2026, 1, 1), date(2026, 1, 3)), ("a", "y", date(2026, 1, 4), date(2026, 1, 5)),
        ("a", "x", date(2026, 1, 6), None), ("b", None, date(2026, 1, 2), None)]


def test_customer_versions_neither_overlap_nor_leave_gaps(spark, odd_dir):
    rows = jobs.customer_history(spark, odd_dir).select("customer_id", "valid_from", "valid_to").collect()
    by_customer = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.valid_from)):
        by_customer.setdefault(r.customer_id, []).append(r)
    for versions in by_customer.values():
        assert versions[-1].valid_to is None
        assert all(a.valid_to + timedelta(days=1) == b.valid_from for a, b in zip(versions, versions[1:]))


def test_current_rows_day_by_day_match_a_replay(spark):
    pick = random.Random(5)
    rows = [(pick.choice("abcde"), pick.choice([None, "x", "y"]), pick.randint(1, 9)) for _ in range(60)]
    rows = [(*r, max(1, r[2] - pick.choice([0, 0, 4]))) for r in rows]
    want, current = [], {}
    for today in sorted({r[2] for r in rows}):
        before = {k: v[2] for k, v in current.items()}
        for k, v, imported, file_day in rows:
            if imported == today:
                current[k] = max(current.get(k, (0, 0, "")), (file_day, imported, v or ""))
        changed = sum(k in before and before[k] != v[2] for k, v in current.items())
        want.append((day(today).date(), len(current) - len(before), changed, len(current)))
    assert_same_rows(rows_of(V.current_changes(raw(spark, *rows), "k", ["k", "v"])), want)


def test_merging_again_changes_nothing(spark, small_dir):
    wh = Warehouse(spark, scratch_path(spark, "current-test"))
    rows = jobs.raw_rows(spark, small_dir, "loans")
    early = rows.where("_imported_at < timestamp_ntz'2026-02-10 00:00:00'")
    merge_current(wh, "loans", early)
    once = rows_of(merge_current(wh, "loans", rows))
    assert_same_rows(rows_of(merge_current(wh, "loans", early)), once)
    assert_same_rows(once, rows_of(V.current_rows(rows, "loan_id", entity("loans").data_columns)))


def test_reloads_are_removed_and_losses_counted(spark):
    rows = raw(spark, ("a", "x", 1), ("a", "x", 1), ("b", None, 1), ("a", "x", 2, 1), ("c", "y", 2, 1), ("d", "z", 3))
    undated = spark.createDataFrame([("e", "1", day(1), "u.csv", None), ("f", "1", day(2), "u.csv", None)], RAW)
    rows = rows.union(undated)
    assert rows_of(V.reload_losses(rows, ["k", "v"])) == [("f_1.csv", 2, 3, 1)]
    kept = V.without_reloads(rows)
    assert sorted(r.k for r in kept.collect()) == ["a", "c", "d", "e", "f"]
    assert V.reload_losses(kept, ["k", "v"]).isEmpty()


def test_kpi_history_ends_at_the_kpis_of_staging(spark, small_dir):
    history = jobs.kpi_history(spark, small_dir).collect()
    last = max(r.run_date for r in history)
    final = {r.kpi_name: r.kpi_value for r in history if r.run_date == last}
    staged = {r.table_name: r.staged_rows for r in jobs.raw_to_staging_load(spark, small_dir).collect()}
    assert len(final) == 18 and final["total_accounts"] == staged["account_products"]
    assert final["total_loans"] == staged["loans"] and final["total_atms"] == staged["atm_locations"]
    counts = sorted((r.run_date, r.kpi_value) for r in history if r.kpi_name == "active_customers")
    assert all(a[1] <= b[1] for a, b in zip(counts, counts[1:]))


def test_statements_open_with_the_month_before(spark):
    balances = spark.createDataFrame([("A", "2026-01", Decimal(10)), ("A", "2026-02", Decimal(20))],
                                     "account_id string, month string, end_balance decimal(18,2)")
    columns = entity("pending_transactions").struct().add("_imported_at", "timestamp_ntz")

    def sent(key, account, amount, created, imported=1):
        return (key, account, amount, "EUR", "debit", None, None, created, None, day(imported))

    pending = spark.createDataFrame([
        sent("1", "A", Decimal(-3), datetime(2026, 2, 5)), sent("1", "A", Decimal(-4), datetime(2026, 2, 5), 2),
        sent("2", "A", Decimal(9), datetime(2026, 2, 28, 23)), sent("3", "B", None, datetime(2026, 4, 1)),
        sent("4", None, Decimal(1), datetime(2026, 2, 1)), sent("5", "A", Decimal(1), None)], columns)
    found = {(r.account_id, str(r.statement_date)): r[2:] for r in P.monthly_account_statements(balances, pending).collect()}
    assert found == {("A", "2026-01-31"): (None, 10, 0, 0, 0), ("A", "2026-02-28"): (10, 20, 9, 4, 2),
                     ("B", "2026-04-30"): (None, None, 0, 0, 1)}


def test_each_transaction_is_sorted_once_in_a_small_part(spark):
    columns = ", ".join(f"{c} {t.simpleString()}" for c, t in entity("pending_transactions").columns) + ", _imported_at timestamp_ntz"
    latest = P.latest_transactions(spark.createDataFrame([], columns))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(transaction_id") == 1 and "REPARTITION_BY_NUM" in plan
    assert plan.count("Sort [transaction_id") == 1


def test_identities_follow_chains_of_any_length(spark):
    pick = random.Random(3)
    chain = [(f"C{i:03d}", f"p{i}@x.example", f"555 000 {i + 1:04d}") for i in range(40)]
    chain += [(f"C{i:03d}", f" P{i + 1}@X.example ", None) for i in range(39)]
    others = [("D1", "", "12345"), ("D2", None, "12345"), ("D3", "d@x.example", "(1) 555-000-9999"), ("B9", None, "5550009999"),
              (None, "d@x.example", None)]
    rows = chain + others
    pick.shuffle(rows)
    found = {r[0]: r[1:] for r in customer_identities(
        spark.createDataFrame(rows, "customer_id string, email string, phone string")).collect()}
    assert found.pop("D1") == ("D1", 1) and found.pop("D2") == ("D2", 1)
    assert found.pop("D3") == ("B9", 2) and found.pop("B9") == ("B9", 2)
    assert len(found) == 40 and set(found.values()) == {("C000", 40)}
