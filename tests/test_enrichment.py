"""New rows that go straight into staging."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from tellerflow.plans.enrichment import enrich_staging
from tellerflow.schemas import entity
from tellerflow.session import scratch_path
from tellerflow.warehouse import Warehouse


def _rows(spark, name, *rows):
    e = entity(name)
    return spark.createDataFrame([tuple(r.get(c) for c in e.data_columns) for r in rows], e.struct())


def test_new_rows_get_ids_and_derived_columns(spark):
    wh = Warehouse(spark, scratch_path(spark, "enrichment-test"))
    loan = {"principal": Decimal(1200), "interest_rate": Decimal(0), "term_months": 12, "start_date": date(2026, 1, 1)}
    new = {
        "loans": _rows(spark, "loans", {**loan, "loan_id": "LOAN000007"},
                       {**loan, "loan_id": "LOAN000007", "status": "active"}, loan),
        "credit_cards": _rows(spark, "credit_cards", {"card_id": "CARD000801", "credit_limit": Decimal(500)}),
        "branches": _rows(spark, "branches", {"branch_id": "BR009"}, {"branch_name": "new"}),
    }
    enrich_staging(wh, new, datetime(2026, 4, 1))
    loans = wh.table("stgLoans").collect()
    assert sorted(r.loan_id for r in loans) == ["LOAN000007", "LOAN000007", "LOAN000008"]
    assert {(r.monthly_payment, r.outstanding, r.end_date) for r in loans} == {(100, 1200, date(2026, 12, 27))}
    assert wh.table("stgCreditCards").first().available_credit == 499
    assert {r.branch_id for r in wh.table("stgBranches").collect()} == {"BR009", "BR010"}
