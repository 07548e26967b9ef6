"""Loads that come late, at once or with bad values, on small made-up tables."""

from __future__ import annotations

from datetime import datetime

from tellerflow.operators.monitoring import run_log_append
from tellerflow.plans.staging_load import load_staging
from tellerflow.schemas import ETL_LOG, entity
from tellerflow.session import scratch_path
from tellerflow.sources.export import export_dated_csv
from tellerflow.warehouse import Warehouse

RUN = datetime(2026, 3, 1)


def _loans(spark, rows, when):
    """Rows of (loan_id, principal) as a raw load of text, imported at ``when``."""
    names = ["loan_id", "principal", "_imported_at"]
    df = spark.createDataFrame([(i, p, when) for i, p in rows], "loan_id string, principal string, _imported_at timestamp_ntz")
    others = [c for c in entity("loans").data_columns if c not in names]
    return df.selectExpr(*names, *[f"cast(null as string) as {c}" for c in others])


def test_late_and_simultaneous_loads_are_staged(spark):
    wh = Warehouse(spark, scratch_path(spark, "loads"))
    inserted = []
    for rows, when in [([("A", "9")], RUN), ([("B", "100")], RUN), ([("C", "25"), (None, "x")], datetime(2020, 1, 1)), ([], RUN)]:
        wh.append("rawLoans", _loans(spark, rows, when))
        inserted.append(load_staging(wh, RUN).first()["inserted"])
    inserted.append(load_staging(wh, RUN).first()["inserted"])
    assert inserted == [1, 1, 2, 0, 0]
    staged = wh.table("stgLoans")
    assert float(staged.agg({"principal": "max"}).first()[0]) == 100
    assert staged.where("loan_id is null and principal is null").count() == 1


def test_export_keeps_outer_spaces(spark):
    path = export_dated_csv(spark.createDataFrame([(" active ",)], "status string"), scratch_path(spark, "export"), "x", RUN.date())
    assert spark.read.option("header", True).csv(path).collect()[0][0] == " active "


def test_log_ids_go_on_without_reading_earlier_loads_again(spark, monkeypatch):
    wh, entry = Warehouse(spark, scratch_path(spark, "log-ids")), ("csv_import", "rawLoans", 1, "success", "", RUN, None)
    ids = lambda: sorted(r["id"] for r in wh.table(ETL_LOG).collect())
    run_log_append(wh, [entry] * 2, load_id="a")
    run_log_append(wh, [entry] * 3, load_id="b")
    run_log_append(wh, [entry] * 2, load_id="b")
    assert ids() == [1, 2, 3, 4]
    assert wh.greatest(ETL_LOG, "id") == 4 and wh.greatest(ETL_LOG, "id", exclude_load="b") == 2
    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_rows", None)
        run_log_append(wh, [entry], load_id="c")
    assert ids() == [1, 2, 3, 4, 5]
    assert all(len(spark.read.parquet(f"{wh.path(ETL_LOG)}/load={x}").inputFiles()) == 1 for x in "abc")
