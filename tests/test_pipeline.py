"""Loads, streams, exports and schema changes: statements where they exist, laws elsewhere."""

from __future__ import annotations

import pytest

from tellerflow import jobs
from tellerflow.operators.purchases import TRANSACTION_BURSTS_SQL
from tellerflow.sources.export import DATED_CSV_EXPORT_SQL
from tellerflow.streaming.metrics import STREAM_DAILY_METRICS_SQL
from tellerflow.streaming.stage import STREAM_STAGING_SQL

from compare import duck_for, assert_same_rows, rows_of

CASES = [
    ("stream_daily_metrics", STREAM_DAILY_METRICS_SQL),
    ("stream_staging", STREAM_STAGING_SQL),
    ("stream_transaction_bursts", TRANSACTION_BURSTS_SQL),
    ("dated_csv_export", DATED_CSV_EXPORT_SQL),
    ("raw_add_column", jobs.RAW_ADD_COLUMN_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    got = rows_of(getattr(jobs, name)(spark, d))
    want = duck_for(d).execute(sql).fetchall()
    assert_same_rows(got, want)


def test_daily_run_ends_at_the_staging_load(spark, small_dir):
    days = jobs.daily_etl_run(spark, small_dir).collect()
    load = {r["table_name"]: (r["raw_rows"], r["staged_rows"]) for r in jobs.raw_to_staging_load(spark, small_dir).collect()}
    last = max(r["run_date"] for r in days)
    assert {r["table_name"]: (r["raw_rows"], r["staged_rows"]) for r in days if r["run_date"] == last} == load
    by_table = {}
    for r in sorted(days, key=lambda r: r["run_date"]):
        prev = by_table.get(r["table_name"], (0, 0))
        assert r["raw_rows"] >= prev[0] and r["staged_rows"] >= prev[1]
        by_table[r["table_name"]] = (r["raw_rows"], r["staged_rows"])


def test_load_delta_counts_never_fall(spark, small_dir):
    rows = jobs.load_delta(spark, small_dir).collect()
    load = {r["table_name"]: r["staged_rows"] for r in jobs.raw_to_staging_load(spark, small_dir).collect()}
    from tellerflow.schemas import entity
    for r in rows:
        assert r["delta"] == r["after"] - r["before"]
        if r["metric"] != "total_balance":
            assert r["delta"] >= 0
    after = {r["metric"]: int(r["after"]) for r in rows if r["metric"] != "total_balance"}
    assert after == {entity(n).pascal: v for n, v in load.items()}
