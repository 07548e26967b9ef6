"""Staging rules on small hand-built batches, including the odd cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tellerflow.operators.staging import batched_keyed_insert, keyed_insert, keyless_insert, one_per_key

T1, T2, T3 = dt.datetime(2026, 1, 5, 2), dt.datetime(2026, 1, 6, 2), dt.datetime(2026, 1, 7, 2)
SCHEMA = "k string, v string, _imported_at timestamp_ntz, _source_file string"


def rows(spark, data):
    return spark.createDataFrame(data, SCHEMA)


def collect(df, cols=("k", "v")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_conflicting_rows_of_one_batch_all_insert(spark):
    b = rows(spark, [("A", "1", T1, "f1"), ("A", "2", T1, "f1"), ("A", "1", T1, "f1")])
    assert collect(keyed_insert(b, None, ["k"], ["k", "v"])) == [("A", "1"), ("A", "2")]


def test_later_versions_of_a_staged_key_are_ignored_but_null_keys_insert(spark):
    staged = rows(spark, [("A", "1", T1, "f1")]).select("k", "v")
    b = rows(spark, [("A", "9", T2, "f2"), ("B", "1", T2, "f2"), (None, "x", T2, "f2"), (None, "x", T2, "f2")])
    assert collect(keyed_insert(b, staged, ["k"], ["k", "v"])) == sorted([(None, "x"), ("B", "1")], key=str)


def _loop(spark, raw, keys, cols):
    staged = None
    out = []
    for (b,) in sorted(raw.select("_imported_at").distinct().collect()):
        ins = keyed_insert(raw.where(F.col("_imported_at") == b), staged, keys, cols).collect()
        out += ins
        staged = spark.createDataFrame(out, raw.select(*cols).schema) if out else None
    return sorted((tuple(r) for r in out), key=str)


def test_one_pass_equals_batch_by_batch(spark):
    data = [("A", "1", T1, "f1"), ("A", "2", T2, "f2"), ("B", "1", T2, "f2"), ("B", "2", T2, "f2"),
            ("B", "3", T3, "f3"), (None, "n", T1, "f1"), (None, "n", T2, "f2"), (None, "n", T2, "f2"),
            ("C ", "1", T3, "f3"), ("c", "1", T3, "f3"), ("A", "1", T3, "f3")]
    raw = rows(spark, data)
    got = collect(batched_keyed_insert(raw, None, ["k"], ["k", "v"]))
    assert got == _loop(spark, raw, ["k"], ["k", "v"])
    assert got.count((None, "n")) == 2


def test_composite_key_with_null_part_always_inserts(spark):
    s = "a string, b string, v string"
    staged = spark.createDataFrame([("x", "1", "old"), ("x", None, "old")], s)
    batch = spark.createDataFrame([("x", "1", "new"), ("x", None, "new"), ("x", "2", "new")], s)
    got = sorted((tuple(r) for r in keyed_insert(batch, staged, ["a", "b"], ["a", "b", "v"]).collect()), key=str)
    assert got == sorted([("x", None, "new"), ("x", "2", "new")], key=str)


def test_keyless_insert_treats_null_as_equal(spark):
    s = "pair string, rate string"
    staged = spark.createDataFrame([("EUR/USD", None)], s)
    batch = spark.createDataFrame([("EUR/USD", None), ("EUR/USD", None), ("GBP/USD", "1.2")], s)
    assert [tuple(r) for r in keyless_insert(batch, staged).collect()] == [("GBP/USD", "1.2")]


def test_one_per_key_keeps_first_arrival(spark):
    data = [("A", "late", T2, "f2"), ("A", "b", T1, "f1"), ("A", "a", T1, "f1"), (None, "n", T1, "f1"),
            (None, "n", T2, "f2"), ("B", None, T1, "f1"), ("B", "x", T1, "f1")]
    got = collect(one_per_key(rows(spark, data), ["k"], ["k", "v"]))
    assert got == sorted([(None, "n"), ("A", "a"), ("B", None)], key=str)
    again = one_per_key(rows(spark, data).where("v = 'a' or k is null or v is null").select("k", "v")
                        .withColumn("_imported_at", F.lit(T1).cast("timestamp_ntz"))
                        .withColumn("_source_file", F.lit("f")), ["k"], ["k", "v"])
    assert collect(again) == got
