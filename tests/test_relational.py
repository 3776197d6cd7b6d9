"""Relational helpers and table writers on small invented rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from loginlens.functions import none_set, previous_day
from loginlens.operators import (
    count_distinct_by, exclude_seen, left_join_filtered, restrict_to_cohort, unique_key_violations,
)
from loginlens.sources.store import insert_rows, truncate_reload, write_bucketed


def test_cohort_and_filtered_left_join(spark):
    events = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    cohort = spark.createDataFrame([("a",), ("c",), ("z",)], "k string")
    assert sorted(r.k for r in restrict_to_cohort(events, cohort, ["k"]).collect()) == ["a", "c"]
    right = spark.createDataFrame([("a", "x", 1), ("b", "y", 0)], "k string, w string, ok int")
    out = {r.k: r.w for r in left_join_filtered(events, right, ["k"], F.col("ok") == 1).collect()}
    assert out == {"a": "x", "b": None, "c": None}


def test_exclude_seen_is_a_not_in_for_non_null_keys(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "context_id string")
    seen = spark.createDataFrame([("a",), (None,)], "context_id string")
    assert [r.context_id for r in exclude_seen(df, seen, "context_id").collect()] == ["b"]


def test_key_checks_and_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("b", 3)], "k string, v int")
    assert {(r.k, r["count"]) for r in unique_key_violations(df, ["k"]).collect()} == {("a", 2), ("b", 2)}
    assert {(r.k, r["count"]) for r in count_distinct_by(df, ["k"], "v").collect()} == {("a", 1), ("b", 2)}


def test_date_and_flag_helpers(spark):
    row = spark.createDataFrame([(dt.date(2024, 3, 1), 0, 0, 1)], "d date, a int, b int, c int") \
        .select(previous_day("d"), none_set("a", "b"), none_set("a", "b", "c")).first()
    assert tuple(row) == (dt.date(2024, 2, 29), True, False)


def test_insert_and_truncate_reload(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, "x")], "id int, v string")
    insert_rows(df.select("v", "id"), path, ["id", "v"])
    insert_rows(df, path, ["id", "v"])
    assert spark.read.parquet(path).count() == 2 and spark.read.parquet(path).columns == ["id", "v"]
    truncate_reload(spark.createDataFrame([(2, "y")], "id int, v string"), path, ["id", "v"])
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [(2, "y")]


def test_write_bucketed(spark):
    name = f"bucketed_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(f"c{i}", i) for i in range(50)], "context_id string, n int")
    try:
        write_bucketed(df, name, ["context_id"], 4)
        assert spark.table(name).count() == 50
        assert "Bucket" in spark.sql(f"DESCRIBE EXTENDED {name}").toPandas().to_string()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
