"""Streams: files landing late and in any order, stops in the middle, one row per key."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

import compare
from builders import DAY, EventLogBuilder, write_tables
from loginlens import jobs
from loginlens.sources import Tables
from loginlens.sources.schemas import EVENT_LOG
from loginlens.sources.store import checkpoint_root
from loginlens.streaming import events as ev


@pytest.fixture
def root(spark):
    return f"{checkpoint_root(spark)}/loginlens-tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def log(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001")).event_log


def _halves(log):
    """The newer half of the deliveries, which lands first, and the older one."""
    middle = log.select(F.unix_micros("load_ts").alias("t")).approxQuantile("t", [0.5], 0.0)[0]
    newer = F.unix_micros("load_ts") > middle
    return log.where(newer), log.where(~newer)


def test_older_half_landing_second_is_counted(spark, log, root):
    for part in _halves(log):
        part.write.mode("append").parquet(f"{root}/landing")
        ev.windows(spark, f"{root}/landing", f"{root}/windows", f"{root}/checkpoint")
    counted = ev.windows_view(spark, f"{root}/windows").agg(F.sum("events")).first()[0]
    assert counted == log.select("evnt_key").distinct().count()


def test_many_small_files_make_one_micro_batch(spark, log, root):
    log.repartition(12).write.parquet(f"{root}/landing")
    sizes = []
    ev.run_available(ev.read_deliveries(spark, f"{root}/landing"), lambda batch, _: sizes.append(batch.count()), f"{root}/checkpoint")
    assert sizes == [log.count()]


def test_live_tables_hold_one_row_per_key(spark, data_root, log, root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    for part in _halves(log):
        part.write.mode("append").parquet(f"{root}/landing")
        ev.exposure(spark, f"{root}/landing", tables.experiment_ids(), f"{root}/exposure", f"{root}/c1")
        ev.last_auth(spark, f"{root}/landing", f"{root}/last_auth", f"{root}/c2")
    for name in ("exposure", "last_auth"):
        stored = spark.read.parquet(f"{root}/{name}")
        assert stored.count() == stored.select("evnt_dt", "context_id").distinct().count() > 0
    day = dt.date(2024, 3, 15)
    columns = ["evnt_dt", "context_id", "test_group", "exper_name", "country"]
    live = spark.read.parquet(f"{root}/exposure").where(F.col("evnt_dt") == day).select(*columns)
    batch = jobs.exposure(spark, tables.root, day + dt.timedelta(days=1)).select(*columns)
    assert compare.same_multiset([tuple(r) for r in live.collect()], [tuple(r) for r in batch.collect()])


def test_upsert_recovers_a_half_replaced_day(spark, root):
    day = dt.date(2024, 3, 15)
    schema = "evnt_dt date, context_id string, v int"

    def merge(df):
        return df.groupBy("evnt_dt", "context_id").agg(F.max("v").alias("v"))

    target = f"{root}/t"
    ev.upsert(spark.createDataFrame([(day, "a", 1), (day, "b", 1)], schema), target, merge, 0)
    second = spark.createDataFrame([(day, "b", 2)], schema)
    ev.upsert(second, target, merge, 1)
    # As if the run had stopped after the old files of the day went and before the new ones came.
    spark.createDataFrame([], schema).write.mode("overwrite").partitionBy("evnt_dt").parquet(target)
    ev.upsert(second, target, merge, 1)
    assert {(r.context_id, r.v) for r in spark.read.parquet(target).collect()} == {("a", 1), ("b", 2)}


def test_status_does_not_depend_on_arrival(spark, tmp_path, root):
    """Made-up events: outcomes before the exposure, an earlier exposure that comes last."""
    b = EventLogBuilder()
    b.event("c", 140, ms=900, api_name="/v1/oauth2/login", auth_req_status="0")
    b.event("c", 23, "review", ms=950, feed_name="review_ui")
    b.event("only-auth", 140, ms=900, api_name="/v1/oauth2/login", auth_req_status="0")
    b.login("c", "begin_pwd", "process_pwd", ms=500, experience="4075", treatment="9713")
    b.login("c", "begin_pwd", "process_pwd", ms=400, experience="4639", treatment="9712", error="E1")
    b.event("c", 140, ms=100, api_name="/v1/oauth2/login", auth_req_status="7")
    b.rows.append(dict(b.rows[-1]))
    write_tables(spark, str(tmp_path), b.rows)
    tables = Tables(spark, str(tmp_path))
    found = []
    for order in (b.rows, b.rows[::-1]):
        run = f"{root}/{len(found)}"
        for part in (order[:2], order[2:5], order[5:]):
            rows = [tuple(r[f] for f in EVENT_LOG.fieldNames()) for r in part]
            spark.createDataFrame(rows, EVENT_LOG).coalesce(1).write.mode("append").parquet(f"{run}/landing")
            ev.context_status(spark, f"{run}/landing", tables.experiment_ids(), tables.blocked_contexts, f"{run}/t", f"{run}/c")
        found.append([tuple(r) for r in ev.context_status_view(spark, f"{run}/t").collect()])
    assert found[0] == found[1] == [(DAY, "c", "Test", "Hybrid-cookied", "IN", 1, 1, "review_ui")]


def test_first_exposures_need_no_table_of_all_events(spark, log, data_root, root, monkeypatch):
    """A list of all arrivals would be sent to every task, or sorted to be joined."""
    plans = []

    def plan_of(rows, *_):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(ev, "upsert", plan_of)
    monkeypatch.setattr(ev, "read_deliveries", lambda *_: None)
    monkeypatch.setattr(ev, "run_available", lambda _, sink, __: sink(log, 0))
    ev.exposure(spark, root, Tables(spark, os.path.join(data_root, "sf0.001")).experiment_ids(), root, root)
    assert len(plans) == 1 and "Join" not in plans[0]
