"""Ingestion: reruns add nothing, unusable rows are quarantined with a reason, and
the order of input files does not matter."""

import os
import uuid

from pyspark.sql import functions as F

import compare
from builders import checkout_row
from loginlens.sources.ingest import ingest_checkout_report, ingest_event_log, read_event_table
from loginlens.sources.schemas import CHECKOUT_REPORT
from loginlens.sources.store import checkpoint_root


def _root(spark):
    return f"{checkpoint_root(spark)}/loginlens-tests/{uuid.uuid4().hex}"


def test_event_ingest_is_idempotent_and_order_free(spark, data_root, tmp_path):
    src = os.path.join(data_root, "odd", "event_log.parquet")
    root = _root(spark)
    once = [tuple(r) for r in ingest_event_log(spark, src, f"{root}/a", f"{root}/qa").collect()]
    twice = [tuple(r) for r in ingest_event_log(spark, src, f"{root}/a", f"{root}/qa").collect()]
    assert once and compare.same_multiset(once, twice)
    assert len({r[0] for r in once}) == len(once)
    # The same rows split into two files loaded newest first.
    log = spark.read.parquet(src)
    mid = log.approxQuantile("evnt_key", [0.5], 0.0)[0]
    later, earlier = str(tmp_path / "p2"), str(tmp_path / "p1")
    log.where(F.col("evnt_key") > mid).write.parquet(later)
    log.where(F.col("evnt_key") <= mid).write.parquet(earlier)
    ingest_event_log(spark, later, f"{root}/b", f"{root}/qb")
    ingest_event_log(spark, earlier, f"{root}/b", f"{root}/qb")
    split = [tuple(r) for r in read_event_table(spark, f"{root}/b").collect()]
    assert compare.same_multiset(once, split)


def test_unusable_rows_are_quarantined(spark, tmp_path):
    from builders import EventLogBuilder
    import datetime as dt
    b = EventLogBuilder()
    good = b.event("c1", 37, "begin_pwd", "process_pwd", ms=1000)
    b.event("c1", 37, "begin_pwd", "process_pwd", ms=1000, key=good, load_delay_s=3600)
    b.event("c2", 37, day=dt.date(2024, 3, 15), evnt_ts_epoch=0)
    b.event("c3", 37, biz_evnt_key=None)
    from loginlens.sources.schemas import EVENT_LOG
    src = str(tmp_path / "raw")
    spark.createDataFrame([tuple(r[f] for f in EVENT_LOG.fieldNames()) for r in b.rows], EVENT_LOG).write.parquet(src)
    root = _root(spark)
    out = ingest_event_log(spark, src, f"{root}/t", f"{root}/q").collect()
    assert [r.evnt_key for r in out] == [good]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{root}/q").collect())
    assert reasons == ["evnt_dt differs from event time", "missing biz_evnt_key"]


def test_checkout_reload_replaces_a_day_only(spark, data_root):
    src = os.path.join(data_root, "sf0.01", "checkout_report.parquet")
    root = _root(spark)
    full = ingest_checkout_report(spark, src, f"{root}/t", f"{root}/r")
    n = full.count()
    one_day = spark.read.parquet(src).where(F.col("ec_cre_dt") == "2024-03-10")
    path = f"{root}/day"
    one_day.write.parquet(path)
    again = ingest_checkout_report(spark, path, f"{root}/t", f"{root}/r")
    assert again.count() == n


def test_a_refilled_folder_adds_to_what_was_loaded(spark, data_root, tmp_path):
    log = spark.read.parquet(os.path.join(data_root, "odd", "event_log.parquet"))
    middle = log.approxQuantile("evnt_key", [0.5], 0.0)[0]
    parts = [log.where(F.col("evnt_key") <= middle), log.where(F.col("evnt_key") > middle)]
    root, folder = _root(spark), str(tmp_path / "arrivals")
    for part in parts:
        part.write.mode("overwrite").parquet(folder)
        for _ in range(2):
            found = ingest_event_log(spark, folder, f"{root}/t", f"{root}/q")
    whole = str(tmp_path / "whole")
    log.write.parquet(whole)
    expected = ingest_event_log(spark, whole, f"{root}/t2", f"{root}/q2")
    assert compare.same_multiset(map(tuple, found.collect()), map(tuple, expected.collect()))
    # A folder that only grows adds its new files, and no unusable row twice.
    parts[0].write.mode("append").parquet(folder)
    ingest_event_log(spark, folder, f"{root}/t", f"{root}/q")
    read = [spark.read.parquet(f"{root}/{name}").drop("load").count() for name in ("t", "t2")]
    assert read[0] == read[1] + parts[0].join(spark.read.parquet(f"{root}/t").select("evnt_key"), "evnt_key", "left_semi").count()


def test_rejected_checkout_rows_are_kept(spark, tmp_path):
    root, folder = _root(spark), str(tmp_path / "report")
    for token in ("a", "b"):
        rows = [checkout_row(token), checkout_row(None, starts=ord(token))]
        spark.createDataFrame(rows, CHECKOUT_REPORT).coalesce(1).write.mode("overwrite").parquet(folder)
        for _ in range(2):
            ingest_checkout_report(spark, folder, f"{root}/t", f"{root}/r")
    assert sorted(r.starts for r in spark.read.parquet(f"{root}/r").collect()) == [97, 98]
