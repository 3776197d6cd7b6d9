"""History tables: reruns, closed gate, empty reruns, resumable backfill, and the
agreement between the daily job and the set-wise history."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

import compare
from builders import DAY, EventLogBuilder, checkout_row, write_tables
from loginlens import jobs
from loginlens.plans import refresh as rf
from loginlens.plans.days import history_days
from loginlens.plans.history import customer_history, fact_history
from loginlens.plans.outcome_table import ContextOutcomes
from loginlens.plans.outcomes import last_auth_of_day
from loginlens.plans.staging import auth_event_rows
from loginlens.sources import Tables
from loginlens.sources.store import BucketedHistoryStore, HistoryStore, checkpoint_root


def _store(spark):
    return f"{checkpoint_root(spark)}/loginlens-tests/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_twice_gives_same_history(spark, small):
    root = _store(spark)
    jobs.seed_history(spark, small, root)
    first = _rows(jobs.daily_refresh(spark, small, store_root=root))
    second = _rows(jobs.daily_refresh(spark, small, store_root=root))
    assert first and compare.same_multiset(first, second)
    assert compare.same_multiset(first, _rows(jobs.daily_segments(spark, small)))


def test_closed_gate_writes_nothing(spark, small):
    root = _store(spark)
    out = jobs.daily_refresh(spark, small, report_date=dt.date(2023, 1, 1), store_root=root)
    assert out.count() == 0 and not os.path.exists(root)
    store = HistoryStore(spark, root)
    refresh = rf.DailyRefresh(Tables(spark, small), store)
    assert all(refresh.read(n).count() == 0 for n in rf.HISTORY_TABLES)


def test_empty_rerun_clears_the_day(spark, small, tmp_path):
    root = _store(spark)
    t = Tables(spark, small)
    r, d = rf.resolve_day(t)
    refresh = rf.DailyRefresh(t, HistoryStore(spark, root))
    refresh.run(r)
    assert refresh.read("context_fact").where(F.col("evnt_dt") == d).count() > 0
    # The same tables without any event of day D: rerunning D must clear it.
    emptied = str(tmp_path / "emptied")
    for name in ("checkout_report", "experiment_catalog", "blocked_contexts", "event_log"):
        df = t.read(name)
        if name == "event_log":
            df = df.where(F.col("evnt_dt") != d)
        df.write.parquet(f"{emptied}/{name}.parquet")
    rf.DailyRefresh(Tables(spark, emptied), HistoryStore(spark, root)).run(r)
    for name in rf.HISTORY_TABLES:
        assert refresh.read(name).where(F.col("evnt_dt") == d).count() == 0


def test_backfill_resumes_to_same_history(spark, small):
    t = Tables(spark, small)
    last, _ = rf.resolve_day(t)
    first = last - dt.timedelta(days=3)
    whole = _store(spark)
    jobs.backfill_history(spark, small, first, last, store_root=whole)
    # A stopped run: only the first two dates, then a rerun over the whole range.
    parts = _store(spark)
    jobs.backfill_history(spark, small, first, first + dt.timedelta(days=1), store_root=parts)
    progress = jobs.backfill_history(spark, small, first, last, store_root=parts)
    assert progress.select("report_date").distinct().count() == 4
    a = rf.DailyRefresh(t, HistoryStore(spark, whole))
    b = rf.DailyRefresh(t, HistoryStore(spark, parts))
    for name in rf.HISTORY_TABLES:
        assert compare.same_multiset(_rows(a.read(name)), _rows(b.read(name))), name


def test_days_processed_together_equal_days_one_by_one(spark, small, tmp_path, monkeypatch):
    """Part of the events lose their key, and some come again on the next day: made up for the test."""
    t = Tables(spark, small)
    last, _ = rf.resolve_day(t)
    dates = [last - dt.timedelta(days=n) for n in range(4, -1, -1)]
    lost = F.when(F.pmod(F.xxhash64("evnt_key"), F.lit(50)) > 0, F.col("evnt_key"))
    again = t.event_log.where(F.pmod(F.xxhash64("evnt_key"), F.lit(20)) == 0).withColumn("evnt_dt", F.date_add("evnt_dt", 1))
    t.event_log.withColumn("evnt_key", lost).unionByName(again).write.parquet(f"{tmp_path}/event_log")
    t = t.with_events(spark.read.schema(t.event_log.schema).parquet(f"{tmp_path}/event_log"))
    single, together = (rf.DailyRefresh(t, HistoryStore(spark, _store(spark))) for _ in range(2))
    for r in dates:
        single.run(r)
    runs, store_segments = [], rf.DailyRefresh.store_segments
    monkeypatch.setattr(rf.DailyRefresh, "store_segments", lambda self, days: runs.append(days) or store_segments(self, days))
    rf.backfill_history(together, dates[1], dates[-1])
    progress = rf.backfill_history(together, dates[0], dates[-1])  # an earlier day: all later ones again
    assert len(runs) == 2 and progress.count() == 4 * len(dates)
    for name in rf.HISTORY_TABLES:
        rows = _rows(single.read(name))
        assert rows and compare.same_multiset(rows, _rows(together.read(name))), name
        assert progress.where(F.col("table_name") == name).agg(F.sum("rows_written")).first()[0] == len(rows)


def test_refresh_from_ingested_table_matches_raw(spark, small):
    root = _store(spark)
    jobs.ingest_event_log(spark, small, store_root=root)
    from_ingested = jobs.daily_refresh(spark, small, event_table=f"{root}/event_log")
    from_raw = jobs.daily_refresh(spark, small)
    rows = _rows(from_ingested)
    assert rows and compare.same_multiset(rows, _rows(from_raw))
    # Reading the ingested table prunes partitions.
    from loginlens.plans.staging import login_event_rows
    t = Tables(spark, small, event_table=f"{root}/event_log")
    _, d = rf.resolve_day(t)
    plan = login_event_rows(t.event_log, d, t.rules)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(evnt_dt" in plan


def test_a_day_leaves_all_other_days_alone(spark, small):
    root = _store(spark)
    t = Tables(spark, small)
    last, d = rf.resolve_day(t)
    earlier = rf.DailyRefresh(t, HistoryStore(spark, root))
    earlier.run(last - dt.timedelta(days=5))
    before = {n: _rows(earlier.read(n)) for n in rf.HISTORY_TABLES}
    assert all(before.values())
    jobs.daily_refresh(spark, small, store_root=root)
    after = rf.DailyRefresh(t, HistoryStore(spark, root))
    for name, rows in before.items():
        assert compare.same_multiset(rows, _rows(after.read(name).where(F.col("evnt_dt") != d))), name
    with pytest.raises(rf.StoreHasHistory):
        jobs.seed_history(spark, small, root)


def test_late_report_is_processed_and_later_days_again(spark, small, tmp_path):
    t = Tables(spark, small)
    last, _ = rf.resolve_day(t)
    dates = [last - dt.timedelta(days=n) for n in (2, 1, 0)]
    part = str(tmp_path / "part")
    for name in ("experiment_catalog", "blocked_contexts", "event_log", "checkout_report"):
        df = t.read(name)
        df = df.where(F.col("ec_cre_dt") != dates[1]) if name == "checkout_report" else df
        df.write.parquet(f"{part}/{name}.parquet")
    root, whole = _store(spark), _store(spark)
    first = jobs.backfill_history(spark, part, dates[0], dates[-1], store_root=root).collect()
    assert {r.report_date for r in first if r.day_d is None} == {dates[1]} and len(first) == 12
    second = jobs.backfill_history(spark, small, dates[0], dates[-1], store_root=root).collect()
    assert len(second) == 12 and all(r.day_d for r in second)
    jobs.backfill_history(spark, small, dates[0], dates[-1], store_root=whole)
    a, b = (rf.DailyRefresh(t, HistoryStore(spark, r)) for r in (root, whole))
    assert compare.same_multiset(_rows(a.read("last_auth")), _rows(b.read("last_auth")))


def test_filled_store_needs_four_log_scans(spark, small, monkeypatch):
    from loginlens.plans import outcomes, staging
    root = _store(spark)
    jobs.seed_history(spark, small, root)
    scans = []
    for module in (staging, outcomes):
        monkeypatch.setattr(module, "scan_day", lambda *a, f=module.scan_day, **k: scans.append(a[2:]) or f(*a, **k))
    segments = jobs.daily_segments(spark, small, store_root=root)
    assert len(scans) == 4 and segments.count() > 0
    # Reports read the stored day instead of the log.
    assert jobs.conversion_by_arm(spark, small, store_root=root).count() > 0
    assert jobs.daily_starts(spark, small, store_root=root).count() == 1
    assert len(scans) == 4


def test_new_store_reads_each_kind_of_event_once(spark, tmp_path, monkeypatch):
    """Made-up events: one comes twice, some have no context, time or customer, one context is never exposed."""
    from loginlens.plans import outcomes, staging
    b, days = EventLogBuilder(), [DAY, DAY + dt.timedelta(days=1)]
    for day in days:
        for context in ("a", "b", None, "#"):
            key = b.login(context, "begin_pwd", "process_pwd", ms=10, experience="4075", treatment="9712", day=day)
            b.event(context, 99, ms=20, day=day, api_name="TOKEN", api_response_code="200", encr_cust_id="x", cust_id="7" if context == "a" else None)
        b.login("b", "begin_pwd", "process_pwd", ms=10, experience="4075", day=day, key=key, load_delay_s=900)
        b.login("timeless", "begin_pwd", "process_pwd", ms=10, experience="4076", day=day, evnt_ts_epoch=None)
        b.login("unexposed", "begin_pwd", "process_pwd", ms=10, day=day)
        for context in ("timeless", "unexposed"):
            b.event(context, 99, ms=20, day=day, api_name="TOKEN", api_response_code="200", encr_cust_id="x", cust_id="8")
    write_tables(spark, str(tmp_path), b.rows, [checkout_row("gate", day=d + dt.timedelta(days=1)) for d in days])
    t = Tables(spark, str(tmp_path))
    customers = _rows(customer_history(t.event_log, t.experiment_ids(), history_days(t.checkout_report, days[1])))
    built, scans = fact_history(t, days[1]), []
    facts = _rows(built)
    for module in (staging, outcomes):
        monkeypatch.setattr(module, "scan_day", lambda *a, f=module.scan_day, **k: scans.append(a[2]) or f(*a, **k))
    refresh = rf.DailyRefresh(t, HistoryStore(spark, _store(spark)))
    refresh.seed(days[1], facts=True)
    assert sorted(scans) == [23, 37, 99, 140]
    assert len(customers) == 6 and compare.same_multiset(customers, _rows(refresh.read("context_customer").select("evnt_dt", "context_id", "cust_id", "evnt_ts")))
    assert facts and compare.same_multiset(facts, _rows(refresh.read("context_fact").select(*built.columns)))


def _operators_above(plan, scan):
    """The lines of a plan that lead from a scan up to the topmost operator."""
    lines = plan.splitlines()
    at = next(i for i, line in enumerate(lines) if scan in line)
    depth, above = len(lines[at]) - len(lines[at].lstrip(" :+-")), []
    for line in lines[at::-1]:
        if (own := len(line) - len(line.lstrip(" :+-"))) < depth:
            depth = own
            above.append(line)
    return above


def test_history_laid_out_by_context_is_not_moved(spark, small):
    t = Tables(spark, small)
    last, d = rf.resolve_day(t)
    plain, laid_out = _store(spark), _store(spark)
    stores = [HistoryStore(spark, plain), BucketedHistoryStore(spark, laid_out, f"h_{uuid.uuid4().hex}")]
    for store in stores:
        refresh = rf.DailyRefresh(t, store)
        refresh.seed(d - dt.timedelta(days=1))
        for _ in range(2):
            refresh.run(last)
    a, b = (rf.DailyRefresh(t, s) for s in stores)
    for name in rf.HISTORY_TABLES:
        rows = _rows(a.read(name))
        assert rows and compare.same_multiset(rows, _rows(b.read(name))), name
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        day = last_auth_of_day(auth_event_rows(t.event_log, d), b.read("last_auth").where(F.col("evnt_dt") < d))
        above = _operators_above(day._jdf.queryExecution().executedPlan().toString(), "Bucketed: true")
        assert any("Join" in line for line in above) and not any("Exchange" in line for line in above), above
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_outcomes_do_not_depend_on_the_order_of_days(spark, small):
    log = Tables(spark, small).event_log
    days = sorted(r.evnt_dt for r in log.select("evnt_dt").distinct().collect())[:4]
    found = []
    for order in (days, [*days[::-1], days[1]]):
        outcomes = ContextOutcomes(BucketedHistoryStore(spark, _store(spark), f"o_{uuid.uuid4().hex}"))
        for day in order:
            outcomes.add_day(log, day)
        found.append(_rows(outcomes.read()))
    assert found[0] and compare.same_multiset(*found)
    assert "Exchange" not in outcomes.read()._jdf.queryExecution().executedPlan().toString()
