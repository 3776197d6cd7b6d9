"""Late events: the stored history ends as if all days had run again, and only changed days are
written."""

import datetime as dt
import os
import uuid
from collections import defaultdict

import compare
from builders import DAY, EventLogBuilder, checkout_row, write_tables
from loginlens.plans import late
from loginlens.plans.late import MEASURES, refresh_late_events
from loginlens.plans.refresh import HISTORY_TABLES, DailyRefresh
from loginlens.sources import Tables
from loginlens.sources.store import HistoryStore, checkpoint_root
from pyspark.sql import functions as F


def _refresh(spark, tables, root=None):
    return DailyRefresh(tables, HistoryStore(spark, root or f"{checkpoint_root(spark)}/late-tests/{uuid.uuid4().hex}"))


def _stored(refresh):
    return {name: [tuple(r) for r in refresh.read(name).collect()] for name in HISTORY_TABLES}


def _files(root):
    return {os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def _set_by_day(refresh):
    out = defaultdict(set)
    for row in refresh.read("context_fact").collect():
        for m in MEASURES:
            out[row.evnt_dt, m] |= {row.context_id} if row[m] == 1 else set()
    return out


def _bring_up_to_date(spark, tables, since, last_day):
    """Store the history as of ``since``, refresh it, and compare it with a new one."""
    early = _refresh(spark, tables.with_events(tables.event_log.where(F.col("load_ts") < F.lit(since))))
    early.seed(last_day, facts=True)
    before, old = _stored(early), _set_by_day(early)
    refresh = _refresh(spark, tables, early.store.root)
    report = refresh_late_events(refresh, since, last_day).collect()
    whole = _refresh(spark, tables)
    whole.seed(last_day, facts=True)
    after, new = _stored(refresh), _set_by_day(refresh)
    for name, rows in _stored(whole).items():
        assert compare.same_multiset(after[name], rows), compare.diff(after[name], rows)
    days = {r.evnt_dt for r in report}
    assert {(r.evnt_dt, r.measure): (r.contexts_before, r.contexts_after, r.changed) for r in report} == \
        {(d, m): (len(old[d, m]), len(new[d, m]), len(old[d, m] ^ new[d, m])) for d in days for m in MEASURES}
    by_day = [{d: sorted(map(repr, (r for r in v["context_fact"] if r[0] == d))) for d in {r[0] for r in v["context_fact"]}} for v in (before, after)]
    assert days == {d for d in {*by_day[0], *by_day[1]} if by_day[0].get(d) != by_day[1].get(d)}
    files = _files(refresh.store.root)
    assert refresh_late_events(refresh, since, last_day).count() == 0 and _files(refresh.store.root) == files
    return days


def test_refreshed_history_equals_a_new_one(spark, data_root):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    newest = tables.event_log.agg(F.max("evnt_dt")).first()[0]
    since = dt.datetime.combine(newest, dt.time(), dt.timezone.utc)
    assert _bring_up_to_date(spark, tables, since, newest - dt.timedelta(days=1))


def test_changed_days_are_replaced_together(spark, data_root, monkeypatch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    newest = tables.event_log.agg(F.max("evnt_dt")).first()[0]
    since = dt.datetime.combine(newest - dt.timedelta(days=3), dt.time(), dt.timezone.utc)
    early = _refresh(spark, tables.with_events(tables.event_log.where(F.col("load_ts") < F.lit(since))))
    early.seed(newest - dt.timedelta(days=1), facts=True)
    writes = []
    for name in ("replace_day", "replace_days"):
        write = getattr(HistoryStore, name)
        monkeypatch.setattr(HistoryStore, name, lambda *a, write=write: writes.append(a[2]) or write(*a))
    changed = refresh_late_events(_refresh(spark, tables, early.store.root), since, newest - dt.timedelta(days=1))
    assert changed.select("evnt_dt").distinct().count() > 1 and len(writes) == len(set(writes))


def test_late_events_reach_days_without_any(spark, tmp_path):
    """Made-up events: on the first day a context's auth event and another's token call come
    late. Both change the second day, whose own events all came in time; a third day stays."""
    b, days = EventLogBuilder(), [DAY + dt.timedelta(days=n) for n in range(3)]
    week = 7 * 86_400
    for context in ("auth", "customer"):
        for day in days[:2]:
            b.login(context, "begin_pwd", "process_pwd", ms=10, experience="4075", treatment="9712", day=day)
    b.login("other", "begin_pwd", "process_pwd", ms=10, experience="4075", treatment="9712", day=days[2])
    b.event("auth", 140, ms=20, day=days[1], api_name="/v1/oauth2/login", auth_req_status="0")
    b.event("auth", 140, ms=20, day=days[0], api_name="/v1/oauth2/login", auth_req_status="5", load_delay_s=week)
    b.event("customer", 99, ms=20, day=days[0], api_name="TOKEN", api_response_code="200", encr_cust_id="x", cust_id="77", load_delay_s=week)
    write_tables(spark, str(tmp_path), b.rows, [checkout_row("gate", day=d + dt.timedelta(days=1)) for d in days])
    since = dt.datetime.combine(days[2], dt.time(), dt.timezone.utc) + dt.timedelta(days=2)
    assert _bring_up_to_date(spark, Tables(spark, str(tmp_path)), since, days[2]) == set(days[:2])


def test_late_events_are_read_from_the_log_once(spark, tmp_path, monkeypatch):
    """Made-up events: a late copy of an event, and late ones without context, time, key or customer."""
    b, days = EventLogBuilder(), [DAY + dt.timedelta(days=n) for n in range(2)]
    late_by = 7 * 86_400
    for day in days:
        for context in ("a", "b"):
            key = b.login(context, "begin_pwd", "process_pwd", ms=10, experience="4075", treatment="9712", day=day)
    b.login("b", None, None, ms=10, day=days[1], key=key, load_delay_s=late_by)
    b.login(None, "begin_pwd", "process_pwd", ms=30, experience="4075", load_delay_s=late_by)
    b.login("c", "begin_pwd", "process_pwd", ms=30, experience="4076", evnt_ts_epoch=None, load_delay_s=late_by)
    b.event("a", 99, ms=20, api_name="TOKEN", api_response_code="200", encr_cust_id="x", load_delay_s=late_by)
    b.event("a", 140, ms=20, api_name="/v1/oauth2/login", auth_req_status="0", evnt_key=None, load_delay_s=late_by)
    b.event("a", 23, ms=40, state="signup", feed_name="signup", load_delay_s=late_by)
    write_tables(spark, str(tmp_path), b.rows, [checkout_row("gate", day=d + dt.timedelta(days=1)) for d in days])
    read = []
    for name in ("auth_event_rows", "customer_history", "exposed_funnel", "last_feed_rows"):
        monkeypatch.setattr(late, name, lambda log, *a, f=getattr(late, name), **k: read.extend(log.inputFiles()) or f(log, *a, **k))
    since = dt.datetime.combine(days[1], dt.time(), dt.timezone.utc) + dt.timedelta(days=2)
    assert _bring_up_to_date(spark, Tables(spark, str(tmp_path)), since, days[1])
    assert read and not any("/event_log.parquet/" in path for path in read)
