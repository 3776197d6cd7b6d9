"""Runnable jobs: each takes a Spark session and the folder holding the input tables
(``event_log``, ``checkout_report``, ``auth_log_raw``, ``experiment_catalog``,
``blocked_contexts`` as ``<name>.parquet``) and returns a DataFrame.

Daily jobs take the report date R (a date, ISO text or the integer form
``(year - 1900) * 10000 + month * 100 + day``); the processed day is D = R - 1.
By default R is the newest report date in the checkout report. Jobs that write
history keep it under ``store_root``, by default a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.functions import order_key
from loginlens.plans import experiment as ex
from loginlens.plans import facts as fa
from loginlens.plans import funnel as fu
from loginlens.plans import history as hi
from loginlens.plans import identity as idn
from loginlens.plans import journeys as jo
from loginlens.plans import late as la
from loginlens.plans import monitoring as mo
from loginlens.plans import outcome_table as oo
from loginlens.plans import outcomes as oc
from loginlens.plans import readout as ro
from loginlens.plans import recovery as rc
from loginlens.plans import refresh as rf
from loginlens.plans import reports as rp
from loginlens.plans import staging as st
from loginlens.plans.days import Days
from loginlens.sources import Tables, scan_day
from loginlens.sources.store import BucketedHistoryStore, HistoryStore, default_store_root

DateLike = dt.date | str | int | None


class GateClosed(ValueError):
    """The checkout report does not hold the requested report date."""


def _day(tables: Tables, report_date: DateLike) -> dt.date:
    _, d = rf.resolve_day(tables, report_date)
    if d is None:
        raise GateClosed(f"no checkout rows for report date {report_date}")
    return d


def _ctx(spark: SparkSession, tables_dir: str, report_date: DateLike = None) -> tuple[Tables, dt.date]:
    t = Tables(spark, tables_dir)
    return t, _day(t, report_date)


def _history(spark: SparkSession, tables_dir: str, report_date: DateLike, store_root: str | None,
             needs: tuple[str, ...] = rf.HISTORY_TABLES[:2]) -> tuple[rf.DailyRefresh, dt.date]:
    """The daily job on the store at ``store_root``, or on a new one that first gets the earlier
    history (of the tables in ``needs``) of the contexts that day D can meet."""
    t, d = _ctx(spark, tables_dir, report_date)
    refresh = rf.DailyRefresh(t, HistoryStore(spark, store_root or default_store_root(spark)))
    if store_root is None:
        _seed_for_day(refresh, d, needs)
    return refresh, d


def _seed_for_day(refresh: rf.DailyRefresh, day: dt.date, needs: tuple[str, ...] = rf.HISTORY_TABLES[:2]) -> None:
    """Give a new store the earlier history that ``day`` can meet: that of its contexts."""
    contexts = scan_day(refresh.tables.event_log, day).select("context_id").distinct()
    refresh.seed(day - dt.timedelta(days=1), names=needs, contexts=contexts)


def _facts(spark, tables_dir, report_date: DateLike, store_root: str | None) -> DataFrame:
    """Fact rows of day D: those stored under ``store_root``, else newly built ones."""
    if store_root is None:
        return context_fact(spark, tables_dir, report_date)
    refresh, d = _history(spark, tables_dir, report_date, store_root)
    return refresh.read_day("context_fact", d)


def _fact_history(spark, tables_dir, report_date: DateLike, store_root: str | None) -> tuple[DataFrame, dt.date]:
    """Fact rows of every day up to D, stored or newly built."""
    t, d = _ctx(spark, tables_dir, report_date)
    if store_root is None:
        return hi.fact_history(t, d), d
    return rf.DailyRefresh(t, HistoryStore(spark, store_root)).read("context_fact").where(F.col("evnt_dt") <= d), d


def _stored_history(spark, tables_dir, report_date: DateLike, store_root: str | None, name: str) -> DataFrame:
    """Rows up to D of a history table under ``store_root``, or of a new store that first gets every day's history."""
    t, d = _ctx(spark, tables_dir, report_date)
    refresh = rf.DailyRefresh(t, HistoryStore(spark, store_root or default_store_root(spark)))
    if store_root is None:
        refresh.seed(d, facts=True)
    return refresh.read(name).where(F.col("evnt_dt") <= d)


# --- readiness gate ------------------------------------------------------------
def report_date(spark: SparkSession, tables_dir: str, report_date: DateLike = None) -> DataFrame:
    """Readiness gate: the requested report date if the checkout report holds it (else NULL) and the day it processes."""
    t = Tables(spark, tables_dir)
    r = rf.latest_report_date(t.checkout_report) if report_date is None else report_date
    return rf.report_date(t.checkout_report, r if r is not None else dt.date(1900, 1, 1))


# --- staging --------------------------------------------------------------------
def login_events(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Login-screen events of day D with a real context, payload fields extracted and placeholder customer ids masked."""
    t, d = _ctx(spark, tables_dir, report_date)
    return st.login_events(t.event_log, d).select(*st.LOGIN_EVENT_COLUMNS)


def payload_extract(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Every event of day D with the fourteen payload keys the report reads as columns."""
    t, d = _ctx(spark, tables_dir, report_date)
    return st.payload_extract(t.event_log, d)


def auth_events(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Token-service login and token events of day D, with the session id read from the JSON tracking header."""
    t, d = _ctx(spark, tables_dir, report_date)
    return st.auth_events(t.event_log, d)


def auth_events_raw(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """The same auth events of day D from the older feed whose fields all live in the payload."""
    t, d = _ctx(spark, tables_dir, report_date)
    return st.auth_events_raw(t.auth_log_raw, d)


def token_calls(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Successful token calls of day D that carry an encrypted customer id."""
    t, d = _ctx(spark, tables_dir, report_date)
    return st.token_calls(t.event_log, d).select(*st.TOKEN_CALL_COLUMNS)


# --- experiment assignment --------------------------------------------------------
def exposure(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Each context's first exposure event of day D labelled with arm, experience and market (refused if a context repeats)."""
    t, d = _ctx(spark, tables_dir, report_date)
    return ex.exposure(t.event_log, t.experiment_catalog, d, check_unique=True)


def exposure_checkout(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Exposure rows of day D with their same-day checkout rows and the official-conversion flag."""
    t, d = _ctx(spark, tables_dir, report_date)
    return ex.exposure_checkout(t.event_log, t.experiment_catalog, t.checkout_report, d)


# --- funnel -----------------------------------------------------------------------
def funnel_flags(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """One row per context of day D: greatest attribute values and fifteen did-it-ever-happen step flags."""
    t, d = _ctx(spark, tables_dir, report_date)
    return fu.funnel_flags(t.event_log, d)


def context_funnel(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Funnel flags plus the seven credential picks of each context of day D ('#' where none qualified)."""
    t, d = _ctx(spark, tables_dir, report_date)
    return fu.context_funnel(t.event_log, d)


def _pick(name: str, column: str, what: str):
    def job(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
        t, d = _ctx(spark, tables_dir, report_date)
        return fu.credential_pick(t.event_log, d, column)
    job.__name__ = job.__qualname__ = name
    job.__doc__ = f"{what} on day D, one row per context that has such an event (the ``{column}`` pick)."
    return job


cred_combined_submit = _pick("cred_combined_submit", "hybrid_email_submit_pub_cred",
                             "First credential type submitted on the combined login page")
cred_combined_pwd_render = _pick("cred_combined_pwd_render", "hybrid_pwd_render_pub_cred",
                                 "First credential type when the combined flow's password page was shown")
cred_combined_pwd_submit = _pick("cred_combined_pwd_submit", "hybrid_pwd_submit_pub_cred",
                                 "First credential type when the combined flow's password page was submitted")
cred_regular_submit = _pick("cred_regular_submit", "regular_email_submit_pub_cred",
                            "First credential type submitted on the regular email or phone page")
cred_regular_pwd_render = _pick("cred_regular_pwd_render", "regular_pwd_render_pub_cred",
                                "First credential type when the regular password page was shown")
cred_regular_pwd_submit = _pick("cred_regular_pwd_submit", "regular_pwd_submit_pub_cred",
                                "First credential type when the regular password page was submitted")
cred_last = _pick("cred_last", "last_pub_cred", "Last credential type used at any login step")


# --- outcomes ---------------------------------------------------------------------
def last_auth(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Store day D of the auth history and return it: each context's latest auth event, for contexts not recorded on an earlier day."""
    refresh, d = _history(spark, tables_dir, report_date, store_root, ("last_auth",))
    return refresh.store_last_auth(d).select(*st.AUTH_EVENT_COLUMNS)


def context_customer(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Store day D of the customer history and return it: the customer on each exposed context's latest token call."""
    t, d = _ctx(spark, tables_dir, report_date)
    refresh = rf.DailyRefresh(t, HistoryStore(spark, store_root or default_store_root(spark)))
    return refresh.store_customers(d, hi.exposed_keys(t.event_log, t.experiment_ids(), Days.one(d)))


def last_feed(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """The last checkout page of each context on day D, skipping experiment checks and blocklisted contexts."""
    t, d = _ctx(spark, tables_dir, report_date)
    return oc.last_feed(t.event_log, t.blocked_contexts, d)


# --- facts and segments -------------------------------------------------------------
def context_fact(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Store day D of the fact history and return it: the wide record of each exposed context (repeated checkout or customer rows fan out)."""
    refresh, d = _history(spark, tables_dir, report_date, store_root)
    return refresh.store_facts(d)


def repair_funnel(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Repaired funnel flags of each fact row of day D (earlier steps inferred from later ones by cookie state)."""
    return fu.repair_funnel(_facts(spark, tables_dir, report_date, store_root))


def tracking_gaps(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Fact rows of day D where a password was submitted with no earlier step of that flow logged."""
    return fu.tracking_gaps(_facts(spark, tables_dir, report_date, store_root))


def daily_segments(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """The report's main output, stored and returned: distinct exposed contexts of day D per segment."""
    refresh, d = _history(spark, tables_dir, report_date, store_root)
    return refresh.store_segments(d)


def approx_segment_counts(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """The daily segments of day D with HyperLogLog context counts."""
    return fa.approx_segments_from_fact(_facts(spark, tables_dir, report_date, store_root))


def daily_starts(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Checkout starts per day over the whole segment history, as summed per segment and weighted by contexts."""
    t, d = _ctx(spark, tables_dir, report_date)
    if store_root is None:
        return fa.daily_starts_from_segments(hi.segments_history(t, d))
    segments = rf.DailyRefresh(t, HistoryStore(spark, store_root)).read("daily_segments")
    return fa.daily_starts_from_segments(segments.where(F.col("evnt_dt") <= d))


# --- history jobs that write ---------------------------------------------------------
def seed_history(spark, tables_dir, store_root: str, report_date: DateLike = None) -> None:
    """Give a new store the auth and customer histories of all days before D, in one pass. Refused if it has any."""
    t, d = _ctx(spark, tables_dir, report_date)
    rf.DailyRefresh(t, HistoryStore(spark, store_root)).seed(d - dt.timedelta(days=1))


def daily_refresh(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None,
                  event_table: str | None = None) -> DataFrame:
    """Run the daily job for one report date and return day D of the segment history.

    Only day D of the store at ``store_root`` is replaced. Without a store, a new one is made
    and seeded. ``event_table`` names an ingested event table to read instead of the raw log."""
    t = Tables(spark, tables_dir, event_table=event_table)
    r = rf.latest_report_date(t.checkout_report) if report_date is None else report_date
    refresh = rf.DailyRefresh(t, HistoryStore(spark, store_root or default_store_root(spark)))
    d = rf.open_gate(t.checkout_report, r)
    if store_root is None and d is not None:
        _seed_for_day(refresh, d)
    return refresh.run(r).segments


def backfill_history(spark, tables_dir, first_report_date: DateLike = None,
                     last_report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Daily job for every report date in a range, ascending, resumable. By default
    the range covers the whole event log."""
    t = Tables(spark, tables_dir)
    if first_report_date is None:
        first_report_date = t.event_log.agg(F.min("evnt_dt")).collect()[0][0] + dt.timedelta(days=1)
    if last_report_date is None:
        last_report_date = rf.latest_report_date(t.checkout_report)
    store = HistoryStore(spark, store_root or default_store_root(spark))
    return rf.backfill_history(rf.DailyRefresh(t, store), first_report_date, last_report_date)


def refresh_late_events(spark, tables_dir, store_root: str, since: dt.datetime, last_day: dt.date) -> DataFrame:
    """Rebuild the stored days up to ``last_day`` that events delivered from ``since`` on change; returns how each measure moved."""
    return la.refresh_late_events(rf.DailyRefresh(Tables(spark, tables_dir), HistoryStore(spark, store_root)), since, last_day)


def add_column_backfill(spark, tables_dir, report_date: DateLike = None,
                        store_root: str | None = None) -> DataFrame:
    """Add a ``measured`` column to the fact history: 'Y' for rows that count toward the official conversion
    measure, NULL for the others. The widened history is written as a new table and read back."""
    facts, _ = _fact_history(spark, tables_dir, report_date, store_root)
    widened = rf.add_column_backfill(facts, "measured", "Y", F.col("official_conversion_y_n") == "Y")
    path = f"{store_root or default_store_root(spark)}/context_fact_measured"
    widened.repartition("evnt_dt", F.pmod(F.xxhash64("context_id"), F.lit(8))) \
           .write.mode("overwrite").partitionBy("evnt_dt").parquet(path)
    return spark.read.parquet(path).select(*widened.columns)


# --- experiment reports ---------------------------------------------------------------
def _expo(t: Tables, d: dt.date) -> DataFrame:
    return ex.exposure_from_rows(st.login_event_rows(t.event_log, d), t.experiment_ids()) \
        .select(*ex.EXPOSURE_COLUMNS)


def arm_market_exposure(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Exposed contexts of day D per arm, experience and market."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.arm_market_exposure(_expo(t, d))


def exposure_by_hour(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Exposed contexts of day D per arm and UTC hour of their first exposure."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.exposure_by_hour(st.login_event_rows(t.event_log, d), t.experiment_ids())


def auth_latency(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per exposed context of day D: first password submit, first auth event after it, and the gap."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.auth_latency(st.login_event_rows(t.event_log, d), st.auth_event_rows(t.event_log, d), _expo(t, d))


def conversion_by_arm(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Exposed, eligible and completed contexts of day D and the completion rate, per arm, experience and market."""
    return rp.conversion_by_arm(_facts(spark, tables_dir, report_date, store_root))


def funnel_step_counts(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Contexts of day D reaching each repaired funnel step, per arm and experience."""
    return rp.funnel_step_counts(_facts(spark, tables_dir, report_date, store_root))


def credential_mix_by_arm(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Share of credential types at each login step of day D, per arm."""
    return rp.credential_mix_by_arm(_facts(spark, tables_dir, report_date, store_root))


def outcome_rates_by_arm(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Auth success, phone login, signup and loginable shares of exposed contexts of day D, per arm and experience."""
    return rp.outcome_rates_by_arm(_facts(spark, tables_dir, report_date, store_root))


def daily_arm_trend(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Exposed, eligible and completed contexts per day and arm over the whole history."""
    facts, d = _fact_history(spark, tables_dir, report_date, store_root)
    return rp.daily_arm_trend(facts)


def arm_lift_test(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Two-proportion z-test of Test against Control completion on day D, per experience and market."""
    return rp.arm_lift_test(rp.conversion_by_arm(_facts(spark, tables_dir, report_date, store_root)))


def sample_ratio_check(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Chi-square check that exposures of day D split evenly between Test and Control, per experience and market."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.sample_ratio_check(_expo(t, d))


def arm_balance_by_platform(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Chi-square check of the Test/Control split of day D within each browser, device and cookie state."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.arm_balance_by_platform(fa.exposed_funnel(t.event_log, t.experiment_ids(), d, rules=t.rules))


def arm_contamination(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Contexts whose login events of day D carry ids of both arms, with their assigned arm."""
    t, d = _ctx(spark, tables_dir, report_date)
    ids = t.experiment_ids()
    return rp.arm_contamination(st.login_event_rows(t.event_log, d), _expo(t, d), ids)


def first_exposure_all_days(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Each context's first exposure over the whole log and the number of days it was exposed."""
    t = Tables(spark, tables_dir)
    ids = t.experiment_ids()
    return rp.first_exposure_all_days(st.login_event_rows(t.event_log, None), ids)


def visitor_arm_switches(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Visitors whose contexts landed in both arms across the whole log."""
    t = Tables(spark, tables_dir)
    ids = t.experiment_ids()
    return rp.visitor_arm_switches(st.login_event_rows(t.event_log, None), ids)


def context_outcomes(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None,
                     table_prefix: str | None = None) -> DataFrame:
    """Latest auth outcome and customer of each context over all days, from a table stored by context.

    With ``store_root`` and ``table_prefix`` of an existing table, only day D is added to it."""
    t = Tables(spark, tables_dir)
    root = store_root or default_store_root(spark, "context-outcomes")
    outcomes = oo.ContextOutcomes(BucketedHistoryStore(spark, root, table_prefix or f"outcomes_{root.rsplit('/', 1)[-1]}"))
    if store_root is None:
        days = [r.evnt_dt for r in t.event_log.select("evnt_dt").distinct().collect()]
    else:
        days = [_day(t, report_date)]
    for day in days:
        outcomes.add_day(t.event_log, day)
    return outcomes.read()


def cross_day_auth_contexts(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Contexts with qualifying auth events on more than one day."""
    t = Tables(spark, tables_dir)
    return rp.cross_day_auth_contexts(st.auth_event_rows(t.event_log, None))


def fact_fanout_contexts(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Contexts with several fact rows on day D, with the checkout rows and customer days behind them."""
    refresh, d = _history(spark, tables_dir, report_date, store_root)
    fact = refresh.store_facts(d) if store_root is None else refresh.read_day("context_fact", d)
    return rp.fact_fanout_contexts(fact, refresh.tables.checkout_report, refresh.read("context_customer"), d)


def login_error_top(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """The five login errors of day D affecting most contexts, per arm."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.login_error_top(st.login_event_rows(t.event_log, d), _expo(t, d))


def time_to_login_success(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per exposed context of day D: time from the first login page shown to the first accepted password."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.time_to_login_success(st.login_event_rows(t.event_log, d), _expo(t, d))


def login_duration_quantiles(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of time to login success on day D, per arm."""
    return rp.login_duration_quantiles(time_to_login_success(spark, tables_dir, report_date))


def approx_distinct_visitors(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Approximate distinct exposed visitors and sessions per day and arm over the whole log."""
    t = Tables(spark, tables_dir)
    ids = t.experiment_ids()
    return rp.approx_distinct_visitors(st.login_event_rows(t.event_log, None), ids)


def missing_tracking_by_platform(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Share of fact contexts of day D with missing tracking, per browser, device and cookie state."""
    return rp.missing_tracking_by_platform(_facts(spark, tables_dir, report_date, store_root))


def checkout_coverage(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Exposed contexts of day D reconciled with the checkout report: matched, repeated, missing and unexposed."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.checkout_coverage(_expo(t, d), t.checkout_report, d)


def signup_after_failed_login(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per arm on day D: exposed contexts whose password was rejected and that reached the signup page afterwards."""
    t, d = _ctx(spark, tables_dir, report_date)
    return rp.signup_after_failed_login(st.login_event_rows(t.event_log, d), oc.page_event_rows(t.event_log, t.blocked_contexts, d),
                                        _expo(t, d), t.rules.signup_feed)


def arm_label_audit(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Contexts per day by reported arm and by the arm that whole experiment ids give."""
    t = Tables(spark, tables_dir)
    return rp.arm_label_audit(st.login_event_rows(t.event_log, None, whole_id_lists=True), t.experiment_ids())


def experiment_readout(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Final result of the test per experience: the completion lift of the combined page over all stored days and markets."""
    return ro.experiment_readout(_stored_history(spark, tables_dir, report_date, store_root, "context_fact"))


def conversion_change_drivers(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """What moved the completion rate between the last two stored weeks: changed rates or changed shares of traffic."""
    return ro.conversion_change_drivers(_stored_history(spark, tables_dir, report_date, store_root, "daily_segments"))


def visitor_return_by_arm(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Visitors that start another checkout 1 to 7 days after they first saw the test, per arm and experience."""
    t = Tables(spark, tables_dir)
    last_day = t.event_log.agg(F.max("evnt_dt")).first()[0]
    return ro.visitor_return_by_arm(st.login_event_rows(t.event_log, None), t.experiment_ids(), last_day)


# --- log health -----------------------------------------------------------------------
def checkout_key_repeats(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Checkout tokens reported more than once on the same creation day."""
    return mo.checkout_key_repeats(Tables(spark, tables_dir).checkout_report)


def hot_contexts(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Contexts ranked by distinct checkout-page events on day D."""
    t, d = _ctx(spark, tables_dir, report_date)
    return mo.hot_contexts(t.event_log, d)


def heavy_hitter_contexts(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Contexts holding at least about 0.75% of all log rows, estimated in one pass."""
    return mo.heavy_hitter_contexts(Tables(spark, tables_dir).event_log)


def late_arrivals(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per event day and family: events, events that arrived after the day closed, and the largest delay."""
    return mo.late_arrivals(Tables(spark, tables_dir).event_log)


def recover_missing_contexts(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """The checkout that each event without a context belongs to, found through its session."""
    t = Tables(spark, tables_dir)
    return rc.recover_missing_contexts(t.event_log, t.blocked_contexts)


def redelivery_audit(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per event day and family: deliveries, events, re-delivered events and copies that disagree."""
    return mo.redelivery_audit(Tables(spark, tables_dir).event_log)


def daily_event_volume(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per day, family and component: events, distinct contexts and sessions."""
    return mo.daily_event_volume(Tables(spark, tables_dir).event_log)


def payload_key_profile(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Per family and payload key: events carrying it, repeated or empty first values, and the longest value."""
    return mo.payload_key_profile(Tables(spark, tables_dir).event_log)


def timestamp_ties(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Contexts whose login events of day D share an event time."""
    t, d = _ctx(spark, tables_dir, report_date)
    return mo.timestamp_ties(st.login_event_rows(t.event_log, d))


# --- journeys and identity ----------------------------------------------------------------
def login_state_transitions(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Counts of transitions between consecutive (screen, action) pairs within contexts on day D."""
    t, d = _ctx(spark, tables_dir, report_date)
    return jo.login_state_transitions(st.login_event_rows(t.event_log, d))


def success_absorption(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Probability of reaching an accepted password from each login screen of day D (absorbing Markov chain)."""
    t, d = _ctx(spark, tables_dir, report_date)
    return jo.success_absorption(jo.success_moves(st.login_event_rows(t.event_log, d)))


def funnel_paths_top(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """The ten most common ordered login-step paths of day D, per arm."""
    t, d = _ctx(spark, tables_dir, report_date)
    return jo.funnel_paths_top(jo.funnel_paths(st.login_event_rows(t.event_log, d)), _expo(t, d))


def identity_clusters(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Visitors and customers linked by shared login events, as connected components over the whole log."""
    t = Tables(spark, tables_dir)
    return idn.identity_clusters(st.login_event_rows(t.event_log, None))


# --- ingestion -----------------------------------------------------------------------------
def ingest_event_log(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Load the raw event log into a day- and family-partitioned table (one row per
    event, earliest delivery) with unusable rows quarantined; returns the table."""
    from loginlens.sources import ingest as ing
    root = store_root or default_store_root(spark)
    t = Tables(spark, tables_dir)
    return ing.ingest_event_log(spark, t.path("event_log"), f"{root}/event_log", f"{root}/event_log_quarantine")


def ingest_checkout_report(spark, tables_dir, report_date: DateLike = None,
                           store_root: str | None = None) -> DataFrame:
    """Load the checkout report into a table partitioned by creation day; returns it."""
    from loginlens.sources import ingest as ing
    root = store_root or default_store_root(spark)
    t = Tables(spark, tables_dir)
    return ing.ingest_checkout_report(spark, t.path("checkout_report"), f"{root}/checkout_report",
                                      f"{root}/checkout_report_rejects")


# --- models and resampling ---------------------------------------------------------------------
def login_success_model(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Train on the facts of every processed day before D, store the model with its
    training days, and score the contexts of D."""
    from loginlens.plans import models as mdl
    facts, d = _fact_history(spark, tables_dir, report_date, store_root)
    root = store_root or default_store_root(spark)
    return mdl.login_success_model(spark, facts, d, f"{root}/login_success_model")


def conversion_uplift_model(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Per context of day D: completion probability under each arm from models trained on earlier days, and the difference."""
    from loginlens.plans import models as mdl
    facts, d = _fact_history(spark, tables_dir, report_date, store_root)
    return mdl.conversion_uplift_model(facts, d)


def bot_context_detection(spark, tables_dir, report_date: DateLike = None) -> DataFrame:
    """Bot-likeness score of each context over the whole log."""
    from loginlens.plans import models as mdl
    t = Tables(spark, tables_dir)
    return mdl.bot_context_scores(t.event_log, t.checkout_report)


def cuped_lift(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """CUPED-adjusted completion lift on D; the covariate is each visitor's login
    events on earlier days."""
    from loginlens.plans import models as mdl
    t, d = _ctx(spark, tables_dir, report_date)
    ids = t.experiment_ids()
    rows = st.login_event_rows(t.event_log, d)
    picked = rows.groupBy("context_id").agg(F.min_by(F.struct("visitor_id", "experimentation_treatment",
                                                              "experimentation_experience"),
                                                     F.when(ids.is_exposure(), order_key())).alias("_p"))
    expo = picked.where(F.col("_p").isNotNull()).select(
        "context_id", F.col("_p.visitor_id").alias("visitor_id"),
        ids.test_group("_p.experimentation_treatment").alias("test_group"),
        ids.exper_name("_p.experimentation_experience").alias("exper_name"))
    pre = st.login_event_rows(t.event_log, None).where(F.col("evnt_dt") < F.lit(d)) \
        .groupBy("visitor_id").agg(F.count(F.lit(1)).cast("double").alias("x"))
    return mdl.cuped_lift(expo, _facts(spark, tables_dir, report_date, store_root), pre)


def lift_bootstrap_ci(spark, tables_dir, report_date: DateLike = None, store_root: str | None = None) -> DataFrame:
    """Poisson-bootstrap interval of the Test-minus-Control completion rate of day D, per market."""
    from loginlens.plans import models as mdl
    return mdl.lift_bootstrap_ci(_facts(spark, tables_dir, report_date, store_root))
