"""Set-wise history: what ascending daily runs leave in the history tables, computed
in one pass per table for every processed day up to a last day.

* ``last_auth``: each context on its first processed day with auth events, holding
  its latest auth event of that day (a context recorded once is never recorded again).
* ``context_customer``: per processed day, each exposed context's latest token call.
* ``context_fact`` and ``daily_segments``: per processed day, as the daily job builds them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.plans.days import Days, history_days
from loginlens.plans.experiment import ExperimentIds
from loginlens.plans.facts import (
    DayInputs, build_context_fact, daily_segments_from_fact, exposed_funnel,
)
from loginlens.plans.outcomes import customer_per_day, last_feed_rows
from loginlens.plans.staging import AUTH_EVENT_COLUMNS, auth_event_rows, login_event_rows, token_call_rows
from loginlens.rules import DEFAULT_EXPERIMENT, DEFAULT_FUNNEL, ExperimentRules, FunnelRules
from loginlens.sources import Tables


def auth_history(log: DataFrame, days: Days, rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Each context on its first covered day with auth events, with its latest event
    of that day, in one aggregate (no window, no join)."""
    rows = days.apply(auth_event_rows(log, None, rules))
    has_ts = F.col("evnt_ts").isNotNull()
    # Earliest day first; within that day the latest event (time, then key).
    order = F.struct(F.col("evnt_dt"), (~has_ts).alias("no_ts"), (-F.col("evnt_ts")).alias("neg_ts"),
                     (-F.col("evnt_key")).alias("neg_key"))
    values = [c for c in AUTH_EVENT_COLUMNS if c != "context_id"]
    picked = rows.groupBy("context_id").agg(F.min_by(F.struct(*values), order).alias("_p"))
    return picked.select(*[F.col(f"_p.{c}").alias(c) if c != "context_id" else F.col(c)
                           for c in AUTH_EVENT_COLUMNS])


def exposed_keys(log: DataFrame, ids: ExperimentIds, days: Days,
                 rules: ExperimentRules = DEFAULT_EXPERIMENT, exposed: DataFrame | None = None) -> DataFrame:
    """(evnt_dt, context_id) of every context with an exposure event on a covered day. With
    ``exposed``, the ``exposed_funnel`` of these days, the log isn't read again."""
    if exposed is not None:
        return exposed.select("evnt_dt", "context_id")
    rows = days.apply(login_event_rows(log, days.read_at_once, rules))
    return rows.where(ids.is_exposure()).select("evnt_dt", "context_id").distinct()


def customer_history(log: DataFrame, ids: ExperimentIds, days: Days,
                     rules: ExperimentRules = DEFAULT_EXPERIMENT, exposed: DataFrame | None = None) -> DataFrame:
    calls = days.apply(token_call_rows(log, days.read_at_once, rules))
    return customer_per_day(calls, exposed_keys(log, ids, days, rules, exposed))


def fact_for(tables: Tables, days: Days, funnel: FunnelRules = DEFAULT_FUNNEL,
             rules: ExperimentRules | None = None) -> DataFrame:
    """Fact rows of the covered ``days``, with auth and customer histories as ascending
    runs over these days leave them. Auth events of any earlier day count as recorded."""
    t = tables
    rules = rules or t.rules
    ids = t.experiment_ids(rules)
    inputs = DayInputs(days, exposed_funnel(t.event_log, ids, days, funnel, rules),
                       auth_history(t.event_log, Days(through=days.last), rules),
                       last_feed_rows(t.event_log, t.blocked_contexts, days, rules),
                       customer_history(t.event_log, ids, days, rules))
    return build_context_fact(inputs, t.checkout_report, rules)


def fact_history(tables: Tables, through: dt.date, **kw) -> DataFrame:
    """Fact rows of every processed day up to ``through``."""
    return fact_for(tables, history_days(tables.checkout_report, through), **kw)


def segments_history(tables: Tables, through: dt.date, **kw) -> DataFrame:
    """Segments of every day of the log up to ``through``, whether or not its report came."""
    return daily_segments_from_fact(fact_for(tables, Days(through=through), **kw))
