"""Outcomes attached to each exposed context: the last auth event, the customer on
the latest token call, and the last checkout page.

``last_auth`` and ``context_customer`` are histories with one partition per day.
Run day by day in ascending order, ``last_auth`` records a context only on the first
day it has auth events, and ``context_customer`` keeps one row per day and context.
Both have a set-wise form here that produces, in one pass, exactly what those daily
runs leave behind; it seeds a new history and serves queries that have no store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import order_key, real_context
from loginlens.operators import exclude_seen, first_per_key, last_per_key
from loginlens.plans.staging import AUTH_EVENT_COLUMNS, earliest_copies, token_call_rows
from loginlens.rules import DEFAULT_EXPERIMENT, ExperimentRules
from loginlens.sources import scan_day

CONTEXT_CUSTOMER_COLUMNS = ("evnt_dt", "context_id", "cust_id", "evnt_ts")
LAST_FEED_COLUMNS = ("context_id", "feed_name")


def latest_auth_per_context(auth_rows: DataFrame) -> DataFrame:
    """Each context's latest auth event (ties to the higher key, NULL time first)."""
    values = [c for c in AUTH_EVENT_COLUMNS if c != "context_id"]
    return last_per_key(auth_rows, ["context_id"], order_key(), values).select(*AUTH_EVENT_COLUMNS)


def first_last_auth(auth_rows: DataFrame, seen_contexts: DataFrame) -> DataFrame:
    """What ascending daily runs record over some days: each context not recorded before, on its
    first day with auth events, with the latest one of that day."""
    values = [c for c in AUTH_EVENT_COLUMNS if c not in ("evnt_dt", "context_id")]
    latest = last_per_key(auth_rows, ["evnt_dt", "context_id"], order_key(), values)
    first = first_per_key(latest, ["context_id"], F.col("evnt_dt"), ["evnt_dt", *values])
    return exclude_seen(first.select(*AUTH_EVENT_COLUMNS), seen_contexts, "context_id")


def last_auth_of_day(auth_rows_of_day: DataFrame, seen_contexts: DataFrame) -> DataFrame:
    """Latest auth event of the day for contexts not recorded before. The day's events are
    reduced to one row per context first, so a flooding context costs one row in the join."""
    return exclude_seen(latest_auth_per_context(auth_rows_of_day), seen_contexts, "context_id")


def customer_per_day(token_rows: DataFrame, exposed_keys: DataFrame) -> DataFrame:
    """Customer on the latest token call per exposed (day, context), even when that
    call's customer id is NULL."""
    calls = token_rows.where(F.col("context_id") != F.lit("#"))
    latest = last_per_key(calls, ["evnt_dt", "context_id"], order_key(), ["cust_id", "evnt_ts"])
    return latest.join(exposed_keys.select("evnt_dt", "context_id"), ["evnt_dt", "context_id"], "left_semi") \
        .select(*CONTEXT_CUSTOMER_COLUMNS)


def page_event_rows(log: DataFrame, blocked: DataFrame, days: "Days | dt.date | None",
                    rules: ExperimentRules = DEFAULT_EXPERIMENT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Checkout-page events with a real context, without experiment checks, NULL screens and
    blocklisted contexts. Any component counts. ``extra`` adds columns of the log."""
    from loginlens.plans.days import Days
    days = days if isinstance(days, Days) else Days(day=days)
    rows = earliest_copies(days.apply(scan_day(log, days.day, rules.feed_family)),
                           ("evnt_dt", "context_id", "evnt_key", "feed_name", "state_name",
                            "evnt_ts_epoch", "evnt_ts_msecs", *extra),
                           "evnt_key" if days.since is None else ("evnt_dt", "evnt_key"))
    rows = rows.where(
        F.col("state_name").isNotNull() & (F.col("state_name") != F.lit(rules.skipped_feed_state))
        & real_context("context_id"))
    rows = rows.join(blocked.select("context_id"), ["context_id"], "left_anti")
    return rows.select("evnt_dt", "context_id", "evnt_key", "feed_name",
                       (F.col("evnt_ts_epoch") + F.col("evnt_ts_msecs")).alias("evnt_ts"), *extra)


def last_feed_rows(log: DataFrame, blocked: DataFrame, days: "Days | dt.date",
                   rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Last checkout page per (day, context)."""
    return last_per_key(page_event_rows(log, blocked, days, rules), ["evnt_dt", "context_id"], order_key(), ["feed_name"])


def last_feed(log: DataFrame, blocked: DataFrame, day: dt.date,
              rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    return last_feed_rows(log, blocked, day, rules).select(*LAST_FEED_COLUMNS)


def context_customer(log: DataFrame, exposed_keys: DataFrame, day: "dt.date | Days",
                     rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Day ``day`` of the customer history for the exposed contexts of that day, or a stretch."""
    return customer_per_day(token_call_rows(log, day, rules), exposed_keys)
