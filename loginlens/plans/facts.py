"""The wide daily record of each exposed context, and the segment counts built
from it.

The day's login events are aggregated once per context into exposure, funnel flags,
attributes and credential picks together. Every later join (checkout report, auth
outcome, last page, customer) is keyed by the context, so the aggregate's hash
partitioning on ``context_id`` is reused and those joins add no shuffle of it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.plans.days import Days
from loginlens.plans.experiment import (
    ExperimentIds, checkout_rows, exposure_pick, label_exposure,
)
from loginlens.plans.funnel import (
    CONTEXT_FUNNEL_COLUMNS, attribute_aggregates, credential_aggregates, flag_aggregates,
    missing_tracking, repaired_flags,
)
from loginlens.plans.staging import login_event_rows
from loginlens.rules import (
    CREDENTIAL_COLUMNS, DEFAULT_EXPERIMENT, DEFAULT_FUNNEL, FACT_FLAGS, ExperimentRules,
    FunnelRules,
)

FACT_COLUMNS = (
    "evnt_dt", "context_id", "user_session_guid", "test_group", "is_cookied", "buyer_ip_country",
    "browser_type", "device_type", "official_conversion_y_n", "starts", "prepare_rvw_y_n", "dones",
    "login_status", *FACT_FLAGS, "auth_success", "phone_login", "signup", "login_flag",
    *CREDENTIAL_COLUMNS, "login_error", "exper_name", "subsequent_y_n", "country",
)

SEGMENT_KEYS = (
    "evnt_dt", "test_group", "is_cookied", "login_status", "ip_us", "browser_type", "device_type",
    "official_conversion_y_n", "starts", "prepare_rvw_y_n", "dones", "page_shown", *FACT_FLAGS,
    "missing_tracking", "auth_success", "phone_login", "signup", "login_flag", *CREDENTIAL_COLUMNS,
    "login_error", "exper_name", "subsequent_y_n", "country",
)
SEGMENT_COLUMNS = (*SEGMENT_KEYS[:38], "count_tokens", *SEGMENT_KEYS[38:])

FUNNEL_VALUE_COLUMNS = tuple(c for c in CONTEXT_FUNNEL_COLUMNS if c not in ("evnt_dt", "context_id"))


@dataclass(frozen=True)
class DayInputs:
    """Per-(day, context) inputs of the fact table, for one day or many."""

    days: Days
    exposed_funnel: DataFrame  # exposure columns plus the context's funnel columns
    last_auth: DataFrame        # auth history rows of the covered days
    last_feed: DataFrame        # (evnt_dt, context_id, feed_name)
    customers: DataFrame        # customer history rows (any day; matched up to the fact's day)


def exposed_funnel(log: DataFrame, ids: ExperimentIds, days: Days | dt.date,
                   funnel: FunnelRules = DEFAULT_FUNNEL,
                   rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """One aggregate over the login events: the first exposure and the whole funnel
    of each (day, context), kept for exposed contexts only."""
    days = Days.one(days) if isinstance(days, dt.date) else days
    rows = days.apply(login_event_rows(log, days.read_at_once, rules))
    agg = rows.groupBy("evnt_dt", "context_id").agg(
        exposure_pick(ids).alias("_exposure"), *attribute_aggregates(funnel),
        *flag_aggregates(funnel), *credential_aggregates(funnel))
    return label_exposure(agg, ids, extra=FUNNEL_VALUE_COLUMNS)


def build_context_fact(inputs: DayInputs, checkout: DataFrame,
                       rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Exposure with same-day checkout rows, left joined to the day's auth outcome,
    the day's last page and every customer row up to the day (on the context alone,
    so a context with customer rows on two days gets two rows)."""
    expo = inputs.exposed_funnel
    chk = inputs.days.apply(checkout_rows(checkout, rules), "evnt_dt")
    auth = inputs.days.apply(inputs.last_auth).select(
        "evnt_dt", "context_id", F.col("auth_req_status").alias("_auth_status"),
        F.col("bizeventname").alias("_bizeventname"))
    feed = inputs.last_feed.select("evnt_dt", "context_id", F.col("feed_name").alias("_feed_name"))
    cust = inputs.customers
    if inputs.days.last is not None:
        cust = cust.where(F.col("evnt_dt") <= F.lit(inputs.days.last))
    cust = cust.select("context_id", F.col("evnt_dt").alias("_cust_dt"), F.col("cust_id").alias("_cust_id"))
    keys = ["evnt_dt", "context_id"]
    j = (expo.join(chk, keys, "left")
             .join(auth, keys, "left")
             .join(feed, keys, "left"))
    j = j.join(cust, (j["context_id"] == cust["context_id"]) & (cust["_cust_dt"] <= j["evnt_dt"]), "left") \
         .drop(cust["context_id"])

    def flag(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)

    def one_if(cond):
        return F.when(F.coalesce(cond, F.lit(False)), F.lit(1)).otherwise(F.lit(0)).cast("int")

    return j.select(
        "evnt_dt", "context_id", "user_session_guid", "test_group", "is_cookied", "buyer_ip_country",
        "browser_type", "device_type",
        F.coalesce(F.col("official_conversion_y_n"), F.lit("N")).alias("official_conversion_y_n"),
        "starts", "prepare_rvw_y_n", "dones", "login_status", *[flag(c) for c in FACT_FLAGS],
        one_if(F.col("_auth_status") == F.lit("0")).alias("auth_success"),
        one_if(F.col("_bizeventname") == F.lit(rules.phone_login_event)).alias("phone_login"),
        one_if(F.col("_feed_name") == F.lit(rules.signup_feed)).alias("signup"),
        F.when(F.col("_cust_id").isNotNull(), F.lit("Loginable")).otherwise(F.lit("Non-Loginable"))
         .alias("login_flag"),
        *CREDENTIAL_COLUMNS, "login_error", "exper_name",
        F.when(F.col("exper_name") == F.lit(rules.uncookied_experience), F.lit("N"))
         .otherwise(F.col("subsequent_y_n")).alias("subsequent_y_n"),
        "country",
    )


def segment_rows(fact: DataFrame) -> DataFrame:
    """Fact rows reduced to segment keys: United States flag, repaired flags, page
    shown and missing tracking, plus the context id to count."""
    rep = repaired_flags()
    cols = []
    for k in SEGMENT_KEYS:
        if k == "ip_us":
            cols.append(F.when(F.col("buyer_ip_country") == F.lit("United States"), F.lit(1))
                         .otherwise(F.lit(0)).cast("int").alias("ip_us"))
        elif k == "missing_tracking":
            cols.append(missing_tracking().alias(k))
        elif k in rep:
            cols.append(rep[k].alias(k))
        else:
            cols.append(F.col(k))
    return fact.select(*cols, "context_id")


def daily_segments_from_fact(fact: DataFrame) -> DataFrame:
    """Distinct contexts per combination of the 41 segment keys (NULL equals NULL)."""
    seg = segment_rows(fact).groupBy(*SEGMENT_KEYS).agg(
        F.count_distinct("context_id").cast("long").alias("count_tokens"))
    return seg.select(*SEGMENT_COLUMNS)


def approx_segments_from_fact(fact: DataFrame, log_size: int = 13) -> DataFrame:
    """The same groups with a HyperLogLog count: one shuffle instead of two. A sketch holds
    just the hashes of a small group, and at most 2**``log_size`` registers (about 1.2% error)."""
    seg = segment_rows(fact).groupBy(*SEGMENT_KEYS).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("context_id", log_size)).cast("long").alias("count_tokens"))
    return seg.select(*SEGMENT_COLUMNS)


def daily_starts_from_segments(segments: DataFrame) -> DataFrame:
    """Total starts per day as the report adds them (once per segment) and weighted by
    the contexts of each segment."""
    return (segments.groupBy("evnt_dt")
                    .agg(F.sum("starts").cast("long").alias("starts"),
                         F.sum(F.col("starts").cast("long") * F.col("count_tokens")).cast("long")
                          .alias("weighted_starts")))
