"""Staging: one day of each event family, filtered at the scan and with the payload
fields the report reads extracted into columns.

A re-delivered event appears once per delivery in the raw log. Every stage keeps one
copy per ``evnt_key``, the one that arrived first (earliest ``load_ts``), before any
value is derived, so a later copy that lost fields in transit cannot change a flag
or a pick. The copies are removed with a grouped ``min_by`` on the event key, a
uniformly distributed key, after the scan has pruned the day, the family and every
unused column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import (
    bounded_string, contains_any, event_time, fill_sentinel, json_find, pair_value,
    real_context,
)
from loginlens.operators import first_per_key
from loginlens.plans.days import Days
from loginlens.rules import DEFAULT_EXPERIMENT, ExperimentRules
from loginlens.sources import scan_day

LOGIN_RAW_COLUMNS = (
    "evnt_dt", "evnt_key", "evnt_ts_epoch", "evnt_ts_msecs", "buyer_ip_country", "component",
    "sessn_id", "visitor_id", "cust_id", "context_id", "is_cookied_user", "state_name",
    "transition_name", "int_error_code", "int_error_desc", "payload",
)


def earliest_copies(df: DataFrame, columns: tuple[str, ...] | list[str],
                    key: str | tuple[str, ...] = "evnt_key", arrival: str = "load_ts") -> DataFrame:
    """One row per event: the copy with the earliest arrival, restricted to ``columns``."""
    # Rows equal in key and arrival are copies, so the arrival alone decides.
    keys = [key] if isinstance(key, str) else list(key)
    values = [c for c in columns if c not in keys]
    return first_per_key(df, keys, f"struct(`{arrival}`)", values).select(*columns)


def events_once(log: DataFrame, day: dt.date | Days | None, family: int, columns: tuple[str, ...]) -> DataFrame:
    """One row per event of a family. In a stretch of days, copies are sought within each day,
    as when the days are read one by one."""
    if isinstance(day, Days):
        return earliest_copies(day.apply(scan_day(log, None, family)), columns, ("evnt_dt", "evnt_key"))
    return earliest_copies(scan_day(log, day, family), columns)


LOGIN_EVENT_COLUMNS = (
    "evnt_dt", "evnt_key", "evnt_ts", "buyer_ip_country", "component", "browser_type",
    "device_type", "user_session_guid", "visitor_id", "cust_id", "buyer_id", "context_id",
    "is_cookied_user", "is_cookied", "login_status", "state_name", "transition_name",
    "ul_process_state", "int_error_code", "int_error_desc", "experimentation_experience",
    "experimentation_treatment", "pub_cred_type", "login_error",
)

AUTH_EVENT_COLUMNS = ("evnt_key", "evnt_dt", "evnt_ts", "user_session_guid", "bizeventname",
                      "api_name", "auth_req_status", "context_id")

TOKEN_CALL_COLUMNS = (
    "evnt_key", "evnt_dt", "evnt_ts", "cust_id", "user_guid", "user_session_guid",
    "encrypted_customer_id", "context_id", "api_name", "api_response_code", "int_error_code",
    "int_error_desc", "ext_error_code", "ext_error_desc", "component", "correlation_id",
)

PAYLOAD_KEYS = DEFAULT_EXPERIMENT.payload_keys


def login_event_rows(log: DataFrame, day: dt.date | Days | None,
                     rules: ExperimentRules = DEFAULT_EXPERIMENT, whole_id_lists: bool = False,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """Login-screen events of ``day`` (every day when ``day`` is None) with a real
    context, one row per event. ``whole_id_lists`` adds the experiment ids uncut, as the
    arrays ``experience_ids`` and ``treatment_ids``; ``extra`` adds columns of the log."""
    src = events_once(log, day, rules.login_family, (*LOGIN_RAW_COLUMNS, *extra)).where(
        (F.col("component") == F.lit(rules.login_component)) & real_context("context_id"))
    p = F.col("payload")
    return src.select(
        "evnt_dt", "evnt_key",
        event_time().alias("evnt_ts"),
        "buyer_ip_country", "component",
        fill_sentinel(pair_value(p, "browser_type")).alias("browser_type"),
        fill_sentinel(pair_value(p, "device_type")).alias("device_type"),
        F.col("sessn_id").alias("user_session_guid"),
        "visitor_id",
        F.when(~F.col("cust_id").startswith("EAP"), F.col("cust_id")).alias("cust_id"),
        fill_sentinel(pair_value(p, "buyer_id")).alias("buyer_id"),
        "context_id", "is_cookied_user",
        pair_value(p, "is_cookied").alias("is_cookied"),
        pair_value(p, "login_status").alias("login_status"),
        "state_name", "transition_name",
        pair_value(p, "ul_process_state").alias("ul_process_state"),
        "int_error_code", "int_error_desc",
        pair_value(p, "experimentation_experience").alias("experimentation_experience"),
        pair_value(p, "experimentation_treatment").alias("experimentation_treatment"),
        pair_value(p, "pub_cred_type").alias("pub_cred_type"),
        pair_value(p, "login_error").alias("login_error"),
        *[F.split(pair_value(p, f"experimentation_{kind}", max_len=None), ",").alias(f"{kind}_ids")
          for kind in ("experience", "treatment") if whole_id_lists],
        *extra,
    )


def login_events(log: DataFrame, day: dt.date | None,
                 rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Login events of ``day``, one row per event."""
    return login_event_rows(log, day, rules)


def payload_extract(log: DataFrame, day: dt.date | None,
                    keys: tuple[str, ...] = PAYLOAD_KEYS) -> DataFrame:
    """Every event of ``day``, any family, with one column per payload key and no
    default values."""
    src = earliest_copies(scan_day(log, day), ("evnt_key", "biz_evnt_key", "payload"))
    return (src.select("evnt_key", "biz_evnt_key",
                       *[pair_value("payload", k).alias(k) for k in keys]))


def auth_event_rows(log: DataFrame, day: dt.date | Days | None,
                    rules: ExperimentRules = DEFAULT_EXPERIMENT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Token-service login/token events with a context; the session id is read from
    the JSON tracking header inside the payload. ``extra`` adds columns of the log."""
    src = events_once(log, day, rules.auth_family,
                      ("evnt_key", "evnt_dt", "evnt_ts_epoch", "evnt_ts_msecs", "payload", "component",
                           "api_name", "auth_req_status", "context_id", *extra))
    src = src.where((F.col("component") == F.lit(rules.auth_component)) & real_context("context_id")
                    & contains_any("api_name", rules.auth_api_fragments))
    return src.select(
        "evnt_key", "evnt_dt", event_time().alias("evnt_ts"),
        json_find(pair_value("payload", "tracking_hdr", max_len=None), "user_session_guid")
        .alias("user_session_guid"),
        fill_sentinel(pair_value("payload", "bizeventname")).alias("bizeventname"),
        "api_name", "auth_req_status", "context_id", *extra,
    )


def auth_events(log: DataFrame, day: dt.date | None,
                rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    return auth_event_rows(log, day, rules)


def auth_events_raw(raw_log: DataFrame, day: dt.date | None,
                    rules: ExperimentRules = DEFAULT_EXPERIMENT,
                    stream_key: int = 4, event_key: int = 37) -> DataFrame:
    """The same auth events from the older feed, where every field sits in the
    payload and the filters are substring tests on the whole payload."""
    src = scan_day(raw_log, day).where(
        (F.col("eap_stream_key") == stream_key) & (F.col("eap_evnt_key") == event_key)
        & F.col("payload").contains(f"component={rules.auth_component}")
        & F.col("payload").contains("auth_req_status")
        & contains_any("payload", rules.auth_api_fragments))
    fields = ("user_session_guid", "bizeventname", "api_name", "auth_req_status", "context_id")
    return src.select(
        "evnt_key", "evnt_dt", event_time().alias("evnt_ts"),
        *[fill_sentinel(pair_value("payload", k)).alias(k) for k in fields])


def token_call_rows(log: DataFrame, day: dt.date | Days | None,
                    rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Successful token calls that carry an encrypted customer id."""
    src = events_once(log, day, rules.token_family,
                      ("evnt_key", "evnt_dt", "evnt_ts_epoch", "evnt_ts_msecs", "cust_id", "payload",
                           "encr_cust_id", "context_id", "api_name", "api_response_code", "int_error_code",
                           "int_error_desc", "ext_error_code", "ext_error_desc", "component",
                           "correlation_id"))
    src = src.where((F.col("api_name") == F.lit(rules.token_api_name))
                    & F.col("api_response_code").isin(*rules.token_ok_codes)
                    & (F.col("encr_cust_id") != F.lit("#")))
    return src.select(
        "evnt_key", "evnt_dt", event_time().alias("evnt_ts"), "cust_id",
        fill_sentinel(pair_value("payload", "user_guid_hdr")).alias("user_guid"),
        fill_sentinel(pair_value("payload", "user_session_guid_hdr")).alias("user_session_guid"),
        F.col("encr_cust_id").alias("encrypted_customer_id"),
        *[fill_sentinel(c).alias(c) for c in ("context_id", "api_name", "api_response_code",
                                               "int_error_code", "int_error_desc",
                                               "ext_error_code", "ext_error_desc")],
        "component", "correlation_id",
    )


def token_calls(log: DataFrame, day: dt.date | None,
                rules: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    return token_call_rows(log, day, rules)


__all__ = [
    "AUTH_EVENT_COLUMNS", "LOGIN_EVENT_COLUMNS", "earliest_copies", "TOKEN_CALL_COLUMNS", "auth_event_rows",
    "auth_events", "auth_events_raw", "bounded_string", "login_event_rows", "login_events",
    "payload_extract", "token_call_rows", "token_calls",
]
