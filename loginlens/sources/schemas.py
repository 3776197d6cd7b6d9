"""Declared schemas of the input tables. Reading with a declared schema avoids
schema inference over many files and fails loudly when a column's type drifts."""

from pyspark.sql.types import (
    BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


S, I, L, D = StringType(), IntegerType(), LongType(), DateType()

EVENT_LOG = _s(
    ("evnt_key", L), ("evnt_dt", D), ("evnt_ts_epoch", L), ("evnt_ts_msecs", I),
    ("biz_evnt_key", I), ("component", S), ("context_id", S), ("sessn_id", S),
    ("visitor_id", S), ("cust_id", S), ("encr_cust_id", S), ("buyer_ip_country", S),
    ("is_cookied_user", S), ("state_name", S), ("transition_name", S),
    ("int_error_code", S), ("int_error_desc", S), ("ext_error_code", S),
    ("ext_error_desc", S), ("api_name", S), ("api_response_code", S),
    ("auth_req_status", S), ("correlation_id", S), ("feed_name", S), ("payload", S),
    ("load_ts", TimestampType()),
)

CHECKOUT_REPORT = _s(
    ("ec_token_id", S), ("ec_cre_dt", D), ("xo_product", S), ("test_merch_y_n", S),
    ("intrnl_traffic_y_n", S), ("rt_rp_txn_y_n", S), ("redirect_blacklist_y_n", S),
    ("multi_slr_unilateral_y_n", S), ("ec_token_deduped_y_n", S), ("noise_y_n", S),
    ("cntxt_type", S), ("wps_official_conversion_y_n", S), ("wps_bot_y_n", S),
    ("subsequent_y_n", S), ("starts", I), ("prepare_rvw_y_n", S), ("dones", I),
)

AUTH_LOG_RAW = _s(
    ("evnt_key", L), ("evnt_dt", D), ("evnt_ts_epoch", L), ("evnt_ts_msecs", I),
    ("eap_stream_key", I), ("eap_evnt_key", I), ("payload", S),
)

EXPERIMENT_CATALOG = _s(
    ("exp_id", I), ("id_kind", S), ("test_group", S), ("exper_name", S), ("country", S),
)

BLOCKED_CONTEXTS = _s(("context_id", S), ("reason", S), ("added_dt", D))

TABLE_SCHEMAS = {
    "event_log": EVENT_LOG,
    "checkout_report": CHECKOUT_REPORT,
    "auth_log_raw": AUTH_LOG_RAW,
    "experiment_catalog": EXPERIMENT_CATALOG,
    "blocked_contexts": BLOCKED_CONTEXTS,
}

# Output schemas of the history tables, in the report's column order.
FLAG = I
LAST_AUTH = _s(("evnt_key", L), ("evnt_dt", D), ("evnt_ts", L), ("user_session_guid", S),
               ("bizeventname", S), ("api_name", S), ("auth_req_status", S), ("context_id", S))
CONTEXT_CUSTOMER = _s(("evnt_dt", D), ("context_id", S), ("cust_id", S), ("evnt_ts", L))

__all__ = ["TABLE_SCHEMAS", "EVENT_LOG", "CHECKOUT_REPORT", "AUTH_LOG_RAW",
           "EXPERIMENT_CATALOG", "BLOCKED_CONTEXTS", "LAST_AUTH", "CONTEXT_CUSTOMER",
           "BooleanType"]

_FLAG_NAMES = ("email_shown", "email_submit", "email_success", "pwd_shown", "pwd_submit",
               "pwd_success", "hybrid_shown", "hybrid_submit", "hybrid_success",
               "hybrid_pwd_shown", "hybrid_pwd_submit", "hybrid_pwd_success", "hybrid_pwd_change")
_CRED_NAMES = ("hybrid_email_submit_pub_cred", "hybrid_pwd_render_pub_cred",
               "hybrid_pwd_submit_pub_cred", "regular_email_submit_pub_cred",
               "regular_pwd_render_pub_cred", "regular_pwd_submit_pub_cred", "last_pub_cred")

CONTEXT_FACT = _s(
    ("evnt_dt", D), ("context_id", S), ("user_session_guid", S), ("test_group", S),
    ("is_cookied", S), ("buyer_ip_country", S), ("browser_type", S), ("device_type", S),
    ("official_conversion_y_n", S), ("starts", I), ("prepare_rvw_y_n", S), ("dones", I),
    ("login_status", S), *[(f, I) for f in _FLAG_NAMES], ("auth_success", I),
    ("phone_login", I), ("signup", I), ("login_flag", S), *[(c, S) for c in _CRED_NAMES],
    ("login_error", S), ("exper_name", S), ("subsequent_y_n", S), ("country", S),
)

DAILY_SEGMENTS = _s(
    ("evnt_dt", D), ("test_group", S), ("is_cookied", S), ("login_status", S), ("ip_us", I),
    ("browser_type", S), ("device_type", S), ("official_conversion_y_n", S), ("starts", I),
    ("prepare_rvw_y_n", S), ("dones", I), ("page_shown", I), *[(f, I) for f in _FLAG_NAMES],
    ("missing_tracking", I), ("auth_success", I), ("phone_login", I), ("signup", I),
    ("login_flag", S), *[(c, S) for c in _CRED_NAMES], ("login_error", S),
    ("count_tokens", L), ("exper_name", S), ("subsequent_y_n", S), ("country", S),
)

HISTORY_SCHEMAS = {
    "last_auth": LAST_AUTH,
    "context_customer": CONTEXT_CUSTOMER,
    "context_fact": CONTEXT_FACT,
    "daily_segments": DAILY_SEGMENTS,
}
