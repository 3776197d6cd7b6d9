"""Hand-worked cases of the report rules, on a small invented log with one context
per case (report date 2024-03-16, so the processed day is 2024-03-15)."""

import datetime as dt

import pytest

from builders import DAY, REPORT, EventLogBuilder, checkout_row, report_row, write_tables
from loginlens import jobs

PREV = DAY - dt.timedelta(days=1)
HYB = ("begin_hybrid_login", "begin_hybrid_pwd")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    b = EventLogBuilder()
    # Complete combined login.
    for i, (s, t) in enumerate([(HYB[0], "prepare_hybrid"), (HYB[0], "process_hybrid"),
                                (HYB[1], "prepare_hybrid_pwd"), (HYB[1], "process_hybrid_pwd")]):
        b.login("c-full", s, t, 1000 * (i + 1), experience="4075", treatment="9712", cred="email")
    # First exposure wins: no id, then Control, then Test.
    b.login("c-first", HYB[0], "prepare_hybrid", 1000)
    b.login("c-first", HYB[0], "prepare_hybrid", 2000, experience="4076", treatment="9713")
    b.login("c-first", HYB[0], "prepare_hybrid", 3000, experience="4076", treatment="9712")
    # Tie: the lower event key wins.
    b.login("c-tie", HYB[0], "prepare_hybrid", 5000, experience="4076", treatment="9713", key=50)
    b.login("c-tie", HYB[0], "prepare_hybrid", 5000, experience="4076", treatment="9712", key=60)
    # Substring matches and priority.
    b.login("c-sub1", HYB[0], "prepare_hybrid", 1000, experience="4076", treatment="19712")
    b.login("c-sub2", HYB[0], "prepare_hybrid", 1000, experience="4076", treatment="9713,9712")
    b.login("c-sub3", HYB[0], "prepare_hybrid", 1000, experience="4076")
    # Mixed experience ids.
    b.login("c-mixed", HYB[0], "prepare_hybrid", 1000, experience="4075,4639", treatment="9712")
    # The only experiment id sits after character 100.
    b.login("c-trunc", HYB[0], "prepare_hybrid", 1000, experience="1" * 100 + ",4075", treatment="9712")
    # Phone password page.
    b.login("c-phone", "begin_phone_pwd", "prepare_pwd", 1000, experience="4076", treatment="9712",
            cookied="Y", cred="phone")
    b.login("c-phone", "begin_phone_pwd", "process_phone_pwd", 2000, experience="4076", treatment="9712",
            cookied="Y", cred="phone")
    # Step-up counts as a submit, not a success.
    b.login("c-stepup", "begin_pwd", "process_2fa", 1000, experience="4076", treatment="9712", cookied="Y")
    # Alphabetical maximum of attributes.
    b.login("c-max", HYB[0], "prepare_hybrid", 1000, experience="4076", treatment="9712",
            extra={"browser_type": "Safari"})
    b.login("c-max", HYB[0], "prepare_hybrid", 2000, experience="4076", treatment="9712",
            extra={"browser_type": "Chrome"})
    b.login("c-max", HYB[0], "prepare_hybrid", 3000, experience="4076", treatment="9712")
    # Repair: uncookied, only a password submit.
    b.login("c-repair", "begin_pwd", "process_pwd", 1000, experience="4075", treatment="9712", cookied="N")
    # Unknown cookie state.
    b.login("c-nocookie", "begin_email", "prepare_email", 1000, experience="4076", treatment="9712", cookied=None)
    # Auth success on the previous day and on the day.
    for day in (PREV, DAY):
        b.login("c-auth2", HYB[0], "prepare_hybrid", 1000, experience="4076", treatment="9712", cookied="Y",
                day=day)
        b.event("c-auth2", 140, day=day, ms=2000, api_name="/v1/oauth2/login", auth_req_status="0",
                payload="bizeventname=email_password_login")
    # Customer on the previous day, NULL customer on the day.
    for day, cust in ((PREV, "cust-9"), (DAY, None)):
        b.login("c-cust2", HYB[0], "prepare_hybrid", 1000, experience="4076", treatment="9712", cookied="Y",
                day=day)
        b.event("c-cust2", 99, day=day, ms=3000, api_name="TOKEN", api_response_code="200",
                encr_cust_id="enc-9", cust_id=cust)
    # Three contexts in one segment for the unweighted total.
    for c in ("c-seg1", "c-seg2", "c-seg3"):
        b.login(c, HYB[0], "prepare_hybrid", 1000, experience="4802", treatment="9712", cookied="Y")
    checkout = [checkout_row(c) for c in ("c-full", "c-first", "c-phone", "c-seg1", "c-seg2", "c-seg3",
                                          "c-repair", "c-cust2")]
    checkout += [checkout_row("c-first", day=DAY + dt.timedelta(days=1)), report_row(),
                 report_row(DAY), checkout_row("c-nocheckout", day=DAY + dt.timedelta(days=1))]
    b.login("c-nocheckout", HYB[0], "prepare_hybrid", 1000, experience="4076", treatment="9712", cookied="Y")
    root = str(tmp_path_factory.mktemp("cases"))
    write_tables(spark, root, b.rows, checkout)
    return root


@pytest.fixture(scope="module")
def fact(spark, tables):
    return {r["context_id"]: r for r in jobs.context_fact(spark, tables, REPORT).collect()}


@pytest.fixture(scope="module")
def fact_rows(spark, tables):
    return jobs.context_fact(spark, tables, REPORT).collect()


def test_complete_combined_login(fact):
    r = fact["c-full"]
    assert (r.test_group, r.exper_name, r.country) == ("Test", "Hybrid-Uncookied", "US")
    assert all(r[f] == 1 for f in ("hybrid_shown", "hybrid_submit", "hybrid_success", "hybrid_pwd_shown",
                                   "hybrid_pwd_submit", "hybrid_pwd_success"))
    assert r.hybrid_pwd_change == 0
    assert all(r[f] == 0 for f in ("email_shown", "email_submit", "pwd_shown", "pwd_submit"))
    assert r.subsequent_y_n == "N"


def test_first_exposure_and_ties(fact):
    assert fact["c-first"].test_group == "Control"
    assert fact["c-tie"].test_group == "Control"


def test_substring_and_priority(fact):
    assert [fact[c].test_group for c in ("c-sub1", "c-sub2", "c-sub3")] == ["Test", "Test", "Others"]
    assert (fact["c-mixed"].exper_name, fact["c-mixed"].country) == ("Hybrid-Uncookied", "IN")
    assert "c-trunc" not in fact


def test_phone_password(fact):
    r = fact["c-phone"]
    assert (r.pwd_shown, r.pwd_submit, r.pwd_success) == (1, 1, 1)
    assert r.regular_pwd_render_pub_cred == "#" and r.regular_pwd_submit_pub_cred == "#"
    assert r.last_pub_cred == "phone"


def test_stepup(fact):
    assert (fact["c-stepup"].pwd_submit, fact["c-stepup"].pwd_success) == (1, 0)


def test_alphabetical_maximum(fact):
    assert fact["c-max"].browser_type == "Safari"


def test_no_checkout_row(fact):
    r = fact["c-nocheckout"]
    assert r.official_conversion_y_n == "N" and r.starts is None


def test_auth_on_two_days(fact):
    assert fact["c-auth2"].auth_success == 0


def test_customer_on_two_days(fact_rows):
    flags = sorted(r.login_flag for r in fact_rows if r.context_id == "c-cust2")
    assert flags == ["Loginable", "Non-Loginable"]


def test_repair_and_unknown_cookie(spark, tables):
    rep = {r.context_id: r for r in jobs.repair_funnel(spark, tables, REPORT).collect()}
    gaps = {r.context_id: r.missing_tracking for r in jobs.tracking_gaps(spark, tables, REPORT).collect()}
    r = rep["c-repair"]
    assert (r.email_shown, r.email_submit, r.pwd_shown, r.page_shown) == (1, 1, 1, 0)
    assert gaps["c-repair"] == 1
    u = rep["c-nocookie"]
    assert (u.page_shown, u.email_shown) == (1, 0)


def test_unweighted_total(spark, tables):
    seg = [r for r in jobs.daily_segments(spark, tables, REPORT).collect() if r.country == "APAC"]
    assert len(seg) == 1 and seg[0].count_tokens == 3 and seg[0].starts == 1
    starts = {r.evnt_dt: r for r in jobs.daily_starts(spark, tables, REPORT).collect()}
    total = sum(r.count_tokens * r.starts for r in jobs.daily_segments(spark, tables, REPORT).collect()
                if r.starts is not None)
    assert starts[DAY].weighted_starts == total


def test_closed_gate(spark, tables):
    assert jobs.report_date(spark, tables, dt.date(2024, 2, 1)).first().rpt_dt is None
    assert jobs.report_date(spark, tables, 1240316).first().day_d == DAY


def test_timestamp_ties(spark, tables):
    ties = {(r.context_id, r.tied_events, r.min_evnt_key, r.max_evnt_key)
            for r in jobs.timestamp_ties(spark, tables, REPORT).collect()}
    assert ("c-tie", 2, 50, 60) in ties
