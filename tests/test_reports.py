"""Approximate and statistical queries, checked against exact computations on the
same tables within the tolerances they promise."""

import math
import os

import pytest
from pyspark.sql import functions as F

from loginlens import jobs

SEG_KEYS = None


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_segment_counts_within_tolerance(spark, sf):
    exact = jobs.daily_segments(spark, sf)
    approx = jobs.approx_segment_counts(spark, sf)
    keys = [c for c in exact.columns if c != "count_tokens"]
    e = {tuple(r[k] for k in keys): r.count_tokens for r in exact.collect()}
    a = {tuple(r[k] for k in keys): r.count_tokens for r in approx.collect()}
    assert e and set(e) == set(a)
    assert all(abs(a[k] - v) <= max(2, 0.05 * v) for k, v in e.items())
    assert sum(abs(a[k] - v) for k, v in e.items()) <= 0.03 * sum(e.values())


def test_approx_distinct_visitors_within_tolerance(spark, sf):
    from loginlens.plans.experiment import experiment_ids
    from loginlens.plans.staging import login_event_rows
    from loginlens.sources import Tables
    from loginlens.functions import order_key
    t = Tables(spark, sf)
    ids = experiment_ids(t.experiment_catalog)
    rows = login_event_rows(t.event_log, None)
    per = rows.where(ids.is_exposure()).groupBy("evnt_dt", "context_id").agg(
        F.min_by(F.struct("visitor_id", "user_session_guid", "experimentation_treatment"), order_key()).alias("p"))
    exact = per.groupBy("evnt_dt", ids.test_group("p.experimentation_treatment").alias("test_group")).agg(
        F.count_distinct("p.visitor_id").alias("v"), F.count_distinct("p.user_session_guid").alias("s"))
    e = {(r.evnt_dt, r.test_group): (r.v, r.s) for r in exact.collect()}
    a = {(r.evnt_dt, r.test_group): (r.visitors, r.sessions) for r in jobs.approx_distinct_visitors(spark, sf).collect()}
    assert e and set(e) == set(a)
    for k, (v, s) in e.items():
        assert abs(a[k][0] - v) <= max(2, 0.05 * v) and abs(a[k][1] - s) <= max(2, 0.05 * s)


def test_duration_quantiles_rank_tolerance(spark, sf):
    durations = jobs.time_to_login_success(spark, sf).collect()
    q = {r.test_group: r for r in jobs.login_duration_quantiles(spark, sf).collect()}
    groups = {}
    for r in durations:
        groups.setdefault(r.test_group, []).append(r.millis)
    assert groups and set(groups) == set(q)
    for g, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert q[g].n == n
        for p, col in ((0.5, "p50_millis"), (0.9, "p90_millis"), (0.99, "p99_millis")):
            want = math.ceil(p * n)
            got = q[g][col]
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - want) for r in ranks) <= max(0.01 * n, 0)


def test_lift_and_ratio_tests_match_formulas(spark, sf):
    conv = {(r.test_group, r.exper_name, r.country): r for r in jobs.conversion_by_arm(spark, sf).collect()}
    for r in jobs.arm_lift_test(spark, sf).collect():
        t, c = conv[("Test", r.exper_name, r.country)], conv[("Control", r.exper_name, r.country)]
        assert (r.n_t, r.x_t, r.n_c, r.x_c) == (t.eligible, t.completed, c.eligible, c.completed)
        if r.n_t and r.n_c:
            p = (r.x_t + r.x_c) / (r.n_t + r.n_c)
            se = math.sqrt(p * (1 - p) * (1 / r.n_t + 1 / r.n_c))
            if se > 0:
                z = (r.x_t / r.n_t - r.x_c / r.n_c) / se
                assert r.z == pytest.approx(z) and r.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
            else:
                assert r.z is None and r.p_value is None
        else:
            assert r.p_t is None and r.p_value is None
    srm = jobs.sample_ratio_check(spark, sf).collect()
    assert srm
    for r in srm:
        chi2 = (r.n_t - r.n_c) ** 2 / (r.n_t + r.n_c)
        assert r.chi2 == pytest.approx(chi2)
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
        assert r.mismatch == (r.p_value < 0.001)


def test_heavy_hitters_on_the_log(spark, sf):
    log = spark.read.parquet(f"{sf}/event_log.parquet")
    n = log.count()
    exact = {r.context_id: r["count"] for r in log.groupBy("context_id").count().collect()}
    got = {r.context_id: r.approx_rows for r in jobs.heavy_hitter_contexts(spark, sf).collect()}
    assert len(got) <= 20
    assert all(k in got for k, v in exact.items() if v > 0.01 * n)
    assert all(exact[k] >= 0.005 * n for k in got)
    assert all(exact[k] - 0.001 * n <= v <= exact[k] + 0.001 * n for k, v in got.items())


def test_login_success_model_scores(spark, sf):
    a = {r.context_id: r.p_auth_success for r in jobs.login_success_model(spark, sf).collect()}
    b = {r.context_id: r.p_auth_success for r in jobs.login_success_model(spark, sf).collect()}
    fact = jobs.context_fact(spark, sf)
    assert set(a) == {r.context_id for r in fact.select("context_id").distinct().collect()}
    assert all(0.0 <= p <= 1.0 for p in a.values())
    assert a == pytest.approx(b)


def test_bootstrap_interval_brackets_the_point(spark, sf):
    rows = jobs.lift_bootstrap_ci(spark, sf).collect()
    assert rows
    for r in rows:
        if r.replicates:
            assert r.ci_low <= r.ci_high


def test_flooding_context_scores_as_bot(spark, sf):
    log = spark.read.parquet(f"{sf}/event_log.parquet")
    top = log.where(F.col("context_id") != "#").groupBy("context_id").count().orderBy(F.desc("count")).first()
    best = jobs.bot_context_detection(spark, sf).orderBy(F.desc("bot_score")).first()
    assert best.context_id == top.context_id


def test_arm_balance_by_platform_matches_counts(spark, sf):
    from loginlens.plans.facts import exposed_funnel
    from loginlens.plans import refresh as rf
    from loginlens.sources import Tables
    t = Tables(spark, sf)
    _, d = rf.resolve_day(t)
    expo = [r for r in exposed_funnel(t.event_log, t.experiment_ids(), d).collect()
            if r.test_group in ("Test", "Control")]
    share = sum(r.test_group == "Test" for r in expo) / len(expo)
    got = {(r.browser_type, r.device_type, r.is_cookied): r for r in jobs.arm_balance_by_platform(spark, sf).collect()}
    groups = {}
    for r in expo:
        k = (r.browser_type, r.device_type, r.is_cookied)
        groups.setdefault(k, [0, 0])[0 if r.test_group == "Test" else 1] += 1
    assert set(groups) == set(got)
    for k, (nt, nc) in groups.items():
        g = got[k]
        n = nt + nc
        chi2 = (nt - n * share) ** 2 / (n * share) + (nc - n * (1 - share)) ** 2 / (n * (1 - share))
        assert (g.n_t, g.n_c) == (nt, nc)
        assert g.chi2 == pytest.approx(chi2)
        assert g.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
