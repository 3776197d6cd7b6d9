"""Experiment reports on top of exposure and the fact table: exposure and conversion
by arm, funnel steps, credential mix, outcome rates, statistical tests and data
quality checks of the assignment.

Metrics that count "distinct contexts with any row where ..." are computed in two
steps: first one row per (group, context) holding 0/1 indicators, then plain sums per
group. That is one extra aggregate but no row expansion, where several distinct
counts in one aggregate would copy every row once per count.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions import order_key
from loginlens.operators import top_k_per_group
from loginlens.operators.stats import chi2_one_dof_p, normal_two_sided_p
from loginlens.plans.experiment import EXPOSURE_PICK_FIELDS, ExperimentIds
from loginlens.plans.funnel import missing_tracking, repaired_flags
from loginlens.rules import CREDENTIAL_COLUMNS, DEFAULT_FUNNEL, FACT_FLAGS, FunnelRules


SPREAD = 16  # keys that a context's events are dealt over


def any_per_context(fact: DataFrame, group: Sequence[str], indicators: Mapping[str, Column]) -> DataFrame:
    """Per group: ``contexts`` (distinct contexts) and, per indicator, the number of
    contexts with the indicator true in any of their rows."""
    per = fact.groupBy(*group, "context_id").agg(
        *[F.max(F.when(c, F.lit(1)).otherwise(F.lit(0))).alias(n) for n, c in indicators.items()])
    return per.groupBy(*group).agg(F.count(F.lit(1)).alias("contexts"),
                                   *[F.sum(n).cast("long").alias(n) for n in indicators])


def _rate(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num).cast("double") / F.col(den))


def exposure_by_hour(login_rows: DataFrame, ids: ExperimentIds) -> DataFrame:
    """Contexts entering each arm per UTC hour of their first exposure event (NULL
    hour when that event has no time), to see when traffic enters the test."""
    per = login_rows.groupBy("context_id").agg(
        F.min_by(F.struct("evnt_ts", "experimentation_treatment"), F.when(ids.is_exposure(), order_key())).alias("_p"))
    per = per.where(F.col("_p").isNotNull()).select(
        ids.test_group("_p.experimentation_treatment").alias("test_group"),
        F.floor((F.col("_p.evnt_ts") % 86_400_000) / 3_600_000).cast("int").alias("hour_utc"))
    return per.groupBy("test_group", "hour_utc").agg(F.count(F.lit(1)).alias("contexts"))


def auth_latency(login_rows: DataFrame, auth_rows: DataFrame, expo: DataFrame,
                 funnel: FunnelRules = DEFAULT_FUNNEL) -> DataFrame:
    """Per exposed context of the day: its first password submit (combined or regular
    flow, whichever came first; ties to the combined flow) and the first token-service
    auth event at or after it; latency_ms is the gap. Contexts without both are left out.

    Each context's auth events are dealt over several keys and the earliest is taken in two
    steps, so that a flooding context is spread over several tasks."""
    combined = funnel.step("hybrid_pwd_submit").condition()
    regular = funnel.step("pwd_submit").condition()
    per = login_rows.groupBy("context_id").agg(
        F.min(F.when(combined, F.col("evnt_ts"))).alias("_c"), F.min(F.when(regular, F.col("evnt_ts"))).alias("_r"))
    per = per.where(F.col("_c").isNotNull() | F.col("_r").isNotNull()) \
        .join(expo.select("context_id", "test_group"), ["context_id"]).select(
        "context_id", "test_group",
        F.when(F.col("_r").isNull() | (F.col("_c") <= F.col("_r")), F.lit("combined")).otherwise(F.lit("regular"))
         .alias("flow"),
        F.least("_c", "_r").alias("submit_ts"))
    auth = auth_rows.where(F.col("evnt_ts").isNotNull()).select(
        "context_id", F.col("evnt_ts").alias("_a"), F.pmod(F.xxhash64("evnt_key"), F.lit(SPREAD)).cast("int").alias("_part"))
    spread = per.select("context_id", "submit_ts", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    hit = auth.join(spread, ["context_id", "_part"]).where(F.col("_a") >= F.col("submit_ts")) \
              .groupBy("context_id", "_part").agg(F.min("_a").alias("_a")) \
              .groupBy("context_id").agg(F.min("_a").alias("auth_ts"))
    return per.join(hit, ["context_id"]).select("context_id", "test_group", "flow", "submit_ts", "auth_ts",
                      (F.col("auth_ts") - F.col("submit_ts")).alias("latency_ms"))


def arm_market_exposure(expo: DataFrame) -> DataFrame:
    return expo.groupBy("test_group", "exper_name", "country").agg(F.count(F.lit(1)).alias("contexts"))


def _eligible() -> Column:
    return F.col("official_conversion_y_n") == F.lit("Y")


def conversion_by_arm(fact: DataFrame, group: Sequence[str] = ("test_group", "exper_name", "country")) -> DataFrame:
    out = any_per_context(fact, group, {"eligible": _eligible(),
                                        "completed": _eligible() & (F.col("dones") == 1)})
    return out.select(*group, "contexts", "eligible", "completed",
                      _rate("completed", "eligible").alias("conversion_rate"))


def daily_arm_trend(fact_history: DataFrame) -> DataFrame:
    return conversion_by_arm(fact_history, ("evnt_dt", "test_group")).drop("conversion_rate")


FUNNEL_STEP_NAMES = ("page_shown", *FACT_FLAGS, "auth_success", "signup", "missing_tracking")


def step_values(fact: DataFrame) -> DataFrame:
    """Fact rows with the repaired flags, the other flags raw and missing tracking."""
    rep = repaired_flags()
    cols = [rep["page_shown"].alias("page_shown")]
    cols += [(rep[f] if f in rep else F.col(f)).alias(f) for f in FACT_FLAGS]
    cols += [F.col("auth_success"), F.col("signup"), missing_tracking().alias("missing_tracking")]
    return fact.select("evnt_dt", "context_id", "test_group", "exper_name", *cols)


def funnel_step_counts(fact: DataFrame) -> DataFrame:
    steps = step_values(fact)
    per_group = any_per_context(steps, ("test_group", "exper_name"),
                                {s: F.col(s) == 1 for s in FUNNEL_STEP_NAMES})
    return per_group.unpivot(["test_group", "exper_name"], list(FUNNEL_STEP_NAMES), "step", "contexts")


def credential_mix_by_arm(fact: DataFrame) -> DataFrame:
    creds = fact.select("test_group", "context_id",
                        *[F.coalesce(F.col(c), F.lit("#")).alias(c) for c in CREDENTIAL_COLUMNS])
    long = creds.unpivot(["test_group", "context_id"], list(CREDENTIAL_COLUMNS), "step", "cred")
    counts = long.distinct().groupBy("test_group", "step", "cred").agg(F.count(F.lit(1)).alias("contexts"))
    totals = fact.select("test_group", "context_id").distinct().groupBy("test_group") \
                 .agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(totals, ["test_group"]).select(
        "test_group", "step", "cred", "contexts", (F.col("contexts") / F.col("_total")).alias("share"))


def outcome_rates_by_arm(fact: DataFrame) -> DataFrame:
    out = any_per_context(fact, ("test_group", "exper_name"), {
        "auth_ok": F.col("auth_success") == 1, "phone": F.col("phone_login") == 1,
        "signups": F.col("signup") == 1, "loginable": F.col("login_flag") == F.lit("Loginable")})
    return out.select("test_group", "exper_name", "contexts", "auth_ok", "phone", "signups", "loginable",
                      *[_rate(n, "contexts").alias(f"{r}_rate") for n, r in
                        (("auth_ok", "auth"), ("phone", "phone"), ("signups", "signup"), ("loginable", "loginable"))])


def arm_lift_test(conversion: DataFrame) -> DataFrame:
    """Two-proportion z-test of Test against Control completion among eligible
    contexts, per experience and market with both arms present."""
    arms = conversion.where(F.col("test_group").isin("Test", "Control"))
    g = arms.groupBy("exper_name", "country").agg(
        F.max(F.when(F.col("test_group") == "Test", F.col("eligible"))).alias("n_t"),
        F.max(F.when(F.col("test_group") == "Test", F.col("completed"))).alias("x_t"),
        F.max(F.when(F.col("test_group") == "Control", F.col("eligible"))).alias("n_c"),
        F.max(F.when(F.col("test_group") == "Control", F.col("completed"))).alias("x_c"))
    g = g.where(F.col("n_t").isNotNull() & F.col("n_c").isNotNull())
    both = (F.col("n_t") > 0) & (F.col("n_c") > 0)
    p_t = F.when(both, F.col("x_t") / F.col("n_t"))
    p_c = F.when(both, F.col("x_c") / F.col("n_c"))
    pooled = (F.col("x_t") + F.col("x_c")) / (F.col("n_t") + F.col("n_c"))
    se = F.when(both, F.sqrt(pooled * (1 - pooled) * (F.lit(1.0) / F.col("n_t") + F.lit(1.0) / F.col("n_c"))))
    g = g.select("*", p_t.alias("p_t"), p_c.alias("p_c"), se.alias("_se"))
    g = g.withColumn("lift", F.col("p_t") - F.col("p_c"))
    g = g.withColumn("z", F.when(F.col("_se") > 0, F.col("lift") / F.col("_se")))
    return g.select("exper_name", "country", "n_t", "x_t", "n_c", "x_c", "p_t", "p_c", "lift", "z",
                    normal_two_sided_p(F.col("z")).alias("p_value"))


def sample_ratio_check(expo: DataFrame, alpha: float = 0.001) -> DataFrame:
    arms = expo.where(F.col("test_group").isin("Test", "Control"))
    g = arms.groupBy("exper_name", "country").agg(
        F.sum(F.when(F.col("test_group") == "Test", 1).otherwise(0)).cast("long").alias("n_t"),
        F.sum(F.when(F.col("test_group") == "Control", 1).otherwise(0)).cast("long").alias("n_c"))
    chi2 = (F.col("n_t") - F.col("n_c")) ** 2 / (F.col("n_t") + F.col("n_c"))
    g = g.withColumn("chi2", chi2.cast("double")).withColumn("p_value", chi2_one_dof_p(F.col("chi2")))
    return g.withColumn("mismatch", F.col("p_value") < F.lit(alpha))


def arm_balance_by_platform(expo_funnel: DataFrame, alpha: float = 0.001) -> DataFrame:
    """Whether Test and Control keep the day's overall split within each browser,
    device and cookie state: a one-degree chi-square of the observed arm counts
    against the counts expected from the overall Test share. The overall share is
    two numbers, fetched once and used as a literal."""
    arms = expo_funnel.where(F.col("test_group").isin("Test", "Control"))
    totals = arms.agg(F.sum(F.when(F.col("test_group") == "Test", 1).otherwise(0)).alias("t"),
                      F.count(F.lit(1)).alias("n")).first()
    share = (totals["t"] or 0) / totals["n"] if totals["n"] else 0.0
    g = arms.groupBy("browser_type", "device_type", "is_cookied").agg(
        F.sum(F.when(F.col("test_group") == "Test", 1).otherwise(0)).cast("long").alias("n_t"),
        F.sum(F.when(F.col("test_group") == "Control", 1).otherwise(0)).cast("long").alias("n_c"))
    n = F.col("n_t") + F.col("n_c")
    e_t, e_c = n * F.lit(share), n * F.lit(1.0 - share)
    chi2 = F.when((e_t > 0) & (e_c > 0),
                  (F.col("n_t") - e_t) ** 2 / e_t + (F.col("n_c") - e_c) ** 2 / e_c)
    g = g.select("*", F.lit(share).alias("expected_test_share"), chi2.alias("chi2"))
    g = g.withColumn("p_value", chi2_one_dof_p(F.col("chi2")))
    return g.withColumn("mismatch", F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)))


def arm_contamination(login_rows: DataFrame, expo: DataFrame, ids: ExperimentIds) -> DataFrame:
    per = login_rows.groupBy("context_id").agg(
        F.sum(F.when(ids.shows_test(), 1).otherwise(0)).cast("long").alias("test_events"),
        F.sum(F.when(ids.shows_control(), 1).otherwise(0)).cast("long").alias("control_events"))
    per = per.where((F.col("test_events") > 0) & (F.col("control_events") > 0))
    return per.join(expo.select("context_id", F.col("test_group").alias("assigned_group")),
                    ["context_id"], "left")


def first_exposure_picks(login_rows: DataFrame, ids: ExperimentIds) -> DataFrame:
    """Each context's first exposure over all days, with the number of days it had
    exposure events. The first aggregate reduces a context to one row per day, so the
    second one never sees more rows per context than there are days."""
    fields = (*EXPOSURE_PICK_FIELDS, "visitor_id", "evnt_ts", "evnt_key")
    per_day = login_rows.where(ids.is_exposure()).groupBy("evnt_dt", "context_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in fields]), order_key()).alias("_p"))
    per_day = per_day.select("context_id", "_p", order_key("_p.evnt_ts", "_p.evnt_key").alias("_o"))
    return per_day.groupBy("context_id").agg(F.min_by("_p", "_o").alias("_p"),
                                             F.count(F.lit(1)).cast("int").alias("days_seen"))


def first_exposure_all_days(login_rows: DataFrame, ids: ExperimentIds) -> DataFrame:
    p = first_exposure_picks(login_rows, ids)
    return p.select("context_id", F.col("_p.evnt_dt").alias("evnt_dt"),
                    ids.test_group("_p.experimentation_treatment").alias("test_group"),
                    ids.exper_name("_p.experimentation_experience").alias("exper_name"),
                    ids.country("_p.experimentation_experience").alias("country"),
                    "days_seen")


def visitor_arm_switches(login_rows: DataFrame, ids: ExperimentIds) -> DataFrame:
    p = first_exposure_picks(login_rows, ids).select(
        "context_id", F.col("_p.visitor_id").alias("visitor_id"), F.col("_p.evnt_dt").alias("evnt_dt"),
        ids.test_group("_p.experimentation_treatment").alias("test_group"))
    g = p.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("contexts"),
        F.sum(F.when(F.col("test_group") == "Test", 1).otherwise(0)).cast("long").alias("test_contexts"),
        F.sum(F.when(F.col("test_group") == "Control", 1).otherwise(0)).cast("long").alias("control_contexts"),
        F.min("evnt_dt").alias("first_day"), F.max("evnt_dt").alias("last_day"))
    return g.where((F.col("test_contexts") > 0) & (F.col("control_contexts") > 0))


def cross_day_auth_contexts(auth_rows: DataFrame) -> DataFrame:
    per_day = auth_rows.groupBy("context_id", "evnt_dt").agg(F.count(F.lit(1)).alias("_events"))
    g = per_day.groupBy("context_id").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.min("evnt_dt").alias("first_day"),
        F.max("evnt_dt").alias("last_day"), F.sum("_events").cast("long").alias("events"))
    return g.where(F.col("days") >= 2)


def fact_fanout_contexts(fact: DataFrame, checkout: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    rows = fact.groupBy("context_id").agg(F.count(F.lit(1)).alias("fact_rows")).where(F.col("fact_rows") > 1)
    chk = checkout.where(F.col("ec_cre_dt") == F.lit(day)).groupBy(F.col("ec_token_id").alias("context_id")) \
                  .agg(F.count(F.lit(1)).alias("checkout_rows"))
    cust = customers.where(F.col("evnt_dt") <= F.lit(day)).groupBy("context_id") \
                    .agg(F.count_distinct("evnt_dt").alias("customer_days"))
    out = rows.join(chk, ["context_id"], "left").join(cust, ["context_id"], "left")
    return out.select("context_id", "fact_rows", F.coalesce("checkout_rows", F.lit(0)).alias("checkout_rows"),
                      F.coalesce("customer_days", F.lit(0)).alias("customer_days"))


def login_error_top(login_rows: DataFrame, expo: DataFrame, k: int = 5) -> DataFrame:
    errors = login_rows.where(F.col("login_error").isNotNull()).select("context_id", "login_error").distinct()
    labelled = errors.join(expo.select("context_id", "test_group"), ["context_id"])
    counts = labelled.groupBy("test_group", "login_error").agg(F.count(F.lit(1)).alias("contexts"))
    return top_k_per_group(counts, ["test_group"], "contexts", "login_error", k) \
        .select("test_group", "login_error", "contexts", F.col("rnk").cast("int"))


def time_to_login_success(login_rows: DataFrame, expo: DataFrame,
                          funnel: FunnelRules = DEFAULT_FUNNEL) -> DataFrame:
    shown = None
    for n in ("email_shown", "pwd_shown", "hybrid_shown", "hybrid_pwd_shown"):
        c = funnel.step(n).condition()
        shown = c if shown is None else shown | c
    success = funnel.step("pwd_success").condition() | funnel.step("hybrid_pwd_success").condition()
    per = login_rows.groupBy("context_id").agg(
        F.min(F.when(shown, F.col("evnt_ts"))).alias("first_shown_ts"),
        F.min(F.when(success, F.col("evnt_ts"))).alias("first_success_ts"))
    per = per.where(F.col("first_shown_ts").isNotNull() & F.col("first_success_ts").isNotNull()
                    & (F.col("first_success_ts") >= F.col("first_shown_ts")))
    return per.join(expo.select("context_id", "test_group"), ["context_id"]).select(
        "context_id", "test_group", "first_shown_ts", "first_success_ts",
        (F.col("first_success_ts") - F.col("first_shown_ts")).alias("millis"))


def login_duration_quantiles(durations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across tasks); rank
    error at most n / ``accuracy``."""
    q = F.percentile_approx("millis", [0.5, 0.9, 0.99], accuracy)
    g = durations.groupBy("test_group").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return g.select("test_group", "n", *[F.col("_q")[i].cast("long").alias(n)
                                         for i, n in enumerate(("p50_millis", "p90_millis", "p99_millis"))])


def approx_distinct_visitors(login_rows: DataFrame, ids: ExperimentIds, rsd: float = 0.01) -> DataFrame:
    fields = ("visitor_id", "user_session_guid", "experimentation_treatment")
    per = login_rows.where(ids.is_exposure()).groupBy("evnt_dt", "context_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in fields]), order_key()).alias("_p"))
    per = per.select("evnt_dt", ids.test_group("_p.experimentation_treatment").alias("test_group"),
                     F.col("_p.visitor_id").alias("visitor_id"), F.col("_p.user_session_guid").alias("session"))
    return per.groupBy("evnt_dt", "test_group").agg(
        F.approx_count_distinct("visitor_id", rsd).cast("long").alias("visitors"),
        F.approx_count_distinct("session", rsd).cast("long").alias("sessions"))


def missing_tracking_by_platform(fact: DataFrame) -> DataFrame:
    out = any_per_context(fact.withColumn("missing_tracking", missing_tracking()),
                          ("browser_type", "device_type", "is_cookied"), {"gaps": F.col("missing_tracking") == 1})
    return out.select("browser_type", "device_type", "is_cookied", "contexts", "gaps",
                      _rate("gaps", "contexts").alias("gap_rate"))


def checkout_coverage(expo: DataFrame, checkout: DataFrame, day: dt.date) -> DataFrame:
    per_token = checkout.where(F.col("ec_cre_dt") == F.lit(day)).groupBy(F.col("ec_token_id").alias("context_id")) \
                        .agg(F.count(F.lit(1)).alias("_rows"))
    e = expo.select("context_id", "test_group").join(per_token, ["context_id"], "left")
    by_arm = e.groupBy("test_group").agg(
        F.count(F.lit(1)).alias("exposed"),
        F.sum(F.when(F.col("_rows") == 1, 1).otherwise(0)).cast("long").alias("matched"),
        F.sum(F.when(F.col("_rows") >= 2, 1).otherwise(0)).cast("long").alias("repeated"),
        F.sum(F.when(F.col("_rows").isNull(), 1).otherwise(0)).cast("long").alias("missing"))
    unexposed = per_token.join(expo.select("context_id"), ["context_id"], "left_anti") \
        .agg(F.count(F.lit(1)).alias("missing")) \
        .select(F.lit(None).cast("string").alias("test_group"), F.lit(0).cast("long").alias("exposed"),
                F.lit(0).cast("long").alias("matched"), F.lit(0).cast("long").alias("repeated"), "missing")
    return by_arm.unionByName(unexposed)


def arm_label_audit(login_rows: DataFrame, ids: ExperimentIds) -> DataFrame:
    """Contexts per day by the arm that the report gives them and the arm they were in.

    The report looks for ids anywhere in the first 100 characters of the id lists; the exact arm
    looks for whole elements of whole lists (``login_rows`` with ``whole_id_lists``). Both take
    the first event that counts as an exposure; ``none`` stands for contexts without one. All of
    it is one aggregate per context, so that a flooding context costs one row per task."""
    per = login_rows.groupBy("evnt_dt", "context_id").agg(
        F.min_by(F.struct("experimentation_treatment"), F.when(ids.is_exposure(), order_key())).alias("reported"),
        F.min_by(F.struct("treatment_ids"), F.when(ids.lists_exposure(), order_key())).alias("exact"))
    named = per.select(
        "evnt_dt",
        F.when(F.col("reported").isNull(), "none").otherwise(ids.test_group("reported.experimentation_treatment"))
         .alias("reported_group"),
        F.when(F.col("exact").isNull(), "none").otherwise(ids.listed_group("exact.treatment_ids")).alias("exact_group"))
    return named.groupBy("evnt_dt", "reported_group", "exact_group").agg(F.count(F.lit(1)).alias("contexts"))


def signup_after_failed_login(login_rows: DataFrame, page_rows: DataFrame, expo: DataFrame, signup_page: str,
                              funnel: FunnelRules = DEFAULT_FUNNEL) -> DataFrame:
    """Per arm: exposed contexts, those with a rejected password, and those of them that reached
    the signup page later than their first rejection.

    A rejection is a password step with an error code. Events without a time are left out.
    Whether a signup page came later only depends on the last one, so both families are reduced
    to one row per context before they meet."""
    steps = [replace(funnel.step(name), no_error=False).condition() for name in ("pwd_success", "hybrid_pwd_success")]
    failed = (steps[0] | steps[1]) & F.col("int_error_code").isNotNull() & (F.col("int_error_code") != "#")
    rejected = login_rows.where(failed).groupBy("context_id").agg(F.min("evnt_ts").alias("rejected_ts"))
    signup = page_rows.where(F.col("feed_name") == signup_page).groupBy("context_id").agg(F.max("evnt_ts").alias("signup_ts"))
    per = expo.select("context_id", "test_group").join(rejected, "context_id", "left").join(signup, "context_id", "left")
    counts = per.groupBy("test_group").agg(
        F.count(F.lit(1)).alias("exposed"), F.count("rejected_ts").alias("rejected"),
        F.count_if(F.col("signup_ts") > F.col("rejected_ts")).alias("signups"))
    return counts.withColumn("signup_rate", _rate("signups", "rejected"))
