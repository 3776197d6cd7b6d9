"""Login funnel per context: collapsed attributes, did-it-ever-happen step flags,
credential picks, and the repair of unlogged steps.

All flags and all seven credential picks of a context come out of one grouped
aggregate (one shuffle on the context), instead of one ranked table per pick and an
update per column. A pick's condition sits on the ordering argument of
``min_by``/``max_by``: rows that do not qualify have a NULL ordering and are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loginlens.functions.sqltext import ORDER_KEY
from loginlens.operators import any_flag
from loginlens.plans.staging import login_event_rows
from loginlens.rules import (
    CREDENTIAL_COLUMNS, DEFAULT_EXPERIMENT, DEFAULT_FUNNEL, FACT_FLAGS, CredentialPick,
    ExperimentRules, FunnelRules,
)

SWITCH_FLAGS = ("phone_email_switch", "email_phone_switch")
FUNNEL_FLAG_COLUMNS = ("evnt_dt", "context_id", "buyer_ip_country", "login_status", "buyer_id",
                       "cust_id", "browser_type", "device_type", "login_error",
                       *FACT_FLAGS, *SWITCH_FLAGS)
CONTEXT_FUNNEL_COLUMNS = (*FUNNEL_FLAG_COLUMNS, *CREDENTIAL_COLUMNS)


def attribute_aggregates(rules: FunnelRules = DEFAULT_FUNNEL) -> list[Column]:
    """Greatest non-NULL value of each attribute, independently (code-point order)."""
    return [F.max(a).alias(a) for a in rules.attributes]


def flag_aggregates(rules: FunnelRules = DEFAULT_FUNNEL) -> list[Column]:
    return [any_flag(s.sql()).alias(s.name) for s in rules.steps]


def pick_sql(pick: CredentialPick) -> str:
    cond = "`pub_cred_type` IS NOT NULL"
    return cond if pick.rule is None else f"({cond} AND {pick.rule.sql()})"


def pick_condition(pick: CredentialPick) -> Column:
    return F.expr(pick_sql(pick))


def credential_aggregate(pick: CredentialPick) -> Column:
    """Credential type on the first (or last) qualifying event; NULL if none."""
    agg = "max_by" if pick.last else "min_by"
    return F.expr(f"{agg}(`pub_cred_type`, CASE WHEN {pick_sql(pick)} THEN {ORDER_KEY} END)")


def credential_aggregates(rules: FunnelRules = DEFAULT_FUNNEL, fill: str | None = "#") -> list[Column]:
    out = []
    for p in rules.picks:
        a = credential_aggregate(p)
        out.append((F.coalesce(a, F.lit(fill)) if fill is not None else a).alias(p.column))
    return out


def funnel_flags(log: DataFrame, day: dt.date, rules: FunnelRules = DEFAULT_FUNNEL,
                 experiment: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """One row per context of the day's login events: seven attributes and fifteen
    step flags."""
    rows = login_event_rows(log, day, experiment)
    agg = rows.groupBy("context_id").agg(*attribute_aggregates(rules), *flag_aggregates(rules))
    return agg.select(F.lit(day).alias("evnt_dt"), *FUNNEL_FLAG_COLUMNS[1:])


def context_funnel(log: DataFrame, day: dt.date, rules: FunnelRules = DEFAULT_FUNNEL,
                   experiment: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """Funnel flags plus the seven credential picks ('#' where no event qualified)."""
    rows = login_event_rows(log, day, experiment)
    agg = rows.groupBy("context_id").agg(*attribute_aggregates(rules), *flag_aggregates(rules),
                                         *credential_aggregates(rules))
    return agg.select(F.lit(day).alias("evnt_dt"), *CONTEXT_FUNNEL_COLUMNS[1:])


def credential_pick(log: DataFrame, day: dt.date, column: str,
                    rules: FunnelRules = DEFAULT_FUNNEL,
                    experiment: ExperimentRules = DEFAULT_EXPERIMENT) -> DataFrame:
    """A single credential pick as its own table: contexts without a qualifying event
    are absent."""
    pick = next(p for p in rules.picks if p.column == column)
    rows = login_event_rows(log, day, experiment).where(pick_condition(pick))
    return (rows.groupBy("context_id").agg(credential_aggregate(pick).alias("pub_cred_type"))
                .select("context_id", "pub_cred_type"))


def repaired_flags(cookie: str = "is_cookied") -> dict[str, Column]:
    """Repaired flag expressions, computed from the raw flags in one projection.

    They reuse the input names, so they must be evaluated together in a single
    ``select``; chaining ``withColumn`` would feed repaired values into later rules."""
    raw = {n: F.col(n) for n in FACT_FLAGS}

    def any_of(*names: str) -> Column:
        return F.greatest(*[raw[n] for n in names]) if len(names) > 1 else raw[names[0]]

    ck = F.col(cookie)

    def by_cookie(inferred: Column, name: str) -> Column:
        return (F.when(ck == F.lit("N"), inferred)
                 .when(ck == F.lit("Y"), raw[name])
                 .otherwise(F.lit(0))).cast("int")

    return {
        "page_shown": any_of("email_shown", "pwd_shown", "hybrid_shown", "hybrid_pwd_shown").cast("int"),
        "email_shown": by_cookie(any_of("email_shown", "email_submit", "pwd_shown", "pwd_submit"), "email_shown"),
        "email_submit": by_cookie(any_of("email_submit", "pwd_shown", "pwd_submit"), "email_submit"),
        "pwd_shown": any_of("pwd_shown", "pwd_submit").cast("int"),
        "hybrid_shown": by_cookie(any_of("hybrid_shown", "hybrid_submit", "hybrid_pwd_shown",
                                         "hybrid_pwd_submit"), "hybrid_shown"),
        "hybrid_submit": by_cookie(any_of("hybrid_submit", "hybrid_pwd_shown", "hybrid_pwd_submit"),
                                   "hybrid_submit"),
        "hybrid_pwd_shown": any_of("hybrid_pwd_shown", "hybrid_pwd_submit").cast("int"),
    }


def missing_tracking() -> Column:
    """1 when a password was submitted but no earlier step of that flow was logged
    (raw flags; cookie state plays no part)."""
    regular = ((F.col("pwd_submit") == 1)
               & (F.col("email_shown") + F.col("email_submit") + F.col("pwd_shown") == 0))
    combined = ((F.col("hybrid_pwd_submit") == 1)
                & (F.col("hybrid_shown") + F.col("hybrid_submit") + F.col("hybrid_pwd_shown") == 0))
    return F.when(F.coalesce(regular, F.lit(False)) | F.coalesce(combined, F.lit(False)), F.lit(1)) \
            .otherwise(F.lit(0)).cast("int")


REPAIR_COLUMNS = ("evnt_dt", "context_id", "is_cookied", "page_shown", "email_shown",
                  "email_submit", "pwd_shown", "hybrid_shown", "hybrid_submit", "hybrid_pwd_shown")


def repair_funnel(fact: DataFrame) -> DataFrame:
    """Repaired flags for each fact row (a multiset, like its input)."""
    rep = repaired_flags()
    return fact.select("evnt_dt", "context_id", "is_cookied",
                       *[rep[c].alias(c) for c in REPAIR_COLUMNS[3:]])


def tracking_gaps(fact: DataFrame) -> DataFrame:
    return fact.select("evnt_dt", "context_id", "test_group", missing_tracking().alias("missing_tracking"))
