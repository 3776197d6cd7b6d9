"""Bringing stored history up to date with events that arrived after their day was processed.

Every history row belongs to one context, so only contexts with late events are computed again,
and only on the days that these can reach. A late auth event can take a context out of
``last_auth`` on a later day, and a late token call or exposure adds a customer to the later
facts of its context; so days without late events can change too. Days whose rows stay the same
are not written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import order_key, real_context
from loginlens.operators import last_per_key
from loginlens.plans.days import Days, history_days
from loginlens.plans.facts import DayInputs, build_context_fact, daily_segments_from_fact, exposed_funnel
from loginlens.plans.history import customer_history
from loginlens.plans.outcomes import last_feed_rows
from loginlens.plans.refresh import DailyRefresh
from loginlens.plans.staging import AUTH_EVENT_COLUMNS, auth_event_rows
from loginlens.rules import FACT_FLAGS
from loginlens.sources.store import default_store_root

KEYS = ["evnt_dt", "context_id"]
MEASURES = (*FACT_FLAGS, "auth_success", "phone_login", "signup")
REPORT = "evnt_dt date, measure string, contexts_before long, contexts_after long, changed long"


def differing_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that one of two tables has more often than the other."""
    both = old.withColumn("_n", F.lit(-1)).unionByName(new.select(*old.columns).withColumn("_n", F.lit(1)))
    return both.groupBy(*old.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").drop("_n")


def measure_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per day and measure of two versions of fact rows: contexts with the measure set in any of
    their rows, before and after, and those counted in only one of the two."""
    def side(facts: DataFrame, name: str) -> DataFrame:
        return facts.groupBy(*KEYS).agg(F.struct(*[F.max(m).alias(m) for m in MEASURES]).alias(name))

    def is_set(version: str, measure: str):
        return F.coalesce(F.col(f"{version}.{measure}") == 1, F.lit(False))

    both = side(before, "before").join(side(after, "after"), KEYS, "full")
    each = both.select("evnt_dt", F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), is_set("before", m).alias("before"), is_set("after", m).alias("after"))
        for m in MEASURES])).alias("m")).select("evnt_dt", "m.*")
    return each.groupBy("evnt_dt", "measure").agg(
        F.count_if("before").alias("contexts_before"), F.count_if("after").alias("contexts_after"),
        F.count_if(F.col("before") != F.col("after")).alias("changed"))


def _days(rows: DataFrame) -> list[dt.date]:
    """The days in ``rows``: one value per day of history at most."""
    return sorted(r.evnt_dt for r in rows.select("evnt_dt").distinct().collect())


def refresh_late_events(refresh: DailyRefresh, since: dt.datetime, through: dt.date) -> DataFrame:
    """Rebuild what events that arrived from ``since`` on change in the stored days up to
    ``through``, the last one in the store; returns how the measures moved on each changed day.

    The four tables end up as if every day had been run again in order. Running it again
    without new events writes nothing and returns no rows; a run that stopped is finished by
    running it again. All copies of an event are taken to carry its context."""
    t, spark, rules = refresh.tables, refresh.store.spark, refresh.rules
    work = default_store_root(spark, "late-events")

    def stage(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    arrived = t.event_log.where((F.col("load_ts") >= F.lit(since)) & real_context("context_id"))
    late = stage(history_days(t.checkout_report, through).apply(arrived).select(*KEYS).distinct(), "late")
    contexts = late.select("context_id").distinct()
    ids = t.experiment_ids(rules)

    families = (rules.login_family, rules.auth_family, rules.token_family, rules.feed_family)

    def events_of(keys: DataFrame, name: str) -> DataFrame:
        """The events of contexts on certain days, staged so that the log is read once for all steps."""
        log = t.event_log.where(F.col("evnt_dt").isin(_days(keys)) & F.col("biz_evnt_key").isin(*families))
        return stage(log.join(keys, KEYS, "left_semi"), name)

    # Auth outcome: each context stays on its first day with auth events.
    events = events_of(late, "late_events")
    latest = last_per_key(auth_event_rows(events, None, rules), KEYS, order_key(), [c for c in AUTH_EVENT_COLUMNS if c not in KEYS])
    old_auth = stage(refresh.read("last_auth").join(contexts, "context_id", "left_semi"), "old_last_auth")
    records = old_auth.join(late, KEYS, "left_anti").select(*AUTH_EVENT_COLUMNS).unionByName(latest.select(*AUTH_EVENT_COLUMNS))
    first = records.groupBy("context_id").agg(F.min_by(F.struct(*AUTH_EVENT_COLUMNS), "evnt_dt").alias("r"))
    new_auth = stage(first.select("r.*"), "last_auth")

    old_customers = stage(refresh.read("context_customer").join(contexts, "context_id", "left_semi"), "old_context_customer")
    found = customer_history(events, ids, Days(), rules)
    new_customers = stage(old_customers.join(late, KEYS, "left_anti").unionByName(found), "context_customer")

    # A customer counts for the context's facts from its day on.
    moved = differing_rows(old_customers, new_customers).groupBy("context_id").agg(F.min("evnt_dt").alias("from_dt"))
    reached = refresh.read("context_fact").join(moved, "context_id").where("evnt_dt >= from_dt")
    keys = stage(late.unionByName(differing_rows(old_auth, new_auth).select(*KEYS)).unionByName(reached.select(*KEYS)).distinct(), "keys")

    events = events.unionByName(events_of(keys.join(late, KEYS, "left_anti"), "other_events"))
    inputs = DayInputs(Days(through=through), exposed_funnel(events, ids, Days(), refresh.funnel, rules), new_auth,
                       last_feed_rows(events, t.blocked_contexts, Days(), rules), new_customers)
    new_facts = stage(build_context_fact(inputs, t.checkout_report, rules), "context_fact")

    def changed_days(name: str, old: DataFrame, new: DataFrame, replaced: DataFrame) -> tuple[list[dt.date], DataFrame]:
        """The days on which a table changes, and all their new rows."""
        days = _days(differing_rows(old, new))
        stored = refresh.read(name).where(F.col("evnt_dt").isin(days)).join(replaced, replaced.columns, "left_anti")
        return days, stage(stored.unionByName(new.where(F.col("evnt_dt").isin(days)).select(*old.columns)).select(*old.columns), f"{name}_days")

    def replace(rows: DataFrame, name: str, days: list[dt.date], of_days: DataFrame) -> None:
        """Replace ``days`` in one write; those that ``of_days`` lacks become empty."""
        if days:
            refresh.store.replace_each(rows, name, refresh.schema(name), cleared=sorted({*days} - {*_days(of_days)}))

    old_facts = refresh.read("context_fact").join(keys, KEYS, "left_semi").select(*refresh.schema("context_fact").fieldNames())
    days, facts = changed_days("context_fact", old_facts, new_facts, keys)
    report = stage(measure_changes(refresh.read("context_fact").where(F.col("evnt_dt").isin(days)), facts), "report")
    # What decides which facts are computed again is written last, so that a stopped run can be repeated.
    replace(daily_segments_from_fact(facts), "daily_segments", days, facts)
    replace(facts, "context_fact", days, facts)
    for name, old, new in (("context_customer", old_customers, new_customers), ("last_auth", old_auth, new_auth)):
        days, rows = changed_days(name, old, new, contexts)
        replace(rows, name, days, rows)
    return report
