"""Health of the raw log and the checkout report: volumes, late and repeated
deliveries, payload shape, skewed keys and repeated report keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loginlens.functions import real_context
from loginlens.operators.ranking import global_row_number
from loginlens.operators.sketches import heavy_hitters
from loginlens.plans.staging import earliest_copies
from loginlens.sources import scan_day
from loginlens.sources.schemas import EVENT_LOG


def checkout_key_repeats(checkout: DataFrame) -> DataFrame:
    g = checkout.groupBy("ec_token_id", "ec_cre_dt").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(F.when(F.col("ec_token_deduped_y_n") == F.lit("Y"), 1).otherwise(0)).cast("long").alias("deduped_rows"))
    return g.where(F.col("row_count") > 1)


def hot_contexts(log: DataFrame, day: dt.date, family: int = 23) -> DataFrame:
    """Contexts ranked by distinct checkout-page events of the day. Counting is a
    partial aggregate per (context, event); ranking sorts one row per context."""
    events = earliest_copies(scan_day(log, day, family), ("context_id", "evnt_key"))
    counts = events.groupBy("context_id").agg(F.count(F.lit(1)).alias("event_count"))
    ranked = global_row_number(counts, [F.col("event_count").desc(), F.col("context_id").asc_nulls_last()])
    return ranked.select("context_id", "event_count", F.col("rnk").cast("int"))


def heavy_hitter_contexts(log: DataFrame) -> DataFrame:
    return heavy_hitters(log, "context_id")


def late_arrivals(log: DataFrame) -> DataFrame:
    first = earliest_copies(log, ("evnt_key", "load_ts", "evnt_dt", "biz_evnt_key", "evnt_ts_epoch")) \
        .select("evnt_key", F.col("load_ts").alias("arrival"), "evnt_dt", "biz_evnt_key",
                F.col("evnt_ts_epoch").alias("epoch"))
    # Midnight UTC that ends the event day, in epoch microseconds (independent of
    # the session time zone).
    day_end_us = (F.unix_date("evnt_dt").cast("long") + 1) * 86_400_000_000
    arrival_us = F.unix_micros("arrival")
    delay_h = (arrival_us / 1000.0 - F.col("epoch")) / 3_600_000.0
    return first.groupBy("evnt_dt", "biz_evnt_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(arrival_us >= day_end_us, 1).otherwise(0)).cast("long").alias("late_events"),
        F.max(delay_h).alias("max_delay_hours"))


def redelivery_audit(log: DataFrame) -> DataFrame:
    others = [c for c in EVENT_LOG.fieldNames() if c != "load_ts"]
    per_key = log.groupBy("evnt_dt", "biz_evnt_key", "evnt_key").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct(*others)).alias("_lo"), F.max(F.struct(*others)).alias("_hi"))
    return per_key.groupBy("evnt_dt", "biz_evnt_key").agg(
        F.sum("_rows").cast("long").alias("deliveries"), F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).cast("long").alias("redelivered"),
        F.sum(F.when(~F.col("_lo").eqNullSafe(F.col("_hi")), 1).otherwise(0)).cast("long").alias("mismatched"))


def daily_event_volume(log: DataFrame) -> DataFrame:
    ev = earliest_copies(log, ("evnt_key", "evnt_dt", "biz_evnt_key", "component", "context_id", "sessn_id"))
    # One row per context and session of a group, then per context or session, is far less to
    # count than a copy of every event for each distinct count.
    group = ["evnt_dt", "biz_evnt_key", "component"]
    context = F.when(real_context("context_id"), F.col("context_id"))
    pairs = ev.groupBy(*group, context.alias("context"), "sessn_id").agg(F.count(F.lit(1)).alias("events"))
    return pairs.groupBy(*group).agg(F.sum("events").alias("events"), F.count_distinct("context").alias("contexts"),
                                     F.count_distinct("sessn_id").alias("sessions"))


def payload_key_profile(log: DataFrame) -> DataFrame:
    ev = earliest_copies(log, ("evnt_key", "biz_evnt_key", "payload")).where(F.col("payload").isNotNull())
    pairs = ev.select("evnt_key", "biz_evnt_key", F.posexplode(F.split("payload", "&", -1)).alias("pos", "pair"))
    has_eq = F.instr("pair", "=") > 0
    pairs = pairs.select(
        "evnt_key", "biz_evnt_key", "pos",
        F.when(has_eq, F.substring_index("pair", "=", 1)).otherwise(F.col("pair")).alias("payload_key"),
        F.when(has_eq, F.expr("substring(pair, instr(pair, '=') + 1)")).otherwise(F.lit("")).alias("value"))
    per_event = pairs.groupBy("biz_evnt_key", "payload_key", "evnt_key").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("value", "pos").alias("_first"),
        F.max(F.length("value")).alias("_len"))
    return per_event.groupBy("biz_evnt_key", "payload_key").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("long").alias("repeated"),
        F.sum(F.when(F.col("_first") == F.lit(""), 1).otherwise(0)).cast("long").alias("empty"),
        F.max("_len").cast("int").alias("max_len"))


def timestamp_ties(login_rows: DataFrame) -> DataFrame:
    g = login_rows.where(F.col("evnt_ts").isNotNull()).groupBy("context_id", "evnt_ts").agg(
        F.count(F.lit(1)).alias("tied_events"), F.min("evnt_key").alias("min_evnt_key"),
        F.max("evnt_key").alias("max_evnt_key"))
    return g.where(F.col("tied_events") >= 2)
