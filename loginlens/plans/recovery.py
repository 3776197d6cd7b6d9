"""Events without a context, given back to the checkout that their session was in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loginlens.functions import real_context
from loginlens.plans.staging import earliest_copies

SLOT_MILLIS = 600_000


def recover_missing_contexts(log: DataFrame, blocked: DataFrame, slot_millis: int = SLOT_MILLIS) -> DataFrame:
    """One row per event without a context: the context of the last event of its session up to
    its time (ties to the higher event key), or else of the first one after it (ties to the
    lower key), and how much later than the event that one is in milliseconds.

    Events of blocklisted contexts give none away. Without a session, or without any other event
    in it, both values are NULL. A missing millisecond part counts as 0.

    Sessions are cut into slots of time, each sorted on its own, so that a flooding session is
    spread over tasks. What a slot inherits from earlier ones is found among one row per slot."""
    events = earliest_copies(log, ("evnt_key", "evnt_dt", "biz_evnt_key", "context_id", "sessn_id", "evnt_ts_epoch", "evnt_ts_msecs"))
    gives = real_context("context_id")
    events = events.select(
        "evnt_key", "evnt_dt", "biz_evnt_key", "context_id", "sessn_id", gives.alias("gives"),
        (F.col("evnt_ts_epoch") + F.coalesce("evnt_ts_msecs", F.lit(0))).alias("time")) \
        .join(blocked.select("context_id"), ["context_id"], "left_anti")
    in_session = real_context("sessn_id")
    donor = F.when(F.col("gives"), F.struct("time", "evnt_key", "context_id"))
    rows = events.where(in_session).withColumn("slot", F.floor(F.col("time") / slot_millis)).withColumn("donor", donor)

    slots = rows.groupBy("sessn_id", "slot").agg(F.max("donor").alias("last"), F.min("donor").alias("first"))
    session = Window.partitionBy("sessn_id").orderBy("slot")
    slots = slots.select(
        "sessn_id", "slot",
        F.last("last", ignorenulls=True).over(session.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.min("first").over(Window.partitionBy("sessn_id")).alias("earliest"))

    # At the same time, events with a context come first, so that they count as up to it.
    order = Window.partitionBy("sessn_id", "slot").orderBy("time", F.desc("gives"), "evnt_key")
    near = F.last("donor", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    orphans = rows.withColumn("near", near).where(~F.col("gives")).join(slots, ["sessn_id", "slot"])
    found = orphans.withColumn("found", F.coalesce("near", "before", "earliest"))
    lost = events.where(~F.col("gives") & ~in_session)
    return found.select("evnt_key", "evnt_dt", "biz_evnt_key", F.col("found.context_id").alias("found_context_id"),
                        (F.col("found.time") - F.col("time")).alias("gap_millis")).unionByName(
        lost.select("evnt_key", "evnt_dt", "biz_evnt_key", F.lit(None).cast("string").alias("found_context_id"),
                    F.lit(None).cast("long").alias("gap_millis")))
