"""The latest login outcome and customer of each context, kept day by day.

Each day adds one row per context to a table laid out by context, made from that day's events
alone. Reading merges a context's rows where they lie. So days can be added in any order and
again, and nothing stored is moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginlens.functions import order_key, real_context
from loginlens.plans.staging import auth_event_rows, token_call_rows
from loginlens.rules import DEFAULT_EXPERIMENT, ExperimentRules
from loginlens.sources.store import BucketedHistoryStore

TABLE = "context_outcomes"


def _event(*values: str) -> StructType:
    """An event's place in time, its day and some of its values."""
    at = StructType().add("has_ts", "boolean").add("ts", "long").add("key", "long")
    event = StructType().add("at", at).add("evnt_dt", "date")
    for value in values:
        event.add(value, "string")
    return event


SCHEMA = StructType().add("evnt_dt", "date").add("context_id", "string") \
    .add("auth", _event("auth_req_status", "bizeventname")).add("customer", _event("cust_id"))


class ContextOutcomes:
    def __init__(self, store: BucketedHistoryStore, rules: ExperimentRules = DEFAULT_EXPERIMENT):
        self.store, self.rules = store, rules

    def add_day(self, log: DataFrame, day: dt.date) -> None:
        """Store what the events of ``day`` say, in place of what was stored for it."""
        def event(*values: str) -> Column:
            return F.struct(order_key().alias("at"), "evnt_dt", *values)

        def none(column: str) -> Column:
            return F.lit(None).cast(SCHEMA[column].dataType).alias(column)

        calls = token_call_rows(log, day, self.rules).where(real_context("context_id"))
        rows = auth_event_rows(log, day, self.rules).select(
            "context_id", event("auth_req_status", "bizeventname").alias("auth"), none("customer")).unionByName(
            calls.select("context_id", none("auth"), F.when(F.col("cust_id").isNotNull(), event("cust_id")).alias("customer")))
        merged = rows.groupBy("context_id").agg(F.max("auth").alias("auth"), F.max("customer").alias("customer"))
        self.store.replace_day(merged.withColumn("evnt_dt", F.lit(day)), TABLE, day, SCHEMA)

    def read(self) -> DataFrame:
        """One row per context: its latest auth event over all days, and its latest token call
        that names a customer. A context's rows are in one bucket, so merging moves none."""
        merged = self.store.read(TABLE, SCHEMA).groupBy("context_id").agg(F.max("auth").alias("auth"), F.max("customer").alias("customer"))
        return merged.select(
            "context_id", F.col("auth.evnt_dt").alias("auth_dt"), "auth.auth_req_status", "auth.bizeventname",
            F.col("customer.evnt_dt").alias("cust_dt"), "customer.cust_id")
