"""Readers for the input tables.

:class:`Tables` resolves table names under one root folder (``<root>/<name>.parquet``
or a partitioned folder of that name) and reads them with their declared schema, so
Catalyst can push the day and family filters into the Parquet scan and prune every
column a plan does not use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginlens.sources.schemas import TABLE_SCHEMAS


class Tables:
    """The input tables of one deployment, found under ``root``."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet",
                 event_table: str | None = None):
        """``event_table``: optional path of an ingested event table (partitioned by
        ``evnt_dt`` and ``biz_evnt_key``) to read instead of the raw ``event_log``; day
        and family filters then prune its partitions."""
        from loginlens.rules import DEFAULT_EXPERIMENT
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.event_table = event_table
        self.rules = DEFAULT_EXPERIMENT
        self._cache: dict[str, DataFrame] = {}
        self._ids = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def read(self, name: str) -> DataFrame:
        if name == "event_log" and self.event_table is not None and name not in self._cache:
            self._cache[name] = (self.spark.read.schema(TABLE_SCHEMAS[name])
                                 .option("basePath", self.event_table).parquet(self.event_table)
                                 .select(*TABLE_SCHEMAS[name].fieldNames()))
        if name not in self._cache:
            reader = self.spark.read
            schema = TABLE_SCHEMAS.get(name)
            if schema is not None:
                reader = reader.schema(schema)
            self._cache[name] = reader.parquet(self.path(name))
        return self._cache[name]

    def with_events(self, events: DataFrame) -> "Tables":
        """The same tables with other rows as the event log."""
        other = Tables(self.spark, self.root, self.suffix)
        other._cache["event_log"] = events
        return other

    def experiment_ids(self, rules=None):
        """The experiment catalog compiled into column expressions (read once)."""
        from loginlens.plans.experiment import experiment_ids
        if self._ids is None or (rules is not None and rules is not self._ids.rules):
            self._ids = experiment_ids(self.experiment_catalog, rules or self.rules)
        return self._ids

    @property
    def event_log(self) -> DataFrame:
        return self.read("event_log")

    @property
    def checkout_report(self) -> DataFrame:
        return self.read("checkout_report")

    @property
    def auth_log_raw(self) -> DataFrame:
        return self.read("auth_log_raw")

    @property
    def experiment_catalog(self) -> DataFrame:
        return self.read("experiment_catalog")

    @property
    def blocked_contexts(self) -> DataFrame:
        return self.read("blocked_contexts")


def scan_day(df: DataFrame, day: dt.date | Column | None, family: int | None = None,
             day_col: str = "evnt_dt", family_col: str = "biz_evnt_key") -> DataFrame:
    """One day of a fact table (``day=None`` keeps every day), optionally one event
    family. Both predicates are literals, so they reach the scan as pushed filters
    and, on a day-partitioned table, as partition filters."""
    if day is not None:
        day_value = day if isinstance(day, Column) else F.lit(day)
        df = df.where(F.col(day_col) == day_value)
    if family is not None:
        df = df.where(F.col(family_col) == F.lit(family))
    return df
