"""The daily job: gate on the report date, build day D, and replace day D in the
four history tables; plus backfill over a range of report dates and a schema
change with backfill on the stored fact history.

Only two kinds of values return to the driver: the gate's single date, and the list
of days a backfill already completed (one row per day of the requested range).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loginlens.functions.columns import to_date_value
from loginlens.plans.facts import (
    DayInputs, build_context_fact, daily_segments_from_fact, exposed_funnel,
)
from loginlens.plans.days import Days, history_days
from loginlens.plans.outcomes import context_customer, first_last_auth, last_auth_of_day, last_feed_rows
from loginlens.plans.staging import auth_event_rows
from loginlens.rules import DEFAULT_FUNNEL, ExperimentRules, FunnelRules
from loginlens.sources.schemas import HISTORY_SCHEMAS
from loginlens.sources.store import HistoryStore
from loginlens.sources.tables import Tables

HISTORY_TABLES = ("last_auth", "context_customer", "context_fact", "daily_segments")


def report_date(checkout: DataFrame, requested: dt.date | str | int) -> DataFrame:
    """One row: the requested report date if the checkout report holds it (else
    NULL), and the processed day D, one day earlier."""
    r = to_date_value(requested)
    gate = checkout.where(F.col("ec_cre_dt") == F.lit(r)).agg(F.max("ec_cre_dt").alias("rpt_dt"))
    return gate.select("rpt_dt", F.date_sub("rpt_dt", 1).alias("day_d"))


def open_gate(checkout: DataFrame, requested: dt.date | str | int) -> dt.date | None:
    """Day D for the requested report date, or None when the gate is closed."""
    return report_date(checkout, requested).collect()[0]["day_d"]


def latest_report_date(checkout: DataFrame) -> dt.date | None:
    """The newest report date the checkout report holds."""
    return checkout.agg(F.max("ec_cre_dt").alias("r")).collect()[0]["r"]


def resolve_day(tables: Tables, requested: dt.date | str | int | None = None) -> tuple[dt.date | None, dt.date | None]:
    """(report date, day D) for a requested report date, defaulting to the newest one
    (whose gate is open by definition). One small job either way."""
    if requested is None:
        r = latest_report_date(tables.checkout_report)
        return (None, None) if r is None else (r, r - dt.timedelta(days=1))
    r = to_date_value(requested)
    return r, open_gate(tables.checkout_report, r)


@dataclass
class RefreshResult:
    report_date: dt.date
    day: dt.date | None
    segments: DataFrame


class StoreHasHistory(ValueError):
    """Raised when a store that already holds history is to be seeded."""


class DailyRefresh:
    """Builds one day and replaces it in the history tables, in dependency order:
    ``last_auth``, ``context_customer``, ``context_fact``, ``daily_segments``.

    Each table is read back from storage by the next step, so every step starts from
    written files rather than a growing lineage, and a failed run is repaired by
    running the same day again. Other days are read, never written."""

    def __init__(self, tables: Tables, store: HistoryStore,
                 funnel: FunnelRules = DEFAULT_FUNNEL, rules: ExperimentRules | None = None):
        self.tables = tables
        self.store = store
        self.funnel = funnel
        self.rules = rules or tables.rules

    def schema(self, name: str) -> StructType:
        return HISTORY_SCHEMAS[name]

    def read(self, name: str) -> DataFrame:
        return self.store.read(name, self.schema(name))

    def read_day(self, name: str, day: dt.date) -> DataFrame:
        return self.store.read_day(name, self.schema(name), day)

    def replace(self, df: DataFrame, name: str, day: dt.date | Days) -> DataFrame:
        """Replace ``day``, or a stretch of days, in a history table; returns its stored rows."""
        if isinstance(day, dt.date):
            self.store.replace_day(df, name, day, self.schema(name))
            return self.read_day(name, day)
        old = day.apply(self.read(name)).select("evnt_dt").distinct().collect()
        self.store.replace_each(df, name, self.schema(name), cleared=[r.evnt_dt for r in old])
        return day.apply(self.read(name))

    def exposed(self, day: dt.date | Days) -> DataFrame:
        """First exposure and funnel of each exposed context of ``day``."""
        t = self.tables
        return exposed_funnel(t.event_log, t.experiment_ids(self.rules), day, self.funnel, self.rules)

    def store_last_auth(self, day: dt.date | Days) -> DataFrame:
        """Replace ``day``; contexts recorded on an earlier day are left out."""
        first, pick = (day.since, first_last_auth) if isinstance(day, Days) else (day, last_auth_of_day)
        seen = self.read("last_auth").where(F.col("evnt_dt") < F.lit(first)).select("context_id")
        return self.replace(pick(auth_event_rows(self.tables.event_log, day, self.rules), seen), "last_auth", day)

    def store_customers(self, day: dt.date | Days, exposed: DataFrame) -> DataFrame:
        return self.replace(context_customer(self.tables.event_log, exposed.select("evnt_dt", "context_id"), day,
                                              self.rules), "context_customer", day)

    def store_facts(self, day: dt.date | Days) -> DataFrame:
        """Replace ``day`` in the first three tables; returns its fact rows. The aggregate of
        the day's login events serves the customers and the facts."""
        t, days = self.tables, day if isinstance(day, Days) else Days.one(day)
        auth = self.store_last_auth(day)
        exposed = self.exposed(day).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self.store_customers(day, exposed)
            inputs = DayInputs(days, exposed, auth,
                               last_feed_rows(t.event_log, t.blocked_contexts, days, self.rules),
                               self.read("context_customer"))
            return self.replace(build_context_fact(inputs, t.checkout_report, self.rules), "context_fact", day)
        finally:
            exposed.unpersist()

    def store_segments(self, day: dt.date | Days) -> DataFrame:
        """Replace ``day`` in all four tables; returns its segments. A stretch of days ends up
        as if its days had been replaced one by one in ascending order."""
        return self.replace(daily_segments_from_fact(self.store_facts(day)), "daily_segments", day)

    def run(self, requested: dt.date | str | int) -> RefreshResult:
        """Process a report date. Nothing is written while its gate is closed."""
        r = to_date_value(requested)
        day = open_gate(self.tables.checkout_report, r)
        if day is None:
            return RefreshResult(r, None, self.store.spark.createDataFrame([], self.schema("daily_segments")))
        return RefreshResult(r, day, self.store_segments(day))

    def seed(self, through: dt.date, facts: bool = False, names: tuple[str, ...] = HISTORY_TABLES[:2],
             contexts: DataFrame | None = None) -> None:
        """Fill ``last_auth`` and ``context_customer`` (or those in ``names``) of a store without
        history for every day up to ``through`` in one pass each, exactly as ascending daily runs
        leave them. With ``facts``, ``context_fact`` and ``daily_segments`` too. With ``contexts``,
        only the history of these."""
        from loginlens.plans.history import auth_history, customer_history
        if not all(self.read(name).isEmpty() for name in names):
            raise StoreHasHistory(f"{self.store.root} already holds history")
        t = self.tables
        ids = t.experiment_ids(self.rules)
        log = t.event_log if contexts is None else t.event_log.join(contexts, "context_id", "left_semi")
        if "last_auth" in names:
            self.store.replace_days(auth_history(log, Days(through=through), self.rules),
                                    "last_auth", self.schema("last_auth"))
        days, exposed = history_days(t.checkout_report, through), None
        if facts:
            # For the customers and the facts; on disk, as it grows with the history.
            exposed = exposed_funnel(t.event_log, ids, days, self.funnel, self.rules).persist(StorageLevel.DISK_ONLY)
        try:
            if "context_customer" in names:
                self.store.replace_days(customer_history(log, ids, days, self.rules, exposed),
                                        "context_customer", self.schema("context_customer"))
            if facts:
                inputs = DayInputs(days, exposed, self.read("last_auth"),
                                   last_feed_rows(t.event_log, t.blocked_contexts, days, self.rules), self.read("context_customer"))
                self.store.replace_days(build_context_fact(inputs, t.checkout_report, self.rules), "context_fact", self.schema("context_fact"))
        finally:
            if facts:
                exposed.unpersist()
        if facts:
            self.store.replace_days(daily_segments_from_fact(self.read("context_fact")), "daily_segments", self.schema("daily_segments"))


PROGRESS_SCHEMA = "report_date DATE, day_d DATE, table_name STRING, rows_written BIGINT"


class _Progress:
    """Finished report dates of a store, one folder each, so that a date can be recorded
    anew."""

    def __init__(self, store: HistoryStore):
        self.spark, self.path = store.spark, f"{store.root}/_progress"
        self.spark.createDataFrame([], PROGRESS_SCHEMA).write.mode("ignore").partitionBy("report_date").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(PROGRESS_SCHEMA).option("basePath", self.path).parquet(self.path) \
            .select("report_date", "day_d", "table_name", "rows_written")

    def record(self, rows: DataFrame) -> None:
        """Set what is known of the report dates in ``rows``."""
        rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("report_date").parquet(self.path)

    def take_back(self, report_date: dt.date) -> None:
        self.read().where(F.lit(False)).drop("report_date").write.mode("overwrite") \
            .parquet(f"{self.path}/report_date={report_date.isoformat()}")


DAYS_AT_ONCE = 7


def _stored_counts(refresh: DailyRefresh, days: Days, report_dates: list[dt.date]) -> DataFrame:
    """The rows that each history table holds for the day of each report date."""
    dates = refresh.store.spark.createDataFrame(
        [(r, r - dt.timedelta(days=1), name) for r in report_dates for name in HISTORY_TABLES],
        "report_date DATE, day_d DATE, table_name STRING")
    counts = [days.apply(refresh.read(name)).groupBy(F.col("evnt_dt").alias("day_d"), F.lit(name).alias("table_name"))
              .agg(F.count("*").alias("n")) for name in HISTORY_TABLES]
    return dates.join(reduce(DataFrame.unionByName, counts), ["day_d", "table_name"], "left") \
        .select("report_date", "day_d", "table_name", F.coalesce("n", F.lit(0)).alias("rows_written"))


def backfill_history(refresh: DailyRefresh, first: dt.date | str | int, last: dt.date | str | int,
                     days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Run the daily job for the report dates from ``first`` to ``last`` in ascending order,
    resuming at the first date not finished.

    Up to ``days_at_once`` days in a row go through the job together, which leaves the same
    tables as one by one. A date counts as finished once its four tables are written. One whose
    gate is closed doesn't, so a later call processes it when its report has come. As each day
    builds on the ones before, all later dates are then processed again."""
    spark, store = refresh.store.spark, refresh.store
    first_d, last_d = to_date_value(first), to_date_value(last)
    progress, one_day = _Progress(store), dt.timedelta(days=1)
    done = {r.report_date for r in progress.read().select("report_date").distinct().collect()}
    reported = refresh.tables.checkout_report.select("ec_cre_dt").where(F.col("ec_cre_dt").between(F.lit(first_d), F.lit(last_d)))
    gates = {r.ec_cre_dt for r in reported.distinct().collect()}
    start = min((r for r in gates if r not in done), default=None)
    if start is not None:
        for later in sorted(d for d in done if d > start):
            progress.take_back(later)
            done.remove(later)
    dates = (first_d + n * one_day for n in range((last_d - first_d).days + 1))
    closed = [r for r in dates if r not in done | gates]
    waiting = sorted(gates - done)
    for _, group in groupby(enumerate(waiting), lambda x: x[1] - x[0] * one_day):  # dates in a row
        row = [r for _, r in group]
        for i in range(0, len(row), days_at_once):
            part = row[i:i + days_at_once]
            days = Days.stretch(part[0] - one_day, part[-1] - one_day)
            refresh.store_segments(days.read_at_once)
            progress.record(_stored_counts(refresh, days, part))
    unfinished = spark.createDataFrame([(r, None, name, 0) for r in closed for name in HISTORY_TABLES], PROGRESS_SCHEMA)
    return progress.read().where(F.col("report_date").between(F.lit(first_d), F.lit(last_d))).unionByName(unfinished)


def add_column_backfill(fact: DataFrame, column: str, value: object,
                        when: Column | None = None) -> DataFrame:
    """Add ``column`` to a stored fact history and fill it for all rows, or only for
    rows matching ``when`` (others get NULL). The result is written as a new table."""
    v = F.lit(value)
    return fact.withColumn(column, v if when is None else F.when(when, v))
