"""Which days a plan covers: one processed day, a stretch of days, or every processed day up
to a last one. History queries use the later forms to produce, in one set-wise pass, what a
sequence of ascending daily runs would have written.

A day is processed only when the daily gate opens for it, i.e. the checkout report
holds rows for the following report date.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Days:
    day: dt.date | None = None
    through: dt.date | None = None
    open_days: DataFrame | None = None
    since: dt.date | None = None

    @staticmethod
    def one(day: dt.date) -> "Days":
        return Days(day=day)

    @staticmethod
    def stretch(first: dt.date, last: dt.date) -> "Days":
        return Days.one(first) if first == last else Days(since=first, through=last)

    @property
    def read_at_once(self) -> "dt.date | Days | None":
        """What to read of the event log: a day, a stretch of days, or None for all of it."""
        return self if self.since is not None else self.day

    def apply(self, df: DataFrame, col: str = "evnt_dt") -> DataFrame:
        if self.day is not None:
            return df.where(F.col(col) == F.lit(self.day))
        if self.since is not None:
            df = df.where(F.col(col) >= F.lit(self.since))
        if self.through is not None:
            df = df.where(F.col(col) <= F.lit(self.through))
        if self.open_days is not None:
            df = df.join(self.open_days.select(F.col("evnt_dt").alias(col)), [col], "left_semi")
        return df

    @property
    def last(self) -> dt.date | None:
        return self.day if self.day is not None else self.through


def open_days(checkout: DataFrame) -> DataFrame:
    """Days D whose report date D + 1 has checkout rows (the gate opens)."""
    return (checkout.select(F.date_sub("ec_cre_dt", 1).alias("evnt_dt"))
                    .where(F.col("evnt_dt").isNotNull()).distinct())


def history_days(checkout: DataFrame, through: dt.date) -> Days:
    return Days(through=through, open_days=open_days(checkout))
